"""Tests for features and models on user-supplied tables with floating-point monetary values and few optional columns."""

from datetime import date, timedelta
from random import Random

import pytest

from shelfmark.features import demand, inventory, tables
from shelfmark.models import churn, forecast, inventory_risk, segments, trends
from shelfmark.sources.inputs import (
    standardize_columns,
    standardize_inventory,
    standardize_sales,
)
from shelfmark.sources.workspace import materialize
from tests.support import collect_column, make_df, collect_by_key

SKUS, BUYERS = 12, 80


@pytest.fixture(scope="module")
def lines(spark):
    rng = Random(4)
    rows = [
        (
            i // 3,
            i % SKUS,
            i // 3 % BUYERS,
            date(2024, 1, 1) + timedelta(days=i // 6),
            rng.randint(1, 5),
            4.99,
        )
        for i in range(1_500)
    ]
    schema = "invoice_no int, sku_id int, customer_id int, invoice_date date, quantity int, unit_price_gbp double"
    return standardize_sales(make_df(spark, schema, rows))


def test_product_models(spark, lines):
    inventory_rows = [(sku, 10 * sku, 7) for sku in range(SKUS + 1)]
    inventory_df = standardize_inventory(
        make_df(
            spark, "sku_id int, stock_on_hand int, lead_time_days int", inventory_rows
        )
    )
    schema = "sku_id int, unit_cost_gbp double, total_cost_gbp double, gross_margin_pct double"
    costs_df = standardize_columns(
        make_df(spark, schema, [(0, 2.495, 3.0, float("nan"))])
    )
    weekly_df = demand.compute_weekly_totals_with_category(lines)
    stock_df = inventory_risk.examples(
        inventory.compute_stock_features(inventory_df, weekly_df), costs_df
    )

    products = collect_by_key(
        tables.assemble_product_features(
            tables.compute_sales_features(lines, costs_df), weekly_df, stock_df
        ),
        "stock_code",
    )
    assert (len(products), products[0]["price_band"]) == (SKUS, "Budget")
    assert products[0]["unit_margin_pct"] == pytest.approx(50)
    assert forecast.forecasts(forecast.fit(weekly_df, horizon=4)).count() == 4 * SKUS
    assert set(
        collect_column(trends.detect_sku_trends(weekly_df), "trend_label")
    ) <= set(trends.TREND_LABELS)
    risk_scores = collect_column(
        inventory_risk.scores(inventory_risk.fit(stock_df), stock_df),
        "stockout_risk_score",
        "stock_code",
    )
    assert len(risk_scores) == SKUS + 1 and risk_scores[0] == max(risk_scores)


def test_customer_models_without_crm_or_campaign_data(lines):
    customers_df = materialize(tables.customer_table(lines))
    assert (
        len(
            set(
                collect_column(
                    segments.fit(customers_df).assign(customers_df), "segment_name"
                )
            )
        )
        == 5
    )
    labelled_df = churn.build_examples(customers_df)
    metrics = churn.evaluate_predictions(
        churn.scores(churn.fit(labelled_df), labelled_df)
    ).first()
    assert metrics.customer_count == BUYERS and metrics.roc_auc > 0.9
