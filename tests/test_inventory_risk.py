"""Tests for inventory risk scores and reports against reference formulas and a reference isolation forest."""

import json
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from shelfmark.models import inventory_risk, isolation_forest
from shelfmark.models.builders import build_inventory_examples
from shelfmark.models.queries import (
    demand_forecast,
    forecast_backtest,
    inventory_risk_scores,
)
from shelfmark.reports.queries import (
    abc_xyz_risk_matrix,
    inventory_watchlist,
    product_scorecard,
)
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_column,
    get_expected_rows,
    make_df,
    collect_by_key,
    records,
    run_sql,
)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def output_dir(data_dir, tmp_path_factory):
    return tmp_path_factory.mktemp("risk")


@pytest.fixture(scope="module")
def skus(spark, data_dir, output_dir):
    """Return the features and risk scores for each stocked SKU."""
    scores = collect_by_key(
        inventory_risk_scores(spark, data_dir, str(output_dir)), "stock_code"
    )
    features = get_expected_rows("inventory_features", data_dir)
    assert len(scores) == len(features)
    return [sku | scores[sku["stock_code"]] for sku in features]


def test_anomaly_score_ranks_correlate_with_reference_forest(data_dir, skus):
    prices_pdf = run_sql(
        "SELECT sku_id, unit_price_gbp FROM sku_inventory", data_dir
    ).to_pandas()
    skus_pdf = pd.DataFrame(skus).merge(
        prices_pdf, left_on="stock_code", right_on="sku_id"
    )
    skus_pdf = skus_pdf.merge(
        pd.DataFrame(get_expected_rows("landed_cost", data_dir)),
        how="left",
        on="sku_id",
    )
    features_pdf = skus_pdf[list(inventory_risk.ANOMALY_FEATURES)].astype(float)
    path_lengths = pd.Series(
        brute_force.isolation_path_lengths(
            features_pdf.fillna(features_pdf.median()).to_numpy()
        )
    )
    assert (
        skus_pdf["anomaly_score"].rank().corr(path_lengths.rank(ascending=False))
        >= 0.85
    )
    assert (skus_pdf["anomaly_score"].min(), skus_pdf["anomaly_score"].max()) == (0, 1)


def test_risk_scores_and_reorder_recommendations_match_formulas(skus):
    for sku in skus:
        days_cover = sku["days_cover"]
        anomaly_score = sku["anomaly_score"]
        daily_demand = sku["avg_daily_demand"]
        stockout_risk = (
            55 * (sku["stockout_probability"] or 0)
            + 25 / max(days_cover, 1)
            + 20 * anomaly_score
        )
        weekly_demand = round(7 * Fraction(daily_demand).limit_denominator())
        reorder_qty = max(
            (sku["reorder_point"] or 0) - (sku["stock_on_hand"] or 0) + weekly_demand, 0
        )
        assert sku["stockout_risk_score"] == pytest.approx(stockout_risk, abs=0.00501)
        dead_stock_score = (
            60 * (days_cover > 90) + 25 * anomaly_score + 15 * (daily_demand < 1)
        )
        assert sku["dead_stock_score"] == pytest.approx(dead_stock_score, abs=0.00501)
        assert sku["reorder_quantity_suggestion"] == reorder_qty
        assert sku["reorder_recommended"] == (
            sku["stockout_risk_score"] >= 60 or days_cover < 14 or reorder_qty > 0
        )


def test_reloaded_model_reproduces_scores(spark, data_dir, output_dir, skus):
    rescored_df = inventory_risk.scores(
        inventory_risk.load(spark, str(output_dir)),
        build_inventory_examples(spark, data_dir),
    )
    assert collect_column(rescored_df, "anomaly_score") == pytest.approx(
        sorted(sku["anomaly_score"] for sku in skus)
    )
    summary = json.loads(
        (output_dir / "models" / "inventory_scoring" / "summary.json").read_text()
    )
    assert summary["reorder_count"] == sum(sku["reorder_recommended"] for sku in skus)


def test_watchlist_contains_top_50_skus_by_stockout_risk(spark, data_dir, skus):
    actual = records(inventory_watchlist(spark, data_dir))
    overall_stats = {
        "sku_count": len(skus),
        "reorder_count": sum(sku["reorder_recommended"] for sku in skus),
        "low_cover_count": sum(sku["days_cover"] < 14 for sku in skus),
        "mean_days_cover": np.mean([sku["days_cover"] for sku in skus]),
    }
    top_risk_skus = sorted(
        skus, key=lambda sku: (-sku["stockout_risk_score"], sku["stock_code"])
    )[:50]
    expected = [
        sku | overall_stats | {"risk_rank": rank}
        for rank, sku in enumerate(top_risk_skus, start=1)
    ]
    assert_same_rows(
        actual, [{name: sku[name] for name in actual[0]} for sku in expected]
    )


def test_risk_matrix_averages_each_abc_xyz_cell(spark, data_dir, skus):
    def build_expected_cell(abc, xyz):
        cell_skus = [
            sku for sku in skus if (sku["abc_class"], sku["xyz_class"]) == (abc, xyz)
        ]
        return {
            "abc_class": abc,
            "xyz_class": xyz,
            "sku_count": len(cell_skus),
            "mean_stockout_probability": np.mean(
                [sku["stockout_probability"] or 0.0 for sku in cell_skus] or [0.0]
            ),
            "mean_stockout_risk": np.mean(
                [sku["stockout_risk_score"] for sku in cell_skus] or [0.0]
            ),
        }

    assert_same_rows(
        records(abc_xyz_risk_matrix(spark, data_dir)),
        [build_expected_cell(abc, xyz) for abc in "ABC" for xyz in "XYZ"],
    )


def test_scorecard_joins_forecast_and_risk_for_every_stocked_sku(spark, data_dir, skus):
    forecasts = brute_force.group_rows(
        records(demand_forecast(spark, data_dir)), "stock_code", "forecast_date"
    )
    metrics = collect_by_key(forecast_backtest(spark, data_dir), "stock_code")
    for stock_code, weeks in forecasts.items():
        metrics[stock_code]["first_forecast_date"] = weeks[0]["forecast_date"]
        metrics[stock_code]["forecast_units"] = [
            week["forecast_units"] for week in weeks
        ]
    actual = records(product_scorecard(spark, data_dir))
    expected = [sku | metrics.get(sku["stock_code"], {}) for sku in skus]
    assert_same_rows(
        actual, [{name: sku.get(name) for name in actual[0]} for sku in expected]
    )


def test_injected_outlier_scores_highest_regardless_of_row_order(spark):
    rows = [
        (i, float(i % 10), float(i % 7) if i % 50 else None) for i in range(3_000)
    ] + [(-1, 500.0, -80.0)]
    df = make_df(spark, "id int, x double, y double", rows)
    forest = isolation_forest.fit(df, ["x", "y"], "id")
    assert forest == isolation_forest.fit(df.repartition(3), ["x", "y"], "id")
    scores = {
        row["id"]: row["score"]
        for row in records(df.withColumn("score", forest.score()))
    }
    assert max(scores, key=scores.get) == -1
    assert scores[1] == scores[71]


def test_identical_skus_have_zero_anomaly_score_and_demand_rounds_half_even(spark):
    schema = """
        stock_code string, stockout_probability double, days_cover double, avg_daily_demand double,
        weekly_demand double, reorder_point bigint, stock_on_hand bigint
    """
    df = make_df(
        spark,
        schema,
        [(stock_code, 0.5, 10.0, 1.5, 10.5, 20, 15) for stock_code in "abc"],
    )
    for sku in records(inventory_risk.scores(inventory_risk.fit(df), df)):
        assert (
            sku["anomaly_score"],
            sku["stockout_risk_score"],
            sku["reorder_quantity_suggestion"],
        ) == (0, 30, 15)


def test_empty_inventory_returns_no_scores_and_zero_count_matrix(spark, empty_dir):
    assert (
        inventory_risk_scores(spark, empty_dir).count()
        == inventory_watchlist(spark, empty_dir).count()
        == 0
    )
    assert collect_column(abc_xyz_risk_matrix(spark, empty_dir), "sku_count") == [0] * 9
