"""Tests for features against hand-computed cases, and for approximate features against exact counts."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from shelfmark.features import (
    calendar,
    customers,
    demand,
    inventory,
    prices,
    reach,
    tables,
)
from shelfmark.features.queries import approx_buyer_reach, approx_rfm_scores
from shelfmark.features.store import FeatureStore
from shelfmark.rules.replenishment import (
    SAFETY_FACTOR,
    compute_reorder_policy,
    compute_safety_factor,
)
from shelfmark.sources.inputs import standardize_columns, standardize_sales
from tests.support import (
    assert_same_rows,
    collect_column,
    get_expected_rows,
    make_df,
    collect_by_key,
    records,
    run_sql,
    sales,
)

MONDAY = datetime(2024, 1, 1)


def make_weekly_totals(spark, units_by_sku):
    weekly_units = [
        (sku, week, units)
        for sku in units_by_sku
        for week, units in enumerate(units_by_sku[sku])
        if units
    ]
    rows = [
        (sku, MONDAY + timedelta(weeks=week), units)
        for sku, week, units in weekly_units
    ]
    return demand.compute_weekly_totals(
        sales(spark, "stock_code invoice_date quantity", rows)
    )


def test_weekly_category_is_mode_of_non_null_categories_with_positive_quantity(spark):
    rows = [
        *[
            ("A", MONDAY, 1, category)
            for category in ("Toys", "Toys", "Home", None, None, None)
        ],
        *[("A", None, 2, category) for category in ("Toys", "Home")],
        ("", MONDAY, -1, "Toys"),
        ("B", MONDAY, None, "Toys"),
        (None, MONDAY, 1, "Toys"),
    ]
    sales_df = sales(spark, "stock_code invoice_date quantity category", rows)
    weekly_df = demand.compute_weekly_totals_with_category(sales_df).select(
        "stock_code", "week_start", "quantity", "category_l1"
    )
    assert weekly_df.orderBy("stock_code", "week_start").collect() == [
        ("", MONDAY.date(), -1, None),
        ("A", None, 4, "Home"),
        ("A", MONDAY.date(), 6, "Toys"),
        ("B", MONDAY.date(), 0, None),
    ]
    assert demand.compute_weekly_totals_with_category(sales_df.limit(0)).isEmpty()


def test_computes_fiscal_periods_and_days_to_christmas(spark):
    sales_df = sales(
        spark,
        "invoice_date",
        [("2024-03-31",), ("2024-04-01",), ("2024-12-23 00:00:01",), ("2024-12-26",)],
    )
    actual_df = calendar.with_calendar_features(sales_df).select(
        "fiscal_year", "fiscal_quarter", "days_to_christmas"
    )
    assert [tuple(row) for row in actual_df.collect()] == [
        (2023, 4, -1),
        (2024, 1, -1),
        (2024, 3, 1),
        (2024, 3, 0),
    ]


def test_seasonality_defaults_to_one_for_zero_mean_and_rejects_unknown_periods(spark):
    sales_df = sales(
        spark, "invoice_date net_revenue_gbp", [("2024-01-01", 5), ("2024-02-01", -5)]
    )
    assert collect_column(
        calendar.compute_seasonal_indices(sales_df, periods=["month"]),
        "seasonality_index",
    ) == [1, 1]
    with pytest.raises(ValueError, match="decade"):
        calendar.compute_seasonal_indices(sales_df, periods=["decade"])


def test_rfm_counts_distinct_purchase_times_and_excludes_guests_returns_and_current_day(
    spark,
):
    rows = [
        ("a", "2024-01-01 12:00", False, 10),
        ("a", "2024-01-01 12:00", None, 5),
        ("a", "2024-01-08", True, -5),
        (None, "2024-01-09", False, 7),
        ("b", "2024-01-10 09:00", False, 7),
    ]
    sales_df = sales(spark, "customer_id invoice_date is_return net_revenue_gbp", rows)
    assert [tuple(row) for row in customers.compute_rfm(sales_df).collect()] == [
        ("a", 8, 1, 15, 15.0, 5, 1, 1, 511, "511")
    ]
    assert collect_column(
        customers.compute_rfm(sales_df, as_of=date(2024, 1, 11), lookback_days=3),
        "customer_id",
    ) == ["b"]


def test_rfm_breaks_frequency_ties_by_customer_id_but_not_recency_ties(spark):
    rfm_df = customers.compute_rfm(
        sales(
            spark,
            "customer_id invoice_date",
            [(customer_id, MONDAY) for customer_id in "gfedcba"],
        )
    )
    assert collect_column(rfm_df, "f_score", "customer_id") == [1, 1, 2, 3, 4, 5, 5]
    assert collect_column(rfm_df, "r_score") == [5] * 7


def test_rolling_windows_skip_weeks_without_sales(spark):
    weekly_df = demand.with_trend_slope(
        demand.with_rolling_demand(make_weekly_totals(spark, {"A": [2, 4, 0, 9]}))
    )
    assert collect_column(weekly_df, "rolling_28d_units", "week_start") == [2, 6, 15]
    assert collect_column(weekly_df, "trend_slope", "week_start") == [None, None, 3.5]
    assert collect_column(weekly_df, "relative_trend_slope", "week_start") == [
        None,
        None,
        0.7,
    ]


@pytest.mark.parametrize(
    ("revenues", "classes"),
    [([20, 15, 15, 14, 13, 12, 11], "ABBCCCC"), ([60, 40], "CC")],
)
def test_abc_thresholds_are_inclusive(spark, revenues, classes):
    sales_df = sales(
        spark,
        "stock_code unit_price_gbp",
        [(str(i), revenue) for i, revenue in enumerate(revenues)],
    )
    assert collect_column(
        inventory.classify_abc_xyz(demand.compute_weekly_totals(sales_df)),
        "abc_class",
        "stock_code",
    ) == list(classes)


def test_xyz_includes_zero_demand_weeks_when_other_skus_sold(spark):
    weekly_df = make_weekly_totals(
        spark,
        {"1": [5, 5, 5, 5], "2": [4, 4, 4, 0], "3": [8, 0, 0, 0], "4": [3, 3, 3, 7]},
    )
    assert collect_column(
        inventory.classify_abc_xyz(weekly_df), "xyz_class", "stock_code"
    ) == ["X", "Y", "Z", "Y"]


def test_reorder_policy_matches_hand_computed_values(spark):
    sku = {
        "sku_id": "A",
        "avg_daily_demand": 10,
        "lead_time_days": 9,
        "stock_on_hand": 105,
    }
    inventory_df = make_df(spark, "sku_inventory", [sku])
    assert tuple(compute_reorder_policy(standardize_columns(inventory_df)).first()) == (
        "A",
        15,
        105,
        10.5,
        False,
        False,
        True,
    )
    assert compute_safety_factor(0.95) == pytest.approx(SAFETY_FACTOR)


def test_elasticity_of_high_volume_sku_is_exact_across_partitions(spark):
    rng = np.random.default_rng(5)
    price = rng.choice([0, 8, 9, 10, 12], 6_000)
    quantity = 15 - price + rng.integers(-3, 3, len(price))
    rows = [
        (f"{i:05}", MONDAY, int(price[i]), int(quantity[i])) for i in range(len(price))
    ]
    repeat_counts = [3_000 if i == 100 else 1 for i in range(len(rows))]
    skewed_rows = [
        row
        for row, count in zip(rows, repeat_counts, strict=True)
        for _ in range(count)
    ]
    sales_df = sales(
        spark, "invoice_no invoice_date unit_price_gbp quantity", skewed_rows
    ).repartition(7)

    price, quantity = np.repeat(price, repeat_counts), np.repeat(
        quantity, repeat_counts
    )
    valid_mask = (price[:-1] != 0) & (quantity[:-1] != 0)
    slope, _ = np.polyfit(
        *[
            np.diff(values)[valid_mask] / values[:-1][valid_mask]
            for values in (price, quantity)
        ],
        deg=1,
    )
    assert collect_column(
        prices.compute_price_features(sales_df), "price_elasticity_estimate"
    ) == pytest.approx([slope], rel=1e-9)


def test_feature_tables_handle_missing_optional_columns(spark):
    schema = "sku_id string, customer_id bigint, invoice_date string, quantity int"
    sales_df = standardize_sales(
        make_df(spark, schema, [("A", 1, "2024-01-01", 2), ("A", 1, "2024-01-04", 4)])
    )
    [product] = records(
        tables.assemble_product_features(
            tables.compute_sales_features(sales_df),
            demand.compute_weekly_totals(sales_df),
        )
    )
    [customer] = records(tables.customer_table(sales_df))
    assert customer["monetary_value"] == 2
    assert (
        product["total_units_sold_12m"],
        product["unit_margin_pct"],
        product["price_band"],
    ) == (6, None, None)
    assert (
        customer["avg_basket_size"],
        customer["days_between_orders"],
        customer["channel_preference"],
    ) == (3, 3, "Unknown")


def test_feature_store_overwrites_and_loads_by_name(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.save("buyers", spark.range(5))
    store.save(
        "buyers", make_df(spark, "customer_id string, frequency bigint", [("a", 2)])
    )
    assert records(store.load("buyers")) == [{"customer_id": "a", "frequency": 2}]
    metadata = store.metadata("buyers")
    assert (
        metadata["row_count"],
        metadata["column_count"],
        metadata["types"]["frequency"],
    ) == (1, 2, "bigint")
    assert metadata["registry"] == [
        collect_by_key(store.catalog(), "name")["frequency"]
    ]
    with pytest.raises(LookupError, match="sellers"):
        store.load("sellers")


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_buyer_reach_is_within_tolerance_of_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    buyers_by_sku_month = {}
    for line in run_sql(
        "SELECT * FROM invoice_lines WHERE quantity > 0", data_dir
    ).to_pylist():
        if None not in (line["stock_code"], line["customer_id"], line["invoice_date"]):
            month_index = 12 * line["invoice_date"].year + line["invoice_date"].month
            buyers_by_sku_month.setdefault(
                (line["stock_code"], month_index), []
            ).append(line["customer_id"])

    actual = records(approx_buyer_reach(spark, data_dir))
    assert len(actual) == len(buyers_by_sku_month)
    for row in actual:
        month_index = 12 * row["month_start"].year + row["month_start"].month
        trailing_buyers = [
            buyers_by_sku_month.get((row["stock_code"], month_index - lag), [])
            for lag in range(12)
        ]
        assert row["line_count"] == len(trailing_buyers[0])
        assert row["buyers"] == pytest.approx(len(set(trailing_buyers[0])), rel=0.05)
        assert row["buyers_12m"] == pytest.approx(
            len(set().union(*trailing_buyers)), rel=0.05
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    sales_df = spark.range(600_000).selectExpr(
        "'A' AS stock_code",
        "string(id % 250000) AS customer_id",
        "make_date(2024, int(1 + id % 3), 1) AS invoice_date",
        "1 AS quantity",
    )
    sketches_df = reach.build_buyer_sketches(sales_df)
    assert max(map(len, collect_column(sketches_df, "sketch", "month_start"))) < 10_000
    assert collect_column(
        reach.estimate_trailing_reach(sketches_df), "buyers_12m"
    ) == pytest.approx([200_000, 250_000, 250_000], rel=0.05)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_rfm_boundaries_are_within_tolerance_of_quintiles(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    actual = records(approx_rfm_scores(spark, data_dir))
    exact_columns = ["customer_id", *customers.SCORE_COLUMN_BY_MEASURE]
    result_sets = (actual, get_expected_rows("customer_rfm", data_dir))
    assert_same_rows(
        *[
            [{name: row[name] for name in exact_columns} for row in rows]
            for rows in result_sets
        ]
    )
    for measure, score_col in customers.SCORE_COLUMN_BY_MEASURE.items():
        values = sorted(row[measure] for row in actual)
        rank_tolerance = 0.005 * len(values) + 1
        for row in actual:
            rank = values.index(row[measure])
            quintile = 6 - row[score_col] if score_col == "r_score" else row[score_col]
            assert (
                5 * (rank - rank_tolerance) // len(values)
                <= quintile - 1
                <= 5 * (rank + rank_tolerance) // len(values)
            )
        assert len({(row[measure], row[score_col]) for row in actual}) == len(
            set(values)
        )
