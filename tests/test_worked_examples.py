"""Hand-calculated test cases for each job's boundary conditions, ties and rounding. All data is synthetic."""

import hashlib
import json
from datetime import date
from decimal import Decimal

import pytest

from shelfmark import catalog
from tests.awkward import write_tables
from tests.support import make_arrow_table

LANDED_AT = "2024-08-01"


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner that collects the named columns as sorted tuples, with decimals and dates as strings."""

    def run_job(job_name, columns, **tables):
        for name, input_rows in tables.items():
            schema_columns = make_arrow_table(name, []).column_names
            tables[name] = [
                {column: row.get(column) for column in schema_columns}
                for row in input_rows
            ]
        rows = (
            catalog.discover_jobs()[job_name](spark, write_tables(tmp_path, tables))
            .orderBy(*columns.split())
            .collect()
        )
        values = ([row[name] for name in columns.split()] for row in rows)
        return [
            tuple(
                str(value) if isinstance(value, Decimal | date) else value
                for value in row
            )
            for row in values
        ]

    return run_job


def table(columns, *rows, **constants):
    """Build row dicts from tuples, defaulting ID columns to the row index and audit timestamps to LANDED_AT."""
    id_columns = (
        "row_id",
        "record_id",
        "file_id",
        "page_id",
        "feed_id",
        "response_id",
        "history_id",
        "line_no",
    )
    timestamps = dict.fromkeys(["ingested_at", "landed_at", "updated_at"], LANDED_AT)
    records = (dict(zip(columns.split(), row, strict=True)) for row in rows)
    return [
        dict.fromkeys(id_columns, index) | timestamps | constants | row
        for index, row in enumerate(records)
    ]


def make_retail_extract(columns, *rows):
    return table(
        columns, *rows, stock_code="A", description="Soap", invoice_date="2024-01-05"
    )


def make_weather_feeds(*readings):
    fields = (
        "time",
        "temperature_2m_max",
        "temperature_2m_min",
        "precipitation_sum",
        "weathercode",
    )
    by_location = {
        loc: [reading[1:] for reading in readings if reading[0] == loc]
        for loc, *_ in readings
    }
    daily = {
        loc: dict(zip(fields, map(list, zip(*rows, strict=True)), strict=True))
        for loc, rows in by_location.items()
    }
    return table("location daily", *daily.items())


def test_landed_cost(run):
    costs = table(
        "sku_id category unit_cost_gbp unit_price_gbp weight_grams",
        ("A", "skincare", "1.15", "10.10", 100),
        ("B", "vitamins_supplements", "2", "0", 626),
        ("C", "Skincare", "2", "10", -5),
        fulfilment_cost_gbp="1",
        packaging_cost_gbp="0.25",
        markdown_pct="0.1",
    )
    columns = "sku_id import_duty_gbp freight_cost_gbp marketplace_fee_gbp total_cost_gbp gross_margin_pct"
    assert run("landed_cost", columns, sku_costs=costs) == [
        ("A", "0.0771", "0.9000", "1.5605", "5.9476", "0.4111"),
        ("B", "0.1000", "3.0000", "0.0000", "6.3500", "0.0000"),
        ("C", None, "0.5000", "1.5450", None, None),
    ]


def test_return_exactly_offsets_sale(run):
    lines = make_retail_extract(
        "invoice_no stock_code quantity price discount_pct",
        ("1", "A", 3, "0.335", "0.5"),
        ("C1", "A", 3, "0.335", "0.5"),
        ("c2", "unknown", 1, "2", None),
    )
    inventory = table("sku_id category", ("A", "skincare"))
    columns = "row_id is_return gross_sales_gbp discount_amount_gbp net_revenue_gbp gross_margin_gbp"
    assert run(
        "extract_line_revenue", columns, retail_extract=lines, sku_inventory=inventory
    ) == [
        (0, False, "1.01", "0.51", "0.50", "0.28"),
        (1, True, "-1.01", "-0.51", "-0.50", "-0.28"),
        (2, False, "2.00", "0.00", "2.00", None),
    ]


def test_holiday_window_boundaries_have_second_precision(run):
    calendar = {
        "england-and-wales": {"events": [{"title": "Day", "date": "2024-04-01"}]}
    }
    lines = table(
        "invoice_date quantity",
        ("2024-02-29 23:59:59", 100),
        ("2024-03-01", 1),
        ("2024-03-28 23:59:59", 2),
        ("2024-03-29", 3),
        ("2024-04-04", 5),
        ("2024-04-04 00:00:01", 100),
    )
    columns = "holiday_lines baseline_lines avg_holiday avg_baseline lift_ratio"
    [actual] = run(
        "holiday_lift",
        columns,
        invoice_lines=lines,
        holiday_feeds=table("body", (json.dumps(calendar),)),
    )
    assert tuple(map(float, actual)) == (2, 2, 4, 1.5, 2.6667)


def test_period_kpis_compare_by_calendar_offset_not_previous_row(run):
    lines = table(
        "invoice_no invoice_date net_revenue_gbp category",
        ("1", "2023-03-31", 40, "a"),
        ("2", "2024-02-29 23:59:59", 80, None),
        ("3", "2024-03-01", 30, "a"),
        ("3", "2024-03-29", 30, "B"),
        quantity=1,
    )
    columns = (
        "period_type period_start revenue_change revenue_yoy_change top_categories"
    )
    actual = run("period_kpis", columns, invoice_lines=lines)
    assert [row[1:] for row in actual if row[0] == "monthly"] == [
        ("2023-03-01", None, None, ["a"]),
        ("2024-02-01", None, None, []),
        ("2024-03-01", -0.25, 0.5, ["B", "a"]),
    ]
    assert ("daily", "2024-03-29", None, -0.25, ["B"]) in actual


def test_weather_flags_use_unrounded_readings(run):
    feeds = make_weather_feeds(
        ("X", "2024-01-01", 19.96, 10.14, 5.004, 67),
        ("X", "2024-01-02", 20.0, None, 5.0, 68),
    )
    columns = "weather_date temp_max_c temp_avg_c heating_degree_days is_warm_day is_rainy_day weather_description"
    first, second = run("fact_weather", f"{columns} weather_key", weather_feeds=feeds)
    assert list(map(float, first[1:4])) == pytest.approx([20, 15.1, 2.95])
    assert first[4:] == (False, True, "Rainy", hashlib.md5(b"2024-01-01-x").hexdigest())
    assert second[2:7] == (None, None, True, False, "Overcast")


def test_index_growth_uses_latest_valid_revision(run):
    def make_feed_row(values):
        observations = [
            {
                "dimensions": {"time": {"id": month}, "series": {"label": "s"}},
                "observation": value,
            }
            for month, value in values.items()
        ]
        return (json.dumps({"observations": observations}),)

    original = {"2023-01": "3", "2023-12": "0", "2024-01": "9", "2024-02": "5"}
    revised = {"2024-01": "4", "2024-02": "n/a", "2024-04": "1"}
    feeds = table(
        "body", make_feed_row(original), make_feed_row(revised), source="retail_index"
    )
    actual = run(
        "index_growth",
        "period sales_index mom_change_pct yoy_change_pct",
        market_feeds=feeds,
    )
    assert [
        (row[0], *(value and float(value) for value in row[1:])) for row in actual[2:]
    ] == [
        ("2024-01", 4, None, 33.3333),
        ("2024-02", 5, 25, None),
        ("2024-04", 1, None, None),
    ]


def test_audience_includes_tier_threshold_and_falls_back_to_all_customers(run):
    customers = table(
        "customer_id customer_lifetime_value_gbp is_active preferred_category",
        ("a", "149.99", True, "makeup"),
        ("b", "150", None, None),
    )
    contacts = table(
        "campaign_id target_segment",
        ("1", "Gold+"),
        ("2", "active"),
        ("3", "Makeup"),
        ("4", None),
    )
    columns = "campaign_id customer_id is_fallback"
    actual = run(
        "campaign_audience",
        columns,
        crm_customers=customers,
        campaign_contacts=contacts,
    )
    assert actual == [
        ("1", "b", False),
        ("2", "a", False),
        ("3", "a", True),
        ("3", "b", True),
    ]


def test_channel_fees_are_rounded_after_aggregation(run):
    lines = make_retail_extract(
        "invoice_no customer_id country quantity price",
        ("1", "a", "United Kingdom", 1, "2.5"),
        ("1", "a", "United Kingdom", 1, "2.5"),
        ("2", "stranger", None, 2, "0.5"),
        ("3", "a", "France", -1, "9"),
    )
    customers = table("customer_id postcode_area", ("a", "LS6"))
    columns = "channel_key geo_region order_count gross_sales_gbp gross_margin_estimate_gbp channel_fee_gbp"
    assert run(
        "channel_sales_mart", columns, retail_extract=lines, crm_customers=customers
    ) == [
        (1, "Yorkshire", 1, "5.00", "2.26", "0.15"),
        (2, "Unknown", 1, "1.00", "0.45", "0.13"),
    ]


def test_rfm_migration_uses_zero_score_for_new_and_lapsed_customers(run):
    lines = table(
        "customer_id invoice_date net_revenue_gbp",
        ("lapsed", "2023-04-01", 50),
        ("stays", "2024-02-01", 10),
        ("stays", "2024-03-01", 70),
        ("new", "2024-08-01", 20),
    )
    actual = run(
        "rfm_migration",
        "dimension from_score to_score customers monetary_change_gbp",
        invoice_lines=lines,
    )
    assert [row[1:] for row in actual if row[0] == "m"] == [
        (0, 1, 1, "20.00"),
        (1, 5, 1, "70.00"),
        (5, 0, 1, "-50.00"),
    ]


def test_warm_day_requires_strict_majority_of_locations(run):
    feeds = make_weather_feeds(
        ("x", "2024-07-01", 25.0, 9.0, 0.0, 0),
        ("y", "2024-07-01", 15.0, 9.0, 0.0, 0),
        ("x", "2024-07-02", 20.0, 9.0, 0.0, 0),
        ("y", "2024-07-02", None, 9.0, 0.0, 0),
    )
    sales = [
        ("2024-07-01", "sun", 1),
        ("2024-07-02", "sun", 3),
        ("2024-07-01", "bath", 2),
        ("2024-07-03", "sun", 99),
    ]
    lines = table("invoice_date category quantity", *sales)
    columns = "category is_warm units_sold sales_index"
    actual = run(
        "weather_sales_response", columns, invoice_lines=lines, weather_feeds=feeds
    )
    assert actual == [
        ("bath", False, 2, 2),
        ("bath", True, 0, 0),
        ("sun", False, 1, 0.5),
        ("sun", True, 3, 1.5),
    ]


def test_source_freshness_ignores_rows_in_wrong_table(run):
    feeds = table(
        "source landed_at",
        ("holidays", "2024-08-31"),
        ("listings", "2024-08-31"),
        ("trends", "2024-08-31"),
    )
    actual = dict(run("source_freshness", "source_name freshness", market_feeds=feeds))
    assert [name for name, freshness in actual.items() if freshness != "MISSING"] == [
        "trends"
    ]


def test_whole_number_hs_codes_are_normalized_to_integer_strings(run):
    body = "\n".join(
        f'{{"CommodityId": {code}}}'
        for code in ("3.3049e7", "33049000.0", "1e2", "2.5e0", '"1e2"')
    )
    actual = run(
        "ingest_trade_flows",
        "record_no hs_code",
        market_feeds=table("body", (body,), source="trade"),
    )
    assert [code for _, code in actual] == ["33049000", "33049000", "100", "2.5", "1e2"]


def test_week_at_exactly_90_percent_of_regular_price_is_not_a_promotion(run):
    sku_sales = [
        ("01", 10, 2),
        ("02", 10, 2),
        ("03", 10, 2),
        ("04", 10, 2),
        ("08", 9, 4),
        ("15", 8, 10),
        ("22", 5, 20),
    ]
    rows = [("A", f"2024-01-{day}", *rest) for day, *rest in sku_sales]
    rows += [("B", "2024-01-01", 3, 8), ("B", "2024-01-15", 3, 2)]
    lines = table(
        "stock_code invoice_date unit_price_gbp quantity", *rows, category="c"
    )
    columns = "start_week promo_weeks expected_units uplift_ratio markdown_gbp roi rest_of_category_ratio"
    actual = run(
        "promo_effectiveness",
        columns,
        invoice_lines=lines,
        sku_costs=table("sku_id unit_cost_gbp", ("A", 2)),
    )
    assert actual == [("2024-01-15", 2, 12, 2.5, 120, 0.2, 0.25)]


def test_backtest_excludes_sales_on_or_after_snapshot_date(run):
    snapshots = [(date(2024, 1, 6), 8), (date(2024, 1, 13), 20), (date(2024, 1, 20), 0)]
    history = table(
        "snapshot_date stock_on_hand",
        *snapshots,
        sku_id="A",
        lead_time_days=7,
        avg_daily_demand=1,
    )
    lines = table(
        "invoice_date quantity", ("2024-01-06", 3), ("2024-01-13", 1), stock_code="A"
    )
    columns = "snapshot_date risk_band stockout_count brier_score"
    actual = run(
        "stock_risk_backtest",
        columns,
        sku_inventory_history=history,
        invoice_lines=lines,
    )
    assert actual == [("2024-01-06", "Low", 0, 0), ("2024-01-13", "High", 1, 0)]
