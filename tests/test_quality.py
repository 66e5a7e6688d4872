"""Tests for data quality checks with boundary values, missing columns and missing tables."""

import json
import os
import shutil
from datetime import UTC, datetime

import pytest

from shelfmark.quality import checks, freshness, suites
from shelfmark.quality.queries import (
    input_table_registry,
    quality_full_suite,
    quality_standard_suite,
    quality_value_rules,
)
from tests.support import collect_column, make_df, collect_by_key, records

NOW = datetime(2024, 9, 1)


def evaluate_check(spark, data_type, values, check):
    result = checks.run_checks(
        "table",
        make_df(spark, f"x {data_type}", [(value,) for value in values]),
        [check],
    ).first()
    return result.status, result.rows_failed


@pytest.mark.parametrize(
    ("data_type", "values", "check", "wanted"),
    [
        ("int", [1, 2], checks.row_count(2, 2), ("PASS", 0)),
        ("int", [], checks.row_count(1, 2), ("FAIL", 1)),
        ("string", ["", None, None], checks.nulls("x", "absent"), ("FAIL", 3)),
        (
            "string",
            [None, None, "a", "A"],
            checks.duplicates("x", "absent"),
            ("FAIL", 1),
        ),
        ("string", ["a", "a"], checks.duplicates("absent"), ("WARN", 0)),
        (
            "string",
            ["0.01", "500"] * 50 + ["free"],
            checks.price_sanity("x"),
            ("WARN", 1),
        ),
        ("double", [1.0] * 99 + [float("nan")], checks.price_sanity("x"), ("FAIL", 1)),
        ("string", ["12345678"] * 20 + [None], checks.gtin_format("x"), ("WARN", 1)),
        (
            "string",
            ["1234567890123"] * 19 + ["12345678 "],
            checks.gtin_format("x"),
            ("FAIL", 1),
        ),
        ("int", [0, 1] * 500 + [2], checks.value_range("x", 0, 1), ("FAIL", 1)),
        ("int", [5], checks.value_range("absent", 0, 1), ("WARN", 0)),
        (
            "timestamp_ntz",
            ["2024-01-01", "2024-01-08 23:59:59"],
            checks.date_continuity("x"),
            ("PASS", 0),
        ),
        (
            "string",
            ["2024-01-01", "junk", "2024-01-09"],
            checks.date_continuity("x"),
            ("WARN", 1),
        ),
        (
            "date",
            ["2024-01-01", "2024-01-01", None],
            checks.date_continuity("x"),
            ("WARN", 0),
        ),
        (
            "timestamp_ntz",
            ["2024-08-31", None],
            checks.freshness("x", 24, NOW),
            ("PASS", 0),
        ),
        (
            "timestamp_ntz",
            ["2024-08-30 12:00"],
            checks.freshness("x", 24, NOW),
            ("WARN", 1),
        ),
        ("timestamp_ntz", [], checks.freshness("x", 24, NOW), ("FAIL", 1)),
    ],
)
def test_check_outcomes(spark, data_type, values, check, wanted):
    assert evaluate_check(spark, data_type, values, check) == wanted


def test_referential_check_fails_null_keys_and_all_rows_if_key_column_is_missing(spark):
    dim_df = make_df(spark, "key int", [(1,), (1,), (None,)])
    assert evaluate_check(
        spark, "int", [1, 2, None], checks.referential("x", dim_df, "key")
    ) == ("FAIL", 2)
    assert evaluate_check(
        spark, "int", [1, 1], checks.referential("x", dim_df, "key")
    ) == ("PASS", 0)
    assert evaluate_check(
        spark, "int", [1, 1], checks.referential("x", dim_df, "absent")
    ) == ("FAIL", 2)


def test_checks_are_inferred_from_schema_and_specified_columns(spark):
    df = make_df(
        spark,
        "id int, price double, load_dt date, end_date date",
        [(1, 2.0, None, None)],
    )
    results_df = checks.run_checks(
        "table", df, suites.infer_checks(df, ["id"], ["id"], "price")
    )
    assert {row["check_name"]: row["column_name"] for row in records(results_df)} == {
        "row_count_anomaly": None,
        "nulls": None,
        "duplicates": None,
        "price_sanity": "price",
        "date_continuity": "load_dt",
    }


def test_report_is_partitioned_by_table_with_details_and_status_counts(
    spark, tiny_dir, tmp_path
):
    statuses = collect_column(
        quality_standard_suite(spark, tiny_dir, str(tmp_path)), "status"
    )
    report_dir = tmp_path / "quality" / "standard"
    lines = "".join(
        path.read_text()
        for path in report_dir.glob("results/table_name=crm_customers/part-*")
    ).splitlines()
    [null_check] = [
        result for result in map(json.loads, lines) if result["check_name"] == "nulls"
    ]
    assert (
        null_check["details"]["loyalty_tier"]
        == null_check["details"]["customer_lifetime_value_gbp"]
        != "0"
    )
    assert null_check["message"] and null_check["checked_at"]
    status_counts = {
        status: statuses.count(status) for status in ("PASS", "WARN", "FAIL")
    }
    assert (
        json.loads((report_dir / "summary.json").read_text())
        == {"overall_status": "FAIL"} | status_counts
    )


def test_empty_input_directory_is_reported_without_raising(spark, tmp_path):
    [result] = records(quality_full_suite(spark, str(tmp_path)))
    assert (result["check_name"], result["overall_status"]) == ("no_data", "WARN")
    registry = records(input_table_registry(spark, str(tmp_path)))
    assert [(row["row_count"], row["is_valid"]) for row in registry] == [(0, False)] * 5


def test_corrupt_file_does_not_affect_other_tables(spark, tiny_dir, tmp_path):
    shutil.copy(f"{tiny_dir}/sku_inventory.parquet", tmp_path)
    (tmp_path / "invoice_lines.parquet").mkdir()
    shutil.copy(
        f"{tiny_dir}/invoice_lines.parquet",
        tmp_path / "invoice_lines.parquet" / "a.parquet",
    )
    # Simulate a corrupt Parquet file by writing plain text.
    (tmp_path / "invoice_lines.parquet" / "b.parquet").write_text("corrupt")
    assert collect_column(quality_full_suite(spark, str(tmp_path)), "table_name") == [
        "sku_inventory"
    ]
    assert collect_column(
        input_table_registry(spark, str(tmp_path)).filter("row_count > 0"), "table_name"
    ) == ["sku_inventory"]
    shutil.copy(f"{tiny_dir}/product_feeds.parquet", tmp_path)
    for suite, num_checks, num_sales_checks in (
        (quality_standard_suite, 10, 4),
        (quality_value_rules, 6, 1),
    ):
        results_df = suite(spark, str(tmp_path))
        assert results_df.count() == num_checks
        assert (
            collect_column(results_df.filter("table_name = 'invoice_lines'"), "status")
            == ["FAIL"] * num_sales_checks
        )


def test_stored_registry_includes_source_size(spark, tiny_dir, tmp_path):
    input_table_registry(spark, tiny_dir, str(tmp_path))
    entry = collect_by_key(
        spark.read.json(str(tmp_path / "quality" / "input_registry")), "table_name"
    )["landed_cost"]
    assert entry["size_bytes"] == os.path.getsize(f"{tiny_dir}/sku_costs.parquet")
    assert entry["is_available"] and entry["last_updated"]


def test_source_freshness_uses_latest_file_modification_time(spark, tmp_path):
    for name, day in (("old.json", 1), ("new.json", 31)):
        (tmp_path / name).write_text("{}")
        os.utime(tmp_path / name, (datetime(2024, 8, day, tzinfo=UTC).timestamp(),) * 2)
    paths = {
        "folder": str(tmp_path),
        "file": str(tmp_path / "old.json"),
        "gone": str(tmp_path / "gone"),
    }
    freshness_df = freshness.compute_source_freshness(
        freshness.list_file_deliveries(spark, paths), NOW, dict.fromkeys(paths, 24)
    )
    assert {
        name: (row["age_hours"], row["freshness"])
        for name, row in collect_by_key(freshness_df, "source_name").items()
    } == {
        "folder": (24, "FRESH"),
        "file": (744, "STALE"),
        "gone": (None, "MISSING"),
    }
