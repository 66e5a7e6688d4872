"""End-to-end tests for the refresh jobs and the CLI."""

import json
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from shelfmark import catalog, cli
from shelfmark.models import trends
from shelfmark.monitoring.baselines import BaselineStore
from shelfmark.monitoring.queries import drift_since_training
from shelfmark.monitoring.run_log import read_run_logs
from shelfmark.plans.refresh import extract_model_refresh, refresh
from shelfmark.reports.queries import model_summaries
from shelfmark.sources.inputs import REQUIRED_COLUMNS, STANDARD_COLUMN_NAMES
from tests.awkward import write_tables
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    make_df,
    collect_by_key,
    records,
)

STORED_OUTPUTS = {
    "product_feature_store": "features/product_feature_store",
    "customer_feature_store": "features/customer_feature_store",
    "demand_forecast": "models/demand_forecast/forecasts",
    "forecast_backtest": "models/demand_forecast/metrics",
    "customer_segments": "models/customer_segmentation/assignments",
    "churn_scores": "models/churn_prediction/scores",
    "inventory_risk_scores": "models/inventory_scoring/scores",
    "sku_trends": "models/trend_detection/sku_trends",
    "category_trends": "models/trend_detection/category_trends",
}


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("refresh")


@pytest.fixture(scope="module")
def outputs(spark, awkward_dir, output_dir):
    """Run the daily and weekly refreshes after a daily run that failed midway, and return the result rows."""

    def raise_disk_full(*_args):
        raise RuntimeError("disk full")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="disk full"
    ):
        patch.setattr(trends, "by_category", raise_disk_full)
        refresh(spark, awkward_dir, "daily", str(output_dir))
    return records(refresh(spark, awkward_dir, "both", str(output_dir)))


def test_rerun_overwrites_partial_outputs_without_duplicates(
    spark, awkward_dir, output_dir, outputs
):
    assert_same_rows(outputs, get_expected_rows("weekly_refresh", awkward_dir))
    row_counts = {row["output_name"]: row["row_count"] for row in outputs}
    for name, path in STORED_OUTPUTS.items():
        assert spark.read.parquet(str(output_dir / path)).count() == row_counts[name]
    assert (
        json.loads((output_dir / "weekly_summary.json").read_text())["row_counts"]
        == row_counts
    )
    assert (
        BaselineStore(spark, str(output_dir)).load("churn_prediction").count()
        == row_counts["customer_feature_store"]
    )


def test_every_run_is_logged_with_its_status(spark, output_dir, outputs):
    run_logs_df = read_run_logs(spark, str(output_dir)).orderBy("started_at")
    assert [
        tuple(row)
        for row in run_logs_df.select(
            "job_name", "status", "steps_failed", "error_message"
        ).collect()
    ] == [
        ("daily", "failed", ["trends"], "disk full"),
        ("daily", "completed", [], None),
        ("weekly", "completed", [], None),
    ]


def test_model_summaries_match_stored_summaries(
    spark, awkward_dir, output_dir, outputs
):
    summaries = collect_by_key(model_summaries(spark, awkward_dir), "model_name")
    assert summaries.keys() == {path.name for path in (output_dir / "models").iterdir()}
    for name, summary in summaries.items():
        stored_summary = json.loads(
            (output_dir / "models" / name / "summary.json").read_text()
        )
        stored_summary.setdefault("entity_count", stored_summary.get("customer_count"))
        assert_same_rows(
            [summary], [{field: stored_summary.get(field) for field in summary}]
        )


def test_no_drift_detected_immediately_after_weekly_refresh(spark, output_dir, outputs):
    drift_results = records(drift_since_training(spark, str(output_dir)))
    assert len(drift_results) == 23 + 27
    assert {(row["drift_score"], row["drift_detected"]) for row in drift_results} == {
        (0, False)
    }


def test_refresh_accepts_standard_column_names_and_records_run_date(
    spark, awkward_dir, tmp_path
):
    for name in REQUIRED_COLUMNS:
        table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        renamed = table.rename_columns(
            [STANDARD_COLUMN_NAMES.get(column, column) for column in table.column_names]
        )
        pq.write_table(renamed, tmp_path / f"{name}.parquet")
    out = tmp_path / "out"
    cli.main(
        [
            "run",
            "daily_refresh",
            f"--data-dir={tmp_path}",
            f"--output-dir={out}",
            "--run-date=2024-09-03",
        ]
    )

    assert (
        json.loads((out / "daily_summary.json").read_text())["run_date"] == "2024-09-03"
    )
    for name in ("product_feature_store", "customer_feature_store", "category_trends"):
        assert_same_rows(
            records(spark.read.parquet(str(out / STORED_OUTPUTS[name]))),
            get_expected_rows(name, awkward_dir),
        )
    expected = get_expected_rows("quality_standard_suite", awkward_dir)
    assert_same_rows(
        records(
            spark.read.json(str(out / "quality/standard/results")).select(*expected[0])
        ),
        expected,
    )


def test_missing_required_table_or_column_raises(spark):
    input_tables = {
        "invoice_lines": make_df(spark, "invoice_lines", []).drop("quantity")
    }
    with pytest.raises(ValueError, match="sku_inventory"):
        refresh(spark, input_tables, "daily")
    with pytest.raises(ValueError, match="quantity"):
        refresh(
            spark,
            input_tables | {"sku_inventory": make_df(spark, "sku_inventory", [])},
            "daily",
        )


def test_extract_only_refresh_derives_discount_from_prices_and_churn_from_recency(
    spark, sample_dir, tmp_path
):
    lines, prices_by_sku = [], defaultdict(list)
    for row in get_expected_rows("ingest_retail_extract", sample_dir):
        price = row["price"].quantize(Decimal("0.01"), ROUND_HALF_UP)
        derived = {
            "unit_price_gbp": price,
            "net_revenue_gbp": price * row["quantity"],
            "line_no": row["row_id"],
        }
        lines.append(
            {
                name: row[name]
                for name in ("invoice_no", "stock_code", "quantity", "invoice_date")
            }
            | derived
        )
        lines[-1]["customer_id"] = row["customer_id"] or None
        prices_by_sku[row["stock_code"]].append(price)
    data_dir = write_tables(tmp_path, {"invoice_lines": lines})
    products, customers, skus = (
        get_expected_rows(name, data_dir)
        for name in ("product_features", "customer_rfm", "sku_trends")
    )

    def compute_avg_discount_pct(prices):
        median = statistics.median(prices)
        return statistics.mean(
            [100 * (1 - price / median) for price in prices if 10 * price < 9 * median]
            or [0]
        )

    expected = {
        "total_revenue_12m": [row["total_revenue_12m"] for row in products],
        "avg_discount_pct": [
            compute_avg_discount_pct(prices_by_sku[row["stock_code"]])
            for row in products
        ],
        "monetary_value": [row["monetary_value"] for row in customers],
        "frequency": [row["frequency"] for row in customers],
        "churned": [row["recency_days"] > 180 for row in customers],
        "rolling_28d_units": [row["rolling_28d_units"] for row in skus],
    }
    totals = collect_by_key(extract_model_refresh(spark, sample_dir), "column_name")
    assert totals.keys() == {*expected, "forecast_units", "reorder_quantity_suggestion"}
    for name, values in expected.items():
        assert totals[name]["row_count"] == len(values)
        assert totals[name]["control_total"] == pytest.approx(float(sum(values)))


def test_cli_reports_source_freshness(spark, tmp_path, capsys):
    (tmp_path / "just landed").touch()
    cli.main(
        [
            "freshness",
            "--source",
            "here",
            str(tmp_path),
            "1",
            "--source",
            "gone",
            str(tmp_path / "gone"),
            "1",
        ]
    )
    stdout = capsys.readouterr().out
    assert stdout.count("|FRESH") == stdout.count("|MISSING") == 1


def test_unknown_schedule_raises(spark, tiny_dir):
    with pytest.raises(ValueError, match="hourly"):
        refresh(spark, tiny_dir, "hourly")


def test_cli_lists_all_jobs_with_descriptions(capsys):
    cli.main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        listed_jobs.keys()
        == catalog.discover_jobs().keys()
        >= {"weekly_refresh", "customer_rfm", "bronze_load"}
    )


def test_cli_runs_job_for_run_date_and_writes_result(spark, tiny_dir, tmp_path, capsys):
    dir_args = ["--data-dir", tiny_dir, "--output-dir", str(tmp_path)]
    cli.main(["run", "source_freshness", *dir_args, "--run-date", "2030-01-01"])
    assert capsys.readouterr().out.count("STALE") == 7
    assert (
        spark.read.parquet(str(tmp_path / "results" / "source_freshness")).count() == 7
    )
