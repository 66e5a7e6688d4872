"""Tests for drift detection on known cases, baseline storage and the run log."""

from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest

from shelfmark.monitoring import drift, runs
from shelfmark.monitoring.baselines import BaselineStore
from shelfmark.monitoring.queries import product_feature_drift
from shelfmark.monitoring.run_log import RunLog, read_run_logs
from shelfmark.reports.diagnostics import compute_histogram
from tests import brute_force
from tests.support import (
    SQL_STATEMENTS,
    collect_column,
    make_df,
    collect_by_key,
    records,
    run_sql,
)


def run_drift_test(spark, drift_fn, data_type, baseline, current):
    dfs = [
        make_df(spark, f"x {data_type}", [(value,) for value in values])
        for values in (baseline, current)
    ]
    return records(drift_fn(*dfs, ["x", "absent"]))


def test_values_outside_baseline_range_are_not_binned(spark):
    [result] = run_drift_test(
        spark, drift.numeric_drift, "int", range(1, 11), range(101, 111)
    )
    assert (result["ks_statistic"], result["psi"], result["drift_detected"]) == (
        1,
        13.815498,
        True,
    )


@pytest.mark.parametrize(
    ("baseline", "current"),
    [([1, 2, 3], [3, 2, 1]), ([1, 2], [None]), ([], [1]), ([4, 4], [4])],
)
def test_identical_distributions_or_empty_samples_show_no_drift(
    spark, baseline, current
):
    [result] = run_drift_test(spark, drift.numeric_drift, "int", baseline, current)
    assert (result["drift_score"], result["p_value"], result["drift_detected"]) == (
        0,
        1,
        False,
    )


def test_continuity_correction_is_applied_for_two_categories(spark):
    [result] = run_drift_test(
        spark,
        drift.categorical_drift,
        "string",
        "a" * 10 + "b" * 20,
        "a" * 20 + "b" * 10,
    )
    assert (result["drift_score"], result["p_value"], result["drift_detected"]) == (
        5.4,
        0.020137,
        True,
    )


def test_single_category_shows_no_drift_and_empty_sample_is_skipped(spark):
    [result] = run_drift_test(spark, drift.categorical_drift, "string", "aa", "aaa")
    assert (result["drift_score"], result["p_value"]) == (0, 1)
    assert run_drift_test(spark, drift.categorical_drift, "string", "ab", [None]) == []


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_product_feature_drift_matches_reference_statistics(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    features_sql = SQL_STATEMENTS["product_feature_store"]
    baseline_cte = "WITH invoice_lines AS (SELECT * FROM invoice_lines WHERE invoice_date < TIMESTAMP '2024-06-01')"
    snapshots = [
        run_sql(sql, data_dir).to_pandas()
        for sql in (f"{baseline_cte} SELECT * FROM ({features_sql})", features_sql)
    ]
    actual = collect_by_key(product_feature_drift(spark, data_dir), "feature_name")
    assert len(actual) == 19

    for name in (
        "total_units_sold_12m",
        "total_revenue_12m",
        "n_orders_12m",
        "peak_month",
        "is_seasonal",
    ):
        score = max(
            brute_force.compute_ks_and_psi(
                *[pdf[name].dropna().astype(float) for pdf in snapshots]
            )
        )
        assert (actual[name]["method"], actual[name]["drift_score"]) == (
            "ks_test",
            pytest.approx(score, abs=1e-6),
        )
    for name in ("category_l1", "brand", "price_band"):
        observed = (
            pd.DataFrame([pdf[name].value_counts() for pdf in snapshots])
            .fillna(0)
            .to_numpy()
        )
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        statistic = pytest.approx(
            ((observed - expected) ** 2 / expected).sum(), abs=1e-4
        )
        assert (actual[name]["method"], actual[name]["drift_score"]) == (
            "chi_squared",
            statistic,
        )


def test_baseline_store_loads_by_name_and_returns_none_if_missing(spark, tmp_path):
    store = BaselineStore(spark, str(tmp_path))
    df = make_df(
        spark,
        "customer_id string, flag boolean, day date",
        [("a", True, "2024-01-02"), ("b", None, None)],
    )
    profile = collect_by_key(store.save("model", df).read(), "column_name")
    assert (profile["flag"]["mean_value"], profile["flag"]["null_count"]) == (1, 1)
    assert profile["day"]["top_value"] == "2024-01-02"
    assert records(store.load("model").orderBy("customer_id")) == records(df)
    assert store.load("other") is None


def test_histogram_puts_constant_values_in_first_bin(spark):
    assert collect_column(
        compute_histogram(spark.range(4).selectExpr("7 AS x"), "x", bins=3),
        "count",
        "bin_no",
    ) == [4, 0, 0]


def test_run_logs_support_run_summary_and_job_health(spark, tmp_path):
    with RunLog(spark, str(tmp_path), "daily") as log, log.step("load") as step:
        step.row_count = 5
    with pytest.raises(ValueError), RunLog(
        spark, str(tmp_path), "daily"
    ) as log, log.step("train"):
        raise ValueError("no rows")

    logs_df = read_run_logs(spark, str(tmp_path))
    recent_df = (
        runs.summarize_recent_runs(logs_df)
        .orderBy("run_rank")
        .select("status", "steps_failed", "rows_processed_total")
    )
    assert [tuple(row) for row in recent_df.collect()] == [
        ("failed", 1, 0),
        ("completed", 0, 5),
    ]
    health_df = runs.compute_job_health(logs_df, datetime.now(UTC).replace(tzinfo=None))
    assert collect_column(runs.filter_stale_jobs(health_df), "job_name") == [
        "bronze",
        "weekly",
    ]
