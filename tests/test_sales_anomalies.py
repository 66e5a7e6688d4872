"""Tests for daily outlet features and sales anomaly detection."""

from datetime import date, timedelta

import numpy as np
import pandas as pd

from shelfmark.models.queries import sales_anomalies
from shelfmark.models.sales_anomalies import (
    ANOMALY_FEATURES,
    outlet_days,
    with_anomalies,
)
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_column,
    get_expected_rows,
    records,
    sales,
)


def test_features_scores_and_alerts(spark, sample_dir, tmp_path):
    scored_df = sales_anomalies(spark, sample_dir, str(tmp_path))
    assert_same_rows(
        records(scored_df.drop("anomaly_score", "is_anomaly")),
        get_expected_rows("outlet_days", sample_dir),
    )
    rows = records(scored_df)
    scores = np.array([row["anomaly_score"] for row in rows])
    assert [row["is_anomaly"] for row in rows] == list(
        scores > np.percentile(scores, 98)
    )
    path_lengths = brute_force.isolation_path_lengths(
        np.array([[row[name] for name in ANOMALY_FEATURES] for row in rows])
    )
    assert pd.Series(scores).rank().corr(pd.Series(-path_lengths).rank()) >= 0.9

    assert_same_rows(records(sales_anomalies(spark, sample_dir, str(tmp_path))), rows)
    alerts_df = spark.read.parquet(str(tmp_path / "alerts" / "sales_anomalies"))
    assert_same_rows(records(alerts_df), [row for row in rows if row["is_anomaly"]])


def test_handles_edge_case_and_empty_tables(spark, awkward_dir, empty_dir):
    features_df = sales_anomalies(spark, awkward_dir).drop(
        "anomaly_score", "is_anomaly"
    )
    assert_same_rows(
        records(features_df), get_expected_rows("outlet_days", awkward_dir)
    )
    assert sales_anomalies(spark, empty_dir).count() == 0


def test_flags_revenue_spike_and_outage(spark):
    days = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(400)]
    revenue_by_day = {day: 100 + day.day % 5 for day in days if day != days[100]} | {
        days[300]: 9_000
    }
    rows = [(str(day), "web", "UK", revenue) for day, revenue in revenue_by_day.items()]
    scored_df = with_anomalies(
        outlet_days(sales(spark, "invoice_date channel country net_revenue_gbp", rows))
    )
    assert {days[100], days[300]} <= set(
        collect_column(scored_df.where("is_anomaly"), "sale_date")
    )
