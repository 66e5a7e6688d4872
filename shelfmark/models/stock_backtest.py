"""Backtest of predicted stockout probabilities against observed stockouts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    desc,
    expr,
    isnotnull,
    lit,
    when,
)

from shelfmark.features.inventory import with_stockout_probability
from shelfmark.functions.columns import bucketize
from shelfmark.functions.dates import day_of
from shelfmark.functions.numbers import squared
from shelfmark.operators.grouping import last_per_key

# Exclusive upper bound on the stockout probability for each risk band.
RISK_BAND_THRESHOLDS = {"Low": 0.4, "Medium": 0.7}
HIGHEST_RISK_BAND = "High"


def build_backtest_cases(
    history: DataFrame, sales: DataFrame, run_date: date
) -> DataFrame:
    """Return each eligible stock snapshot with its ``stockout_probability`` and binary ``outcome``.

    A snapshot is eligible if the SKU was in stock, its lead time ended before ``run_date``, and another
    snapshot exists within that lead time. To avoid leakage, the probability uses only sales before the snapshot date.
    """
    snapshots = last_per_key(
        history.filter(isnotnull("stock_on_hand")),
        ["stock_code", "snapshot_date"],
        ["ingested_at", "history_id"],
    )
    future_window = (
        Window.partitionBy("stock_code")
        .orderBy(desc("snapshot_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    snapshot_date = col("snapshot_date")
    lead_time = col("lead_time_days")
    days_to_next = datediff(F.min(snapshot_date).over(future_window), snapshot_date)
    days_to_stockout = datediff(
        F.min(when(col("stock_on_hand") <= 0, snapshot_date)).over(future_window),
        snapshot_date,
    )
    return (
        _with_cumulative_sales(snapshots, sales)
        .withColumns(
            {
                "days_to_next": days_to_next,
                "outcome": when(days_to_stockout <= lead_time, 1).otherwise(0),
            }
        )
        .filter((col("stock_on_hand") > 0) & (col("days_to_next") <= lead_time))
        .filter(lead_time < datediff(lit(run_date), snapshot_date))
        .transform(with_stockout_probability)
        .select("stock_code", "snapshot_date", "stockout_probability", "outcome")
    )


def compute_calibration(cases: DataFrame) -> DataFrame:
    """Compare predicted probabilities with observed outcomes per snapshot date and risk band."""
    risk_band = bucketize(
        "stockout_probability", RISK_BAND_THRESHOLDS, HIGHEST_RISK_BAND
    ).alias("risk_band")
    return cases.groupBy("snapshot_date", risk_band).agg(
        count("*").alias("case_count"),
        F.sum("outcome").alias("stockout_count"),
        avg("stockout_probability").alias("mean_probability"),
        avg("outcome").alias("stockout_rate"),
        expr("avg(pow(stockout_probability - outcome, 2)) AS brier_score"),
    )


def _with_cumulative_sales(snapshots: DataFrame, sales: DataFrame) -> DataFrame:
    """Add running sales totals by unioning snapshots with daily sales, so the window has at most two rows per SKU and day."""
    available_date = date_add(day_of("invoice_date"), 1).alias("snapshot_date")
    aggregations = {
        "units_sold": F.sum("quantity"),
        "sold_lines": count("*"),
        "sold_squares": F.sum(squared("quantity")),
    }
    daily_sales = (
        sales.filter(
            "stock_code IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0"
        )
        .groupBy("stock_code", available_date)
        .agg(*[agg_expr.alias(name) for name, agg_expr in aggregations.items()])
    )
    cumulative_window = Window.partitionBy("stock_code").orderBy("snapshot_date")
    return (
        snapshots.unionByName(daily_sales, allowMissingColumns=True)
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in aggregations}
        )
        .filter(isnotnull("stock_on_hand"))
    )
