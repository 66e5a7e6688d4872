"""Trend detection: which SKUs and categories are gaining or losing demand."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    isnotnull,
    least,
    lit,
    row_number,
    signum,
    sqrt,
    when,
)

from shelfmark.features import demand
from shelfmark.functions.columns import case_when, is_true
from shelfmark.functions.numbers import Moments, snap_to_zero, safe_divide, squared
from shelfmark.model_names import TRENDS
from shelfmark.models.artifacts import ModelArtifactStore
from shelfmark.operators.concurrency import run_concurrently
from shelfmark.operators.grouping import mode_per_key
from shelfmark.sources.sinks import WriteResult

RECENT_WEEKS = 4

# Slope thresholds for each label, expressed as weekly growth relative to mean demand.
ACCELERATING_SLOPE = 0.02
GROWING_SLOPE = 0.01
DECLINING_SLOPE = -0.01

# Recent sales at least this many standard deviations above the SKU's mean count as a spike.
SPIKE_Z_THRESHOLD = Fraction(3, 2)

TREND_LABELS = ("accelerating", "growing", "stable", "declining")


@dataclass(frozen=True)
class SavedTrends:
    """Write results for the tables written by ``save``."""

    skus: WriteResult
    categories: WriteResult


def detect_sku_trends(weeks: DataFrame) -> DataFrame:
    """Label each SKU's trend from its latest slope and the z-score of its recent sales.

    ``weeks`` is the stored or materialized output of ``demand.compute_weekly_totals_with_category``.
    """
    latest_week = (
        _with_sales_history(demand.filter_dated_weeks(weeks).drop("category_l1"))
        .filter(col("age") <= demand.WEEKS_PER_QUARTER)
        .transform(demand.with_trend_slope)
        .transform(demand.with_rolling_demand)
        .filter("age = 1")
    )
    count = col("selling_weeks")
    total_units = col("all_units")
    baseline = Moments(count, total_units, col("all_squares"))
    recent_count = least(count, lit(RECENT_WEEKS))
    # The squared z-score is a ratio of integers, so the spike test is exact.
    scaled_diff = count * col("recent_units") - recent_count * total_units
    z_sq_numerator = squared(scaled_diff) * (count - 1)
    z_sq_denominator = baseline.spread() * count * recent_count * recent_count
    is_spike = (scaled_diff > 0) & (
        z_sq_numerator * SPIKE_Z_THRESHOLD.denominator**2
        >= z_sq_denominator * SPIKE_Z_THRESHOLD.numerator**2
    )

    slope = col("relative_trend_slope")
    label_rules = [
        ((slope >= ACCELERATING_SLOPE) & col("is_spike"), "accelerating"),
        (slope >= GROWING_SLOPE, "growing"),
        (slope <= DECLINING_SLOPE, "declining"),
    ]
    return (
        latest_week.join(
            mode_per_key(
                demand.filter_weeks_with_sales(weeks), ["stock_code"], ["category_l1"]
            ),
            "stock_code",
            "left",
        )
        .withColumn("is_spike", is_true(is_spike))
        .select(
            "stock_code",
            "week_start",
            "quantity",
            "trend_slope",
            "relative_trend_slope",
            "rolling_28d_units",
            "rolling_28d_cv",
            safe_divide("recent_units", recent_count).alias("recent_4w_avg"),
            baseline.mean().alias("baseline_mean"),
            when(count == 1, 0.0).otherwise(baseline.std()).alias("baseline_std"),
            "category_l1",
            coalesce(
                signum(scaled_diff)
                * sqrt(safe_divide(z_sq_numerator, z_sq_denominator)),
                lit(0.0),
            ).alias("z_score_recent_sales"),
            case_when(label_rules, "stable").alias("trend_label"),
            "is_spike",
        )
    )


def by_category(sku_trends: DataFrame) -> DataFrame:
    """Average the SKU trends per category, weighting SKUs equally regardless of sales volume."""
    slope = col("avg_relative_trend_slope")
    label = case_when(
        [(slope >= ACCELERATING_SLOPE, "hot"), (slope <= DECLINING_SLOPE, "cooling")],
        "steady",
    )
    return (
        sku_trends.filter(isnotnull("category_l1"))
        .groupBy("category_l1")
        .agg(
            F.count("*").alias("sku_count"),
            snap_to_zero(avg("relative_trend_slope")).alias("avg_relative_trend_slope"),
            snap_to_zero(avg("z_score_recent_sales")).alias("avg_recent_sales_z"),
        )
        .withColumn("category_label", label)
    )


def summary(sku_trends: DataFrame) -> DataFrame:
    """Return a one-row summary with the total, accelerating and declining SKU counts."""
    return sku_trends.selectExpr(
        f"'{TRENDS}' AS model_name",
        "count(*) AS entity_count",
        "count_if(trend_label = 'accelerating') AS accelerating_count",
        "count_if(trend_label = 'declining') AS declining_count",
    )


def save(sku_trends: DataFrame, output_dir: str) -> SavedTrends:
    """Write the SKU trends, then the category trends and summary derived from them."""
    store = ModelArtifactStore(sku_trends.sparkSession, output_dir, TRENDS)
    sku_result = store.save_table("sku_trends", sku_trends)
    category_result, _ = run_concurrently(
        sku_trends.sparkSession,
        lambda: store.save_table("category_trends", by_category(sku_result.read())),
        lambda: store.save_summary(summary(sku_result.read())),
    )
    return SavedTrends(sku_result, category_result)


def _with_sales_history(weeks: DataFrame) -> DataFrame:
    """Add each week's recency rank as ``age`` (1 is the latest) and per-SKU totals over weeks with sales."""
    recency_window = Window.partitionBy("stock_code").orderBy(desc("week_start"))
    full_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    recent_units = when(col("selling_age") <= RECENT_WEEKS, col("units_sold"))
    return weeks.withColumns(
        {
            "age": row_number().over(recency_window),
            "selling_age": F.count("units_sold").over(recency_window),
        }
    ).withColumns(
        {
            "selling_weeks": F.count("units_sold").over(full_window),
            "all_units": F.sum("units_sold").over(full_window),
            "all_squares": F.sum(squared("units_sold")).over(full_window),
            "recent_units": F.sum(recent_units).over(full_window),
        }
    )
