"""Product reports: forecast outlook, watchlists, the risk matrix and the scorecard."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    lit,
    min_by,
    row_number,
    when,
)

from shelfmark.functions.numbers import snap_to_zero
from shelfmark.models.inventory_risk import LOW_COVER_DAYS
from shelfmark.models.trends import TREND_LABELS
from shelfmark.operators.grouping import with_totals
from shelfmark.sources.tables import create_literal_table

WATCHLIST_SIZE = 50

# Forecast values within this tolerance of the maximum are ties, broken by earliest date.
TIE_TOLERANCE = 1e-6


def summarize_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Summarize each SKU's forecast: mean, peak, mean interval width and largest week-over-week change."""
    sku_window = Window.partitionBy("stock_code").orderBy("forecast_date")
    unbounded_window = sku_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    units = col("forecast_units")

    def is_close_to_max(value: Column) -> Column:
        return F.max(value).over(unbounded_window) - value <= TIE_TOLERANCE

    return (
        forecasts_df.withColumn(
            "move",
            snap_to_zero(coalesce(units - lag(units).over(sku_window), lit(0.0))),
        )
        .withColumns(
            {
                "peak_date": when(is_close_to_max(units), col("forecast_date")),
                "move_date": when(is_close_to_max(F.abs("move")), col("forecast_date")),
            }
        )
        .groupBy("stock_code")
        .agg(
            snap_to_zero(avg(units)).alias("mean_forecast"),
            F.max(units).alias("peak_forecast"),
            F.min("peak_date").alias("peak_date"),
            expr("avg(forecast_upper - forecast_lower) AS mean_band_width"),
            min_by("move", "move_date").alias("largest_move"),
            F.min("move_date").alias("largest_move_date"),
        )
    )


def build_scorecard(
    risk_df: DataFrame, forecasts_df: DataFrame, metrics_df: DataFrame
) -> DataFrame:
    """Return one row per stocked SKU with its forecast, ABC/XYZ classes, risk scores and reorder recommendation."""
    forecast_series_df = forecasts_df.groupBy("stock_code", "method_used").agg(
        F.min("forecast_date").alias("first_forecast_date"),
        expr(
            "sort_array(collect_list(struct(forecast_date, forecast_units))).forecast_units AS forecast_units"
        ),
    )
    return (
        risk_df.join(forecast_series_df, "stock_code", "left")
        .join(metrics_df.select("stock_code", "validation_mape"), "stock_code", "left")
        .select(
            "stock_code",
            "first_forecast_date",
            "forecast_units",
            "method_used",
            "validation_mape",
            "abc_class",
            "xyz_class",
            "days_cover",
            "stockout_risk_score",
            "dead_stock_score",
            "reorder_quantity_suggestion",
            "reorder_recommended",
        )
    )


def get_top_stockout_risks(
    risk_df: DataFrame, top_n: int = WATCHLIST_SIZE
) -> DataFrame:
    """Return the SKUs with the highest stockout risk, along with inventory metrics across all SKUs."""
    top_skus_df = _rank_top_n(
        risk_df, [desc("stockout_risk_score"), asc("stock_code")], top_n, "risk_rank"
    ).select(
        "risk_rank",
        "stock_code",
        "abc_class",
        "xyz_class",
        "days_cover",
        "stockout_risk_score",
        "dead_stock_score",
        "reorder_recommended",
        "reorder_quantity_suggestion",
    )
    totals_df = risk_df.agg(
        count("*").alias("sku_count"),
        count_if("reorder_recommended").alias("reorder_count"),
        count_if(col("days_cover") < LOW_COVER_DAYS).alias("low_cover_count"),
        avg("days_cover").alias("mean_days_cover"),
    )
    return with_totals(top_skus_df, totals_df)


def summarize_risk_by_class(risk_df: DataFrame) -> DataFrame:
    """Return the SKU count and mean stockout risk for each of the nine ABC/XYZ class combinations."""
    class_pairs = [(abc, xyz) for abc in "ABC" for xyz in "XYZ"]
    class_grid_df = create_literal_table(
        risk_df.sparkSession, class_pairs, "abc_class string, xyz_class string"
    )
    class_stats_df = risk_df.groupBy(*class_grid_df.columns).agg(
        count("*").alias("sku_count"),
        expr("avg(coalesce(stockout_probability, 0)) AS mean_stockout_probability"),
        avg("stockout_risk_score").alias("mean_stockout_risk"),
    )
    return class_grid_df.join(class_stats_df, class_grid_df.columns, "left").fillna(0)


def get_top_trends(trends_df: DataFrame, top_n: int = WATCHLIST_SIZE) -> DataFrame:
    """Return the SKUs with the fastest-growing demand, along with trend counts across all SKUs."""
    sort_keys = [
        F.round(name, 9).desc_nulls_last()
        for name in ("relative_trend_slope", "z_score_recent_sales")
    ]
    top_skus_df = _rank_top_n(
        trends_df, [*sort_keys, asc("stock_code")], top_n, "trend_rank"
    ).select(
        "trend_rank",
        "stock_code",
        "category_l1",
        "relative_trend_slope",
        "z_score_recent_sales",
        "trend_label",
    )
    totals_df = trends_df.agg(
        *[
            count_if(col("trend_label") == label).alias(f"{label}_count")
            for label in TREND_LABELS
        ],
        count_if("is_spike").alias("spike_count"),
    )
    return with_totals(top_skus_df, totals_df)


def _rank_top_n(
    df: DataFrame, sort_keys: Sequence[Column], top_n: int, rank_col: str
) -> DataFrame:
    """Rank the top rows, applying the limit first so the unpartitioned window sees only ``top_n`` rows."""
    return (
        df.orderBy(*sort_keys)
        .limit(top_n)
        .withColumn(rank_col, row_number().over(Window.orderBy(*sort_keys)))
    )
