"""Growth rates and normalization for market time series. Window partitions have one row per month or week."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, isnotnull, lit

from shelfmark.functions.dates import month_index, parse_date
from shelfmark.functions.numbers import parse_number, rounded_ratio
from shelfmark.operators.grouping import last_per_key


def parse_period_start(period_column: str) -> Column:
    """Return the first day of a ``yyyy-MM`` period, or null for any other format."""
    return parse_date(concat(period_column, lit("-01")))


def compute_growth_rates(observations_df: DataFrame) -> DataFrame:
    """Return the latest valid index value per series and month, with month-over-month and year-over-year change.

    Offsets are in calendar months rather than rows, so a missing month yields null instead of shifting the comparison.
    """
    valid_df = observations_df.select(
        "source",
        col("dimensions_series_label").alias("series"),
        col("dimensions_time_id").alias("period"),
        parse_number("observation", "decimal(18,4)").alias("sales_index"),
        "landed_at",
        "file_id",
        "observation_no",
    ).filter(
        isnotnull("series")
        & isnotnull("sales_index")
        & parse_period_start("period").isNotNull()
    )
    latest_df = last_per_key(
        valid_df,
        ["source", "series", "period"],
        ["landed_at", "file_id", "observation_no"],
    )
    series_window = Window.partitionBy("source", "series").orderBy("month_no")

    def pct_change(lag_months: int) -> Column:
        prior_value = F.max("sales_index").over(
            series_window.rangeBetween(-lag_months, -lag_months)
        )
        return rounded_ratio(
            100 * (col("sales_index") - prior_value), prior_value, 4
        ).try_cast("decimal(18,4)")

    return latest_df.withColumn(
        "month_no", month_index(parse_period_start("period"))
    ).select(
        "source",
        "series",
        "period",
        "sales_index",
        pct_change(1).alias("mom_change_pct"),
        pct_change(12).alias("yoy_change_pct"),
    )


def normalize_search_interest(trends_df: DataFrame) -> DataFrame:
    """Min-max scale each keyword's search interest to 0-100. A constant series is set to 50."""
    keyword_window = Window.partitionBy("keyword")
    min_interest = F.min("relative_interest").over(keyword_window)
    max_interest = F.max("relative_interest").over(keyword_window)
    scaled = rounded_ratio(
        100 * (col("relative_interest") - min_interest), max_interest - min_interest, 1
    )
    return trends_df.withColumn(
        "scaled_interest", coalesce(scaled, lit(Decimal(50))).cast("decimal(12,1)")
    )
