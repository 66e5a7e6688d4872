"""Calendar features, seasonality indexes and holiday effects."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    cos,
    count,
    date_add,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    make_date,
    quarter,
    sequence,
    sin,
    struct,
    weekofyear,
    when,
    year,
)

from shelfmark.functions.dates import day_of, season, whole_days_between
from shelfmark.functions.numbers import snap_to_zero, safe_divide, rounded_ratio

FISCAL_START_MONTH = 4

PERIOD_NUMBERS = {"week": weekofyear, "month": F.month, "quarter": quarter}


def cyclical_encoding(name: str, value: Column, cycle_length: int) -> dict[str, Column]:
    """Encode a periodic value as sine and cosine features, so that December is adjacent to January."""
    angle = 2 * math.pi * value / cycle_length
    return {
        f"{name}_sin": snap_to_zero(sin(angle)),
        f"{name}_cos": snap_to_zero(cos(angle)),
    }


def with_calendar_features(
    df: DataFrame, time_column: str = "invoice_date"
) -> DataFrame:
    """Add calendar, fiscal and cyclical features derived from ``time_column``. Flags are 0 or 1."""
    timestamp = col(time_column).cast("timestamp_ntz")
    month = F.month(timestamp)
    week = weekofyear(timestamp)
    weekday = F.weekday(timestamp)
    christmas = make_date(year(timestamp), lit(12), lit(25)).cast("timestamp_ntz")
    fiscal_date = add_months(timestamp, 1 - FISCAL_START_MONTH)
    days_to_christmas = greatest(whole_days_between(timestamp, christmas), lit(0))
    return df.withColumns(
        {
            "year": year(timestamp),
            "month": month,
            "quarter": quarter(timestamp),
            "week_of_year": week,
            "day_of_week": weekday,
            "is_weekend": (weekday >= 5).cast("int"),
            "is_december": (month == 12).cast("int"),
            "is_january": (month == 1).cast("int"),
            "season": season(timestamp),
            "days_to_christmas": when(month >= 11, days_to_christmas).when(
                month < 11, -1
            ),
            "fiscal_year": year(fiscal_date),
            "fiscal_quarter": quarter(fiscal_date),
            **cyclical_encoding("month", month, 12),
            **cyclical_encoding("week", week, 52),
        }
    )


def compute_seasonal_indices(
    df: DataFrame,
    value_column: str = "net_revenue_gbp",
    time_column: str = "invoice_date",
    periods: Sequence[str] = tuple(PERIOD_NUMBERS),
) -> DataFrame:
    """Compute the seasonal index (period mean / overall mean) for each ISO week, month or quarter of the year."""
    if unknown_periods := set(periods) - set(PERIOD_NUMBERS):
        raise ValueError(
            f"Unknown periods {sorted(unknown_periods)}; expected any of {list(PERIOD_NUMBERS)}"
        )
    period_structs = [
        struct(
            lit(name).alias("period_type"),
            PERIOD_NUMBERS[name]("day").alias("period_no"),
        )
        for name in periods
    ]
    period_type_window = Window.partitionBy("period_type")
    overall_mean = safe_divide(
        F.sum("value").over(period_type_window),
        F.sum("line_count").over(period_type_window),
    )
    seasonality_index = coalesce(
        safe_divide(safe_divide("value", "line_count"), overall_mean), lit(1.0)
    )
    return (
        df.filter(isnotnull(time_column) & isnotnull(value_column))
        .groupBy(day_of(time_column).alias("day"))
        .agg(count("*").alias("line_count"), F.sum(value_column).alias("value"))
        .select(inline(array(*period_structs)), "line_count", "value")
        .groupBy("period_type", "period_no")
        .agg(F.sum("line_count").alias("line_count"), F.sum("value").alias("value"))
        .select(
            "period_type",
            "period_no",
            "line_count",
            seasonality_index.alias("seasonality_index"),
        )
    )


def compute_holiday_effects(
    df: DataFrame,
    holidays: DataFrame,
    value_column: str = "quantity",
    time_column: str = "invoice_date",
    window_days: int = 3,
    baseline_days: int = 28,
) -> DataFrame:
    """Compare the mean value within ``window_days`` of each holiday with the preceding baseline period.

    Holiday windows run from midnight to midnight, inclusive at both ends, and may overlap. To avoid a range
    join, the input is pre-aggregated to at most two rows per day and each holiday is exploded to one row per day.
    """
    timestamp = col(time_column)
    daily_totals = (
        df.filter(isnotnull(value_column))
        .groupBy(
            day_of(timestamp).alias("day"),
            (timestamp == day_of(timestamp)).alias("at_midnight"),
        )
        .agg(
            count("*").alias("lines"),
            F.sum(value_column).cast("decimal(28,4)").alias("value"),
        )
    )
    holiday_days = (
        holidays.select("holiday_date", "holiday_name")
        .dropna()
        .distinct()
        .withColumn(
            "offset",
            explode(sequence(lit(-window_days - baseline_days), lit(window_days))),
        )
        .withColumn("day", date_add("holiday_date", "offset"))
    )
    offset = col("offset")
    in_baseline = offset < -window_days
    return (
        daily_totals.join(holiday_days, "day")
        .filter((offset < window_days) | col("at_midnight"))
        .groupBy("holiday_date", "holiday_name")
        .agg(
            F.sum(when(~in_baseline, col("lines"))).alias("holiday_lines"),
            F.sum(when(in_baseline, col("lines"))).alias("baseline_lines"),
            F.sum(when(~in_baseline, col("value"))).alias("holiday_value"),
            F.sum(when(in_baseline, col("value"))).alias("baseline_value"),
        )
        .dropna()
        .withColumns(
            {
                name: rounded_ratio(expr(numerator), expr(denominator), 4).cast(
                    "decimal(24,4)"
                )
                for name, numerator, denominator in [
                    ("avg_holiday", "holiday_value", "holiday_lines"),
                    ("avg_baseline", "baseline_value", "baseline_lines"),
                    (
                        "lift_ratio",
                        "holiday_value * baseline_lines",
                        "baseline_value * holiday_lines",
                    ),
                ]
            }
        )
        .drop("holiday_value", "baseline_value")
    )
