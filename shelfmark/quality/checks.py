"""Data quality checks.

A check maps a DataFrame to a single aggregate expression holding its result, so ``run_checks``
evaluates all of a table's row-level checks in one scan. Checks that need their own grouping, such as
date continuity, use a scalar subquery. A missing column is reported in the result and never raises.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    current_timestamp,
    expr,
    inline,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from shelfmark.functions.columns import (
    ColumnLike,
    as_column,
    case_when,
    is_true,
    quoted,
)
from shelfmark.functions.dates import (
    day_of,
    parse_time,
    seconds_between,
    timestamp_ntz_literal,
    whole_days_between,
)
from shelfmark.functions.numbers import safe_divide, total

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"

# Stale data warns instead of failing until its age exceeds this multiple of the limit.
FRESHNESS_GRACE_FACTOR = 1.5

Check = Callable[[DataFrame], Column]
Bound = int | float | Decimal


def run_checks(table_name: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one result row per check, with its status, counts, message and details."""
    status_sql = f"""
        coalesce(verdict, CASE WHEN rows_failed = 0 THEN '{PASS}'
                               WHEN 100 * rows_failed < warn_under_pct * rows_checked THEN '{WARN}'
                               ELSE '{FAIL}' END)
    """
    return (
        df.agg(
            count("*").alias("rows_checked"),
            array(*[check(df) for check in checks]).alias("findings"),
        )
        .select("rows_checked", inline("findings"))
        .select(
            lit(table_name).alias("table_name"),
            "check_name",
            "column_name",
            expr(status_sql).alias("status"),
            "rows_checked",
            "rows_failed",
            expr("concat(counted, ': ', rows_failed) AS message"),
            "details",
            current_timestamp().alias("checked_at"),
        )
    )


def worst_status(status: ColumnLike = "status") -> Column:
    """Return an aggregate expression for the most severe status."""
    return case_when(
        [(bool_or(as_column(status) == level), level) for level in (FAIL, WARN)], PASS
    )


def freshness_status(age_hours: Column, max_age_hours: Column | float) -> Column:
    """Return PASS, WARN or FAIL by comparing an age to its limit; a null age fails."""
    rules = [
        (age_hours <= max_age_hours, PASS),
        (age_hours <= FRESHNESS_GRACE_FACTOR * max_age_hours, WARN),
    ]
    return case_when(rules, FAIL)


def row_count(minimum: int, maximum: int) -> Check:
    """Fail when the row count is outside the inclusive bounds."""

    def check(_df: DataFrame) -> Column:
        is_out_of_range = ~count("*").between(minimum, maximum)
        return _build_check_result(
            "row_count_anomaly",
            None,
            is_out_of_range,
            f"Row counts outside {minimum} to {maximum}",
        )

    return check


def nulls(*required_columns: str) -> Check:
    """Fail on any null in a required column; a missing column counts as one failure."""

    def check(df: DataFrame) -> Column:
        null_counts = {
            name: count_if(isnull(quoted(name)))
            for name in required_columns
            if name in df.columns
        }
        missing_columns = {
            name: lit("absent") for name in required_columns if name not in null_counts
        }
        failed_count = sum(null_counts.values(), lit(len(missing_columns)))
        return _build_check_result(
            "nulls",
            None,
            failed_count,
            "Null cells and absent columns",
            details=null_counts | missing_columns,
        )

    return check


def duplicates(*keys: str) -> Check:
    """Fail on duplicate keys, counting each row after the first. Nulls compare equal; missing key columns are ignored."""

    def check(df: DataFrame) -> Column:
        present_keys = [name for name in keys if name in df.columns]
        if not present_keys:
            return _missing_column_result("duplicates", ", ".join(keys))
        duplicate_count = count("*") - count_distinct(
            struct(*map(quoted, present_keys))
        )
        return _build_check_result(
            "duplicates",
            None,
            duplicate_count,
            f"Rows that repeat a key of {', '.join(present_keys)}",
        )

    return check


def price_sanity(column: str, minimum: Bound = 0.01, maximum: Bound = 500) -> Check:
    """Flag prices that are null, non-numeric or out of range; a failure rate under 1% is only a warning."""
    return _build_range_check(
        "price_sanity", column, minimum, maximum, warn_under_pct=1
    )


def value_range(column: str, minimum: Bound, maximum: Bound) -> Check:
    """Fail on any value that is null, non-numeric or outside the inclusive bounds."""
    return _build_range_check("value_range", column, minimum, maximum, warn_under_pct=0)


def gtin_format(column: str) -> Check:
    """Flag barcodes that are not exactly 8, 12 or 13 digits; a failure rate under 5% is only a warning."""

    def is_valid(value: Column) -> Column:
        return value.cast("string").rlike(r"\A(\d{8}|\d{12,13})\z")

    return _build_row_check(
        "gtin_format", column, is_valid, "Malformed barcodes", warn_under_pct=5
    )


def referential(column: str, dimension_df: DataFrame, dimension_key: str) -> Check:
    """Fail on any foreign key that is null or not in the dimension; a missing key column fails every row.

    Both sides are reduced to one row per key before the join, so hot keys cannot skew it.
    """
    check_name = "referential_integrity"

    def check(df: DataFrame) -> Column:
        if column not in df.columns or dimension_key not in dimension_df.columns:
            return _build_check_result(
                check_name,
                column,
                count("*"),
                "Rows without a key column to match",
                verdict=lit(FAIL),
            )
        dimension_keys_df = dimension_df.select(
            col(quoted(dimension_key)).alias("key")
        ).distinct()
        key_counts_df = df.groupBy(col(quoted(column)).alias("key")).count()
        details = {"null_keys": total(expr("if(key IS NULL, count, 0)"))}
        result = _build_check_result(
            check_name,
            column,
            total("count"),
            "Rows with an unknown key",
            details=details,
        )
        return (
            key_counts_df.join(dimension_keys_df, "key", "left_anti")
            .agg(result)
            .scalar()
        )

    return check


def date_continuity(column: str, max_gap_days: int = 7) -> Check:
    """Warn on gaps longer than ``max_gap_days`` whole days, or on fewer than two distinct timestamps.

    Such a gap can only occur between one day's last timestamp and a later day's first, so the
    unpartitioned window only needs one row per calendar day.
    """
    check_name = "date_continuity"

    def check(df: DataFrame) -> Column:
        if column not in df.columns:
            return _missing_column_result(check_name, column)
        value = col(quoted(column))
        is_temporal = dict(df.dtypes)[column].startswith(("date", "timestamp"))
        timestamp = (
            value.cast("timestamp_ntz")
            if is_temporal
            else parse_time(value.cast("string"))
        )
        daily_df = (
            df.select(timestamp.alias("time"))
            .groupBy(day_of("time").alias("day"))
            .agg(F.min("time").alias("first"), F.max("time").alias("last"))
            .withColumn(
                "gap",
                whole_days_between(lag("last").over(Window.orderBy("day")), "first"),
            )
        )
        gap_count = count_if(col("gap") > max_gap_days)
        verdict = when(
            (gap_count == 0) & (F.min("first") < F.max("last")), PASS
        ).otherwise(WARN)
        return daily_df.agg(
            _build_check_result(
                check_name,
                column,
                gap_count,
                f"Gaps of over {max_gap_days} days",
                verdict=verdict,
            )
        ).scalar()

    return check


def freshness(column: str, max_age_hours: float, now: datetime) -> Check:
    """Check the age of the latest timestamp in ``column`` against ``max_age_hours``."""
    check_name = "source_freshness"

    def check(df: DataFrame) -> Column:
        if column not in df.columns:
            return _missing_column_result(check_name, column)
        latest_timestamp = F.max(col(quoted(column)).try_cast("timestamp_ntz"))
        age_hours = safe_divide(
            seconds_between(latest_timestamp, timestamp_ntz_literal(now)), lit(3600)
        )
        verdict = freshness_status(age_hours, max_age_hours)
        message_prefix = f"Sources older than {max_age_hours} hours"
        return _build_check_result(
            check_name,
            column,
            verdict != PASS,
            message_prefix,
            verdict=verdict,
            details={"age_hours": age_hours},
        )

    return check


def no_data() -> Check:
    """Warn that there was no data to check."""
    return lambda _df: _build_check_result(
        "no_data", None, lit(0), "Tables found", verdict=lit(WARN)
    )


def _build_range_check(
    check_name: str, column: str, minimum: Bound, maximum: Bound, warn_under_pct: int
) -> Check:
    def is_valid(value: Column) -> Column:
        return value.try_cast("double").between(float(minimum), float(maximum))

    return _build_row_check(
        check_name,
        column,
        is_valid,
        f"Values missing or outside {minimum} to {maximum}",
        warn_under_pct,
    )


def _build_row_check(
    check_name: str,
    column: str,
    is_valid: Callable[[Column], Column],
    message_prefix: str,
    warn_under_pct: int,
) -> Check:
    def check(df: DataFrame) -> Column:
        if column not in df.columns:
            return _missing_column_result(check_name, column)
        failed_count = count_if(~is_true(is_valid(col(quoted(column)))))
        return _build_check_result(
            check_name,
            column,
            failed_count,
            message_prefix,
            warn_under_pct=warn_under_pct,
        )

    return check


def _missing_column_result(check_name: str, column: str) -> Column:
    return _build_check_result(
        check_name,
        column,
        lit(0),
        f"Column {column} is absent. Values checked",
        verdict=lit(WARN),
    )


def _build_check_result(
    check_name: str,
    column: str | None,
    failed_count: Column,
    message_prefix: str,
    warn_under_pct: int = 0,
    verdict: Column | None = None,
    details: Mapping[str, Column] | None = None,
) -> Column:
    """Build a check's result struct. Without a ``verdict``, the status is derived from the failure rate."""
    map_entries = [
        item
        for key, value in (details or {}).items()
        for item in (lit(key), value.cast("string"))
    ]
    return struct(
        lit(check_name).alias("check_name"),
        lit(column).cast("string").alias("column_name"),
        failed_count.cast("bigint").alias("rows_failed"),
        lit(message_prefix).alias("counted"),
        lit(warn_under_pct).alias("warn_under_pct"),
        lit(verdict).cast("string").alias("verdict"),
        create_map(*map_entries).cast("map<string,string>").alias("details"),
    )
