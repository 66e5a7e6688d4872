"""Date and time expressions.

Business timestamps are timezone-naive. These helpers never convert them to timezone-aware
timestamps, so results do not depend on the session time zone or on daylight saving.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_part,
    expr,
    lit,
    quarter,
    replace,
    substring,
    trunc,
    when,
    year,
)

from shelfmark.functions.columns import ColumnLike, as_column, case_when

# Meteorological seasons of the northern hemisphere, by month number.
SEASON_MONTHS = {
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
    "Winter": (12, 1, 2),
}

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"


def timestamp_ntz_literal(value: date) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal for a date (at midnight) or a naive datetime."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def day_of(column: ColumnLike) -> Column:
    """Cast a timestamp to a date."""
    return as_column(column).cast("date")


def week_start(column: ColumnLike) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(day_of(column), "week")


def month_start(column: ColumnLike) -> Column:
    """Return the first day of the month."""
    return trunc(day_of(column), "month")


def month_index(column: ColumnLike) -> Column:
    """Return a consecutive calendar month index, for month-based window range frames."""
    return year(column) * 12 + F.month(column)


def month_label(column: ColumnLike) -> Column:
    """Format the month as ``yyyy-MM``."""
    return substring(day_of(column).cast("string"), 1, 7)


def date_key(column: ColumnLike) -> Column:
    """Return the calendar dimension key, formatted as ``yyyyMMdd``."""
    return replace(day_of(column).cast("string"), lit("-"))


def year_quarter(column: ColumnLike) -> Column:
    """Format the year and quarter as a string such as ``2023-Q1``."""
    return concat(
        year(column).cast("string"), lit("-Q"), quarter(column).cast("string")
    )


def season(column: ColumnLike) -> Column:
    """Return the season name for a date or timestamp."""
    month = F.month(column)
    return case_when(
        (month.isin(*months), name) for name, months in SEASON_MONTHS.items()
    )


def parse_date(column: ColumnLike) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; return null for invalid input."""
    text = as_column(column)
    return when(text.rlike(_ISO_DATE_PATTERN + r"\z"), text.try_cast("date"))


def parse_time(column: ColumnLike) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by a space or T and ``HH:mm:ss``; return null for invalid input."""
    text = as_column(column)
    return when(
        text.rlike(_ISO_DATE_PATTERN + r"([ T]\d\d:\d\d:\d\d)?\z"),
        text.try_cast("timestamp_ntz"),
    )


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the elapsed seconds between two timestamps, as an exact decimal."""
    return (
        (as_column(end) - as_column(start))
        .cast("interval second")
        .cast("decimal(19,6)")
    )


def whole_days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Count full 24-hour periods between two timestamps, unlike ``datediff``, which counts date boundaries."""
    return date_part(lit("day"), as_column(end) - as_column(start))
