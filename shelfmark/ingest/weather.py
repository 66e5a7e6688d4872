"""Build daily weather from API responses that each cover one location and usually one month."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    inline,
    isnotnull,
    isnull,
    last_day,
    lit,
    lower,
    md5,
    nanvl,
    regexp_replace,
    sequence,
    struct,
    substring,
    transform,
)

from shelfmark.functions.dates import month_label, month_start, parse_date, season
from shelfmark.operators.grouping import last_per_key
from shelfmark.sources import files
from shelfmark.sources.sinks import WriteResult, write_json_lines
from shelfmark.sources.tables import read_parquet_folders
from shelfmark.sources.workspace import materialize

# Maps the provider's parallel arrays to our column names.
_DAILY_FIELD_MAPPING = {
    "time": "day",
    "temperature_2m_max": "temp_max_c",
    "temperature_2m_min": "temp_min_c",
    "precipitation_sum": "precipitation_mm",
    "weathercode": "weather_code",
}

_LOCATION_MONTH_KEY = ["location", "month_start"]
_VERSION_COLUMNS = ["landed_at", "response_id"]


def build_daily_weather(responses: DataFrame) -> DataFrame:
    """Return one row per lowercased location and day.

    The latest response with any day in a month replaces that whole month, even if it has fewer days.
    """
    return _explode_days(_get_latest_response_per_month(responses))


def land_weather(responses: DataFrame, path: str) -> WriteResult:
    """Write daily weather partitioned by month and location, updating only new or refetched months.

    A write-ahead log under ``path`` records each month before the write, and its response version afterwards.
    Unlogged months are appended. Logged months are overwritten only if refetched or left incomplete by an interrupted run.
    """
    spark = responses.sparkSession
    log_path = f"{path}/_log/months"
    latest_responses = _get_latest_response_per_month(responses)
    log_schema = latest_responses.select(*_LOCATION_MONTH_KEY, *_VERSION_COLUMNS).schema
    log_entries = read_parquet_folders(
        spark, [log_path] if files.exists(spark, log_path) else [], log_schema
    )
    logged_versions = log_entries.groupBy(*_LOCATION_MONTH_KEY).agg(
        F.max(struct(*_VERSION_COLUMNS)).alias("logged")
    )
    is_new = isnull("logged")
    is_pending = is_new | (struct(*_VERSION_COLUMNS) > col("logged"))
    pending = materialize(
        latest_responses.join(logged_versions, _LOCATION_MONTH_KEY, "left").filter(
            is_pending
        )
    )

    def write_months(months: DataFrame, **write_options: bool) -> WriteResult:
        days = _explode_days(months).withColumns(
            {
                "place": _location_partition_value("location"),
                "month": month_label("weather_date"),
            }
        )
        return write_json_lines(
            days, path, ["month", "place"], tiny_partitions=True, **write_options
        )

    pending.filter(is_new).select(*_LOCATION_MONTH_KEY).write.mode("append").parquet(
        log_path
    )
    append_result = write_months(pending.filter(is_new), append=True)
    overwrite_result = write_months(pending.filter(~is_new), keep_other_partitions=True)
    pending.select(*_LOCATION_MONTH_KEY, *_VERSION_COLUMNS).write.mode(
        "append"
    ).parquet(log_path)
    return replace(
        append_result, row_count=append_result.row_count + overwrite_result.row_count
    )


def find_missing_months(
    responses: DataFrame, first_month: date, run_date: date
) -> DataFrame:
    """Return each location's months with no landed data, up to the last full month before ``run_date``."""
    num_months = max(
        (run_date.year - first_month.year) * 12 + run_date.month - first_month.month, 0
    )
    offsets = F.slice(sequence(lit(0), lit(num_months)), 1, num_months)
    expected_months = transform(
        offsets, lambda offset: add_months(month_start(lit(first_month)), offset)
    )
    return (
        responses.select(
            lower("location").alias("location"),
            explode_outer(_response_months()).alias("month"),
        )
        .groupBy("location")
        .agg(collect_set("month").alias("landed"))
        .select(
            "location",
            explode(array_except(expected_months, "landed")).alias("month_start"),
        )
        .withColumn("month_end", last_day("month_start"))
    )


def _location_partition_value(location: str) -> Column:
    """Return a filesystem-safe slug with a hash suffix to avoid collisions between similar locations."""
    slug = substring(regexp_replace(location, "[^a-z0-9]+", "_"), 1, 40)
    return concat_ws("-", slug, md5(location))


def _response_months() -> Column:
    """Return the distinct months in which a response has a valid date."""
    return array_distinct(
        array_compact(transform("daily.time", lambda day: month_start(parse_date(day))))
    )


def _get_latest_response_per_month(responses: DataFrame) -> DataFrame:
    """Select the latest response per location and month before exploding days, to keep the shuffle small."""
    candidates = responses.select(
        lower("location").alias("location"),
        explode(_response_months()).alias("month_start"),
        *_VERSION_COLUMNS,
        "daily",
    )
    return last_per_key(candidates, _LOCATION_MONTH_KEY, _VERSION_COLUMNS)


def _explode_days(months: DataFrame) -> DataFrame:
    """Explode each response's arrays into one row per day of its month, keeping the first of any duplicate dates."""
    daily_arrays = [
        coalesce(f"daily.{field}", array()).alias(name)
        for field, name in _DAILY_FIELD_MAPPING.items()
    ]

    def should_keep_day(entry: Column, index: Column) -> Column:
        day = entry["day"]
        return day.startswith(col("month")) & (
            array_position("daily.time", day) == index + 1
        )

    return (
        months.withColumn("month", month_label("month_start"))
        .select(
            "location", inline(F.filter(arrays_zip(*daily_arrays), should_keep_day))
        )
        .withColumn("weather_date", parse_date("day"))
        .filter(isnotnull("weather_date"))
        .select(
            "location",
            "weather_date",
            *[
                nanvl(name, lit(None)).alias(name)
                for name in ("temp_max_c", "temp_min_c", "precipitation_mm")
            ],
            "weather_code",
            season("weather_date").alias("season"),
        )
    )
