"""Flattening of the public holiday calendar."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, inline, isnotnull, month, year

from shelfmark.functions.dates import parse_date

HOME_REGION = "england-and-wales"

CALENDAR_SCHEMA = (
    "map<string, struct<events: array<struct<title: string, date: string>>>>"
)


def bank_holidays(downloads: DataFrame) -> DataFrame:
    """Return one row per region and holiday from the latest readable download.

    Each download is a full snapshot of the calendar, so older ones are not merged in.
    """
    latest_df = (
        downloads.select(
            "feed_id",
            "landed_at",
            col("document").try_cast(CALENDAR_SCHEMA).alias("regions"),
        )
        .filter(isnotnull("regions"))
        .orderBy(desc("landed_at"), desc("feed_id"))
        .limit(1)
    )
    return (
        latest_df.select(explode("regions").alias("region", "calendar"))
        .select("region", inline("calendar.events"))
        .select(
            parse_date("date").alias("holiday_date"),
            col("title").alias("holiday_name"),
            "region",
        )
        .filter(isnotnull("holiday_date"))
        .withColumns({"year": year("holiday_date"), "month": month("holiday_date")})
    )
