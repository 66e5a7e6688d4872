"""Freshness checks for external data sources."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfmark.functions.dates import seconds_between, timestamp_ntz_literal
from shelfmark.functions.numbers import safe_divide
from shelfmark.operators.grouping import union_all
from shelfmark.quality.checks import freshness_status
from shelfmark.sources import files
from shelfmark.sources.tables import read_table, create_literal_table

# Freshness SLA per source: the maximum number of hours since its last delivery.
MAX_AGE_HOURS = {
    "holidays": 720,
    "weather": 25,
    "retail_index": 168,
    "trends": 168,
    "retail_extract": 8760,
    "shop": 25,
    "listings": 25,
}


def list_feed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source name and landing time of every delivery in ``data_dir``, including unparseable ones."""
    exprs_by_table = {
        "holiday_feeds": ("'holidays'", "landed_at"),
        "weather_feeds": ("'weather'", "landed_at"),
        "market_feeds": (
            "if(source IN ('retail_index', 'trends'), source, NULL)",
            "landed_at",
        ),
        "product_feeds": (
            "if(source IN ('shop', 'listings'), source, NULL)",
            "landed_at",
        ),
        "retail_extract": ("'retail_extract'", "ingested_at"),
    }
    return union_all(
        read_table(spark, data_dir, table_name).selectExpr(
            f"{source_sql} AS source_name", f"{timestamp_col} AS landed_at"
        )
        for table_name, (source_sql, timestamp_col) in exprs_by_table.items()
    )


def list_file_deliveries(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Return the source name and UTC modification time of every file under ``paths``, without opening the files."""
    listing_dfs = [
        files.list_files(spark, path).select(
            lit(name).alias("source_name"), col("modified_at").alias("landed_at")
        )
        for name, path in paths.items()
        if files.exists(spark, path)
    ]
    return union_all(
        listing_dfs
        or [
            create_literal_table(
                spark, [], "source_name string, landed_at timestamp_ntz"
            )
        ]
    )


def compute_source_freshness(
    deliveries_df: DataFrame,
    now: datetime,
    sla_hours: Mapping[str, int] = MAX_AGE_HOURS,
) -> DataFrame:
    """Classify each source in ``sla_hours`` as FRESH or STALE by its latest delivery, or MISSING if it has none."""
    sla_df = create_literal_table(
        deliveries_df.sparkSession,
        sla_hours.items(),
        "source_name string, max_age_hours int",
    )
    latest_df = (
        deliveries_df.filter(col("source_name").isin(*sla_hours))
        .groupBy("source_name")
        .agg(F.max("landed_at").alias("last_updated"))
    )
    age = col("age_hours")
    max_age = col("max_age_hours")
    return (
        sla_df.join(latest_df, "source_name", "left")
        .withColumn(
            "age_hours",
            safe_divide(
                seconds_between("last_updated", timestamp_ntz_literal(now)), lit(3600)
            ),
        )
        .withColumn(
            "freshness",
            when(age <= max_age, "FRESH")
            .when(age > max_age, "STALE")
            .otherwise("MISSING"),
        )
        .withColumn("check_status", freshness_status(age, max_age))
    )
