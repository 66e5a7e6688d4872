"""Ingest folders of landed JSON files and report per-file status and per-folder freshness."""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    xxhash64,
)

from shelfmark import settings
from shelfmark.bronze import json_tables
from shelfmark.operators.grouping import union_all
from shelfmark.quality.freshness import compute_source_freshness
from shelfmark.sources import files
from shelfmark.sources.sinks import write_parquet
from shelfmark.sources.tables import create_literal_table

MAX_AGE_HOURS = 168

_FILE_SCHEMA = "source string, file_id long, file_name string, size_bytes long, landed_at timestamp_ntz, body string"


def read_json_files(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Return one row per file under each source's folder. A numeric file name is used as the ``file_id``."""
    file_name = url_decode(
        replace(substring_index("path", "/", -1), lit("+"), lit("%2B"))
    )
    numeric_id = regexp_extract(file_name, r"\A(\d+)(\.\w+)?\z", 1).try_cast("bigint")
    listings = [
        files.list_files(spark, folder).select(
            lit(source).alias("source"),
            coalesce(numeric_id, xxhash64("path")).alias("file_id"),
            file_name.alias("file_name"),
            "size_bytes",
            col("modified_at").alias("landed_at"),
            col("content").cast("string").alias("body"),
        )
        for source, folder in folders.items()
        if files.exists(spark, folder)
    ]
    return union_all(listings or [create_literal_table(spark, [], _FILE_SCHEMA)])


def ingest_folders(
    spark: SparkSession,
    folders: Mapping[str, str],
    output_dir: str,
    now: datetime = settings.RUN_TIME,
    max_age_hours: int = MAX_AGE_HOURS,
    map_sources: Collection[str] = (),
) -> DataFrame:
    """Load each source's folder into its bronze table, then write and return a report with one row per file.

    An unreadable file is logged and skipped without affecting the others, but still counts toward freshness.
    If a folder has no records, its existing table is left unchanged and ``folder_rows`` is that table's row count.
    """
    bronze_dir = f"{output_dir}/bronze"
    load_result = json_tables.load_json_feeds(
        read_json_files(spark, folders), bronze_dir, map_sources
    )

    def get_row_count(source: str) -> int:
        if source in load_result.tables:
            return load_result.tables[source].row_count
        table_path = json_tables.get_table_path(bronze_dir, source)
        return (
            spark.read.parquet(table_path).count()
            if files.is_write_complete(spark, table_path)
            else 0
        )

    row_counts = create_literal_table(
        spark,
        [(name, get_row_count(name)) for name in folders],
        "source string, folder_rows bigint",
    )
    deliveries = load_result.parsed.withColumnRenamed("source", "source_name")
    freshness = compute_source_freshness(
        deliveries, now, dict.fromkeys(folders, max_age_hours)
    ).selectExpr(
        "source_name AS source",
        "age_hours AS folder_age_hours",
        "freshness AS folder_freshness",
    )
    report = (
        load_result.parsed.groupBy(
            "source",
            "file_id",
            "size_bytes",
            col("landed_at").alias("modified_at"),
            "status",
        )
        .agg(count("record_no").alias("record_count"))
        .join(row_counts.join(freshness, "source"), "source")
    )
    return write_parquet(report, f"{bronze_dir}/landed_files").read()
