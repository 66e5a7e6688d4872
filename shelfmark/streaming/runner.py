"""Helpers for streaming files from an inbox directory and running queries over all available input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfmark.sources.schemas import SCHEMAS


def read_inbox_stream(
    spark: SparkSession,
    inbox_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive under ``inbox_dir``, using an input table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(inbox_dir))


def catch_up(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently with the ``availableNow`` trigger and wait for them to finish."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
