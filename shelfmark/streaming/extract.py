"""Streaming validation of the sales extract."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from shelfmark.functions.dates import day_of
from shelfmark.ingest.extract import (
    CLEAN_OUTCOME,
    clean_extract,
    with_validation_outcome,
)
from shelfmark.streaming.runner import catch_up


@dataclass(frozen=True)
class ValidatedExtract:
    """The stored clean rows, and the quarantined rows with the validation rule that each failed."""

    clean: DataFrame
    quarantine: DataFrame

    def outcomes(self) -> DataFrame:
        """Count rows by load date and validation outcome, to show when a source's data quality degraded."""
        return (
            self.clean.select("ingested_at", lit(CLEAN_OUTCOME).alias("outcome"))
            .unionByName(self.quarantine.select("ingested_at", "outcome"))
            .groupBy(day_of("ingested_at").alias("load_date"), "outcome")
            .agg(count("*").alias("row_count"))
            .withColumn(
                "share_of_load",
                col("row_count")
                / F.sum("row_count").over(Window.partitionBy("load_date")),
            )
        )


def validate_extract(rows: DataFrame, output_dir: str) -> ValidatedExtract:
    """Append a stream's clean rows to a table partitioned by invoice year, and quarantine invalid rows unchanged.

    Spark's file sink logs the files of each committed batch, so a restart does not duplicate rows.
    """
    spark = rows.sparkSession
    base_path = f"{output_dir}/streams/retail_extract"
    streams = {
        "clean": clean_extract(rows),
        "quarantine": with_validation_outcome(rows).filter(
            col("outcome") != CLEAN_OUTCOME
        ),
    }

    def create_writer(name: str) -> DataStreamWriter:
        sink_options = {
            "path": f"{base_path}/{name}",
            "checkpointLocation": f"{base_path}/{name}_checkpoint",
        }
        return streams[name].writeStream.format("parquet").options(**sink_options)

    catch_up(
        spark,
        create_writer("clean").partitionBy("invoice_year"),
        create_writer("quarantine"),
    )
    output_dfs = {
        name: spark.read.schema(stream.schema).parquet(f"{base_path}/{name}")
        for name, stream in streams.items()
    }
    return ValidatedExtract(**output_dfs)


def maintain_extract_quality(rows: DataFrame, output_dir: str) -> DataFrame:
    """Validate a stream of extract rows and return the outcome counts for all loads so far."""
    return validate_extract(rows, output_dir).outcomes()
