"""Table writers. They overwrite previous output by default, so job reruns are idempotent."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from shelfmark.functions.columns import quoted
from shelfmark.sources import files, small_files

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class WriteResult:
    """Metadata for a completed write, including its output path and row count."""

    spark: SparkSession
    path: str
    file_format: str
    schema: StructType
    row_count: int
    partition_by: Sequence[str] = ()
    small_files_folder: str | None = None

    def read(self) -> DataFrame:
        """Read the output back with the schema it was written with."""
        if self.small_files_folder and small_files.has_many_files(
            self.small_files_folder
        ):
            return small_files.read_json_partitions(
                self.spark, self.small_files_folder, self.schema, self.partition_by
            )
        df = (
            self.spark.read.format(self.file_format).schema(self.schema).load(self.path)
        )
        return df.selectExpr(*map(quoted, self.schema.names))


def write_parquet(
    table: DataFrame, path: str, partition_by: Sequence[str] = (), **layout: bool
) -> WriteResult:
    """Write a Parquet table. ``layout`` options are passed to ``write_table``."""
    return write_table(table, path, "parquet", {}, partition_by, **layout)


def write_json_lines(
    table: DataFrame, path: str, partition_by: Sequence[str] = (), **layout: bool
) -> WriteResult:
    """Write JSON Lines with ISO dates and explicit nulls. ``layout`` options are passed to ``write_table``."""
    return write_table(table, path, "json", _JSON_OPTIONS, partition_by, **layout)


def write_lookup_table(table: DataFrame, path: str, key: str) -> WriteResult:
    """Write Parquet range-partitioned and sorted by ``key``, so that point lookups skip nearly every file."""
    return write_parquet(table.repartitionByRange(key).sortWithinPartitions(key), path)


def write_table(
    table: DataFrame,
    path: str,
    file_format: str,
    options: Mapping[str, str],
    partition_by: Sequence[str] = (),
    *,
    keep_other_partitions: bool = False,
    tiny_partitions: bool = False,
    append: bool = False,
) -> WriteResult:
    """Overwrite a table or, with ``keep_other_partitions``, only the partitions present in ``table``.

    Use ``append`` for partitions known to be new, to avoid replacing their directories one by one.

    Partitions are rebalanced by size: a small one is written as a single file, and a large one is split across
    tasks. With ``tiny_partitions``, file count dominates the cost rather than data size, so partitions are
    distributed evenly across all cores instead. When they are added as JSON to a mounted directory, tasks write
    files directly to their final paths, and only partitions that overwrite existing data go through Spark's writer.
    """
    if tiny_partitions:
        table = table.repartition(
            table.sparkSession.sparkContext.defaultParallelism, *partition_by
        )
    elif partition_by:
        table = table.hint("rebalance", *partition_by)
    observation = Observation()
    output_df = table.observe(observation, count("*").alias("rows"))
    local_dir = (
        files.resolve_local_path(table.sparkSession, path)
        if tiny_partitions and file_format == "json"
        else None
    )
    if local_dir and (append or keep_other_partitions):
        output_df = small_files.write_json_partitions(
            output_df, local_dir, partition_by, options
        )
    (
        output_df.write.format(file_format)
        .mode("append" if append else "overwrite")
        .options(
            partitionOverwriteMode="dynamic" if keep_other_partitions else "static",
            **options,
        )
        .partitionBy(*partition_by)
        .save(str(path))
    )
    return WriteResult(
        table.sparkSession,
        str(path),
        file_format,
        table.schema,
        observation.get["rows"],
        partition_by,
        local_dir,
    )
