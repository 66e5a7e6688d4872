"""A partitioned Parquet table with crash-safe incremental loads."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfmark.sources import files
from shelfmark.sources.sinks import write_parquet
from shelfmark.sources.tables import read_parquet_folders

_COPY_COLUMN = "copy"


class IncrementalTable:
    """Overwrites whole partitions under ``root/table`` and tracks load progress.

    Each partition has two directories, and a marker points to the active one. A load writes each partition
    once, to its inactive directory, then commits by updating the marker. Until then readers see the previous load.
    Partition values must be simple strings such as months. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, partition_column: str
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._partition_column = partition_column
        self._path = f"{root}/table"
        self._marker = files.ProgressMarker(
            spark, root, {"copies": {}, "progress": None}
        )

    @property
    def progress(self) -> str | None:
        """Return the progress recorded by the last committed load."""
        return self._marker.content["progress"]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all) without side effects. The result is empty before the first load."""
        partition_paths = [
            f"{self._path}/{self._partition_column}={partition}/{_COPY_COLUMN}={copy}"
            for partition, copy in self._marker.content["copies"].items()
            if partitions is None or partition in partitions
        ]
        return read_parquet_folders(
            self._spark, partition_paths, self._schema, basePath=self._path
        )

    def replace(
        self, partitions: Collection[str], rows: DataFrame, progress: str | None
    ) -> None:
        """Overwrite ``partitions`` with ``rows`` and commit ``progress``. Each partition must have at least one row."""
        active_copies = self._marker.content["copies"]
        target_copies = {
            partition: 1 - active_copies.get(partition, 1) for partition in partitions
        }
        is_second_copy = col(self._partition_column).isin(
            [partition for partition, copy in target_copies.items() if copy]
        )
        output_df = rows.select(
            *self._schema.names, is_second_copy.cast("int").alias(_COPY_COLUMN)
        )
        write_parquet(
            output_df,
            self._path,
            [self._partition_column, _COPY_COLUMN],
            keep_other_partitions=True,
        )
        self._marker.move(
            {"copies": active_copies | target_copies, "progress": progress}
        )


def split_pending_loads(
    source: DataFrame, watermark_column: str, progress: str | None, loads: int
) -> list[tuple[DataFrame, str]]:
    """Split the rows at or after the ``progress`` watermark into at most ``loads`` consecutive loads.

    ``watermark_column`` is an integer or timestamp that never decreases as rows arrive, and each load covers
    an equal range of it. Each load is returned with its upper bound as a string, to record as progress once
    it is written. Rows at the recorded watermark are reprocessed, since more may have arrived with the same value.
    """
    column = col(watermark_column)

    def to_literal(watermark: str) -> Column:
        return lit(watermark).cast(source.schema[watermark_column].dataType)

    pending_df = (
        source if progress is None else source.filter(column >= to_literal(progress))
    )
    min_value, max_value = pending_df.agg(F.min(column), F.max(column)).first()
    if max_value is None:
        return []
    upper_bounds = [
        str(bound)
        for bound in sorted(
            {
                min_value + (max_value - min_value) * i // loads
                for i in range(1, loads + 1)
            }
        )
    ]
    remaining_dfs = [
        pending_df,
        *[source.filter(column > to_literal(bound)) for bound in upper_bounds[:-1]],
    ]
    return [
        (df.filter(column <= to_literal(bound)), bound)
        for df, bound in zip(remaining_dfs, upper_bounds, strict=True)
    ]
