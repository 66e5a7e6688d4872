"""A Parquet table that supports batch upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from shelfmark.operators.grouping import last_per_key
from shelfmark.operators.joins import filter_by_keys
from shelfmark.sources import files
from shelfmark.sources.sinks import write_parquet
from shelfmark.sources.tables import read_parquet_folders

BATCHES_PER_SNAPSHOT = 16

_BATCH_COLUMN = "_batch"


class KeyedTable:
    """A merge-on-read table that stores each batch's changed rows and returns the latest row per key.

    To avoid rewriting the whole table for every batch, changes are compacted into a snapshot every
    ``batches_per_snapshot`` batches, and later batches reuse the compacted batches' directories.
    Snapshots alternate between two directories, so a batch never overwrites its own input, and
    replaying it after a failure is idempotent.

    The latest row is the one that sorts last by ``order_by``, which defaults to the batch ID. Files are
    sorted by key so that selective key lookups can skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        order_by: Sequence[str] = (_BATCH_COLUMN,),
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType(
            [*schema.fields, StructField(_BATCH_COLUMN, LongType())]
        )
        self._order_by = order_by
        self._cycle = batches_per_snapshot
        self._marker = files.ProgressMarker(
            spark, path, {"batches": 0, "progress": None}
        )
        self.keys = keys

    @property
    def progress(self) -> str | None:
        """Return the progress recorded by the last committed batch."""
        return self._marker.content["progress"]

    def upsert(
        self,
        changes_df: DataFrame,
        batch_id: int | None = None,
        progress: str | None = None,
    ) -> None:
        """Insert or replace rows by key. Streams pass sequential batch IDs from 0; the default is the next ID."""
        batch_id = self._marker.content["batches"] if batch_id is None else batch_id
        batch_df = changes_df.withColumn(_BATCH_COLUMN, lit(batch_id).cast("bigint"))
        if batch_id > 0 and batch_id % self._cycle == 0:
            batch_df = last_per_key(
                self._versions(batch_id).unionByName(batch_df),
                self.keys,
                self._order_by,
            )
        write_parquet(batch_df.sortWithinPartitions(*self.keys), self._folder(batch_id))
        self._marker.move({"batches": batch_id + 1, "progress": progress})

    def read(
        self,
        only: DataFrame | None = None,
        before_batch: int | None = None,
        exact: bool = True,
    ) -> DataFrame:
        """Return the latest row for each key, optionally as of just before ``before_batch``.

        ``only`` is a stored or materialized DataFrame with some or all key columns to filter on. The filter runs
        before any shuffle, so cost scales with its size rather than the table's. If ``exact`` is false, the result
        may include extra keys, as in ``filter_by_keys``.
        """
        versions_df = self._versions(
            self._marker.content["batches"] if before_batch is None else before_batch
        )
        if only is not None:
            versions_df = filter_by_keys(
                versions_df,
                only,
                [key for key in self.keys if key in only.columns],
                exact,
            )
        if only is None or not exact:
            # A key has one row per directory, so map-side aggregation would widen the rows and eliminate few.
            versions_df = versions_df.repartition(*self.keys)
        return last_per_key(versions_df, self.keys, self._order_by).drop(_BATCH_COLUMN)

    def _versions(self, batches: int) -> DataFrame:
        """Read the latest snapshot and subsequent changes within the first ``batches`` batches."""
        batch_ids = range(max(batches - 1, 0) // self._cycle * self._cycle, batches)
        return read_parquet_folders(
            self._spark, list(map(self._folder, batch_ids)), self._schema
        )

    def _folder(self, batch_id: int) -> str:
        snapshot_index, offset = divmod(batch_id, self._cycle)
        return (
            f"{self._path}/changes_{offset}"
            if offset
            else f"{self._path}/snapshot_{snapshot_index % 2}"
        )
