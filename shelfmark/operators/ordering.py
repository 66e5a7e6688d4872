"""Distributed ranks and running totals for data too large to sort in one task.

A window ordered over a whole table, or over one hot key, runs in a single task. This module
range-partitions the rows into buckets of similar size. Windows run per bucket, and a small
table with one row per bucket supplies the offset from the preceding buckets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, get, lit, struct
from pyspark.sql.types import ArrayType

from shelfmark.functions.columns import is_true

BUCKET_COLUMN = "_slice"

# Buckets are hash-partitioned across tasks, so they must be much smaller than a task to balance the load.
ROWS_PER_SLICE = 100_000
MIN_BUCKETS = 16
MAX_BUCKETS = 2**16
_SAMPLES_PER_BUCKET = 20


def with_range_bucket(
    df: DataFrame, order_by: Sequence[str], rows: int | None = None
) -> DataFrame:
    """Add ``BUCKET_COLUMN``, a bucket ID that is non-decreasing in ascending ``order_by`` order.

    Bucket bounds come from a bounded sample and are embedded in the plan as literals, so they are
    consistent across branches and task retries. They affect load balancing only, never results.
    Sampling scans the input once; counting scans it again unless the row count ``rows`` is given.
    """
    bucketed_df = df.withColumns({"_key": struct(*order_by), BUCKET_COLUMN: lit(0)})
    bounds = _sample_bucket_bounds(
        bucketed_df.select("_key"), df.count() if rows is None else rows
    )
    bounds_type = ArrayType(bucketed_df.schema["_key"].dataType)
    # Unrolled binary search: each level is one compiled step that adds one bit to the bucket ID.
    for stride in (2**level for level in range(len(bounds).bit_length(), 0, -1)):
        pivots = from_json(
            lit(f"[{','.join(bounds[stride // 2 - 1 :: stride])}]"), bounds_type
        )
        is_above_pivot = is_true(col("_key") > get(pivots, col(BUCKET_COLUMN)))
        bucketed_df = bucketed_df.withColumn(
            BUCKET_COLUMN, 2 * col(BUCKET_COLUMN) + is_above_pivot.cast("int")
        )
    return bucketed_df.drop("_key")


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    columns: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_X`` and ``total_X`` for each non-null numeric column X in ``columns``.

    ``running_X`` is the cumulative sum of X, including the current row, in ascending order of
    ``order_by``, which must be unique within each group. ``total_X`` is the group total. Summing
    a column of ones gives ranks and group sizes. The ``partition_by`` keys must not be null.
    """
    bucketed_df = with_range_bucket(df, [*partition_by, *order_by])
    bucket_keys = [*partition_by, BUCKET_COLUMN]
    # Each partition of this window has one row per bucket, so at most MAX_BUCKETS rows.
    bucket_window = Window.partitionBy(*partition_by).orderBy(BUCKET_COLUMN)
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(*[F.sum(name).alias(name) for name in columns])
        .select(
            *bucket_keys,
            *[
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in columns
            ],
            *[F.sum(name).over(full_window).alias(f"total_{name}") for name in columns],
        )
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_df.withColumns(
            {f"running_{name}": F.sum(name).over(running_window) for name in columns}
        )
        .join(offsets_df, bucket_keys)
        .withColumns(
            {
                f"running_{name}": expr(f"running_{name} + coalesce(_before_{name}, 0)")
                for name in columns
            }
        )
        .drop(BUCKET_COLUMN, *[f"_before_{name}" for name in columns])
    )


def _sample_bucket_bounds(keys_df: DataFrame, rows: int) -> list[str]:
    """Return ascending JSON-encoded boundary keys that split the rows into buckets of similar size."""
    num_buckets = min(max(MIN_BUCKETS, rows // ROWS_PER_SLICE), MAX_BUCKETS)
    sample_df = keys_df.sample(
        fraction=min(1.0, num_buckets * _SAMPLES_PER_BUCKET / max(rows, 1)), seed=1
    )
    bounds_sql = f"filter(sort_array(collect_list(_key)), (key, place) -> place % {_SAMPLES_PER_BUCKET} = 0)"
    return sample_df.selectExpr(
        f"transform({bounds_sql}, key -> to_json(key))"
    ).first()[0]
