"""Per-row group aggregates and prefix sums for skewed data, where one group may hold a third of the rows.

A window over such a group would run in a single task. Instead, each group is split by a salt, and only
the partial aggregates (one row per salt value) are combined. Both functions scan their input twice, so
pass a DataFrame that is cheap to read. Group keys must not be null, but a struct of nulls is allowed.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, shiftright, xxhash64

from shelfmark.functions.columns import ColumnLike

_SALT_COLUMN = "_part"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    totals: Mapping[str, tuple[Callable[[ColumnLike], Column], ColumnLike]],
) -> DataFrame:
    """Add group aggregates to each row, given as ``name: (function, input)`` with ``sum``, ``min`` or ``max``."""
    salted = df.withColumn(
        _SALT_COLUMN,
        pmod(xxhash64(spread_by), lit(get_shuffle_partitions(df.sparkSession))),
    )
    group_window = Window.partitionBy(*keys)
    aggregates = (
        salted.groupBy(*keys, _SALT_COLUMN)
        .agg(
            *[
                agg_func(column).alias(name)
                for name, (agg_func, column) in totals.items()
            ]
        )
        .withColumns(
            {
                name: agg_func(name).over(group_window)
                for name, (agg_func, _) in totals.items()
            }
        )
    )
    return salted.join(aggregates, [*keys, _SALT_COLUMN]).drop(_SALT_COLUMN)


def with_prefix_sums(
    df: DataFrame,
    group_col: str,
    hash_col: str,
    amount: Column,
    per_group: DataFrame | None = None,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` within each group, ordered by ``hash_col``.

    ``hash_col`` must be a uniform 64-bit hash, so that its leading bits split every group into equally
    sized range buckets without sampling. Rows with equal hashes get consecutive positions. The columns of
    ``per_group``, which has one row per group, are also joined to the rows through these buckets.
    """
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    bucketed = df.withColumn(_SALT_COLUMN, shiftright(hash_col, 64 - bucket_bits))
    preceding_buckets = (
        Window.partitionBy(group_col)
        .orderBy(_SALT_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        bucketed.groupBy(group_col, _SALT_COLUMN)
        .agg(F.sum(amount).alias("before"))
        .withColumn("before", coalesce(F.sum("before").over(preceding_buckets), lit(0)))
    )
    if per_group is not None:
        bucket_offsets = bucket_offsets.join(per_group, group_col)
    preceding_rows = (
        Window.partitionBy(group_col, _SALT_COLUMN)
        .orderBy(hash_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_prefix_sum = coalesce(F.sum(amount).over(preceding_rows), lit(0))
    return (
        bucketed.join(bucket_offsets, [group_col, _SALT_COLUMN])
        .withColumn("before", col("before") + local_prefix_sum)
        .drop(_SALT_COLUMN)
    )
