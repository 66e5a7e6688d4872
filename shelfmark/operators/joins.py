"""Join helpers that salt skewed keys or avoid shuffling the large side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfmark.functions.columns import unique_column_name
from shelfmark.sources.tables import create_literal_table

ROWS_PER_TASK = 500_000
MAX_BROADCAST_ROWS = 200_000

_MAX_IN_LIST_KEYS = 100
_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 1_000


def salted_join(
    large: DataFrame,
    other: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join on ``key`` (inner or left), salting the keys that are skewed in ``large``.

    Hot keys, those with more than ``rows_per_task`` rows (including null), are detected by sampling.
    Their rows are salted with a hash of ``spread_by``, using about one salt per ``rows_per_task`` rows,
    and the matching rows of ``other`` are replicated once per salt. All other keys join normally, so
    sampling only affects load balancing. The hot key list is capped and therefore safe to broadcast;
    any key beyond the cap holds under 0.1% of the rows and is left to Spark's own skew handling.
    """
    hot_keys = (
        large.select(xxhash64(key).alias("_key_hash"))
        .sample(fraction=_SAMPLE_FRACTION, seed=1)
        .groupBy("_key_hash")
        .agg(ceil(count("*") / (_SAMPLE_FRACTION * rows_per_task)).alias("_parts"))
        .filter("_parts > 1")
        .orderBy(desc("_parts"))
        .limit(_MAX_HOT_KEYS)
        .collect()
    )
    if not hot_keys:
        return large.join(other, key, how)

    hash_col, num_salts_col, salt_col = (
        unique_column_name(large, name) for name in ("_key_hash", "_parts", "_salt")
    )
    hot_keys_df = broadcast(
        create_literal_table(
            large.sparkSession, hot_keys, f"{hash_col} bigint, {num_salts_col} bigint"
        )
    )
    is_hot_key = xxhash64(key) == col(hash_col)
    num_salts = coalesce(num_salts_col, lit(1))
    salted_df = large.join(hot_keys_df, is_hot_key, "left").withColumn(
        salt_col, pmod(xxhash64(spread_by), num_salts)
    )
    replicated_df = other.join(hot_keys_df, is_hot_key, "left").withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, salt_col], how).drop(
        hash_col, num_salts_col, salt_col
    )


def has_hot_key(df: DataFrame, keys: Sequence[str], max_rows: int) -> bool:
    """Estimate from a sample whether any key has more than ``max_rows`` rows."""
    key_counts_df = (
        df.select(*keys)
        .sample(fraction=_SAMPLE_FRACTION, seed=1)
        .groupBy(*keys)
        .count()
    )
    return not key_counts_df.filter(
        col("count") > _SAMPLE_FRACTION * max_rows
    ).isEmpty()


def filter_by_keys(
    large: DataFrame, keys_df: DataFrame, keys: Sequence[str], exact: bool = True
) -> DataFrame:
    """Return the rows of ``large`` whose keys occur in ``keys_df``, which should be stored or materialized.

    A range or short IN-list predicate on the first key is pushed down to the scan. The keys are
    broadcast if their approximate distinct count is small; otherwise a regular semi join is used.
    Callers that join on the keys afterwards can set ``exact=False`` to skip that shuffle and get
    every row in the key range instead.
    """
    key_count_expr = least(count("*"), approx_count_distinct(xxhash64(*keys)))
    key_count, min_key, max_key = keys_df.agg(
        key_count_expr, F.min(keys[0]), F.max(keys[0])
    ).first()
    distinct_keys_df = keys_df.select(*keys).distinct()
    first_key = col(keys[0])
    if key_count <= _MAX_IN_LIST_KEYS:
        large = large.filter(
            first_key.isin([row[0] for row in distinct_keys_df.collect()])
        )
    in_range_df = large.filter(first_key.between(min_key, max_key))
    can_broadcast = key_count <= MAX_BROADCAST_ROWS
    if not (exact or can_broadcast):
        return in_range_df
    return in_range_df.join(
        broadcast(distinct_keys_df) if can_broadcast else distinct_keys_df,
        list(keys),
        "left_semi",
    ).select(*large.columns)
