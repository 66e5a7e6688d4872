"""Exact deduplication by deterministic block ID assignment, using only DataFrame functions.

Texts are stripped of whitespace and split into fixed-size blocks. Sorting the blocks gives equal
blocks the same integer ID. Adjacent IDs are paired and assigned new IDs in the same way, level by level,
until each text is reduced to one ID. Hashes are used only for partitioning; IDs come from comparing
contents, so two texts share an ID if and only if they are equal.

The text is shuffled once. Each subsequent level has half as many rows as the previous one.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    expr,
    greatest,
    length,
    lit,
    pmod,
    replace,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from shelfmark.functions.columns import unique_column_name
from shelfmark.llm.groups import get_shuffle_partitions, with_group_aggregates
from shelfmark.llm.rows import (
    WHITESPACE_CHARS,
    document_key,
    join_results,
    filter_documents_by_keys,
    text_or_empty,
)
from shelfmark.sources.workspace import materialize

BLOCK_BYTES = 1024

_SORT_BUCKETS = 2**20
_LEVELS = 32
_SAMPLE_FRACTION = 0.02


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace, which is ignored when comparing texts."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE_CHARS, text)


def mark_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row.

    Each duplicate group keeps the text with the most code points before normalization, breaking ties
    by smallest ``doc_id``. Null, empty and blank texts are all treated as equal. Fully duplicate rows
    each count towards ``group_size``, and only one of them is kept.
    """
    groups = with_group_aggregates(
        assign_text_ids(documents, block_bytes),
        ["identity"],
        spread_by="key",
        totals={"best": (F.min, _dedup_order_key()), "group_size": (F.sum, "copies")},
    )
    results = groups.select("key", col("best.key").alias("keeper"), "group_size")
    result_col_name = unique_column_name(documents, "result")
    result = col(result_col_name)
    output_cols = {
        "keep_id": result.keeper.doc_id,
        "group_size": result.group_size,
        "kept": result.is_first & (result.key == result.keeper),
    }
    return (
        join_results(documents, results, document_key(), result_col_name)
        .withColumns(output_cols)
        .drop(result_col_name)
    )


def drop_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as kept, with their original columns."""
    representatives = (
        assign_text_ids(documents, block_bytes)
        .groupBy("identity")
        .agg(F.min(_dedup_order_key()).alias("best"))
    )
    return filter_documents_by_keys(documents, representatives.select("best.key"))


def assign_text_ids(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each document's ``key``, ``code_points``, ``copies`` (row count) and ``identity`` (text ID).

    Text IDs are integers that are comparable only within a single result.
    """
    symbols = _split_into_blocks(documents, block_bytes)
    sample = _split_into_blocks(documents.sample(_SAMPLE_FRACTION, seed=1), block_bytes)
    level_results = []
    # A text has fewer than 2**31 blocks, so it always reduces to a single ID within the level limit.
    for level in range(_LEVELS):
        pairs = materialize(_pair_adjacent_ids(_assign_symbol_ids(symbols, sample)))
        text_id = (col("symbol.left") * _LEVELS + level).alias("identity")
        level_results.append(
            pairs.filter("width = 1").select("key", "code_points", "copies", text_id)
        )
        symbols = pairs.filter("width > 1").withColumn(
            "width", expr("(width + 1) div 2")
        )
        if symbols.isEmpty():
            break
        sample = symbols.sample(_SAMPLE_FRACTION, seed=1)
    return reduce(DataFrame.unionByName, level_results)


def _dedup_order_key() -> Column:
    return struct((-col("code_points")).alias("shortness"), "key")


def _split_into_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block, with its bytes (``symbol``), index (``place``) and the text's block count (``width``)."""
    texts = documents.select(
        document_key().alias("key"),
        length(text_or_empty()).alias("code_points"),
        remove_whitespace(text_or_empty()).cast("binary").alias("bytes"),
    )
    num_blocks = greatest(ceil(length("bytes") / block_bytes), lit(1))
    return (
        texts.withColumns({"width": num_blocks, "copies": lit(1)})
        .withColumn("place", explode(sequence(lit(0), col("width") - 1)))
        .withColumn(
            "symbol",
            substring(
                "bytes", (col("place") * block_bytes + 1).cast("int"), block_bytes
            ),
        )
        .drop("bytes")
    )


def _pair_adjacent_ids(symbol_ids: DataFrame) -> DataFrame:
    """Pair the ID at each even index with the next one; a trailing unpaired ID is padded with null."""
    is_left = col("place") % 2 == 0
    pair = struct(
        F.max(when(is_left, col("name"))).alias("left"),
        F.max(when(~is_left, col("name"))).alias("right"),
    )
    return (
        symbol_ids.groupBy(
            "key", "code_points", "width", expr("place div 2").alias("pair")
        )
        .agg(pair.alias("symbol"), F.sum(when(is_left, col("copies"))).alias("copies"))
        .withColumnRenamed("pair", "place")
    )


def _assign_symbol_ids(symbols: DataFrame, sample: DataFrame) -> DataFrame:
    """Replace each ``symbol`` with an ID (``name``) shared only by equal symbols.

    Frequent symbols would skew the sort, so they get negative IDs from a small broadcast lookup table
    and their rows are spread across all partitions. The sample only decides which method a symbol uses.
    """
    is_frequent = col("frequent_name").isNotNull()
    bucket_hash = when(is_frequent, xxhash64("key", "place")).otherwise(
        xxhash64("symbol")
    )
    bucketed = symbols.join(
        broadcast(_find_frequent_symbols(sample)), "symbol", "left"
    ).withColumns(
        {
            "bucket": pmod(bucket_hash, lit(_SORT_BUCKETS)),
            "symbol": when(~is_frequent, col("symbol")),
        }
    )
    return bucketed.withColumn(
        "name", coalesce("frequent_name", _rank_based_id())
    ).drop("symbol")


def _find_frequent_symbols(sample: DataFrame) -> DataFrame:
    """Assign IDs to symbols that fill at least half a partition; there are at most two per shuffle partition."""
    counts = materialize(sample.groupBy("symbol").agg(count("*").alias("rows")))
    skew_threshold = counts.agg(F.sum("rows")).scalar() / (
        2 * get_shuffle_partitions(sample.sparkSession)
    )
    return (
        counts.filter((col("rows") > 1) & (col("rows") >= skew_threshold))
        .withColumn("bucket", pmod(xxhash64("symbol"), lit(_SORT_BUCKETS)))
        .select("symbol", (-_rank_based_id()).alias("frequent_name"))
    )


def _rank_based_id() -> Column:
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("symbol"))
    return rank.cast("long") * _SORT_BUCKETS + col("bucket")
