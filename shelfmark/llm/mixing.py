"""Mix sources to target weights with exact word budgets, using only DataFrame functions.

Every document gets a hash as a random sort key. A source's budget is filled with as many whole epochs
as fit, and the remainder with documents in key order, selected by distributed prefix sums.
At most one document per source is truncated. The mix is deterministic for a given input and seed.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfmark.functions.columns import case_when, unique_column_name
from shelfmark.llm.groups import with_prefix_sums
from shelfmark.llm.rows import (
    NON_WHITESPACE_PATTERN,
    WHITESPACE_PATTERN,
    document_key,
    join_results,
    text_or_empty,
    word_count,
)
from shelfmark.operators.ordering import with_running_totals
from shelfmark.sources.workspace import materialize

# Adds a ``weight`` column to a table with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def weight_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Weight sources by name; the ``None`` key matches the null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rules = [
            (col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn(
            "weight", case_when(rules, default) if rules else lit(default)
        )

    return add_weights


def weight_round_robin(weight_cycle: Sequence[float]) -> Weighting:
    """Assign weights from ``weight_cycle`` round-robin to sources ordered by name, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rank_input = sources.withColumns(
            {"unnamed": col("source").isNull(), "one": lit(1)}
        )
        cycle_index = (col("running_one") - 1) % len(weight_cycle)
        weight = lit([float(weight) for weight in weight_cycle])[
            cycle_index.cast("int")
        ]
        ranked = with_running_totals(rank_input, ["unnamed", "source"], ["one"])
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    total_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for every row.

    Sizes are in words. A total of ``total_share`` times the corpus size is allocated to sources by weight. A target
    is capped at ``max_epochs`` times its source's size, and the excess is redistributed among the other sources.
    ``taken`` counts a document's words in the mix, repeats included, and sums to the rounded target.

    Null is treated as a separate source. Null and blank texts have size 0. Duplicate rows are each counted. A
    source with no weight contributes nothing, and if all sources reach their cap the mix is smaller than requested.
    """
    plan = _build_mix_plan(documents, weighting, total_share, max_epochs, seed)
    return plan.select(
        "key.doc_id", "size", "source_size", "target", "taken", "origin.source"
    )


def mix_documents(
    documents: DataFrame,
    weighting: Weighting,
    total_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the mix that ``plan_mix`` describes, with the input's columns.

    A document appears once per epoch that samples it, with its original id; documents without words are dropped.
    The copy that exceeds the remaining budget is truncated to fit, and its ``n_chars``, if present, is updated.
    """
    plan = _build_mix_plan(documents, weighting, total_share, max_epochs, seed)
    allocations = (
        plan.filter("taken > 0")
        .groupBy("key")
        .agg(F.max("size").alias("size"), F.sum("taken").alias("taken"))
    )
    allocation_name = unique_column_name(documents, "pick")
    remaining_name = unique_column_name(documents, "words_left")
    allocation = col(allocation_name)
    remaining_words = col(remaining_name)
    copies = (
        join_results(documents, allocations, document_key("source"), allocation_name)
        .filter(allocation.is_first)
        .withColumn(
            remaining_name,
            explode(sequence(allocation.taken, lit(1), -allocation.size)),
        )
    )
    is_truncated = remaining_words < allocation.size
    mixed = copies.withColumn(
        "text",
        when(
            is_truncated, _truncate_to_words(text_or_empty(), remaining_words)
        ).otherwise(col("text")),
    )
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        mixed = mixed.withColumn(
            "n_chars", when(is_truncated, length).otherwise(col("n_chars"))
        )
    return mixed.drop(allocation_name, remaining_name)


def _build_mix_plan(
    documents: DataFrame,
    weighting: Weighting,
    total_share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    source_key = struct(col("source").cast("string").alias("source")).alias("origin")
    document_sizes = materialize(
        documents.select(
            document_key("source").alias("key"),
            source_key,
            word_count(text_or_empty()).alias("size"),
        )
    )
    sources = materialize(
        document_sizes.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    )
    targets = _with_target_sizes(
        materialize(weighting(sources)), total_share, max_epochs
    )
    cumulative_sizes = with_prefix_sums(
        document_sizes.withColumn("random_key", xxhash64(lit(seed), "key")),
        "origin",
        "random_key",
        col("size"),
        per_group=targets.select(
            source_key,
            "source_size",
            "target",
            F.round("target").cast("long").alias("budget"),
        ),
    )
    full_epochs = expr("budget div greatest(source_size, 1)")
    remaining_budget = col("budget") - full_epochs * col("source_size") - col("before")
    return cumulative_sizes.withColumn(
        "taken",
        full_epochs * col("size") + least("size", greatest(remaining_budget, lit(0))),
    )


def _with_target_sizes(
    sources: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: increase the words per unit of weight until uncapped sources absorb the excess."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    max_words = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        remaining_words = total_share * F.sum("source_size") - F.sum(
            when(is_capped, max_words).otherwise(0.0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, max_words)
            )
        words_per_weight = next_words_per_weight


def _truncate_to_words(text: Column, max_words: Column) -> Column:
    words = split(text, f"(?<={NON_WHITESPACE_PATTERN})(?={WHITESPACE_PATTERN})")
    return array_join(F.slice(words, 1, max_words.cast("int")), "")
