"""Bounded, deterministic sampling of labelled rows for training the small classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from shelfmark.sources.workspace import materialize

_OVERSAMPLING_FACTOR = 1.2


def sample_by_hash(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest hashes of ``key``.

    Rows are prefiltered by a hash threshold, so only about ``max_rows`` of them are sorted.
    """
    uniform_hash = xxhash64(lit("sample"), key) / 2.0**64 + 0.5
    fraction = _OVERSAMPLING_FACTOR * max_rows / max(df.count(), 1)
    return materialize(
        df.filter(uniform_hash <= fraction).orderBy(uniform_hash).limit(max_rows)
    )


def sample_labelled_examples(
    df: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Return the rows for up to ``max_examples`` labelled ids, with a ``label`` column of 0 or 1.

    Null labels and labels without an id are ignored. Conflicting labels for an id resolve to 1. The
    sample, two numbers for each of at most ``max_examples`` ids, is broadcast to avoid shuffling ``df``.
    """
    binary_labels = (
        labels.select(
            "doc_id", (col(label_column).cast("int") != 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    return df.join(
        broadcast(sample_by_hash(binary_labels, col("doc_id"), max_examples)), "doc_id"
    )
