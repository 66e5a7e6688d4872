"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages except
the last preserve the input column names and types, including any extra columns. Null text is treated
as an empty string, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm.exact_dedup import drop_exact_duplicates
from shelfmark.llm.mixing import mix_documents
from shelfmark.llm.queries import (
    MIX_SETTINGS,
    fit_corpus_lexicon,
    packing_layout,
    read_corpus_table,
)
from shelfmark.llm.simhash import drop_near_duplicates
from shelfmark.llm.toxicity import drop_toxic
from shelfmark.sources.workspace import resolve_output_dir


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted on the labels in ``sf_dir``. Duplicate rows get the same result."""
    return drop_toxic(docs, fit_corpus_lexicon(docs, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share. Upsampled rows keep their id."""
    return mix_documents(docs, **MIX_SETTINGS)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the placement of each document chunk; upsampled documents are packed once per copy."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is checkpointed as Parquet under ``output_dir`` (by default a new directory in the shared
    workspace) and read back as the next stage's input, so executor loss recomputes at most part of one stage.
    """
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.mode("overwrite").parquet(f"{output_root}/corpus/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_root}/corpus/{name}")
    return docs
