"""Corpus jobs with their production settings. Each takes a Spark session and a data directory.

The directory contains the ``documents``, ``labels`` and ``pages`` Parquet tables. Each job returns an
audit table, with digests in place of large outputs such as texts and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from shelfmark.llm import quality
from shelfmark.llm.exact_dedup import mark_exact_duplicates, remove_whitespace
from shelfmark.llm.lexicon_learning import learn_lexicon
from shelfmark.llm.licences import with_licences
from shelfmark.llm.markov import fit_randomness_model, generate_training_samples
from shelfmark.llm.mixing import plan_mix, weight_round_robin
from shelfmark.llm.packing import cut_pieces, pack_pieces
from shelfmark.llm.rows import WHITESPACE_PATTERN, text_or_empty
from shelfmark.llm.secret_scan import SECRET_PATTERNS, RANDOM_KIND, with_secrets
from shelfmark.llm.simhash import near_duplicate_groups
from shelfmark.llm.substring_dedup import remove_repeated_passages
from shelfmark.llm.toxicity import Lexicon, with_toxicity
from shelfmark.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    looks_like_spam,
    with_url_verdicts,
)
from shelfmark.sources.tables import table_path
from shelfmark.sources.workspace import materialize

MIX_SETTINGS = {
    "weighting": weight_round_robin([3, 1, 2]),
    "total_share": 1.5,
    "max_epochs": 2,
}
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into chunks and assign each chunk to a training sequence."""
    return packing_layout(_read_texts(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics, train a model on the quality labels, and flag the documents to keep."""
    statistics = materialize(
        quality.with_text_statistics(_read_texts(spark, data_dir)).drop("text")
    )
    model = quality.fit_quality_model(
        statistics, read_corpus_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    predictions = quality.with_quality_prediction(statistics, model)
    return predictions.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document by substring deduplication, with a digest of the remaining text."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir))
    normalised_text = trim(
        regexp_replace(
            "text", f"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<! ))", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), **MIX_SETTINGS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the spam rate of its path template."""
    verdicts = with_url_verdicts(
        read_corpus_table(spark, data_dir, "pages"),
        looks_like_spam(col("html")),
        URL_RULES,
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and identify the one to keep in each group."""
    hashed_documents = _read_texts(spark, data_dir).withColumn(
        "text_sha256", sha2(remove_whitespace(text_or_empty()), 256)
    )
    return mark_exact_duplicates(hashed_documents).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences detected in each document, with their most restrictive category."""
    return with_licences(_read_texts(spark, data_dir)).drop("text")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document, with a digest of the spans that match known patterns."""
    documents = _read_texts(spark, data_dir)
    scanned = with_secrets(
        documents, fit_randomness_model(generate_training_samples(documents))
    )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *[count_secrets(secret_pattern.kind) for secret_pattern in SECRET_PATTERNS],
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, and flag those held out from lexicon training."""
    documents = _read_texts(spark, data_dir)
    scored = with_toxicity(documents, fit_corpus_lexicon(documents, data_dir))
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def fit_corpus_lexicon(documents: DataFrame, data_dir: str) -> Lexicon:
    """Learn a toxicity lexicon from the labels in ``data_dir``, holding out a quarter of the ids for evaluation."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return learn_lexicon(documents, labels.filter(~_is_holdout()))


def packing_layout(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences, replacing each chunk's token ids with their checksum."""
    return pack_pieces(
        cut_pieces(documents).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table using the schema stored in its Parquet files."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
