"""Tests that text statistics are exact and that the boosted trees fit, generalise and obey monotonic constraints."""

import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import avg, col

from shelfmark.llm.boosting import fit_boosted_trees
from shelfmark.llm.quality import (
    fit_quality_model,
    with_quality_prediction,
    with_text_statistics,
)
from shelfmark.llm.queries import quality_verdicts, read_corpus_table
from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_edge_case_texts,
    read_stored_rows,
    make_texts_df,
    collect_row_counts,
    split_words,
)
from tests.support import collect_column, make_df

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_statistics_match_reference(spark):
    rows = [
        *make_edge_case_texts(),
        (20, "a\n \n \na\na \na\r\n<é>|$"),
        (21, "a b c"),
        (22, "d e a b c"),
        (23, "a a a a a a"),
    ]
    assert collect_row_counts(
        with_text_statistics(make_texts_df(spark, rows)), *COUNT_COLUMNS
    ) == Counter(reference_counts(*row) for row in rows)


def test_job_matches_reference_on_sample_documents(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_row_counts(
        quality_verdicts(spark, sample_dir), *COUNT_COLUMNS
    ) == Counter(reference_counts(*row) for row in rows)


def test_only_base_rules_apply_without_usable_labels(spark):
    def make_distinct_words(count):
        return " ".join(f"w{i}" for i in range(count))

    repeated_phrase = "a b c d e a b c d e "
    rows = enumerate(
        [
            None,
            make_distinct_words(9),
            make_distinct_words(10),
            repeated_phrase + make_distinct_words(39),
            repeated_phrase + make_distinct_words(40),
        ]
    )
    stats_df = with_text_statistics(make_texts_df(spark, rows))
    model = fit_quality_model(
        stats_df,
        make_df(spark, LABELS_SCHEMA, [(2, None, 0), (None, 0, 0), (99, 0, 0)]),
    )
    assert collect_column(
        with_quality_prediction(stats_df, model), "kept", "doc_id"
    ) == [False, False, True, False, True]


def test_predictions_match_held_out_labels(spark, sample_dir):
    stats_df = with_text_statistics(read_corpus_table(spark, sample_dir, "documents"))
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    model = fit_quality_model(
        stats_df, labels_df.filter("doc_id % 3 <> 0"), max_examples=250
    )
    predictions_df = with_quality_prediction(stats_df, model).join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    is_correct = (col("quality_score") >= 0.5) == (col("quality") == 1)
    assert predictions_df.agg(avg(is_correct.cast("int"))).first()[0] >= 0.97


def test_monotonic_constraints_hold_on_non_monotonic_labels():
    rng = np.random.default_rng(1)
    features = rng.random((3_000, 3))
    labels = (
        np.sin(9 * features[:, 0]) + np.cos(9 * features[:, 1]) + features[:, 0]
        > features[:, 2]
    ).astype(int)
    unconstrained = fit_boosted_trees(features, labels, [0, 0, 0])
    constrained = fit_boosted_trees(features, labels, [1, -1, 0])
    assert np.mean((unconstrained.predict(features) > 0.5) == labels) > 0.95
    for feature_index, direction in ((0, 1), (1, -1)):
        perturbed = features + np.outer(
            rng.random(len(features)), np.eye(3)[feature_index]
        )
        assert (
            direction * (constrained.predict(perturbed) - constrained.predict(features))
        ).min() >= -1e-12
        assert (
            direction
            * (unconstrained.predict(perturbed) - unconstrained.predict(features))
        ).min() < -0.5
