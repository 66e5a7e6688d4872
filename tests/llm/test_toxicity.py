"""Tests for toxicity scoring: obfuscated terms, exceptions and lexicon learning. All toxic examples are synthetic."""

import math
from itertools import product

import pytest

from shelfmark.llm.folding import TextNormalizer
from shelfmark.llm.lexicon_learning import learn_lexicon
from shelfmark.llm.queries import read_corpus_table, toxicity_scores
from shelfmark.llm.toxicity import Lexicon, TermMatcher, drop_toxic, with_toxicity
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    make_edge_case_texts,
    generate_text,
    read_stored_rows,
    make_texts_df,
    collect_row_counts,
    write_corpus,
)
from tests.support import make_arrow_table, collect_column, make_df, collect_by_key


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1D10T", "idiot"),
        ("іdіοt", "idiot"),
        ("ｉｄｉｏｔ", "idiot"),
        ("id\u200bïo\u0301t", "idiot"),
        ("stup!d!!", "stupid"),
        ("worth1e$$", "worthless"),
        ("$cum$$$ tr@sh", "scum trash"),
        ("paid $455 in 2024", "paid in"),
    ],
)
def test_normalizes_obfuscated_text(disguised, plain):
    assert TextNormalizer().words(disguised) == TextNormalizer().words(plain)


def test_terms_match_whole_words_or_stems_outside_exceptions():
    matcher = TermMatcher(["scum", "moron*", "shut up"], ["pond scum"])
    rates = matcher.rates(
        "Scum, scum! pond  SCUM scum scumble oxymoron moronic shut\nup"
    )
    assert rates == pytest.approx(
        {0: 3 / math.sqrt(1.1), 1: 1 / math.sqrt(1.1), 2: 1 / math.sqrt(1.1)}
    )
    assert TermMatcher([], []).rates("scum") == {}


def test_scores_depend_on_term_weights_and_document_length(spark):
    rows = [
        (1, None),
        (2, "rude " + "word " * 299),
        (3, "rude " + "word " * 9_899),
        (4, "rude mild " + "word " * 298),
    ]
    scored_df = with_toxicity(
        make_texts_df(spark, rows), Lexicon({"rude": 6.0, "mild": 2.0}, bias=-3.0)
    )
    assert collect_column(scored_df, "score", "doc_id") == pytest.approx(
        [1 / (1 + math.exp(-logit)) for logit in (-3, 0, -2.4, 1)]
    )
    assert collect_column(scored_df, "predicted", "doc_id") == [0, 1, 0, 1]


def test_keeps_edge_cases_and_detects_toxic_terms_at_end_of_text(spark):
    toxic_rows = [
        (None, "you stupid 1d10t"),
        (30, generate_text(1, 20_000) + "idiot " * 20),
    ] * 2
    filtered_df = drop_toxic(
        make_texts_df(spark, make_edge_case_texts() + toxic_rows), Lexicon()
    )
    assert collect_row_counts(filtered_df) == collect_row_counts(
        make_texts_df(spark, make_edge_case_texts())
    )


def test_learns_new_stems_but_not_benign_words_from_near_duplicates(spark):
    def generate_toxic_text(seed):
        return generate_text(seed, 80) + "".join(
            f" grolx{suffix}" for suffix in generate_text(-seed, 3).split()
        )

    near_duplicates = [
        (1_000 + i, f"harmless bystander {generate_toxic_text(1)} {'z' * i}")
        for i in range(40)
    ]
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id)
                if doc_id % 5 == 0
                else generate_text(doc_id, 80)
            ),
        )
        for doc_id in range(300)
    ] + near_duplicates
    labels = [(doc_id, None, int("grolx" in text)) for doc_id, text in rows]
    lexicon = learn_lexicon(
        make_texts_df(spark, rows),
        make_df(spark, LABELS_SCHEMA, labels + labels + [(7, 1, None)]),
    )
    unseen_texts = [
        generate_text(500, 80) + "grolxy gr0lxish Grolxen",
        generate_text(501, 80) + "harmless bystander",
        "stupid idiot",
    ]
    assert collect_column(
        with_toxicity(make_texts_df(spark, enumerate(unseen_texts)), lexicon),
        "predicted",
        "doc_id",
    ) == [1, 0, 1]


def test_learns_rare_term_among_thousands_of_more_frequent_terms(spark):
    frequent_terms = [
        "".join(letters)
        for letters in product("bcdfghk", "aeou", "mnprstv", "aeou", "bdk")
    ]
    toxic_texts = [
        " ".join(frequent_terms[i % 12 :: 12]) + " " + generate_text(i, 5)
        for i in range(144)
    ]
    toxic_texts += [generate_text(200 + i, 20) + " zwylx" for i in range(10)]
    texts = toxic_texts + [generate_text(300 + i, 20) for i in range(600)]
    labels = [
        (doc_id, None, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))
    ]
    lexicon = learn_lexicon(
        make_texts_df(spark, enumerate(texts)), make_df(spark, LABELS_SCHEMA, labels)
    )
    unseen_texts = [generate_text(1_000, 20) + " zwylx", generate_text(1_000, 20)]
    assert collect_column(
        with_toxicity(make_texts_df(spark, enumerate(unseen_texts)), lexicon),
        "predicted",
        "doc_id",
    ) == [1, 0]


def test_single_class_labels_return_default_lexicon(spark):
    assert (
        learn_lexicon(
            make_texts_df(spark, make_edge_case_texts()),
            make_df(spark, LABELS_SCHEMA, [(4, 1, 0), (8, 1, None)]),
        )
        == Lexicon()
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores = collect_by_key(toxicity_scores(spark, sample_dir), "doc_id")
    labels = read_stored_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
    is_correct = [
        scores[doc_id]["predicted"] == toxic
        for doc_id, _, toxic in labels
        if scores[doc_id]["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) >= 0.93

    flipped_labels = [
        (doc_id, quality, 1 - toxic if scores[doc_id]["held_out"] else toxic)
        for doc_id, quality, toxic in labels
    ]
    documents_df = read_corpus_table(spark, sample_dir, "documents").select(
        *make_arrow_table(DOCUMENTS_SCHEMA, []).column_names
    )
    assert (
        collect_by_key(
            toxicity_scores(
                spark, write_corpus(tmp_path, documents_df.collect(), flipped_labels)
            ),
            "doc_id",
        )
        == scores
    )
