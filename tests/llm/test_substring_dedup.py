"""Tests that automaton-based substring deduplication removes exactly the words in previously seen windows."""

import random
from collections import Counter

import pytest

from shelfmark.llm import repeated_windows, substring_dedup
from shelfmark.llm.substring_dedup import remove_repeated_passages
from tests.event_log import measured
from tests.llm.corpus import (
    id_order,
    make_edge_case_texts,
    generate_text,
    make_texts_df,
    collect_row_counts,
    split_words,
)
from tests.support import records


def reference_substring_dedup(rows, width):
    seen, result = set(), Counter()
    for doc_id, text in sorted(rows, key=lambda row: (id_order(row[0]), row[1] or "")):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result[doc_id, deduplicated_text, len(words), len(removed_positions)] += 1
    return result


def run_substring_dedup(spark, rows, width, **kwargs):
    result_rows = records(
        remove_repeated_passages(make_texts_df(spark, rows), width, **kwargs)
    )
    return Counter(
        (
            row["doc_id"],
            " ".join(split_words(row["text"])),
            row["n_words"],
            row["n_removed"],
        )
        for row in result_rows
    )


def make_overlapping_documents(seed):
    """Return documents built from overlapping passages of one source text, with ids in random order."""
    rng = random.Random(seed)
    source_words = split_words(generate_text(seed, 1_500))

    def sample_passage():
        start = rng.randrange(len(source_words))
        return (
            " ".join(source_words[start : start + rng.choice([5, 19, 20, 21, 70, 200])])
            + " "
            + generate_text(rng.random(), 9)
        )

    return [
        (doc_id, "".join(sample_passage() for _ in range(rng.randint(0, 4))))
        for doc_id in rng.sample(range(10**6), 120)
    ]


def test_edge_cases_match_reference(spark):
    rows = [
        *make_edge_case_texts(),
        (10, "x" * 200_000 + " " + generate_text(5, 25)),
        (11, generate_text(4, 30_000)[70_000:]),
    ]
    assert run_substring_dedup(spark, rows, 20) == reference_substring_dedup(rows, 20)


@pytest.mark.parametrize("width", [1, 3, 20])
def test_removes_overlapping_passages_across_shards(spark, width):
    assert run_substring_dedup(
        spark, make_overlapping_documents(width), width, shard_bytes=4_000
    ) == reference_substring_dedup(make_overlapping_documents(width), width)


def test_low_fan_out_hash_collisions_and_small_automata_do_not_affect_results(
    spark, monkeypatch
):
    monkeypatch.setattr(repeated_windows, "MAX_FAN_OUT", 4)
    monkeypatch.setattr(repeated_windows, "CHECK_BITS", 11)
    monkeypatch.setattr(substring_dedup, "_WORDS_PER_AUTOMATON", 50)
    monkeypatch.setattr(substring_dedup, "_MATCHES_PER_STEP", 2)
    assert run_substring_dedup(
        spark, make_overlapping_documents(9), 20, shard_bytes=4_000
    ) == reference_substring_dedup(make_overlapping_documents(9), 20)


@pytest.mark.parametrize("shards_per_region", [1, 3])
def test_keeps_only_first_occurrence_of_passage_repeated_in_every_region(
    spark, monkeypatch, shards_per_region
):
    monkeypatch.setattr(substring_dedup, "_SHARDS_PER_REGION", shards_per_region)
    rows = [
        (doc_id, f"{text} {generate_text(77, 90)}")
        for doc_id, text in make_overlapping_documents(5)
    ]
    assert run_substring_dedup(
        spark, rows, 20, shard_bytes=4_000
    ) == reference_substring_dedup(rows, 20)


def test_matches_do_not_span_document_boundaries(spark):
    rows = [
        (0, "a b c d"),
        *((doc_id, ["a b c d", "a b", "c d"][doc_id % 3]) for doc_id in range(1, 300)),
    ]
    assert run_substring_dedup(spark, rows, 4) == reference_substring_dedup(rows, 4)


def test_scans_input_once_for_sizing_and_once_for_all_three_passes(spark, tmp_path):
    rows = make_overlapping_documents(2)
    path = str(tmp_path / "documents")
    make_texts_df(spark, rows).write.parquet(path)
    with measured(spark, tmp_path) as metrics:
        records(remove_repeated_passages(spark.read.parquet(path)))
    assert metrics.rows_read("documents") == 2 * len(rows)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, "Title\n\na  b\tc\nThe end.\n")]
    result_df = remove_repeated_passages(make_texts_df(spark, rows), window_words=3)
    assert collect_row_counts(result_df) == Counter(
        [(1, "a b c", 3, 0), (2, "Title\n\nThe end.\n", 6, 3)]
    )
