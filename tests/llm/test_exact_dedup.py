"""Tests that block-based exact deduplication groups texts if and only if they are equal ignoring whitespace."""

from collections import Counter, defaultdict
from itertools import product

from shelfmark.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import (
    id_order,
    make_edge_case_texts,
    make_texts_df,
    collect_row_counts,
    split_words,
)
from tests.support import make_df

RESULT_COLUMNS = "doc_id", "text", "keep_id", "group_size", "kept"


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append((doc_id, text))
    result = Counter()
    for members in groups.values():
        members.sort(key=lambda row: (-len(row[1] or ""), id_order(row[0])))
        result.update(
            (*row, members[0][0], len(members), rank == 0)
            for rank, row in enumerate(members)
        )
    return result


def test_edge_cases_match_reference(spark):
    marked_df = mark_exact_duplicates(
        make_texts_df(spark, make_edge_case_texts()), block_bytes=2**14
    )
    assert collect_row_counts(marked_df, *RESULT_COLUMNS) == reference_exact_dedup(
        make_edge_case_texts()
    )


def test_distinct_texts_with_shared_blocks_prefixes_and_lengths_are_not_grouped(spark):
    texts = [
        "".join(letters)
        for length in range(8)
        for letters in product("aé ", repeat=length)
    ]
    rows = list(enumerate(texts))
    assert collect_row_counts(
        mark_exact_duplicates(make_texts_df(spark, rows), block_bytes=3),
        *RESULT_COLUMNS,
    ) == reference_exact_dedup(rows)


def test_handles_skewed_duplicate_group(spark):
    rows = [
        (doc_id, "the same old text" if doc_id % 2 else f"the same {doc_id // 6}")
        for doc_id in range(4_000)
    ]
    assert collect_row_counts(
        mark_exact_duplicates(make_texts_df(spark, rows), block_bytes=4),
        *RESULT_COLUMNS,
    ) == reference_exact_dedup(rows)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "a b", "x"),
        (3, "a  b", "z"),
        (3, "a  b", "y"),
        (4, "a\n\tb", "x"),
        (5, "A b", "x"),
    ]
    deduplicated_df = drop_exact_duplicates(
        make_df(spark, "doc_id long, text string, lang string", rows)
    )
    assert collect_row_counts(deduplicated_df) == Counter(
        [(3, "a  b", "y"), (5, "A b", "x")]
    )
