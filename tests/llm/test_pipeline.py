"""Tests that each corpus pipeline stage passes its output to the next. All toxic examples are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_texts,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import collect_column, make_df, records

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_documents_pass_through_all_stages(spark, tmp_path):
    long_text = generate_text(1, 3_000)
    texts = [
        long_text,
        long_text + " ",
        long_text + "more",
        "you stupid idiot",
        *(generate_text(seed, 100) for seed in range(4, 24)),
    ]
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2], len(text))
        for doc_id, text in enumerate(texts)
    ]
    packed_rows = records(
        corpus_pipeline.run(spark, write_corpus(tmp_path, rows), str(tmp_path / "out"))
    )
    clean_df, exact_dedup_df, near_dedup_df, mixed_df, _ = (
        spark.read.parquet(str(tmp_path / "out/corpus" / name)) for name in STAGE_NAMES
    )

    unique_doc_ids = list(range(4, 24))
    for df, remaining_duplicate_ids in (
        (clean_df, [0, 1, 2]),
        (exact_dedup_df, [1, 2]),
        (near_dedup_df, [1]),
    ):
        assert collect_column(df, "doc_id") == remaining_duplicate_ids + unique_doc_ids
    assert all(
        df.dtypes == make_df(spark, DOCUMENTS_SCHEMA, []).dtypes
        for df in (clean_df, exact_dedup_df, near_dedup_df, mixed_df)
    )
    word_counts_by_source = Counter(
        row["source"] for row in records(mixed_df) for _ in split_words(row["text"])
    )
    assert word_counts_by_source == {"a": 2_000, "b": 5_500}
    assert Counter(
        row["doc_id"] for row in packed_rows if row["piece"] == 0
    ) == Counter(collect_column(mixed_df, "doc_id"))


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0


@pytest.mark.parametrize(
    ("name", "rows_left"), list(zip(STAGE_NAMES, [15, 9, 9, None, None], strict=True))
)
def test_stage_handles_edge_cases_and_preserves_conflicting_columns(
    spark, tmp_path, name, rows_left
):
    documents_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [{"doc_id": doc_id, "text": text} for doc_id, text in make_edge_case_texts()],
    )
    conflicting_df = with_conflicting_columns(documents_df)
    data_dir = write_corpus(
        tmp_path,
        labels=[(4, None, 0), (4, 1, 0), (2, 1, 1), (None, 1, 1), (5, 1, None)],
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, conflicting_df, data_dir)
    if name == STAGE_NAMES[-1]:
        assert collect_row_counts(
            result_df.filter("piece = 0"), "doc_id"
        ) == collect_row_counts(documents_df, "doc_id")
        return
    result_rows = records(result_df)
    assert (
        result_df.dtypes == conflicting_df.dtypes
        and result_rows
        and rows_left in (None, len(result_rows))
    )
    assert {
        row[column]
        for row in result_rows
        for column in conflicting_df.columns[len(documents_df.columns) :]
    } == {"extra"}
