"""Tests that each source meets its budget exactly, using whole-document repeats and at most one truncation."""

from collections import Counter, defaultdict

import pytest

from shelfmark.llm.mixing import (
    mix_documents,
    weight_by_name,
    plan_mix,
    weight_round_robin,
)
from shelfmark.llm.queries import MIX_SETTINGS, source_mix
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_texts,
    generate_text,
    read_stored_rows,
    collect_row_counts,
    split_words,
)
from tests.support import make_df, records, session_settings

SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: [3, 1, 2][i % 3] for i, name in enumerate(names)}
    targets = {}
    while weights:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name, weight in weights.items()
            if weight * budget_per_weight > 2 * sizes[name]
        ]
        for name in capped_sources or list(weights):
            targets[name] = min(weights.pop(name) * budget_per_weight, 2 * sizes[name])
    return targets


def assert_exact_mix(plan, rows):
    expected = Counter(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    )
    assert (
        Counter((row["doc_id"], row["size"], row["source"]) for row in plan) == expected
    )
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row["source"]].append(row)
    sizes = {
        name: sum(row["size"] for row in source_rows)
        for name, source_rows in rows_by_source.items()
    }
    for name, target in reference_targets(sizes).items():
        source_rows = rows_by_source[name]
        assert all(
            row["source_size"] == sizes[name] and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 0.5
        epochs = [row["taken"] / row["size"] for row in source_rows if row["size"]] or [
            0
        ]
        assert max(epochs) <= min(2, int(min(epochs)) + 1)
        assert sum(not float(epoch_count).is_integer() for epoch_count in epochs) <= 1


def test_edge_cases_match_reference(spark):
    sources = [None, "b", "B", "é", "a", ""]
    rows = [
        (*row, sources[i % 6]) for i, row in enumerate(make_edge_case_texts())
    ] * 2 + [(30, None, "wordless")]
    assert_exact_mix(
        records(plan_mix(make_df(spark, SCHEMA, rows), **MIX_SETTINGS)), rows
    )


def test_job_matches_reference_on_sample_documents(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_exact_mix(records(source_mix(spark, sample_dir)), rows)


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    rows = [(1, "w " * 10, "a"), (2, "w " * 100, "b"), (3, "w " * 50, "c")]
    plan_df = plan_mix(make_df(spark, SCHEMA, rows), **MIX_SETTINGS)
    assert collect_row_counts(plan_df, "source", "target", "taken") == Counter(
        [("a", 20, 20), ("b", 120, 120), ("c", 100, 100)]
    )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id % 9), "ab"[doc_id % 2])
        for doc_id in range(300)
    ]
    documents_df = make_df(spark, SCHEMA, rows)

    def collect_allocations(df, seed):
        return collect_row_counts(
            plan_mix(df, weight_round_robin([1]), total_share=0.5, seed=seed),
            "doc_id",
            "taken",
        )

    baseline = collect_allocations(documents_df, seed=0)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_allocations(documents_df.repartition(7), seed=0)
            == baseline
            != collect_allocations(documents_df, seed=1)
        )


def test_mix_repeats_truncates_and_drops_documents(spark):
    rows = [
        (1, " a\tb\nc d ", "en", None, 9),
        (2, "e f", "en", "unwanted", 3),
        (3, None, None, None, None),
    ]
    mixed_df = mix_documents(
        make_df(spark, DOCUMENTS_SCHEMA, rows), weight_by_name({None: 1})
    )
    assert collect_row_counts(mixed_df) == Counter(
        [rows[0], (1, " a\tb", "en", None, 4)]
    )


def test_duplicate_rows_are_counted_separately(spark):
    mixed_df = mix_documents(
        make_df(spark, SCHEMA, [(None, "a b", "s")] * 2),
        weight_by_name({}, default=1),
        total_share=3,
    )
    assert collect_row_counts(mixed_df) == Counter({(None, "a b", "s"): 4})
