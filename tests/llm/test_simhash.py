"""Tests that SimHash fingerprints, Hamming search and connected components match a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from shelfmark.llm.components import connected_components
from shelfmark.llm.hamming_index import cluster_fingerprints
from shelfmark.llm.queries import simhash_groups
from shelfmark.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    id_order,
    make_edge_case_texts,
    generate_text,
    read_stored_rows,
    make_texts_df,
    collect_row_counts,
    split_words,
)
from tests.support import make_df


def reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(value):
    return value - 2**64 if value >= 2**63 else value


def group_by_hamming_distance(fingerprints, max_distance):
    unvisited = set(fingerprints)
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbours = {
                candidate
                for candidate in unvisited
                if (member ^ candidate).bit_count() <= max_distance
            }
            unvisited -= neighbours
            group.extend(neighbours)
        yield set(group)


def reference_near_duplicate_groups(rows):
    fingerprint_rows = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    for group in group_by_hamming_distance([value for _, value in fingerprint_rows], 4):
        members = [row for row in fingerprint_rows if row[1] in group]
        yield from (
            (*row, min((doc_id for doc_id, _ in members), key=id_order))
            for row in members
        )


def test_edge_cases_match_reference(spark):
    rows = [
        *make_edge_case_texts(),
        (10, generate_text(4, 30_000).upper() + " tail"),
        (11, "ONE"),
        (12, "a b c"),
        (13, "a b c d e"),
    ]
    expected = Counter(
        (doc_id, signed(value), component_id)
        for doc_id, value, component_id in reference_near_duplicate_groups(rows)
    )
    assert (
        collect_row_counts(near_duplicate_groups(make_texts_df(spark, rows)))
        == expected
    )


def test_job_matches_reference_on_sample_documents(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = Counter(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in reference_near_duplicate_groups(rows)
    )
    assert collect_row_counts(simhash_groups(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    ("distance", "segments", "cell_rows"),
    [(4, 3, 64), (4, 2, 2**15), (3, 4, 200), (0, None, 64)],
)
def test_hamming_search_finds_all_matches_in_isolated_pairs_and_dense_cells(
    spark, distance, segments, cell_rows
):
    rng = random.Random(distance)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    random_fingerprints = [rng.getrandbits(64) for _ in range(400)]
    dense_cluster = [flip_random_bits(2**64 - 1, rng.randint(2, 5)) for _ in range(500)]
    fingerprints = [
        *random_fingerprints,
        *dense_cluster,
        *(
            flip_random_bits(value, distance + rng.randint(0, 1))
            for value in random_fingerprints
        ),
    ]
    groups = [
        sorted(map(signed, group))
        for group in group_by_hamming_distance(fingerprints, distance)
    ]
    fingerprints_df = make_df(
        spark, "fingerprint long", [(signed(value),) for value in fingerprints]
    )
    clusters_df = cluster_fingerprints(fingerprints_df, distance, segments, cell_rows)
    assert collect_row_counts(clusters_df) == Counter(
        (value, group[0]) for group in groups for value in group[1:]
    )


def test_connected_components_resolves_long_paths_in_any_node_order(spark):
    shuffled_nodes = random.Random(1).sample(range(1_000, 1_060), 60)
    paths = [list(range(60)), shuffled_nodes]
    edges = [
        (max(pair), min(pair))
        for path in paths
        for pair in zip(path, path[1:], strict=False)
    ]
    components_df = connected_components(
        make_df(spark, "node long, parent long", edges + edges)
    )
    assert collect_row_counts(components_df) == Counter(
        (node, min(path)) for path in paths for node in path if node != min(path)
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    long_text = generate_text(7, 3_000)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (3, long_text + " more"),
        (None, long_text.upper()),
        (9, generate_text(8, 50)),
    ]
    assert collect_row_counts(
        drop_near_duplicates(make_texts_df(spark, rows))
    ) == Counter([rows[1], rows[4]])
