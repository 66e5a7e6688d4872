"""Exact clustering of 64-bit fingerprints within a Hamming distance, using multi-index hashing.

A fingerprint is split into segments whose radii, each plus one, sum to more than the distance. Two
close fingerprints must then be within the radius in some segment (Norouzi, Punjani and Fleet, 2012).
So each segment's small Hamming ball is enumerated and looked up in a table sorted by that segment,
and every candidate match is verified on all 64 bits.

Each table is partitioned into cells by the segment's leading bits. Spark enumerates the flips of those
bits and replicates each fingerprint to the resulting cells. Each task enumerates the remaining flips.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfmark.functions.columns import struct_array_literal
from shelfmark.llm.components import connected_components, scratch_tables
from shelfmark.llm.groups import get_shuffle_partitions
from shelfmark.llm.words import expand_ranges, split_ranges_by_size

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TARGET_CELL_ROWS = 2**15

_CANDIDATES_PER_BATCH = 2**20


@dataclass(frozen=True)
class Segment:
    """A range of ``width`` bits starting at bit ``shift``, searched within Hamming distance ``radius``."""

    shift: int
    width: int
    radius: int


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    segment_count: int | None = None,
    cell_rows: int = TARGET_CELL_ROWS,
) -> DataFrame:
    """Return each non-root ``fingerprint`` with its ``root``, the smallest fingerprint in its connected component.

    ``segment_count`` and ``cell_rows`` affect performance only, not the result. By default segments are about
    as wide as the logarithm of the number of fingerprints, which keeps a lookup to a few matches.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    spark = fingerprints.sparkSession
    with scratch_tables(spark) as write_scratch:
        distinct_fingerprints = write_scratch(
            fingerprints.select("fingerprint").distinct()
        )
        fingerprint_count = distinct_fingerprints.count()
        segments = _build_segments(
            max_distance,
            segment_count or _choose_segment_count(fingerprint_count, max_distance),
        )
        cell_bits = _choose_cell_bits(
            segments, fingerprint_count, cell_rows, get_shuffle_partitions(spark)
        )
        replicated = _replicate_to_cells(distinct_fingerprints, segments, cell_bits)
        bucket_count = ceil(count("*") / cell_rows).alias("parts")
        skewed_cells = write_scratch(
            replicated.groupBy("segment", "cell").agg(bucket_count).filter("parts > 1")
        )

        def cluster_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
            members = np.sort(tile["fingerprint"].to_numpy())
            roots = np.arange(len(members))
            segment = segments[key[0].as_py()]
            cell = key[1].as_py()
            for pairs in _find_close_pairs(
                members.view(np.uint64), segment, cell, cell_bits, max_distance
            ):
                _union_pairs(roots, *pairs)
            non_root_indices = np.flatnonzero(roots != np.arange(len(members)))
            return pa.table(
                {
                    "node": members[non_root_indices],
                    "parent": members[roots[non_root_indices]],
                }
            )

        tiles = _split_skewed_cells(replicated, skewed_cells).groupBy(
            "segment", "cell", "tile"
        )
        edges = tiles.applyInArrow(cluster_tile, "node long, parent long")
        return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _choose_segment_count(fingerprint_count: int, max_distance: int) -> int:
    return min(
        max_distance // 2 + 1, max(2, round(64 / math.log2(fingerprint_count + 2)))
    )


def _build_segments(max_distance: int, segment_count: int) -> list[Segment]:
    """Divide the 64 bits and the distance among the segments as evenly as possible."""
    segment_count = min(segment_count, max_distance + 1)
    widths = [len(range(index, 64, segment_count)) for index in range(segment_count)]
    radii = [
        len(range(index, max_distance + 1, segment_count)) - 1
        for index in range(segment_count)
    ]
    return [
        Segment(sum(widths[:index]), widths[index], radii[index])
        for index in range(segment_count)
    ]


def _choose_cell_bits(
    segments: list[Segment],
    fingerprint_count: int,
    cell_rows: int,
    partition_count: int,
) -> int:
    """Return the fewest leading bits that give at least one cell per partition and about ``cell_rows`` rows per cell at most."""
    min_width = segments[-1].width
    radius = segments[0].radius
    sufficient_bits = (
        bits
        for bits in range(1, min_width)
        if 2**bits
        >= max(
            partition_count,
            fingerprint_count * len(_hamming_ball_masks(bits, radius)) / cell_rows,
        )
    )
    return next(sufficient_bits, min_width)


def _hamming_ball_masks(bits: int, radius: int) -> list[int]:
    """Return every mask of at most ``radius`` set bits among the lowest ``bits``."""
    return [
        sum(1 << bit for bit in set_bits)
        for size in range(radius + 1)
        for set_bits in combinations(range(bits), size)
    ]


def _replicate_to_cells(
    fingerprints: DataFrame, segments: list[Segment], cell_bits: int
) -> DataFrame:
    """Replicate each fingerprint to its home cells and to lower cells within the radius; symmetry covers the higher ones."""
    probes = [
        (index, segment.shift + segment.width - cell_bits, mask)
        for index, segment in enumerate(segments)
        for mask in _hamming_ball_masks(cell_bits, segment.radius)
    ]
    return (
        fingerprints.select(
            "fingerprint",
            inline(struct_array_literal(probes, "segment int, shift int, flips long")),
        )
        .withColumn(
            "home", expr(f"shiftrightunsigned(fingerprint, shift) & {2**cell_bits - 1}")
        )
        .withColumn("cell", expr("home ^ flips"))
        .filter("cell <= home")
        .select("segment", "cell", "fingerprint")
    )


def _split_skewed_cells(replicated: DataFrame, skewed_cells: DataFrame) -> DataFrame:
    """Hash each skewed cell into buckets and create one tile per pair of buckets, so no comparison is missed."""
    bucket_count = coalesce("parts", lit(1))
    bucket = pmod(xxhash64("fingerprint"), bucket_count)
    tile = least(bucket, "other") * bucket_count + greatest(bucket, "other")
    return (
        replicated.join(skewed_cells, ["segment", "cell"], "left")
        .withColumn("other", explode(sequence(lit(0), bucket_count - 1)))
        .select("segment", "cell", tile.alias("tile"), "fingerprint")
    )


def _find_close_pairs(
    members: np.ndarray, segment: Segment, cell: int, cell_bits: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs within ``max_distance``, where the right member's home cell is ``cell``."""
    low_bits = segment.width - cell_bits
    segment_values = (members >> segment.shift) & (2**segment.width - 1)
    prefix_distances = np.bitwise_count((segment_values >> low_bits) ^ cell)
    keys = segment_values & (2**low_bits - 1)
    key_order = np.argsort(keys)
    home_indices = key_order[prefix_distances[key_order] == 0]
    home_keys = keys[home_indices]
    for prefix_distance in range(segment.radius + 1):
        probe_indices = key_order[prefix_distances[key_order] == prefix_distance]
        for mask in _hamming_ball_masks(low_bits, segment.radius - prefix_distance):
            lookup_keys = keys[probe_indices] ^ mask
            match_starts = np.searchsorted(home_keys, lookup_keys, "left")
            match_counts = (
                np.searchsorted(home_keys, lookup_keys, "right") - match_starts
            )
            if not match_counts.any():
                continue
            for start, end in split_ranges_by_size(match_counts, _CANDIDATES_PER_BATCH):
                left = np.repeat(probe_indices[start:end], match_counts[start:end])
                right = home_indices[
                    expand_ranges(match_starts[start:end], match_counts[start:end])
                ]
                is_close = (
                    np.bitwise_count(members[left] ^ members[right]) <= max_distance
                )
                yield left[is_close], right[is_close]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union pairs into ``roots`` in place, so that a tile emits at most one edge per member instead of all its pairs."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
