"""Best-fit bin packing computed from a histogram of chunk lengths.

Chunks of equal length are interchangeable, as are sequences with the same contents, so the planner
assigns them in bulk. The plan's size depends only on the capacity, yet the packing is identical to
placing every chunk in the corpus individually.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class BinLayout(NamedTuple):
    """A count of ``sequences`` with identical ``contents``, given as ordered (length, chunk count) pairs."""

    sequences: int
    contents: tuple[tuple[int, int], ...]


class SlotRange(NamedTuple):
    """Placement of the chunks of one length with ``first_rank <= rank < end_rank``."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


SLOTS_SCHEMA = ", ".join(f"{field} long" for field in SlotRange._fields)


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[BinLayout]:
    """Pair chunks longer than a third of the capacity, then pack the rest with best-fit decreasing."""
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must hold from 1 to {capacity} tokens")
    large_counts = {
        length: count for length, count in histogram.items() if 3 * length > capacity
    }
    layouts_by_space = defaultdict(list)
    for layout in _pair_large_pieces(large_counts, capacity):
        layouts_by_space[
            capacity
            - sum(length * num_chunks for length, num_chunks in layout.contents)
        ].append(layout)
    for length in sorted(histogram.keys() - large_counts.keys(), reverse=True):
        _pack_best_fit(layouts_by_space, length, histogram[length], capacity)
    return [
        layout
        for free_space in sorted(layouts_by_space)
        for layout in layouts_by_space[free_space]
    ]


def assign_slots(layouts: list[BinLayout]) -> Iterator[SlotRange]:
    """Number the sequences from 0 and assign them consecutive rank ranges for each chunk length."""
    next_rank, next_sequence = defaultdict(int), 0
    for num_sequences, contents in layouts:
        offset = 0
        for length, num_chunks in contents:
            first_rank = next_rank[length]
            next_rank[length] += num_sequences * num_chunks
            yield SlotRange(
                length, first_rank, next_rank[length], next_sequence, num_chunks, offset
            )
            offset += length * num_chunks
        next_sequence += num_sequences


def _pair_large_pieces(
    large_counts: Mapping[int, int], capacity: int
) -> Iterator[BinLayout]:
    """Pair the longest remaining chunk with the longest one that still fits. A third large chunk never fits."""
    remaining = dict(large_counts)
    for length in sorted(remaining, reverse=True):
        for other_length in range(min(length, capacity - length), capacity // 3, -1):
            num_pairs = (
                remaining[length] // 2
                if other_length == length
                else min(remaining[length], remaining.get(other_length, 0))
            )
            if num_pairs:
                remaining[length] -= num_pairs
                remaining[other_length] -= num_pairs
                yield BinLayout(num_pairs, ((length, 1), (other_length, 1)))
        if remaining[length]:
            yield BinLayout(remaining[length], ((length, 1),))


def _pack_best_fit(
    layouts_by_space: defaultdict[int, list[BinLayout]],
    length: int,
    count: int,
    capacity: int,
) -> None:
    """Place chunks in the bins with the least sufficient free space; a bin stays the best fit until no more fit."""
    while count:
        free_space = next(
            (space for space in range(length, capacity) if layouts_by_space.get(space)),
            capacity,
        )
        available_bins, contents = (
            layouts_by_space[free_space].pop()
            if free_space < capacity
            else BinLayout(count, ())
        )
        chunks_per_bin = min(free_space // length, count)
        filled_bins = min(available_bins, count // chunks_per_bin)
        layouts_by_space[free_space - chunks_per_bin * length].append(
            BinLayout(filled_bins, (*contents, (length, chunks_per_bin)))
        )
        if contents and filled_bins < available_bins:
            layouts_by_space[free_space].append(
                BinLayout(available_bins - filled_bins, contents)
            )
        count -= filled_bins * chunks_per_bin
