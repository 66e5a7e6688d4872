"""Find candidate duplicate word windows, shuffling about six bytes per window.

Each window is an entry of three integers: its hash, its document's ``rank`` and its ``start`` offset
in that document. Entries are shuffled between groups in compressed bundles. Each group separates out
its local duplicates and partitions the first entry of each hash by the hash's next digit. After the
last hop, equal hashes are co-located. Groups stay the size of one shard, and a hot hash reaches a
group at most once per sender. One hop supports ``MAX_FAN_OUT`` shards, and two hops its square.
"""

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from shelfmark.llm.words import WordIndex, lengths_to_offsets

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_FAN_OUT = 2**13
# Hash bits left after routing. Collisions are rare within a group, and each costs one text comparison.
CHECK_BITS = 32
BUNDLE_SCHEMA = "target long, hashes binary, rank_steps binary, start_steps binary"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Network:
    """A multi-stage shuffle of ``hops`` stages, each partitioning a group's entries ``fan_out`` ways."""

    fan_out: int
    hops: int
    check_bits: int

    @classmethod
    def for_shards(cls, num_shards: int) -> "Network":
        """Return the network with the fewest hops that has a group for each shard."""
        hops = max(1, math.ceil(math.log(num_shards, MAX_FAN_OUT)))
        fan_out = int(num_shards ** (1 / hops))
        return cls(fan_out + (fan_out**hops < num_shards), hops, CHECK_BITS)

    def enter(
        self, shard: int, hashes: np.ndarray, ranks: np.ndarray, starts: np.ndarray
    ) -> pa.Table:
        """Return the first-hop bundles for a shard's windows, which must be sorted by rank and start."""
        truncated_hashes = hashes % min(
            2**self.check_bits * self.fan_out**self.hops, 2**63
        )
        return self._deal(
            shard, np.stack([truncated_hashes.view(np.int64), ranks, starts])
        )

    def repeats(self, bundles: DataFrame) -> DataFrame:
        """Return ``rank`` and ``start`` of each window whose hash also occurs at ``earlier_rank`` and ``earlier_start``."""

        def forward_bundles(key: tuple[pa.Scalar], group_bundles: pa.Table) -> pa.Table:
            group = key[0].as_py()
            if group < 0:
                return group_bundles
            entries = _unpack_bundles(group_bundles)
            return self._deal(group, entries[:, np.lexsort((entries[2], entries[1]))])

        def link_duplicates(group_bundles: pa.Table) -> pa.Table:
            entries = _unpack_bundles(group_bundles)
            entries = entries[:, _mark_first_and_duplicates(entries[0])[1]]
            hashes, ranks, starts = entries[:, np.lexsort(entries[::-1])]
            duplicate_idx = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
            # Within a document, link to the previous occurrence so that periodic text forms one contiguous match.
            earlier_idx = np.where(
                ranks[duplicate_idx - 1] == ranks[duplicate_idx],
                duplicate_idx - 1,
                np.searchsorted(hashes, hashes[duplicate_idx]),
            )
            columns = [
                ranks[duplicate_idx],
                starts[duplicate_idx],
                ranks[earlier_idx],
                starts[earlier_idx],
            ]
            return pa.table(columns, ["rank", "start", "earlier_rank", "earlier_start"])

        for _ in range(self.hops - 1):
            bundles = bundles.groupBy("target").applyInArrow(
                forward_bundles, BUNDLE_SCHEMA
            )
        schema = "rank long, start long, earlier_rank long, earlier_start long"
        return bundles.groupBy("target").applyInArrow(link_duplicates, schema)

    def _deal(self, group: int, entries: np.ndarray) -> pa.Table:
        """Bundle local duplicates under a negative target, and partition first occurrences by their next hash digit."""
        is_first, is_duplicate = _mark_first_and_duplicates(entries[0])
        first_entries = entries[:, is_first]
        first_entries[0], digits = np.divmod(first_entries[0], self.fan_out)
        sort_order = np.argsort(
            digits.astype(np.min_scalar_type(self.fan_out)), kind="stable"
        )
        partition_ends = np.cumsum(np.bincount(digits, minlength=self.fan_out))
        bundles = {-1 - group: entries[:, is_duplicate]} | {
            digit * self.fan_out ** (self.hops - 1) + group // self.fan_out: bundle
            for digit, bundle in enumerate(
                np.split(
                    first_entries.take(sort_order, axis=1), partition_ends[:-1], axis=1
                )
            )
            if bundle.size
        }
        compressor = zstandard.ZstdCompressor(level=1)

        def compress(values: np.ndarray) -> bytes:
            byte_planes = (
                np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T
            )
            return compressor.compress(byte_planes.tobytes())

        compressed_rows = [
            list(map(compress, _delta_encode(*bundle))) for bundle in bundles.values()
        ]
        columns = [list(bundles), *map(list, zip(*compressed_rows, strict=True))]
        return pa.table(columns, ["target", "hashes", "rank_steps", "start_steps"])


def compute_window_hashes(
    words: WordIndex, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a 64-bit hash of the ``width``-word window beginning at each of ``starts``."""
    word_ids, vocabulary = words.numbered()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )[word_ids]
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
    return (hashes ^ (hashes >> 29))[starts]


def _mark_first_and_duplicates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the first occurrence of each hash, and all occurrences of duplicated hashes."""
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    return (
        np.diff(np.maximum.accumulate(codes), prepend=-1) > 0,
        np.bincount(codes)[codes] > 1,
    )


def _delta_encode(
    hashes: np.ndarray, ranks: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Delta-encode ranks and starts so that they compress well. Start deltas reset at each new document."""
    rank_deltas = np.diff(ranks, prepend=0)
    return (
        hashes,
        rank_deltas,
        np.where(rank_deltas, starts, np.diff(starts, prepend=0)),
    )


def _delta_decode(
    hashes: np.ndarray, rank_deltas: np.ndarray, start_deltas: np.ndarray
) -> tuple[np.ndarray, ...]:
    prefix_sums = lengths_to_offsets(start_deltas)
    first_entry_idx = np.maximum.accumulate(
        np.where(rank_deltas, np.arange(len(hashes)), 0)
    )
    return (
        hashes,
        np.cumsum(rank_deltas),
        prefix_sums[1:] - prefix_sums[first_entry_idx],
    )


def _unpack_bundles(bundles: pa.Table) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()

    def decompress(compressed: bytes) -> np.ndarray:
        byte_planes = np.frombuffer(
            decompressor.decompress(compressed), np.uint8
        ).reshape(8, -1)
        return np.frombuffer(byte_planes.T.tobytes(), "<i8")

    rows = zip(*bundles.drop_columns("target").to_pydict().values(), strict=True)
    return np.concatenate(
        [_delta_decode(*map(decompress, row)) for row in rows], axis=1
    )
