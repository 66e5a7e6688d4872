"""Substring deduplication with sharded Aho-Corasick automata.

Documents are compressed and hash-partitioned once into shards of a few megabytes. Each shard is read three times:

1. Hash every sliding window of words to find candidate duplicate spans.
2. Extract those spans and compare their text across the corpus. This verifies the duplicate passages
   and finds the first occurrence of each. A hash match alone never removes a word.
3. Build automata from the shard's verified passages, scan its documents for every occurrence, and
   remove all but the first occurrence in the corpus.

Automata stay small and each document is matched only against those of its own shard, so the work scales
linearly with the corpus. Verification runs in stages so that very frequent passages do not cause skew.
"""

import math
import sys
from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from shelfmark.llm.repeated_windows import BUNDLE_SCHEMA, Network, compute_window_hashes
from shelfmark.llm.rows import text_or_empty
from shelfmark.llm.words import (
    WordIndex,
    to_binary_array,
    ranges_to_mask,
    lengths_to_offsets,
    split_ranges_by_size,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW_WORDS = 20
SHARD_BYTES = 2**22

_ROW_BYTES = 32
_SHARDS_PER_REGION = 2**13
_WORDS_PER_AUTOMATON = 2**18
_MATCHES_PER_STEP = 2**20
_CANDIDATE_SCHEMA = "passage binary, shard long, word long, length long, rank long, start long, occurrences long"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long"


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_words`` and ``n_removed`` for every row.

    A word and its trailing whitespace are removed if the word is in a window of ``window_words`` words
    that also occurs earlier: at a smaller ``doc_id``, or earlier in the same text. Windows are compared on
    the original input. Null texts become empty, and texts shorter than a window are unchanged. Rows that
    share an ID are ordered by text, so only one of a set of duplicate rows keeps its words. Null IDs sort
    last. Other columns are not read.
    """
    total_bytes = (
        documents.agg(F.sum(octet_length(text_or_empty()) + _ROW_BYTES)).first()[0] or 0
    )
    shard_count = max(
        math.ceil(total_bytes / shard_bytes),
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    network = Network.for_shards(shard_count)
    shard_id = pmod(xxhash64("rank"), lit(shard_count))
    null_id_rank = lit(2**63 - 1) - shiftrightunsigned(xxhash64("text"), 32)
    shards = (
        documents.select(
            col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
        )
        .withColumn("rank", coalesce("doc_id", null_id_rank))
        .select(
            "doc_id",
            "rank",
            shard_id.alias("shard"),
            _compress_text(col("text")).alias("compressed"),
        )
        .repartition("shard")
        .groupBy("shard")
    )

    def hash_windows(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        shard = _Shard(rows)
        starts = shard.words.window_starts(window_words)
        return network.enter(
            key[0].as_py(),
            compute_window_hashes(shard.words, starts, window_words),
            *shard.places(starts),
        )

    def extract_candidates(rows: pa.Table, window_masks: pa.Table) -> pa.Table:
        return _Shard(rows).candidates(window_masks, window_words)

    def deduplicate_shard(rows: pa.Table, passages: pa.Table) -> pa.Table:
        shard = _Shard(rows)
        return shard.without(shard.repeated_words(passages))

    repeats = network.repeats(shards.applyInArrow(hash_windows, BUNDLE_SCHEMA))
    window_masks = _merge_repeats_into_masks(repeats).withColumn("shard", shard_id)
    candidates = shards.cogroup(window_masks.groupBy("shard")).applyInArrow(
        extract_candidates, _CANDIDATE_SCHEMA
    )
    return shards.cogroup(_verify_candidates(candidates).groupBy("shard")).applyInArrow(
        deduplicate_shard, _RESULT_SCHEMA
    )


def _compress_text(text: Column) -> Column:
    """Compress text with Zstandard, which makes prose a third smaller than Spark's default shuffle codec does."""

    @arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        return pa.array(
            [compressor.compress(value.as_py()) for value in texts], pa.binary()
        )

    return compress(text.cast("binary"))


def _merge_repeats_into_masks(repeats: DataFrame) -> DataFrame:
    """Merge nearby repeats into 64-bit ``windows`` masks relative to ``start``, for both sides of each match.

    Masks are aligned to the earlier occurrence, so all copies of a passage are split at the same words.
    """
    masks = repeats.groupBy(
        "rank",
        "earlier_rank",
        expr("int(start - earlier_start % 64)").alias("base"),
        expr("int(earlier_start - earlier_start % 64)").alias("earlier_base"),
    ).agg(expr("bit_or(shiftleft(1L, int(earlier_start % 64)))").alias("windows"))
    explode_expr = "inline(array(struct(rank, base AS start), struct(earlier_rank AS rank, earlier_base AS start)))"
    return masks.selectExpr(explode_expr, "windows").distinct()


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the passages that each shard holds a later occurrence of, with their first position in the corpus.

    A passage can occur in every shard, so to avoid skew its copies are first compared within regions
    (groups of shards). Only the earliest copy in each region, the leader, carries its text into the global
    comparison. The result is then propagated to the rest of the region.
    """
    position = struct("rank", "start")
    region = expr(f"shard div {_SHARDS_PER_REGION}")
    is_leader = position == col("leader")
    return (
        candidates.withColumn(
            "leader", F.min(position).over(Window.partitionBy("passage", region))
        )
        .withColumns(
            {
                "passage": when(is_leader, col("passage")),
                "follows": when(~is_leader, col("leader")),
            }
        )
        .withColumn(
            "first", F.min("leader").over(Window.partitionBy("passage", "follows"))
        )
        .withColumn(
            "first", F.min("first").over(Window.partitionBy("leader", "length"))
        )
        .filter((col("occurrences") > 1) | (position != col("first")))
        .select("shard", "word", "length", "first.rank", "first.start")
    )


class _Shard:
    """The sorted documents of one shard. A position is a document's rank and a word offset within it."""

    def __init__(self, rows: pa.Table) -> None:
        decompressor = zstandard.ZstdDecompressor()
        texts = pa.array(
            map(decompressor.decompress, rows["compressed"].to_pylist()),
            pa.large_binary(),
        )
        decompressed = rows.drop_columns("compressed").append_column("text", texts)
        self.rows = decompressed.sort_by([("rank", "ascending"), ("text", "ascending")])
        self.ranks = self.rows["rank"].to_numpy()
        self.words = WordIndex(self.rows["text"].combine_chunks())

    def places(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert shard-level word indices to positions: document ranks and word offsets."""
        doc_indices = self.words.owner[word_indices]
        return (
            self.ranks[doc_indices],
            word_indices - self._first_words(self.ranks)[doc_indices],
        )

    def candidates(self, window_masks: pa.Table, window_words: int) -> pa.Table:
        """Return the distinct passages covered by runs of windows, with their first position and count in the shard."""
        masks = (
            window_masks["windows"]
            .to_numpy()
            .astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)
        )
        edges = np.diff(
            np.pad(
                np.unpackbits(masks, axis=1, bitorder="little").view(np.int8),
                ((0, 0), (1, 1)),
            )
        )
        (mask_indices, run_starts), (_, run_ends) = np.nonzero(edges == 1), np.nonzero(
            edges == -1
        )
        bases = (
            self._first_words(window_masks["rank"].to_numpy())
            + window_masks["start"].to_numpy()
        )
        span_starts, lengths = np.unique(
            [
                bases[mask_indices] + run_starts,
                run_ends - run_starts + window_words - 1,
            ],
            axis=1,
        )

        joined, offsets = self.words.spaced()
        bounds = zip(
            offsets[span_starts].tolist(),
            offsets[span_starts + lengths].tolist(),
            strict=True,
        )
        texts = [joined[start:end] for start, end in bounds]
        counts = Counter(texts)
        first_index_by_text = {
            text: index for index, text in reversed(list(enumerate(texts)))
        }
        unique_indices = np.array(
            [first_index_by_text[text] for text in counts], np.int64
        )
        ranks, starts = self.places(span_starts[unique_indices])
        return pa.table(
            {
                "passage": pa.array(list(counts), pa.binary()),
                "shard": pa.repeat(self.rows["shard"][0], len(unique_indices)),
                "word": span_starts[unique_indices],
                "length": lengths[unique_indices],
                "rank": ranks,
                "start": starts,
                "occurrences": pa.array(list(counts.values()), pa.int64()),
            }
        )

    def repeated_words(self, passages: pa.Table) -> np.ndarray:
        """Return a mask of the words in every occurrence of a passage after its first in the corpus."""
        passage_starts, lengths, first_ranks, first_starts = (
            passages[name].to_numpy() for name in ("word", "length", "rank", "start")
        )
        duplicate_mask = np.zeros(len(self.words.starts), bool)
        for match_ends, passage_ids in _find_occurrences(
            self.words, passage_starts, lengths
        ):
            match_starts = match_ends - lengths[passage_ids]
            ranks, starts = self.places(match_starts)
            is_later = (ranks > first_ranks[passage_ids]) | (
                (ranks == first_ranks[passage_ids])
                & (starts > first_starts[passage_ids])
            )
            is_duplicate = is_later & (
                self.words.owner[match_starts] == self.words.owner[match_ends - 1]
            )
            duplicate_mask |= ranges_to_mask(
                match_starts[is_duplicate],
                match_ends[is_duplicate],
                len(duplicate_mask),
            )
        return duplicate_mask

    def without(self, drop_mask: np.ndarray) -> pa.Table:
        """Return the shard's output rows with the masked words removed."""
        words = self.words
        span_ends = np.minimum(
            np.append(words.starts, len(words.data))[1:],
            words.text_offsets[words.owner + 1],
        )
        output_bytes = words.data[
            ~ranges_to_mask(
                words.starts[drop_mask], span_ends[drop_mask], len(words.data)
            )
        ]
        offsets = words.text_offsets - lengths_to_offsets(
            words.per_text((span_ends - words.starts) * drop_mask)
        )
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "text": to_binary_array(output_bytes, offsets).cast(
                    pa.string(), safe=False
                ),
                "n_words": words.counts,
                "n_removed": words.per_text(drop_mask),
            }
        )

    def _first_words(self, ranks: np.ndarray) -> np.ndarray:
        return self.words.first[np.searchsorted(self.ranks, ranks)]


def _find_occurrences(
    words: WordIndex, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the exclusive end word index and the passage index of every match, in batches of bounded size."""
    if not len(starts):
        return
    encoded, width = _encode_words(words)
    for start, end in split_ranges_by_size(lengths, _WORDS_PER_AUTOMATON):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index in range(start, end):
            automaton.add_word(
                encoded[
                    starts[index] * width : (starts[index] + lengths[index]) * width
                ],
                index,
            )
        automaton.make_automaton()
        matches = automaton.iter(encoded)
        while len(
            batch := np.fromiter(
                chain.from_iterable(islice(matches, _MATCHES_PER_STEP)), np.int64
            )
        ):
            yield (batch[::2] + 1) // width, batch[1::2]


def _encode_words(words: WordIndex) -> tuple[str, int]:
    """Encode each word's ID as fixed-width base-64 digits, and return the encoded string and the width.

    The first digit of each word is flagged, so matches align with word boundaries. The fixed width makes
    an automaton's depth independent of word length.
    """
    word_ids, vocabulary = words.numbered()
    digits = [
        (word_ids >> shift & 63).astype(np.uint8)
        for shift in range(0, len(vocabulary).bit_length(), 6)
    ]
    digits[0] += 64
    return (np.stack(digits, axis=1) + 1).tobytes().decode("latin-1"), len(digits)
