"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and multi-index hashing.

Texts are read once and fingerprinted map-side. Only ids and 8-byte fingerprints are shuffled, and
identical fingerprints are deduplicated before the search.
"""

import sys
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from shelfmark.llm.groups import with_group_aggregates
from shelfmark.llm.hamming_index import cluster_fingerprints
from shelfmark.llm.rows import document_key, filter_documents_by_keys, text_or_empty
from shelfmark.llm.words import WordIndex, iter_text_batches, expand_ranges
from shelfmark.operators.joins import salted_join
from shelfmark.sources.workspace import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents are connected when their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved.
    """
    with_roots = materialize(
        _assign_group_roots(documents, shingle_words, max_distance)
    )
    members = with_roots.select("key.doc_id", "fingerprint", "root")
    components = with_group_aggregates(
        members,
        ["root"],
        spread_by="doc_id",
        totals={"component_id": (F.min, "doc_id")},
    )
    return components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each group found by ``near_duplicate_groups``."""
    min_keys = (
        _assign_group_roots(documents, shingle_words, max_distance)
        .groupBy("root")
        .agg(F.min("key").alias("key"))
    )
    return filter_documents_by_keys(documents, min_keys.select("key"))


def simhash_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's 64-bit SimHash as a signed long.

    Shingles are all runs of ``shingle_words`` words, ASCII-lowercased and joined by spaces; a shorter
    text is a single shingle. A bit is set if it is set in more than half of the shingles' XXH64 hashes.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(WordIndex(batch), shingle_words)
                    for batch in iter_text_batches(texts)
                ]
            )
        )

    return simhash(text)


def _assign_group_roots(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and its group's smallest fingerprint as ``root``."""
    fingerprints = materialize(
        documents.select(
            document_key().alias("key"),
            simhash_fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    joined = salted_join(
        fingerprints,
        cluster_fingerprints(fingerprints, max_distance),
        "fingerprint",
        spread_by="key",
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _compute_fingerprints(words: WordIndex, shingle_words: int) -> np.ndarray:
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    first_word_idx = expand_ranges(words.first[:-1], shingle_counts)
    text_idx = words.owner[first_word_idx]
    joined_words, offsets = words.spaced()
    starts = memoryview(offsets[first_word_idx])
    ends = memoryview(
        offsets[np.minimum(first_word_idx + shingle_words, words.first[text_idx + 1])]
        - 1
    )
    shingles = map(joined_words.lower().__getitem__, map(slice, starts, ends))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
    )

    # Count set bits one byte at a time: multiply each text's histogram of byte values by a byte-to-bits table.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bit_counts = [
        np.bincount(
            text_idx * 256 + byte_values, minlength=256 * len(shingle_counts)
        ).reshape(-1, 256)
        @ byte_to_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )
