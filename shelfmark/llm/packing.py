"""Pack tokenized documents into fixed-capacity sequences, splitting only those that exceed the capacity.

``cut_pieces`` tokenizes and splits, ``pack_pieces`` assigns each piece to a sequence, and ``assemble_sequences``
concatenates the token ids. Packing preserves all input columns, so a job that needs only the
layout can drop the ids first to avoid shuffling them.
"""

import os
import sys
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from shelfmark.functions.columns import unique_column_name
from shelfmark.llm.bin_plan import SLOTS_SCHEMA, plan_layouts, assign_slots
from shelfmark.llm.groups import with_prefix_sums
from shelfmark.llm.rows import text_or_empty, with_struct_fields
from shelfmark.llm.tokenizing import TOKEN_ID_DTYPE, BatchTokenizer
from shelfmark.llm.words import (
    iter_text_batches,
    to_binary_array,
    expand_ranges,
    lengths_to_offsets,
)
from shelfmark.sources.tables import create_literal_table
from shelfmark.sources.workspace import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def cut_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit) per piece.

    Each document is tokenized and terminated with ``end_id``, so a null or empty text yields only that id. A document
    longer than ``capacity`` is split into full pieces, preceded by a piece that holds the remainder.
    Rows are processed independently, including those with null or duplicate ids. ``tokenizer_path`` is a
    ``tokenizers`` file on the driver, by default ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    # Workers reuse broadcast values across tasks, so caching the tokenizer there avoids rebuilding it.
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if "tokenizer" not in tokenizer_broadcast.value:
                tokenizer_broadcast.value["tokenizer"] = BatchTokenizer(
                    tokenizer_broadcast.value["definition"]
                )
            row_offset = 0
            for texts in iter_text_batches(batch["text"]):
                ids, offsets = tokenizer_broadcast.value["tokenizer"].encode(texts)
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                yield _split_into_pieces(
                    batch["doc_id"].slice(row_offset, len(texts)),
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    capacity,
                )
                row_offset += len(texts)
                pa.default_memory_pool().release_unused()

    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty())
    ).toDF("doc_id", "text")
    return texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``piece`` and ``length``.

    Pieces longer than a third of the capacity are matched greedily, at most two per sequence. Smaller pieces
    then fill the remaining space by best fit. Sequences are numbered from 0 and have no gaps. Pieces of equal
    length are assigned slots in hash order, and duplicate pieces each get their own slot.

    Only the histogram of lengths, at most ``capacity`` entries, is collected to the driver. The broadcast
    plan has a few layouts per length, regardless of corpus size.
    """
    random_key = xxhash64("doc_id", "piece").alias("random_key")
    keyed_pieces = materialize(
        pieces.select(struct("*").alias("row"), "length", random_key)
    )
    # Map out-of-range lengths to 0, which the planner rejects.
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = dict(keyed_pieces.groupBy(length_or_zero).count().collect())
    slots = create_literal_table(
        pieces.sparkSession,
        assign_slots(plan_layouts(histogram, capacity)),
        SLOTS_SCHEMA,
    )
    placement = struct(
        expr("first_sequence + (before - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (before - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )
    placement_name = unique_column_name(pieces, "place")
    packed_pieces = (
        with_prefix_sums(keyed_pieces, "length", "random_key", lit(1))
        .join(broadcast(slots), "length")
        .filter("before >= first_rank AND before < end_rank")
        .select("row.*", placement.alias(placement_name))
    )
    return with_struct_fields(packed_pieces, col(placement_name)).drop(placement_name)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``length``, and its pieces' ``doc_ids`` and ``offsets`` in order."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            "length",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    id_bytes = to_binary_array(
        token_ids.view(np.uint8),
        lengths_to_offsets(ends - starts) * TOKEN_ID_DTYPE.itemsize,
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": id_bytes.cast(pa.binary()),
        }
    )
