"""Tests that chunking and packing preserve tokens, and that the packing plan matches sequential bin packing."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfmark.llm import tokenizing
from shelfmark.llm.bin_plan import plan_layouts
from shelfmark.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    cut_pieces,
    pack_pieces,
)
from shelfmark.llm.queries import packed_sequences
from shelfmark.llm.tokenizing import BatchTokenizer
from tests.llm.corpus import make_edge_case_texts, read_stored_rows, make_texts_df
from tests.support import make_df, records


def read_tokenizer_file(name=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(
            range(len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def reference_bin_packing(lengths, capacity):
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    bins = []
    while large_lengths:
        bins.append([large_lengths.pop(0)])
        if paired_length := next(
            (length for length in large_lengths if length + bins[-1][0] <= capacity),
            None,
        ):
            large_lengths.remove(paired_length)
            bins[-1].append(paired_length)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_bins := [
            contents for contents in bins if sum(contents) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return Counter(map(sum, bins))


def check_and_count_sequence_sizes(packed_rows):
    """Assert that each sequence is contiguous from offset 0, and return the number of sequences of each size."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
    return Counter(sum(length for _, length in spans) for spans in sequences.values())


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_batch_tokenizer_matches_per_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 3_000)
    rng = random.Random(1)
    fragments = [
        *"aZé9.,'!  \n\t\r\v\x00\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000文😀",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(5_000)
    ]
    reference_tokenizer = Tokenizer.from_str(read_tokenizer_file(name))
    batch_tokenizer = BatchTokenizer(read_tokenizer_file(name))
    for batch in (texts[:100], texts, [""], [], texts[::-1]):
        token_ids, offsets = batch_tokenizer.encode(pa.array(batch, pa.string()))
        actual = [
            token_ids[start:end].tolist()
            for start, end in zip(offsets, offsets[1:], strict=False)
        ]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in batch
        ]


@pytest.mark.parametrize("capacity", [1, 2, 9, 12, 50])
def test_histogram_plan_matches_sequential_bin_packing(capacity):
    rng = random.Random(capacity)
    for _ in range(100):
        lengths = rng.choices(
            rng.choices(range(1, capacity + 1), k=rng.randint(1, 12)),
            k=rng.randint(0, 80),
        )
        layouts = plan_layouts(Counter(lengths), capacity)
        bins = [
            [size for size, n_pieces in contents for _ in range(n_pieces)]
            for n_bins, contents in layouts
            for _ in range(n_bins)
        ]
        assert Counter(length for contents in bins for length in contents) == Counter(
            lengths
        )
        assert Counter(map(sum, bins)) == reference_bin_packing(lengths, capacity)


def test_edge_cases_round_trip_through_packed_sequences(spark):
    rows = [
        *make_edge_case_texts(),
        (20, "a" + " a" * 1022),
        (21, "a" + " a" * 1023),
        *[(22, "tie")] * 700,
    ]
    packed_df = pack_pieces(cut_pieces(make_texts_df(spark, rows)))
    sequences = {
        row["sequence_id"]: row["ids"] for row in records(assemble_sequences(packed_df))
    }
    actual = Counter(
        (
            *list(row.values())[:4],
            sequences[row["sequence_id"]][4 * row["offset"] :][: 4 * row["length"]],
        )
        for row in records(packed_df)
    )
    assert actual == Counter(reference_pieces(rows, 1024))
    assert check_and_count_sequence_sizes(records(packed_df)) == reference_bin_packing(
        [piece[3] for piece in actual.elements()], 1024
    )


def test_job_matches_reference_on_sample_documents(spark, sample_dir):
    packed_rows = records(packed_sequences(spark, sample_dir))
    pieces = list(
        reference_pieces(
            read_stored_rows(sample_dir, "documents", "doc_id", "text"), 1024
        )
    )
    expected = Counter((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)
    assert Counter(tuple(row.values())[:5] for row in packed_rows) == expected
    assert check_and_count_sequence_sizes(packed_rows) == reference_bin_packing(
        [piece[3] for piece in pieces], 1024
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(
            make_df(spark, "doc_id long, piece int, length long", [(1, 0, length)]),
            capacity=10,
        )
