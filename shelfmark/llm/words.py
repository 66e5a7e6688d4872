"""Vectorized word splitting for batches of text, operating directly on Arrow buffers.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. In UTF-8 those bytes never occur inside another character, so no decoding is needed.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_BYTES = 2**21


class WordIndex:
    """Word offsets for a batch of texts. Words are indexed from 0 across the whole batch.

    ``data`` holds the concatenated bytes and ``text_offsets`` the text boundaries. Word i spans the bytes
    ``starts[i]:ends[i]`` and belongs to text ``owner[i]``. Text t has ``counts[t]`` words, starting at
    word ``first[t]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_offsets = get_bytes_and_offsets(texts)
        is_word_byte = ~is_whitespace(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def values(self) -> pa.Array:
        """Return the words as a binary array."""
        return to_binary_array(
            self.data[~is_whitespace(self.data)],
            lengths_to_offsets(self.ends - self.starts),
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's ID and the vocabulary in ID order."""
        encoded = self.values().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the concatenated words, each followed by one space, and their start offsets."""
        lengths = self.ends - self.starts
        joined = np.insert(
            self.data[~is_whitespace(self.data)], np.cumsum(lengths), 0x20
        )
        return joined.tobytes(), lengths_to_offsets(lengths + 1)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``window_size`` words within a single text."""
        end_text_indices = self.owner[window_size - 1 :]
        return np.flatnonzero(self.owner[: len(end_text_indices)] == end_text_indices)

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.diff(lengths_to_offsets(word_values)[self.first])


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield batches of about ``batch_bytes`` bytes to bound memory use. Individual texts are never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, end in split_ranges_by_size(lengths, batch_bytes):
        yield texts[start:end]


def split_ranges_by_size(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Split items into consecutive index ranges, each totalling less than ``target_size`` without its last item."""
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // target_size)) + 1
    ).tolist()
    return list(zip([0, *split_points], [*split_points, len(sizes)], strict=True))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap bytes and their offsets in an Arrow binary array without copying."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all the ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the ranges, which may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, ends, np.int32(1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
