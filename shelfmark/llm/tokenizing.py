"""Batch tokenization with a word-level cache.

Most words in a corpus are repeats. If a tokenizer encodes words independently, only uncached words
are passed to it, which produces the same token IDs several times faster.
"""

import json
import sys
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from tokenizers import Tokenizer

from shelfmark.llm.words import (
    to_binary_array,
    is_whitespace,
    lengths_to_offsets,
    get_bytes_and_offsets,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 256
# Cache capacity. Each worker caches the first words it sees, which include the frequent ones.
_REMEMBERED_WORDS = 2**19
# The second-to-last UTF-8 bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class BatchTokenizer:
    """Applies a ``tokenizers`` JSON definition without special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = self._known_ids = pa.array([], pa.large_binary())
        self._token_bytes = None
        if _is_plain_byte_level_bpe(json.loads(definition)):
            # A byte-level vocabulary represents each byte as one character.
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        data, text_offsets = get_bytes_and_offsets(texts)
        if self._token_bytes is None:
            return self._encode_spans(data, text_offsets)
        is_boundary = _find_safe_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        id_bytes, id_offsets = get_bytes_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of distinct words as bytes, using the cache where possible."""
        matches = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid().to_numpy(zero_copy_only=False)
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known_words) + np.arange(
            len(cache_misses)
        )
        new_words = words.take(cache_misses)
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        self._known_words = pa.concat_arrays([self._known_words, new_words])[
            :_REMEMBERED_WORDS
        ]
        self._known_ids = ids[:_REMEMBERED_WORDS]
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs as bytes, batching adjacent words where no token can span them."""
        data, offsets = get_bytes_and_offsets(words)
        is_split_point = ~_find_safe_boundaries(data)[offsets]
        is_split_point[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_spans(data, offsets[is_split_point])
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return to_binary_array(
            ids.view(np.uint8), token_offsets * TOKEN_ID_DTYPE.itemsize
        )

    def _encode_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = (
            data[start:end].tobytes().decode()
            for start, end in pairwise(offsets.tolist())
        )
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts
        )
        ids = [
            np.array(encoding.ids, TOKEN_ID_DTYPE)
            for encoding in chain.from_iterable(encodings)
        ]
        return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *ids]), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Return whether this is a plain byte-level BPE, whose tokens never cross ``_find_safe_boundaries`` offsets."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                [
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ],
            )
        )
        and all(map(_is_single_word_token, definition["added_tokens"]))
    )


def _is_single_word_token(added_token: dict) -> bool:
    content = np.frombuffer(added_token["content"].encode(), np.uint8)
    is_context_sensitive = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    is_ascii_word = (
        added_token["content"].isascii() and not is_whitespace(content).any()
    )
    return (
        is_ascii_word
        and not is_context_sensitive
        and not _find_safe_boundaries(content).any()
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where whitespace follows a visible character, or a comma or period follows a letter."""
    is_visible = (data > 0x20) & (data < 0x7F)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    is_visible[non_ascii_indices] = ~np.isin(
        data[non_ascii_indices - 1], _UNICODE_SPACE_BYTES
    )
    lower = data[:-1] | 0x20
    is_punct_after_letter = (
        (lower >= ord("a"))
        & (lower <= ord("z"))
        & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
    )
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[1:-1] = (
        is_visible[:-1] & is_whitespace(data[1:])
    ) | is_punct_after_letter
    return boundaries
