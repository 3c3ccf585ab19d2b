"""Vectorized word splitting and sliding-window hashing for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from cohortkeep.llm.ragged import RaggedArray, lengths_to_offsets

# Lookup tables marking which byte values can be part of a word.
NOT_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

# 2^64 divided by the golden ratio, the standard odd multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Each text's words as ``codes`` into a ``vocabulary``, with their byte offsets in the batch."""

    vocabulary: pa.Array
    codes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, word_bytes: bytes = NOT_WHITESPACE) -> TokenizedTexts:
    """Split each text into maximal runs of ``word_bytes``, lowercasing ASCII letters."""
    data, text_offsets = RaggedArray.of_bytes(texts)
    lowercased = data.tobytes().lower()
    in_word = np.frombuffer(lowercased.translate(word_bytes), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = RaggedArray(
        np.frombuffer(lowercased, np.uint8)[in_word], lengths_to_offsets(ends - starts)
    )
    encoded = words.as_texts().dictionary_encode()
    codes = RaggedArray(
        encoded.indices.to_numpy(), np.searchsorted(starts, text_offsets)
    )
    return TokenizedTexts(encoded.dictionary, codes, starts, ends)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    text_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text_bytes), np.uint64, len(texts))


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated hash of each sequence after appending one value to it."""
    extended = hashes + values
    extended *= _HASH_MULTIPLIER
    extended ^= extended >> np.uint64(29)
    return extended


def rolling_hashes(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Return the hash of every full sliding window of ``width`` values."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = np.full(n_windows, seed << 32 | width, np.uint64)
    for offset in range(width):
        hashes = extend_hashes(hashes, values[offset : offset + n_windows])
    return hashes
