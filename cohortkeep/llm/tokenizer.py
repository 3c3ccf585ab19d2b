"""A caching wrapper for the ``tokenizers`` library that avoids re-encoding repeated words."""

from __future__ import annotations

import json
import os
from functools import lru_cache, reduce
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohortkeep.llm.ragged import RaggedArray, lengths_to_offsets
from cohortkeep.llm.words import extend_hashes

# The word cache has 2^21 fixed-width slots (about 100 MB). Words that do not fit are not cached.
_SLOT_BITS = 21
_KEY_BYTES = 24
_SLOT_IDS = 11
_TEXTS_PER_CALL = 128

# Split pattern that keeps letters, digits and symbols and drops all whitespace.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Tokenizer pipeline steps that never use context across the start of a whitespace run.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)

_WHITESPACE_LAST_BYTES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}
_NON_WHITESPACE_END_TABLE = bytes(
    byte not in _WHITESPACE_LAST_BYTES for byte in range(256)
)


class EncodedWords(NamedTuple):
    """Token ``ids`` per word, and word ``sizes`` in bytes per text."""

    ids: RaggedArray
    sizes: RaggedArray

    def by_text(self) -> RaggedArray:
        return RaggedArray(self.ids.values, self.ids.offsets[self.sizes.offsets])


def find_word_starts(texts: RaggedArray) -> np.ndarray:
    """Return the byte offsets where a text or whitespace run starts, plus the batch's end offset."""
    data = texts.values
    after_word = np.frombuffer(
        data[:-1].tobytes().translate(_NON_WHITESPACE_END_TABLE), bool
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = after_word & ((data[1:] == ord(" ")) | (data[1:] == ord("\n")))
    is_start[texts.offsets] = True
    return np.flatnonzero(is_start)


class WordCache:
    """Direct-mapped cache of token IDs for recent words. Each slot stores the full word as its key."""

    def __init__(self, id_dtype: np.dtype) -> None:
        self._keys = np.zeros((1 << _SLOT_BITS, _KEY_BYTES // 8), np.uint64)
        # Each row holds the token count followed by the token IDs.
        self._ids = np.zeros((1 << _SLOT_BITS, 1 + _SLOT_IDS), id_dtype)

    def get(self, words: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Look up non-empty words and return a cache hit mask and the token IDs of the hits."""
        keys, slots = self._locate(words)
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        rows = self._ids.take(slots[is_hit], axis=0)
        ids = rows[:, 1:][np.arange(_SLOT_IDS) < rows[:, :1]]
        return is_hit, RaggedArray(ids.astype(np.int32), lengths_to_offsets(rows[:, 0]))

    def put(self, words: RaggedArray, ids: RaggedArray) -> None:
        keys, slots = self._locate(words)
        cacheable = np.flatnonzero(
            (words.lengths < _KEY_BYTES) & (ids.lengths <= _SLOT_IDS)
        )
        slots, first = np.unique(slots[cacheable], return_index=True)
        ids = ids.take(cacheable[first])
        rows = np.zeros((len(slots), 1 + _SLOT_IDS), np.int32)
        rows[:, 0] = ids.lengths
        rows[:, 1:][np.arange(_SLOT_IDS) < rows[:, :1]] = ids.values
        self._keys[slots], self._ids[slots] = keys[cacheable[first]], rows

    @staticmethod
    def _locate(words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cache key (zero-padded bytes followed by length) and slot index."""
        windows = sliding_window_view(np.pad(words.values, (0, _KEY_BYTES)), _KEY_BYTES)
        lengths = np.minimum(words.lengths, _KEY_BYTES).astype(np.uint8)
        keys = windows[words.offsets[:-1]]
        keys *= np.arange(_KEY_BYTES, dtype=np.uint8) < lengths[:, None]
        keys[:, -1] = lengths
        keys = keys.view(np.uint64)
        hashes = reduce(extend_hashes, keys.T, np.zeros(len(keys), np.uint64))
        return keys, (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


class Encoder:
    """Produces the same IDs as ``tokenizers``, without special tokens, truncation or padding.

    A word is the text from the start of one whitespace run to the next. Caching by word pays off
    because most tokenizers encode words independently, and about 90% of the words in a corpus are
    recent repeats.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.greatest_id = max(self.tokenizer.get_vocab().values())
        config = json.loads(definition)
        self.keeps_words_apart = _preserves_word_boundaries(config)
        self._token_bytes = _bytes_per_token(config, self.greatest_id)
        self._cache = WordCache(np.min_scalar_type(self.greatest_id))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text, using the word cache if the tokenizer preserves word boundaries."""
        if self.keeps_words_apart:
            return self.encode_words(texts).by_text()
        return self.encode_afresh(texts)

    def encode_words(self, texts: pa.Array) -> EncodedWords:
        """Split the texts into words and encode each word independently."""
        data = RaggedArray.of_bytes(texts)
        words = RaggedArray(data.values, find_word_starts(data))
        distinct = words.as_texts().dictionary_encode()
        is_hit, cached_ids = self._cache.get(RaggedArray.of_bytes(distinct.dictionary))
        new_words = RaggedArray.of_bytes(distinct.dictionary.filter(~is_hit))
        new_ids = self._encode_new_words(new_words)
        self._cache.put(new_words, new_ids)
        rows = np.where(is_hit, is_hit.cumsum(), is_hit.sum() + (~is_hit).cumsum()) - 1
        ids = cached_ids.followed_by(new_ids).take(rows.take(distinct.indices))
        return EncodedWords(
            ids, RaggedArray(words.lengths, words.offsets.searchsorted(data.offsets))
        )

    def encode_afresh(self, texts: pa.Array) -> RaggedArray:
        """Encode each text directly with the underlying tokenizer, bypassing the word cache."""
        ids = [np.zeros(0, np.int32)]
        lengths = [np.zeros(0, np.int64)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = _as_list(texts[start : start + _TEXTS_PER_CALL])
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int32), minlength=len(batch))
            )
        return RaggedArray(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )

    def _encode_new_words(self, words: RaggedArray) -> RaggedArray:
        """Encode cache misses, in concatenated runs if token byte lengths can split the result."""
        if self._token_bytes is None or not self.keeps_words_apart:
            return self.encode_afresh(words.as_texts())
        # End a run wherever concatenating two words would lose the boundary between them.
        boundaries = find_word_starts(RaggedArray(words.values, words.offsets[[0, -1]]))
        is_run_end = ~np.isin(words.offsets, boundaries)
        is_run_end[::_TEXTS_PER_CALL] = is_run_end[-1] = True
        runs = _as_list(RaggedArray(words.values, words.offsets[is_run_end]).as_texts())
        encode = self.tokenizer.encode_batch_fast
        encoded = (encode([run], add_special_tokens=False)[0].ids for run in runs)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return RaggedArray(
            ids, lengths_to_offsets(self._token_bytes[ids]).searchsorted(words.offsets)
        )


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a ``tokenizer.json`` to the executors. Its size is bounded by the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Return the encoder for a tokenizer definition, cached across tasks on each worker."""
    # Spark gives each task one core, so the library's threads would only contend for it.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _as_list(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def _bytes_per_token(definition: dict, max_id: int) -> np.ndarray | None:
    """Return the byte length of each token by ID, or None unless this is plain byte-level BPE."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (
        definition["normalizer"]
        or (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
        or any(token["lstrip"] for token in definition["added_tokens"])
        or not model["vocab"].keys() >= set(ByteLevel.alphabet())
    ):
        return None
    sizes = np.zeros(max_id + 1, np.int64)
    sizes[list(model["vocab"].values())] = [len(token) for token in model["vocab"]]
    for token in definition["added_tokens"]:
        sizes[token["id"]] = len(token["content"].encode())
    return sizes


def _preserves_word_boundaries(definition: dict) -> bool:
    def list_steps(component: dict | None, sequence_key: str) -> list[dict]:
        return component.get(sequence_key, [component]) if component else []

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    normalizers = list_steps(definition["normalizer"], "normalizers")
    first_step, *other_steps = list_steps(
        definition["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    return (
        all(matches_any(step, _LOCAL_NORMALIZERS) for step in normalizers)
        and matches_any(first_step, _WORD_PRE_TOKENIZERS)
        and all(step["type"] == "ByteLevel" for step in other_steps)
        and not any(
            token["rstrip"] or any(map(str.isspace, token["content"]))
            for token in definition["added_tokens"]
        )
    )
