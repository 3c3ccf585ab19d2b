"""BPE encoding and decoding, with encodings reused for passages shared across documents.

Texts are split by content-defined chunking with a rolling hash. Boundaries depend on only a few
bytes, so a passage is split the same way wherever it appears. Spark counts chunks by digest across
the corpus and encodes each shared chunk once into a lookup table. The most frequent chunks are
broadcast, and the rest are joined to the texts that contain them. All other texts are encoded
without a shuffle.

A boundary may fall inside a word, so per-chunk tokens are only a draft. A window of words around
each boundary is re-encoded, with a guard word on either side. If the guard words' tokens match the
draft exactly, the new tokens replace the old ones. Otherwise the window is doubled, in the worst
case until it covers the whole text.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct

from cohortkeep.llm.corpus import select_keyed_texts, top_k_by_count, stage
from cohortkeep.llm.ragged import (
    RaggedArray,
    merge_ranges,
    lengths_to_offsets,
    expand_ranges,
)
from cohortkeep.llm.tasks import Batches, map_batches, split_batches
from cohortkeep.llm.tokenizer import Encoder, load_encoder, broadcast_tokenizer
from cohortkeep.operators.membership import bloom_lookup, bloom_might_contain
from cohortkeep.operators.relational import skew_join

# Chunks average 2^9 bytes. A split forced by the size limit moves to the next character boundary.
_BOUNDARY_BITS = 9
MAX_CHUNK_BYTES = 2048
_HASH_WINDOW = 16
_HASH_BASE = 0x9E3779B1
_KEY_BYTES = 16

_CHUNK_ENCODING_SCHEMA = (
    "key binary, ids array<int>, word_bytes array<int>, word_tokens array<int>"
)


class ChunkEncodings(NamedTuple):
    """Token IDs and per-word byte and token counts for each chunk key."""

    key: pa.Array
    ids: RaggedArray
    word_bytes: RaggedArray
    word_tokens: RaggedArray

    @classmethod
    def of_columns(cls, key: pa.Array, *list_columns: pa.Array) -> ChunkEncodings:
        return cls(key.cast(pa.binary()), *map(RaggedArray.of_lists, list_columns))

    def followed_by(self, other: ChunkEncodings) -> ChunkEncodings:
        columns = (
            left.followed_by(right)
            for left, right in zip(self[1:], other[1:], strict=True)
        )
        return ChunkEncodings(pa.concat_arrays([self.key, other.key]), *columns)


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    shared_chunks: int = 4096,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode each text, matching the ``tokenizers`` library's output without special tokens.

    Null or empty text produces no token IDs and decodes to ``''``. Every row is encoded, regardless
    of its ``doc_id`` or length. Extra columns are ignored regardless of their names, and empty
    input produces an empty result.

    Args:
        shared_chunks: Number of shared chunks to broadcast instead of join. Each is at most
            ``MAX_CHUNK_BYTES`` long. Does not affect the result.
        with_decoded: Also return the output of ``decode``, avoiding a second Python round trip.

    Returns:
        A DataFrame with ``doc_id``, ``ids`` and, if requested, ``decoded``.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    definition = broadcast_tokenizer(spark, tokenizer_path)
    top_encodings, row_encodings = _encode_shared_chunks(
        texts, definition, shared_chunks
    )
    broadcast_encodings = spark.sparkContext.broadcast(top_encodings)

    def encode_batches(batches: Batches) -> Batches:
        encoder = load_encoder(definition.value)
        for batch in split_batches(batches):
            batch_encodings = ChunkEncodings.of_columns(
                *batch["drafts"].flatten().flatten()
            )
            ids = encode_in_chunks(
                encoder,
                batch["text"],
                broadcast_encodings.value.followed_by(batch_encodings),
            ).as_lists()
            decoded = {"decoded": _decode(encoder, ids)} if with_decoded else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids} | decoded)

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    texts_with_drafts = bloom_lookup(texts, row_encodings, "row").select(
        "row.doc_id", "text", "drafts"
    )
    return map_batches(texts_with_drafts, encode_batches, schema)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column, keeping special tokens.

    Null arrays decode to ``''``. Null and out-of-vocabulary IDs are skipped.
    """
    definition = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)

    def decode_batches(batches: Batches) -> Batches:
        encoder = load_encoder(definition.value)
        for batch in batches:
            decoded = _decode(encoder, batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    rows = encoded.selectExpr(
        "bigint(doc_id) AS doc_id",
        "filter(coalesce(ids, array()), id -> id >= 0) AS ids",
    )
    return map_batches(rows, decode_batches, "doc_id bigint, decoded string")


def split_into_chunks(
    texts: RaggedArray, cut_bits: int = _BOUNDARY_BITS
) -> RaggedArray:
    """Split texts at character boundaries where the rolling hash has ``cut_bits`` leading zeros."""
    data = texts.values
    hashes, width = data * np.uint32(_HASH_BASE), 1
    while width < _HASH_WINDOW:
        hashes[width:] += hashes[:-width] * np.uint32(pow(_HASH_BASE, width, 1 << 32))
        width *= 2
    boundaries = np.flatnonzero(hashes < 1 << (32 - cut_bits))
    # Skip hash windows that overlap the previous text, so boundaries do not depend on row order.
    boundaries = boundaries[
        boundaries - texts.offsets[texts.row_of(boundaries)] >= _HASH_WINDOW - 1
    ]
    boundaries = np.union1d(boundaries, texts.offsets)
    n_forced = (np.diff(boundaries) - 1) // MAX_CHUNK_BYTES
    forced_boundaries = (
        np.repeat(boundaries[:-1], n_forced)
        + expand_ranges(np.ones_like(n_forced), n_forced) * MAX_CHUNK_BYTES
    )
    boundaries = np.concatenate([boundaries[:-1], forced_boundaries])
    while (is_continuation_byte := data[boundaries] & 0xC0 == 0x80).any():
        boundaries = boundaries + is_continuation_byte
        boundaries = boundaries[boundaries < len(data)]
    return RaggedArray(data, np.union1d(boundaries, texts.offsets))


def encode_chunks(encoder: Encoder, chunks: pa.Array) -> ChunkEncodings:
    """Encode each chunk independently."""
    words = encoder.encode_words(chunks)
    chunk_offsets = words.sizes.offsets
    return ChunkEncodings(
        _keys(chunks),
        words.by_text(),
        RaggedArray(words.sizes.values.astype(np.int32), chunk_offsets),
        RaggedArray(words.ids.lengths.astype(np.int32), chunk_offsets),
    )


def encode_in_chunks(
    encoder: Encoder,
    texts: pa.Array,
    shared: ChunkEncodings,
    cut_bits: int = _BOUNDARY_BITS,
) -> RaggedArray:
    """Return each text's token IDs, reusing ``shared`` encodings and encoding the other chunks.

    Chunks are encoded word by word, so this falls back to encoding whole texts if the tokenizer
    can merge across words.
    """
    if not encoder.keeps_words_apart:
        return encoder.encode_afresh(texts)
    text_bytes = RaggedArray.of_bytes(texts)
    chunks = split_into_chunks(text_bytes, cut_bits)
    distinct_chunks = chunks.as_texts().dictionary_encode()
    indices = (
        pc.index_in(_keys(distinct_chunks.dictionary), shared.key)
        .fill_null(-1)
        .to_numpy()
        .copy()
    )
    cache_misses = np.flatnonzero(indices < 0)
    indices[cache_misses] = len(shared.key) + np.arange(len(cache_misses))
    indices = indices[distinct_chunks.indices.to_numpy()]
    encodings = shared.followed_by(
        encode_chunks(encoder, distinct_chunks.dictionary.take(cache_misses))
    )
    ids, word_bytes, word_tokens = (
        column.take(indices).values for column in encodings[1:]
    )
    words = RaggedArray(text_bytes.values, lengths_to_offsets(word_bytes))
    text_starts = words.offsets.searchsorted(text_bytes.offsets)
    boundaries = words.offsets.searchsorted(
        np.setdiff1d(chunks.offsets, text_bytes.offsets)
    )
    return _reencode_boundaries(
        encoder,
        words,
        RaggedArray(ids, lengths_to_offsets(word_tokens)),
        text_starts,
        boundaries,
    )


def _reencode_boundaries(
    encoder: Encoder,
    words: RaggedArray,
    draft_ids: RaggedArray,
    text_starts: np.ndarray,
    boundaries: np.ndarray,
) -> RaggedArray:
    """Correct the per-word ``draft_ids`` around chunk boundaries. Positions are word indices."""
    # Start with two words on each side of a boundary: the split word's fragment and a guard word.
    starts = boundaries
    ends = boundaries
    padding = np.full(len(boundaries), 2)
    while True:
        text_indices = text_starts.searchsorted(starts, "right") - 1
        starts, ends = merge_ranges(
            np.maximum(starts - padding, text_starts[text_indices]),
            np.minimum(ends + padding, text_starts[text_indices + 1]),
        )
        segment_offsets = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), text_starts[-1:]]
        )
        windows = RaggedArray(words.values, words.offsets[segment_offsets]).as_texts()[
            1::2
        ]
        reencoded = encoder.encode_afresh(windows)
        guards_match = np.isin(starts, text_starts) | _has_prefix_or_suffix(
            reencoded, draft_ids.take(starts), at_end=False
        )
        guards_match &= np.isin(ends, text_starts) | _has_prefix_or_suffix(
            reencoded, draft_ids.take(ends - 1), at_end=True
        )
        if guards_match.all():
            break
        padding = np.where(guards_match, 0, (ends - starts + 1) // 2)
    # The offsets split the draft into alternating segments: even ones are kept, odd ones replaced.
    segments = RaggedArray(draft_ids.values, draft_ids.offsets[segment_offsets])
    indices = np.arange(len(segment_offsets) - 1)
    indices[1::2] = len(indices) + np.arange(len(starts))
    offset_shifts = lengths_to_offsets(reencoded.lengths - segments.lengths[1::2])
    offsets = (
        draft_ids.offsets[text_starts] + offset_shifts[starts.searchsorted(text_starts)]
    )
    return RaggedArray(segments.followed_by(reencoded).take(indices).values, offsets)


def _has_prefix_or_suffix(
    rows: RaggedArray, affixes: RaggedArray, at_end: bool
) -> np.ndarray:
    """Check whether each row starts (or ends) with its affix. An empty affix never matches."""
    matches = (affixes.lengths > 0) & (affixes.lengths <= rows.lengths)
    candidates = np.flatnonzero(matches)
    affixes = affixes.take(candidates)
    starts = (
        rows.offsets[candidates + 1] - affixes.lengths
        if at_end
        else rows.offsets[candidates]
    )
    mismatches = np.flatnonzero(
        rows.values[expand_ranges(starts, affixes.lengths)] != affixes.values
    )
    matches[candidates[affixes.row_of(mismatches)]] = False
    return matches


def _keys(chunks: pa.Array) -> pa.Array:
    chunk_bytes = chunks.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [hashlib.sha256(chunk).digest()[:_KEY_BYTES] for chunk in chunk_bytes],
        pa.binary(),
    )


def _explode_chunks(texts: DataFrame, with_text: bool) -> DataFrame:
    """Explode texts into one record per chunk, with ``row``, ``key`` and optionally ``chunk``."""

    def chunk_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            chunks = split_into_chunks(
                text_bytes := RaggedArray.of_bytes(batch["text"])
            )
            row_keys = batch["row"].take(text_bytes.row_of(chunks.offsets[:-1]))
            chunk_column = (
                {"chunk": chunks.as_texts().cast(pa.string())} if with_text else {}
            )
            yield pa.record_batch(
                {"row": row_keys, "key": _keys(chunks.as_texts())} | chunk_column
            )

    schema = f"row {texts.schema['row'].dataType.simpleString()}, key binary"
    return map_batches(
        texts, chunk_batches, schema + (", chunk string" if with_text else "")
    )


def _encode_shared_chunks(
    texts: DataFrame, definition: Broadcast[str], limit: int
) -> tuple[ChunkEncodings, DataFrame]:
    """Encode each chunk that occurs more than once in the corpus.

    Only digests are shuffled to find these chunks, and each needs just one source text.

    Returns:
        The encodings of the ``limit`` most frequent chunks, and a DataFrame that maps each ``row``
        to the encodings (``drafts``) of its remaining shared chunks.
    """

    def encode_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "chunk"):
            key, *list_columns = encode_chunks(
                load_encoder(definition.value), batch["chunk"]
            )
            yield pa.record_batch(
                [key, *(column.as_lists() for column in list_columns)],
                ChunkEncodings._fields,
            )

    occurrences = stage(_explode_chunks(texts, with_text=False))
    counts = occurrences.groupBy("key").agg(
        count("*").alias("n"), F.min("row.text").alias("source")
    )
    shared_keys = stage(counts.filter("n > 1"))
    source_texts = texts.withColumn("source", col("row.text"))
    source_texts = source_texts.filter(
        bloom_might_contain(shared_keys.select("source"))
    ).drop("source")
    chunks = _explode_chunks(source_texts, with_text=True).filter(
        bloom_might_contain(shared_keys.select("key"))
    )
    chunks = (
        chunks.select("key", "chunk").distinct().join(shared_keys, "key", "left_semi")
    )
    encodings = stage(map_batches(chunks, encode_batches, _CHUNK_ENCODING_SCHEMA))

    top_keys = stage(top_k_by_count(shared_keys, "key", limit))
    top_columns = encodings.join(top_keys, "key", "left_semi").toArrow().columns
    remaining_occurrences = skew_join(
        occurrences,
        shared_keys.join(top_keys, "key", "left_anti"),
        ["key"],
        "left_semi",
    ).distinct()
    row_encodings = skew_join(
        remaining_occurrences, encodings, ["key"], "inner"
    ).groupBy("row")
    row_encodings = stage(
        row_encodings.agg(collect_list(struct(*ChunkEncodings._fields)).alias("drafts"))
    )
    return (
        ChunkEncodings.of_columns(*(column.combine_chunks() for column in top_columns)),
        row_encodings,
    )


def _decode(encoder: Encoder, ids: pa.ListArray) -> pa.Array:
    if encoder.tokenizer.decoder is not None:
        texts = (
            encoder.tokenizer.decode(row.as_py(), skip_special_tokens=False)
            for row in ids
        )
        return pa.array(texts, pa.string())
    # Without a decoder, the library skips unknown IDs and joins the tokens with spaces.
    rows = RaggedArray.of_lists(ids)
    vocabulary = _vocabulary(encoder)
    tokens = vocabulary.take(np.minimum(rows.values, len(vocabulary) - 1))
    offsets = rows.offsets
    if tokens.null_count:
        offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
    token_lists = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), tokens.drop_null()
    )
    return pc.binary_join(token_lists, " ")


@lru_cache(maxsize=1)
def _vocabulary(encoder: Encoder) -> pa.Array:
    """Return the tokens indexed by ID, with a trailing null for out-of-range IDs."""
    return pa.array(
        map(encoder.tokenizer.id_to_token, range(encoder.greatest_id + 2)), pa.string()
    )
