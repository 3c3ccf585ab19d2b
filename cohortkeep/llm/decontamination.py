"""Detect and remove benchmark contamination in training texts.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each
benchmark item is split into sliding windows (n-grams) of ``window`` words; a shorter item forms a
single window. The window hashes are broadcast. Tasks hash every window of every text and verify
each hit word by word, so hash collisions cannot cause false positives.

A benchmark too large for one broadcast is hash-partitioned into parts, and the corpus is scanned
once per part. Only the hits are materialized, and only texts with hits are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from cohortkeep.functions.columns import prevent_inlining
from cohortkeep.llm import spans
from cohortkeep.llm.corpus import (
    select_id_and_text,
    stage,
    unique_column_name,
    text_or_empty,
    update_text,
)
from cohortkeep.llm.ragged import (
    RaggedArray,
    distinct_pairs,
    merge_ranges,
    lengths_to_offsets,
    expand_ranges,
    run_start_mask,
)
from cohortkeep.llm.tasks import (
    Batches,
    apply_text_udf,
    map_batches,
    slice_by_offsets,
    split_batches,
    to_struct_array,
)
from cohortkeep.llm.words import ALPHANUMERIC, split_words, rolling_hashes
from cohortkeep.operators.membership import bloom_lookup
from cohortkeep.operators.relational import skew_join

WINDOW_WORDS = 10
# The index for a part is about five times the size of its text.
PART_BYTES = 16 << 20
# Approximate number of item IDs per output slice. A text can match thousands of items that share
# an instruction, and all of them are listed.
_ITEMS_PER_SLICE = 1 << 19

_RANGES_TYPE = "array<struct<start: int, end: int>>"
_HITS_TYPE = f"struct<n_words: bigint, words: {_RANGES_TYPE}, spans: {_RANGES_TYPE}, item_ids: array<string>>"
_HIT_ARRAY_FIELDS = ("words", "spans", "item_ids")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Find where each text matches a window from a benchmark with ``item_id`` and ``text`` columns.

    Null and empty texts have no words, and null and empty items have no windows. An item with a
    null ID still matches but is not listed. Duplicate item IDs are listed once. An empty benchmark
    matches nothing. Every row is scanned in full, including long and duplicate rows. Extra columns
    are ignored regardless of name, and empty input returns an empty result.

    Args:
        part_bytes: Maximum bytes of benchmark text per broadcast, excluding its longest item.

    Returns:
        ``doc_id``, ``n_words``, ``n_hit`` (the number of words in any matching window), the
        matching ``item_ids`` as sorted strings, and the ``spans`` of text that the matches cover.
    """
    texts = select_id_and_text(docs)
    index, earlier_hits = _scan_all_but_last_part(
        texts, benchmark, window, part_bytes, True
    )
    if earlier_hits is None:
        scanned = _scan_texts(texts, index, with_items=True)
    else:
        scanned = _scan_texts(
            texts.withColumn("key", _text_key()), index, with_items=True
        )
        merged_hits = _merge_hits(col("hits"), col("earlier"))
        scanned = skew_join(scanned, earlier_hits, ["key"]).withColumn(
            "hits", merged_hits
        )
    return scanned.select(
        "doc_id",
        "hits.n_words",
        spans.covered_length(col("hits.words")).alias("n_hit"),
        "hits.item_ids",
        sort_array("hits.spans").alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop rows with a ``find_leaks`` match. Null texts and all columns are preserved."""
    hits_col = unique_column_name(docs, "hits")
    scanned = _with_hits(docs, hits_col, benchmark, window, part_bytes)
    return scanned.filter(size(col(hits_col).spans) == 0).drop(hits_col)


def remove_leaked_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return all rows with the ``find_leaks`` spans removed. Null texts stay null."""
    hits_col = unique_column_name(docs, "hits")
    leaked_spans = col(hits_col).spans
    cleaned_text = spans.replace(col("text"), leaked_spans, lambda _: lit(""))
    scanned = _with_hits(docs, hits_col, benchmark, window, part_bytes)
    return update_text(scanned, cleaned_text, size(leaked_spans) > 0).drop(hits_col)


class _WindowSet:
    """Hash set of the distinct windows of one width, with each window's words and items.

    Windows with identical items share an entry in ``item_sets``. Negative items are excluded.
    """

    def __init__(
        self, codes: np.ndarray, starts: np.ndarray, items: np.ndarray, width: int
    ) -> None:
        self.width, self._codes = width, codes
        # Use the first seed that produces no hash collisions between distinct windows.
        for self._seed in count():
            hashes = rolling_hashes(codes.astype(np.uint64), width, self._seed)[starts]
            order = np.argsort(hashes)
            is_first = run_start_mask(hashes[order])
            self._hashes = hashes[order][is_first]
            self._starts = starts[order][is_first]
            if self._holds(codes, starts[order], is_first.cumsum() - 1).all():
                break
        has_id = items[order] >= 0
        window_ids, items = distinct_pairs(
            is_first.cumsum()[has_id] - 1, items[order][has_id]
        )
        offsets = window_ids.searchsorted(np.arange(len(self._hashes) + 1))
        encoded = (
            RaggedArray(items.view(np.uint8), 8 * offsets)
            .as_binary()
            .dictionary_encode()
        )
        distinct = RaggedArray.of_bytes(encoded.dictionary)
        self.item_sets = RaggedArray(
            distinct.values.view(np.int64), distinct.offsets // 8
        )
        self.item_set_of = encoded.indices.to_numpy()
        # Prefilter: one lookup in this sparse table of leading hash bits rejects most windows.
        n_bits = max(len(self._hashes).bit_length() + 3, 16)
        self._shift = np.uint64(64 - n_bits)
        self._occupied = np.zeros(1 << n_bits, bool)
        self._occupied[self._hashes >> self._shift] = True

    def find(self, words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and window IDs of matches within the rows of ``words``."""
        hashes = rolling_hashes(words.values, self.width, self._seed)
        positions = np.flatnonzero(
            self._occupied.take((hashes >> self._shift).view(np.int64))
        )
        window_ids = self._hashes.searchsorted(hashes[positions]) % len(self._hashes)
        is_hash_match = self._hashes[window_ids] == hashes[positions]
        positions = positions[is_hash_match]
        window_ids = window_ids[is_hash_match]
        is_match = self._holds(words.values, positions, window_ids)
        is_match &= positions + self.width <= words.offsets[words.row_of(positions) + 1]
        return positions[is_match], window_ids[is_match]

    def _holds(
        self, codes: np.ndarray, positions: np.ndarray, window_ids: np.ndarray
    ) -> np.ndarray:
        window_starts = self._starts[window_ids]
        is_equal = np.ones(len(positions), bool)
        for offset in range(self.width):
            is_equal &= codes[positions + offset] == self._codes[window_starts + offset]
        return is_equal


class BenchmarkIndex:
    """Index of benchmark windows over dictionary-encoded words. Out-of-vocabulary words are 0."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int) -> None:
        words = split_words(texts, ALPHANUMERIC)
        self._vocabulary = words.vocabulary
        self._sets = []
        self._item_ids = item_ids.drop_null().unique().sort()
        self._item_sets = RaggedArray(np.zeros(0, np.int64), np.zeros(1, np.int64))
        ranks = pc.index_in(item_ids, self._item_ids).fill_null(-1).to_numpy()
        codes = words.codes.values.astype(np.uint32) + 1
        lengths = words.codes.lengths
        widths = np.minimum(lengths, window)
        for width in np.unique(widths[widths > 0]).tolist():
            items = np.flatnonzero(widths == width).astype(np.int32)
            n_windows = lengths[items] - width + 1
            starts = expand_ranges(words.codes.offsets[items], n_windows)
            windows = _WindowSet(
                codes, starts, np.repeat(ranks[items], n_windows), width
            )
            self._sets.append((windows, len(self._item_sets.lengths)))
            self._item_sets = self._item_sets.followed_by(windows.item_sets)

    def scan(self, texts: pa.Array, with_items: bool = True) -> pa.StructArray:
        """Return each text's ``n_words``, matched ``words`` and ``spans``, and ``item_ids``."""
        return pa.concat_arrays(
            [hits for _, hits in self.scan_in_pieces(texts, with_items)]
        )

    def scan_in_pieces(
        self, texts: pa.Array, with_items: bool
    ) -> Iterator[tuple[slice, pa.StructArray]]:
        """Yield ``scan`` results in consecutive slices, limiting the item IDs per slice."""
        tokenized = split_words(texts, ALPHANUMERIC)
        code_map = (
            pc.index_in(tokenized.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
            + 1
        )
        words = RaggedArray(
            code_map.astype(np.uint64)[tokenized.codes.values], tokenized.codes.offsets
        )
        matches = [np.zeros((3, 0), np.int64)]
        for windows, set_offset in self._sets:
            positions, window_ids = windows.find(words)
            matches.append(
                [
                    positions,
                    positions + windows.width,
                    set_offset + windows.item_set_of[window_ids],
                ]
            )
        starts, ends, set_ids = np.hstack(matches)
        merged_starts, merged_ends = merge_ranges(starts, ends)
        selection = slice(None if with_items else 0)
        rows, set_ids = distinct_pairs(
            words.row_of(starts[selection]), set_ids[selection]
        )
        span_offsets = pa.array(merged_starts.searchsorted(words.offsets), pa.int32())

        def to_span_lists(start: np.ndarray, end: np.ndarray) -> pa.ListArray:
            ranges = to_struct_array(
                start=start.astype(np.int32), end=end.astype(np.int32)
            )
            return pa.ListArray.from_arrays(span_offsets, ranges)

        text_bytes = RaggedArray.of_bytes(texts)
        text_starts = text_bytes.offsets[words.row_of(merged_starts)]
        locations = np.stack(
            [
                text_starts,
                tokenized.starts[merged_starts],
                tokenized.ends[merged_ends - 1],
            ]
        )
        # Convert byte offsets to code point offsets by subtracting UTF-8 continuation bytes.
        base, start, end = locations - np.flatnonzero(
            text_bytes.values & 0xC0 == 0x80
        ).searchsorted(locations)
        word_offsets = words.offsets[words.row_of(merged_starts)]
        hits = {
            "words": to_span_lists(
                merged_starts - word_offsets, merged_ends - word_offsets
            ),
            "spans": to_span_lists(start - base, end - base),
        }
        bounds = rows.searchsorted(np.arange(len(texts) + 1))
        for row_slice in slice_by_offsets(
            lengths_to_offsets(self._item_sets.lengths[set_ids])[bounds],
            _ITEMS_PER_SLICE,
        ):
            pair_slice = slice(bounds[row_slice.start], bounds[row_slice.stop])
            items = self._item_sets.take(set_ids[pair_slice])
            item_rows, items = distinct_pairs(
                np.repeat(rows[pair_slice], items.lengths), items.values
            )
            offsets = item_rows.searchsorted(
                np.arange(row_slice.start, row_slice.stop + 1)
            )
            item_ids = RaggedArray(self._item_ids.take(items), offsets).as_lists()
            locations = {name: lists[row_slice] for name, lists in hits.items()}
            yield row_slice, to_struct_array(
                n_words=words.lengths[row_slice], **locations, item_ids=item_ids
            )


def _with_hits(
    docs: DataFrame, hits_col: str, benchmark: DataFrame, window: int, part_bytes: int
) -> DataFrame:
    """Add a ``hits_col`` column with each row's hits, without item IDs."""
    index, earlier_hits = _scan_all_but_last_part(
        docs, benchmark, window, part_bytes, False
    )
    hits = apply_text_udf(
        docs.sparkSession, partial(_scan_for_spans, index), _HITS_TYPE
    )
    if earlier_hits is None:
        return docs.withColumn(hits_col, hits)
    keyed = docs.select(
        struct("*").alias("doc"), prevent_inlining(_text_key()).alias("key")
    )
    earlier_col = unique_column_name(docs, "earlier")
    docs = bloom_lookup(keyed, earlier_hits, "key").select(
        "doc.*", col("earlier").alias(earlier_col)
    )
    docs = docs.withColumn(hits_col, hits)
    return docs.withColumn(hits_col, _merge_hits(col(hits_col), col(earlier_col))).drop(
        earlier_col
    )


def _scan_all_but_last_part(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    part_bytes: int,
    with_items: bool,
) -> tuple[Broadcast[BenchmarkIndex], DataFrame | None]:
    """Return the last part's index and each text's ``earlier`` hits from other parts, if any."""
    if window < 1 or part_bytes < 1:
        raise ValueError(
            "A window needs at least one word, and a part at least one byte."
        )
    texts = docs.select(_text_key().alias("key"), text_or_empty().alias("text"))
    index, part_hits = None, []
    for part in _split_benchmark(benchmark, part_bytes):
        if index is not None:
            part_hits.append(
                stage(
                    _scan_texts(texts, index, with_items).filter("size(hits.words) > 0")
                )
            )
            index.destroy()
        columns = (column.combine_chunks() for column in part.columns)
        index = docs.sparkSession.sparkContext.broadcast(
            BenchmarkIndex(*columns, window)
        )
    if not part_hits:
        return index, None
    agg_exprs = (
        flatten(collect_set(f"hits.{name}")).alias(name) for name in _HIT_ARRAY_FIELDS
    )
    grouped = reduce(DataFrame.union, part_hits).groupBy("key")
    return index, stage(grouped.agg(struct(*agg_exprs).alias("earlier")))


def _scan_texts(
    texts: DataFrame, index: Broadcast[BenchmarkIndex], with_items: bool
) -> DataFrame:
    """Scan each row and replace its ``text`` column with ``hits``."""

    def scan_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            for row_slice, hits in index.value.scan_in_pieces(
                batch["text"], with_items
            ):
                yield batch[row_slice].drop_columns("text").append_column("hits", hits)

    return map_batches(
        texts, scan_batches, f"{texts.drop('text').schema.toDDL()}, hits {_HITS_TYPE}"
    )


def _scan_for_spans(index: Broadcast[BenchmarkIndex], texts: pa.Array) -> pa.Array:
    return index.value.scan(texts, with_items=False)


def _text_key() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _merge_hits(hits: Column, earlier_hits: Column) -> Column:
    *locations, item_ids = (
        concat(hits[name], earlier_hits[name]).alias(name) for name in _HIT_ARRAY_FIELDS
    )
    item_ids = sort_array(array_distinct(item_ids)).alias("item_ids")
    merged_hits = struct(hits.n_words.alias("n_words"), *locations, item_ids)
    return when(earlier_hits.isNull(), hits).otherwise(merged_hits)


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the items into parts, checking every part's size before collecting any."""
    item_id = col("item_id").cast("string").alias("item_id")
    items = benchmark.select(item_id, text_or_empty().alias("text")).distinct()
    item_bytes, n_parts = octet_length(concat_ws(" ", "item_id", "text")), 1
    while True:
        part_id = pmod(xxhash64("item_id", "text"), lit(n_parts))
        part_sizes = items.groupBy(part_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        if (max_size := part_sizes.agg(F.max("size")).first()[0] or 0) <= part_bytes:
            return (items.filter(part_id == i).toArrow() for i in range(n_parts))
        n_parts = n_parts * max_size // part_bytes + 1
