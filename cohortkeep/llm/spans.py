"""Find, merge and replace text spans using built-in Spark expressions.

A span is a struct with ``start`` (inclusive) and ``end`` (exclusive), both zero-based code point
offsets. No function here compares all pairs of spans or rescans the text for each span.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    reverse,
    sequence,
    split,
    struct,
    substring,
    transform,
    when,
)

from cohortkeep.functions.columns import let

CONTEXT_CHARS = 40

# Decoding strips one leading BOM, so prepend one to preserve any BOM in the text itself.
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, doubling the stride on each pass."""

    def scan_pass(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    return aggregate(_doubling_exponents(values), values, scan_pass)


def find_match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as spans.

    The pattern must not match the empty string. Each span also has its matched ``value`` and
    ``before``, the context preceding the match. ``group`` narrows the span and value to that
    capture group, which must end where the match ends. ``match_start`` is the start of the full
    match.
    """

    def build_spans(matches: Column, values: Column, gaps: Column) -> Column:
        strides = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return transform(
            let(
                strides, lambda sizes: prefix_scan(sizes, lambda acc, size: acc + size)
            ),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                (end - length(matches[i])).alias("match_start"),
                values[i].alias("value"),
                substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
            ),
        )

    def spans_or_empty(matches: Column) -> Column:
        values = regexp_extract_all(text, lit(pattern), group) if group else matches
        values_and_gaps = array(values, split(text, pattern))
        spans = let(
            values_and_gaps, lambda pair: build_spans(matches, pair[0], pair[1])
        )
        return when(F.size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), spans_or_empty)


def with_kind(spans: Column, kind: str) -> Column:
    """Label spans with ``kind``, returning structs of only ``kind``, ``start`` and ``end``."""
    kind_col = lit(kind).alias("kind")
    return transform(
        spans, lambda s: struct(kind_col, s.start.alias("start"), s.end.alias("end"))
    )


def sort_by_start(spans: Column) -> Column:
    """Sort spans by start offset. The sort is stable."""
    return array_sort(spans, lambda left, right: (left.start - right.start).cast("int"))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )


def covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one span."""

    def sum_coverage(sorted_spans: Column, max_ends: Column) -> Column:
        increments = transform(
            sorted_spans,
            lambda span, i: max_ends[i] - greatest(span.start, get(max_ends, i - 1)),
        )
        return aggregate(increments, lit(0).cast("bigint"), lambda acc, x: acc + x)

    return _with_running_max_end(spans, sum_coverage)


def drop_overlapping(spans: Column, other_spans: Column) -> Column:
    """Drop spans that overlap any of ``other_spans``, preserving the order of the rest."""

    def filter_disjoint(sorted_others: Column, max_ends: Column) -> Column:
        def is_disjoint(span: Column) -> Column:
            def binary_search_step(low: Column, exponent: Column) -> Column:
                probe = low + F.pow(lit(2), exponent).cast("int")
                starts_before = get(sorted_others, probe - 1).start < span.end
                return when(starts_before, probe).otherwise(low)

            n_before = aggregate(
                reverse(_doubling_exponents(sorted_others)), lit(0), binary_search_step
            )
            return coalesce(get(max_ends, n_before - 1), lit(0)) <= span.start

        return F.filter(spans, is_disjoint)

    return _with_running_max_end(other_spans, filter_disjoint)


def replace(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text. Overlapping spans merge and use the first's replacement."""

    def splice(sorted_spans: Column, max_ends: Column) -> Column:
        def join_segments(utf32_text: Column) -> Column:
            def slice_text(start: Column, end: Column) -> Column:
                segment = substring(utf32_text, 4 * start + 1, 4 * (end - start))
                return decode(concat(lit(_BYTE_ORDER_MARK), segment), "UTF-32")

            def build_segment(span: Column, i: Column) -> Column:
                prev_end = coalesce(get(max_ends, i - 1), lit(0))
                segment = concat(slice_text(prev_end, span.start), replacement(span))
                return when(span.start >= prev_end, segment)

            suffix = slice_text(element_at(max_ends, -1), length(text))
            return concat(
                array_join(transform(sorted_spans, build_segment), ""), suffix
            )

        # Fixed-width UTF-32 allows random access. UTF-8 would need a scan from the text's start.
        return let(encode(text, "UTF-32"), join_segments)

    return when(F.size(spans) > 0, _with_running_max_end(spans, splice)).otherwise(text)


def _doubling_exponents(values: Column) -> Column:
    """Return the exponents from 0 through ``floor(log2(size(values) + 1))``."""
    return sequence(lit(0), floor(log2(F.size(values) + 1)))


def _with_running_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Call ``func`` with the spans sorted by start and the running maximum of their ends."""
    return let(
        sort_by_start(spans),
        lambda sorted_spans: let(
            let(
                transform(sorted_spans, lambda s: s.end),
                lambda ends: prefix_scan(ends, greatest),
            ),
            lambda max_ends: func(sorted_spans, max_ends),
        ),
    )
