"""Parsers for the archive's string values: numbers, dates, missing values and vocabularies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    endswith,
    expr,
    floor,
    get,
    length,
    lit,
    regexp_extract_all,
    startswith,
    substr,
    substring,
    try_element_at,
    try_to_timestamp,
    try_validate_utf8,
    unix_seconds,
    when,
)

from cohortkeep.functions.columns import ColumnLike, as_column, sql_text

# Placeholders that spreadsheets use for missing values.
MISSING_MARKERS = ("", "nan")
# The archive wraps file URIs in an XML CDATA section with these delimiters.
CDATA_START = "<![CDATA["
CDATA_END = "]]>"

_INTEGER_PATTERN = r"\A[0-9]{1,18}\z"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d{4}\z"
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"
_SECONDS_PER_DAY = 86_400


def extract_first_match(text: ColumnLike, pattern: str, group: int = 0) -> Column:
    """Extract a capture group from the first regex match, or null if there is no match.

    Avoids ``regexp_substr``, which evaluates both the regex and its input twice inside a lambda.
    """
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def as_integer(text: ColumnLike) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint. Anything else, including signs or spaces, is null."""
    return extract_first_match(text, _INTEGER_PATTERN).cast("bigint")


def as_instant(text: ColumnLike) -> Column:
    """Text like ``2024-03-05T14:14:24.006-0500`` as a timestamp, null if it is no real instant."""
    return try_to_timestamp(
        extract_first_match(text, _TIMESTAMP_PATTERN), lit(_TIMESTAMP_FORMAT)
    )


def to_utc_date(timestamp: ColumnLike) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def null_if_missing(text: ColumnLike) -> Column:
    """Replace missing-value markers with null."""
    text = as_column(text)
    return when(~text.isin(*MISSING_MARKERS), text)


def lookup_term(text: ColumnLike, vocabulary: Mapping[str, str]) -> Column:
    """Look up a value in the vocabulary by exact, case-sensitive match, or return null."""
    if not vocabulary:
        return lit(None).cast("string")
    map_args = ", ".join(sql_text(item) for pair in vocabulary.items() for item in pair)
    return try_element_at(expr(f"map({map_args})"), text)


def recode(text: ColumnLike, vocabulary: Mapping[str, str]) -> Column:
    """Map values to their vocabulary terms. Unmapped values and nulls pass through."""
    return coalesce(lookup_term(text, vocabulary), text)


def unwrap(text: ColumnLike) -> Column:
    """Strip the CDATA prefix and at most one trailing ``]]>``. Non-CDATA values are unchanged."""
    prefix_len = len(CDATA_START)
    suffix_len = len(CDATA_END)
    wrapper_len = when(
        endswith(text, lit(CDATA_END)), prefix_len + suffix_len
    ).otherwise(prefix_len)
    content = substr(text, lit(prefix_len + 1), length(text) - wrapper_len)
    return when(startswith(text, lit(CDATA_START)), content).otherwise(as_column(text))


def utf8_text(content: ColumnLike) -> Column:
    """Decode bytes as UTF-8, stripping a leading byte-order mark. Invalid UTF-8 returns null."""
    content = as_column(content)
    bom = "\ufeff".encode()
    without_bom = when(
        substring(content, 1, len(bom)) == lit(bom), substr(content, lit(len(bom) + 1))
    ).otherwise(content)
    return try_validate_utf8(without_bom.cast("string"))
