"""Parsing and serialization of JSON and CSV stored in string columns."""

from __future__ import annotations

import re
import uuid
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    contains,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    startswith,
    to_json,
    transform,
    url_decode,
    url_encode,
    when,
)

from cohortkeep.functions.columns import ColumnLike, as_column, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_JSON_STRING_OR_NUMBER = r'(?s)"((?:[^"\\]++|\\.)*+)"|(-?\d[-+.\deE]*+)'
_NON_STRING_ARRAY_PATTERN = r'\s*+:\s*+\[(?:[\s,]|null|"(?:[^"\\]++|\\.)*+")*+[^\]]'
_SCHEMA_FIELD_PATTERN = re.compile(r"(\w+): (string|unread|)")
_NON_STRING_MARKER = " (no text)"
# The name is random so that a payload cannot spoof the envelope it is parsed in.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"

# RFC 4180. Possessive quantifiers prevent backtracking, so matching runs in linear time.
_CSV_CELL = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD = rf"(?!\r?\n|\z){_CSV_CELL}(?:,{_CSV_CELL})*+"


def parse_whole_json(text: ColumnLike, shape: str) -> Column:
    """Parse JSON strictly, returning null unless it is valid and matches the DDL schema ``shape``.

    On its own, ``from_json`` returns partial results for truncated input and ignores anything after
    the first value. To detect both, the input is wrapped in an envelope with a trailing sentinel,
    which the parser only reaches if the input is exactly one value.

    ``from_json`` also coerces any value into a string field. To enforce types, keys with non-string
    values are first renamed with a marker suffix. Each field then gets a guard field under the name
    that a mistyped value would have, with a type that such a value fails to parse as. Guard fields
    are null in the result. A string field declared as ``unread`` is type-checked but not extracted.
    """
    if not any(field_type for _, field_type in _SCHEMA_FIELD_PATTERN.findall(shape)):
        return let(
            _parse_with_sentinel(text, shape),
            lambda values: _drop_sentinel_field(values[0], shape),
        )

    def add_guard_field(field: re.Match, suffix: str) -> str:
        name, field_type = field.groups()
        if not field_type:
            return f"`{name}{'' if suffix else _NON_STRING_MARKER}`: boolean, `{name}{suffix}`: "
        return f"`{name}{_NON_STRING_MARKER}`: binary" + (
            f", {field[0]}" if field_type == "string" else ""
        )

    # A string array with non-string elements keeps its original key, so its guard field rejects it.
    string_array_fields = re.findall(r"(\w+): array<string>", shape)
    array_lookaheads = "".join(
        f'(?!(?<="{name}"){_NON_STRING_ARRAY_PATTERN})' for name in string_array_fields
    )
    marked_json = regexp_replace(
        text,
        rf'"(?=\s*+:\s*+[^"n])(?<=\w"){array_lookaheads}',
        f'{_NON_STRING_MARKER}"',
    )
    read_schema, output_schema = (
        _SCHEMA_FIELD_PATTERN.sub(partial(add_guard_field, suffix=s), shape)
        for s in (_NON_STRING_MARKER, "")
    )
    parsed = let(
        _parse_with_sentinel(marked_json, read_schema),
        lambda values: _drop_sentinel_field(values[0], shape),
    )
    return parsed.cast(output_schema)


def is_valid_json(text: ColumnLike) -> Column:
    """Check whether a string is exactly one JSON value of any type."""
    is_object = isnotnull(_parse_with_sentinel(text, "struct<>"))
    # Any value can be parsed as a string, but skipping over an object is faster.
    return is_object | isnotnull(_parse_with_sentinel(text, "string"))


def _parse_with_sentinel(text: ColumnLike, shape: str) -> Column:
    """Return ``[value, sentinel]``, both parsed with the same schema, or null for invalid input."""
    depth = shape.partition("struct<")[0].count("array<")
    sentinel = f'{"[" * depth}{{"{_SENTINEL_FIELD}":"{_SENTINEL_FIELD}"}}{"]" * depth}'
    element_schema = shape.replace(
        "struct<", f"struct<{_SENTINEL_FIELD}: string,", 1
    ).replace(",>", ">")
    envelope = from_json(
        concat(lit(f'{{"{_SENTINEL_FIELD}":['), text, lit(f",{sentinel}]}}")),
        f"{_SENTINEL_FIELD} array<{element_schema}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(parsed: Column) -> Column:
        values = parsed[_SENTINEL_FIELD]
        has_sentinel = get(values, 1).cast("string").contains(_SENTINEL_FIELD)
        return when(isnull(parsed["corrupt"]) & has_sentinel, values)

    return let(envelope, extract_if_valid)


def _drop_sentinel_field(value: Column, shape: str) -> Column:
    if shape.startswith("array<"):
        return transform(
            value, lambda item: _drop_sentinel_field(item, shape.removeprefix("array<"))
        )
    return value.dropFields(_SENTINEL_FIELD) if shape.startswith("struct<") else value


def parse_json_list(text: ColumnLike, item_shape: str) -> Column:
    """Parse a JSON array or a single item into an array, as strictly as ``parse_whole_json``."""
    singleton_array = let(
        parse_whole_json(text, item_shape),
        lambda item: when(isnotnull(item), array(item)),
    )
    is_array = regexp_like(text, lit(r"\A\s*\["))
    return when(is_array, parse_whole_json(text, f"array<{item_shape}>")).otherwise(
        singleton_array
    )


def quote_json_numbers(text: ColumnLike) -> Column:
    """Quote the numbers in valid JSON so that parsing preserves their original formatting."""
    return regexp_replace(text, _JSON_STRING_OR_NUMBER, '"$1$2"')


def to_single_line_json(text: ColumnLike) -> Column:
    """Remove line breaks from valid JSON. They only occur between tokens, so no value changes."""
    return replace(replace(text, lit("\n")), lit("\r"))


def to_json_string(text: ColumnLike) -> Column:
    """Serialize a string as a JSON string literal, including the quotes."""
    return btrim(to_json(array(text)), lit("[]"))


def on_one_line(text: ColumnLike) -> Column:
    """Escape a string for a line-delimited file, URL-encoding it if it would not round-trip."""
    text = as_column(text)
    return when(text.rlike("[%\r\n\ufeff]"), url_encode(text)).otherwise(text)


def from_one_line(line: ColumnLike) -> Column:
    """Decode a string escaped by ``on_one_line``."""
    line = as_column(line)
    return when(line.contains("%"), url_decode(line)).otherwise(line)


def split_csv_records(text: ColumnLike) -> Column:
    """Split CSV text into raw records, preserving quoted line breaks and skipping empty lines."""
    return regexp_extract_all(text, lit(_CSV_RECORD), 0)


def csv_cells(record: ColumnLike) -> Column:
    """Split a CSV record into cells, unquoting them but making no other changes."""

    def unquote(cell: Column) -> Column:
        unquoted = regexp_replace(cell, r'\A"|"("?)', "$1")
        return when(startswith(cell, lit('"')), unquoted).otherwise(cell)

    cells = regexp_extract_all(concat(record, lit(",")), lit(f"({_CSV_CELL}),"), 1)
    return when(contains(record, lit('"')), transform(cells, unquote)).otherwise(
        split(record, ",")
    )
