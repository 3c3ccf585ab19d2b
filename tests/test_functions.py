from __future__ import annotations

import base64
import csv
import io
import random
import uuid
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit, transform

from cohortkeep.functions import entries, formats, paths, text
from cohortkeep.functions.columns import sql_text
from cohortkeep.settings import DEFAULTS


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to input values and collects the results."""

    def evaluate(function, inputs, data_type="string"):
        df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
        return (
            df.coalesce(1)
            .select(function(col("value")))
            .toArrow()
            .column(0)
            .to_pylist()
        )

    return evaluate


@pytest.fixture
def check(apply):
    def assert_outputs(function, expected: dict, data_type="string"):
        assert (
            dict(zip(expected, apply(function, expected, data_type), strict=True))
            == expected
        )

    return assert_outputs


def test_as_integer_accepts_only_ascii_digits(check):
    invalid = [None, "", " 1", "1\n", "-1", "+1", "1.0", "1e3", "٣", "1" * 19]
    check(text.as_integer, {"007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(invalid))


def test_as_instant_applies_utc_offset_and_rejects_invalid_timestamps(check):
    timestamp_str = "2024-03-05T22:14:24.006-0500"
    invalid = [
        "2024-02-30T10:00:00.000-0500",
        "2024-03-05T22:14:24.6-0500",
        f" {timestamp_str}",
        "",
    ]
    expected_utc = datetime(2024, 3, 6, 3, 14, 24, 6000, UTC)
    check(text.as_instant, {timestamp_str: expected_utc} | dict.fromkeys(invalid))
    check(
        lambda value: text.to_utc_date(text.as_instant(value)),
        {
            timestamp_str: date(2024, 3, 6),
            "1969-12-31T23:59:59.999+0000": date(1969, 12, 31),
        },
    )


def test_unwrap_strips_only_cdata_wrapper(check):
    check(
        text.unwrap,
        {
            "<![CDATA[DATA[2]]]>": "DATA[2]",
            "<![CDATA[a]]>]]>": "a]]>",
            "<![CDATA[a\nb": "a\nb",
            "<![CDATA[]]>": "",
            "bare]]>": "bare]]>",
            None: None,
        },
    )


def test_recode_replaces_only_exact_matches(check):
    expected = {"M": "male", "m": "m", "MM": "MM", "": "", None: None}
    check(lambda value: text.recode(value, {"M": "male"}), expected)


def test_utf8_text_strips_bom_and_rejects_invalid_bytes(check):
    invalid = dict.fromkeys([b"\xe9", b"\xed\xa0\x80", None])
    check(text.utf8_text, {"é".encode("utf-8-sig"): "é", b"": ""} | invalid, "binary")


def test_sql_text_round_trips_special_characters(spark):
    texts = ["it's", "back\\slash\\n", "${spark.master}", "a\nb", "%_", "\\u0041"]
    assert list(spark.range(1).selectExpr(*map(sql_text, texts)).first()) == texts


def test_s3_uris_require_bucket_and_key(check):
    invalid = dict.fromkeys(
        ["s3://b/", "s3:///k", "s3://b", "S3://b/k", "ftp://b/k", None]
    )
    check(paths.s3_bucket, {"s3://b/k//l\nm": "b"} | invalid)
    check(paths.s3_key, {"s3://b/k//l\nm": "k//l\nm"} | invalid)


def test_full_extension_uses_first_dot_and_content_type_uses_last(check):
    check(
        paths.full_extension,
        {"d/a.fastq.gz": "fastq.gz", ".x": "x", "a.": "", "d.e/a": None},
    )
    fallback_cases = dict.fromkeys(
        ["d/.gz", "..gz", "a.GZ", "a.gz/b", ""], "application/octet-stream"
    )
    check(
        paths.content_type,
        {".a.gz": "application/x-gzip", "a..zip": "application/zip"} | fallback_cases,
    )


def test_build_mirror_uri_rewrites_only_archive_uris_and_is_idempotent(check):
    def to_mirror_uri(uri):
        return paths.build_mirror_uri(uri, lit("1,2"), lit("9"), DEFAULTS)

    expected = {
        "s3://Archive_Pool/archive_data/DataSubmissions/a": (
            "s3://Study_Mirror/collection_1,2/submission_9/archive_data/DataSubmissions/a"
        ),
        "s3://archive_pool/a": "s3://archive_pool/a",
        "file.bam": None,
    }
    check(to_mirror_uri, expected)
    check(lambda uri: to_mirror_uri(to_mirror_uri(uri)), expected)


def test_parse_whole_json_rejects_malformed_json_and_schema_mismatches(check):
    # These bodies are intentionally malformed.
    malformed = [
        '{"n": [1',
        '{"n": [1]} x',
        "{}}",
        "{},{}",
        "{'n': []}",
        '{"x": NaN}',
        "",
        None,
    ]
    schema_mismatches = [
        '{"n": "1"}',
        '{"n": ["1"]}',
        '{"n": [1.5]}',
        "[{}]",
        "null",
        "3",
    ]
    schema_matches = {
        ' {"n": [1, null], "x": {}}\n': {"n": [1, None]},
        '{"N": [1]}': {"n": None},
    }
    check(
        lambda body: formats.parse_whole_json(body, "struct<n: array<bigint>>"),
        schema_matches | dict.fromkeys(malformed + schema_mismatches),
    )
    valid = dict.fromkeys([*schema_matches, *schema_mismatches], True)
    check(formats.is_valid_json, valid | dict.fromkeys(malformed, False))


def test_json_parsing_rejects_envelope_injection(check):
    # These bodies are intentionally crafted to close the JSON envelope they are parsed in.
    injection_payloads = [
        '{}],"closed":true} <html>',
        '{}],"x":[1',
        '{}],"values":[{}',
        '{},0],"closed":true}',
    ]
    check(
        lambda body: formats.parse_whole_json(body, "struct<n: int>"),
        dict.fromkeys(injection_payloads),
    )
    check(formats.is_valid_json, dict.fromkeys(injection_payloads, False))


def test_parse_whole_json_rejects_non_string_values_in_string_fields(check):
    schema = "struct<a: string, b: unread, list: array<string>, inner: struct<a: int>>"
    invalid = [
        '{"a": {"x": 1}}',
        '{"a" : 1}',
        '{"b": true}',
        r'{"\u0061": []}',
        '{"list": ["x", 1]}',
    ]
    valid = {
        '{"a": "x", "b": null, "list": ["]", null], "inner": {"a": 1, "b": 2}}': "x",
        '{"other": {"a": 1}, "a": "y"}': "y",
        r'{"a": "\"a\":1", "q\"a": 1}': '"a":1',
        r'{"a": "b\":1"}': 'b":1',
    }
    check(lambda body: formats.parse_whole_json(body, schema).a, valid)
    check(lambda body: formats.parse_whole_json(body, schema), dict.fromkeys(invalid))


def test_parse_json_list_wraps_single_object_in_list(check):
    expected = [{"n": 1}]
    check(
        lambda body: formats.parse_json_list(body, "struct<n: int>"),
        {
            '{"n": 1}': expected,
            ' [{"n": 1}]': expected,
            "[]": [],
            "null": None,
            "[1]": None,
            "[{}": None,
        },
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_parsing_round_trips_stdlib_writer_output(apply, line_end):
    rng = random.Random(1)
    tokens = ["a", "é", " ", ",", '"', "\\", "\n", "\r\n"]

    def make_random_cell() -> str:
        return "".join(rng.choices(tokens, k=rng.randrange(4)))

    tables = [
        [
            [make_random_cell() for _ in range(rng.randint(1, 4))]
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(300)
    ]
    tables.append([['"' * 100_000, "x" * 100_000]])
    csv_texts = []
    for table in tables:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end).writerows(table)
        csv_texts.append(
            line_end + buffer.getvalue().removesuffix(rng.choice(["", line_end]))
        )
    parsed = apply(
        lambda t: transform(formats.split_csv_records(t), formats.csv_cells), csv_texts
    )
    assert parsed == tables


def test_single_line_encoding_round_trips(apply):
    texts = ["GUID_1", "a b+c", "100%", "a\r\nb", "\N{BYTE ORDER MARK}a"]
    lines = apply(formats.on_one_line, texts)
    assert lines[:2] == texts[:2]
    assert all(len(line.splitlines()) == 1 for line in lines)
    assert apply(formats.from_one_line, lines) == texts


def test_duplicate_keys_keep_last_value_and_upsert_is_idempotent(apply):
    entry_list = [("a", "1"), ("b", "2"), (None, "3"), ("", "4"), None, ("a", None)]
    maps = apply(
        lambda e: entries.map_from_arrays_keep_last(e["name"], e["value"]),
        [entry_list, None],
        entries.ENTRY_LIST_TYPE,
    )
    assert list(map(dict, maps)) == [{"a": None, "b": "2"}, {}]

    def upsert(value):
        return entries.upsert_entries(value, {"a": lit(None), "c": lit(5)})

    before = [[("a", "1"), ("b", "2"), ("c", "3")]]
    after = [[{"name": "b", "value": "2"}, {"name": "c", "value": "5"}]]
    assert apply(upsert, before, entries.ENTRY_LIST_TYPE) == after
    assert (
        apply(lambda value: upsert(upsert(value)), before, entries.ENTRY_LIST_TYPE)
        == after
    )
