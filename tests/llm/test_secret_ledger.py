"""Tests for secret scanning and redaction. All credentials are fake and grant no access."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql.functions import inline, lit

from cohortkeep.llm import reports
from cohortkeep.llm.secret_ledger import BASE_RULES, SecretLedger, SecretRule
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sha256,
    with_conflicting_columns,
    write_corpus,
)
from tests.results import to_multiset, expected_multiset
from tests.stops import stopped_before_publishing

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_secret_report(doc_id: int | None, text: str | None) -> tuple:
    spans = [
        (kind, *match.span(0 if kind == "assign" else group))
        for kind, (pattern, group, min_chars) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_chars
    ]
    counts = Counter(kind for kind, _, _ in spans)
    serialized = ",".join(
        "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
    )
    return (
        doc_id,
        *(counts[kind] for kind in REFERENCE_RULES),
        sha256(serialized),
        serialized,
    )


def test_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(7)
    fragments = [
        "Token = ",
        'API_KEY":"',
        "passwd=",
        "to\u212aen=",
        "secret",
        "AKIA",
        "EXAMPLE0",
        " ",
    ]
    fragments += [
        "0123456789ab",
        "0123456789ab",
        "f",
        "😀",
        "'",
        "\n",
        "AKIAEXAMPLE0EXAMPLE",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(16)))) for n in range(400)
    ]
    rows += [*EDGE_CASE_ROWS, *rows[:50], (400, "é token=made-up " * 3000)]
    result = reports.secret_scan(spark, write_corpus(tmp_path, rows))
    assert to_multiset(result) == Counter(reference_secret_report(*row) for row in rows)


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark, tmp_path):
    expected = {
        f"😀 Token = '{'ab12' * 6}'": "assign:2:35,hex:11:35",
        "\ufeff\0e\u0301\r\nAPIKEY:made-up": "assign:6:20",
        f"{'0' * 24}api_key=made-up": "hex:0:25,assign:24:39",
        "password=short": "",
    }
    result = reports.secret_scan(
        spark, write_corpus(tmp_path, list(enumerate(expected)))
    )
    assert to_multiset(result, "doc_id", "spans", "base_sha256") == Counter(
        (doc_id, serialized, sha256(serialized))
        for doc_id, serialized in enumerate(expected.values())
    )


def test_scans_only_new_blobs_and_rule_versions(spark, out):
    def make_history_df(*rows: tuple):
        return spark.createDataFrame(
            list(rows), "path string, commit int, text string"
        ).coalesce(1)

    def scan_kinds(ledger: SecretLedger, history_df) -> set[tuple]:
        return set(
            to_multiset(
                ledger.scan(history_df, keys).selectExpr(
                    *keys, "concat_ws(',', spans.kind)"
                )
            )
        )

    keys = ("path", "commit")
    leaked_text = "token=made-up PIN 1234"
    initial_rows = [
        ("a", 1, leaked_text),
        ("copy", 1, leaked_text),
        ("a", 2, "cleaned"),
    ]
    updated_df = make_history_df(
        *initial_rows, ("b", 3, leaked_text), ("c", 3, "password: made-up")
    )
    ledger = SecretLedger(spark, out, BASE_RULES)
    assert ledger.record(make_history_df(*initial_rows), keys) == 2
    with stopped_before_publishing(out):
        ledger.record(updated_df, keys)
    assert [ledger.record(updated_df, keys) for _ in range(2)] == [1, 0]

    pin_rule = SecretRule("pin", r"PIN (\d+)", group=1)
    stricter_rule = BASE_RULES[0]._replace(min_chars=8)
    revised_ledger = SecretLedger(
        spark, out, [stricter_rule, *BASE_RULES[1:], pin_rule]
    )
    leaked_versions = [("a", 1), ("copy", 1), ("b", 3)]
    assert scan_kinds(revised_ledger, updated_df) == {
        *((*key, "pin") for key in leaked_versions),
        ("a", 2, ""),
        ("c", 3, ""),
    }
    assert Counter(
        len(entry.rules) for entry in revised_ledger.entries().collect()
    ) == {3: 3, 2: 3}
    assert scan_kinds(ledger, updated_df) == {
        *((*key, "assign") for key in [*leaked_versions, ("c", 3)]),
        ("a", 2, ""),
    }


def test_redacts_secrets_and_preserves_other_data(spark):
    pem_boundary = "-----{} RSA PRIVATE KEY-----"
    redactions = {
        f"é token = '{'ab12' * 8}', end": "é token = '<SECRET>', end",
        f"{pem_boundary.format('BEGIN')}\nmade-up\n{pem_boundary.format('END')}!": "<SECRET>!",
        f"ghp_{'X' * 36} Bearer {'Y' * 30}": "<SECRET> Bearer <SECRET>",
        f"(eyJ{'X' * 9}.eyJ{'Y' * 9}.{'Z' * 9})": "(<SECRET>)",
        "db://user:made-up@host.example": "db://user:<SECRET>@host.example",
    }
    docs_df = make_documents_df(
        spark, [*enumerate(redactions), *EDGE_CASE_ROWS]
    ).withColumn("n_chars", lit(-1))
    redacted_rows = [
        (*row, len(row[1]))
        for row in with_conflicting_columns(list(enumerate(redactions.values())))
    ]
    unchanged_rows = [(*row, -1) for row in with_conflicting_columns(EDGE_CASE_ROWS)]
    assert to_multiset(SecretLedger(spark).redact(docs_df)) == expected_multiset(
        *redacted_rows, *unchanged_rows
    )


def test_extended_rules_match_reference_regexes(spark):
    rules = REFERENCE_RULES | {
        "private_key": (
            "-----BEGIN PRIVATE KEY-----(-?[^-])*-----END PRIVATE KEY-----",
            0,
            1,
        ),
        "vendor_token": (r"(ghp_|xoxb-)[\w-]{20,}", 0, 1),
        "jwt": (r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", 0, 1),
        "bearer": (r"Bearer ([\w.~+/=-]{20,})", 1, 1),
        "url_password": (r"://[^\s:/@]+:([^\s/@]+)(?=@)", 1, 1),
    }
    fragments = [
        "-----BEGIN PRIVATE KEY-----",
        "-----END PRIVATE KEY-----",
        "ghp_",
        "xoxb-",
    ]
    fragments += [
        "eyJMADEUP00.eyJMADEUP00.",
        "db://user:",
        "@",
        " ",
        "\n",
        "😀",
        "-",
        "token=",
    ]
    rng, fragments = random.Random(8), [*fragments, "Bearer ", *["MADEUP0000"] * 6]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(24)))) for n in range(500)
    ]
    expected = Counter(
        (doc_id, kind, *match.span(0 if kind == "assign" else group))
        for doc_id, text in rows
        for kind, (pattern, group, min_chars) in rules.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_chars
    )
    spans_df = (
        SecretLedger(spark)
        .scan(make_documents_df(spark, rows))
        .select("doc_id", inline("spans"))
    )
    assert to_multiset(spans_df) == expected
    assert {kind for _, kind, _, _ in expected} >= rules.keys() - REFERENCE_RULES.keys()
