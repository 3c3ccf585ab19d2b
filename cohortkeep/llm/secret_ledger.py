"""Incremental secret scanning over versioned texts, with a ledger to skip completed scans.

Each version of each path is a blob, identified by the SHA-256 of its text. Each rule is versioned
by a hash of its definition. The ledger records which blobs were scanned with which rule versions
and the spans found, but never the secrets themselves. A run scans only the (blob, rule) pairs
missing from the ledger, then joins the findings to all paths. Only built-in Spark expressions are
used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    from_json,
    lit,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from cohortkeep.functions.columns import prevent_inlining
from cohortkeep.llm import spans
from cohortkeep.llm.corpus import stage, unique_column_name, text_or_empty, update_text
from cohortkeep.operators.membership import bloom_lookup, bloom_might_contain
from cohortkeep.operators.relational import skew_join
from cohortkeep.sources.scratch import create_scratch_dir
from cohortkeep.sources.versions import get_latest_version, next_version, write_version

_FINDINGS_TYPE = "array<struct<rule: string, start: int, end: int, secret_start: int>>"
_LEDGER_SCHEMA = f"blob_id binary, rules array<string>, findings {_FINDINGS_TYPE}"


class SecretRule(NamedTuple):
    """A rule that detects secrets with a Java regex ``pattern``.

    The secret is the full match or its trailing capture ``group``, and must be at least
    ``min_chars`` long. With ``whole_match``, the reported span also covers the text before the
    group, such as the variable name in an assignment. The length check and redaction apply only to
    the secret itself.
    """

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0
    whole_match: bool = False

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=6,
        group=2,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_chars=20),
    SecretRule("hex", r"[0-9a-f]{24,}+"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]++|-(?!-))*+-----END [A-Z ]{1,31}-----",
    ),
    SecretRule(
        "vendor_token", r"(?:gh[pousr]_|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{20,}+"
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("bearer", r"Bearer ([A-Za-z0-9._~+/=-]{20,}+)", group=1),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
)


class SecretLedger:
    """A ledger of scan results stored in ``folder``, which defaults to a new scratch directory.

    Each run writes one Parquet segment and then commits it, so an interrupted run leaves the ledger
    unchanged. Concurrent writers are not supported. Null text is treated as the empty blob, which
    has no secrets.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> None:
        if not rules:
            raise ValueError("A scan needs at least one rule.")
        self._spark = spark
        self._folder = folder or create_scratch_dir(spark)
        self._rules = tuple(dict.fromkeys(rules))

    def entries(self) -> DataFrame:
        """Return one row per blob scan, with its ``blob_id``, ``rules`` and ``findings``."""
        if (version := get_latest_version(self._spark, self._folder)) is None:
            empty_entry = from_json(lit("{}"), _LEDGER_SCHEMA).alias("entry")
            return self._spark.range(0).select(empty_entry).select("entry.*").limit(0)
        segment_paths = [
            f"{self._folder}/{name}/scans" for name in version.properties["segments"]
        ]
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(*segment_paths)

    def record(self, docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> int:
        """Scan the (blob, rule) pairs missing from the ledger and return how many blobs that took.

        Pending work is determined from hashes alone. One path per blob supplies the text, and a
        Bloom filter drops almost all other texts before the shuffle. Heavily duplicated blobs
        therefore cause no skew, and a rerun shuffles only new texts.
        """
        blobs = docs.select(
            _blob_id(), xxhash64(*keys).alias("source"), text_or_empty().alias("text")
        )
        scanned = (
            self.entries()
            .groupBy("blob_id")
            .agg(expr("flatten(collect_list(rules)) AS done"))
        )
        rule_versions = lit([rule.version for rule in self._rules])
        missing_rules = array_except(rule_versions, coalesce("done", array())).alias(
            "rules"
        )
        pending = stage(
            blobs.groupBy("blob_id")
            .agg(F.min("source").alias("source"))
            .join(scanned, "blob_id", "left")
            .select("blob_id", "source", missing_rules)
            .filter(size("rules") > 0)
        )
        if not (n_blobs := pending.count()):
            return 0
        findings = concat(*map(_findings_if_missing, self._rules)).alias("findings")
        blobs = blobs.filter(bloom_might_contain(pending.select("source")))
        scans = blobs.join(pending, ["blob_id", "source"]).select(
            "blob_id", "rules", findings
        )
        version = next_version(
            self._folder, get_latest_version(self._spark, self._folder)
        )
        segments = [*version.properties.get("segments", []), version.folder]
        version = replace(version, properties={"segments": segments})
        write_version(self._spark, version, {"scans": scans.distinct().write.parquet})
        return n_blobs

    def scan(self, docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return each row's ``keys``, such as path and commit, with the ``spans`` of its secrets.

        Spans have ``kind``, ``start`` and ``end``, and are sorted by start, then by rule order.
        Rows with null or duplicate keys are preserved, and texts are never truncated. Extra columns
        are ignored regardless of their names. Empty input produces empty output.
        """
        self.record(docs, keys)
        rows = docs.select(struct(*keys).alias("keys"), _blob_id())
        joined = skew_join(rows, self._spans_by_blob("start"), ["blob_id"])
        return joined.select("keys.*", coalesce("spans", array()).alias("spans"))

    def redact(self, docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the input rows with each secret replaced by ``<SECRET>``.

        Null texts stay null and all columns are preserved. Only texts with secrets are shuffled.
        """
        self.record(docs, keys)
        spans_col = unique_column_name(docs, "spans")
        redacted = spans.replace(col("text"), col(spans_col), lambda _: lit("<SECRET>"))
        rows = docs.select(
            struct("*").alias("doc"), prevent_inlining(_blob_id()).alias("blob_id")
        )
        joined = bloom_lookup(
            rows, stage(self._spans_by_blob("secret_start")), "blob_id"
        )
        with_spans = joined.select("doc.*", coalesce("spans", array()).alias(spans_col))
        return update_text(with_spans, redacted, size(spans_col) > 0).drop(spans_col)

    def _spans_by_blob(self, start_field: str) -> DataFrame:
        """Return each blob's spans for the current rules, using ``start_field`` as their start."""

        def spans_for_rule(rule: SecretRule) -> Column:
            rule_findings = F.filter("found", lambda f: f.rule == rule.version)
            rule_spans = transform(
                rule_findings, lambda f: f.withField("start", f[start_field])
            )
            return spans.with_kind(rule_spans, rule.kind)

        sorted_spans = spans.sort_by_start(concat(*map(spans_for_rule, self._rules)))
        return (
            self.entries()
            .filter(size("findings") > 0)
            .groupBy("blob_id")
            .agg(flatten(collect_list("findings")).alias("found"))
            .select("blob_id", sorted_spans.alias("spans"))
        )


def _blob_id() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("blob_id")


def _findings_if_missing(rule: SecretRule) -> Column:
    def to_finding(span: Column) -> Column:
        start = span.match_start if rule.whole_match else span.start
        return struct(
            lit(rule.version), start, span.end, span.start.alias("secret_start")
        )

    matches = spans.find_match_spans(col("text"), rule.pattern, rule.group)
    secrets = F.filter(matches, lambda span: span.end - span.start >= rule.min_chars)
    findings = transform(secrets, to_finding).cast(_FINDINGS_TYPE)
    return when(array_contains("rules", rule.version), findings).otherwise(array())
