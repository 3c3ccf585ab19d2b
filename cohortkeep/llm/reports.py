"""Reports that run each operator on a data directory's ``documents`` table, one row per document.

Large outputs, such as token IDs and spans, are summarised as digests so that runs or
implementations can be compared. Tokenizer files are loaded from ``tokenizer_dir``, which defaults
to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, sha2, size

from cohortkeep.llm import chunked_bpe, spans
from cohortkeep.llm.corpus import in_fold
from cohortkeep.llm.decontamination import find_leaks
from cohortkeep.llm.importance import compute_importance_scores
from cohortkeep.llm.jaccard_join import cluster_by_similarity
from cohortkeep.llm.language_model import score_documents
from cohortkeep.llm.merkle import Manifest
from cohortkeep.llm.minhash_dedup import cluster_near_duplicates
from cohortkeep.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    train_span_classifier,
)
from cohortkeep.llm.quality_rules import apply_quality_rules
from cohortkeep.llm.secret_ledger import BASE_RULES, SecretLedger
from cohortkeep.llm.token_counts import count_tokens
from cohortkeep.llm.token_shards import read_token_shards, write_token_shards
from cohortkeep.llm.toxicity import THRESHOLD, Lexicon, learn_lexicon, score_toxicity
from cohortkeep.sources.scratch import create_scratch_dir
from cohortkeep.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Resolve the path of the named tokenizer file."""
    if not (folder := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Give the folder that holds {name}, or set TOKENIZER_DIR to it."
        )
    return os.path.join(folder, name)


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token shards, then read them back with one row per document."""
    docs = read_table(spark, data_dir, "documents")
    shard_dir = output_dir or create_scratch_dir(spark)
    path = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    write_token_shards(docs, shard_dir, path, end_id=0, sequence_length=CONTEXT_TOKENS)
    return read_token_shards(spark, shard_dir, with_ids=False)


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the model's context window."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir)).select(
        *("doc_id", "n_bytes", "n_tokens"),
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        *("n_splices", "n_widenings"),
    )


def jaccard_join(
    spark: SparkSession, data_dir: str, *, count_links: bool = False
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and optionally count its links."""
    return cluster_by_similarity(
        read_table(spark, data_dir, "documents"), count_links=count_links
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default quality rules. ``base_failed`` flags short or repetitive documents."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed",
        "kept",
        "array_join(failed, ',') AS failed_rules",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the ``benchmark`` table and which items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).selectExpr(
        *("doc_id", "n_words", "n_hit"),
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_with_digests(docs, tokenizer_dir).drop("ids")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity with a lexicon learned from the ``labels`` table, holding out one third."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_toxicity(docs, learn_lexicon_from_training_fold(docs, labels)).select(
        "doc_id",
        _is_lexicon_holdout().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        array_join("terms", ",").alias("terms"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document with a classifier trained on the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    return _build_span_report(
        find_personal_data(docs, train_span_classifier(docs)), BASE_KINDS
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a recurrent model trained on the corpus, holding out one seventh."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(7, 2)
    )


def secret_scan(
    spark: SparkSession, data_dir: str, *, ledger_dir: str | None = None
) -> DataFrame:
    """Scan each document for secrets. If ``ledger_dir`` is set, reruns are incremental."""
    findings = SecretLedger(spark, ledger_dir).scan(
        read_table(spark, data_dir, "documents")
    )
    return _build_span_report(findings, [rule.kind for rule in BASE_RULES])


def minhash_dedup(
    spark: SparkSession, data_dir: str, *, min_percent: int = 85
) -> DataFrame:
    """Cluster near-duplicate documents with MinHash and flag the one to keep in each cluster."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, min_percent=min_percent)


def merkle_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    copy_dir: str | None = None,
) -> DataFrame:
    """Write a Merkle manifest of the documents and verify each document against its root.

    Args:
        copy_dir: Verify the documents in this directory instead, which should be a copy of
            ``data_dir``.
    """
    docs = read_table(spark, data_dir, "documents")
    copied_docs = read_table(spark, copy_dir or data_dir, "documents")
    return verify_against_manifest(docs, copied_docs, output_dir)


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to the ``benchmark`` table and sample 5%."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return compute_importance_scores(docs, benchmark)


def verify_against_manifest(
    docs: DataFrame, copied_docs: DataFrame, folder: str | None = None
) -> DataFrame:
    """Verify a copy against a new manifest of ``docs``, with a digest of each proof's siblings."""
    manifest = Manifest.write(docs, folder or create_scratch_dir(docs.sparkSession))
    siblings = "flatten(transform(proof, step -> concat(step.before, step.after)))"
    return manifest.verify(copied_docs).selectExpr(
        *("doc_id", "leaf", "subroot", "root"),
        f"sha2(array_join({siblings}, ''), 256) AS proof_sha256",
        *("folded_root", "verified"),
    )


def learn_lexicon_from_training_fold(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn a lexicon from the toxicity report's training split (two thirds of the documents)."""
    is_training = ~_is_lexicon_holdout()
    return learn_lexicon(docs.filter(is_training), labels.filter(is_training))


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the IDs and decoded text."""
    path = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return chunked_bpe.encode(docs, path, with_decoded=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def _is_lexicon_holdout() -> Column:
    return in_fold(3, 1)


def _build_span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return findings.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(spans.format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        spans.format_spans(col("spans")).alias("spans"),
    )
