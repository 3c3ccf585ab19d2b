"""Convert raw documents to token IDs for training: filter, deduplicate, clean and encode.

Each stage takes the Spark session, the output of the previous stage, and the data directory that
contains ``labels`` and ``benchmark``. Every stage except the last preserves its input columns,
regardless of their names. Null and empty texts pass through all stages and produce no tokens,
long texts are never truncated, rows with the same ID and text are deduplicated, and empty input
produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortkeep.llm.corpus import stage, stage_and_clean_up
from cohortkeep.llm.decontamination import drop_contaminated
from cohortkeep.llm.jaccard_join import drop_near_duplicates
from cohortkeep.llm.reports import encode_with_digests, learn_lexicon_from_training_fold
from cohortkeep.llm.secret_ledger import SecretLedger
from cohortkeep.llm.toxicity import drop_toxic
from cohortkeep.operators.hot_keys import spread
from cohortkeep.sources.tables import is_small_table, read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon learned from the labels."""
    return drop_toxic(
        docs,
        learn_lexicon_from_training_fold(docs, read_table(spark, sf_dir, "labels")),
    )


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def with_secrets_redacted(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Replace each secret with a placeholder, without dropping any documents."""
    return SecretLedger(spark, ledger_dir).redact(docs)


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and compute digests of its token IDs and decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("jaccard_join", one_of_each_class),
    ("decontamination", without_benchmark),
    ("secret_scan", with_secrets_redacted),
    ("bpe_encoding", as_token_ids),
]


def run(
    spark: SparkSession, sf_dir: str, *, ledger_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Args:
        ledger_dir: Directory for persisting secret scan results, so later runs scan only new texts.
    """
    docs = read_table(spark, sf_dir, "documents")
    if is_small_table(spark, sf_dir, "documents"):
        # Repartition first: no stage shuffles all texts, so a single row group would use one task.
        docs = stage(spread(docs))
    for _, stage_fn in STAGES:
        stage_kwargs = (
            {"ledger_dir": ledger_dir} if stage_fn is with_secrets_redacted else {}
        )
        docs = stage_and_clean_up(
            spark, partial(stage_fn, spark, docs, sf_dir, **stage_kwargs)
        )
    return docs
