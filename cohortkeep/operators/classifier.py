"""Naive Bayes classifier that predicts a label from a few feature tokens per row.

Training is a single pass that only sums counts, so it scales like any aggregation and produces the
same model regardless of partitioning. The model is a DataFrame that is applied with a join, so
there is no limit on the number of labels or tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    desc,
    explode,
    expr,
    lit,
    log,
    log1p,
    lower,
    md5,
    substring,
)

from cohortkeep.functions.columns import exprs
from cohortkeep.functions.paths import basename
from cohortkeep.operators.hot_keys import join_in_blocks
from cohortkeep.operators.relational import skew_join
from cohortkeep.sources.scratch import materialize

SMOOTHING = 0.01
# Zero-weight token appended to every row so that the majority label is always a candidate.
_BIAS_TOKEN = ""
# Decimal sums are order-independent, so ties are broken deterministically across runs.
_DECIMAL_TYPE = "decimal(24, 12)"


def is_held_out(key_column: str) -> Column:
    """Deterministically assign a quarter of all keys to the holdout set, by hash."""
    return substring(md5(key_column), 1, 1) < "4"


def train(examples: DataFrame) -> DataFrame:
    """Train a model to predict ``label`` from ``tokens``, using labelled rows not held out.

    Returns:
        One row per co-occurring ``token`` and ``label``, with three log-scale values: the label's
        ``prior``, its likelihood for an ``unseen`` token, and this token's ``gain`` over that.
    """
    training_set = examples.filter("label IS NOT NULL AND NOT held_out")
    token = explode(array_append("tokens", _BIAS_TOKEN)).alias("token")
    token_counts = materialize(
        training_set.select(token, "label").groupBy("token", "label").count()
    )
    label_totals = training_set.groupBy("label").agg(
        *exprs("count(*) n_rows", "sum(size(tokens)) n_tokens")
    )
    smoothing_total = SMOOTHING * token_counts.select("token").distinct().count()
    majority_label = (
        token_counts.filter(col("token") == _BIAS_TOKEN)
        .orderBy(desc("count"), "label")
        .limit(1)
    )
    token_label_pairs = token_counts.filter(col("token") != _BIAS_TOKEN).union(
        majority_label.withColumn("count", lit(0))
    )
    return skew_join(token_label_pairs, label_totals, ["label"]).select(
        "token",
        "label",
        log("n_rows").cast(_DECIMAL_TYPE).alias("prior"),
        log(SMOOTHING / (col("n_tokens") + smoothing_total))
        .cast(_DECIMAL_TYPE)
        .alias("unseen"),
        log1p(col("count") / SMOOTHING).cast(_DECIMAL_TYPE).alias("gain"),
    )


def predict(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Add the ``predicted`` label and its ``confidence``. Both are null if the model is empty.

    Each distinct token list is scored once. Its candidates are the majority label and any label
    that co-occurred with one of its tokens in training.
    """
    token_lists = examples.select("tokens").distinct()
    exploded_tokens = token_lists.withColumn(
        "token", explode(array_append("tokens", _BIAS_TOKEN))
    )
    scores = materialize(
        join_in_blocks(exploded_tokens, model, ["token"])
        .groupBy("tokens", "label", "prior", "unseen")
        .agg(expr("prior + size(tokens) * unseen + sum(gain) AS score"))
    )
    best_labels = scores.groupBy("tokens").agg(
        expr("min(struct(-score AS loss, label)) AS best")
    )
    predictions = (
        skew_join(scores, best_labels, ["tokens"])
        .groupBy("tokens", col("best.label").alias("predicted"))
        .agg(
            expr(
                f"1 / double(sum(cast(exp(score + best.loss) AS {_DECIMAL_TYPE}))) AS confidence"
            )
        )
    )
    return skew_join(examples, predictions, ["tokens"])


def evaluate_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the holdout accuracy and the majority-label baseline accuracy."""
    label_counts = (
        predictions.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(
            *exprs(
                "count_if(NOT held_out) AS trained",
                "count_if(held_out) AS tested",
                "count_if(held_out AND predicted = label) AS correct",
            )
        )
    )
    return label_counts.selectExpr(
        "coalesce(sum(trained), 0) AS n_training",
        "coalesce(sum(tested), 0) AS n_held_out",
        "try_divide(sum(correct), sum(tested)) AS accuracy",
        "try_divide(min_by(tested, struct(-trained, label)), sum(tested)) AS baseline_accuracy",
    )


def build_file_examples(files: DataFrame) -> DataFrame:
    """Build one example per path, with tokens for its trailing extensions and log-scale size."""
    suffix_template = (
        r"regexp_extract(name, r'(\.[a-z][a-z0-9]*){{1,{}}}(?=[^.]*\z)', 0)"
    )
    tokens_sql = f"""array_compact(array(
        'suffix=' || {suffix_template.format(1)},
        'suffixes=' || {suffix_template.format(2)},
        'size=' || floor(log2(size + 1))))"""
    return (
        files.groupBy("data_file")
        .agg(*exprs("max(size) AS size", "min(file_format) AS label"))
        .withColumns(
            {"held_out": is_held_out("data_file"), "name": lower(basename("data_file"))}
        )
        .withColumn("tokens", expr(tokens_sql))
        .drop("name")
    )


def build_sample_examples(files: DataFrame) -> DataFrame:
    """Build one example per sample, with tokens for its data code, amount and file statistics."""
    sample_key = "genomics_sample03_id"
    format_stats = files.groupBy(sample_key, "file_format").agg(
        *exprs(
            "min(assay) AS assay",
            "min(data_code) AS code",
            "min(try_cast(sample_amount AS decimal(18, 6))) AS amount",
            "count(DISTINCT data_file) AS n_files",
            "max(size) AS size",
        )
    )
    tokens_sql = """array_compact(concat(
        array(
            'code=' || code,
            'amount=' || floor(2 * log2(amount)),
            'files=' || least(n_files, 8) || '/' || n_formats || '/' || nvl(main_format, ''),
            'size=' || nvl(main_format, '') || '/' || floor(2 * log2(size + 1))),
        coalesce(transform(split(code, ';'), part -> 'part=' || part), array())))"""
    return (
        format_stats.groupBy(sample_key)
        .agg(
            *exprs(
                "min(assay) AS label",
                "min(code) AS code",
                "min(amount) AS amount",
                "sum(n_files) AS n_files",
                "count(file_format) AS n_formats",
                "max(struct(size, file_format)).file_format AS main_format",
                "max(size) AS size",
            )
        )
        .filter(f"{sample_key} IS NOT NULL")
        .select(
            sample_key,
            "label",
            is_held_out(sample_key).alias("held_out"),
            expr(tokens_sql).alias("tokens"),
        )
    )
