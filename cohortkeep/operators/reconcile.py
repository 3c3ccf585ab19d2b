"""Reconcile two sources of the same data. Each side is reduced to its keys before comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from cohortkeep.functions.columns import exprs
from cohortkeep.functions.text import null_if_missing
from cohortkeep.operators.hot_keys import spread
from cohortkeep.operators.relational import null_safe_join
from cohortkeep.sources.scratch import materialize

# Composite key that identifies a sample in both its submission and the archive's current records.
SAMPLE_KEY = ("subjectkey", "experiment_id", "src_subject_id", "sample_id_original")
CORRECTABLE_FIELDS = (
    "sample_description",
    "sample_amount",
    "sample_id_biorepository",
    "site",
)
DATASET_KEY = ("experiment_id", "submission_id", "datasetid")


def _nullify_missing_values(names: Sequence[str]) -> list[Column]:
    return [null_if_missing(name).alias(name) for name in names]


def find_stale_rows(submitted: DataFrame, current: DataFrame) -> DataFrame:
    """Return submitted rows whose key matches no current row. All missing values compare equal."""
    key_cols = {f"_{name}": null_if_missing(name) for name in SAMPLE_KEY}
    current_keys = current.withColumns(key_cols).select(*key_cols).distinct()
    return null_safe_join(
        submitted.withColumns(key_cols), current_keys, list(key_cols), "left_anti"
    ).drop(*key_cols)


def find_unmatched_keys(submitted: DataFrame, current: DataFrame) -> DataFrame:
    """Return the distinct sample keys that appear on only one ``side``."""
    key_cols = _nullify_missing_values(SAMPLE_KEY)
    side_sql = """CASE WHEN every(submitted) THEN 'submitted_only'
                   WHEN NOT any(submitted) THEN 'current_only' END AS side"""
    return (
        submitted.select(*key_cols, expr("true AS submitted"))
        .union(current.select(*key_cols, lit(False)))
        .groupBy(*SAMPLE_KEY)
        .agg(expr(side_sql))
        .filter("side IS NOT NULL")
    )


def compute_submission_progress(
    plan: DataFrame, submitted: DataFrame, current: DataFrame
) -> DataFrame:
    """Return each planned sample with the furthest ``stage`` at which its key appears."""
    key_cols = _nullify_missing_values(SAMPLE_KEY)
    stages = (
        submitted.select(*key_cols, expr("false AS is_current"))
        .union(current.select(*key_cols, lit(True)))
        .groupBy(*SAMPLE_KEY)
        .agg(expr("if(any(is_current), 'current', 'submitted') AS stage"))
    )
    planned = plan.select("line_id", *key_cols)
    return null_safe_join(planned, stages, SAMPLE_KEY).fillna({"stage": "planned"})


def find_corrected_fields(
    submitted: DataFrame, current: DataFrame, row_key: Sequence[str]
) -> DataFrame:
    """Return the submitted field values that match no current row of the same sample."""
    columns = _nullify_missing_values((*SAMPLE_KEY, *CORRECTABLE_FIELDS))

    def unpivot_fields(df: DataFrame, *id_columns: str) -> DataFrame:
        return df.unpivot(
            [*id_columns, *SAMPLE_KEY], list(CORRECTABLE_FIELDS), "field", "value"
        )

    samples = materialize(current.select(*columns).distinct())
    # Most rows match a current row exactly and can skip the field-by-field comparison.
    submitted_rows = submitted.select(*row_key, *columns)
    changed = materialize(
        null_safe_join(submitted_rows, samples, samples.columns, "left_anti")
    )
    keys = changed.select(*SAMPLE_KEY).distinct()
    values = unpivot_fields(
        materialize(null_safe_join(samples, keys, SAMPLE_KEY, "left_semi"))
    )
    min_values = values.groupBy(*SAMPLE_KEY, "field").agg(
        F.min("value").alias("current_value")
    )
    mismatches = null_safe_join(
        unpivot_fields(changed, *row_key),
        values.distinct(),
        values.columns,
        "left_anti",
    )
    return null_safe_join(
        mismatches, min_values, [*SAMPLE_KEY, "field"], "inner"
    ).selectExpr(*row_key, "field", "value AS submitted_value", "current_value")


def reconcile_files(referenced: DataFrame, listed: DataFrame) -> DataFrame:
    """Return a ``verdict`` for every path referenced by a record or listed in a submission."""
    combined = referenced.selectExpr(
        "uri", "lower(md5) AS md5", "size", "false AS listed"
    ).union(listed.selectExpr("file_remote_path", "lower(md5sum)", "size", "true"))
    return (
        combined.filter("uri IS NOT NULL")
        .groupBy("uri")
        .agg(
            *exprs(
                "count_if(NOT listed) AS n_references",
                "count_if(listed) AS n_listed",
                """CASE WHEN NOT any(listed) THEN 'unlisted'
                        WHEN every(listed) THEN 'unreferenced'
                        WHEN min(md5) != max(md5) THEN 'md5_differs'
                        WHEN min(size) != max(size) THEN 'size_differs'
                        ELSE 'ok' END AS verdict""",
            )
        )
    )


def match_tracking(tracking: DataFrame, dataset_map: DataFrame) -> DataFrame:
    """Return each tracking row once per matching dataset map row, or once with ``mapped`` false.

    The map is pre-aggregated by key, so its duplicates only fan out after the join.
    """
    map_counts = (
        dataset_map.filter("experiment_id IS NOT NULL")
        .withColumnRenamed("dataset_id", "datasetid")
        .groupBy(*DATASET_KEY)
        .count()
    )
    non_key_columns = [name for name in tracking.columns if name not in DATASET_KEY]
    return (
        spread(null_safe_join(tracking, map_counts, DATASET_KEY))
        .selectExpr("*", "explode_outer(array_repeat(true, int(count))) AS mapped")
        .selectExpr(*DATASET_KEY, *non_key_columns, "mapped IS NOT NULL AS mapped")
    )


def compare_dataset_map(samples: DataFrame, dataset_map: DataFrame) -> DataFrame:
    """Return a ``verdict`` for each dataset and submission pair in the samples or the map."""
    submission_id_sql = (
        "explode(cast(submission_ids AS array<string>)) AS submission_id"
    )
    sample_links = samples.selectExpr("datasetid", submission_id_sql, "true AS linked")
    return (
        sample_links.union(
            dataset_map.selectExpr("dataset_id", "submission_id", "false")
        )
        .dropna()
        .groupBy("datasetid", "submission_id")
        .agg(
            *exprs(
                "count_if(linked) AS n_records",
                "count_if(NOT linked) AS n_map_rows",
                """CASE WHEN every(linked) THEN 'not_in_map'
                        WHEN NOT any(linked) THEN 'no_records'
                        ELSE 'ok' END AS verdict""",
            )
        )
    )
