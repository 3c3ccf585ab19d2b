"""Backfill missing catalog annotations and detect stale ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from cohortkeep.functions.columns import exprs
from cohortkeep.functions.entries import upsert_entries
from cohortkeep.operators.catalog import (
    get_annotation_name,
    build_file_view,
    with_lowercase_md5,
)
from cohortkeep.operators.relational import (
    exclude_keys,
    null_safe_join,
    filter_by_keys,
    skew_join,
)
from cohortkeep.settings import Settings
from cohortkeep.terms import SAMPLE

# File formats of derived results, which are not part of any lab's submission.
DERIVED_FILE_FORMATS = ("bed", "vcf")
# Maps each annotation to the source column used to backfill it when null.
BACKFILL_SOURCE_COLUMNS = {
    "grant_id": "site",
    "individual_id": "subjectkey",
    "specimen_id": "sample_id_original",
}
UPDATE_COLUMNS = (
    "grant_id",
    "lab_group",
    "individual_id",
    "specimen_id",
    "datasetid",
    "submission_id",
    "individual_id_source",
    "specimen_id_source",
    "study",
    "species",
)
DRIFT_FIELDS = ("subjectkey", "sample_id_original", "experiment_id", "site")


def build_lab_groups(labs: DataFrame) -> DataFrame:
    """Build each grant's ``lab_group`` by joining its lab names with hyphens, in ``pos`` order."""
    return labs.groupBy("grant_id").agg(
        expr("listagg(name, '-') WITHIN GROUP (ORDER BY pos) AS lab_group")
    )


def map_datasets_to_submissions(dataset_map: DataFrame) -> DataFrame:
    """Return the first submission listed in the dataset map for each sample dataset."""
    return (
        filter_by_keys(dataset_map, "short_name", SAMPLE)
        .groupBy(col("dataset_id").alias("datasetid"))
        .agg(expr("min_by(submission_id, pos) AS submission_id"))
    )


def backfill_file_annotations(
    entities: DataFrame, settings: Settings, *columns: str
) -> DataFrame:
    """Return the file view with null IDs backfilled and study-level constants added."""
    study_constants = {
        "individual_id_source": settings.id_source,
        "specimen_id_source": settings.id_source,
        "study": settings.study,
        "species": settings.study_species,
    }
    return build_file_view(
        entities, *BACKFILL_SOURCE_COLUMNS, *BACKFILL_SOURCE_COLUMNS.values(), *columns
    ).withColumns(
        {
            column: coalesce(column, source)
            for column, source in BACKFILL_SOURCE_COLUMNS.items()
        }
        | {column: lit(value) for column, value in study_constants.items()}
    )


def prepare_updates(
    entities: DataFrame, labs: DataFrame, dataset_map: DataFrame, settings: Settings
) -> DataFrame:
    """Build annotation updates for non-derived files that have no lab group.

    Corrected values are returned as columns and upserted into ``new_annotations``. Both lookup
    tables have at most one row per join key, and both joins are null-safe.
    """
    files = backfill_file_annotations(
        entities, settings, "lab_group", "file_format", "datasetid"
    )
    missing_group = exclude_keys(
        files.filter("lab_group IS NULL"), "file_format", DERIVED_FILE_FORMATS
    )
    with_group = null_safe_join(
        missing_group.drop("lab_group"), build_lab_groups(labs), ["grant_id"]
    )
    updates = null_safe_join(
        with_group, map_datasets_to_submissions(dataset_map), ["datasetid"]
    )
    annotation_columns = {
        get_annotation_name(name): name
        for name in UPDATE_COLUMNS
        if name != "datasetid"
    }
    return updates.withColumn(
        "new_annotations", upsert_entries("annotations", annotation_columns)
    )


def find_stale_annotations(entities: DataFrame, sample_files: DataFrame) -> DataFrame:
    """Find annotations that differ from the file's current value in the archive.

    A field is compared only if the archive has exactly one distinct non-null value for it.
    """
    join_keys = ["md5", "datasetid"]
    archive_values = (
        with_lowercase_md5(sample_files)
        .groupBy(*join_keys)
        .agg(
            *exprs(
                *(
                    f"if(min({f}) = max({f}), min({f}), NULL) AS now_{f}"
                    for f in DRIFT_FIELDS
                )
            )
        )
    )
    files = with_lowercase_md5(build_file_view(entities, "datasetid", *DRIFT_FIELDS))
    stack_args = ", ".join(f"'{field}', {field}, now_{field}" for field in DRIFT_FIELDS)
    return (
        skew_join(files, archive_values, join_keys, "inner")
        .selectExpr(
            "entity_id",
            f"stack({len(DRIFT_FIELDS)}, {stack_args}) AS (field, catalog_value, archive_value)",
        )
        .filter(
            "archive_value IS NOT NULL AND catalog_value IS DISTINCT FROM archive_value"
        )
    )
