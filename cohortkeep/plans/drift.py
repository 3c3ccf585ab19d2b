"""Jobs that reconcile submitted, listed and tracked data against the archive's current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkeep.operators import reconcile, records, templates
from cohortkeep.operators.reconcile import CORRECTABLE_FIELDS, SAMPLE_KEY
from cohortkeep.operators.relational import (
    normalize_columns,
    filter_by_keys,
    require_columns,
)
from cohortkeep.operators.wide import map_values_sql
from cohortkeep.plans.collection_exports import ROW_KEY, SAMPLE_CELL_COLUMNS
from cohortkeep.plans.inputs import Archive, get_guids_by_collection
from cohortkeep.settings import DEFAULTS, Settings
from cohortkeep.sources.files import read_csv, read_sheet
from cohortkeep.sources.scratch import materialize
from cohortkeep.sources.sinks import as_csv
from cohortkeep.sources.tables import read_table
from cohortkeep.sources.versions import publish
from cohortkeep.terms import ASSOCIATED_FILE, SAMPLE, SAMPLE_TEMPLATE


def _load_submitted_and_current(
    spark: SparkSession, data_dir: str, records_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load the collections' submitted sample rows and their current sample records.

    The manifests supply both the rows and the donor GUIDs, so they are materialized to avoid
    selecting and parsing them twice.
    """
    archive = Archive(spark, data_dir, records_dir=records_dir)
    manifests = materialize(archive.manifests(archive.loaded_submissions()))
    submitted = templates.explode_template_rows(
        filter_by_keys(manifests, "manifest_type", SAMPLE_TEMPLATE),
        "collection_id",
        "submission_id",
    )
    donors = get_guids_by_collection(manifests)
    current = records.explode_by_collection(archive.traced_records(SAMPLE), donors)
    return (
        submitted.selectExpr(*ROW_KEY, *map_values_sql("cells", SAMPLE_CELL_COLUMNS)),
        current.selectExpr(
            *map_values_sql("elements", (*SAMPLE_KEY, *CORRECTABLE_FIELDS))
        ),
    )


def manifest_diff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    submitted_csv: str | None = None,
    current_csv: str | None = None,
    records_dir: str | None = None,
) -> DataFrame:
    """Find the submitted sample rows that have no match in the current records.

    Writes them to ``differences`` as CSV.

    Args:
        submitted_csv: Export of the submitted rows to read instead of the tables.
        current_csv: Export of the current records to read instead of the tables.
        records_dir: Output directory of ``stream_current_records``, used to skip most parsing.
    """
    if not (submitted_csv and current_csv):
        submitted, current = _load_submitted_and_current(spark, data_dir, records_dir)
        detail_columns = ("sample_description", "site", "data_file1")
        submitted = submitted.select(*ROW_KEY, *SAMPLE_KEY, *detail_columns)
    if submitted_csv:
        submitted = normalize_columns(read_csv(spark, submitted_csv), *SAMPLE_KEY)
    if current_csv:
        current = normalize_columns(read_csv(spark, current_csv), *SAMPLE_KEY)
    stale_rows = materialize(reconcile.find_stale_rows(submitted, current))
    publish(spark, output_dir, differences=as_csv(stale_rows))
    return stale_rows


def manifest_key_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sample keys found only in the submitted rows or only in the current records."""
    return reconcile.find_unmatched_keys(*_load_submitted_and_current(spark, data_dir))


def manifest_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level diff of the submitted sample values that the archive has corrected."""
    return reconcile.find_corrected_fields(
        *_load_submitted_and_current(spark, data_dir), ROW_KEY
    )


def sample_sheet_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sample sheet row as planned, submitted or current."""
    sheet = read_table(spark, data_dir, "sample_sheet")
    return reconcile.compute_submission_progress(
        sheet, *_load_submitted_and_current(spark, data_dir)
    )


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the files referenced by records against the files listed in submissions."""
    archive = Archive(spark, data_dir)
    return reconcile.reconcile_files(
        records.extract_referenced_files(archive.records()),
        archive.listed_files(ASSOCIATED_FILE),
    )


def audit_experiments(
    spark: SparkSession, data_dir: str, *, dataset_map_csv: str | None = None
) -> DataFrame:
    """Check each row of the coordinators' tracking sheet against the archive's dataset map.

    Args:
        dataset_map_csv: The archive's CSV export of the dataset map, to read instead of the table.
    """
    dataset_map = read_sheet(spark, data_dir, "dataset_map", dataset_map_csv)
    require_columns(dataset_map, "dataset_id", "experiment_id", "submission_id")
    return reconcile.match_tracking(
        read_table(spark, data_dir, "dataset_tracking"), dataset_map
    )


def dataset_map_audit(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check the dataset map, which assigns files to submissions, against the records' links."""
    archive = Archive(spark, data_dir, settings)
    dataset_map = filter_by_keys(archive.table("dataset_map"), "short_name", SAMPLE)
    return reconcile.compare_dataset_map(archive.lineage(SAMPLE), dataset_map)
