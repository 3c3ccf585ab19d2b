"""Jobs that build the index, wide tables, lineage and file list of the archive's current records.

``records_dir`` is the output folder of ``stream_current_records``. When it is given, a job only has
to parse the newest responses. The results are the same either way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortkeep.operators import records
from cohortkeep.operators.records import POSITION_COLUMNS
from cohortkeep.plans.inputs import Archive
from cohortkeep.settings import DEFAULTS, Settings
from cohortkeep.sources.scratch import materialize, materialize_as_table
from cohortkeep.sources.sinks import as_table
from cohortkeep.sources.versions import publish
from cohortkeep.terms import RECORD_TYPES

# Elements included in the result for every record type. The output tables contain all elements.
COMMON_ELEMENTS = (
    "subjectkey",
    "src_subject_id",
    "experiment_id",
    "sample_id_original",
    "sample_id_biorepository",
    "sample_description",
    "sample_amount",
    "site",
    "sex",
    "data_file1",
)


def explode_records(
    spark: SparkSession, data_dir: str, *, records_dir: str | None = None
) -> DataFrame:
    """Index every current record by its response, age block and position within that block."""
    request_columns = ("guid", "short_name", "page")
    record_columns = (
        "age_value",
        "source_row",
        "datasetid",
        "record_id",
        "n_elements",
        "n_links",
    )
    archive = Archive(spark, data_dir, records_dir=records_dir)
    return archive.records().select(
        *POSITION_COLUMNS, *request_columns, *record_columns
    )


def guid_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    collection_ids: Sequence[str] | None = None,
    records_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Pivot records into wide rows with their lineage and each file's location, checksum and size.

    Writes one table per record type, with a column for every element found.

    Args:
        collection_ids: Keep only the records that link to one of these collections.
    """
    id_columns = (
        *POSITION_COLUMNS,
        "guid",
        "short_name",
        "collection_id",
        "submission_id",
        "datasetid",
    )
    with_lineage = Archive(spark, data_dir, settings, records_dir).traced_records()
    enriched = records.with_file_details(
        records.filter_by_collections(with_lineage, collection_ids), settings
    )
    projected = enriched.select(*id_columns, "record_id", "elements", "files")
    enriched = materialize_as_table(projected, "short_name")
    tables = records.pivot_by_record_type(enriched, id_columns, RECORD_TYPES)
    publish(
        spark, output_dir, **{name: as_table(table) for name, table in tables.items()}
    )
    return records.pivot_elements(
        enriched, (*id_columns, "record_id"), (*COMMON_ELEMENTS, "data_file2")
    )


def record_lineage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Resolve the collections, experiments and submissions that each record belongs to.

    Writes links with no parsable ID as ``rejected_links``.
    """
    id_columns = (*POSITION_COLUMNS, "guid", "short_name", "datasetid")
    with_experiments = records.with_experiment_ids(
        Archive(spark, data_dir, settings).lineage()
    )
    lineage = materialize(
        records.with_invalid_links(with_experiments, settings).selectExpr(
            *id_columns,
            "collection_id AS collection_ids",
            "array_join(experiment_ids, ',') AS experiment_ids",
            "submission_id AS submission_ids",
            "unreadable_links",
        )
    )
    rejected = lineage.selectExpr(*id_columns, "inline(unreadable_links)")
    publish(spark, output_dir, rejected_links=as_table(rejected))
    return lineage.drop("unreadable_links")


def file_references(
    spark: SparkSession, data_dir: str, *, records_dir: str | None = None
) -> DataFrame:
    """List every stored object that a record refers to, with bucket, key, checksum and size."""
    return records.extract_referenced_files(
        Archive(spark, data_dir, records_dir=records_dir).records()
    )


def dedup_ignoring_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    records_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Deduplicate records that were resubmitted under new IDs, and count the copies of each."""
    return records.count_duplicates(
        Archive(spark, data_dir, settings, records_dir).traced_records()
    )
