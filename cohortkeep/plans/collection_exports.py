"""Jobs that export a collection's donors, manifests and current records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortkeep.functions.formats import from_one_line, on_one_line
from cohortkeep.operators import records, submissions, templates
from cohortkeep.operators.relational import (
    Keys,
    distinct_with_maps,
    filter_by_keys,
    require_columns,
)
from cohortkeep.operators.wide import map_values_sql, expand_map_columns
from cohortkeep.plans.inputs import Archive
from cohortkeep.plans.records import COMMON_ELEMENTS
from cohortkeep.settings import DEFAULTS, Settings
from cohortkeep.sources.scratch import (
    materialize,
    materialize_as_table,
    run_concurrently,
)
from cohortkeep.sources.sinks import text_writer, quoted_csv_writer, as_table
from cohortkeep.sources.versions import publish
from cohortkeep.terms import (
    DATA_FILE,
    RECORD_TYPES,
    SAMPLE,
    SAMPLE_TEMPLATE,
    SUBJECT_TEMPLATE,
    TISSUE_TEMPLATE,
)

ROW_KEY = ("collection_id", "submission_id", "row_no")

# Cells and elements selected in the returned DataFrames. The output files contain all of them.
SAMPLE_CELL_COLUMNS = (
    "subjectkey",
    "experiment_id",
    "src_subject_id",
    "sample_id_original",
    "sample_id_biorepository",
    "sample_description",
    "sample_amount",
    "site",
    "comments_misc",
    "data_file1",
    "data_file1_type",
)
DONOR_CELL_COLUMNS = (
    "subjectkey",
    "src_subject_id",
    "sample_id_original",
    "sex",
    "gender",
    "race",
    "phenotype",
    "brain_region",
)
RAW_ELEMENTS = (
    "subjectkey",
    "src_subject_id",
    "experiment_id",
    "sample_id_original",
    "sample_description",
    "organism",
    "site",
    "data_file1",
    "data_file1_type",
    "data_file2",
    "data_file2_type",
)


def collection_guids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    collection_ids: Keys = None,
) -> DataFrame:
    """List the GUIDs referenced in each collection's manifests.

    Writes ``guids`` partitioned by collection, one GUID per line, and reads the result back.
    """
    guids = Archive(spark, data_dir).collection_guids(collection_ids)
    lines = guids.withColumn("guid", on_one_line("guid")).hint(
        "rebalance", "collection_id"
    )
    version = publish(spark, output_dir, guids=text_writer(lines, "collection_id"))
    written = spark.read.schema("value string, collection_id string").text(
        version.path("guids")
    )
    if not written.inputFiles():
        return guids.limit(0)
    return written.fillna("").select(
        "collection_id", from_one_line("value").alias("guid")
    )


def _load_submitted_rows(
    archive: Archive,
    loaded_submissions: DataFrame,
    summaries: DataFrame,
    manifest_types: Sequence[str],
) -> DataFrame:
    manifest_files = templates.choose_manifests(
        archive.uploaded_files(DATA_FILE), summaries
    )
    manifests = archive.template_pieces(
        submissions.join_collections(manifest_files, loaded_submissions), manifest_types
    )
    return materialize(
        templates.explode_template_rows(
            manifests, "collection_id", "submission_id", "manifest_type"
        )
    )


def collection_original_manifests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    collection_ids: Keys = None,
    manifest_type: str = SAMPLE_TEMPLATE,
) -> DataFrame:
    """Combine the collections' manifests of one type, as originally submitted.

    The archive applies corrections to its records but never to these files. Writes ``manifests``
    as CSV with the union of all headers, and unreadable data files to ``rejected_files``.
    """
    archive = Archive(spark, data_dir)
    objects = archive.table("stored_objects")
    loaded_submissions, summaries = run_concurrently(
        spark,
        lambda: materialize(archive.loaded_submissions(collection_ids)),
        lambda: materialize(templates.summarize_objects(objects, [manifest_type])),
    )
    rows = _load_submitted_rows(
        archive, loaded_submissions, summaries, [manifest_type]
    ).drop("manifest_type")
    unreadable_files = templates.find_unreadable_files(
        archive.listed_files(DATA_FILE), summaries
    )
    publish(
        spark,
        output_dir,
        manifests=quoted_csv_writer(expand_map_columns(rows, {"cells": ""})),
        rejected_files=as_table(
            submissions.join_collections(unreadable_files, loaded_submissions)
        ),
    )
    cell_columns = (
        SAMPLE_CELL_COLUMNS if manifest_type == SAMPLE_TEMPLATE else DONOR_CELL_COLUMNS
    )
    return rows.selectExpr(*ROW_KEY, *map_values_sql("cells", cell_columns))


def grant_original_manifests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "labs",
    column: str = "collection_id",
    manifest_types: Sequence[str] = (SUBJECT_TEMPLATE, TISSUE_TEMPLATE),
) -> DataFrame:
    """Export the submitted manifests of the collections listed in a grants table.

    Writes one CSV per manifest type, with the union of that type's headers.

    Args:
        table: Name of the table in the data directory that lists the collections.
        column: Name of the collection ID column in that table.
    """
    archive = Archive(spark, data_dir)
    grants = require_columns(archive.table(table), column)
    collections = grants.select(col(column).cast("string").alias("collection_id"))
    loaded_submissions = archive.loaded_submissions(collections)
    summaries = templates.summarize_objects(
        archive.table("stored_objects"), manifest_types
    )
    rows = _load_submitted_rows(archive, loaded_submissions, summaries, manifest_types)
    writers = {
        name: quoted_csv_writer(
            expand_map_columns(
                filter_by_keys(rows, "manifest_type", name), {"cells": ""}
            )
        )
        for name in manifest_types
    }
    publish(spark, output_dir, **writers)
    return rows.selectExpr("*", *map_values_sql("cells", DONOR_CELL_COLUMNS)).drop(
        "cells"
    )


def collection_current_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    collection_ids: Keys = None,
    record_type: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the current records of each collection's donors, deduplicating resubmissions.

    Writes one CSV per record type with every element except the record ID. The donors' failed,
    malformed and empty responses are written to ``unusable_responses``.

    Args:
        record_type: Record type to export. Defaults to all three.
    """
    archive = Archive(spark, data_dir, settings)
    record_types = [record_type] if record_type else RECORD_TYPES
    donors = archive.collection_guids(collection_ids)
    materialized_donors, parsed_responses = run_concurrently(
        spark,
        lambda: materialize(donors),
        lambda: archive.harvest(
            *record_types, guids=None if collection_ids is None else donors
        ),
    )
    deduplicated = records.deduplicate_records(
        records.explode_by_collection(parsed_responses.records(), materialized_donors),
        "requested_collection_id",
    )
    enriched = records.with_file_details(deduplicated, settings).drop("stored_files")
    partitioned = materialize_as_table(enriched, "short_name")

    base_columns = [
        name for name in partitioned.columns if name not in ("elements", "files")
    ]
    tables = records.pivot_by_record_type(partitioned, base_columns, record_types)
    unusable_responses = parsed_responses.rejected(("malformed", "empty"))
    publish(
        spark,
        output_dir,
        unusable_responses=as_table(
            filter_by_keys(unusable_responses, "guid", materialized_donors)
        ),
        **{name: quoted_csv_writer(table) for name, table in tables.items()},
    )
    return records.pivot_elements(partitioned, base_columns, COMMON_ELEMENTS)


def collection_raw_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    collection_ids: Keys = None,
    record_type: str = SAMPLE,
) -> DataFrame:
    """Export each collection's distinct current records with their raw values.

    Writes ``records`` as CSV with every element except the record ID. The output can be used as
    input to the count reports.
    """
    archive = Archive(spark, data_dir)
    donors = archive.collection_guids(collection_ids)
    collection_records = records.explode_by_collection(
        archive.traced_records(record_type), donors
    )
    raw_records = records.drop_record_id(collection_records).selectExpr(
        "requested_collection_id AS collection_id", "elements"
    )
    rows = materialize(distinct_with_maps(raw_records))
    publish(
        spark,
        output_dir,
        records=quoted_csv_writer(expand_map_columns(rows, {"elements": ""})),
    )
    return rows.selectExpr("collection_id", *map_values_sql("elements", RAW_ELEMENTS))
