"""Jobs that parse and validate the CSV templates submitted by labs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower, transform

from cohortkeep.operators import mentions, templates
from cohortkeep.operators.relational import Keys, skew_join
from cohortkeep.operators.wide import expand_map_columns
from cohortkeep.plans.inputs import Archive
from cohortkeep.sources.pieces import list_files, plan_chunks, read_chunks
from cohortkeep.sources.scratch import materialize, materialize_as_table
from cohortkeep.sources.sinks import as_table
from cohortkeep.sources.versions import publish
from cohortkeep.terms import ASSOCIATED_FILE, DATA_FILE, SAMPLE_TEMPLATE

_FILE_COLUMNS = ("file_id", "submission_id", "file_remote_path")


def _load_files_and_objects(archive: Archive) -> tuple[DataFrame, DataFrame]:
    return archive.listed_files(DATA_FILE), archive.table("stored_objects")


def _read_stored_templates(
    archive: Archive, submission_ids: Keys = None
) -> tuple[DataFrame, DataFrame]:
    """Return the given submissions' data files, and the subset that cannot be read."""
    files = archive.listed_files(DATA_FILE, submission_ids).select(*_FILE_COLUMNS)
    files = materialize_as_table(files)
    summaries = templates.summarize_objects(archive.table("stored_objects"))
    return files, templates.find_unreadable_files(files, summaries)


def _parse_data_files(
    spark: SparkSession, data_dir: str, folder: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed chunks of all data files, and the files that cannot be read.

    Reads the files under ``folder`` if given, otherwise the stored objects. Files under ``folder``
    get IDs derived from their paths. They are read in byte ranges, each joined to its file's first
    two records, so a file may be larger than a task's memory.
    """
    if folder is None:
        archive = Archive(spark, data_dir)
        files, unreadable = _read_stored_templates(archive)
        return archive.template_pieces(files), unreadable
    files = list_files(spark, folder).selectExpr(
        "* EXCEPT (uri)",
        "xxhash64(uri) AS file_id",
        "nullif(regexp_extract(uri, '/submission_([0-9]+)/'), '') AS submission_id",
        "uri AS file_remote_path",
    )
    chunk_plan = plan_chunks(files, quoted=True)
    header_chunks = read_chunks(
        chunk_plan.filter("records_before < 2 AND end - start < size")
    )
    headers = materialize_as_table(templates.extract_template_headers(header_chunks))
    chunks = read_chunks(skew_join(chunk_plan, headers, ["file_remote_path"]))
    encoding_checks = read_chunks(chunk_plan.filter("start = 0")).select(
        "file_remote_path", "is_utf8"
    )
    return templates.parse_parts(
        chunks, *_FILE_COLUMNS
    ), templates.find_unreadable_files(files, encoding_checks)


def read_template_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read filled-in template files into one sheet, with the union of their lowercased headers."""
    objects = (
        spark.read.format("binaryFile").load(path).withColumnRenamed("path", "uri")
    )
    parsed = templates.parse_templates(
        objects.selectExpr("uri AS file_remote_path"), objects
    )
    parsed = parsed.withColumn("header", transform("header", lambda name: lower(name)))
    return expand_map_columns(
        materialize(templates.explode_template_rows(parsed)), {"cells": ""}
    )


def scan_template_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Parse all submitted templates into one row per non-empty cell.

    Writes the files that cannot be read as ``rejected_files``.

    Args:
        folder: Read the files under this folder instead of the stored objects.
    """
    parsed, unreadable = _parse_data_files(spark, data_dir, folder)
    publish(spark, output_dir, rejected_files=as_table(unreadable))
    source_columns = ("submission_id", "template_name", "template_version")
    rows = templates.explode_template_rows(parsed, "file_id", *source_columns)
    return (
        rows.selectExpr("*", "explode_outer(cells) AS (column_name, cell)")
        .filter("cell IS NOT NULL")
        .select("file_id", "row_no", "column_name", *source_columns, "cell")
    )


def select_first_matching_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the data files to use as each submission's sample, subject and tissue manifests."""
    files, objects = _load_files_and_objects(Archive(spark, data_dir))
    return templates.choose_manifests(files, templates.summarize_objects(objects))


def submission_guids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each submission's GUIDs from its sample manifest, falling back to its subject manifest.

    Writes the selected manifests that have no ``subjectkey`` column as ``without_subjectkey``.
    """
    archive = Archive(spark, data_dir)
    manifest_files = templates.choose_guid_manifests(*_load_files_and_objects(archive))
    parsed = archive.template_pieces(manifest_files, templates.GUID_TEMPLATES)
    manifests = materialize(
        templates.with_guids(parsed).select(
            "submission_id", "manifest_type", "file_id", "file_remote_path", "guids"
        )
    )
    without_subjectkey = manifests.filter("guids IS NULL").drop("guids").distinct()
    publish(spark, output_dir, without_subjectkey=as_table(without_subjectkey))
    guids = templates.explode_guids(manifests, "submission_id", "manifest_type")
    return guids.select("submission_id", "guid", "manifest_type").distinct()


def submitted_file_mapping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    submission_ids: Keys = None,
) -> DataFrame:
    """Map each submission's research files to the submitted sample rows that reference them.

    A row references a file by the lab's local path, which must equal the uploaded path or a suffix
    of it that follows a slash. Each pair is ``matched``, or ``ambiguous`` if the reference matches
    several files. A reference with no file is ``not_uploaded``, and an unreferenced file is
    ``not_described``. Writes the data files that cannot be read as ``rejected_files``.

    Args:
        submission_ids: Map only these submissions.
    """
    archive = Archive(spark, data_dir)
    template_files, unreadable = _read_stored_templates(archive, submission_ids)
    publish(spark, output_dir, rejected_files=as_table(unreadable))
    parsed = archive.template_pieces(template_files, [SAMPLE_TEMPLATE])
    uploads = archive.listed_files(ASSOCIATED_FILE, submission_ids)
    return mentions.match_file_references(
        mentions.extract_file_references(parsed), uploads
    )


def template_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Validate every submitted template, and write those that fail as ``quarantine``.

    Args:
        folder: Validate the files under this folder instead of the stored objects.
    """
    parsed, _ = _parse_data_files(spark, data_dir, folder)
    results = materialize(templates.validate_templates(parsed))
    publish(spark, output_dir, quarantine=as_table(results.filter("verdict != 'ok'")))
    return results
