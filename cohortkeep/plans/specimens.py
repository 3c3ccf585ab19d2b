"""Jobs that harmonize and join samples, subjects and tissues."""

from __future__ import annotations

import json
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import map_filter

from cohortkeep.operators import harmonize, manifest
from cohortkeep.operators.aliases import (
    alias_spec_from_lines,
    apply_aliases,
    parse_alias_spec,
)
from cohortkeep.operators.relational import Keys, filter_by_keys
from cohortkeep.operators.wide import expand_map_columns
from cohortkeep.plans.inputs import Archive
from cohortkeep.settings import DEFAULTS, Settings
from cohortkeep.sources.files import read_json_objects, read_sheet
from cohortkeep.sources.scratch import materialize, materialize_as_table
from cohortkeep.sources.sinks import quoted_csv_writer, as_table
from cohortkeep.sources.storage import StoragePath
from cohortkeep.sources.versions import publish
from cohortkeep.terms import SAMPLE, SUBJECT, TISSUE

_OTHER_ELEMENTS = {"other_elements": ""}


def _load_donor_records(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    records = Archive(spark, data_dir, settings).traced_records(SUBJECT, TISSUE)
    return harmonize.deduplicate_donor_records(records)


def normalize_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    guids: Keys = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export samples as one row per data file, with its format, checksum and size.

    Writes ``samples`` as CSV, with all non-file elements, and ``rejected_responses``.
    """
    responses = Archive(spark, data_dir, settings).harvest(SAMPLE, guids=guids)
    files = harmonize.sample_files(responses.records(), settings)
    non_file_elements = map_filter(
        "other_elements", lambda name, _: ~name.startswith("data_file")
    )
    writer = quoted_csv_writer(
        expand_map_columns(
            files.withColumn("other_elements", non_file_elements), _OTHER_ELEMENTS
        )
    )
    publish(
        spark,
        output_dir,
        samples=writer,
        rejected_responses=as_table(responses.rejected()),
    )
    return files.drop(*_OTHER_ELEMENTS)


def unpivot_file_slots(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet_csv: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Unpivot the sample sheet into one harmonized row per referenced file.

    Args:
        sheet_csv: Any wide CSV of samples, such as an export, to use instead of the sample sheet.
    """
    return harmonize.unpivot_sheet_files(
        read_sheet(spark, data_dir, "sample_sheet", sheet_csv), settings
    )


def export_subjects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    guids: Keys = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the subjects in each document's first age block, including excluded subjects.

    Writes ``subjects`` as CSV, with every element, and ``rejected_responses``.
    """
    responses = Archive(spark, data_dir, settings).harvest(SUBJECT, guids=guids)
    records = harmonize.deduplicate_donor_records(
        responses.records().filter("age_pos = 0")
    )
    subjects = materialize(harmonize.get_all_subjects(records, settings))
    writer = quoted_csv_writer(expand_map_columns(subjects, _OTHER_ELEMENTS))
    publish(
        spark,
        output_dir,
        subjects=writer,
        rejected_responses=as_table(responses.rejected()),
    )
    return subjects.drop(*_OTHER_ELEMENTS)


def normalize_subjects(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the subject table for annotating files, from all age blocks minus excluded records."""
    records = _load_donor_records(spark, data_dir, settings)
    return harmonize.subjects(records, settings).drop(*_OTHER_ELEMENTS)


def normalize_tissues(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the harmonized tissue table."""
    records = _load_donor_records(spark, data_dir, settings)
    return harmonize.tissues(records, settings).drop(*_OTHER_ELEMENTS)


def join_tissues_subjects(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each tissue to its subject records."""
    records = _load_donor_records(spark, data_dir, settings)
    joined = manifest.attach_subjects(
        harmonize.tissues(records, settings), harmonize.subjects(records, settings)
    )
    return joined.select(
        *manifest.SUBJECT_KEY,
        "sample_id_biorepository",
        *manifest.FROM_TISSUE,
        "collection_id_x",
        "collection_id_y",
        *manifest.FROM_SUBJECT,
    )


def join_samples_tissues(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Annotate every sample file with its tissue and subject."""
    records = Archive(spark, data_dir, settings).traced_records()
    # Each join counts its keys first. Materialize these records to avoid reparsing them every time.
    donors = filter_by_keys(records, "short_name", (SUBJECT, TISSUE)).select(
        "short_name", "elements"
    )
    donors = materialize_as_table(donors)
    return manifest.link_files(
        harmonize.sample_files(records, settings), donors, settings
    )


def apply_alias_spec(
    spark: SparkSession,
    data_dir: str,
    *,
    spec_path: str | None = None,
    sheet_csv: str | None = None,
) -> DataFrame:
    """Rename, recode and unpivot a sheet's columns according to an alias specification.

    The result has the row identifier columns, followed by the aliased columns.

    Args:
        spec_path: A JSON file or, for a learned specification of any size, a folder of JSON lines.
            Defaults to the packaged specification for sample sheets.
        sheet_csv: A CSV file to use instead of the sample sheet.
    """
    if spec_path and StoragePath(spark, spec_path).is_folder():
        spec = alias_spec_from_lines(spark.read.text(spec_path))
    elif spec_path:
        spec = parse_alias_spec(read_json_objects(spark, spec_path))
    else:
        default_spec_file = resources.files("cohortkeep") / "aliases" / "samples.json"
        spec = parse_alias_spec(
            [json.loads(default_spec_file.read_text(encoding="utf-8"))]
        )
    aliased = apply_aliases(
        read_sheet(spark, data_dir, "sample_sheet", sheet_csv), spec
    )
    output_columns = (
        "line_id",
        "slot",
        "subjectkey",
        "sample_id_original",
        *(rule.alias for rule in spec),
    )
    return aliased.select(
        [name for name in dict.fromkeys(output_columns) if name in aliased.columns]
    )
