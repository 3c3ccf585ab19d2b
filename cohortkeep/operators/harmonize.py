"""Build sample, subject and tissue tables harmonized to the catalog's vocabulary.

Each table promotes its known elements to columns and keeps the rest in ``other_elements``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cohortkeep.functions.columns import sql_name, sql_text
from cohortkeep.functions.text import as_integer, recode, unwrap
from cohortkeep.operators.records import SLOT_NAME_PATTERN, is_slot_sql
from cohortkeep.operators.relational import (
    distinct_with_maps,
    exclude_keys,
    drop_missing,
)
from cohortkeep.operators.wide import map_values_sql
from cohortkeep.settings import Settings
from cohortkeep.terms import SAMPLE, SUBJECT, TISSUE

SAMPLE_ELEMENTS = (
    "genomics_sample03_id",
    "experiment_id",
    "subjectkey",
    "src_subject_id",
    "sample_id_original",
    "sample_id_biorepository",
    "sample_description",
    "sample_amount",
    "data_code",
    "site",
    "organism",
)
SUBJECT_ELEMENTS = (
    "genomics_subject02_id",
    "subjectkey",
    "src_subject_id",
    "sex",
    "race",
    "phenotype",
    "sample_id_original",
    "biorepository",
)
TISSUE_ELEMENTS = (
    "nichd_btb02_id",
    "subjectkey",
    "src_subject_id",
    "sex",
    "race",
    "sample_id_original",
    "brain_region",
    "pmi",
)


def _existing_columns(records: DataFrame, *names: str) -> list[str]:
    """Return the given columns that exist. Only traced records have lineage columns."""
    return [name for name in names if name in records.columns]


def _split_elements(
    element_names: Sequence[str], other_filter: str = "true"
) -> list[str]:
    in_list = ", ".join(map(sql_text, element_names))
    others = f"map_filter(elements, (name, value) -> name NOT IN ({in_list}) AND {other_filter})"
    return [*map_values_sql("elements", element_names), f"{others} AS other_elements"]


def other_elements_sql(df: DataFrame, columns: Sequence[str]) -> str:
    """Return SQL for a map of all elements of a harmonized table that are not in ``columns``."""
    remaining = {*SAMPLE_ELEMENTS, *SUBJECT_ELEMENTS, *TISSUE_ELEMENTS}.difference(
        columns
    )
    entries = ", ".join(f"'{name}', {name}" for name in df.columns if name in remaining)
    return f"map_concat(other_elements, map({entries}))"


def samples(records: DataFrame) -> DataFrame:
    """Return the sample records, omitting file slots and their formats from ``other_elements``."""
    is_slot = rf"startswith(name, 'data_file') AND name RLIKE r'\A{SLOT_NAME_PATTERN}(_type)?\z'"
    return records.filter(col("short_name") == SAMPLE).selectExpr(
        *_existing_columns(
            records, "guid", "collection_id", "submission_id", "datasetid"
        ),
        *_split_elements(SAMPLE_ELEMENTS, f"NOT ({is_slot})"),
        "elements",
        "stored_files",
    )


def sample_files(records: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per populated file slot of each sample record, with the sample's attributes.

    Only wrapped slot values refer to files stored in the archive, so only they have a checksum and
    size.
    """
    declared_type = expr("elements[slot || '_type']")
    return (
        samples(records)
        .withColumn("species", recode("organism", settings.species))
        .selectExpr("*", "explode_outer(elements) AS (slot, data_file)")
        .filter(is_slot_sql("slot"))
        .withColumns(
            {
                "data_file": unwrap("data_file"),
                "file_format": recode(declared_type, settings.file_formats),
                "md5": expr("stored_files[slot].md5sum"),
                "size": as_integer(expr("stored_files[slot].size")),
            }
        )
        .filter("data_file != 'nan'")
        .drop("elements", "stored_files", "slot")
    )


def deduplicate_donor_records(records: DataFrame) -> DataFrame:
    """Deduplicate traced records by short name, minimum collection ID and all elements."""
    return distinct_with_maps(
        records.selectExpr(
            "short_name",
            "string(array_min(collection_ids)) AS collection_id",
            "elements",
        )
    )


def _build_donor_table(
    records: DataFrame, short_name: str, elements: Sequence[str]
) -> DataFrame:
    return records.filter(col("short_name") == short_name).selectExpr(
        *_existing_columns(records, "collection_id"), *_split_elements(elements)
    )


def get_all_subjects(records: DataFrame, settings: Settings) -> DataFrame:
    """Return all subject records. Older templates use ``gender`` instead of ``sex``."""
    sex = recode(expr("coalesce(sex, other_elements['gender'])"), settings.sexes)
    renames = {
        name: f"subject_{name}" for name in ("sample_id_original", "biorepository")
    }
    subjects_df = _build_donor_table(records, SUBJECT, SUBJECT_ELEMENTS)
    return subjects_df.withColumn("sex", sex).withColumnsRenamed(renames)


def subjects(records: DataFrame, settings: Settings) -> DataFrame:
    """Return the subject records that are not excluded by the settings."""
    subjects_df = get_all_subjects(records, settings)
    return exclude_keys(
        subjects_df, "genomics_subject02_id", settings.excluded_subject_ids
    )


def tissues(records: DataFrame, settings: Settings) -> DataFrame:
    """Return the tissue records."""
    tissues_df = _build_donor_table(records, TISSUE, TISSUE_ELEMENTS)
    return tissues_df.withColumn("sex", recode("sex", settings.sexes))


def unpivot_sheet_files(sheet: DataFrame, settings: Settings) -> DataFrame:
    """Unpivot wide samples, such as a sheet or export, to one row per file like ``sample_files``.

    If a slot has no type, checksum or size column, the corresponding value is null.
    """
    slots = [name for name in sheet.columns if re.fullmatch(SLOT_NAME_PATTERN, name)]
    if not slots:
        raise ValueError(
            f"The input has no column like data_file1. It has {sheet.columns}."
        )

    def slot_fields_sql(slot: str) -> str:
        names = (slot + suffix for suffix in ("", "_type", "_md5sum", "_size"))
        values = (
            f"string({name if name in sheet.columns else 'NULL'})" for name in names
        )
        return ", ".join([slot.removeprefix("data_file"), *values])

    stack_sql = f"stack({len(slots)}, {', '.join(map(slot_fields_sql, slots))})"
    files = sheet.select(
        *(sql_name(name) for name in sheet.columns if not name.startswith("data_file")),
        expr(f"{stack_sql} AS (slot, data_file, file_format, md5, size)"),
    )
    harmonized_columns = {
        "data_file": unwrap("data_file"),
        "file_format": recode("file_format", settings.file_formats),
        "size": as_integer("size"),
    }
    if "organism" in sheet.columns:
        harmonized_columns["species"] = recode("organism", settings.species)
    return drop_missing(files.withColumns(harmonized_columns), "data_file")
