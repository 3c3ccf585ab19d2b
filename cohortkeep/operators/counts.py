"""Grouped counts over sample sheets and file listings. Missing values are not counted as a group."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from cohortkeep.functions.columns import sql_name
from cohortkeep.functions.paths import full_extension
from cohortkeep.functions.text import null_if_missing
from cohortkeep.operators.records import SLOT_NAME_PATTERN
from cohortkeep.operators.relational import exclude_keys, drop_missing, require_columns

TOTAL_LABEL = "Total Unique"


def exclude_donor(sheet: DataFrame, guid: str | None) -> DataFrame:
    """Filter out the given donor's rows. Rows with no ``subjectkey`` are kept."""
    return (
        exclude_keys(require_columns(sheet, "subjectkey"), "subjectkey", guid)
        if guid
        else sheet
    )


def count_values(sheet: DataFrame, column: str, remove_guid: str | None) -> DataFrame:
    """Count rows per experiment and ``column`` value, plus distinct values per experiment.

    An experiment keeps its total row even if all of its rows are excluded from the counts.
    """
    require_columns(sheet, "experiment_id", column)
    label = null_if_missing(sql_name(column))
    if remove_guid:
        require_columns(sheet, "subjectkey")
        label = when(~col("subjectkey").eqNullSafe(remove_guid), label)
    counts = (
        drop_missing(sheet, "experiment_id")
        .groupBy("experiment_id", label.alias("label"))
        .count()
    )
    stack_sql = f"""stack(2,
        false, label, count,
        true, '{TOTAL_LABEL}', bigint(label IS NOT NULL)) AS (is_total, label, n)"""
    return (
        counts.selectExpr("experiment_id", stack_sql)
        .filter("label IS NOT NULL")
        .groupBy("experiment_id", "is_total", "label")
        .agg(F.sum("n").alias("n"))
    )


def explode_declared_types(sheet: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per declared ``data_file_type``, even if its file slot has no path."""
    require_columns(sheet, *id_columns, "data_file1_type")
    type_columns = [
        name
        for name in sheet.columns
        if re.fullmatch(f"{SLOT_NAME_PATTERN}_type", name)
    ]
    unpivoted = sheet.unpivot(
        list(map(sql_name, id_columns)), type_columns, "type_column", "data_file_type"
    )
    return drop_missing(unpivoted, "data_file_type")


def count_by_file_type(sheet: DataFrame, *group_columns: str) -> DataFrame:
    """Count declared files by experiment, any extra ``group_columns`` and file type."""
    group_keys = dict.fromkeys(("experiment_id", *group_columns))
    return (
        drop_missing(explode_declared_types(sheet, *group_keys), *group_keys)
        .groupBy(*map(sql_name, group_keys), "data_file_type")
        .agg(count("*").alias("n_files"))
    )


def count_by_extension(files: DataFrame) -> DataFrame:
    """Count files by submission and full extension, excluding file names without a dot."""
    return (
        files.select(
            "submission_id", full_extension("file_remote_path").alias("file_extension")
        )
        .filter("file_extension IS NOT NULL")
        .groupBy("submission_id", "file_extension")
        .agg(count("*").alias("n_files"))
    )
