"""Count reports for the consortium's coordinators.

Reports that take an ``output_dir`` write ``counts``, a sorted CSV without a header. The sample
reports share these arguments:

* ``sheet_csv``: CSV file to read instead of the sample sheet. Its header is case-insensitive.
* ``experiment_id``: Experiment to report on. Defaults to all experiments.
* ``remove_guid``: GUID of a donor to exclude. Pass None to include all donors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkeep.functions.columns import sql_name
from cohortkeep.operators import counts
from cohortkeep.operators.relational import (
    normalize_columns,
    filter_by_keys,
    require_columns,
)
from cohortkeep.plans.inputs import Archive
from cohortkeep.plans.templates import read_template_sheet
from cohortkeep.settings import REFERENCE_DONOR_GUID
from cohortkeep.sources.files import read_csv, read_sheet
from cohortkeep.sources.scratch import materialize
from cohortkeep.sources.sinks import as_csv
from cohortkeep.sources.versions import publish
from cohortkeep.terms import FILE_COMPLETE


def _filter_by_experiment(sheet: DataFrame, experiment_id: str | None) -> DataFrame:
    return filter_by_keys(
        require_columns(sheet, "experiment_id"), "experiment_id", experiment_id
    )


def _write_counts(
    output_dir: str | None, report: DataFrame, *drop_columns: str
) -> DataFrame:
    """Write ``counts`` as headerless CSV, sorted by every column except the last."""
    sorted_report = materialize(report.orderBy(*map(sql_name, report.columns[:-1])))
    publish(
        report.sparkSession,
        output_dir,
        counts=as_csv(sorted_report.drop(*drop_columns), header=False),
    )
    return sorted_report


def count_values_with_total(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    column: str = "sample_id_original",
    experiment_id: str | None = None,
    remove_guid: str | None = REFERENCE_DONOR_GUID,
    sheet_csv: str | None = None,
    skip_template_line: bool = False,
) -> DataFrame:
    """Count rows by experiment and column value, and append each experiment's distinct count.

    Args:
        skip_template_line: Whether the CSV has the template name on line 1 and the header on line 2.
    """
    if sheet_csv and skip_template_line:
        sheet = read_template_sheet(spark, sheet_csv)
    else:
        sheet = read_sheet(spark, data_dir, "sample_sheet", sheet_csv)
    report = counts.count_values(
        _filter_by_experiment(sheet, experiment_id), column.lower(), remove_guid
    )
    return _write_counts(output_dir, report, "is_total")


def count_file_types(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_id: str | None = None,
    sheet_csv: str | None = None,
) -> DataFrame:
    """Count each experiment's declared files by type."""
    sheet = read_sheet(spark, data_dir, "sample_sheet", sheet_csv)
    return counts.count_by_file_type(_filter_by_experiment(sheet, experiment_id))


def count_file_types_by_column(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    column: str = "sample_description",
    experiment_id: str | None = None,
    remove_guid: str | None = REFERENCE_DONOR_GUID,
    sheet_csv: str | None = None,
) -> DataFrame:
    """Count each experiment's declared files by column value and file type."""
    sheet = _filter_by_experiment(
        read_sheet(spark, data_dir, "sample_sheet", sheet_csv), experiment_id
    )
    report = counts.count_by_file_type(
        counts.exclude_donor(sheet, remove_guid), column.lower()
    )
    return _write_counts(output_dir, report)


def count_file_extensions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    file_type: str | None = None,
    listing_csv: str | None = None,
) -> DataFrame:
    """Count each submission's files by full extension.

    Args:
        file_type: Count only files of this type.
        listing_csv: Exported file listing to read instead of the table. If it has a ``status``
            column, only complete files are counted. If it has ``file_id``, files are deduplicated.
    """
    if listing_csv:
        required_columns = (
            "submission_id",
            "file_remote_path",
            *(["file_type"] if file_type else []),
        )
        listing = normalize_columns(read_csv(spark, listing_csv), *required_columns)
        files = filter_by_keys(listing, "file_type", file_type)
        if "status" in files.columns:
            files = filter_by_keys(files, "status", FILE_COMPLETE)
        if "file_id" in files.columns:
            files = files.dropDuplicates(["file_id", *required_columns])
    else:
        files = Archive(spark, data_dir).listed_files(file_type)
    return _write_counts(output_dir, counts.count_by_extension(files))
