"""Tests for reports and alias specs applied to manually maintained CSV files."""

from __future__ import annotations

import random
from importlib import resources

import pytest

from cohortkeep.plans import counts, drift, specimens
from cohortkeep.sources.sinks import as_csv
from tests.results import to_multiset, read_published_lines

SHEET = """SubjectKey,EXPERIMENT_ID,Sample_ID_Original,Cell.Type,DATA_FILE1_TYPE,data_file2_type
G1,007,b,neuron,BAM,BAM
G1,007,Z,neuron,FASTQ,
G2,007,b,glia,BAM,nan
,007,b,,BAM,
G1,7,a,glia,BAM,
"""


@pytest.fixture
def csv_file(tmp_path):
    def write_csv(text: str) -> str:
        (tmp_path / "sheet.csv").write_text(text)
        return str(tmp_path / "sheet.csv")

    return write_csv


@pytest.mark.parametrize("first_line", ["", "genomics_sample,03\n"])
def test_value_counts_are_sorted_with_total_last_in_each_group(
    spark, csv_file, out, first_line
):
    sheet_path = csv_file(first_line + SHEET)
    counts.count_values_with_total(
        spark,
        "unused",
        out,
        sheet_csv=sheet_path,
        skip_template_line=bool(first_line),
        remove_guid="G2",
    )
    assert read_published_lines(out, "counts") == [
        "007,Z,1",
        "007,b,2",
        "007,Total Unique,2",
        "7,a,1",
        "7,Total Unique,1",
    ]


def test_counts_file_types_for_one_experiment(spark, csv_file, out):
    options = {"sheet_csv": csv_file(SHEET), "experiment_id": "007"}
    type_counts_df = counts.count_file_types(spark, "unused", **options)
    assert set(to_multiset(type_counts_df)) == {("007", "BAM", 4), ("007", "FASTQ", 1)}
    counts.count_file_types_by_column(
        spark, "unused", out, column="CELL.TYPE", **options
    )
    assert read_published_lines(out, "counts") == [
        "007,glia,BAM,1",
        "007,neuron,BAM,2",
        "007,neuron,FASTQ,1",
    ]


def test_missing_column_is_named_in_the_error(spark, csv_file):
    with pytest.raises(ValueError, match="brain_region"):
        counts.count_values_with_total(
            spark, "-", sheet_csv=csv_file(SHEET), column="brain_region"
        )


def test_counts_file_extensions_in_exported_listing(spark, csv_file, out):
    listing_path = csv_file(
        "submission_id,file_type,file_remote_path\n1,A,d/a.fastq.gz\n1,A,d.e/f\n1,B,d/b.bam\n"
    )
    counts.count_file_extensions(
        spark, "unused", out, listing_csv=listing_path, file_type="A"
    )
    assert read_published_lines(out, "counts") == ["1,fastq.gz,1"]


def test_extension_counts_deduplicate_files_and_exclude_incomplete_ones(
    spark, csv_file
):
    rows = (
        "1,1,a.bam,Complete\n1,1,a.bam,Complete\n2,1,b.bam,Failed\n3,1,a.bam,Complete\n"
    )
    listing_path = csv_file(f"file_id,submission_id,file_remote_path,Status\n{rows}")
    counts_df = counts.count_file_extensions(spark, "unused", listing_csv=listing_path)
    assert to_multiset(counts_df) == {("1", "bam", 2): 1}


def test_exported_dataset_map_keeps_ids_as_strings(spark, land, csv_file):
    tracking_rows = [
        {"datasetid": dataset_id, "experiment_id": "1"} for dataset_id in ("007", "7")
    ]
    export_path = csv_file("SUBMISSION_ID,EXPERIMENT_ID,DATASET_ID\n,1,007\n")
    audit_df = drift.audit_experiments(
        spark, land(dataset_tracking=tracking_rows), dataset_map_csv=export_path
    )
    assert set(to_multiset(audit_df, "datasetid", "mapped")) == {
        ("007", True),
        ("7", False),
    }


def test_packaged_subject_aliases_rename_columns_and_recode_values(spark, csv_file):
    spec_path = str(resources.files("cohortkeep") / "aliases" / "subjects.json")
    sheet_path = csv_file(
        "subjectkey,GENDER,sample_id_original,biorepository\nG1,M,1,A\nG2,m,2,\n"
    )
    aliased_df = specimens.apply_alias_spec(
        spark, "unused", spec_path=spec_path, sheet_csv=sheet_path
    )
    assert set(
        to_multiset(aliased_df, "subjectkey", "sex", "subject_biorepository")
    ) == {
        ("G1", "male", "A"),
        ("G2", "m", None),
    }
