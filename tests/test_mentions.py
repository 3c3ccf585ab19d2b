"""Tests for mapping uploaded files to the template rows that reference them."""

from __future__ import annotations

from cohortkeep.operators.mentions import match_file_references
from cohortkeep.plans.templates import submitted_file_mapping
from cohortkeep.terms import DATA_FILE
from tests import builders as b
from tests.builders import POOL_PREFIX
from tests.results import (
    to_multiset,
    query_reference_relation,
    expected_multiset,
    read_published_table,
)

SHEET = """genomics_sample,03
subjectkey,data_file1,data_file1_type,data_file12,DATA_FILE3,data_file
G1,run1/a.bam,BAM,a.bam,b.bam,b.bam
G2,un1/a.bam,,nan,,
G3,%.bam,BAM,/c d.bam,,
G4,plain,,folder/,,
G4,plain,,,,
"""


def test_file_references_match_whole_path_segments_within_submission(spark, land, out):
    paths = ("run1/a.bam", "run2/a.bam", "b.bam", "x//c d.bam", "x/c d.bam", "folder/")
    uploads = [b.listing(n, f"{POOL_PREFIX}/{path}") for n, path in enumerate(paths, 1)]
    uploads += [b.listing(7, "plain", size="big"), b.listing(8, None), uploads[0]]
    uploads += [
        b.listing(9, "plain", status="Queued"),
        b.listing(10, "a.bam", submission_id="11"),
    ]
    sheets = {20: SHEET, 21: SHEET.replace("genomics_sample", "other"), 22: b"\xff"}
    data_dir = land(
        submission_files=[
            *uploads,
            *(b.listing(n, f"sheet{n}", DATA_FILE) for n in range(20, 24)),
        ],
        stored_objects=[
            b.stored(f"sheet{n}", content) for n, content in sheets.items()
        ],
    )
    mapping = submitted_file_mapping(spark, data_dir, out).toArrow()
    columns = (
        "subjectkey",
        "row_no",
        "column_name",
        "declared_type",
        "file_id",
        "size",
        "verdict",
    )
    assert to_multiset(mapping, *columns) == expected_multiset(
        ("G1", 1, "data_file1", "BAM", 1, 5, "matched"),
        ("G1", 1, "data_file12", None, 1, 5, "ambiguous"),
        ("G1", 1, "data_file12", None, 2, 5, "ambiguous"),
        ("G2", 2, "data_file1", None, None, None, "not_uploaded"),
        ("G3", 3, "data_file1", "BAM", None, None, "not_uploaded"),
        ("G3", 3, "data_file12", None, 4, 5, "matched"),
        ("G4", 4, "data_file1", None, 7, None, "matched"),
        ("G4", 4, "data_file12", None, 6, 5, "matched"),
        ("G4", 5, "data_file1", None, 7, None, "matched"),
        *((None, None, None, None, n, 5, "not_described") for n in (3, 5, 8, 10)),
    )
    assert to_multiset(mapping) == to_multiset(
        query_reference_relation(data_dir, "submitted_file_mapping")
    )
    rejected = to_multiset(
        read_published_table(out, "rejected_files"), "file_id", "reason"
    )
    assert rejected == expected_multiset((22, "not_utf8"), (23, "no_content"))

    filtered_df = submitted_file_mapping(spark, data_dir, submission_ids=["11"])
    assert to_multiset(filtered_df, "submission_id", "file_id") == {("11", 10): 1}


def test_shared_submission_and_basename_does_not_cause_quadratic_join(spark):
    runs_df = spark.range(60_000).selectExpr(
        "id", "'7' AS submission_id", "id || '/a.bam' AS tail"
    )
    files_df = runs_df.selectExpr(
        "*",
        "id AS file_id",
        "'s3://b/' || tail AS file_remote_path",
        "'aa' AS md5sum",
        "5 AS size",
    )
    mapping_df = match_file_references(
        runs_df.withColumnRenamed("tail", "local_path"), files_df
    )
    assert to_multiset(mapping_df.selectExpr("id = file_id", "verdict")) == {
        (True, "matched"): 60_000
    }
