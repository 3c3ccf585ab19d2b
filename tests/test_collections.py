"""Tests for the options and output files of the submission, template and collection jobs."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from cohortkeep.operators.templates import ROWS_PER_CHUNK
from cohortkeep.plans import (
    collection_exports,
    documents,
    drift,
    files,
    submissions,
    templates,
)
from cohortkeep.sources.versions import get_published_path
from cohortkeep.terms import DATA_FILE, SAMPLE, TISSUE
from tests import builders as b
from tests.awkward import SAMPLE_SHEET
from tests.results import (
    to_multiset,
    read_published_csv,
    read_published_lines,
    read_published_table,
)


def test_collection_submissions_filters_by_collection_with_any_status(
    spark, awkward_dir, out
):
    submissions.collection_submissions(
        spark, awkward_dir, out, collection_ids=["1"], status=None
    )
    ids = sorted(row["submission_id"] for row in read_published_csv(out, "submissions"))
    assert ids == ["", "10", "10", "11", "12", "13", "14", "15"]


def test_submission_details_exports_full_json_and_reports_unretrieved(
    spark, awkward_dir, out
):
    requested_ids = ["10", "13", "15", "99"]
    submissions.submission_details(
        spark, awkward_dir, out, submission_ids=requested_ids, as_json=True
    )
    [exported] = map(json.loads, read_published_lines(out, "submissions"))
    assert (exported["submission_id"], exported["unknown_field"]) == ("10", [1, None])
    assert set(to_multiset(read_published_table(out, "unretrieved"))) == {
        ("13", "malformed"),
        ("15", "failed"),
        ("99", "never_requested"),
    }


def test_file_listing_filters_by_submission_and_status(spark, awkward_dir, out):
    submissions.submission_file_listing(spark, awkward_dir, out, status="complete")
    assert [row["file_id"] for row in read_published_csv(out, "files")] == ["27"]
    any_status_df = submissions.submission_file_listing(
        spark, awkward_dir, submission_ids=["10"], status=None
    )
    assert {(20,), (27,)} <= set(to_multiset(any_status_df, "file_id"))
    assert set(to_multiset(any_status_df, "submission_id")) == {("10",)}


def test_collection_files_reports_unretrieved_submissions(spark, awkward_dir, out):
    result = submissions.collection_files(spark, awkward_dir, out, collection_ids=["1"])
    assert len(read_published_csv(out, "files")) == result.count()
    assert set(
        to_multiset(read_published_table(out, "unretrieved"), "submission_id")
    ) == {("13",), ("15",)}


def test_scan_file_contents_stores_content_by_role(spark, awkward_dir, out):
    submissions.scan_file_contents(spark, awkward_dir, out)
    files_by_id = {
        row.file_id: row for row in read_published_table(out, "files").collect()
    }
    assert (files_by_id[2].role, files_by_id[2].content) == (
        "data",
        SAMPLE_SHEET.encode(),
    )
    assert (files_by_id[20].role, files_by_id[20].content) == ("associated", None)


def test_scan_template_csv_maps_cells_using_file_header(spark, awkward_dir, out):
    cells = templates.scan_template_csv(spark, awkward_dir, out).filter(
        "file_id = 2 AND row_no = 1"
    )
    assert dict(to_multiset(cells, "column_name", "cell").keys()) == {
        "site": "old",
        "subjectkey": "G1",
        "experiment_id": "600",
        "src_subject_id": "007",
        "sample_id_original": "S1",
        "Site": "upper",
        "comments_misc": 'a,"b"\r\nc\\',
    }
    assert set(
        to_multiset(read_published_table(out, "rejected_files"), "file_id", "reason")
    ) == {
        (1, "not_utf8"),
        (7, "no_content"),
        (28, "no_content"),
    }


@pytest.mark.parametrize("n_rows", [2 * ROWS_PER_CHUNK, 2 * ROWS_PER_CHUNK + 1])
def test_reads_all_rows_of_multi_chunk_template(spark, land, n_rows):
    text = "genomics_subject,02\nsubjectkey,n\n" + "".join(
        f"G1,{n + 1},\n" for n in range(n_rows)
    )
    data_dir = land(
        submission_files=[b.listing(1, "s3://a/b", DATA_FILE)],
        stored_objects=[b.stored("s3://a/b", text)],
    )
    number_cells = templates.scan_template_csv(spark, data_dir).filter(
        "column_name = 'n'"
    )
    assert to_multiset(number_cells, "row_no", "cell") == {
        (n, str(n)): 1 for n in range(1, n_rows + 1)
    }
    assert to_multiset(templates.submission_guids(spark, data_dir), "guid") == {
        ("G1",): 1
    }
    validation_df = templates.template_validation(spark, data_dir)
    assert to_multiset(validation_df, "verdict", "n_rows", "n_ragged") == {
        ("ok", n_rows, n_rows): 1
    }


def test_reads_templates_and_hidden_checksum_manifests_from_folder(
    spark, tmp_path, out
):
    contents_by_path = {
        "sheets/submission_10/_a b%20.csv": "nichd_btb,02\nsubjectkey\nG1\n",
        "mirror/.hidden/deep/.manifest": "a.bam\taa\t5\nbroken\n",
        "mirror/a.bam": "not\ta\tmanifest",
    }
    for name, text in contents_by_path.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)

    cells = templates.scan_template_csv(
        spark, "unused", folder=str(tmp_path / "sheets")
    )
    assert to_multiset(cells, "submission_id", "template_name", "cell") == {
        ("10", "nichd_btb", "G1"): 1
    }
    entries = files.scan_checksum_manifests(
        spark, "unused", out, folder=str(tmp_path / "mirror")
    )
    assert to_multiset(entries, "filename", "size") == {
        ("s3://Study_Mirror/.hidden/deep/a.bam", 5): 1
    }
    assert to_multiset(
        read_published_table(out, "rejected_lines"), "line_no", "line"
    ) == {(2, "broken"): 1}


def test_reports_invalid_templates_and_paths(spark, awkward_dir, out):
    templates.submission_guids(spark, awkward_dir, out)
    assert to_multiset(
        read_published_table(out, "without_subjectkey"), "submission_id"
    ) == {("12",): 1}

    validation_df = templates.template_validation(spark, awkward_dir, out)
    assert to_multiset(read_published_table(out, "quarantine")) == to_multiset(
        validation_df.filter("verdict != 'ok'")
    )

    files.mirror_locations(spark, awkward_dir, out)
    assert set(to_multiset(read_published_table(out, "rejected_paths"), "file_id")) == {
        (24,),
        (25,),
        (29,),
    }


def test_collection_guids_writes_text_partitioned_by_collection(
    spark, awkward_dir, out
):
    result = collection_exports.collection_guids(
        spark, awkward_dir, out, collection_ids=["002"]
    )
    assert set(to_multiset(result)) == {("002", "G1"), ("002", "G3")}
    assert sorted(read_published_lines(out, "guids")) == ["G1", "G3"]
    assert (
        Path(get_published_path(spark, out, "guids")) / "collection_id=002"
    ).is_dir()


def test_refetch_queue_writes_failed_and_malformed_requests(spark, awkward_dir, out):
    documents.refetch_queue(spark, awkward_dir, out)
    queued = to_multiset(
        read_published_table(out, "queue").filter("guid = 'G2'"), "short_name", "reason"
    )
    assert set(queued) == {(SAMPLE, "malformed"), (TISSUE, "failed")}


def test_writes_each_manifest_type_with_union_of_headers(spark, awkward_dir, out):
    collection_exports.grant_original_manifests(spark, awkward_dir, out)
    subjects = read_published_csv(out, "genomics_subject")
    assert {"gender", "brain_region", "subjectkey"} <= set(subjects[0])
    assert sorted(row["subjectkey"] for row in subjects) == ["G1", "G1", "G3", "G3"]
    assert "gender" not in read_published_csv(out, "nichd_btb")[0]

    with pytest.raises(ValueError, match="lacks the columns"):
        collection_exports.grant_original_manifests(
            spark, awkward_dir, column="collections"
        )
    with pytest.raises(ValueError, match="Unknown manifest types"):
        collection_exports.collection_original_manifests(
            spark, awkward_dir, manifest_type="x"
        )


def test_collection_raw_records_exports_requested_record_type(spark, awkward_dir, out):
    collection_exports.collection_raw_records(
        spark, awkward_dir, out, record_type=TISSUE
    )
    rows = read_published_csv(out, "records")
    assert sorted(row["sample_id_original"] for row in rows) == ["T1", "T1", "T😀"]
    assert "nichd_btb02_id" not in rows[0]


def test_manifest_diff_requires_key_columns(spark, tmp_path):
    csv_path = tmp_path / "sheet.csv"
    csv_path.write_text("SUBJECTKEY,experiment_id\nG1,600\n")
    with pytest.raises(ValueError, match="src_subject_id"):
        drift.manifest_diff(
            spark, "unused", submitted_csv=str(csv_path), current_csv=str(csv_path)
        )
