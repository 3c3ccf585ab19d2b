"""Tests for the core record-processing rules, checked against hand-computed results."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from cohortkeep.plans import documents, experiments, records, specimens
from cohortkeep.sources.versions import RejectedInputError, get_latest_version
from cohortkeep.terms import SAMPLE, SUBJECT
from tests import builders as b
from tests.builders import MIRROR_PREFIX, POOL_PREFIX
from tests.results import (
    to_multiset,
    read_published_csv,
    read_published_lines,
    read_published_table,
)


def test_uses_only_latest_successful_response_even_if_malformed(spark, land):
    malformed_body = '{"age": [{"value": "old", "dataStructureRow": [{}]}]}'
    responses = [
        b.samples(1, b.sample("older"), at=1),
        b.samples(3, b.sample("tie won"), at=2),
        b.samples(2, b.sample("tie lost"), at=2),
        b.samples(4, b.sample("failed"), at=3, status=500),
        b.samples(5, b.sample("no fallback"), page=2),
        b.make_response(6, malformed_body, 2, guid="G1", short_name=SAMPLE, page=2),
    ]
    records_df = records.explode_records(spark, land(guid_responses=responses))
    assert to_multiset(records_df, "record_id") == {("tie won",): 1}


def test_lineage_extracts_ids_from_links_and_quarantines_invalid_links(
    spark, awkward_dir, out
):
    lineage_df = records.record_lineage(spark, awkward_dir, out)
    edge_case_df = lineage_df.filter("response_id = 3 AND age_pos = 0 AND row_pos = 3")
    assert to_multiset(
        edge_case_df, "collection_ids", "experiment_ids", "submission_ids"
    ) == {("1,2,10", "600,601", "9,11"): 1}
    assert to_multiset(
        read_published_table(out, "rejected_links"), "href", "reason"
    ) == {
        ("https://archive.example/c?id=x", "no_id"): 1,
        ("s3://Archive_Central_2/archive_data/DataSubmissions/b.fastq.gz", "no_id"): 1,
        (None, "not_s3_uri"): 1,
    }


def test_wide_tables_include_all_elements_and_file_metadata_columns(
    spark, awkward_dir, out
):
    result_df = records.guid_records(spark, awkward_dir, out, collection_ids=["10"])
    assert to_multiset(result_df, "record_id") == {("3",): 1}
    [row] = read_published_table(out, SAMPLE).toArrow().to_pylist()
    assert row["lab.`note` ${x}"] == 'one,\r\n"two" '
    assert (row["data_file1"], row["data_file1_md5sum"]) == (
        f"{POOL_PREFIX}/bare.bam",
        None,
    )
    assert row["data_file4_location"].endswith(
        "Mirror/collection_1,2,10/submission_10/unclosed"
    )
    assert (row["data_file12_location"], row["data_file12_size"], row["site"]) == (
        None,
        None,
        None,
    )
    assert read_published_table(out, SUBJECT).count() == 0


def test_empty_collection_filter_keeps_all_records(spark, awkward_dir):
    result_df = records.guid_records(spark, awkward_dir, collection_ids=[])
    assert result_df.count() == records.explode_records(spark, awkward_dir).count()


def test_sample_export_includes_all_elements_and_quarantines_unusable_responses(
    spark, awkward_dir, out
):
    result_df = specimens.normalize_samples(spark, awkward_dir, out, guids=["G1", "G2"])
    rows = read_published_csv(out, "samples")
    assert Counter((row["data_file"],) for row in rows) == to_multiset(
        result_df, "data_file"
    )
    [bare_bam_row] = [row for row in rows if row["data_file"].endswith("bare.bam")]
    assert (bare_bam_row["size"], bare_bam_row["size_2"]) == ("", "large")
    assert bare_bam_row["lab.`note` ${x}"] == 'one,\r\n"two" '
    assert [name for name in bare_bam_row if name.startswith("data_file")] == [
        "data_file"
    ]
    assert read_published_lines(out, "samples")[0].startswith('"guid","collection_id"')
    assert to_multiset(
        read_published_table(out, "rejected_responses"), "response_id", "reason"
    ) == {
        (4, "failed"): 1,
        (10, "malformed"): 1,
    }


def test_subject_export_reads_first_block_and_applies_no_exclusions(
    spark, awkward_dir, out
):
    result_df = specimens.export_subjects(spark, awkward_dir, out, guids="G1")
    assert to_multiset(result_df, "genomics_subject02_id", "sex") == {
        (record_id, "female"): 1 for record_id in ("92027", "50", "51")
    }
    assert sorted(row["gender"] for row in read_published_csv(out, "subjects")) == [
        "",
        "",
        "F",
    ]


def test_responses_are_split_into_usable_and_rejected(spark, awkward_dir, out):
    with pytest.raises(RejectedInputError):
        documents.filter_usable_responses(spark, awkward_dir, out, strict=True)
    assert get_latest_version(spark, out) is None

    classified_df = documents.filter_usable_responses(spark, awkward_dir, out)
    usable_df = read_published_table(out, "usable")
    rejected_df = read_published_table(out, "rejected")
    assert all("/short_name=" in file for file in usable_df.inputFiles())
    assert to_multiset(usable_df, "response_id") + to_multiset(
        rejected_df, "response_id"
    ) == to_multiset(classified_df, "response_id")
    assert (4, "failed", "<html>Busy</html>") in to_multiset(
        rejected_df, "response_id", "reason", "body"
    )


def test_document_export_is_lossless(spark, land, out):
    body = {
        "age": [],
        "size": "12",
        "none": None,
        "note": 'é\n,"document":',
        "big": 10**30,
    }
    response = b.make_response(
        1, json.dumps(body, indent=2), guid='G,"document":', short_name=SAMPLE
    )
    [row] = documents.export_guid_documents(
        spark, land(guid_responses=[response]), out
    ).collect()
    assert (row.guid, json.loads(row.document)) == (response["guid"], body)
    assert [
        json.loads(line)["document"] for line in read_published_lines(out, "documents")
    ] == [body]


def test_flatten_handles_deep_nesting_and_preserves_number_literals(spark, land, out):
    nested_json = '{"k":' * 15 + '"1 \\" 2"' + "}" * 15
    shallow_fields = '"a": 1.50, "b": -1E3, "c": "7", "d": [{"e": 1}, null], "f": {}'
    sections = f'{{{shallow_fields}, "G": {nested_json}}}'
    sections_by_id = {"1": sections, "2": "{}", "3": "{}"}
    responses = [
        b.make_response(
            int(key),
            f'{{"omicsOrFMRIOrEEG": {{"sections": {text}}}}}',
            experiment_id=key,
        )
        for key, text in sections_by_id.items()
    ]
    data_dir = land(experiment_responses=responses)
    leaves_df = experiments.flatten_nested(
        spark, data_dir, out, experiment_ids=["1", "2"]
    )
    deep_path = "G" + ".k" * 15
    assert set(to_multiset(leaves_df.drop("experiment_id"))) == {
        ("a", "number", "1.50", None),
        ("b", "number", "-1E3", None),
        ("c", "string", "7", None),
        ("d", "list", None, 2),
        (deep_path, "string", '1 " 2', None),
    }
    expected_fields = {
        "a": 1.5,
        "b": -1000,
        "c": "7",
        "d": [{"e": 1}, None],
        deep_path: '1 " 2',
    }
    assert list(map(json.loads, sorted(read_published_lines(out, "experiments")))) == [
        {"experiment_id": "1"} | expected_fields,
        {"experiment_id": "2"},
    ]


def test_experiments_are_collapsed_and_recoded(spark, awkward_dir, out):
    experiment_ids = ["600", "675", "603", "604"]
    result_df = experiments.normalize_experiments(
        spark, awkward_dir, out, experiment_ids=experiment_ids
    )
    columns = (
        "analysis_software_name",
        "extraction_protocol_name",
        "platform",
        "assay",
    )
    assert to_multiset(result_df, *columns) == {
        ("Caller", None, "HiSeq4000,MiSeq", "exomeSeq"): 1,
        (None, "", None, "targetedSequencing"): 1,
    }
    assert len(read_published_csv(out, "experiments")) == 2
    assert set(
        to_multiset(
            read_published_table(out, "rejected_responses"), "experiment_id", "reason"
        )
    ) == {
        ("603", "malformed"),
        ("604", "failed"),
    }


@pytest.fixture
def two_donors(land):
    file_uris = (f"{POOL_PREFIX}/a/reads.bam", f"{POOL_PREFIX}/only.bam")
    responses = [
        b.samples(1, b.sample("1", *file_uris, site="Marrowick", seq_batch="4")),
        b.tissues(2, b.make_tissue("70", pmi="30")),
        b.subjects(3, b.make_subject("50", twins_study="No"), b.make_subject("92027")),
        b.samples(
            4,
            b.sample("2", f"{MIRROR_PREFIX}/reads.bam", guid="G2", dataset=101),
            guid="G2",
        ),
    ]
    return land(
        guid_responses=responses * 2,
        experiment_responses=[b.make_experiment_response(1, "600", "Exome sequencing")],
    )


def test_pivot_column_limit_is_configurable_and_applies_per_output_table(
    spark, land, out
):
    def make_three_element_record(prefix: str) -> dict:
        return b.record(**{f"{prefix}{n}": "x" for n in range(3)})

    data_dir = land(
        guid_responses=[
            b.samples(1, make_three_element_record("a")),
            b.tissues(2, make_three_element_record("b")),
        ]
    )
    session = spark.newSession()
    session.conf.set("spark.sql.pivotMaxValues", "2")
    with pytest.raises(ValueError, match="pivotMaxValues"):
        records.guid_records(session, data_dir, out)
    session.conf.set("spark.sql.pivotMaxValues", "3")
    records.guid_records(session, data_dir, out)
    assert read_published_table(out, SAMPLE).columns[-3:] == ["a0", "a1", "a2"]


def test_bodies_with_trailing_text_or_mistyped_string_field_are_malformed(spark, land):
    # These bodies are deliberately corrupted for this test.
    expected_by_body = {
        '{"age":[{"value":1}]}],"closed":true} <html>junk': "malformed",
        '{"age":[{"value":1}],"currentGUID":{"a":1}}': "malformed",
        '{"age":[{"dataStructureRow":[{"dataElement":[{"value":5}]}]}]}': "malformed",
        '{"age":[{"value":1,"name":5}],"unknown":{"guid":[]}}': "usable",
    }
    responses = [
        b.make_response(n, body, guid="G1", short_name=SAMPLE)
        for n, body in enumerate(expected_by_body)
    ]
    classified_df = documents.filter_usable_responses(
        spark, land(guid_responses=responses)
    )
    assert set(to_multiset(classified_df, "response_id", "verdict")) == set(
        enumerate(expected_by_body.values())
    )
