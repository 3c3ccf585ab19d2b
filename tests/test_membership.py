"""Test that wide rows are filtered by key at scan time to avoid shuffling them."""

from __future__ import annotations

import pytest

from cohortkeep.operators import responses, submissions
from cohortkeep.operators.membership import bloom_might_contain
from cohortkeep.plans import documents, records
from cohortkeep.plans.inputs import Archive
from cohortkeep.plans.submissions import collection_files, scan_file_contents
from cohortkeep.terms import DATA_FILE
from cohortkeep.tuning import BLOOM_FILTER_BITS, SMALL_INPUT_BYTES
from tests import builders as b
from tests.costs import count_shuffled_rows
from tests.results import to_multiset, query_reference_relation, get_physical_plan


@pytest.mark.parametrize(
    ("bits", "strangers"), [(1 << 26, 0.01), (1 << 15, 0.1), (64, 1)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(tuned, bits, strangers):
    spark = tuned({BLOOM_FILTER_BITS: bits})
    df = spark.range(100_000).selectExpr("id", "if(id % 40 = 0, NULL, 'x') AS `a.b`")
    keys_df = df.filter("id % 20 = 0").selectExpr("int(id) AS id", "`a.b`")
    match_counts = to_multiset(
        df.filter(bloom_might_contain(keys_df)).selectExpr("id % 20 = 0")
    )
    assert match_counts[True,] == 5_000 and match_counts[False,] <= strangers * 95_000
    assert df.filter(bloom_might_contain(keys_df.limit(0))).isEmpty()


@pytest.fixture
def refetched(land) -> str:
    """Write 2,000 requests: one refetched 1,000 times, 200 fetched twice, 5 with duplicate rows."""
    initial = [b.samples(n, guid=f"G{n}") for n in range(2000)]
    refetches = [
        b.samples(2000 + n, guid=f"G{n}", at=n % 3, status=200 + n * 2)
        for n in range(200)
    ]
    polled = [b.samples(3000 + n, guid="G1999", at=n % 7) for n in range(1000)]
    return land(guid_responses=[*initial, *refetches, *polled, *initial[500:505]])


def test_unique_response_bodies_are_shuffled_only_on_false_positives(spark, refetched):
    latest_df = documents.scan_guid_data(spark, refetched)
    assert 5 <= count_shuffled_rows(latest_df, "body") <= 5 + 2000 // 50
    assert to_multiset(latest_df) == to_multiset(
        query_reference_relation(refetched, "scan_guid_data")
    )


def test_input_without_duplicates_uses_single_scan_and_no_shuffle(spark, land):
    data_dir = land(guid_responses=[b.samples(n, guid=f"G{n}") for n in range(50)])
    plan = get_physical_plan(documents.scan_guid_data(spark, data_dir))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_no_bodies_are_shuffled_when_responses_exceed_bloom_filter_capacity(
    tuned, refetched
):
    latest_df = documents.scan_guid_data(tuned({BLOOM_FILTER_BITS: 64}), refetched)
    assert count_shuffled_rows(latest_df, "body") == 0
    assert to_multiset(latest_df) == to_multiset(
        query_reference_relation(refetched, "scan_guid_data")
    )


@pytest.mark.parametrize("bits", [64, 4096])
def test_saturated_bloom_filters_fall_back_to_exact_join(
    tuned, refetched, bits, monkeypatch
):
    monkeypatch.setattr(responses, "can_fetch", lambda scan: False)
    latest_df = documents.scan_guid_data(tuned({BLOOM_FILTER_BITS: bits}), refetched)
    assert to_multiset(latest_df) == to_multiset(
        query_reference_relation(refetched, "scan_guid_data")
    )


@pytest.mark.parametrize(
    "job",
    [records.explode_records, documents.refetch_queue, collection_files],
)
def test_scan_time_filtering_on_large_table_matches_reference(tuned, awkward_dir, job):
    result = job(tuned({SMALL_INPUT_BYTES: 0}), awkward_dir)
    assert to_multiset(result) == to_multiset(
        query_reference_relation(awkward_dir, job.__name__)
    )


def test_large_table_records_are_parsed_once_in_scan_stage(tuned, refetched):
    outlines = (
        Archive(tuned({SMALL_INPUT_BYTES: 0}), refetched).outlines().select("defect")
    )
    assert get_physical_plan(outlines).count("from_json(") == 1
    assert count_shuffled_rows(outlines, "body") <= 5 + 2000 // 50


def test_content_not_referenced_by_selected_files_is_not_shuffled(spark, land):
    data_files = [
        b.listing(n, f"s3://b/{n}", DATA_FILE, submission_id=str(n % 2))
        for n in range(20)
    ]
    data_dir = land(
        submission_files=[
            *data_files,
            *(b.listing(n, f"s3://b/{n}") for n in range(20, 1000)),
        ],
        stored_objects=[b.stored(f"s3://b/{n}", "text") for n in range(1, 2000)],
    )
    archive = Archive(spark, data_dir)
    files_df = submissions.with_role(archive.listed_files())
    joined_df = submissions.with_content(files_df, archive.table("stored_objects"))
    assert 19 <= count_shuffled_rows(joined_df, "content") <= 19 + 2000 // 50
    assert to_multiset(joined_df, "content_state") == {
        ("absent",): 1,
        ("text",): 19,
        ("skipped",): 980,
    }
    assert to_multiset(
        scan_file_contents(spark, data_dir, submission_ids=["1"]), "role"
    ) == {("data",): 10}
