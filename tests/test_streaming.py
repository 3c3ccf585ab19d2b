"""Streaming jobs must converge to the batch result regardless of arrival order or restarts."""

from __future__ import annotations

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from cohortkeep.operators.catalog import build_file_view
from cohortkeep.plans.catalog import catalog_integrity_audit, scan_catalog_table
from cohortkeep.plans.catalog_tables import Catalog
from cohortkeep.plans.drift import manifest_diff
from cohortkeep.plans.records import dedup_ignoring_ids, explode_records
from cohortkeep.sources.schemas import TABLE_SCHEMAS
from cohortkeep.sources.scratch import get_shared_dir
from cohortkeep.sources.store import TableStore
from cohortkeep.sources.tables import read_table
from cohortkeep.streaming import harvest, uploads
from cohortkeep.streaming.catalog_sync import stream_catalog_sync
from tests import builders as b
from tests.builders import POOL_PREFIX
from tests.indexes import assert_indexes_consistent
from tests.results import to_multiset, query_reference_relation
from tests.stops import stopped_before_publishing

STREAMED_TABLES = {
    harvest.stream_current_records: "guid_responses",
    harvest.stream_response_health: "guid_responses",
    harvest.stream_submission_status: "submission_responses",
    uploads.stream_registration_queue: "upload_manifest",
    uploads.stream_name_collisions: "submission_files",
    uploads.stream_upload_volume: "submission_files",
}


def remove_last_checkpoint_commit(output_dir: str) -> None:
    """Simulate a crash after the job's table commit but before Spark's checkpoint commit."""
    commits_dir = Path(output_dir) / "checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def split_into_random_batches(data_dir: str, table: str, land) -> list[list[dict]]:
    """Land all other tables in full and split the rows of ``table`` into three random batches."""
    land(
        **{
            name: b.read_table_rows(data_dir, name)
            for name in TABLE_SCHEMAS
            if name != table
        }
    )
    rows = b.read_table_rows(data_dir, table)
    if table != "upload_manifest":
        rows += rows[::7]
    random.Random(3).shuffle(rows)
    return [rows[start::3] for start in range(3)]


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_handles_out_of_order_rows_and_crashes_around_commit(
    spark, small_dir, land, out, job
):
    table = STREAMED_TABLES[job]
    first_batch, second_batch, third_batch = split_into_random_batches(
        small_dir, table, land
    )
    job(spark, land(**{table: first_batch}), out)
    remove_last_checkpoint_commit(out)
    with stopped_before_publishing(out):
        job(spark, land(**{table: second_batch}), out)
    result_df = job(spark, land(**{table: third_batch}), out, files_per_batch=1)
    assert to_multiset(result_df) == to_multiset(
        query_reference_relation(small_dir, job.__name__)
    )
    assert TableStore(spark, out).properties["batch_id"] == 2


@pytest.mark.parametrize(
    ("job", "table", "key", "expected"),
    [
        (
            harvest.stream_current_records,
            "rejected_responses",
            "response_id",
            {4, 10, 12, 19, 20},
        ),
        (
            uploads.stream_registration_queue,
            "rejected_lines",
            "line_id",
            {9, 10, 11, 12},
        ),
        (uploads.stream_upload_volume, "undated_files", "file_id", {23}),
    ],
)
def test_stream_quarantines_unusable_rows(
    spark, awkward_dir, out, job, table, key, expected
):
    job(spark, awkward_dir, out)
    rejected_df = TableStore(spark, out).read(table).filter("reason IS NOT NULL")
    assert to_multiset(rejected_df, key) == {(value,): 1 for value in expected}


def test_stream_fails_if_checkpoint_of_existing_tables_is_missing(
    spark, awkward_dir, out
):
    TableStore(spark, out).commit({}, batch_id=3)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        harvest.stream_response_health(spark, awkward_dir, out)


def test_partitioned_input_gives_same_result_as_unpartitioned(
    spark, awkward_dir, tmp_path
):
    responses_df = read_table(spark, awkward_dir, "guid_responses")
    responses_df.write.partitionBy("short_name").parquet(
        f"{tmp_path}/guid_responses.parquet"
    )
    for job in (explode_records, harvest.stream_current_records):
        assert to_multiset(job(spark, str(tmp_path))) == to_multiset(
            query_reference_relation(awkward_dir, job.__name__)
        )


def test_scratch_dir_does_not_grow_across_micro_batches(spark, land, out):
    for response_id in range(10):
        data_dir = land(
            guid_responses=[
                b.samples(response_id, b.sample(str(response_id)), at=response_id)
            ]
        )
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    paths_before = set(shared_dir.iterdir())
    records_df = harvest.stream_current_records(spark, data_dir, out, files_per_batch=1)
    assert TableStore(spark, out).properties["batch_id"] == 9
    assert to_multiset(records_df, "record_id") == {("9",): 1}
    assert set(shared_dir.iterdir()) <= paths_before


def get_full_file_view(spark, data_dir: str, catalog_dir: str) -> list[tuple]:
    catalog = Catalog.open(spark, data_dir, catalog_dir)
    assert_indexes_consistent(catalog)
    files = build_file_view(catalog.entities).collect()
    return sorted(
        (f.name, f.version_number, f.md5, sorted(f.annotations or ())) for f in files
    )


def test_streaming_sync_restores_existing_entity_matched_only_by_name(spark, land, out):
    unrelated_entity = b.make_entity(
        10, "reads.bam", "ff", 1, notes=[("site", "theirs")]
    )
    land(catalog_entities=[b.folder(2, "archive_data"), unrelated_entity])
    land(catalog_handles=[b.make_file_handle(1, "ff")])

    def sync_and_get_views(response: dict) -> tuple[list, list]:
        """Land ``response`` and return the file views from an incremental sync and a full sync."""
        data_dir = land(guid_responses=[response])
        catalog_dirs = (f"{out}/stepwise", f"{out}/at_once_{response['response_id']}")
        for catalog_dir in catalog_dirs:
            stream_catalog_sync(spark, data_dir, catalog_dir)
        return tuple(
            get_full_file_view(spark, data_dir, catalog_dir)
            for catalog_dir in catalog_dirs
        )

    data_dir = land(
        guid_responses=[b.samples(1, b.sample("1", f"{POOL_PREFIX}/a/reads.bam"))]
    )
    [synced_row] = stream_catalog_sync(spark, data_dir, f"{out}/stepwise").collect()
    assert (synced_row.entity_id, synced_row.version_number) == (10, 2)

    colliding_sample = b.sample("2", f"{POOL_PREFIX}/b/reads.bam", guid="G2")
    incremental_view, full_sync_view = sync_and_get_views(
        b.samples(2, colliding_sample, guid="G2")
    )
    assert incremental_view == full_sync_view and len(incremental_view) == 3
    assert ("reads.bam", 1, "ff", [("site", "theirs")]) in incremental_view
    assert catalog_integrity_audit(
        spark, data_dir, catalog_dir=f"{out}/stepwise"
    ).isEmpty()

    incremental_view, full_sync_view = sync_and_get_views(b.samples(3, guid="G2", at=2))
    [withdrawn_file] = (
        file for file in incremental_view if ("subjectkey", "G2") in file[3]
    )
    assert incremental_view == sorted([*full_sync_view, withdrawn_file])


def test_streaming_sync_renames_reannotates_and_versions_same_entity(spark, land, out):
    file_uri = f"{POOL_PREFIX}/a/reads.bam"
    data_dir = land(catalog_entities=[b.folder(2, "archive_data")])

    def sync(*responses):
        result_df = stream_catalog_sync(
            spark, land(guid_responses=list(responses)), out
        )
        return {row.data_file: row for row in result_df.collect()}

    initial = sync(b.samples(1, b.sample("1", file_uri)))[file_uri]
    assert (initial.name, initial.version_number) == ("reads.bam", 1)

    colliding_response = b.samples(
        2, b.sample("2", f"{POOL_PREFIX}/b/reads.bam", guid="G2"), guid="G2"
    )
    with stopped_before_publishing(out):
        sync(colliding_response)
    renamed = sync()[file_uri]
    assert (renamed.entity_id, renamed.version_number) == (initial.entity_id, 1)
    assert renamed.name.endswith("_reads.bam")

    corrected_sample = b.sample(
        "1", b.slot(1, file_uri, md5="bb"), sample_id_original="S2"
    )
    [latest] = sync(
        b.samples(3, corrected_sample, at=2), b.samples(4, guid="G2", at=2)
    ).values()
    assert (latest.entity_id, latest.name) == (initial.entity_id, "reads.bam")
    assert (latest.version_number, latest.sample_id_original) == (2, "S2")
    assert scan_catalog_table(spark, data_dir, catalog_dir=out).count() == 2
    assert catalog_integrity_audit(spark, data_dir, catalog_dir=out).isEmpty()


def test_streaming_sync_without_keep_withdrawn_deletes_only_entities_it_created(
    spark, land, out
):
    data_dir = land(
        catalog_entities=[
            b.folder(2, "archive_data"),
            b.make_entity(10, "theirs", "ff"),
        ]
    )
    file_uris = [
        f"{POOL_PREFIX}/{name}" for name in ("theirs", "withdrawn", "rejected")
    ]
    updated_sample = b.sample("1", b.slot(1, file_uris[2], md5=None))
    for response_id, sample in enumerate([b.sample("1", *file_uris), updated_sample]):
        land(guid_responses=[b.samples(response_id, sample)])
        synced_df = stream_catalog_sync(spark, data_dir, out, keep_withdrawn=False)
    assert to_multiset(synced_df, "name", "reason") == {("rejected", "no_checksum"): 1}
    assert get_full_file_view(spark, data_dir, out) == [("theirs", 1, "ff", [])]
