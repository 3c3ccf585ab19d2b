"""Test each streaming query's output against hand-computed expected rows."""

from __future__ import annotations

from datetime import date

from cohortkeep.streaming import harvest, uploads
from cohortkeep.terms import DATA_FILE, SAMPLE, SUBJECT
from tests import builders as b
from tests.results import to_multiset, expected_multiset


def test_latest_successful_response_replaces_all_records_for_request(spark, land):
    land(
        guid_responses=[
            b.samples(1, b.sample("a"), b.sample("b")),
            b.subjects(2, b.make_subject("s")),
        ]
    )
    later_responses = [
        b.samples(3, b.sample("c", sample_id_original="S3"), at=3),
        b.samples(4, b.sample("older"), at=2),
        b.subjects(5, at=4, status=503),
    ]
    records_df = harvest.stream_current_records(
        spark, land(guid_responses=later_responses), files_per_batch=1
    )
    assert to_multiset(records_df) == expected_multiset(
        ("G1", SAMPLE, 1, 0, 0, 3, "100", "c", "G1", "600", "S3"),
        ("G1", SUBJECT, 1, 0, 0, 2, "100", "s", "G1", None, None),
    )


def test_hourly_health_metrics_deduplicate_responses(spark, land):
    failed = b.samples(2, status=None)
    truncated = b.make_response(3, "{", guid="G1", short_name=SAMPLE)
    responses = [
        b.samples(1),
        failed,
        failed,
        truncated,
        b.samples(4, at=1.04),
        b.samples(5, at=1.5),
    ]
    assert to_multiset(
        harvest.stream_response_health(spark, land(guid_responses=responses))
    ) == expected_multiset(
        (b.day(1), SAMPLE, 4, 1, 1, 0.5), (b.day(1.5), SAMPLE, 1, 0, 0, 0.0)
    )


def test_submission_status_orders_late_responses_by_event_time(spark, land):
    def make_status_response(day: int, status: str) -> dict:
        body = b.submission("10", status=status)
        return b.make_response(day, body, day, endpoint="submission", request_key="10")

    land(
        submission_responses=[
            make_status_response(1, "Uploading"),
            make_status_response(3, "Uploading"),
        ]
    )
    data = land(submission_responses=[make_status_response(2, "Upload Completed")])
    status_df = harvest.stream_submission_status(spark, data, files_per_batch=1)
    assert to_multiset(status_df) == expected_multiset(
        ("10", "Uploading", 3, 2, b.day(2))
    )


def test_registration_queue_keeps_latest_valid_manifest_line_per_name(spark, land):
    lines = [
        b.line(1, "a", "bb"),
        b.line(2, "a", "AA"),
        b.line(3, "a", None),
        b.line(4, "b", "bb"),
    ]
    land(
        catalog_entities=[b.make_entity(9, "x", "aa", 7)],
        catalog_handles=[b.make_file_handle(7, "aa")],
    )
    assert to_multiset(
        uploads.stream_registration_queue(spark, land(upload_manifest=lines))
    ) == {
        (2, "a", 2, b.day(2), "aa", "reuse", 7, 2): 1,
        (2, "b", 4, b.day(4), "bb", "create", None, 1): 1,
    }


def test_detects_basename_collision_across_distinct_paths(spark, land):
    land(
        submission_files=[b.listing(5, "x/a"), b.listing(6, "x/b"), b.listing(7, "x/c")]
    )
    later_files = [
        b.listing(2, "y/a"),
        b.listing(3, "x/b"),
        b.listing(4, "y/c", DATA_FILE),
    ]
    collisions_df = uploads.stream_name_collisions(
        spark, land(submission_files=later_files), files_per_batch=1
    )
    assert to_multiset(collisions_df) == expected_multiset(("a", 2, 2))


def test_upload_volume_is_aggregated_by_utc_day(spark, land):
    morning_file = b.listing(
        3, "c", created_date="2024-03-05T08:00:00.000-0500", size="?"
    )
    unmatched_file = b.listing(4, "d", submission_id="9")
    files = [
        b.listing(1, "a"),
        b.listing(1, "a"),
        b.listing(2, "b"),
        morning_file,
        unmatched_file,
    ]
    data = land(
        submission_files=files,
        submission_responses=b.make_submission_responses(b.submission("10")),
    )
    assert to_multiset(uploads.stream_upload_volume(spark, data)) == expected_multiset(
        ("1", date(2024, 3, 6), 2, 10), ("1", date(2024, 3, 5), 1, 0)
    )
