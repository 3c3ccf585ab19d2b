"""Detect changes in the archive between consecutive fetches of a document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lower, max_by

from cohortkeep.functions.columns import exprs
from cohortkeep.operators.hot_keys import with_previous_value
from cohortkeep.operators.records import explode_documents
from cohortkeep.operators.relational import skew_join
from cohortkeep.operators.responses import (
    GUID_FEED,
    SUBMISSION_FEED,
    SUCCESS_CONDITION,
    build_guid_feed,
    parse_bodies,
    with_is_current,
)
from cohortkeep.operators.submissions import flatten_submissions
from cohortkeep.sources.scratch import materialize
from cohortkeep.terms import SUBMISSION_COMPLETED

_CHANGES_SQL = """inline(CASE
    WHEN before IS NULL OR after IS NULL THEN array(struct(
        '' AS element_name, string(NULL) AS old_value, string(NULL) AS new_value))
    ELSE filter(
        map_values(map_zip_with(before, after, (name, old, new) ->
            struct(name AS element_name, old AS old_value, new AS new_value))),
        change -> change.old_value IS DISTINCT FROM change.new_value)
    END)"""


def get_refetched_documents(responses: DataFrame) -> DataFrame:
    """Return the well-formed documents of requests with more than one successful response."""
    successful = responses.filter(SUCCESS_CONDITION)
    refetched = (
        successful.groupBy(*GUID_FEED.request)
        .agg(expr("min(response_id) != max(response_id) AS refetched"))
        .filter("refetched")
    )
    versions = skew_join(successful, refetched, GUID_FEED.request, "left_semi")
    documents = parse_bodies(
        versions.dropDuplicates(["response_id"]), build_guid_feed(links=False)
    )
    return documents.filter("document IS NOT NULL").drop("body")


def diff_record_versions(responses: DataFrame) -> DataFrame:
    """Return one row per added or removed record, and per changed element of an existing record."""
    documents = materialize(get_refetched_documents(responses))
    version_pairs = with_previous_value(
        documents.drop("document"), GUID_FEED.request, "response_id", "previous_id"
    ).filter("previous_id IS NOT NULL")
    pair_members = version_pairs.selectExpr(
        "struct(response_id, guid, short_name, fetched_at) AS later",
        "explode(array(previous_id, response_id)) AS response_id",
    )
    records = explode_documents(documents).selectExpr(
        "response_id", "record_id", "elements", "struct(age_pos, row_pos) AS position"
    )
    last_sql = (
        "max_by(elements, position) FILTER (WHERE response_id {} later.response_id)"
    )
    return (
        records.join(pair_members, "response_id")
        .groupBy("later", "record_id")
        .agg(
            *exprs(
                f"{last_sql.format('!=')} AS before", f"{last_sql.format('=')} AS after"
            )
        )
        .filter("record_id IS NOT NULL")
        .selectExpr(
            "later.*",
            "record_id",
            """CASE WHEN before IS NULL THEN 'added'
                    WHEN after IS NULL THEN 'removed'
                    ELSE 'changed' END AS change_type""",
            _CHANGES_SQL,
        )
    )


def find_withdrawn_content(responses: DataFrame) -> DataFrame:
    """Return the checksums that no longer appear in any record, with when each was last seen.

    A malformed response is not a withdrawal, so each request's latest well-formed response is
    treated as current.
    """
    successful = responses.filter(SUCCESS_CONDITION).dropDuplicates(["response_id"])
    documents = parse_bodies(successful, build_guid_feed(links=False)).filter(
        "document IS NOT NULL"
    )
    checksums = materialize(
        explode_documents(documents, outer=True).selectExpr(
            *successful.drop("body").columns,
            "map_values(stored_files).md5sum AS checksums",
        )
    )
    return (
        with_is_current(checksums, GUID_FEED)
        .selectExpr("fetched_at", "is_current", "explode(checksums) AS md5")
        .groupBy(lower("md5").alias("md5"))
        .agg(*exprs("max(fetched_at) AS last_seen_at", "any(is_current) AS is_current"))
        .filter("NOT is_current")
        .drop("is_current")
    )


def extract_status_observations(responses: DataFrame) -> DataFrame:
    """Return each submission's ``status`` in every successful response, current or not."""
    return (
        flatten_submissions(
            parse_bodies(responses.filter(SUCCESS_CONDITION), SUBMISSION_FEED)
        )
        .dropna(subset=["submission_id", "submission_status"])
        .groupBy("submission_id", "response_id", "fetched_at")
        .agg(max_by("submission_status", "object_pos").alias("status"))
    )


def summarize_status_history(observations: DataFrame) -> DataFrame:
    """Aggregate status observations into one summary row per submission."""
    return (
        with_previous_value(
            observations, ["submission_id"], "status", "previous_status"
        )
        .groupBy("submission_id")
        .agg(
            *exprs(
                "max_by(status, struct(fetched_at, response_id)) AS latest_status",
                "count(*) AS n_sightings",
                "count_if(status != previous_status) AS n_changes",
                f"min(if(status = '{SUBMISSION_COMPLETED}', fetched_at, NULL)) first_completed_at",
            )
        )
    )
