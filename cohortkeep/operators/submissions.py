"""Transformations for collections, their submissions and submission file listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, is_valid_utf8, lit, when

from cohortkeep.functions.paths import build_mirror_uri
from cohortkeep.functions.text import as_instant, as_integer, lookup_term
from cohortkeep.operators.membership import bloom_might_contain, exceeds_bloom_capacity
from cohortkeep.operators.relational import filter_by_keys, skew_join
from cohortkeep.settings import Settings
from cohortkeep.sources.positions import can_fetch, fetch_by_position, with_positions
from cohortkeep.terms import FILE_COMPLETE, FILE_ROLES, SUBMISSION_COMPLETED

LISTING_COLUMNS = (
    "file_id",
    "submission_id",
    "file_type",
    "file_remote_path",
    "status",
    "md5sum",
    "size",
    "created_date",
    "modified_date",
)
# Research data files and their packages are large, and no job needs their content.
_ROLES_WITHOUT_CONTENT = ("associated", "package")


def flatten_submissions(documents: DataFrame) -> DataFrame:
    """Flatten documents from either endpoint into one row per submission object."""
    return (
        documents.selectExpr("*", "posexplode(document) AS (object_pos, object)")
        .filter("object IS NOT NULL")
        .selectExpr(
            "response_id",
            "endpoint",
            "fetched_at",
            "object_pos",
            "object.collection.id AS collection_id",
            "object.collection.title AS collection_title",
            "object.submission_id",
            "object.submission_status",
            "object.dataset_title",
            "object.dataset_created_date AS created_at",
            "object.dataset_modified_date AS modified_at",
        )
        .withColumns({name: as_instant(name) for name in ("created_at", "modified_at")})
    )


def find_unretrieved_submissions(
    responses: DataFrame, documents: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return requested or ``expected`` submissions with no valid current document, and why."""
    steps = responses.selectExpr(
        "request_key AS submission_id", "1 AS step", "'failed' AS reason"
    )
    steps = steps.union(
        documents.selectExpr("request_key", "2", "coalesce(defect, 'retrieved')")
    )
    if expected is not None:
        steps = steps.union(
            expected.selectExpr("submission_id", "0", "'never_requested'")
        )
    last_step_reason = expr("max(struct(step, reason)).reason AS reason")
    return (
        steps.groupBy("submission_id")
        .agg(last_step_reason)
        .filter("reason != 'retrieved'")
    )


def completed_submissions(objects: DataFrame) -> DataFrame:
    """Return each collection's completed submissions, flagging those ``retrieved`` by ID."""
    is_completed = (
        f"endpoint = 'collection' AND submission_status = '{SUBMISSION_COMPLETED}'"
    )
    return (
        objects.filter("submission_id IS NOT NULL")
        .selectExpr(
            f"if({is_completed}, collection_id, NULL) AS collection_id",
            "submission_id",
            "endpoint = 'submission' AS retrieved",
        )
        .distinct()
        .withColumn(
            "retrieved", expr("any(retrieved) OVER (PARTITION BY submission_id)")
        )
        .filter("collection_id IS NOT NULL")
    )


def loaded_submissions(completed: DataFrame) -> DataFrame:
    """Return completed submissions that were retrieved. Only their files belong to a collection."""
    return completed.filter("retrieved").select("collection_id", "submission_id")


def uploaded_files(
    files: DataFrame, file_type: str | None = None, status: str | None = FILE_COMPLETE
) -> DataFrame:
    """Filter the file listing by status and optional file type, and cast ``size`` to an integer.

    Rows ingested more than once are not deduplicated, which suits callers that aggregate anyway.
    """
    filtered = filter_by_keys(
        filter_by_keys(files, "status", status), "file_type", file_type
    )
    return filtered.withColumn("size", as_integer("size"))


def listed_files(
    files: DataFrame, file_type: str | None = None, status: str | None = FILE_COMPLETE
) -> DataFrame:
    """Return the uploaded files, deduplicated by ``file_id``."""
    return uploaded_files(files, file_type, status).dropDuplicates(["file_id"])


def join_collections(df: DataFrame, submissions: DataFrame) -> DataFrame:
    """Inner join to the loaded submissions, repeating each row per matching ``collection_id``."""
    return skew_join(df, submissions, ["submission_id"], "inner")


def with_mirror_location(files: DataFrame, settings: Settings) -> DataFrame:
    """Add each collection file's URI in the consortium mirror as ``location``."""
    location = build_mirror_uri(
        "file_remote_path", "collection_id", "submission_id", settings
    )
    return files.withColumn("location", location)


def with_role(files: DataFrame) -> DataFrame:
    """Add each file's ``role`` in its submission, and drop files of an unknown type."""
    known_files = filter_by_keys(files, "file_type", list(FILE_ROLES))
    return known_files.withColumn("role", lookup_term("file_type", FILE_ROLES))


def join_object_content(
    files: DataFrame, objects: DataFrame, condition: Column | bool = True
) -> DataFrame:
    """Left join object ``content`` onto the files of a stored table that match ``condition``.

    A Bloom filter drops unreferenced objects at the scan. If the files exceed its capacity, they
    are joined to the objects' row positions instead, so no content is shuffled at all.
    """
    files = files.withColumn("_wanted", lit(condition))
    uris = files.filter("_wanted").selectExpr("file_remote_path AS uri")

    def join_to_files(right: DataFrame) -> DataFrame:
        right = right.selectExpr(
            "uri AS file_remote_path", "true AS _wanted", "* EXCEPT (uri)"
        )
        return skew_join(files, right, ["file_remote_path", "_wanted"]).drop("_wanted")

    if exceeds_bloom_capacity(uris) and can_fetch(objects):
        return fetch_by_position(
            join_to_files(with_positions(objects.select("uri"))),
            objects.schema["content"],
        )
    return join_to_files(
        objects.filter(bloom_might_contain(uris)).select("uri", "content")
    )


def with_content(files: DataFrame, objects: DataFrame) -> DataFrame:
    """Add the downloaded ``content`` of the files whose role needs it, and a ``content_state``."""
    needs_content = ~col("role").isin(*_ROLES_WITHOUT_CONTENT)
    content = col("content")
    state = (
        when(~needs_content, "skipped")
        .when(content.isNull(), "absent")
        .when(is_valid_utf8(content.cast("string")), "text")
        .otherwise("binary")
    )
    return join_object_content(files, objects, needs_content).withColumn(
        "content_state", state
    )
