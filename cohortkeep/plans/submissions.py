"""Jobs that export submissions and their file listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from cohortkeep.functions.formats import parse_json_list
from cohortkeep.operators import responses, submissions
from cohortkeep.operators.relational import Keys, filter_by_keys, keys_to_dataframe
from cohortkeep.operators.responses import SUBMISSION_FEED
from cohortkeep.operators.submissions import LISTING_COLUMNS
from cohortkeep.plans.inputs import Archive, split_valid_and_rejected
from cohortkeep.sources.scratch import materialize, materialize_as_table
from cohortkeep.sources.sinks import text_writer, quoted_csv_writer, as_table
from cohortkeep.sources.tables import read_table
from cohortkeep.sources.versions import publish
from cohortkeep.terms import FILE_COMPLETE, SUBMISSION_COMPLETED


def _landed(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return filter_by_keys(
        read_table(spark, data_dir, "submission_responses"), "endpoint", endpoint
    )


def collection_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    collection_ids: Keys = None,
    status: str | None = SUBMISSION_COMPLETED,
) -> DataFrame:
    """List the collections' submissions, and write them to ``submissions`` as CSV.

    Failed and malformed responses are written to ``rejected_responses``.

    Args:
        status: The submission status to filter by. None includes all statuses.
    """
    documents, rejected_writer = split_valid_and_rejected(
        _landed(spark, data_dir, "collection"), SUBMISSION_FEED
    )
    filtered = filter_by_keys(
        submissions.flatten_submissions(documents), "submission_status", status
    )
    result = filter_by_keys(filtered, "collection_id", collection_ids).select(
        "collection_id",
        "collection_title",
        "submission_id",
        "submission_status",
        "dataset_title",
    )
    publish(
        spark,
        output_dir,
        submissions=quoted_csv_writer(result),
        rejected_responses=rejected_writer,
    )
    return result


def submission_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    submission_ids: Sequence[str] | None = None,
    as_json: bool = False,
) -> DataFrame:
    """Export every submission that could be retrieved by its ID, regardless of status.

    Writes ``submissions``, and ``unretrieved`` with the reason for each missing submission.

    Args:
        as_json: Write the full objects as JSON lines instead of writing the result as CSV.
    """
    raw_responses = filter_by_keys(
        _landed(spark, data_dir, "submission"), "request_key", submission_ids
    )
    parsed = responses.get_current_documents(raw_responses, SUBMISSION_FEED)
    documents = materialize(parsed if as_json else parsed.drop("body"))
    details = submissions.flatten_submissions(documents).select(
        "submission_id",
        "collection_id",
        "collection_title",
        "submission_status",
        "dataset_title",
        "created_at",
        "modified_at",
    )
    writer = quoted_csv_writer(details)
    if as_json:
        json_objects = explode(parse_json_list("body", "string"))
        writer = text_writer(
            documents.filter("document IS NOT NULL").select(json_objects).dropna()
        )
    requested_ids = keys_to_dataframe(spark, "submission_id", submission_ids)
    unretrieved = submissions.find_unretrieved_submissions(
        raw_responses, documents, requested_ids
    )
    publish(spark, output_dir, submissions=writer, unretrieved=as_table(unretrieved))
    return details


def submission_file_listing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    submission_ids: Keys = None,
    status: str | None = FILE_COMPLETE,
) -> DataFrame:
    """List the submissions' files, and write them to ``files`` as CSV.

    Args:
        status: The file status to filter by. None includes all statuses.
    """
    raw_files = read_table(spark, data_dir, "submission_files")
    raw_files = filter_by_keys(raw_files, "submission_id", submission_ids)
    files = materialize(
        submissions.listed_files(raw_files, status=status).select(*LISTING_COLUMNS)
    )
    publish(spark, output_dir, files=quoted_csv_writer(files))
    return files


def collection_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    collection_ids: Keys = None,
) -> DataFrame:
    """List all files of each collection's completed, retrievable submissions.

    Writes ``files`` as CSV, and completed submissions that were not retrieved as ``unretrieved``.
    """
    archive = Archive(spark, data_dir)
    completed = materialize(archive.completed_submissions(collection_ids))
    loaded = submissions.loaded_submissions(completed)
    files = submissions.join_collections(archive.listed_files(), loaded)
    files = materialize(files.select("collection_id", *LISTING_COLUMNS))
    unretrieved = completed.filter("NOT retrieved").drop("retrieved")
    publish(
        spark,
        output_dir,
        files=quoted_csv_writer(files),
        unretrieved=as_table(unretrieved),
    )
    return files


def scan_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    submission_ids: Keys = None,
) -> DataFrame:
    """Classify listed files by role, and attach content to the metadata files.

    Writes ``files`` with their content, partitioned by role. Content that no file needs is filtered
    out at read time.

    Args:
        submission_ids: Include only the files of these submissions.
    """
    archive = Archive(spark, data_dir)
    listed_files = archive.listed_files(submission_ids=submission_ids)
    files = submissions.with_content(
        materialize_as_table(submissions.with_role(listed_files)),
        archive.table("stored_objects"),
    ).selectExpr(
        "*", "bigint(octet_length(content)) content_bytes", "md5(content) content_md5"
    )
    version = publish(spark, output_dir, files=as_table(files, "role"))
    published_files = spark.read.schema(files.schema).parquet(version.path("files"))
    return published_files.select(
        "file_id",
        "submission_id",
        "role",
        "content_state",
        "content_bytes",
        "content_md5",
    )
