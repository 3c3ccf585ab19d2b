"""Jobs on raw GUID responses: validation, export, change history and refetching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortkeep.operators import document_lines, responses
from cohortkeep.operators.history import diff_record_versions
from cohortkeep.operators.relational import Keys, exclude_keys, filter_by_keys
from cohortkeep.operators.responses import GUID_FEED, GUID_SKELETON_FEED, SUMMARY_FEED
from cohortkeep.plans.inputs import Archive
from cohortkeep.sources.scratch import materialize
from cohortkeep.sources.sinks import text_writer, as_table
from cohortkeep.sources.versions import publish, raise_if_rejected
from cohortkeep.terms import SAMPLE, SUBJECT, SUMMARY


def scan_guid_data(
    spark: SparkSession,
    data_dir: str,
    *,
    guids: Keys = None,
    record_types: Sequence[str] = (),
) -> DataFrame:
    """Return the current response to each donor record request, with its raw body."""
    raw_responses = Archive(spark, data_dir).guid_responses(*record_types, guids=guids)
    return responses.get_current_responses(raw_responses, GUID_FEED, in_place=True)


def filter_usable_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Classify every raw record response as failed, malformed, empty or usable.

    Writes ``usable``, partitioned by record type, and ``rejected`` with reasons and bodies.

    Args:
        strict: Raise an error before writing any output if any response is unusable.
    """
    validated = materialize(
        responses.validate_responses(Archive(spark, data_dir).guid_responses())
    )
    rejected = validated.filter("verdict != 'usable'").withColumnRenamed(
        "verdict", "reason"
    )
    if strict:
        raise_if_rejected(rejected.drop("body"))
    usable = validated.filter("verdict = 'usable'").drop("verdict")
    publish(
        spark,
        output_dir,
        usable=as_table(usable, "short_name"),
        rejected=as_table(rejected),
    )
    return responses.with_is_current(validated, GUID_FEED).select(
        "response_id", *GUID_FEED.request, "verdict", "is_current", "n_landed"
    )


def export_guid_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    guids: Keys = None,
    record_types: Sequence[str] = (SAMPLE, SUBJECT),
) -> DataFrame:
    """Losslessly export the current documents of the given record types as JSON Lines.

    Each line of ``documents`` contains the request and, under ``document``, the raw response body.
    The result is read back from those files.
    """
    archive = Archive(spark, data_dir)
    raw_responses = archive.guid_responses(*record_types, guids=guids)
    current = materialize(
        archive.documents(raw_responses, GUID_SKELETON_FEED).drop("document")
    )
    version = publish(
        spark,
        output_dir,
        documents=text_writer(
            document_lines.to_json_lines(exclude_keys(current, "defect", "malformed"))
        ),
        rejected_responses=as_table(
            responses.rejected_responses(raw_responses, current, GUID_FEED)
        ),
    )
    exported = document_lines.from_json_lines(
        spark.read.text(version.path("documents"))
    )
    return document_lines.with_document_counts(exported).withColumnRenamed(
        "body", "document"
    )


def scan_guid_summary(
    spark: SparkSession, data_dir: str, *, guids: Keys = None
) -> DataFrame:
    """List the data structures that the archive reports for each GUID."""
    archive = Archive(spark, data_dir)
    raw_responses = filter_by_keys(
        archive.table("guid_responses"), "short_name", SUMMARY
    )
    documents = archive.documents(
        filter_by_keys(raw_responses, "guid", guids), SUMMARY_FEED
    )
    return responses.explode_summary_entries(documents)


def record_change_log(
    spark: SparkSession, data_dir: str, *, guids: Keys = None
) -> DataFrame:
    """List the records that were added, withdrawn or corrected between fetches of a document."""
    return diff_record_versions(
        Archive(spark, data_dir).guid_responses(guids=guids)
    ).select(
        "response_id",
        "record_id",
        "element_name",
        "guid",
        "short_name",
        "fetched_at",
        "change_type",
        "old_value",
        "new_value",
    )


def refetch_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    collection_ids: Keys = None,
) -> DataFrame:
    """List the pending requests for the next ingestion run and write them to ``queue``."""
    archive = Archive(spark, data_dir)
    guids = archive.collection_guids(collection_ids).select("guid").distinct()
    queue = responses.find_pending_requests(
        guids, archive.guid_responses(), archive.outlines()
    )
    queue = materialize(queue)
    publish(spark, output_dir, queue=as_table(queue))
    return queue
