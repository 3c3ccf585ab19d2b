"""Select, parse and validate the HTTP responses in the landing tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    expr,
    lit,
    schema_of_variant,
    try_variant_get,
    when,
)

from cohortkeep.functions.columns import prevent_inlining, exprs
from cohortkeep.functions.formats import parse_json_list, parse_whole_json
from cohortkeep.functions.text import as_integer
from cohortkeep.operators.membership import exceeds_bloom_capacity, select_one_per_key
from cohortkeep.operators.relational import first_per_key, filter_by_keys, skew_join
from cohortkeep.sources import schemas
from cohortkeep.sources.positions import can_fetch, fetch_by_position, with_positions
from cohortkeep.terms import RECORD_TYPES

SUCCESS_CONDITION = "http_status < 400"
FAILURE_CONDITION = "(http_status IS NULL OR http_status >= 400)"


@dataclass(frozen=True)
class Feed:
    """The request key and parsing rules for one type of response.

    Attributes:
        request: The key columns that identify a request.
        shape: The schema of the document, or of each item in it.
        parse: The function that parses a body with that schema.
        has_content: A SQL predicate that is true if ``document`` is not empty.
    """

    request: tuple[str, ...]
    shape: str
    parse: Callable[[str, str], Column] = parse_whole_json
    has_content: str = "true"


def build_guid_feed(*, elements: bool = True, links: bool = True) -> Feed:
    """Build the feed for GUID documents, optionally skipping the text of their elements or links."""
    return Feed(
        ("guid", "short_name", "page"),
        schemas.build_guid_document_schema(elements=elements, links=links),
        has_content="array_size(document.age) > 0",
    )


GUID_FEED = build_guid_feed()
GUID_SKELETON_FEED = build_guid_feed(elements=False, links=False)
SUMMARY_FEED = Feed(GUID_FEED.request, schemas.SUMMARY_DOCUMENT_SCHEMA)
SUBMISSION_FEED = Feed(
    ("endpoint", "request_key", "page"),
    schemas.SUBMISSION_OBJECT_SCHEMA,
    parse=parse_json_list,
    has_content="exists(document, object -> object IS NOT NULL)",
)
EXPERIMENT_FEED = Feed(("experiment_id",), schemas.EXPERIMENT_DOCUMENT_SCHEMA)


def get_current_responses(
    responses: DataFrame,
    feed: Feed,
    applied: DataFrame | None = None,
    *,
    in_place: bool = False,
) -> DataFrame:
    """Return the latest successful response for each request, whether or not its body is valid.

    Args:
        applied: Responses that were already applied. A request's response is returned only if it
            is newer than its applied one.
        in_place: Eagerly select responses using the other columns first, so that bodies are not
            shuffled. This pays off for a large Parquet table, where the body column can be pruned.
            Bodies are then filtered at the scan or, if there are too many for a Bloom filter,
            fetched by row position.
    """
    successful = responses.filter(SUCCESS_CONDITION)
    if in_place and exceeds_bloom_capacity(successful) and can_fetch(successful):
        current_positions = get_current_responses(
            with_positions(successful).drop("body"), feed, applied
        )
        return fetch_by_position(current_positions, responses.schema["body"]).select(
            responses.columns
        )
    newest_first = [desc("fetched_at"), desc("response_id")]
    current = first_per_key(successful, feed.request, newest_first)
    if applied is not None:
        watermarks = applied.selectExpr(
            *feed.request, "struct(fetched_at, response_id) AS _applied"
        )
        current = skew_join(current, watermarks, feed.request)
        current = current.filter(
            "_applied IS NULL OR struct(fetched_at, response_id) > _applied"
        )
    return (
        select_one_per_key(successful, "response_id", current)
        if in_place
        else current.drop("_applied")
    )


def parse_bodies(responses: DataFrame, feed: Feed) -> DataFrame:
    """Parse each body into ``document`` and add its ``defect``: malformed, empty or null.

    A malformed body yields a null document, even if it could be partially parsed.
    """
    parsed = responses.withColumn(
        "document", prevent_inlining(feed.parse("body", feed.shape))
    )
    return parsed.selectExpr(
        "*",
        f"""CASE WHEN document IS NULL THEN 'malformed'
                 WHEN ({feed.has_content}) IS NOT true THEN 'empty' END AS defect""",
    )


def get_current_documents(
    responses: DataFrame, feed: Feed, *, in_place: bool = False
) -> DataFrame:
    """Parse only the responses selected by ``get_current_responses``."""
    return parse_bodies(get_current_responses(responses, feed, in_place=in_place), feed)


def rejected_responses(
    responses: DataFrame,
    parsed: DataFrame,
    feed: Feed,
    defects: Sequence[str] = ("malformed",),
) -> DataFrame:
    """Return failed responses and parsed ones with any of the ``defects``, each with a ``reason``.

    Bodies are omitted and can be looked up in the landing table by ``response_id``.
    """
    columns = ("response_id", *feed.request, "fetched_at", "http_status")
    failed = responses.filter(FAILURE_CONDITION).selectExpr(
        *columns, "'failed' AS reason"
    )
    return failed.union(
        filter_by_keys(parsed, "defect", defects).select(*columns, "defect")
    ).distinct()


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return each distinct GUID response with its occurrence count and validation ``verdict``."""
    deduplicated = responses.groupBy(*responses.columns).agg(
        count("*").alias("n_landed")
    )
    verdict = expr(
        f"if({FAILURE_CONDITION}, 'failed', coalesce(defect, 'usable')) AS verdict"
    )
    return parse_bodies(deduplicated, GUID_SKELETON_FEED).select(
        *deduplicated.columns, verdict
    )


def with_is_current(responses: DataFrame, feed: Feed) -> DataFrame:
    """Add an ``is_current`` flag that marks the latest successful response for each request."""
    current = get_current_responses(responses, feed).selectExpr(
        "response_id", "true AS is_current"
    )
    return responses.join(current, "response_id", "left").fillna({"is_current": False})


def find_pending_requests(
    guids: DataFrame, responses: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the requests for the given distinct GUIDs that lack a well-formed current document.

    A record type that was never requested for a GUID is reported as pending at page 1.
    """
    attempts = responses.groupBy(*GUID_FEED.request).agg(
        *exprs(
            "count(DISTINCT response_id) AS n_attempts",
            "max(fetched_at) AS last_attempt_at",
        )
    )
    parse_status = documents.selectExpr(
        *GUID_FEED.request, "document IS NOT NULL AS well_formed"
    )
    expected_requests = guids.withColumn("short_name", explode(lit(list(RECORD_TYPES))))
    attempted_requests = attempts.join(parse_status, list(GUID_FEED.request), "left")
    return (
        skew_join(expected_requests, attempted_requests, ["guid", "short_name"])
        .filter("well_formed IS NOT true")
        .selectExpr(
            "guid",
            "short_name",
            "coalesce(page, 1) AS page",
            """CASE WHEN page IS NULL THEN 'never_requested'
                    WHEN well_formed IS NULL THEN 'failed'
                    ELSE 'malformed' END AS reason""",
            "coalesce(n_attempts, 0) AS n_attempts",
            "last_attempt_at",
        )
    )


def explode_summary_entries(documents: DataFrame) -> DataFrame:
    """Explode summaries to one row per data structure. Values of an unexpected type become null."""

    def extract_string(variant: str, path: str, *allowed_types: str) -> Column:
        value = try_variant_get(variant, path, "variant")
        return when(schema_of_variant(value).isin(*allowed_types), value.cast("string"))

    entries = documents.selectExpr(
        "response_id",
        "guid",
        "document.consent",
        "posexplode(try_cast(document.dataStructures AS array<variant>)) AS (entry_pos, entry)",
    )
    return entries.select(
        "response_id",
        "entry_pos",
        "guid",
        extract_string("entry", "$.shortName", "STRING").alias("structure_name"),
        as_integer(extract_string("entry", "$.rowCount", "STRING", "BIGINT")).alias(
            "row_count"
        ),
        extract_string("consent", "$.level", "STRING").alias("consent_level"),
    )
