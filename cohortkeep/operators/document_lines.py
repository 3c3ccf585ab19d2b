"""Convert GUID documents to and from JSON Lines. Raw bodies are embedded to avoid data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, regexp_replace, struct, to_json

from cohortkeep.functions.formats import to_single_line_json
from cohortkeep.operators.responses import GUID_SKELETON_FEED, parse_bodies

_REQUEST_COLUMNS = GUID_SKELETON_FEED.request
# Delimits a line's request fields from its document. Safe to split on, because its unescaped
# quotes cannot occur inside a JSON string.
_DOCUMENT_KEY = ',"document":'


def to_json_lines(responses: DataFrame) -> DataFrame:
    """Serialize each well-formed response as a line of request fields plus a ``document`` body."""
    prefix = regexp_replace(to_json(struct(*_REQUEST_COLUMNS)), r"\}\z", _DOCUMENT_KEY)
    return responses.select(
        concat(prefix, to_single_line_json("body"), lit("}")).alias("value")
    )


def from_json_lines(lines: DataFrame) -> DataFrame:
    """Parse the output of ``to_json_lines`` back into request columns and ``body``."""
    return (
        lines.selectExpr(f"split(value, '{_DOCUMENT_KEY}', 2) AS parts")
        .selectExpr(
            "from_json(parts[0] || '}', 'guid string, short_name string, page bigint') AS request",
            "left(parts[1], length(parts[1]) - 1) AS body",
        )
        .select("request.*", "body")
    )


def with_document_counts(responses: DataFrame) -> DataFrame:
    """Return each request and body with its current GUID and age block, record and element counts."""
    element_count_sql = (
        "aggregate(records, 0L, (n, r) -> n + coalesce(array_size(r.dataElement), 0))"
    )
    return (
        parse_bodies(responses, GUID_SKELETON_FEED)
        .selectExpr(
            "*", "flatten(array_compact(document.age.dataStructureRow)) AS records"
        )
        .selectExpr(
            *_REQUEST_COLUMNS,
            "document.currentGUID AS current_guid",
            "bigint(coalesce(array_size(document.age), 0)) AS n_ages",
            "bigint(coalesce(array_size(records), 0)) AS n_records",
            f"coalesce({element_count_sql}, 0) AS n_elements",
            "body",
        )
    )
