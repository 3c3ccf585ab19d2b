"""Column expressions that extract IDs from the URLs in a record's links."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    lit,
    lower,
    replace,
    sort_array,
    transform,
)

from cohortkeep.functions.columns import ColumnLike
from cohortkeep.functions.text import as_integer, extract_first_match
from cohortkeep.settings import Settings

# Link relations (`rel` values) that carry lineage.
COLLECTION_LINK = "collection"
EXPERIMENT_LINK = "experiment_id"
FILE_LINK = "data_file"


def extract_link_hrefs(links: ColumnLike, relation: str) -> Column:
    """Return the hrefs of links whose lowercased ``rel`` is ``relation``, or an empty array."""
    matching_links = F.filter(links, lambda link: lower(link["rel"]) == relation)
    return coalesce(matching_links["href"], array())


def query_id(href: Column) -> Column:
    """Parse the integer between a URL's first ``=`` and the next ``=`` or the end of the URL."""
    return as_integer(extract_first_match(href, r"\A[^=]*+=([^=]*+)", 1))


def extract_archive_folder(href: Column, settings: Settings) -> Column:
    """Extract the top-level folder of a file in an archive bucket, or null for any other link."""
    bucket_pattern = "|".join(map(re.escape, settings.standard_buckets))
    return extract_first_match(
        href, rf"(?s)\As3://(?!/)(?:{bucket_pattern})/(?=.)([^/]*+)", 1
    )


def submission_id(href: Column, settings: Settings) -> Column:
    """Parse the submission ID from the name of a file's top-level archive folder."""
    return as_integer(
        replace(extract_archive_folder(href, settings), lit("submission_"))
    )


def extract_linked_ids(
    links: ColumnLike, relation: str, parse_id: Callable[[Column], Column]
) -> Column:
    """Return the sorted, distinct IDs of links with the given relation, skipping invalid IDs."""
    ids = transform(extract_link_hrefs(links, relation), parse_id)
    return sort_array(array_except(ids, array(lit(None))))
