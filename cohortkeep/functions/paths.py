"""Column expressions that parse object paths, infer content types and build mirror URIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    isnotnull,
    lit,
    regexp_extract,
    replace,
    split,
    substring_index,
    when,
)

from cohortkeep.functions.columns import ColumnLike, as_column
from cohortkeep.functions.text import extract_first_match, lookup_term
from cohortkeep.settings import Settings

# Content types by final file extension, and the fallback for all other files.
CONTENT_TYPES = {".gz": "application/x-gzip", ".zip": "application/zip"}
DEFAULT_CONTENT_TYPE = "application/octet-stream"

_S3_BUCKET = r"(?s)\As3://([^/]++)/."
_S3_KEY = r"(?s)\As3://[^/]++/(.++)"
_FILE_EXTENSION = r"(?s)\A\.*+.+(\.[^.]*+)\z"


def s3_bucket(uri: ColumnLike) -> Column:
    """Extract the bucket from ``s3://bucket/key``, or null if the URI has another format."""
    return extract_first_match(uri, _S3_BUCKET, 1)


def s3_key(uri: ColumnLike) -> Column:
    """Extract the full key from ``s3://bucket/key``, or null if the URI has another format."""
    return extract_first_match(uri, _S3_KEY, 1)


def basename(path: ColumnLike) -> Column:
    """Return the part after the last slash, or the whole path if it has no slash."""
    return substring_index(path, "/", -1)


def full_extension(path: ColumnLike) -> Column:
    """Return everything after the basename's first dot (e.g. ``fastq.gz``), or null if no dot."""
    return get(split(basename(path), r"\.", 2), 1)


def content_type(path: ColumnLike) -> Column:
    """Infer the content type from the final extension. Leading dots do not start an extension."""
    extension = regexp_extract(basename(path), _FILE_EXTENSION, 1)
    return coalesce(lookup_term(extension, CONTENT_TYPES), lit(DEFAULT_CONTENT_TYPE))


def build_mirror_uri(
    uri: ColumnLike,
    collection_id: ColumnLike,
    submission_id: ColumnLike,
    settings: Settings,
) -> Column:
    """Build the URI that the consortium uses to access a file.

    Files in the archive's buckets map to their collection's folder in the mirror bucket, with the
    shared upload folder namespaced by submission. Files in other buckets keep their original URI.
    Paths that are not S3 URIs return null.
    """
    submission_folder = concat(
        lit("submission_"), submission_id, lit(f"/{settings.shared_upload_folder}")
    )
    mirror_uri = concat(
        lit(f"s3://{settings.mirror_bucket}/collection_"),
        collection_id,
        lit("/"),
        replace(s3_key(uri), lit(settings.shared_upload_folder), submission_folder),
    )
    bucket = s3_bucket(uri)
    return when(bucket.isin(*settings.standard_buckets), mirror_uri).when(
        isnotnull(bucket), as_column(uri)
    )
