"""Parse and verify checksum manifests, which list the name, MD5 and size of mirrored files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode_outer, regexp_extract_all

from cohortkeep.functions.columns import exprs
from cohortkeep.functions.paths import s3_bucket, s3_key
from cohortkeep.functions.text import as_integer, utf8_text
from cohortkeep.operators.hot_keys import join_in_blocks, spread
from cohortkeep.operators.relational import skew_join
from cohortkeep.settings import Settings
from cohortkeep.sources.scratch import materialize

# An object is a checksum manifest if this substring appears anywhere in its key.
MANIFEST_MARKER = ".manifest"
LINES_PER_CHUNK = 5000
_METADATA_COLUMNS = (
    "file_format",
    "datasetid",
    "genomics_sample03_id",
    "subjectkey",
    "sample_id_original",
    "brain_region",
    "sex",
)


def filter_checksum_manifests(objects: DataFrame, settings: Settings) -> DataFrame:
    """Keep the objects or listed files whose ``uri`` is a checksum manifest in the mirror bucket."""
    mirror_objects = objects.filter(s3_bucket("uri") == settings.mirror_bucket)
    return mirror_objects.filter(s3_key("uri").contains(MANIFEST_MARKER))


def read_manifest_lines(objects: DataFrame, settings: Settings) -> DataFrame:
    """Apply ``explode_manifest_lines`` to the readable manifests among the stored objects.

    Large manifests are split into chunks so that multiple tasks can process them in parallel.
    """
    chunk_pattern = lit(rf"(?!\z)(?:[^\n]*+\n?+){{1,{LINES_PER_CHUNK}}}+")
    exploded_chunks = posexplode_outer(
        regexp_extract_all(utf8_text("content"), chunk_pattern, 0)
    )
    chunks = filter_checksum_manifests(objects, settings).select(
        "uri", exploded_chunks.alias("index", "text")
    )
    line_offset = col("index").cast("bigint") * LINES_PER_CHUNK
    return explode_manifest_lines(
        spread(chunks.select("uri", line_offset.alias("records_before"), "text"))
    )


def explode_manifest_lines(chunks: DataFrame) -> DataFrame:
    """Explode manifest chunks into non-empty lines with line numbers and tab-separated fields."""
    return (
        chunks.selectExpr("*", r"regexp_extract(uri, r'(?s)\A.*/', 0) AS folder")
        .selectExpr("*", r"posexplode(split(text, '\r?\n')) AS (index, line)")
        .filter("line != ''")
        .selectExpr(
            "uri AS manifest_uri",
            "folder",
            "records_before + index + 1 AS line_no",
            "line",
            r"split(line, '\t') AS fields",
        )
    )


def parse_checksum_entries(lines: DataFrame) -> DataFrame:
    """Parse three-field lines, resolving each file name against its manifest's folder."""
    return (
        lines.filter("size(fields) = 3")
        .selectExpr(
            "manifest_uri",
            "line_no",
            "folder || fields[0] AS filename",
            "nullif(get(fields, 1), '') AS md5",
            "get(fields, 2) AS size",
        )
        .withColumn("size", as_integer("size"))
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that do not have exactly three fields, with a rejection ``reason``."""
    return lines.filter("size(fields) != 3").selectExpr(
        "manifest_uri",
        "line_no",
        "line",
        "if(size(fields) < 3, 'too_few_fields', 'too_many_fields') AS reason",
    )


def annotate_entries(entries: DataFrame, metadata: DataFrame) -> DataFrame:
    """Left-join manifest entries (suffix ``_x``) to file metadata (suffix ``_y``) on path.

    Both sides are deduplicated first, so repeated listings of a path do not fan out the join.
    """
    distinct_entries = entries.selectExpr(
        "filename", "md5 AS md5_x", "size AS size_x"
    ).distinct()
    file_metadata = metadata.selectExpr(
        "data_file AS filename",
        "data_file",
        "md5 AS md5_y",
        "size AS size_y",
        *_METADATA_COLUMNS,
    )
    return join_in_blocks(
        distinct_entries, materialize(file_metadata.distinct()), ["filename"], "left"
    )


def verify_copies(
    files: DataFrame, entries: DataFrame, settings: Settings
) -> DataFrame:
    """Check each mirrored file's MD5 and size against the manifest entries for its ``location``."""
    entry_stats = entries.groupBy(col("filename").alias("location")).agg(
        *exprs(
            "count(*) AS n_lines",
            "min(lower(md5)) AS least_md5",
            "max(lower(md5)) AS greatest_md5",
            "min(size) AS least_size",
            "max(size) AS greatest_size",
        )
    )
    mirrored_files = files.filter(s3_bucket("location") == settings.mirror_bucket)
    return skew_join(mirrored_files, entry_stats, ["location"]).selectExpr(
        "collection_id",
        "file_id",
        "location",
        "coalesce(n_lines, 0) AS n_lines",
        """CASE
            WHEN n_lines IS NULL THEN 'absent'
            WHEN least_md5 != lower(md5sum) OR greatest_md5 != lower(md5sum) THEN 'md5_differs'
            WHEN least_size != size OR greatest_size != size THEN 'size_differs'
            WHEN least_md5 = lower(md5sum) THEN 'verified'
            ELSE 'unverifiable' END AS verdict""",
    )


def find_orphaned_copies(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Find paths listed in the manifests that do not match any file's ``location``."""
    copies = entries.groupBy(col("filename").alias("location")).agg(
        *exprs(
            "min(manifest_uri) AS manifest_uri",
            "count(*) AS n_lines",
            "max(size) AS size",
        )
    )
    return copies.join(files.select("location").distinct(), "location", "left_anti")
