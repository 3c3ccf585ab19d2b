"""Find replacement handles for file versions whose handle is missing or incorrect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, lower

from cohortkeep.functions.paths import basename, content_type, s3_bucket, s3_key
from cohortkeep.functions.text import null_if_missing
from cohortkeep.operators.hot_keys import with_surrogate_id
from cohortkeep.operators.registration import HANDLE_TYPE
from cohortkeep.operators.relational import skew_join
from cohortkeep.settings import Settings


def plan_repairs(
    broken_versions: DataFrame,
    handles: DataFrame,
    mirror_files: DataFrame,
    max_handle_id: int,
) -> DataFrame:
    """Add an ``action``, a new ``handle_id`` and the ``old_handle_id`` to each broken version.

    The version's own checksum is the source of truth. The lowest handle ID with that checksum is
    reused. If there is none, one new handle per checksum points to the ``location`` of the first
    match in ``mirror_files``, preferring files with a known ``size``.
    """
    broken_versions = broken_versions.select("*", _normalize_checksum("md5"))
    existing_handles = handles.groupBy(_normalize_checksum("content_md5")).agg(
        F.min("handle_id").alias("reused")
    )
    mirror_copies = mirror_files.groupBy(_normalize_checksum("md5")).agg(
        expr("min(struct(size IS NULL, filename, size)) AS copy")
    )
    checksums = with_surrogate_id(
        broken_versions.select("checksum").dropna().distinct(), ["checksum"], "serial"
    )
    sources = checksums.join(existing_handles, "checksum", "left").join(
        mirror_copies, "checksum", "left"
    )
    return skew_join(broken_versions, sources, ["checksum"]).selectExpr(
        "* EXCEPT (handle_id, checksum, serial, reused, copy)",
        "handle_id AS old_handle_id",
        """CASE WHEN reused IS NOT NULL THEN 'reuse'
                WHEN copy IS NOT NULL THEN 'create'
                ELSE 'unrepairable' END AS action""",
        f"coalesce(reused, if(action = 'create', serial + {max_handle_id}, handle_id)) handle_id",
        "if(action = 'create', copy.filename, NULL) AS location",
        "if(action = 'create', copy.size, NULL) AS size",
    )


def build_repair_handles(repairs: DataFrame, settings: Settings) -> DataFrame:
    """Build the distinct new handles for repairs whose action is ``create``."""
    new_handles = repairs.filter("action = 'create'").select(
        "handle_id",
        lit(HANDLE_TYPE).alias("concrete_type"),
        basename("location").alias("file_name"),
        col("size").alias("content_size"),
        content_type("location").alias("content_type"),
        lower("md5").alias("content_md5"),
        s3_bucket("location").alias("bucket_name"),
        s3_key("location").alias("object_key"),
        lit(settings.storage_location_id).alias("storage_location_id"),
    )
    return new_handles.distinct()


def _normalize_checksum(column: str) -> Column:
    return lower(null_if_missing(column)).alias("checksum")
