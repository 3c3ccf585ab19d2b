"""Jobs that derive file formats, stable IDs and names from paths, and verify mirrored copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkeep.functions import paths
from cohortkeep.operators import checksums, naming, submissions
from cohortkeep.operators.manifest import attach_tissue_values
from cohortkeep.plans.inputs import Archive
from cohortkeep.settings import DEFAULTS, Settings
from cohortkeep.sources.pieces import list_files, plan_chunks, read_chunks
from cohortkeep.sources.scratch import materialize
from cohortkeep.sources.sinks import as_table
from cohortkeep.sources.tables import read_table
from cohortkeep.sources.versions import publish
from cohortkeep.terms import ASSOCIATED_FILE

_PATH_COLUMN = "file_remote_path"


def classify_file_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the basename, full extension and content type of every listed file."""
    files = Archive(spark, data_dir).listed_files().dropna(subset=_PATH_COLUMN)
    return files.select(
        "file_id",
        paths.basename(_PATH_COLUMN).alias("basename"),
        paths.full_extension(_PATH_COLUMN).alias("file_extension"),
        paths.content_type(_PATH_COLUMN).alias("content_type"),
    )


def stable_file_ids(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Generate a deterministic UUID and a short, URL-safe slug for every listed path."""
    return naming.stable_ids(
        Archive(spark, data_dir).uploaded_files(), settings.namespace
    )


def resolve_name_collisions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag research files whose names would collide in one directory, and assign unique names."""
    files = (
        Archive(spark, data_dir)
        .listed_files(ASSOCIATED_FILE)
        .dropna(subset=_PATH_COLUMN)
    )
    named_files = naming.with_unique_names(
        files, _PATH_COLUMN, ["file_id"], settings.namespace
    )
    return named_files.select(
        "file_id", "basename", "n_same_name", "is_duplicate", "file_name"
    )


def mirror_locations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Map every collection file to its copy in the consortium's bucket.

    Writes paths that are missing or are not S3 URIs to ``rejected_paths``.
    """
    files = submissions.with_mirror_location(
        Archive(spark, data_dir).collection_files(), settings
    )
    columns = ("collection_id", "file_id", "submission_id", _PATH_COLUMN)
    files = materialize(files.select(*columns, "location"))
    rejected = files.filter("location IS NULL").selectExpr(
        *columns, f"if({_PATH_COLUMN} IS NULL, 'no_path', 'not_s3_uri') AS reason"
    )
    publish(spark, output_dir, rejected_paths=as_table(rejected))
    return files


def _load_checksum_entries(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    objects = read_table(spark, data_dir, "stored_objects")
    return checksums.parse_checksum_entries(
        checksums.read_manifest_lines(objects, settings)
    )


def scan_checksum_manifests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Read the mirror's checksum manifests into one table of full paths, checksums and sizes.

    Writes lines that do not have three fields to ``rejected_lines``.

    Args:
        folder: Directory tree to read as the mirror bucket instead of the stored objects. Its
            manifests may be hidden files, and may be any size since tasks read them by byte range.
    """
    if folder:
        mirror_files = list_files(spark, folder, f"s3://{settings.mirror_bucket}")
        chunks = plan_chunks(
            checksums.filter_checksum_manifests(mirror_files, settings), quoted=False
        )
        lines = checksums.explode_manifest_lines(read_chunks(chunks))
    else:
        lines = checksums.read_manifest_lines(
            read_table(spark, data_dir, "stored_objects"), settings
        )
    publish(spark, output_dir, rejected_lines=as_table(checksums.rejected_lines(lines)))
    return checksums.parse_checksum_entries(lines)


def join_manifest_metadata(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich each checksum manifest entry with the sample metadata for its path."""
    archive = Archive(spark, data_dir, settings)
    files = attach_tissue_values(
        archive.sample_files(), archive.tissues(), "brain_region", "sex"
    )
    return checksums.annotate_entries(
        _load_checksum_entries(spark, data_dir, settings), files
    )


def mirror_verification(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Verify each research file's mirrored copy against the checksum manifests."""
    files = Archive(spark, data_dir).collection_files(ASSOCIATED_FILE)
    return checksums.verify_copies(
        submissions.with_mirror_location(files, settings),
        _load_checksum_entries(spark, data_dir, settings),
        settings,
    )


def mirror_orphans(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List orphaned copies in the mirror that match no collection file."""
    files = submissions.with_mirror_location(
        Archive(spark, data_dir).collection_files(), settings
    )
    return checksums.find_orphaned_copies(
        _load_checksum_entries(spark, data_dir, settings), files
    )
