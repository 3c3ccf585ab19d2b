"""Inventory jobs that report on the archive's storage usage, duplicate content and donors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkeep.operators import inventory, similarity
from cohortkeep.operators.manifest import attach_experiments
from cohortkeep.operators.relational import Keys, filter_by_keys
from cohortkeep.plans.inputs import Archive
from cohortkeep.settings import DEFAULTS, Settings
from cohortkeep.sources.sinks import as_table
from cohortkeep.sources.versions import publish, get_published_path
from cohortkeep.terms import ASSOCIATED_FILE


def storage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up file counts and bytes by collection, submission and file type, with a grand total."""
    return inventory.rollup_storage(Archive(spark, data_dir).collection_files())


def duplicate_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find content stored under multiple paths and the bytes that deduplication would reclaim."""
    return inventory.find_duplicate_content(
        Archive(spark, data_dir).uploaded_files(ASSOCIATED_FILE)
    )


def collection_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the donors shared by each pair of collections."""
    donors = Archive(spark, data_dir).collection_guids().toDF("set_id", "member")
    return similarity.compute_pairwise_intersections(donors).withColumnsRenamed(
        {"set_a": "collection_a", "set_b": "collection_b"}
    )


def similar_submissions(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Find all pairs of submissions that upload largely the same content.

    Args:
        threshold: Minimum Jaccard similarity between the submissions' checksum sets.
    """
    files = Archive(spark, data_dir).uploaded_files(ASSOCIATED_FILE)
    submission_checksums = files.filter("md5sum IS NOT NULL AND size > 0").selectExpr(
        "submission_id AS set_id", "lower(md5sum) AS member"
    )
    return similarity.find_similar_sets(
        submission_checksums.distinct(), threshold
    ).withColumnsRenamed({"set_a": "submission_a", "set_b": "submission_b"})


def subject_assay_matrix(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each donor's files by assay, for selecting study cohorts."""
    archive = Archive(spark, data_dir, settings)
    files = attach_experiments(archive.sample_files(), archive.experiments())
    return inventory.count_assays_by_donor(files, archive.tissues())


def approx_distinct_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct counts of paths, basenames and contents, per collection and overall.

    Writes ``sketches``, which ``estimate_collections`` can merge for any subset of collections.
    """
    sketches = inventory.build_collection_sketches(
        Archive(spark, data_dir).collection_files()
    )
    version = publish(spark, output_dir, sketches=as_table(sketches))
    stored_sketches = spark.read.schema(sketches.schema).parquet(
        version.path("sketches")
    )
    return inventory.estimate_distinct_per_collection(stored_sketches).union(
        inventory.estimate_distinct_union(stored_sketches)
    )


def estimate_collections(
    spark: SparkSession, inventory_dir: str, collection_ids: Keys
) -> DataFrame:
    """Estimate distinct counts for a union of collections from a previous inventory's sketches."""
    sketches = spark.read.parquet(get_published_path(spark, inventory_dir, "sketches"))
    return inventory.estimate_distinct_union(
        filter_by_keys(sketches, "collection_id", collection_ids)
    )


def approx_file_size_quantiles(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate file size quantiles per assay and format, for capacity planning."""
    archive = Archive(spark, data_dir, settings)
    files = attach_experiments(archive.sample_files(), archive.experiments())
    return inventory.estimate_size_quantiles(files)


def frequent_basenames(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find the most frequent basenames (heavy hitters) without counting every distinct name.

    Args:
        share: Minimum support. Every name used by at least this fraction of all files is found.
    """
    return inventory.find_frequent_basenames(
        Archive(spark, data_dir).listed_files(), share
    )
