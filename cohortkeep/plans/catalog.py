"""Jobs that read the catalog.

Each job reads the catalog from ``data_dir`` by default. Pass ``catalog_dir`` to read a catalog
written by a registration or an annotation merge instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortkeep.functions.columns import ColumnLike
from cohortkeep.operators import catalog, naming
from cohortkeep.operators.catalog import ENTITY_KEY
from cohortkeep.operators.history import find_withdrawn_content
from cohortkeep.operators.relational import (
    Keys,
    filter_by_keys,
    keys_to_dataframe,
    skew_join,
)
from cohortkeep.plans.catalog_tables import Catalog
from cohortkeep.plans.files import stable_file_ids
from cohortkeep.plans.inputs import Archive
from cohortkeep.settings import DEFAULTS, Settings
from cohortkeep.sources.tables import read_table
from cohortkeep.terms import ASSOCIATED_FILE, SAMPLE

VIEW_ANNOTATIONS = (
    "datasetid",
    "file_format",
    "lab_group",
    "grant_id",
    "site",
    "individual_id",
    "subjectkey",
    "specimen_id",
    "sample_id_original",
)


def scan_catalog_table(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = VIEW_ANNOTATIONS,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Build the file view: the latest version of each file, with annotations as columns.

    Args:
        columns: The annotations to include.
    """
    view = catalog.build_file_view(
        Catalog.open(spark, data_dir, catalog_dir).entities, *columns
    )
    return view.select(*ENTITY_KEY, "parent_id", "name", "md5", "handle_id", *columns)


def handles_by_md5(
    spark: SparkSession,
    data_dir: str,
    *,
    checksums: Keys = None,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Find every entity version and handle that matches one of the MD5 checksums.

    Args:
        checksums: The checksums to look up. Defaults to those in the upload manifest.
    """
    tables = Catalog.open(spark, data_dir, catalog_dir)
    manifest = read_table(spark, data_dir, "upload_manifest")
    lookup_keys = keys_to_dataframe(spark, "md5", checksums) or manifest
    versions = catalog.join_versions_to_handles(tables.entities, tables.handles)
    return filter_by_keys(
        versions, "md5", catalog.with_lowercase_md5(lookup_keys)
    ).select(
        *ENTITY_KEY,
        "md5",
        "handle_id",
        "file_name",
        "content_size",
        "bucket_name",
        "object_key",
    )


def first_entity_by_md5(
    spark: SparkSession,
    data_dir: str,
    *,
    order_by: Sequence[ColumnLike] = (),
    within_parent: bool = True,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Look up the first matching entity for each checksum in the upload manifest.

    Args:
        order_by: Entity columns to sort matches by. Ties are broken by entity ID and version.
        within_parent: Search only the manifest row's target folder instead of the whole catalog.
    """
    manifest = read_table(spark, data_dir, "upload_manifest")
    if not within_parent:
        manifest = manifest.withColumn("parent_id", lit(None).cast("bigint"))
    entities = Catalog.open(spark, data_dir, catalog_dir).entities
    return catalog.find_first_entities_by_md5(manifest, entities, order_by)


def dataset_presence(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset_ids: Keys = None,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Report which datasets already have files in the catalog.

    Args:
        dataset_ids: The datasets to check. Defaults to the archive's sample datasets.
    """
    sample_datasets = filter_by_keys(
        read_table(spark, data_dir, "dataset_map"), "short_name", SAMPLE
    )
    sample_datasets = sample_datasets.withColumnRenamed("dataset_id", "datasetid")
    lookup_keys = keys_to_dataframe(spark, "datasetid", dataset_ids) or sample_datasets
    return catalog.check_dataset_presence(
        lookup_keys, Catalog.open(spark, data_dir, catalog_dir).entities
    )


def resolve_slug_names(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Resolve files that were renamed with a slug to their UUID and source path."""
    view = catalog.build_file_view(Catalog.open(spark, data_dir, catalog_dir).entities)
    return naming.trace_slugs(view, stable_file_ids(spark, data_dir, settings=settings))


def catalog_coverage(
    spark: SparkSession, data_dir: str, *, catalog_dir: str | None = None
) -> DataFrame:
    """Report how much of each collection's research data is cataloged and how much is pending."""
    return catalog.compute_collection_coverage(
        Archive(spark, data_dir).collection_files(ASSOCIATED_FILE),
        Catalog.open(spark, data_dir, catalog_dir).entities,
    )


def withdrawn_catalog_files(
    spark: SparkSession, data_dir: str, *, catalog_dir: str | None = None
) -> DataFrame:
    """List the catalog files whose content has been withdrawn from the archive.

    No job deletes these entities by default, so curators use this list to retire them.
    """
    files = catalog.build_file_view(
        Catalog.open(spark, data_dir, catalog_dir).entities, "datasetid"
    )
    withdrawn = find_withdrawn_content(Archive(spark, data_dir).guid_responses())
    return skew_join(
        catalog.with_lowercase_md5(files), withdrawn, ["md5"], "inner"
    ).select(*ENTITY_KEY, "name", "md5", "datasetid", "last_seen_at")


def catalog_integrity_audit(
    spark: SparkSession, data_dir: str, *, catalog_dir: str | None = None
) -> DataFrame:
    """Check the integrity of entities, handles and folders. A consistent catalog yields no rows."""
    tables = Catalog.open(spark, data_dir, catalog_dir)
    return catalog.find_integrity_issues(tables.entities, tables.handles)


def catalog_folder_rollup(
    spark: SparkSession, data_dir: str, *, catalog_dir: str | None = None
) -> DataFrame:
    """Compute each folder's full path and its recursive file count and size in bytes."""
    tables = Catalog.open(spark, data_dir, catalog_dir)
    return catalog.compute_folder_totals(tables.entities, tables.handles)
