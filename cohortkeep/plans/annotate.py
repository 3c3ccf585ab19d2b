"""Jobs that backfill the catalog's annotations and detect annotation drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortkeep.functions.entries import map_from_arrays_keep_last
from cohortkeep.operators import annotate
from cohortkeep.operators.catalog import ENTITY_KEY, build_file_view
from cohortkeep.operators.wide import expand_map_columns
from cohortkeep.plans.catalog_tables import Catalog
from cohortkeep.plans.inputs import Archive
from cohortkeep.settings import DEFAULTS, Settings
from cohortkeep.sources.scratch import materialize
from cohortkeep.sources.sinks import as_csv
from cohortkeep.sources.store import TableStore
from cohortkeep.sources.tables import read_table
from cohortkeep.sources.versions import publish

_MERGED_COLUMNS = (
    "grant_id",
    "lab_group",
    "individual_id",
    "specimen_id",
    "submission_id",
    "study",
    "species",
    "site",
    "datasetid",
)


def _build_updates(catalog: Catalog, settings: Settings) -> DataFrame:
    labs = read_table(catalog.spark, catalog.data_dir, "labs")
    dataset_map = read_table(catalog.spark, catalog.data_dir, "dataset_map")
    return materialize(
        annotate.prepare_updates(catalog.entities, labs, dataset_map, settings)
    )


def annotation_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    catalog_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Prepare corrected annotations for files that lack a group, without modifying the catalog.

    Writes all annotations of those files to the ``updates`` CSV.
    """
    updates = _build_updates(Catalog.open(spark, data_dir, catalog_dir), settings)
    annotation_map = map_from_arrays_keep_last(
        "new_annotations.name", "new_annotations.value"
    ).alias("annotations")
    export_df = updates.select(*ENTITY_KEY, "parent_id", "name", annotation_map)
    publish(
        spark,
        output_dir,
        updates=as_csv(expand_map_columns(export_df, {"annotations": ""})),
    )
    return updates.select("entity_id", *annotate.UPDATE_COLUMNS)


def annotation_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the corrected annotations into the catalog in ``output_dir``.

    No new entity versions are created. Returns the file view read back from the updated catalog.
    """
    catalog = Catalog(spark, data_dir, TableStore(spark, output_dir))
    updates = _build_updates(catalog, settings)
    changed = (
        updates.filter(
            "sort_array(new_annotations) IS DISTINCT FROM sort_array(annotations)"
        )
        .withColumn("annotations", col("new_annotations"))
        .select(catalog.entities.columns)
    )
    catalog.store.commit(catalog.upserts(changed))
    return (
        build_file_view(catalog.entities, *_MERGED_COLUMNS)
        .join(updates.selectExpr("entity_id", "true AS listed"), "entity_id", "left")
        .selectExpr(*ENTITY_KEY, "listed IS NOT NULL AS updated", *_MERGED_COLUMNS)
    )


def annotation_drift(
    spark: SparkSession, data_dir: str, *, catalog_dir: str | None = None
) -> DataFrame:
    """Find annotations that are stale because the archive later corrected the source record."""
    return annotate.find_stale_annotations(
        Catalog.open(spark, data_dir, catalog_dir).entities,
        Archive(spark, data_dir).sample_files(),
    )
