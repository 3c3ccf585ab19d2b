"""Job that repairs missing or incorrect file handles in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkeep.operators import checksums, repair
from cohortkeep.operators.catalog import (
    ENTITY_KEY,
    find_versions_with_bad_handles,
    with_lowercase_md5,
)
from cohortkeep.plans.catalog_tables import Catalog
from cohortkeep.settings import DEFAULTS, Settings
from cohortkeep.sources.scratch import materialize_as_table
from cohortkeep.sources.sinks import as_csv, as_table
from cohortkeep.sources.store import TableStore
from cohortkeep.sources.tables import read_table
from cohortkeep.sources.versions import publish


def catalog_handle_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    dry_run: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Relink file versions with a missing or wrong handle to a matching handle or mirror copy.

    Only those handle IDs are updated in the catalog in ``output_dir``, and no handle is deleted.
    Versions whose content cannot be found are written as ``unrepairable``.

    Args:
        dry_run: Leave the catalog unchanged, and publish the result under ``output_dir/dry_run``.
    """
    catalog = Catalog(spark, data_dir, TableStore(spark, output_dir))
    entities = catalog.entities
    handles = catalog.handles
    broken_versions = materialize_as_table(
        find_versions_with_bad_handles(entities, handles)
    )
    manifest_lines = checksums.read_manifest_lines(
        read_table(spark, data_dir, "stored_objects"), settings
    )
    _, last_handle_id = catalog.last_used_ids(broken_versions)
    repairs = materialize_as_table(
        repair.plan_repairs(
            broken_versions,
            handles,
            checksums.parse_checksum_entries(manifest_lines),
            last_handle_id,
        )
    )
    result = with_lowercase_md5(repairs).select(
        *ENTITY_KEY,
        "finding",
        "md5",
        "old_handle_id",
        "action",
        "handle_id",
        "location",
    )
    reports = {"unrepairable": as_table(result.filter("action = 'unrepairable'"))}
    if dry_run:
        publish(
            spark, f"{catalog.store.folder}/dry_run", plan=as_csv(result), **reports
        )
    else:
        repaired_versions = repairs.filter("action != 'unrepairable'").select(
            entities.columns
        )
        upserts = catalog.upserts(
            repaired_versions, repair.build_repair_handles(repairs, settings)
        )
        catalog.store.commit(upserts, reports)
    return result
