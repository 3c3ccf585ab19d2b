"""Incremental sync of the catalog with the archive as GUID responses arrive.

A file's name changes when a name collision appears or is resolved, so a later batch may have to
revise what an earlier one registered. The job therefore tracks sync state for each path: either the
entity it created ("owned"), or a snapshot of the existing entity with that name from before the job
reused it ("borrowed"). An owned entity is renamed along with its file, and a borrowed entity is
restored from its snapshot once the file no longer maps to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, when

from cohortkeep.operators import registration
from cohortkeep.operators.catalog import ENTITY_KEY, build_file_view
from cohortkeep.operators.registration import NAME_KEY
from cohortkeep.operators.relational import filter_by_keys, skew_join
from cohortkeep.plans import upkeep
from cohortkeep.plans.catalog_tables import Catalog
from cohortkeep.plans.inputs import Archive, lineage_properties
from cohortkeep.plans.registration import Registration, prepare_registration
from cohortkeep.plans.sync import stamped_with_last_fetch
from cohortkeep.settings import DEFAULTS, Settings
from cohortkeep.sources.schemas import TABLE_SCHEMAS
from cohortkeep.sources.scratch import materialize_as_table
from cohortkeep.sources.store import TableStore, Upsert
from cohortkeep.sources.tables import stream_table
from cohortkeep.streaming.runner import FILES_PER_BATCH, run_stream

# State table that records the sync outcome for each path.
SYNCED_FILES_TABLE = "synced_files"
_SYNC_STATE_COLUMNS = ("own_entity_id", "borrowed", "written_version")
_REPORTED_ANNOTATIONS = (
    "datasetid",
    "subjectkey",
    "sample_id_original",
    "file_format",
    "assay",
)


def stream_catalog_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    keep_withdrawn: bool = True,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Register and reannotate files in the catalog in ``output_dir`` as GUID responses arrive.

    Each micro-batch refreshes the stored manifest and registers only the paths that changed.
    Records, manifest, entities and handles are committed atomically, so an interruption never
    leaves them inconsistent. Experiments are reloaded for every batch.

    Args:
        keep_withdrawn: Retain an entity that the job created, for curator review, when its file is
            later withdrawn or rejected. This is the default because a single truncated response
            withdraws a donor's files. Apart from such entities, file names, checksums and
            annotations do not depend on batch boundaries.

    Returns:
        Each manifest path, with either its rejection reason or its stored entity.
    """
    archive = Archive(spark, data_dir, settings)
    initial_store = TableStore(spark, output_dir)
    # No job modifies folders, so the catalog lookup runs once and its result is stored.
    folders = initial_store.properties.get("folders", {})
    if settings.sync_folder not in folders:
        folder_id = Catalog(spark, data_dir, initial_store).find_folder(
            settings.sync_folder
        )
        folders = {settings.sync_folder: folder_id}
    is_large_input = archive.is_large()

    def process_batch(store: TableStore, batch_df: DataFrame) -> dict[str, Upsert]:
        catalog = Catalog(spark, data_dir, store)
        experiments = archive.experiments()
        upserts, changes_df = upkeep.refresh_manifest(
            store, batch_df, experiments, settings, is_large_input
        )
        manifest_df = upserts[upkeep.MANIFEST].rows
        manifest_df = registration.with_parent_id(
            manifest_df, folders[settings.sync_folder]
        )
        lines_df = stamped_with_last_fetch(
            registration.build_registration_lines(manifest_df, settings), batch_df
        )
        if SYNCED_FILES_TABLE not in store:
            return upserts | _register_initial_batch(catalog, lines_df, settings)
        withdrawn_df = changes_df.filter("change_type = 'removed'")
        return upserts | _register_changes(
            catalog, lines_df, withdrawn_df, keep_withdrawn, settings
        )

    responses_df = stream_table(spark, data_dir, "guid_responses", files_per_batch)
    properties = {"folders": folders, **lineage_properties(settings)}
    store = run_stream(
        responses_df, process_batch, initial_store.folder, interval, **properties
    )
    files_df = build_file_view(
        Catalog(spark, data_dir, store).entities, *_REPORTED_ANNOTATIONS
    )
    files_df = files_df.select(*ENTITY_KEY, "handle_id", *_REPORTED_ANNOTATIONS)
    paths_df = (
        store.read(SYNCED_FILES_TABLE)
        .filter("status != 'withdrawn'")
        .drop(*_SYNC_STATE_COLUMNS)
    )
    return skew_join(paths_df, files_df, ["entity_id"])


def _register_initial_batch(
    catalog: Catalog, lines_df: DataFrame, settings: Settings
) -> dict[str, Upsert]:
    """Register the first batch, which has no previous sync state to reconcile."""
    prepared = prepare_registration(lines_df, catalog, settings, keep_handles=True)
    empty_state_df = lines_df.limit(0).select(
        "source_file",
        lit(None).cast("bigint").alias("own_entity_id"),
        lit(None)
        .cast(f"struct<{TABLE_SCHEMAS['catalog_entities']}>")
        .alias("borrowed"),
    )
    synced_df = _build_synced_files(
        prepared, empty_state_df, catalog.versions_of(prepared.matched)
    )
    return catalog.upserts(
        prepared.entities, prepared.handles
    ) | _build_sync_state_upsert(synced_df)


def _register_changes(
    catalog: Catalog,
    lines_df: DataFrame,
    withdrawn_df: DataFrame,
    keep_withdrawn: bool,
    settings: Settings,
) -> dict[str, Upsert]:
    """Restore borrowed entities, rename owned entities, and then register the changed paths."""
    lines_df = materialize_as_table(lines_df)
    state_df = _load_previous_sync_state(
        catalog.store, lines_df, withdrawn_df, settings
    )
    affected_df = _get_affected_entities(catalog, lines_df, state_df)
    restored_df = materialize_as_table(
        _restore_borrowed_entities(state_df, affected_df).applied_to(affected_df)
    )
    renamed_df = materialize_as_table(
        _rename_owned_entities(state_df, restored_df).applied_to(restored_df)
    )
    prepared = prepare_registration(
        lines_df, catalog, settings, keep_handles=True, namesakes=renamed_df
    )
    retained_state_df = state_df.select(
        "source_file",
        when(col("accepted") | keep_withdrawn, col("own_entity_id")).alias(
            "own_entity_id"
        ),
        when(col("keeps_claim"), col("borrowed")).alias("borrowed"),
    )
    withdrawn_state_df = retained_state_df.selectExpr(
        "source_file AS data_file", "'withdrawn' AS status", "own_entity_id"
    )
    synced_df = materialize_as_table(
        _build_synced_files(prepared, retained_state_df, renamed_df).unionByName(
            filter_by_keys(withdrawn_state_df, "data_file", withdrawn_df),
            allowMissingColumns=True,
        )
    )

    # Delete an owned entity once its file releases it, e.g. when an existing entity has the new name.
    non_owner_paths_df = synced_df.filter("own_entity_id IS NULL").selectExpr(
        "data_file AS source_file"
    )
    orphaned_df = filter_by_keys(
        state_df, "source_file", non_owner_paths_df
    ).selectExpr("own_entity_id AS entity_id")
    registered_df = Upsert(prepared.entities, ENTITY_KEY).applied_to(renamed_df)
    final_df = materialize_as_table(
        skew_join(registered_df, orphaned_df, ["entity_id"], "left_anti")
    )
    deleted_df = skew_join(affected_df, final_df, ENTITY_KEY, "left_anti")
    return catalog.upserts(
        final_df.subtract(affected_df), prepared.handles, deleted_df
    ) | _build_sync_state_upsert(synced_df)


def _build_sync_state_upsert(synced_df: DataFrame) -> dict[str, Upsert]:
    return {
        SYNCED_FILES_TABLE: Upsert(synced_df, ["data_file"], split_by=["data_file"])
    }


def _load_previous_sync_state(
    store: TableStore, lines_df: DataFrame, withdrawn_df: DataFrame, settings: Settings
) -> DataFrame:
    """Load the changed paths' sync state, joined to their target folder and ``file_name``."""
    is_accepted = isnull(registration.rejection_reason(settings)).alias("accepted")
    targets_df = lines_df.select(
        "source_file", "parent_id", "file_name", is_accepted
    ).unionByName(
        withdrawn_df.selectExpr("data_file AS source_file"), allowMissingColumns=True
    )
    synced_df = store.read_matching(
        SYNCED_FILES_TABLE, targets_df.selectExpr("source_file AS data_file")
    )
    return materialize_as_table(
        synced_df.selectExpr("data_file AS source_file", "name", *_SYNC_STATE_COLUMNS)
        .join(targets_df, "source_file")
        .withColumn("keeps_claim", expr("(accepted AND name = file_name) IS true"))
    )


def _get_affected_entities(
    catalog: Catalog, lines_df: DataFrame, state_df: DataFrame
) -> DataFrame:
    """Return all versions of the entities that the paths own, borrow, or match by folder and name."""
    name_match_ids_df = catalog.ids_named(
        lines_df.selectExpr("parent_id", "file_name AS name")
    )
    tracked_ids_df = state_df.selectExpr("coalesce(own_entity_id, borrowed.entity_id)")
    return materialize_as_table(
        catalog.versions_of(name_match_ids_df.union(tracked_ids_df))
    )


def _restore_borrowed_entities(state_df: DataFrame, entities_df: DataFrame) -> Upsert:
    """Roll released entities back to their snapshots, unless another writer added a version since."""
    released_df = state_df.filter(
        "borrowed IS NOT NULL AND NOT keeps_claim"
    ).selectExpr("borrowed", "borrowed.entity_id", "written_version AS version_number")
    released_df = skew_join(
        released_df, build_file_view(entities_df), ENTITY_KEY, "left_semi"
    ).drop("version_number")
    added_versions_df = entities_df.join(released_df, "entity_id").filter(
        "version_number > borrowed.version_number"
    )
    return Upsert(
        released_df.select("borrowed.*"), ENTITY_KEY, cleared=added_versions_df
    )


def _rename_owned_entities(state_df: DataFrame, entities_df: DataFrame) -> Upsert:
    """Rename owned entities to their files' new names, unless those names are already in use."""
    files_df = build_file_view(entities_df)
    targets_df = state_df.selectExpr(
        "own_entity_id AS entity_id", "parent_id", "file_name AS name"
    )
    available_df = skew_join(targets_df.dropna(), files_df, NAME_KEY, "left_anti")
    return Upsert(files_df.drop(*NAME_KEY).join(available_df, "entity_id"), ENTITY_KEY)


def _build_synced_files(
    prepared: Registration, state_df: DataFrame, entities_df: DataFrame
) -> DataFrame:
    """Return each line's outcome and new sync state. ``entities_df`` must predate registration."""
    existing_df = entities_df.selectExpr(*ENTITY_KEY, "struct(*) AS found")
    lines_df = prepared.plan.selectExpr(
        "source_file",
        "name",
        "data_file",
        "md5",
        "fate.reason",
        "struct(fate.entity_id AS entity_id, fate.version_number AS version_number) AS stored",
        "fate.old.entity_id",
        "fate.old.version_number",
    )
    return (
        skew_join(lines_df.filter("entity_id IS NOT NULL"), existing_df, ENTITY_KEY)
        .unionByName(lines_df.filter("entity_id IS NULL"), allowMissingColumns=True)
        .drop(*ENTITY_KEY)
        .join(state_df, "source_file", "left")
        .withColumn("owns", expr("found IS NULL OR found.entity_id <=> own_entity_id"))
        .selectExpr(
            "source_file AS data_file",
            "name",
            "data_file AS location",
            "md5",
            "if(reason IS NULL, 'registered', 'rejected') AS status",
            "reason",
            "if(reason IS NULL, stored.entity_id, NULL) AS entity_id",
            """CASE WHEN reason IS NOT NULL THEN own_entity_id
                    WHEN owns THEN stored.entity_id END AS own_entity_id""",
            "if(reason IS NULL AND NOT owns, coalesce(borrowed, found), NULL) AS borrowed",
            "if(reason IS NULL, stored.version_number, NULL) AS written_version",
        )
    )
