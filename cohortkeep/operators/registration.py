"""Register manifest lines in the catalog.

``plan_lines`` assigns an action to each line independently. ``group_lines_by_name`` compares the
lines that share a folder and name, and ``match_entities`` looks up their entities or numbers new
ones. Both work on the narrow rows from ``build_line_summaries``, so annotations are shuffled only
once, when ``resolve_line_outcomes`` joins the results back to the lines. ``build_entity_changes``
and ``build_new_handles`` produce the rows to write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    lower,
    struct,
    substring,
    when,
)

from cohortkeep.functions.columns import exprs, sql_name
from cohortkeep.functions.entries import upsert_entries
from cohortkeep.functions.identifiers import row_digest
from cohortkeep.functions.paths import (
    basename,
    content_type,
    build_mirror_uri,
    s3_bucket,
    s3_key,
)
from cohortkeep.functions.text import as_integer
from cohortkeep.operators import catalog
from cohortkeep.operators.hot_keys import with_surrogate_id
from cohortkeep.operators.numbering import ROW, split_repeats, with_answers
from cohortkeep.operators.relational import first_per_key, skew_join, require_columns
from cohortkeep.settings import Settings
from cohortkeep.sources.scratch import materialize_as_table, materialize_compressed

NAME_KEY = ("parent_id", "name")
HANDLE_TYPE = "S3FileHandle"

REQUIRED_COLUMNS = ("data_file", "md5", "size")
OPTIONAL_COLUMNS = {
    "line_id": "bigint",
    "queued_at": "timestamp",
    "parent_id": "bigint",
    "file_name": "string",
    "expected_handle_id": "bigint",
}
CONTROL_COLUMNS = (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS)
NEW_HANDLE_COLUMNS = (
    "object_key",
    "content_size",
    "content_type",
    "storage_location_id",
)

_DIGEST_BYTES = 16


def pack_annotations(manifest: DataFrame, control_columns: Sequence[str]) -> DataFrame:
    """Keep the control columns and pack all other columns into an ``annotations`` struct.

    Control columns are matched ignoring case and underscores, so the catalog's ``fileName`` maps
    to ``file_name``. The other columns keep their names as struct fields, where they cannot
    collide with columns added during planning and their names add nothing to the shuffle.
    """

    def normalize_name(name: str) -> str:
        return name.lower().replace("_", "")

    missing = {
        normalize_name(name): name
        for name in control_columns
        if name not in manifest.columns
    }
    renamed = manifest.toDF(
        *(missing.pop(normalize_name(name), name) for name in manifest.columns)
    )
    annotation_columns = (
        sql_name(name) for name in renamed.columns if name not in control_columns
    )
    top_level_columns = (name for name in renamed.columns if name in control_columns)
    return require_columns(renamed, *REQUIRED_COLUMNS).select(
        *top_level_columns, struct(*annotation_columns).alias("annotations")
    )


def unpack_annotations(plan: DataFrame) -> DataFrame:
    """Flatten the ``annotations`` of planned lines back into columns for reporting.

    Manifest columns keep their names. A plan column that collides with one, as ``reason`` might,
    is prefixed with ``plan_``.
    """
    plan_columns = plan.drop("annotations").columns
    annotation_columns = get_annotation_columns(plan)
    reserved_names = {name.lower() for name in annotation_columns}

    def make_unique(name: str) -> str:
        return make_unique(f"plan_{name}") if name in reserved_names else name

    return plan.select(*plan_columns, "annotations.*").toDF(
        *map(make_unique, plan_columns), *annotation_columns
    )


def normalize_manifest(manifest: DataFrame, parent_id: int | None = None) -> DataFrame:
    """Convert a manifest to control columns and ``annotations``. ``parent_id`` overrides its folders."""
    lines = _with_optional_columns(pack_annotations(manifest, CONTROL_COLUMNS))
    return lines if parent_id is None else with_parent_id(lines, parent_id)


def _with_optional_columns(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {
            name: (col(name) if name in lines.columns else lit(None)).cast(data_type)
            for name, data_type in (OPTIONAL_COLUMNS | {"size": "string"}).items()
        }
    )


def get_annotation_columns(lines: DataFrame) -> list[str]:
    """Return the names of the manifest columns packed into the ``annotations`` struct."""
    return lines.schema["annotations"].dataType.names


def get_first_handle_per_checksum(versions: DataFrame) -> DataFrame:
    """Return each checksum with the handle of the first stored version that has it."""
    first_handle = expr(
        "min_by(handle_id, struct(entity_id, version_number)) AS known_handle_id"
    )
    return versions.groupBy("md5").agg(first_handle)


def rejection_reason(settings: Settings) -> Column:
    """Return the reason a line is invalid regardless of catalog state, or null if it is valid."""
    return (
        when(isnull("parent_id"), "no_folder")
        .when(isnull("md5"), "no_checksum")
        .when(
            ~s3_bucket("data_file").eqNullSafe(settings.mirror_bucket),
            "outside_storage",
        )
    )


def plan_lines(
    lines: DataFrame, known_handles: DataFrame, settings: Settings
) -> DataFrame:
    """Add each line's ``name`` and ``action``: reject the line, reuse a handle or create one."""
    return _with_actions(
        skew_join(_validate_lines(lines, settings), known_handles, ["md5"]), settings
    )


def _validate_lines(lines: DataFrame, settings: Settings) -> DataFrame:
    name = coalesce("file_name", basename("data_file"))
    reason = rejection_reason(settings)
    return catalog.with_lowercase_md5(lines).withColumns(
        {"name": name, "reason": reason}
    )


def _with_actions(validated_lines: DataFrame, settings: Settings) -> DataFrame:
    action_sql = """CASE WHEN reason IS NOT NULL THEN 'reject'
                     WHEN known_handle_id IS NOT NULL THEN 'reuse'
                     ELSE 'create' END"""
    is_create = expr("action = 'create'")
    return (
        validated_lines.withColumn("action", expr(action_sql))
        .withColumns(
            {
                "handle_id": expr("if(action = 'reuse', known_handle_id, NULL)"),
                "object_key": when(is_create, s3_key("data_file")),
                "content_size": when(is_create, as_integer("size")),
                "content_type": when(is_create, content_type("data_file")),
                "storage_location_id": when(is_create, settings.storage_location_id),
            }
        )
        .drop("known_handle_id")
    )


def build_line_summaries(
    lines: DataFrame, known_handles: DataFrame, settings: Settings
) -> DataFrame:
    """Plan numbered lines and project the accepted ones to the columns needed to group and match.

    ``digest`` is a hash of the line's path, checksum and annotations.
    """
    annotation_values = (
        col("annotations")[name].cast("string")
        for name in get_annotation_columns(lines)
    )
    content = array("data_file", lower("md5"), *annotation_values).alias("content")
    hashed_lines = lines.withColumn(
        "digest", substring(row_digest(content), 1, _DIGEST_BYTES)
    )
    accepted = plan_lines(hashed_lines, known_handles, settings).filter(
        "reason IS NULL"
    )
    return accepted.select(
        ROW,
        *NAME_KEY,
        "digest",
        "handle_id",
        "expected_handle_id",
        "content_size",
        "queued_at",
    )


def group_lines_by_name(summaries: DataFrame) -> DataFrame:
    """Aggregate line summaries to one row per folder and name.

    A group gets a rejection ``reason`` if its lines conflict, or if any of them expects a different
    handle from the one being reused.
    """
    return summaries.groupBy(*NAME_KEY).agg(
        *exprs(
            f"min({ROW}) AS first_row",
            "count(*) AS n_lines",
            "min(handle_id) AS reused_handle_id",
            """CASE WHEN min(digest) != max(digest) THEN 'conflicting_lines'
                    WHEN any(expected_handle_id != handle_id) THEN 'unexpected_handle'
               END AS reason""",
            "max(content_size) AS content_size",
            "max(queued_at) AS queued_at",
        )
    )


def rejected_lines(resolved_lines: DataFrame) -> DataFrame:
    """Return the lines rejected during planning or grouping, each with its ``reason``."""
    lines = resolved_lines.withColumn("reason", col("fate.reason")).drop("fate")
    return lines.filter("reason IS NOT NULL")


def get_used_ids(entities: DataFrame, handles: DataFrame) -> DataFrame:
    """Return ``entity_id`` and ``handle_id`` values that are assigned or referenced."""
    ids_from_entities = entities.selectExpr(
        "greatest(entity_id, parent_id) AS entity_id", "handle_id"
    )
    return ids_from_entities.union(handles.selectExpr("NULL", "handle_id"))


def get_max_ids(used_ids: DataFrame) -> DataFrame:
    """Return one row with the maximum of each ``get_used_ids`` column, defaulting to zero."""
    return used_ids.selectExpr(
        *(f"nvl(max({name}), 0) AS {name}" for name in used_ids.columns)
    )


def match_entities(
    groups: DataFrame, entities: DataFrame, retained_handles: DataFrame | None = None
) -> DataFrame:
    """Add each group's existing version as ``old``, if any, and a ``serial`` for generating new IDs.

    Args:
        retained_handles: A version with unchanged content keeps its handle if it is one of these.
            Otherwise it gets the handle that the plan reuses.
    """
    files = catalog.build_file_view(entities)
    if retained_handles is None:
        files = files.withColumn("kept", lit(None).cast("bigint"))
    else:
        files = skew_join(
            files,
            retained_handles.selectExpr("handle_id", "handle_id kept"),
            ["handle_id"],
        )
    existing = first_per_key(files, NAME_KEY, ["entity_id"]).selectExpr(
        *NAME_KEY,
        "kept",
        "struct(entity_id, version_number, md5, handle_id, annotations) AS old",
    )
    # Both sides are unique on the join key and already partitioned by it, so no shuffle is needed.
    return with_surrogate_id(
        groups.join(existing, list(NAME_KEY), "left"), NAME_KEY, "serial"
    )


def resolve_line_outcomes(
    lines: DataFrame,
    summaries: DataFrame,
    groups: DataFrame,
    max_ids: tuple[int, int],
    settings: Settings,
) -> DataFrame:
    """Return each numbered line's plan, with the result from its matched group in ``fate``.

    The ``fate`` struct holds an ``outcome`` and either a rejection ``reason`` or the entity and
    handle IDs. New IDs start after ``max_ids`` and are deterministic for the same input.
    """
    group_result_sql = f"""struct(
        {ROW} = first_row AS is_first, reason, content_size, queued_at, old, kept, serial) fate"""
    unique_lines = groups.filter("n_lines = 1").selectExpr(
        "*", f"first_row AS {ROW}", "reused_handle_id AS known_handle_id"
    )
    line_keys = summaries.selectExpr(*NAME_KEY, ROW, "handle_id AS known_handle_id")
    duplicate_lines = skew_join(
        line_keys, materialize_as_table(groups.filter("n_lines > 1")), NAME_KEY, "inner"
    )
    line_results = unique_lines.unionByName(duplicate_lines).selectExpr(
        ROW, "known_handle_id", group_result_sql
    )
    plan = _with_actions(
        _validate_lines(with_answers(lines, line_results), settings), settings
    )

    new_entity_sql, new_handle_sql = (f"fate.serial + {max_id}" for max_id in max_ids)
    handle_sql = f"coalesce(if(_outcome = 'same_version', fate.kept, NULL), handle_id, {new_handle_sql})"
    outcome_sql = """CASE WHEN coalesce(reason, fate.reason) IS NOT NULL THEN 'rejected'
                      WHEN fate.old IS NULL THEN 'created'
                      WHEN lower(fate.old.md5) = md5 THEN 'same_version'
                      ELSE 'new_version' END"""
    result_fields = exprs(
        *(
            f"fate.{name} AS {name}"
            for name in ("is_first", "content_size", "queued_at", "old")
        ),
        "coalesce(reason, fate.reason) AS reason",
        "_outcome AS outcome",
        """CASE _outcome WHEN 'created' THEN 1
                WHEN 'same_version' THEN fate.old.version_number
                WHEN 'new_version' THEN fate.old.version_number + 1 END AS version_number""",
        f"if(_outcome = 'rejected', NULL, coalesce(fate.old.entity_id, {new_entity_sql})) AS entity_id",
        f"if(_outcome = 'rejected', NULL, {handle_sql}) AS handle_id",
    )
    resolved_lines = plan.withColumn("_outcome", expr(outcome_sql))
    return resolved_lines.withColumn("fate", struct(*result_fields)).drop(
        ROW, "_outcome"
    )


def get_first_line_per_group(resolved_lines: DataFrame) -> DataFrame:
    """Return the first resolved line to represent each group, with ``fate`` flattened to columns."""
    return resolved_lines.filter("fate.is_first").selectExpr(
        *NAME_KEY,
        "md5",
        "annotations",
        "object_key",
        "content_type",
        "handle_id AS reused_handle_id",
        "fate.*",
        "fate.old.entity_id AS old_entity_id",
    )


def build_entity_changes(matched: DataFrame) -> DataFrame:
    """Build the entity versions to write. Existing annotations absent from the lines are preserved."""
    columns = get_annotation_columns(matched)
    updates = {}
    for column in columns:
        # If the manifest has both spellings of an annotation name, keep both.
        name = catalog.get_annotation_name(column)
        updates[column if name in columns else name] = col("annotations")[column]
    return (
        matched.filter("outcome != 'rejected'")
        .withColumn("annotations", upsert_entries("old.annotations", updates))
        .filter("""NOT (md5 <=> old.md5 AND handle_id <=> old.handle_id
                    AND sort_array(annotations) <=> sort_array(old.annotations))""")
        .selectExpr(
            *catalog.ENTITY_KEY,
            "'file' AS entity_type",
            *NAME_KEY,
            "md5",
            "handle_id",
            "coalesce(queued_at, current_timestamp()) AS modified_at",
            "annotations",
        )
    )


def build_new_handles(matched: DataFrame, settings: Settings) -> DataFrame:
    """Build the handles to write for content that is not yet in the catalog."""
    return matched.filter("outcome != 'rejected' AND reused_handle_id IS NULL").select(
        "handle_id",
        lit(HANDLE_TYPE).alias("concrete_type"),
        *exprs(
            "name AS file_name", "content_size", "content_type", "md5 AS content_md5"
        ),
        lit(settings.mirror_bucket).alias("bucket_name"),
        "object_key",
        lit(settings.storage_location_id).alias("storage_location_id"),
    )


def find_folder(entities: DataFrame, name: str) -> int | None:
    """Return the lowest entity ID whose latest version is a folder with this name, or None."""
    is_folder = (col("entity_type") == "folder") & (col("name") == name)
    return (
        catalog.get_latest_versions(entities)
        .filter(is_folder)
        .agg(F.min("entity_id"))
        .first()[0]
    )


def with_parent_id(df: DataFrame, folder_id: int | None) -> DataFrame:
    """Set ``parent_id`` to ``folder_id`` on every row."""
    return df.withColumn("parent_id", lit(folder_id).cast("bigint"))


def build_registration_lines(manifest: DataFrame, settings: Settings) -> DataFrame:
    """Build one line per ``parent_id`` and ``source_file`` to register each file's mirror copy.

    A path whose rows have conflicting checksums gets a null checksum. Annotations come from the
    row with the highest record IDs, which is the most recent submission. The manifest is
    materialized eagerly, only duplicate paths are shuffled, and the output includes row numbers.
    """
    annotations_col = col("annotations")
    location = build_mirror_uri(
        "data_file",
        annotations_col.collection_id,
        annotations_col.submission_id,
        settings,
    )
    record_id_columns = (
        "genomics_sample03_id",
        "nichd_btb02_id",
        "genomics_subject02_id",
    )
    recency = struct(
        *(as_integer(annotations_col[name]) for name in record_id_columns),
        "annotations",
    )
    dedup_key = ("data_file", "parent_id", "file_name")
    unique_lines, duplicate_lines = (
        df.select(
            col("data_file").alias("source_file"),
            "parent_id",
            "file_name",
            location.alias("data_file"),
            *exprs("lower(md5) AS md5", "bigint(size) AS size", "annotations", ROW),
        )
        for df in split_repeats(
            pack_annotations(manifest, (*dedup_key, "md5", "size")), dedup_key
        )
    )
    merged = (
        duplicate_lines.withColumn("_recency", recency)
        .groupBy("source_file", "parent_id", "file_name")
        .agg(
            *exprs(
                "min(data_file) AS data_file",
                "if(min(md5) = max(md5), min(md5), NULL) AS md5",
                "max(size) AS size",
                "max(_recency).annotations AS annotations",
                f"min({ROW}) AS {ROW}",
            )
        )
    )
    merged = materialize_compressed(merged.sortWithinPartitions(ROW))
    return _with_optional_columns(unique_lines.union(merged))
