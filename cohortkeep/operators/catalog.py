"""Catalog queries: the file view, checksum lookups, integrity checks and folder rollups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lower

from cohortkeep.functions.columns import ColumnLike, exprs, sql_text, total_bytes
from cohortkeep.operators.graph import find_roots
from cohortkeep.operators.relational import first_per_key, null_safe_join, skew_join
from cohortkeep.sources.scratch import materialize

ENTITY_KEY = ("entity_id", "version_number")

# Maps column names to catalog annotation names where the two differ.
ANNOTATION_NAMES = {
    "file_format": "fileFormat",
    "lab_group": "group",
    "grant_id": "grant",
    "individual_id": "individualId",
    "individual_id_source": "individualIdSource",
    "specimen_id": "specimenId",
    "specimen_id_source": "specimenIdSource",
}


def get_annotation_name(column: str) -> str:
    """Return the catalog annotation name for a column."""
    return ANNOTATION_NAMES.get(column, column)


def get_latest_versions(entities: DataFrame) -> DataFrame:
    """Return the latest version of each entity."""
    return first_per_key(entities, ["entity_id"], [desc("version_number")])


def get_containers(entities: DataFrame) -> DataFrame:
    """Return the entities whose latest version is a folder or a project."""
    return get_latest_versions(entities).filter("entity_type IN ('folder', 'project')")


def with_annotation_columns(entities: DataFrame, *columns: str) -> DataFrame:
    """Add the given annotations as columns, using the last entry if a name is duplicated."""

    def get_last_value(column: str) -> Column:
        position = f"array_position(reverse(annotations.name), {sql_text(get_annotation_name(column))})"
        return expr(f"get(reverse(annotations.value), int({position}) - 1)")

    return entities.withColumns({column: get_last_value(column) for column in columns})


def build_file_view(entities: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each file, with the given annotations as columns."""
    annotated = with_annotation_columns(entities, *columns)
    return get_latest_versions(annotated).filter("entity_type = 'file'")


def with_lowercase_md5(df: DataFrame) -> DataFrame:
    """Lowercase ``md5`` for comparison, since source checksums may be in either case."""
    return df.withColumn("md5", lower("md5"))


def join_versions_to_handles(entities: DataFrame, handles: DataFrame) -> DataFrame:
    """Inner-join entity versions that have a checksum to their file handles."""
    versions = with_lowercase_md5(
        entities.filter("md5 IS NOT NULL AND handle_id IS NOT NULL")
    )
    return skew_join(versions, handles, ["handle_id"], "inner")


def find_first_entities_by_md5(
    lookups: DataFrame, entities: DataFrame, order_by: Sequence[ColumnLike] = ()
) -> DataFrame:
    """Find the first matching entity version for each distinct ``md5`` and ``parent_id`` pair.

    A null ``parent_id`` matches any folder, and unmatched pairs are kept. Ties in ``order_by`` are
    broken by the lowest entity ID and version number.
    """
    join_keys = ["md5", "parent_id"]
    lookup_pairs = (
        with_lowercase_md5(lookups.filter("md5 IS NOT NULL"))
        .select(*join_keys)
        .distinct()
    )
    candidates = with_lowercase_md5(entities.filter("md5 IS NOT NULL")).withColumn(
        "_scope", expr("explode(array_distinct(array(parent_id, NULL)))")
    )
    first_matches = first_per_key(
        candidates, ["md5", "_scope"], [*order_by, *ENTITY_KEY]
    )
    return null_safe_join(
        lookup_pairs,
        first_matches.selectExpr("md5", "_scope AS parent_id", *ENTITY_KEY, "name"),
        join_keys,
    )


def check_dataset_presence(datasets: DataFrame, entities: DataFrame) -> DataFrame:
    """Report whether each distinct ``datasetid`` appears as an annotation on any file."""
    existing_ids = build_file_view(entities, "datasetid").selectExpr(
        "datasetid", "'exists' AS status"
    )
    requested_ids = datasets.select("datasetid").dropna().distinct()
    return requested_ids.join(existing_ids.distinct(), "datasetid", "left").fillna(
        {"status": "not_exists"}
    )


def compute_collection_coverage(files: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute each collection's catalog coverage and pending bytes, matching files by checksum."""
    registered_md5s = (
        with_lowercase_md5(build_file_view(entities))
        .selectExpr("md5", "true AS held")
        .distinct()
    )
    file_sizes = files.selectExpr("collection_id", "lower(md5sum) AS md5", "size")
    return (
        skew_join(file_sizes, registered_md5s, ["md5"])
        .groupBy("collection_id")
        .agg(
            *exprs(
                "count(*) AS n_files",
                "count(held) AS n_registered",
                "count(held) / count(*) AS coverage",
                f"{total_bytes('if(held, NULL, size)')} AS pending_bytes",
            )
        )
    )


def find_versions_with_bad_handles(
    entities: DataFrame, handles: DataFrame
) -> DataFrame:
    """Find file versions with a missing handle or an MD5 mismatch, labelled in ``finding``."""
    handle_checksums = handles.selectExpr("handle_id", "content_md5", "true AS found")
    checked = skew_join(
        entities.filter("entity_type = 'file'"), handle_checksums, ["handle_id"]
    ).selectExpr(
        *entities.columns,
        """CASE WHEN found IS NULL THEN 'no_handle'
                WHEN lower(md5) != lower(content_md5) THEN 'md5_differs' END AS finding""",
    )
    return checked.filter("finding IS NOT NULL")


def find_integrity_issues(entities: DataFrame, handles: DataFrame) -> DataFrame:
    """Find missing or unused handles, checksum mismatches and orphaned entities."""
    columns = (*ENTITY_KEY, "handle_id")
    orphans = skew_join(
        get_latest_versions(entities).filter("parent_id IS NOT NULL"),
        entities.selectExpr("entity_id AS parent_id").distinct(),
        ["parent_id"],
        "left_anti",
    )
    unused_handles = handles.join(
        entities.select("handle_id").distinct(), "handle_id", "left_anti"
    )
    return (
        find_versions_with_bad_handles(entities, handles)
        .select("finding", *columns)
        .union(orphans.selectExpr("'no_parent'", *columns))
        .union(
            unused_handles.selectExpr("'unused_handle'", "NULL", "NULL", "handle_id")
        )
    )


def compute_folder_totals(entities: DataFrame, handles: DataFrame) -> DataFrame:
    """Compute each folder's path, depth, direct file count and recursive file and byte totals.

    Files are pre-aggregated per folder, so only folders take part in the tree traversal. Folders in
    or below a cycle are excluded.
    """
    latest_versions = materialize(
        get_latest_versions(entities).select(
            "entity_id", "entity_type", "parent_id", "name", "handle_id"
        )
    )
    nodes = latest_versions.filter("entity_type IN ('folder', 'project')").selectExpr(
        "entity_id AS node", "parent_id AS parent", "struct(entity_id, name) AS step"
    )
    resolved_paths = find_roots(nodes, "step").filter("ended")
    direct_totals = (
        skew_join(
            latest_versions.filter("entity_type = 'file'"), handles, ["handle_id"]
        )
        .groupBy(col("parent_id").alias("node"))
        .agg(*exprs("count(*) AS n", f"{total_bytes('content_size')} AS bytes"))
    )
    subtree_totals = (
        resolved_paths.join(direct_totals, "node")
        .selectExpr("node", "n", "bytes", "explode(trail.entity_id) AS entity_id")
        .groupBy("entity_id")
        .agg(
            *exprs(
                "sum(n) FILTER (WHERE node = entity_id) AS n_direct",
                "sum(n) AS n_files",
                "sum(bytes) AS total_bytes",
            )
        )
    )
    folders = resolved_paths.selectExpr(
        "node AS entity_id",
        "array_join(trail.name, '/') AS folder_path",
        "size(trail) - 1 AS depth",
    )
    return folders.join(subtree_totals, "entity_id", "left").fillna(0)
