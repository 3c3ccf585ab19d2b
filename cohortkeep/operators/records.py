"""Flatten GUID documents into records and extract their elements, lineage and file references.

These are narrow transformations, except for the functions that compare records with each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    transform,
    transform_values,
    when,
)

from cohortkeep.functions import links
from cohortkeep.functions.columns import exprs, sql_name, sql_text
from cohortkeep.functions.entries import map_from_arrays_keep_last
from cohortkeep.functions.identifiers import row_digest
from cohortkeep.functions.paths import build_mirror_uri, s3_bucket, s3_key
from cohortkeep.functions.text import CDATA_START, as_integer, unwrap
from cohortkeep.operators.relational import (
    as_texts,
    distinct_with_maps,
    non_null_entries_sql,
    skew_join,
)
from cohortkeep.operators.wide import collect_column_names, select_with_unique_names
from cohortkeep.settings import Settings

POSITION_COLUMNS = ("response_id", "age_pos", "row_pos")
SLOT_NAME_PATTERN = "data_file[0-9]+"

_STORED_FILES_SQL = f"""map_from_entries(transform(
    filter(coalesce(entries, array()), (e, index) ->
        startswith(e.value, '{CDATA_START}') AND startswith(names[index], 'data_file')
        AND array_position(slice(names, index + 2, size(names)), names[index]) = 0),
    e -> struct(lower(e.name), struct(e.value, e.md5sum, e.size))))"""
_ELEMENTS_WITHOUT_ID_SQL = (
    "map_filter(elements, (name, value) -> name != short_name || '_id')"
)
# Records are duplicates if they match on these columns, their non-ID elements and stored files.
_DEDUP_COLUMNS = ("guid", "short_name", "collection_id", "submission_id", "datasetid")


def is_slot_sql(name_expr: str) -> str:
    """Return a SQL predicate that checks whether an element name is a numbered file slot."""
    return rf"(startswith({name_expr}, 'data_file') AND {name_expr} RLIKE r'\A{SLOT_NAME_PATTERN}\z')"


def explode_raw_records(documents: DataFrame, *, outer: bool = False) -> DataFrame:
    """Explode age blocks to one row per record, with its position and raw ``links`` and ``entries``.

    Args:
        outer: Emit one row with a null ``row_pos`` for each document or block without records.
    """
    response_columns = [
        name for name in documents.columns if name not in ("body", "document")
    ]
    block_columns = (*response_columns, "age_pos", "age_value")
    explode_fn = "posexplode_outer" if outer else "posexplode"
    return (
        documents.selectExpr(
            *response_columns, f"{explode_fn}(document.age) AS (age_pos, age)"
        )
        .selectExpr(
            *response_columns,
            "age_pos",
            "age.value AS age_value",
            "age.dataStructureRow listed",
        )
        .selectExpr(*block_columns, f"{explode_fn}(listed) AS (row_pos, record)")
        .selectExpr(
            *block_columns,
            "row_pos",
            "record.rowNumber AS source_row",
            "string(record.datasetId) AS datasetid",
            "record.links.link AS links",
            "bigint(coalesce(array_size(record.dataElement), 0)) AS n_elements",
            "bigint(coalesce(array_size(record.links.link), 0)) AS n_links",
            "record.dataElement AS entries",
        )
    )


def explode_documents(documents: DataFrame, *, outer: bool = False) -> DataFrame:
    """Like ``explode_raw_records``, but add ``record_id`` and convert the entries to maps.

    Both maps are keyed by lowercase element name. ``elements`` holds every raw value, and
    ``stored_files`` holds the checksum and size of the values that point to a stored object.
    Spark prunes the columns that a job does not read.
    """
    maps = {
        "elements": map_from_arrays_keep_last("names", "entries.value"),
        "stored_files": expr(_STORED_FILES_SQL),
    }
    return (
        explode_raw_records(documents, outer=outer)
        .selectExpr("*", "transform(entries, e -> lower(e.name)) AS names")
        .withColumns(maps)
        .selectExpr(
            "* EXCEPT (entries, names)", "elements[short_name || '_id'] AS record_id"
        )
    )


def with_lineage(records: DataFrame, settings: Settings) -> DataFrame:
    """Add the IDs of the collections and submissions that each record links to.

    ``collection_ids`` and ``submission_ids`` are sorted arrays. ``collection_id`` and
    ``submission_id`` hold the same values as comma-separated strings.
    """
    return records.withColumns(
        {
            "collection_ids": links.extract_linked_ids(
                "links", links.COLLECTION_LINK, links.query_id
            ),
            "submission_ids": links.extract_linked_ids(
                "links",
                links.FILE_LINK,
                lambda href: links.submission_id(href, settings),
            ),
        }
    ).selectExpr(
        "*",
        "array_join(collection_ids, ',') AS collection_id",
        "array_join(submission_ids, ',') AS submission_id",
    )


def with_experiment_ids(records: DataFrame) -> DataFrame:
    """Add a sorted array of the experiment IDs that each record links to."""
    return records.withColumn(
        "experiment_ids",
        links.extract_linked_ids("links", links.EXPERIMENT_LINK, links.query_id),
    )


def with_invalid_links(records: DataFrame, settings: Settings) -> DataFrame:
    """Add an array of the links whose expected ID cannot be parsed, each with a ``reason``."""

    def validate_link(link: Column) -> Column:
        relation = lower(link["rel"])
        href = link["href"]
        query_error = when(isnull(links.query_id(href)), "no_id")
        is_archived = isnotnull(links.extract_archive_folder(href, settings))
        file_error = when(isnull(s3_bucket(href)), "not_s3_uri").when(
            is_archived & isnull(links.submission_id(href, settings)), "no_id"
        )
        reason = when(relation == links.FILE_LINK, file_error).when(
            relation.isin(links.COLLECTION_LINK, links.EXPERIMENT_LINK), query_error
        )
        return struct(
            link["rel"].alias("rel"), href.alias("href"), reason.alias("reason")
        )

    validated_links = transform("links", validate_link)
    return records.withColumn(
        "unreadable_links",
        F.filter(validated_links, lambda link: isnotnull(link["reason"])),
    )


def filter_by_collections(
    records: DataFrame, collection_ids: Sequence[str] | None
) -> DataFrame:
    """Keep the records linked to any of the given collections, or all records if none are given."""
    if not collection_ids:
        return records
    requested_ids = lit(as_texts(collection_ids))
    return records.filter(
        arrays_overlap(col("collection_ids").cast("array<string>"), requested_ids)
    )


def explode_by_collection(records: DataFrame, collection_guids: DataFrame) -> DataFrame:
    """Return one row per record and linked collection, if that collection lists the record's GUID."""
    exploded = records.withColumn(
        "requested_collection_id",
        expr("explode(cast(collection_ids AS array<string>))"),
    )
    memberships = collection_guids.withColumnRenamed(
        "collection_id", "requested_collection_id"
    )
    return skew_join(
        exploded, memberships, ["requested_collection_id", "guid"], "left_semi"
    )


def drop_record_id(records: DataFrame) -> DataFrame:
    """Drop the surrogate ID from ``elements``, since resubmitted records differ only in that ID."""
    return records.withColumn("elements", expr(_ELEMENTS_WITHOUT_ID_SQL))


def _normalize_for_dedup(records: DataFrame) -> DataFrame:
    slot_files_sql = f"map_filter(stored_files, (name, file) -> {is_slot_sql('name')})"
    return drop_record_id(records).withColumn("stored_files", expr(slot_files_sql))


def deduplicate_records(records: DataFrame, *group_columns: str) -> DataFrame:
    """Drop the record IDs and deduplicate the records within each group of ``group_columns``."""
    return distinct_with_maps(
        _normalize_for_dedup(records).select(
            *group_columns, *_DEDUP_COLUMNS, "elements", "stored_files"
        )
    )


def count_duplicates(records: DataFrame) -> DataFrame:
    """Return each record's first occurrence and copy count, shuffling digests instead of content."""
    map_entries = exprs(
        non_null_entries_sql("elements"), non_null_entries_sql("stored_files")
    )
    return (
        _normalize_for_dedup(records)
        .withColumn("content", row_digest(*_DEDUP_COLUMNS, *map_entries))
        .groupBy("guid", "short_name", "datasetid", "content")
        .agg(
            *exprs(
                "min(struct(page, age_pos, row_pos, response_id, record_id)) AS original",
                "count(*) AS n_copies",
            )
        )
        .select("original.*", "guid", "short_name", "datasetid", "n_copies")
        .select(
            *POSITION_COLUMNS,
            "guid",
            "short_name",
            "datasetid",
            "record_id",
            "n_copies",
        )
    )


def extract_referenced_files(records: DataFrame) -> DataFrame:
    """Return one row per stored object that a record references."""
    return (
        records.selectExpr("*", "explode_outer(stored_files) AS (element_name, file)")
        .filter("element_name IS NOT NULL")
        .withColumn("uri", unwrap("file.value"))
        .select(
            *POSITION_COLUMNS,
            "element_name",
            "guid",
            "datasetid",
            "uri",
            s3_bucket("uri").alias("bucket"),
            s3_key("uri").alias("object_key"),
            col("file.md5sum").alias("md5"),
            as_integer("file.size").alias("size"),
        )
    )


def with_file_details(records: DataFrame, settings: Settings) -> DataFrame:
    """Add ``files``, a map from element name to the file's URI, mirror location, checksum and size."""

    def build_file_details(_name: Column, file: Column) -> Column:
        uri = unwrap(file["value"])
        return struct(
            uri.alias("uri"),
            build_mirror_uri(uri, "collection_id", "submission_id", settings).alias(
                "location"
            ),
            file["md5sum"].alias("md5sum"),
            as_integer(file["size"]).alias("size"),
        )

    return records.withColumn(
        "files", transform_values("stored_files", build_file_details)
    )


def pivot_elements(
    records: DataFrame, base_columns: Sequence[str], element_names: Iterable[str]
) -> DataFrame:
    """Select ``base_columns`` and one column per element name from records with file details.

    Stored file values are unwrapped to their URIs, and each file slot is followed by columns for
    its location, checksum and size.
    """
    columns = [(column, sql_name(column)) for column in base_columns]
    for name in element_names:
        element_sql, file_sql = (
            f"elements[{sql_text(name)}]",
            f"files[{sql_text(name)}]",
        )
        is_file = name.startswith("data_file")
        columns.append(
            (
                name,
                f"coalesce({file_sql}.uri, {element_sql})" if is_file else element_sql,
            )
        )
        if re.fullmatch(SLOT_NAME_PATTERN, name):
            file_fields = ("location", "md5sum", "size")
            columns.extend(
                (f"{name}_{field}", f"{file_sql}.{field}") for field in file_fields
            )
    return select_with_unique_names(records, columns)


def pivot_by_record_type(
    records: DataFrame, base_columns: Sequence[str], record_types: Sequence[str]
) -> dict[str, DataFrame]:
    """Return one wide table per record type, with a column for every element found in that type."""
    element_names = records.selectExpr("short_name", "explode(map_keys(elements))")
    collected_names = collect_column_names(
        element_names, separate_tables=len(record_types)
    )
    return {
        record_type: pivot_elements(
            records.filter(col("short_name") == record_type),
            base_columns,
            (name for short_name, name in collected_names if short_name == record_type),
        )
        for record_type in record_types
    }
