"""Parse and validate submitted CSV templates.

A template has its name and version on line 1 and its header on line 2, followed by the data rows.
Headers differ from file to file, so a single CSV scan over all of them would misalign the columns.
Each file is parsed separately instead, and its rows become maps from column name to cell value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    contains,
    exists,
    expr,
    get,
    lit,
    posexplode,
    size,
    split,
    transform,
    when,
)

from cohortkeep.functions.columns import exprs
from cohortkeep.functions.formats import csv_cells, split_csv_records
from cohortkeep.functions.text import lookup_term, utf8_text
from cohortkeep.operators.hot_keys import spread
from cohortkeep.operators.relational import first_per_key, skew_join
from cohortkeep.terms import (
    SAMPLE_TEMPLATE,
    SUBJECT_TEMPLATE,
    TEMPLATES,
    TISSUE_TEMPLATE,
)

# Required headers for each template, in alphabetical order.
REQUIRED_HEADERS = {
    SAMPLE_TEMPLATE: "experiment_id,sample_id_original,src_subject_id,subjectkey",
    SUBJECT_TEMPLATE: "subjectkey",
    TISSUE_TEMPLATE: "subjectkey",
}
# Templates that list a submission's donor GUIDs, in order of preference.
GUID_TEMPLATES = (SAMPLE_TEMPLATE, SUBJECT_TEMPLATE)
ROWS_PER_CHUNK = 500

_UNREADABLE_REASON_SQL = (
    "CASE WHEN is_utf8 IS NULL THEN 'no_content' WHEN NOT is_utf8 THEN 'not_utf8' END"
)


def _decode_objects(objects: DataFrame) -> DataFrame:
    return _decode_content(objects.selectExpr("uri AS file_remote_path", "content"))


def _decode_content(files: DataFrame) -> DataFrame:
    is_utf8 = expr("is_valid_utf8(string(content))")
    return files.withColumns({"is_utf8": is_utf8, "text": utf8_text("content")}).drop(
        "content"
    )


def filter_by_manifest_types(objects: DataFrame, types: Sequence[str]) -> DataFrame:
    """Keep the objects that mention one of the manifest types, to avoid shuffling other content."""
    content = col("content").cast("string")
    return objects.filter(exists(lit(list(types)), lambda name: content.contains(name)))


def summarize_objects(
    objects: DataFrame, types: Sequence[str] = TEMPLATES
) -> DataFrame:
    """Return an ``is_utf8`` flag and the ``mentioned`` manifest types for each object.

    Content is searched in the scan stage. A summary is only a few bytes, so a job can reuse it to
    choose manifests and reject files without decoding or shuffling any content again.
    """
    if unknown := set(types).difference(TEMPLATES):
        raise ValueError(
            f"Unknown manifest types {sorted(unknown)}. Choose from {TEMPLATES}."
        )
    mentioned = F.filter(lit(list(types)), lambda name: contains("text", name))
    return _decode_objects(objects).select(
        "file_remote_path", "is_utf8", mentioned.alias("mentioned")
    )


def find_unreadable_files(files: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the files that have no content or are not valid UTF-8, each with a ``reason``."""
    return (
        skew_join(files, summaries, ["file_remote_path"])
        .selectExpr(
            "file_id",
            "submission_id",
            "file_remote_path",
            f"{_UNREADABLE_REASON_SQL} AS reason",
        )
        .filter("reason IS NOT NULL")
    )


def parse_templates(
    files: DataFrame, objects: DataFrame, how: str = "inner"
) -> DataFrame:
    """Split each file into chunks of unparsed ``data_rows`` to process large files in parallel.

    Each chunk has its file's columns, template name, template version and ``header``, plus its row
    offset in ``rows_before``. A file without data rows yields one chunk.
    """
    return _parse_whole_files(
        skew_join(files, _decode_objects(objects), ["file_remote_path"], how)
    )


def parse_contents(files: DataFrame) -> DataFrame:
    """Like ``parse_templates``, for files that already have a ``content`` column."""
    return _parse_whole_files(_decode_content(files))


def _parse_whole_files(decoded: DataFrame) -> DataFrame:
    parts = decoded.selectExpr(
        "*", "0L AS records_before", "cast(NULL AS array<string>) AS head"
    )
    return spread(parse_parts(parts, *decoded.drop("is_utf8", "text").columns))


def extract_template_headers(parts: DataFrame) -> DataFrame:
    """Extract each file's first two records from its parts, as the array ``head``."""
    first_records = posexplode(F.slice(split_csv_records("text"), 1, 2))
    records = parts.select("file_remote_path", "records_before", first_records)
    head = (
        expr(f"max(col) FILTER (WHERE records_before + pos = {n})") for n in range(2)
    )
    return records.groupBy("file_remote_path").agg(array(*head).alias("head"))


def parse_parts(parts: DataFrame, *keep_cols: str) -> DataFrame:
    """Like ``parse_templates``, for file parts whose ``text`` is split on record boundaries.

    Each part must also have its record offset in ``records_before`` and, unless it covers the whole
    file, the file's ``head``.
    """
    offsets_sql = (
        f"sequence(0, greatest(array_size(records) - in_head - 1, 0), {ROWS_PER_CHUNK})"
    )
    head = coalesce("head", "records")
    return (
        parts.withColumn("records", split_csv_records("text"))
        .withColumns(
            {"title": csv_cells(get(head, 0)), "header": csv_cells(get(head, 1))}
        )
        .withColumn("in_head", expr("int(greatest(2 - records_before, 0))"))
        .selectExpr("*", f"explode({offsets_sql}) AS skipped")
        .selectExpr(
            *keep_cols,
            "is_utf8",
            "nullif(get(title, 0), '') AS template_name",
            "nullif(get(title, 1), '') AS template_version",
            "coalesce(header, array()) AS header",
            "records_before + in_head - 2 + skipped AS rows_before",
            f"slice(records, in_head + skipped + 1, {ROWS_PER_CHUNK}) AS data_rows",
        )
    )


def explode_template_rows(chunks: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode chunks into one row per data row, with ``keep_cols``, ``row_no`` and a ``cells`` map.

    For duplicate headers only the first column is kept, and unnamed columns are dropped. Empty and
    missing cells are null.
    """
    names_sql = """transform(header,
        (name, index) -> if(name != '' AND array_position(header, name) = index + 1, name, NULL))"""
    entries_sql = """zip_with(names, cells,
        (name, cell) -> struct(name AS name, if(cell = '', NULL, cell) AS cell))"""
    return (
        chunks.selectExpr("*", f"{names_sql} AS names")
        .selectExpr("*", "posexplode_outer(data_rows) AS (row_index, data_row)")
        .filter("row_index IS NOT NULL")
        .withColumn("cells", csv_cells("data_row"))
        .selectExpr(
            *keep_cols,
            "bigint(rows_before + row_index + 1) AS row_no",
            f"map_from_entries(filter({entries_sql}, pair -> pair.name IS NOT NULL)) AS cells",
        )
    )


def find_manifest_candidates(files: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return one row per data file and ``manifest_type`` mentioned anywhere in its text."""
    mentions = summaries.selectExpr(
        "file_remote_path", "explode_outer(mentioned) AS manifest_type"
    )
    return skew_join(
        files.select("submission_id", "file_pos", "file_id", "file_remote_path"),
        mentions.filter("manifest_type IS NOT NULL"),
        ["file_remote_path"],
        "inner",
    )


def choose_manifests(files: DataFrame, summaries: DataFrame) -> DataFrame:
    """For each submission and manifest type, select the first data file that mentions the type."""
    return (
        find_manifest_candidates(files, summaries)
        .groupBy("submission_id", "manifest_type")
        .agg(
            *exprs(
                "min(struct(file_pos, file_id, file_remote_path)) AS chosen",
                "count(*) AS n_candidates",
            )
        )
        .select(
            "submission_id",
            "manifest_type",
            "chosen.file_id",
            "chosen.file_remote_path",
            "n_candidates",
        )
    )


def choose_guid_manifests(files: DataFrame, objects: DataFrame) -> DataFrame:
    """Select each submission's sample manifest, falling back to its subject manifest."""
    priority = array_position(lit(list(GUID_TEMPLATES)), col("manifest_type"))
    candidates = find_manifest_candidates(
        files, summarize_objects(objects, GUID_TEMPLATES)
    )
    return first_per_key(
        candidates, ["submission_id"], [priority, "file_pos", "file_id"]
    )


def with_guids(chunks: DataFrame) -> DataFrame:
    """Add each chunk's distinct ``guids``, or null if it has no ``subjectkey`` column."""
    guid_index = expr("int(array_position(header, 'subjectkey')) - 1")
    cells = transform("data_rows", lambda row: get(csv_cells(row), guid_index))
    guids = array_except(cells, expr("array('', NULL)"))
    return chunks.withColumn("guids", when(guid_index >= 0, guids))


def explode_guids(chunks: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``guids`` into one row per chunk and ``guid``."""
    return chunks.selectExpr(*keep_cols, "explode_outer(guids) AS guid").filter(
        "guid IS NOT NULL"
    )


def validate_templates(chunks: DataFrame) -> DataFrame:
    """Return a validation ``verdict`` per parsed data file, with total and ragged row counts."""
    required_headers = split(lookup_term("template_name", REQUIRED_HEADERS), ",")
    ragged_rows = F.filter(
        "data_rows", lambda row: size(csv_cells(row)) != size("header")
    )
    return (
        chunks.withColumns(
            {"absent": array_except(required_headers, "header"), "ragged": ragged_rows}
        )
        .groupBy("file_id", "submission_id", "template_name", "is_utf8", "absent")
        .agg(
            *exprs(
                "sum(array_size(data_rows)) AS n_rows",
                "sum(array_size(ragged)) AS n_ragged",
            )
        )
        .selectExpr(
            "file_id",
            "submission_id",
            "template_name",
            f"""coalesce({_UNREADABLE_REASON_SQL}, CASE
                WHEN absent IS NULL THEN 'unknown_template'
                WHEN array_size(absent) > 0 THEN 'missing_columns'
                WHEN n_rows = 0 THEN 'no_rows'
                ELSE 'ok' END) AS verdict""",
            "nullif(array_join(absent, ','), '') AS missing_columns",
            "n_rows",
            "n_ragged",
        )
    )
