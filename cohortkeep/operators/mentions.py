"""Match the local paths referenced in sample templates to the files uploaded with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode_outer, expr, lit, size, split

from cohortkeep.functions.paths import basename
from cohortkeep.operators.hot_keys import join_in_blocks
from cohortkeep.operators.records import is_slot_sql
from cohortkeep.operators.relational import drop_missing, skew_join
from cohortkeep.operators.templates import explode_template_rows
from cohortkeep.operators.wide import map_values_sql
from cohortkeep.sources.scratch import materialize_as_table

_SAMPLE_COLUMNS = ("subjectkey", "experiment_id", "sample_id_original")
_FILE_COLUMNS = ("file_id", "file_remote_path", "md5sum", "size")
_JOIN_KEY = ("submission_id", "local_path")


def extract_file_references(template_chunks: DataFrame) -> DataFrame:
    """Return one row per populated file slot in the parsed sample templates."""
    slots = expr(f"map_filter(cells, (name, cell) -> {is_slot_sql('name')})")
    rows = explode_template_rows(template_chunks, "submission_id", "file_id")
    slot_rows = rows.select(
        "*", explode_outer(slots).alias("column_name", "local_path")
    )
    return drop_missing(slot_rows, "local_path").selectExpr(
        "submission_id",
        "file_id AS sheet_file_id",
        "row_no",
        "column_name",
        "local_path",
        "cells[column_name || '_type'] AS declared_type",
        *map_values_sql("cells", _SAMPLE_COLUMNS),
    )


def match_file_references(references: DataFrame, files: DataFrame) -> DataFrame:
    """Match each reference to its submission's files by path suffix, comparing whole segments.

    Every match, unmatched reference and unmatched file gets a ``verdict``. Joining on an ends-with
    condition would compare all files of a submission, or of a basename, with all references.
    Instead, each file path is truncated to every depth at which its basename is referenced, which
    makes this an equi-join whose cost scales with its output.
    """
    references = materialize_as_table(references)
    files = files.select("submission_id", *_FILE_COLUMNS)
    depths = references.select(
        "submission_id",
        basename("local_path").alias("basename"),
        size(split("local_path", "/")).alias("depth"),
    )
    keyed_files = files.withColumn("basename", basename("file_remote_path"))
    suffixes = skew_join(
        keyed_files, depths.distinct(), ["submission_id", "basename"], "inner"
    ).selectExpr(
        *files.columns, "substring_index(file_remote_path, '/', -depth) AS local_path"
    )
    ref_keys = references.select(*_JOIN_KEY).distinct()
    matched = materialize_as_table(
        skew_join(suffixes, ref_keys, _JOIN_KEY, "left_semi")
    )

    counts = matched.groupBy(*_JOIN_KEY).agg(count("*").alias("n_files"))
    pairs = join_in_blocks(
        skew_join(references, counts, _JOIN_KEY), matched, _JOIN_KEY, "left"
    )
    verdicts = pairs.selectExpr(
        *references.columns,
        *_FILE_COLUMNS,
        """CASE WHEN n_files IS NULL THEN 'not_uploaded'
                WHEN n_files = 1 THEN 'matched'
                ELSE 'ambiguous' END AS verdict""",
    )
    unreferenced = files.join(matched, "file_id", "left_anti")
    return verdicts.unionByName(
        unreferenced.withColumn("verdict", lit("not_described")),
        allowMissingColumns=True,
    )
