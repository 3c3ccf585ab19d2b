"""Read raw text files of any size in record-aligned chunks, with multiple tasks per file.

Spark's built-in readers assign a CSV file with quoted line breaks to a single task, cannot number
the lines of a split file, and silently skip names that start with ``.`` or ``_``. Here, tasks first
compute statistics for the byte ranges of each large file in parallel. Prefix sums over these then
determine whether each range starts inside quotes, where its records end and how many precede it. As
a result, a file is read twice, but none of its text is shuffled.
"""

from __future__ import annotations

import os
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cohortkeep.functions.text import utf8_text
from cohortkeep.operators.hot_keys import spread
from cohortkeep.sources import byte_ranges
from cohortkeep.sources.scratch import materialize, materialize_as_table
from cohortkeep.tuning import CHUNK_BYTES

# The first range must fit a byte-order mark plus the second range's lookbehind bytes.
_MIN_CHUNK_BYTES = 8


def list_files(
    spark: SparkSession, folder: str, base_uri: str | None = None
) -> DataFrame:
    """List the ``uri``, ``root``, ``path`` and ``size`` of every file under a folder.

    Includes hidden files. The executors traverse the directory tree one level at a time.

    Args:
        folder: A path accessible to all executors, or a URI that Arrow can open.
        base_uri: The prefix that replaces the folder in ``uri``. Defaults to the folder itself.
    """
    root = lit(folder if ":/" in folder else os.path.abspath(folder)).alias("root")
    folders = spark.range(1).select(root, lit("").alias("path"))
    levels = []
    while not folders.isEmpty():
        schema = "root string, path string, size bigint"
        levels.append(
            materialize(spread(folders).mapInArrow(byte_ranges.list_children, schema))
        )
        folders = levels[-1].where("size IS NULL")
    uri = concat(lit((base_uri or folder).rstrip("/")), "path")
    return (
        reduce(DataFrame.union, levels).where("size IS NOT NULL").withColumn("uri", uri)
    )


def plan_chunks(files: DataFrame, *, quoted: bool) -> DataFrame:
    """Split listed files into chunks of about ``CHUNK_BYTES`` that end on record boundaries.

    Args:
        quoted: Whether the files are CSV. Otherwise every line is a record, even an empty one.

    Returns:
        The input columns, plus each chunk's ``start``, ``end`` and ``records_before`` count. Files
        larger than one chunk also get file-level ``is_utf8`` and ``marks`` values. A file flagged
        as irregular is kept as a single chunk.
    """
    chunk_bytes = max(CHUNK_BYTES.of(files.sparkSession), _MIN_CHUNK_BYTES)
    ranges = (
        files.where(col("size") > chunk_bytes)
        .withColumn(
            "start", explode(sequence(lit(0), col("size") - 1, lit(chunk_bytes)))
        )
        .withColumn("end", least(col("start") + chunk_bytes, "size"))
    )
    add_stats = partial(byte_ranges.with_survey, quoted=quoted)
    range_stats = spread(ranges).mapInArrow(
        add_stats, _extend_schema(ranges, byte_ranges.RANGE_STATS_SCHEMA)
    )

    file_window = Window.partitionBy("root", "path")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    in_quotes = coalesce(F.sum("n_quotes").over(preceding_window) % 2, lit(0)).cast(
        "int"
    )
    is_regular = col("marks") < byte_ranges.IRREGULAR
    prefix_aggs = {
        "start": F.max("reading.last_end"),
        "records_before": F.sum("reading.n_records"),
    }
    chunks = (
        range_stats.withColumn("reading", get("readings", in_quotes))
        .withColumn("marks", bit_or("reading.marks").over(file_window))
        .select(
            *files.columns,
            *(
                coalesce(when(is_regular, agg.over(preceding_window)), lit(0)).alias(
                    name
                )
                for name, agg in prefix_aggs.items()
            ),
            when(col("end") == col("size"), col("end"))
            .when(is_regular, col("reading.last_end"))
            .alias("end"),
            bool_and("is_utf8").over(file_window).alias("is_utf8"),
            "marks",
        )
        .where("end > 0")
    )
    small_files = files.where(col("size") <= chunk_bytes)
    small_files = small_files.selectExpr(
        "*", "0L AS start", "0L AS records_before", "size AS end"
    )
    return materialize_as_table(
        chunks.unionByName(small_files, allowMissingColumns=True)
    )


def read_chunks(chunks: DataFrame) -> DataFrame:
    """Add each planned chunk's ``text``, which is null unless the whole file is valid UTF-8."""
    ranges = chunks.withColumn("end", expr("if(is_utf8 IS false, start, end)"))
    schema = _extend_schema(ranges, byte_ranges.CONTENT_SCHEMA)
    contents = spread(ranges).mapInArrow(byte_ranges.with_content, schema)
    text = when(col("start") == 0, utf8_text("content")).otherwise(
        expr("string(content)")
    )
    return (
        contents.withColumn(
            "is_utf8", expr("coalesce(is_utf8, is_valid_utf8(string(content)))")
        )
        .withColumn("text", when(col("is_utf8"), text))
        .drop("content")
    )


def _extend_schema(df: DataFrame, extra_fields: pa.Schema) -> StructType:
    return StructType([*df.schema, *from_arrow_schema(extra_fields)])
