"""Column expressions, fold assignment and staging helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    desc,
    floor,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cohortkeep.functions.columns import ColumnLike
from cohortkeep.operators.membership import select_one_per_key
from cohortkeep.sources.scratch import (
    materialize_as_table,
    create_scratch_dir,
    scratch_scope,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Maximum number of top-k candidates to sort in a single task.
_MAX_CONTENDERS = 2_000_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` (null as empty) to avoid column name collisions."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``text`` (null as empty) with a composite ``row`` key of document ID and text hash.

    The key sorts by ``row.doc_id``, with nulls last.
    """
    return docs.select(_row_key().alias("row"), text_or_empty().alias("text"))


def filter_by_row_keys(
    docs: DataFrame, selected_keys: DataFrame, all_keys: DataFrame
) -> DataFrame:
    """Keep one document per key in ``selected_keys``, a subset of ``all_keys``.

    Only a small share of the texts is shuffled.
    """
    keyed_docs = docs.select(_row_key().alias("row"), struct("*").alias("doc"))
    return select_one_per_key(keyed_docs, "row", selected_keys, all_keys).select(
        "doc.*"
    )


def _row_key() -> Column:
    doc_id = col("doc_id").cast("bigint")
    text_hash = xxhash64(text_or_empty())
    return struct(
        doc_id.isNull().alias("last"), doc_id.alias("doc_id"), text_hash.alias("text")
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``. Null IDs never match."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Derive a temporary column name that avoids collisions, even if a prefix is added to it."""
    while any(column.lower().endswith(name) for column in rows.columns):
        name += "_"
    return name


def update_text(docs: DataFrame, text: Column, is_changed: Column) -> DataFrame:
    """Replace ``text`` where ``is_changed`` is true, and update ``n_chars`` if it exists."""
    docs = docs.withColumn("text", when(is_changed, text).otherwise(col("text")))
    if (dtype := dict(docs.dtypes).get("n_chars")) not in ("int", "bigint"):
        return docs
    n_chars = when(is_changed, length("text").cast(dtype)).otherwise(col("n_chars"))
    return docs.withColumn("n_chars", n_chars)


def top_k_by_count(counts: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the top ``limit`` rows of a materialized table, ordered by ``n`` descending, then key.

    A plain top-k sends every partition's top rows to a single task, whose input grows with the
    number of partitions. To avoid this, a histogram first finds a count threshold that enough rows
    meet. If too many candidates remain, such as when most counts are 1, they are ranked in parallel
    with ``add_row_positions``.
    """
    histogram = (
        counts.groupBy(floor(4 * log2("n"))).agg(F.min("n"), count("*")).collect()
    )
    threshold = None
    n_rows = 0
    order_by = [desc("n"), key]
    for _, bin_min, bin_size in sorted(histogram, reverse=True):
        if n_rows < limit:
            threshold, n_rows = bin_min, n_rows + bin_size
    candidates = counts.filter(col("n") >= lit(threshold))
    if n_rows > max(limit, _MAX_CONTENDERS):
        candidates = add_row_positions(candidates, order_by).filter(
            col("position") < limit
        )
    return candidates.select(counts.columns).orderBy(*order_by).limit(limit)


def add_row_positions(
    rows: DataFrame, order_by: Sequence[ColumnLike], within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group and the group's ``total`` row count.

    The input must be materialized. A window function would sort each group in a single task.
    Instead, rows are range-partitioned, which may split a group or tied rows across partitions, and
    the cumulative sum runs over just one count per partition and group.
    """
    row_id = monotonically_increasing_id()
    sort_keys = [*within, *order_by, "_serial"]
    sorted_rows = rows.withColumn("_serial", row_id).repartitionByRange(*sort_keys)
    sorted_rows = sorted_rows.sortWithinPartitions(*sort_keys)
    group_key = struct(lit(0), *within).alias("_group")
    indexed_rows = sorted_rows.drop("_serial").select(
        "*", group_key, spark_partition_id().alias("_range")
    )
    indexed_rows = stage(indexed_rows.withColumn("_serial", row_id))
    group_window = Window.partitionBy("_group")
    row_count = count("*")
    n_preceding = F.sum(row_count).over(group_window.orderBy("_range")) - row_count
    partition_offsets = indexed_rows.groupBy("_group", "_range").agg(
        (n_preceding - F.min("_serial")).alias("_shift"),
        F.sum(row_count).over(group_window).alias("total"),
    )
    position = (col("_serial") + col("_shift")).alias("position")
    return indexed_rows.join(stage(partition_offsets), ["_group", "_range"]).select(
        *rows.columns, position, "total"
    )


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its shuffle files."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize_as_table(rows)


def stage_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` like ``stage``, then delete its intermediate tables."""
    path = f"{create_scratch_dir(spark)}/rows"
    with scratch_scope(spark):
        result = compute()
        with _shuffle_cleanup_enabled(spark):
            result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Shuffles here are as large as the corpus and are no longer needed once a table is written.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
