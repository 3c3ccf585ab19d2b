"""Skew-resistant joins, counts, ordering and numbering that split hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    unix_seconds,
    xxhash64,
)

from cohortkeep.functions.columns import sql_name
from cohortkeep.operators.relational import null_safe_join
from cohortkeep.sources.scratch import materialize, materialize_as_table

NUM_SALTS = 4096
BLOCK_ROWS = 256
_TIME_BUCKET_SECONDS = 60


def _salt(columns: Sequence[str]) -> Column:
    return pmod(xxhash64(*columns), lit(NUM_SALTS))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions, for work that is far larger than its input.

    Adaptive execution sizes partitions by input size and would coalesce that work into one task.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def join_in_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe inner or left join on keys that may have many rows on both sides.

    Adaptive execution detects skew by input size, so it misses a few thousand rows that fan out to
    millions. The right side's keys are therefore counted eagerly. If none has many rows, a plain
    join is used. Otherwise the rows of each hot key are split into blocks on both sides, and the
    block pairs are distributed across tasks.
    """

    def count_by_key(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*keys).agg(count("*").alias(name))

    high_fanout = f"_n_right > {BLOCK_ROWS // 4}"
    if count_by_key(right, "_n_right").filter(high_fanout).isEmpty():
        return null_safe_join(left, right, keys, how)
    row_hash = xxhash64(monotonically_increasing_id())
    left, right = (
        materialize(rows.withColumn("_lot", row_hash)) for rows in (left, right)
    )
    counts = null_safe_join(
        count_by_key(left, "_n_left"), count_by_key(right, "_n_right"), keys, "inner"
    )
    hot_keys = materialize_as_table(
        counts.filter(f"_n_left * _n_right > {BLOCK_ROWS**2}")
    )

    def drop_hot_keys(rows: DataFrame) -> DataFrame:
        return null_safe_join(rows, hot_keys, keys, "left_anti").drop("_lot")

    def assign_blocks(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        blocks = null_safe_join(rows, hot_keys, keys, "inner").selectExpr(
            "* EXCEPT (_lot, _n_left, _n_right)",
            f"pmod(_lot, ceil(_n{side} / {BLOCK_ROWS})) AS {side}",
            f"explode(sequence(0, ceil(_n{other_side} / {BLOCK_ROWS}) - 1)) AS {other_side}",
        )
        return spread(
            blocks.withColumn("_cell", struct(*keys, "_left", "_right")), "_cell"
        )

    plain_join = null_safe_join(drop_hot_keys(left), drop_hot_keys(right), keys, how)
    right_blocks = assign_blocks(right, "_right", "_left").drop(
        *keys, "_left", "_right"
    )
    block_join = assign_blocks(left, "_left", "_right").join(right_blocks, "_cell")
    return plain_join.union(block_join.select(*map(sql_name, plain_join.columns)))


def compute_salted_group_sizes(
    rows: DataFrame, key: str, id_columns: Sequence[str]
) -> DataFrame:
    """Return the row count of each duplicated ``key``, repeated for every salt among its rows.

    Rows are counted by key and salt first, so only a hot key's partial counts go to a single task.

    Args:
        id_columns: The columns that identify a row, which are hashed to derive the salt.
    """
    return (
        rows.groupBy(key, _salt(id_columns).alias("_salt"))
        .count()
        .select(
            key, "_salt", F.sum("count").over(Window.partitionBy(key)).alias("_size")
        )
        .filter("_size > 1")
    )


def with_group_size(
    rows: DataFrame,
    key: str,
    id_columns: Sequence[str],
    name: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add column ``name`` with the number of rows sharing a non-null ``key``, using a salted join.

    Args:
        sizes: The result of ``compute_salted_group_sizes`` for these rows, if already computed.
    """
    if sizes is None:
        sizes = compute_salted_group_sizes(rows, key, id_columns)
    joined = rows.withColumn("_salt", _salt(id_columns)).join(
        sizes, [key, "_salt"], "left"
    )
    return joined.selectExpr(
        *map(sql_name, rows.columns), f"coalesce(_size, 1) AS {name}"
    )


def with_previous_value(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the non-null ``value`` of the previous response with the same keys.

    Responses are ordered by ``fetched_at`` and then ``response_id``. Each key's history is split
    into one-minute buckets that are sorted independently, and only the last value of each bucket is
    carried over to the next.
    """
    order_by = ("fetched_at", "response_id")
    bucketed = rows.withColumn(
        "_slice", floor(unix_seconds("fetched_at") / _TIME_BUCKET_SECONDS)
    )
    previous_bucket_values = (
        bucketed.groupBy(*keys, "_slice")
        .agg(max_by(value, struct(*order_by)).alias("_handed"))
        .withColumn(
            "_handed", lag("_handed").over(Window.partitionBy(*keys).orderBy("_slice"))
        )
    )
    lag_in_bucket = lag(value).over(
        Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    )
    return (
        bucketed.join(previous_bucket_values, [*keys, "_slice"])
        .withColumn(name, coalesce(lag_in_bucket, "_handed"))
        .drop("_slice", "_handed")
    )


def with_surrogate_id(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Assign deterministic, distinct positive integer IDs to rows with unique keys.

    Rows are numbered within each salt and the sequences are interleaved, which leaves gaps but
    avoids a global sort.
    """
    rank = row_number().over(Window.partitionBy("_salt").orderBy(*keys)).cast("bigint")
    return (
        rows.withColumn("_salt", _salt(keys))
        .withColumn(name, (rank - 1) * NUM_SALTS + col("_salt") + 1)
        .drop("_salt")
    )
