"""Filter, join and deduplication helpers with well-defined null handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, map_from_entries
from pyspark.sql.types import MapType

from cohortkeep.functions.columns import ColumnLike, sql_name
from cohortkeep.functions.text import MISSING_MARKERS

Keys = str | Sequence[str] | DataFrame | None


def require_columns(df: DataFrame, *names: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` if any of the given columns is missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"The input lacks the columns {missing}. It has {df.columns}.")
    return df


def normalize_columns(df: DataFrame, *required: str) -> DataFrame:
    """Lowercase the column names of a manually edited sheet and check for the required columns."""
    return require_columns(df.toDF(*(name.lower() for name in df.columns)), *required)


def filter_by_keys(df: DataFrame, column: str, keys: Keys) -> DataFrame:
    """Keep the rows whose ``column`` is in ``keys``, or all rows if no keys are given.

    ``keys`` may be a single value, a list, or a DataFrame of any size that has that column.
    """
    if isinstance(keys, DataFrame):
        return skew_join(df, keys.select(column).distinct(), [column], "left_semi")
    return df.filter(col(column).isin(as_texts(keys))) if keys else df


def exclude_keys(
    df: DataFrame, column: str, keys: str | Sequence[str] | None
) -> DataFrame:
    """Drop the rows whose ``column`` is in ``keys``. Unlike ``NOT IN``, this keeps nulls."""
    return df.filter(~col(column).isin(as_texts(keys)).eqNullSafe(True)) if keys else df


def as_texts(keys: str | Sequence[str]) -> list[str]:
    """Convert one or more keys to a list of strings, since the archive's IDs are strings."""
    return [keys] if isinstance(keys, str) else [str(key) for key in keys]


def keys_to_dataframe(spark: SparkSession, column: str, keys: Keys) -> DataFrame | None:
    """Return the keys as a single-column DataFrame, or None if no keys are given."""
    if isinstance(keys, DataFrame):
        return keys.select(column)
    return (
        spark.range(1).select(explode(lit(as_texts(keys))).alias(column))
        if keys
        else None
    )


def drop_missing(df: DataFrame, *columns: str) -> DataFrame:
    """Drop the rows that have a null or a missing-value marker in any of the given columns."""
    for column in columns:
        df = df.filter(~col(sql_name(column)).isin(*MISSING_MARKERS))
    return df


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row per key. Each task shuffles one row per key, so hot keys stay cheap."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", row_number).filter("_rank = 1").drop("_rank")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on shared key columns with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{sql_name(key)} <=> {sql_name(aliases[key])}" for key in keys
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on keys that may be skewed. Null keys never match.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A plain join to a table that was just grouped by the same keys reuses that
    partitioning and leaves the hot key in one task. Null-safe keys hash differently, which forces
    a shuffle on both sides, unless Spark finds the right side small enough to broadcast.
    """
    keys_not_null = " AND ".join(f"{sql_name(key)} IS NOT NULL" for key in keys)
    return null_safe_join(left, right.filter(keys_not_null), keys, how)


def distinct_with_maps(df: DataFrame) -> DataFrame:
    """Deduplicate rows that may have map columns, ignoring entry order and null-valued entries."""
    map_columns = [
        field.name for field in df.schema if isinstance(field.dataType, MapType)
    ]
    if not map_columns:
        return df.distinct()
    comparable = df.withColumns(
        {name: expr(non_null_entries_sql(name)) for name in map_columns}
    )
    return comparable.distinct().withColumns(
        {name: map_from_entries(name) for name in map_columns}
    )


def non_null_entries_sql(map_column: str) -> str:
    """Return SQL for a map's non-null entries sorted by key, so that maps can be compared."""
    return f"sort_array(filter(map_entries({map_column}), entry -> entry.value IS NOT NULL))"
