"""Expand map columns into wide format, with one column per key.

Records and templates stay as maps for as long as possible. Only exports need their keys as
columns, and only those keys are ever collected to the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, explode, map_keys, posexplode

from cohortkeep.functions.columns import sql_name, sql_text

# Spark's config key for the maximum number of pivot columns, 10,000 by default.
COLUMN_LIMIT_CONF = "spark.sql.pivotMaxValues"
# Whole-stage codegen emits a projection as one method. From about this many map lookups, it is too
# large to JIT-compile and runs ten times slower. Projections that contain a lambda are excluded
# from whole-stage codegen.
_MAX_CODEGEN_COLUMNS = 25


def map_values_sql(map_column: str, keys: Iterable[str]) -> list[str]:
    """Build SQL expressions that select each map key as a column. Missing keys yield null."""
    return [f"{map_column}[{sql_text(key)}] AS {sql_name(key)}" for key in keys]


def collect_column_names(names: DataFrame, separate_tables: int = 0) -> list[Row]:
    """Collect the distinct (group, column name) pairs to the driver.

    Pairs are sorted alphabetically, with a lowercase name before its other case variants.

    Args:
        separate_tables: The number of groups, if each becomes its own table. By default all groups
            form one table.

    Raises:
        ValueError: A table would have more columns than the session's ``COLUMN_LIMIT_CONF`` allows.
    """
    limit = int(names.sparkSession.conf.get(COLUMN_LIMIT_CONF))
    pairs = names.distinct().limit(limit * max(separate_tables, 1) + 1).collect()
    column_counts = Counter(group if separate_tables else None for group, _ in pairs)
    if max(column_counts.values(), default=0) > limit:
        raise ValueError(
            f"A table would have over {limit} columns. Raise {COLUMN_LIMIT_CONF} to go on."
        )
    return sorted(
        pairs, key=lambda pair: (pair[0], pair[1].lower(), pair[1].swapcase())
    )


def make_names_unique(names: Iterable[str]) -> list[str]:
    """Resolve case-insensitive name collisions by appending ``_2``, ``_3`` and so on."""
    seen: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen[candidate.lower()] = candidate
    return list(seen.values())


def select_with_unique_names(
    df: DataFrame, columns: Iterable[tuple[str, str]]
) -> DataFrame:
    """Select (name, SQL expression) pairs, resolving name collisions with ``make_names_unique``."""
    names, expressions = map(list, zip(*columns))
    if len(expressions) > _MAX_CODEGEN_COLUMNS:
        expressions[-1] = f"transform(array({expressions[-1]}), same -> same)[0]"
    return df.selectExpr(*expressions).toDF(*make_names_unique(names))


def expand_map_columns(df: DataFrame, prefixes: Mapping[str, str]) -> DataFrame:
    """Replace map columns with one column per distinct key.

    Args:
        prefixes: The map columns to expand, each mapped to the prefix for its output columns.
    """
    keys = array(*(map_keys(column) for column in prefixes))
    names = df.select(posexplode(keys)).select("pos", explode("col"))
    map_cols = list(prefixes)
    passthrough_cols = [
        (column, sql_name(column)) for column in df.columns if column not in prefixes
    ]
    expanded_cols = [
        (prefixes[map_cols[position]] + name, f"{map_cols[position]}[{sql_text(name)}]")
        for position, name in collect_column_names(names)
    ]
    return select_with_unique_names(df, passthrough_cols + expanded_cols)
