"""JSON alias specifications for renaming a sheet's columns and recoding their values.

For example::

    {"gender": {"alias": "sex", "column_aliases": {"M": "male", "F": "female"}}}
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    explode,
    from_json,
    posexplode,
)

from cohortkeep.functions.columns import sql_name
from cohortkeep.functions.text import recode
from cohortkeep.operators.relational import drop_missing, skew_join, require_columns
from cohortkeep.operators.wide import collect_column_names


@dataclass(frozen=True)
class Alias:
    """A column rename with an optional value mapping.

    ``values`` may be a lookup DataFrame with ``spelling`` and ``term`` columns, in which case it is
    applied with a join.
    """

    column: str
    alias: str
    values: Mapping[str, str] | DataFrame = field(default_factory=dict)


def parse_alias_spec(fragments: Iterable[Mapping[str, Any]]) -> list[Alias]:
    """Merge JSON objects into one specification. Later value mappings update earlier ones."""
    aliases: dict[str, str] = {}
    value_maps: dict[str, dict[str, str]] = {}
    for fragment in fragments:
        for column, rule in fragment.items():
            if "alias" not in rule:
                raise ValueError(
                    f"The specification gives no alias for column {column!r}."
                )
            aliases[column] = rule["alias"]
            value_maps.setdefault(column, {}).update(rule.get("column_aliases") or {})
    return [
        Alias(column, alias, value_maps[column]) for column, alias in aliases.items()
    ]


def alias_spec_from_lines(lines: DataFrame) -> list[Alias]:
    """Like ``parse_alias_spec``, but for a DataFrame with one JSON object per row in ``value``.

    Only column names are collected to the driver. Rows are unordered, so conflicts are resolved by
    taking the maximum alias or term.
    """
    schema = "map<string, struct<alias: string, column_aliases: map<string, string>>>"
    parsed = from_json("value", schema, {"mode": "FAILFAST"})
    rules = lines.filter("trim(value) != ''").select(
        explode(parsed).alias("column", "rule")
    )
    aliases = collect_column_names(
        rules.groupBy("column").agg(coalesce(F.max("rule.alias"), "column"))
    )
    lookup_df = (
        rules.selectExpr("column", "explode(rule.column_aliases) AS (spelling, term)")
        .groupBy("column", "spelling")
        .agg(F.max("term").alias("term"))
    )
    return [
        Alias(column, alias, lookup_df.filter(F.col("column") == column))
        for column, alias in aliases
    ]


def apply_aliases(df: DataFrame, spec: Sequence[Alias]) -> DataFrame:
    """Rename and recode columns. Columns not in the specification pass through unchanged.

    Columns that share an alias are unpivoted: the first column of each shared alias goes into the
    row with ``slot`` 1, the second into the row with ``slot`` 2, and so on. A slot's row is dropped
    if its value for the first shared alias is missing.
    """
    source_cols = [rule.column for rule in spec]
    require_columns(df, *source_cols)
    cols_by_alias: dict[str, list[Column]] = {rule.alias: [] for rule in spec}
    passthrough_cols = [
        sql_name(name)
        for name in df.columns
        if name not in {*source_cols, *cols_by_alias}
    ]
    for i, rule in enumerate(spec):
        if isinstance(rule.values, DataFrame):
            lookup_df = rule.values.select("spelling", "term").toDF(
                rule.column, f"_term_{i}"
            )
            df = skew_join(df, lookup_df, [rule.column])
            cols_by_alias[rule.alias].append(
                coalesce(f"_term_{i}", sql_name(rule.column))
            )
        else:
            cols_by_alias[rule.alias].append(recode(sql_name(rule.column), rule.values))

    scalar_cols = [
        cols[0].alias(alias) for alias, cols in cols_by_alias.items() if len(cols) == 1
    ]
    array_cols = {
        alias: array(*cols) for alias, cols in cols_by_alias.items() if len(cols) > 1
    }
    if not array_cols:
        return df.select(*passthrough_cols, *scalar_cols)
    slots = arrays_zip(*(col.alias(alias) for alias, col in array_cols.items()))
    exploded_df = df.select(
        *passthrough_cols, *scalar_cols, posexplode(slots).alias("_index", "_values")
    )
    unpivoted_df = exploded_df.selectExpr("*", "_index + 1 AS slot", "_values.*").drop(
        "_index", "_values"
    )
    return drop_missing(unpivoted_df, next(iter(array_cols)))
