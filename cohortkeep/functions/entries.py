"""Helpers for arrays of name-value entries, which store record elements and entity annotations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    concat,
    element_at,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    reverse,
    size,
    transform,
    when,
)

from cohortkeep.functions.columns import ColumnLike, as_column, let

ENTRY_LIST_TYPE = "array<struct<name: string, value: string>>"


def map_from_arrays_keep_last(names: ColumnLike, values: ColumnLike) -> Column:
    """Build a map from two arrays, keeping the last value for each duplicate name.

    Entries with a null or empty name are dropped, and null arrays produce an empty map. The slower
    per-name lookup only runs on arrays that have entries to drop.
    """
    values = coalesce(values, array())

    def build_map(keys: Column) -> Column:
        distinct_keys = array_except(keys, expr("array('', NULL)"))

        def get_last_value(key: Column) -> Column:
            return element_at(values, -array_position(reverse(keys), key).cast("int"))

        has_valid_keys = size(distinct_keys) == size(keys)
        return when(has_valid_keys, map_from_arrays(keys, values)).otherwise(
            map_from_arrays(distinct_keys, transform(distinct_keys, get_last_value))
        )

    return let(coalesce(names, array()), build_map)


def upsert_entries(entries: ColumnLike, updates: Mapping[str, ColumnLike]) -> Column:
    """Upsert entries by name, leaving the others unchanged. A null value deletes the entry.

    Updates are appended in the order given, so the operation is idempotent.
    """
    names = list(updates)
    unchanged = F.filter(
        coalesce(entries, array()),
        lambda entry: ~entry["name"].isin(names).eqNullSafe(True),
    )
    values = array(*(as_column(value).cast("string") for value in updates.values()))
    new_entries = arrays_zip(lit(names), values).cast(ENTRY_LIST_TYPE)
    return concat(
        unchanged, F.filter(new_entries, lambda entry: isnotnull(entry["value"]))
    )
