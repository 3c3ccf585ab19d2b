"""Merge-on-read Parquet tables that jobs upsert by key.

A table's first commit writes a base layer. Later commits write only the changed rows as a delta
layer, so their cost is proportional to the size of the change. A commit is atomic across all tables
in a store.

A table can be hash-partitioned by its lookup columns. Its layers are then ordinary partitioned
Parquet, and Spark's partition pruning lets a small lookup skip most of their files.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, pmod, to_json, xxhash64
from pyspark.sql.types import StructType

from cohortkeep.functions.columns import sql_name
from cohortkeep.functions.entries import ENTRY_LIST_TYPE
from cohortkeep.operators.relational import null_safe_join
from cohortkeep.sources.scratch import (
    materialize_as_table,
    create_scratch_dir,
    run_concurrently,
)
from cohortkeep.sources.sinks import Writer, zstd_table_writer
from cohortkeep.sources.storage import StoragePath
from cohortkeep.sources.versions import get_latest_version, next_version, write_version
from cohortkeep.tuning import PARTITION_ROWS

# Once a table has MAX_LAYERS layers, the next commit compacts its deltas into one layer. If they
# have reached REWRITE_SHARE of the base layer's size, it rewrites the whole table instead.
MAX_LAYERS = 8
REWRITE_SHARE = 0.25
# A layer's partition count is derived from its row count and rounded up to a power of two, so each
# partition of a large layer maps to exactly one partition of every smaller layer.
MAX_PARTITIONS = 4096

_COMPACT_ENTRIES_SCHEMA = "array<struct<n: string, v: string>>"


@dataclass(frozen=True)
class Upsert:
    """Rows that replace all stored rows with the same keys, plus optional keys to delete.

    Attributes:
        keys: The merge key columns. If empty, the rows overwrite the whole table.
        split_by: The subset of the keys that the table is hash-partitioned by.
        size: Approximate number of rows and deleted keys, if known. It only determines the
            partition count. If omitted, a commit evaluates the rows an extra time to count them.
    """

    rows: DataFrame
    keys: Sequence[str]
    cleared: DataFrame | None = None
    split_by: Sequence[str] = ()
    size: int | None = None

    def as_layer(self) -> DataFrame:
        """Return a delta layer with the upserted rows and a tombstone for each deleted key."""
        layer = self.rows.withColumn("_cleared", lit(False))
        if self.cleared is None:
            return layer
        tombstones_df = self.cleared.selectExpr(*self.keys, "true AS _cleared")
        return layer.unionByName(tombstones_df, allowMissingColumns=True)

    def applied_to(self, table: DataFrame) -> DataFrame:
        """Return the table with this upsert applied."""
        return _apply_layer(table, self.as_layer(), self.keys)

    def spared_in(self, table: DataFrame) -> DataFrame:
        """Return the table's rows that this upsert neither replaces nor deletes."""
        return _exclude_changed_keys(table, self.as_layer(), self.keys)


class TableStore:
    """The tables under one directory (scratch by default), as of the latest commit."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = str(folder or create_scratch_dir(spark))
        self.version = get_latest_version(spark, self.folder)
        self._listed: dict[str, dict[str, DataFrame]] = {}

    @property
    def properties(self) -> Mapping[str, Any]:
        """Metadata recorded by commits, such as progress through the input."""
        return self.version.properties if self.version else {}

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table."""
        return _merge_layers(self._layers(name), self._tables[name]["keys"])

    def read_matching(self, name: str, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``lookup_df`` on the table's ``split_by`` columns.

        Matching is null-safe. Only the partitions that the lookup values hash to are read. Their
        IDs, at most ``MAX_PARTITIONS``, are collected eagerly.
        """
        layers = self._layers(name)
        metadata = self._tables[name]
        if not (split_by := metadata.get("split_by")):
            raise ValueError(
                f"The table {name!r} in {self.folder} is not split by any column."
            )
        # Cast to the stored types, because equal numbers of different types hash differently.
        typed_keys = (col(key).cast(layers[0].schema[key].dataType) for key in split_by)
        lookup_df, partition_ids = lookup_df.select(*typed_keys).distinct(), []
        if (max_partition_count := max(metadata["partitions"])) > 1:
            lookup_df = materialize_as_table(lookup_df)
            partition_ids = (
                lookup_df.select(_partition(split_by, max_partition_count))
                .distinct()
                .collect()
            )

        def filter_layer(layer: DataFrame, n_partitions: int) -> DataFrame:
            if n_partitions > 1:
                layer = layer.filter(
                    col("_partition").isin(
                        {row[0] % n_partitions for row in partition_ids}
                    )
                )
            return null_safe_join(layer, lookup_df, split_by, "left_semi")

        return _merge_layers(
            list(map(filter_layer, layers, metadata["partitions"])), metadata["keys"]
        )

    def commit(
        self,
        upserts: Mapping[str, Upsert],
        reports: Mapping[str, Writer] | None = None,
        **properties: Any,
    ) -> None:
        """Atomically apply the upserts, write the run's reports and record the properties."""
        version = next_version(self.folder, self.version)
        tables = dict(self._tables)
        outputs = dict(reports or {})
        write_plans = run_concurrently(
            self.spark, *(partial(self._plan, *item) for item in upserts.items())
        )
        for (name, upsert), (n_retained, n_partitions, writer) in zip(
            upserts.items(), write_plans, strict=True
        ):
            outputs[name], previous_metadata = writer, tables.get(name, {})
            tables[name] = {
                "keys": list(upsert.keys),
                "split_by": list(upsert.split_by),
                "schema": upsert.rows.schema.jsonValue(),
                "layers": [
                    *previous_metadata.get("layers", [])[:n_retained],
                    version.folder,
                ],
                "partitions": [
                    *previous_metadata.get("partitions", [1] * n_retained)[:n_retained],
                    n_partitions,
                ],
            }
        version = replace(
            version, properties={**self.properties, **properties, "tables": tables}
        )
        write_version(self.spark, version, outputs)
        self.version = version

    @property
    def _tables(self) -> Mapping[str, Any]:
        return self.properties.get("tables", {})

    def _paths(self, name: str) -> list[str]:
        return [
            f"{self.folder}/{folder}/{name}" for folder in self._tables[name]["layers"]
        ]

    def _layers(self, name: str) -> list[DataFrame]:
        """Return a table's layers, oldest first. They are immutable, so listings are cached."""
        if name not in self:
            raise KeyError(f"No table {name!r} has been stored in {self.folder}.")
        schema = StructType.fromJson(self._tables[name]["schema"]).add(
            "_cleared", "boolean"
        )
        cached = self._listed.get(name, {})
        self._listed[name] = {
            path: (
                cached[path]
                if path in cached
                else self.spark.read.schema(schema).parquet(path)
            )
            for path in self._paths(name)
        }
        return list(self._listed[name].values())

    def _plan(self, name: str, upsert: Upsert) -> tuple[int, int, Writer]:
        """Return the number of retained layers, and the new layer's partition count and writer."""
        n_retained, layer, n_rows = self._next_layer(name, upsert)
        if upsert.split_by and n_rows is None:
            n_rows = layer.count()
        required_partitions = (
            math.ceil(n_rows / PARTITION_ROWS.of(self.spark)) if upsert.split_by else 1
        )
        if required_partitions <= 1:
            return n_retained, 1, zstd_table_writer(layer)
        n_partitions = min(1 << (required_partitions - 1).bit_length(), MAX_PARTITIONS)
        partitioned_df = layer.withColumn(
            "_partition", _partition(upsert.split_by, n_partitions)
        )
        return (
            n_retained,
            n_partitions,
            zstd_table_writer(_repartition_for_write(partitioned_df), "_partition"),
        )

    def _next_layer(
        self, name: str, upsert: Upsert
    ) -> tuple[int, DataFrame, int | None]:
        """Return the number of retained layers, the new layer, and its row count if known."""
        if name not in self or not upsert.keys:
            return 0, upsert.rows, upsert.size
        if (n_layers := len(self._paths(name))) < MAX_LAYERS:
            return n_layers, upsert.as_layer(), upsert.size
        base_size, *delta_sizes = (
            StoragePath(self.spark, path).size() for path in self._paths(name)
        )
        if sum(delta_sizes) >= base_size * REWRITE_SHARE:
            return 0, upsert.applied_to(self.read(name)), None
        return (
            1,
            _get_latest_rows_by_key(
                [*self._layers(name)[1:], upsert.as_layer()], upsert.keys
            ),
            None,
        )


def _partition(columns: Sequence[str], n_partitions: int) -> Column:
    return pmod(xxhash64(*columns), lit(n_partitions)).cast("int")


def _repartition_for_write(df: DataFrame) -> DataFrame:
    """Rebalance to one task per partition, splitting partitions that are skewed by a hot key.

    Entry lists are serialized to JSON for the shuffle. In Spark's internal row format every entry
    carries offsets and padding, which compress poorly and are larger than the text itself.
    """
    entry_list_columns = [
        name for name, dtype in df.dtypes if dtype == ENTRY_LIST_TYPE.replace(" ", "")
    ]
    serialized, deserialized = {}, {}
    for name in entry_list_columns:
        column = col(sql_name(name))
        serialized[name] = to_json(column.cast(_COMPACT_ENTRIES_SCHEMA))
        entries = from_json(column, _COMPACT_ENTRIES_SCHEMA, {"mode": "FAILFAST"})
        deserialized[name] = entries.cast(ENTRY_LIST_TYPE)
    rebalanced_df = df.withColumns(serialized).hint("rebalance", "_partition")
    return rebalanced_df.sortWithinPartitions("_partition").withColumns(deserialized)


def _merge_layers(layers: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    base = layers[0].drop("_cleared", "_partition")
    deltas = layers[1:]
    return (
        _apply_layer(base, _get_latest_rows_by_key(deltas, keys), keys)
        if deltas
        else base
    )


def _apply_layer(table: DataFrame, layer: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _exclude_changed_keys(table, layer, keys).unionByName(
        layer.filter("NOT _cleared").drop("_cleared")
    )


def _exclude_changed_keys(
    table: DataFrame, layer: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return null_safe_join(table, layer.select(*keys).distinct(), keys, "left_anti")


def _get_latest_rows_by_key(
    layers: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return each key's rows from the latest layer that contains it."""
    layers = [layer.drop("_partition") for layer in layers]
    if len(layers) == 1:
        return layers[0]
    union_df = reduce(
        DataFrame.unionByName,
        (layer.withColumn("_layer", lit(index)) for index, layer in enumerate(layers)),
    )
    latest_layer_df = union_df.groupBy(*keys).agg(F.max("_layer").alias("_layer"))
    return null_safe_join(
        union_df, latest_layer_df, [*keys, "_layer"], "left_semi"
    ).drop("_layer")
