"""Catalog tables and the secondary indexes that let small jobs avoid full scans.

A stored catalog partitions its entities and handles by ID. Three more tables are derived from
those two and updated in the same commit:

* ``entities_by_name`` indexes versions by parent folder and name, partitioned by both. Folders are
  also indexed under a null parent, so that they can be looked up by name alone;
* ``entities_by_checksum`` indexes the versions whose handle exists, partitioned by checksum;
* ``last_ids`` holds the ID high-water marks.

A catalog supplied as two plain input tables has no indexes. Lookups scan it and filter it to the
requested keys before any other processing, unless there are too many keys to be selective.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import approx_count_distinct, col, lit, xxhash64

from cohortkeep.operators import registration
from cohortkeep.operators.catalog import (
    ENTITY_KEY,
    get_containers,
    join_versions_to_handles,
    with_lowercase_md5,
)
from cohortkeep.operators.registration import NAME_KEY
from cohortkeep.operators.relational import skew_join
from cohortkeep.sources.scratch import (
    materialize_as_table,
    materialize_compressed,
    run_concurrently,
)
from cohortkeep.sources.store import TableStore, Upsert
from cohortkeep.sources.tables import is_small_table, read_table

ENTITIES = "catalog_entities"
HANDLES = "catalog_handles"
NAME_INDEX = "entities_by_name"
CHECKSUM_INDEX = "entities_by_checksum"
LAST_IDS = "last_ids"

_ID_COLUMNS = ("entity_id", "handle_id")


@dataclass(frozen=True)
class Catalog:
    """The catalog tables, read from the store if present there and otherwise from ``data_dir``.

    Lookups may return a superset of the requested rows: an input table that is small, or not much
    larger than the key set, is returned unfiltered. Callers must therefore join the result as they
    would join the full table.
    """

    spark: SparkSession
    data_dir: str
    store: TableStore | None = None
    _sizes: dict[str, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, catalog_dir: str | None
    ) -> Catalog:
        """Open the catalog stored in ``catalog_dir``, or the input catalog if that is ``None``."""
        if catalog_dir is None:
            return cls(spark, data_dir)
        store = TableStore(spark, catalog_dir)
        if store.version is None:
            raise FileNotFoundError(f"No catalog has been written to {catalog_dir}.")
        return cls(spark, data_dir, store)

    @property
    def entities(self) -> DataFrame:
        return self._table(ENTITIES)

    @property
    def handles(self) -> DataFrame:
        return self._table(HANDLES)

    def versions_of(self, lookup_keys: DataFrame) -> DataFrame:
        """Look up all entity versions by ``entity_id``."""
        return self._search(ENTITIES, ENTITIES, lookup_keys, ["entity_id"])

    def handles_of(self, lookup_keys: DataFrame) -> DataFrame:
        """Look up handles by ``handle_id``."""
        return self._search(HANDLES, HANDLES, lookup_keys, ["handle_id"])

    def ids_named(self, lookup_keys: DataFrame) -> DataFrame:
        """Look up ``entity_id`` by ``parent_id`` and ``name``, in current and past versions."""
        return self._search(NAME_INDEX, ENTITIES, lookup_keys, NAME_KEY).select(
            "entity_id"
        )

    def known_content(self, lookup_keys: DataFrame) -> DataFrame:
        """Look up the handle of the first version that matches each ``md5``, case-insensitively."""
        matches = self._search(
            CHECKSUM_INDEX, ENTITIES, with_lowercase_md5(lookup_keys), ["md5"]
        )
        if not self._is_indexed:
            matches = join_versions_to_handles(matches, self.handles_of(matches))
        return registration.get_first_handle_per_checksum(matches)

    def find_folder(self, name: str) -> int | None:
        """Return the lowest ID of an entity whose latest version is a folder with this name."""
        if self._is_indexed:
            lookup_keys = self.spark.range(1).select(lit(name).alias("name"))
            matches = self.store.read_matching(
                NAME_INDEX, registration.with_parent_id(lookup_keys, None)
            )
        else:
            matches = self.entities.filter(col("name") == name)
        return registration.find_folder(self.versions_of(matches), name)

    def has_container(self, entity_id: int) -> bool:
        """Return whether the entity's latest version is a folder or a project."""
        versions = self.versions_of(
            self.spark.range(1).select(lit(entity_id).alias("entity_id"))
        )
        return not get_containers(
            versions.filter(col("entity_id") == entity_id)
        ).isEmpty()

    def last_used_ids(self, manifest: DataFrame | None) -> tuple[int, int]:
        """Return the maximum entity and handle IDs in the catalog or the manifest's ``parent_id``.

        Allocating above these avoids reusing the ID of a missing handle or a deleted folder.
        """
        used_ids = self._used_ids()
        if manifest is not None:
            used_ids = used_ids.union(manifest.selectExpr("parent_id", "NULL"))
        return tuple(registration.get_max_ids(used_ids).first())

    def upserts(
        self,
        entities: DataFrame,
        handles: DataFrame | None = None,
        undone_versions: DataFrame | None = None,
    ) -> dict[str, Upsert]:
        """Build upserts for changed versions and new handles. The first commit writes all rows."""
        handles = self.handles.limit(0) if handles is None else handles
        changes = {
            ENTITIES: Upsert(
                entities, ENTITY_KEY, undone_versions, split_by=["entity_id"]
            ),
            HANDLES: Upsert(handles, ["handle_id"], split_by=["handle_id"]),
        }

        def stage_rows(table_name: str) -> DataFrame:
            change = changes[table_name]
            rows = materialize_compressed(change.rows)
            if self._is_indexed:
                return rows
            # Force a sort-merge join: keys compress so well that Spark would underestimate their
            # size and broadcast millions of them. The same applies to the checksum index's handles.
            unchanged = replace(change, rows=rows).spared_in(
                self._table(table_name).hint("merge")
            )
            return materialize_compressed(unchanged).unionByName(rows)

        entities, handles = run_concurrently(
            self.spark, lambda: stage_rows(ENTITIES), lambda: stage_rows(HANDLES)
        )
        stats = _compute_catalog_stats(entities, handles)
        n_versions = stats.n_versions + (
            0 if undone_versions is None else undone_versions.count()
        )
        return {
            ENTITIES: replace(changes[ENTITIES], rows=entities, size=n_versions),
            HANDLES: replace(changes[HANDLES], rows=handles, size=stats.n_handles),
            **self._index_upserts(entities, handles, undone_versions, stats),
        }

    def _index_upserts(
        self,
        entities: DataFrame,
        handles: DataFrame,
        undone_versions: DataFrame | None,
        stats: Row,
    ) -> dict[str, Upsert]:
        """Build the index upserts for the versions being written, replacing their stale entries.

        Handles are never deleted and missing handles' IDs are never reused, so a version's entries
        change only when that version does. Each index is sized for one entry per version.
        """
        max_ids = (lit(stats[key]).cast("bigint").alias(key) for key in _ID_COLUMNS)
        used_ids = self.spark.range(1, numPartitions=1).select(*max_ids)
        size = stats.n_versions
        stale_versions, stale_name_entries = None, None
        if self._is_indexed:
            used_ids = used_ids.union(self._used_ids())
            handles = handles.unionByName(self.handles_of(entities))
            changed_keys = entities.select(*ENTITY_KEY)
            changed_keys = (
                changed_keys
                if undone_versions is None
                else changed_keys.union(undone_versions.select(*ENTITY_KEY))
            )
            existing = skew_join(
                self.versions_of(changed_keys), changed_keys, ENTITY_KEY, "left_semi"
            )
            stale_versions = materialize_as_table(
                with_lowercase_md5(existing).drop("annotations")
            )
            stale_name_entries = _build_name_index_entries(stale_versions)
            size += stale_versions.count()
        name_entries = _build_name_index_entries(entities)
        checksum_entries = join_versions_to_handles(entities.hint("merge"), handles)
        checksum_entries = checksum_entries.select("md5", *ENTITY_KEY, "handle_id")
        return {
            NAME_INDEX: Upsert(
                name_entries, name_entries.columns, stale_name_entries, NAME_KEY, size
            ),
            CHECKSUM_INDEX: Upsert(
                checksum_entries, ["md5", *ENTITY_KEY], stale_versions, ["md5"], size
            ),
            LAST_IDS: Upsert(registration.get_max_ids(used_ids), keys=()),
        }

    def _search(
        self,
        stored_table: str,
        fallback_table: str,
        lookup_keys: DataFrame,
        key_cols: Sequence[str],
    ) -> DataFrame:
        """Look up rows by key in ``stored_table``, or in ``fallback_table`` if not yet indexed."""
        lookup_keys = lookup_keys.select(*key_cols).dropna()
        if self._is_indexed:
            return self.store.read_matching(stored_table, lookup_keys)
        df = (
            with_lowercase_md5(self._table(fallback_table))
            if "md5" in key_cols
            else self._table(fallback_table)
        )
        if not self._is_stored(fallback_table) and is_small_table(
            self.spark, self.data_dir, fallback_table
        ):
            return df
        if fallback_table not in self._sizes:
            self._sizes[fallback_table] = df.count()
        n_keys = lookup_keys.agg(approx_count_distinct(xxhash64(*key_cols))).first()[0]
        if 2 * n_keys > self._sizes[fallback_table]:
            return df
        return skew_join(
            df, materialize_as_table(lookup_keys.distinct()), key_cols, "left_semi"
        )

    def _used_ids(self) -> DataFrame:
        if self._is_indexed:
            return self.store.read(LAST_IDS)
        return registration.get_used_ids(self.entities, self.handles)

    @property
    def _is_indexed(self) -> bool:
        return self._is_stored(LAST_IDS)

    def _is_stored(self, name: str) -> bool:
        return self.store is not None and name in self.store

    def _table(self, name: str) -> DataFrame:
        if self._is_stored(name):
            return self.store.read(name)
        return read_table(self.spark, self.data_dir, name)


def _compute_catalog_stats(entities: DataFrame, handles: DataFrame) -> Row:
    """Compute the version count, handle count and maximum IDs in a single pass."""
    stats = registration.get_used_ids(entities, handles).selectExpr(
        "count(entity_id) AS n_versions",
        "count_if(entity_id IS NULL) AS n_handles",
        *(f"max({key}) AS {key}" for key in _ID_COLUMNS),
    )
    return stats.first()


def _build_name_index_entries(versions: DataFrame) -> DataFrame:
    folders = versions.filter("entity_type = 'folder' AND parent_id IS NOT NULL")
    entries = versions.unionByName(registration.with_parent_id(folders, None))
    return entries.select(*NAME_KEY, *ENTITY_KEY)
