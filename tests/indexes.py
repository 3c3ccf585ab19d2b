"""Check that a stored catalog's indexes are consistent with its entity and handle tables."""

from __future__ import annotations

from collections import Counter

from cohortkeep.plans.catalog_tables import (
    CHECKSUM_INDEX,
    NAME_INDEX,
    LAST_IDS,
    Catalog,
)
from tests.results import to_multiset


def assert_indexes_consistent(catalog: Catalog) -> None:
    versions = catalog.entities.collect()
    handle_ids = {row.handle_id for row in catalog.handles.collect()}
    assert to_multiset(catalog.store.read(NAME_INDEX)) == Counter(
        (parent_id, v.name, v.entity_id, v.version_number)
        for v in versions
        for parent_id in (
            {v.parent_id, None} if v.entity_type == "folder" else {v.parent_id}
        )
    )
    assert to_multiset(catalog.store.read(CHECKSUM_INDEX)) == Counter(
        (v.md5.lower(), v.entity_id, v.version_number, v.handle_id)
        for v in versions
        if v.md5 is not None and v.handle_id in handle_ids
    )
    [(last_entity_id, last_handle_id)] = catalog.store.read(LAST_IDS).collect()
    assert all(max(v.entity_id, v.parent_id or 0) <= last_entity_id for v in versions)
    assert (
        max([0, *handle_ids, *(v.handle_id or 0 for v in versions)]) <= last_handle_id
    )
