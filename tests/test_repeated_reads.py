"""Jobs must not recompute a table for every step that uses it."""

from __future__ import annotations

from collections import Counter

import pytest
from cohortkeep.plans.catalog_tables import (
    CHECKSUM_INDEX,
    NAME_INDEX,
    LAST_IDS,
    Catalog,
)
from cohortkeep.plans.specimens import join_samples_tissues
from cohortkeep.sources.store import TableStore
from cohortkeep.tuning import SMALL_INPUT_BYTES
from tests import builders as b
from tests.builders import POOL_PREFIX
from tests.costs import count_scanned_rows
from tests.results import to_multiset

# All donors, paths and checksums in this module are synthetic.
NUM_ROWS = 200


@pytest.fixture
def passes(spark, tmp_path_factory):
    """Return a function that runs a job and reports rows scanned as a multiple of ``NUM_ROWS``.

    Scans of intermediate results are included.
    """
    return (
        lambda job: count_scanned_rows(spark, job, tmp_path_factory.mktemp("events"))
        / NUM_ROWS
    )


def test_input_catalog_is_counted_once_across_lookups(tuned, land, passes):
    spark = tuned({SMALL_INPUT_BYTES: 0})
    catalog = Catalog(
        spark,
        land(catalog_entities=[b.make_entity(n, f"{n}.bam") for n in range(NUM_ROWS)]),
    )
    lookup_keys_df = spark.range(1).toDF("entity_id")
    assert passes(lambda: [catalog.versions_of(lookup_keys_df) for _ in range(3)]) < 1.5


@pytest.mark.parametrize(
    ("entities", "handles", "names", "holders", "last_ids"),
    [
        ([], [], [], [], (0, 0)),
        (
            [
                b.folder(2, "reads", 90),
                b.make_entity(3, "whole", "AA", 4),
                b.make_entity(5, "lost", "bb", 70),
                b.make_entity(6, "bare", parent_id=None),
            ],
            [
                b.make_file_handle(4, "aa"),
                b.make_file_handle(4, "aa"),
                b.make_file_handle(8, None),
            ],
            [(90, "reads"), (None, "reads"), (2, "whole"), (2, "lost"), (None, "bare")],
            [("aa", 3), ("aa", 3)],
            (90, 70),
        ),
    ],
)
def test_empty_and_inconsistent_catalogs_are_indexed(
    spark, land, out, entities, handles, names, holders, last_ids
):
    store = TableStore(spark, out)
    catalog = Catalog(
        spark, land(catalog_entities=entities, catalog_handles=handles), store
    )
    store.commit(catalog.upserts(catalog.entities.limit(0)))
    assert to_multiset(store.read(NAME_INDEX), "parent_id", "name") == Counter(names)
    assert to_multiset(store.read(CHECKSUM_INDEX), "md5", "entity_id") == Counter(
        holders
    )
    assert to_multiset(store.read(LAST_IDS), "entity_id", "handle_id") == {last_ids: 1}


def test_edge_case_samples_are_joined_in_two_scans_of_responses(spark, land, passes):
    matched_uri, null_key_uri, unmatched_uri = (
        f"{POOL_PREFIX}/{name}.bam" for name in ("linked", "keyless", "alone")
    )
    responses = [
        b.samples(
            1, b.sample("1", matched_uri), b.sample(None, null_key_uri, guid=None)
        ),
        b.tissues(
            2,
            b.make_tissue("5"),
            b.make_tissue("5"),
            b.make_tissue("6", None),
            {"dataElement": None},
        ),
        b.subjects(
            3,
            b.make_subject("7"),
            b.make_subject("8"),
            b.make_subject(None, None),
            b.record(),
        ),
        b.samples(4, b.sample("2", unmatched_uri, guid="G2"), guid="G2"),
        b.tissues(5, guid="G2") | {"body": None},
    ]
    failed_responses = [
        b.subjects(n, status=500) for n in range(2 * len(responses), NUM_ROWS)
    ]
    data_dir = land(guid_responses=2 * responses + failed_responses)
    rows = Counter()
    columns = ("data_file", "nichd_btb02_id", "genomics_subject02_id", "phenotype")
    assert (
        passes(
            lambda: rows.update(
                to_multiset(join_samples_tissues(spark, data_dir), *columns)
            )
        )
        < 2.5
    )
    assert rows == {
        (matched_uri, "5", "7", "control"): 1,
        (matched_uri, "5", "8", "control"): 1,
        (null_key_uri, "6", None, "control"): 1,
        (unmatched_uri, None, None, None): 1,
    }
