from __future__ import annotations

import random
from collections import Counter
from unittest.mock import Mock

import pytest

from cohortkeep.sources import store
from cohortkeep.sources.scratch import get_shared_dir
from cohortkeep.sources.store import TableStore, Upsert
from cohortkeep.tuning import PARTITION_ROWS
from tests.results import to_multiset


@pytest.mark.parametrize("share", [0, 1000], ids=["table rewritten", "changes merged"])
def test_upserts_and_deletes_match_dict_model_across_compactions(
    tuned, out, monkeypatch, share
):
    spark = tuned({PARTITION_ROWS: 2})
    monkeypatch.setattr(store, "REWRITE_SHARE", share)
    monkeypatch.setattr(store, "MAX_LAYERS", 3)
    rng, expected = random.Random(4), {}
    keys = [None, *range(6)]
    for step in range(8):
        updates = {key: [step] * rng.randint(1, 2) for key in rng.sample(keys, 3)}
        deleted_keys = rng.sample(keys, 2)
        expected = {
            key: values for key, values in expected.items() if key not in deleted_keys
        } | updates
        rows = [(key, value) for key, values in updates.items() for value in values]
        upsert = Upsert(
            spark.createDataFrame(rows, "key int, value int").coalesce(1),
            ["key"],
            spark.createDataFrame([(key,) for key in deleted_keys], "key int").coalesce(
                1
            ),
            split_by=["key"],
        )
        TableStore(spark, out).commit({"table": upsert}, step=step)

        reopened_store = TableStore(spark, out)
        assert reopened_store.properties["step"] == step
        assert len(reopened_store.properties["tables"]["table"]["layers"]) <= 3
        assert to_multiset(reopened_store.read("table")) == Counter(
            (key, value) for key, values in expected.items() for value in values
        )
        lookup_keys = rng.sample(keys, 3)
        bigint_keys_df = spark.createDataFrame(
            [(key,) for key in lookup_keys], "key bigint"
        ).coalesce(1)
        assert to_multiset(
            reopened_store.read_matching("table", bigint_keys_df)
        ) == Counter(
            (key, value) for key in lookup_keys for value in expected.get(key, ())
        )


def test_partition_count_scales_with_row_count_of_each_layer(tuned, out):
    spark = tuned({PARTITION_ROWS: 100})
    table_store = TableStore(spark, out)
    for num_rows in (900, 150, 3):
        table_store.commit(
            {"table": Upsert(spark.range(num_rows), ["id"], split_by=["id"])}
        )
    assert table_store.properties["tables"]["table"]["partitions"] == [16, 2, 1]
    assert table_store.read_matching("table", spark.range(0)).isEmpty()

    for num_rows in (5, 1):
        table_store.commit({"whole": Upsert(spark.range(num_rows), keys=())})
    assert table_store.read("whole").count() == 1
    with pytest.raises(ValueError, match="not split"):
        table_store.read_matching("whole", spark.range(1))


def test_struct_arrays_round_trip_through_partitioned_table(tuned, out):
    spark = tuned({PARTITION_ROWS: 2})
    arrays = [
        None,
        [],
        [None],
        [(None, None), ("", "")],
        [("a", '\ufeff"\\\0\n😀'), ("a", "null")],
    ]
    schema = "id int, entries array<struct<name: string, value: string>>"
    input_df = spark.createDataFrame(list(enumerate(arrays)), schema)
    table_store = TableStore(spark, out)
    table_store.commit({"table": Upsert(input_df.coalesce(1), ["id"], split_by=["id"])})
    assert sorted(table_store.read("table").collect()) == input_df.collect()


def test_conflicting_commit_fails_instead_of_overwriting(spark, out):
    first_writer = TableStore(spark, out)
    second_writer = TableStore(spark, out)
    first_writer.commit({"table": Upsert(spark.range(1), ["id"])})
    with pytest.raises(FileExistsError):
        second_writer.commit({"table": Upsert(spark.range(5), ["id"])})
    assert TableStore(spark, out).read("table").count() == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_a_cluster(master):
    session = Mock(conf={})
    session.sparkContext.configure_mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_dir(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_shared_dir(session) == "hdfs:///shared"
