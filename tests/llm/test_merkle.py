"""Tests for the Merkle manifest. All tampered rows are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cohortkeep.llm.merkle import Manifest, TreeConfig
from tests.costs import count_shuffled_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_ROWS
from tests.llm.plain_merkle import folded, leaf_of, reference_manifest
from tests.results import to_multiset
from tests.stops import stopped_before_publishing

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string"


def documents(spark, rows: list[tuple]):
    docs_df = spark.createDataFrame(rows, SCHEMA)
    return docs_df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_grouped_rows(*sizes: int) -> list[tuple]:
    langs = [f"l{size}" for size in sizes for _ in range(size)]
    return [
        (n * 7919 % 100_003, "web", lang, n, f"Text {n}")
        for n, lang in enumerate(langs)
    ]


def collect_sorted_tuples(proofs_df) -> list[tuple]:
    return sorted(
        ((*row[:3], list(map(tuple, row.proof))) for row in proofs_df.collect()),
        key=repr,
    )


@pytest.mark.parametrize(
    ("shape", "sizes", "stored"),
    [
        (TreeConfig(), (1, 2, 8, 9, 64, 65, 512, 513, 1100), ([0, 3, 6], [0, 3])),
        (
            TreeConfig(fan_out=2, stride=2),
            (*range(1, 19), 70),
            ([0, 2, 4, 6, 8], [0, 2, 4, 6]),
        ),
    ],
)
def test_proofs_from_strided_levels_match_full_tree(spark, out, shape, sizes, stored):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edge_cases = [(doc_id, None, None, None, text) for doc_id, text in EDGE_CASE_ROWS]
    rows = [
        *make_grouped_rows(*sizes),
        *edge_cases,
        *((1, "", lang, 0, "-") for lang in ("", "Z", "～", "😀")),
    ]
    Manifest.write(documents(session, rows), out, shape)
    manifest = Manifest(spark, out)
    reference = list(reference_manifest(rows, shape.fan_out))
    expected = [
        (row[0], leaf_of(row), subroot, proof) for row, subroot, _, proof in reference
    ]
    assert manifest.root == reference[0][2]
    assert collect_sorted_tuples(manifest.proofs()) == sorted(expected, key=repr)
    assert {path.name for path in Path(out).glob("v*/*")} == {
        f"{tier}_level_{level}"
        for tier, levels in zip(("groups", "crown"), stored, strict=True)
        for level in levels
    }
    requested_ids_df = spark.createDataFrame(
        [(None,), (-4,), (7919,), (-99,)], "doc_id int"
    )
    expected_subset = [row for row in expected if row[0] in (None, -4, 7919)]
    assert collect_sorted_tuples(manifest.proofs(requested_ids_df)) == sorted(
        expected_subset, key=repr
    )


def test_only_unmodified_rows_pass_verification(spark, out):
    edge_cases = [
        (-1, "web", "l600", 1, "one"),
        (-1, "web", None, 1, "other"),
        (None, None, "", 0, ""),
    ]
    rows = [*make_grouped_rows(600), *edge_cases, edge_cases[0]]
    manifest = Manifest.write(documents(spark, rows), out)
    intact_df = manifest.verify(documents(spark, rows))
    assert count_shuffled_rows(intact_df, "proof") < 20
    assert to_multiset(intact_df, "verified", "folded_root") == {
        (True, manifest.root): len(rows)
    }

    altered_rows = [
        (*rows[0][:4], "text 0"),
        (0, "web", None, 0, "Text 0"),
        (None, "", "", 0, ""),
    ]
    proofs = {
        row[0]: (leaf_of(row), proof) for row, _, _, proof in reference_manifest(rows)
    }
    tampered_df = manifest.verify(documents(spark, [*altered_rows, (-2, *rows[0][1:])]))
    assert set(
        to_multiset(tampered_df, "doc_id", "leaf", "folded_root", "verified")
    ) == {
        *(
            (r[0], proofs[r[0]][0], folded(leaf_of(r), proofs[r[0]][1]), False)
            for r in altered_rows
        ),
        (-2, None, None, False),
    }


def test_single_leaf_is_root_and_survives_interrupted_write(spark, out):
    [row] = make_grouped_rows(1)
    Manifest.write(documents(spark, [row]), out)
    with stopped_before_publishing(out):
        Manifest.write(documents(spark, make_grouped_rows(3)), out)
    manifest = Manifest(spark, out)
    assert manifest.root == leaf_of(row)
    assert collect_sorted_tuples(manifest.proofs()) == [
        (0, manifest.root, manifest.root, [])
    ]


def test_reconcile_and_manifest_diff_detect_missing_duplicate_and_altered_rows(
    spark, tmp_path
):
    def write_manifest(name: str, rows: list[tuple], stride: int = 2) -> Manifest:
        config = TreeConfig(fan_out=4, stride=stride)
        return Manifest.write(documents(spark, rows), str(tmp_path / name), config)

    duplicate_row = (-1, "web", "gone", 0, "")
    null_row = (None, None, None, None, None)
    rows = [*make_grouped_rows(1, 20, 700), duplicate_row, duplicate_row, null_row]
    altered_row = (*rows[400][:4], "other")
    added_row = (-2, "web", "new", 0, None)
    modified_rows = [
        *rows[:5],
        *rows[6:400],
        altered_row,
        *rows[401:-2],
        null_row,
        null_row,
        added_row,
    ]
    expected = {
        (rows[5][0], 0, 1, "removed"): 1,
        (altered_row[0], 1, 1, "altered"): 1,
        (-1, 0, 1, "removed"): 1,
        (None, 1, 0, "added"): 1,
        (-2, 1, 0, "added"): 1,
    }
    old = write_manifest("old", rows)
    new = write_manifest("new", modified_rows)
    empty = write_manifest("empty", [])
    assert to_multiset(old.reconcile(documents(spark, modified_rows))) == expected
    assert (
        old.reconcile(documents(spark, rows)).isEmpty()
        and old.changes_since(old).isEmpty()
    )
    changes_df = new.changes_since(old)
    assert (
        count_shuffled_rows(changes_df, "digest") < 100
        and to_multiset(changes_df) == expected
    )
    assert empty.changes_since(old).agg(F.sum("n_removed")).first()[0] == len(rows)
    with pytest.raises(ValueError, match="cannot be compared"):
        write_manifest("other", [], stride=1).changes_since(old)
