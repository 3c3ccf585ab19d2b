"""Compare approximate jobs with exact results, on inputs large enough to fill their sketches."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from cohortkeep.operators.inventory import QUANTILES, find_frequent_basenames
from cohortkeep.plans import inventory
from tests import builders as b
from tests.builders import POOL_PREFIX


@pytest.fixture(scope="module")
def listings() -> list[dict]:
    rng = random.Random(10)
    names = [f"rare{n}" for n in range(60_000)] + ["reads.bam"] * 30_000 + [""] * 400
    names += [f"common{n}" for n in range(40) for _ in range(60 + 5 * n)]
    rng.shuffle(names)
    return [
        b.listing(
            n,
            f"{POOL_PREFIX}/{n % 50_000}/{name}",
            submission_id=str(10 + n % 3),
            md5sum=None if n % 3 == 2 else rng.choice(["a", "A"]) + str(n % 20_000),
        )
        for n, name in enumerate(names)
    ]


@pytest.fixture(scope="module")
def large_dir(spark, listings, tmp_path_factory) -> str:
    submissions = [b.submission(key, collection=key) for key in ("10", "11", "12")]
    responses = [
        b.make_response(n, submissions, endpoint=endpoint, request_key="all")
        for n, endpoint in enumerate(("collection", "submission"))
    ]
    return b.write_tables(
        tmp_path_factory.mktemp("large"),
        submission_files=listings + listings[:500],
        submission_responses=responses,
    )


def assert_estimates_close(row, files: list[dict]) -> None:
    paths = {file["file_remote_path"] for file in files}
    checksums = {file["md5sum"].lower() for file in files if file["md5sum"]}
    exact_counts = [
        len(paths),
        len({path.rpartition("/")[2] for path in paths}),
        len(checksums),
    ]
    assert row.n_files == len(files)
    estimates = [row.approx_paths, row.approx_basenames, row.approx_checksums]
    assert estimates == pytest.approx(exact_counts, rel=0.03)


def test_approx_distinct_is_accurate_per_collection_overall_and_for_unions(
    spark, listings, large_dir, out
):
    rows = inventory.approx_distinct_inventory(spark, large_dir, out).collect()
    assert sorted(row.collection_id for row in rows) == ["", "10", "11", "12"]
    for row in rows:
        assert_estimates_close(
            row, [f for f in listings if row.collection_id in ("", f["submission_id"])]
        )
    union_row = inventory.estimate_collections(spark, out, ["10", "12"]).first()
    assert_estimates_close(
        union_row, [file for file in listings if file["submission_id"] != "11"]
    )


def test_frequent_basenames_are_within_error_bound(spark, listings, large_dir):
    exact_counts = Counter(
        file["file_remote_path"].rpartition("/")[2] for file in listings
    )
    total = len(listings)
    rows_by_basename = {
        row.basename: row
        for row in inventory.frequent_basenames(spark, large_dir).collect()
    }
    assert {
        name for name, count in exact_counts.items() if count >= 0.002 * total
    } <= set(rows_by_basename)
    for name, row in rows_by_basename.items():
        assert (
            exact_counts[name]
            >= 0.001 * total
            >= abs(row.approx_count - exact_counts[name])
        )
        assert row.n_total == total


def test_basename_sketches_merge_across_partitions_without_loss(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    path_expr = "if(id % 400 = 0, 'a/common', string(id)) AS file_remote_path"
    [row] = find_frequent_basenames(
        session.range(0, 800_000, 1, 40).selectExpr(path_expr), 0.002
    ).collect()
    assert (row.basename, row.n_total) == ("common", 800_000)
    assert row.approx_count == pytest.approx(2000, abs=400)


def test_approx_quantiles_are_observed_sizes_within_rank_error(spark, land):
    rng = random.Random(11)
    sizes = {
        "bam": sorted(int(rng.lognormvariate(20, 3)) for _ in range(12_000)),
        "huge": [10**18 - 3, 10**18 - 1],
        "unknown": [0],
    }
    records = [
        b.sample(
            "1",
            b.slot(1, f"{POOL_PREFIX}/{file_format}{n}", size=str(size)),
            data_file1_type=declared_type,
        )
        for file_format, declared_type in (
            ("bam", "BAM"),
            ("huge", "huge"),
            ("unknown", None),
        )
        for n, size in enumerate(sizes[file_format])
    ]
    pages = [b.samples(n, *records[n::20], records[0], page=n) for n in range(20)]
    rows = inventory.approx_file_size_quantiles(
        spark, land(guid_responses=pages)
    ).collect()
    assert {(row.assay, row.file_format) for row in rows} == {
        ("unknown", file_format) for file_format in sizes
    }
    for row in rows:
        sorted_sizes = sizes[row.file_format]
        assert (row.n_files, row.min_size, row.max_size) == (
            len(sorted_sizes),
            sorted_sizes[0],
            sorted_sizes[-1],
        )
        for name, quantile in QUANTILES.items():
            ranks = range(
                bisect_left(sorted_sizes, row[name]) + 1,
                bisect_right(sorted_sizes, row[name]) + 1,
            )
            assert any(
                abs(rank - quantile * len(sorted_sizes))
                <= 0.005 * len(sorted_sizes) + 1
                for rank in ranks
            )
