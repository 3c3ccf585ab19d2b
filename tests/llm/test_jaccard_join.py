from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from cohortkeep.llm import tiles
from cohortkeep.llm.jaccard_join import drop_near_duplicates, cluster_by_similarity
from cohortkeep.llm.prefix_signatures import compute_signatures
from cohortkeep.llm.shingles import count_exclusive_shingles
from tests.costs import measure_max_task_share
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.near_copies import (
    reference_clusters,
    generate_near_duplicates,
    get_shingles,
)
from tests.results import to_multiset, expected_multiset


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_similar_sets_always_share_a_signature(percent):
    rng, n_matches = np.random.default_rng(percent), 0
    for _ in range(1500):
        size = int(rng.choice([1, 2, 5, 9, 16, 20, 33, 70, 140]))
        tokens = rng.integers(-(2**63), 2**63, size)
        frequencies = np.sort(
            rng.choice([2, 100, 1000], size, p=rng.dirichlet([0.3] * 3))
        )
        # Worst case: the two sets differ in as many of their rarest tokens as the threshold allows.
        n_differing = size - -(-size * percent // 100)
        membership = np.append(
            rng.random(n_differing) < rng.random(), [2] * (size - n_differing)
        )
        left_signatures, right_signatures = (
            compute_signatures(
                tokens[mask], frequencies[mask], int(mask.sum()), percent
            )
            for mask in (membership != 0, membership != 1)
        )
        n_matches += bool(left_signatures & right_signatures)
    assert n_matches == 1500


def test_frequent_tokens_are_indexed_only_in_combinations():
    tokens = np.random.default_rng(0).integers(-(2**63), 2**63, 100)
    assert compute_signatures(tokens, np.full(100, 2), 100, 80) == set(
        np.sort(tokens)[:21].tolist()
    )
    assert compute_signatures(tokens, np.full(100, 1000), 100, 80).isdisjoint(
        tokens.tolist()
    )
    assert not compute_signatures(tokens[:79], np.full(79, 2), 100, 80)


def test_clusters_and_link_counts_match_brute_force(spark):
    at_threshold = [(2001, "a b c d e f g h"), (2000, "A b c d\ne f g h i")]
    at_threshold.append((None, "a b c d e f g h"))
    short_rows = [
        (2002, "a b"),
        (2003, "A\tB"),
        (2004, "É b"),
        (2005, "é b"),
        (2006, "a a a a a a a"),
    ]
    rows = [
        *generate_near_duplicates(),
        *EDGE_CASE_ROWS,
        *at_threshold,
        *short_rows,
        (2007, EDGE_CASE_ROWS[-2][1] + " end"),
    ]
    clusters_df = cluster_by_similarity(
        make_documents_df(spark, rows), count_links=True, block_tokens=4000
    )
    assert to_multiset(clusters_df) == Counter(reference_clusters(rows))


def test_skipping_already_connected_groups_preserves_clusters(spark):
    rows = generate_near_duplicates()
    clusters_df = cluster_by_similarity(
        make_documents_df(spark, rows), block_tokens=2000
    )
    assert to_multiset(clusters_df) == Counter(
        row[:3] for row in reference_clusters(rows)
    )


def test_routing_spreads_hot_signature_across_tasks(spark, monkeypatch):
    join_results = []
    original_join = tiles.join_in_blocks

    def spy_join(*args):
        join_results.append(original_join(*args))
        return join_results[-1]

    monkeypatch.setattr(tiles, "join_in_blocks", spy_join)
    nodes_df = spark.range(1000).selectExpr(
        "id AS node", "7L AS signature", "false AS connected"
    )
    blocks_df = nodes_df.selectExpr(
        "*", "struct(0L AS group, connected, node AS part) AS block"
    )
    assert (
        tiles._build_routes(nodes_df.select("node", "signature"), blocks_df).count()
        == 1000 * 1000
    )
    assert measure_max_task_share(join_results[0].select()) < 0.35


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(200, seed=7)
    duplicates = [(None, text), (8, text), (7, f"{text} more"), (9, f"More {text}")]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *duplicates])
    )
    assert to_multiset(deduplicated_df) == expected_multiset(
        *with_conflicting_columns([*set(EDGE_CASE_ROWS), duplicates[2]])
    )


@pytest.mark.parametrize("n_shingles", [0, 4_000_000, 100_000_000])
def test_exclusive_shingle_counts_are_independent_of_buckets_per_task(
    spark, n_shingles
):
    rows = [*generate_near_duplicates(), (-1, "")]
    shingle_sets = {get_shingles(text) for _, text in rows}
    doc_frequencies = Counter(
        shingle for shingles in shingle_sets for shingle in shingles
    )
    exclusive_counts = [
        sum(doc_frequencies[shingle] == 1 for shingle in shingles)
        for shingles in shingle_sets
    ]
    counts_df = count_exclusive_shingles(
        make_documents_df(spark, rows), 5, n_shingles, max_tasks=3
    )
    assert to_multiset(counts_df, "n_private") == expected_multiset(
        *((count,) for count in exclusive_counts if count)
    )
