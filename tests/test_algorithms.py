"""Test the graph, similarity and edit-distance operators against brute-force implementations."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from cohortkeep.operators import hot_keys, near_match, similarity
from cohortkeep.operators.graph import connected_components, find_roots
from cohortkeep.operators.hot_keys import with_previous_value, with_surrogate_id
from tests.builders import day
from tests.results import to_multiset


def test_find_roots_resolves_long_chains_but_not_cycles(spark):
    rng = random.Random(5)
    parents = {node: node + 1 for node in range(200)}
    parents |= {n: rng.choice([None, *range(300, 400)]) for n in range(300, 400)}
    parents |= {500: 500, 501: None}
    expected = {}
    for start in parents:
        path = [start]
        while parents.get(path[-1]) is not None and len(path) <= len(parents):
            path.append(parents[path[-1]])
        if len(path) <= len(parents):
            expected[start] = (
                path[-1],
                len(path) - 1,
                [n for n in path[::-1] if n in parents],
            )

    roots_df = find_roots(
        spark.createDataFrame(parents.items(), "node int, parent int"), "node"
    )
    rows = roots_df.collect()
    assert sorted(row.node for row in rows) == sorted(parents)
    assert {
        row.node: (row.top, row.hops, row.trail) for row in rows if row.ended
    } == expected


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((199, leaf) for leaf in range(100, 199)),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)

    result = connected_components(spark.createDataFrame(edges * 2, "a int, b int"))
    assert to_multiset(result) == {
        (n, min(nodes)): 1 for n, nodes in components.items() if n != min(nodes)
    }


@pytest.fixture(scope="module")
def sets() -> dict[str, set[int]]:
    rng = random.Random(7)
    member_sets = [set(rng.sample(range(1, 60), rng.randint(1, 6))) for _ in range(120)]
    member_sets += [members | {0} for members in member_sets[:60]]
    member_sets += (
        [{0}] * 9 + [{0, 1}] * 5 + [set(range(100, 400)), set(range(200, 500))]
    )
    return {f"s{index}": members for index, members in enumerate(member_sets)}


def make_memberships_df(spark, sets):
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    return spark.createDataFrame(rows, "set_id string, member int")


def reference_jaccard_pairs(sets) -> list[tuple]:
    return [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_sets_are_exactly_the_pairs_meeting_jaccard_threshold(
    spark, sets, threshold, monkeypatch
):
    monkeypatch.setattr(hot_keys, "BLOCK_ROWS", 2)
    result = similarity.find_similar_sets(make_memberships_df(spark, sets), threshold)
    assert to_multiset(result) == {
        pair: 1 for pair in reference_jaccard_pairs(sets) if pair[-1] >= threshold
    }


def test_pairwise_intersections_include_all_overlapping_sets(spark, sets):
    result = similarity.compute_pairwise_intersections(
        make_memberships_df(spark, sets)
    ).drop("n_a", "n_b")
    assert to_multiset(result) == {
        pair: 1 for pair in reference_jaccard_pairs(sets) if pair[-1]
    }


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("pairs_per_text", [near_match.PAIRS_PER_TEXT, 0])
def test_fuzzy_matches_equal_brute_force_at_any_text_length(
    spark, pairs_per_text, monkeypatch
):
    monkeypatch.setattr(near_match, "PAIRS_PER_TEXT", pairs_per_text)
    rng, alphabet = random.Random(8), "aAb_é😀"

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.choice([0, len(text), rng.randint(0, len(text))])
            suffix = text[position + rng.randrange(2) :]
            text = text[:position] + rng.choice(["", *alphabet]) + suffix
        return text

    limit = near_match.SHORT_TEXT_LENGTH
    lengths = [0, 1, 2, 5, 5, 12, *range(limit - 2, limit + 4), 100]
    candidates = {"".join(rng.choices(alphabet, k=length)) for length in lengths}
    queries = {add_typos(text) for text in sorted(candidates) for _ in range(15)}
    candidates |= {add_typos(text) for text in sorted(candidates) for _ in range(2)}

    def make_texts_df(values):
        return spark.createDataFrame([(value,) for value in values], "text string")

    pairs = (
        (q, c, levenshtein(q.lower(), c.lower())) for q in queries for c in candidates
    )
    result = near_match.find_fuzzy_matches(
        make_texts_df(queries), make_texts_df(candidates), [], 2
    )
    assert to_multiset(result) == {pair: 1 for pair in pairs if pair[-1] <= 2}


def test_previous_value_carries_across_time_buckets(spark):
    rng = random.Random(9)
    rows = [(rng.choice("ab"), day(rng.randrange(40) / 4000), n) for n in range(200)]
    sorted_rows = sorted(rows)
    expected = {
        (row[2], prev_row[2] if prev_row and prev_row[0] == row[0] else None)
        for prev_row, row in zip([None, *sorted_rows], sorted_rows, strict=False)
    }
    history_df = spark.createDataFrame(
        rows, "key string, fetched_at timestamp, response_id int"
    )
    result = with_previous_value(history_df, ["key"], "response_id", "previous")
    assert to_multiset(result, "response_id", "previous") == dict.fromkeys(expected, 1)


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        to_multiset(with_surrogate_id(spark.range(0, 20_000, 1, n), ["id"], "serial"))
        for n in (1, 7)
    )
    assert single_partition == multi_partition
    surrogate_ids = {surrogate_id for _, surrogate_id in single_partition}
    assert len(surrogate_ids) == 20_000 and min(surrogate_ids) > 0
