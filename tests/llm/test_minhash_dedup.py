from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from cohortkeep.llm import minhash_dedup, set_classes, set_sketch
from cohortkeep.llm.corpus import stage
from cohortkeep.llm.minhash_dedup import (
    MAX_MISS_PROBABILITY,
    choose_band_width,
    deduplicate,
    cluster_near_duplicates,
    sketch_texts,
)
from cohortkeep.llm.ragged import RaggedArray, lengths_to_offsets
from cohortkeep.llm.set_sketch import REGISTERS, SketchComparison, merge
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.near_copies import reference_clusters, generate_near_duplicates
from tests.results import to_multiset, expected_multiset


def sketches(*sets: np.ndarray) -> np.ndarray:
    offsets = lengths_to_offsets(np.array([len(elements) for elements in sets]))
    return set_sketch.compute_sketches(RaggedArray(np.concatenate(sets), offsets))


def generate_sketch_pairs(
    count: int, n_shared: int, n_exclusive: tuple[int, int]
) -> tuple:
    """Return the sketches and sizes of random set pairs, as arguments for ``SketchComparison``."""
    unions = np.random.default_rng(n_shared).integers(
        2**63, size=(count, n_shared + sum(n_exclusive))
    )
    left_sets = unions[:, : n_exclusive[0] + n_shared]
    right_sets = unions[:, n_exclusive[0] :]
    sizes = (np.full(count, side.shape[1]) for side in (left_sets, right_sets))
    return sketches(*left_sets), sketches(*right_sets), *sizes


def test_merged_sketches_equal_sketch_of_union_regardless_of_batching():
    elements = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
    for size in (2, 300, 100_000):
        union, split_index = elements[:size], size // 3
        left, empty, right = sketches(
            union[: split_index + 1], union[:0], union[split_index:]
        )
        assert not empty.any() and left.all()
        assert (merge(left, right) == sketches(elements[-5:], union[::-1])[1]).all()


@pytest.mark.parametrize(
    ("n_shared", "n_own"), [(17, (0, 3)), (170, (15, 15)), (1, (1, 1)), (50, (400, 50))]
)
def test_register_agreement_estimates_jaccard_and_likelihood_reduces_variance(
    n_shared, n_own
):
    pairs = generate_sketch_pairs(1000, n_shared, n_own)
    jaccard = n_shared / (n_shared + sum(n_own))
    agreement = (pairs[0] == pairs[1]).mean(axis=1)
    estimates = SketchComparison(*pairs).estimate()
    assert [agreement.mean(), estimates.mean()] == pytest.approx(
        [jaccard] * 2, abs=0.005
    )
    # Independent registers have binomial variance, which the false-negative bound relies on.
    assert agreement.var() == pytest.approx(
        jaccard * (1 - jaccard) / REGISTERS, rel=0.15
    )
    assert estimates.var() <= agreement.var() * (1.01 if n_own[0] == n_own[1] else 0.8)


@pytest.mark.parametrize("n_own", [(0, 3), (1, 2)])
def test_banding_and_likelihood_filter_keep_all_pairs_at_threshold(n_own):
    pairs = generate_sketch_pairs(5000, 17, n_own)
    band_width = choose_band_width(0.85)
    assert (
        (pairs[0] == pairs[1])
        .reshape(5000, -1, band_width)
        .all(axis=2)
        .any(axis=1)
        .all()
    )
    assert SketchComparison(*pairs).may_reach(0.85, MAX_MISS_PROBABILITY).all()
    assert (
        not SketchComparison(*generate_sketch_pairs(500, 3, n_own))
        .may_reach(0.85, MAX_MISS_PROBABILITY)
        .any()
    )


@pytest.mark.parametrize(("percent", "crowded_bucket"), [(85, 256), (60, 4)])
def test_clusters_match_brute_force(spark, percent, crowded_bucket):
    words = generate_text(24, seed=9).split()
    at_threshold = [(2001, " ".join(words[:21])), (2000, "\n".join(words).upper())]
    below_threshold = [
        (2003, generate_text(20, seed=8)),
        (2002, generate_text(23, seed=8)),
        (None, generate_text(20, seed=8)),
    ]
    short_rows = [
        (2004, "a b"),
        (2005, "A\tB"),
        (2006, "É b"),
        (2007, "é b"),
        (2008, "a a a a a a a"),
    ]
    long_row = (2009, EDGE_CASE_ROWS[-2][1] + " end")
    rows = [
        *generate_near_duplicates(),
        *EDGE_CASE_ROWS,
        *at_threshold,
        *below_threshold,
        *short_rows,
        long_row,
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), 5, percent, crowded_bucket
    )
    expected = reference_clusters(rows, percent)
    assert to_multiset(clusters_df) == Counter(
        (*row[:3], row[0] == row[2]) for row in expected
    )


def test_deduplicate_prunes_partial_overlaps_and_keeps_one_row_per_cluster(
    spark, monkeypatch
):
    verified_ids = []
    original_shared_tokens = set_classes.shared_tokens

    def spy_shared_tokens(texts_df, nodes_df, *args):
        verified_ids.extend(
            row.doc_id for row in nodes_df.select("row.doc_id").collect()
        )
        return original_shared_tokens(texts_df, nodes_df, *args)

    monkeypatch.setattr(minhash_dedup.set_classes, "shared_tokens", spy_shared_tokens)
    text = generate_text(200, seed=7)
    duplicates = [(None, text), (8, text), (7, f"{text} more"), (9, f"More {text}")]
    partial_overlaps = [
        (n, f"{generate_text(120, seed=0)} {generate_text(80, n)}")
        for n in range(100, 300)
    ]
    deduplicated_df = deduplicate(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *duplicates, *partial_overlaps])
    )
    assert to_multiset(deduplicated_df) == expected_multiset(
        *with_conflicting_columns(
            [*set(EDGE_CASE_ROWS), duplicates[2], *partial_overlaps]
        )
    )
    assert sorted(verified_ids) == [7, 8, 9]


def test_cached_sketches_are_reused_without_changing_clusters(spark, monkeypatch):
    old_rows = [*EDGE_CASE_ROWS, *((n, generate_text(100, n)) for n in range(100))]
    new_rows = [
        (0, f"{old_rows[-1][1]} edited"),
        (200, f"Also {old_rows[-2][1]}"),
        (201, old_rows[-3][1]),
        (202, None),
    ]
    mismatched_width_df = sketch_texts(
        make_documents_df(spark, new_rows), shingle_words=2
    )
    cached_sketches_df = stage(
        sketch_texts(make_documents_df(spark, old_rows)).union(mismatched_width_df)
    )
    sketched_counts = []
    original_sketched = minhash_dedup._sketched

    def spy_sketched(texts_df, width):
        sketched_counts.append(texts_df.count())
        return original_sketched(texts_df, width)

    monkeypatch.setattr(minhash_dedup, "_sketched", spy_sketched)
    rows = [*(row for row in old_rows if row[0] not in (0, 1)), *new_rows, old_rows[-4]]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), 5, 85, sketches=cached_sketches_df
    )
    assert to_multiset(clusters_df) == Counter(
        (*row[:3], row[0] == row[2]) for row in reference_clusters(rows, 85)
    )
    assert len(new_rows) <= sum(sketched_counts) <= len(new_rows) + 2
    assert sketch_texts(
        make_documents_df(spark, []), sketches=cached_sketches_df
    ).isEmpty()
