"""Synthetic near-duplicate documents and a brute-force, all-pairs reference clustering."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from tests.llm.corpora import Rows, generate_text, split_words


def get_shingles(text: str | None) -> frozenset[tuple]:
    words = split_words(text)
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def reference_clusters(rows: Rows, percent: int = 80) -> list[tuple]:
    shingle_sets = [get_shingles(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    n_links = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            n_links.update((a, b))
            if clusters[a] is not clusters[b]:
                for member in (merged := clusters[a] | clusters[b]):
                    clusters[member] = merged
    min_ids = [
        min({rows[member][0] for member in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (row[0], len(shingle_sets[i]), min_ids[i], n_links[i])
        for i, row in enumerate(rows)
    ]


def generate_near_duplicates() -> Rows:
    """Generate near-duplicate documents.

    Includes a large, loosely connected cluster, small clusters of varying text length,
    a chain of overlapping texts, and many texts that share a passage.
    """
    rng = random.Random(1)

    def apply_random_edits(text: str, n_edits: int) -> str:
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = rng.choice(["", "x", "y z", "é"])
        return " ".join(words)

    texts = [
        apply_random_edits(generate_text(100, seed=0), rng.randrange(4))
        for _ in range(450)
    ]
    texts += [
        apply_random_edits(generate_text(n, n), rng.randrange(3))
        for n in range(1, 140, 3)
        for _ in "abc"
    ]
    texts += [
        " ".join(generate_text(400, seed=-1).split()[n : n + 100])
        for n in range(0, 300, 8)
    ]
    texts += [
        f"{generate_text(80, seed=-2)} {generate_text(rng.randrange(4, 30), n)}"
        for n in range(500, 560)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))
