"""Prefix filtering with token-combination signatures: any two similar sets share at least one.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (SIGMOD 2016). Tokens are
sorted by frequency and grouped into classes. A rare token is a signature by itself. Frequent tokens
would produce long posting lists, so they are indexed in pairs or triples, which are far more
selective. To limit the number of combinations, each class is hash-partitioned into buckets, and
only tokens in the same bucket are combined.

If another set shares no ``k``-combination of a bucket's ``n`` tokens, it is missing at least
``n - k + 1`` of them. The prefix is extended until the sum of these bounds exceeds the number of
tokens a similar set may be missing. Given two similar sets, the one whose prefix ends first
therefore shares a signature with the other.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np

# Tokens in at most 16 sets are indexed individually, those in at most 256 in pairs, the rest in triples.
FREQUENCY_CLASS_LIMITS = (16, 256)


def min_required_overlap(size: int, percent: int) -> int:
    """Return the minimum number of tokens a similar set must share, which is also its minimum size."""
    return -(-size * percent // 100)


def compute_signatures(
    tokens: np.ndarray, frequencies: np.ndarray, size: int, percent: int
) -> set[int]:
    """Compute the signatures of a set of ``size`` tokens, of which only ``tokens`` occur in other sets.

    Larger sets use more buckets. Both sets in a pair must use the same bucket count, derived from
    the smaller set's size rounded down to a power of two. Signatures are therefore generated for
    every power of two that this set or a smaller similar set can round down to.
    """
    order = np.lexsort((tokens, frequencies))
    combination_sizes = 1 + np.searchsorted(FREQUENCY_CLASS_LIMITS, frequencies[order])
    sorted_tokens = tokens[order].tolist()
    min_overlap = min_required_overlap(size, percent)
    signatures = set()
    for exponent in range(min_overlap.bit_length() - 1, size.bit_length()):
        # The first k - 1 tokens in each bucket do not raise the mismatch bound. This bucket count
        # caps that overhead at half the overlap, so the prefix always fits within the set. Very
        # small sets fall back to single-token signatures.
        overhead_per_bucket = sum(range(len(FREQUENCY_CLASS_LIMITS) + 1))
        n_buckets = min_required_overlap(1 << exponent, percent) // (
            2 * overhead_per_bucket
        )
        buckets = defaultdict(list)
        remaining = len(sorted_tokens) - min_overlap + 1
        for token, k in zip(sorted_tokens, combination_sizes):
            if remaining <= 0:
                break
            if k == 1 or n_buckets == 0:
                signatures.add(token)
                remaining -= 1
                continue
            bucket = buckets[k, token % n_buckets]
            signatures.update(
                reduce(xor, others, token) for others in combinations(bucket, k - 1)
            )
            remaining -= len(bucket) >= k - 1
            bucket.append(token)
    return signatures
