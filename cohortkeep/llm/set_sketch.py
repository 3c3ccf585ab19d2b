"""SetSketch: summarize a set of any size in a few hundred 16-bit registers.

Based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (VLDB 2021). Each
element seeds an ascending sequence of points with exponential spacings, and each point is assigned
to a random register. The register minima are therefore independent and exponentially distributed,
and an element can terminate early once its points can no longer lower any minimum. Each register
stores only the truncated logarithm of its minimum.

Sketches are merged by element-wise maximum. The probability that two sketches agree in a register
is at least the Jaccard similarity of their sets. The number of registers in which each sketch is
greater determines the likelihood function for that similarity.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np

from cohortkeep.llm.ragged import RaggedArray

REGISTERS = 252

# Logarithm base and exponential rate, chosen so that 16-bit registers suffice for any set.
_BASE, _RATE, _GREATEST = 1.001, 20.0, 0xFFFF
# Sets are sketched in chunks of at most this size, and the partial sketches are merged.
_PART_ELEMENTS, _PART_SETS = 1 << 15, 64
_BISECTION_STEPS = 16
# The increment and the two mixing rounds of the SplitMix64 generator.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_ROUNDS = (
    (30, np.uint64(0xBF58476D1CE4E5B9)),
    (27, np.uint64(0x94D049BB133111EB)),
)


def compute_sketches(sets: RaggedArray) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. An empty set yields all zeros."""
    registers = np.zeros((len(sets.lengths), REGISTERS), "<u2")
    n_elements = len(sets.values)
    boundaries = np.union1d(
        [*range(0, n_elements, _PART_ELEMENTS), n_elements], sets.offsets[::_PART_SETS]
    )
    for start, stop in pairwise(boundaries):
        set_ids = sets.row_of(np.arange(start, stop))
        rows = slice(set_ids[0], set_ids[-1] + 1)
        minima = _compute_register_minima(
            sets.values[start:stop].view(np.uint64), set_ids - set_ids[0]
        )
        levels = np.floor(1 - np.log(minima) / math.log(_BASE))
        registers[rows] = merge(registers[rows], levels.clip(0, _GREATEST))
    return registers


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge sketches pairwise, returning the sketch of each union."""
    return np.maximum(left, right)


class SketchComparison:
    """Jaccard similarity estimator for pairs of sketches of non-empty sets with known sizes."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> None:
        self._n_greater = np.stack(
            [(left > right).sum(axis=1), (right > left).sum(axis=1)]
        )
        self._n_equal = REGISTERS - self._n_greater.sum(axis=0)
        self._shares = np.stack([left_sizes, right_sizes]) / (left_sizes + right_sizes)
        self._at_most = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def log_likelihood(self, jaccard: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``jaccard`` given the registers, up to a constant."""
        p_greater, _ = self._chances_to_be_greater(jaccard)
        log_probs = np.log(np.maximum(p_greater, np.finfo(float).tiny))
        return (self._n_greater * log_probs).sum(axis=0) + self._n_equal * np.log1p(
            -p_greater.sum(axis=0)
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood estimate of each pair's Jaccard similarity.

        The log-likelihood is concave, so bisection finds the maximum.
        """
        low = np.zeros_like(self._at_most)
        high = self._at_most
        for _ in range(_BISECTION_STEPS):
            middle = (low + high) / 2
            p_greater, derivatives = self._chances_to_be_greater(middle)
            gradient = self._n_greater / p_greater - self._n_equal / (
                1 - p_greater.sum(axis=0)
            )
            is_increasing = (derivatives * gradient).sum(axis=0) > 0
            low = np.where(is_increasing, middle, low)
            high = np.where(is_increasing, high, middle)
        return (low + high) / 2

    def may_reach(self, jaccard: float, false_negative_rate: float) -> np.ndarray:
        """Return whether each pair's similarity may be at least ``jaccard``.

        A pair that meets the threshold is rejected with probability at most
        ``false_negative_rate``.
        """
        estimates = self.estimate()
        is_likely = self.log_likelihood(jaccard) - self.log_likelihood(
            estimates
        ) > math.log(false_negative_rate)
        return (self._at_most >= jaccard) & ((estimates >= jaccard) | is_likely)

    def _chances_to_be_greater(
        self, jaccard: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's probability of having the greater register, and its derivative."""
        other_shares = self._shares[::-1]
        step = 1 - 1 / _BASE
        # The fraction of the union that belongs only to this set.
        exclusive_share = np.maximum(self._shares - other_shares * jaccard, 0)
        derivatives = -other_shares * step / (1 - step * exclusive_share)
        return -np.log1p(-step * exclusive_share) / math.log(
            _BASE
        ), derivatives / math.log(_BASE)


def _compute_register_minima(elements: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
    """Compute the minimum point assigned to each register of each set.

    All elements are processed together, and the number of points drawn doubles on each iteration.
    An element's points never depend on other elements, which makes sketches comparable and
    mergeable.
    """
    minima = np.full((set_ids[-1] + 1, REGISTERS), np.inf)
    last_points = np.zeros(len(elements))
    first_step = 1
    while len(elements):
        draws = _random_bits(
            elements, np.arange(first_step, 2 * first_step, dtype=np.uint64)
        )
        registers = ((draws & 0xFFFFFF) * REGISTERS >> 24).view(np.int64)
        spacings = -np.log(((draws >> 24).view(np.int64) + 0.5) / 2**40)
        points = last_points + spacings.cumsum(axis=0)
        np.minimum.at(
            minima.reshape(-1),
            (set_ids * REGISTERS + registers).ravel(),
            points.ravel(),
        )
        is_active = points[-1] < minima.max(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        last_points = points[-1, is_active]
        first_step *= 2
    return minima / (_RATE * REGISTERS)


def _random_bits(seeds: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Return SplitMix64 outputs with one row per step and one column per seed."""
    bits = seeds + (steps * _SPLITMIX_INCREMENT)[:, None]
    for shift, multiplier in _SPLITMIX_ROUNDS:
        bits ^= bits >> shift
        bits *= multiplier
    return bits ^ bits >> 31
