"""Ragged arrays: variable-length rows stored as flat values plus offsets, as in Arrow."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort pairs of non-negative integers below 2^31."""
    packed = np.sort(left.astype(np.int64) << 32 | right)
    return np.divmod(packed[run_start_mask(packed)], 1 << 32)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort ranges and merge those that overlap. Adjacent ranges are not merged."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = starts[1:] >= ends[:-1]
    return starts[is_new_range], ends[np.roll(is_new_range, -1)]


class RaggedArray(NamedTuple):
    """Variable-length rows covering all of ``values``; row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Create a zero-copy view of the bytes of non-null Arrow strings."""
        _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Create a ragged array from numeric Arrow lists. Null lists become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in zip(self.offsets, self.offsets[1:])
        ]

    def sums(self) -> np.ndarray:
        return np.add.reduceat(np.append(self.values, 0), self.offsets[:-1]) * (
            self.lengths > 0
        )

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each position in ``values``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def take(self, indices: np.ndarray) -> RaggedArray:
        return RaggedArray.of_lists(
            pa.LargeListArray.from_arrays(self.offsets, self.values).take(indices)
        )

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    def as_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_texts(self) -> pa.LargeStringArray:
        """Convert rows of UTF-8 bytes to an Arrow string array without copying."""
        offsets = pa.py_buffer(self.offsets)
        data = pa.py_buffer(self.values)
        return pa.LargeStringArray.from_buffers(len(self.offsets) - 1, offsets, data)

    def as_binary(self) -> pa.BinaryArray:
        """Convert rows of arbitrary bytes to an Arrow binary array."""
        return self.as_texts().view(pa.large_binary()).cast(pa.binary())
