"""Convert texts to sets of hashed word shingles and count the shingles exclusive to each set."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from cohortkeep.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    expand_ranges,
    run_start_mask,
)
from cohortkeep.llm.tasks import Batches, map_batches, group_batches_by, split_batches
from cohortkeep.llm.words import split_words, hash_texts, rolling_hashes

_SHINGLES_PER_BUCKET = 1_500_000
# A batch partitioned across this many tasks still has a few hundred shingles per packed row.
_FAN_OUT = 1024
# Sentinel owner for a shingle that appears in more than one set.
_MULTIPLE_OWNERS = 0

_PACKED_SCHEMA = "bucket int, keys binary, values binary"
_KeyValueArrays = tuple[np.ndarray, np.ndarray]


def compute_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    A shorter text yields a single shingle of all its words, and a text with no words yields none.
    """
    words = split_words(texts)
    hashes = hash_texts(words.vocabulary)[words.codes.values]
    n_words = words.codes.lengths
    window_hashes = np.zeros_like(hashes)
    window_hashes[: max(len(hashes) - width + 1, 0)] = rolling_hashes(hashes, width)
    for short_width in range(1, width):
        starts = words.codes.offsets[:-1][n_words == short_width]
        short_text_hashes = hashes[
            expand_ranges(starts, np.full_like(starts, short_width))
        ]
        window_hashes[starts] = rolling_hashes(short_text_hashes, short_width)[
            ::short_width
        ]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    values = window_hashes[expand_ranges(words.codes.offsets[:-1], counts)].view(
        np.int64
    )
    sets = RaggedArray(values, lengths_to_offsets(counts))
    for shingles in sets.rows():
        shingles.sort()
    is_first = run_start_mask(values)
    is_first[sets.offsets[:-1][counts > 0]] = True
    return RaggedArray(values[is_first], lengths_to_offsets(is_first)[sets.offsets])


def compute_set_digests(sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's 128-bit digest as two 64-bit halves."""
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, sets.rows())), np.int64
    )
    return digests[::2].copy(), digests[1::2].copy()


def count_exclusive_shingles(
    texts: DataFrame, width: int, n_shingles: int, max_tasks: int | None = None
) -> DataFrame:
    """Count the shingles exclusive to each set as ``n_private``, omitting sets that have none.

    The result is keyed by ``digest``, the first half of the set's digest.

    This is the only step that shuffles every shingle, so shingles are deduplicated within each
    batch and packed into one row per batch and target task. When a task receives several hash
    buckets, Spark sorts them, spilling to disk if needed, and the task holds one in memory at a
    time. The per-bucket counts are shuffled back to their sets in the same way.

    Args:
        n_shingles: Total number of shingles across all texts, used to size the buckets.
        max_tasks: Maximum number of tasks that process the buckets. Does not affect the result.
            Defaults to 1,024 or the session's shuffle partition count, whichever is greater.
    """
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_buckets = n_shingles // _SHINGLES_PER_BUCKET + 1
    n_tasks = min(n_buckets, max_tasks or max(_FAN_OUT, shuffle_partitions))
    rebucket = partial(_repack, n_buckets=n_tasks * -(-n_buckets // n_tasks))
    df = texts.select("text")
    for step in (
        partial(_emit_packed_shingles, width=width),
        _count_exclusive_by_bucket,
    ):
        packed = map_batches(df, partial(step, n_buckets=n_tasks), _PACKED_SCHEMA)
        df = packed.repartitionById(n_tasks, "bucket")
        if n_buckets > n_tasks:
            df = map_batches(df, rebucket, _PACKED_SCHEMA).sortWithinPartitions(
                "bucket"
            )
    return map_batches(df, _sum_counts, "digest bigint, n_private bigint")


def _resolve_owners(shingles: np.ndarray, owners: np.ndarray) -> _KeyValueArrays:
    """Return each distinct shingle with its sole owner or ``_MULTIPLE_OWNERS``, in input order."""
    order = np.argsort(shingles)
    is_first = run_start_mask(shingles[order])
    run_starts = np.flatnonzero(is_first)
    conflicts = np.flatnonzero(run_start_mask(owners[order]) & ~is_first)
    owners = owners.copy()
    keep_mask = np.zeros(len(order), bool)
    owners[order[run_starts[run_starts.searchsorted(conflicts) - 1]]] = _MULTIPLE_OWNERS
    keep_mask[order[run_starts]] = True
    return shingles[keep_mask], owners[keep_mask]


def _emit_packed_shingles(batches: Batches, width: int, n_buckets: int) -> Batches:
    for batch in split_batches(batches):
        sets = compute_shingle_sets(batch["text"], width)
        owners = np.repeat(compute_set_digests(sets)[0], sets.lengths)
        yield _pack(*_resolve_owners(sets.values, owners), n_buckets)


def _repack(batches: Batches, n_buckets: int) -> Batches:
    return (_pack(*_unpack(batch), n_buckets) for batch in batches)


def _count_exclusive_by_bucket(batches: Batches, n_buckets: int) -> Batches:
    for bucket in group_batches_by(batches, "bucket"):
        _, owners = _reduce_packed(bucket, _resolve_owners)
        yield _pack(
            *np.unique(owners[owners != _MULTIPLE_OWNERS], return_counts=True),
            n_buckets,
        )


def _sum_counts(batches: Batches) -> Batches:
    def sum_by_digest(digests: np.ndarray, counts: np.ndarray) -> _KeyValueArrays:
        unique_digests, inverse = np.unique(digests, return_inverse=True)
        return unique_digests, np.bincount(inverse, counts).astype(np.int64)

    for bucket in group_batches_by(batches, "bucket"):
        yield pa.record_batch(
            list(_reduce_packed(bucket, sum_by_digest)), names=["digest", "n_private"]
        )


def _pack(keys: np.ndarray, values: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Pack 64-bit integer key-value pairs into one row per key bucket."""
    buckets = (keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    # A stable sort keeps equal values adjacent, so they compress well in the shuffle.
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(run_start_mask(buckets[order]))
    offsets = 8 * np.append(starts, len(order))
    packed = [
        RaggedArray(array[order].view(np.uint8), offsets).as_binary()
        for array in (keys, values)
    ]
    bucket_ids = buckets[order[starts]].astype(np.int32)
    return pa.record_batch([bucket_ids, *packed], names=["bucket", "keys", "values"])


def _unpack(batch: pa.RecordBatch) -> np.ndarray:
    """Unpack a batch into a two-row array of keys and values."""
    packed = [
        RaggedArray.of_bytes(batch[column]).values for column in ("keys", "values")
    ]
    return np.stack(packed).view(np.int64)


def _reduce_packed(
    batches: Batches, merge: Callable[[np.ndarray, np.ndarray], _KeyValueArrays]
) -> _KeyValueArrays:
    """Reduce a bucket to one pair per key, merging incrementally to bound memory on hot keys."""
    chunks = [np.zeros((2, 0), np.int64)]
    n_buffered = 0
    for batch in batches:
        chunks.append(_unpack(batch))
        n_buffered += chunks[-1].shape[1]
        if n_buffered > _SHINGLES_PER_BUCKET:
            chunks = [np.stack(merge(*np.hstack(chunks)))]
            n_buffered = 0
    chunks = np.hstack(chunks)
    return merge(*chunks)
