"""Store token IDs as fixed-length sequences in Arrow stream files that a trainer can memory-map.

A dataset is a series of shards in ascending ``doc_id`` order. Within a shard, each document is
terminated by an end ID, and the documents are packed into fixed-length sequences. Only the last
sequence is padded. Each shard consists of two Arrow IPC streams:

``<name>.tokens.arrows``
    ``input_ids`` and ``attention_mask`` as uncompressed fixed-size lists. All batches except the
    last have the same size, so the offset of any sequence can be computed directly.
``<name>.documents.arrows``
    The ``doc_id`` and ``n_tokens`` of each document. The end ID may also occur as an ordinary
    token, so it cannot be used to find document boundaries.

The ``manifest`` Parquet table lists the shards. Each task attempt writes to unique file names, and
only shards in the published manifest are read, so failed or retried tasks are safe.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, row_number, xxhash64

from cohortkeep.llm.corpus import select_id_and_text, stage
from cohortkeep.llm.ragged import RaggedArray, lengths_to_offsets
from cohortkeep.llm.tasks import Batches, map_batches, group_batches_by, split_batches
from cohortkeep.llm.tokenizer import load_encoder, broadcast_tokenizer
from cohortkeep.sources.storage import StoragePath
from cohortkeep.sources.versions import get_latest_version, next_version, write_version

_IDS_PER_BATCH = 1 << 17
_INDEX_SCHEMA = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})


def write_token_shards(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    shard_bytes: int = 256 << 20,
) -> None:
    """Encode all documents and publish them as the next version of ``output_dir``.

    A null or empty text is encoded as just the end ID. Null IDs sort first, rows with the same ID
    are ordered by a hash of their text, and duplicate rows are preserved. Empty input produces no
    shards. Texts are never truncated. Extra columns are ignored regardless of their names.

    Each task writes one range partition and holds only a few batches in memory at a time. It starts
    a new shard after every ``shard_bytes`` of IDs, so regardless of corpus size, only a shard's
    last document can extend past that limit.
    """
    if min(sequence_length, shard_bytes) < 1 or end_id < 0:
        raise ValueError(
            "Sequences and shards need a positive size, and an end ID of at least 0."
        )
    spark = docs.sparkSession
    version = next_version(output_dir, get_latest_version(spark, output_dir))
    sort_keys = ("doc_id", "tie")
    sorted_docs = (
        select_id_and_text(docs)
        .withColumn("tie", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_fn = partial(
        _write_partition,
        folder=StoragePath(spark, version.path("shards")).uri(),
        definition=broadcast_tokenizer(spark, tokenizer_path),
        end_id=end_id,
        length=sequence_length,
        shard_bytes=shard_bytes,
    )
    schema = (
        "task bigint, part bigint, name string, n_tokens bigint, n_sequences bigint"
    )
    shard_window = Window.orderBy("task", "part")
    preceding_window = shard_window.rowsBetween(Window.unboundedPreceding, -1)
    manifest = stage(map_batches(sorted_docs, write_fn, schema)).select(
        (row_number().over(shard_window) - 1).alias("shard"),
        "name",
        "n_tokens",
        "n_sequences",
        coalesce(F.sum("n_tokens").over(preceding_window), lit(0)).alias("first_token"),
        coalesce(F.sum("n_sequences").over(preceding_window), lit(0)).alias(
            "first_sequence"
        ),
    )
    write_version(spark, version, {"manifest": manifest.write.parquet})


def read_token_shards(
    spark: SparkSession, output_dir: str, with_ids: bool = True
) -> DataFrame:
    """Read the documents from the latest version in ``output_dir``, using one task per shard.

    Returns:
        A DataFrame with ``doc_id``, ``start`` (global token offset, excluding padding),
        ``n_tokens`` (including the end ID), ``ids_crc32`` (checksum of the IDs as little-endian
        32-bit integers) and, if ``with_ids`` is true, ``ids``.
    """
    if (version := get_latest_version(spark, output_dir)) is None:
        raise FileNotFoundError(f"Nothing has been published in {output_dir}.")
    manifest = spark.read.parquet(version.path("manifest"))
    folder = StoragePath(spark, version.path("shards")).uri()
    return map_batches(
        manifest.repartitionById(max(manifest.count(), 1), "shard"),
        partial(_read_shards, folder=folder, with_ids=with_ids),
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        + (", ids array<int>" if with_ids else ""),
    )


class TokenShard:
    """Random access to the sequences in a ``.tokens.arrows`` file.

    A local file is memory-mapped, and what it returns are views of the mapping. From other storage
    only the batch that holds a sequence is fetched.
    """

    def __init__(self, uri: str) -> None:
        self._file = _open_input_file(uri)
        self._schema = pa.ipc.read_schema(pa.ipc.read_message(self._file))
        self._first_batch = self._file.tell()
        self._batch_rows = len(self._next_batch())
        self._batch_bytes = self._file.tell() - self._first_batch
        self.sequence_length = self._schema.field("input_ids").type.list_size

    def __len__(self) -> int:
        return self._n_sequences

    @cached_property
    def _n_sequences(self) -> int:
        end_marker_bytes = 8
        last_batch = (
            self._file.size() - end_marker_bytes - self._first_batch - 1
        ) // self._batch_bytes
        return last_batch * self._batch_rows + len(self._batch(last_batch))

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token IDs and its attention mask, which is false for padding."""
        batch_index, row = divmod(range(len(self))[index], self._batch_rows)
        batch = self._batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs in the non-empty range ``[start, end)``, which may span sequences."""
        ids_per_batch = self._batch_rows * self.sequence_length
        batches = map(
            self._batch, range(start // ids_per_batch, (end - 1) // ids_per_batch + 1)
        )
        ids = np.concatenate(
            [batch["input_ids"].values.to_numpy() for batch in batches]
        )
        return ids[start % ids_per_batch :][: end - start]

    def _batch(self, batch_index: int) -> pa.RecordBatch:
        self._file.seek(self._first_batch + batch_index * self._batch_bytes)
        return self._next_batch()

    def _next_batch(self) -> pa.RecordBatch:
        return pa.ipc.read_record_batch(pa.ipc.read_message(self._file), self._schema)


def _write_partition(
    batches: Batches,
    folder: str,
    definition: Broadcast[str],
    end_id: int,
    length: int,
    shard_bytes: int,
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    encoded = _encode_batches(batches, definition.value, end_id, shard_bytes)
    for part, doc_batches in enumerate(group_batches_by(encoded, "shard")):
        name = f"{partition_id:06d}-{part:04d}-{uuid.uuid4().hex[:12]}"
        n_tokens = _write_shard(doc_batches, folder, name, length)
        sizes = {"n_tokens": n_tokens, "n_sequences": -(-n_tokens // length)}
        yield pa.RecordBatch.from_pylist(
            [{"task": partition_id, "part": part, "name": name, **sizes}]
        )


def _encode_batches(
    batches: Batches, definition: str, end_id: int, shard_bytes: int
) -> Batches:
    """Encode each document, append the end ID and assign the partition-local shard it starts in."""
    encoder, position = load_encoder(definition), 0
    id_dtype = np.uint16 if max(end_id, encoder.greatest_id) < 1 << 16 else np.uint32
    for batch in split_batches(batches):
        ids = encoder.encode(batch["text"])
        terminated_ids = np.insert(ids.values.astype(id_dtype), ids.offsets[1:], end_id)
        offsets = lengths_to_offsets(ids.lengths + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": pa.LargeListArray.from_arrays(offsets, terminated_ids),
                "shard": (position + offsets[:-1])
                * terminated_ids.itemsize
                // shard_bytes,
            }
        )
        position += len(terminated_ids)


def _write_shard(doc_batches: Batches, folder: str, name: str, length: int) -> int:
    """Write a shard's token and document index streams, and return its token count."""
    first_batch, n_tokens = next(doc_batches), 0
    schema = _build_sequence_batch(
        first_batch["ids"].flatten().to_numpy()[:0], length
    ).schema
    filesystem, path = _locate(folder)
    filesystem.create_dir(path)
    with (
        filesystem.open_output_stream(f"{path}/{name}.tokens.arrows") as token_file,
        filesystem.open_output_stream(f"{path}/{name}.documents.arrows") as index_file,
        pa.ipc.new_stream(token_file, schema) as token_writer,
        pa.ipc.new_stream(index_file, _INDEX_SCHEMA) as index_writer,
    ):

        def write_index_and_get_ids(batch: pa.RecordBatch) -> np.ndarray:
            index_writer.write_batch(batch.select(_INDEX_SCHEMA.names))
            return batch["ids"].flatten().to_numpy()

        id_arrays = map(write_index_and_get_ids, chain([first_batch], doc_batches))
        for ids in _rechunk(id_arrays, max(_IDS_PER_BATCH // length, 1) * length):
            token_writer.write_batch(_build_sequence_batch(ids, length))
            n_tokens += len(ids)
    return n_tokens


def _rechunk(arrays: Iterable[np.ndarray], chunk_size: int) -> Iterator[np.ndarray]:
    """Regroup arrays into chunks of ``chunk_size`` values. The last chunk may be shorter."""
    buffer = None
    for array in arrays:
        buffer = array if buffer is None else np.concatenate([buffer, array])
        while len(buffer) > chunk_size:
            yield buffer[:chunk_size]
            buffer = buffer[chunk_size:]
    if buffer is not None:
        yield buffer


def _build_sequence_batch(ids: np.ndarray, length: int) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % length))
    mask = np.arange(len(padded)) < len(ids)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
        }
    )


def _read_shards(manifest: Batches, folder: str, with_ids: bool) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        shard = TokenShard(f"{folder}/{entry['name']}.tokens.arrows")
        position = 0
        for index_batch in pa.ipc.open_stream(
            _open_input_file(f"{folder}/{entry['name']}.documents.arrows")
        ):
            offsets = lengths_to_offsets(index_batch["n_tokens"].to_numpy())
            ids = RaggedArray(
                shard.ids(position, position + offsets[-1]).astype("<i4"), offsets
            )
            columns = {
                "doc_id": index_batch["doc_id"],
                "start": entry["first_token"] + position + offsets[:-1],
                "n_tokens": ids.lengths,
                "ids_crc32": pa.array(map(zlib.crc32, ids.rows()), pa.int64()),
            }
            yield pa.record_batch(
                columns | ({"ids": ids.as_lists()} if with_ids else {})
            )
            position += offsets[-1]


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    # Translate Hadoop's s3a URI scheme to Arrow's s3.
    return fs.FileSystem.from_uri("s3" + uri[3:] if uri.startswith("s3a:") else uri)


def _open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = _locate(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(path)
    return filesystem.open_input_file(path)
