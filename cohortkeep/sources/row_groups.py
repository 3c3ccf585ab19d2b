"""Executor-side reads of Parquet values by row position, skipping unreferenced row groups.

This module is pickled by value, so any project module it imports must also be pickled by value.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle

from cohortkeep.sources.byte_ranges import Batches, FileOpener

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Struct column holding a row's source ``file``, that file's ``size``, and the ``row`` index.
POSITION_COLUMN = "_position"
# Values per batch and read buffer size. These bound task memory regardless of row group size.
_CELLS, _BUFFER_BYTES = 128, 1 << 20


def open_file(opener: FileOpener, uri: str) -> pa.NativeFile:
    """Open a file by the URI reported in a scan's metadata."""
    scheme, host, path, _, _ = urlsplit(uri)
    filesystem, path = opener.locate(f"{scheme}://{host}/", unquote(path))
    return filesystem.open_input_file(path)


def with_cells(located: Batches, column: pa.Field) -> Batches:
    """Replace ``POSITION_COLUMN`` with the column's values. Rows must be sorted by position."""
    opener = FileOpener()
    single_file_batches = chain.from_iterable(map(_split_by_file, located))
    for (uri, size), batches in groupby(single_file_batches, _get_file_key):
        with open_file(opener, uri) as file:
            if file.size() != size:
                raise OSError(f"{uri} has been replaced since its rows were chosen.")
            reader = _ColumnReader(
                pq.ParquetFile(file, buffer_size=_BUFFER_BYTES), column
            )
            for batch in batches:
                remaining = batch.drop_columns([POSITION_COLUMN])
                for values in reader.at(batch[POSITION_COLUMN].field("row").to_numpy()):
                    yield remaining[: len(values)].append_column(column, values)
                    remaining = remaining[len(values) :]


class _ColumnReader:
    """Forward-only reader for one Parquet column. As in a scan, a missing column yields nulls."""

    def __init__(self, file: pq.ParquetFile, column: pa.Field) -> None:
        self._file, self._type = file, column.type
        self._names = [
            n for n in file.schema_arrow.names if n.lower() == column.name.lower()
        ]
        row_groups = map(file.metadata.row_group, range(file.num_row_groups))
        self._starts = np.cumsum([0, *(group.num_rows for group in row_groups)])
        self._group, self._chunks = -1, iter(())
        self._cells, self._stop = pa.nulls(0), 0

    def at(self, row_indices: np.ndarray) -> Iterator[pa.Array]:
        """Yield the values at ascending row indices in small batches. Indices may repeat."""
        while len(row_indices):
            self._advance_to(row_indices[0])
            batch_indices, row_indices = np.split(
                row_indices, [min(row_indices.searchsorted(self._stop), _CELLS)]
            )
            yield self._cells.take(
                batch_indices - (self._stop - len(self._cells))
            ).cast(self._type)

    def _advance_to(self, row_index: int) -> None:
        if (
            group := int(self._starts.searchsorted(row_index, "right")) - 1
        ) != self._group:
            self._group, self._stop = group, self._starts[group]
            self._chunks = self._file.iter_batches(
                _CELLS, [group], self._names, use_threads=False
            )
        while self._stop <= row_index:
            self._cells = (
                next(self._chunks).column(0) if self._names else pa.nulls(_CELLS)
            )
            self._stop += len(self._cells)


def _split_by_file(batch: pa.RecordBatch) -> Batches:
    run_ends = pc.run_end_encode(
        batch[POSITION_COLUMN].field("file")
    ).run_ends.to_pylist()
    return (batch[start:stop] for start, stop in pairwise([0, *run_ends]))


def _get_file_key(batch: pa.RecordBatch) -> tuple[str, int]:
    position = batch[POSITION_COLUMN][0].as_py()
    return position["file"], position["size"]
