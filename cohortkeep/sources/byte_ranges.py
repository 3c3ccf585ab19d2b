"""Executor-side file operations: list folders, compute byte range statistics and read ranges.

Files are opened through Arrow, using a ``root`` URI or folder and a ``path`` relative to it. This
module is pickled by value for the executors, so it must not depend on the rest of the library.
"""

from __future__ import annotations

import codecs
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bit flags for a range's ``marks`` field. Text is irregular if it has a quote or carriage return
# where RFC 4180 allows none, in which case counting quotes may not locate its record boundaries.
ENDS_WITH_LF, ENDS_WITH_CRLF, IRREGULAR = 1, 2, 4
_PARSE_RESULT_TYPE = pa.struct(
    dict.fromkeys(["n_records", "last_end", "marks"], pa.int64())
)
RANGE_STATS_SCHEMA = pa.schema(
    {
        "is_utf8": pa.bool_(),
        "n_quotes": pa.int64(),
        "readings": pa.list_(_PARSE_RESULT_TYPE),
    }
)
CONTENT_SCHEMA = pa.schema({"content": pa.binary()})

_LF, _CR, _QUOTE, _COMMA = b'\n\r",'
# Bytes of lookbehind and lookahead needed to compute a range's statistics.
_BEHIND, _AHEAD = 2, 3

Batches = Iterator[pa.RecordBatch]


class FileOpener:
    """Opens files, caching one filesystem connection per root."""

    def __init__(self) -> None:
        self._roots: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, root: str, path: str) -> tuple[fs.FileSystem, str]:
        if root not in self._roots:
            self._roots[root] = fs.FileSystem.from_uri(
                root.replace("s3a://", "s3://", 1)
            )
        filesystem, base_path = self._roots[root]
        return filesystem, base_path.rstrip("/") + path

    def read(self, root: str, path: str, start: int, end: int) -> bytes:
        filesystem, path = self.locate(root, path)
        with filesystem.open_input_file(path) as file:
            if len(content := file.read_at(end - start, start)) < end - start:
                raise OSError(f"{path} has become shorter since it was listed.")
            return content


def list_children(folders: Batches) -> Batches:
    """Yield the ``root``, ``path`` and ``size`` of each folder's entries. Folders have null size."""
    opener = FileOpener()
    for _, folder in _rows(folders):
        filesystem, path = opener.locate(folder["root"], folder["path"])
        children = filesystem.get_file_info(fs.FileSelector(path))
        paths = pa.array(
            [f"{folder['path']}/{child.base_name}" for child in children], pa.string()
        )
        sizes = pa.array([child.size for child in children], pa.int64())
        roots = pa.repeat(folder["root"], len(children))
        yield pa.record_batch({"root": roots, "path": paths, "size": sizes})


def with_content(ranges: Batches) -> Batches:
    """Add a ``content`` column with the bytes of each row's file from ``start`` to ``end``."""
    opener = FileOpener()
    for row, byte_range in _rows(ranges):
        content = opener.read(
            byte_range["root"],
            byte_range["path"],
            byte_range["start"],
            byte_range["end"],
        )
        yield _append_columns(row, CONTENT_SCHEMA, {"content": content})


def with_survey(ranges: Batches, quoted: bool) -> Batches:
    """Add the ``RANGE_STATS_SCHEMA`` columns for each row's file from ``start`` to ``end``."""
    opener = FileOpener()
    for row, byte_range in _rows(ranges):
        start = byte_range["start"]
        end = byte_range["end"]
        read_start = max(start - _BEHIND, 0)
        buffer = opener.read(
            byte_range["root"],
            byte_range["path"],
            read_start,
            min(end + _AHEAD, byte_range["size"]),
        )
        if start == 0:
            start = len(codecs.BOM_UTF8) * buffer.startswith(codecs.BOM_UTF8)
            buffer = b"\n" * _BEHIND + buffer[start:]
        yield _append_columns(
            row,
            RANGE_STATS_SCHEMA,
            compute_range_stats(buffer + b"\n" * _AHEAD, start, end, quoted),
        )


def compute_range_stats(buffer: bytes, start: int, end: int, quoted: bool) -> dict:
    """Compute a byte range's statistics without knowing the parser state at its start.

    ``buffer`` holds the range plus its lookbehind and lookahead bytes. The range may start outside
    or inside quotes, so ``readings`` has a parse result for each case: the number of records that
    end in the range, the end offset of the last one (0 if none), and the ``marks`` bit flags. If
    ``quoted`` is false, each line is a record. If it is true, line breaks inside quotes do not end
    a record and empty lines are not counted.
    """
    data = np.frombuffer(buffer, np.uint8)

    def find_offsets(byte: int) -> np.ndarray:
        return np.flatnonzero(data[_BEHIND : _BEHIND + end - start] == byte) + _BEHIND

    line_feeds = find_offsets(_LF)
    quotes, carriage_returns = (
        (find_offsets(_QUOTE), find_offsets(_CR))
        if quoted
        else (line_feeds[:0], line_feeds[:0])
    )

    def parse_range(in_quotes: int) -> dict:
        record_ends, unquoted_crs = (
            offsets[quotes.searchsorted(offsets) % 2 == in_quotes]
            for offsets in (line_feeds, carriage_returns)
        )
        is_crlf = data[record_ends - 1] == _CR
        n_empty = (
            np.count_nonzero(data[record_ends - 1 - is_crlf] == _LF) if quoted else 0
        )
        is_regular = (
            np.isin(data[quotes[in_quotes::2] - 1], [_COMMA, _LF, _QUOTE]).all()
            and np.isin(
                data[quotes[1 - in_quotes :: 2] + 1], [_COMMA, _CR, _LF, _QUOTE]
            ).all()
            and (data[unquoted_crs + 1] == _LF).all()
        )
        flags = ENDS_WITH_LF * (~is_crlf).any() | ENDS_WITH_CRLF * is_crlf.any()
        return {
            "n_records": len(record_ends) - int(n_empty),
            "last_end": (
                int(record_ends[-1]) + 1 - _BEHIND + start if len(record_ends) else 0
            ),
            "marks": int(flags) | IRREGULAR * (not is_regular),
        }

    is_utf8 = _is_utf8(buffer, _BEHIND, _BEHIND + end - start)
    return {
        "is_utf8": is_utf8,
        "n_quotes": len(quotes),
        "readings": [parse_range(0), parse_range(1)],
    }


def _is_utf8(buffer: bytes, start: int, end: int) -> bool:
    """Return whether all characters that begin in the range are valid UTF-8."""

    def next_char_boundary(offset: int) -> int:
        limit = offset + _AHEAD
        while (
            offset < limit
            and buffer[offset - 1] > 0x7F
            and buffer[offset] & 0xC0 == 0x80
        ):
            offset += 1
        return offset

    try:
        buffer[next_char_boundary(start) : next_char_boundary(end)].decode()
    except UnicodeDecodeError:
        return False
    return True


def _append_columns(
    row: pa.RecordBatch, schema: pa.Schema, values: dict
) -> pa.RecordBatch:
    for field in schema:
        row = row.append_column(field, pa.array([values[field.name]], field.type))
    return row


def _rows(batches: Batches) -> Iterator[tuple[pa.RecordBatch, dict]]:
    for batch in batches:
        yield from (
            (batch.slice(i, 1), values) for i, values in enumerate(batch.to_pylist())
        )
