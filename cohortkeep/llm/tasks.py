"""Run Arrow functions in Spark tasks on size-bounded batches of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from cohortkeep.llm.corpus import text_or_empty
from cohortkeep.llm.ragged import lengths_to_offsets, run_start_mask
from cohortkeep.sources.scratch import get_shared_dir
from cohortkeep.sources.storage import StoragePath

# Intermediate arrays use roughly 20 times as much memory as the input text.
SLICE_BYTES = 2 << 20
# The JVM and Python worker hold several copies of a batch, so Spark's 64 MB default is too large.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000

Batches = Iterator[pa.RecordBatch]


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and lower the Arrow batch size unless already configured."""
    _ship_package(spark.sparkContext)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


@cache
def _ship_package(context: SparkContext) -> None:
    """Distribute the package to executors once per context, so it need not be installed there."""
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    if not package_dir.is_dir():
        return  # Imported from an archive that spark-submit has already distributed.
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    temp_dir = StoragePath(spark, get_shared_dir(spark)).new_temporary_folder("package")
    zip_path = temp_dir / f"{package_dir.name}.zip"
    zip_path.create_with_bytes(archive.getvalue())
    context.addPyFile(zip_path.uri())


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` bytes. An oversized text gets its own slice."""
    return slice_by_offsets(
        lengths_to_offsets(pc.binary_length(texts).to_numpy()), max_bytes
    )


def slice_by_offsets(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices spanning at most ``max_size``. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def group_batches_by(batches: Batches, column: str) -> Iterator[Batches]:
    """Yield one iterator of batches per value of an integer column. Rows must be sorted by it."""

    def split_by_key(batch: pa.RecordBatch) -> Batches:
        starts = np.flatnonzero(run_start_mask(batch[column].to_numpy())).tolist()
        return (batch[start:stop] for start, stop in pairwise([*starts, len(batch)]))

    groups = groupby(
        chain.from_iterable(map(split_by_key, batches)), lambda chunk: chunk[column][0]
    )
    return (group for _, group in groups)


def split_batches(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Split batches to bound the number of bytes each one holds in ``column``."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in slice_by_bytes(batch[column]))
    # Workers are reused, so Arrow would otherwise retain this task's peak memory during the next.
    pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, after making this package available on executors."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the text column as an Arrow UDF, passing null texts as empty strings."""
    _prepare_session(spark)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    # Mark as nondeterministic, or Spark inlines the UDF into filters on its result and runs it twice.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()(text_or_empty())


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
