"""Late materialization of a wide Parquet column, for rows that were selected without it.

A row's position (file and row index) replaces the wide value through any windows and joins. The
selected positions are then routed to the tasks that read those file splits. Wide values are never
shuffled and nothing is broadcast, even at row counts that would saturate a Bloom filter. Row groups
with no selected rows are skipped. The trade-off is a round trip through Arrow.
"""

from __future__ import annotations

import logging
from functools import partial

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from cohortkeep.operators.relational import skew_join
from cohortkeep.sources.byte_ranges import FileOpener
from cohortkeep.sources.row_groups import POSITION_COLUMN, open_file, with_cells
from cohortkeep.sources.scratch import materialize_as_table
from cohortkeep.tuning import PARTITION_ROWS

_log = logging.getLogger(__name__)


def can_fetch(scan_df: DataFrame) -> bool:
    """Return whether this is a Parquet scan, optionally filtered, whose files Arrow can open."""
    try:
        sample_row = with_positions(scan_df).select(f"{POSITION_COLUMN}.file").first()
        if sample_row is not None:
            open_file(FileOpener(), sample_row.file).close()
    except (AnalysisException, pa.ArrowException, OSError) as error:
        _log.warning(
            "Wide rows cannot be read by position, and may be shuffled: %s", error
        )
        return False
    return sample_row is not None


def with_positions(scan_df: DataFrame) -> DataFrame:
    """Add ``POSITION_COLUMN`` to a scan, including the input ``split`` each row was read from."""
    metadata = scan_df.metadataColumn("_metadata")
    field_mapping = {"file": "file_path", "row": "row_index", "size": "file_size"}
    fields = [metadata[field].alias(name) for name, field in field_mapping.items()]
    return scan_df.withColumn(
        POSITION_COLUMN, struct(*fields, metadata.file_block_start.alias("split"))
    )


def fetch_by_position(df: DataFrame, column: StructField) -> DataFrame:
    """Replace each row's position with the column value there, or null if the position is null.

    The input is materialized eagerly. Roughly one task runs per referenced split. A split with more
    than ``PARTITION_ROWS`` input rows is salted across several tasks, for example when many rows
    reference the same value.
    """
    df = materialize_as_table(df)
    position = col(POSITION_COLUMN)
    positioned_df = df.where(position.isNotNull())
    positioned_df = positioned_df.withColumn(
        "_split", xxhash64(position["file"], position["split"])
    )
    tasks_per_split = ceil(count("*") / PARTITION_ROWS.of(df.sparkSession)).alias(
        "_n_tasks"
    )
    splits_df = positioned_df.groupBy("_split").agg(tasks_per_split)
    n_tasks, max_tasks_per_split = splits_df.agg(
        F.sum("_n_tasks"), F.max("_n_tasks")
    ).first()
    if max_tasks_per_split and max_tasks_per_split > 1:
        salted_key = xxhash64("_split", pmod(xxhash64("*"), col("_n_tasks")))
        positioned_df = (
            skew_join(positioned_df, splits_df, ["_split"])
            .withColumn("_split", salted_key)
            .drop("_n_tasks")
        )
    repartitioned_df = positioned_df.repartition(n_tasks or 1, "_split").drop("_split")
    null_position_df = df.where(position.isNull()).drop(POSITION_COLUMN)
    read_values = partial(
        with_cells, column=pa.field(column.name, to_arrow_type(column.dataType))
    )
    schema = StructType([*null_position_df.schema, column])
    fetched_df = repartitioned_df.sortWithinPartitions(POSITION_COLUMN).mapInArrow(
        read_values, schema
    )
    return fetched_df.unionByName(null_position_df, allowMissingColumns=True)
