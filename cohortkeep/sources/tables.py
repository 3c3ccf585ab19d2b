"""Readers for input tables, each a ``<table>.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkeep.sources.schemas import TABLE_SCHEMAS
from cohortkeep.sources.storage import StoragePath
from cohortkeep.tuning import SMALL_INPUT_BYTES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def is_small_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a table is small enough that a shuffle costs less than avoiding one."""
    return StoragePath(
        spark, f"{data_dir}/{name}.parquet"
    ).size() <= SMALL_INPUT_BYTES.of(spark)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a streaming file source."""
    # The streaming schema must match the batch column order, which puts partition columns last.
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
    path = f"{data_dir}/{name}.parquet"
    if StoragePath(spark, path).is_folder():
        return reader.parquet(path)
    # A literal streaming source path must be a directory, but a glob can match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
