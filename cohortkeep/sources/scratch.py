"""Materialization of intermediate results on shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from cohortkeep.functions.columns import sql_name
from cohortkeep.sources.sinks import zstd_table_writer
from cohortkeep.sources.storage import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[StoragePath | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortkeep-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage, deleted when the scope or application ends."""
    parent = _scope.get() or StoragePath(spark, get_shared_dir(spark))
    return str(
        parent.new_temporary_folder("cohortkeep", until_exit=_scope.get() is None)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate results to a temporary directory and delete it on exit."""
    with StoragePath(spark, get_shared_dir(spark)).folder_for_a_while(
        "cohortkeep"
    ) as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame that several downstream steps reuse."""
    if _scope.get() is not None:
        return materialize_as_table(rows)
    sc = rows.sparkSession.sparkContext
    shared_dir = get_shared_dir(rows.sparkSession)
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir is None or urlparse(shared_dir).path not in checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, *split_by: str) -> DataFrame:
    """Materialize a DataFrame as Parquet, which gives Spark accurate size statistics.

    A checkpoint only inherits its plan's size estimate. That estimate grows without bound in
    iterative joins, and it prevents a small key set from being broadcast to filter a large table.
    Parquet also gives readers column pruning and partition pruning on ``split_by``.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.partitionBy(*split_by).parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    return table.select(*map(sql_name, rows.columns)) if split_by else table


def materialize_compressed(rows: DataFrame) -> DataFrame:
    """Materialize as Zstandard Parquet, for large results where size matters more than CPU."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    # Parquet does not support empty structs.
    empty_structs = {
        name: struct() for name, dtype in rows.dtypes if dtype == "struct<>"
    }
    writable_df = rows.drop(*empty_structs)
    zstd_table_writer(writable_df)(path)
    table = spark.read.schema(writable_df.schema).parquet(path)
    return (
        table.withColumns(empty_structs).select(*map(sql_name, rows.columns))
        if empty_structs
        else table
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor() as pool:
        thread_targets = map(inheritable_thread_target(spark), steps)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]
