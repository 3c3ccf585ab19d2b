"""Helpers for measuring a job's scan volume, shuffle volume and task skew."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tests.results import to_multiset


@contextmanager
def shares_read(store_dir: str) -> Iterator[dict[str, float]]:
    """Measure the fraction of each table's files read in the ``with`` block, using access times."""
    table_by_file = {
        file: file.relative_to(store_dir).parts[1]
        for file in Path(store_dir).glob("v*/**/part-*")
    }
    probe_file = next(iter(table_by_file))
    os.utime(probe_file, ns=(0, probe_file.stat().st_mtime_ns))
    if probe_file.read_bytes() and not probe_file.stat().st_atime:
        pytest.skip("This file system does not note when a file is read.")
    for file in table_by_file:
        os.utime(file, ns=(0, file.stat().st_mtime_ns))
    read_fractions: dict[str, float] = {}
    yield read_fractions
    read_counts = Counter(
        table for file, table in table_by_file.items() if file.stat().st_atime
    )
    read_fractions.update(
        {
            table: read_counts[table] / n
            for table, n in Counter(table_by_file.values()).items()
        }
    )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count rows in shuffle and broadcast exchanges that include ``column``."""

    def count_exchange_rows(plan) -> int:
        node_name = plan.nodeName()
        if node_name == "AdaptiveSparkPlan":
            return count_exchange_rows(plan.executedPlan())
        if node_name.endswith("QueryStage"):
            return count_exchange_rows(plan.plan())
        counts = [
            count_exchange_rows(plan.children().apply(i))
            for i in range(plan.children().size())
        ]
        if (
            node_name in ("Exchange", "BroadcastExchange")
            and column in plan.schema().fieldNames()
        ):
            metric = (
                "shuffleRecordsWritten" if node_name == "Exchange" else "numOutputRows"
            )
            counts.append(plan.metrics().apply(metric).value())
        return sum(counts)

    df.collect()
    return count_exchange_rows(df._jdf.queryExecution().executedPlan())


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job in a local session and sum the sizes of the shuffle files created while it runs."""
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    file_sizes = {}
    is_done = False
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        while not is_done:
            is_done = bool(wait([future], timeout=1).done)
            for file in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    file_sizes[file] = file.stat().st_size
        future.result()
    return sum(file_sizes.values())


def count_scanned_rows(
    spark: SparkSession, job: Callable[[], object], log_dir: Path
) -> int:
    """Run a job and count its scanned rows from the event log. ``log_dir`` must be empty."""
    jvm, spark_context = spark._jvm, spark._jsc.sc()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf = conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    spark_context.listenerBus().waitUntilEmpty()
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        job()
        spark_context.listenerBus().waitUntilEmpty()
    finally:
        spark_context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open(encoding="utf-8") as event_log:
        task_metrics = filter(
            None, (json.loads(line).get("Task Metrics") for line in event_log)
        )
        return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)


def measure_max_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of task skew."""
    partition_sizes = to_multiset(df.withColumn("task", spark_partition_id()), "task")
    return max(partition_sizes.values()) / partition_sizes.total()
