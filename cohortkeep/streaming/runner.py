"""Apply streaming micro-batches to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from cohortkeep.functions.columns import exprs
from cohortkeep.sources.scratch import materialize_as_table, scratch_scope
from cohortkeep.sources.storage import StoragePath
from cohortkeep.sources.store import TableStore, Upsert

BatchStep = Callable[[TableStore, DataFrame], Mapping[str, Upsert]]

FILES_PER_BATCH = 1000

# Without a watermark, state outgrows the heap and is too large to upload after every batch,
# so use RocksDB with changelog checkpointing.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    stream: DataFrame,
    step: BatchStep,
    output_dir: str | None,
    interval: str | None = None,
    **properties: Any,
) -> TableStore:
    """Commit the upserts that ``step`` returns for each micro-batch, and return the store.

    Each commit records the batch ID and any ``properties``. If the job stops after a commit but
    before Spark checkpoints that batch, the replayed batch is detected by its ID and not committed
    again. Intermediate results are cleaned up at the end of each batch.
    """
    spark = stream.sparkSession
    store = TableStore(spark, output_dir)
    checkpoint = StoragePath(spark, store.folder) / "checkpoint"
    if "batch_id" in store.properties and not checkpoint.exists():
        raise FileNotFoundError(
            f"{checkpoint} is gone, so new batches cannot be told from old."
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.properties.get("batch_id", -1):
            with scratch_scope(spark):
                store.commit(step(store, batch_df), batch_id=batch_id, **properties)
        else:
            # Already committed, but Spark persists streaming state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", str(checkpoint))
        .foreachBatch(process_batch)
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _use_state_store_defaults(spark):
        query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if store.version is None:
        store.commit(
            step(store, spark.createDataFrame([], stream.schema)), **properties
        )
    return store


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for the state store configs that the session has not set."""
    unset_keys = [
        key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def with_is_new(stream: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Emit one row per key in each micro-batch, with running SQL aggregates and ``is_new``.

    ``is_new`` is true in the first batch that contains the key. Unlike streaming
    ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row does not cause task skew.
    """
    is_new_expr = "min(_batch_time) = max(_batch_time) AS is_new"
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    return timestamped_df.groupBy(*keys).agg(*exprs(is_new_expr, *agg_exprs))


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it."""
    return with_is_new(stream, stream.columns).filter("is_new").drop("is_new")


def merge_aggregates(
    store: TableStore,
    table_name: str,
    batch_df: DataFrame,
    keys: Sequence[str],
    *merge_exprs: str,
) -> Upsert:
    """Aggregate a micro-batch by key and merge the result with the matching stored rows.

    Args:
        merge_exprs: SQL aggregate expressions that can be reapplied to their own output.
    """
    merged_df = batch_df.groupBy(*keys).agg(*exprs(*merge_exprs))
    if table_name in store:
        merged_df = materialize_as_table(merged_df)
        existing_df = store.read_matching(table_name, merged_df)
        merged_df = (
            merged_df.unionByName(existing_df).groupBy(*keys).agg(*exprs(*merge_exprs))
        )
    return Upsert(merged_df, keys, split_by=keys)
