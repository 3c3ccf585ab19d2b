"""Streaming jobs that incrementally process harvested API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window

from cohortkeep.functions.formats import is_valid_json
from cohortkeep.operators import history
from cohortkeep.operators.responses import FAILURE_CONDITION, GUID_FEED
from cohortkeep.operators.wide import map_values_sql
from cohortkeep.plans import upkeep
from cohortkeep.plans.inputs import RECORDS_TABLE, lineage_properties
from cohortkeep.settings import DEFAULTS, Settings
from cohortkeep.sources.scratch import materialize_as_table
from cohortkeep.sources.store import TableStore, Upsert
from cohortkeep.sources.tables import stream_table
from cohortkeep.streaming.runner import (
    FILES_PER_BATCH,
    merge_aggregates,
    deduplicate_stream,
    run_stream,
)


def stream_current_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Keep the ``records`` table in sync with the archive's current records as responses arrive.

    Failed and malformed responses are written to ``rejected_responses``. A batch job that is given
    ``output_dir`` as its ``records_dir`` parses only the responses that are newer than this table.
    """

    def build_upserts(store: TableStore, batch_df: DataFrame) -> dict[str, Upsert]:
        return upkeep.refresh_records(store, batch_df, settings)

    responses = stream_table(spark, data_dir, "guid_responses", files_per_batch)
    store = run_stream(
        responses, build_upserts, output_dir, interval, **lineage_properties(settings)
    )
    return store.read(RECORDS_TABLE).selectExpr(
        *GUID_FEED.request,
        "age_pos",
        "row_pos",
        "response_id",
        "datasetid",
        "record_id",
        *map_values_sql(
            "elements", ("subjectkey", "experiment_id", "sample_id_original")
        ),
    )


def stream_response_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain counts of failed and malformed GUID responses per UTC hour in ``health``."""
    keys = ["hour_start", "short_name"]
    merge_exprs = (
        "sum(n_responses) AS n_responses",
        "sum(n_failed) AS n_failed",
        "sum(n_malformed) AS n_malformed",
        "sum(n_failed + n_malformed) / sum(n_responses) AS failure_rate",
    )

    def build_upserts(store: TableStore, batch_df: DataFrame) -> dict[str, Upsert]:
        counts = batch_df.selectExpr(
            *keys,
            "1L n_responses",
            "bigint(failed) n_failed",
            "bigint(malformed) n_malformed",
        )
        return {"health": merge_aggregates(store, "health", counts, keys, *merge_exprs)}

    is_failed = expr(FAILURE_CONDITION)
    outcomes = stream_table(spark, data_dir, "guid_responses", files_per_batch).select(
        "response_id",
        "short_name",
        window("fetched_at", "1 hour")["start"].alias("hour_start"),
        is_failed.alias("failed"),
        (~is_failed & ~is_valid_json("body")).alias("malformed"),
    )
    return run_stream(
        deduplicate_stream(outcomes), build_upserts, output_dir, interval
    ).read("health")


def stream_submission_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Track each submission's status, status changes and first observed completion in ``status``.

    Responses can arrive out of order, so every observation is stored in ``sightings`` and each
    micro-batch recomputes the summary for the submissions it contains.
    """

    def build_upserts(store: TableStore, batch_df: DataFrame) -> dict[str, Upsert]:
        observations = materialize_as_table(
            history.extract_status_observations(batch_df)
        )
        observations_upsert = Upsert(
            observations, ["submission_id", "response_id"], split_by=["submission_id"]
        )
        if "sightings" in store:
            observations = observations_upsert.applied_to(
                store.read_matching("sightings", observations)
            )
        status_upsert = Upsert(
            history.summarize_status_history(observations), ["submission_id"]
        )
        return {"sightings": observations_upsert, "status": status_upsert}

    responses = stream_table(spark, data_dir, "submission_responses", files_per_batch)
    return run_stream(responses, build_upserts, output_dir, interval).read("status")
