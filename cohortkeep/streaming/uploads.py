"""Streaming jobs that incrementally process file listings and queued manifest lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cohortkeep.functions.columns import exprs, total_bytes
from cohortkeep.functions.paths import basename
from cohortkeep.functions.text import as_instant, to_utc_date
from cohortkeep.operators import registration, submissions
from cohortkeep.operators.registration import NAME_KEY
from cohortkeep.plans.catalog_tables import Catalog
from cohortkeep.plans.inputs import Archive
from cohortkeep.settings import DEFAULTS, Settings
from cohortkeep.sources.scratch import materialize
from cohortkeep.sources.store import TableStore, Upsert
from cohortkeep.sources.tables import stream_table
from cohortkeep.streaming.runner import (
    FILES_PER_BATCH,
    merge_aggregates,
    deduplicate_stream,
    run_stream,
    with_is_new,
)
from cohortkeep.terms import ASSOCIATED_FILE


def stream_registration_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    catalog_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain the latest valid manifest line and planned action per catalog name in ``queue``.

    Rejected lines are written to ``rejected_lines`` and never overwrite a queued line.
    """
    catalog = Catalog.open(spark, data_dir, catalog_dir)
    plan_columns = ("line_id", "queued_at", "md5", "action", "handle_id")
    latest_exprs = [
        f"max_by({name}, struct(queued_at, line_id)) AS {name}" for name in plan_columns
    ]

    def build_upserts(store: TableStore, batch_df: DataFrame) -> dict[str, Upsert]:
        plan_df = materialize(
            registration.plan_lines(batch_df, catalog.known_content(batch_df), settings)
        )
        valid_df = plan_df.filter("action != 'reject'").selectExpr(
            *NAME_KEY, *plan_columns, "1L AS n_lines"
        )
        return {
            "queue": merge_aggregates(
                store,
                "queue",
                valid_df,
                NAME_KEY,
                *latest_exprs,
                "sum(n_lines) n_lines",
            ),
            "rejected_lines": Upsert(plan_df.filter("action = 'reject'"), ["line_id"]),
        }

    manifest_lines = stream_table(spark, data_dir, "upload_manifest", files_per_batch)
    return run_stream(manifest_lines, build_upserts, output_dir, interval).read("queue")


def stream_name_collisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Track the basenames shared by more than one distinct path in ``collisions``."""
    merge_exprs = ("sum(n_paths) AS n_paths", "min(first_file_id) AS first_file_id")

    def build_upserts(store: TableStore, batch_df: DataFrame) -> dict[str, Upsert]:
        counts = batch_df.withColumns(
            {
                "basename": basename("file_remote_path"),
                "n_paths": expr("bigint(is_new)"),
            }
        )
        basenames = materialize(
            merge_aggregates(
                store, "basenames", counts, ["basename"], *merge_exprs
            ).rows
        )
        return {
            "basenames": Upsert(basenames, ["basename"], split_by=["basename"]),
            "collisions": Upsert(basenames.filter("n_paths > 1"), ["basename"]),
        }

    listings = stream_table(spark, data_dir, "submission_files", files_per_batch)
    files = submissions.uploaded_files(listings, ASSOCIATED_FILE).dropna(
        subset="file_remote_path"
    )
    paths = with_is_new(files, ["file_remote_path"], "min(file_id) AS first_file_id")
    return run_stream(paths, build_upserts, output_dir, interval).read("collisions")


def stream_upload_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain uploaded file counts and bytes per collection and UTC day in ``volume``.

    Files are joined to a snapshot of the loaded submissions taken when the job starts. Files
    without a parseable date are written to ``undated_files``.
    """
    loaded_submissions = materialize(Archive(spark, data_dir).loaded_submissions())
    keys = ["collection_id", "upload_day"]
    merge_exprs = ("sum(n_files) AS n_files", "sum(total_bytes) AS total_bytes")

    def build_upserts(store: TableStore, batch_df: DataFrame) -> dict[str, Upsert]:
        batch_df = materialize(
            batch_df.withColumn("upload_day", to_utc_date(as_instant("created_date")))
        )
        # Pre-aggregate to one row per submission and day so that hot keys do not skew the join.
        daily_totals = (
            batch_df.filter("upload_day IS NOT NULL")
            .groupBy("submission_id", "upload_day")
            .agg(*exprs("count(*) AS n_files", f"{total_bytes('size')} AS total_bytes"))
        )
        daily_totals = submissions.join_collections(
            daily_totals, loaded_submissions
        ).drop("submission_id")
        undated_files = batch_df.filter("upload_day IS NULL").selectExpr(
            "* EXCEPT (upload_day)", "'unreadable_date' AS reason"
        )
        return {
            "volume": merge_aggregates(
                store, "volume", daily_totals, keys, *merge_exprs
            ),
            "undated_files": Upsert(undated_files, ["file_id"]),
        }

    listings = stream_table(spark, data_dir, "submission_files", files_per_batch)
    files = submissions.uploaded_files(listings)
    files = deduplicate_stream(
        files.select("file_id", "submission_id", "size", "created_date")
    )
    return run_stream(files, build_upserts, output_dir, interval).read("volume")
