"""Jobs that export the archive's experiment documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkeep.operators import experiments, responses
from cohortkeep.operators.relational import Keys, filter_by_keys
from cohortkeep.operators.responses import EXPERIMENT_FEED
from cohortkeep.plans.inputs import split_valid_and_rejected
from cohortkeep.settings import DEFAULTS, Settings
from cohortkeep.sources.scratch import materialize
from cohortkeep.sources.sinks import text_writer, quoted_csv_writer
from cohortkeep.sources.tables import read_table
from cohortkeep.sources.versions import publish


def _landed(spark: SparkSession, data_dir: str, experiment_ids: Keys) -> DataFrame:
    raw_responses = read_table(spark, data_dir, "experiment_responses")
    return filter_by_keys(raw_responses, "experiment_id", experiment_ids)


def normalize_experiments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment_ids: Keys = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export experiments as a flat table with harmonized platform and assay.

    Writes ``experiments`` as CSV and ``rejected_responses`` as a table.
    """
    documents, rejected_writer = split_valid_and_rejected(
        _landed(spark, data_dir, experiment_ids), EXPERIMENT_FEED
    )
    harmonized = experiments.harmonize_experiments(documents, settings)
    publish(
        spark,
        output_dir,
        experiments=quoted_csv_writer(harmonized),
        rejected_responses=rejected_writer,
    )
    return harmonized


def flatten_nested(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment_ids: Keys = None,
) -> DataFrame:
    """Flatten arbitrarily nested experiment documents to dotted keys, including unknown fields.

    Writes ``experiments`` with one flat JSON object per line. Arrays are left intact in that output.
    """
    current = responses.get_current_documents(
        _landed(spark, data_dir, experiment_ids), EXPERIMENT_FEED
    )
    well_formed = materialize(
        current.filter("document IS NOT NULL").select("experiment_id", "body")
    )
    leaves = experiments.extract_section_leaves(well_formed)
    publish(
        spark,
        output_dir,
        experiments=text_writer(experiments.build_flat_json(leaves, well_formed)),
    )
    return leaves.drop("leaf_json")
