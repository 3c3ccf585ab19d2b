"""Identity resolution jobs that determine which GUIDs refer to the same donor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkeep.operators import identity
from cohortkeep.plans.inputs import Archive
from cohortkeep.sources.scratch import materialize, run_concurrently
from cohortkeep.terms import SUBJECT


def resolve_current_guids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retired GUID to its current GUID by following successor links."""
    archive = Archive(spark, data_dir)
    guids = archive.table("guid_responses").select("guid").distinct()
    return identity.resolve_guids(
        guids, identity.get_guid_successors(archive.outlines())
    )


def subject_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster GUIDs by person, using successor links and shared biorepository patient IDs."""
    archive = Archive(spark, data_dir)
    successor_edges, patient_edges = run_concurrently(
        spark,
        lambda: materialize(identity.get_guid_successors(archive.outlines())),
        lambda: identity.build_shared_patient_edges(archive.records(SUBJECT)),
    )
    guids = (
        archive.table("guid_responses")
        .select("guid")
        .union(successor_edges.select("successor"))
    )
    return identity.build_identity_clusters(
        guids.distinct(), successor_edges.union(patient_edges)
    )
