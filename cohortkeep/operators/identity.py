"""Identity resolution for GUIDs that refer to the same donor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cohortkeep.operators.graph import connected_components, find_roots
from cohortkeep.operators.hot_keys import with_group_size
from cohortkeep.operators.relational import drop_missing, skew_join
from cohortkeep.operators.wide import map_values_sql
from cohortkeep.sources.scratch import materialize

_PATIENT_KEY = ("biorepository", "patient_id_biorepository")


def get_guid_successors(documents: DataFrame) -> DataFrame:
    """Return each retired ``guid`` with the ``successor`` given in its latest document."""
    return (
        documents.filter("document.currentGUID IS NOT NULL")
        .groupBy("guid")
        .agg(
            expr(
                "max_by(document.currentGUID, struct(fetched_at, response_id)) AS successor"
            )
        )
        .filter("successor != guid")
    )


def resolve_guids(guids: DataFrame, successors: DataFrame) -> DataFrame:
    """Follow each GUID's successor chain to the current GUID. Cycles resolve to null."""
    roots = find_roots(successors.selectExpr("guid AS node", "successor AS parent"))
    return guids.join(
        roots.withColumnRenamed("node", "guid"), "guid", "left"
    ).selectExpr(
        "guid",
        "CASE WHEN ended IS NULL THEN guid WHEN ended THEN top END AS final_guid",
        "int(CASE WHEN ended IS NULL THEN 0 WHEN ended THEN hops END) AS hops",
        "CASE WHEN ended IS NULL THEN 'current' WHEN ended THEN 'retired' ELSE 'cycle' END status",
    )


def build_shared_patient_edges(subject_records: DataFrame) -> DataFrame:
    """Link each GUID to its biorepository patient's minimum GUID, avoiding all-pairs edges."""
    patient_keys = subject_records.selectExpr(
        "guid", *map_values_sql("elements", _PATIENT_KEY)
    )
    patients = drop_missing(materialize(patient_keys.distinct()), *_PATIENT_KEY)
    min_guids = patients.groupBy(*_PATIENT_KEY).agg(F.min("guid").alias("least_guid"))
    return skew_join(patients, min_guids, _PATIENT_KEY, "inner").select(
        "guid", "least_guid"
    )


def build_identity_clusters(guids: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each GUID with the ID (minimum GUID) and size of its connected component."""
    components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "guid"
    )
    members = guids.join(components, "guid", "left").selectExpr(
        "guid", "coalesce(component, guid) AS cluster_id"
    )
    return with_group_size(members, "cluster_id", ["guid"], "cluster_size")
