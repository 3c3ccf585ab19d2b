"""Data quality reports for archive records."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    expr,
    isnull,
    lit,
    when,
    xxhash64,
)

from cohortkeep.functions import links
from cohortkeep.functions.columns import exprs
from cohortkeep.functions.identifiers import row_digest
from cohortkeep.functions.text import null_if_missing
from cohortkeep.operators.hot_keys import join_in_blocks
from cohortkeep.operators.manifest import SUBJECT_KEY, TISSUE_KEY, under_sample_names
from cohortkeep.operators.near_match import find_fuzzy_matches
from cohortkeep.operators.records import POSITION_COLUMNS, is_slot_sql
from cohortkeep.operators.relational import null_safe_join, skew_join
from cohortkeep.operators.wide import map_values_sql
from cohortkeep.settings import Settings
from cohortkeep.sources.scratch import materialize
from cohortkeep.terms import TISSUE

LINKING_FIELDS = ("sex", "race", "src_subject_id")
MAX_TYPO_DISTANCE = 2


def find_link_anomalies(records: DataFrame, settings: Settings) -> DataFrame:
    """Count records per dataset with multiple IDs of one type or a file outside the archive."""
    file_hrefs = links.extract_link_hrefs("links", links.FILE_LINK)
    has_external_file = exists(
        file_hrefs, lambda href: isnull(links.extract_archive_folder(href, settings))
    )
    return (
        records.groupBy("datasetid")
        .agg(
            *exprs(
                "count(*) AS n_records",
                "count_if(size(collection_ids) > 1) AS n_multi_collection",
                "count_if(size(experiment_ids) > 1) AS n_multi_experiment",
                "count_if(size(submission_ids) > 1) AS n_multi_submission",
            ),
            count_if(has_external_file).alias("n_foreign"),
        )
        .filter(
            "n_multi_collection + n_multi_experiment + n_multi_submission + n_foreign > 0"
        )
    )


def find_datasets_with_empty_slots(samples: DataFrame) -> DataFrame:
    """Count records per dataset that lack a value for a file slot seen in their donor's records.

    Records are pre-aggregated by slot layout, which reduces a skewed donor key to a few rows.
    """
    slots = expr(f"map_filter(elements, (name, value) -> {is_slot_sql('name')})")
    layout_columns = exprs(
        "map_keys(slots) AS names", "size(array_compact(map_values(slots))) AS n_filled"
    )
    layout_counts = materialize(
        samples.withColumn("slots", slots)
        .groupBy("guid", "datasetid", *layout_columns)
        .count()
    )
    donor_slot_counts = (
        layout_counts.selectExpr("guid", "explode(names) AS name")
        .groupBy("guid")
        .agg(count_distinct("name").alias("n_slots"))
    )
    return (
        skew_join(layout_counts, donor_slot_counts, ["guid"], "inner")
        .filter("n_filled < n_slots")
        .groupBy("datasetid")
        .agg(
            *exprs(
                "sum(count) AS n_records",
                "sum(count * (n_slots - n_filled)) AS n_empty_slots",
            )
        )
    )


def profile_elements(records: DataFrame) -> DataFrame:
    """Profile each element per record type: completeness, cardinality, max length and top value."""
    value_counts = (
        records.selectExpr("short_name", "explode_outer(elements) AS (name, value)")
        .filter("name IS NOT NULL")
        .groupBy("short_name", "name", null_if_missing("value").alias("value"))
        .count()
    )
    return value_counts.groupBy("short_name", col("name").alias("element_name")).agg(
        *exprs(
            "sum(count) AS n_records",
            "sum(if(value IS NULL, 0, count)) AS n_filled",
            "count(value) AS n_distinct",
            "max(length(value)) AS max_length",
            "min_by(value, struct(-count, value)) FILTER (WHERE value IS NOT NULL) AS top_value",
        )
    )


def explain_linkage(
    samples: DataFrame, tissues: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Count the tissue and subject records that would annotate each sample record's files.

    A tissue ID joins to subjects through the (race, sex) pairs in its records. Subjects are counted
    once per donor and set of pairs, which avoids a many-to-many join between a donor's tissue and
    subject records. Each set is identified by a hash, so it is never collected into an array.
    """
    columns = (*TISSUE_KEY, "race", "sex", "nichd_btb02_id")
    tissue_records = materialize(
        under_sample_names(tissues).select(*columns).distinct()
    )
    trait_pairs = tissue_records.drop("nichd_btb02_id").distinct()
    hash_parts = [
        bit_xor(xxhash64(lit(seed), row_digest("race", "sex"))) for seed in (1, 2)
    ]
    trait_hashes = materialize(
        trait_pairs.groupBy(*TISSUE_KEY).agg(array(*hash_parts).alias("traits"))
    )
    tissue_counts = tissue_records.groupBy(*TISSUE_KEY).agg(
        expr("count(DISTINCT nichd_btb02_id) n_tissues")
    )
    tissue_summary = null_safe_join(tissue_counts, trait_hashes, TISSUE_KEY)
    group_keys = ("src_subject_id", "subjectkey", "traits")
    matched_subjects = join_in_blocks(
        subjects.select(*SUBJECT_KEY, "genomics_subject02_id"),
        null_safe_join(trait_pairs, trait_hashes, TISSUE_KEY)
        .select(*SUBJECT_KEY, "traits")
        .distinct(),
        SUBJECT_KEY,
    )
    subject_counts = matched_subjects.groupBy(*group_keys).agg(
        expr("count(DISTINCT genomics_subject02_id) n_subjects")
    )
    match_counts = null_safe_join(tissue_summary, subject_counts, group_keys)
    id_columns = (*POSITION_COLUMNS, "guid", "datasetid", "record_id")
    keyed_samples = samples.selectExpr(
        *id_columns, *map_values_sql("elements", TISSUE_KEY)
    )
    return (
        null_safe_join(keyed_samples, match_counts, TISSUE_KEY)
        .fillna({"n_tissues": 0, "n_subjects": 0})
        .selectExpr(
            *id_columns,
            "n_tissues",
            "n_subjects",
            """CASE WHEN n_tissues = 0 THEN 'no_tissue'
                    WHEN n_subjects = 0 THEN 'no_subject'
                    WHEN n_tissues > 1 OR n_subjects > 1 THEN 'ambiguous'
                    ELSE 'ok' END AS verdict""",
        )
    )


def suggest_tissue_matches(records: DataFrame) -> DataFrame:
    """Fuzzy-match each unmatched sample tissue ID to the same donor's closest known tissue ID.

    Args:
        records: Sample and tissue records.
    """
    tissue_ids = materialize(
        records.selectExpr(
            "elements['subjectkey'] AS subjectkey",
            f"short_name = '{TISSUE}' AS known",
            "elements[if(known, 'sample_id_original', 'sample_id_biorepository')] AS text",
        )
        .groupBy("subjectkey", "text")
        .agg(expr("any(known) AS known"))
    ).dropna()
    unmatched_ids = tissue_ids.filter("NOT known")
    donors = unmatched_ids.select("subjectkey").distinct()
    candidates = skew_join(
        tissue_ids.filter("known"), donors, ["subjectkey"], "left_semi"
    )
    best_matches = (
        find_fuzzy_matches(unmatched_ids, candidates, ["subjectkey"], MAX_TYPO_DISTANCE)
        .groupBy("subjectkey", "text", "distance")
        .agg(*exprs("min(candidate) AS suggested_id", "count(*) AS n_tied"))
        .groupBy("subjectkey", "text")
        .agg(expr("min(struct(distance, suggested_id, n_tied)) AS closest"))
    )
    return unmatched_ids.join(best_matches, ["subjectkey", "text"], "left").selectExpr(
        "subjectkey",
        "text AS sample_id_biorepository",
        "closest.suggested_id",
        "closest.distance",
        "coalesce(closest.n_tied, 0) AS n_tied",
    )


def find_conflicting_attributes(subjects: DataFrame, tissues: DataFrame) -> DataFrame:
    """Find donors with conflicting values in a field used to join tissues to subjects."""
    columns = ("subjectkey", *LINKING_FIELDS)
    return (
        subjects.select(*columns)
        .union(tissues.select(*columns))
        .unpivot("subjectkey", list(LINKING_FIELDS), "field", "value")
        .dropna()
        .distinct()
        .groupBy("subjectkey", "field")
        .agg(
            *exprs(
                "count(*) AS n_values",
                "listagg(value, '|') WITHIN GROUP (ORDER BY value) AS all_values",
            )
        )
        .filter("n_values > 1")
    )


def count_unknown_terms(
    df: DataFrame, allowed_terms: Mapping[str, Collection[str]]
) -> DataFrame:
    """Count occurrences of each value that is outside its column's controlled vocabulary."""
    unknown_term_columns = [
        when(~col(field).isin(list(terms)), col(field)).alias(field)
        for field, terms in allowed_terms.items()
    ]
    return (
        df.select(*unknown_term_columns)
        .unpivot([], list(allowed_terms), "field", "term")
        .dropna()
        .groupBy("field", "term")
        .agg(count("*").alias("n_rows"))
    )
