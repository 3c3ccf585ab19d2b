"""Data quality jobs that report incorrect or incomplete archive records to curators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkeep.operators import audits, harmonize
from cohortkeep.operators.records import with_experiment_ids
from cohortkeep.plans.inputs import Archive
from cohortkeep.settings import DEFAULTS, Settings
from cohortkeep.terms import SAMPLE, SUBJECT, TISSUE


def link_anomalies(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the datasets whose records have ambiguous links or files outside the archive."""
    records = with_experiment_ids(Archive(spark, data_dir, settings).lineage())
    return audits.find_link_anomalies(records, settings)


def datasets_missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the datasets whose samples have empty file slots."""
    return audits.find_datasets_with_empty_slots(
        Archive(spark, data_dir).records(SAMPLE)
    )


def element_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the elements of each record type, including their completeness and values."""
    return audits.profile_elements(Archive(spark, data_dir).records())


def sample_linkage_audit(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explain why each sample's files would join to zero or multiple tissues and subjects."""
    archive = Archive(spark, data_dir, settings)
    return audits.explain_linkage(
        archive.records(SAMPLE), archive.tissues(), archive.subjects()
    )


def tissue_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the intended tissue for the samples whose tissue ID seems mistyped."""
    return audits.suggest_tissue_matches(
        Archive(spark, data_dir).records(SAMPLE, TISSUE)
    )


def subject_conflicts(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the donors whose subject and tissue records have conflicting join key values."""
    archive = Archive(spark, data_dir, settings)
    return audits.find_conflicting_attributes(archive.subjects(), archive.tissues())


def unmapped_vocabulary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the values missing from the controlled vocabularies, so that curators can add them."""
    archive = Archive(spark, data_dir, settings)
    records = harmonize.deduplicate_donor_records(archive.traced_records(SUBJECT))
    unmapped_sample_terms = audits.count_unknown_terms(
        archive.sample_files(),
        {
            "file_format": settings.file_formats.values(),
            "species": settings.species.values(),
        },
    )
    unmapped_subject_terms = audits.count_unknown_terms(
        harmonize.subjects(records, settings), {"sex": settings.sexes.values()}
    )
    assays = [*settings.assays.values(), *settings.assay_overrides.values()]
    unmapped_experiment_terms = audits.count_unknown_terms(
        archive.experiments(),
        {"platform": settings.platforms.values(), "assay": assays},
    )
    return unmapped_sample_terms.union(unmapped_subject_terms).union(
        unmapped_experiment_terms
    )
