"""Tests for the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re

import pytest

from cohortkeep.operators import harmonize, similarity, templates
from cohortkeep.operators.audits import explain_linkage
from cohortkeep.operators.near_match import find_fuzzy_matches
from cohortkeep.operators.relational import skew_join
from cohortkeep.plans import files, records
from cohortkeep.plans.inputs import Archive
from cohortkeep.settings import DEFAULTS
from tests.costs import measure_max_task_share
from tests.results import to_multiset, get_physical_plan

NUM_ROWS = 60_000


@pytest.fixture
def as_if_large(spark):
    """Return a session that simulates cluster scale: no auto-broadcast, kilobyte AQE thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    return session


def test_small_table_bodies_are_parsed_once_and_shuffled_once(spark, tiny_dir):
    plan = get_physical_plan(Archive(spark, tiny_dir).sample_files())
    assert plan.count("from_json(") == 1
    assert plan.count("Exchange ") == 1
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_jobs_prune_unused_columns_and_push_down_filters(spark, tiny_dir):
    assert "regexp_extract_all" not in get_physical_plan(
        records.explode_records(spark, tiny_dir)
    )
    plan = get_physical_plan(files.stable_file_ids(spark, tiny_dir))
    assert "EqualTo(status,Complete)" in plan
    assert "ReadSchema: struct<file_remote_path:string,status:string>" in plan


def test_object_summary_is_reused_to_select_and_reject_files(spark):
    objects_df = spark.sql(
        """VALUES ('1', binary('genomics_sample,3')), ('2', binary('notes')), ('3', X'FF'),
                  ('4', NULL) AS objects(uri, content)"""
    )
    files_df = spark.range(1, 6).selectExpr(
        "id AS file_id",
        "id AS file_pos",
        "'7' AS submission_id",
        "string(id) AS file_remote_path",
    )
    summaries_df = templates.summarize_objects(objects_df)
    assert summaries_df.columns == ["file_remote_path", "is_utf8", "mentioned"]
    manifests_df = templates.choose_manifests(files_df, summaries_df)
    assert to_multiset(manifests_df, "file_id", "manifest_type") == {
        (1, "genomics_sample"): 1
    }
    rejected = to_multiset(
        templates.find_unreadable_files(files_df, summaries_df), "file_id", "reason"
    )
    assert rejected == {(3, "not_utf8"): 1, (4, "no_content"): 1, (5, "no_content"): 1}


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(as_if_large):
    ids_df = as_if_large.range(0, NUM_ROWS, 1, 16)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(id || '') AS payload"
    )
    counts_df = skewed_df.groupBy("key").count()
    assert measure_max_task_share(skewed_df.join(counts_df, "key", "left")) > 0.3
    assert measure_max_task_share(skew_join(skewed_df, counts_df, ["key"])) < 0.1


def test_harvest_scan_prunes_record_type_partitions_and_columns(spark, tiny_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    harvest = Archive(session, tiny_dir).harvest(by_type=True)
    plan = get_physical_plan(
        harmonize.tissues(harvest.records(), DEFAULTS).select("brain_region")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*= nichd_btb02", plan)
    assert "ReadSchema: struct<row_pos:int,elements:map<string,string>>" in plan
    assert "elements" not in get_physical_plan(harvest.rejected())


# Each input below would produce billions of pairs under an all-pairs comparison within a group.


def test_checksum_shared_by_all_sets_yields_no_similar_pairs(spark):
    members_df = spark.range(NUM_ROWS).selectExpr(
        "id AS set_id", "explode(array(id, -1)) AS member"
    )
    assert similarity.find_similar_sets(members_df, 0.5).isEmpty()


def test_fuzzy_match_avoids_all_pairs_comparison_within_one_donor(spark):
    ids_df = spark.range(NUM_ROWS).selectExpr("left(md5(id || ''), 8) AS text")
    typos_df = ids_df.selectExpr("text || 'x' AS text")
    assert (
        find_fuzzy_matches(typos_df, ids_df, [], 1).count() == ids_df.distinct().count()
    )


def test_fuzzy_match_avoids_all_pairs_comparison_for_long_common_prefix(spark):
    ids_df = spark.range(NUM_ROWS).selectExpr(
        "sha2('prefix', 256) || left(md5(id || ''), 10) AS text"
    )
    typos_df = ids_df.selectExpr(
        "overlay(text, 'x', pmod(hash(text), 74) + 1, 1) AS text"
    )
    assert find_fuzzy_matches(typos_df, ids_df, [], 1).count() == NUM_ROWS


def test_linkage_audit_avoids_cross_join_of_donor_tissues_and_subjects(spark):
    donor_df = spark.range(NUM_ROWS).selectExpr(
        "'G1' AS subjectkey",
        "'7' AS src_subject_id",
        "'x' AS race",
        "'y' AS sex",
        "id || '' AS id",
    )
    tissues_df = donor_df.selectExpr(
        "*", "id AS nichd_btb02_id", "id AS sample_id_original"
    )
    samples_df = donor_df.selectExpr(
        *(
            f"id AS {name}"
            for name in (*records.POSITION_COLUMNS, "guid", "datasetid", "record_id")
        ),
        "map('subjectkey', 'G1', 'src_subject_id', '7', 'sample_id_biorepository', id) AS elements",
    )
    subjects_df = donor_df.withColumnRenamed("id", "genomics_subject02_id")
    audit_df = explain_linkage(samples_df, tissues_df, subjects_df)
    assert to_multiset(audit_df, "n_tissues", "n_subjects") == {(1, NUM_ROWS): NUM_ROWS}
