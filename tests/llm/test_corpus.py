from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

from cohortkeep.llm import corpus
from cohortkeep.sources.scratch import get_shared_dir
from tests.costs import measure_max_task_share
from tests.results import to_multiset


@pytest.mark.parametrize("bound", [500, 1000])
def test_top_k_is_consistent_across_candidate_limits(spark, monkeypatch, bound):
    monkeypatch.setattr(corpus, "_MAX_CONTENDERS", bound)
    counts_df = spark.range(1000).selectExpr("id", "greatest(100 - id div 2, 1) AS n")
    for limit in (0, 7, 300, 2000):
        top_rows = corpus.top_k_by_count(counts_df, "id", limit).collect()
        assert [row.id for row in top_rows] == list(range(min(limit, 1000)))


def test_row_numbering_spreads_skewed_key_across_tasks_despite_ties(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(9000).selectExpr(
        "nullif(id % 3 * (id % 50), 0) key", "id % 3 * id AS n"
    )
    numbered_df = corpus.add_row_positions(skewed_df, ["n"], within=["key"])
    expected_df = skewed_df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY key ORDER BY n) - 1",
        "count(*) OVER (PARTITION BY key)",
    )
    assert to_multiset(numbered_df) == to_multiset(expected_df)
    assert measure_max_task_share(numbered_df) < 0.3


def test_staged_result_survives_cleanup_of_intermediate_tables(spark):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    paths_before = set(shared_dir.iterdir())
    result_df = corpus.stage_and_clean_up(
        spark, lambda: corpus.stage(corpus.stage(spark.range(2)))
    )
    assert len(set(shared_dir.iterdir()) - paths_before) == 1
    assert to_multiset(result_df) == {(0,): 1, (1,): 1}
