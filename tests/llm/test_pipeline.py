from __future__ import annotations

import pytest

import corpus_pipeline
from cohortkeep import cli
from cohortkeep.jobs import discover_jobs
from cohortkeep.llm import reports
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    encode_with_library,
    generate_text,
    write_corpus,
)
from tests.results import to_multiset, read_published_table

REPORTS = [*discover_jobs(reports).values(), corpus_pipeline.run]


def test_pipeline_applies_every_stage_before_tokenizing(
    spark, word_tokenizer, tmp_path
):
    # The toxic term and the credential are synthetic.
    clean = [(n, generate_text(80, n)) for n in range(10, 50)]
    toxic = [(n, f"zork {generate_text(80, n)} z0rk") for n in range(50, 70)]
    duplicates = [(70, clean[0][1]), (71, f"{clean[1][1]} more")]
    clean_near_duplicate_of_toxic = (72, generate_text(80, 50))
    contaminated = (73, f"{generate_text(40, 73)} {generate_text(12, 99)}")
    secret = (74, "a token=made-up here")
    data_dir = write_corpus(
        tmp_path,
        [
            *EDGE_CASE_ROWS,
            *clean,
            *toxic,
            *duplicates,
            clean_near_duplicate_of_toxic,
            contaminated,
            secret,
        ],
        benchmark=[(1, generate_text(12, 99))],
        labels=[(n, int(n >= 50)) for n in range(10, 65)],
    )
    retained_rows = [
        *set(EDGE_CASE_ROWS),
        *clean,
        clean_near_duplicate_of_toxic,
        (74, "a token=<SECRET> here"),
    ]
    encoded = [
        (row.doc_id, row.ids) for row in corpus_pipeline.run(spark, data_dir).collect()
    ]
    expected = [
        (doc_id, encode_with_library(word_tokenizer, text))
        for doc_id, text in retained_rows
    ]
    assert sorted(encoded, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("report", REPORTS)
def test_empty_input_returns_empty_result(spark, tmp_path, report):
    result = report(spark, write_corpus(tmp_path, []))
    assert result.columns[0] == "doc_id" and result.collect() == []


def test_report_runs_from_cli(spark, tmp_path, out):
    data_dir = write_corpus(tmp_path, [(1, "two words")])
    cli.main(
        ["quality_rules", data_dir, "--result-dir", out], spark, discover_jobs(reports)
    )
    assert to_multiset(read_published_table(out, "result"), "doc_id", "n_words") == {
        (1, 2): 1
    }
