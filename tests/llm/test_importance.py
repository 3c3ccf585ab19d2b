from __future__ import annotations

import math
import zlib
from collections import Counter

import pytest

from cohortkeep.llm import importance, reports
from cohortkeep.llm.importance import (
    Draw,
    iter_feature_hashes,
    compute_importance_scores,
    resample,
)
from tests import builders
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    Rows,
    make_documents_df,
    generate_text,
    sha256,
    generate_edge_case_texts,
    split_words,
)
from tests.results import to_multiset, expected_multiset

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_ngram_hashes(text: str | None, max_n: int = 3) -> list[tuple[int, int]]:
    words = split_words(text, WORD_PATTERN)
    ngrams = (
        words[i : i + n] for n in range(1, max_n + 1) for i in range(len(words) - n + 1)
    )
    return [(len(ngram), zlib.crc32(" ".join(ngram).encode())) for ngram in ngrams]


def reference_importance_scores(rows: Rows, target: Rows, percent: int = 5) -> Counter:
    def get_buckets(text: str | None) -> list[int]:
        return [value % 10_000 for _, value in reference_ngram_hashes(text)]

    source_counts, target_counts = (
        Counter(b for _, text in dataset for b in get_buckets(text))
        for dataset in (rows, target)
    )
    n_source = source_counts.total() + 10_000
    n_target = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_source / ((source_counts[b] + 1) * n_target)
            )
        )
        for b in source_counts
    }
    scored_rows = []
    for doc_id, text in rows:
        uniform = (
            int(sha256(f"42:{'' if doc_id is None else doc_id}")[:8], 16) + 0.5
        ) / 2**32
        feature_weights = [log_ratios[bucket] for bucket in get_buckets(text)]
        score = sum(feature_weights) + math.floor(-1000 * math.log(-math.log(uniform)))
        scored_rows.append(
            [
                doc_id,
                len(feature_weights),
                sum(feature_weights),
                score,
                None,
                len(split_words(text, WORD_PATTERN)),
            ]
        )
    eligible_rows = [row for row in scored_rows if row[5] >= 20]
    eligible_rows.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible_rows[: percent * len(eligible_rows) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, scored_rows))


@pytest.mark.parametrize("piece_bytes", [1, 7, 1 << 18])
def test_incremental_checksums_match_reference_ngram_hashes(monkeypatch, piece_bytes):
    monkeypatch.setattr(importance, "_PIECE_BYTES", piece_bytes)
    for text in [
        "",
        "a",
        "A_b",
        "".join(map(chr, range(300))),
        *generate_edge_case_texts(200),
    ]:
        actual = [
            (n, value)
            for n, hashes in iter_feature_hashes(text.encode(), 4)
            for value in hashes
        ]
        assert Counter(actual) == Counter(reference_ngram_hashes(text, 4))


@pytest.mark.parametrize(
    "target", [[], [(1, generate_text(500, 1, 60)), (2, None), *[(3, "Twice")] * 2]]
)
def test_weights_and_ranks_match_reference(spark, target):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # With this many duplicates, some get the same Gumbel noise and so tie on score.
    duplicates = [
        (n, generate_text(20, seed=0, vocabulary=60)) for n in range(1000, 2500)
    ]
    varied_rows = [(n, generate_text(n % 45, n, vocabulary=40 + n)) for n in range(300)]
    rows = [
        *EDGE_CASE_ROWS,
        *duplicates,
        *varied_rows,
        *enumerate(generate_edge_case_texts(50), 500),
        (None, duplicates[0][1]),
    ]
    scores_df = compute_importance_scores(
        make_documents_df(session, rows),
        make_documents_df(session, target),
        Draw(percent=60),
    )
    assert to_multiset(scores_df) == reference_importance_scores(
        rows, target, percent=60
    )


def test_report_on_generated_tables_matches_reference(spark, tiny_dir):
    rows, target = (
        [
            (row.get("doc_id"), row["text"])
            for row in builders.read_table_rows(tiny_dir, name)
        ]
        for name in ("documents", "benchmark")
    )
    assert to_multiset(
        reports.importance_resampling(spark, tiny_dir)
    ) == reference_importance_scores(rows, target)


def test_resample_selects_documents_similar_to_target(spark):
    on_topic = [(n, generate_text(40, n, vocabulary=30)) for n in range(10)]
    off_topic = [(n, generate_text(40, n)) for n in range(10, 200)]
    target_df = make_documents_df(
        spark, [(1, generate_text(20_000, seed=-1, vocabulary=30))]
    )
    sampled_df = resample(
        make_documents_df(spark, [*on_topic, *off_topic, *EDGE_CASE_ROWS]), target_df
    )
    assert to_multiset(sampled_df) == expected_multiset(
        *corpora.with_conflicting_columns(on_topic)
    )


def test_streaming_weights_from_merged_partial_counts_match_batch(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *enumerate(generate_edge_case_texts(40))]
    target = [(1, generate_text(500, 1, 60))]
    *partial_counts, target_counts = (
        importance.count_features_by_bucket(make_documents_df(spark, batch), Draw())
        for batch in (rows[:20], [], rows[20:], target)
    )
    (docs_df := make_documents_df(spark, rows)).write.parquet(f"{tmp_path}/docs")
    stream_df = spark.readStream.schema(docs_df.schema).parquet(f"{tmp_path}/docs")
    weights_df = importance.compute_importance_weights(
        stream_df, sum(partial_counts, Counter()), target_counts
    )
    writer = weights_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/state"
    ).awaitTermination()
    expected = Counter(
        (*row[:4], row[5])
        for row in reference_importance_scores(rows, target).elements()
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/out")) == expected
    with pytest.raises(ValueError, match="more than 16 buckets"):
        importance.compute_importance_weights(
            docs_df, target_counts, target_counts, Draw(n_buckets=16)
        )
