from __future__ import annotations

import pytest

from cohortkeep.llm import reports
from cohortkeep.llm.token_counts import count_in_chunks
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    library,
    encode_with_library,
    generate_edge_case_texts,
    write_corpus,
)
from tests.results import to_multiset, expected_multiset


@pytest.mark.parametrize(("size", "overlap"), [(1, 1), (7, 3), (40, 45), (100, 64)])
def test_chunked_counts_match_full_text_counts_for_any_chunk_boundary(
    any_tokenizer, size, overlap
):
    texts = generate_edge_case_texts(150, seed=size)
    results = [
        count_in_chunks(library(any_tokenizer), text, size, overlap) for text in texts
    ]
    n_tokens, n_splices, n_widenings = zip(*results, strict=True)
    assert list(n_tokens) == [
        len(encode_with_library(any_tokenizer, text)) for text in texts
    ]
    assert sum(n_splices) > 50 and sum(n_widenings) > 50


def test_counts_every_row_without_truncation(spark, word_tokenizer, tmp_path):
    rows = [*EDGE_CASE_ROWS, (1, "a " * 2048), (2, "a " * 2049)]
    result = reports.token_counts(spark, write_corpus(tmp_path, rows)).toArrow()
    expected_counts = [
        (i, len((t or "").encode()), len(encode_with_library(word_tokenizer, t)))
        for i, t in rows
    ]
    assert to_multiset(
        result, "doc_id", "n_bytes", "n_tokens", "over_limit"
    ) == expected_multiset(*((*row, row[-1] > 2048) for row in expected_counts))
    rows_by_id = {row["doc_id"]: row for row in result.to_pylist()}
    assert rows_by_id[-5]["n_splices"] > 10 and rows_by_id[-6]["n_widenings"] > 0
