from __future__ import annotations

import copy
import json
from pathlib import Path

import pyarrow as pa
import pytest

from cohortkeep.llm import chunked_bpe, reports
from cohortkeep.llm.chunked_bpe import (
    MAX_CHUNK_BYTES,
    split_into_chunks,
    encode_chunks,
    encode_in_chunks,
)
from cohortkeep.llm.ragged import RaggedArray
from cohortkeep.llm.tokenizer import Encoder
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    library,
    encode_with_library,
    generate_text,
    sha256,
    generate_edge_case_texts,
)
from tests.results import to_multiset, expected_multiset


def chunks_of(texts: list[str], **options) -> pa.Array:
    return split_into_chunks(
        RaggedArray.of_bytes(pa.array(texts)), **options
    ).as_texts()


def test_chunk_boundaries_are_independent_of_passage_offset():
    passage = generate_text(5000, seed=1)
    standalone, embedded = (
        chunks_of([text]).to_pylist() for text in (passage, f"é {passage} end")
    )
    assert "".join(standalone) == passage and len(standalone) > 20
    assert standalone[1:-1] == embedded[-len(standalone) + 1 : -1]
    repetitive_chunks = chunks_of(["a" + "漢" * 5000]).to_pylist()
    assert max(len(chunk.encode()) for chunk in repetitive_chunks) < MAX_CHUNK_BYTES + 4


@pytest.mark.parametrize("cut_bits", [1, 4, 7])
def test_token_ids_match_library_after_boundary_repair(any_tokenizer, cut_bits):
    encoder = Encoder(Path(any_tokenizer).read_text())
    texts = [
        "",
        *generate_edge_case_texts(300, seed=cut_bits),
        generate_text(2000, seed=2),
        "",
    ]
    shared_chunks = encode_chunks(
        encoder, chunks_of(texts[::3], cut_bits=cut_bits).unique()
    )
    encoded = encode_in_chunks(encoder, pa.array(texts), shared_chunks, cut_bits)
    assert encoded.as_lists().to_pylist() == [
        encode_with_library(any_tokenizer, text) for text in texts
    ]


def test_encoding_is_exact_when_merges_cross_word_boundaries(byte_tokenizer):
    definition = json.loads(Path(byte_tokenizer).read_text())
    definition["pre_tokenizer"] |= {"use_regex": False, "add_prefix_space": True}
    encoder = Encoder(json.dumps(definition))
    texts = generate_edge_case_texts(100)
    shared_chunks = encode_chunks(encoder, pa.array([], pa.string()))
    encoded = encode_in_chunks(encoder, pa.array(texts), shared_chunks, cut_bits=6)
    assert encoded.as_lists().to_pylist() == [
        encoder.tokenizer.encode(text).ids for text in texts
    ]


def test_shared_chunks_are_not_reencoded(word_tokenizer, monkeypatch):
    encoder = Encoder(Path(word_tokenizer).read_text())
    texts = [generate_text(900, 3)] * 3
    cache_misses = []
    shared_chunks = encode_chunks(encoder, chunks_of(texts).unique()[1:])
    original_encode = encoder.encode_words
    monkeypatch.setattr(
        encoder,
        "encode_words",
        lambda chunks: cache_misses.extend(chunks) or original_encode(chunks),
    )
    encode_in_chunks(encoder, pa.array(texts), shared_chunks)
    assert len(cache_misses) == 1


def test_shared_chunks_beyond_broadcast_limit_are_encoded_once(
    spark, word_tokenizer, monkeypatch
):
    passages = [generate_text(400, seed) for seed in range(40)]
    rows = [(n, f"{passages[n % 40]} {n} {passages[n * 7 % 40]}") for n in range(120)]
    n_encoded = spark.sparkContext.accumulator(0)
    original_load = chunked_bpe.load_encoder

    def load_counting_encoder(definition: str) -> Encoder:
        encoder = copy.copy(base_encoder := original_load(definition))
        encoder.encode_words = lambda chunks: n_encoded.add(
            len(chunks)
        ) or base_encoder.encode_words(chunks)
        encoder.encode_afresh = base_encoder.encode_afresh
        return encoder

    monkeypatch.setattr(chunked_bpe, "load_encoder", load_counting_encoder)
    encoded_df = chunked_bpe.encode(
        corpora.make_documents_df(spark, rows), word_tokenizer, shared_chunks=10
    )
    assert dict(encoded_df.collect()) == {
        n: encode_with_library(word_tokenizer, text) for n, text in rows
    }
    assert n_encoded.value == len(chunks_of([text for _, text in rows]).unique()) > 200


def test_round_trip_digests_match_library(spark, word_tokenizer, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (n, text + generate_text(600, 4))
            for n, text in enumerate(generate_edge_case_texts(20))
        ),
    ]

    def expected_row(doc_id: int | None, text: str | None) -> tuple:
        ids = encode_with_library(word_tokenizer, text)
        decoded = library(word_tokenizer).decode(ids, skip_special_tokens=False)
        return doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded)

    result_df = reports.bpe_round_trip(spark, corpora.write_corpus(tmp_path, rows))
    assert to_multiset(result_df) == expected_multiset(
        *(expected_row(*row) for row in rows)
    )


def test_byte_level_ids_decode_to_original_text(spark, byte_tokenizer):
    rows = [*EDGE_CASE_ROWS, *enumerate(generate_edge_case_texts(20))]
    encoded_df = chunked_bpe.encode(
        corpora.make_documents_df(spark, rows), byte_tokenizer
    )
    decoded_df = chunked_bpe.decode(encoded_df, byte_tokenizer)
    assert to_multiset(decoded_df) == expected_multiset(
        *((doc_id, text or "") for doc_id, text in rows)
    )


def test_decode_skips_null_and_unknown_ids(spark, word_tokenizer):
    rows = [(1, None), (2, [320, None, -1, 999_999, 49407])]
    encoded_df = spark.createDataFrame(rows, "doc_id int, ids array<int>").coalesce(1)
    decoded_df = chunked_bpe.decode(encoded_df, word_tokenizer)
    assert to_multiset(decoded_df) == expected_multiset(
        (1, ""), (2, "a</w> <|endoftext|>")
    )
