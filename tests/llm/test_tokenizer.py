from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa

from cohortkeep.llm import tokenizer
from cohortkeep.llm.tokenizer import Encoder
from tests.llm.corpora import encode_with_library, generate_edge_case_texts


def test_cached_encoding_matches_library_with_small_cache(any_tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizer, "_SLOT_BITS", 8)
    encoder = Encoder(Path(any_tokenizer).read_text())
    assert encoder.keeps_words_apart
    for seed in (0, 1, 0):
        texts = [
            "",
            "a",
            "a\0",
            " " + "a" * 22,
            " " + "a" * 23,
            *generate_edge_case_texts(300, seed),
        ]
        encoded = encoder.encode(pa.array(texts)).as_lists().to_pylist()
        assert encoded == [encode_with_library(any_tokenizer, text) for text in texts]


def test_falls_back_to_full_text_encoding_when_tokens_may_span_words(byte_tokenizer):
    config = json.loads(Path(byte_tokenizer).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(config))
    texts = generate_edge_case_texts(50)
    assert not encoder.keeps_words_apart
    encoded = encoder.encode(pa.array(texts)).as_lists().to_pylist()
    assert encoded == [encoder.tokenizer.encode(text).ids for text in texts]
