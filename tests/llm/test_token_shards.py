from __future__ import annotations

import struct
import zlib
from collections import Counter
from itertools import accumulate, chain

import pyarrow as pa
import pytest

from cohortkeep.llm import reports
from cohortkeep.llm.token_shards import (
    TokenShard,
    read_token_shards,
    write_token_shards,
)
from cohortkeep.sources.versions import get_published_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    encode_with_library,
    generate_edge_case_texts,
    write_corpus,
)
from tests.results import to_multiset, expected_multiset, read_published_table
from tests.stops import stopped_before_publishing

ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(generate_edge_case_texts(40)),
    (99, "! is also the end ID !"),
]


@pytest.mark.parametrize("size", [{}, {"shard_bytes": 500}])
def test_round_trip_preserves_document_order_and_supports_random_access(
    spark, byte_tokenizer, out, size
):
    docs_df = make_documents_df(spark, ROWS)
    write_token_shards(
        docs_df, out, byte_tokenizer, end_id=0, sequence_length=100, **size
    )
    result = sorted(read_token_shards(spark, out).collect(), key=lambda row: row.start)
    assert Counter((row.doc_id, *row.ids) for row in result) == Counter(
        (doc_id, *encode_with_library(byte_tokenizer, text), 0) for doc_id, text in ROWS
    )
    doc_ids = [row.doc_id for row in result]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in result] == [
        0,
        *accumulate(row.n_tokens for row in result[:-1]),
    ]

    unpadded = []
    for entry in read_published_table(out, "manifest").orderBy("shard").collect():
        path = f"{get_published_path(spark, out, 'shards')}/{entry.name}.tokens.arrows"
        shard, arrow_table = TokenShard(path), pa.ipc.open_stream(path).read_all()
        assert len(shard) == len(arrow_table) == entry.n_sequences
        assert arrow_table.schema.types == [
            pa.list_(pa.uint16(), 100),
            pa.list_(pa.bool_(), 100),
        ]
        allocated_before = pa.total_allocated_bytes()
        sequences = [shard[index] for index in reversed(range(len(shard)))][::-1]
        assert pa.total_allocated_bytes() <= allocated_before
        unpadded += [
            token_ids[mask.to_pylist()].tolist() for token_ids, mask in sequences
        ]
        with pytest.raises(IndexError):
            shard[len(shard)]
    assert list(chain(*unpadded)) == list(chain(*(row.ids for row in result)))


def test_only_last_document_in_shard_overflows_size_limit(spark, byte_tokenizer, out):
    rows = [(n, " the" * (5000 if n == 150 else 49)) for n in range(400)]
    write_token_shards(
        make_documents_df(spark, rows), out, byte_tokenizer, end_id=0, shard_bytes=2000
    )
    result = read_token_shards(spark, out, with_ids=False).collect()
    n_tokens_by_end_offset = {row.start + row.n_tokens: row.n_tokens for row in result}
    manifest = read_published_table(out, "manifest").orderBy("first_token").collect()
    assert [entry.shard for entry in manifest] == list(range(len(manifest)))
    assert 20 <= len(manifest) < 30
    for entry in manifest:
        assert (
            entry.n_tokens - n_tokens_by_end_offset[entry.first_token + entry.n_tokens]
            < 1000
        )
    with pytest.raises(ValueError, match="positive size"):
        write_token_shards(
            make_documents_df(spark, rows), out, byte_tokenizer, end_id=0, shard_bytes=0
        )


def test_interrupted_write_preserves_previous_dataset(spark, byte_tokenizer, tmp_path):
    output_dir = f"{tmp_path}/with space"
    data_dir = write_corpus(tmp_path, [(2, None), (1, "Hello world")])
    expected = expected_multiset(
        (1, 0, 3, zlib.crc32(struct.pack("<3I", 15496, 995, 0))),
        (2, 3, 1, zlib.crc32(bytes(4))),
    )
    assert to_multiset(reports.token_shards(spark, data_dir, output_dir)) == expected
    with stopped_before_publishing(output_dir):
        write_token_shards(
            make_documents_df(spark, [(3, "other")]),
            output_dir,
            byte_tokenizer,
            end_id=70_000,
        )
    assert to_multiset(read_token_shards(spark, output_dir, with_ids=False)) == expected
