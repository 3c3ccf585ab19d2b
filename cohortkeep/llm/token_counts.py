"""Exact token counts for texts of any length, computed by splicing overlapping chunks.

A tokenizer needs about 100 times as much memory as its input text, so very large documents are
encoded in chunks. Splitting a text changes the tokens near the split point, so adjacent chunks
overlap and are spliced at a boundary that is stable in both.

Why a stable boundary gives an exact count: BPE never merges across pre-tokens, and the
pre-tokenizer scans left to right without lookbehind. The left chunk is therefore correct except for
its last few pre-tokens. If the right chunk starts a pre-token at the same character offset, its
tokens match those of the full text from there on. The pre-tokens on either side of the boundary
must also be identical in both chunks, which rules out normalization effects, and must be further
from the chunk edges than the length of the longest special token.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from cohortkeep.llm.corpus import select_id_and_text
from cohortkeep.llm.tasks import apply_text_udf, to_struct_array
from cohortkeep.llm.tokenizer import load_encoder, broadcast_tokenizer


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
) -> DataFrame:
    """Count the tokens in each text, matching the ``tokenizers`` library without special tokens.

    Null and empty texts have zero tokens. A text that fits in one chunk needs no splicing. If a
    pre-token is longer than a chunk, the overlap is widened until it is encoded in full. Every row
    is counted regardless of its ``doc_id``. Extra columns are ignored regardless of their names,
    and empty input produces empty output.

    Returns:
        A DataFrame with ``doc_id``, ``n_bytes`` (UTF-8 size), ``n_tokens``, ``n_splices`` (splices
        between chunks) and ``n_widenings`` (times an overlap had no stable boundary and was widened).
    """
    if chunk_chars < 1 or overlap_chars < 1:
        raise ValueError("Chunks and overlaps must have at least one character.")
    spark = docs.sparkSession
    count_fn = partial(
        _count, broadcast_tokenizer(spark, tokenizer_path), chunk_chars, overlap_chars
    )
    counts = apply_text_udf(
        spark, count_fn, "n_tokens bigint, n_splices bigint, n_widenings bigint"
    )
    n_bytes = octet_length("text").cast("bigint")
    return (
        select_id_and_text(docs)
        .select("doc_id", n_bytes.alias("n_bytes"), counts.alias("counts"))
        .select("doc_id", "n_bytes", "counts.*")
    )


def _count(
    definition: Broadcast[str], size: int, overlap: int, texts: pa.Array
) -> pa.Array:
    encoder = load_encoder(definition.value)
    counts = np.zeros((3, len(texts)), np.int64)
    fits_one_chunk = pc.utf8_length(texts).to_numpy() <= size + overlap
    counts[0, fits_one_chunk] = encoder.encode(texts.filter(fits_one_chunk)).lengths
    for row in np.flatnonzero(~fits_one_chunk):
        counts[:, row] = count_in_chunks(
            encoder.tokenizer, texts[row].as_py(), size, overlap
        )
    return to_struct_array(
        n_tokens=counts[0], n_splices=counts[1], n_widenings=counts[2]
    )


def count_in_chunks(
    tokenizer: Tokenizer, text: str, size: int, overlap: int
) -> tuple[int, int, int]:
    """Tokenize a text in overlapping chunks and return ``(n_tokens, n_splices, n_widenings)``."""
    special_tokens = tokenizer.get_added_tokens_decoder().values()
    margin = max((len(token.content) for token in special_tokens), default=1)
    left = _Chunk(tokenizer, text, 0, size + overlap)
    n_tokens = n_splices = n_widenings = first_token = 0
    while left.end < len(text):
        split_at = left.end - overlap
        while left.end < len(text):
            right = _Chunk(tokenizer, text, split_at, left.end + size)
            left_bounds, right_bounds = (
                c.boundaries(split_at + margin, left.end - margin)
                for c in (left, right)
            )
            if stable_key := next(
                (key for key in left_bounds if key in right_bounds), None
            ):
                n_tokens += left_bounds[stable_key] - first_token
                left, first_token, n_splices = (
                    right,
                    right_bounds[stable_key],
                    n_splices + 1,
                )
                break
            left = _Chunk(
                tokenizer, text, left.start, split_at + 4 * (left.end - split_at)
            )
            n_widenings += 1
    return n_tokens + len(left.encoding) - first_token, n_splices, n_widenings


class _Chunk:
    """The tokenized slice ``text[start:end]``."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, end: int) -> None:
        self.start, self.end = start, min(end, len(text))
        self.encoding = tokenizer.encode(text[start:end], add_special_tokens=False)

    def span(self, token_index: int) -> tuple[int, int]:
        """Return a token's character offsets in the full text."""
        start, end = self.encoding.token_to_chars(token_index)
        return self.start + start, self.start + end

    def boundaries(self, low: int, high: int) -> dict[tuple, int]:
        """Find the pre-token boundaries in the interior of a character range.

        Each key holds the token IDs and spans of the pre-tokens before and after a boundary. Its
        value is the index of the first token after that boundary.
        """
        ids = self.encoding.ids
        indices = range(len(self.encoding))
        first, stop = (
            bisect_left(indices, (pos, pos), key=self.span) for pos in (low, high)
        )
        grouped = groupby(indices[first:stop], self.encoding.token_to_word)
        # Drop the first and last groups, whose pre-tokens may extend beyond the range.
        pre_tokens = [list(group) for _, group in grouped][1:-1]
        signatures = [
            tuple((ids[i], self.span(i)) for i in group) for group in pre_tokens
        ]
        return {
            (before, after): group[0]
            for before, after, group in zip(signatures, signatures[1:], pre_tokens[1:])
            if self.span(group[0] - 1)[1] <= self.span(group[0])[0]
        }
