"""Sample the documents of a corpus that resemble a target, using importance resampling.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (NeurIPS 2023).
Each text is a bag of hashed word n-grams. Its weight is the log-likelihood ratio of that bag under
the target versus the corpus, scaled by 1000. Adding Gumbel noise and taking the top scores then
samples without replacement, in proportion to the likelihood ratios.

Texts are processed as UTF-8 bytes. A 256-byte translation table lowercases them and replaces
delimiters with spaces, and ``split`` tokenizes them. The CRC-32 of each n-gram seeds that of the
next longer one, so n-grams are never materialized. Each task aggregates its features in a single
counter. The corpus is read twice and never shuffled, and only one value per bucket is collected.

Counts are additive, so an incrementally loaded corpus only needs ``count_features_by_bucket`` on
each new part. ``compute_importance_weights`` then scores any table or stream against any target in
a single pass.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    desc,
    expr,
    floor,
    lit,
    log,
    sha2,
    substring,
    when,
)

from cohortkeep.llm.corpus import (
    filter_by_row_keys,
    select_keyed_texts,
    add_row_positions,
    stage,
    text_or_empty,
)
from cohortkeep.llm.tasks import Batches, map_batches

# Lowercase ASCII letters, keep digits and non-ASCII bytes, and map everything else to a space.
_NORMALIZE_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else 0x20 for byte in range(256)
).lower()
# Tokenize long texts in chunks of about this size, since tokens use far more memory than the text.
_PIECE_BYTES = 1 << 18
_FIXED_POINT_SCALE = 1000


@dataclass(frozen=True)
class Draw:
    """Feature hashing and sampling configuration.

    Attributes:
        percent: Percentage of eligible documents to sample. The sample size is rounded down.
        min_words: Shorter texts are counted in the corpus and scored, but never sampled.
        max_ngram: Features are all word n-grams up to this length.
        n_buckets: Number of feature hash buckets, which bounds the broadcast size.
        seed: Random seed. A document's noise depends only on this and its ``doc_id``.
    """

    percent: int = 5
    min_words: int = 20
    max_ngram: int = 3
    n_buckets: int = 10_000
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            not 0 <= self.percent <= 100
            or self.max_ngram < 1
            or not 0 < self.n_buckets <= 1 << 22
        ):
            raise ValueError(
                "Draw 0 to 100 percent, by runs of words in at most 2^22 buckets."
            )


def compute_importance_scores(
    docs: DataFrame, target: DataFrame, draw: Draw = Draw()
) -> DataFrame:
    """Score every document against the target's ``text`` column and rank the sampled documents.

    Null and empty texts have no features and a weight of 0. Texts are never truncated. Duplicate
    rows are each counted, in both the corpus and the target. Ties go to the lower ``doc_id``; a
    null ID sorts last and gets the same noise as an empty ID. An empty target is treated as
    uniform, and an empty corpus returns an empty result. Extra columns are ignored regardless of
    name.

    Returns:
        ``doc_id``, ``n_features``, ``weight``, ``score`` (weight plus noise), the 1-based ``rank``
        (null unless the document is sampled), and ``n_words``.
    """
    ranked = _rank_documents(docs, target, draw)
    return ranked.select(
        "row.doc_id", "n_features", "weight", "score", "rank", "n_words"
    )


def resample(docs: DataFrame, target: DataFrame, draw: Draw = Draw()) -> DataFrame:
    """Return the rows sampled by ``compute_importance_scores``, deduplicated, with all columns."""
    ranked = _rank_documents(docs, target, draw)
    return filter_by_row_keys(docs, ranked.filter("rank IS NOT NULL"), ranked)


def compute_importance_weights(
    docs: DataFrame, corpus: Counter[int], target: Counter[int], draw: Draw = Draw()
) -> DataFrame:
    """Like ``compute_importance_scores``, but from precomputed counts and without ``rank``.

    Rows are scored independently, so ``docs`` may be a streaming DataFrame. The documents need not
    be among those counted, but the counts must come from ``count_features_by_bucket`` with the
    same ``draw``.
    """
    scored = _score_documents(docs, _compute_log_ratios(corpus, target, draw), draw)
    return scored.select("row.doc_id", "n_features", "weight", "score", "n_words")


def iter_feature_hashes(text: bytes, max_ngram: int) -> Iterator[tuple[int, list[int]]]:
    """Yield each n-gram length and the CRC-32 hashes of those n-grams, one chunk at a time."""
    # For each n, the last (n-1)-gram hash so far, so that n-grams can span chunk boundaries.
    carryover: dict[int, list[int]] = {}
    for chunk in _iter_chunks(text.translate(_NORMALIZE_TABLE)):
        words = chunk.split()
        padded_words = [b" " + word for word in words]
        hashes = list(map(crc32, words))
        yield 1, hashes
        for length in range(2, max_ngram + 1):
            prefix_hashes = carryover.get(length, []) + hashes
            seeds, carryover[length] = prefix_hashes[:-1], prefix_hashes[-1:]
            hashes = list(map(crc32, padded_words[len(words) - len(seeds) :], seeds))
            yield length, hashes


def count_features_by_bucket(texts: DataFrame, draw: Draw) -> Counter[int]:
    """Count the features in each hash bucket across all texts."""

    def count_partition(batches: Batches) -> Batches:
        counts, n_buckets = Counter(), draw.n_buckets
        for batch in batches:
            for text in _texts_as_bytes(batch):
                for _, hashes in iter_feature_hashes(text, draw.max_ngram):
                    counts.update([value % n_buckets for value in hashes])
        if counts:
            yield pa.record_batch({"bucket": list(counts), "n": list(counts.values())})

    partial_counts = map_batches(
        texts.select(text_or_empty().alias("text")),
        count_partition,
        "bucket bigint, n bigint",
    )
    return Counter(dict(partial_counts.groupBy("bucket").sum("n").collect()))


def _compute_log_ratios(
    corpus: Counter[int], target: Counter[int], draw: Draw
) -> list[int]:
    """Return each bucket's fixed-point target-to-corpus log ratio, with add-one smoothing."""
    if max([0, *corpus, *target]) >= draw.n_buckets:
        raise ValueError(
            f"These counts were taken in more than {draw.n_buckets} buckets."
        )
    n_corpus, n_target = (
        float(counts.total() + draw.n_buckets) for counts in (corpus, target)
    )
    ratios = (
        (target[bucket] + 1) * n_corpus / ((corpus[bucket] + 1) * n_target)
        for bucket in range(draw.n_buckets)
    )
    return [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]


def _rank_documents(docs: DataFrame, target: DataFrame, draw: Draw) -> DataFrame:
    log_ratios = _compute_log_ratios(
        count_features_by_bucket(docs, draw),
        count_features_by_bucket(target, draw),
        draw,
    )
    scored = _score_documents(docs, log_ratios, draw)
    scored = scored.withColumn("is_eligible", col("n_words") >= draw.min_words)
    is_sampled = expr(f"is_eligible AND position < total * {draw.percent} div 100")
    ordered = add_row_positions(
        stage(scored), [desc("score"), "row"], within=["is_eligible"]
    )
    return ordered.withColumn("rank", when(is_sampled, col("position") + 1))


def _score_documents(docs: DataFrame, log_ratios: list[int], draw: Draw) -> DataFrame:
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)
    texts = select_keyed_texts(docs)
    weight_fn = partial(
        _compute_weights, shared=broadcast_ratios, max_ngram=draw.max_ngram
    )
    row_type = texts.schema["row"].dataType.simpleString()
    weighted = map_batches(
        texts, weight_fn, f"row {row_type}, n_words long, n_features long, weight long"
    )
    return weighted.withColumn(
        "score", col("weight") + _gumbel_noise(col("row.doc_id"), draw.seed)
    )


def _compute_weights(
    batches: Batches, shared: Broadcast[list[int]], max_ngram: int
) -> Batches:
    log_ratios = shared.value
    n_buckets = len(log_ratios)

    def compute_text_stats(text: bytes) -> tuple[int, int, int]:
        n_words = n_features = weight = 0
        for length, hashes in iter_feature_hashes(text, max_ngram):
            n_words += len(hashes) * (length == 1)
            n_features += len(hashes)
            weight += sum([log_ratios[value % n_buckets] for value in hashes])
        return n_words, n_features, weight

    for batch in filter(len, batches):
        columns = map(pa.array, zip(*map(compute_text_stats, _texts_as_bytes(batch))))
        yield pa.record_batch(
            [batch["row"], *columns], ["row", "n_words", "n_features", "weight"]
        )


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Derive Gumbel noise from the first 32 bits of the SHA-256 of ``<seed>:<doc_id>``."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), doc_id), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return floor(-_FIXED_POINT_SCALE * log(-log(uniform)))


def _iter_chunks(normalized_text: bytes) -> Iterator[bytes]:
    start = 0
    while (end := normalized_text.find(b" ", start + _PIECE_BYTES)) >= 0:
        yield normalized_text[start:end]
        start = end
    yield normalized_text[start:]


def _texts_as_bytes(batch: pa.RecordBatch) -> list[bytes]:
    return batch["text"].cast(pa.large_binary()).to_pylist()
