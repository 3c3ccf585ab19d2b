"""Score documents with a recurrent language model trained on the corpus itself.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The network
(``gru``) has a vocabulary of the most frequent words plus one token for all rare words. That
token's probability is divided among the rare words by their add-one smoothed counts, with one share
reserved for unseen words. A score is therefore the probability of the exact word sequence, and is
directly comparable to the unigram baseline.

Training token counts are stored in a table. Only the head (the most frequent words) is broadcast;
tail words are looked up with a join. Training runs for one epoch, split into phases. In each phase,
documents are sharded and sorted by hash, a model replica is trained per shard, and the replicas are
averaged to initialize the next phase. The model is thus independent of file layout and parallelism.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from cohortkeep.llm.corpus import top_k_by_count, stage, text_or_empty
from cohortkeep.llm.gru import END, Gru, Trainer
from cohortkeep.llm.ragged import RaggedArray, lengths_to_offsets
from cohortkeep.llm.tasks import Batches, map_batches, group_batches_by, split_batches
from cohortkeep.llm.words import split_words
from cohortkeep.operators.relational import skew_join

_RARE, _FIRST_WORD = END + 1, END + 2
# Longer words are replaced by their digest to bound the size of the broadcast vocabulary.
_MAX_WORD_BYTES = 64
_TOKENS_PER_TRAINING_CHUNK = 1 << 21
_PARAMETERS_PER_ROW = 1 << 13
_NUM_PARTIAL_MEANS = 509
_MAX_COUNTS_IN_MEMORY = 1_000_000

_PARAMETER_SLICE_SCHEMA = "first bigint, n_tokens bigint, values array<double>"


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters.

    Attributes:
        network_words: Number of words in the network's vocabulary, at most 65,534.
        broadcast_words: Number of word counts broadcast to every task. Does not affect scores.
        window: Number of steps in truncated backpropagation. Hidden state carries across windows.
        phases: Number of model averaging rounds. Each phase uses twice as many documents as the
            previous one, and half the learning rate.
        shard_tokens: Approximate number of tokens each replica trains on per phase.
    """

    network_words: int = 4094
    broadcast_words: int = 200_000
    state_size: int = 16
    n_classes: int = 48
    window: int = 16
    phases: int = 3
    learning_rate: float = 0.02
    shard_tokens: int = 1 << 20


class _HeadVocabulary(NamedTuple):
    """The most frequent words and their counts. The network uses the first ``n_in_network``."""

    words: pa.Array
    counts: np.ndarray
    n_in_network: int


def score_documents(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the rows that are not ``held_out``, and score all rows.

    Null or empty text yields only the end token. Duplicate rows are each counted and scored, and a
    null ``held_out`` is treated as false. With no training rows, no tokens are known and all scores
    are 0. Text is never truncated. Extra columns are ignored regardless of name, and empty input
    produces empty output.

    Returns:
        ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``train_tokens`` (total training tokens), and the text's log10 probability under the add-one
        unigram baseline (``base_score``) and under the model (``score``).
    """
    if not 0 <= settings.network_words <= (1 << 16) - _FIRST_WORD:
        raise ValueError("The network can tell at most 65,534 words apart.")
    sc = docs.sparkSession.sparkContext
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        held_out.eqNullSafe(True).alias("held_out"),
        text_or_empty().alias("text"),
    )
    counts = _count_tokens(texts.filter("NOT held_out"))
    n_train_tokens, n_distinct, n_end_tokens = counts.selectExpr(
        "coalesce(sum(n), 0)", "count(*)", "coalesce(max(if(word = '', n, 0)), 0)"
    ).first()
    head = _build_head_vocabulary(counts, settings)
    encoded = _encode_texts(texts, sc.broadcast(head))

    smoothed_total = n_train_tokens + n_distinct + 1
    smoothed_counts = np.concatenate(
        [[n_end_tokens + 1, 0], head.counts[: head.n_in_network] + 1]
    )
    smoothed_counts[_RARE] = max(smoothed_total - smoothed_counts.sum(), 1)
    model = Gru.from_unigrams(
        smoothed_counts / smoothed_counts.sum(), settings.state_size, settings.n_classes
    )
    model = _train(encoded.filter("NOT held_out"), n_train_tokens, model, settings)

    infer = partial(_run_inference, model=sc.broadcast(model))
    network_scores = map_batches(
        encoded.select("row", "tokens"), infer, "row bigint, network double"
    )
    tail_log = coalesce("tail_log", lit(0.0))
    n_tokens = col("n_tokens")
    base_score = (
        col("head_log")
        + tail_log
        + math.log10(n_end_tokens + 1)
        - n_tokens * math.log10(smoothed_total)
    )
    rare_log_prob = (
        col("rare_log") + tail_log - col("n_rare") * math.log10(smoothed_counts[_RARE])
    )
    n_known = col("n_head") + coalesce("n_tail_known", lit(0)) + int(n_end_tokens > 0)
    return (
        encoded.join(network_scores, "row")
        .join(_look_up_tail_counts(encoded, counts), "row", "left")
        .select(
            *("doc_id", "held_out", "n_tokens"),
            n_known.alias("n_known"),
            lit(n_train_tokens).cast("bigint").alias("train_tokens"),
            base_score.alias("base_score"),
            (col("network") + rare_log_prob if n_train_tokens else base_score).alias(
                "score"
            ),
        )
    )


def average_model_replicas(slices: DataFrame) -> DataFrame:
    """Average the ``values`` of each parameter slice (keyed by ``first``), weighted by ``n_tokens``.

    There are few slices, but one replica per training task. Replicas are therefore pre-aggregated
    in salted groups, so that the final task for a slice only combines the partial means.
    """
    salted = slices.repartition("first", col("n_tokens") % _NUM_PARTIAL_MEANS)
    partial_means = map_batches(
        salted, _average_parameter_slices, _PARAMETER_SLICE_SCHEMA
    )
    return map_batches(
        partial_means.repartition("first"),
        _average_parameter_slices,
        _PARAMETER_SLICE_SCHEMA,
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return each ``word`` with its count ``n``. The empty string represents the end token."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(tables)
        words = table["word"].combine_chunks().dictionary_encode()
        totals = np.bincount(words.indices.to_numpy(), table["n"].to_numpy()).astype(
            np.int64
        )
        return pa.table({"word": words.dictionary, "n": totals})

    def count_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            tokens = pa.concat_arrays([_word_keys(words.vocabulary), pa.array([""])])
            counts = np.append(np.bincount(words.codes.values), len(batch))
            buffer.append(pa.table({"word": tokens, "n": counts}))
            if sum(map(len, buffer)) > _MAX_COUNTS_IN_MEMORY:
                yield from merge_counts(buffer).to_batches()
                buffer = []
        if buffer:
            yield from merge_counts(buffer).to_batches()

    partial_counts = map_batches(
        texts.select("text"), count_partition, "word string, n bigint"
    )
    return stage(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))


def _word_keys(words: pa.Array) -> pa.Array:
    """Replace long words with their digest, space-prefixed so it cannot collide with a word."""
    words = words.cast(pa.string())
    is_long = pc.greater(pc.binary_length(words), _MAX_WORD_BYTES)
    long_words = words.filter(is_long).cast(pa.binary()).to_pylist()
    digests = [f" {hashlib.sha256(word).hexdigest()}" for word in long_words]
    return pc.replace_with_mask(words, is_long, pa.array(digests)) if digests else words


def _build_head_vocabulary(
    counts: DataFrame, settings: ModelSettings
) -> _HeadVocabulary:
    limit = max(settings.broadcast_words, settings.network_words)
    head = top_k_by_count(counts.filter("word != ''"), "word", limit).toArrow()
    return _HeadVocabulary(
        head["word"].combine_chunks(), head["n"].to_numpy(), settings.network_words
    )


def _encode_texts(texts: DataFrame, shared: Broadcast[_HeadVocabulary]) -> DataFrame:
    """Encode each text as a unique ``row`` ID, its network ``tokens`` and its ``tail`` words.

    ``head_log`` is the sum of log10(count + 1) over the text's ``n_head`` head words. ``n_rare``
    counts the words outside the network's vocabulary, and ``rare_log`` is the same sum restricted
    to the head words among them.
    """

    def encode(batches: Batches) -> Batches:
        head = shared.value
        log_counts = np.append(np.log10(head.counts + 1), 0)
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            codes = words.codes
            vocabulary = _word_keys(words.vocabulary)
            ranks = (
                pc.index_in(vocabulary, head.words)
                .fill_null(-1)
                .to_numpy()[codes.values]
            )
            is_rare = (ranks < 0) | (ranks >= head.n_in_network)
            tail_indices = np.flatnonzero(ranks < 0)
            tokens = np.where(is_rare, _RARE, ranks + _FIRST_WORD).astype("<u2")
            tokens = np.insert(tokens, codes.offsets[1:], END).view(np.uint8)
            tail_words = vocabulary.take(codes.values[tail_indices])
            tail = RaggedArray(tail_words, tail_indices.searchsorted(codes.offsets))
            word_log_counts = log_counts[ranks]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": codes.lengths + 1,
                    "n_head": codes.lengths - tail.lengths,
                    "n_rare": RaggedArray(is_rare, codes.offsets).sums(),
                    "head_log": RaggedArray(word_log_counts, codes.offsets).sums(),
                    "rare_log": RaggedArray(
                        word_log_counts * is_rare, codes.offsets
                    ).sums(),
                    "tokens": RaggedArray(
                        tokens, lengths_to_offsets(2 * codes.lengths + 2)
                    ).as_binary(),
                    "tail": tail.as_lists(),
                }
            )

    schema = (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_head bigint, n_rare bigint,"
        " head_log double, rare_log double, tokens binary, tail array<string>"
    )
    encoded = map_batches(texts, encode, schema)
    return stage(encoded.withColumn("row", monotonically_increasing_id()))


def _look_up_tail_counts(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    words = encoded.select("row", explode("tail").alias("word"))
    return (
        skew_join(words, counts, ["word"], "inner")
        .groupBy("row")
        .agg(
            F.sum(log10(col("n") + 1)).alias("tail_log"),
            count("*").alias("n_tail_known"),
        )
    )


def _train(
    encoded: DataFrame, n_tokens: int, model: Gru, settings: ModelSettings
) -> Gru:
    spark = encoded.sparkSession
    n_buckets = 2**settings.phases - 1
    bucket = pmod(xxhash64("doc_id", "n_tokens", "n_rare"), lit(n_buckets)) + 1
    for phase in range(settings.phases):
        n_shards = n_tokens * 2**phase // (n_buckets * settings.shard_tokens) + 1
        n_partitions = min(
            n_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        shards = (
            encoded.filter(bucket.between(2**phase, 2 ** (phase + 1) - 1))
            .select("tokens", xxhash64("doc_id", "tokens").alias("place"))
            .withColumn("shard", pmod("place", lit(n_shards)).cast("int"))
            .repartitionById(n_partitions, "shard")
            .sortWithinPartitions("shard", "place")
        )
        broadcast_model = spark.sparkContext.broadcast(model)
        learning_rate = settings.learning_rate / 2**phase
        train = partial(
            _train_shards,
            model=broadcast_model,
            window=settings.window,
            rate=learning_rate,
        )
        averaged = (
            average_model_replicas(map_batches(shards, train, _PARAMETER_SLICE_SCHEMA))
            .toArrow()
            .sort_by("first")
        )
        if len(averaged):
            parameters = averaged["values"].combine_chunks().flatten().to_numpy()
            model = model.with_parameters(parameters.astype(np.float32))
    return model


def _unpack_tokens(batch: pa.RecordBatch) -> RaggedArray:
    packed = RaggedArray.of_bytes(batch["tokens"])
    return RaggedArray(packed.values.view("<u2"), packed.offsets // 2)


def _train_shards(
    batches: Batches, model: Broadcast[Gru], window: int, rate: float
) -> Batches:
    """Train a replica per shard and return their mean, sliced for parallel averaging downstream."""

    def train_replica(shard: Batches) -> pa.RecordBatch:
        trainer = Trainer(model.value, window, rate)
        n_tokens = 0
        for tokens in _iter_training_chunks(shard):
            trainer.learn(tokens)
            n_tokens += len(tokens)
        parameters = trainer.model.parameters
        offsets = np.arange(0, len(parameters), _PARAMETERS_PER_ROW)
        slices = RaggedArray(parameters, np.append(offsets, len(parameters))).as_lists()
        weights = np.full_like(offsets, n_tokens)
        return pa.record_batch(
            {"first": offsets, "n_tokens": weights, "values": slices}
        )

    return _average_parameter_slices(
        map(train_replica, group_batches_by(batches, "shard"))
    )


def _iter_training_chunks(batches: Batches) -> Iterator[np.ndarray]:
    """Yield a shard's tokens in fixed-size chunks, independent of batch boundaries."""
    buffer = np.zeros(0, "<u2")
    for batch in batches:
        buffer = np.concatenate([buffer, _unpack_tokens(batch).values])
        while len(buffer) > _TOKENS_PER_TRAINING_CHUNK:
            chunk, buffer = np.split(buffer, [_TOKENS_PER_TRAINING_CHUNK])
            yield chunk
    yield buffer


def _average_parameter_slices(batches: Batches) -> Batches:
    """Yield the token-weighted mean of each slice, keeping only running sums in memory."""
    sums, weights = {}, {}
    for batch in batches:
        slices = RaggedArray.of_lists(batch["values"]).rows()
        offsets = batch["first"].to_pylist()
        token_counts = batch["n_tokens"].to_pylist()
        for offset, weight, values in zip(offsets, token_counts, slices):
            sums[offset] = sums.get(offset, 0) + weight * values.astype(np.float64)
            weights[offset] = weights.get(offset, 0) + weight
    for offset, weight in weights.items():
        mean = pa.array([sums[offset] / weight])
        yield pa.record_batch({"first": [offset], "n_tokens": [weight], "values": mean})


def _run_inference(batches: Batches, model: Broadcast[Gru]) -> Batches:
    for batch in batches:
        log10_probs = model.value.log_likelihoods(_unpack_tokens(batch)) / math.log(10)
        yield pa.record_batch({"row": batch["row"], "network": log10_probs})
