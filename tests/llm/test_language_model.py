from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cohortkeep.llm import gru, language_model, reports
from cohortkeep.llm.corpus import in_fold
from cohortkeep.llm.gru import END, Gru, Trainer
from cohortkeep.llm.language_model import (
    ModelSettings,
    average_model_replicas,
    score_documents,
)
from cohortkeep.llm.ragged import RaggedArray, lengths_to_offsets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.results import to_multiset


def to_ragged(sequences: list[list[int]]) -> RaggedArray:
    return RaggedArray(
        np.concatenate(sequences),
        lengths_to_offsets(np.array([len(seq) for seq in sequences])),
    )


@pytest.fixture
def random_model() -> Gru:
    model = Gru(np.array([0, 1, 3, 7]), size=4)
    model.parameters[:] = np.random.default_rng(0).normal(0, 0.7, len(model.parameters))
    return model


def test_next_token_probabilities_sum_to_one(random_model):
    sequences = to_ragged([[3, 5], *([3, 5, token] for token in range(7))])
    prefix_score, *extended_scores = random_model.log_likelihoods(sequences)
    assert np.exp(np.array(extended_scores) - prefix_score).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_score_is_independent_of_window_size_and_batching(random_model, monkeypatch):
    rng = random.Random(1)
    sequences = [
        [*rng.choices(range(1, 7), k=length), END] for length in (0, 1, 5, 300, 300, 41)
    ]
    unbatched_scores = [
        random_model.log_likelihoods(to_ragged([seq]))[0] for seq in sequences
    ]
    monkeypatch.setattr(gru, "_TOKENS_PER_WINDOW", 7)
    assert random_model.log_likelihoods(to_ragged(sequences)) == pytest.approx(
        unbatched_scores, rel=1e-5
    )


def test_backpropagation_matches_finite_differences(random_model):
    sequences = to_ragged([[3, 1, 6, 2, END], [4, END], [5, END]])
    targets = np.array([[3, 1, 6, 2, END], [4, END, 5, END, -1]]).T
    inputs = np.vstack([[END, END], targets[:-1]])
    gradient, _ = random_model.gradient(inputs, targets, np.zeros((4, 2), np.float32))

    def loss(parameters: np.ndarray) -> float:
        return (
            -random_model.with_parameters(parameters).log_likelihoods(sequences).sum()
            / 9
        )

    steps = 0.01 * np.eye(len(gradient), dtype=np.float32)
    base_params = random_model.parameters
    numerical_gradient = [
        (loss(base_params + step) - loss(base_params - step)) / 0.02 for step in steps
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=2e-4)


def test_training_learns_long_range_dependency():
    rng = random.Random(2)
    sequences = [[key, 3, 3, 3, 3, key, END] for key in rng.choices([1, 2], k=3000)]
    untrained_model = Gru.from_unigrams(np.full(4, 0.25), size=8, n_classes=2)
    trainer = Trainer(untrained_model, window=16, rate=0.03)
    for _ in range(3):
        trainer.learn(to_ragged(sequences).values)
    match_score, mismatch_score = trainer.model.log_likelihoods(
        to_ragged([[1, 3, 3, 3, 3, n] for n in (1, 2)])
    )
    assert match_score - mismatch_score > math.log(20)


def test_counts_and_baseline_are_exact_and_untrained_model_matches_baseline(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(40, n, vocabulary=900).title()) for n in range(60)),
    ]

    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    tokenized_rows = [(doc_id, [*split_words(text), None]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_rows
        if not is_held_out(doc_id)
        for token in tokens
    )

    def expected_row(doc_id: int | None, tokens: list) -> tuple:
        base_score = sum(
            math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1))
            for t in tokens
        )
        n_known = sum(token in counts for token in tokens)
        return (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            n_known,
            counts.total(),
            base_score,
            base_score,
        )

    settings = ModelSettings(
        network_words=50, broadcast_words=300, phases=1, learning_rate=0
    )
    scored_rows = score_documents(
        make_documents_df(spark, rows), in_fold(7, 2), settings
    ).collect()
    expected_rows = sorted((expected_row(*row) for row in tokenized_rows), key=repr)
    for row, expected in zip(
        sorted(map(tuple, scored_rows), key=repr), expected_rows, strict=True
    ):
        assert row[:5] == expected[:5]
        assert row[5] == pytest.approx(expected[5], rel=1e-10)
        assert row[6] == pytest.approx(expected[6], rel=1e-5)


def reference_forward_pass(model: Gru, tokens: list[int]) -> float:
    """Compute the log10 probability of a sequence, one token at a time."""
    state = np.zeros(model.size)
    log_prob = 0.0
    class_starts = model.class_starts
    for previous, token in zip([END, *tokens], tokens):
        input_proj = np.split(
            model.from_input @ model.embeddings[previous] + model.gate_bias[:, 0], 3
        )
        hidden_proj = np.split(model.from_state @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[n] - hidden_proj[n])) for n in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = class_starts.searchsorted(token, "right") - 1
        class_scores = np.exp(model.class_weights @ state + model.class_bias[:, 0])
        token_scores = np.exp(model.token_weights @ state + model.token_bias[:, 0])
        prob_in_class = (
            token_scores[token]
            / token_scores[class_starts[class_id] : class_starts[class_id + 1]].sum()
        )
        log_prob += math.log10(
            class_scores[class_id] / class_scores.sum() * prob_in_class
        )
    return log_prob


def test_scores_match_reference_forward_pass_regardless_of_partitioning(
    spark, monkeypatch
):
    models, original_train = [], language_model._train
    monkeypatch.setattr(
        language_model,
        "_train",
        lambda *args: models.append(original_train(*args)) or models[-1],
    )
    rows = [
        (n, f"{generate_text(n % 60, n, vocabulary=30)} {'z' * 65} {'z' * 65}")
        for n in range(400)
    ]
    settings = ModelSettings(network_words=20, phases=2, shard_tokens=3000)
    scores = []
    for n_partitions in (1, 32):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        session.conf.set(
            "spark.sql.execution.arrow.maxRecordsPerBatch", 1000 // n_partitions
        )
        docs_df = make_documents_df(session, rows).repartition(n_partitions)
        scored_df = score_documents(docs_df, lit(False), settings)
        scores.append(dict(scored_df.select("doc_id", "score").collect()))
    assert (models[0].parameters == models[1].parameters).all()

    counts = Counter(word for _, text in rows for word in text.split())
    vocabulary = sorted(counts, key=lambda word: (-counts[word], word))[:20]
    rare_mass = sum(counts[word] + 1 for word in counts if word not in vocabulary) + 1
    assert "z" * 65 in vocabulary

    def expected_score(words: list[str]) -> float:
        tokens = [
            vocabulary.index(word) + 2 if word in vocabulary else 1 for word in words
        ]
        rare_probs = [
            (counts[word] + 1) / rare_mass for word in words if word not in vocabulary
        ]
        return reference_forward_pass(models[0], [*tokens, END]) + sum(
            map(math.log10, rare_probs)
        )

    assert (
        scores
        == [
            pytest.approx(
                {n: expected_score(text.split()) for n, text in rows}, rel=1e-5
            )
        ]
        * 2
    )


def test_empty_training_set_leaves_all_tokens_unknown(spark):
    scored_df = score_documents(
        make_documents_df(spark, [(1, "a b"), (2, None)]), held_out=lit(True)
    )
    assert set(to_multiset(scored_df)) == {
        (1, True, 3, 0, 0, 0.0, 0.0),
        (2, True, 1, 0, 0, 0.0, 0.0),
    }


def test_model_beats_unigram_baseline_on_held_out_documents(spark, small_dir):
    rows = reports.language_model_scores(spark, small_dir).filter("held_out").collect()
    assert sum(row.score > row.base_score for row in rows) > 0.9 * len(rows) > 100


def test_merged_partial_means_equal_weighted_mean_of_all_replicas(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    replicas_df = session.range(1, 2001).selectExpr(
        "explode(array(0L, 2L)) AS first",
        "id AS n_tokens",
        "array(float(id), 7F) AS values",
    )
    means = average_model_replicas(replicas_df).sort("first").collect()
    expected = [(offset, 2_001_000, pytest.approx([4001 / 3, 7])) for offset in (0, 2)]
    assert list(map(tuple, means)) == expected
