"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick on deobfuscated text.

A text's rate is the sum of the weights of its matched terms, divided by the square root of its
length. Matches inside an exception phrase are ignored. The score, ``1 - exp(-rate)``, is the
probability that at least one of the terms was used offensively.

The lexicon can be supplied by the caller or learned from labelled texts in any language.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    inline,
    monotonically_increasing_id,
    octet_length,
)

from cohortkeep.llm.corpus import select_id_and_text, stage
from cohortkeep.llm.folding import TermMatcher
from cohortkeep.llm.lexicon_fit import fit_weights
from cohortkeep.llm.ragged import distinct_pairs
from cohortkeep.llm.tasks import (
    Batches,
    apply_text_udf,
    map_batches,
    split_batches,
    to_struct_array,
)
from cohortkeep.llm.words import split_words
from cohortkeep.operators.membership import bloom_might_contain
from cohortkeep.operators.relational import skew_join

THRESHOLD = 0.7

# Benign phrases containing words that are insults on their own.
DEFAULT_EXCEPTIONS = (
    "class clown",
    "dumb luck",
    "fool proof",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "trash bag",
    "trash can",
)

# A term's weight is the rate of one occurrence in a text of _USUAL_WORDS words.
# For normalization, text length is clamped to a minimum of _LEAST_WORDS.
_USUAL_WORDS, _LEAST_WORDS = 200, 50
# Broadcast up to this many labels (about 64 MB). Larger label tables require shuffling the texts.
_MAX_BROADCAST_LABELS = 1_000_000
# Maximum lexicon text size (about a million terms). The automaton needs about 50x as much memory.
MAX_LEXICON_BYTES = 8 << 20


@dataclass(frozen=True)
class Lexicon:
    """Words or phrases with non-negative weights, plus exception phrases that suppress matches.

    A term ending in ``*`` is a stem and matches any suffix. A word that matches several terms gets
    the sum of their weights.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = DEFAULT_EXCEPTIONS


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` (0 to 1) and matched, normalized ``terms``.

    Only the text is scored, without truncation. Null and empty texts score 0, and duplicate rows
    are preserved. Extra columns are ignored regardless of their names, and empty input produces
    empty output.
    """
    toxicity_col = _toxicity_column(docs.sparkSession, lexicon).alias("verdict")
    return (
        select_id_and_text(docs)
        .select("doc_id", toxicity_col)
        .select("doc_id", "verdict.*")
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below the threshold, including null texts, with all their columns."""
    return docs.filter(_toxicity_column(docs.sparkSession, lexicon).score < threshold)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Iterable[str] = DEFAULT_EXCEPTIONS,
    *,
    max_examples: int = 20_000,
) -> Lexicon:
    """Learn terms and weights from the documents that have a ``toxic`` label (1 or 0) in ``labels``.

    Words outside the exception phrases are counted across all labelled texts, and those that occur
    mostly in toxic texts become candidates. Their weights are fitted jointly, so a word that merely
    co-occurs with insults gets zero weight. Null IDs and labels are ignored, and conflicting labels
    resolve to 1. If there are no toxic examples, the lexicon is empty.

    All labelled texts are used in the fit, deduplicated by text and label. Every candidate is
    fitted, and all terms with a positive weight are included in the lexicon.

    Args:
        max_examples: Maximum number of toxic texts to fit in a single batch. Larger inputs are
            fitted using joins, which produces the same weights.

    Raises:
        ValueError: If the terms with a positive weight exceed ``MAX_LEXICON_BYTES``.
    """
    exceptions = tuple(exceptions)
    is_toxic = (F.max(col("toxic").cast("int")) > 0).alias("toxic")
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    doc_labels = stage(labels.filter("toxic IS NOT NULL").groupBy(doc_id).agg(is_toxic))
    if doc_labels.count() <= _MAX_BROADCAST_LABELS:
        doc_labels = broadcast(doc_labels)
    grouped = (
        select_id_and_text(docs).join(doc_labels, "doc_id").groupBy("text", "toxic")
    )
    distinct_texts = grouped.agg(F.count("*").alias("n_rows"))
    labelled = stage(
        distinct_texts.withColumn("text_id", monotonically_increasing_id())
    )
    matcher = TermMatcher((), exceptions)
    candidates = stage(_find_candidate_terms(labelled, matcher))
    fitted = fit_weights(
        stage(_toxic_term_weights(labelled, candidates, matcher)),
        candidates,
        max_examples,
    )
    rounded = candidates.join(fitted, "term_id").selectExpr(
        "term", "round(weight, 3) AS weight"
    )
    weighted_terms = stage(rounded.filter("weight > 0"))
    _validate_lexicon_size(
        weighted_terms.agg(F.sum(octet_length("term"))).first()[0] or 0
    )
    return Lexicon(dict(sorted(weighted_terms.collect())), exceptions)


def _validate_lexicon_size(n_bytes: int) -> None:
    if n_bytes > MAX_LEXICON_BYTES:
        raise ValueError(
            f"A lexicon of {n_bytes:,} bytes is too large for every task to hold."
        )


def _length_normalization_factor(n_words: np.ndarray | int) -> np.ndarray:
    return np.sqrt(_USUAL_WORDS / np.maximum(n_words, _LEAST_WORDS))


def _term_weights(n_words: int, matches: list) -> list[tuple]:
    """Return each distinct term in a text with its length-normalized frequency."""
    scale = float(_length_normalization_factor(n_words)) if matches else 0.0
    return [(term, count * scale) for term, count in Counter(matches).items()]


def _toxicity_column(spark: SparkSession, lexicon: Lexicon) -> Column:
    if any(weight < 0 for weight in lexicon.weights.values()):
        raise ValueError(
            "Weights must not be negative. Excuse a term with an exception phrase."
        )
    _validate_lexicon_size(
        sum(len(text.encode()) for text in (*lexicon.weights, *lexicon.exceptions))
    )
    matcher = TermMatcher(lexicon.weights, lexicon.exceptions)
    shared = spark.sparkContext.broadcast((matcher, list(lexicon.weights.values())))
    return apply_text_udf(
        spark, partial(_score_texts, shared), "score double, terms array<string>"
    )


def _score_texts(
    shared: Broadcast[tuple[TermMatcher, list[float]]], texts: pa.Array
) -> pa.Array:
    matcher, weights = shared.value
    term_freqs = [_term_weights(*matcher.mentions(text)) for text in texts.to_pylist()]
    rates = [
        sum(weights[term_id] * freq for term_id, freq in freqs) for freqs in term_freqs
    ]
    terms = [[matcher.terms[term_id] for term_id, _ in freqs] for freqs in term_freqs]
    return to_struct_array(
        score=pa.array([1 - math.exp(-rate) for rate in rates], pa.float64()),
        terms=pa.array(terms, pa.list_(pa.string())),
    )


def _toxic_term_weights(
    labelled: DataFrame, candidates: DataFrame, matcher: TermMatcher
) -> DataFrame:
    """Return the length-normalized frequency (``dose``) of each candidate term per toxic text."""

    def compute_term_freqs(texts: pa.Array) -> pa.Array:
        extracted = map(matcher.possible_terms, texts.to_pylist())
        term_freqs = [
            _term_weights(n_words, terms.encode().split())
            for n_words, terms in extracted
        ]
        return pa.array(
            term_freqs, pa.list_(pa.struct({"term": pa.string(), "dose": pa.float64()}))
        )

    freqs_col = apply_text_udf(
        labelled.sparkSession,
        compute_term_freqs,
        "array<struct<term: string, dose: double>>",
    )
    terms = labelled.filter("toxic").select("text_id", freqs_col.alias("found"))
    might_be_candidate = bloom_might_contain(candidates.select("term"))
    terms = terms.select("text_id", inline("found")).filter(might_be_candidate)
    return skew_join(terms, candidates, ["term"], "inner").select(
        "text_id", "term_id", "dose"
    )


def _find_candidate_terms(labelled: DataFrame, matcher: TermMatcher) -> DataFrame:
    """Find terms with at least two toxic labels and at least as many toxic texts as clean ones."""
    schema = "term string, n_labels bigint, n_toxic bigint, n_clean bigint, clean_dose double"
    sums = [
        F.sum(name).alias(name)
        for name in ("n_labels", "n_toxic", "n_clean", "clean_dose")
    ]
    return (
        map_batches(labelled, partial(_count_terms, matcher=matcher), schema)
        .groupBy("term")
        .agg(*sums)
        .filter("n_labels >= 2 AND n_toxic >= n_clean")
        .select("term", monotonically_increasing_id().alias("term_id"), "clean_dose")
    )


def _count_terms(batches: Batches, matcher: TermMatcher) -> Batches:
    for batch in split_batches(batches):
        n_words, texts = zip(
            *map(matcher.possible_terms, batch["text"].to_pylist()), strict=True
        )
        words = split_words(pa.array(texts, pa.string()))
        codes = words.codes
        vocab_size = len(words.vocabulary)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        n_toxic_labels = is_toxic * batch["n_rows"].to_numpy()
        word_rows = np.repeat(np.arange(len(batch)), codes.lengths)
        term_rows, terms = distinct_pairs(word_rows, codes.values)
        clean_freqs = np.where(
            is_toxic, 0.0, _length_normalization_factor(np.array(n_words))
        )[word_rows]
        yield pa.record_batch(
            {
                "term": words.vocabulary.cast(pa.string()),
                "n_labels": np.bincount(
                    terms, n_toxic_labels[term_rows], vocab_size
                ).astype(np.int64),
                "n_toxic": np.bincount(
                    terms[is_toxic[term_rows]], minlength=vocab_size
                ),
                "n_clean": np.bincount(
                    terms[~is_toxic[term_rows]], minlength=vocab_size
                ),
                "clean_dose": np.bincount(codes.values, clean_freqs, vocab_size).astype(
                    float
                ),
            }
        )
