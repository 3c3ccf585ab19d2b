"""Detect personal data (PII) with weak supervision, using only built-in Spark expressions.

Detectors generate candidate spans. Email addresses, IP addresses, card numbers and phone numbers
that pass validation are accepted outright and marked ``sure``. Regex, gazetteer and context
labelers vote on all candidates. Spark counts the vote patterns across the corpus, and
expectation-maximisation estimates each labeler's reliability.

The weighted votes are soft labels for a logistic classifier that does not use them as features. It
has two independently trained views of a span: hashed spelling features, and hashed features of the
preceding words. This lets it detect a name missing from the gazetteers when it appears in the same
context as known names. Vote weights and feature weights are embedded as literals in the expression
that classifies the remaining spans.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    concat,
    explode,
    flatten,
    format_string,
    get,
    lit,
    lower,
    pmod,
    regexp_replace,
    right,
    rtrim,
    size,
    split,
    struct,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
)

from cohortkeep.functions.columns import prevent_inlining, let
from cohortkeep.llm import spans
from cohortkeep.llm.corpus import (
    select_id_and_text,
    stage,
    unique_column_name,
    text_or_empty,
    update_text,
)
from cohortkeep.llm.personal_labelers import (
    BASE_DETECTORS,
    DETECTORS,
    LABELERS,
    Detector,
    Labeler,
    extract_words,
)
from cohortkeep.llm.weak_labels import fit_label_model, fit_logistic, sigmoid

BASE_KINDS = tuple(detector.kind for detector in BASE_DETECTORS)
KINDS = tuple(detector.kind for detector in DETECTORS)

# Prior log-odds, assuming one in ten candidates is PII.
_PRIOR_LOG_ODDS = math.log(1 / 9)
# Labelers have low recall, so candidates without votes are down-weighted as negative examples.
_ABSTAIN_WEIGHT = 0.15
_BUCKETS_PER_VIEW = 1 << 13


@dataclass(frozen=True)
class SpanClassifier:
    """A trained PII classifier: labelers, their estimated reliabilities and hashed feature weights."""

    labelers: Sequence[Labeler]
    reliabilities: Mapping[str, float]
    weights: Sequence[float]

    def accepts(self, span: Column) -> Column:
        """Return whether a candidate span is more likely than not to be PII.

        Features not seen in training have zero weight, so the decision falls back to the votes.
        """
        vote_log_odds = _compute_vote_log_odds(self.labelers, self.reliabilities)
        votes = (
            _labeler_fires(lf, span).cast("int") * vote_log_odds[lf.name]
            for lf in self.labelers
        )
        weights = split(lit(",".join(map(str, self.weights))), ",").cast(
            "array<double>"
        )
        buckets = flatten(_hash_feature_views(span))
        feature_score = aggregate(
            buckets, lit(_PRIOR_LOG_ODDS), lambda acc, i: acc + get(weights, i)
        )
        return sum(votes, feature_score) > 0


def train_span_classifier(
    docs: DataFrame, labelers: Sequence[Labeler] = LABELERS, max_examples: int = 100_000
) -> SpanClassifier:
    """Train a classifier on the candidate spans in all documents.

    If there are no candidates, the classifier relies on the labelers alone.

    Args:
        max_examples: Maximum number of distinct, weakly labelled candidates used to fit the feature
            weights, sampled by hash. Reliabilities are always estimated from all candidates.
    """
    span = col("span")
    votes = array_compact(
        array(*(when(_labeler_fires(lf, span), lf.name) for lf in labelers))
    )
    is_example = ~span.kind.isin(*BASE_KINDS)
    candidates = stage(
        docs.select(explode(_find_candidates(text_or_empty())).alias("span"))
        .groupBy(
            "span.kind",
            votes.alias("votes"),
            when(is_example, _hash_feature_views(span)).alias("views"),
        )
        .count()
    )
    reliabilities = _estimate_reliabilities(candidates, labelers)
    examples = candidates.filter("views IS NOT NULL").drop("count")
    row_hash = xxhash64(*examples.columns)
    downsampled = examples.filter(
        row_hash % (examples.count() // (2 * max_examples) + 1) == 0
    )
    sample = downsampled.orderBy(row_hash).limit(max_examples).collect()
    weights = _fit_views(sample, _compute_vote_log_odds(labelers, reliabilities))
    return SpanClassifier(labelers, reliabilities, weights.round(3).tolist())


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by ``kind`` (as in ``KINDS``) and ``start``.

    Validated spans of different kinds may overlap each other, but no other span overlaps them. Null
    or empty text yields no spans. Rows are processed independently, regardless of ``doc_id`` or
    text length. Extra columns are ignored regardless of name, and empty input yields empty output.
    """
    return select_id_and_text(docs).select(
        "doc_id", _detect_spans(classifier).alias("spans")
    )


def redact_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``<EMAIL>``. Nulls are preserved."""
    spans_col = unique_column_name(docs, "spans")
    redacted = spans.replace(
        col("text"),
        col(spans_col),
        lambda span: format_string("<%s>", upper(span.kind)),
    )
    annotated = docs.withColumn(spans_col, _detect_spans(classifier))
    return update_text(annotated, redacted, size(spans_col) > 0).drop(spans_col)


def _detect_spans(classifier: SpanClassifier) -> Column:
    def is_pii(span: Column) -> Column:
        return when(span.kind.isin(*BASE_KINDS), span.sure).otherwise(
            classifier.accepts(span)
        )

    def drop_names_overlapping_addresses(detected: Column) -> Column:
        def filter_by_kind(kinds: Sequence[str]) -> Column:
            return F.filter(detected, lambda span: span.kind.isin(*kinds))

        name_index = KINDS.index("name")
        names = spans.drop_overlapping(
            filter_by_kind(["name"]), filter_by_kind(["address"])
        )
        return concat(
            filter_by_kind(KINDS[:name_index]),
            names,
            filter_by_kind(KINDS[name_index + 1 :]),
        )

    detected = let(
        F.filter(_find_candidates(text_or_empty()), is_pii),
        drop_names_overlapping_addresses,
    )
    return prevent_inlining(
        transform(detected, lambda s: s.dropFields("value", "before", "sure"))
    )


def _find_candidates(text: Column) -> Column:
    """Return base detector matches, followed by other matches that do not overlap a validated span."""
    hints = list(dict.fromkeys(detector.hint for detector in DETECTORS))

    def run_detector(detector: Detector, hint_flags: Column) -> Column:
        def to_candidate(span: Column) -> Column:
            is_valid = detector.check(span.value) if detector.check else lit(False)
            fields = [
                span[name].alias(name) for name in ("start", "end", "value", "before")
            ]
            return struct(
                lit(detector.kind).alias("kind"), *fields, is_valid.alias("sure")
            )

        matches = transform(
            spans.find_match_spans(text, detector.pattern), to_candidate
        )
        return when(hint_flags[hints.index(detector.hint)], matches).otherwise(array())

    def resolve_overlaps(candidates: Column) -> Column:
        base = F.filter(candidates, lambda span: span.kind.isin(*BASE_KINDS))
        others = F.filter(candidates, lambda span: ~span.kind.isin(*BASE_KINDS))
        return concat(
            base,
            spans.drop_overlapping(
                others, F.filter(candidates, lambda span: span.sure)
            ),
        )

    candidates = let(
        array(*(text.rlike(hint) for hint in hints)),
        lambda hint_flags: concat(
            *(run_detector(detector, hint_flags) for detector in DETECTORS)
        ),
    )
    return let(candidates, resolve_overlaps)


def _labeler_fires(labeler: Labeler, span: Column) -> Column:
    return (span.kind.isin(*labeler.kinds) & labeler.test(span)).eqNullSafe(True)


def _hash_feature_views(span: Column) -> Column:
    """Return two arrays of hash buckets for a candidate: spelling features and context features."""

    def hash_features(view: int, features: Column) -> Column:
        buckets = transform(
            features, lambda f: pmod(F.hash(span.kind, f), _BUCKETS_PER_VIEW)
        )
        return transform(buckets, lambda bucket: bucket + view * _BUCKETS_PER_VIEW)

    def context_ngram(n: int) -> Column:
        normalized = regexp_replace(lower(span.before), r"[\s0-9]+", " ")
        return concat(lit(f"{n}:"), substring_index(rtrim(normalized), " ", -n))

    words = extract_words(span.value)
    suffixes = transform(words, lambda word: concat(lit("-"), right(word, lit(4))))
    digit_shape = when(
        span.value.rlike(r"\A\P{L}*\z"), regexp_replace(span.value, "[0-9]", "0")
    )
    spelling = concat(words, suffixes, array_compact(array(digit_shape)))
    return array(
        hash_features(0, spelling),
        hash_features(1, array(*map(context_ngram, (1, 2, 3)))),
    )


def _estimate_reliabilities(
    candidates: DataFrame, labelers: Sequence[Labeler]
) -> dict[str, float]:
    """Fit the label model, collecting only one row per vote pattern to the driver."""
    patterns = sorted(candidates.groupBy("kind", "votes").sum("count").collect())
    votes = [
        [
            labeler.name in names if kind in labeler.kinds else np.nan
            for labeler in labelers
        ]
        for kind, names, _ in patterns
    ]
    model = fit_label_model(
        np.array(votes, float).reshape(len(patterns), len(labelers)),
        np.array([labeler.personal for labeler in labelers]),
        np.array([KINDS.index(kind) for kind, _, _ in patterns], int),
        np.array([count for _, _, count in patterns], float),
    )
    return dict(
        zip((labeler.name for labeler in labelers), model.reliabilities.tolist())
    )


def _compute_vote_log_odds(
    labelers: Sequence[Labeler], reliabilities: Mapping[str, float]
) -> dict[str, float]:
    """Return each labeler's contribution to the log-odds that a candidate is PII."""
    odds = {
        name: reliability / (1 - reliability)
        for name, reliability in reliabilities.items()
    }
    return {
        lf.name: math.log(odds[lf.name]) * (1 if lf.personal else -1) for lf in labelers
    }


def _fit_views(sample: list, vote_log_odds: Mapping[str, float]) -> np.ndarray:
    """Fit one logistic regression per feature view on the soft labels derived from the votes."""
    has_votes = np.array([bool(row.votes) for row in sample], bool)
    targets = has_votes * sigmoid(
        np.array([sum(map(vote_log_odds.get, row.votes)) for row in sample])
    )
    sample_weights = np.where(has_votes, 1, _ABSTAIN_WEIGHT)
    weights = np.zeros(2 * _BUCKETS_PER_VIEW)
    for view in range(2):
        pairs = [
            (i, bucket) for i, row in enumerate(sample) for bucket in row.views[view]
        ]
        pairs = np.array(pairs, int).reshape(-1, 2)
        weights += fit_logistic(
            pairs, targets, sample_weights, len(weights), _PRIOR_LOG_ODDS
        )
    return weights
