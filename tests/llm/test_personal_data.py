"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from cohortkeep.llm import personal_data, reports
from cohortkeep.llm.personal_labelers import (
    GIVEN_NAMES,
    LABELERS,
    SURNAMES,
    Labeler,
    gazetteer_predicate,
)
from cohortkeep.llm.weak_labels import fit_label_model, fit_logistic
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    sha256,
    with_conflicting_columns,
    write_corpus,
)
from tests.results import to_multiset, get_physical_plan, expected_multiset


def passes_luhn(digits: str) -> bool:
    doubled = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19 and sum(sum(divmod(n, 10)) for n in doubled) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: passes_luhn(re.sub("[ -]", "", value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def reference_pii_report(doc_id: int | None, text: str | None) -> tuple:
    spans_by_kind = {
        kind: [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text)
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    }
    return (
        doc_id,
        *map(len, spans_by_kind.values()),
        sha256(",".join(sum(spans_by_kind.values(), []))),
    )


def test_rule_based_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        "a.b@c.example",
        "@",
        "_",
        ".",
        " ",
        "-",
        "😀",
        "\n",
        "1.2.3.4",
        "0255",
        "256",
        "+1",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 555-0100",
        "(",
        "7",
        "x",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(14)))) for n in range(400)
    ]
    rows.append((400, "é a@b.example " * 3000))
    pathological_rows = [
        (401, "1" * 200_000),
        (402, "1 " * 100_000),
        (403, "a." * 100_000 + " @"),
    ]
    result = reports.personal_data(
        spark, write_corpus(tmp_path, [*rows, *pathological_rows, *EDGE_CASE_ROWS])
    )
    expected = [
        *rows,
        *((doc_id, "") for doc_id, _ in [*pathological_rows, *EDGE_CASE_ROWS]),
    ]
    assert to_multiset(result.drop("spans")) == Counter(
        reference_pii_report(*row) for row in expected
    )
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result))


def test_classifier_redacts_pii_and_ignores_hard_negatives(spark):
    redactions = {
        "Dear Maria Garcia, hello": "Dear <NAME>, hello",
        "signed by John Quillfeather": "signed by <NAME>",
        "call (555) 555-0100 now": "call <NUMBER> now",
        "SSN: 123-45-6789": "SSN: <NUMBER>",
        "she lives at 12 Elm Street": "she lives at <ADDRESS>",
        "IBAN DE00 1234 5678 9012 3456 78.": "IBAN <IBAN>.",
        "write to jo [at] example [dot] org": "write to <MASKED_EMAIL>",
        "é phone +1 (555) 555-0100, jo@example.org": "é phone <PHONE>, <EMAIL>",
    }
    hard_negatives = [
        "the Apache License",
        "from 1914-1918",
        "order 5550100123",
        "a Quiet Morning",
    ]
    docs_df = make_documents_df(
        spark, [*enumerate([*redactions, *hard_negatives] * 20), *EDGE_CASE_ROWS]
    )
    classifier = personal_data.train_span_classifier(docs_df)
    expected = [
        *enumerate([*redactions.values(), *hard_negatives] * 20),
        *EDGE_CASE_ROWS,
    ]
    redacted_df = personal_data.redact_personal_data(docs_df, classifier)
    assert to_multiset(redacted_df) == expected_multiset(
        *with_conflicting_columns(expected)
    )


def test_empty_training_set_falls_back_to_labelers_including_dataframe_gazetteer(spark):
    redactions = {
        "SSN: 123-45-6789": "SSN: <NUMBER>",
        "IBAN DE00 1234 5678 9012 3456 78.": "IBAN <IBAN>.",
        "Dear Maria Garcia, Mr Smith, Dr. McDonald": "Dear <NAME>, Mr <NAME>, Dr. <NAME>",
        "Yesterday John Smith met Priya Raman.": "Yesterday <NAME> met <NAME>.",
        "Hauptstraße 5; 12 rue de la Paix; Calle Mayor 5": "<ADDRESS>; <ADDRESS>; <ADDRESS>",
        "see Chapter 5 on Quiet Mornings": "see Chapter 5 on Quiet Mornings",
    }
    staff_labeler = Labeler(
        "staff",
        True,
        ("name",),
        gazetteer_predicate(spark.sql("SELECT 'Raman' AS word")),
    )
    classifier = personal_data.train_span_classifier(
        make_documents_df(spark, []), [*LABELERS, staff_labeler]
    )
    docs_df = make_documents_df(spark, [*enumerate(redactions)])
    redacted_df = personal_data.redact_personal_data(docs_df, classifier)
    assert to_multiset(redacted_df, "text") == expected_multiset(
        *((text,) for text in redactions.values())
    )


def generate_labeled_pii_texts(
    count: int, seed: int, known_share: float
) -> tuple[list, set]:
    """Generate texts that each contain a name, an address or a hard negative.

    Return the rows and the ground-truth name and address spans. No value is preceded by a cue
    word, and ``known_share`` is the probability of using a gazetteer word where one applies.
    """
    rng = random.Random(seed)

    def make_word(gazetteer: list[str] = ()) -> str:
        synthetic_word = "".join(
            rng.choice("bfgkmptvz") + rng.choice("aeiou") for _ in "abc"
        )
        use_gazetteer = gazetteer and rng.random() < known_share
        return (rng.choice(gazetteer) if use_gazetteer else synthetic_word).title()

    def make_address() -> str:
        house_number = rng.randrange(1, 200)
        german_address = (
            f"{make_word()}{make_word(['straße', 'weg']).lower()} {house_number}"
        )
        return rng.choice(
            [
                german_address,
                f"{house_number} {make_word()} {make_word(['street', 'road'])}",
            ]
        )

    templates = [
        (
            "name",
            "we spoke with|was married to|a letter by",
            lambda: make_word(GIVEN_NAMES),
        ),
        (
            "name",
            "we spoke with|my old friend",
            lambda: f"{make_word(GIVEN_NAMES)} {make_word(SURNAMES)}",
        ),
        ("address", "her flat at|please deliver to|er wohnt jetzt", make_address),
        (
            None,
            "shares of|we all toured",
            lambda: f"{make_word()} {make_word(['bank', 'museum'])}",
        ),
        (
            None,
            "as shown under|it runs on",
            lambda: f"{make_word(['figure', 'version'])} 12",
        ),
    ]
    rows, true_spans = [], set()
    for doc_id in range(count):
        kind, contexts, make_value = rng.choice(templates)
        prefix = f"{generate_text(6, doc_id)} {rng.choice(contexts.split('|'))} "
        value = make_value()
        rows.append((doc_id, f"{prefix}{value} {generate_text(4, -doc_id)}"))
        true_spans |= (
            {(doc_id, kind, len(prefix), len(prefix + value))} if kind else set()
        )
    return rows, true_spans


def test_detects_held_out_names_and_addresses_missing_from_gazetteers(spark):
    train_rows, _ = generate_labeled_pii_texts(2000, seed=1, known_share=0.4)
    classifier = personal_data.train_span_classifier(
        make_documents_df(spark, train_rows)
    )
    held_out_rows, true_spans = generate_labeled_pii_texts(500, seed=2, known_share=0)
    result = personal_data.find_personal_data(
        make_documents_df(spark, held_out_rows), classifier
    ).collect()
    for kind in ("name", "address"):
        predicted = {
            (row.doc_id, *span)
            for row in result
            for span in row.spans
            if span.kind == kind
        }
        expected = {span for span in true_spans if span[1] == kind}
        assert len(predicted & expected) >= 0.9 * max(
            len(predicted), len(expected)
        ), kind


def test_label_model_recovers_reliabilities_and_labels_without_ground_truth():
    rng = np.random.default_rng(6)
    votes_positive = np.array([True, True, True, False, False])
    correct_rates, error_rates = np.array(
        [[0.8, 0.6, 0.3, 0.7, 0.5], [0.02, 0.1, 0.28, 0.05, 0.1]]
    )
    true_labels = rng.random(50_000) < 0.3
    vote_rates = np.where(
        true_labels[:, None] == votes_positive, correct_rates, error_rates
    )
    votes = (rng.random(vote_rates.shape) < vote_rates).astype(float)
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    model = fit_label_model(
        patterns, votes_positive, np.zeros(len(patterns), int), counts
    )
    assert model.reliabilities == pytest.approx(
        correct_rates / (correct_rates + error_rates), abs=0.02
    )
    features = np.column_stack([votes, np.ones(len(votes))])
    weights = fit_logistic(
        np.argwhere(features), model.positive[pattern_indices], np.ones(len(votes)), 6
    )
    assert ((features @ weights > 0) == true_labels).mean() > 0.93
