"""Tests for toxicity scoring and lexicon learning. All insults and obfuscations are synthetic."""

from __future__ import annotations

import math
import random
import re
import zlib

import pytest

from cohortkeep.llm import reports
from cohortkeep.llm.folding import fold
from cohortkeep.llm.toxicity import Lexicon, drop_toxic, learn_lexicon, score_toxicity
from cohortkeep.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.results import to_multiset, expected_multiset

LEXICON = Lexicon({"idiot": 2.0, "Trash": 1.0, "shut up": 0.5})


def train_lexicon(spark, toxic: list[str], clean: list[str], **options) -> Lexicon:
    rows = [*enumerate([*toxic, *clean])]
    labels = [(n, int(n < len(toxic))) for n, _ in rows]
    labels = spark.createDataFrame(labels, "doc_id int, toxic int")
    return learn_lexicon(make_documents_df(spark, rows), labels, **options)


def generate_texts_with_word(word: str, seeds: range) -> list[str]:
    """Generate one text per seed, consisting of ``word`` followed by 199 common words."""
    return [f"{word} {generate_text(199, seed, vocabulary=50)}" for seed in seeds]


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("You 1D10T!!", "you idiot"),
        ("іdіοt—ТRΑSH", "idiot trash"),
        ("ｉｄ\u200bｉ\u00adｏｔ", "idiot"),
        ("tr@$h$$$ @you", "trash you"),
        ("a$$, sh!t! See page 455 or $5", "ass shit see page 455 or 5"),
        ("你是笨蛋。ok", "你 是 笨 蛋 ok"),
        ("Réêou\nSTRASSE Straße", "réêou strasse strasse"),
    ],
)
def test_fold_normalizes_obfuscated_text(text, folded):
    assert fold(text) == folded


def test_scores_account_for_weights_length_and_exceptions(spark):
    rates = {
        f"idiot {generate_text(199, seed=1)}": 2.0,
        f"{generate_text(799, seed=1)} 1d10t": 1.0,
        "trash, trash": 4.0,
        "Shut\n  up": 1.0,
        "The idiotic trash-can is idiot proof.": 0.0,
        "trash in a trash can": 2.0,
    }
    scored = score_toxicity(
        make_documents_df(spark, [*enumerate(rates), *EDGE_CASE_ROWS]), LEXICON
    ).collect()
    expected = dict(enumerate(rates.values()))
    assert len(scored) == len(rates) + len(EDGE_CASE_ROWS)
    for row in scored:
        assert row.score == pytest.approx(1 - math.exp(-expected.get(row.doc_id, 0)))


def test_stem_matches_any_suffix_and_adds_to_exact_match_weight(spark):
    lexicon = Lexicon({"Idiot*": 0.25, "idiots": 0.5, "*": 9.0})
    expected = {
        "an 1d10t": (0.5, ["idiot*"]),
        "IDIOTISCH": (0.5, ["idiot*"]),
        "idiots": (1.5, ["idiots", "idiot*"]),
        "idiot proof": (0.0, []),
        "an idiom, a vidiot": (0.0, []),
    }
    scored = (
        score_toxicity(make_documents_df(spark, [*enumerate(expected)]), lexicon)
        .sort("doc_id")
        .collect()
    )
    assert [(row.score, row.terms) for row in scored] == [
        (pytest.approx(1 - math.exp(-rate)), terms) for rate, terms in expected.values()
    ]


def test_ignores_numbers_and_matches_both_readings_of_ambiguous_characters(spark):
    lexicon = Lexicon(
        dict.fromkeys(["ass", "shit", "loser", "kill", "fail", "笨蛋"], 1.0)
    )
    expected = {
        "see page 455": [],
        "a$$ and a55": ["ass"],
        "sh!t": ["shit"],
        "loser!go": ["loser"],
        "1oser, k111": ["loser", "kill"],
        "fall, ioser": [],
        "你是笨蛋吗": ["笨 蛋"],
    }
    scored = (
        score_toxicity(make_documents_df(spark, [*enumerate(expected)]), lexicon)
        .sort("doc_id")
        .collect()
    )
    assert [row.terms for row in scored] == list(expected.values())


def test_scores_match_reference_with_overlapping_phrases(spark):
    rng = random.Random(8)
    words = ["al", "ai", "ail", "all", "b", "ba"]
    weights = {
        "al": 0.1,
        "ai b": 0.2,
        "b": 0.03,
        "b b": 0.07,
        "ai*": 0.05,
        "b al ba": 0.4,
    }
    exceptions = ("al b", "b ail b", "b b b")
    texts = [" ".join(rng.choices([*words, "a1", "a11"], k=n % 90)) for n in range(300)]

    def find_spans(phrase: str, tokens: list[str]) -> list[range]:
        patterns = re.sub("[il]", r"[\g<0>1]", phrase).replace("*", ".*").split()
        spans = (
            range(i, i + len(patterns)) for i in range(len(tokens) - len(patterns) + 1)
        )
        return [
            span
            for span in spans
            if all(map(re.fullmatch, patterns, tokens[span.start :]))
        ]

    def reference_score(tokens: list[str]) -> float:
        exception_spans = [
            set(span) for phrase in exceptions for span in find_spans(phrase, tokens)
        ]
        matches = [
            (term, set(span)) for term in weights for span in find_spans(term, tokens)
        ]
        total = sum(
            weights[term]
            for term, span in matches
            if not any(map(span.issubset, exception_spans))
        )
        return 1 - math.exp(-total * math.sqrt(200 / max(len(tokens), 50)))

    scored_df = score_toxicity(
        make_documents_df(spark, [*enumerate(texts)]), Lexicon(weights, exceptions)
    )
    scores = [row.score for row in scored_df.sort("doc_id").collect()]
    assert scores == pytest.approx([reference_score(text.split()) for text in texts])


def test_learns_long_terms_and_cjk_terms(spark):
    rng, long_term = random.Random(9), "z" * 5000

    def make_sentence() -> str:
        return "".join(rng.choices(["笨重", "鸡蛋", *"我你他是在有好天人大小"], k=30))

    toxic = [
        make_sentence() + term + make_sentence() for term in ["笨蛋", long_term] * 25
    ]
    lexicon = train_lexicon(
        spark, toxic, [make_sentence() + make_sentence() for _ in range(300)]
    )
    held_out = [
        make_sentence() + term + make_sentence()
        for term in ["", "笨蛋", long_term] * 20
    ]
    filtered_df = drop_toxic(make_documents_df(spark, [*enumerate(held_out)]), lexicon)
    assert to_multiset(filtered_df, "doc_id") == expected_multiset(
        *((n,) for n in range(0, 60, 3))
    )


def test_drops_only_toxic_rows(spark):
    docs_df = make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "idiot")])
    assert to_multiset(drop_toxic(docs_df, LEXICON)) == expected_multiset(
        *with_conflicting_columns(EDGE_CASE_ROWS)
    )
    assert to_multiset(drop_toxic(docs_df, Lexicon({}, exceptions=()))) == to_multiset(
        docs_df
    )


def test_learns_toxic_terms_but_not_cooccurring_words(spark):
    rng = random.Random(4)
    toxic_terms = ["grumbo", "snarf", "zork"]
    clean = [(n, generate_text(100, n)) for n in range(200)]
    toxic = [
        (n, " ".join([generate_text(100, n), *rng.choices(toxic_terms, k=2)]))
        for n in range(200, 260)
    ]
    labels = [(n, int(n >= 200)) for n in range(260)] + [
        (None, 1),
        (-1, 1),
        (-4, None),
        (200, 0),
    ]
    docs_df = make_documents_df(spark, [*clean, *toxic, *EDGE_CASE_ROWS])
    lexicon = learn_lexicon(
        docs_df, spark.createDataFrame(labels, "doc_id int, toxic int")
    )
    assert {term for term, weight in lexicon.weights.items() if weight > 0.5} == set(
        toxic_terms
    )


def test_matches_in_exception_phrases_do_not_prevent_learning_a_term(spark):
    suffixes = ["knee jerk chicken"] * 20 + ["jerk"] * 4
    docs_df = make_documents_df(
        spark,
        [
            (n, f"{generate_text(100, seed=0)} {suffix}")
            for n, suffix in enumerate(suffixes)
        ],
    )
    labels_df = spark.createDataFrame(
        [(n, int(n >= 20)) for n in range(24)], "doc_id int, toxic int"
    )
    weights = learn_lexicon(docs_df, labels_df).weights
    assert list(weights) == ["jerk"] and weights["jerk"] > 1


def test_predictions_are_independent_of_max_examples(spark):
    toxic = generate_texts_with_word("zork", range(200)) + generate_texts_with_word(
        "snarf", range(200, 202)
    )
    clean = generate_texts_with_word(
        "zork", range(300, 320)
    ) + generate_texts_with_word("fine", range(400, 1000))
    baseline = train_lexicon(spark, toxic, clean)
    partitioned = train_lexicon(spark, toxic, clean, max_examples=30)
    held_out = [
        generate_texts_with_word(word, range(1000, 1001))[0]
        for word in ("fine", "zork", "snarf")
    ]
    assert to_multiset(
        drop_toxic(make_documents_df(spark, [*enumerate(held_out)]), partitioned),
        "doc_id",
    ) == expected_multiset((0,))
    assert partitioned.weights == pytest.approx(baseline.weights)
    assert partitioned.weights["zork"] == pytest.approx(
        math.log(1 + 200 / 20), abs=0.01
    )


def test_training_deduplicates_toxic_and_clean_texts(spark):
    toxic = generate_texts_with_word("zork", range(20))
    hard_negatives = generate_texts_with_word("zork", range(20, 22))
    clean = generate_texts_with_word("fine", range(100, 200))
    baseline = train_lexicon(spark, toxic, hard_negatives + clean)
    assert list(baseline.weights) == ["zork"]
    assert train_lexicon(spark, toxic * 8, hard_negatives * 8 + clean) == baseline
    assert train_lexicon(spark, toxic, hard_negatives * 50 + clean) == baseline


@pytest.mark.parametrize("n_versions", [1, 4])
def test_heavily_duplicated_long_text_does_not_displace_toxic_terms(spark, n_versions):
    long_text = generate_text(6000, seed=0, vocabulary=10**6)
    duplicates = [long_text + " again" * (n % n_versions) for n in range(2000)]
    clean = generate_texts_with_word("fine", range(100, 200))
    lexicon = train_lexicon(
        spark, duplicates + generate_texts_with_word("zork", range(3)), clean
    )
    held_out = [
        generate_texts_with_word(word, range(1000, 1001))[0]
        for word in ("fine", "zork")
    ]
    assert to_multiset(
        drop_toxic(make_documents_df(spark, [*enumerate(held_out)]), lexicon), "doc_id"
    ) == expected_multiset((0,))


def test_learns_every_term_in_large_toxic_vocabulary(spark):
    toxic_terms = set(generate_text(6000, seed=0, vocabulary=10**6).split())
    toxic = [f"{prefix} {term}" for term in toxic_terms for prefix in ("you", "what a")]
    clean = [f"what a day you had {n}" for n in range(len(toxic))]
    weights = train_lexicon(spark, toxic, clean).weights
    assert len(weights) == len(toxic_terms) and all(
        weights[term] > 1 for term in toxic_terms
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = [n for n in range(60) if zlib.crc32(str(n).encode()) % 3 == 1]
    rows = [(n, "zork zork" if n in held_out_ids else "fine") for n in range(60)]
    data_dir = write_corpus(
        tmp_path, rows, labels=[(n, int(n in held_out_ids)) for n in range(60)]
    )
    result = to_multiset(
        reports.toxicity(spark, data_dir), "doc_id", "held_out", "score", "predicted"
    )
    assert result == expected_multiset(
        *((n, n in held_out_ids, 0.0, 0) for n in range(60))
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, small_dir):
    scored_df = reports.toxicity(spark, small_dir).filter("held_out")
    confusion_matrix = to_multiset(
        scored_df.join(read_table(spark, small_dir, "labels"), "doc_id"),
        "predicted",
        "toxic",
    )
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[0, 1]
        and confusion_matrix[1, 0] <= 0.02 * confusion_matrix[0, 0]
    )
