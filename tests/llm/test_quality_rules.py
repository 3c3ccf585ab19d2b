from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cohortkeep.llm import reports
from cohortkeep.llm.quality_rules import STOP_WORDS, QualityRule, apply_quality_rules
from cohortkeep.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    write_corpus,
)
from tests.results import to_multiset, get_physical_plan, expected_multiset


def reference_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_and_use_single_scan(spark, tmp_path):
    rng = random.Random(2)
    fragments = ["a ", "A ", "b ", "é😀\u00a0", "#<", "\n", "\n", "\r", "\x0b", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, "a a a a", "ab c d a bc d", "a\n" * 50_000]),
    ]
    result = reports.quality_rules(spark, write_corpus(tmp_path, rows))
    assert to_multiset(result, *result.columns[:7]) == Counter(
        reference_quality_metrics(*row) for row in rows
    )
    assert (True, True) not in to_multiset(result, "base_failed", "kept")
    plan = get_physical_plan(result.filter("kept"))
    assert not re.search("Exchange|Python|Arrow", plan) and plan.count("Generate") == 1


def test_each_default_rule_rejects_only_its_target_text(spark):
    def make_lines(template: str) -> str:
        return "\n".join(
            template.format(f"the {generate_text(12, seed)}") for seed in range(6)
        )

    words = generate_text(60, seed=9)
    cases = {
        (): make_lines("{}"),
        ("n_words",): f"the {generate_text(48, seed=1)}",
        ("mean_word_length",): "the " + words.replace("u", "u" * 12),
        ("symbols_per_word",): make_lines("{} ##"),
        ("stop_word_share",): words,
        ("repeated_word_share",): f"the {words} the {words}",
        ("duplicate_line_share",): "".join(f"the{n}\nof\nand\nto\n" for n in range(5))
        + words,
        ("bullet_line_share",): make_lines("- {}"),
        ("ellipsis_line_share",): make_lines("{}… "),
        ("shouted_line_share",): make_lines("{}").upper(),
    }
    result = apply_quality_rules(
        make_documents_df(spark, list(enumerate(cases.values())))
    ).orderBy("doc_id")
    assert [(tuple(r.failed), r.kept) for r in result.collect()] == [
        (f, not f) for f in cases
    ]


def test_rules_are_configurable_with_inclusive_bounds(spark):
    docs_df = make_documents_df(spark, [(1, "a #"), (2, "a ##"), (3, None)])
    result = apply_quality_rules(
        docs_df, [QualityRule("symbols_per_word", maximum=0.5)]
    )
    assert to_multiset(result, "doc_id", "kept") == expected_multiset(
        (1, True), (2, False), (3, True)
    )
    assert to_multiset(apply_quality_rules(docs_df, [], stop_words=[]), "kept") == {
        (True,): 3
    }
    with pytest.raises(ValueError, match="beauty"):
        apply_quality_rules(docs_df, [QualityRule("beauty", minimum=1)])


def test_kept_flag_agrees_with_quality_labels(spark, small_dir):
    result = reports.quality_rules(spark, small_dir).filter("NOT base_failed")
    confusion_matrix = to_multiset(
        result.join(read_table(spark, small_dir, "labels"), "doc_id"), "kept", "quality"
    )
    assert (
        confusion_matrix[True, 1] + confusion_matrix[False, 0]
        >= 0.98 * confusion_matrix.total()
    )


def reference_failed_rules(text: str) -> set[str]:
    _, n_words, n_chars, n_symbols, n_dup_lines, n_repeated, _ = (
        reference_quality_metrics(0, text)
    )
    if not n_words:
        return {"n_words"}
    lines = [line for line in text.split("\n") if line.strip()]
    n_stop_words = sum(word in STOP_WORDS for word in text.lower().split())

    def line_fraction(predicate) -> float:
        return sum(map(predicate, lines)) / len(lines)

    violations = {
        "n_words": n_words < 50,
        "mean_word_length": not 3 <= n_chars / n_words <= 12,
        "symbols_per_word": n_symbols / n_words > 0.1,
        "stop_word_share": n_stop_words / n_words < 0.01,
        "repeated_word_share": n_repeated / n_words > 0.5,
        "duplicate_line_share": n_dup_lines / len(lines) > 0.5,
        "bullet_line_share": line_fraction(lambda line: line.lstrip().startswith("- "))
        > 0.9,
        "ellipsis_line_share": line_fraction(
            lambda line: line.rstrip().endswith(("...", "…"))
        )
        > 0.3,
        "shouted_line_share": line_fraction(str.isupper) > 0.5,
    }
    return {metric for metric, is_violated in violations.items() if is_violated}


def test_failed_rules_match_reference_on_random_texts(spark):
    rng = random.Random(4)

    def make_text() -> str:
        filler = rng.choice(["the", "the", "the", "x", "#", "long" * 20])
        format_line = rng.choice(
            [str, str, str.upper, " - {}".format, "{}... ".format, "{}…".format]
        )
        lines = [
            (format_line if rng.random() < 0.8 else str)(
                " ".join(
                    [
                        generate_text(9, rng.random()),
                        *[filler] * rng.choice([0, 1, 2, 12]),
                    ]
                )
            )
            for _ in range(rng.randrange(12))
        ]
        return "\n".join(lines * rng.choice([1, 1, 1, 2, 3]))

    texts = [make_text() for _ in range(400)]
    expected = {
        n: (failed := reference_failed_rules(text), not failed)
        for n, text in enumerate(texts)
    }
    result = apply_quality_rules(
        make_documents_df(spark, [*enumerate(texts)])
    ).collect()
    assert {row.doc_id: (set(row.failed), row.kept) for row in result} == expected
    assert len(set().union(*(row.failed for row in result))) == 9
    assert sum(row.kept for row in result) > 10
