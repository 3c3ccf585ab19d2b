"""Rule-based text quality checks, compiled from a table of thresholds into a single projection.

Each rule bounds one text metric. All metrics and the pass/fail result are computed in a single
expression of built-in functions, so the job is one scan with no shuffle and no Python UDFs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from cohortkeep.functions.columns import let
from cohortkeep.llm.corpus import select_id_and_text

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_BULLET_LINE = r"^\s*[-*•‣◦]\s"
_ELLIPSIS_ENDINGS = ("...", "…")

# Common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for on with as was be by this are from have".split(),
    *"der die das und den von zu mit sich des auf für ist im dem nicht ein eine als".split(),
    *"de la le les et du un une est que pour dans qui par sur au en".split(),
    *"el los las y del se con una por para no su es lo".split(),
)


class QualityRule(NamedTuple):
    """Inclusive bounds on a ``metric``. A text passes if the metric is within bounds or undefined."""

    metric: str
    minimum: float | None = None
    maximum: float | None = None


# Most thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A.1.
DEFAULT_RULES = (
    QualityRule("n_words", minimum=50),
    QualityRule("mean_word_length", minimum=3, maximum=12),
    QualityRule("symbols_per_word", maximum=0.1),
    QualityRule("stop_word_share", minimum=0.01),
    QualityRule("repeated_word_share", maximum=0.5),
    QualityRule("duplicate_line_share", maximum=0.5),
    QualityRule("bullet_line_share", maximum=0.9),
    QualityRule("ellipsis_line_share", maximum=0.3),
    QualityRule("shouted_line_share", maximum=0.5),
)

# Maps each ratio metric to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
    "shouted_line_share": ("n_shouted_lines", "n_lines"),
}
COUNTS = tuple(
    dict.fromkeys(count for ratio in RATIOS.values() for count in reversed(ratio))
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Compute quality metrics for each document and evaluate the rules against them.

    Words are split on ASCII whitespace, and blank lines are ignored. For null or empty text, all
    counts are 0; its ratios are undefined and violate no rule, but it fails the ``n_words`` rule.
    Rows are evaluated independently, regardless of ``doc_id`` or text length. Extra columns are
    ignored regardless of name, and empty input yields empty output.

    Returns:
        ``doc_id``, the ``COUNTS`` columns, the list of ``failed`` metrics and a ``kept`` flag.
        ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words
        covered by a trigram that occurs more than once. ``n_shouted_lines`` counts all-caps lines.

    Raises:
        ValueError: A rule references a metric that is neither a count nor a ratio.
    """
    if unknown := {rule.metric for rule in rules} - {*COUNTS, *RATIOS}:
        raise ValueError(
            f"Unknown metrics {sorted(unknown)}. Choose from {[*COUNTS, *RATIOS]}."
        )

    def evaluate_rules(counts: Column) -> Column:
        violations = [when(_violates_rule(rule, counts), rule.metric) for rule in rules]
        failed = F.filter(
            array(*violations).cast("array<string>"), lambda name: name.isNotNull()
        )
        count_cols = [counts[name].alias(name) for name in COUNTS]
        return struct(
            *count_cols, failed.alias("failed"), (size(failed) == 0).alias("kept")
        )

    result = transform(array(_compute_counts(col("text"), stop_words)), evaluate_rules)
    return select_id_and_text(docs).select("doc_id", inline(result))


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    if rule.metric in RATIOS:
        value = try_divide(*(counts[name] for name in RATIOS[rule.metric]))
    else:
        value = counts[rule.metric]
    return (value < lit(rule.minimum)) | (value > lit(rule.maximum))


def _compute_counts(text: Column, stop_words: Iterable[str]) -> Column:
    stop_word_forms = {
        form for word in stop_words for form in (word, word.capitalize(), word.upper())
    }

    def count_if(values: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(values, predicate))

    def ends_with_ellipsis(line: Column) -> Column:
        dots, ellipsis = (
            rtrim(line, lit(" \t\r")).endswith(suffix) for suffix in _ELLIPSIS_ENDINGS
        )
        return dots | ellipsis

    def is_all_caps(line: Column) -> Column:
        return ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}{2}")

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": size(regexp_extract_all(text, lit(_SYMBOL), 0)),
            "n_stop_words": count_if(
                words, lambda word: word.isin(sorted(stop_word_forms))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_if(lines, lambda line: line.rlike(_BULLET_LINE)),
            "n_ellipsis_lines": count_if(lines, ends_with_ellipsis),
            "n_shouted_lines": count_if(lines, is_all_caps),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    words = regexp_extract_all(text, lit(_WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(array(words, lines), lambda arrays: build_counts(arrays[0], arrays[1]))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes equal trigrams adjacent. The first pass sorts integer keys with the trigram hash
    in the high bits and its position in the low bits. Only the few trigrams that share a hash are
    then sorted and compared as strings.
    """

    def encode_key(position: Column) -> Column:
        trigram_hash = F.hash(
            words[position], words[position + 1], words[position + 2]
        ).cast("bigint")
        return shiftleft(trigram_hash, 32).bitwiseOR(position)

    def key_to_trigram(key: Column) -> Column:
        position = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, position + 1, 3)).alias("text"),
            position.alias("at"),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, lit(3))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    keys = transform(sequence(lit(0), size(words) - 3), encode_key)
    candidates = transform(
        _filter_duplicate_keys(keys, lambda key: shiftright(key, 32)), key_to_trigram
    )
    duplicates = _filter_duplicate_keys(candidates, lambda trigram: trigram.text)
    starts = sort_array(transform(duplicates, lambda trigram: trigram.at))
    return when(size(words) > 3, let(starts, count_covered_words)).otherwise(0)


def _filter_duplicate_keys(
    values: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Keep the values whose key occurs more than once. ``key_fn`` must return a prefix of the sort key."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key_fn(value) == key_fn(get(sorted_values, i - 1)))
            | (key_fn(value) == key_fn(get(sorted_values, i + 1))),
        )

    return let(sort_array(values), keep_adjacent_duplicates)
