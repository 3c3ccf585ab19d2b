"""Cluster the spellings of a free-text field under canonical terms.

Spellings that differ only in case, whitespace or punctuation share a normalized form. A form is
then linked to a much more frequent parent form that it misspells, qualifies or abbreviates. Each
cluster's canonical term is the most common spelling of its root form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    create_map,
    desc,
    expr,
    lit,
    split,
    struct,
)

from cohortkeep.functions.columns import exprs
from cohortkeep.operators.graph import find_roots
from cohortkeep.operators.near_match import find_fuzzy_matches
from cohortkeep.operators.relational import drop_missing, first_per_key, skew_join
from cohortkeep.sources.scratch import materialize

# A form is linked to a parent only if the parent is at least this many times as frequent.
DOMINANCE_RATIO = 4
# A misspelling has at most one edit per this many characters, and at most two edits.
CHARACTERS_PER_EDIT = 6
MAX_EDITS = 2
# Maximum number of qualifier words around a term, as in "frozen striatum, left".
MAX_QUALIFIERS = 3
# Words that negate a term, so they must not be treated as qualifiers.
NEGATIONS = ("no", "non", "not", "without")
ABBREVIATION_PATTERN = r"\A\p{L}{2,5}\z"


def group_spellings(occurrences: DataFrame) -> DataFrame:
    """Return each distinct ``spelling`` with its canonical ``term``, match ``rule`` and frequency.

    Args:
        occurrences: One row per occurrence of a spelling. Rows with the same ``context`` probably
            describe the same thing, which is how abbreviations are detected.
    """
    normalized_sql = (
        r"trim(regexp_replace(lower(spelling), r'[^\p{L}\p{M}\p{N}+]+', ' '))"
    )
    counts = materialize(occurrences.groupBy("spelling", "context").count())
    counts = drop_missing(counts, "spelling").withColumn(
        "form", expr(f"coalesce(nullif({normalized_sql}, ''), spelling)")
    )
    spellings = counts.groupBy("form", "spelling").agg(F.sum("count").alias("n_uses"))
    forms = materialize(
        spellings.groupBy("form").agg(
            *exprs(
                "sum(n_uses) AS n",
                "min_by(spelling, struct(-n_uses, spelling)) AS usual",
            )
        )
    )
    candidates = (
        _find_misspellings(forms)
        .union(_find_qualified_forms(forms))
        .union(_find_abbreviations(counts, forms))
    )
    with_support = skew_join(
        candidates, forms.selectExpr("form AS parent", "n AS support"), ["parent"]
    )
    edges = materialize(
        first_per_key(
            with_support.filter(f"support >= n * {DOMINANCE_RATIO}"),
            ["form"],
            ["cost", desc("support"), "parent", "rule"],
        )
    )
    roots = find_roots(edges.selectExpr("form AS node", "parent"))
    form_roots = edges.select("form", "rule").join(
        roots.selectExpr("node AS form", "top"), "form"
    )
    clustered = skew_join(spellings, form_roots, ["form"]).withColumn(
        "top", coalesce("top", "form")
    )
    return skew_join(
        clustered, forms.selectExpr("form AS top", "usual AS term"), ["top"]
    ).selectExpr(
        "spelling",
        "term",
        "coalesce(rule, if(spelling = term, 'term', 'formatting')) AS rule",
        "n_uses",
    )


def _find_misspellings(forms: DataFrame) -> DataFrame:
    """Find forms within a small edit distance of another form.

    Forms with different numbers, such as two numbered brain areas, are not treated as typos.
    """
    texts = forms.withColumnRenamed("form", "text")
    digits_sql = r"regexp_replace({}, r'[^\p{{N}}+]', '')"
    return (
        find_fuzzy_matches(
            texts, texts.filter(f"n >= {DOMINANCE_RATIO}"), [], MAX_EDITS
        )
        .filter(
            f"distance > 0 AND distance * {CHARACTERS_PER_EDIT} <= length(candidate)"
        )
        .filter(f"{digits_sql.format('text')} = {digits_sql.format('candidate')}")
        .join(texts, "text")
        .selectExpr(
            "text AS form",
            "n",
            "candidate AS parent",
            "'typo' AS rule",
            "distance cost",
        )
    )


def _find_qualified_forms(forms: DataFrame) -> DataFrame:
    """Generate candidate parents by stripping leading and trailing words from each form."""
    return (
        forms.withColumn("words", split("form", " "))
        .filter(~arrays_overlap("words", lit(list(NEGATIONS))))
        .selectExpr("*", f"explode(sequence(1, {MAX_QUALIFIERS})) AS dropped")
        .filter("dropped < size(words)")
        .selectExpr("*", "explode(sequence(1, dropped + 1)) AS start")
        .selectExpr(
            "form",
            "n",
            "array_join(slice(words, start, size(words) - dropped), ' ') AS parent",
            "'qualifier' AS rule",
            f"{MAX_EDITS} + dropped AS cost",
        )
    )


def _find_abbreviations(counts: DataFrame, forms: DataFrame) -> DataFrame:
    """Find short forms that abbreviate the most frequent form sharing one of their contexts.

    The short form's letters must appear in the parent in order, starting at a word boundary.
    """
    context_forms = skew_join(counts.filter("context IS NOT NULL"), forms, ["form"])
    most_frequent = context_forms.groupBy("context").agg(
        expr("max_by(form, struct(n, form)) AS parent")
    )
    short_forms = context_forms.filter(col("form").rlike(ABBREVIATION_PATTERN))
    subsequence_pattern = (
        r"r'(?:\A| )' || regexp_replace(form, r'(?s)(\p{L})|.', '$1.*?')"
    )
    return (
        skew_join(short_forms, most_frequent, ["context"], "inner")
        .groupBy("form", "n", "parent")
        .count()
        .filter(f"parent RLIKE ({subsequence_pattern})")
        .selectExpr("form", "n", "parent", "'abbreviation' AS rule", "-count AS cost")
    )


def build_alias_spec_parts(groups: DataFrame, column: str) -> DataFrame:
    """Build one alias specification part per spelling that differs from its canonical term."""
    rule = struct(
        lit(column).alias("alias"),
        create_map("spelling", "term").alias("column_aliases"),
    )
    return groups.filter("spelling != term").select(rule.alias(column))
