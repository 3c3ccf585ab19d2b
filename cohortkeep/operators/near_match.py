"""An exact edit-distance join that uses blocking keys to avoid a cross join.

Two strings within distance k become equal after at most k deletions from each, so short strings are
joined on their deletion variants. A long string has too many variants, so it is split into k + 1
segments instead. After k edits, at least one segment is intact and shifted by at most k positions.

Many strings may share a segment, such as IDs with a common prefix. These are not paired directly.
Removing the shared segment from two similar strings keeps them similar, as does trimming the same
number of characters from their starts or ends. Such strings are therefore reduced to the part that
distinguishes them and keyed again recursively.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import levenshtein, lower, xxhash64

from cohortkeep.functions.columns import exprs
from cohortkeep.operators.hot_keys import join_in_blocks, spread
from cohortkeep.operators.relational import skew_join
from cohortkeep.sources.scratch import materialize, materialize_as_table

# Candidates up to this length are keyed by deletion variants, longer ones by segments.
SHORT_TEXT_LENGTH = 16
# A segment is a hot key if it would produce more than this many pairs per string containing it.
PAIRS_PER_TEXT = 16


def find_fuzzy_matches(
    queries: DataFrame, candidates: DataFrame, within: Sequence[str], max_distance: int
) -> DataFrame:
    """Find all query and candidate pairs whose ``text`` is within ``max_distance``, ignoring case.

    Args:
        within: Columns that must be equal on both sides.

    Returns:
        The ``within`` columns, ``text``, ``candidate`` and their Levenshtein ``distance``.
    """
    texts = queries.selectExpr(*within, "text", "true AS is_query").union(
        candidates.selectExpr(*within, "text", "false")
    )
    keyed = _keys(
        texts.dropna().withColumn("core", lower("text")), within, max_distance
    )
    probes = keyed.filter("is_query").drop("is_query")
    index = keyed.filter("NOT is_query").selectExpr(*within, "text AS candidate", "key")
    # Spark estimates only one key per string, so without the hint it might broadcast the index.
    return (
        join_in_blocks(probes, index.hint("merge"), [*within, "key"])
        .withColumn(
            "distance", levenshtein(lower("text"), lower("candidate"), max_distance)
        )
        .filter("distance >= 0")
        .drop("key")
        .distinct()
    )


def _keys(texts: DataFrame, within: Sequence[str], k: int) -> DataFrame:
    """Replace ``core`` with blocking keys. A query shares one with every candidate within k."""
    texts = materialize(spread(texts.distinct()))
    group = [*within, "key"]
    margin = f"if(is_query, {k}, 0)"
    variants = _deletion_keys(
        texts.filter(f"length(core) <= {SHORT_TEXT_LENGTH} + {margin}"), k
    )
    segments = _segment_keys(
        texts.filter(f"length(core) > {SHORT_TEXT_LENGTH} - {margin}"), k, margin
    )
    hot_keys = materialize_as_table(
        segments.groupBy(*group)
        .agg(*exprs("count_if(is_query) AS n_queries", "count(*) AS n"))
        .filter(f"n_queries * (n - n_queries) > {PAIRS_PER_TEXT} * n")
        .select(*group)
    )
    keyed = variants.union(
        skew_join(segments, hot_keys, group, "left_anti").drop("core").distinct()
    )
    if hot_keys.isEmpty():
        return keyed
    stripped = _strip_common_affixes(
        skew_join(segments, hot_keys, group, "left_semi"), group
    )
    return keyed.union(_keys(stripped.select(texts.columns), within, k))


def _deletion_keys(texts: DataFrame, k: int) -> DataFrame:
    """Generate a key for each distinct variant of ``core`` with up to k characters deleted."""
    variants_sql = "array(core)"
    for _ in range(k):
        variants_sql = f"""array_distinct(flatten(transform({variants_sql}, whole ->
            transform(sequence(1, length(whole) + 1), place -> overlay(whole, '', place, 1)))))"""
    exploded = texts.selectExpr(
        "* EXCEPT (core)", f"explode_outer({variants_sql}) AS key"
    )
    return exploded.withColumn("key", xxhash64("key"))


def _segment_keys(texts: DataFrame, k: int, margin: str) -> DataFrame:
    """Generate a key for each segment, letting string length and position vary by ``margin``.

    The returned ``core`` is the string with that segment removed.
    """
    offsets_sql = f"explode(sequence(-{margin}, {margin}))"
    return (
        texts.selectExpr("*", "length(core) AS size", f"{offsets_sql} AS growth")
        .filter(f"size + growth > {SHORT_TEXT_LENGTH}")
        .selectExpr("*", f"{offsets_sql} AS shift")
        .selectExpr("*", f"explode(sequence(0, {k})) AS piece")
        .selectExpr("*", f"int((size + growth) div {k + 1}) AS width")
        .selectExpr("*", "piece * width + shift AS at")
        .filter("at BETWEEN 0 AND size - width")
        .selectExpr(
            *(name for name in texts.columns if name != "core"),
            "xxhash64(size + growth, piece, substring(core, at + 1, width)) AS key",
            "overlay(core, '', at + 1, greatest(width, 1)) AS core",
        )
    )


def _strip_common_affixes(texts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Trim each ``core`` by the common prefix and suffix lengths of its group's candidates."""

    def prefix_len_sql(expr: str) -> str:
        return f"""size(filter(sequence(0, length(min({expr}))),
            n -> left(min({expr}), n) = left(max({expr}), n))) - 1"""

    affix_lengths = (
        texts.filter("NOT is_query")
        .groupBy(*group)
        .agg(
            *exprs(
                f"{prefix_len_sql('core')} AS head",
                f"{prefix_len_sql('reverse(core)')} AS tail",
            )
        )
    )
    trimmed = F.expr("substring(core, head + 1, length(core) - head - tail)")
    return skew_join(texts, materialize_as_table(affix_lengths), group).withColumn(
        "core", trimmed
    )
