"""Set overlap and similarity joins over distinct rows of ``set_id`` and ``member``."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from cohortkeep.functions.columns import exprs
from cohortkeep.operators.hot_keys import join_in_blocks, spread
from cohortkeep.operators.relational import skew_join
from cohortkeep.sources.scratch import materialize

# Number of hash buckets used to break ties between members of equal frequency.
_TIE_BREAK_BUCKETS = 1024
# Number of sets in a combination that each task pairs with the sets after them.
_SETS_PER_TASK = 32


def compute_pairwise_intersections(memberships: DataFrame) -> DataFrame:
    """Compute the set sizes, intersection size and Jaccard similarity of every overlapping pair.

    Intended for a few large sets. Members are first counted by the exact combination of sets they
    belong to, an array no longer than the number of sets. Only the distinct combinations are
    exploded into pairs, with the work spread across all tasks, and every generated pair appears in
    the result.
    """
    combinations = materialize(
        memberships.groupBy("member")
        .agg(expr("sort_array(collect_list(set_id)) AS sets"))
        .groupBy("sets")
        .count()
    )
    exploded = combinations.selectExpr("count", "explode(sets) AS set_a")
    set_sizes = exploded.groupBy("set_a").agg(F.sum("count").alias("n_a"))
    intersections = (
        combinations.selectExpr(
            "*", f"explode(sequence(1, size(sets), {_SETS_PER_TASK})) AS first"
        )
        .transform(spread)
        .selectExpr(
            "*", f"posexplode(slice(sets, first, {_SETS_PER_TASK})) AS (place, set_a)"
        )
        .selectExpr(
            "set_a",
            "count",
            "explode(slice(sets, first + place + 1, size(sets))) set_b",
        )
        .groupBy("set_a", "set_b")
        .agg(F.sum("count").alias("n_shared"))
    )
    return (
        intersections.join(set_sizes, "set_a")
        .join(set_sizes.toDF("set_b", "n_b"), "set_b")
        .selectExpr(
            "set_a",
            "set_b",
            "n_a",
            "n_b",
            "n_shared",
            "n_shared / (n_a + n_b - n_shared) jaccard",
        )
    )


def find_similar_sets(memberships: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of sets whose exact Jaccard similarity is at least ``threshold``.

    Intended for many sets. Identical sets are grouped, and only one representative per group takes
    part in the search.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    memberships = materialize(memberships)
    sets = materialize(_group_identical_sets(memberships))
    representatives = sets.filter("set_id = family")
    members = skew_join(memberships, representatives, ["set_id"], "inner").select(
        "family", "size", "member"
    )
    similar_pairs = _find_similar_groups(
        members, Fraction(threshold).limit_denominator(10_000)
    )
    identical_pairs = representatives.filter("n_sets > 1").selectExpr(
        "family", "family", "size", "1D"
    )
    pairs = similar_pairs.union(identical_pairs)
    for side in "ab":
        group_sets = sets.selectExpr(
            f"family AS family_{side}", f"set_id AS set_{side}"
        )
        pairs = join_in_blocks(pairs, group_sets, [f"family_{side}"])
    return pairs.filter("family_a != family_b OR set_a < set_b").selectExpr(
        "least(set_a, set_b) AS set_a",
        "greatest(set_a, set_b) AS set_b",
        "n_shared",
        "jaccard",
    )


def _group_identical_sets(memberships: DataFrame) -> DataFrame:
    """Return each set with its size and ``family``, the lowest ID among sets with the same members."""
    sets = memberships.groupBy("set_id").agg(
        *exprs(
            "count(*) AS size",
            "sum(cast(xxhash64(1, member) AS decimal(28, 0))) AS digest_1",
            "sum(cast(xxhash64(2, member) AS decimal(28, 0))) AS digest_2",
        )
    )
    fingerprint_key = ["size", "digest_1", "digest_2"]
    groups = sets.groupBy(*fingerprint_key).agg(
        *exprs("min(set_id) AS family", "count(*) AS n_sets")
    )
    return skew_join(sets, groups, fingerprint_key).select(
        "set_id", "size", "family", "n_sets"
    )


def _find_similar_groups(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate group pairs by prefix filtering, then verify their intersection sizes.

    Members are ordered by ascending frequency. The overlap of two sets is bounded by each set's
    ``tail``, its suffix length from their first common member, so similar sets must share a rare
    member in their prefixes. A very frequent member, such as one in a third of all sets, sorts last
    and generates no candidates.
    """
    p, q = threshold.as_integer_ratio()
    frequencies = members.groupBy("member").agg(count("*").alias("frequency"))
    shared_members = materialize(
        skew_join(
            members, frequencies.filter("frequency > 1"), ["member"], "inner"
        ).selectExpr(
            "family",
            "size",
            "member",
            f"frequency * {_TIE_BREAK_BUCKETS} + pmod(xxhash64(member), {_TIE_BREAK_BUCKETS}) AS rank",
        )
    )
    suffix_window = Window.partitionBy("family").orderBy(desc("rank"))
    suffix_lengths = (
        shared_members.groupBy("family", "rank")
        .count()
        .select("family", "rank", F.sum("count").over(suffix_window).alias("tail"))
    )
    ranked = shared_members.join(suffix_lengths, ["family", "rank"])
    set_key_sql = "struct(size, family)"
    smaller_prefixes = ranked.filter(f"tail * {p + q} >= size * {2 * p}").selectExpr(
        "member", f"{set_key_sql} AS a", "tail AS tail_a"
    )
    larger_prefixes = ranked.filter(f"tail * {q} >= size * {p}").selectExpr(
        "member", f"{set_key_sql} AS b", "tail AS tail_b"
    )

    def meets_threshold_sql(n_shared: str) -> str:
        return f"{n_shared} * {p + q} >= (a.size + b.size) * {p}"

    candidates = (
        join_in_blocks(larger_prefixes, smaller_prefixes, ["member"])
        .filter(f"a < b AND {meets_threshold_sql('least(tail_a, tail_b)')}")
        .select("a", "b")
        .distinct()
    )
    memberships = shared_members.select("family", "member")
    return (
        candidates.join(memberships, expr("a.family = family"))
        .selectExpr("a", "b", "b.family", "member")
        .join(memberships, ["family", "member"], "left_semi")
        .groupBy("a", "b")
        .agg(count("*").alias("n_shared"))
        .filter(meets_threshold_sql("n_shared"))
        .selectExpr(
            "a.family AS family_a",
            "b.family AS family_b",
            "n_shared",
            "n_shared / (a.size + b.size - n_shared) AS jaccard",
        )
    )
