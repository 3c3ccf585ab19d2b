"""Graph traversals that handle paths of any length in a logarithmic number of iterations."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from cohortkeep.operators.relational import skew_join
from cohortkeep.sources.scratch import materialize, materialize_as_table

# Checkpoint to a table at this interval to reset Spark's size estimate for the plan.
_ITERATIONS_PER_CHECKPOINT = 6


def find_roots(nodes: DataFrame, path_column: str | None = None) -> DataFrame:
    """Resolve each ``node`` to its root by following ``parent`` links.

    A root is a node that has no parent or is not listed in ``nodes``. Pointer jumping extends each
    path by the path of its current ancestor, doubling the distance covered per iteration. Once an
    iteration resolves no new nodes, the remaining ones are in a cycle or lead into one.

    Args:
        path_column: Optional column whose values are collected along each path.

    Returns:
        One row per ``node`` with an ``ended`` flag. Where it is true, ``top`` is the root, ``hops``
        is the distance to it and ``trail`` holds the collected values in root-to-node order.
    """
    paths = materialize(
        nodes.selectExpr(
            "node",
            "coalesce(parent, node) AS top",
            "bigint(parent IS NOT NULL) AS hops",
            "parent IS NULL AS ended",
            (
                f"array({path_column}) AS trail"
                if path_column
                else "cast(NULL AS array<int>) AS trail"
            ),
        )
    )
    prev_n_unresolved = None
    for iteration in count(1):
        ancestor_paths = paths.selectExpr(
            "node AS top", "struct(top, hops, ended, trail) AS onward"
        )
        extended_paths = skew_join(
            paths.filter("NOT ended"), ancestor_paths, ["top"]
        ).selectExpr(
            "node",
            "coalesce(onward.top, top) AS top",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
            "coalesce(concat(onward.trail, trail), trail) AS trail",
        )
        materialize_fn = (
            materialize
            if iteration % _ITERATIONS_PER_CHECKPOINT
            else materialize_as_table
        )
        # Rebalance so that the union does not double the partition count on every iteration.
        paths = materialize_fn(
            paths.filter("ended").union(extended_paths).hint("rebalance")
        )
        n_unresolved = paths.filter("NOT ended").count()
        if n_unresolved in (0, prev_n_unresolved):
            return paths
        prev_n_unresolved = n_unresolved


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``a``-``b`` edges with the smallest node in its ``component``.

    The smallest nodes themselves are omitted from the output. Each iteration attaches every node to
    its smallest neighbour, if that is smaller than itself, and contracts the resulting trees to
    their roots. This at least halves the number of connected nodes every two iterations.
    """
    labels = edges.selectExpr("a AS node", "b AS top").limit(0)
    while True:
        edges = materialize_as_table(
            edges.filter("a != b")
            .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            return labels.withColumnRenamed("top", "component")
        parents = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("parent"))
        roots = find_roots(parents).select("node", "top")
        labels = _replace_with_roots(labels, "top", roots).union(roots)
        edges = _replace_with_roots(_replace_with_roots(edges, "a", roots), "b", roots)


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = skew_join(df, roots.toDF(column, "_top"), [column])
    return joined.withColumn(column, coalesce("_top", column)).drop("_top")
