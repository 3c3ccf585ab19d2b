"""Verify similarity join candidates without materializing candidate pairs.

A thousand near-duplicates share hundreds of signatures and produce half a million pairs. To avoid
this, sets that share signatures are grouped, and each group is partitioned into blocks of bounded
size. A tile is either one block, or the sets from two blocks that share a signature with the other
block. A task computes a tile's exact overlaps with one matrix product and returns one row per set
rather than per link. Every candidate pair belongs to exactly one tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cohortkeep.functions.columns import exprs
from cohortkeep.llm.corpus import stage
from cohortkeep.llm.ragged import RaggedArray, run_start_mask
from cohortkeep.operators.graph import connected_components
from cohortkeep.operators.hot_keys import join_in_blocks, spread
from cohortkeep.operators.relational import skew_join

# Target number of tokens per block. Each set counts as at least 1/1024 of a block.
BLOCK_TOKENS = 1 << 18
_MAX_SETS_PER_BLOCK = 1024
_MATRIX_COLUMNS = 2048


def verify_candidates(
    sets: DataFrame,
    postings: DataFrame,
    percent: int,
    all_links: bool,
    block_tokens: int,
) -> DataFrame:
    """Return rows of a ``node``, a ``root`` it is connected to, and a partial ``n_links`` count.

    Args:
        sets: One row per ``node``, with its ``size``, ``tokens`` and number of ``copies``.
        postings: One row per ``node`` and ``signature``.
        all_links: Find every link, so that ``n_links`` sums to the copies of all linked sets.
            If false, skip comparisons within large groups already known to be connected, which
            then take linear instead of quadratic time.
    """
    signature_groups = postings.groupBy("signature").agg(
        *exprs("min(node) AS group", "count(*) AS n")
    )
    shared_postings = skew_join(
        postings, signature_groups.filter("n > 1"), ["signature"], "inner"
    )
    weight = (
        greatest(size("tokens"), lit(block_tokens / _MAX_SETS_PER_BLOCK)) / block_tokens
    )
    blocks = _assign_blocks(
        shared_postings.groupBy("node")
        .agg(F.min("group").alias("group"), lit(False).alias("connected"))
        .join(sets.select("node", weight.alias("weight")), "node")
    )
    if all_links or (large_groups := blocks.filter("n_blocks > 4")).isEmpty():
        return _verify_tiles(_build_routes(postings, blocks), sets, percent)
    initial_links = _verify_tiles(
        _build_first_block_routes(large_groups), sets, percent
    )
    blocks = _assign_blocks(_regroup_by_component(blocks, initial_links))
    return initial_links.union(
        _verify_tiles(_build_routes(postings, blocks), sets, percent)
    )


def _assign_blocks(nodes: DataFrame) -> DataFrame:
    """Hash-partition each group's nodes into ``ceil(sum(weight))`` blocks."""
    keys = ["group", "connected"]
    block_counts = nodes.groupBy(*keys).agg(ceil(F.sum("weight")).alias("n_blocks"))
    block_index = pmod(xxhash64("node"), col("n_blocks")).alias("part")
    return stage(
        skew_join(nodes, block_counts, keys, "inner").withColumn(
            "block", struct(*keys, block_index)
        )
    )


def _build_routes(postings: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pair each ``node`` and its ``block`` with every ``other`` block where it has candidates."""
    posting_lists = (
        postings.join(blocks.select("node", "block"), "node")
        .groupBy("signature", "block")
        .agg(sort_array(collect_list("node")).alias("nodes"))
    )
    # Counting on the nodes column lets Spark reuse the shuffle that built the posting lists.
    cross_block_signatures = (
        posting_lists.groupBy("signature")
        .agg(count(get("nodes", 0)).alias("n"))
        .filter("n > 1")
    )
    # All blocks of a connected group form one side. Only different sides need to be compared.
    side = when(
        col("block.connected"), col("block").withField("part", lit(0).cast("long"))
    )
    posting_lists = stage(
        skew_join(
            posting_lists, cross_block_signatures, ["signature"], "left_semi"
        ).withColumn("side", coalesce(side, "block"))
    )
    other_blocks = posting_lists.selectExpr(
        "signature", "side AS other_side", "block AS other"
    )
    # A signature in n blocks produces n^2 rows, so spread the join across tasks to avoid skew.
    side_pairs = join_in_blocks(
        posting_lists, other_blocks.drop("other").distinct(), ["signature"]
    )
    cross_block_routes = (
        join_in_blocks(
            side_pairs.filter("side != other_side"),
            other_blocks,
            ["signature", "other_side"],
        )
        .groupBy("block", "other")
        .agg(array_distinct(flatten(collect_set("nodes"))).alias("nodes"))
        .select(explode("nodes").alias("node"), "block", "other")
    )
    return cross_block_routes.union(
        blocks.filter("NOT connected").selectExpr("node", "block", "block AS other")
    )


def _build_first_block_routes(blocks: DataFrame) -> DataFrame:
    """Build routes that compare each block with itself and with its group's first block."""
    other_indices = expr(
        "explode(if(block.part = 0, sequence(0, n_blocks - 1), array(0, block.part)))"
    )
    other_block = struct("group", "connected", "part").alias("other")
    return blocks.withColumn("part", other_indices).select("node", "block", other_block)


def _regroup_by_component(blocks: DataFrame, links: DataFrame) -> DataFrame:
    """Regroup nodes so that each component larger than one block becomes a connected group."""
    components = connected_components(links.selectExpr("node AS a", "root AS b"))
    nodes = blocks.join(components, "node", "left")
    large_components = (
        nodes.groupBy("component")
        .agg(F.sum("weight").alias("total"))
        .filter("total > 1")
    )
    return skew_join(nodes, large_components, ["component"]).selectExpr(
        "node",
        "if(total IS NULL, group, component) AS group",
        "total IS NOT NULL AS connected",
        "weight",
    )


def _verify_tiles(routes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    members = skew_join(routes, sets, ["node"], "inner").select(
        least("block", "other").alias("first"),
        greatest("block", "other").alias("second"),
        (col("block") <= col("other")).alias("in_first"),
        (col("block") >= col("other")).alias("in_second"),
        *("node", "size", "copies", "tokens"),
    )
    tiles = spread(members, "first", "second").groupBy("first", "second")
    schema = "node bigint, root bigint, n_links bigint"
    return stage(tiles.applyInArrow(lambda tile: _verify_tile(tile, percent), schema))


def _verify_tile(tile: pa.Table, percent: int) -> pa.Table:
    tile = tile.sort_by("node")
    nodes, sizes, copies = (
        tile[name].to_numpy() for name in ("node", "size", "copies")
    )
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("in_first", "in_second")
    )
    overlaps = _compute_overlaps(
        RaggedArray.of_lists(tile["tokens"].combine_chunks()), left, right
    )
    union_sizes = sizes[left, None] + sizes[right] - overlaps
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[np.ix_(left, right)] = 100 * overlaps >= percent * union_sizes
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    n_links = adjacency @ copies
    roots = np.full(len(nodes), -1)
    for seed in np.flatnonzero(n_links):
        frontier = [seed] if roots[seed] < 0 else []
        while len(frontier):
            roots[frontier] = seed
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _compute_overlaps(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the tokens shared by each pair of distinct ``left`` and ``right`` sets."""
    order = np.argsort(sets.values)
    is_first = run_start_mask(sets.values[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = sets.row_of(order[is_shared])
    columns = is_first[is_shared].cumsum() - 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    n_columns = is_first[is_shared].sum()
    for start in range(0, n_columns, _MATRIX_COLUMNS):
        cells = slice(*columns.searchsorted([start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(sets.lengths), min(_MATRIX_COLUMNS, n_columns - start)), np.float32
        )
        incidence[rows[cells], columns[cells] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
