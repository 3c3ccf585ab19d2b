"""Merkle manifests: a root hash that commits to a whole dataset, with an inclusion proof per row.

A row's leaf is the SHA-256 of its fields, each encoded as ``<bytes>:<value>``, or ``-`` if null.
Within a group, such as a language, leaves are sorted by ``doc_id``. Each chunk of ``fan_out``
sibling nodes, including a shorter final chunk, is hashed into a parent by concatenating the hex
digests. This repeats until one node remains: the group's subroot. The subroots, sorted by group,
are combined into the root in the same way.

Only every ``stride``-th level is stored, so the levels in between form aligned subtrees of bounded
size. To generate proofs, each subtree above the requested leaves is rebuilt once from its stored
bottom level; the siblings are extracted and the rest is discarded. The upper part of a proof is
computed once per subtree, so complete proofs are never shuffled.

Only built-in Spark expressions are used, and even the largest group is spread across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cohortkeep.functions.columns import sql_name
from cohortkeep.llm.corpus import add_row_positions, stage
from cohortkeep.operators.relational import null_safe_join
from cohortkeep.sources.versions import (
    Version,
    get_latest_version,
    next_version,
    write_version,
)

# Each proof step holds the node's left (``before``) and right (``after``) siblings.
PROOF_STEP_TYPE = "struct<before: array<string>, after: array<string>>"

# Levels are stored in two tiers: leaves to subroots, and subroots to the root. Each node has a
# ``tree``, a ``position`` among the ``total`` nodes on its level, and a ``digest``.
_GROUPS, _CROWN = "groups", "crown"
_NODE_SCHEMA = "tree string, position bigint, total bigint, digest string"
_LABEL_SCHEMAS = {_GROUPS: "doc_id bigint", _CROWN: "group string"}


@dataclass(frozen=True)
class TreeConfig:
    """The columns a manifest covers and the layout of its Merkle trees.

    Attributes:
        columns: Columns that are cast to string and hashed into each leaf.
        group_by: Grouping column, cast to string. Each value gets its own tree. Null forms its own
            group and sorts first.
        stride: Interval between stored levels. Does not affect any digest.
    """

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group_by: str = "lang"
    fan_out: int = 8
    stride: int = 3

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.stride < 1 or self.span > 1 << 16:
            raise ValueError(
                "A subtree needs a level, runs of two, and at most 65,536 nodes."
            )

    @property
    def span(self) -> int:
        """Number of nodes on a stored level covered by one node on the next stored level."""
        return self.fan_out**self.stride

    def leaf(self) -> Column:
        """Return an expression for a row's leaf digest."""
        values = (col(sql_name(column)).cast("string") for column in self.columns)
        fields = (concat(octet_length(value), lit(":"), value) for value in values)
        return sha2(concat(*(coalesce(field, lit("-")) for field in fields)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof, for comparison against a trusted root."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: _hash_nodes(concat(step.before, array(node), step.after)),
    )


class Manifest:
    """The latest manifest in a folder. An empty table's manifest has no leaves and no ``root``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        if (version := get_latest_version(spark, folder)) is None:
            raise FileNotFoundError(f"No manifest has been written to {folder}.")
        self._spark, self._version = spark, version
        self.shape = TreeConfig(**version.properties["shape"])
        self.root: str | None = version.properties["root"]

    @classmethod
    def write(
        cls, docs: DataFrame, folder: str, config: TreeConfig = TreeConfig()
    ) -> Manifest:
        """Hash each row once, without truncation, and publish the stored levels atomically.

        Every row becomes a leaf, including duplicates. Null ``doc_id`` values sort first, and ties
        are broken by leaf digest. Null and empty fields hash differently. Columns not listed in
        ``config`` are ignored regardless of name.
        """
        spark = docs.sparkSession
        version = next_version(folder, get_latest_version(spark, folder))
        leaves = stage(_hash_leaves(docs, config))
        heights, nodes = {}, add_row_positions(
            leaves, ["doc_id", "digest"], within=["tree"]
        )
        heights[_GROUPS], nodes = _write_levels(nodes, version, _GROUPS, config)
        subroots = nodes.selectExpr("string(NULL) AS tree", "tree AS group", "digest")
        heights[_CROWN], nodes = _write_levels(
            add_row_positions(subroots, ["group"]), version, _CROWN, config
        )
        root = next((node.digest for node in nodes.collect()), None)
        properties = {"shape": asdict(config), "heights": heights, "root": root}
        write_version(spark, replace(version, properties=properties), {})
        return cls(spark, folder)

    def proofs(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot`` and ``proof`` for all leaves or the given IDs."""
        leaves = self._level(_GROUPS, 0)
        if doc_ids is not None:
            distinct_ids = doc_ids.select(_doc_id()).distinct()
            leaves = stage(
                null_safe_join(leaves, distinct_ids, ["doc_id"], "left_semi")
            )
        return self._with_proofs(leaves).selectExpr(
            "doc_id", "digest AS leaf", "subroot", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of the dataset, or any subset, against the proof for its ``doc_id``.

        If several leaves share the ID, the first with a matching digest is used, falling back to
        the first with that ID. Rows whose ID is not in the manifest have no proof and fail
        verification.

        Returns:
            ``doc_id``, the manifest's ``leaf``, ``subroot``, ``root`` and ``proof``, the
            ``folded_root`` recomputed from the current row, and ``verified`` (the roots match).
        """
        rows = docs.select(_doc_id(), self.shape.leaf().alias("own"))
        leaves = self._level(_GROUPS, 0).withColumn("own", col("digest"))
        for join_key in ("own", "doc_id"):
            first_leaf = F.min(struct("tree", "position", "digest")).alias(
                f"by_{join_key}"
            )
            rows = null_safe_join(
                rows, leaves.groupBy(join_key).agg(first_leaf), [join_key]
            )
        matched = rows.select(
            "doc_id", "own", coalesce("by_own", "by_doc_id").alias("place")
        )
        with_roots = self._with_proofs(
            stage(matched.select("doc_id", "own", "place.*"))
        ).select(
            "doc_id",
            col("digest").alias("leaf"),
            "subroot",
            lit(self.root).cast("string").alias("root"),
            "proof",
            fold(col("own"), col("proof")).alias("folded_root"),
        )
        return with_roots.withColumn("verified", expr("(folded_root = root) IS true"))

    def reconcile(self, docs: DataFrame) -> DataFrame:
        """Diff a full copy of the dataset against the manifest.

        Unlike inclusion proofs, this detects missing and duplicated rows. Rows are compared as a
        multiset, and null is treated as a regular ID. An identical copy returns no rows.

        Returns:
            Each differing ``doc_id``, its ``n_added`` and ``n_removed`` row counts, and the
            ``change`` type: added, removed or altered.
        """
        return _diff_leaves(self._level(_GROUPS, 0), _hash_leaves(docs, self.shape))

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Diff against a previous manifest, like ``reconcile`` but without reading either dataset.

        Stored levels are compared top-down, descending only into nodes that differ. An altered row
        only requires comparing the leaves of its own subtree. An added or removed row shifts all
        later positions, so the rest of its group must be compared.

        Raises:
            ValueError: The two manifests have different ``TreeConfig`` values.
        """
        if self.shape != previous.shape:
            raise ValueError(
                f"A manifest of {self.shape} cannot be compared with {previous.shape}."
            )
        manifests, changed_subtrees = (previous, self), None
        height = min(
            manifest._version.properties["heights"][_GROUPS] for manifest in manifests
        )
        for level in reversed(range(height)):
            old, new = (
                manifest._nodes_below(changed_subtrees, level) for manifest in manifests
            )
            if level:
                changed_nodes = _diff_key_counts(old, new, "tree", "position", "digest")
                changed_subtrees = stage(
                    changed_nodes.selectExpr("tree", "position AS _subtree").distinct()
                )
        return _diff_leaves(old, new)

    def _nodes_below(self, subtrees: DataFrame | None, level: int) -> DataFrame:
        nodes = _with_subtree_id(self._level(_GROUPS, level), self.shape)
        if subtrees is None:
            return nodes
        return null_safe_join(nodes, subtrees, subtrees.columns, "left_semi")

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        """Add ``subroot`` and ``proof`` to materialized leaves with ``tree`` and ``position``."""
        groups = leaves.selectExpr("tree AS group").distinct()
        subroots = stage(
            null_safe_join(self._level(_CROWN, 0), groups, ["group"], "left_semi")
        )
        root = self._level(_CROWN, self._version.properties["heights"][_CROWN] - 1)
        root = root.withColumn("proof", array().cast(f"array<{PROOF_STEP_TYPE}>"))
        subroot_proofs = self._descend(_CROWN, root, subroots).selectExpr(
            "group AS tree", "digest", "proof"
        )
        return self._descend(_GROUPS, subroot_proofs, leaves).withColumnRenamed(
            "top", "subroot"
        )

    def _descend(self, tier: str, roots: DataFrame, targets: DataFrame) -> DataFrame:
        """Propagate each tree's root (``top``) and ``proof`` down to the bottom-level targets."""
        config, parents = self.shape, None
        for level in reversed(
            range(max(self._version.properties["heights"][tier] - 1, 1))
        ):
            leaves_per_subtree = config.span ** (level + 1)
            subtree_ids = targets.selectExpr(
                "tree", f"position div {leaves_per_subtree} AS _subtree"
            ).distinct()
            nodes = _with_subtree_id(self._level(tier, level), config)
            nodes = null_safe_join(nodes, subtree_ids, subtree_ids.columns, "left_semi")
            subtrees = _rebuild_subtrees(nodes, config)
            if parents is None:
                roots = roots.selectExpr("tree", "digest AS top", "proof")
                parents = null_safe_join(subtrees, roots, ["tree"])
            else:
                parents = _extend_proofs(subtrees, parents, config)
        return _extend_proofs(targets, parents, config)

    def _level(self, tier: str, level: int) -> DataFrame:
        return _read_level(self._spark, self._version, tier, level * self.shape.stride)


def _doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def _hash_leaves(docs: DataFrame, config: TreeConfig) -> DataFrame:
    group = col(sql_name(config.group_by)).cast("string").alias("tree")
    return docs.select(group, _doc_id(), config.leaf().alias("digest"))


def _diff_key_counts(old: DataFrame, new: DataFrame, *keys: str) -> DataFrame:
    """Return the keys whose row counts differ, with the delta (new minus old) as ``more``."""
    deltas = old.selectExpr(*keys, "-1 AS more").union(new.selectExpr(*keys, "1"))
    return deltas.groupBy(*keys).agg(F.sum("more").alias("more")).filter("more != 0")


def _diff_leaves(old: DataFrame, new: DataFrame) -> DataFrame:
    diffs_by_id = _diff_key_counts(old, new, "doc_id", "tree", "digest").groupBy(
        "doc_id"
    )
    count_exprs = (
        "sum(greatest(more, 0)) AS n_added",
        "sum(greatest(-more, 0)) AS n_removed",
    )
    change_expr = (
        "if(n_removed = 0, 'added', if(n_added = 0, 'removed', 'altered')) AS change"
    )
    return diffs_by_id.agg(*map(expr, count_exprs)).selectExpr("*", change_expr)


def _hash_nodes(nodes: Column) -> Column:
    return sha2(array_join(nodes, ""), 256)


def _read_level(
    spark: SparkSession, version: Version, tier: str, height: int
) -> DataFrame:
    reader = spark.read.schema(f"{_NODE_SCHEMA}, {_LABEL_SCHEMAS[tier]}")
    return reader.parquet(version.path(f"{tier}_level_{height}"))


def _write_levels(
    nodes: DataFrame, version: Version, tier: str, config: TreeConfig
) -> tuple[int, DataFrame]:
    """Write levels until each tree is down to its root, and return the level count and the roots.

    The root of a shorter tree is carried up unchanged through the remaining levels.
    """
    for level in count():
        nodes.write.parquet(version.path(f"{tier}_level_{level * config.stride}"))
        nodes = _read_level(nodes.sparkSession, version, tier, level * config.stride)
        if nodes.filter("total > 1").isEmpty():
            return level + 1, nodes
        nodes = _rebuild_subtrees(_with_subtree_id(nodes, config), config).selectExpr(
            "tree",
            "position",
            f"(subtree.total - 1) div {config.span} + 1 AS total",
            f"subtree.level_{config.stride}[0] AS digest",
        )


def _with_subtree_id(nodes: DataFrame, config: TreeConfig) -> DataFrame:
    return nodes.withColumn("_subtree", expr(f"position div {config.span}"))


def _rebuild_subtrees(nodes: DataFrame, config: TreeConfig) -> DataFrame:
    """Rebuild all levels of each aligned ``subtree``, keyed by its root's ``tree``/``position``."""
    bottom_level = sort_array(collect_list(struct("position", "digest"))).digest
    subtrees = nodes.groupBy("tree", "_subtree", "total").agg(
        bottom_level.alias("level_0")
    )
    for level in range(config.stride):
        has_multiple_nodes = _has_multiple_nodes(col("total"), level, config)
        parent_level = _compute_parent_level(
            col(f"level_{level}"), has_multiple_nodes, config
        )
        subtrees = subtrees.withColumn(f"level_{level + 1}", parent_level)
    subtree_struct = struct(
        "total", *(f"level_{level}" for level in range(config.stride + 1))
    )
    return subtrees.select(
        "tree", col("_subtree").alias("position"), subtree_struct.alias("subtree")
    )


def _has_multiple_nodes(total: Column, level: int, config: TreeConfig) -> Column:
    """Check if multiple nodes remain ``level`` levels above a stored level of ``total`` nodes."""
    return total > config.fan_out**level


def _compute_parent_level(
    nodes: Column, has_multiple_nodes: Column, config: TreeConfig
) -> Column:
    starts = sequence(lit(1), size(nodes), lit(config.fan_out))
    digests = transform(
        starts, lambda start: _hash_nodes(F.slice(nodes, start, config.fan_out))
    )
    return when(has_multiple_nodes, digests).otherwise(nodes)


def _extend_proofs(
    nodes: DataFrame, parents: DataFrame, config: TreeConfig
) -> DataFrame:
    """Join nodes to their subtree's ``top`` and ``proof``, prepending the steps within it."""
    subtree, fan_out = col("_above"), config.fan_out

    def build_proof_step(level: int) -> Column:
        index = expr(f"int(position % {config.span} div {fan_out**level})")
        digests = subtree[f"level_{level}"]
        n_before = index % fan_out
        left_siblings = F.slice(digests, index - n_before + 1, n_before)
        return struct(
            left_siblings, F.slice(digests, index + 2, fan_out - n_before - 1)
        )

    levels = range(config.stride)
    n_steps = sum(
        _has_multiple_nodes(subtree.total, level, config).cast("int")
        for level in levels
    )
    steps = F.slice(
        array(*(build_proof_step(level).cast(PROOF_STEP_TYPE) for level in levels)),
        1,
        n_steps,
    )
    parents = parents.selectExpr(
        "tree", "position AS _subtree", "subtree AS _above", "top", "proof"
    )
    joined = null_safe_join(
        _with_subtree_id(nodes, config), parents, ["tree", "_subtree"]
    )
    return joined.select(*nodes.columns, "top", concat(steps, "proof").alias("proof"))
