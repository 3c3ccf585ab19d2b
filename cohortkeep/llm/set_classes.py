"""Exact steps shared by all text similarity searches, from candidates to document clusters.

A document is identified by ``row``, and its shingle set by a 128-bit digest and its size. Identical
sets are deduplicated, so any number of copies costs the same as one. Each candidate set gets a
numeric ``node`` ID, and shingles are stored and compared only for these nodes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, lit, struct

from cohortkeep.llm.corpus import filter_by_row_keys, stage
from cohortkeep.llm.ragged import RaggedArray
from cohortkeep.llm.shingles import compute_set_digests, compute_shingle_sets
from cohortkeep.llm.tasks import Batches, map_batches, split_batches
from cohortkeep.operators.graph import connected_components
from cohortkeep.operators.membership import bloom_might_contain
from cohortkeep.operators.relational import skew_join

SHINGLE_WORDS = 5
MIN_PERCENT = 80

SET_KEY_COLUMNS = ["digest", "digest_rest", "size"]
SET_KEY_SCHEMA = "digest bigint, digest_rest bigint, size bigint"


class Clusters(NamedTuple):
    """Clustering result: ``members`` maps rows to sets, and ``sets`` non-empty sets to clusters."""

    members: DataFrame
    sets: DataFrame

    @classmethod
    def from_links(
        cls,
        members: DataFrame,
        distinct_sets: DataFrame,
        nodes: DataFrame,
        links: DataFrame,
    ) -> Clusters:
        """Label each distinct set with the ``first`` row of its component of verified links."""
        components = connected_components(links.selectExpr("node AS a", "root AS b"))
        linked = stage(
            nodes.join(
                links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node"
            )
            .join(components, "node", "left")
            .withColumn("component", coalesce("component", "node"))
        )
        representatives = linked.groupBy("component").agg(F.min("row").alias("first"))
        linked = skew_join(linked, representatives, ["component"]).select(
            *SET_KEY_COLUMNS, "first", "n_links"
        )
        sets = distinct_sets.join(linked, SET_KEY_COLUMNS, "left").selectExpr(
            *SET_KEY_COLUMNS,
            "coalesce(first, row) AS first",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
        )
        return cls(members, sets)

    def by_document(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` found per row."""
        return skew_join(self.members, self.sets, SET_KEY_COLUMNS).select(
            "row.doc_id",
            col("size").alias("n_shingles"),
            coalesce("first", "row").doc_id.alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    def first_rows(self, docs: DataFrame) -> DataFrame:
        """Return the first row of each cluster, plus one copy of each distinct row with no words."""
        empty_rows = self.members.filter("size = 0").select("row")
        return filter_by_row_keys(
            docs, empty_rows.union(self.sets.select("first")), self.members
        )


def validate_similarity_params(shingle_words: int, min_percent: int) -> None:
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the percentage must be from 1 to 100."
        )


def compute_set_keys(sets: RaggedArray) -> dict[str, np.ndarray]:
    """Compute the ``SET_KEY_COLUMNS`` values for each set."""
    return dict(
        zip(SET_KEY_COLUMNS, (*compute_set_digests(sets), sets.lengths), strict=True)
    )


def deduplicate_sets(members: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each non-empty set with its first ``row``, ``copies`` count and extra aggregates."""
    sets = members.filter("size > 0").groupBy(*SET_KEY_COLUMNS)
    return sets.agg(F.min("row").alias("row"), count("*").alias("copies"), *extra_aggs)


def shared_tokens(
    texts: DataFrame, nodes: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the ``tokens`` each node shares with other nodes, and their ``frequencies``.

    Nodes that share less than ``percent`` percent of their shingles are pruned, since they cannot
    reach the similarity threshold with any other node.
    """
    tokens = _compute_node_tokens(texts, nodes, width).selectExpr(
        "node", "explode(tokens) AS token"
    )
    frequencies = tokens.groupBy("token").agg(count("*").alias("n")).filter("n > 1")
    return stage(
        skew_join(tokens, frequencies, ["token"], "inner")
        .groupBy("node")
        .agg(collect_list(struct("token", "n")).alias("shared"))
        .join(nodes, "node")
        .filter(f"100 * size(shared) >= {percent} * size")
        .selectExpr(
            "node",
            "size",
            "copies",
            "shared.token AS tokens",
            "shared.n AS frequencies",
        )
    )


def _compute_node_tokens(texts: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Compute each ``node``'s ``tokens``. A Bloom filter first drops almost all other texts."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            tokens = compute_shingle_sets(batch["text"], width).as_lists()
            yield pa.record_batch({"row": batch["row"], "tokens": tokens})

    schema = f"row {texts.schema['row'].dataType.simpleString()}, tokens array<bigint>"
    candidates = map_batches(
        texts.filter(bloom_might_contain(nodes.select("row"))), shingle_batches, schema
    )
    return stage(
        candidates.dropDuplicates(["row"]).join(nodes, "row").select("node", "tokens")
    )
