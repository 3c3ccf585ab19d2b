"""Exact Jaccard similarity self-join on word shingles, using token-combination prefix filtering.

1. Identical shingle sets are deduplicated, so any number of copies costs the same as one.
2. The rarest shingles are those exclusive to one set. They need no signature, and a set whose
   entire prefix is exclusive cannot match any other. This prunes most of a corpus.
3. The remaining sets sort their shingles by frequency and index a prefix (``prefix_signatures``).
4. Candidate pairs that share a signature are verified (``tiles``), and the resulting links are
   grouped into connected components.

Words are split on ASCII whitespace, with A to Z lowercased. Shingles are compared by their 64-bit
hashes. Nothing is sampled or capped.
"""

from __future__ import annotations

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, when

from cohortkeep.llm import set_classes
from cohortkeep.llm.corpus import select_keyed_texts, stage
from cohortkeep.llm.prefix_signatures import compute_signatures
from cohortkeep.llm.ragged import RaggedArray
from cohortkeep.llm.set_classes import (
    MIN_PERCENT,
    SET_KEY_COLUMNS,
    SET_KEY_SCHEMA,
    SHINGLE_WORDS,
    Clusters,
)
from cohortkeep.llm.shingles import count_exclusive_shingles, compute_shingle_sets
from cohortkeep.llm.tasks import Batches, apply_text_udf, map_batches, to_struct_array
from cohortkeep.llm.tiles import BLOCK_TOKENS, verify_candidates

_SETS_PER_BATCH = 256


def cluster_by_similarity(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    count_links: bool = False,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Link texts with a Jaccard similarity of at least ``min_percent`` and cluster them.

    A text shorter than ``shingle_words`` forms a single shingle. Null, empty and blank texts have
    no shingles and never match. The threshold is inclusive. Every row is a separate document, so
    duplicate rows link to each other. A row with a null ``doc_id`` links normally but never
    provides the component ID. Texts are never truncated. Extra columns are ignored regardless of
    name, and empty input returns an empty result.

    Args:
        count_links: Whether to add ``n_links``. Unlike clustering alone, counting takes time
            quadratic in the size of a near-duplicate group, though it is spread over many tasks.
        block_tokens: Size of a verification block. Does not affect the result.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ``doc_id`` in the connected
        component) and, if requested, ``n_links`` (the number of other rows that the row links to).
    """
    clusters = _build_clusters(
        docs, shingle_words, min_percent, count_links, block_tokens
    ).by_document()
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each cluster from ``cluster_by_similarity``.

    Null IDs sort last, and ties are broken by a hash of the text. Texts without words are all kept,
    except that rows with the same ID and text are always deduplicated. All columns are preserved.
    """
    return _build_clusters(
        docs, shingle_words, min_percent, False, BLOCK_TOKENS
    ).first_rows(docs)


def _build_clusters(
    docs: DataFrame, width: int, percent: int, all_links: bool, block_tokens: int
) -> Clusters:
    set_classes.validate_similarity_params(width, percent)
    texts = select_keyed_texts(docs)
    set_key = apply_text_udf(
        docs.sparkSession, partial(_summarize_shingle_sets, width), SET_KEY_SCHEMA
    ).alias("set")
    members = stage(texts.select("row", set_key).select("row", "set.*"))
    distinct_sets = set_classes.deduplicate_sets(members)
    exclusive_counts = count_exclusive_shingles(
        texts, width, members.agg(F.sum("size")).first()[0] or 0
    )
    # The counts are keyed by half of the digest, so they are unreliable when two sets collide on it.
    is_unique_digest = count("*").over(Window.partitionBy("digest")) == 1
    nodes = stage(
        distinct_sets.join(exclusive_counts, "digest", "left")
        .withColumn("n_private", when(is_unique_digest, col("n_private")))
        .filter(f"100 * (size - coalesce(n_private, 0)) >= {percent} * size")
        .select(
            *SET_KEY_COLUMNS,
            "row",
            "copies",
            monotonically_increasing_id().alias("node"),
        )
    )
    token_sets = set_classes.shared_tokens(texts, nodes, width, percent)
    signature_fn = partial(_compute_signatures, percent=percent)
    postings = stage(
        map_batches(token_sets, signature_fn, "node bigint, signature bigint")
    )
    links = verify_candidates(
        token_sets.drop("frequencies"), postings, percent, all_links, block_tokens
    )
    return Clusters.from_links(members, distinct_sets, nodes, links)


def _summarize_shingle_sets(width: int, texts: pa.Array) -> pa.Array:
    return to_struct_array(
        **set_classes.compute_set_keys(compute_shingle_sets(texts, width))
    )


def _compute_signatures(batches: Batches, percent: int) -> Batches:
    for input_batch in batches:
        for start in range(0, len(input_batch), _SETS_PER_BATCH):
            batch = input_batch.slice(start, _SETS_PER_BATCH)
            columns = (
                RaggedArray.of_lists(batch[name]).rows()
                for name in ("tokens", "frequencies")
            )
            signatures = [
                compute_signatures(*row, percent)
                for row in zip(*columns, batch["size"].to_pylist())
            ]
            nodes = np.repeat(
                batch["node"].to_numpy(), [len(row) for row in signatures]
            )
            flat_signatures = np.fromiter(
                chain.from_iterable(signatures), np.int64, len(nodes)
            )
            yield pa.record_batch({"node": nodes, "signature": flat_signatures})
