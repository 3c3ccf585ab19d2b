"""Near-duplicate removal using LSH banding over SetSketch registers.

1. Each text's word shingles are summarized as a 504-byte sketch (``set_sketch``). For most texts
   only the sketch is shuffled, which is the advantage over the exact ``jaccard_join``.
2. Sets that match on all registers in a band are assigned to the same bucket.
3. Within a bucket, a joint likelihood test on pairs of sketches prunes sets with no similar
   candidate. Hot buckets that are too large for one task skip this filter and keep all their sets.
4. The remaining candidates are re-shingled and verified exactly, in tiles of bounded size.

There are no false positives. Banding and the likelihood test each miss a pair at the threshold with
probability below ``MAX_MISS_PROBABILITY``, and more similar pairs far less often. Buckets are never
truncated or dropped.

A sketch depends only on its text, so sketches can be persisted and reused. A later run on an
updated corpus, or with a different threshold, only performs step 1 for new texts.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from cohortkeep.llm import set_classes
from cohortkeep.llm.corpus import select_keyed_texts, stage
from cohortkeep.llm.ragged import RaggedArray
from cohortkeep.llm.set_classes import (
    MIN_PERCENT,
    SET_KEY_SCHEMA,
    SHINGLE_WORDS,
    Clusters,
)
from cohortkeep.llm.set_sketch import REGISTERS, SketchComparison, compute_sketches
from cohortkeep.llm.shingles import compute_shingle_sets
from cohortkeep.llm.tasks import Batches, apply_text_udf, map_batches, to_struct_array
from cohortkeep.llm.tiles import BLOCK_TOKENS, verify_candidates
from cohortkeep.operators.hot_keys import spread
from cohortkeep.operators.membership import bloom_might_contain
from cohortkeep.operators.relational import first_per_key, skew_join

MAX_MISS_PROBABILITY = 1e-8
HOT_BUCKET_THRESHOLD = 256


def sketch_texts(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Compute a sketch per row. Persist the result to pass it to later runs as ``sketches``.

    Args:
        sketches: Cached output of a previous run on any rows. Sketches with a matching ID, text and
            shingle length are reused, and the rest are ignored. Does not affect the result.
    """
    texts = select_keyed_texts(docs)
    if sketches is None:
        return _sketched(texts, shingle_words).withColumn(
            "shingle_words", lit(shingle_words)
        )
    row_keys = stage(texts.select("row"))
    cached = sketches.filter(f"shingle_words = {shingle_words}")
    missing_keys = stage(
        skew_join(row_keys, cached.select("row").distinct(), ["row"], "left_anti")
    )
    computed = _sketched(texts.filter(bloom_might_contain(missing_keys)), shingle_words)
    deduplicated = first_per_key(
        computed.union(cached.select(computed.columns)), ["row"], ["size"]
    )
    return skew_join(row_keys, deduplicated, ["row"], "inner").withColumn(
        "shingle_words", lit(shingle_words)
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Cluster texts by linking pairs whose shingle Jaccard similarity is at least ``min_percent``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words``
    forms a single shingle, and text is never truncated. Null, empty and blank texts have no
    shingles and never match. The threshold is inclusive. Duplicate rows each get the same result. A
    row with a null ``doc_id`` is linked normally but never supplies the cluster ID. Extra columns
    are ignored regardless of name, and empty input produces empty output.

    Args:
        hot_bucket_threshold: Maximum number of sets in a bucket for one task to prefilter by sketch.
        sketches: See ``sketch_texts``.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the connected
        component), and ``kept`` (whether the row is its cluster's representative).
    """
    clusters = _build_clusters(
        docs, shingle_words, min_percent, hot_bucket_threshold, sketches
    ).by_document()
    return clusters.drop("n_links").withColumn("kept", expr("doc_id <=> component_id"))


def deduplicate(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``cluster_near_duplicates`` cluster.

    Null IDs sort last, and ties are broken by text hash. Texts without words are all kept, except
    that rows with the same ID and text are always deduplicated. All input columns are preserved.
    """
    return _build_clusters(
        docs, shingle_words, min_percent, HOT_BUCKET_THRESHOLD, sketches
    ).first_rows(docs)


def choose_band_width(jaccard: float) -> int:
    """Return the widest band, in registers, that meets ``MAX_MISS_PROBABILITY`` at ``jaccard``."""
    for width in range(REGISTERS, 0, -1):
        if (1 - jaccard**width) ** (REGISTERS // width) <= MAX_MISS_PROBABILITY:
            return width
    raise ValueError(
        f"Sketches cannot reliably find sets that are only {jaccard:.0%} alike."
    )


def _build_clusters(
    docs: DataFrame,
    width: int,
    percent: int,
    hot_bucket_threshold: int,
    sketches: DataFrame | None,
) -> Clusters:
    set_classes.validate_similarity_params(width, percent)
    texts = select_keyed_texts(docs)
    members = stage(sketch_texts(docs, width, sketches).drop("shingle_words"))
    distinct_sets = set_classes.deduplicate_sets(
        members, any_value("registers").alias("registers")
    )
    distinct_sets = stage(
        distinct_sets.withColumn("node", monotonically_increasing_id())
    )

    buckets = _find_shared_buckets(distinct_sets, choose_band_width(percent / 100))
    is_hot = col("n_sets") > hot_bucket_threshold
    prefiltered = _prefilter_postings(
        buckets.filter(~is_hot), distinct_sets, percent / 100
    )
    postings = stage(
        prefiltered.union(buckets.filter(is_hot).select(prefiltered.columns))
    )

    nodes = stage(
        distinct_sets.drop("registers").join(postings.select("node").distinct(), "node")
    )
    sets = set_classes.shared_tokens(texts, nodes, width, percent).drop("frequencies")
    postings = stage(postings.join(sets, "node", "left_semi"))
    links = verify_candidates(
        sets, postings, percent, all_links=False, block_tokens=BLOCK_TOKENS
    )
    return Clusters.from_links(members, distinct_sets, nodes, links)


def _sketched(texts: DataFrame, width: int) -> DataFrame:
    schema = f"{SET_KEY_SCHEMA}, registers binary"
    summary = apply_text_udf(
        texts.sparkSession, partial(_summarize_shingle_sets, width), schema
    ).alias("set")
    return texts.select("row", summary).select("row", "set.*")


def _summarize_shingle_sets(width: int, texts: pa.Array) -> pa.Array:
    sets = compute_shingle_sets(texts, width)
    registers = pa.array(map(np.ndarray.tobytes, compute_sketches(sets)), pa.binary())
    return to_struct_array(**set_classes.compute_set_keys(sets), registers=registers)


def _find_shared_buckets(sets: DataFrame, width: int) -> DataFrame:
    """Return ``node``, band ``signature`` and ``n_sets`` for buckets containing multiple sets."""
    bands = sets.select(
        "*", explode(lit(list(range(REGISTERS // width)))).alias("band")
    )
    band_registers = substring("registers", 2 * width * col("band") + 1, 2 * width)
    postings = bands.select("node", xxhash64("band", band_registers).alias("signature"))
    bucket_sizes = stage(
        postings.groupBy("signature").agg(expr("count(*) n_sets")).filter("n_sets > 1")
    )
    candidates = postings.filter(bloom_might_contain(bucket_sizes.select("signature")))
    return stage(skew_join(candidates, bucket_sizes, ["signature"], "inner"))


def _prefilter_postings(
    buckets: DataFrame, sets: DataFrame, jaccard: float
) -> DataFrame:
    """Filter bounded-size buckets to postings whose set may match another in the same bucket.

    Near-duplicates share many bands, so buckets with identical members are deduplicated first.
    """
    bucket_nodes = buckets.groupBy("signature").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    distinct_buckets = bucket_nodes.groupBy("nodes").agg(
        F.min("signature").alias("signature")
    )
    members = distinct_buckets.select("signature", explode("nodes").alias("node")).join(
        sets, "node"
    )
    grouped = spread(members, "signature").groupBy("signature")
    grouped = grouped.agg(
        collect_list(struct("node", "size", "registers")).alias("sets")
    )
    return map_batches(
        grouped,
        partial(_prefilter_buckets, jaccard=jaccard),
        "node bigint, signature bigint",
    )


def _prefilter_buckets(batches: Batches, jaccard: float) -> Batches:
    """Compare each set with the others in its bucket, stopping at the first possible match."""
    for batch in batches:
        nodes, sizes, registers = batch["sets"].flatten().flatten()
        sizes = sizes.to_numpy()
        lengths = batch["sets"].value_lengths().to_numpy()
        registers = (
            RaggedArray.of_bytes(registers).values.view("<u2").reshape(-1, REGISTERS)
        )
        bucket_indices = np.repeat(np.arange(len(batch)), lengths)
        starts = (lengths.cumsum() - lengths)[bucket_indices]
        lengths = lengths[bucket_indices]
        has_match = np.zeros(len(nodes), bool)
        pending = np.arange(len(nodes))
        shift = 1
        while len(pending := pending[~has_match[pending] & (shift < lengths[pending])]):
            others = (
                starts[pending] + (pending - starts[pending] + shift) % lengths[pending]
            )
            comparison = SketchComparison(
                registers[pending], registers[others], sizes[pending], sizes[others]
            )
            may_match = comparison.may_reach(jaccard, MAX_MISS_PROBABILITY)
            has_match[pending[may_match]] = has_match[others[may_match]] = True
            shift += 1
        postings = pa.record_batch(
            {"node": nodes, "signature": batch["signature"].take(bucket_indices)}
        )
        yield postings.filter(has_match)
