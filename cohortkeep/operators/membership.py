"""A Bloom filter over a table's keys, used to drop wide rows at scan time, before any join.

Spark only injects runtime Bloom filters for a few kinds of inner join. This one is an ordinary
predicate: its bits are aggregated by Spark and passed to the scan as a scalar subquery.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    expr,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from cohortkeep.functions.columns import exprs, sql_name
from cohortkeep.operators.relational import first_per_key, skew_join
from cohortkeep.sources.scratch import materialize, materialize_as_table
from cohortkeep.tuning import BLOOM_FILTER_BITS

# Each key sets four bits of one 64-bit word. At four keys per word, the false positive rate is
# 1 in 200. At 32 it exceeds 50 percent, and the filter is no longer worth building.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 32


def exceeds_bloom_capacity(keys: DataFrame) -> bool:
    """Check whether there are too many keys for the largest filter. Triggers a count."""
    return keys.count() > BLOOM_FILTER_BITS.of(keys.sparkSession) // 64 * _KEYS_PER_WORD


def bloom_might_contain(keys: DataFrame) -> Column:
    """Return a null-safe predicate for whether a row may match ``keys`` on its columns.

    There are no false negatives but some false positives, so an exact join must follow. The filter
    is capped at ``BLOOM_FILTER_BITS``: more keys only raise the false positive rate, at worst until
    every row passes. The keys are read twice, eagerly.
    """
    spark, n_keys = keys.sparkSession, keys.count()
    n_words = max(
        min(n_keys // _KEYS_PER_WORD + 1, BLOOM_FILTER_BITS.of(spark) // 64), 1
    )
    if not 0 < n_keys <= n_words * _MAX_KEYS_PER_WORD:
        return lit(n_keys > 0)

    # Equal numbers of different types hash differently, so cast the columns to the key types.
    key_hash = xxhash64(
        *(col(sql_name(key.name)).cast(key.dataType) for key in keys.schema)
    )
    word_index = (shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words).cast("int")
    offsets = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bit_masks = (call_function("shiftleft", expr("1L"), offset) for offset in offsets)
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)

    words = (
        keys.select(word_index.alias("word"), mask.alias("bits"))
        .union(spark.range(n_words).selectExpr("int(id)", "0L"))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    bitset = words.selectExpr(
        "sort_array(collect_list(struct(word, bits))).bits AS words"
    )
    return get(materialize(bitset).scalar(), word_index).bitwiseAND(mask) == mask


def bloom_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left ``skew_join`` a stored table that few rows match, shuffling only the likely matches."""
    might_match = bloom_might_contain(lookup_df.select(key))
    joined = skew_join(df.filter(might_match), lookup_df, [key])
    return joined.unionByName(df.filter(~might_match), allowMissingColumns=True)


def select_one_per_key(
    df: DataFrame, key: str, selected_keys: DataFrame, row_keys: DataFrame | None = None
) -> DataFrame:
    """Return one row for each non-null ``key`` in ``selected_keys``, with minimal shuffling.

    The first Bloom filter holds the keys that are unselected or duplicated. Rows that do not match
    it are selected and unique, so they pass straight through. The second filter holds the selected
    keys that match the first: duplicates and a few false positives. A second scan sends only their
    rows to an exact join, which drops any others. If the filters saturate, more rows go through the
    join, at worst all of them.

    Args:
        row_keys: The key of every row in ``df``, if that is cheaper to read than ``df`` itself.
    """
    key_stats = materialize_as_table(
        (df if row_keys is None else row_keys)
        .selectExpr(key, "false AS _chosen")
        .union(selected_keys.selectExpr(key, "true"))
        .groupBy(key)
        .agg(*exprs("any(_chosen) AS _is_chosen", "count_if(NOT _chosen) AS _n_rows"))
    )
    needs_check = bloom_might_contain(
        key_stats.filter("NOT _is_chosen OR _n_rows > 1").select(key)
    )
    recheck_keys = key_stats.filter("_is_chosen").filter(needs_check).select(key)
    deduped = first_per_key(
        df.filter(needs_check & bloom_might_contain(recheck_keys)), [key], [key]
    )
    return df.filter(~needs_check).unionByName(
        deduped.join(recheck_keys, key, "left_semi")
    )
