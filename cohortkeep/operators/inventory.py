"""Exact and sketch-based inventory statistics for the archive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    lit,
    lower,
    spark_partition_id,
)

from cohortkeep.functions.columns import exprs, sql_text, total_bytes
from cohortkeep.functions.paths import basename
from cohortkeep.operators.manifest import attach_tissue_values
from cohortkeep.operators.relational import skew_join
from cohortkeep.sources.scratch import materialize

# Assays with a dedicated column in the donor matrix.
ASSAY_COLUMNS = {
    "n_genome": "wholeGenomeSeq",
    "n_exome": "exomeSeq",
    "n_optical": "wholeGenomeOpticalImaging",
    "n_targeted": "targetedSequencing",
}
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# HLL sketches with 2 ** 14 registers have a standard error of 0.8 percent.
SKETCH_LG_CONFIG_K = 14
SKETCH_COLUMNS = ("paths", "basenames", "checksums")


def rollup_storage(files: DataFrame) -> DataFrame:
    """Roll up file, checksum and byte counts by file type, submission, collection and overall."""
    keys = ("collection_id", "submission_id", "file_type")
    # A rollup of empty input has no grand total, so add a zero-weight placeholder row.
    placeholder = files.sparkSession.sql("SELECT 0 AS weight")
    return (
        files.selectExpr(*keys, "size", "lower(md5sum) AS md5", "1 AS weight")
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup(*keys)
        .agg(
            *exprs(
                """CASE grouping_id() WHEN 0 THEN 'file_type' WHEN 1 THEN 'submission'
                        WHEN 3 THEN 'collection' ELSE 'all' END AS level""",
                "sum(weight) AS n_files",
                "sum(weight) - count(size) AS n_unsized",
                "count(DISTINCT md5) AS n_checksums",
                f"{total_bytes('size')} AS total_bytes",
            )
        )
        .filter("n_files > 0 OR level = 'all'")
        .select("level", *keys, "n_files", "n_unsized", "n_checksums", "total_bytes")
    )


def find_duplicate_content(files: DataFrame) -> DataFrame:
    """Find content stored under multiple paths, with the path to keep and the reclaimable bytes."""
    return (
        files.filter("file_remote_path IS NOT NULL AND md5sum IS NOT NULL AND size > 0")
        .groupBy(lower("md5sum").alias("md5"), "size")
        .agg(
            *exprs(
                "count(DISTINCT file_remote_path) AS n_paths",
                "count(DISTINCT submission_id) AS n_submissions",
                "min(file_remote_path) AS keep_path",
            )
        )
        .filter("n_paths > 1")
        .withColumn("spare_bytes", expr("cast(size AS decimal(38, 0)) * (n_paths - 1)"))
    )


def count_assays_by_donor(files: DataFrame, tissues: DataFrame) -> DataFrame:
    """Count each donor's distinct files, samples and brain regions, and its files per assay.

    Rows are deduplicated by donor and value before counting, which distributes a hot donor across
    all tasks.
    """
    known_assays = ", ".join(map(sql_text, ASSAY_COLUMNS.values()))
    conditions = {
        column: f"assay = {sql_text(assay)}" for column, assay in ASSAY_COLUMNS.items()
    }
    conditions["n_other"] = f"(assay IN ({known_assays})) IS NOT true"
    stack_sql = """stack(3,
        'file', data_file, 'sample', sample_id_original, 'region', brain_region) AS (kind, item)"""
    return (
        attach_tissue_values(files, tissues, "brain_region")
        .selectExpr("subjectkey", "assay", stack_sql)
        .dropna(subset=["subjectkey", "item"])
        .groupBy("subjectkey", "kind", "item")
        .agg(
            *exprs(
                *(
                    f"any({condition}) AS {column}"
                    for column, condition in conditions.items()
                )
            )
        )
        .groupBy("subjectkey")
        .agg(
            *exprs(
                "count_if(kind = 'file') AS n_files",
                "count_if(kind = 'sample') AS n_samples",
                "count_if(kind = 'region') AS n_regions",
                *(
                    f"count_if(kind = 'file' AND {column}) AS {column}"
                    for column in conditions
                ),
            )
        )
    )


def build_collection_sketches(files: DataFrame) -> DataFrame:
    """Return each collection's file count and HLL sketches of paths, basenames and checksums."""
    values = ("file_remote_path", basename("file_remote_path"), lower("md5sum"))
    # HLL sketches ignore empty strings, so prefix every value with a character.
    sketches = (
        hll_sketch_agg(concat(lit("="), value), SKETCH_LG_CONFIG_K).alias(name)
        for name, value in zip(SKETCH_COLUMNS, values, strict=True)
    )
    return files.groupBy("collection_id").agg(count("*").alias("n_files"), *sketches)


def estimate_distinct_per_collection(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct counts of each collection."""
    estimates = (
        f"hll_sketch_estimate({name}) AS approx_{name}" for name in SKETCH_COLUMNS
    )
    return sketches.selectExpr(
        "'collection' AS scope", "collection_id", "n_files", *estimates
    )


def estimate_distinct_union(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct counts across collections by merging their sketches."""
    estimates = (
        f"hll_sketch_estimate(hll_union_agg({name})) approx_{name}"
        for name in SKETCH_COLUMNS
    )
    return sketches.selectExpr(
        "'all' AS scope",
        "'' AS collection_id",
        "coalesce(sum(n_files), 0) AS n_files",
        *estimates,
    )


def estimate_size_quantiles(files: DataFrame) -> DataFrame:
    """Return the size range and approximate quantiles of distinct files, per assay and format."""
    keys = ["assay", "file_format"]
    file_sizes = files.select(*keys, "data_file", "size").filter("size IS NOT NULL")
    file_sizes = materialize(
        file_sizes.fillna("unknown", keys).distinct().drop("data_file")
    )
    levels = ", ".join(map(str, QUANTILES.values()))
    stats = file_sizes.groupBy(*keys).agg(
        *exprs(
            "struct(count(*) AS n_files, min(size) AS min_size, max(size) AS max_size) AS exact",
            f"percentile_approx(double(size), array({levels}), {QUANTILE_ACCURACY}) AS estimates",
        )
    )
    # The sketch stores doubles, which lose precision for the largest sizes. Join each estimate
    # back to an actual file size.
    estimates = stats.selectExpr(
        *keys, "exact", "posexplode(estimates) AS (level, nearest)"
    )
    actual_sizes = file_sizes.selectExpr("*", "double(size) AS nearest")
    aggs = (
        f"min(size) FILTER (WHERE level = {i}) AS {name}"
        for i, name in enumerate(QUANTILES)
    )
    return (
        skew_join(actual_sizes, estimates, [*keys, "nearest"], "inner")
        .groupBy(*keys, "exact")
        .agg(*exprs(*aggs))
        .select(*keys, "exact.*", *QUANTILES)
    )


def find_frequent_basenames(files: DataFrame, min_share: float) -> DataFrame:
    """Return all basenames with at least ``min_share`` of the files, and none below half that.

    A fixed-size frequent-items sketch avoids counting every name. It is sized so that its error
    bound is under a quarter of ``min_share``. The per-task sketches are merged in two stages, so
    that no single task has to read them all.
    """
    k = math.ceil(2 / min_share)
    max_tracked = 8 * k
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    return (
        files.filter("file_remote_path IS NOT NULL")
        .withColumns(
            {"name": basename("file_remote_path"), "part": spark_partition_id() % 256}
        )
        .groupBy("part")
        .agg(
            *exprs(
                f"approx_top_k_accumulate(name, {max_tracked}) AS sketch",
                "count(*) AS n",
            )
        )
        # Without a grouping key, Spark would also try to merge the sketches of an empty task.
        .groupBy(lit(True))
        .agg(*exprs(f"{top_k_sql} AS top", "sum(n) AS n_total"))
        .selectExpr("inline(top) AS (basename, approx_count)", "n_total")
        .filter(col("approx_count") >= col("n_total") * (0.75 * min_share))
    )
