"""Session-level tuning configs that affect query plans and file layout, but never results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """An integer Spark session config, with its key and default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Target number of rows per partition of a stored table.
PARTITION_ROWS = IntSetting("spark.cohortkeep.partitionRows", 250_000)
# Inputs up to this size are read and shuffled in full, since pruning costs more than it saves.
SMALL_INPUT_BYTES = IntSetting("spark.cohortkeep.smallInputBytes", 32 << 20)
# Number of bytes of a large text file that a task holds in memory at a time.
CHUNK_BYTES = IntSetting("spark.cohortkeep.pieceBytes", 4 << 20)
# Maximum Bloom filter size. Reuses Spark's runtime filter config, which defaults to 8 MB.
BLOOM_FILTER_BITS = IntSetting(
    "spark.sql.optimizer.runtime.bloomFilter.maxNumBits", 1 << 26
)
