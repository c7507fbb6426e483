"""Detect hot keys that have too many rows for a single task.

Detection is based on a sample. It only affects partitioning, never query results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, col, count, desc, xxhash64

SAMPLE_SHARE = 0.01

# Keys with fewer rows cannot overload a task, regardless of their share of the data.
MIN_HOT_ROWS = 1_000

# Any key beyond this limit has under 0.1% of the rows and is left to adaptive query execution.
MAX_HOT_KEYS = 1_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_hot_key_predicate(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Build a non-nullable predicate for keys that would fill at least half a shuffle partition.

    Null is treated as a regular key. Returns None if there are no hot keys.
    """
    key_hash = xxhash64(*key)
    top_counts = (
        df.select(key_hash.alias("key_hash"))
        .sample(SAMPLE_SHARE, seed=0)
        .rollup("key_hash")
        .agg(count("*").alias("rows"))
        .filter(col("rows") >= MIN_HOT_ROWS * SAMPLE_SHARE)
        .orderBy(desc("rows"), asc_nulls_first("key_hash"))
        .take(1 + MAX_HOT_KEYS)
    )
    if not top_counts:
        return None
    sample_total, *key_counts = top_counts
    threshold = sample_total.rows / get_shuffle_partitions(df.sparkSession) / 2
    hot_hashes = [row.key_hash for row in key_counts if row.rows >= threshold]
    return key_hash.isin(hot_hashes) if hot_hashes else None
