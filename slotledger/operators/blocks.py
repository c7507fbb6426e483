"""Co-partitioned joins that shuffle a wide DataFrame only once across several tables.

Rows are partitioned into blocks of contiguous ids, and the other tables are shuffled to match.
The result can also be written by id range without another shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    call_function,
    col,
    collect_set,
    explode,
    expr,
    lit,
    percentile_approx,
    pmod,
    zeroifnull,
)

from slotledger.operators.joins import is_small

BLOCK_COLUMN = "_block"

# Smaller partitions add task overhead and small files. Larger ones would not fit in memory: a task
# that writes to many directories sorts its joined rows, at about 1 kB each including hash tables.
MIN_TASK_ROWS = 20_000
MAX_TASK_ROWS = 300_000

# A hash table cannot spill, so use a sort-merge join if any partition has more ids than this.
MAX_HASHED_IDS = 2 * MAX_TASK_ROWS

_QUANTILES = 1_000
_MAX_WIDTH = 2**62

# A function that left joins slots to a table keyed by appointment_id.
Attach = Callable[[DataFrame, DataFrame], DataFrame]


def attach_by_slot(slots: DataFrame, other: DataFrame) -> DataFrame:
    """Left join on appointment_id; the ``Attach`` for slots that are not block-partitioned."""
    return slots.join(other, "appointment_id", "left")


@dataclass(frozen=True)
class IdBlockPartitioner:
    """Assigns ranges of ``width`` integer ``key`` values round-robin to ``tasks`` partitions."""

    key: str
    width: int
    tasks: int

    @classmethod
    def fitted_to(cls, df: DataFrame, key: str) -> IdBlockPartitioner:
        """Create a partitioner whose densest block holds about one partition's share of ``df``.

        This affects only partitioning, never results.
        """
        percentiles = ", ".join(
            f"{step / _QUANTILES}d" for step in range(_QUANTILES + 1)
        )
        quantiles = percentile_approx(key, expr(f"array({percentiles})"))
        count, bounds = df.agg(F.count(key), quantiles).first()
        cores = df.sparkSession.sparkContext.defaultParallelism
        # Use at least two partitions, as Spark would reshuffle a single partition for each join.
        tasks = max(2, ceil(count / MAX_TASK_ROWS), min(cores, count // MIN_TASK_ROWS))
        stride = max(1, _QUANTILES // tasks)
        min_span = min(
            (high - low for low, high in pairwise((bounds or [])[::stride])), default=0
        )
        return cls(
            key, min(min_span * _QUANTILES // (stride * tasks) + 1, _MAX_WIDTH), tasks
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by id block, unless it is already block-partitioned."""
        if BLOCK_COLUMN in df.columns:
            return df
        return self._send(df.withColumn(BLOCK_COLUMN, self._task()))

    def attach(self, partitioned: DataFrame, other: DataFrame) -> DataFrame:
        """Left join on the id, shuffling only ``other``."""
        return partitioned.join(self.deal(other), [BLOCK_COLUMN, self.key], "left")

    def attach_hashed(self, partitioned: DataFrame, other: DataFrame) -> DataFrame:
        """Run ``attach`` as a shuffle hash join, streaming ``partitioned`` without sorting it.

        ``other`` is the in-memory build side and must have one row per id. If it has ids missing
        from ``partitioned``, check ``can_hash`` first.
        """
        return self.attach(partitioned, self.deal(other).hint("shuffle_hash"))

    def can_hash(self, df: DataFrame) -> bool:
        """Return whether each partition's hash table can hold one row per distinct id in ``df``.

        This affects only the join strategy, never results.
        """
        ids = df.select(self.key)
        id_counts = ids.groupBy(self._task()).agg(
            approx_count_distinct(self.key).alias("ids")
        )
        return is_small(ids) or id_counts.filter(col("ids") > MAX_HASHED_IDS).isEmpty()

    def look_up(
        self,
        partitioned: DataFrame,
        dimension: DataFrame,
        on: str,
        keys_from: DataFrame,
    ) -> DataFrame:
        """Left join on another key, copying each ``dimension`` row once per partition that uses it.

        No partition receives more keys than it has rows, regardless of skew. ``keys_from`` holds
        the same rows as ``partitioned``, before any shuffle.
        """
        key_partitions = keys_from.groupBy(on).agg(
            collect_set(self._task()).alias(BLOCK_COLUMN)
        )
        # Sort similar rows together for much better shuffle compression.
        matched = dimension.join(key_partitions, on).sortWithinPartitions(
            dimension.drop(on).columns
        )
        replicated = matched.withColumn(BLOCK_COLUMN, explode(BLOCK_COLUMN))
        return partitioned.join(
            self._send(replicated).hint("shuffle_hash"), [BLOCK_COLUMN, on], "left"
        )

    def _task(self) -> Column:
        block = call_function("div", zeroifnull(self.key), lit(self.width))
        return pmod(block, self.tasks).cast("int")

    def _send(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.tasks, BLOCK_COLUMN)
