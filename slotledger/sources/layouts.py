"""Partition layouts for tables that grow over time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

PARTITION_COLUMN = "part_id"

# Four million slots take a few hundred MB in the fact table. Partition IDs wrap around at
# MAX_ID_RANGES, which bounds a table's directory count even when its IDs are sparse.
LOG2_IDS_PER_RANGE = 22
MAX_ID_RANGES = 2**16


@dataclass(frozen=True)
class PartitionLayout:
    """A table's partitioning scheme.

    Attributes:
        number: SQL expression for a row's partition ID; nulls get their own partition.
        folders_by: Optional subpartition column that readers can use for partition pruning.
    """

    number: str
    folders_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [PARTITION_COLUMN, *filter(None, [self.folders_by])]

    def cluster(self, df: DataFrame) -> DataFrame:
        """Add the partition ID and rebalance by partition columns, unless ``df`` has the ID."""
        if PARTITION_COLUMN in df.columns:
            return df
        return self.label(df).hint("rebalance", *self.columns)

    def label(self, df: DataFrame) -> DataFrame:
        """Add the partition ID so writes skip the shuffle. Each task should span few partitions."""
        return df.withColumn(PARTITION_COLUMN, self._number())

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partition directory names for the rows in ``df``."""
        partition_ids = df.select(self._number()).distinct().collect()
        return {
            f"{PARTITION_COLUMN}={partition_id}" for (partition_id,) in partition_ids
        }

    def _number(self) -> Column:
        return coalesce(expr(self.number), lit(-1))


def by_id_range(id_col: str, folders_by: str | None = None) -> PartitionLayout:
    """Partition by ID range. IDs increase over time, so nightly changes touch few partitions."""
    return PartitionLayout(
        f"pmod(shiftright({id_col}, {LOG2_IDS_PER_RANGE}), {MAX_ID_RANGES})", folders_by
    )


def by_month(time_col: str) -> PartitionLayout:
    return PartitionLayout(f"year({time_col}) * 100 + month({time_col})")


BY_SLOT = by_id_range("appointment_id")
