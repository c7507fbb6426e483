"""Running aggregates and as-of joins for skewed keys.

A window with ``partitionBy(patient_id)`` sorts all of a patient's rows in one task, and the
placeholder patient may account for a third of the table. This module range-partitions hot keys
into evenly sized blocks. Each block evaluates its own window and combines the result with the
aggregates carried over from the key's other blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from slotledger.operators.frames import materialize, union_all
from slotledger.operators.joins import join_on
from slotledger.operators.skew import build_hot_key_predicate, get_shuffle_partitions

Order = Sequence[Column | str]

_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a key's rows strictly before or after the current row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[Column | str], Column] = asc

    def over(self, value: Column | str, key: Sequence[str], order: Order) -> Column:
        window = Window.partitionBy(*key).orderBy(*map(self.direction, order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column | str) -> RunningAggregate:
    """Build a running sum over the preceding rows, which is 0 for a key's first row."""
    return RunningAggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b, lit(0)))


def max_before(value: Column | str) -> RunningAggregate:
    """Build a running maximum of the preceding non-null values (null if there are none)."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column | str) -> RunningAggregate:
    """Build a running minimum of the following non-null values (null if there are none)."""
    return RunningAggregate(value, F.min, least, desc)


def with_running(
    rows: DataFrame,
    key: Sequence[str],
    order: Order,
    keys_from: DataFrame | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, treating null as a regular key.

    Only hot keys are split into blocks. Other keys use a standard window with a single shuffle.

    Args:
        rows: read up to four times, so materialize it first if it is expensive to compute.
        order: sort columns (ascending, nulls first). Must be unique within a key.
        keys_from: a DataFrame with the same hot keys that is cheaper to sample.
    """
    window_cols = {
        name: agg.combine(agg.over(agg.value, key, order), lit(None))
        for name, agg in columns.items()
    }
    is_hot = build_hot_key_predicate(rows if keys_from is None else keys_from, key)
    if is_hot is None:
        return rows.withColumns(window_cols)
    hot_df = with_running_in_blocks(rows.filter(is_hot), key, order, **columns)
    return rows.filter(~is_hot).withColumns(window_cols).unionByName(hot_df)


def with_running_in_blocks(
    rows: DataFrame, key: Sequence[str], order: Order, **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates like ``with_running``, treating every key as hot (e.g. clinics)."""
    # Materialize so both reads below see the same block boundaries, even after a retry.
    blocks_df = materialize(
        rows.repartitionByRange(*key, *order).withColumn(
            _BLOCK_COLUMN, spark_partition_id()
        )
    )
    # Only a block's first and last keys can span blocks, so this has at most two rows per block.
    carryover_df = broadcast(_aggregate_across_blocks(blocks_df, key, columns))
    result_cols = [
        agg.combine(
            agg.over(agg.value, [_BLOCK_COLUMN, *key], order), col(f"_carried_{name}")
        ).alias(name)
        for name, agg in columns.items()
    ]
    # Partition directly by block id; hash partitioning would put several blocks in one task.
    partitioned_df = blocks_df.repartitionById(
        get_shuffle_partitions(rows.sparkSession), _BLOCK_COLUMN
    )
    joined_df = join_on(
        partitioned_df, carryover_df, [_BLOCK_COLUMN, *key], "left", null_safe=True
    )
    return joined_df.select(*rows.columns, *result_cols)


def with_next_event(
    rows: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    tie_break: str,
    name: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """As-of join each row to its key's first event strictly after ``time`` (null if none).

    Both DataFrames must have the ``key``, ``time`` and ``tie_break`` columns. Among simultaneous
    events, the lowest ``tie_break`` is chosen. The struct column ``name`` holds the event's non-key
    columns. Rows and events are unioned and sorted, which avoids generating row-event pairs.
    """
    payload_cols = [
        column for column in events.columns if column not in (*key, time, tie_break)
    ]
    event_struct = struct(time, tie_break, *payload_cols).alias("_event")
    timeline_df = union_all([rows, events.select(*key, time, tie_break, event_struct)])
    is_input_row = col("_event").isNull()
    order = [time, is_input_row, tie_break]
    matched_df = with_running(
        timeline_df, key, order, keys_from, **{name: min_after("_event")}
    )
    return matched_df.filter(is_input_row).drop("_event")


def _aggregate_across_blocks(
    blocks_df: DataFrame, key: Sequence[str], columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Compute each block's carryover aggregates for keys that span multiple blocks."""
    block_totals_df = blocks_df.groupBy(_BLOCK_COLUMN, *key).agg(
        *[
            agg.aggregate(agg.value).alias(f"_total_{name}")
            for name, agg in columns.items()
        ]
    )
    carryover_cols = [
        agg.over(f"_total_{name}", key, [_BLOCK_COLUMN]).alias(f"_carried_{name}")
        for name, agg in columns.items()
    ]
    is_split = count(_BLOCK_COLUMN).over(Window.partitionBy(*key)) > 1
    return (
        block_totals_df.select(
            _BLOCK_COLUMN, *key, *carryover_cols, is_split.alias("_is_split")
        )
        .filter("_is_split")
        .drop("_is_split")
    )
