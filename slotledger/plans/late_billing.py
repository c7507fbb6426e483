"""Incremental loading of late-arriving claims into the billing signals, fact and review queue.

Claims can post weeks after the visit. Duplicate lines all count, so previously processed lines
cannot be identified by content. Instead, each table has a checkpoint of line counts per posting
date. When the feed exceeds a date's count, the slots billed on that date are re-aggregated from
all their lines. Loads can therefore overlap or be replayed, and lines can arrive long after their
posting date. The feed is assumed to be append-only.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date, zeroifnull

from slotledger.functions.billing import HINT_BY_SIGNAL, billing_hint, to_money_total
from slotledger.functions.times import in_period
from slotledger.models.queue import review_queue
from slotledger.models.release import BILLED_DAYS, FACT, QUEUE, summaries_in_step
from slotledger.models.signals import count_lines_per_day, aggregate_billing_signals
from slotledger.operators.blocks import MAX_TASK_ROWS
from slotledger.operators.frames import materialize, union_all
from slotledger.operators.id_sets import IdSet
from slotledger.operators.joins import lookup
from slotledger.sources.layouts import BY_SLOT
from slotledger.sources.warehouse import Snapshot, Transaction

SIGNALS = "billing_signals"

_SIGNAL_DAYS = "billing_signal_days"
_KEY = ["appointment_id"]
_FACT_BILLING_COLUMNS = (*HINT_BY_SIGNAL, "total_billed", "billing_line_count")


def is_posted_before(cutoff: date | None) -> Column:
    """Match lines that are undated or posted before ``cutoff``; None matches all lines."""
    return col("posted_at").isNull() | in_period("posted_at", None, cutoff)


def initialize_signals(tables: Transaction, billing: DataFrame) -> None:
    """Initialize the signals table and its checkpoint from the staged billing lines."""
    tables.replace(SIGNALS, aggregate_billing_signals(billing), BY_SLOT)
    tables.replace(_SIGNAL_DAYS, count_lines_per_day(billing))


def fold_in(tables: Transaction, billing: DataFrame, cutoff: date | None) -> DataFrame:
    """Upsert billing signals from the staged lines posted before ``cutoff``.

    Returns the ``old`` and ``new`` billing summary of each changed slot. A replay returns no rows.
    """
    signals = _recompute_stale_signals(tables, _SIGNAL_DAYS, billing, cutoff)
    before = tables.read(SIGNALS, near=signals)
    return _diff_signals(before, tables.merge(SIGNALS, signals, _KEY))


def refresh_claims(
    tables: Transaction,
    billing: DataFrame,
    run_time: datetime,
    cutoff: date | None = None,
) -> DataFrame:
    """Update the fact and the queue's billing hints from the lines posted before ``cutoff``.

    Returns the changed fact rows. Billing never determines a status, so queue membership and the
    other marts are unaffected.
    """
    signals = _recompute_stale_signals(tables, BILLED_DAYS, billing, cutoff)
    new_billing = signals.withColumn(
        "total_billed", to_money_total("total_billed")
    ).select(*_KEY, struct(*_FACT_BILLING_COLUMNS).alias("new"))
    changed = (
        IdSet(signals.select(_KEY))
        .keep(tables.read(FACT, near=signals))
        .join(new_billing, _KEY)
        .filter(col("new.billing_line_count") > col("billing_line_count"))
        .withColumns({name: col(f"new.{name}") for name in _FACT_BILLING_COLUMNS})
    )
    changed = tables.merge(FACT, changed, _KEY)
    if QUEUE in summaries_in_step(tables):
        tables.merge(QUEUE, review_queue(changed, run_time), _KEY)
    return changed


def compare_billing_snapshots(
    baseline: Snapshot, current: Snapshot, change_batches: Sequence[DataFrame]
) -> DataFrame:
    """Return each slot's billing in both snapshots and the last refresh that changed it.

    ``change_batches`` holds the changed rows of every refresh between the snapshots. Slots that are
    neither changed nor queued have the same billing in both and no hint, so they bypass the joins.
    """
    total_columns = _FACT_BILLING_COLUMNS[-2:]
    refreshes = union_all(
        df.select(*_KEY, lit(batch_number).alias("refresh"))
        for batch_number, df in enumerate(change_batches, 1)
    )

    def read_hints(tables: Snapshot) -> DataFrame:
        return tables.read(QUEUE).select(*_KEY, "billing_hint")

    def alias_as_old(*names: str) -> list[Column]:
        return [col(name).alias(f"old_{name}") for name in names]

    def join_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
        old = before.join(read_hints(baseline), _KEY, "left").select(
            *_KEY, *alias_as_old(*total_columns, "billing_hint")
        )
        return (
            after.join(read_hints(current), _KEY, "left")
            .join(old, _KEY, "left")
            .join(
                refreshes.groupBy(_KEY).agg(F.max("refresh").alias("last_refresh")),
                _KEY,
                "left",
            )
            .fillna({"last_refresh": 0})
        )

    before, after = (
        tables.read(FACT).select(*_KEY, "final_status", *_FACT_BILLING_COLUMNS)
        for tables in (baseline, current)
    )
    id_sources = (
        refreshes,
        read_hints(baseline),
        read_hints(current),
        _null_or_duplicate_ids(after),
    )
    join_ids = IdSet(union_all(df.select(_KEY) for df in id_sources), null_safe=True)
    if not join_ids.is_broadcast:
        # Without a broadcast, filtering the slots takes more shuffles than joining them all.
        return join_snapshots(before, after)
    unchanged = join_ids.drop(after).select(
        "*", *alias_as_old(*total_columns), lit(0).alias("last_refresh")
    )
    return union_all(
        [join_snapshots(join_ids.keep(before), join_ids.keep(after)), unchanged]
    )


def net_changes(change_batches: Iterable[DataFrame]) -> DataFrame:
    """Return each slot's billing summary before its first change and after its last."""
    # Lines are append-only, so the line count orders a slot's states chronologically.
    net = (
        union_all(change_batches)
        .groupBy(_KEY)
        .agg(F.min("old").alias("old"), F.max("new").alias("new"))
    )
    return net.select(
        *_KEY,
        *[
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in ("line_count", "total_billed", "billing_hint")
            for side in ("old", "new")
        ],
    )


def _recompute_stale_signals(
    tables: Transaction, checkpoint_table: str, billing: DataFrame, cutoff: date | None
) -> DataFrame:
    """Recompute signals for slots billed on dates with new lines, and update ``checkpoint_table``.

    A ``cutoff`` earlier than a previous one does not roll back lines that were already loaded.
    """
    checkpoint = tables.read(checkpoint_table)
    high_watermark = lit(checkpoint.agg(F.max("posted_on")).first()[0])
    lines = billing.withColumn("posted_on", to_date("posted_at")).filter(
        is_posted_before(cutoff) | (col("posted_on") <= high_watermark)
    )
    changed_counts = tables.merge(
        checkpoint_table, count_lines_per_day(lines).subtract(checkpoint), ["posted_on"]
    )
    if changed_counts.isEmpty():
        return aggregate_billing_signals(lines.limit(0))

    stale_dates = changed_counts.select("posted_on")
    spread_by = ["billing_id", "posted_at"]
    affected_lines = lookup(
        lines,
        stale_dates,
        stale_dates.columns,
        "semi",
        spread_by=spread_by,
        null_safe=True,
    )
    affected_ids = IdSet(
        materialize(affected_lines.select(_KEY).distinct()), null_safe=True
    )
    return materialize(aggregate_billing_signals(affected_ids.keep(lines, spread_by)))


def _null_or_duplicate_ids(slots: DataFrame) -> DataFrame:
    """Return the null and duplicate ids, which would not match one-to-one in a join."""
    # Ids compress so well that partitions sized by bytes would not fit in memory.
    num_partitions = 1 + slots.count() // MAX_TASK_ROWS
    counts = slots.select(_KEY).repartition(num_partitions, *_KEY).groupBy(_KEY).count()
    return counts.filter(col("appointment_id").isNull() | (col("count") > 1))


def _diff_signals(before: DataFrame, after: DataFrame) -> DataFrame:
    billing_summary = struct(
        zeroifnull("billing_line_count").alias("line_count"),
        to_money_total("total_billed").alias("total_billed"),
        billing_hint().alias("billing_hint"),
    )
    return (
        after.filter(col("appointment_id").isNotNull())
        .select(*_KEY, billing_summary.alias("new"))
        .join(before, _KEY, "left")
        .select(*_KEY, billing_summary.alias("old"), "new")
        .filter(col("old") != col("new"))
    )
