"""One review cycle: append decisions to the audit trail, then merge it into the fact table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from slotledger.functions.rates import percent
from slotledger.operators.frames import sum_by_key
from slotledger.review.audit import AUDIT_TRAIL, append_entries, build_audit_entries
from slotledger.review.decisions import (
    CONFIRMED_FACT,
    merge_decisions,
    read_unresolved_slots,
)
from slotledger.sources.warehouse import Warehouse

UNRESOLVED = "unresolved_slots"


def run_review(
    warehouse: Warehouse, queue: DataFrame, decisions: DataFrame, run_time: datetime
) -> DataFrame:
    """Append to the audit trail, merge it into the confirmed fact and write the unresolved slots.

    ``queue`` holds all flagged slots, including resolved ones, so that corrections are audited.
    The three tables are updated atomically. Returns a one-row summary of the resulting state.
    """
    with warehouse.transaction() as tables:
        append_result = append_entries(
            tables, build_audit_entries(queue, decisions, run_time)
        )
        merge_decisions(tables, tables.read(AUDIT_TRAIL))
        tables.replace(
            UNRESOLVED,
            queue.join(read_unresolved_slots(tables), "appointment_id", "semi"),
        )

    fact_metrics = tables.read(CONFIRMED_FACT).select(
        col("confirmed_at").isNotNull().cast("int").alias("resolved_slots"),
        col("is_intended_visit").cast("int").alias("intended_visits"),
        col("is_true_no_show").cast("int").alias("true_no_show_count"),
    )
    queue_metrics = tables.read(UNRESOLVED).select(lit(1).alias("open_queue_rows"))
    return sum_by_key([fact_metrics, queue_metrics]).select(
        *[
            lit(count).cast("bigint").alias(name)
            for name, count in append_result._asdict().items()
        ],
        "resolved_slots",
        "open_queue_rows",
        "intended_visits",
        "true_no_show_count",
        percent("true_no_show_count", "intended_visits").alias("true_no_show_rate_pct"),
    )
