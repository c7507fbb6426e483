"""Stateful streaming aggregations that upsert each micro-batch's changed rows into a table.

Each batch reads and rewrites only the partitions that contain its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, struct

from slotledger.functions.billing import billing_hint, to_money_total
from slotledger.functions.rates import ratio, visit_counts
from slotledger.functions.statuses import has_raw_no_show_status
from slotledger.models.signals import ATTENDANCE_FLAGS
from slotledger.models.staging import classify_slots, stage_appointments, stage_billing
from slotledger.plans.slot_updates import VERSION_COLUMNS, normalize_updates
from slotledger.sources.layouts import BY_SLOT, PartitionLayout
from slotledger.sources.warehouse import Transaction
from slotledger.streaming.runner import Stream


def count_by_clinic_and_day(appointments: DataFrame) -> DataFrame:
    return (
        classify_slots(appointments)
        .groupBy("clinic", "visit_date")
        .agg(
            count("*").alias("slots"),
            *visit_counts(),
            count_if(has_raw_no_show_status()).alias("keyed_no_shows"),
        )
        .withColumn("no_show_rate", ratio("misses", "intended_visits"))
    )


def hint_by_slot(billing: DataFrame) -> DataFrame:
    """Compute each slot's billing totals and hint, deduplicating lines with no watermark."""
    lines = stage_billing(
        billing.filter(col("appointment_id").isNotNull()).dropDuplicates()
    )
    return (
        lines.groupBy("appointment_id")
        .agg(
            count("*").alias("line_count"),
            to_money_total(F.sum("billed_amount")).alias("total_billed"),
            F.max("posted_at").alias("last_posted_at"),
            *[bool_or(flag).alias(signal) for signal, flag in ATTENDANCE_FLAGS.items()],
        )
        .withColumn("billing_hint", billing_hint())
        .drop(*ATTENDANCE_FLAGS)
    )


def newest_version_by_slot(updates: DataFrame) -> DataFrame:
    """Return the latest version of each updated slot and its number of distinct updates."""
    value_columns = ("patient_id", "scheduled_for", "is_deleted", "canonical_status")
    changes = stage_appointments(normalize_updates(updates)).select(
        "appointment_id", *VERSION_COLUMNS, *value_columns
    )
    return (
        changes.dropDuplicates(["update_id"])
        .groupBy("appointment_id")
        .agg(
            F.max(struct(*VERSION_COLUMNS, *value_columns)).alias("newest"),
            count("*").alias("updates"),
        )
        .select(
            "appointment_id",
            col("newest.update_id").alias("last_update_id"),
            *[f"newest.{name}" for name in ("changed_at", *value_columns)],
            "updates",
        )
    )


def _build_upsert_stream(
    table_name: str,
    key: Sequence[str],
    layout: PartitionLayout | None = None,
    **stream_kwargs,
) -> Stream:
    def upsert_batch(tables: Transaction, batch_df: DataFrame) -> None:
        tables.merge(table_name, batch_df, key, layout=layout)

    return Stream(table_name, store=upsert_batch, **stream_kwargs)


_STATUS_COLUMNS = ("scheduled_for", "status", "cancel_reason", "rescheduled_to_id")

DAILY_COUNTS = _build_upsert_stream(
    "daily_status_counts",
    key=["clinic", "visit_date"],
    feed="raw_appointments",
    transform=count_by_clinic_and_day,
    columns=("location", *_STATUS_COLUMNS),
    has_small_state=True,
)
BILLING_HINTS = _build_upsert_stream(
    "billing_hints",
    ["appointment_id"],
    BY_SLOT,
    feed="raw_billing",
    transform=hint_by_slot,
)
SLOT_STATES = _build_upsert_stream(
    "slot_states",
    key=["appointment_id"],
    layout=BY_SLOT,
    feed="appointment_updates",
    transform=newest_version_by_slot,
    columns=(
        *VERSION_COLUMNS,
        "is_deleted",
        "appointment_id",
        "patient_id",
        *_STATUS_COLUMNS,
    ),
)
