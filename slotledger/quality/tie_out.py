"""Reconcile source and mart counts to check that every booked slot is counted exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from slotledger.functions.statuses import FINAL_STATUSES, FLAGGED, count_status
from slotledger.functions.times import month_start
from slotledger.operators.frames import sum_by_key


def reconcile_slot_counts(
    appointments: DataFrame, fact: DataFrame, monthly_rates: DataFrame, queue: DataFrame
) -> DataFrame:
    """Return monthly slot counts for the source and each mart, and whether they reconcile."""
    month = month_start("scheduled_for").alias("appointment_month")
    counts = sum_by_key(
        [
            appointments.groupBy(month).agg(count("*").alias("raw_slots")),
            fact.groupBy("appointment_month").agg(
                *[count_status(status).alias(status) for status in FINAL_STATUSES]
            ),
            monthly_rates.select(
                "appointment_month",
                col("total_appointments").alias("monthly_mart_slots"),
            ),
            queue.groupBy(month).agg(count("*").alias("queue_rows")),
        ],
        ["appointment_month"],
    )
    source_count = col("raw_slots")
    return counts.withColumn(
        "ties_out",
        (sum(map(col, FINAL_STATUSES)) == source_count)
        & (col("monthly_mart_slots") == source_count)
        & (col("queue_rows") == col(FLAGGED)),
    )
