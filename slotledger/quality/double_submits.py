"""Detect double submits: the same booking entered more than once under different IDs.

The earliest booked slot in a group is the original; the rest are duplicates. Groups are
aggregated and joined back to their slots, which avoids pairwise comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    flatten,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
)

from slotledger.functions.rates import ratio
from slotledger.functions.statuses import normalize_text, has_patient_and_time
from slotledger.models.staging import classify_slots
from slotledger.operators.frames import sum_by_key
from slotledger.operators.joins import lookup

# Deduplication key. Provider and location are compared with null-safe equality.
BOOKING_KEY = ("patient_id", "doctor_id", "location", "scheduled_for")

_LOG2_IDS_PER_CHUNK = 16


def filter_comparable_slots(appointments: DataFrame) -> DataFrame:
    """Keep slots with a patient and a scheduled time, both required to identify duplicates."""
    return appointments.filter(has_patient_and_time())


def find_duplicate_group_members(appointments: DataFrame) -> DataFrame:
    """Return all slots with a duplicated booking key, including the originals."""
    slots = filter_comparable_slots(appointments)
    duplicate_keys = (
        slots.groupBy(*BOOKING_KEY).count().filter(col("count") > 1).drop("count")
    )
    return lookup(
        slots, duplicate_keys, BOOKING_KEY, "semi", null_safe=True, likely_small=True
    )


def find_duplicates(appointments: DataFrame) -> DataFrame:
    """Every copy, with the ``kept_appointment_id`` and ``kept_booked_at`` of its original."""
    slots = filter_comparable_slots(appointments)
    originals = (
        slots.groupBy(*BOOKING_KEY)
        .agg(count("*").alias("slots"), _earliest_booking().alias("original"))
        .filter(col("slots") > 1)
        .select(
            *BOOKING_KEY,
            col("original.appointment_id").alias("kept_appointment_id"),
            col("original.booked_at").alias("kept_booked_at"),
        )
    )
    members = lookup(
        slots, originals, BOOKING_KEY, "inner", null_safe=True, likely_small=True
    )
    return members.filter(col("appointment_id") != col("kept_appointment_id"))


def summarize_duplicate_groups(appointments: DataFrame) -> DataFrame:
    """Return one row per duplicate group with its IDs, its original and a status mismatch flag.

    IDs are collected and sorted in bounded chunks, but all of a group's chunks must fit in one
    row. Jobs that process duplicates use ``find_duplicates``, which returns a row per duplicate.
    """
    status = struct(normalize_text("status"))
    chunks = (
        find_duplicate_group_members(appointments)
        .groupBy(*BOOKING_KEY, shiftright("appointment_id", _LOG2_IDS_PER_CHUNK))
        .agg(
            sort_array(collect_list("appointment_id")).alias("ids"),
            _earliest_booking().alias("original"),
            F.min(status).alias("least_status"),
            F.max(status).alias("greatest_status"),
        )
    )
    return chunks.groupBy(*BOOKING_KEY).agg(
        F.sum(size("ids")).alias("slots"),
        flatten(sort_array(collect_list("ids"))).alias("appointment_ids"),
        F.min("original")["appointment_id"].alias("kept_appointment_id"),
        (F.min("least_status") != F.max("greatest_status")).alias("statuses_differ"),
    )


def deduplication_rate_impact(
    deduplicated: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Return each clinic's counts and no-show rate before and after deduplication."""
    measures = {
        "slots": lit(1),
        "intended": col("is_intended_visit").cast("int"),
        "misses": col("is_true_no_show").cast("int"),
    }

    def select_measures(appointments: DataFrame, *suffixes: str) -> DataFrame:
        counts = [
            expr.alias(f"{name}_{suffix}")
            for name, expr in measures.items()
            for suffix in suffixes
        ]
        return classify_slots(appointments).select("clinic", *counts)

    totals = sum_by_key(
        [
            select_measures(deduplicated, "before", "after"),
            select_measures(duplicates, "before"),
        ],
        ["clinic"],
    )
    return totals.withColumns(
        {
            "rate_before": ratio("misses_before", "intended_before"),
            "rate_after": ratio("misses_after", "intended_after"),
        }
    )


def _earliest_booking() -> Column:
    """Aggregate to the earliest booking, sorting null times last and breaking ties by lowest ID."""
    return F.min(struct(col("booked_at").isNull(), "booked_at", "appointment_id"))
