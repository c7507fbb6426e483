"""Reschedule chain validation. The original slot and its new slot should reference each other.

The functions take the classified ``slots`` to validate. If these are a subset of the schedule,
pass ``among`` as the slots to search for their reschedule targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from slotledger.functions.statuses import final_status, is_true
from slotledger.operators.blocks import Attach, attach_by_slot
from slotledger.operators.joins import lookup

VERDICT_COLUMNS = (
    "target_appointment_id",
    "is_chain_validated",
    "is_broken_chain",
    "chain_role",
)


def with_final_status(slots: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Add ``final_status``, shuffling only the slots involved in a reschedule.

    The join key includes both slot ids, so it is unique on each side and cannot be skewed.
    """
    back_links = (slots if among is None else among).select(
        col("rescheduled_from_id").alias("appointment_id"),
        col("appointment_id").alias("rescheduled_to_id"),
        "patient_id",
        lit(True).alias("_points_back"),
    )
    is_origin = col("is_confirmed_reschedule_origin")
    canonical = col("canonical_status")
    origins = (
        slots.filter(is_origin)
        .join(back_links, ["appointment_id", "rescheduled_to_id", "patient_id"], "left")
        .withColumn("final_status", final_status(canonical, col("_points_back")))
        .drop("_points_back")
    )
    return (
        slots.filter(~is_origin)
        .withColumn("final_status", canonical)
        .unionByName(origins)
    )


def validate_reschedules(slots: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Return the target and chain validation result for each slot with a rescheduled status.

    A chain is broken if no reschedule target for the same patient has the referenced id, and
    validated if that target links back. It is neither if the target references a different origin.
    """
    reschedules = slots.filter("has_rescheduled_status").select(
        "appointment_id",
        col("rescheduled_to_id").alias("target_appointment_id"),
        "patient_id",
        col("scheduled_for").alias("original_scheduled_for"),
    )
    targets = (slots if among is None else among).filter("is_reschedule_target")
    targets = targets.select(
        col("appointment_id").alias("target_appointment_id"),
        "patient_id",
        col("scheduled_for").alias("target_scheduled_for"),
        col("canonical_status").alias("target_status"),
        col("rescheduled_from_id").alias("named_origin"),
    )
    has_link = col("target_appointment_id").isNotNull()
    return lookup(reschedules, targets, ["target_appointment_id", "patient_id"]).select(
        *reschedules.columns,
        "target_scheduled_for",
        "target_status",
        is_true(col("named_origin") == col("appointment_id")).alias(
            "is_chain_validated"
        ),
        col("named_origin").isNull().alias("is_broken_chain"),
        when(has_link, "reschedule_origin")
        .otherwise("status_only_mismatch")
        .alias("chain_role"),
    )


def with_verdicts(
    slots: DataFrame, reschedules: DataFrame, join_fn: Attach = attach_by_slot
) -> DataFrame:
    """Add ``final_status`` and the chain validation columns (null for slots not rescheduled)."""
    joined = join_fn(slots, reschedules.select("appointment_id", *VERDICT_COLUMNS))
    return joined.withColumn(
        "final_status", final_status(col("canonical_status"), col("is_chain_validated"))
    )
