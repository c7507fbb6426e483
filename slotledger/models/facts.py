"""The appointment fact table: one row per slot, with its status, billing signals and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, hour, md5

from slotledger.functions.billing import HINT_BY_SIGNAL
from slotledger.functions.times import day_of_week
from slotledger.operators.blocks import IdBlockPartitioner
from slotledger.operators.joins import is_small, lookup
from slotledger.sources import schemas
from slotledger.sources.layouts import by_id_range

_PATIENT_CONTEXT = ("birth_year", "sex", "insurance_plan", "home_location", "age_band")
_PROVIDER_CONTEXT = (
    "provider_name",
    "specialty",
    "primary_location",
    "is_active_provider",
)

# Most providers have slots in every block, so broadcasting is cheaper than replicating per block.
MAX_BROADCAST_PROVIDERS = 1_000_000

FACT_LAYOUT = by_id_range("appointment_id", folders_by="appointment_month")
FACT_COLUMNS = (
    *[name for name in schemas.APPOINTMENTS.names if name != "status"],
    "target_appointment_id",
    "appointment_month",
    "day_of_week",
    "hour_of_day",
    "raw_status",
    "canonical_status",
    "final_status",
    "is_true_no_show",
    "is_intended_visit",
    "is_confirmed_reschedule_origin",
    "is_reschedule_target",
    "is_chain_validated",
    "is_broken_chain",
    *HINT_BY_SIGNAL,
    "total_billed",
    "billing_line_count",
    *_PATIENT_CONTEXT,
    *_PROVIDER_CONTEXT,
    "appointment_sk",
)


def with_patient(
    slots: DataFrame, patients: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Left join the staged patient attributes, which are null for unknown patients."""
    return lookup(
        slots, _select_patient_context(patients), ["patient_id"], keys_from=keys_from
    )


def with_provider(
    slots: DataFrame, doctors: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Left join the staged provider attributes, which are null for unknown providers."""
    return lookup(
        slots, _select_provider_context(doctors), ["doctor_id"], keys_from=keys_from
    )


def with_context(
    slots: DataFrame, patients: DataFrame, doctors: DataFrame, keys_from: DataFrame
) -> DataFrame:
    """Add patient, provider and calendar attributes and the surrogate key.

    Dimensions too large to broadcast are first joined to just the three id columns. The result is
    joined to the wide rows on appointment_id, reusing the partitioning from their earlier joins.

    Args:
        keys_from: the same slots, or a superset, before any join.
    """
    dimensions = {with_patient: patients, with_provider: doctors}
    large_dims = {join_fn: df for join_fn, df in dimensions.items() if not is_small(df)}
    if large_dims:
        context = ids = keys_from.select("appointment_id", "patient_id", "doctor_id")
        for join_fn, dimension in large_dims.items():
            context = join_fn(context, dimension, ids)
        slots = slots.join(
            context.drop("patient_id", "doctor_id"), "appointment_id", "left"
        )
    for join_fn, dimension in dimensions.items():
        if join_fn not in large_dims:
            slots = join_fn(slots, dimension)
    return _with_calendar_and_key(slots)


def with_context_in_blocks(
    slots: DataFrame,
    patients: DataFrame,
    doctors: DataFrame,
    keys_from: DataFrame,
    partitioner: IdBlockPartitioner,
) -> DataFrame:
    """Add the ``with_context`` columns to block-partitioned slots without reshuffling them.

    The patient dimension grows with the slots, so it is always shuffled to their partitions.
    Providers are broadcast unless there are too many.
    """
    slots = partitioner.look_up(
        slots, _select_patient_context(patients), "patient_id", keys_from
    )
    providers = _select_provider_context(doctors)
    if is_small(providers) or providers.count() <= MAX_BROADCAST_PROVIDERS:
        slots = slots.join(broadcast(providers), "doctor_id", "left")
    else:
        slots = partitioner.look_up(slots, providers, "doctor_id", keys_from)
    return _with_calendar_and_key(slots)


def has_review_decisions(fact: DataFrame) -> bool:
    """Return whether the fact table was published with review decisions applied."""
    return "confirmed_at" in fact.columns


def to_raw_appointments(fact: DataFrame) -> DataFrame:
    """Project the fact table to the raw feed schema; restaging the result gives the same rows."""
    return fact.withColumnRenamed("raw_status", "status").select(
        schemas.APPOINTMENTS.names
    )


def _select_patient_context(patients: DataFrame) -> DataFrame:
    return patients.select("patient_id", *_PATIENT_CONTEXT)


def _select_provider_context(doctors: DataFrame) -> DataFrame:
    context = doctors.withColumnRenamed("is_active", "is_active_provider")
    return context.select("doctor_id", *_PROVIDER_CONTEXT)


def _with_calendar_and_key(slots: DataFrame) -> DataFrame:
    return slots.withColumns(
        {
            "day_of_week": day_of_week("scheduled_for"),
            "hour_of_day": hour("scheduled_for"),
            "appointment_sk": md5(col("appointment_id").cast("string")),
        }
    )
