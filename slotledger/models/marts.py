"""Rate marts, each a single aggregation over slots with a final status.

Counts and rates are computed separately, so that stored counts can be updated incrementally
without reading unchanged slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, lit, struct

from slotledger.functions.rates import basis_points, percent, risk_tier
from slotledger.functions.statuses import CANCELLED_STATUSES, FLAGGED, count_status
from slotledger.operators.blocks import BLOCK_COLUMN, IdBlockPartitioner
from slotledger.operators.skew import build_hot_key_predicate

MONTHLY_KEY = ("appointment_month", "location", "specialty", "appointment_type")

# Policy description published in the reconciliation bridge.
POLICY_APPLIED = "no_show = missed with no reschedule · denominator = intended visits"


def compute_monthly_counts(slots: DataFrame) -> DataFrame:
    """Count visits by month, location, specialty and appointment type, including null keys."""
    return slots.groupBy(*MONTHLY_KEY).agg(*_outcome_counts())


def with_monthly_rates(counts: DataFrame) -> DataFrame:
    """Add the four rates. The cancellation rate excludes cancellations without a reason."""
    cancelled = col("cancelled_patient_count") + col("cancelled_clinic_count")
    return counts.withColumns(
        {
            "true_no_show_rate_pct": percent("true_no_show_count", "intended_visits"),
            "attended_rate_pct": percent("attended_count", "intended_visits"),
            "reschedule_rate_pct": percent("rescheduled_count", "total_appointments"),
            "cancellation_rate_pct": percent(cancelled, "total_appointments"),
        }
    )


def sort_by_monthly_key(rates: DataFrame) -> DataFrame:
    return rates.orderBy(*map(asc_nulls_last, MONTHLY_KEY))


def monthly_rates(slots: DataFrame) -> DataFrame:
    """Build the monthly rate table. ``slots`` must include the provider's specialty."""
    return with_monthly_rates(compute_monthly_counts(slots))


def patient_engagement(slots: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute counts, rates and risk tier for each patient_id in ``slots``.

    The slots are aggregated first, so the placeholder patient is one row and cannot skew the join.
    """
    return _compute_engagement(
        _compute_patient_counts(slots).join(patients, "patient_id", "left")
    )


def engagement_in_blocks(slots: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute ``patient_engagement`` from stored slots, partitioned by id block for writing.

    In a large fact table a patient rarely repeats within a partition, so map-side aggregation
    would only widen the rows. It is used only for hot keys with too many slots for one task.
    """
    is_hot = build_hot_key_predicate(slots, ["patient_id"])
    non_hot_slots = slots if is_hot is None else slots.filter(~is_hot)
    partitioner = IdBlockPartitioner.fitted_to(non_hot_slots, "patient_id")
    engagement = _compute_engagement(
        partitioner.attach(
            _compute_patient_counts(partitioner.deal(non_hot_slots), BLOCK_COLUMN),
            patients,
        )
    )
    if is_hot is None:
        return engagement
    return engagement.unionByName(
        patient_engagement(slots.filter(is_hot), patients.filter(is_hot))
    )


def _compute_patient_counts(slots: DataFrame, *extra_keys: str) -> DataFrame:
    return slots.groupBy(*extra_keys, "patient_id").agg(
        struct(*_outcome_counts()).alias("counts"),
        F.max("scheduled_for").alias("last_appointment_date"),
        F.min("scheduled_for").alias("first_appointment_date"),
    )


def _compute_engagement(patient_counts: DataFrame) -> DataFrame:
    no_shows = col("counts.true_no_show_count")
    intended = col("counts.intended_visits")
    rescheduled = col("counts.rescheduled_count")
    total = col("counts.total_appointments")
    return patient_counts.select(
        "patient_id",
        "home_location",
        "insurance_plan",
        "age_band",
        "sex",
        "counts.*",
        percent(no_shows, intended).alias("no_show_rate_pct"),
        percent("counts.attended_count", intended).alias("attended_rate_pct"),
        percent(rescheduled, total).alias("reschedule_rate_pct"),
        "last_appointment_date",
        "first_appointment_date",
        risk_tier(no_shows, intended).alias("engagement_risk"),
    )


def compute_bridge_counts(slots: DataFrame) -> DataFrame:
    """Aggregate the bridge's counts into a single row. The two misflagged counts may overlap."""
    is_no_show = col("final_status") == "no_show"
    has_link = col("rescheduled_to_id").isNotNull()
    has_reason = col("cancel_reason").isNotNull()
    return slots.agg(
        count("*").alias("total_slots"),
        count_if("is_intended_visit").alias("intended_visits"),
        *_status_counts("attended"),
        count_if(is_no_show).alias("raw_no_show_count"),
        count_if("is_true_no_show").alias("true_no_show_count"),
        *_status_counts("rescheduled", *CANCELLED_STATUSES, FLAGGED),
        count_if(is_no_show & has_link).alias("misflagged_reschedule_count"),
        count_if(is_no_show & has_reason).alias("misflagged_cancel_count"),
    )


def with_bridge_rates(counts: DataFrame) -> DataFrame:
    """Add both no-show rates, the gap between their published values, and its breakdown."""
    dashboard_rate = basis_points("raw_no_show_count", "total_slots")
    true_rate = basis_points("true_no_show_count", "intended_visits")
    flagged = col("flagged_dq_count")
    return counts.withColumns(
        {
            "ops_dashboard_rate_pct": dashboard_rate / 100,
            "true_no_show_rate_pct": true_rate / 100,
            "gap_pct": (dashboard_rate - true_rate) / 100,
            "gap_misflagged_reschedules_pct": percent(
                "misflagged_reschedule_count", "total_slots"
            ),
            "gap_misflagged_cancels_pct": percent(
                "misflagged_cancel_count", "total_slots"
            ),
            "gap_flagged_dq_pct": percent(flagged, "total_slots"),
            "worst_case_rate_pct": percent(
                col("true_no_show_count") + flagged, col("intended_visits") + flagged
            ),
            "policy_applied": lit(POLICY_APPLIED),
        }
    )


def bridge(slots: DataFrame) -> DataFrame:
    """Return a single row reconciling the dashboard's no-show rate with the true rate."""
    return with_bridge_rates(compute_bridge_counts(slots))


def _outcome_counts() -> list[Column]:
    return [
        count("*").alias("total_appointments"),
        count_if("is_intended_visit").alias("intended_visits"),
        *_status_counts("attended"),
        count_if("is_true_no_show").alias("true_no_show_count"),
        *_status_counts(
            "rescheduled", "cancelled_patient", "cancelled_clinic", FLAGGED
        ),
    ]


def _status_counts(*statuses: str) -> list[Column]:
    return [count_status(status).alias(f"{status}_count") for status in statuses]
