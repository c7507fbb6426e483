"""The queue of ambiguous slots that need manual review."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from slotledger.functions.billing import HINT_BY_SIGNAL, billing_hint
from slotledger.functions.statuses import is_flagged, has_raw_status, reschedule_signals
from slotledger.functions.times import wall_clock

_CONTEXT_COLUMNS = (
    "appointment_id",
    "patient_id",
    "doctor_id",
    "location",
    "appointment_type",
    "scheduled_for",
    "booked_at",
    "raw_status",
    "canonical_status",
    "cancel_reason",
    "rescheduled_to_id",
    "rescheduled_from_id",
    "has_rescheduled_status",
    "has_rescheduled_to_link",
    "is_chain_validated",
    "is_broken_chain",
    "target_appointment_id",
    *HINT_BY_SIGNAL,
    "total_billed",
    "age_band",
    "insurance_plan",
    "home_location",
    "provider_name",
    "specialty",
)


def flagged_slots(statuses: DataFrame) -> DataFrame:
    """Filter to flagged slots and add the data quality reason and billing hint.

    ``statuses`` must include the chain validation and billing signal columns.
    """
    # Null when the status is null, so such a slot matches neither of the first two reasons.
    has_rescheduled_status = has_raw_status("rescheduled")
    has_link = col("rescheduled_to_id").isNotNull()
    reason = (
        when(has_rescheduled_status & ~has_link, "status_rescheduled_no_link")
        .when(~has_rescheduled_status & has_link, "link_present_no_rescheduled_status")
        .when(col("is_broken_chain"), "broken_chain")
        .otherwise("other")
    )
    return statuses.filter(is_flagged()).withColumns(
        {"dq_reason": reason, "billing_hint": billing_hint()}
    )


def review_queue(facts: DataFrame, run_time: datetime) -> DataFrame:
    """Return every flagged slot with its context and empty columns for the review decision."""
    return flagged_slots(facts.withColumns(reschedule_signals())).select(
        *_CONTEXT_COLUMNS,
        "dq_reason",
        "billing_hint",
        lit(False).alias("is_reviewed"),
        lit(None).cast("string").alias("confirmed_status"),
        lit(None).cast("string").alias("confirmed_by"),
        lit(None).cast("timestamp_ntz").alias("confirmed_at"),
        wall_clock(run_time).alias("queue_generated_at"),
    )
