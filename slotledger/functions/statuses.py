"""Status values and row-level slot classification rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, lower, trim, when

from slotledger.functions.times import in_period

# Values that front desk staff enter in status and cancel_reason, after normalization.
NO_SHOW_SPELLINGS = ("no_show", "missed", "no-show")
PATIENT_REASONS = ("patient_request",)
CLINIC_REASONS = ("clinic_cancelled", "provider_unavailable", "weather")

# The seven possible final statuses of a slot.
CANCELLED_STATUSES = ("cancelled_patient", "cancelled_clinic", "cancelled_unknown")
SETTLED_STATUSES = ("attended", "no_show", "rescheduled", *CANCELLED_STATUSES)
FLAGGED = "flagged_dq"
FINAL_STATUSES = (*SETTLED_STATUSES, FLAGGED)


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim spaces. Tabs and other whitespace are kept so they can be detected."""
    return lower(trim(text))


def classify_cancellation(reason: Column) -> Column:
    """Map a normalized reason to a cancellation status, flagging unrecognized reasons."""
    return (
        when(reason.isNull(), "cancelled_unknown")
        .when(reason.isin(*PATIENT_REASONS), "cancelled_patient")
        .when(reason.isin(*CLINIC_REASONS), "cancelled_clinic")
        .otherwise(FLAGGED)
    )


def canonical_status(status: Column, reason: Column, has_link: Column) -> Column:
    """Map a normalized status and reason to a canonical status, flagging rows matching no rule."""
    return (
        when(status == "attended", "attended")
        .when(status.isin(*NO_SHOW_SPELLINGS), "no_show")
        .when(status == "cancelled", classify_cancellation(reason))
        .when((status == "rescheduled") & has_link, "rescheduled")
        .otherwise(FLAGGED)
    )


def reschedule_signals() -> dict[str, Column]:
    """Return non-null reschedule flags derived from raw_status and the two link columns."""
    has_rescheduled_status = is_true(col("raw_status") == "rescheduled")
    has_link = col("rescheduled_to_id").isNotNull()
    return {
        "has_rescheduled_status": has_rescheduled_status,
        "has_rescheduled_to_link": has_link,
        "is_reschedule_target": col("rescheduled_from_id").isNotNull(),
        "is_confirmed_reschedule_origin": has_link & has_rescheduled_status,
    }


def final_status(status: Column, is_chain_validated: Column) -> Column:
    """Return the canonical status, flagging reschedules whose target slot does not link back."""
    is_unvalidated_reschedule = (status == "rescheduled") & ~is_true(is_chain_validated)
    return when(is_unvalidated_reschedule, FLAGGED).otherwise(status)


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return condition.eqNullSafe(True)


def has_raw_status(*statuses: str) -> Column:
    """Return whether raw_status is one of ``statuses``, or null if raw_status is null."""
    return col("raw_status").isin(*statuses)


def has_raw_no_show_status() -> Column:
    """Match any no-show spelling, even on rescheduled visits, as the operations dashboard does."""
    return has_raw_status(*NO_SHOW_SPELLINGS)


def is_attended_or_no_show() -> Column:
    """Return whether a classified slot was either attended or a true no-show."""
    return has_raw_status("attended") | col("is_true_no_show")


def is_upcoming(as_of_date: date) -> Column:
    """Return whether a slot is still scheduled and falls on or after ``as_of_date``."""
    return in_period("scheduled_for", as_of_date, None) & has_raw_status("scheduled")


def has_patient_and_time() -> Column:
    """Return whether a slot has the patient id and scheduled time needed for a patient timeline."""
    return col("patient_id").isNotNull() & col("scheduled_for").isNotNull()


def is_flagged() -> Column:
    return col("final_status") == FLAGGED


def count_status(*statuses: str) -> Column:
    """Count the rows whose final_status is one of ``statuses``."""
    return count_if(col("final_status").isin(*statuses))
