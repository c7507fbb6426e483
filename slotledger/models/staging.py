"""Staging models: one cleaned row per source row, with no joins or shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, to_date, upper, when

from slotledger.functions.statuses import (
    CANCELLED_STATUSES,
    canonical_status,
    normalize_text,
    has_raw_no_show_status,
    is_true,
    reschedule_signals,
)
from slotledger.functions.times import month_start

# Ages use a fixed reference year, so that a re-run never changes a patient's age band.
AGE_YEAR = 2024

# Exclusive upper bound per band. Older patients and null birth years fall into the oldest band.
AGE_BAND_LIMITS = {"under_18": 18, "18_34": 35, "35_49": 50, "50_64": 65}
OLDEST_AGE_BAND = "65_plus"

# Billing line types used as attendance signals.
EVIDENCE_LINE_TYPES = ("office_visit", "no_show_fee", "late_cancel_fee")


def stage_appointments(appointments: DataFrame) -> DataFrame:
    """Replace the source status with its cleaned and canonical forms and add reschedule flags."""
    canonical = canonical_status(
        col("raw_status"),
        normalize_text("cancel_reason"),
        col("rescheduled_to_id").isNotNull(),
    )
    return (
        appointments.withColumns(
            {
                "appointment_type": lower("appointment_type"),
                "raw_status": normalize_text("status"),
            }
        )
        .withColumns({"canonical_status": canonical, **reschedule_signals()})
        .drop("status")
    )


def classify_slots(appointments: DataFrame) -> DataFrame:
    """Stage the appointments and add the remaining row-level derived columns.

    These include the numerator and denominator flags of the true no-show rate, so most reports
    need no join. A true no-show (``is_true_no_show``) has a raw no-show status and no reschedule
    link. A visit is intended unless it was cancelled or has both a rescheduled status and a link.
    """
    is_cancelled = col("canonical_status").isin(*CANCELLED_STATUSES)
    return stage_appointments(appointments).withColumns(
        {
            "is_true_no_show": col("rescheduled_to_id").isNull()
            & is_true(has_raw_no_show_status()),
            "is_intended_visit": ~(
                is_cancelled | col("is_confirmed_reschedule_origin")
            ),
            "clinic": normalize_text("location"),
            "visit_date": to_date("scheduled_for"),
            "appointment_month": month_start("scheduled_for"),
        }
    )


def stage_patients(patients: DataFrame, reference_year: int = AGE_YEAR) -> DataFrame:
    """Normalise the case of the demographics and add the age band."""
    age = reference_year - col("birth_year").cast("bigint")
    bands = [when(age < limit, band) for band, limit in AGE_BAND_LIMITS.items()]
    return patients.withColumns(
        {
            "sex": upper("sex"),
            "insurance_plan": lower("insurance_plan"),
            "home_location": lower("home_location"),
            "age_band": coalesce(*bands, lit(OLDEST_AGE_BAND)),
        }
    )


def stage_doctors(doctors: DataFrame) -> DataFrame:
    """Normalise the case of provider attributes and flag providers known to be inactive."""
    return doctors.withColumns(
        {
            "specialty": lower("specialty"),
            "primary_location": lower("primary_location"),
            "is_inactive_with_history": is_true(~col("is_active")),
        }
    )


def stage_billing(billing: DataFrame) -> DataFrame:
    """Flag each line's type and whether it was posted outside its month of service."""
    flags = {
        f"is_{kind}": is_true(col("line_type") == kind) for kind in EVIDENCE_LINE_TYPES
    }
    is_cross_month = is_true(month_start("posted_at") != month_start("service_at"))
    return billing.withColumn("line_type", lower("line_type")).withColumns(
        {**flags, "is_cross_month_posting": is_cross_month}
    )
