"""Front desk data entry errors and omissions. All checks take classified slots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lit,
    rank,
    when,
)

from slotledger.functions.rates import ratio
from slotledger.functions.statuses import (
    FLAGGED,
    normalize_text,
    is_flagged,
    has_raw_status,
    has_raw_no_show_status,
    is_true,
)
from slotledger.functions.times import quarter_start, whole_seconds_between
from slotledger.operators.frames import explode_mappings
from slotledger.operators.joins import lookup

# Maps report columns to the raw statuses commonly entered for rescheduled visits.
_RESCHEDULE_SPELLINGS = {
    "keyed_rescheduled": "rescheduled",
    "keyed_no_show": "no_show",
    "keyed_missed": "missed",
    "keyed_hyphenated": "no-show",
}


def defects_by_clinic(slots: DataFrame) -> DataFrame:
    """Return the count and share of closed slots per clinic and defect, with the overall share.

    ``slots`` must include the final status. Defects are mutually exclusive, so shares are additive.
    """
    status = col("final_status")
    has_rescheduled_status = col("has_rescheduled_status")
    has_link = col("has_rescheduled_to_link")
    has_reason = col("cancel_reason").isNotNull()
    defects = {
        "move_keyed_as_no_show": (status == "no_show") & has_link,
        "cancellation_keyed_as_no_show": col("is_true_no_show") & has_reason,
        "cancellation_without_reason": status == "cancelled_unknown",
        "move_without_link": has_rescheduled_status & ~has_link,
        "link_not_returned": has_rescheduled_status & has_link & is_flagged(),
        "unknown_wording": ~has_rescheduled_status & is_flagged(),
    }
    counts = explode_mappings(
        {"defect": name, "slots": count_if(condition)}
        for name, condition in defects.items()
    )
    defect_window = Window.partitionBy("defect")
    overall_share = ratio(
        F.sum("slots").over(defect_window), F.sum("closed").over(defect_window)
    )
    return (
        slots.filter(~is_true(has_raw_status("scheduled")))
        .groupBy("clinic")
        .agg(count("*").alias("closed"), counts)
        .withColumns(
            {"share": ratio("slots", "closed"), "all_clinics_share": overall_share}
        )
        .drop("closed")
    )


def unmapped_values(slots: DataFrame) -> DataFrame:
    """Summarize the raw statuses and cancellation reasons that map to no canonical status."""
    is_unmapped = (col("canonical_status") == FLAGGED) & ~col("has_rescheduled_status")
    reason = when(has_raw_status("cancelled"), normalize_text("cancel_reason"))
    return (
        slots.filter(is_unmapped)
        .groupBy("raw_status", reason.alias("reason"))
        .agg(
            count("*").alias("slots"),
            count_distinct("clinic").alias("locations"),
            F.min("scheduled_for").alias("first_seen"),
            F.max("scheduled_for").alias("last_seen"),
        )
    )


def missing_cancel_reasons(slots: DataFrame) -> DataFrame:
    """Count null and unmapped cancel reasons per clinic and month, with the month's null rate."""
    counts = (
        slots.filter(has_raw_status("cancelled"))
        .groupBy("clinic", "appointment_month")
        .agg(
            count("*").alias("cancelled"),
            count_if(col("cancel_reason").isNull()).alias("null_reason"),
            count_if(col("canonical_status") == FLAGGED).alias("unmapped_reason"),
        )
    )
    month_window = Window.partitionBy("appointment_month")
    return counts.withColumns(
        {
            "null_rate": ratio("null_reason", "cancelled"),
            "all_clinics_null_rate": ratio(
                F.sum("null_reason").over(month_window),
                F.sum("cancelled").over(month_window),
            ),
        }
    )


def reschedule_entry_patterns(slots: DataFrame) -> DataFrame:
    """Count reschedules by raw status per clinic and quarter, with the rate entered as no-shows."""
    quarterly_stats = (
        slots.filter(col("has_rescheduled_to_link") & col("scheduled_for").isNotNull())
        .groupBy("clinic", quarter_start("scheduled_for").alias("quarter_start"))
        .agg(
            count("*").alias("moved"),
            *[
                count_if(has_raw_status(status)).alias(name)
                for name, status in _RESCHEDULE_SPELLINGS.items()
            ],
            count_if(~is_true(has_raw_status(*_RESCHEDULE_SPELLINGS.values()))).alias(
                "keyed_other"
            ),
            ratio(count_if(has_raw_no_show_status()), count("*")).alias("misflag_rate"),
        )
    )
    clinic_window = Window.partitionBy("clinic").orderBy("quarter_start")
    is_consecutive = lag("quarter_start").over(clinic_window) == add_months(
        "quarter_start", -3
    )
    rank_window = Window.partitionBy("quarter_start").orderBy(desc("misflag_rate"))
    return quarterly_stats.withColumns(
        {
            "previous_rate": when(
                is_consecutive, lag("misflag_rate").over(clinic_window)
            ),
            "misflag_rank": rank().over(rank_window),
        }
    )


def time_conflicts(slots: DataFrame, patients: DataFrame) -> DataFrame:
    """Return one row per slot and conflict, where timestamps contradict the status or each other.

    Only the registration check requires a join, and that join carries just four columns.
    """
    checked_in = col("checked_in_at").isNotNull()
    slot_checks = explode_mappings(
        [
            _conflict(
                "attended_without_check_in", has_raw_status("attended") & ~checked_in
            ),
            _conflict("no_show_with_check_in", has_raw_no_show_status() & checked_in),
            _conflict(
                "checkout_without_check_in",
                col("checkout_at").isNotNull() & ~checked_in,
            ),
            _time_order_conflict(
                "checkout_before_check_in", "checked_in_at", "checkout_at"
            ),
            _time_order_conflict("booked_after_visit", "booked_at", "scheduled_for"),
        ]
    )
    registration_checks = explode_mappings(
        [
            _time_order_conflict(
                "visit_before_registration", "registered_at", "scheduled_for"
            )
        ]
    )
    slots_with_registration = lookup(
        slots, patients.select("patient_id", "registered_at"), ["patient_id"], "inner"
    )
    return (
        slots.select("appointment_id", "location", slot_checks)
        .unionByName(
            slots_with_registration.select(
                "appointment_id", "location", registration_checks
            )
        )
        .filter("applies")
        .select("appointment_id", "conflict", "location", "gap_seconds")
    )


def _conflict(name: str, condition: Column) -> dict[str, object]:
    return {
        "conflict": name,
        "applies": condition,
        "gap_seconds": lit(None).cast("bigint"),
    }


def _time_order_conflict(
    name: str, start_column: str, end_column: str
) -> dict[str, object]:
    is_out_of_order = col(end_column) < col(start_column)
    gap = when(
        is_out_of_order, whole_seconds_between(col(end_column), col(start_column))
    )
    return {**_conflict(name, is_out_of_order), "gap_seconds": gap}
