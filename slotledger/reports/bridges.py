"""Additional bridge reports that reconcile the dashboard's no-show rate with the true rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from slotledger.functions.rates import percent, ratio, total, visit_counts
from slotledger.functions.statuses import CANCELLED_STATUSES, has_raw_no_show_status
from slotledger.models.marts import compute_bridge_counts
from slotledger.operators.frames import explode_mappings, with_subtotals

CLINIC_MONTH_LEVELS = {
    "clinic_month": ("clinic", "appointment_month"),
    "clinic": ("clinic",),
    "month": ("appointment_month",),
    "total": (),
}


def bridge_under_written_policy(slots: DataFrame) -> DataFrame:
    """Compute the no-show rate under the written policy.

    A reschedule requires both a status and a link, and flagged slots are excluded until reviewed.
    The published marts are more lenient: they treat a no-show with a forward link as a reschedule
    and keep flagged slots in the denominator. ``slots`` must include the final status.
    """
    link_only = col("misflagged_reschedule_count")
    no_shows = col("true_no_show_count")
    flagged = col("flagged_dq_count") + link_only
    rated_visits = col("attended_count") + no_shows
    return compute_bridge_counts(slots).select(
        "total_slots",
        "attended_count",
        no_shows.alias("no_show_count"),
        flagged.alias("flagged_dq_count"),
        link_only.alias("link_only_count"),
        rated_visits.alias("rated_visits"),
        percent(no_shows, rated_visits).alias("true_no_show_rate_pct"),
        percent(no_shows + flagged, rated_visits + flagged).alias(
            "worst_case_rate_pct"
        ),
    )


def decompose_rate_gap(slots: DataFrame) -> DataFrame:
    """Return five successive rates, one adjustment apart, whose changes sum to the total gap."""
    is_no_show = col("is_true_no_show")
    counts = slots.agg(
        count("*").alias("slots"),
        *visit_counts(),
        count_if(has_raw_no_show_status()).alias("keyed"),
        count_if(col("canonical_status").isin(*CANCELLED_STATUSES)).alias("cancelled"),
        count_if(is_no_show & col("cancel_reason").isNotNull()).alias("excused"),
    )
    booked, intended, no_shows, raw_no_shows, cancelled, misflagged_cancels = map(
        col, counts.columns
    )
    rate_definitions = {
        "ops_dashboard": (raw_no_shows, booked),
        "less_misflagged_reschedules": (no_shows, booked),
        "less_cancellations": (no_shows, booked - cancelled),
        "true_rate": (no_shows, intended),
        "less_misflagged_cancels": (
            no_shows - misflagged_cancels,
            intended - misflagged_cancels,
        ),
    }
    steps, previous_rate = [], lit(None)
    for step, (label, (numerator, denominator)) in enumerate(
        rate_definitions.items(), start=1
    ):
        rate = ratio(numerator * 100, denominator)
        steps.append(
            {
                "step": step,
                "label": label,
                "numerator": numerator,
                "denominator": denominator,
                "rate_pct": rate,
                "change_pts": rate - previous_rate,
            }
        )
        previous_rate = rate
    return counts.select(explode_mappings(steps))


def bridge_by_clinic_and_month(slots: DataFrame) -> DataFrame:
    """Return dashboard and true rates and misflagged counts by clinic and month, with subtotals."""
    is_raw_no_show = has_raw_no_show_status()
    counts = slots.groupBy("clinic", "appointment_month").agg(
        count("*").alias("slots"),
        *visit_counts(),
        count_if(is_raw_no_show).alias("keyed_no_shows"),
        count_if(is_raw_no_show & col("has_rescheduled_to_link")).alias(
            "misflagged_reschedules"
        ),
        count_if(is_raw_no_show & col("cancel_reason").isNotNull()).alias(
            "misflagged_cancels"
        ),
    )
    sums = [total(name).alias(name) for name in counts.columns[2:]]
    return with_subtotals(counts, CLINIC_MONTH_LEVELS, sums).withColumns(
        {
            "ops_rate": ratio("keyed_no_shows", "slots"),
            "true_rate": ratio("misses", "intended_visits"),
        }
    )
