"""Reports over each patient's chronological visit history. All functions take classified slots.

Sorting uses the running operators, which spread the skewed placeholder patient across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    least,
    lit,
    struct,
    to_date,
    when,
)

from slotledger.functions.rates import ratio, risk_tier, share_within
from slotledger.functions.statuses import (
    has_patient_and_time,
    is_attended_or_no_show,
    has_raw_status,
    is_true,
)
from slotledger.functions.times import add_days
from slotledger.operators.frames import explode_mappings
from slotledger.operators.joins import lookup
from slotledger.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_next_event,
    with_running,
)

RECENT_DAYS = 365
MIN_STREAK = 2

# More than one visit per day on average indicates a patient ID that staff use for many people.
MAX_VISITS_PER_MONTH = 31
SHARED_RECORD = "shared_record"

# Event types in a patient's timeline. Bookings sort first on equal timestamps, so their history
# includes only strictly earlier visits and still counts a no-show that is exactly a year old.
_BOOKING, _VISIT, _MISS, _MISS_AGES = range(4)


def history_at_booking(slots: DataFrame) -> DataFrame:
    """Compute the patient's point-in-time history as of each slot's booking.

    The cutoff is the booking time, or the visit time if the booking was entered afterwards.
    """
    visit_time = col("scheduled_for")
    is_no_show = col("is_true_no_show")
    is_eligible = has_patient_and_time() & col("is_intended_visit")
    events = [
        {"at": least("booked_at", visit_time), "kind": _BOOKING, "applies": True},
        {
            "at": visit_time,
            "kind": when(is_no_show, _MISS).otherwise(_VISIT),
            "applies": is_eligible,
        },
        {
            "at": add_days(visit_time, RECENT_DAYS),
            "kind": _MISS_AGES,
            "applies": is_eligible & is_no_show,
        },
    ]
    timeline = slots.select("patient_id", "appointment_id", explode_mappings(events))

    def is_kind(*kinds: int) -> Column:
        return col("kind").isin(*kinds)

    history_aggs = {
        "prior_intended": sum_before(is_kind(_VISIT, _MISS).cast("int")),
        "prior_misses": sum_before(is_kind(_MISS).cast("int")),
        "misses_365d": sum_before(
            when(is_kind(_MISS), 1).when(is_kind(_MISS_AGES), -1)
        ),
        "last_miss_at": max_before(when(is_kind(_MISS), col("at"))),
    }
    history = with_running(
        timeline.filter("applies").drop("applies"),
        ["patient_id"],
        ["at", "kind", "appointment_id"],
        keys_from=slots,
        **history_aggs,
    )
    return history.filter(is_kind(_BOOKING)).select(
        "appointment_id",
        col("at").alias("cutoff"),
        *history_aggs,
        risk_tier("prior_misses", "prior_intended").alias("risk_at_booking"),
    )


def tier_outcomes(slots: DataFrame) -> DataFrame:
    """Aggregate attended visits and no-shows by the patient's risk tier at booking.

    ``miss_share`` and ``visit_share`` give the coverage and cost of reminding only that tier.
    Shared patient IDs have no individual history and no one to contact, so their visits are
    reported in a separate row.
    """
    visits = slots.filter(is_attended_or_no_show())
    shared_patient_ids = (
        visits.groupBy("patient_id", "appointment_month")
        .agg(count_distinct("scheduled_for").alias("visits"))
        .filter(col("visits") > MAX_VISITS_PER_MONTH)
        .select("patient_id", lit(SHARED_RECORD).alias("own_row"))
        .distinct()
    )
    visits = lookup(visits, shared_patient_ids, ["patient_id"], likely_small=True)
    tier_counts = (
        history_at_booking(slots)
        .join(
            visits.select("appointment_id", "is_true_no_show", "own_row"),
            "appointment_id",
        )
        .groupBy(coalesce("own_row", "risk_at_booking").alias("risk_at_booking"))
        .agg(count("*").alias("visits"), count_if("is_true_no_show").alias("misses"))
    )
    return tier_counts.withColumns(
        {
            "no_show_rate": ratio("misses", "visits"),
            "visit_share": share_within("visits"),
            "miss_share": share_within("misses"),
        }
    )


def find_no_show_streaks(slots: DataFrame, min_length: int = MIN_STREAK) -> DataFrame:
    """Find streaks of no-shows with no attended visit in between, and the visit that ended each.

    No-shows are grouped by the patient's next attended visit, which is null for an ongoing streak.
    """
    order_cols = ["scheduled_for", "appointment_id"]
    outcomes = slots.filter(has_patient_and_time() & is_attended_or_no_show()).select(
        "patient_id", *order_cols, "is_true_no_show"
    )
    attended_visit = when(~col("is_true_no_show"), struct(order_cols))
    return (
        with_running(
            outcomes,
            ["patient_id"],
            order_cols,
            keys_from=slots,
            comeback=min_after(attended_visit),
        )
        .filter("is_true_no_show")
        .groupBy("patient_id", "comeback")
        .agg(
            count("*").alias("misses"),
            F.min(struct(order_cols)).alias("first"),
            F.max("scheduled_for").alias("ended_at"),
        )
        .filter(col("misses") >= min_length)
        .select(
            col("first.appointment_id").alias("first_appointment_id"),
            "patient_id",
            "misses",
            col("first.scheduled_for").alias("started_at"),
            "ended_at",
            col("comeback.scheduled_for").alias("returned_at"),
        )
    )


def return_visits(slots: DataFrame) -> DataFrame:
    """Match each no-show to the patient's next attended visit at any clinic, with no time limit."""
    valid_slots = slots.filter(has_patient_and_time())
    columns = ("appointment_id", "patient_id", "scheduled_for", "doctor_id")
    matched = with_next_event(
        valid_slots.filter("is_true_no_show").select(*columns),
        valid_slots.filter(has_raw_status("attended")).select(*columns),
        key=["patient_id"],
        time="scheduled_for",
        tie_break="appointment_id",
        name="comeback",
        keys_from=slots,
    )
    returned_at = col("comeback.scheduled_for")
    same_provider = is_true(col("comeback.doctor_id") == col("doctor_id"))
    return matched.select(
        "appointment_id",
        "patient_id",
        col("scheduled_for").alias("missed_at"),
        col("comeback.appointment_id").alias("return_appointment_id"),
        returned_at.alias("returned_at"),
        datediff(to_date(returned_at), to_date("scheduled_for")).alias(
            "days_to_return"
        ),
        when(returned_at.isNotNull(), same_provider).alias("same_provider"),
    )
