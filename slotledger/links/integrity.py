"""Validate individual reschedule links and suggest targets for missing ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from slotledger.functions.rates import share_within
from slotledger.functions.statuses import is_true
from slotledger.functions.times import add_days
from slotledger.operators.frames import materialize, explode_mappings
from slotledger.operators.joins import lookup
from slotledger.operators.running import with_next_event

# Bookings more than this many days after the rescheduled slot are treated as unrelated.
MAX_MOVE_DAYS = 60


def count_link_states(slots: DataFrame) -> DataFrame:
    """Return the count and share of links in each state, per clinic and direction."""
    return (
        classify_links(slots)
        .groupBy("clinic", "direction", "link_state")
        .agg(count("*").alias("links"))
        .withColumn("share", share_within("links", "clinic", "direction"))
    )


def classify_links(slots: DataFrame) -> DataFrame:
    """Return each link's ``direction``, ``link_state`` and source slot's clinic and month."""
    directions = [
        {"direction": "forward", "named_id": col("rescheduled_to_id")},
        {"direction": "backward", "named_id": col("rescheduled_from_id")},
    ]
    group_cols = ("clinic", "appointment_month")
    links = slots.select(
        "appointment_id", "patient_id", *group_cols, explode_mappings(directions)
    )
    referenced = slots.select(
        col("appointment_id").alias("named_id"),
        struct("patient_id", "rescheduled_to_id", "rescheduled_from_id").alias("named"),
    )
    return_link = when(col("direction") == "forward", col("named.rescheduled_from_id"))
    return_link = return_link.otherwise(col("named.rescheduled_to_id"))
    same_patient = col("named.patient_id") == col("patient_id")
    state = (
        when(col("named_id") == col("appointment_id"), "self_link")
        .when(col("named").isNull(), "dangling")
        .when(~is_true(same_patient), "other_patient")
        .when(return_link.isNull(), "no_return_link")
        .when(return_link != col("appointment_id"), "returns_elsewhere")
        .otherwise("sound")
    )
    joined = lookup(links.filter(col("named_id").isNotNull()), referenced, ["named_id"])
    return joined.select(*group_cols, "direction", state.alias("link_state"))


def find_repair_candidates(
    slots: DataFrame, max_days: int = MAX_MOVE_DAYS
) -> DataFrame:
    """Suggest a target for each slot marked as rescheduled whose link is missing or dangling.

    Prefer a slot of the same patient that links back. Otherwise, use the patient's next booking
    with the same provider that is not already a reschedule target.
    """
    rescheduled = slots.filter("has_rescheduled_status").select(
        "appointment_id",
        "patient_id",
        "doctor_id",
        "scheduled_for",
        "rescheduled_to_id",
    )
    existing_ids = slots.select(col("appointment_id").alias("rescheduled_to_id"))
    orphans = materialize(
        lookup(rescheduled, existing_ids, ["rescheduled_to_id"], "anti")
    )

    back_links = (
        slots.filter(col("rescheduled_from_id") != col("appointment_id"))
        .groupBy("rescheduled_from_id", "patient_id")
        .agg(F.min(struct("appointment_id", "scheduled_for")).alias("back_link"))
        .withColumnRenamed("rescheduled_from_id", "appointment_id")
    )
    join_keys = ["patient_id", "doctor_id"]
    eligible = slots.filter(
        ~col("is_reschedule_target") & col("scheduled_for").isNotNull()
    )
    # Few patients have a broken link, so the semi join drops nearly all bookings before the sort.
    bookings = lookup(eligible, orphans.select(join_keys).distinct(), join_keys, "semi")
    bookings = materialize(
        bookings.select(*join_keys, "scheduled_for", "appointment_id")
    )
    matched = with_next_event(
        orphans, bookings, join_keys, "scheduled_for", "appointment_id", "next"
    )

    has_back_link = col("back_link").isNotNull()
    in_window = col("next.scheduled_for") <= add_days(col("scheduled_for"), max_days)
    evidence = (
        when(has_back_link, "back_link")
        .when(in_window, "next_booking")
        .otherwise("none")
    )

    def get_candidate_value(column: str) -> Column:
        by_link = col(f"back_link.{column}")
        by_booking = col(f"next.{column}")
        return when(has_back_link, by_link).when(in_window, by_booking)

    return matched.join(back_links, ["appointment_id", "patient_id"], "left").select(
        "appointment_id",
        evidence.alias("evidence"),
        get_candidate_value("appointment_id").alias("candidate_id"),
        get_candidate_value("scheduled_for").alias("candidate_scheduled_for"),
    )
