"""Collapse each chain of validated reschedules into a logical visit with its last slot's outcome.

A cycle has no last slot, so it is represented by its minimum id and flagged. ``slots`` must be
classified.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from slotledger.functions.billing import HINT_BY_SIGNAL
from slotledger.functions.statuses import (
    CANCELLED_STATUSES,
    FLAGGED,
    is_flagged,
    is_true,
)
from slotledger.models.chains import with_final_status
from slotledger.models.facts import with_context
from slotledger.models.signals import aggregate_billing_signals, with_signals
from slotledger.models.views import Views
from slotledger.operators.frames import sum_by_key, materialize, union_all
from slotledger.operators.graph import find_terminal_nodes
from slotledger.operators.joins import lookup

_VISIT_COLUMNS = ("appointment_id", "patient_id", "scheduled_for", "is_true_no_show")
_LAST_SLOT_COLUMNS = (
    "is_intended_visit",
    "doctor_id",
    "location",
    "appointment_type",
    "appointment_month",
)
_CLINIC_MONTH_KEY = ("clinic", "appointment_month")


class Chains(NamedTuple):
    """Logical ``visits``, plus ``moved``, which maps each rescheduled slot to its ``visit_id``."""

    visits: DataFrame
    moved: DataFrame


def collapse_chains(
    slots: DataFrame,
    last_slot_cols: Sequence[str] = (),
    first_slot_cols: Sequence[str] = (),
) -> Chains:
    """Build one visit per chain or unlinked slot. Only linked slots are traversed.

    Args:
        last_slot_cols: additional columns to take from the last slot.
        first_slot_cols: columns to take from the first slot, aliased as ``original_<name>``.
    """
    columns = list(dict.fromkeys([*_VISIT_COLUMNS, *last_slot_cols, *first_slot_cols]))
    is_linked = col("is_reschedule_target") | col("is_confirmed_reschedule_origin")
    unlinked = slots.filter(~is_linked).select(
        *columns, col("canonical_status").alias("final_status")
    )
    linked = materialize(
        with_final_status(slots.filter(is_linked)).select(
            *columns, "final_status", col("rescheduled_to_id").alias("next")
        )
    )
    is_rescheduled = col("final_status") == "rescheduled"
    rescheduled = linked.filter(is_rescheduled).withColumn(
        "node", col("appointment_id")
    )
    paths = find_terminal_nodes(rescheduled).withColumn(
        "visit_id", coalesce("last", "least")
    )
    original_cols = ("appointment_id", "scheduled_for", *first_slot_cols)
    # A target has one origin, so chains never merge and the longest path starts at the first slot.
    chains = (
        paths.join(rescheduled, "node")
        .groupBy("visit_id", "is_endless")
        .agg(
            F.count("*").alias("moves"),
            *[max_by(name, "hops").alias(f"first_{name}") for name in original_cols],
        )
        .withColumnRenamed("visit_id", "appointment_id")
    )
    is_cycle = is_true(col("is_endless"))

    def get_original_value(name: str) -> Column:
        first = when(~col("is_endless"), col(f"first_{name}")).otherwise(col(name))
        return first.alias(f"original_{name}")

    visits = (
        union_all([unlinked, linked.join(chains, "appointment_id", "left")])
        .filter(is_cycle | ~is_rescheduled)
        .select(
            "appointment_id",
            get_original_value("appointment_id"),
            "patient_id",
            when(is_cycle, FLAGGED)
            .otherwise(col("final_status"))
            .alias("final_status"),
            "scheduled_for",
            get_original_value("scheduled_for"),
            (zeroifnull("moves") + (~is_cycle).cast("int")).alias("slots"),
            is_cycle.alias("is_loop"),
            "is_true_no_show",
            *last_slot_cols,
            *map(get_original_value, first_slot_cols),
        )
    )
    return Chains(visits, paths.select(col("node").alias("appointment_id"), "visit_id"))


def build_visit_fact(views: Views) -> DataFrame:
    """Build one row per visit, with its last slot's context and billing across all its slots."""
    visits, slot_to_visit = collapse_chains(
        views.slots, _LAST_SLOT_COLUMNS, ["booked_at"]
    )
    billing_lines = lookup(
        views.billing,
        slot_to_visit,
        ["appointment_id"],
        spread_by=["billing_id", "posted_at"],
    )
    visit_lines = billing_lines.withColumn(
        "appointment_id", coalesce("visit_id", "appointment_id")
    )
    visits_with_billing = with_signals(visits, aggregate_billing_signals(visit_lines))
    return with_context(
        visits_with_billing, views.patients, views.doctors, views.slots
    ).select(
        *visits.drop("original_booked_at").columns,
        *("provider_name", "specialty", "age_band", "insurance_plan"),
        col("original_booked_at").alias("first_booked_at"),
        *HINT_BY_SIGNAL,
        "total_billed",
        "billing_line_count",
    )


def reconcile_slots_to_visits(slots: DataFrame) -> DataFrame:
    """Reconcile booked slots with the visits that started and ended in each clinic and month.

    Slots and visits are counted independently to detect slots dropped or duplicated in traversal.
    """
    visits = materialize(
        collapse_chains(slots, _CLINIC_MONTH_KEY, _CLINIC_MONTH_KEY).visits
    )
    last_slots = visits.select("appointment_id", lit(True).alias("is_last"))
    booked = slots.join(last_slots, "appointment_id", "left").select(
        *_CLINIC_MONTH_KEY,
        lit(1).alias("raw_slots"),
        col("is_last").isNull().cast("int").alias("superseded_slots"),
    )
    original_key = [col(f"original_{name}").alias(name) for name in _CLINIC_MONTH_KEY]
    key_changed = struct(*original_key) != struct(*_CLINIC_MONTH_KEY)
    status = col("final_status")
    outcomes = {
        "attended": status == "attended",
        "true_no_shows": col("is_true_no_show"),
        "linked_no_shows": (status == "no_show") & ~col("is_true_no_show"),
        "cancelled": status.isin(*CANCELLED_STATUSES),
        FLAGGED: is_flagged(),
    }

    def select_indicators(key: Sequence[Column | str], **flags: Column) -> DataFrame:
        return visits.select(
            *key, *[flag.cast("int").alias(name) for name, flag in flags.items()]
        )

    started = select_indicators(
        original_key, visits_started=lit(True), moved_out=key_changed
    )
    ended = select_indicators(
        _CLINIC_MONTH_KEY, moved_in=key_changed, visits_ended=lit(True), **outcomes
    )
    control_totals = [
        sum(map(col, outcomes)),
        col("raw_slots") - col("superseded_slots"),
        col("visits_started") - col("moved_out") + col("moved_in"),
    ]
    is_reconciled = least(*[count == col("visits_ended") for count in control_totals])
    return sum_by_key([booked, started, ended], _CLINIC_MONTH_KEY).withColumn(
        "ties_out", is_reconciled
    )
