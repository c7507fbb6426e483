"""Streams that match incoming slots against all previously seen slots.

A match may arrive years later, so a stream-stream join would keep every slot in state forever,
with all rows for a hot key in one partition. Instead, these streams maintain a narrow Parquet
table of seen slots and join each micro-batch to it with a skew-aware lookup. The table is
partitioned on the match key, so each batch reads only the partitions it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, lit, struct, when, xxhash64

from slotledger.functions.statuses import is_true
from slotledger.functions.times import whole_seconds_between
from slotledger.models.staging import stage_appointments
from slotledger.operators.frames import materialize, union_all
from slotledger.operators.joins import lookup
from slotledger.quality.double_submits import (
    BOOKING_KEY,
    filter_comparable_slots,
    find_duplicates,
)
from slotledger.sources.layouts import BY_SLOT, by_id_range, by_month
from slotledger.sources.warehouse import Transaction
from slotledger.streaming.runner import Stream

CHAIN_STATES = "chain_states"
FLAGGED_DUPLICATES = "flagged_copies"

_SEEN_TARGETS_TABLE = "seen_link_targets"
_SEEN_BOOKINGS_TABLE = "seen_bookings"
_WAITING = "waiting"
_TARGET_ID_LAYOUT = by_id_range("target_appointment_id")

_BOOKING_COLUMNS = ("appointment_id", "booked_at", *BOOKING_KEY)
_TARGET_COLUMNS = ("patient_id", "rescheduled_from_id", "scheduled_for")
_LINK_COLUMNS = ("appointment_id", "status", "rescheduled_to_id", *_TARGET_COLUMNS)


def validate_links(tables: Transaction, appointments: DataFrame) -> None:
    """Validate new reschedule links against all seen slots, and pending links against the batch."""
    new_targets = appointments.select(
        col("appointment_id").alias("target_appointment_id"),
        struct(*_TARGET_COLUMNS).alias("target"),
    )
    tables.append(_SEEN_TARGETS_TABLE, new_targets, _TARGET_ID_LAYOUT)
    reschedules = (
        stage_appointments(appointments)
        .filter("is_confirmed_reschedule_origin")
        .withColumnRenamed("rescheduled_to_id", "target_appointment_id")
    )
    states = _classify_links(
        reschedules, tables.read(_SEEN_TARGETS_TABLE, near=reschedules), "left"
    )
    if CHAIN_STATES in tables:
        pending = tables.read(CHAIN_STATES, near=new_targets).filter(
            col("chain_state") == _WAITING
        )
        states = states.unionByName(_classify_links(pending, new_targets, "inner"))
    tables.merge(CHAIN_STATES, states, ["appointment_id"], layout=_TARGET_ID_LAYOUT)


def flag_copies(tables: Transaction, appointments: DataFrame) -> None:
    """Flag duplicate bookings, recomputing every group that the batch adds to.

    A late-arriving slot may be the original. An original can become a duplicate but never the
    reverse, so flags never need to be retracted.
    """
    incoming = filter_comparable_slots(appointments).select(
        *_BOOKING_COLUMNS, xxhash64(*BOOKING_KEY).alias("fingerprint")
    )
    existing = tables.read(
        _SEEN_BOOKINGS_TABLE, or_empty=incoming.schema, near=incoming
    )
    tables.append(_SEEN_BOOKINGS_TABLE, incoming, by_month("scheduled_for"))
    bookings = union_all([existing, incoming.withColumn("is_new", lit(True))])
    # Shuffle only the fingerprints, then compare full keys for the few slots that share one.
    changed_groups = (
        bookings.groupBy("fingerprint")
        .agg(((count("*") > 1) & bool_or("is_new")).alias("has_grown"))
        .filter("has_grown")
    )
    candidates = materialize(
        lookup(bookings, changed_groups, ["fingerprint"], "semi", likely_small=True)
    )
    duplicates = find_duplicates(candidates).select(
        "appointment_id",
        col("kept_appointment_id").alias("original_appointment_id"),
        whole_seconds_between(col("kept_booked_at"), col("booked_at")).alias(
            "seconds_after"
        ),
    )
    tables.merge(FLAGGED_DUPLICATES, duplicates, ["appointment_id"], layout=BY_SLOT)


def _classify_links(reschedules: DataFrame, targets: DataFrame, how: str) -> DataFrame:
    backlink_id = col("target.rescheduled_from_id")
    same_patient = is_true(col("target.patient_id") == col("patient_id"))
    state = (
        when(col("target").isNull(), _WAITING)
        .when(backlink_id.isNull() | ~same_patient, "broken")
        .when(backlink_id == col("appointment_id"), "validated")
        .otherwise("unreciprocated")
    )
    return lookup(reschedules, targets, ["target_appointment_id"], how).select(
        "appointment_id",
        "patient_id",
        "target_appointment_id",
        state.alias("chain_state"),
        col("target.scheduled_for").alias("target_scheduled_for"),
    )


LINK_VALIDATION = Stream(
    CHAIN_STATES, "raw_appointments", validate_links, columns=_LINK_COLUMNS
)
DUPLICATE_BOOKINGS = Stream(
    FLAGGED_DUPLICATES, "raw_appointments", flag_copies, columns=_BOOKING_COLUMNS
)
