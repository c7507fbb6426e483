"""Incremental refresh of the stored marts, recomputing only the slots that changes can affect.

The result always matches a full rebuild. ``changes`` holds the latest update per slot. ``before``
and ``after`` hold the affected slots, with their final status, before and after the changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, greatest, lit, struct, when, zeroifnull

from slotledger.functions.statuses import is_flagged, is_true
from slotledger.models import marts
from slotledger.models.chains import (
    validate_reschedules,
    with_final_status,
    with_verdicts,
)
from slotledger.models.facts import (
    to_raw_appointments,
    has_review_decisions,
    with_context,
)
from slotledger.models.marts import MONTHLY_KEY
from slotledger.models.queue import review_queue
from slotledger.models.release import (
    APPLIED_CHANGES,
    BRIDGE,
    ENGAGEMENT,
    FACT,
    MONTHLY_RATES,
    QUEUE,
    summaries_in_step,
)
from slotledger.models.signals import aggregate_billing_signals, with_signals
from slotledger.models.staging import classify_slots
from slotledger.models.views import Views
from slotledger.operators.concurrency import run_concurrently
from slotledger.operators.frames import sum_by_key, materialize, union_all
from slotledger.operators.id_sets import IdSet
from slotledger.operators.joins import join_on, lookup
from slotledger.plans.slot_updates import (
    apply_changes,
    merge_updates,
    non_deleted_slots,
)
from slotledger.quality.alerts import record_alert
from slotledger.review.audit import AUDIT_TRAIL
from slotledger.review.decisions import with_audit_entries
from slotledger.sources.warehouse import Transaction

QUARANTINED_UPDATES = "quarantined_updates"

# Fact columns whose changes affect a published metric.
_REPORT_COLUMNS = (
    "final_status",
    "is_true_no_show",
    "is_intended_visit",
    "appointment_month",
)

# Fact columns needed to subtract a slot from the other marts' aggregates.
_AGGREGATION_COLUMNS = (
    *MONTHLY_KEY,
    "appointment_id",
    "patient_id",
    "final_status",
    "is_true_no_show",
    "is_intended_visit",
    "rescheduled_to_id",
    "cancel_reason",
)

# Maps each metric in the restatement report to its column in the monthly mart.
_REPORTED_METRICS = {
    "slots": "total_appointments",
    "intended": "intended_visits",
    "misses": "true_no_show_count",
}


class RefreshResult(NamedTuple):
    """The affected fact rows before and after a refresh."""

    before: DataFrame
    after: DataFrame


def refresh_marts(
    tables: Transaction, views: Views, updates: DataFrame, run_time: datetime
) -> RefreshResult:
    """Apply ``updates`` to the fact table and to the marts that are in sync with it.

    The version of each applied change is committed with the marts, so duplicate and stale updates
    have no effect.
    """
    changes = merge_updates(tables, updates, APPLIED_CHANGES)
    before, after = _refresh_fact(tables, views, changes)
    updaters_by_mart = {
        MONTHLY_RATES: adjust_monthly_rates,
        BRIDGE: _adjust_bridge,
        ENGAGEMENT: partial(_recompute_patient_engagement, patients=views.patients),
        QUEUE: partial(_refresh_queue, run_time=run_time),
    }
    updaters = [updaters_by_mart[mart] for mart in summaries_in_step(tables)]
    if updaters and not changes.isEmpty():
        before = materialize(before)
        run_concurrently(
            tables.spark,
            [partial(updater, tables, before, after) for updater in updaters],
        )
    return RefreshResult(before, after)


def quarantine_unknown_patients(
    tables: Transaction, updates: DataFrame, patients: DataFrame, run_time: datetime
) -> DataFrame:
    """Quarantine non-delete updates without a known patient, record an alert and return the rest.

    A single such slot would fail the data tests and block all changes. Previously quarantined
    updates are released and returned once their patient has been registered.
    """
    quarantined = tables.read(QUARANTINED_UPDATES, or_empty=updates.schema)
    known_patients = patients.select("patient_id", lit(True).alias("is_known"))
    candidates = updates.unionByName(quarantined).dropDuplicates(["update_id"])
    classified = materialize(
        lookup(
            candidates,
            known_patients,
            ["patient_id"],
            spread_by=["update_id"],
            keys_from=updates,
        )
        .join(
            quarantined.select("update_id", lit(True).alias("was_held")),
            "update_id",
            "left",
        )
        .withColumn("is_sound", is_true(col("is_known") | col("is_deleted")))
    )
    is_valid = col("is_sound")
    was_quarantined = is_true(col("was_held"))
    rejected_count, released_count = classified.agg(
        count_if(~is_valid & ~was_quarantined), count_if(is_valid & was_quarantined)
    ).first()
    if rejected_count or released_count:
        tables.replace(
            QUARANTINED_UPDATES, classified.filter(~is_valid).select(updates.columns)
        )
    if rejected_count:
        message = f"set aside {rejected_count} updates that name no known patient"
        record_alert(tables, run_time, QUARANTINED_UPDATES, message)
    return classified.filter(is_valid).select(updates.columns)


def find_linked_origins(appointments: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the unchanged slots whose reschedule target has changed.

    Reschedule validation follows only one link, so no other unchanged slot can be affected.
    """
    origins = appointments.filter(col("rescheduled_to_id").isNotNull())
    target_ids = changes.select(col("appointment_id").alias("rescheduled_to_id"))
    return IdSet(target_ids).keep(origins).join(changes, "appointment_id", "anti")


def affected_statuses(
    appointments: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute ``before`` and ``after`` directly from the slots, without a stored fact table."""
    linked_origins = materialize(find_linked_origins(appointments, changes))
    old_slots = appointments.join(changes, "appointment_id", "semi").unionByName(
        linked_origins
    )
    new_slots = non_deleted_slots(changes).unionByName(linked_origins)
    updated_appointments = apply_changes(appointments, changes)
    return (
        with_final_status(classify_slots(old_slots), among=appointments),
        with_final_status(classify_slots(new_slots), among=updated_appointments),
    )


def report_fact_changes(refresh_result: RefreshResult, updates: DataFrame) -> DataFrame:
    """Return the slots added, removed or changed in a way that affects a published metric."""
    old, new = (
        df.select("appointment_id", struct(*_REPORT_COLUMNS).alias(side))
        for side, df in (("old", refresh_result.before), ("new", refresh_result.after))
    )
    updated_ids = (
        updates.select("appointment_id").distinct().withColumn("was_updated", lit(True))
    )
    return (
        old.join(new, "appointment_id", "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .join(updated_ids, "appointment_id", "left")
        .select(
            "appointment_id",
            _change_type(col("old").isNull(), col("new").isNull()),
            is_true(col("was_updated")).alias("has_own_update"),
            *[
                col(f"{side}.{name}").alias(f"{side}_{name}")
                for name in _REPORT_COLUMNS
                for side in ("old", "new")
            ],
        )
    )


def adjust_monthly_rates(
    tables: Transaction, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Apply the deltas from ``before`` to ``after`` to the monthly counts, deleting empty groups.

    Returns the groups whose slot, intended visit or no-show counts were restated. Applying deltas
    is not idempotent, so commit them in the same transaction as the changes they come from.
    """
    deltas = _compute_deltas(
        marts.compute_monthly_counts(before),
        marts.compute_monthly_counts(after),
        MONTHLY_KEY,
    )
    count_columns = [name for name in deltas.columns if name not in MONTHLY_KEY]
    existing = tables.read(MONTHLY_RATES).select(
        *MONTHLY_KEY, struct(*count_columns).alias("old")
    )
    old_counts = {name: zeroifnull(f"old.{name}") for name in count_columns}
    deltas = deltas.filter(greatest(*[col(name) != 0 for name in count_columns]))
    restated = materialize(
        join_on(deltas, existing, MONTHLY_KEY, "left", null_safe=True).withColumns(
            {name: old_counts[name] + col(name) for name in count_columns}
        )
    )
    is_empty = col("total_appointments") == 0
    tables.merge(
        MONTHLY_RATES, marts.with_monthly_rates(restated), MONTHLY_KEY, is_empty
    )

    has_metric_change = greatest(
        *[old_counts[name] != col(name) for name in _REPORTED_METRICS.values()]
    )
    return restated.filter(has_metric_change).select(
        *MONTHLY_KEY,
        _change_type(col("old").isNull(), is_empty),
        *[
            count.alias(f"{side}_{label}")
            for label, name in _REPORTED_METRICS.items()
            for side, count in (("old", old_counts[name]), ("new", col(name)))
        ],
    )


def _refresh_fact(
    tables: Transaction, views: Views, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge changed slots and their linked origins into the fact; return ``before`` and ``after``.

    Affected slots and their billing lines are filtered at scan time. Of the remaining slots, only
    reschedule targets are shuffled, pruned to the columns needed for validation.
    """
    fact = tables.read(FACT)
    existing = to_raw_appointments(fact)
    linked_origins = materialize(find_linked_origins(existing, changes))
    affected_ids = IdSet(union_all([changes, linked_origins]).select("appointment_id"))

    slots = classify_slots(non_deleted_slots(changes).unionByName(linked_origins))
    reschedules = validate_reschedules(
        slots, among=classify_slots(apply_changes(existing, changes))
    )
    signals = aggregate_billing_signals(
        affected_ids.keep(views.billing, spread_by=["billing_id"])
    )
    statuses = with_signals(with_verdicts(slots, reschedules), signals)
    if has_review_decisions(fact):
        statuses = with_audit_entries(statuses, tables.read(AUDIT_TRAIL))
    upserts = with_context(statuses, views.patients, views.doctors, keys_from=slots)
    deletes = changes.filter("is_deleted").select("appointment_id", "is_deleted")
    after = tables.merge(
        FACT,
        union_all([upserts, deletes]),
        ["appointment_id"],
        remove_if=col("is_deleted"),
    )
    return affected_ids.keep(fact.select(*_AGGREGATION_COLUMNS)), after


def _adjust_bridge(tables: Transaction, before: DataFrame, after: DataFrame) -> None:
    deltas = _compute_deltas(
        marts.compute_bridge_counts(before), marts.compute_bridge_counts(after), key=()
    )
    counts = sum_by_key([tables.read(BRIDGE).select(deltas.columns), deltas])
    tables.replace(BRIDGE, marts.with_bridge_rates(counts))


def _recompute_patient_engagement(
    tables: Transaction, before: DataFrame, after: DataFrame, patients: DataFrame
) -> None:
    """Fully re-aggregate the affected patients, since first and last visits are not additive."""
    key = ["patient_id"]
    affected_ids = materialize(union_all([before, after]).select(key).distinct())
    slots = IdSet(affected_ids, null_safe=True).keep(tables.read(FACT))
    engagement = join_on(
        affected_ids,
        marts.patient_engagement(slots, patients),
        key,
        "left",
        null_safe=True,
    )
    tables.merge(
        ENGAGEMENT, engagement, key, remove_if=col("total_appointments").isNull()
    )


def _refresh_queue(
    tables: Transaction, before: DataFrame, after: DataFrame, run_time: datetime
) -> None:
    previously_queued = before.filter(is_flagged()).select("appointment_id")
    queue_changes = previously_queued.join(
        review_queue(after, run_time), "appointment_id", "full"
    )
    tables.merge(
        QUEUE, queue_changes, ["appointment_id"], remove_if=col("dq_reason").isNull()
    )


def _compute_deltas(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    negated = {name: -col(name) for name in before.columns if name not in key}
    return sum_by_key([after, before.withColumns(negated)], key)


def _change_type(is_added: Column, is_removed: Column) -> Column:
    change_type = (
        when(is_added, "added").when(is_removed, "removed").otherwise("changed")
    )
    return change_type.alias("change")
