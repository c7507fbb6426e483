"""Point-in-time history reconstructed from the appointment snapshot and the change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lead,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from slotledger.functions.statuses import (
    FLAGGED,
    normalize_text,
    has_raw_no_show_status,
)
from slotledger.models.staging import classify_slots
from slotledger.operators.frames import (
    daily_balances,
    max_row_per_key,
    explode_mappings,
    union_all,
)
from slotledger.operators.running import max_before, min_after, sum_before, with_running
from slotledger.plans.slot_updates import VERSION_COLUMNS, normalize_updates

_RESCHEDULE_KEY = ("origin_id", "target_id", "patient_id")
_LINK_COLUMNS = (
    "appointment_id",
    "patient_id",
    "rescheduled_to_id",
    "rescheduled_from_id",
)


def build_status_history(appointments: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each slot's raw status and deletion flag.

    Only slots with updates are sorted; all others get a single open-ended validity period.
    """
    raw_status = normalize_text("status").alias("raw_status")
    snapshot = appointments.select(
        "appointment_id", raw_status, lit(False).alias("is_deleted")
    )
    changes = normalize_updates(updates).select(
        "appointment_id", raw_status, "is_deleted", *VERSION_COLUMNS
    )
    changed_ids = changes.select("appointment_id").distinct()

    key = ["appointment_id"]
    state = struct("raw_status", "is_deleted")
    versions = with_running(
        union_all([changes.distinct(), snapshot.join(changed_ids, key, "semi")]),
        key,
        VERSION_COLUMNS,
        keys_from=updates,
        previous=max_before(struct(*VERSION_COLUMNS, state.alias("state"))),
    )
    transitions = versions.filter(~state.eqNullSafe(col("previous.state"))).drop(
        "previous"
    )
    periods = with_running(
        transitions,
        key,
        VERSION_COLUMNS,
        keys_from=updates,
        earlier=sum_before(lit(1)),
        valid_to=min_after("changed_at"),
    )
    return union_all([periods, snapshot.join(changed_ids, key, "anti")]).select(
        "appointment_id",
        (zeroifnull("earlier") + 1).cast("int").alias("version"),
        "raw_status",
        "is_deleted",
        col("changed_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def daily_headline_counts(appointments: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the bridge's headline counts as of each day on which updates were received.

    Counts are running totals of deltas: each slot version adds 1 on the day it takes effect and
    subtracts 1 on the day it is superseded. This avoids rebuilding each day's schedule, so the
    cost does not grow with the number of days.
    """
    run_date = to_date("received_at").alias("run_date")
    version_deltas = _slot_version_deltas(
        appointments, normalize_updates(updates).select("*", run_date)
    )
    count_deltas = version_deltas.select(
        "run_date",
        *[when(col(name), col("sign")).alias(name) for name in _headline_flags()],
    )
    run_dates = updates.select(run_date)
    daily_totals = daily_balances(
        [count_deltas, _validated_reschedule_deltas(version_deltas), run_dates],
        "run_date",
    )
    metrics = (
        "total_slots",
        "intended_visits",
        "true_no_show_count",
        "raw_no_show_count",
    )
    return daily_totals.select(
        "run_date",
        *[col(f"{name}_to_date").alias(name) for name in metrics],
        (col("doubtful_to_date") - col("validated_to_date")).alias("flagged_dq_count"),
        (col("doubtful") - col("validated")).alias("flagged_change"),
    )


def _headline_flags() -> dict[str, Column]:
    """Return each count's predicate. ``doubtful`` covers flagged slots and validated reschedules."""
    return {
        "total_slots": lit(True),
        "intended_visits": col("is_intended_visit"),
        "true_no_show_count": col("is_true_no_show"),
        "raw_no_show_count": has_raw_no_show_status(),
        "doubtful": col("canonical_status").isin(FLAGGED, "rescheduled"),
    }


def _slot_version_deltas(appointments: DataFrame, changes: DataFrame) -> DataFrame:
    """Emit each slot version with ``sign`` +1 on its first ``run_date`` and -1 when superseded.

    Snapshot versions start with a null ``run_date``, which sorts before all other dates.
    """

    def select_flags(slots: DataFrame, *extra_columns: str) -> DataFrame:
        flags = [flag.alias(name) for name, flag in _headline_flags().items()]
        return classify_slots(slots).select(
            *_LINK_COLUMNS, "is_confirmed_reschedule_origin", *flags, *extra_columns
        )

    # Deduplicate to one row per slot and day, bounding each window partition by the number of days.
    daily_versions = max_row_per_key(
        select_flags(changes, "run_date", "is_deleted", *VERSION_COLUMNS),
        ["appointment_id", "run_date"],
        VERSION_COLUMNS,
    )
    slot_window = Window.partitionBy("appointment_id").orderBy("run_date")
    version = struct(*VERSION_COLUMNS)
    updated_versions = (
        daily_versions.withColumn("newest", F.max(version).over(slot_window))
        .filter(version == col("newest"))
        .withColumn("until", lead("run_date").over(slot_window))
        .filter(~col("is_deleted"))
    )
    first_change = changes.groupBy("appointment_id").agg(
        F.min("run_date").alias("until")
    )
    snapshot_versions = select_flags(appointments).join(
        first_change, "appointment_id", "left"
    )
    delta_mappings = [
        {"run_date": col("since"), "sign": 1},
        {"run_date": col("until"), "sign": -1},
    ]
    return (
        union_all(
            [updated_versions.withColumnRenamed("run_date", "since"), snapshot_versions]
        )
        .select("*", explode_mappings(delta_mappings))
        .filter((col("sign") == 1) | col("run_date").isNotNull())
    )


def _validated_reschedule_deltas(version_deltas: DataFrame) -> DataFrame:
    """Return daily deltas in the number of reschedules confirmed by both origin and target."""
    link_mappings = [
        {
            "origin_id": col("appointment_id"),
            "target_id": col("rescheduled_to_id"),
            "vouches": col("is_confirmed_reschedule_origin"),
        },
        {
            "origin_id": col("rescheduled_from_id"),
            "target_id": col("appointment_id"),
            "vouches": col("rescheduled_from_id").isNotNull(),
        },
    ]
    daily_deltas = (
        version_deltas.filter(col("patient_id").isNotNull())
        .filter(greatest(*[mapping["vouches"] for mapping in link_mappings]))
        .select("patient_id", "run_date", "sign", explode_mappings(link_mappings))
        .filter("vouches")
        .groupBy(*_RESCHEDULE_KEY, "run_date")
        .agg(F.sum("sign").alias("gained"))
    )
    confirmation_count = F.sum("gained").over(
        Window.partitionBy(*_RESCHEDULE_KEY).orderBy("run_date")
    )
    is_validated = confirmation_count == 2
    was_validated = confirmation_count - col("gained") == 2
    return daily_deltas.select(
        "run_date",
        (is_validated.cast("int") - was_validated.cast("int")).alias("validated"),
    )
