"""Change data capture (CDC) processing for the scheduling system's overnight slot updates.

Updates can be late, duplicated or out of order, so a slot's version is determined by event time,
never by arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from slotledger.functions.statuses import is_true
from slotledger.operators.frames import max_row_per_key
from slotledger.operators.id_sets import IdSet
from slotledger.sources import schemas
from slotledger.sources.layouts import BY_SLOT
from slotledger.sources.warehouse import Snapshot, Transaction

SLOTS = "slots"
VERSION_COLUMNS = ("changed_at", "update_id")

_SLOT_COLUMNS = schemas.APPOINTMENTS.names


def normalize_updates(updates: DataFrame) -> DataFrame:
    """Replace null ``is_deleted`` values with false."""
    return updates.withColumn("is_deleted", is_true(col("is_deleted")))


def latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest update for each slot."""
    return max_row_per_key(
        normalize_updates(updates).drop("received_at"),
        ["appointment_id"],
        VERSION_COLUMNS,
    )


def non_deleted_slots(changes: DataFrame) -> DataFrame:
    """Return the non-deleted rows of ``changes`` in the raw appointments schema."""
    return changes.filter(~col("is_deleted")).select(_SLOT_COLUMNS)


def apply_changes(appointments: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the inserts, updates and deletes in ``changes``, which must have one row per slot."""
    unchanged = IdSet(changes.select("appointment_id")).drop(appointments)
    return unchanged.unionByName(non_deleted_slots(changes))


def store_snapshot(tables: Transaction, appointments: DataFrame) -> None:
    """Initialize the slots table. Rows start with a null version, so any update supersedes them."""
    null_versions = {
        name: lit(None).cast(schemas.UPDATES[name].dataType) for name in VERSION_COLUMNS
    }
    slots = appointments.withColumns({**null_versions, "is_deleted": lit(False)})
    tables.replace(SLOTS, slots, BY_SLOT)


def merge_updates(
    tables: Transaction, updates: DataFrame, table_name: str = SLOTS
) -> DataFrame:
    """Merge a batch of updates into the stored slots and return the changes that were applied.

    Deleted slots are kept as versioned tombstones; otherwise an older, late-arriving update would
    reinsert the slot.
    """
    changes = latest_changes(updates)
    existing_versions = (
        tables.read(table_name, or_empty=changes.schema, near=updates)
        .filter(col("update_id").isNotNull())
        .select("appointment_id", struct(*VERSION_COLUMNS).alias("held"))
    )
    is_newer = col("held").isNull() | (struct(*VERSION_COLUMNS) > col("held"))
    upserts = (
        changes.join(existing_versions, "appointment_id", "left")
        .filter(is_newer)
        .drop("held")
    )
    return tables.merge(table_name, upserts, ["appointment_id"], layout=BY_SLOT)


def current_slots(tables: Snapshot) -> DataFrame:
    """Return the stored non-deleted slots, each with the id of its last applied update."""
    active_slots = tables.read(SLOTS).filter(~col("is_deleted"))
    return active_slots.select(*_SLOT_COLUMNS, col("update_id").alias("last_update_id"))
