"""The permanent audit trail of review decisions.

This is the only table that cannot be rebuilt, because it records the queue's state at the time.
It is append-only, and its row count is validated on every append.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from slotledger.functions.billing import NO_HINT
from slotledger.functions.times import wall_clock
from slotledger.operators.joins import join_on, lookup
from slotledger.quality.alerts import record_alert
from slotledger.sources.warehouse import Snapshot, Transaction, Warehouse

AUDIT_TRAIL = "dim_confirmed_dq"
BACKUP = f"backup/{AUDIT_TRAIL}"

# Deduplication key. A correction changes one of these and adds a row; a resent entry does not.
ENTRY_KEY = ("appointment_id", "confirmed_status", "confirmed_by", "confirmed_at")

# Columns copied from the queued slot to the audit trail.
SLOT_COLUMNS = (
    "appointment_id",
    "patient_id",
    "doctor_id",
    "location",
    "appointment_type",
    "scheduled_for",
    "raw_status",
    "dq_reason",
    "billing_hint",
)

_ROW_COUNT_KEY = f"{AUDIT_TRAIL}.rows"


class TrailShrank(RuntimeError):
    """Raised when the audit trail has lost rows or an operation would truncate it."""


class AppendResult(NamedTuple):
    appended_rows: int
    audit_rows: int


def build_audit_entries(
    queue: DataFrame, decisions: DataFrame, run_time: datetime
) -> DataFrame:
    """Build audit rows from distinct reviewed decisions on queued slots, even unusable ones.

    Decision values are recorded exactly as entered.
    """
    entries = decisions.filter("is_reviewed").select(*ENTRY_KEY).distinct()
    queued_entries = lookup(
        entries,
        queue.select(*SLOT_COLUMNS),
        ["appointment_id"],
        "inner",
        spread_by=ENTRY_KEY,
        keys_from=decisions,
    )
    had_hint = (col("billing_hint") != NO_HINT) & col("confirmed_status").isNotNull()
    return queued_entries.select(
        *SLOT_COLUMNS,
        *ENTRY_KEY[1:],
        had_hint.alias("billing_signal_used"),
        wall_clock(run_time).alias("queue_generated_at"),
    )


def count_audit_rows(tables: Snapshot) -> int:
    return tables.read(AUDIT_TRAIL).count() if AUDIT_TRAIL in tables else 0


def append_entries(tables: Transaction, entries: DataFrame) -> AppendResult:
    """Append the entries that are not already in the audit trail.

    Raises:
        TrailShrank: If rows counted by an earlier append are missing.
    """
    existing_keys = tables.read(AUDIT_TRAIL, or_empty=entries.schema).select(*ENTRY_KEY)
    appended_rows = tables.append(
        AUDIT_TRAIL, join_on(entries, existing_keys, ENTRY_KEY, "anti", null_safe=True)
    )
    expected_rows = tables.marks.get(_ROW_COUNT_KEY, 0) + appended_rows
    actual_rows = count_audit_rows(tables)
    if actual_rows < expected_rows:
        raise TrailShrank(
            f"the trail holds {actual_rows} rows where {expected_rows} were written"
        )
    tables.marks[_ROW_COUNT_KEY] = actual_rows
    return AppendResult(appended_rows, actual_rows)


def import_audit_trail(
    warehouse: Warehouse, candidate: DataFrame, run_time: datetime
) -> AppendResult:
    """Append the new rows from ``candidate``, which should be a full trail such as a re-import.

    Raises:
        TrailShrank: If ``candidate`` has fewer rows than the stored trail. Only an
            alert is recorded in that case.
    """
    candidate_rows = candidate.count()
    with warehouse.transaction() as tables:
        stored_rows = count_audit_rows(tables)
        if candidate_rows >= stored_rows:
            return append_entries(tables, candidate)
        message = (
            f"refused a version with {candidate_rows} rows in place of {stored_rows}"
        )
        record_alert(tables, run_time, AUDIT_TRAIL, message)
    raise TrailShrank(message)


@contextmanager
def restored_on_failure(warehouse: Warehouse, run_time: datetime) -> Iterator[None]:
    """Back up the audit trail, and roll it back if the block fails after modifying it.

    The backup is zero-copy: it is a warehouse table that shares the audit trail's files.
    """
    with warehouse.transaction() as tables:
        tables.link(BACKUP, AUDIT_TRAIL)
        recorded_rows = tables.marks.get(_ROW_COUNT_KEY, 0)
    try:
        yield
    except Exception as error:
        with warehouse.transaction() as tables:
            if tables.link(AUDIT_TRAIL, BACKUP):
                tables.marks[_ROW_COUNT_KEY] = recorded_rows
                record_alert(
                    tables, run_time, AUDIT_TRAIL, f"restored the backup after: {error}"
                )
        raise
