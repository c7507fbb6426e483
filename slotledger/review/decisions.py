"""Validate review decisions and apply them to slots."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from slotledger.functions.statuses import SETTLED_STATUSES, is_flagged
from slotledger.operators.blocks import Attach, attach_by_slot
from slotledger.operators.concurrency import run_concurrently
from slotledger.sources.warehouse import Snapshot, Transaction

CONFIRMED_FACT = "fct_appointments_confirmed"

# The confirmed fact is split into two tables, so a merge reads and writes only the small one.
_UNFLAGGED_TABLE = f"clear/{CONFIRMED_FACT}"
_FLAGGED_TABLE = f"doubted/{CONFIRMED_FACT}"


def is_usable() -> Column:
    """Check that an entry has a timestamp and its status exactly matches a settled status."""
    return col("confirmed_at").isNotNull() & col("confirmed_status").isin(
        *SETTLED_STATUSES
    )


def is_valid() -> Column:
    """Check that a row of the decisions feed is usable and is not a draft."""
    return col("is_reviewed") & is_usable()


def latest_decision() -> Column:
    """Aggregate to the latest decision, breaking ties deterministically by reviewer and status."""
    return F.max(struct("confirmed_at", "confirmed_by", "confirmed_status")).alias(
        "decision"
    )


def winning_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest valid ``decision`` for each slot that has one."""
    return decisions.filter(is_valid()).groupBy("appointment_id").agg(latest_decision())


def rate_flags(confirmed_status: Column) -> dict[str, Column]:
    """Derive the no-show rate's numerator and denominator flags from a confirmed status."""
    return {
        "is_true_no_show": confirmed_status == "no_show",
        "is_intended_visit": confirmed_status.isin("attended", "no_show"),
    }


def with_decisions(slots: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply the latest valid decision, if any, to each flagged row of the resolved ``slots``."""
    status = col("decision.confirmed_status")
    updates = {"final_status": status, **rate_flags(status)}
    flagged_slots = (
        slots.filter(is_flagged())
        .join(winning_decisions(decisions), "appointment_id", "left")
        .withColumns({name: coalesce(value, name) for name, value in updates.items()})
    )
    return slots.filter(~is_flagged()).unionByName(flagged_slots.drop("decision"))


def with_audit_entries(
    slots: DataFrame, entries: DataFrame, attach: Attach = attach_by_slot
) -> DataFrame:
    """Apply the latest usable audit entry to each flagged slot, adding the reviewer and timestamp.

    ``entries`` must not contain drafts. This is a single join on the slot ID, so it suits
    ``slots`` that are already partitioned by that key.
    """
    decision = when(is_flagged(), col("decision"))
    status = decision["confirmed_status"]
    updates = {"final_status": status, **rate_flags(status)}
    return (
        attach(slots, _latest_usable_entries(entries))
        .withColumns(
            {
                **{name: coalesce(value, name) for name, value in updates.items()},
                **{name: decision[name] for name in ("confirmed_by", "confirmed_at")},
            }
        )
        .drop("decision")
    )


def initialize_confirmed_fact(tables: Transaction, slots: DataFrame) -> None:
    """Rebuild the confirmed fact from slots with a final status, without applying decisions."""
    statuses = slots.select(
        "appointment_id",
        col("final_status").alias("status_before"),
        "final_status",
        "is_true_no_show",
        "is_intended_visit",
        lit(None).cast("string").alias("confirmed_by"),
        lit(None).cast("timestamp_ntz").alias("confirmed_at"),
    )
    parts = {
        _UNFLAGGED_TABLE: statuses.filter(~is_flagged()),
        _FLAGGED_TABLE: statuses.filter(is_flagged()),
    }
    run_concurrently(
        tables.spark, [partial(tables.replace, *part) for part in parts.items()]
    )
    tables.unite(CONFIRMED_FACT, list(parts))


def merge_decisions(tables: Transaction, entries: DataFrame) -> None:
    """Merge each flagged slot's latest usable entry into the confirmed fact.

    ``entries`` must not contain drafts. A slot is updated only if the entry supersedes its current
    decision, so stale or duplicate entries have no effect.
    """
    current_decision = struct(
        "confirmed_at", "confirmed_by", col("final_status").alias("confirmed_status")
    )
    status = col("decision.confirmed_status")
    updates = {
        "final_status": status,
        **rate_flags(status),
        "confirmed_by": col("decision.confirmed_by"),
        "confirmed_at": col("decision.confirmed_at"),
    }
    merged_cols = {
        name: when(col("decision") > current_decision, value).otherwise(col(name))
        for name, value in updates.items()
    }
    flagged_slots = tables.read(_FLAGGED_TABLE).join(
        _latest_usable_entries(entries), "appointment_id", "left"
    )
    tables.replace(
        _FLAGGED_TABLE, flagged_slots.withColumns(merged_cols).drop("decision")
    )
    tables.unite(CONFIRMED_FACT, [_UNFLAGGED_TABLE, _FLAGGED_TABLE])


def read_unresolved_slots(tables: Snapshot) -> DataFrame:
    """Return the rows of the confirmed fact that no decision has resolved."""
    return tables.read(_FLAGGED_TABLE).filter(is_flagged())


def _latest_usable_entries(entries: DataFrame) -> DataFrame:
    return entries.filter(is_usable()).groupBy("appointment_id").agg(latest_decision())
