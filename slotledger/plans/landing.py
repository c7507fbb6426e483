"""Ingestion of historical slot export files into typed tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from slotledger.operators.concurrency import run_concurrently
from slotledger.operators.frames import max_row_per_key, materialize, union_all
from slotledger.sources.export import accepted_lines, rejected_lines, parse_lines
from slotledger.sources.layouts import BY_SLOT, by_id_range
from slotledger.sources.warehouse import Snapshot, Transaction

# Tables for all valid lines, the latest valid line per slot, and lines that failed to parse.
ACCEPTED_LINES = "export_lines"
EXPORTED_SLOTS = "exported_slots"
QUARANTINE = "export_quarantine"


def land_lines(tables: Transaction, lines: DataFrame) -> None:
    """Parse the lines once and store them."""
    store_parsed(tables, materialize(parse_lines(lines)))


def store_parsed(tables: Transaction, parsed: DataFrame) -> None:
    """Append new lines and upsert the valid line with the highest ``line_id`` for each slot."""
    accepted = accepted_lines(parsed)
    writes = [
        partial(_append_new_lines, tables, ACCEPTED_LINES, accepted),
        partial(_append_new_lines, tables, QUARANTINE, rejected_lines(parsed)),
        partial(_upsert_newer_slots, tables, accepted),
    ]
    run_concurrently(tables.spark, writes)


def classify_landed_lines(tables: Snapshot) -> DataFrame:
    """Label each stored line as loaded or superseded, or with its rejection reason."""
    accepted = tables.read(ACCEPTED_LINES)
    loaded = tables.read(EXPORTED_SLOTS).select(
        "line_id", lit("loaded").alias("verdict")
    )
    classified = accepted.join(loaded, "line_id", "left").fillna(
        {"verdict": "superseded"}
    )
    return union_all([tables.read(QUARANTINE).drop("line_text"), classified])


def _append_new_lines(tables: Transaction, name: str, lines: DataFrame) -> None:
    existing = tables.read(name, or_empty=lines.schema, near=lines)
    tables.append(name, lines.join(existing, "line_id", "anti"), by_id_range("line_id"))


def _upsert_newer_slots(tables: Transaction, accepted: DataFrame) -> None:
    latest = max_row_per_key(accepted, ["appointment_id"], ["line_id"])
    existing = tables.read(
        EXPORTED_SLOTS, or_empty=latest.schema, near=accepted
    ).select("appointment_id", col("line_id").alias("held"))
    is_newer = col("held").isNull() | (col("line_id") > col("held"))
    upserts = (
        latest.join(existing, "appointment_id", "left")
        .filter(is_newer)
        .select(latest.columns)
    )
    tables.merge(EXPORTED_SLOTS, upserts, ["appointment_id"], layout=BY_SLOT)
