"""Entry points that replay a stored feed through a stream and return its output table.

The feed in ``source`` is replayed in several batches, with a stream restart after each, and tables
are written to scratch space. To stream from a live directory instead, call the stream's ``start``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from slotledger.models.views import Views
from slotledger.operators.frames import materialize
from slotledger.review.audit import ENTRY_KEY, SLOT_COLUMNS
from slotledger.sources.feeds import RUN_TIME, Feeds
from slotledger.sources.warehouse import Warehouse
from slotledger.streaming import ledgers, matching, rollups
from slotledger.streaming.runner import Stream


def stream_daily_status_counts(spark: SparkSession, source: str) -> DataFrame:
    """Maintain daily no-show counts per clinic for the morning staff meeting."""
    return _replay(spark, source, rollups.DAILY_COUNTS, "appointment_id")


def stream_billing_signals(spark: SparkSession, source: str) -> DataFrame:
    """Maintain each slot's billing hint, handling late-arriving and duplicate claims."""
    return _replay(spark, source, rollups.BILLING_HINTS, "billing_id")


def stream_slot_state(spark: SparkSession, source: str) -> DataFrame:
    """Maintain the current status of every updated slot, handling out-of-order updates."""
    return _replay(spark, source, rollups.SLOT_STATES, "update_id")


def stream_chain_validation(spark: SparkSession, source: str) -> DataFrame:
    """Validate each reschedule link, leaving it pending until its target slot arrives."""
    return _replay(spark, source, matching.LINK_VALIDATION, "appointment_id").drop(
        "patient_id"
    )


def stream_double_submits(spark: SparkSession, source: str) -> DataFrame:
    """Detect duplicate bookings as they arrive so that front desks can void them."""
    return _replay(spark, source, matching.DUPLICATE_BOOKINGS, "appointment_id")


def stream_audit_trail(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Append final decisions on queued slots to the audit trail as they arrive."""
    queue = materialize(Views(spark, source).flagged.select(*SLOT_COLUMNS))
    audit_trail = _replay(
        spark, source, ledgers.audit_stream(run_time, queue), "received_at"
    )
    return audit_trail.select(*ENTRY_KEY, "billing_hint", "billing_signal_used")


def stream_export_landing(spark: SparkSession, source: str) -> DataFrame:
    """Ingest each export file once and return the ledger of accepted and rejected line counts."""
    return _replay(spark, source, ledgers.EXPORT_FILES, "file_name")


def _replay(
    spark: SparkSession, source: str, stream: Stream, *split_by: str
) -> DataFrame:
    warehouse = Warehouse(spark)
    stream.replay(Feeds(spark, source).read(stream.feed), warehouse, split_by)
    return warehouse.read(stream.name)
