"""Look up streams by output table name to run them against a live input directory."""

from __future__ import annotations

from datetime import datetime

from slotledger.review.audit import AUDIT_TRAIL
from slotledger.streaming import ledgers, matching, rollups
from slotledger.streaming.runner import Stream

_STANDALONE_STREAMS = {
    stream.name: stream
    for stream in (
        rollups.DAILY_COUNTS,
        rollups.BILLING_HINTS,
        rollups.SLOT_STATES,
        matching.LINK_VALIDATION,
        matching.DUPLICATE_BOOKINGS,
        ledgers.EXPORT_FILES,
    )
}


def get_stream_for_table(table_name: str, run_time: datetime) -> Stream:
    """Return the stream that writes ``table_name``; ``run_time`` timestamps the audit trail."""
    if table_name == AUDIT_TRAIL:
        return ledgers.audit_stream(run_time)
    if table_name not in _STANDALONE_STREAMS:
        raise ValueError(
            f"no stream keeps {table_name}; there are {[*_STANDALONE_STREAMS, AUDIT_TRAIL]}"
        )
    return _STANDALONE_STREAMS[table_name]
