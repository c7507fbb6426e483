"""The alerts table, consumed by downstream paging and email systems."""

from __future__ import annotations

import logging
from datetime import datetime

from slotledger.operators.frames import create_local_df
from slotledger.sources.warehouse import Transaction

ALERTS = "alerts"

_SCHEMA = "run_time timestamp_ntz, subject string, message string"
_log = logging.getLogger(__name__)


def record_alert(
    tables: Transaction, run_time: datetime, subject: str, message: str
) -> None:
    _log.warning("%s: %s", subject, message)
    tables.append(
        ALERTS, create_local_df(tables.spark, [(run_time, subject, message)], _SCHEMA)
    )
