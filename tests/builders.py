"""Feed row builders with realistic defaults. All people, visits and claims are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from slotledger.sources import schemas

at = datetime.fromisoformat


def make_patient(patient_id: int, **overrides) -> dict:
    defaults = {"birth_year": 1980, "sex": "F", "registered_at": at("2020-01-01")}
    return {"patient_id": patient_id, **defaults, **overrides}


def make_doctor(doctor_id: int, **overrides) -> dict:
    defaults = {
        "specialty": "cardiology",
        "hired_at": at("2020-01-01"),
        "is_active": True,
    }
    return {"doctor_id": doctor_id, **defaults, **overrides}


def slot(
    appointment_id: int,
    status: str | None = "attended",
    to: int | None = None,
    back: int | None = None,
    **overrides,
) -> dict:
    """Build a slot row; ``to`` and ``back`` are its rescheduled-to and rescheduled-from IDs."""
    return {
        "appointment_id": appointment_id,
        "patient_id": 1,
        "doctor_id": 1,
        "location": "North",
        "appointment_type": "follow_up",
        "scheduled_for": at("2024-12-31 15:00"),
        "booked_at": at("2024-12-31 09:00"),
        "status": status,
        "rescheduled_to_id": to,
        "rescheduled_from_id": back,
        **overrides,
    }


def line(
    billing_id: int, appointment_id: int | None, line_type="office_visit", **overrides
) -> dict:
    return {
        "billing_id": billing_id,
        "appointment_id": appointment_id,
        "patient_id": 1,
        "line_type": line_type,
        "billed_amount": Decimal("100.00"),
        "insurance_covered": Decimal("80.00"),
        "patient_responsibility": Decimal("20.00"),
        "service_at": at("2024-12-31 15:00"),
        "posted_at": at("2024-12-31 20:00"),
        **overrides,
    }


def decision(appointment_id: int, status: str | None, **overrides) -> dict:
    return {
        "appointment_id": appointment_id,
        "is_reviewed": True,
        "confirmed_status": status,
        "confirmed_by": "desk_a",
        "confirmed_at": at("2024-12-31 18:00"),
        "received_at": at("2024-12-31 23:00"),
        **overrides,
    }


def update(update_id: int, updated_slot: dict, **overrides) -> dict:
    """Build a change record with ``updated_slot`` as the slot's new state."""
    defaults = {
        "changed_at": at("2025-01-02 10:00"),
        "received_at": at("2025-01-03 02:00"),
    }
    return {"update_id": update_id, **defaults, **updated_slot, **overrides}


def session(
    session_id: int, start_time: str, end_time: str, chairs: int | None, **overrides
) -> dict:
    schedule = {"starts_at": at(start_time), "ends_at": at(end_time), "chairs": chairs}
    return {
        "session_id": session_id,
        "doctor_id": 1,
        "location": "North",
        **schedule,
        **overrides,
    }


def make_slots(*statuses: str | None, start: int = 1, **overrides) -> list[dict]:
    """Build one slot per status, with sequential IDs beginning at ``start``."""
    return [
        slot(slot_id, status, **overrides)
        for slot_id, status in enumerate(statuses, start)
    ]


def write_feeds(output_dir: Path, **tables: list[dict]) -> str:
    """Write all feeds as Parquet. Omitted tables are empty and omitted columns are null."""
    for table_name, rows in {**dict.fromkeys(schemas.BY_TABLE, []), **tables}.items():
        schema = to_arrow_schema(schemas.BY_TABLE[table_name])
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def index_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or a tuple for multiple columns. Keys must be unique."""
    rows = df.select(key, *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(result) == len(rows)
    return result
