"""Schemas of the raw feeds. All timestamps are local times without a time zone."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
FLAG = BooleanType()
MONEY = DecimalType(12, 2)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PATIENTS = _schema(
    patient_id=ID,
    birth_year=IntegerType(),
    sex=TEXT,
    insurance_plan=TEXT,
    home_location=TEXT,
    registered_at=TIME,
)

DOCTORS = _schema(
    doctor_id=ID,
    provider_name=TEXT,
    specialty=TEXT,
    primary_location=TEXT,
    hired_at=TIME,
    is_active=FLAG,
)

APPOINTMENTS = _schema(
    appointment_id=ID,
    patient_id=ID,
    doctor_id=ID,
    location=TEXT,
    appointment_type=TEXT,
    scheduled_for=TIME,
    booked_at=TIME,
    checked_in_at=TIME,
    checkout_at=TIME,
    status=TEXT,
    cancel_reason=TEXT,
    rescheduled_to_id=ID,
    rescheduled_from_id=ID,
)

BILLING = _schema(
    billing_id=ID,
    appointment_id=ID,
    patient_id=ID,
    line_type=TEXT,
    billed_amount=MONEY,
    insurance_covered=MONEY,
    patient_responsibility=MONEY,
    service_at=TIME,
    posted_at=TIME,
)

DECISIONS = _schema(
    appointment_id=ID,
    is_reviewed=FLAG,
    confirmed_status=TEXT,
    confirmed_by=TEXT,
    confirmed_at=TIME,
    review_note=TEXT,
    received_at=TIME,
)

UPDATES = StructType(
    [
        *_schema(update_id=ID, changed_at=TIME, received_at=TIME, is_deleted=FLAG),
        *APPOINTMENTS,
    ]
)

EXPORT = _schema(line_id=ID, file_name=TEXT, line_text=TEXT)

SESSIONS = _schema(
    session_id=ID,
    doctor_id=ID,
    location=TEXT,
    starts_at=TIME,
    ends_at=TIME,
    chairs=IntegerType(),
)

BY_TABLE = {
    "raw_patients": PATIENTS,
    "raw_doctors": DOCTORS,
    "raw_appointments": APPOINTMENTS,
    "raw_billing": BILLING,
    "review_decisions": DECISIONS,
    "appointment_updates": UPDATES,
    "appointment_export": EXPORT,
    "provider_sessions": SESSIONS,
}
