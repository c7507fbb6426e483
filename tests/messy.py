"""Generate synthetic source tables with frequent and varied data quality issues.

Values are sampled from small pools, so ties, duplicates and key collisions are common. The
tables are skewed, with one hot key holding about a third of the rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import pairwise
from random import Random

from slotledger.functions.statuses import SETTLED_STATUSES
from slotledger.sources import schemas
from tests.builders import (
    at,
    decision,
    make_doctor,
    line,
    make_patient,
    session,
    slot,
    update,
)

SLOT_IDS = [-5, 0, *range(1, 600), 2**63 - 1]
HOT_SLOT, HOT_PATIENT, UNKNOWN = 100, 1, 9_999

STATUSES = [
    *[
        "attended",
        " Attended",
        "no_show",
        "MISSED ",
        "no-show",
        "rescheduled",
        "Rescheduled ",
    ]
    * 2,
    *[
        "cancelled",
        " CANCELLED",
        "scheduled",
        "scheduled",
        "attended\t",
        "void",
        "",
        None,
    ],
]
REASONS = [None] * 6 + [
    "patient_request",
    " Weather ",
    "clinic_cancelled",
    "",
    "Zu spät\n| 改期",
]
LOCATIONS = ["North", " north ", "NORTH", "Süd", "SÜD ", "North\t", "", None]
VISIT_TYPES = ["follow_up", "Follow_Up", " follow_up", "URGENT", "", None]
LINE_TYPES = [
    "office_visit",
    "Office_Visit",
    "no_show_fee",
    "NO_SHOW_FEE",
    "late_cancel_fee",
]
AMOUNTS = [
    None,
    *map(Decimal, ["0.00", "20.00", "80.00", "100.00", "-100.00", "9999999999.99"]),
]

# Cover the date boundaries and visit intervals used by business rules, plus an hour skipped by
# daylight saving time. Each also appears one microsecond earlier and later.
TIMES = [
    at(anchor) + timedelta(days=days, microseconds=offset)
    for anchor in (
        "2024-01-01",
        "2024-03-10 02:30",
        "2024-07-01",
        "2024-12-16",
        "2025-01-01",
    )
    for days in (-365, -364, -60, -28, -15, 0, 0, 0, 1)
    for offset in (-1, 0, 0, 0, 1)
]
DELIVERY_TIMES = [
    datetime(2025, 1, day, hour) for day in (2, 9, 10, 20, 28) for hour in (0, 23)
]


def make_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    slots = _random_slots(rng)
    return {
        "raw_patients": [_random_patient(rng, i) for i in range(1, 30)],
        "raw_doctors": [_random_doctor(rng, i) for i in range(1, 8)],
        "raw_appointments": slots,
        "raw_billing": _add_duplicates(
            rng, [_random_billing_line(rng, i) for i in range(500)]
        ),
        "review_decisions": _add_duplicates(rng, [_decision(rng) for _ in range(600)]),
        "appointment_updates": _add_duplicates(
            rng, [_random_update(rng, i, slots) for i in range(400)]
        ),
        "appointment_export": [_random_export_line(rng, i) for i in range(200)],
        "provider_sessions": [_random_session(rng, i) for i in range(150)],
    }


def _random_timestamp(rng: Random):
    return rng.choice([None] * 10 + TIMES)


def _skewed_choice(rng: Random, hot_value, other_values):
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _random_slot_id(rng: Random) -> int:
    return _skewed_choice(rng, HOT_SLOT, [UNKNOWN] * 20 + SLOT_IDS[:300])


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_patient(rng: Random, patient_id: int) -> dict:
    return make_patient(
        patient_id,
        birth_year=rng.choice(
            [None, 0, 1959, 1960, 1974, 1975, 1989, 1990, 2006, 2007, 2091]
        ),
        sex=rng.choice(["f", "F", "m", "", None]),
        insurance_plan=rng.choice(["Self_Pay", "self_pay ", "public_aid", None]),
        home_location=rng.choice(LOCATIONS),
        registered_at=_random_timestamp(rng),
    )


def _random_doctor(rng: Random, doctor_id: int) -> dict:
    return make_doctor(
        doctor_id,
        provider_name=rng.choice(["Dr. Émile Example", None]),
        specialty=rng.choice(["Cardiology", "cardiology", None]),
        is_active=[True, False, None][doctor_id % 3],
        hired_at=None,
    )


def _random_slot(rng: Random, slot_id: int) -> dict:
    return slot(
        slot_id,
        rng.choice(STATUSES),
        to=rng.choice([None] * 6 + [_random_slot_id(rng)] * 3 + [slot_id]),
        back=rng.choice([None] * 6 + [_random_slot_id(rng)] * 3 + [slot_id]),
        patient_id=_skewed_choice(rng, HOT_PATIENT, [None, UNKNOWN, *range(2, 25)]),
        doctor_id=_skewed_choice(rng, 1, [None, UNKNOWN, 2, 3, 4, 5]),
        location=rng.choice(LOCATIONS),
        appointment_type=rng.choice(VISIT_TYPES),
        cancel_reason=rng.choice(REASONS),
        scheduled_for=_random_timestamp(rng),
        booked_at=_random_timestamp(rng),
        checked_in_at=rng.choice([None, _random_timestamp(rng)]),
        checkout_at=rng.choice([None, _random_timestamp(rng)]),
    )


def _random_slots(rng: Random) -> list[dict]:
    slots = {slot_id: _random_slot(rng, slot_id) for slot_id in SLOT_IDS}
    slots[HOT_SLOT].update(status="void", patient_id=HOT_PATIENT, rescheduled_from_id=1)

    unused_slots = [slots[slot_id] for slot_id in SLOT_IDS if slot_id != HOT_SLOT]
    rng.shuffle(unused_slots)
    for group_size in (2, 2, 2, 3, 3, 4, 60):
        original, *duplicates = [unused_slots.pop() for _ in range(group_size)]
        for column in ("patient_id", "doctor_id", "location", "scheduled_for"):
            for duplicate in duplicates:
                duplicate[column] = original[column]

    chain_specs = [(2, False)] * 25 + [
        (3, False),
        (5, False),
        (19, False),
        (2, True),
        (7, True),
    ]
    for length, is_cycle in chain_specs:
        chain = [unused_slots.pop() for _ in range(length)]
        for origin, target in pairwise(chain + chain[:1] if is_cycle else chain):
            origin.update(
                status="rescheduled", rescheduled_to_id=target["appointment_id"]
            )
            target["rescheduled_from_id"] = origin["appointment_id"]
            target["patient_id"] = origin["patient_id"]
    return list(slots.values())


def _random_billing_line(rng: Random, row_index: int) -> dict:
    amount_columns = ("billed_amount", "insurance_covered", "patient_responsibility")
    return line(
        _skewed_choice(rng, 7, [row_index, row_index, row_index // 2]),
        rng.choice([None] + [_random_slot_id(rng)] * 9),
        rng.choice([*LINE_TYPES, " office_visit", "lab", None]),
        patient_id=rng.choice([None, UNKNOWN, HOT_PATIENT, 2]),
        service_at=_random_timestamp(rng),
        posted_at=_random_timestamp(rng),
        **{
            column: rng.choice(AMOUNTS)
            for column in amount_columns
            if rng.random() < 0.4
        },
    )


def _decision(rng: Random) -> dict:
    return decision(
        _random_slot_id(rng),
        rng.choice(
            [*SETTLED_STATUSES * 2, "flagged_dq", "Attended", "no_show ", "", None]
        ),
        is_reviewed=rng.choice([True] * 6 + [False, None]),
        confirmed_by=rng.choice(["desk_a", "Desk_B", "équipe", "", None]),
        confirmed_at=rng.choice([None, *TIMES[:8]]),
        review_note=rng.choice([None, "made-up note"]),
        received_at=rng.choice(TIMES),
    )


def _random_update(rng: Random, update_id: int, slots: list[dict]) -> dict:
    existing = _skewed_choice(rng, slots[SLOT_IDS.index(HOT_SLOT)], slots)
    replacement = _random_slot(rng, existing["appointment_id"])
    changed_column = rng.choice(schemas.APPOINTMENTS.names)
    inserted = _random_slot(rng, rng.choice([UNKNOWN, 700, 701, 702, 703]))
    return update(
        update_id,
        rng.choice(
            [
                existing,
                replacement,
                inserted,
                *[{**existing, changed_column: replacement[changed_column]}] * 4,
            ]
        ),
        changed_at=rng.choice(DELIVERY_TIMES),
        received_at=rng.choice(DELIVERY_TIMES),
        is_deleted=rng.choice([True, False, False, None, None]),
    )


def _random_session(rng: Random, session_id: int) -> dict:
    start = rng.choice(TIMES)
    duration_hours = rng.choice(
        [-1, 0, 6, 6, 24, 24, 900] + [40_000] * (session_id > 140)
    )
    return session(
        session_id,
        start.isoformat(),
        (start + timedelta(hours=duration_hours)).isoformat(),
        rng.choice([None, -1, 0, 1, 2, 12]),
        doctor_id=_skewed_choice(rng, 1, [None, UNKNOWN, 2, 3, 4]),
        location=rng.choice(LOCATIONS),
    )


def _random_export_line(rng: Random, line_id: int) -> dict:
    appointment = _random_slot(rng, _skewed_choice(rng, 7, range(1, 60)))
    values = [appointment[column] for column in schemas.APPOINTMENTS.names]
    fields = ["" if value is None else str(value)[:19] for value in values]
    # Deliberately corrupt one field in some of the lines.
    malformed_values = [
        "",
        "007",
        "+7",
        "٣",
        "9" * 19,
        "2023-02-29 10:00:00",
        "2022-11-08 24:00:00",
        "a|b",
    ]
    if rng.random() < 0.4:
        fields[rng.randrange(len(fields))] = rng.choice(malformed_values)
    text = rng.choice(
        ["|".join(fields)] * 12 + ["", "|".join(schemas.APPOINTMENTS.names)]
    )
    file_name = _skewed_choice(rng, "big.txt", [f"{name}.txt" for name in "abcdefg"])
    return {"line_id": line_id, "file_name": file_name, "line_text": text}
