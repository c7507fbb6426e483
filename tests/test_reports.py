"""Test report boundary conditions and tie-breaking against hand-calculated values."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from slotledger.reports import jobs
from tests.builders import (
    at,
    index_by_key,
    make_doctor,
    line,
    make_patient,
    session,
    slot,
    make_slots,
)
from tests.comparison import assert_same_rows


def make_patient_timeline(*visits: tuple[str, str]) -> list[dict]:
    """Build one patient's slots from (timestamp, status) pairs, with IDs starting at 1."""
    return [
        slot(appointment_id, status, scheduled_for=at(timestamp), booked_at=None)
        for appointment_id, (timestamp, status) in enumerate(visits, start=1)
    ]


def test_additive_bridge_applies_one_adjustment_per_step(spark, feeds):
    slots = [
        *[slot(appointment_id) for appointment_id in range(5)],
        slot(5, "missed"),
        slot(6, "missed", cancel_reason="weather"),
        slot(7, "missed", to=0),
        slot(8, "cancelled"),
        slot(9, "rescheduled", to=1),
    ]
    steps = (
        jobs.bridge_additive(spark, feeds(raw_appointments=slots))
        .orderBy("step")
        .collect()
    )
    assert [row[2:4] for row in steps] == [(3, 10), (2, 10), (2, 9), (2, 8), (1, 7)]
    assert sum(row.change_pts for row in steps[1:]) == pytest.approx(100 / 7 - 30)


def test_history_uses_exclusive_cutoff_and_365_day_no_show_window(spark, feeds):
    slots = make_patient_timeline(
        ("2023-01-10 10:00", "missed"),
        ("2023-01-10 10:00", "attended"),
        ("2024-01-10 10:00", "cancelled"),
        ("2024-01-10 10:01", "attended"),
    )
    history_df = jobs.patient_history_at_booking(spark, feeds(raw_appointments=slots))
    assert index_by_key(
        history_df, "appointment_id", "prior_intended", "prior_misses", "misses_365d"
    ) == {
        1: (0, 0, 0),
        2: (0, 0, 0),
        3: (2, 1, 1),
        4: (2, 1, 0),
    }


def test_streaks_and_returns_skip_cancellations(spark, feeds):
    slots = make_patient_timeline(
        ("2024-01-01 23:00", "missed"),
        ("2024-01-02 09:00", "cancelled"),
        ("2024-01-03 09:00", "no-show"),
        ("2024-01-03 09:00", "attended"),
        ("2024-01-04 09:00", "missed"),
    )
    source = feeds(raw_appointments=slots)
    streaks_df = jobs.no_show_streaks(spark, source)
    actual = index_by_key(streaks_df, "first_appointment_id", "misses", "returned_at")
    assert actual == {1: (2, at("2024-01-03 09:00"))}
    returns_df = jobs.return_after_no_show(spark, source)
    assert index_by_key(returns_df, "appointment_id", "days_to_return") == {
        1: 2,
        3: None,
        5: None,
    }


def test_rolling_rate_window_uses_calendar_days(spark, feeds):
    slots = make_patient_timeline(
        ("2023-01-01", "missed"),
        ("2023-01-28", "attended"),
        ("2023-01-29", "attended"),
        ("2024-01-26", "attended"),
    )
    rates_df = jobs.rolling_no_show_rate(spark, feeds(raw_appointments=slots))
    assert index_by_key(rates_df, "visit_date", "rate_28d", "rate_28d_year_before") == {
        date(2023, 1, 1): (1.0, None),
        date(2023, 1, 28): (0.5, None),
        date(2023, 1, 29): (0.0, None),
        date(2024, 1, 26): (0.0, 1.0),
    }


def test_providers_with_equal_rates_share_a_rank(spark, feeds):
    outcomes = {1: "missed", 2: "missed", 3: "attended", 404: "attended"}
    slots = [slot(id_, status, doctor_id=id_) for id_, status in outcomes.items()]
    source = feeds(
        raw_appointments=slots, raw_doctors=[make_doctor(id_) for id_ in range(1, 5)]
    )
    scorecard_df = jobs.provider_scorecard(spark, source, min_visits=1)
    assert index_by_key(
        scorecard_df, "doctor_id", "expected_misses", "specialty_rank"
    ) == {
        1: (0.5, 1),
        2: (0.5, 1),
        3: (0.5, 3),
        4: (0.0, None),
    }


def test_vacated_slot_is_refilled_only_by_another_patient(spark, feeds):
    slots = [slot(1), slot(2, "cancelled"), slot(3, "missed", patient_id=2)]
    refills_df = jobs.vacated_slot_refill(spark, feeds(raw_appointments=slots))
    assert index_by_key(refills_df, "vacated_by", "refilled") == {
        "cancelled": 0,
        "missed": 1,
    }


def test_reversals_offset_fees_and_charges(spark, feeds):
    days = ("2024-01-01", "2024-01-02", "2024-01-03")
    slots = make_patient_timeline(*zip(days, ("attended", "attended", "cancelled")))
    reversed_amount = {"billed_amount": Decimal("-100.00")}
    billing = [
        line(1, 1, "no_show_fee"),
        line(1, 1, "no_show_fee"),
        line(2, 2),
        line(3, 2, **reversed_amount),
        line(4, 3, "no_show_fee"),
        line(5, 3, "no_show_fee", **reversed_amount),
    ]
    source = feeds(raw_appointments=[*slots, slot(4)], raw_billing=billing)
    fees = index_by_key(
        jobs.wrongly_charged_fees(spark, source), "appointment_id", "finding", "net_fee"
    )
    assert fees == {1: ("attended", Decimal(100))}
    unbilled = index_by_key(
        jobs.unbilled_visits(spark, source), "appointment_id", "finding"
    )
    assert unbilled == {1: "never_billed", 2: "nothing_standing"}


def test_booking_is_unbilled_only_if_no_duplicate_has_a_charge(spark, feeds):
    past_visit = {"scheduled_for": at("2024-06-01 09:00")}
    slots = [
        slot(id_, patient_id=id_ // 10, **past_visit)
        for id_ in (10, 11, 20, 30, 40, 41)
    ]
    reversal = line(4, 30, billed_amount=Decimal("-100.00"))
    lines = [
        line(1, 11),
        line(2, 20, " Office_Visit "),
        line(3, 30),
        line(3, 30),
        reversal,
    ]
    unbilled_df = jobs.unbilled_visits(
        spark, feeds(raw_appointments=slots, raw_billing=lines)
    )
    expected = {30: "nothing_standing", 40: "never_billed"}
    assert index_by_key(unbilled_df, "appointment_id", "finding") == expected


def test_patient_with_more_than_daily_visits_is_classified_as_shared_record(
    spark, feeds
):
    def make_visits(patient_id: int, count: int, status: str) -> list[dict]:
        timestamps = [
            at("2024-05-01") + timedelta(hours=hours) for hours in range(count)
        ]
        return [
            slot(appointment_id, status, patient_id=patient_id, scheduled_for=timestamp)
            for appointment_id, timestamp in enumerate(timestamps, 100 * patient_id)
        ]

    slots = (
        make_visits(1, 32, "missed")
        + make_visits(2, 31, "attended")
        + make_visits(3, 2, "missed")
    )
    tiers_df = jobs.risk_tier_backtest(spark, feeds(raw_appointments=slots))
    assert index_by_key(tiers_df, "risk_at_booking", "visits", "misses") == {
        "shared_record": (32, 32),
        "no_history": (32, 1),
        "high_risk": (1, 1),
    }


def test_slot_is_assigned_to_first_matching_session(spark, feeds):
    sessions = [
        session(1, "2024-12-31 07:00", "2024-12-31 15:00", 4),
        session(2, "2024-12-31 15:00", "2024-12-31 18:00", None),
        session(3, "2024-12-30 20:00", "2024-12-31 16:00", 3, location="South"),
        session(4, "2024-12-31 15:00", "2024-12-31 18:00", 2),
        session(
            5, "2024-12-31 15:00", "2024-12-31 18:00", 0, doctor_id=2, location=None
        ),
        session(6, "2025-01-01 00:00", "2025-01-01 18:00", 9),
    ]
    slots = [
        *make_slots("attended", "attended", "missed", "missed", "void"),
        slot(9, doctor_id=2),
    ]
    source = feeds(
        raw_doctors=[make_doctor(1)], raw_appointments=slots, provider_sessions=sessions
    )
    assert_same_rows(
        jobs.empty_chair_report(spark, source).drop("session_month").collect(),
        [
            ("north", "cardiology", 2, 2, 6, 0, 0, 6, 0, 0.0),
            ("south", "cardiology", 1, 0, 3, 2, 1, 0, 0, 2 / 3),
            (None, None, 1, 0, 0, 0, 0, 0, 1, None),
        ],
    )


@pytest.fixture
def mixed_book(feeds) -> str:
    """Write four slots on a December Tuesday, one on a May Sunday and one with no location or time."""
    return feeds(
        raw_patients=[make_patient(1, sex="f")],
        raw_doctors=[
            make_doctor(id_, is_active=False if id_ < 3 else None) for id_ in (1, 2, 3)
        ],
        raw_appointments=[
            *make_slots("attended", "missed", "cancelled"),
            slot(4, "no-show", to=1, cancel_reason="weather"),
            slot(5, scheduled_for=at("2024-05-05 00:00")),
            slot(6, "void", patient_id=None, location=None, scheduled_for=None),
        ],
        raw_billing=[
            *[line(1, 1)] * 2,
            line(2, 5, billed_amount=Decimal("50.00"), posted_at=at("2025-02-01")),
            line(3, 2, "no_show_fee", billed_amount=None, posted_at=at("2024-11-30")),
            line(4, 404, service_at=None),
        ],
    )


def test_policy_bridge_excludes_link_only_reschedules(spark, mixed_book):
    assert jobs.bridge_policy(spark, mixed_book).collect() == [
        (6, 2, 1, 2, 1, 3, 33.33, 60.0)
    ]


def test_subtotals_are_distinguished_from_null_groups(spark, mixed_book):
    rows = {
        row[:3]: row[3:]
        for row in jobs.bridge_by_clinic_month(spark, mixed_book).collect()
    }
    assert len(rows) == 9
    assert rows["total", None, None] == (6, 5, 1, 2, 1, 1, 2 / 6, 1 / 5)
    assert rows["clinic_month", "north", at("2024-12-01")] == (
        4,
        3,
        1,
        2,
        1,
        1,
        0.5,
        1 / 3,
    )
    assert (
        rows["clinic", None, None]
        == rows["month", None, None]
        == (1, 1, 0, 0, 0, 0, 0.0, 0.0)
    )

    groups_df = jobs.no_show_by_patient_group(spark, mixed_book)
    groups = {row[:4]: row[4:] for row in groups_df.collect()}
    assert len(groups) == 14
    assert groups["all", None, None, None] == groups["insurance_plan", None, None, None]
    assert groups["all", None, None, None] == (1, 5, 1, 0.2)
    assert groups["age_band,sex", "35_49", "F", None] == (1, 4, 1, 0.25)
    assert groups["sex", None, None, None] == (0, 1, 0, 0.0)


def test_week_starts_on_sunday_and_lift_is_relative_to_clinic_rate(spark, mixed_book):
    assert_same_rows(
        jobs.no_show_by_weekday_hour(spark, mixed_book).collect(),
        [
            ("north", 0, 0, 1, 0, 1, 0.0, 0.0, 0.0),
            ("north", 2, 15, 3, 1, 1, 1 / 3, 1.0, 4 / 3),
        ],
    )


def test_only_explicitly_inactive_providers_are_listed(spark, mixed_book):
    history_df = jobs.inactive_provider_history(spark, mixed_book).drop(
        "provider_name", "specialty"
    )
    assert sorted(history_df.collect()) == [
        (1, 6, 2, 1, 0, at("2024-12-31 15:00"), True),
        (2, 0, 0, 0, 0, None, False),
    ]


def test_cumulative_risk_includes_earlier_months(spark, mixed_book):
    assert sorted(jobs.patient_month_engagement(spark, mixed_book).collect()) == [
        (1, at("2024-05-01"), 1, 1, 0, 1, 0, 0, 0.0, 1.0, 0.0, 0.0, "no_history"),
        (1, at("2024-12-01"), 4, 3, 1, 1, 0, 0, 1 / 3, 1 / 3, 0.0, 0.0, "medium_risk"),
    ]


def test_billing_reports_count_duplicates_and_skip_nulls(spark, mixed_book):
    assert sorted(jobs.billing_corroboration(spark, mixed_book).collect()) == [
        ("attended", "likely_attended", 2, 1.0, 250, 1),
        ("cancelled_unknown", "no_billing_signal", 1, 1.0, 0, 0),
        ("flagged_dq", "no_billing_signal", 1, 1.0, 0, 0),
        ("no_show", "likely_no_show", 1, 0.5, 0, 1),
        ("no_show", "no_billing_signal", 1, 0.5, 0, 0),
    ]
    assert sorted(jobs.billing_posting_lag(spark, mixed_book).collect()) == [
        (date(2024, 12, 1), -1, 1, 0, 0, 0.25),
        (date(2024, 12, 1), 0, 2, 200, 200, 0.75),
        (date(2024, 12, 1), 2, 1, 50, 250, 1.0),
    ]
    cost = jobs.missed_visit_cost(spark, mixed_book).collect()
    assert cost == [("north", at("2024-12-01"), 1, 0, 125.0, 0)]


def test_risk_tier_transitions_span_only_consecutive_quarters(spark, feeds):
    slots = [
        slot(1, "missed", scheduled_for=at("2024-03-31 23:45")),
        slot(2, "cancelled", scheduled_for=at("2024-04-01")),
        slot(3, "missed", patient_id=2, scheduled_for=at("2024-01-01")),
        slot(4, "missed", patient_id=2, scheduled_for=at("2024-07-01")),
        slot(5, "missed", patient_id=None),
    ]
    assert sorted(
        jobs.risk_tier_transitions(spark, feeds(raw_appointments=slots)).collect()
    ) == [
        (date(2024, 1, 1), "high_risk", "absent", 1, 0.5),
        (date(2024, 1, 1), "high_risk", "no_history", 1, 0.5),
        (date(2024, 4, 1), "no_history", "absent", 1, 1.0),
        (date(2024, 7, 1), "high_risk", "absent", 1, 1.0),
    ]


def test_reminder_list_selects_top_ten_with_no_show_rate_of_at_least_15_percent(
    spark, feeds
):
    slots = []
    today = {"scheduled_for": at("2025-01-01")}
    for id_, (missed, attended, upcoming) in enumerate(
        [(3, 17, 9), (1, 6, 1), (1, 1, 1), (2, 2, 1)]
    ):
        history = ["missed"] * missed + ["attended"] * attended
        slots += make_slots(
            *["scheduled"] * upcoming, start=100 * id_, patient_id=id_, **today
        )
        slots += make_slots(*history, start=100 * id_ + 50, patient_id=id_)
    reminders_df = jobs.reminder_list(spark, feeds(raw_appointments=slots))
    expected = [
        (300, "high_risk"),
        (200, "high_risk"),
        *[(n, "medium_risk") for n in range(8)],
    ]
    assert index_by_key(reminders_df, "call_order", "appointment_id", "risk") == dict(
        enumerate(expected, 1)
    )
