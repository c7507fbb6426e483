"""Test the classification rules and marts against hand-computed values."""

from __future__ import annotations

from decimal import Decimal
from itertools import count

from slotledger.models import jobs
from slotledger.models.views import Views
from tests.builders import at, index_by_key, make_doctor, line, make_patient, slot


def test_status_map(spark, feeds):
    expected = {
        (" Attended ", None, None): "attended",
        ("attended\t", None, None): "flagged_dq",
        ("NO_SHOW", None, None): "no_show",
        ("missed", "weather", None): "no_show",
        ("no-show", None, 9): "no_show",
        ("cancelled", " Patient_Request", None): "cancelled_patient",
        ("cancelled", "clinic_cancelled", None): "cancelled_clinic",
        ("cancelled", "provider_unavailable", None): "cancelled_clinic",
        ("Cancelled", "WEATHER", 9): "cancelled_clinic",
        ("cancelled", None, None): "cancelled_unknown",
        ("cancelled", "", None): "flagged_dq",
        ("cancelled", "transport", None): "flagged_dq",
        ("rescheduled", None, 9): "rescheduled",
        ("rescheduled", None, None): "flagged_dq",
        ("canceled", None, None): "flagged_dq",
        (None, None, None): "flagged_dq",
    }
    slots = [
        slot(i, status, target_id, cancel_reason=reason)
        for i, (status, reason, target_id) in enumerate(expected)
    ]
    staged_df = jobs.stg_appointments(spark, feeds(raw_appointments=slots))
    actual = index_by_key(staged_df, "appointment_id", "canonical_status")
    assert actual == dict(enumerate(expected.values()))


def test_age_bands(spark, feeds):
    expected = {
        2091: "under_18",
        2007: "under_18",
        2006: "18_34",
        1990: "18_34",
        1989: "35_49",
        1975: "35_49",
        1974: "50_64",
        1960: "50_64",
        1959: "65_plus",
        -(2**31): "65_plus",
        None: "65_plus",
    }
    patients = [make_patient(i, birth_year=year) for i, year in enumerate(expected)]
    staged_df = jobs.stg_patients(spark, feeds(raw_patients=patients))
    assert index_by_key(staged_df, "birth_year", "age_band") == expected


def test_case_conversion_follows_unicode_rules(spark, feeds):
    source = feeds(
        raw_patients=[make_patient(1, sex="ß", home_location="İ ΟΔΟΣ ÉLAN I")]
    )
    staged = jobs.stg_patients(spark, source).first()
    assert (staged.sex, staged.home_location) == ("SS", "İ ΟΔΟΣ ÉLAN I".lower())


RESCHEDULE_SLOTS = [
    slot(1, "rescheduled", to=2),
    slot(2, "missed", back=1),
    slot(3, "rescheduled", to=2),
    slot(4, "rescheduled", to=5),
    slot(5),
    slot(6, "rescheduled", to=7),
    slot(7, back=6, patient_id=2),
    slot(8, "rescheduled", to=404),
    slot(9, "rescheduled"),
    slot(10, "rescheduled", to=10, back=10),
    slot(11, "rescheduled", to=12, patient_id=None),
    slot(12, back=11, patient_id=None),
    slot(13, "no_show", to=5),
    slot(14, "pending", to=5),
    slot(15, None, to=5),
]


def test_reschedule_chain_validation(spark, feeds):
    chains_df = jobs.reschedule_chains(spark, feeds(raw_appointments=RESCHEDULE_SLOTS))
    broken_chain = (False, True, None)
    columns = ("is_chain_validated", "is_broken_chain", "target_status")
    assert index_by_key(chains_df, "appointment_id", *columns) == {
        1: (True, False, "no_show"),
        3: (False, False, "no_show"),
        10: (True, False, "rescheduled"),
        **dict.fromkeys([4, 6, 8, 9, 11], broken_chain),
    }


def test_statuses_and_resolved_views_agree_on_rate_flags(spark, feeds):
    views = Views(spark, feeds(raw_appointments=RESCHEDULE_SLOTS))
    columns = ("appointment_id", "final_status", "is_true_no_show", "is_intended_visit")
    actual = index_by_key(views.statuses, *columns)
    assert actual == index_by_key(views.resolved, *columns)
    assert actual[1] == ("rescheduled", False, False)
    assert actual[2] == ("no_show", True, True)
    assert actual[8] == ("flagged_dq", False, False)
    assert actual[9] == ("flagged_dq", False, True)
    assert actual[13] == ("no_show", False, True)


def test_review_queue_includes_dq_reason_and_billing_hint(spark, feeds):
    billing = [
        line(1, 3, "no_show_fee"),
        line(2, 3, "Office_Visit"),
        line(3, 4, "no_show_fee"),
        line(4, 4, "late_cancel_fee"),
        line(5, 6, "late_cancel_fee"),
        line(6, 8, " office_visit"),
    ]
    queue_df = jobs.dim_flagged_dq(
        spark, feeds(raw_appointments=RESCHEDULE_SLOTS, raw_billing=billing)
    )
    assert index_by_key(queue_df, "appointment_id", "dq_reason", "billing_hint") == {
        3: ("other", "likely_attended"),
        4: ("broken_chain", "likely_no_show"),
        6: ("broken_chain", "likely_late_cancel"),
        8: ("broken_chain", "no_billing_signal"),
        9: ("status_rescheduled_no_link", "no_billing_signal"),
        11: ("broken_chain", "no_billing_signal"),
        14: ("link_present_no_rescheduled_status", "no_billing_signal"),
        15: ("other", "no_billing_signal"),
    }


def test_fact_has_one_row_per_slot_and_billing_does_not_override_status(spark, feeds):
    source = feeds(
        raw_patients=[make_patient(1)],
        raw_doctors=[make_doctor(1, specialty="Cardiology")],
        raw_appointments=[
            slot(1, "missed", scheduled_for=at("2024-03-10 02:30")),
            slot(2, patient_id=404, doctor_id=None, scheduled_for=None),
        ],
        raw_billing=[line(1, 1), line(1, 1), line(2, None)],
    )
    first, second = (
        jobs.fct_appointments(spark, source).orderBy("appointment_id").collect()
    )
    assert (first.final_status, first.has_office_visit_charge) == ("no_show", True)
    assert (first.total_billed, first.billing_line_count) == (Decimal(200), 2)
    assert first.appointment_month == at("2024-03-01")
    assert (first.day_of_week, first.hour_of_day) == (0, 2)
    assert (first.age_band, first.specialty) == ("35_49", "cardiology")
    assert first.appointment_sk == "c4ca4238a0b923820dcc509a6f75849b"
    assert (second.total_billed, second.age_band, second.appointment_month) == (
        0,
        None,
        None,
    )


def visits(patient_id: int, num_missed: int, num_booked: int, ids: count) -> list[dict]:
    statuses = ["missed"] * num_missed + ["attended"] * (num_booked - num_missed)
    return [slot(next(ids), status, patient_id=patient_id) for status in statuses]


def test_risk_tiers_use_unrounded_rate_and_percentages_round_half_up(spark, feeds):
    ids = count()
    visit_counts = {1: (3, 10), 2: (3, 20), 3: (23, 160), 4: (0, 5), 5: (600, 4001)}
    slots = [
        row
        for patient_id, counts in visit_counts.items()
        for row in visits(patient_id, *counts, ids)
    ]
    slots.append(slot(next(ids), "cancelled", patient_id=6))
    engagement_df = jobs.dim_patient_engagement(spark, feeds(raw_appointments=slots))
    assert index_by_key(
        engagement_df, "patient_id", "no_show_rate_pct", "engagement_risk"
    ) == {
        1: (30.0, "high_risk"),
        2: (15.0, "medium_risk"),
        3: (14.38, "low_risk"),
        4: (0.0, "no_history"),
        5: (15.0, "low_risk"),
        6: (None, "no_history"),
    }


def test_reconciliation_bridge(spark, feeds):
    slots = [
        slot(1),
        slot(2, "no_show"),
        slot(3, "missed", cancel_reason="weather"),
        slot(4, "no-show", to=1, cancel_reason="weather"),
        slot(5, "cancelled"),
        slot(6, "void"),
        slot(7, "no_show", to=1),
    ]
    bridge = jobs.reconciliation_bridge(spark, feeds(raw_appointments=slots)).first()
    assert (bridge.total_slots, bridge.intended_visits, bridge.true_no_show_count) == (
        7,
        6,
        2,
    )
    assert (bridge.misflagged_reschedule_count, bridge.misflagged_cancel_count) == (
        2,
        2,
    )
    assert (bridge.ops_dashboard_rate_pct, bridge.true_no_show_rate_pct) == (
        57.14,
        33.33,
    )
    assert (bridge.gap_pct, bridge.worst_case_rate_pct) == (23.81, 42.86)


def test_monthly_rates_are_sorted_by_month_and_location(spark, messy):
    rates_df = jobs.fct_no_show_by_month(spark, messy).select(
        "appointment_month", "location"
    )
    keys = [tuple(row) for row in rates_df.collect() if None not in list(row)]
    assert keys == sorted(keys)


def test_case_conversion_matches_spark_session(spark, feeds):
    session = spark.newSession()
    source = feeds(
        raw_patients=[make_patient(1, insurance_plan="\ua7c0", home_location="ΑΣ1Α")]
    )
    staged = jobs.stg_patients(session, source).first()
    assert (staged.insurance_plan, staged.home_location) == ("\ua7c1", "ας1α")
    assert session.sql("SELECT lower('ΑΣ1Α')").first()[0] == "ας1α"


def test_staged_flags_are_never_null_and_whitespace_is_preserved(spark, feeds):
    source = feeds(
        raw_doctors=[
            make_doctor(1, specialty=" ENT", is_active=False),
            make_doctor(2, is_active=None),
        ],
        raw_appointments=[slot(1, "rescheduled"), slot(2, doctor_id=404)],
        raw_billing=[
            line(1, 1, "Office_Visit", posted_at=at("2025-12-31 15:00")),
            line(2, 1, " office_visit", posted_at=at("2024-12-01")),
            line(3, 1, None, posted_at=None),
        ],
    )
    doctors = index_by_key(
        jobs.stg_doctors(spark, source), "specialty", "is_inactive_with_history"
    )
    assert doctors == {" ent": True, "cardiology": False}
    flags = ("is_office_visit", "is_cross_month_posting")
    lines = index_by_key(jobs.stg_billing(spark, source), "billing_id", *flags)
    assert lines == {1: (True, True), 2: (False, False), 3: (False, False)}
    columns = (
        "chain_role",
        "has_cross_month_posting",
        "specialty",
        "day_of_week",
        "age_band",
    )
    assert index_by_key(
        jobs.appointment_facts(spark, source), "appointment_id", *columns
    ) == {
        1: ("status_only_mismatch", True, " ent", 2, None),
        2: (None, False, None, 2, None),
    }
