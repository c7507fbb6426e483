"""Test that each data quality check detects the defect it targets."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from slotledger.models.release import BRIDGE, ENGAGEMENT, FACT, QUEUE
from slotledger.operators.frames import create_local_df
from slotledger.quality import data_tests, jobs
from slotledger.quality.freshness import DECLARED_RULES, check_freshness
from slotledger.sources.feeds import Feeds
from tests.builders import (
    at,
    index_by_key,
    decision,
    line,
    make_patient,
    slot,
    make_slots,
)
from tests.comparison import assert_same_rows

FACT_SCHEMA = """
    appointment_id bigint, patient_id bigint, final_status string, rescheduled_to_id bigint,
    is_true_no_show boolean, is_intended_visit boolean, is_confirmed_reschedule_origin boolean
"""


@pytest.fixture
def broken_models(spark):
    """Return models that deliberately fail every blocking data test."""

    def make_column_df(column: str, *values):
        return create_local_df(
            spark, [(value,) for value in values], f"{column} bigint"
        )

    fact_rows = [
        (1, 404, "rescheduled", 2, False, True, True),
        (1, 404, "no_show", 2, True, True, False),
        (1, None, "finished", None, False, True, False),
        (None, 1, None, None, False, True, False),
    ]
    return {
        data_tests.PATIENTS: make_column_df("patient_id", 1, 1, None),
        data_tests.DOCTORS: make_column_df("doctor_id", 1, 1, None),
        ENGAGEMENT: make_column_df("patient_id", 1, 1, None),
        QUEUE: make_column_df("appointment_id", None),
        BRIDGE: make_column_df("flagged_dq_count", 4),
        FACT: create_local_df(spark, fact_rows, FACT_SCHEMA),
    }


def test_each_blocking_test_can_fail(broken_models):
    results = data_tests.run_tests(broken_models).collect()
    assert [row.status for row in results] == ["error"] * 16
    multiple_failures = {row.test: row.failures for row in results if row.failures != 1}
    assert multiple_failures == {"relationships": 2, "flagged_count_ties_out": 3}


def test_count_mismatch_is_reported_when_queue_is_empty(broken_models):
    violations_df = data_tests.list_violations(
        {**broken_models, QUEUE: broken_models[QUEUE].limit(0)}
    )
    assert index_by_key(violations_df, "rule", "appointment_id", "discrepancy") == {
        "origins_not_in_denominator": (1, 1),
        "true_no_show_has_no_link": (1, 1),
        "flagged_count_ties_out": (None, 4),
    }


def test_failing_suite_warns_by_default_and_raises_in_strict_mode(spark, feeds):
    source = feeds(raw_appointments=[slot(1)])
    with pytest.warns(data_tests.DataTestsFailed, match="relationships"):
        assert jobs.data_test_suite(spark, source).count() == 16
    with pytest.raises(data_tests.DataTestsFailed):
        jobs.data_test_suite(spark, source, strict=True)


def test_freshness_thresholds_trigger_only_when_exceeded(spark, feeds):
    loaded_at = at("2024-03-09 12:00")
    epsilon = timedelta(microseconds=1)
    warn_at, error_at = (loaded_at + timedelta(hours=hours) for hours in (36, 48))
    expected = {
        warn_at: "pass",
        warn_at + epsilon: "warn",
        error_at: "warn",
        error_at + epsilon: "error",
    }
    source = Feeds(spark, feeds(raw_appointments=[slot(1, booked_at=loaded_at)]))
    freshness_df = check_freshness(source, DECLARED_RULES, list(expected))
    appointment_freshness_df = freshness_df.filter("source_table = 'raw_appointments'")
    assert index_by_key(appointment_freshness_df, "as_of", "status") == expected
    never_loaded = index_by_key(
        freshness_df.filter("source_table = 'raw_billing'"), "as_of", "status"
    )
    assert never_loaded == dict.fromkeys(expected, "error")


def test_dropped_duplicates_reference_retained_slot(spark, feeds, warehouse):
    slots = [
        slot(1, booked_at=None, doctor_id=None),
        slot(2, doctor_id=None),
        slot(3, doctor_id=None),
        slot(4, location="north"),
        slot(5),
        slot(6, patient_id=None),
        slot(7, patient_id=None),
    ]
    jobs.drop_double_submits(spark, feeds(raw_appointments=slots), warehouse.root)
    duplicates = index_by_key(
        warehouse.read("dropped_copies"), "appointment_id", "kept_appointment_id"
    )
    retained_ids = sorted(
        row.appointment_id for row in warehouse.read("kept_slots").collect()
    )
    assert (duplicates, retained_ids) == ({1: 2, 3: 2}, [2, 4, 5, 6, 7])


def test_every_billing_line_is_valid_or_quarantined(spark, feeds, warehouse):
    lines = [
        line(1, 1),
        line(2, 1),
        line(2, 1),
        line(3, 1),
        line(3, 1, "lab"),
        line(4, 404),
    ]
    source = feeds(raw_appointments=[slot(1)], raw_billing=lines)
    quarantined_df = jobs.billing_line_validation(spark, source, warehouse.root)
    assert sum(row.copies for row in quarantined_df.collect()) == 5
    assert [row.asDict() for row in warehouse.read("sound_billing").collect()] == lines[
        :1
    ]


@pytest.fixture
def loose_keys(feeds) -> str:
    return feeds(
        raw_patients=[
            make_patient(id_, sex=sex)
            for id_, sex in enumerate(["F", " f", " ", None], 1)
        ],
        raw_appointments=[
            *make_slots("missed", "missed", to=9),
            slot(3, patient_id=None, back=1),
        ],
        raw_billing=[line(1, 1), line(1, 1), line(2, None), line(2, 8)],
        review_decisions=[decision(1, None)],
    )


def test_unique_key_check_distinguishes_duplicates_from_conflicts(spark, loose_keys):
    assert sorted(jobs.check_unique_keys(spark, loose_keys).collect()) == [
        ("raw_appointments", "rescheduled_to_id", 9, 2, 2),
        ("raw_billing", "billing_id", 1, 2, 1),
        ("raw_billing", "billing_id", 2, 2, 2),
    ]


def test_null_foreign_key_is_not_counted_as_orphan(spark, loose_keys):
    assert sorted(jobs.check_relationships(spark, loose_keys).collect()) == [
        ("raw_appointments", "doctor_id", "raw_doctors", 3, 0, 3, 1, "error"),
        ("raw_appointments", "patient_id", "raw_patients", 3, 1, 0, 0, "pass"),
        (
            "raw_appointments",
            "rescheduled_from_id",
            "raw_appointments",
            3,
            2,
            0,
            0,
            "pass",
        ),
        (
            "raw_appointments",
            "rescheduled_to_id",
            "raw_appointments",
            3,
            1,
            2,
            1,
            "error",
        ),
        ("raw_billing", "appointment_id", "raw_appointments", 4, 1, 1, 1, "error"),
        ("raw_billing", "patient_id", "raw_patients", 4, 0, 0, 0, "pass"),
        ("review_decisions", "appointment_id", "raw_appointments", 1, 0, 0, 0, "pass"),
    ]


def test_profile_distinguishes_nulls_blanks_and_variants(spark, loose_keys):
    profile = {
        row[:2]: row[2:]
        for row in jobs.source_column_profile(spark, loose_keys).collect()
    }
    assert len(profile) == 34
    assert profile["raw_patients", "sex"] == (4, 1, 3, 1, 2)
    assert profile["raw_billing", "appointment_id"] == (4, 1, 2, None, None)
    assert profile["raw_doctors", "specialty"] == (0, 0, 0, 0, 0)


def test_reports_unmapped_statuses_and_null_cancel_reasons(spark, feeds):
    december = at("2024-12-01")
    last_seen = at("2024-12-31 15:00")
    source = feeds(
        raw_appointments=[
            slot(
                1,
                "Void ",
                cancel_reason="ignored",
                location=" NORTH",
                scheduled_for=december,
            ),
            slot(2, "void"),
            slot(3, None, location=None, scheduled_for=None),
            slot(4, "cancelled", cancel_reason=""),
            slot(5, "cancelled"),
            slot(6, "cancelled", cancel_reason=" Weather", location=None),
        ]
    )
    assert_same_rows(
        jobs.unmapped_status_values(spark, source).collect(),
        [
            ("void", None, 2, 1, december, last_seen),
            (None, None, 1, 0, None, None),
            ("cancelled", "", 1, 1, last_seen, last_seen),
        ],
    )
    assert_same_rows(
        jobs.cancel_reason_null_rate(spark, source).collect(),
        [
            ("north", december, 2, 1, 1, 0.5, 1 / 3),
            (None, december, 1, 0, 0, 0.0, 1 / 3),
        ],
    )


def test_keying_habits_share_rank_on_ties_and_compare_only_to_previous_quarter(
    spark, feeds
):
    slots = [
        *make_slots(
            "missed", "rescheduled", to=9, scheduled_for=at("2024-03-31 23:45")
        ),
        *make_slots(
            "no-show",
            None,
            start=3,
            to=9,
            location=None,
            scheduled_for=at("2024-01-01"),
        ),
        slot(5, "no_show", to=9, scheduled_for=at("2024-04-01")),
        slot(6, "rescheduled", to=9, scheduled_for=at("2024-10-01")),
        slot(7, "missed"),
    ]
    assert_same_rows(
        jobs.keying_habits_by_clinic(spark, feeds(raw_appointments=slots)).collect(),
        [
            ("north", date(2024, 1, 1), 2, 1, 0, 1, 0, 0, 0.5, None, 1),
            (None, date(2024, 1, 1), 2, 0, 0, 0, 1, 1, 0.5, None, 1),
            ("north", date(2024, 4, 1), 1, 0, 1, 0, 0, 0, 1.0, 0.5, 1),
            ("north", date(2024, 10, 1), 1, 1, 0, 0, 0, 0, 0.0, None, 1),
        ],
    )


def test_each_closed_slot_has_at_most_one_defect(spark, feeds):
    slots = [
        slot(1, "missed", to=9, cancel_reason="weather"),
        slot(2, "missed", cancel_reason="weather"),
        slot(3, "rescheduled", to=404),
        *make_slots(
            "cancelled",
            "rescheduled",
            None,
            "attended",
            "attended",
            "scheduled",
            start=4,
        ),
        *make_slots("attended", "attended", start=20, location=None),
    ]
    defects = jobs.keying_defects_by_clinic(
        spark, feeds(raw_appointments=slots)
    ).collect()
    assert len(defects) == 12
    assert {(row.clinic, row.slots, *row[-2:]) for row in defects} == {
        ("north", 1, 0.125, 0.1),
        (None, 0, 0.0, 0.1),
    }


def test_timestamp_conflicts_use_strict_inequality(spark, feeds):
    visit_at = at("2024-12-31 15:00")
    slots = [
        slot(1, checked_in_at=visit_at, checkout_at=visit_at, booked_at=visit_at),
        slot(
            2,
            checkout_at=visit_at,
            booked_at=visit_at + timedelta(seconds=1.9),
            patient_id=404,
        ),
        slot(
            3,
            "no-show",
            checked_in_at=visit_at,
            checkout_at=visit_at - timedelta(microseconds=1),
        ),
        slot(4, None, scheduled_for=visit_at - timedelta(minutes=1)),
    ]
    source = feeds(
        raw_patients=[make_patient(1, registered_at=visit_at)], raw_appointments=slots
    )
    assert sorted(
        jobs.status_time_conflicts(spark, source).drop("location").collect()
    ) == [
        (2, "attended_without_check_in", None),
        (2, "booked_after_visit", 1),
        (2, "checkout_without_check_in", None),
        (3, "checkout_before_check_in", 0),
        (3, "no_show_with_check_in", None),
        (4, "visit_before_registration", 60),
    ]


def test_double_submits_match_on_null_providers_but_not_on_null_patients(spark, feeds):
    slots = [
        slot(1, None, doctor_id=None, booked_at=None),
        *make_slots("attended", "attended", start=2, doctor_id=None),
        *make_slots("attended", " Attended", start=4),
        slot(6, location="north"),
        *make_slots("attended", "attended", start=7, patient_id=None),
    ]
    groups_df = jobs.double_submit_report(spark, feeds(raw_appointments=slots))
    actual = index_by_key(
        groups_df, "kept_appointment_id", "appointment_ids", "statuses_differ"
    )
    assert actual == {2: ([1, 2, 3], True), 4: ([4, 5], False)}


def test_monitors_warn_above_threshold_without_duplicate_alerts(
    spark, feeds, warehouse
):
    def make_cancelled(
        clinic: str, start_id: int, null_count: int, total: int
    ) -> list[dict]:
        reasons = [None] * null_count + [""] * (total - null_count)
        return [
            slot(appointment_id, "cancelled", location=clinic, cancel_reason=reason)
            for appointment_id, reason in enumerate(reasons, start_id)
        ]

    slots = [
        *make_cancelled("on", 0, 2, 10),
        *make_cancelled(None, 20, 3, 10),
        *make_cancelled("few", 40, 9, 9),
    ]
    slots += make_slots(*["missed"] * 5, start=60, to=404, back=404, location="linked")
    for _ in range(2):
        result_df = jobs.monitor_alerts(
            spark, feeds(raw_appointments=slots), warehouse.root
        )
    assert index_by_key(
        result_df, "clinic", "monitor", "checked", "status", "stored_alerts"
    ) == {
        "on": ("cancel_reason_null", 10, "pass", 0),
        None: ("cancel_reason_null", 10, "warn", 1),
        "few": ("cancel_reason_null", 9, "too_few", 0),
        "linked": ("link_mismatch", 10, "warn", 1),
    }
