"""Test review decisions, their effect on slot status, and audit trail integrity."""

from __future__ import annotations

from datetime import date

import pytest

from slotledger.models.views import Views
from slotledger.quality.alerts import ALERTS
from slotledger.review import audit, jobs
from slotledger.sources.feeds import RUN_TIME
from tests.builders import at, index_by_key, decision, line, slot, make_slots
from tests.comparison import assert_same_rows

LATER = at("2024-12-31 20:00")


def test_latest_valid_decision_applies_only_to_flagged_slots(spark, feeds):
    source = feeds(
        raw_appointments=[*[slot(id_, "void") for id_ in range(1, 5)], slot(5)],
        review_decisions=[
            decision(1, "attended"),
            decision(1, "no_show", confirmed_at=LATER),
            decision(2, "attended", confirmed_by=None),
            decision(2, "cancelled_clinic"),
            decision(3, "rescheduled"),
            decision(3, "no_show", confirmed_at=LATER, is_reviewed=None),
            decision(4, "No_Show"),
            decision(4, "no_show", confirmed_at=None),
            decision(5, "no_show"),
        ],
    )
    fact_df = jobs.fct_appointments_confirmed(spark, source)
    actual = index_by_key(
        fact_df,
        "appointment_id",
        "final_status",
        "is_true_no_show",
        "is_intended_visit",
    )
    assert actual == {
        1: ("no_show", True, True),
        2: ("cancelled_clinic", False, False),
        3: ("rescheduled", False, False),
        4: ("flagged_dq", False, True),
        5: ("attended", False, True),
    }


def test_audit_trail_preserves_point_in_time_queue_values(spark, feeds, warehouse):
    initial_decisions = [decision(1, None, confirmed_by=None), decision(2, "attended")]
    source = feeds(
        raw_appointments=[slot(1, "void"), slot(2, "void")],
        review_decisions=initial_decisions,
    )
    jobs.dim_confirmed_dq(spark, source, warehouse.root, cutoffs=[None])

    corrected_source = feeds(
        raw_appointments=[slot(1, "pending"), slot(2)],
        review_decisions=[*initial_decisions, decision(1, "no_show")],
    )
    audit_df = jobs.dim_confirmed_dq(
        spark, corrected_source, warehouse.root, cutoffs=[None]
    )
    assert index_by_key(
        audit_df, "confirmed_status", "appointment_id", "raw_status"
    ) == {
        None: (1, "void"),
        "attended": (2, "void"),
        "no_show": (1, "pending"),
    }


@pytest.fixture
def trail_of(spark, feeds):
    source = feeds(
        raw_appointments=[slot(id_, "void") for id_ in range(3)],
        review_decisions=[decision(id_, "attended") for id_ in range(3)],
    )
    views = Views(spark, source)
    entries_df = audit.build_audit_entries(
        views.flagged, views.feeds.decisions, RUN_TIME
    )
    return lambda size: entries_df.filter(f"appointment_id < {size}")


def test_truncated_audit_trail_is_rejected_with_alert(warehouse, trail_of):
    assert audit.import_audit_trail(warehouse, trail_of(2), RUN_TIME) == (2, 2)
    with pytest.raises(audit.TrailShrank):
        audit.import_audit_trail(warehouse, trail_of(1), RUN_TIME)
    assert audit.count_audit_rows(warehouse.snapshot()) == 2
    assert "refused" in warehouse.read(ALERTS).first().message


def test_failed_run_restores_audit_trail_from_backup(warehouse, trail_of):
    audit.import_audit_trail(warehouse, trail_of(1), RUN_TIME)
    with pytest.raises(OSError), audit.restored_on_failure(warehouse, RUN_TIME):
        audit.import_audit_trail(warehouse, trail_of(3), RUN_TIME)
        raise OSError
    assert audit.count_audit_rows(warehouse.snapshot()) == 1
    assert audit.import_audit_trail(warehouse, trail_of(2), RUN_TIME) == (1, 2)


def test_external_truncation_blocks_next_append(warehouse, trail_of):
    audit.import_audit_trail(warehouse, trail_of(2), RUN_TIME)
    warehouse.publish(audit.AUDIT_TRAIL, trail_of(1))
    with pytest.raises(audit.TrailShrank), warehouse.transaction() as txn:
        audit.append_entries(txn, trail_of(3))


def on(confirmed: str, received: str | None = None) -> dict:
    return {"confirmed_at": at(confirmed), "received_at": at(received or confirmed)}


@pytest.fixture
def reviewed(feeds) -> str:
    """Slot 3 is resolved, corrected, then gets a late-arriving older decision. Slot 5 stays open."""
    decisions = [
        decision(3, "attended", **on("2023-12-31 23:59")),
        decision(3, "attended", **on("2023-12-31 23:59", received="2024-01-01")),
        decision(3, "no_show", **on("2024-03-01"), confirmed_by=None),
        decision(4, "cancelled_patient", **on("2024-07-01")),
        decision(3, "rescheduled", **on("2024-02-01", received="2024-08-01")),
        decision(5, "Attended", **on("2024-09-01")),
        decision(1, "no_show", **on("2024-10-01")),
    ]
    return feeds(
        raw_appointments=make_slots("attended", "missed", "void", "void", None),
        raw_billing=[
            line(1, 3),
            line(2, 3, "no_show_fee"),
            line(3, 4, "late_cancel_fee"),
        ],
        review_decisions=decisions,
    )


def test_each_review_cycle_uses_decisions_received_before_cutoff(spark, reviewed):
    assert sorted(jobs.review_cycle(spark, reviewed).collect()) == [
        (1, 1, 1, 1, 2, 5, 1, 20.0),
        (2, 1, 2, 1, 2, 5, 2, 40.0),
        (3, 3, 5, 2, 1, 4, 2, 50.0),
    ]


def test_late_arriving_older_decision_does_not_change_burn_down(spark, reviewed):
    assert sorted(jobs.review_burn_down(spark, reviewed).collect()) == [
        (date(2023, 12, 31), 2, 5, 1, 0.2),
        (date(2024, 1, 1), 2, 5, 1, 0.2),
        (date(2024, 3, 1), 2, 5, 2, 0.4),
        (date(2024, 7, 1), 1, 4, 2, 0.5),
        (date(2024, 8, 1), 1, 4, 2, 0.5),
    ]


def test_hint_agreement_uses_latest_valid_decision(spark, reviewed):
    assert_same_rows(
        jobs.hint_agreement(spark, reviewed).collect(),
        [
            (None, "likely_attended", 1, 0, 0.0, 1),
            ("desk_a", "likely_late_cancel", 1, 1, 1.0, 0),
        ],
    )


def test_monthly_rates_reflect_review_decisions(spark, reviewed):
    (month_row,) = jobs.confirmed_no_show_by_month(spark, reviewed).collect()
    assert month_row[4:] == (5, 4, 1, 2, 0, 1, 0, 1, 50.0, 25.0, 0.0, 20.0)


def test_open_queue_is_oldest_first_with_undated_slots_last(spark, feeds):
    slots = [
        slot(1, "void", scheduled_for=None),
        *make_slots("void", "rescheduled", "void", start=2),
        slot(5, None, location=None, scheduled_for=at("2025-01-03 08:00")),
    ]
    decisions = [
        *[decision(2, "attended", confirmed_at=None)] * 2,
        decision(4, "attended"),
    ]
    queue_df = jobs.open_review_queue(
        spark, feeds(raw_appointments=slots, review_decisions=decisions)
    )
    columns = ("dq_reason", "unusable_entries", "age_days", "queue_position")
    assert index_by_key(queue_df, "appointment_id", *columns) == {
        1: ("other", 0, None, 3),
        2: ("other", 2, 1, 1),
        3: ("status_rescheduled_no_link", 0, 1, 2),
        5: ("other", 0, -2, 1),
    }


def test_queue_growth_alerts_only_above_fifty_and_resolution_never_precedes_entry(
    spark, feeds
):
    slots = [
        *make_slots(*["void"] * 51, scheduled_for=at("2024-05-01 23:45")),
        *make_slots(*["void"] * 51, start=100, scheduled_for=at("2024-05-03")),
        slot(200, "void", scheduled_for=None),
    ]
    decisions = [
        decision(1, "attended", **on("2024-04-01")),
        decision(2, "attended", **on("2024-05-07")),
        decision(2, "no_show", **on("2024-05-09")),
    ]
    daily_df = jobs.queue_growth_alert(
        spark, feeds(raw_appointments=slots, review_decisions=decisions)
    )
    assert sorted(daily_df.collect()) == [
        (date(2024, 5, 1), 51, 1, 50, 50, False),
        (date(2024, 5, 3), 51, 0, 51, 101, True),
        (date(2024, 5, 7), 0, 1, -1, 100, False),
    ]
