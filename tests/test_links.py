"""Test reschedule chains, link traversal and link repair against hand-computed values."""

from __future__ import annotations

from slotledger.links import jobs
from tests.builders import at, index_by_key, line, slot
from tests.comparison import assert_same_rows


def test_chains_collapse_to_last_slot_and_cycles_to_min_id(spark, feeds):
    slots = [
        slot(3, "rescheduled", to=1),
        slot(1, "rescheduled", to=2, back=3),
        slot(2, "missed", back=1),
        slot(5, "rescheduled", to=4, back=4),
        slot(4, "rescheduled", to=5, back=5),
        slot(6, "rescheduled", to=2),
    ]
    visits_df = jobs.logical_visits(spark, feeds(raw_appointments=slots))
    columns = ("original_appointment_id", "final_status", "slots", "is_loop")
    assert index_by_key(visits_df, "appointment_id", *columns) == {
        2: (3, "no_show", 3, False),
        4: (4, "flagged_dq", 2, True),
        6: (6, "flagged_dq", 1, False),
    }


def test_forward_links_are_followed_regardless_of_status(spark, feeds):
    slots = [
        slot(1, "missed", to=2),
        slot(2, "cancelled", to=3, patient_id=2),
        slot(3),
        slot(4, to=5),
        slot(5, "no_show", to=404),
        slot(6, to=7),
        slot(7, to=7),
    ]
    outcomes_df = jobs.forward_link_outcomes(spark, feeds(raw_appointments=slots))
    columns = ("ending", "last_appointment_id", "hops", "last_status")
    assert index_by_key(outcomes_df, "appointment_id", *columns) == {
        1: ("reached", 3, 2, "attended"),
        2: ("reached", 3, 1, "attended"),
        4: ("dangling", 5, 1, "no_show"),
        5: ("dangling", 5, 0, "no_show"),
        6: ("loop", None, None, None),
        7: ("loop", None, None, None),
    }


def test_slots_are_grouped_by_links_and_duplicates_but_not_dangling_links(spark, feeds):
    undated_fields = {"scheduled_for": None}
    slots = [
        slot(1),
        slot(2),
        slot(3, back=2, patient_id=2),
        slot(4, to=404, **undated_fields),
        slot(5, to=404, back=5, **undated_fields),
    ]
    groups_df = jobs.linked_slot_groups(spark, feeds(raw_appointments=slots))
    actual = index_by_key(
        groups_df, "appointment_id", "group_id", "group_size", "group_patients"
    )
    assert actual == dict.fromkeys([1, 2, 3], (1, 3, 2))


def test_repair_prefers_back_link_over_next_booking_within_sixty_days(spark, feeds):
    slots = [
        slot(1, "rescheduled", scheduled_for=at("2024-01-01 10:00")),
        slot(2, "rescheduled", to=404, scheduled_for=at("2024-01-01 10:00")),
        slot(3, scheduled_for=at("2024-03-01 10:00")),
        slot(4, back=1, scheduled_for=at("2024-02-01 10:00")),
        slot(5, "rescheduled", scheduled_for=at("2024-06-01 10:00")),
        slot(6, scheduled_for=at("2024-07-31 10:01")),
    ]
    repairs_df = jobs.link_repair_candidates(spark, feeds(raw_appointments=slots))
    assert index_by_key(repairs_df, "appointment_id", "evidence", "candidate_id") == {
        1: ("back_link", 4),
        2: ("next_booking", 3),
        5: ("none", None),
    }


def test_link_state_uses_first_matching_rule(spark, feeds):
    slots = [
        slot(1, to=2),
        slot(2, back=1),
        slot(3, to=2),
        slot(4, to=4, patient_id=None),
        slot(5, to=404),
        slot(6, to=2, back=1, patient_id=None),
        slot(7, to=1),
    ]
    rates_df = jobs.link_mismatch_rate(spark, feeds(raw_appointments=slots)).drop(
        "clinic"
    )
    shared_states = ("sound", "other_patient")
    forward_states = (
        *shared_states,
        "returns_elsewhere",
        "self_link",
        "dangling",
        "no_return_link",
    )
    expected_forward = [("forward", state, 1, 1 / 6) for state in forward_states]
    expected_backward = [("backward", state, 1, 1 / 2) for state in shared_states]
    assert_same_rows(rates_df.collect(), expected_forward + expected_backward)


def test_visit_uses_last_slot_attributes_and_aggregates_billing(spark, feeds):
    november_fields = {
        "scheduled_for": at("2024-11-05"),
        "booked_at": None,
        "location": None,
    }
    source = feeds(
        raw_appointments=[
            slot(3, "rescheduled", to=1, **november_fields),
            slot(1, "rescheduled", to=2, back=3),
            slot(2, "missed", back=1),
            slot(5, "rescheduled", to=4, back=4),
            slot(4, "rescheduled", to=5, back=5),
            slot(6, "missed", to=404),
        ],
        raw_billing=[line(1, 3, "no_show_fee"), line(2, 2), line(3, 5), line(4, None)],
    )
    columns = ("location", "first_booked_at", "is_intended_visit")
    visits_df = jobs.fct_logical_visits(spark, source)
    assert index_by_key(
        visits_df, "appointment_id", *columns, "has_no_show_fee", "total_billed"
    ) == {
        2: ("North", None, True, True, 200),
        4: ("North", at("2024-12-31 09:00"), False, False, 100),
        6: ("North", at("2024-12-31 09:00"), True, False, 0),
    }
    assert_same_rows(
        jobs.visit_slot_tie_out(spark, source).collect(),
        [
            (None, at("2024-11-01"), 1, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0, True),
            ("north", at("2024-12-01"), 5, 2, 2, 0, 1, 3, 0, 1, 1, 0, 1, True),
        ],
    )
