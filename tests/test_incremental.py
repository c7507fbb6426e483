"""Incremental loads match a full rebuild, regardless of load order or reruns."""

from __future__ import annotations

from datetime import date

import pytest

from slotledger.definitions import build_definition_sql, build_standalone_sql
from slotledger.models import release
from slotledger.models.views import Views
from slotledger.plans import backfill, daily, jobs, landing, late_billing, refresh
from slotledger.plans.slot_updates import apply_changes, latest_changes
from slotledger.quality.alerts import ALERTS
from slotledger.quality.data_tests import DataTestsFailed
from slotledger.quality.jobs import data_test_suite
from slotledger.sources.export import read_text_files
from slotledger.sources.feeds import RUN_TIME, Feeds
from slotledger.sources.warehouse import Warehouse
from slotledger.streaming.jobs import stream_slot_state
from tests.builders import at, index_by_key, line, make_patient, slot, update
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.messy import UNKNOWN, make_messy_tables


@pytest.fixture
def growing(feeds) -> tuple[str, str]:
    """Return two messy sources, one with half of the incremental rows and one with all of them.

    Every slot references a known patient.
    """
    tables = make_messy_tables(seed=4)
    for row in tables["raw_appointments"] + tables["appointment_updates"]:
        row["patient_id"] = row["patient_id"] or UNKNOWN
    tables["raw_patients"].append(make_patient(UNKNOWN))
    incremental_feeds = ("raw_billing", "appointment_updates", "appointment_export")
    return feeds(
        **tables | {name: tables[name][::2] for name in incremental_feeds}
    ), feeds(**tables)


def test_refreshed_marts_match_full_rebuild(spark, growing, warehouse):
    partial_source, full_source = growing
    jobs.overnight_refresh(
        spark, partial_source, warehouse.root, since=date(2025, 1, 15), strict=True
    )
    jobs.overnight_refresh(spark, full_source, warehouse.root, strict=True)
    version = warehouse.snapshot().version
    jobs.overnight_refresh(spark, full_source, warehouse.root, until=date(2025, 1, 15))
    assert warehouse.snapshot().version == version

    feeds = Feeds(spark, full_source)
    updated_df = apply_changes(feeds.appointments, latest_changes(feeds.updates))
    with Warehouse(spark).transaction() as rebuilt:
        release.build_marts(rebuilt, Views(spark, full_source, updated_df), RUN_TIME)
    for name in release.MARTS:
        assert_same_rows(warehouse.read(name).collect(), rebuilt.read(name).collect())


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (jobs.merge_slot_updates, ()),
        (jobs.land_appointment_export, ()),
        (jobs.backfill_daily_bridge, ()),
        (jobs.restate_monthly_rates, ()),
        (jobs.merge_late_billing, (late_billing.SIGNALS,)),
        (jobs.refresh_late_claims, (release.FACT, release.QUEUE)),
    ],
)
def test_incremental_run_matches_full_load(spark, growing, warehouse, job, tables):
    for source in growing:
        result_df = job(spark, source, warehouse.root)
    outputs = {name: warehouse.read(name) for name in tables} or {
        job.__name__: result_df
    }
    for name, df in outputs.items():
        assert_matches_sql(df, build_definition_sql(name), source)


def test_fact_refreshed_twice_matches_full_rebuild(spark, growing, warehouse):
    for source in growing:
        jobs.refresh_fact_incremental(spark, source, warehouse.root)
    dependencies = (
        "merge_slot_updates, fct_appointments over merge_slot_updates as rebuilt"
    )
    rebuild_sql = build_standalone_sql(
        f"-- uses: {dependencies}\nSELECT * FROM rebuilt"
    )
    assert_matches_sql(warehouse.read(release.FACT), rebuild_sql, source)


def test_overlapping_loads_count_late_billing_lines_once(spark, feeds, warehouse):
    def merge_billing(lines: list[dict], *cutoffs: date | None) -> dict:
        source = feeds(raw_billing=lines)
        changes_df = jobs.merge_late_billing(
            spark, source, warehouse.root, cutoffs=cutoffs
        )
        return index_by_key(
            changes_df, "appointment_id", "old_line_count", "new_line_count"
        )

    lines = [line(1, 7), line(2, 8)]
    assert merge_billing(lines, None) == {7: (0, 1), 8: (0, 1)}
    lines += [
        line(1, 7),
        *[line(3, 9, posted_at=at(day)) for day in ("2023-01-05", "2025-01-05")],
    ]
    assert merge_billing(lines, date(2024, 12, 20), None, date(2025, 2, 1)) == {
        7: (1, 2),
        9: (0, 2),
    }
    assert merge_billing(lines, date(2024, 12, 20), None) == {}


def test_refresh_quarantines_unknown_patients_and_applies_claims_to_queue(
    spark, feeds, warehouse
):
    tables = {
        "raw_appointments": [slot(1, "void")],
        "appointment_updates": [update(1, slot(2, patient_id=2)), update(2, slot(3))],
    }
    source = feeds(raw_patients=[make_patient(1)], **tables)
    assert jobs.overnight_refresh(spark, source, warehouse.root).first()[:2] == (
        daily.PUBLISHED,
        2,
    )
    data_test_suite(spark, source, warehouse.root, strict=True)
    assert index_by_key(
        warehouse.read(refresh.QUARANTINED_UPDATES), "update_id", "patient_id"
    ) == {1: 2}

    source = feeds(
        raw_patients=[make_patient(1), make_patient(2)],
        raw_billing=[line(1, 1)],
        **tables,
    )
    second_run_df = jobs.overnight_refresh(
        spark, source, warehouse.root, since=date(2025, 2, 1)
    )
    assert second_run_df.first().total_slots == 3
    assert warehouse.read(refresh.QUARANTINED_UPDATES).isEmpty()
    assert warehouse.read(release.QUEUE).first().billing_hint == "likely_attended"
    (alert,) = warehouse.read(ALERTS).collect()
    assert alert.subject == refresh.QUARANTINED_UPDATES


def test_refresh_applies_no_changes_when_data_tests_fail(spark, feeds, warehouse):
    tables = {"raw_appointments": [slot(1)]}
    jobs.overnight_refresh(
        spark, feeds(raw_patients=[make_patient(1)], **tables), warehouse.root
    )
    source = feeds(
        raw_patients=[make_patient(1)] * 2,
        appointment_updates=[update(1, slot(2))],
        **tables,
    )
    run_summary = jobs.overnight_refresh(spark, source, warehouse.root).first()
    assert (run_summary.run_status, run_summary.total_slots) == (daily.TESTS_FAILED, 1)
    assert warehouse.read(ALERTS).first().subject == daily.TESTS_FAILED
    with pytest.raises(DataTestsFailed, match="unique on stg_patients"):
        jobs.overnight_refresh(spark, source, warehouse.root, strict=True)
    assert warehouse.read(release.APPLIED_CHANGES).isEmpty()


def test_updates_are_not_reapplied_to_separately_restated_mart(spark, feeds, warehouse):
    source = feeds(raw_appointments=[slot(1)], appointment_updates=[update(1, slot(2))])
    with warehouse.transaction() as txn:
        release.build_marts(txn, Views(spark, source), RUN_TIME)
    jobs.restate_monthly_rates(spark, source, warehouse.root)
    with pytest.raises(RuntimeError, match="on their own"):
        jobs.overnight_refresh(spark, source, warehouse.root)
    jobs.refresh_fact_incremental(spark, source, warehouse.root)
    assert warehouse.read(release.MONTHLY_RATES).first().total_appointments == 2
    assert warehouse.read(release.BRIDGE).first().total_slots == 2


def test_deleting_reschedule_target_flags_origin_once(spark, feeds, warehouse):
    source = feeds(
        raw_appointments=[slot(1, "rescheduled", to=2), slot(2, back=1), slot(3)],
        appointment_updates=[update(1, slot(2), is_deleted=True), update(2, slot(3))],
    )
    changes_df = jobs.refresh_fact_incremental(spark, source, warehouse.root)
    assert index_by_key(
        changes_df, "appointment_id", "change", "has_own_update", "new_final_status"
    ) == {
        1: ("changed", False, "flagged_dq"),
        2: ("removed", True, None),
    }
    assert jobs.refresh_fact_incremental(spark, source, warehouse.root).isEmpty()


def test_has_own_update_includes_updates_from_earlier_runs(spark, feeds, warehouse):
    slots = [slot(1, "rescheduled", to=2), slot(2, back=1)]
    updates = [update(1, slots[0]), update(2, slots[1], is_deleted=True)]
    for run_number in (1, 2):
        source = feeds(raw_appointments=slots, appointment_updates=updates[:run_number])
        changes_df = jobs.refresh_fact_incremental(spark, source, warehouse.root)
    assert index_by_key(changes_df, "appointment_id", "has_own_update") == {
        1: True,
        2: True,
    }


def test_versions_are_ordered_by_change_time_then_update_id(spark, feeds):
    first_ts = at("2025-01-02 10:00")
    second_ts = at("2025-01-05 10:00")
    changes = [
        update(4, slot(1, "Missed"), changed_at=second_ts, is_deleted=True),
        update(3, slot(1, "missed"), changed_at=second_ts),
        *[update(9, slot(1, " ATTENDED"))] * 2,
        update(5, slot(2, None)),
    ]
    source = feeds(raw_appointments=[slot(1), slot(3)], appointment_updates=changes)
    assert_same_rows(
        jobs.slot_status_history(spark, source).collect(),
        [
            (1, 1, "attended", False, None, second_ts, False),
            (1, 2, "missed", False, second_ts, second_ts, False),
            (1, 3, "missed", True, second_ts, None, True),
            (2, 1, None, False, first_ts, None, True),
            (3, 1, "attended", False, None, None, True),
        ],
    )
    columns = ("last_update_id", "is_deleted", "canonical_status", "updates")
    states = index_by_key(stream_slot_state(spark, source), "appointment_id", *columns)
    assert states == {1: (4, True, "no_show", 3), 2: (5, False, "flagged_dq", 1)}


def test_stale_update_does_not_overwrite_or_undelete_slot(spark, feeds):
    late_timestamps = {
        "changed_at": at("2025-01-01 08:00"),
        "received_at": at("2025-01-25 02:00"),
    }
    source = feeds(
        raw_appointments=[slot(1), slot(2), slot(3)],
        appointment_updates=[
            update(1, slot(1, "missed")),
            update(2, slot(2), is_deleted=True),
            update(3, slot(1, "cancelled"), **late_timestamps),
            update(4, slot(2, "cancelled"), **late_timestamps),
            update(5, slot(404), is_deleted=True),
        ],
    )
    merged_df = jobs.merge_slot_updates(spark, source)
    actual = index_by_key(merged_df, "appointment_id", "status", "last_update_id")
    assert actual == {1: ("missed", 1), 3: ("attended", None)}


def test_restated_rates_match_full_rebuild(spark, messy, warehouse):
    jobs.restate_monthly_rates(spark, messy, warehouse.root)
    feeds = Feeds(spark, messy)
    rebuilt = Views(
        spark, messy, apply_changes(feeds.appointments, latest_changes(feeds.updates))
    )
    stored_df = warehouse.read(release.MONTHLY_RATES)
    assert_same_rows(stored_df.collect(), rebuilt.monthly_rates.collect())


def test_merged_billing_signals_match_full_rebuild(spark, messy, warehouse):
    assert not jobs.merge_late_billing(spark, messy, warehouse.root).isEmpty()
    assert jobs.merge_late_billing(spark, messy, warehouse.root).isEmpty()
    assert_matches_sql(
        warehouse.read(late_billing.SIGNALS),
        build_definition_sql("billing_signals"),
        messy,
    )


def test_backfilling_a_date_replaces_only_its_row(spark, feeds, warehouse):
    updates = [
        update(1, slot(2, "missed")),
        update(2, slot(3, "missed"), received_at=at("2025-01-04 02:00")),
    ]
    jobs.backfill_daily_bridge(
        spark, feeds(appointment_updates=updates), warehouse.root
    )
    corrected_source = feeds(raw_appointments=[slot(1)], appointment_updates=updates)
    bridge_df = jobs.backfill_daily_bridge(
        spark, corrected_source, warehouse.root, date(2025, 1, 4)
    )
    assert index_by_key(bridge_df, "run_date", "total_slots") == {
        date(2025, 1, 3): 1,
        date(2025, 1, 4): 3,
    }


def test_export_load_validates_lines_and_is_idempotent(spark, feeds, warehouse):
    def make_export_line(
        appointment_id: str, timestamp: str = "2022-11-08 10:15:00"
    ) -> str:
        return f"{appointment_id}|1||North|urgent|{timestamp}|||| attended|||"

    # Most of these lines are deliberately malformed.
    expected = {
        make_export_line("007"): "superseded",
        make_export_line("7"): "loaded",
        make_export_line("8", "0001-01-01 00:00:00"): "loaded",
        make_export_line("9" * 18, "2024-03-10 02:30:00"): "loaded",
        make_export_line("9" * 19): "bad_id",
        make_export_line(""): "bad_id",
        make_export_line("-1"): "bad_id",
        make_export_line("7\n"): "bad_id",
        make_export_line("7", "2023-02-29 10:15:00"): "bad_timestamp",
        make_export_line("7", "2022-11-08 23:59:60"): "bad_timestamp",
        make_export_line("7", "0000-01-01 00:00:00"): "bad_timestamp",
        make_export_line("7", "2022-11-08T10:15:00"): "bad_timestamp",
        make_export_line("7") + "|": "bad_field_count",
        " ": "bad_field_count",
    }
    lines = [
        {"line_id": line_id, "file_name": "a.txt", "line_text": line_text}
        for line_id, line_text in enumerate(
            [*expected, "", "appointment_id|patient_id"]
        )
    ]
    source = feeds(appointment_export=lines)
    jobs.land_appointment_export(spark, source, warehouse.root)
    verdicts_df = jobs.land_appointment_export(spark, source, warehouse.root)
    assert warehouse.snapshot().version == 1
    assert index_by_key(verdicts_df, "line_id", "verdict") == dict(
        enumerate(expected.values())
    )
    slots = index_by_key(
        warehouse.read(landing.EXPORTED_SLOTS), "appointment_id", "doctor_id", "status"
    )
    assert slots == dict.fromkeys([7, 8, 10**18 - 1], (None, " attended"))
    assert (
        index_by_key(warehouse.read(landing.QUARANTINE), "line_id", "line_text")[13]
        == " "
    )


def test_backfill_from_export_directory_is_idempotent(
    spark, feeds, warehouse, tmp_path
):
    def make_export_line(
        appointment_id: int, status: str, patient_id: int = 1, to: str = ""
    ) -> str:
        return f"{appointment_id}|{patient_id}||North||2022-11-08 10:15:00||||{status}||{to}|"

    export_dir = tmp_path / "old exports"
    export_dir.mkdir()
    # The last line of the first file is deliberately truncated.
    files = {
        "a+b.txt": [
            "appointment_id|",
            make_export_line(7, "missed"),
            "",
            make_export_line(8, "rescheduled", to="1"),
            "9|",
        ],
        "é 2.txt": [
            make_export_line(7, "void"),
            make_export_line(7, "attended"),
            make_export_line(7, "missed", 404),
            make_export_line(1, "void"),
        ],
    }
    for name, lines in files.items():
        (export_dir / name).write_text("\r\n".join(lines), encoding="utf-8")
    slots = [slot(1, back=8), slot(2, patient_id=None)]
    source = feeds(raw_patients=[make_patient(1)], raw_appointments=slots)
    for _ in range(2):
        fact_df = backfill.backfill_exports(
            spark, source, str(export_dir), warehouse.root
        )
        assert index_by_key(
            fact_df, "appointment_id", "file_name", "line_number", "final_status"
        ) == {
            1: (None, None, "attended"),
            7: ("é 2.txt", 2, "attended"),
            8: ("a+b.txt", 4, "rescheduled"),
        }
        quarantine_df = warehouse.read(backfill.QUARANTINE)
        assert_same_rows(
            quarantine_df.select("file_name", "line_number", "verdict").collect(),
            [
                ("a+b.txt", 5, "bad_field_count"),
                ("é 2.txt", 3, "unknown_patient"),
                (None, None, "unknown_patient"),
            ],
        )
    rates_df = warehouse.read(release.MONTHLY_RATES)
    monthly_totals = index_by_key(rates_df, "appointment_month", "total_appointments")
    assert monthly_totals == {at("2022-11-01"): 2, at("2024-12-01"): 1}

    next_snapshot = feeds(raw_patients=[make_patient(1)], raw_appointments=[slot(7)])
    jobs.daily_run(spark, next_snapshot, warehouse.root)
    statuses = index_by_key(
        warehouse.read(release.FACT), "appointment_id", "final_status"
    )
    assert statuses == {7: "attended", 8: "flagged_dq"}


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 300)
    (tmp_path / "long.txt").write_text("\n".join(map(str, range(1, 1_001))))
    lines = index_by_key(
        read_text_files(session, str(tmp_path)), "line_id", "line_text"
    )
    assert lines == {line_id: str(line_id) for line_id in range(1, 1_001)}
