"""Tests that the last successfully published marts stay readable regardless of a run's outcome."""

from __future__ import annotations

import shutil
from datetime import timedelta

import pytest

from slotledger.models import release
from slotledger.models.views import Views
from slotledger.plans import daily, jobs, stages
from slotledger.quality import data_tests
from slotledger.quality.alerts import ALERTS
from slotledger.quality.jobs import data_test_suite, population_tie_out
from slotledger.review.audit import AUDIT_TRAIL
from slotledger.sources.feeds import RUN_TIME
from slotledger.sources.warehouse import Transaction
from tests.builders import at, index_by_key, decision, make_patient, slot, update

SLOTS = [slot(1), slot(2, "missed"), slot(3, "void")]


@pytest.fixture
def source(feeds):
    def make_source(slots=SLOTS) -> str:
        decisions = [decision(3, "attended")]
        return feeds(
            raw_patients=[make_patient(1)],
            raw_appointments=slots,
            review_decisions=decisions,
        )

    return make_source


@pytest.fixture
def run(spark, warehouse):
    def run_daily(source: str, stop_after=None, run_time=RUN_TIME) -> daily.RunReport:
        views = Views(spark, source)
        return daily.DailyRun(views, warehouse, run_time, views.feeds.decisions).run(
            stop_after
        )

    return run_daily


def get_published_files(warehouse) -> dict[str, set[str]]:
    return {
        name: set(warehouse.read(name).inputFiles())
        for name in (*release.MARTS, AUDIT_TRAIL)
    }


def test_halted_runs_preserve_published_tables(spark, run, source, warehouse):
    valid_source = source()
    report = run(valid_source)
    assert report.status == daily.PUBLISHED
    assert sorted(warning.split()[0] for warning in report.warnings) == [
        "raw_billing",
        "raw_doctors",
        "raw_patients",
    ]
    published_files = get_published_files(warehouse)

    assert (
        run(valid_source, run_time=RUN_TIME + timedelta(days=1)).status
        == daily.STALE_SOURCE
    )
    failed_report = run(source([*SLOTS, slot(4, patient_id=404)]))
    assert failed_report.status == daily.TESTS_FAILED
    assert (
        failed_report.failure_reason
        == "relationships on fct_appointments.patient_id: 1"
    )

    assert get_published_files(warehouse) == published_files
    assert warehouse.read(daily.RUN_LOG).count() == 3
    assert {row.subject for row in warehouse.read(ALERTS).collect()} == {
        daily.STALE_SOURCE,
        daily.TESTS_FAILED,
    }
    data_test_suite(spark, valid_source, warehouse.root, strict=True)
    assert population_tie_out(spark, valid_source, warehouse.root).first().ties_out
    assert (
        not population_tie_out(spark, source(SLOTS[:2]), warehouse.root)
        .first()
        .ties_out
    )


def test_crashed_run_resumes_without_rebuilding_fact_table(
    run, source, warehouse, monkeypatch
):
    def raise_disk_full(*args):
        raise OSError("disk full")

    source_path = source()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(release, "staged_marts", raise_disk_full)
        run(source_path)
    assert not any(
        name in warehouse.snapshot() for name in (*release.MARTS, AUDIT_TRAIL)
    )
    assert warehouse.read(daily.RUN_LOG).first().failure_reason == "OSError: disk full"

    monkeypatch.setattr(release, "stage_fact", raise_disk_full)
    assert run(source_path).status == daily.PUBLISHED
    assert (
        warehouse.read(release.FACT).count(),
        warehouse.read(AUDIT_TRAIL).count(),
    ) == (3, 1)


def test_stopped_run_restarts_on_new_source_data(run, source, warehouse):
    assert run(source(), stop_after="fact").status == daily.STOPPED
    run(source([*SLOTS, slot(4)]))
    assert warehouse.read(release.FACT).count() == 4


def test_alerts_when_queue_growth_exceeds_threshold(run, source, warehouse):
    def make_source_with_queue(size: int) -> str:
        return source([slot(slot_id, "void") for slot_id in range(3, 3 + size)])

    run(make_source_with_queue(1))
    run(make_source_with_queue(51))
    assert ALERTS not in warehouse.snapshot()
    run(make_source_with_queue(102))
    assert warehouse.read(ALERTS).first().message == "the queue grew by 51 slots"
    assert warehouse.read(AUDIT_TRAIL).count() == 1


def test_strict_run_raises_when_halted(spark, source):
    with pytest.raises(daily.RunHalted, match=daily.STALE_SOURCE):
        jobs.daily_run(
            spark, source([slot(1, booked_at=at("2024-12-31 04:59"))]), strict=True
        )


def test_failure_in_any_stage_except_bridge_halts_run(spark, run, source, warehouse):
    run(source())
    published_files = get_published_files(warehouse)
    views = Views(spark, source([*SLOTS, slot(4, "void")]))

    def run_with_failure(failing_stage: str) -> tuple[str, set[str]]:
        started = set()

        def on_start(stage: str) -> None:
            started.add(stage)
            if stage == failing_stage:
                raise OSError("disk full")

        runner = stages.StageRunner(on_start)
        decisions_df = views.feeds.decisions
        report = daily.DailyRun(
            views, warehouse, RUN_TIME, decisions_df, stages=runner
        ).run()
        skipped = {
            name for name in published_files if runner.state(name) == stages.SKIPPED
        }
        assert not skipped & started
        return report.status, skipped

    assert run_with_failure("stg_billing") == (daily.HALTED, set(published_files))
    assert run_with_failure(release.QUEUE) == (
        daily.HALTED,
        {release.BRIDGE, AUDIT_TRAIL},
    )
    assert run_with_failure(AUDIT_TRAIL) == (daily.HALTED, set())
    assert get_published_files(warehouse) == published_files

    views = Views(spark, source([*SLOTS, slot(4, "void")]))
    assert run_with_failure(release.BRIDGE) == (daily.PUBLISHED_WITH_ALERT, set())
    assert warehouse.read(release.QUEUE).count() == 2
    assert warehouse.read(release.BRIDGE).first().flagged_dq_count == 1
    failed_stages = ("stg_billing", release.QUEUE, AUDIT_TRAIL, release.BRIDGE)
    alerts = index_by_key(warehouse.read(ALERTS), "subject", "message")
    assert alerts == dict.fromkeys(failed_stages, "OSError: disk full")


@pytest.fixture
def retry(spark, warehouse, monkeypatch):
    """Run the pipeline with an optional failing stage and return its status and the marts staged."""
    written_tables = set()
    original_replace = Transaction.replace

    def spy_replace(txn, name, *args):
        written_tables.add(name)
        original_replace(txn, name, *args)

    def run_attempt(source: str, failing_stage=None, **options) -> tuple[str, set[str]]:
        def on_start(stage: str) -> None:
            if stage == failing_stage:
                raise OSError("disk full")

        written_tables.clear()
        views = Views(spark, source)
        runner = stages.StageRunner(on_start)
        options = {"decisions": views.feeds.decisions, "freshness_rules": (), **options}
        report = daily.DailyRun(
            views, warehouse, RUN_TIME, stages=runner, **options
        ).run()
        return report.status, {
            name
            for name in release.MARTS
            if release.staging_name(name) in written_tables
        }

    monkeypatch.setattr(Transaction, "replace", spy_replace)
    return run_attempt


def test_each_mart_is_built_once_across_retries(retry, source, warehouse):
    source_path = source()
    unaffected_marts = {release.FACT, release.MONTHLY_RATES, release.ENGAGEMENT}
    assert retry(source_path, release.QUEUE) == (daily.HALTED, unaffected_marts)
    assert not any(
        name in warehouse.snapshot() for name in (*release.MARTS, AUDIT_TRAIL)
    )
    assert retry(source_path, release.BRIDGE) == (
        daily.PUBLISHED_WITH_ALERT,
        {release.QUEUE},
    )
    assert warehouse.read(data_tests.RESULTS).count() == 15
    assert retry(source_path) == (daily.PUBLISHED, {release.BRIDGE})
    assert warehouse.read(data_tests.RESULTS).count() == 16

    snapshot = warehouse.snapshot()
    assert release.summaries_in_step(snapshot) == list(release.SUMMARIES)
    assert not release.staged_marts(snapshot)
    slot_counts = index_by_key(
        daily.published_totals(snapshot), "table_name", "slot_count"
    )
    assert slot_counts == {
        **dict.fromkeys(release.MARTS, 3),
        release.QUEUE: 1,
        AUDIT_TRAIL: 1,
    }


def test_retry_rebuilds_staged_marts_on_new_source_data(retry, source, warehouse):
    retry(source(), release.BRIDGE)
    invalid_source = source([*SLOTS, slot(1), slot(None, None, patient_id=None)])
    assert retry(invalid_source) == (daily.TESTS_FAILED, set(release.MARTS))
    assert warehouse.read(release.FACT).count() == 3


def test_retry_after_bridge_failure_applies_new_decisions(
    spark, retry, source, warehouse
):
    source_path = source()
    empty_decisions_df = Views(spark, source_path).feeds.decisions.limit(0)
    retry(source_path, release.BRIDGE, decisions=empty_decisions_df, closes_loop=True)
    assert retry(source_path, closes_loop=True) == (daily.PUBLISHED, set(release.MARTS))
    assert warehouse.read(release.QUEUE).isEmpty()


def test_missing_feed_raises_run_halted(spark, source, tmp_path):
    shutil.copy(f"{source()}/review_decisions.parquet", tmp_path)
    with pytest.raises(daily.RunHalted, match="stg_patients"):
        jobs.daily_run(spark, str(tmp_path))


def test_decisions_propagate_to_all_marts_and_persist_after_refresh(
    spark, feeds, warehouse
):
    early_timestamps = {
        "confirmed_at": at("2024-05-01"),
        "received_at": at("2024-05-02"),
    }
    source = feeds(
        raw_patients=[make_patient(1)],
        raw_appointments=[*SLOTS, slot(4, "rescheduled", to=404), slot(5, "void")],
        review_decisions=[
            decision(1, "no_show"),
            decision(3, "attended", **early_timestamps),
            decision(3, "cancelled_clinic"),
            decision(4, "no_show"),
            decision(5, "Attended"),
        ],
        appointment_updates=[
            update(1, slot(4, "rescheduled", to=404, location="South"))
        ],
    )
    marts_df = jobs.daily_run_reviewed(spark, source, warehouse.root)
    fact_df = marts_df.filter(marts_df.table_name == release.FACT)
    statuses = {
        1: "attended",
        2: "no_show",
        3: "cancelled_clinic",
        4: "no_show",
        5: "flagged_dq",
    }
    assert index_by_key(fact_df, "appointment_id", "final_status") == statuses
    columns = ("true_no_show_count", "intended_visits", "flagged_dq_count")
    counts = index_by_key(marts_df.dropna(subset=columns), "table_name", *columns)
    assert counts == dict.fromkeys(set(release.SUMMARIES) - {release.QUEUE}, (2, 4, 1))
    assert warehouse.read(AUDIT_TRAIL).count() == 4

    bridge_row = jobs.overnight_refresh(spark, source, warehouse.root).first()
    assert (bridge_row.run_status, bridge_row.true_no_show_rate_pct) == (
        daily.PUBLISHED,
        50,
    )
    assert (
        index_by_key(warehouse.read(release.FACT), "appointment_id", "final_status")
        == statuses
    )
    assert index_by_key(
        warehouse.read(release.QUEUE), "appointment_id", "dq_reason"
    ) == {5: "other"}
