"""Entry points for the jobs that keep warehouse tables up to date.

``source`` is the input feed directory and ``output`` is the warehouse directory. If ``output`` is
omitted, tables are written to a temporary location, which makes the job a dry run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from slotledger.functions.times import in_period
from slotledger.models import marts, release
from slotledger.models.facts import with_provider
from slotledger.models.views import Views
from slotledger.operators.frames import create_local_df, materialize, union_all
from slotledger.plans import (
    daily,
    history,
    landing,
    late_billing,
    refresh,
    slot_updates,
)
from slotledger.plans.backfill import views_with_backfilled_slots
from slotledger.quality import data_tests
from slotledger.quality.alerts import record_alert
from slotledger.sources.feeds import RUN_TIME, SNAPSHOT_TABLES, Feeds
from slotledger.sources.warehouse import Warehouse

# The (start, end) date range of a load; None leaves that side unbounded.
Period = tuple[date | None, date | None]

# Both schedules end by replaying a load to simulate an operator's retry.
UPDATE_LOADS = (
    (None, date(2025, 1, 10)),
    (date(2025, 1, 10), date(2025, 1, 20)),
    (date(2025, 1, 20), None),
    (None, date(2025, 1, 10)),
)
LATE_BILLING_CUTOFFS = (date(2024, 12, 16), None, date(2024, 12, 16))

# Billing lines posted before this date form the initial load; the rest are late-arriving.
LATE_FROM = date(2024, 12, 1)


def daily_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Run the daily pipeline: build, test and publish the marts and append to the audit trail.

    Returns the run status and the totals of each published table. If ``strict``, a halt raises
    ``RunHalted`` instead, so that a scheduler sees a failure. Stage errors are always raised.
    """
    warehouse = Warehouse(spark, output)
    views = views_with_backfilled_slots(warehouse.snapshot(), source)
    report = daily.DailyRun(views, warehouse, run_time, views.feeds.decisions).run()
    report.raise_halt(strict)
    totals = daily.published_totals(warehouse.snapshot())
    name_column, *count_columns = totals.columns
    return totals.select(
        name_column, lit(report.status).alias("run_status"), *count_columns
    )


def daily_run_reviewed(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    cutoffs: Sequence[date | None] = (date(2024, 7, 1), None),
    strict: bool = False,
) -> DataFrame:
    """Run the daily pipeline with review decisions applied to all five marts.

    Runs once per cutoff, using the decisions received before it; None includes all decisions.
    Returns the rows of the published marts, or only the run status after a halt.
    """
    warehouse = Warehouse(spark, output)
    views = views_with_backfilled_slots(warehouse.snapshot(), source)
    for cutoff in cutoffs:
        report = daily.DailyRun(
            views,
            warehouse,
            run_time,
            views.feeds.decisions.filter(in_period("received_at", None, cutoff)),
            inputs=(*SNAPSHOT_TABLES, "review_decisions"),
            closes_loop=True,
        ).run()
        report.raise_halt(strict)
    return daily.union_published_marts(warehouse.snapshot(), report)


def daily_run_restart(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    stops: Sequence[str] = ("fact", "publish"),
) -> DataFrame:
    """Test recovery by stopping the daily run after each step in ``stops`` and restarting it.

    Each attempt resumes from committed state only. Returns the published fact, queue and audit
    trail by month and status, which must match those of an uninterrupted run.
    """
    root = Warehouse(spark, output).root
    for stop_after in (*stops, None):
        views = Views(spark, source)
        warehouse = Warehouse(spark, root)
        report = daily.DailyRun(views, warehouse, run_time, views.feeds.decisions).run(
            stop_after
        )
        report.raise_halt(strict=False)
        if report.status != daily.STOPPED:
            break
    return daily.published_by_month(warehouse.snapshot())


def daily_run_halt(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Test halt behavior: publish the snapshot's marts untested, then run on the updated slots.

    Returns that run's test results, whether it halted, and the published counts afterwards.
    """
    views = Views(spark, source)
    warehouse = Warehouse(spark, output)
    with warehouse.transaction() as tables:
        release.build_marts(tables, views, run_time)

    changes = materialize(slot_updates.latest_changes(views.feeds.updates))
    report = daily.DailyRun(
        Views(spark, source, slot_updates.apply_changes(views.appointments, changes)),
        warehouse,
        run_time + timedelta(days=1),
        freshness_rules=(),
        inputs=(*SNAPSHOT_TABLES, "appointment_updates"),
    ).run()
    report.raise_halt(strict=False)

    slot_count, no_show_count = (
        warehouse.read(release.FACT)
        .agg(count("*"), count_if("is_true_no_show"))
        .first()
    )
    outcome_columns = {
        "halted": lit(not report.has_published),
        "published_slots": lit(slot_count).cast("bigint"),
        "published_true_no_shows": lit(no_show_count).cast("bigint"),
    }
    return (
        warehouse.read(data_tests.RESULTS).drop("status").withColumns(outcome_columns)
    )


def merge_slot_updates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    loads: Sequence[Period] = UPDATE_LOADS,
) -> DataFrame:
    """Merge the updates received in each period of ``loads`` and return the current slots."""
    feeds = Feeds(spark, source)
    warehouse = Warehouse(spark, output)
    with warehouse.transaction() as tables:
        if slot_updates.SLOTS not in tables:
            slot_updates.store_snapshot(tables, feeds.appointments)
    for period in loads:
        updates = feeds.updates.filter(in_period("received_at", *period))
        with warehouse.transaction() as tables:
            slot_updates.merge_updates(tables, updates)
    return slot_updates.current_slots(tables)


def refresh_fact_incremental(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Incrementally apply updates to the fact table and return a change report.

    If the fact table does not exist, it is first built from the snapshot. Marts published with it
    are refreshed too. Late-arriving claims are also applied, so the fact matches a full rebuild.
    """
    views = Views(spark, source)
    warehouse = Warehouse(spark, output)
    if release.FACT not in warehouse.snapshot():
        release.publish_fact(warehouse, views)
    with warehouse.transaction() as tables:
        refresh_result = refresh.refresh_marts(
            tables, views, views.feeds.updates, run_time
        )
        late_billing.refresh_claims(tables, views.billing, run_time)
    return refresh.report_fact_changes(refresh_result, views.feeds.updates)


def restate_monthly_rates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the snapshot's monthly rates, apply the updates and return the restatements."""
    views = Views(spark, source)
    warehouse = Warehouse(spark, output)
    release.publish_summary(warehouse, release.MONTHLY_RATES, views.monthly_rates)

    changes = materialize(slot_updates.latest_changes(views.feeds.updates))
    before, after = (
        with_provider(affected, views.doctors)
        for affected in refresh.affected_statuses(views.appointments, changes)
    )
    with warehouse.transaction() as tables:
        return refresh.adjust_monthly_rates(tables, before, after)


def overnight_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    since: date | None = None,
    until: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Apply a period's updates and all late claims to the five marts, then test and publish them.

    Only affected rows are recomputed. Periods may overlap and be loaded in any order. If no marts
    exist, they are first built from the snapshot. Updates without a known patient are quarantined
    with an alert. If a data test still fails, the refresh is rolled back and an alert is recorded;
    if ``strict``, ``DataTestsFailed`` is also raised.

    Returns the published bridge with the run status.
    """
    views = Views(spark, source)
    warehouse = Warehouse(spark, output)
    updates = views.feeds.updates.filter(in_period("received_at", since, until))
    status = daily.PUBLISHED
    try:
        with warehouse.transaction() as tables:
            if not any(name in tables for name in release.MARTS):
                release.build_marts(tables, views, run_time)
            if len(release.summaries_in_step(tables)) < len(release.SUMMARIES):
                raise RuntimeError(
                    "some marts were replaced on their own; run daily_run first"
                )
            valid_updates = refresh.quarantine_unknown_patients(
                tables, updates, views.patients, run_time
            )
            refresh.refresh_marts(tables, views, valid_updates, run_time)
            late_billing.refresh_claims(tables, views.billing, run_time)
            models = data_tests.models_under_test(
                views, release.read_published_marts(tables)
            )
            if failures := data_tests.describe_failures(data_tests.run_tests(models)):
                raise data_tests.DataTestsFailed(failures)
    except data_tests.DataTestsFailed as error:
        status = daily.TESTS_FAILED
        with warehouse.transaction() as tables:
            record_alert(tables, run_time, status, str(error))
        if strict:
            raise
    if release.BRIDGE in tables:
        return tables.read(release.BRIDGE).select(lit(status).alias("run_status"), "*")
    status_df = create_local_df(spark, [(status,)], "run_status string")
    return union_all([status_df, marts.bridge(views.resolved).limit(0)])


def refresh_late_claims(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    late_from: date = LATE_FROM,
    cutoffs: Sequence[date | None] = (date(2024, 12, 16), None, None),
) -> DataFrame:
    """Apply late claims to the published fact and queue; return each slot's old and new billing.

    Refreshes once per cutoff, using the lines posted before it; None includes all lines. If there
    is no fact with an in-sync queue, the marts are first built from lines before ``late_from``.
    """
    views = Views(spark, source)
    warehouse = Warehouse(spark, output)
    with warehouse.transaction() as baseline:
        if release.QUEUE not in release.summaries_in_step(baseline):
            initial_billing = views.feeds.billing.filter(
                late_billing.is_posted_before(late_from)
            )
            release.build_marts(
                baseline, Views(spark, source, billing=initial_billing), run_time
            )
    change_batches = []
    for cutoff in cutoffs:
        with warehouse.transaction() as tables:
            change_batches.append(
                late_billing.refresh_claims(tables, views.billing, run_time, cutoff)
            )
    return late_billing.compare_billing_snapshots(
        baseline, warehouse.snapshot(), change_batches
    )


def merge_late_billing(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    late_from: date = LATE_FROM,
    cutoffs: Sequence[date | None] = LATE_BILLING_CUTOFFS,
) -> DataFrame:
    """Merge late claims into the stored billing signals and return the net change per slot.

    Loads once per cutoff, using the lines posted before it; None includes all lines. If the signals
    table does not exist, it is initialized from undated lines and those before ``late_from``.
    """
    billing = Views(spark, source).billing
    warehouse = Warehouse(spark, output)
    with warehouse.transaction() as tables:
        if late_billing.SIGNALS not in tables:
            initial_billing = billing.filter(late_billing.is_posted_before(late_from))
            late_billing.initialize_signals(tables, initial_billing)
    change_batches = []
    for cutoff in cutoffs:
        with warehouse.transaction() as tables:
            change_batches.append(late_billing.fold_in(tables, billing, cutoff))
    return late_billing.net_changes(change_batches)


def slot_status_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each slot's status history with validity periods for point-in-time reporting."""
    feeds = Feeds(spark, source)
    periods = history.build_status_history(feeds.appointments, feeds.updates)
    return Warehouse(spark, output).publish("slot_status_history", periods)


def backfill_daily_bridge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Backfill the headline counts as of each past daily run, or for a single ``run_date``."""
    feeds = Feeds(spark, source)
    daily_counts = history.daily_headline_counts(feeds.appointments, feeds.updates)
    if run_date:
        daily_counts = daily_counts.filter(col("run_date") == run_date)
    with Warehouse(spark, output).transaction() as tables:
        tables.merge("daily_bridge", daily_counts, ["run_date"])
    return tables.read("daily_bridge")


def land_appointment_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the export files into a typed table, quarantine bad lines and report on every line."""
    with Warehouse(spark, output).transaction() as tables:
        landing.land_lines(tables, Feeds(spark, source).export)
    return landing.classify_landed_lines(tables)
