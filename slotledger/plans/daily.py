"""Daily pipeline: validate the feeds, build and test the marts, then publish.

Reporting an incorrect rate to the board is worse than reporting a stale one, so on failure readers
keep the marts from the last successful run. Each step commits its tables atomically with a
progress checkpoint, and a crashed run resumes after its last completed step when restarted. The
same applies after a stage failure, including the bridge: only the missing marts are built.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, lit

from slotledger.functions.billing import to_money_total
from slotledger.functions.rates import total
from slotledger.models import release
from slotledger.models.release import BRIDGE, ENGAGEMENT, FACT, MONTHLY_RATES, QUEUE
from slotledger.models.views import Views
from slotledger.operators.concurrency import run_concurrently
from slotledger.operators.frames import sum_by_key, create_local_df, union_all
from slotledger.plans.stages import STAGING, StageRunner
from slotledger.quality import data_tests
from slotledger.quality.alerts import record_alert
from slotledger.quality.freshness import DAILY_RULES, FreshnessRule, check_freshness
from slotledger.review.audit import AUDIT_TRAIL, append_entries, build_audit_entries
from slotledger.review.progress import QUEUE_GROWTH_LIMIT
from slotledger.sources.feeds import SNAPSHOT_TABLES
from slotledger.sources.warehouse import Snapshot, Transaction, Warehouse

RUN_LOG = "run_log"
STEPS = ("fact", "summaries", "tests", "publish")

# Final run statuses. A stage failure results in HALTED; any other error results in FAILED.
PUBLISHED = "published"
PUBLISHED_WITH_ALERT = "published_with_alert"
STALE_SOURCE = "stale_source"
TESTS_FAILED = "tests_failed"
HALTED = "halted"
STOPPED = "stopped"
FAILED = "failed"

_PROGRESS_KEY = "daily_run"
_NEW_ENTRIES = release.staging_name(AUDIT_TRAIL)
_LOG_SCHEMA = "run_time timestamp_ntz, status string, warnings array<string>, failure_reason string"
_STACKED_SCHEMA = """
    table_name string, appointment_id bigint, patient_id bigint, appointment_month timestamp_ntz,
    location string, specialty string, appointment_type string, final_status string,
    is_true_no_show boolean, is_intended_visit boolean, total_billed decimal(22,2),
    dq_reason string, billing_hint string, total_appointments bigint, total_slots bigint,
    intended_visits bigint, attended_count bigint, true_no_show_count bigint,
    rescheduled_count bigint, flagged_dq_count bigint, true_no_show_rate_pct double,
    ops_dashboard_rate_pct double, worst_case_rate_pct double, engagement_risk string,
    confirmed_by string, confirmed_at timestamp_ntz
"""


@dataclass
class RunReport:
    """The outcome of a run, stored as one row in the run log."""

    run_time: datetime
    status: str = STOPPED
    warnings: list[str] = field(default_factory=list)
    failure_reason: str | None = None

    @property
    def has_published(self) -> bool:
        return self.status in (PUBLISHED, PUBLISHED_WITH_ALERT)

    def raise_halt(self, strict: bool) -> None:
        """Raise ``RunHalted`` if a stage halted the run or, if ``strict``, it did not publish."""
        if self.status == HALTED or (strict and not self.has_published):
            raise RunHalted(self.status, self.failure_reason)


class RunHalted(RuntimeError):
    """Raised when a check or stage aborts the run. ``args`` holds the status and the reason."""


@dataclass
class DailyRun:
    """A single run of the daily pipeline.

    Attributes:
        decisions: review decisions to append to the audit trail. None leaves it unchanged.
        inputs: the feeds the marts are built from. If one is redelivered between attempts, the
            run restarts instead of resuming.
        closes_loop: whether audit trail decisions resolve ambiguous slots in all five marts.
    """

    views: Views
    warehouse: Warehouse
    run_time: datetime
    decisions: DataFrame | None = None
    freshness_rules: Sequence[FreshnessRule] = DAILY_RULES
    inputs: Sequence[str] = SNAPSHOT_TABLES
    closes_loop: bool = False
    stages: StageRunner = field(default_factory=StageRunner)

    def run(self, stop_after: str | None = None) -> RunReport:
        """Run or resume the pipeline, up to and including ``stop_after``, and log the outcome.

        Halts caused by a check or stage are returned in the report. Other errors are logged and
        re-raised. Stopping early leaves the same state as killing the run at that point.
        """
        if stop_after not in (None, *STEPS):
            raise ValueError(f"stop_after must be one of {STEPS}")
        report = RunReport(self.run_time)
        self.stages.failures.clear()
        try:
            self._open_feeds()
            self._check_freshness(report)
            self._run_steps(stop_after)
        except RunHalted as halt:
            report.status, report.failure_reason = halt.args
        except Exception as error:
            report.status, report.failure_reason = (
                FAILED,
                f"{type(error).__name__}: {error}",
            )
            self._log(report)
            raise
        else:
            if stop_after:
                return report
            is_complete = BRIDGE in release.summaries_in_step(self.warehouse.snapshot())
            report.status = PUBLISHED if is_complete else PUBLISHED_WITH_ALERT
        self._log(report)
        return report

    def _open_feeds(self) -> None:
        """Initialize the staging models, which are lazy and fail only if a feed can't be opened."""
        for stage, view in zip(
            STAGING, ("patients", "doctors", "slots", "billing"), strict=True
        ):
            self.stages.attempt(stage, partial(getattr, self.views, view))
        self._halt_if_due()

    def _check_freshness(self, report: RunReport) -> None:
        if not self.freshness_rules:
            return
        freshness_df = check_freshness(
            self.views.feeds, self.freshness_rules, [self.run_time]
        )
        messages = {"pass": [], "warn": report.warnings, "error": []}
        for feed in freshness_df.collect():
            messages[feed.status].append(
                f"{feed.source_table} last loaded {feed.max_loaded_at}"
            )
        if messages["error"]:
            raise RunHalted(STALE_SOURCE, "; ".join(messages["error"]))

    def _run_steps(self, stop_after: str | None) -> None:
        input_signature = self.views.feeds.signature(*self.inputs)
        checkpoint_key = (
            f"{self.run_time.isoformat()} {self.closes_loop} {input_signature}"
        )
        snapshot = self.warehouse.snapshot()
        completed_steps = snapshot.marks.get(_PROGRESS_KEY, {}).get(checkpoint_key, [])
        if (
            "publish" not in completed_steps
            and release.staging_name(FACT) not in snapshot
        ):
            # Restart: another job has since published a fact table, which removed the staged one.
            completed_steps = []
        actions = (self._stage_fact, self._stage_summaries, self._test, self._publish)
        for step, action in zip(STEPS, actions, strict=True):
            if step not in completed_steps:
                with self.warehouse.transaction() as tables:
                    action(tables)
                    if step == "summaries" and self.stages.must_halt:
                        # Commit the completed marts before halting. They are staged, not published.
                        break
                    self._halt_if_due()
                    completed_steps = [*completed_steps, step]
                    tables.marks[_PROGRESS_KEY] = {checkpoint_key: completed_steps}
            if step == stop_after:
                return
        self._halt_if_due()

    def _halt_if_due(self) -> None:
        if self.stages.must_halt:
            raise RunHalted(HALTED, self.stages.describe_failures())

    def _stage_fact(self, tables: Transaction) -> None:
        def build_fact() -> None:
            entries = self._stage_entries(tables) if self.closes_loop else None
            release.stage_fact(tables, self.views, entries)

        self.stages.attempt(FACT, build_fact)

    def _stage_entries(self, tables: Transaction) -> DataFrame:
        """Stage new audit entries and return their union with the existing audit trail.

        Entries for any flagged slot are accepted, so corrections are included.
        """
        entries = build_audit_entries(
            self.views.flagged_with_entries, self.decisions, self.run_time
        )
        tables.replace(_NEW_ENTRIES, entries)
        return tables.read(AUDIT_TRAIL, or_empty=entries.schema).unionByName(
            tables.read(_NEW_ENTRIES)
        )

    def _stage_summaries(self, tables: Transaction) -> None:
        def stage_if_missing(name: str) -> None:
            # Staging a fact table drops the staged marts, so any that exist are up to date.
            if release.staging_name(name) not in tables:
                release.stage_summary(tables, self.views, self.run_time, name)

        def stage_serially(*names: str) -> None:
            for name in names:
                self.stages.attempt(name, partial(stage_if_missing, name))

        mart_groups = [(MONTHLY_RATES,), (ENGAGEMENT,), (QUEUE, BRIDGE)]
        run_concurrently(
            tables.spark, [partial(stage_serially, *group) for group in mart_groups]
        )

    def _test(self, tables: Transaction) -> None:
        models = data_tests.models_under_test(self.views, release.staged_marts(tables))
        tables.replace(data_tests.RESULTS, data_tests.run_tests(models))

    def _publish(self, tables: Transaction) -> None:
        """Publish the marts and new audit trail entries in a single commit."""
        if failures := data_tests.describe_failures(tables.read(data_tests.RESULTS)):
            raise RunHalted(TESTS_FAILED, failures)
        previous_queue_df = tables.read(QUEUE) if QUEUE in tables else None
        release.publish_staged(tables)
        # With closes_loop, a retry may have different decisions and must rebuild the fact table.
        if BRIDGE not in release.summaries_in_step(tables) and not self.closes_loop:
            release.restage(tables)
        if self.decisions is not None:
            self.stages.attempt(AUDIT_TRAIL, partial(self._extend_trail, tables))
        if previous_queue_df is not None:
            growth = tables.read(QUEUE).count() - previous_queue_df.count()
            if growth > QUEUE_GROWTH_LIMIT:
                record_alert(
                    tables, self.run_time, QUEUE, f"the queue grew by {growth} slots"
                )

    def _extend_trail(self, tables: Transaction) -> None:
        if self.closes_loop:
            append_entries(tables, tables.read(_NEW_ENTRIES))
        else:
            append_entries(
                tables,
                build_audit_entries(tables.read(QUEUE), self.decisions, self.run_time),
            )
        tables.forget(_NEW_ENTRIES)

    def _log(self, report: RunReport) -> None:
        alerts = dict(self.stages.failures)
        if report.failure_reason and report.status != HALTED:
            alerts[report.status] = report.failure_reason
        with self.warehouse.transaction() as tables:
            tables.append(
                RUN_LOG, create_local_df(tables.spark, [astuple(report)], _LOG_SCHEMA)
            )
            for subject, reason in alerts.items():
                record_alert(tables, self.run_time, subject, reason)
            if report.status == PUBLISHED_WITH_ALERT:
                # The bridge still has to be built, so a retry resumes at the summaries step.
                tables.marks[_PROGRESS_KEY] = dict.fromkeys(
                    tables.marks[_PROGRESS_KEY], ["fact"]
                )
            elif report.status not in (FAILED, HALTED):
                tables.marks.pop(_PROGRESS_KEY, None)


def union_published_marts(tables: Snapshot, report: RunReport) -> DataFrame:
    """Union the published marts' main columns, or return a status row if nothing was published."""
    empty_df = create_local_df(tables.spark, [], _STACKED_SCHEMA)
    if report.has_published:
        published_marts = release.read_published_marts(tables).items()
        mart_dfs = [
            df.withColumn("table_name", lit(name)) for name, df in published_marts
        ]
    else:
        mart_dfs = [create_local_df(tables.spark, [(None,)], "table_name string")]
    unioned_df = union_all([empty_df, *mart_dfs]).select(empty_df.columns)
    return unioned_df.withColumn("run_status", lit(report.status))


def published_totals(tables: Snapshot) -> DataFrame:
    """Return row, slot and true no-show counts per published table (null for missing tables)."""
    distinct_slots = count_distinct("appointment_id")
    no_shows = total("true_no_show_count")
    null_bigint = lit(None).cast("bigint")
    measures = {
        FACT: (distinct_slots, count_if("is_true_no_show")),
        MONTHLY_RATES: (total("total_appointments"), no_shows),
        ENGAGEMENT: (total("total_appointments"), no_shows),
        QUEUE: (distinct_slots, null_bigint),
        BRIDGE: (total("total_slots"), no_shows),
        AUDIT_TRAIL: (distinct_slots, null_bigint),
    }
    schema = (
        "table_name string, row_count bigint, slot_count bigint, no_show_count bigint"
    )
    missing_table_rows = [
        (name, None, None, None) for name in measures if name not in tables
    ]
    missing_df = create_local_df(tables.spark, missing_table_rows, schema)
    count_dfs = [
        tables.read(name)
        .agg(lit(name), count("*"), *measures[name])
        .toDF(*missing_df.columns)
        for name in measures
        if name in tables
    ]
    return union_all([*count_dfs, missing_df])


def published_by_month(tables: Snapshot) -> DataFrame:
    """Aggregate the published fact table by month and status, with queue and audit row counts."""
    if FACT not in tables:
        schema = """
            appointment_month timestamp_ntz, final_status string, slots bigint,
            true_no_shows bigint, total_billed decimal(22,2), queue_rows bigint, audit_rows bigint
        """
        return create_local_df(tables.spark, [], schema)
    review_counts_df = sum_by_key(
        [
            tables.read(QUEUE).select("appointment_id", lit(1).alias("queue_rows")),
            tables.read(AUDIT_TRAIL).select(
                "appointment_id", lit(1).alias("audit_rows")
            ),
        ],
        ["appointment_id"],
    )
    return (
        tables.read(FACT)
        .join(review_counts_df, "appointment_id", "left")
        .groupBy("appointment_month", "final_status")
        .agg(
            count("*").alias("slots"),
            count_if("is_true_no_show").alias("true_no_shows"),
            to_money_total(F.sum("total_billed")).alias("total_billed"),
            total("queue_rows").alias("queue_rows"),
            total("audit_rows").alias("audit_rows"),
        )
    )
