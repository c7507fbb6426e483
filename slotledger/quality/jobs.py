"""Data quality job entry points. ``source`` is the feed directory; ``output`` is a warehouse."""

from __future__ import annotations

import warnings
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from slotledger.models.release import FACT, MONTHLY_RATES, QUEUE, read_published_marts
from slotledger.models.views import Views
from slotledger.operators.frames import materialize
from slotledger.quality import (
    billing_lines,
    data_tests,
    double_submits,
    keying,
    keys,
    monitors,
)
from slotledger.quality.freshness import DAILY_RULES, DECLARED_RULES, check_freshness
from slotledger.quality.profile import profile_columns
from slotledger.quality.tie_out import reconcile_slot_counts
from slotledger.sources.feeds import RUN_TIME, SNAPSHOT_TABLES, Feeds
from slotledger.sources.warehouse import Warehouse


def data_test_suite(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Run the sixteen blocking tests on the marts at ``output``, or on marts built from source.

    All tests run even if one fails. Failures are then reported with ``DataTestsFailed``, which
    is raised if ``strict`` and otherwise issued as a warning alongside the returned report.
    """
    views = Views(spark, source)
    if output:
        marts = read_published_marts(Warehouse(spark, output).snapshot())
    else:
        marts = data_tests.build_test_marts(views, RUN_TIME)
    results = materialize(
        data_tests.run_tests(data_tests.models_under_test(views, marts))
    )
    if failures := data_tests.describe_failures(results):
        if strict:
            raise data_tests.DataTestsFailed(failures)
        warnings.warn(failures, data_tests.DataTestsFailed, stacklevel=2)
    return results


def monitor_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    missing_reason_limit: float = monitors.MISSING_REASON_LIMIT,
    link_mismatch_limit: float = monitors.LINK_MISMATCH_LIMIT,
    runs: int = 2,
) -> DataFrame:
    """Check broken link and missing reason rates by clinic and month, storing an alert per breach.

    Writes are idempotent: each alert is stored once, regardless of the number of ``runs``.
    """
    thresholds = {
        monitors.MISSING_REASON: missing_reason_limit,
        monitors.LINK_MISMATCH: link_mismatch_limit,
    }
    warehouse = Warehouse(spark, output)
    results = materialize(
        monitors.evaluate_monitors(Views(spark, source).slots, thresholds)
    )
    for _ in range(runs):
        with warehouse.transaction() as txn:
            monitors.record_breaches(txn, results)
    return monitors.with_stored_alerts(warehouse.snapshot(), results)


def source_freshness(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME, days: int = 8
) -> DataFrame:
    """Report feed freshness at this run and at subsequent daily runs, assuming no new data."""
    as_of_times = [run_time + timedelta(days=day) for day in range(days)]
    return check_freshness(
        Feeds(spark, source), DECLARED_RULES + DAILY_RULES, as_of_times
    )


def population_tie_out(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reconcile monthly source slot counts with the marts at ``output``, or newly built marts."""
    views = Views(spark, source)
    if not output:
        return reconcile_slot_counts(
            views.appointments, views.facts, views.monthly_rates, views.queue(RUN_TIME)
        )
    marts = read_published_marts(Warehouse(spark, output).snapshot())
    return reconcile_slot_counts(
        views.appointments, marts[FACT], marts[MONTHLY_RATES], marts[QUEUE]
    )


def check_unique_keys(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate IDs and links, and whether their rows are identical or conflicting."""
    return keys.find_duplicate_keys(Feeds(spark, source))


def check_relationships(spark: SparkSession, source: str) -> DataFrame:
    """Count null and orphaned values for each foreign key in the feeds."""
    return keys.orphan_counts(Feeds(spark, source))


def source_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile nulls, blanks and spelling variants in every column of the four snapshot tables."""
    feeds = Feeds(spark, source)
    return profile_columns({table: feeds.read(table) for table in SNAPSHOT_TABLES})


def keying_defects_by_clinic(spark: SparkSession, source: str) -> DataFrame:
    """Report each clinic's data entry defects, compared with the rate across all clinics."""
    return keying.defects_by_clinic(Views(spark, source).resolved)


def unmapped_status_values(spark: SparkSession, source: str) -> DataFrame:
    """Report unmapped statuses and cancellation reasons, which flag their slots for review."""
    return keying.unmapped_values(Views(spark, source).slots)


def cancel_reason_null_rate(spark: SparkSession, source: str) -> DataFrame:
    """Report cancellations not attributable to the patient or clinic, by clinic and month."""
    return keying.missing_cancel_reasons(Views(spark, source).slots)


def keying_habits_by_clinic(spark: SparkSession, source: str) -> DataFrame:
    """Report reschedules entered as no-shows by clinic and quarter, to identify training needs."""
    return keying.reschedule_entry_patterns(Views(spark, source).slots)


def status_time_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """List slots whose timestamps conflict with their status or each other, for clinics to fix."""
    views = Views(spark, source)
    return keying.time_conflicts(views.slots, views.patients)


def double_submit_report(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate bookings with their appointment IDs and the ID to keep."""
    return double_submits.summarize_duplicate_groups(Feeds(spark, source).appointments)


def drop_double_submits(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write ``kept_slots`` and ``dropped_copies``, and report how deduplication affects rates."""
    appointments = Feeds(spark, source).appointments
    with Warehouse(spark, output).transaction() as txn:
        txn.replace("dropped_copies", double_submits.find_duplicates(appointments))
        duplicates = txn.read("dropped_copies")
        txn.replace(
            "kept_slots", appointments.join(duplicates, "appointment_id", "anti")
        )
    return double_submits.deduplication_rate_impact(txn.read("kept_slots"), duplicates)


def billing_line_validation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write ``sound_billing`` and ``billing_quarantine``, and return the quarantined lines."""
    feeds = Feeds(spark, source)
    billing = feeds.billing
    lines = materialize(
        billing_lines.validate_billing_lines(billing, feeds.appointments)
    )
    is_invalid = billing_lines.has_validation_error()
    with Warehouse(spark, output).transaction() as txn:
        txn.replace("sound_billing", lines.filter(~is_invalid).select(billing.columns))
        txn.replace("billing_quarantine", lines.filter(is_invalid))
    return txn.read("billing_quarantine")
