"""Report entry points. ``source`` is the feed directory and ``output`` is the warehouse path."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotledger.models.views import Views
from slotledger.reports import (
    bridges,
    chairs,
    clinics,
    patients,
    providers,
    revenue,
    timelines,
)
from slotledger.sources.feeds import SNAPSHOT_DATE
from slotledger.sources.warehouse import Warehouse


def bridge_policy(spark: SparkSession, source: str) -> DataFrame:
    """Report the no-show rate and its worst case if partly documented reschedules needed review."""
    return bridges.bridge_under_written_policy(Views(spark, source).resolved)


def bridge_additive(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the dashboard rate to the true rate and the clinicians' rate in additive steps."""
    return bridges.decompose_rate_gap(Views(spark, source).slots)


def bridge_by_clinic_month(spark: SparkSession, source: str) -> DataFrame:
    """Compare the dashboard rate with the true rate by clinic and month, with subtotals."""
    return bridges.bridge_by_clinic_and_month(Views(spark, source).slots)


def rolling_no_show_rate(spark: SparkSession, source: str) -> DataFrame:
    """Report each clinic's rolling 28-day no-show rate alongside the prior-year rate."""
    return clinics.trailing_rates(Views(spark, source).slots)


def no_show_by_weekday_hour(spark: SparkSession, source: str) -> DataFrame:
    """Report each clinic's no-show rate by weekday and hour."""
    return clinics.rates_by_weekday_and_hour(Views(spark, source).slots)


def vacated_slot_refill(spark: SparkSession, source: str) -> DataFrame:
    """Report how often slots vacated by a reschedule, cancellation or no-show are refilled."""
    return clinics.refill_rates(Views(spark, source).slots)


def empty_chair_report(
    spark: SparkSession, source: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Count scheduled chairs left empty by no-shows and for other reasons."""
    views = Views(spark, source)
    return chairs.chair_utilization(
        views.feeds.sessions, views.slots, views.doctors, today
    )


def provider_scorecard(
    spark: SparkSession, source: str, min_visits: int = providers.MIN_VISITS_TO_RANK
) -> DataFrame:
    """Report providers' actual and expected no-shows for their visit mix, with specialty rank."""
    views = Views(spark, source)
    return providers.build_scorecard(views.slots, views.doctors, min_visits)


def inactive_provider_history(
    spark: SparkSession, source: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Summarize inactive providers' past visits and the open slots that need reassignment."""
    views = Views(spark, source)
    return providers.inactive_history(views.slots, views.doctors, today)


def no_show_by_patient_group(spark: SparkSession, source: str) -> DataFrame:
    """Report the no-show rate for every grouping set of age band, sex and insurance plan."""
    views = Views(spark, source)
    return patients.rates_by_demographics(views.slots, views.patients)


def patient_month_engagement(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each patient's monthly counts and rates, with the risk tier as of that month."""
    engagement = patients.monthly_engagement(Views(spark, source).resolved)
    return Warehouse(spark, output).publish("patient_month_engagement", engagement)


def risk_tier_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Report how patients move between risk tiers from one quarter to the next."""
    return patients.tier_transitions(Views(spark, source).slots)


def reminder_list(
    spark: SparkSession,
    source: str,
    today: date = SNAPSHOT_DATE,
    calls: int = patients.CALLS_PER_CLINIC,
) -> DataFrame:
    """List each clinic's upcoming slots with the highest-risk patients for daily reminder calls."""
    return patients.reminder_calls(Views(spark, source).slots, today, calls)


def patient_history_at_booking(spark: SparkSession, source: str) -> DataFrame:
    """Report patient history as of each booking, to evaluate risk tiers without look-ahead bias."""
    return timelines.history_at_booking(Views(spark, source).slots)


def risk_tier_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Backtest whether a higher risk tier at booking predicts a higher no-show rate."""
    return timelines.tier_outcomes(Views(spark, source).slots)


def no_show_streaks(
    spark: SparkSession, source: str, min_length: int = timelines.MIN_STREAK
) -> DataFrame:
    """List streaks of consecutive no-shows and whether the patient returned."""
    return timelines.find_no_show_streaks(Views(spark, source).slots, min_length)


def return_after_no_show(spark: SparkSession, source: str) -> DataFrame:
    """Find the next attended visit after each no-show, to separate delayed care from attrition."""
    return timelines.return_visits(Views(spark, source).slots)


def billing_corroboration(spark: SparkSession, source: str) -> DataFrame:
    """Compare billing hints with final statuses to measure how reliable the hints are."""
    views = Views(spark, source)
    return revenue.compare_status_with_billing(views.resolved, views.signals)


def wrongly_charged_fees(spark: SparkSession, source: str) -> DataFrame:
    """List no-show fees to refund on rescheduled, cancelled, attended or ambiguous visits."""
    views = Views(spark, source)
    return revenue.unjustified_fees(views.slots, views.feeds.billing)


def unbilled_visits(
    spark: SparkSession,
    source: str,
    today: date = SNAPSHOT_DATE,
    grace_days: int = revenue.POSTING_GRACE_DAYS,
) -> DataFrame:
    """List attended visits that are still unbilled, indicating a lost claim or a wrong status."""
    views = Views(spark, source)
    return revenue.visits_without_charge(
        views.slots, views.feeds.billing, today, grace_days
    )


def billing_posting_lag(spark: SparkSession, source: str) -> DataFrame:
    """Report how many months it takes for a service month's billing to be complete enough to use."""
    return revenue.posting_lag(Views(spark, source).billing)


def missed_visit_cost(spark: SparkSession, source: str) -> DataFrame:
    """Estimate revenue lost to no-shows by clinic and month, alongside the no-show fees billed."""
    views = Views(spark, source)
    return revenue.estimate_no_show_cost(views.slots, views.billing)
