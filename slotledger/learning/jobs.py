"""Entry points for the ML jobs. ``source`` is the feed directory, ``output`` the warehouse path."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from slotledger.functions.statuses import is_attended_or_no_show, is_upcoming
from slotledger.functions.times import in_period
from slotledger.learning import overbooking, risk, segments, suggestions
from slotledger.learning.evaluation import evaluate_predictions
from slotledger.learning.forecast import forecast_misses
from slotledger.learning.odds import compute_odds_ratios
from slotledger.models.views import Views
from slotledger.operators.frames import materialize
from slotledger.sources.feeds import SNAPSHOT_DATE
from slotledger.sources.warehouse import Warehouse

# By default, the snapshot's last months are held out for model evaluation.
HOLDOUT_START_DATE = date(2024, 7, 1)
FORECAST_START_DATE = date(2024, 12, 1)

RISK_SCORES = "risk_scores"
RISK_QUALITY = "risk_quality"
SUGGESTION_VOTES = "suggestion_votes"
SUGGESTIONS = "status_suggestions"


def no_show_risk_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train a no-show risk model on visits before ``cutoff`` and score all slots from that date.

    The model, scores and holdout metrics are written in a single transaction.
    """
    views = Views(spark, source)
    train_slots, holdout_slots = _split_by_date(views.slots, cutoff)
    label = when(is_attended_or_no_show(), col("is_true_no_show")).alias("is_miss")
    with Warehouse(spark, output).transaction() as txn:
        risk.train(txn, train_slots, views.patients, views.doctors)
        scored_slots = risk.score(txn, holdout_slots, views.patients, views.doctors)
        txn.replace(
            RISK_SCORES,
            scored_slots.select("appointment_id", label, "miss_probability"),
        )
        txn.replace(RISK_QUALITY, evaluate_predictions(txn.read(RISK_SCORES)))
    return txn.read(RISK_SCORES)


def no_show_odds_ratios(spark: SparkSession, source: str) -> DataFrame:
    """Compute no-show odds ratios for lead time, visit type, timing, age and prior rescheduling."""
    views = Views(spark, source)
    return compute_odds_ratios(views.slots, views.patients)


def overbooking_plan(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    today: date = SNAPSHOT_DATE,
    overflow_cost: float = overbooking.OVERFLOW_COST,
    max_extra: int | None = None,
) -> DataFrame:
    """Write the number of slots to overbook in each upcoming session, per provider and pooled.

    Uses the warehouse's risk model, training one on historical slots if none exists.
    """
    views = Views(spark, source)
    with Warehouse(spark, output).transaction() as txn:
        if risk.SCORECARD not in txn:
            risk.train(
                txn,
                _split_by_date(views.slots, today)[0],
                views.patients,
                views.doctors,
            )
        upcoming_slots = views.slots.filter(is_upcoming(today))
        scored_slots = risk.score(txn, upcoming_slots, views.patients, views.doctors)
        plan = overbooking.plan_sessions(scored_slots, overflow_cost, max_extra)
        txn.replace("overbooking_plan", plan)
    return txn.read("overbooking_plan")


def flagged_status_suggestion(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Write an advisory status suggestion for each flagged slot on or after ``cutoff``.

    The model is trained on review decisions for earlier slots and saved with the suggestions.
    """
    views = Views(spark, source)
    labelled_cases = materialize(
        suggestions.build_labelled_cases(views.flagged, views.feeds.decisions)
    )
    train_cases, holdout_cases = _split_by_date(labelled_cases, cutoff)
    with Warehouse(spark, output).transaction() as txn:
        txn.replace(SUGGESTION_VOTES, suggestions.fit_vote_model(train_cases))
        txn.replace(
            SUGGESTIONS,
            suggestions.suggest_statuses(holdout_cases, txn.read(SUGGESTION_VOTES)),
        )
    return txn.read(SUGGESTIONS)


def no_show_forecast(
    spark: SparkSession, source: str, first_day: date = FORECAST_START_DATE
) -> DataFrame:
    """Forecast each clinic's daily no-shows for four weeks, alongside the actual counts."""
    return forecast_misses(Views(spark, source).slots, first_day)


def patient_segments(
    spark: SparkSession, source: str, count: int = segments.NUM_SEGMENTS
) -> DataFrame:
    """Segment patients for outreach by attendance, no-show, reschedule and cancellation rates."""
    return segments.with_segments(
        segments.compute_outcome_shares(Views(spark, source).resolved), count
    )


def _split_by_date(slots: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split slots into those scheduled before ``cutoff`` and those on or after it."""
    return (
        slots.filter(in_period("scheduled_for", None, cutoff)),
        slots.filter(in_period("scheduled_for", cutoff, None)),
    )
