"""Review job entry points. ``source`` is the feed directory and ``output`` the warehouse root."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from slotledger.functions.statuses import is_flagged
from slotledger.functions.times import in_period
from slotledger.models.facts import with_provider
from slotledger.models.marts import sort_by_monthly_key, monthly_rates
from slotledger.models.views import Views
from slotledger.operators.frames import materialize, union_all
from slotledger.review import audit, progress
from slotledger.review.cycle import run_review
from slotledger.review.decisions import (
    CONFIRMED_FACT,
    merge_decisions,
    initialize_confirmed_fact,
    with_decisions,
)
from slotledger.sources.feeds import RUN_TIME, SNAPSHOT_DATE
from slotledger.sources.warehouse import Warehouse


def dim_confirmed_dq(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    cutoffs: Sequence[date | None] = (date(2024, 7, 1), None, None),
) -> DataFrame:
    """Append final decisions on queued slots to the audit trail and return the trail.

    Each cutoff loads all decisions received before it; None means no cutoff. Loads are
    idempotent, so they may overlap or repeat without creating duplicate entries.
    """
    views = Views(spark, source)
    warehouse = Warehouse(spark, output)
    queue = materialize(views.flagged_with_entries.select(*audit.SLOT_COLUMNS))
    for cutoff in cutoffs:
        entries = audit.build_audit_entries(
            queue, _received_before(views, cutoff), run_time
        )
        with warehouse.transaction() as tables:
            audit.append_entries(tables, entries)
    return warehouse.read(audit.AUDIT_TRAIL)


def fct_appointments_confirmed(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each slot's status, overriding ambiguous statuses with the latest valid decision."""
    views = Views(spark, source)
    with Warehouse(spark, output).transaction() as tables:
        initialize_confirmed_fact(tables, views.resolved)
        merge_decisions(tables, views.feeds.decisions.filter("is_reviewed"))
    return tables.read(CONFIRMED_FACT)


def confirmed_no_show_by_month(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the monthly rates after applying review decisions to ambiguous slots."""
    views = Views(spark, source)
    slots = with_decisions(views.resolved, views.feeds.decisions)
    rates = monthly_rates(with_provider(slots, views.doctors, views.slots))
    return sort_by_monthly_key(
        Warehouse(spark, output).publish("confirmed_no_show_by_month", rates)
    )


def review_cycle(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    cutoffs: Sequence[date | None] = (date(2024, 1, 1), date(2024, 7, 1), None),
) -> DataFrame:
    """Run the review once per cutoff and return audit trail, queue and rate metrics per run.

    Each run processes the decisions received before its cutoff; None means no cutoff.
    """
    views = Views(spark, source)
    warehouse = Warehouse(spark, output)
    queue = materialize(views.flagged.select(*audit.SLOT_COLUMNS))
    with warehouse.transaction() as tables:
        initialize_confirmed_fact(tables, views.resolved)
    run_metrics = [
        run_review(warehouse, queue, _received_before(views, cutoff), run_time)
        for cutoff in cutoffs
    ]
    return union_all(
        df.select(lit(run).alias("run"), "*")
        for run, df in enumerate(run_metrics, start=1)
    )


def open_review_queue(
    spark: SparkSession, source: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return ambiguous slots without a valid decision, ranked oldest first per location."""
    views = Views(spark, source)
    return progress.open_slots(views.flagged, views.feeds.decisions, today)


def queue_growth_alert(
    spark: SparkSession, source: str, growth_limit: int = progress.QUEUE_GROWTH_LIMIT
) -> DataFrame:
    """Return the daily queue size, flagging days when growth exceeded ``growth_limit``."""
    views = Views(spark, source)
    flagged = views.resolved.filter(is_flagged())
    return progress.queue_by_day(flagged, views.feeds.decisions, growth_limit)


def review_burn_down(spark: SparkSession, source: str) -> DataFrame:
    """Return the open slot count and true no-show rate by the date decisions were received."""
    views = Views(spark, source)
    return progress.burn_down(views.resolved, views.feeds.decisions)


def hint_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Report how often reviewers agree with the billing hint and overrule each other."""
    views = Views(spark, source)
    return progress.agreement_with_hints(
        views.flagged_with_entries, views.feeds.decisions
    )


def _received_before(views: Views, cutoff: date | None) -> DataFrame:
    return views.feeds.decisions.filter(in_period("received_at", None, cutoff))
