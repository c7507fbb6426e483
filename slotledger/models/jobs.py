"""Entry points for running individual models.

``source`` is the directory containing the feeds. Jobs that write a table use the warehouse at
``output``, or a temporary location if it is omitted, and return the persisted table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from slotledger.functions.billing import HINT_BY_SIGNAL
from slotledger.models import marts, release
from slotledger.models.chains import VERDICT_COLUMNS
from slotledger.models.facts import FACT_COLUMNS
from slotledger.models.staging import stage_appointments
from slotledger.models.views import Views
from slotledger.sources.feeds import RUN_TIME, Feeds
from slotledger.sources.warehouse import Warehouse


def stg_appointments(spark: SparkSession, source: str) -> DataFrame:
    """Return slots with status variants mapped to a canonical status, plus reschedule flags."""
    return stage_appointments(Feeds(spark, source).appointments)


def stg_patients(spark: SparkSession, source: str) -> DataFrame:
    """Return patients with case-normalised demographics and an age band."""
    return Views(spark, source).patients


def stg_doctors(spark: SparkSession, source: str) -> DataFrame:
    """Return providers with case-normalised attributes and an inactive flag."""
    return Views(spark, source).doctors


def stg_billing(spark: SparkSession, source: str) -> DataFrame:
    """Return billing lines with flags for line type and for posting outside the service month."""
    return Views(spark, source).billing


def billing_signals(spark: SparkSession, source: str) -> DataFrame:
    """Return charge type flags and billing totals per slot."""
    return Views(spark, source).signals


def reschedule_chains(spark: SparkSession, source: str) -> DataFrame:
    """Return each slot with a rescheduled status and whether its target exists and links back."""
    return Views(spark, source).moves


def appointment_status(spark: SparkSession, source: str) -> DataFrame:
    """Return each slot's final status, no-show rate flags, chain validation and billing signals."""
    return Views(spark, source).statuses.select(
        "appointment_id",
        "canonical_status",
        "final_status",
        "is_true_no_show",
        "is_intended_visit",
        *VERDICT_COLUMNS,
        *HINT_BY_SIGNAL,
        "has_cross_month_posting",
        "total_billed",
        "billing_line_count",
    )


def appointment_facts(spark: SparkSession, source: str) -> DataFrame:
    """Return enriched slots, not persisted, with the intermediate columns the fact table omits."""
    return Views(spark, source).facts.select(
        *[name for name in FACT_COLUMNS if name != "appointment_sk"],
        "has_rescheduled_status",
        "has_rescheduled_to_link",
        "chain_role",
        "has_cross_month_posting",
    )


def fct_appointments(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the appointment fact table, the source of truth for reporting, partitioned by month."""
    return release.publish_fact(Warehouse(spark, output), Views(spark, source))


def fct_no_show_by_month(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the rates by month, location, specialty and appointment type."""
    rates = Views(spark, source).monthly_rates
    published = release.publish_summary(
        Warehouse(spark, output), release.MONTHLY_RATES, rates
    )
    return marts.sort_by_monthly_key(published)


def dim_patient_engagement(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each patient's counts, rates and risk tier, for outreach."""
    views = Views(spark, source)
    engagement = marts.patient_engagement(views.resolved, views.patients)
    return release.publish_summary(
        Warehouse(spark, output), release.ENGAGEMENT, engagement
    )


def reconciliation_bridge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a single row reconciling the dashboard's no-show rate with the true rate."""
    bridge = marts.bridge(Views(spark, source).resolved)
    return release.publish_summary(Warehouse(spark, output), release.BRIDGE, bridge)


def dim_flagged_dq(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write the daily review queue of ambiguous slots, each with a reason and a billing hint."""
    queue = Views(spark, source).queue(run_time)
    return release.publish_summary(Warehouse(spark, output), release.QUEUE, queue)
