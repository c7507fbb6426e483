"""Build the five marts in staging tables and publish them atomically."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from slotledger.models import marts
from slotledger.models.facts import FACT_LAYOUT
from slotledger.models.queue import review_queue
from slotledger.models.signals import count_lines_per_day
from slotledger.models.views import Views
from slotledger.operators.concurrency import run_concurrently
from slotledger.operators.joins import is_small
from slotledger.sources.layouts import BY_SLOT, by_id_range
from slotledger.sources.warehouse import Snapshot, Transaction, Warehouse

FACT = "fct_appointments"
MONTHLY_RATES = "fct_no_show_by_month"
ENGAGEMENT = "dim_patient_engagement"
QUEUE = "dim_flagged_dq"
BRIDGE = "reconciliation_bridge"
SUMMARIES = (MONTHLY_RATES, ENGAGEMENT, QUEUE, BRIDGE)
MARTS = (FACT, *SUMMARIES)

# Slot changes applied incrementally to the published marts since the last full rebuild.
APPLIED_CHANGES = "applied_changes"

# Number of billing lines loaded into the fact table, per posting date.
BILLED_DAYS = "billed_days"

_SUMMARIES_IN_SYNC = "summaries_in_step"
_LAYOUTS = {ENGAGEMENT: by_id_range("patient_id"), QUEUE: BY_SLOT}


def stage_fact(
    tables: Transaction, views: Views, audit_entries: DataFrame | None = None
) -> None:
    """Write the fact table to staging. This is the only step that joins slot-level rows."""
    for name in SUMMARIES:
        tables.forget(staging_name(name))
    writes = [
        partial(
            tables.replace, staging_name(FACT), views.fact(audit_entries), FACT_LAYOUT
        ),
        partial(
            tables.replace,
            staging_name(BILLED_DAYS),
            count_lines_per_day(views.billing),
        ),
    ]
    run_concurrently(tables.spark, writes)


def stage_summary(
    tables: Transaction, views: Views, run_time: datetime, name: str
) -> None:
    """Write one summary mart to staging, reading only the staged fact columns that it needs."""
    fact = tables.read(staging_name(FACT))
    layout = _LAYOUTS.get(name)
    is_large = not is_small(fact)
    build_engagement = (
        marts.engagement_in_blocks if is_large else marts.patient_engagement
    )
    build_summary = {
        MONTHLY_RATES: marts.monthly_rates,
        ENGAGEMENT: partial(build_engagement, patients=views.patients),
        QUEUE: partial(review_queue, run_time=run_time),
        BRIDGE: marts.bridge,
    }[name]
    df = build_summary(fact)
    # For a large fact table, the queue and engagement marts are already partitioned by id range.
    tables.replace(
        staging_name(name), layout.label(df) if layout and is_large else df, layout
    )


def staged_marts(tables: Snapshot) -> dict[str, DataFrame]:
    return {
        name: tables.read(staging_name(name))
        for name in MARTS
        if staging_name(name) in tables
    }


def publish_staged(tables: Transaction) -> None:
    """Publish the staged fact table and summaries, leaving unstaged summaries unchanged."""
    summaries = [name for name in SUMMARIES if staging_name(name) in tables]
    for name in (FACT, BILLED_DAYS, *summaries):
        tables.rename(staging_name(name), name)
    tables.forget(APPLIED_CHANGES)
    tables.marks[_SUMMARIES_IN_SYNC] = summaries


def restage(tables: Transaction) -> None:
    """Link the tables ``publish_staged`` just published back into staging without copying files."""
    for name in (FACT, BILLED_DAYS, *summaries_in_step(tables)):
        tables.link(staging_name(name), name)


def publish_fact(warehouse: Warehouse, views: Views) -> DataFrame:
    """Overwrite only the fact table, without data quality checks, and return the stored table."""
    with warehouse.transaction() as tables:
        stage_fact(tables, views)
        publish_staged(tables)
    return tables.read(FACT)


def publish_summary(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite one summary mart, without data quality checks, and return the stored table."""
    with warehouse.transaction() as tables:
        tables.replace(name, df, _LAYOUTS.get(name))
        tables.marks[_SUMMARIES_IN_SYNC] = [
            other for other in summaries_in_step(tables) if other != name
        ]
    return tables.read(name)


def summaries_in_step(tables: Snapshot) -> list[str]:
    """List the marts known to be in sync with the fact table, so safe to update incrementally."""
    return tables.marks.get(_SUMMARIES_IN_SYNC, [])


def build_marts(
    tables: Transaction,
    views: Views,
    run_time: datetime,
    audit_entries: DataFrame | None = None,
) -> None:
    """Rebuild and publish all five marts without data quality checks."""
    stage_fact(tables, views, audit_entries)
    writes = [
        partial(stage_summary, tables, views, run_time, name) for name in SUMMARIES
    ]
    run_concurrently(tables.spark, writes)
    publish_staged(tables)


def read_published_marts(tables: Snapshot) -> dict[str, DataFrame]:
    return {name: tables.read(name) for name in MARTS}


def staging_name(name: str) -> str:
    """Return the name used for a table's next version until it is published."""
    return f"staged/{name}"
