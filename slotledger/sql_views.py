"""Expose feeds, models and warehouse tables as temporary views for analysts who work in SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from slotledger.models import jobs
from slotledger.sources.feeds import SNAPSHOT_TABLES, Feeds
from slotledger.sources.warehouse import Warehouse

_UNSTORED_MODELS = (
    jobs.stg_appointments,
    jobs.stg_patients,
    jobs.stg_doctors,
    jobs.stg_billing,
    jobs.billing_signals,
    jobs.reschedule_chains,
    jobs.appointment_status,
    jobs.appointment_facts,
)


def register_views(
    spark: SparkSession, source: str | None = None, output: str | None = None
) -> list[str]:
    """Register the temporary views and return their names.

    ``source`` adds the four snapshot feeds and the non-materialized models built on them.
    ``output`` adds every published table in that warehouse, all as of the same commit.
    """
    views = {}
    if source:
        views |= {table: Feeds(spark, source).read(table) for table in SNAPSHOT_TABLES}
        views |= {model.__name__: model(spark, source) for model in _UNSTORED_MODELS}
    if output:
        snapshot = Warehouse(spark, output).snapshot()
        views |= {
            name: snapshot.read(name)
            for name in snapshot.table_names
            if "/" not in name
        }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
