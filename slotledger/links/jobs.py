"""Entry points for the link jobs. ``source`` is the directory containing the input feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotledger.functions.rates import total
from slotledger.links import integrity, visits, walks
from slotledger.models.facts import FACT_LAYOUT
from slotledger.models.views import Views
from slotledger.quality.data_tests import DataTestsFailed
from slotledger.sources.warehouse import Warehouse

VISIT_FACT = "fct_logical_visits"


def link_mismatch_rate(spark: SparkSession, source: str) -> DataFrame:
    """Report the integrity of each clinic's forward and backward links."""
    return integrity.count_link_states(Views(spark, source).slots)


def link_repair_candidates(
    spark: SparkSession, source: str, max_days: int = integrity.MAX_MOVE_DAYS
) -> DataFrame:
    """Suggest targets for missing or dangling reschedule links without modifying any slot."""
    return integrity.find_repair_candidates(Views(spark, source).slots, max_days)


def logical_visits(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write one row per logical visit, however many times it was rescheduled."""
    chains = visits.collapse_chains(Views(spark, source).slots)
    return Warehouse(spark, output).publish("logical_visits", chains.visits)


def fct_logical_visits(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the visit-grain fact table, with context columns and billing for the whole chain.

    Raises ``DataTestsFailed`` without committing if the slot count differs from the source.
    """
    views = Views(spark, source)
    with Warehouse(spark, output).transaction() as tables:
        tables.replace(VISIT_FACT, visits.build_visit_fact(views), FACT_LAYOUT)
        (fact_slot_count,) = tables.read(VISIT_FACT).agg(total("slots")).first()
        if fact_slot_count != (source_count := views.appointments.count()):
            raise DataTestsFailed(
                f"the visits hold {fact_slot_count} slots, the source {source_count}"
            )
    return tables.read(VISIT_FACT)


def visit_slot_tie_out(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile booked slots to visits per clinic and month, including visits moved in and out."""
    return visits.reconcile_slots_to_visits(Views(spark, source).slots)


def forward_link_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Resolve the final outcome of rescheduled slots, including those recorded as no-shows."""
    return walks.resolve_final_outcomes(Views(spark, source).slots)


def linked_slot_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group linked slots into cases so that they can be reviewed together."""
    return walks.find_case_groups(Views(spark, source).appointments)
