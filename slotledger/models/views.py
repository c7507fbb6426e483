"""Dependency graph of the intermediate, non-materialised models."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slotledger.functions.statuses import FLAGGED
from slotledger.models import chains, marts, staging
from slotledger.models.facts import (
    FACT_COLUMNS,
    FACT_LAYOUT,
    with_context,
    with_context_in_blocks,
    with_provider,
)
from slotledger.models.queue import flagged_slots, review_queue
from slotledger.models.signals import (
    aggregate_billing_signals,
    aggregate_signals_by_block,
    with_signals,
)
from slotledger.operators.blocks import IdBlockPartitioner
from slotledger.operators.id_sets import IdSet
from slotledger.review.decisions import with_audit_entries
from slotledger.sources.feeds import Feeds


class Views:
    """The models between the feeds and the marts, as lazy DataFrames that are built on first use.

    Use the cheapest view that has the required columns: ``slots`` costs a scan, ``resolved`` adds
    a join of the rescheduled slots, ``statuses`` a join of all slots and ``facts`` two more joins.

    Args:
        source: the directory containing the feeds.
        appointments: optional override for the snapshot's slots, such as the updated slots.
        billing: optional override for the snapshot's billing lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        appointments: DataFrame | None = None,
        billing: DataFrame | None = None,
    ):
        self.feeds = Feeds(spark, source)
        self._appointments = appointments
        self._billing = billing

    @cached_property
    def appointments(self) -> DataFrame:
        """The raw appointment records."""
        return (
            self.feeds.appointments
            if self._appointments is None
            else self._appointments
        )

    @cached_property
    def patients(self) -> DataFrame:
        return staging.stage_patients(self.feeds.patients)

    @cached_property
    def doctors(self) -> DataFrame:
        return staging.stage_doctors(self.feeds.doctors)

    @cached_property
    def billing(self) -> DataFrame:
        return staging.stage_billing(
            self.feeds.billing if self._billing is None else self._billing
        )

    @cached_property
    def signals(self) -> DataFrame:
        """Billing signals aggregated per slot."""
        return aggregate_billing_signals(self.billing)

    @cached_property
    def slots(self) -> DataFrame:
        """All staged slots with their row-level derived columns."""
        return staging.classify_slots(self.appointments)

    @cached_property
    def resolved(self) -> DataFrame:
        """``slots`` with the final status."""
        return chains.with_final_status(self.slots)

    @cached_property
    def moves(self) -> DataFrame:
        """Chain validation results for each slot with a rescheduled status."""
        return chains.validate_reschedules(self.slots)

    @cached_property
    def statuses(self) -> DataFrame:
        """``slots`` with the final status, chain validation results and billing signals."""
        return self._with_evidence(self.slots)

    @cached_property
    def facts(self) -> DataFrame:
        """``statuses`` with patient, provider and calendar attributes."""
        return with_context(
            self.statuses, self.patients, self.doctors, keys_from=self.slots
        )

    @cached_property
    def monthly_rates(self) -> DataFrame:
        """The monthly rate table, computed without building the fact table."""
        return marts.monthly_rates(
            with_provider(self.resolved, self.doctors, self.slots)
        )

    @cached_property
    def flagged(self) -> DataFrame:
        """The ambiguous rows of ``statuses``, with the data quality reason and billing hint."""
        return flagged_slots(self._with_evidence(self._doubtful))

    @cached_property
    def flagged_with_entries(self) -> DataFrame:
        """The ``flagged`` slots that appear in the decisions feed.

        The id filter is applied at scan time, so validation and billing aggregation skip the rest.
        """
        decision_ids = IdSet(self.feeds.decisions.select("appointment_id"))
        slots = decision_ids.keep(self._doubtful)
        reschedules = chains.validate_reschedules(slots, among=self.slots)
        signals = aggregate_billing_signals(
            decision_ids.keep(self.billing, spread_by=["billing_id"])
        )
        return flagged_slots(
            with_signals(chains.with_verdicts(slots, reschedules), signals)
        )

    def fact(self, audit_entries: DataFrame | None = None) -> DataFrame:
        """Return the published columns of ``facts``, partitioned for writing.

        The raw slots are shuffled once and only enriched in the task that writes them. If
        ``audit_entries`` is given, flagged slots get their review decision, reviewer and timestamp.
        """
        partitioner = self._blocks
        # Unlike reschedules, billing lines and audit entries can have any number of unmatched ids.
        can_hash = self._can_hash_signals and (
            audit_entries is None or partitioner.can_hash(audit_entries)
        )
        join_fn = partitioner.attach_hashed if can_hash else partitioner.attach
        slots = staging.classify_slots(partitioner.deal(self.appointments))
        slots = chains.with_verdicts(slots, self.moves, join_fn)
        slots = with_signals(
            slots, aggregate_signals_by_block(self.billing, partitioner), join_fn
        )
        reviewed = (
            slots
            if audit_entries is None
            else with_audit_entries(slots, audit_entries, join_fn)
        )
        audit_columns = [name for name in reviewed.columns if name not in slots.columns]
        facts = with_context_in_blocks(
            reviewed, self.patients, self.doctors, self.slots, partitioner
        )
        return FACT_LAYOUT.label(facts.select(*FACT_COLUMNS, *audit_columns))

    def queue(self, run_time: datetime) -> DataFrame:
        """Return the review queue, computed without building the fact table."""
        facts = with_context(
            self.flagged, self.patients, self.doctors, keys_from=self._doubtful
        )
        return review_queue(facts, run_time)

    @cached_property
    def _blocks(self) -> IdBlockPartitioner:
        return IdBlockPartitioner.fitted_to(self.appointments, "appointment_id")

    @cached_property
    def _can_hash_signals(self) -> bool:
        return self._blocks.can_hash(self.billing)

    @cached_property
    def _doubtful(self) -> DataFrame:
        """The only slots that can be flagged; filtering out the rest keeps the joins small."""
        return self.slots.filter(col("canonical_status").isin(FLAGGED, "rescheduled"))

    def _with_evidence(self, slots: DataFrame) -> DataFrame:
        return with_signals(chains.with_verdicts(slots, self.moves), self.signals)
