"""Multi-hop traversal of reschedule links. Only linked slots take part in the iterations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from slotledger.functions.statuses import is_true
from slotledger.operators.frames import materialize
from slotledger.operators.graph import find_connected_components, find_terminal_nodes
from slotledger.operators.joins import lookup
from slotledger.quality.double_submits import find_duplicates


def resolve_final_outcomes(slots: DataFrame) -> DataFrame:
    """Return the final outcome of each slot with a forward link, treating every link as valid."""
    link_columns = (
        "appointment_id",
        "raw_status",
        "canonical_status",
        "rescheduled_to_id",
    )
    targets = slots.select(
        col("appointment_id").alias("rescheduled_to_id"),
        col("canonical_status").alias("target_status"),
        col("has_rescheduled_to_link").alias("leads_on"),
    )
    linked_slots = slots.filter("has_rescheduled_to_link").select(*link_columns)
    links = materialize(lookup(linked_slots, targets, ["rescheduled_to_id"]))

    # Most links are the last in their chain, so their outcome is known without a traversal.
    target_has_link = is_true(col("leads_on"))
    target_exists = col("leads_on").isNotNull()

    def build_outcome_column(
        if_reached: Column, if_dangling: Column, name: str
    ) -> Column:
        return when(target_exists, if_reached).otherwise(if_dangling).alias(name)

    terminal_links = links.filter(~target_has_link).select(
        "appointment_id",
        "raw_status",
        build_outcome_column(lit("reached"), lit("dangling"), "ending"),
        build_outcome_column(
            col("rescheduled_to_id"), col("appointment_id"), "last_appointment_id"
        ),
        target_exists.cast("bigint").alias("hops"),
        build_outcome_column(
            col("target_status"), col("canonical_status"), "last_status"
        ),
    )
    intermediate_links = links.filter(target_has_link).withColumnsRenamed(
        {"appointment_id": "node", "rescheduled_to_id": "next"}
    )
    chains = find_terminal_nodes(intermediate_links).join(intermediate_links, "node")
    outcomes = terminal_links.drop("raw_status").withColumnsRenamed(
        {"appointment_id": "last", "hops": "last_hop"}
    )
    resolved_chains = lookup(chains, outcomes, ["last"], spread_by=["node"]).select(
        col("node").alias("appointment_id"),
        "raw_status",
        coalesce("ending", lit("loop")).alias("ending"),
        "last_appointment_id",
        (col("hops") + col("last_hop")).alias("hops"),
        "last_status",
    )
    return terminal_links.unionByName(resolved_chains)


def find_case_groups(appointments: DataFrame) -> DataFrame:
    """Group the slots connected by reschedule links in either direction or by double submits.

    Each duplicate is linked only to its original, which connects them all with one edge each.
    """
    linked_id = explode(array("rescheduled_to_id", "rescheduled_from_id"))
    links = appointments.select(col("appointment_id").alias("a"), linked_id.alias("b"))
    duplicates = find_duplicates(appointments).select(
        "appointment_id", "kept_appointment_id"
    )
    existing_ids = appointments.select(col("appointment_id").alias("b"))
    valid_links = lookup(links.dropna(), existing_ids, ["b"], "semi", spread_by=["a"])
    edges = valid_links.union(duplicates)
    members = materialize(
        find_connected_components(edges)
        .withColumnRenamed("node", "appointment_id")
        .join(appointments.select("appointment_id", "patient_id"), "appointment_id")
    )
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        count_distinct("patient_id").alias("group_patients"),
    )
    return lookup(members.drop("patient_id"), group_stats, ["group_id"], "inner")
