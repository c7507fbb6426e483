"""Suggest statuses for ambiguous slots from review decisions on similar slots.

Similarity levels range from all slots to those with the same evidence and raw status. Each level
votes with its decisions, weighted by specificity and discounted for small samples. An unseen raw
status therefore backs off to the evidence, and unseen evidence to the most common outcome.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from slotledger.functions.statuses import (
    SETTLED_STATUSES,
    classify_cancellation,
    normalize_text,
)
from slotledger.operators.joins import lookup
from slotledger.review.decisions import winning_decisions

# Weight of each similarity level relative to the previous one.
_SIMILARITY_WEIGHT = 3

# A similarity group with this many cases gets half its full voting weight.
_SMOOTHING_CASES = 3

# Decimal sums are order-independent, which keeps tie-breaking deterministic.
_VOTE_TYPE = "decimal(14,10)"

_GROUP_COLUMNS = ("degree", "traits")


def build_labelled_cases(flagged: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return each flagged slot's ``groups``, with its winning decision's status as ``label``."""
    label = col("decision.confirmed_status").alias("label")
    labels = winning_decisions(decisions).select("appointment_id", label)
    cases = flagged.select(
        "appointment_id", "scheduled_for", _build_similarity_groups().alias("groups")
    )
    return cases.join(labels, "appointment_id", "left")


def fit_vote_model(labelled: DataFrame) -> DataFrame:
    """Compute each similarity group's number of ``cases`` and weighted vote for each status."""
    case_count = count("*")
    case_weight = F.pow(lit(_SIMILARITY_WEIGHT), "degree") / (
        case_count + _SMOOTHING_CASES
    )
    votes = [
        (count_if(col("label") == status) * case_weight).cast(_VOTE_TYPE).alias(status)
        for status in SETTLED_STATUSES
    ]
    return (
        labelled.filter(col("label").isNotNull())
        .select("label", posexplode("groups").alias(*_GROUP_COLUMNS))
        .groupBy(*_GROUP_COLUMNS)
        .agg(case_count.alias("cases"), *votes)
    )


def suggest_statuses(labelled: DataFrame, votes: DataFrame) -> DataFrame:
    """Return each slot's top-voted status and its vote share, or nulls if there are no votes.

    The label is passed through for evaluation and is not used in the prediction.
    """
    exploded = labelled.select(
        "appointment_id", "label", posexplode("groups").alias(*_GROUP_COLUMNS)
    )
    vote_sums = (
        lookup(exploded, votes, _GROUP_COLUMNS)
        .groupBy("appointment_id", "label")
        .agg(*[F.sum(status).alias(status) for status in SETTLED_STATUSES])
    )
    winner = greatest(
        *[
            struct(col(status).alias("votes"), lit(status).alias("status"))
            for status in SETTLED_STATUSES
        ]
    )
    total_votes = sum(map(col, SETTLED_STATUSES))
    return vote_sums.select(
        "appointment_id",
        "label",
        when(total_votes.isNotNull(), winner["status"]).alias("suggested_status"),
        (winner["votes"].cast("double") / total_votes.cast("double")).alias(
            "confidence"
        ),
    )


def _build_similarity_groups() -> Column:
    """Build an array of a flagged slot's group keys, one per similarity level."""
    has_reason = col("cancel_reason").isNotNull()
    has_reschedule_signal = col("has_rescheduled_status") | col(
        "has_rescheduled_to_link"
    )
    features_by_level = [
        [lit("any")],
        [
            when(col("checked_in_at").isNotNull(), "checked_in"),
            when(has_reschedule_signal, "sign_of_move"),
            when(has_reason, "reason_given"),
        ],
        [
            col("billing_hint"),
            when(has_reason, classify_cancellation(normalize_text("cancel_reason"))),
        ],
        [col("raw_status")],
    ]
    return array(
        *[concat_ws("/", *features) for features in accumulate(features_by_level)]
    )
