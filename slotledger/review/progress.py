"""Progress reports for the review queue.

``flagged`` holds the ambiguous slots before decisions are applied; ``decisions`` is the raw feed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    to_date,
    when,
    zeroifnull,
)

from slotledger.functions.billing import NO_HINT
from slotledger.functions.rates import ratio
from slotledger.functions.statuses import CANCELLED_STATUSES, is_flagged, is_true
from slotledger.operators.frames import daily_balances, explode_mappings
from slotledger.operators.running import sum_before, with_running_in_blocks
from slotledger.review.decisions import is_valid, rate_flags, latest_decision

# Daily queue growth above this threshold suggests a data entry problem at a front desk.
QUEUE_GROWTH_LIMIT = 50

# Confirmed statuses that agree with each billing hint.
_STATUSES_BY_HINT = {
    "likely_attended": ("attended",),
    "likely_no_show": ("no_show",),
    "likely_late_cancel": CANCELLED_STATUSES,
}


def open_slots(flagged: DataFrame, decisions: DataFrame, today: date) -> DataFrame:
    """Return slots without a valid decision, ranked oldest first within each location."""
    decision_stats = decisions.groupBy("appointment_id").agg(
        count("*").alias("entries"), bool_or(is_valid()).alias("is_decided")
    )
    pending = (
        flagged.join(decision_stats, "appointment_id", "left")
        .filter(~is_true(col("is_decided")))
        .select(
            "appointment_id",
            "location",
            "scheduled_for",
            "dq_reason",
            "billing_hint",
            zeroifnull("entries").alias("unusable_entries"),
            datediff(lit(today), to_date("scheduled_for")).alias("age_days"),
        )
    )
    oldest_first = [col("scheduled_for").isNull(), "scheduled_for", "appointment_id"]
    ranked = with_running_in_blocks(
        pending, ["location"], oldest_first, ahead=sum_before(lit(1))
    )
    return ranked.select(*pending.columns, (col("ahead") + 1).alias("queue_position"))


def queue_by_day(
    flagged: DataFrame, decisions: DataFrame, growth_limit: int = QUEUE_GROWTH_LIMIT
) -> DataFrame:
    """Return queue inflow, outflow and size for each day with queue activity.

    A slot enters on its scheduled date and exits when its first valid decision is received,
    but never before its entry date.
    """
    first_decision_dates = (
        decisions.filter(is_valid())
        .groupBy("appointment_id")
        .agg(to_date(F.min("received_at")).alias("decided_on"))
    )
    entry_date = to_date("scheduled_for")
    decision_date = col("decided_on")
    exit_date = when(decision_date.isNotNull(), greatest(decision_date, entry_date))
    queue_events = (
        flagged.filter(col("scheduled_for").isNotNull())
        .join(first_decision_dates, "appointment_id", "left")
        .select(
            explode_mappings(
                [
                    {
                        "queue_date": entry_date,
                        "entered": 1,
                        "resolved": 0,
                        "growth": 1,
                    },
                    {
                        "queue_date": exit_date,
                        "entered": 0,
                        "resolved": 1,
                        "growth": -1,
                    },
                ]
            )
        )
        .filter(col("queue_date").isNotNull())
    )
    return daily_balances([queue_events], "queue_date").select(
        *queue_events.columns,
        col("growth_to_date").alias("queue_size"),
        (col("growth") > growth_limit).alias("alert"),
    )


def burn_down(slots: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the open slot count and true no-show rate as of each day a valid decision arrived.

    ``slots`` holds all slots with their final status. They are aggregated once as a baseline,
    and each day's decisions are then applied as deltas.
    """
    baseline = slots.agg(
        count_if(is_flagged()).alias("open"),
        count_if("is_intended_visit").alias("intended"),
        count_if("is_true_no_show").alias("misses"),
    )
    # Keep one row per slot and day, which bounds each window partition by the number of days.
    daily_decisions = (
        decisions.filter(is_valid())
        .groupBy("appointment_id", to_date("received_at").alias("received_date"))
        .agg(latest_decision())
        .join(slots.filter(is_flagged()), "appointment_id")
    )
    prior_days = (
        Window.partitionBy("appointment_id")
        .orderBy("received_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    old_flags = rate_flags(col("held.confirmed_status"))
    new_flags = rate_flags(greatest("held", "decision")["confirmed_status"])

    def flag_delta(flag: str) -> Column:
        return new_flags[flag].cast("int") - coalesce(old_flags[flag], flag).cast("int")

    deltas = daily_decisions.withColumn(
        "held", F.max("decision").over(prior_days)
    ).select(
        "received_date",
        when(col("held").isNull(), -1).alias("open"),
        flag_delta("is_intended_visit").alias("intended"),
        flag_delta("is_true_no_show").alias("misses"),
    )
    return daily_balances([deltas, baseline], "received_date").select(
        "received_date",
        col("open_to_date").alias("open_slots"),
        col("intended_to_date").alias("intended_visits"),
        col("misses_to_date").alias("true_no_show_count"),
        ratio("misses_to_date", "intended_to_date").alias("no_show_rate"),
    )


def agreement_with_hints(flagged: DataFrame, decisions: DataFrame) -> DataFrame:
    """Count latest decisions that match the hint or overrule another, per reviewer and hint."""
    is_contested = F.min("confirmed_status") != F.max("confirmed_status")
    latest_decisions = (
        decisions.filter(is_valid())
        .groupBy("appointment_id")
        .agg(latest_decision(), is_contested.alias("is_contested"))
        .select("appointment_id", "decision.*", "is_contested")
    )
    hint = col("billing_hint")
    status = col("confirmed_status")
    is_match = coalesce(
        *[
            when(hint == name, status.isin(*statuses))
            for name, statuses in _STATUSES_BY_HINT.items()
        ]
    )
    return (
        flagged.select("appointment_id", "billing_hint")
        .join(latest_decisions, "appointment_id")
        .groupBy("confirmed_by", "billing_hint")
        .agg(
            count("*").alias("slots"),
            count_if(is_match).alias("agreeing"),
            when(hint != NO_HINT, ratio(count_if(is_match), count("*"))).alias(
                "agreement"
            ),
            count_if("is_contested").alias("overruled"),
        )
    )
