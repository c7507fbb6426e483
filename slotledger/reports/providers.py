"""Provider reports, built from classified slots and the staged provider roster."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when, zeroifnull

from slotledger.functions.rates import ratio, visit_counts
from slotledger.functions.statuses import normalize_text, has_raw_status, is_upcoming
from slotledger.operators.frames import materialize
from slotledger.operators.joins import lookup
from slotledger.operators.running import sum_before, with_running

# With fewer intended visits than this, a provider's rate is too noisy to be ranked.
MIN_VISITS_TO_RANK = 30


def build_scorecard(
    slots: DataFrame, doctors: DataFrame, min_visits: int = MIN_VISITS_TO_RANK
) -> DataFrame:
    """Compare each provider's no-shows with those expected for their clinic and visit type mix."""
    stratum_keys = ["clinic", "visit_type"]
    provider_stratum_counts = (
        slots.filter("is_intended_visit")
        .groupBy(
            "doctor_id",
            "clinic",
            normalize_text("appointment_type").alias("visit_type"),
        )
        .agg(*visit_counts())
    )
    stratum_rate = ratio(F.sum("misses"), F.sum("intended_visits"))
    strata = provider_stratum_counts.groupBy(stratum_keys).agg(
        stratum_rate.alias("stratum_rate")
    )
    provider_totals = (
        lookup(
            provider_stratum_counts,
            strata,
            stratum_keys,
            spread_by=["doctor_id"],
            null_safe=True,
            likely_small=True,
        )
        .groupBy("doctor_id")
        .agg(
            F.sum("intended_visits").alias("intended_visits"),
            F.sum("misses").alias("misses"),
            F.sum(col("intended_visits") * col("stratum_rate")).alias(
                "expected_misses"
            ),
        )
    )
    providers = doctors.join(provider_totals, "doctor_id", "left").select(
        "doctor_id",
        "specialty",
        zeroifnull("intended_visits").alias("intended_visits"),
        zeroifnull("misses").alias("misses"),
        ratio("misses", "intended_visits").alias("no_show_rate"),
        zeroifnull("expected_misses").alias("expected_misses"),
        ratio("misses", "expected_misses").alias("miss_ratio"),
    )
    return _with_specialty_rank(materialize(providers), min_visits)


def inactive_history(slots: DataFrame, doctors: DataFrame, today: date) -> DataFrame:
    """Summarize each inactive provider's history and the upcoming slots that need reassignment."""
    is_attended = has_raw_status("attended")
    count_exprs = {
        "slots": count("*"),
        "attended_slots": count_if(is_attended),
        "patients": count_distinct(when(is_attended, col("patient_id"))),
        "open_slots": count_if(is_upcoming(today)),
    }
    inactive_doctors = doctors.filter("is_inactive_with_history")
    history = (
        lookup(
            slots,
            inactive_doctors.select("doctor_id"),
            ["doctor_id"],
            "semi",
            likely_small=True,
        )
        .groupBy("doctor_id")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.max(when(is_attended, col("scheduled_for"))).alias("last_attended_at"),
        )
    )
    return inactive_doctors.join(history, "doctor_id", "left").select(
        "doctor_id",
        "provider_name",
        "specialty",
        *[zeroifnull(name).alias(name) for name in count_exprs],
        "last_attended_at",
        col("slots").isNotNull().alias("has_history"),
    )


def _with_specialty_rank(providers: DataFrame, min_visits: int) -> DataFrame:
    """Rank providers within each specialty by descending no-show rate; ties share a rank.

    Uses a running sum to avoid sorting a whole specialty in one task.
    """
    is_eligible = col("intended_visits") >= min_visits
    rank_keys = ["specialty", "no_show_rate"]
    tie_counts = providers.filter(is_eligible).groupBy(rank_keys).count()
    rate_desc = [-col("no_show_rate")]
    rank_offsets = with_running(
        tie_counts, ["specialty"], rate_desc, ahead=sum_before("count")
    )
    with_offsets = lookup(
        providers, rank_offsets, rank_keys, spread_by=["doctor_id"], null_safe=True
    )
    rank = when(is_eligible, col("ahead") + 1).cast("int")
    return with_offsets.select(*providers.columns, rank.alias("specialty_rank"))
