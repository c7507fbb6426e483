"""Patient no-show rates, risk tiers and reminder call lists.

Slots are pre-aggregated by patient and period before any window or join, so the placeholder
patient does not cause skew.
"""

from __future__ import annotations

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, desc, lead, row_number, when

from slotledger.functions.rates import (
    MEDIUM_RISK_THRESHOLD,
    ratio,
    risk_tier,
    share_within,
    total,
    visit_counts,
)
from slotledger.functions.statuses import (
    count_status,
    has_patient_and_time,
    is_upcoming,
)
from slotledger.functions.times import in_period, quarter_start
from slotledger.operators.frames import with_subtotals
from slotledger.operators.joins import lookup

CALLS_PER_CLINIC = 10

_DEMOGRAPHICS = ("age_band", "sex", "insurance_plan")


def rates_by_demographics(slots: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute the no-show rate for every grouping set of age band, sex and insurance plan.

    Each patient is in exactly one group at the finest grain, so distinct counts are additive.
    """
    group_counts = (
        slots.filter("is_intended_visit")
        .groupBy("patient_id")
        .agg(*visit_counts())
        .join(patients, "patient_id", "left")
        .groupBy(*_DEMOGRAPHICS)
        .agg(
            count("patient_id").alias("patients"),
            F.sum("intended_visits").alias("intended_visits"),
            F.sum("misses").alias("misses"),
        )
    )
    grouping_sets = {
        ",".join(subset) or "all": subset
        for size in range(len(_DEMOGRAPHICS), -1, -1)
        for subset in combinations(_DEMOGRAPHICS, size)
    }
    sums = [
        total(name).alias(name) for name in ("patients", "intended_visits", "misses")
    ]
    return with_subtotals(
        group_counts, grouping_sets, sums, label="grouped_by"
    ).withColumn("no_show_rate", ratio("misses", "intended_visits"))


def monthly_engagement(slots: DataFrame) -> DataFrame:
    """Compute counts, rates and risk tier to date per patient and month from resolved ``slots``."""
    monthly_counts = (
        slots.filter(has_patient_and_time())
        .groupBy("patient_id", "appointment_month")
        .agg(
            count("*").alias("slots"),
            *visit_counts(),
            count_status("attended").alias("attended"),
            count_status("rescheduled").alias("rescheduled"),
            count_status("cancelled_patient", "cancelled_clinic").alias("cancelled"),
        )
    )
    running_window = Window.partitionBy("patient_id").orderBy("appointment_month")
    return monthly_counts.withColumns(
        {
            "no_show_rate": ratio("misses", "intended_visits"),
            "attended_rate": ratio("attended", "intended_visits"),
            "reschedule_rate": ratio("rescheduled", "slots"),
            "cancellation_rate": ratio("cancelled", "slots"),
            "risk_to_date": risk_tier(
                F.sum("misses").over(running_window),
                F.sum("intended_visits").over(running_window),
            ),
        }
    )


def tier_transitions(slots: DataFrame) -> DataFrame:
    """Count patients by quarterly tier transition; ``absent`` means no slots the next quarter."""
    quarterly_tiers = (
        slots.filter(has_patient_and_time())
        .groupBy("patient_id", quarter_start("scheduled_for").alias("quarter_start"))
        .agg(*visit_counts())
        .withColumn("from_tier", risk_tier("misses", "intended_visits"))
    )
    patient_window = Window.partitionBy("patient_id").orderBy("quarter_start")
    has_next_quarter = lead("quarter_start").over(patient_window) == add_months(
        "quarter_start", 3
    )
    to_tier = when(has_next_quarter, lead("from_tier").over(patient_window)).otherwise(
        "absent"
    )
    return (
        quarterly_tiers.withColumn("to_tier", to_tier)
        .groupBy("quarter_start", "from_tier", "to_tier")
        .agg(count("*").alias("patients"))
        .withColumn("share", share_within("patients", "quarter_start", "from_tier"))
    )


def reminder_calls(
    slots: DataFrame, today: date, max_calls: int = CALLS_PER_CLINIC
) -> DataFrame:
    """Return each clinic's top upcoming slots, ranked by the patient's prior no-show rate.

    Spark pushes the row-number limit down to each task before the shuffle, so a clinic's window
    partition receives only the top rows from each task.
    """
    prior_no_show_rate = ratio("prior_misses", "prior_intended")
    at_risk_patients = (
        slots.filter(in_period("scheduled_for", None, today))
        .groupBy("patient_id")
        .agg(*visit_counts())
        .toDF("patient_id", "prior_intended", "prior_misses")
        .filter(prior_no_show_rate >= MEDIUM_RISK_THRESHOLD)
    )
    priority_window = Window.partitionBy("clinic").orderBy(
        prior_no_show_rate.desc(),
        desc("prior_misses"),
        "scheduled_for",
        "appointment_id",
    )
    return (
        lookup(
            slots.filter(is_upcoming(today)), at_risk_patients, ["patient_id"], "inner"
        )
        .select(
            "appointment_id",
            "patient_id",
            "clinic",
            "scheduled_for",
            "prior_intended",
            "prior_misses",
            risk_tier("prior_misses", "prior_intended").alias("risk"),
            row_number().over(priority_window).alias("call_order"),
        )
        .filter(col("call_order") <= max_calls)
    )
