"""No-show and refill rates by clinic. All functions take classified slots.

Windows run over daily or hourly aggregates per clinic, so partition size is bounded by the number
of days or hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hour,
    unix_date,
    when,
)

from slotledger.functions.rates import ratio, visit_counts
from slotledger.functions.statuses import has_raw_status, has_raw_no_show_status
from slotledger.functions.times import day_of_week
from slotledger.operators.joins import lookup

# Both are whole weeks, so the compared windows cover the same weekdays.
_WINDOW_DAYS = 28
_YEAR_DAYS = 364


def trailing_rates(slots: DataFrame) -> DataFrame:
    """Compute current and prior-year rolling 28-day no-show rates per clinic and day with slots."""
    daily_counts = (
        slots.filter(col("scheduled_for").isNotNull())
        .groupBy("clinic", "visit_date")
        .agg(*visit_counts())
    )
    date_window = Window.partitionBy("clinic").orderBy(unix_date("visit_date"))

    def rolling_sum(count_col: str, days_ago: int = 0) -> Column:
        return F.sum(count_col).over(
            date_window.rangeBetween(1 - _WINDOW_DAYS - days_ago, -days_ago)
        )

    return daily_counts.withColumns(
        {
            "intended_28d": rolling_sum("intended_visits"),
            "misses_28d": rolling_sum("misses"),
            "rate_28d": ratio(rolling_sum("misses"), rolling_sum("intended_visits")),
            "rate_28d_year_before": ratio(
                rolling_sum("misses", _YEAR_DAYS),
                rolling_sum("intended_visits", _YEAR_DAYS),
            ),
        }
    )


def rates_by_weekday_and_hour(slots: DataFrame) -> DataFrame:
    """Compute the no-show rate by clinic, weekday and hour, and its lift over the clinic's rate."""
    hourly_counts = (
        slots.filter(col("is_intended_visit") & col("scheduled_for").isNotNull())
        .groupBy(
            "clinic",
            day_of_week("scheduled_for").alias("day_of_week"),
            hour("scheduled_for").alias("hour_of_day"),
        )
        .agg(*visit_counts(), count_distinct("visit_date").alias("open_days"))
    )
    clinic_window = Window.partitionBy("clinic")
    rate = ratio("misses", "intended_visits")
    clinic_rate = ratio(
        F.sum("misses").over(clinic_window),
        F.sum("intended_visits").over(clinic_window),
    )
    return hourly_counts.withColumns(
        {
            "no_show_rate": rate,
            "misses_per_open_day": ratio("misses", "open_days"),
            "lift": ratio(rate, clinic_rate),
        }
    )


def refill_rates(slots: DataFrame) -> DataFrame:
    """Compute the share of vacated slots attended by another patient, by clinic and reason."""
    join_keys = ["doctor_id", "scheduled_for"]
    valid_slots = slots.filter(
        col("doctor_id").isNotNull() & col("scheduled_for").isNotNull()
    )
    vacated_by = (
        when(col("has_rescheduled_status") | col("has_rescheduled_to_link"), "moved")
        .when(has_raw_status("cancelled"), "cancelled")
        .when(has_raw_no_show_status(), "missed")
    )
    vacated_slots = valid_slots.withColumn("vacated_by", vacated_by).filter(
        col("vacated_by").isNotNull()
    )
    # If another patient attended, the min or max attendee ID differs from the original patient's.
    attendees = (
        valid_slots.filter(has_raw_status("attended"))
        .groupBy(join_keys)
        .agg(F.min("patient_id").alias("least"), F.max("patient_id").alias("greatest"))
    )
    patient_id = col("patient_id")
    is_refilled = (col("least") != patient_id) | (col("greatest") != patient_id)
    return (
        lookup(vacated_slots, attendees, join_keys)
        .groupBy("clinic", "vacated_by")
        .agg(count("*").alias("vacated"), count_if(is_refilled).alias("refilled"))
        .withColumn("refill_rate", ratio("refilled", "vacated"))
    )
