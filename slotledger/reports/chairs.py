"""Chair utilization by provider session. Slots have no session ID, so they are matched by time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    log2,
    sequence,
    to_date,
    unix_date,
    zeroifnull,
)

from slotledger.functions.rates import ratio
from slotledger.functions.statuses import (
    normalize_text,
    is_attended_or_no_show,
    has_raw_status,
)
from slotledger.functions.times import in_period, month_start
from slotledger.operators.joins import lookup

# Sessions are binned by day for the range join. Long sessions use bins of 32, 1,024, ... days.
_SCALE_BITS = 5


def chair_utilization(
    sessions: DataFrame, slots: DataFrame, doctors: DataFrame, today: date
) -> DataFrame:
    """Aggregate chair usage by clinic, specialty and month for sessions before ``today``.

    Attended slots fill a session's chairs first, and any excess counts as overflow. No-shows are
    then counted up to the remaining capacity. Sessions without a provider, a duration or a chair
    count are excluded, as are classified ``slots`` that match no session.
    """
    valid_sessions = sessions.filter(
        in_period("starts_at", None, today)
        & col("doctor_id").isNotNull()
        & (col("ends_at") > col("starts_at"))
        & (col("chairs") >= 0)
    )
    session_usage = valid_sessions.join(
        visits_by_session(valid_sessions, slots), "session_id", "left"
    )
    specialties = doctors.select("doctor_id", "specialty")

    chairs = col("chairs")
    attended = zeroifnull("attended")
    filled = least(attended, chairs)
    missed = least(zeroifnull("misses"), chairs - filled)
    return (
        lookup(
            session_usage,
            specialties,
            ["doctor_id"],
            spread_by=["session_id"],
            keys_from=valid_sessions,
        )
        .groupBy(
            normalize_text("location").alias("clinic"),
            "specialty",
            month_start("starts_at").alias("session_month"),
        )
        .agg(
            count("*").alias("sessions"),
            count_if(attended == 0).alias("idle_sessions"),
            F.sum(chairs).alias("chairs"),
            F.sum(filled).alias("filled_chairs"),
            F.sum(missed).alias("missed_chairs"),
            F.sum(chairs - filled - missed).alias("other_empty_chairs"),
            F.sum(attended - filled).alias("overflow_visits"),
        )
        .withColumn("fill_rate", ratio("filled_chairs", "chairs"))
    )


def visits_by_session(sessions: DataFrame, slots: DataFrame) -> DataFrame:
    """Count attended slots and no-shows per session, resolving overlaps to the lowest session ID.

    The range join runs as an equi-join on provider and date bin. Both sides are pre-aggregated to
    distinct timestamps, so even the busiest provider has few rows per day.
    """
    first_day = _epoch_day("starts_at")
    last_day = _epoch_day("ends_at")
    scale = (log2(last_day - first_day + 1) / _SCALE_BITS).cast("int") * _SCALE_BITS
    scales = [row[0] for row in sessions.select(scale).distinct().collect()]

    def to_bin(day: Column) -> Column:
        return call_function("shiftright", day, col("scale"))

    session_bins = (
        sessions.groupBy("doctor_id", "starts_at", "ends_at")
        .agg(F.min("session_id").alias("session_id"))
        .withColumn("scale", scale)
        .withColumn("block", explode(sequence(to_bin(first_day), to_bin(last_day))))
    )
    slot_counts = (
        slots.filter(is_attended_or_no_show())
        .groupBy("doctor_id", "scheduled_for")
        .agg(
            count_if(has_raw_status("attended")).alias("attended"),
            count_if("is_true_no_show").alias("misses"),
        )
    )
    slot_time = col("scheduled_for")
    return (
        slot_counts.withColumn("scale", explode(lit(scales).cast("array<int>")))
        .withColumn("block", to_bin(_epoch_day("scheduled_for")))
        .join(session_bins, ["doctor_id", "scale", "block"])
        .filter((col("starts_at") <= slot_time) & (slot_time < col("ends_at")))
        .groupBy(slot_counts.columns)
        .agg(F.min("session_id").alias("session_id"))
        .groupBy("session_id")
        .agg(F.sum("attended").alias("attended"), F.sum("misses").alias("misses"))
    )


def _epoch_day(time_col: str) -> Column:
    return unix_date(to_date(time_col))
