"""Approximate aggregations of classified slots using mergeable sketches.

Each task reduces its rows to one fixed-size sketch per group, so shuffle volume does not grow
with group size, even when the data is heavily skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from slotledger.functions.rates import total
from slotledger.functions.times import whole_seconds_between
from slotledger.operators.frames import with_subtotals
from slotledger.operators.joins import lookup
from slotledger.reports.bridges import CLINIC_MONTH_LEVELS

# A patient id with more than this share of a clinic's no-shows is unlikely to be a single person.
HEAVY_HITTER_SHARE = 0.005

# 2^14 registers give a standard error of 0.8%, so the 5% bound is about six standard errors.
_LOG2_REGISTERS = 14

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Merged sketches can exceed their nominal rank error, so target half the documented bound.
_QUANTILE_ACCURACY = 2_000


def estimate_patient_reach(slots: DataFrame) -> DataFrame:
    """Estimate distinct booked and no-show patients per clinic and month, to within 5%.

    Subtotals merge the monthly HyperLogLog sketches, so the slots are scanned once for all levels.
    """
    patient_id = col("patient_id")
    ids_by_metric = {
        "patients": patient_id,
        "patients_with_miss": when(col("is_true_no_show"), patient_id),
    }
    monthly_sketches = slots.groupBy("clinic", "appointment_month").agg(
        count("*").alias("slots"),
        *[
            hll_sketch_agg(ids, _LOG2_REGISTERS).alias(name)
            for name, ids in ids_by_metric.items()
        ],
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in ids_by_metric
    ]
    return with_subtotals(
        monthly_sketches,
        CLINIC_MONTH_LEVELS,
        [total("slots").alias("slots"), *estimates],
    )


def estimate_delay_quantiles(slots: DataFrame, billing: DataFrame) -> DataFrame:
    """Estimate per-clinic quantiles of booking lead time and posting lag, in seconds.

    Rank error is within 0.1%. Billing lines with no matching slot are grouped under a null clinic.
    """
    lead_times = slots.select(
        "clinic", *_build_delay_columns("booking_lead", "booked_at", "scheduled_for")
    )
    billing_lines = billing.select(
        "appointment_id",
        *_build_delay_columns("posting_lag", "service_at", "posted_at"),
    )
    clinic_lookup = slots.select("appointment_id", "clinic")
    posting_lags = lookup(
        billing_lines,
        clinic_lookup,
        ["appointment_id"],
        spread_by=[spark_partition_id()],
    )
    quantiles = percentile_approx(
        "seconds", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        lead_times.unionByName(posting_lags.drop("appointment_id"))
        .filter(col("seconds").isNotNull())
        .groupBy("measure", "clinic")
        .agg(
            count("*").alias("n"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def find_heavy_hitters(
    slots: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find patient ids that account for more than ``min_share`` of a clinic's no-shows.

    The result includes every id above the threshold and none below half of it. The frequent-items
    sketch's error is less than 3.5 / (items tracked) of the total, which here is under a quarter
    of ``min_share``.
    """
    k = round(2 / min_share)
    max_items_tracked = round(15 / min_share)
    top_k = call_function(
        "approx_top_k", col("patient_id"), lit(k), lit(max_items_tracked)
    )
    return (
        slots.filter(col("is_true_no_show") & col("patient_id").isNotNull())
        .groupBy("clinic")
        .agg(count("*").alias("clinic_misses"), top_k.alias("commonest"))
        .withColumn("record", explode("commonest"))
        .filter(col("record.count") >= 0.75 * min_share * col("clinic_misses"))
        .select(
            "clinic",
            col("record.item").alias("patient_id"),
            "clinic_misses",
            col("record.count").alias("estimated_misses"),
        )
    )


def _build_delay_columns(
    measure: str, start_col: str, end_col: str
) -> tuple[Column, Column]:
    seconds = whole_seconds_between(col(start_col), col(end_col))
    return lit(measure).alias("measure"), seconds.alias("seconds")
