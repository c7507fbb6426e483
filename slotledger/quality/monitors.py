"""Monitor the two assumptions behind the no-show rate. Breaches warn but never fail a run."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from slotledger.functions.rates import ratio
from slotledger.functions.statuses import has_raw_status
from slotledger.links.integrity import classify_links
from slotledger.operators.frames import union_all
from slotledger.operators.joins import join_on
from slotledger.sources.warehouse import Snapshot, Transaction

BREACHES = "monitor_alerts"

MISSING_REASON = "cancel_reason_null"
LINK_MISMATCH = "link_mismatch"
MISSING_REASON_LIMIT = 0.20
LINK_MISMATCH_LIMIT = 0.10

# Below this sample size, a clinic's failure rate is not meaningful.
MIN_SAMPLE_SIZE = 10

_KEY = ("monitor", "clinic", "appointment_month")


def evaluate_monitors(slots: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """Return failure rate and status per monitor, clinic and month from classified ``slots``."""
    checks = {
        MISSING_REASON: (
            slots.filter(has_raw_status("cancelled")),
            col("cancel_reason").isNull(),
        ),
        LINK_MISMATCH: (classify_links(slots), col("link_state") != "sound"),
    }
    return union_all(
        _evaluate_monitor(name, *checks[name], threshold)
        for name, threshold in thresholds.items()
    )


def record_breaches(txn: Transaction, results: DataFrame) -> None:
    """Append an alert for each breach that has not already been recorded."""
    breaches = results.filter(col("status") == "warn").select(
        *_KEY, "failure_rate", "rate_limit"
    )
    existing_keys = txn.read(BREACHES, or_empty=breaches.schema).select(*_KEY)
    txn.append(BREACHES, join_on(breaches, existing_keys, _KEY, "anti", null_safe=True))


def with_stored_alerts(snapshot: Snapshot, results: DataFrame) -> DataFrame:
    alerts = (
        snapshot.read(BREACHES).groupBy(*_KEY).agg(count("*").alias("stored_alerts"))
    )
    return join_on(results, alerts, _KEY, "left", null_safe=True).fillna(
        {"stored_alerts": 0}
    )


def _evaluate_monitor(
    monitor: str, df: DataFrame, is_failure: Column, threshold: float
) -> DataFrame:
    # Compare using integer arithmetic so that a rate exactly at the threshold passes.
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    status = (
        when(col("checked") < MIN_SAMPLE_SIZE, "too_few")
        .when(col("failures") * denominator > col("checked") * numerator, "warn")
        .otherwise("pass")
    )
    return (
        df.withColumn("monitor", lit(monitor))
        .groupBy(*_KEY)
        .agg(count("*").alias("checked"), count_if(is_failure).alias("failures"))
        .withColumns(
            {
                "failure_rate": ratio("failures", "checked"),
                "rate_limit": lit(float(threshold)),
                "status": status,
            }
        )
    )
