"""Validate billing lines for duplicates, internal consistency and matching appointments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, lit, spark_partition_id, struct

from slotledger.functions.statuses import is_true
from slotledger.operators.frames import materialize
from slotledger.operators.joins import lookup

ERROR_FLAGS = (
    "is_repeated",
    "id_conflict",
    "no_slot",
    "wrong_patient",
    "bad_amounts",
    "bad_dates",
)


def validate_billing_lines(billing: DataFrame, appointments: DataFrame) -> DataFrame:
    """Return each distinct raw line with its ``copies`` count and a non-null flag per error type.

    Negative amounts are reversals and are considered valid.
    """
    columns = billing.columns
    slots = appointments.select("appointment_id", struct("patient_id").alias("slot"))
    lines = lookup(
        _deduplicate_lines(billing),
        slots,
        ["appointment_id"],
        spread_by=columns,
        keys_from=billing,
    )
    allocated_amount = col("insurance_covered") + col("patient_responsibility")
    return lines.withColumns(
        {
            "is_repeated": col("copies") > 1,
            "id_conflict": col("variants") > 1,
            "no_slot": col("slot").isNull(),
            "wrong_patient": is_true(col("slot.patient_id") != col("patient_id")),
            "bad_amounts": ~is_true(allocated_amount == col("billed_amount")),
            "bad_dates": ~is_true(col("service_at") <= col("posted_at")),
        }
    ).select(*columns, "copies", *ERROR_FLAGS)


def has_validation_error() -> Column:
    return greatest(*ERROR_FLAGS)


def _deduplicate_lines(billing: DataFrame) -> DataFrame:
    """Deduplicate lines, counting ``copies`` per line and distinct ``variants`` per billing_id.

    IDs are counted first, so only the few lines with a duplicate ID need a full-row comparison.
    """
    key, columns = ["billing_id"], billing.columns
    duplicate_ids = materialize(
        billing.groupBy(key).count().filter(col("count") > 1).select(key)
    )
    # Identical rows can differ only by partition, so the partition ID is enough for salting.
    unique_id_rows, duplicate_id_rows = (
        lookup(billing, duplicate_ids, key, how, spread_by=[spark_partition_id()])
        for how in ("anti", "semi")
    )
    lines = materialize(
        duplicate_id_rows.groupBy(columns).agg(count("*").alias("copies"))
    )
    variant_counts = lines.groupBy(key).agg(count("*").alias("variants"))
    return lookup(lines, variant_counts, key, spread_by=columns).unionByName(
        unique_id_rows.withColumns({"copies": lit(1), "variants": lit(1)})
    )
