"""Billing signals aggregated per slot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, to_date, zeroifnull

from slotledger.functions.billing import MONEY_TOTAL_TYPE, to_money_total
from slotledger.functions.statuses import is_true
from slotledger.operators.blocks import (
    BLOCK_COLUMN,
    Attach,
    IdBlockPartitioner,
    attach_by_slot,
)
from slotledger.operators.joins import is_small
from slotledger.operators.skew import build_hot_key_predicate

# Maps each signal to the staged billing column that it is aggregated from.
ATTENDANCE_FLAGS = {
    "has_office_visit_charge": "is_office_visit",
    "has_no_show_fee": "is_no_show_fee",
    "has_late_cancel_fee": "is_late_cancel_fee",
}
_POSTING_FLAGS = {"has_cross_month_posting": "is_cross_month_posting"}
_TOTALS = {
    "total_billed": "billed_amount",
    "total_insurance_covered": "insurance_covered",
    "total_patient_responsibility": "patient_responsibility",
}


def aggregate_billing_signals(
    billing: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """One row of signals per appointment_id in the staged lines; null ids form one row."""
    return billing.groupBy(*within, "appointment_id").agg(
        *[bool_or(flag).alias(name) for name, flag in ATTENDANCE_FLAGS.items()],
        *[
            F.sum(amount).cast(MONEY_TOTAL_TYPE).alias(name)
            for name, amount in _TOTALS.items()
        ],
        *[bool_or(flag).alias(name) for name, flag in _POSTING_FLAGS.items()],
        count("*").alias("billing_line_count"),
    )


def aggregate_signals_by_block(
    billing: DataFrame, partitioner: IdBlockPartitioner
) -> DataFrame:
    """Aggregate signals for non-null appointment ids, co-partitioned with their slots.

    This takes one shuffle, or two if a hot key has too many lines for a single task.
    """
    lines = billing.filter(col("appointment_id").isNotNull())
    ids = lines.select("appointment_id")
    if is_small(ids) or build_hot_key_predicate(ids, ids.columns) is None:
        return aggregate_billing_signals(partitioner.deal(lines), within=[BLOCK_COLUMN])
    return partitioner.deal(aggregate_billing_signals(lines))


def count_lines_per_day(billing: DataFrame) -> DataFrame:
    """Count lines per posting date. Stored with the signals to detect dates with new lines."""
    return billing.groupBy(to_date("posted_at").alias("posted_on")).count()


def with_signals(
    slots: DataFrame, signals: DataFrame, join_fn: Attach = attach_by_slot
) -> DataFrame:
    """Left join the billing signals, defaulting to false and 0 for slots without billing."""
    return join_fn(slots, signals).withColumns(
        {
            **{
                name: is_true(col(name))
                for name in (*ATTENDANCE_FLAGS, *_POSTING_FLAGS)
            },
            **{name: to_money_total(name) for name in _TOTALS},
            "billing_line_count": zeroifnull("billing_line_count"),
        }
    )
