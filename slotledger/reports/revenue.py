"""Revenue reports that reconcile billing with the appointment schedule."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    lower,
    month,
    to_date,
    trunc,
    when,
    year,
    zeroifnull,
)

from slotledger.functions.billing import billing_hint, to_money_total
from slotledger.functions.rates import ratio, share_within, total
from slotledger.functions.statuses import (
    normalize_text,
    is_attended_or_no_show,
    has_raw_status,
)
from slotledger.functions.times import in_period
from slotledger.models.signals import with_signals
from slotledger.quality.double_submits import BOOKING_KEY

# Claims post weeks after the visit, so visits within this period are not reported as unbilled.
POSTING_GRACE_DAYS = 60


def compare_status_with_billing(slots: DataFrame, signals: DataFrame) -> DataFrame:
    """Aggregate resolved ``slots`` by final status and the hint inferred from billing alone."""
    return (
        with_signals(slots, signals)
        .groupBy("final_status", billing_hint().alias("billing_hint"))
        .agg(
            count("*").alias("slots"),
            to_money_total(F.sum("total_billed")).alias("total_billed"),
            count_if("has_cross_month_posting").alias("cross_month_slots"),
        )
        .select(
            "final_status",
            "billing_hint",
            "slots",
            share_within("slots", "final_status").alias("share"),
            "total_billed",
            "cross_month_slots",
        )
    )


def unjustified_fees(slots: DataFrame, raw_billing: DataFrame) -> DataFrame:
    """Find unreversed no-show fees on slots that are not clear no-shows; lines are deduplicated."""
    fee_lines = raw_billing.filter(lower("line_type") == "no_show_fee").distinct()
    unreversed_fees = (
        fee_lines.groupBy("appointment_id")
        .agg(count("*").alias("fee_lines"), F.sum("billed_amount").alias("net_fee"))
        .filter(col("net_fee") > 0)
    )
    finding = (
        when(has_raw_status("attended"), "attended")
        .when(col("has_rescheduled_status") | col("has_rescheduled_to_link"), "moved")
        .when(
            has_raw_status("cancelled") | col("cancel_reason").isNotNull(), "cancelled"
        )
        .when(~col("is_true_no_show"), "unclear")
    )
    return (
        slots.select(
            "appointment_id", "patient_id", "location", finding.alias("finding")
        )
        .filter(col("finding").isNotNull())
        .join(unreversed_fees, "appointment_id")
    )


def visits_without_charge(
    slots: DataFrame,
    raw_billing: DataFrame,
    today: date,
    grace_days: int = POSTING_GRACE_DAYS,
) -> DataFrame:
    """Find attended bookings older than ``grace_days`` with no positive net office-visit charge.

    Duplicate submissions of a booking are one visit: a charge on any of them counts, and the visit
    is listed once, under its lowest attended ID. Billing lines are deduplicated, and line types
    are normalized so that whitespace-padded values match.
    """
    charges = (
        raw_billing.filter(normalize_text("line_type") == "office_visit")
        .distinct()
        .groupBy("appointment_id")
        .agg(total("billed_amount").alias("net_charge"))
    )
    slots_past_grace = slots.filter(
        in_period("scheduled_for", None, today - timedelta(days=grace_days))
    )
    # Slots with a null patient ID cannot be identified as duplicates, so each gets its own group.
    null_patient_key = when(col("patient_id").isNull(), col("appointment_id"))
    finding = when(col("net_charge").isNull(), "never_billed").otherwise(
        "nothing_standing"
    )
    return (
        slots_past_grace.join(charges, "appointment_id", "left")
        .groupBy(*BOOKING_KEY, null_patient_key)
        .agg(
            F.min(when(has_raw_status("attended"), col("appointment_id"))).alias(
                "appointment_id"
            ),
            F.sum("net_charge").alias("net_charge"),
        )
        .filter(col("appointment_id").isNotNull() & (zeroifnull("net_charge") <= 0))
        .select(
            "appointment_id",
            "patient_id",
            "doctor_id",
            normalize_text("location").alias("clinic"),
            "scheduled_for",
            datediff(lit(today), to_date("scheduled_for")).alias("age_days"),
            finding.alias("finding"),
        )
    )


def posting_lag(billing: DataFrame) -> DataFrame:
    """Compute cumulative billed amounts and line shares by service month and posting lag."""
    service_month = trunc(to_date("service_at"), "month")
    months_late = _month_number("posted_at") - _month_number("service_at")
    lag_totals = (
        billing.filter(col("service_at").isNotNull() & col("posted_at").isNotNull())
        .groupBy(service_month.alias("service_month"), months_late.alias("months_late"))
        .agg(
            count("*").alias("lines"),
            to_money_total(F.sum("billed_amount")).alias("billed"),
        )
    )
    month_window = Window.partitionBy("service_month")
    running_window = month_window.orderBy("months_late")
    return lag_totals.withColumns(
        {
            "cumulative_billed": to_money_total(F.sum("billed").over(running_window)),
            "cumulative_line_share": ratio(
                F.sum("lines").over(running_window), F.sum("lines").over(month_window)
            ),
        }
    )


def estimate_no_show_cost(slots: DataFrame, billing: DataFrame) -> DataFrame:
    """Estimate revenue lost to no-shows and sum their fees, by clinic and month.

    Each no-show is priced at the average charge for attended visits of its type. Prices and
    no-show counts come from the same aggregate by clinic, month and type, so slots and the staged
    ``billing`` lines are joined only once.
    """
    amount = col("billed_amount")
    is_no_show = col("is_true_no_show")
    charges = (
        billing.filter(col("is_office_visit") | col("is_no_show_fee"))
        .groupBy("appointment_id")
        .agg(
            F.sum(when(col("is_office_visit"), amount)).alias("visit_charge"),
            F.sum(when(col("is_no_show_fee"), amount)).alias("fee"),
        )
    )
    attended_charge = when(~is_no_show, col("visit_charge"))
    group_totals = (
        slots.filter(is_attended_or_no_show())
        .join(charges, "appointment_id", "left")
        .groupBy("clinic", "appointment_month", "appointment_type")
        .agg(
            count_if(is_no_show).alias("misses"),
            F.sum(when(is_no_show, col("fee"))).alias("fees"),
            F.sum(attended_charge).alias("earned"),
            count(attended_charge).alias("charged_visits"),
        )
    )
    type_window = Window.partitionBy("appointment_type")
    avg_charge = ratio(
        F.sum("earned").over(type_window).cast("double"),
        F.sum("charged_visits").over(type_window),
    )
    return (
        group_totals.withColumn("price", avg_charge)
        .filter(col("misses") > 0)
        .groupBy("clinic", "appointment_month")
        .agg(
            F.sum("misses").alias("misses"),
            total(when(col("price").isNull(), col("misses"))).alias("unpriced_misses"),
            total(col("misses") * col("price")).alias("lost_revenue"),
            to_money_total(F.sum("fees")).alias("fees_billed"),
        )
    )


def _month_number(time_col: str) -> Column:
    return year(time_col) * 12 + month(time_col)
