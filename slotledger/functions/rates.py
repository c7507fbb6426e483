"""Rates and risk tiers computed from counts."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count_if,
    nullifzero,
    try_divide,
    when,
    zeroifnull,
)

# Minimum no-show rate over intended visits for each risk tier.
HIGH_RISK_THRESHOLD = 0.30
MEDIUM_RISK_THRESHOLD = 0.15


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or null if the denominator is zero."""
    return try_divide(numerator, denominator)


def share_within(count_col: str, *group_cols: str) -> Column:
    """Return a count as a fraction of its group's total. Intended for pre-aggregated rows."""
    return ratio(count_col, F.sum(count_col).over(Window.partitionBy(*group_cols)))


def basis_points(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio in basis points, rounded half up, or null if the denominator is zero.

    Integer arithmetic keeps ties exact: 23 of 160 is 14.375%, which a double would represent as
    14.374999... and round to 14.37.
    """
    numerator, denominator = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return call_function(
        "div", numerator * 20_000 + denominator, nullifzero(denominator) * 2
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the exact percentage rounded half up to two decimal places."""
    return basis_points(numerator, denominator) / 100


def risk_tier(no_shows: Column | str, intended_visits: Column | str) -> Column:
    """Return the outreach risk tier; zero no-shows or zero intended visits map to no_history."""
    no_show_rate = ratio(no_shows, intended_visits)
    return (
        when(no_show_rate >= HIGH_RISK_THRESHOLD, "high_risk")
        .when(no_show_rate >= MEDIUM_RISK_THRESHOLD, "medium_risk")
        .when(no_show_rate > 0, "low_risk")
        .otherwise("no_history")
    )


def total(col: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return zeroifnull(F.sum(col))


def visit_counts() -> list[Column]:
    """Return the true no-show rate's denominator and numerator aggregates for classified slots."""
    return [
        count_if("is_intended_visit").alias("intended_visits"),
        count_if("is_true_no_show").alias("misses"),
    ]
