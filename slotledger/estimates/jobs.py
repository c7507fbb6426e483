"""Entry points for the estimation jobs. ``source`` is the feed directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotledger.estimates import bootstrap, sketches
from slotledger.models.views import Views


def approx_patient_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct booked and no-show patients per clinic and month, including totals."""
    return sketches.estimate_patient_reach(Views(spark, source).slots)


def approx_delay_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate booking lead and claim posting lag quantiles, to schedule reminders and alerts."""
    views = Views(spark, source)
    return sketches.estimate_delay_quantiles(views.slots, views.feeds.billing)


def approx_frequent_no_show_patients(
    spark: SparkSession, source: str, share: float = sketches.HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find patient ids with an outsized share of a clinic's no-shows, usually shared placeholders."""
    return sketches.find_heavy_hitters(Views(spark, source).slots, share)


def no_show_rate_interval(
    spark: SparkSession, source: str, replicates: int = bootstrap.REPLICATES
) -> DataFrame:
    """Compute each clinic's no-show rate with a 95% confidence interval.

    The interval helps distinguish real differences from sampling noise.
    """
    return bootstrap.compute_rate_intervals(Views(spark, source).slots, replicates)
