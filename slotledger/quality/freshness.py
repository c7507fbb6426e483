"""Freshness checks for the source feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from slotledger.functions.times import SECONDS_PER_HOUR, seconds_between, wall_clock
from slotledger.operators.frames import explode_mappings, union_all
from slotledger.sources.feeds import Feeds

# The timestamp column whose maximum indicates when each feed last delivered new data.
LOADED_AT_COLUMNS = {
    "raw_appointments": "booked_at",
    "raw_billing": "posted_at",
    "raw_patients": "registered_at",
    "raw_doctors": "hired_at",
}


class FreshnessRule(NamedTuple):
    policy: str
    source_table: str
    warn_after_hours: int | None = None
    error_after_hours: int | None = None


# Freshness SLAs agreed with the source systems.
DECLARED_RULES = (
    FreshnessRule(
        "declared", "raw_appointments", warn_after_hours=36, error_after_hours=48
    ),
    FreshnessRule("declared", "raw_billing", warn_after_hours=48, error_after_hours=72),
)

# Daily run thresholds. Only stale appointments invalidate the rate, so other feeds just warn.
DAILY_RULES = (
    FreshnessRule("daily", "raw_appointments", error_after_hours=25),
    FreshnessRule("daily", "raw_billing", warn_after_hours=72),
    FreshnessRule("daily", "raw_patients", warn_after_hours=168),
    FreshnessRule("daily", "raw_doctors", warn_after_hours=168),
)


def check_freshness(
    feeds: Feeds, rules: Sequence[FreshnessRule], as_of_times: Sequence[datetime]
) -> DataFrame:
    """Return the feed's age and status (pass, warn or error) for each rule and as-of time.

    A feed with no timestamps exceeds every threshold that its rule defines.
    """
    latest_loads = union_all(
        feeds.read(table)
        .agg(F.max(LOADED_AT_COLUMNS[table]).alias("max_loaded_at"))
        .select(
            "*",
            explode_mappings(
                rule._asdict() for rule in rules if rule.source_table == table
            ),
        )
        for table in dict.fromkeys(rule.source_table for rule in rules)
    )
    age_seconds = seconds_between(col("max_loaded_at"), col("as_of"))

    def exceeds_threshold(threshold_column: str) -> Column:
        hours = col(threshold_column).cast("bigint")
        return hours.isNotNull() & (
            age_seconds.isNull() | (age_seconds > hours * SECONDS_PER_HOUR)
        )

    status = (
        when(exceeds_threshold("error_after_hours"), "error")
        .when(exceeds_threshold("warn_after_hours"), "warn")
        .otherwise("pass")
    )
    return latest_loads.withColumn(
        "as_of", explode(array(*map(wall_clock, as_of_times)))
    ).select(
        "policy",
        "source_table",
        "as_of",
        "max_loaded_at",
        (age_seconds.cast("double") / SECONDS_PER_HOUR).alias("age_hours"),
        status.alias("status"),
    )
