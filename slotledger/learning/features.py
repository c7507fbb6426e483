"""Features of a classified slot that are available before the visit date."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, cos, dayofyear, greatest, lit, log1p, sin

from slotledger.functions.times import days_between


def log_lead() -> Column:
    """Return ln(1 + lead time in days), or 0 if booked after the visit or a timestamp is null."""
    return log1p(greatest(days_between(col("booked_at"), col("scheduled_for")), lit(0)))


def season() -> dict[str, Column]:
    """Return a cyclical encoding of the day of year, so that December is adjacent to January."""
    angle = dayofyear("visit_date") * (2 * math.pi / 365.25)
    return {"season_cos": cos(angle), "season_sin": sin(angle)}
