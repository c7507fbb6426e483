"""Attendance hints derived from billing. They corroborate a status but never override it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

MONEY_TOTAL_TYPE = "decimal(22,2)"

# Maps each billing signal to its hint, strongest evidence first.
HINT_BY_SIGNAL = {
    "has_office_visit_charge": "likely_attended",
    "has_no_show_fee": "likely_no_show",
    "has_late_cancel_fee": "likely_late_cancel",
}
NO_HINT = "no_billing_signal"


def billing_hint() -> Column:
    """Return the hint for a row's strongest billing signal, treating null signals as absent."""
    hints = [when(col(signal), hint) for signal, hint in HINT_BY_SIGNAL.items()]
    return coalesce(*hints, lit(NO_HINT))


def to_money_total(amount: Column | str) -> Column:
    """Cast a summed amount to the published decimal type, replacing null with 0."""
    return zeroifnull(amount).cast(MONEY_TOTAL_TYPE)
