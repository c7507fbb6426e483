"""Recommend how many slots to overbook in each session.

An extra patient either fills a no-show's slot or causes the session to overflow. The k-th extra
slot is worthwhile if the probability of at least k no-shows exceeds the expected overflow cost.
Extra patients are conservatively assumed to attend.

A single provider's half-day session often has too few slots to rely on any no-show, so the plan
also pools providers by clinic and specialty, for patients willing to see any available provider.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    atan2,
    ceil,
    col,
    collect_list,
    cos,
    exp,
    explode,
    floor,
    greatest,
    hour,
    hypot,
    least,
    lit,
    log,
    sequence,
    sin,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from slotledger.functions.statuses import is_true
from slotledger.operators.frames import materialize, union_all
from slotledger.operators.joins import lookup

# Cost of one patient over capacity, relative to the cost of one unused slot.
OVERFLOW_COST = 1.5

AFTERNOON_START_HOUR = 13

_GROUP_COLUMNS = (
    "level",
    "doctor_id",
    "clinic",
    "specialty",
    "session_date",
    "session",
    "is_working",
)

# Higher harmonics of a near-normal distribution vanish, so these suffice for any session size.
_HARMONICS = 32


def plan_sessions(
    scored: DataFrame,
    overflow_cost: float = OVERFLOW_COST,
    max_extra: int | None = None,
) -> DataFrame:
    """Plan half-day overbooking per provider and pool from open slots' ``miss_probability``.

    The two ``level`` values are alternatives and must not be summed. ``overflow_risk`` is the
    probability of exceeding capacity with ``extra_slots``, and ``chairs_recovered`` is the expected
    number of no-show slots filled. Providers known to be inactive get no extra slots and are
    excluded from pools.

    Args:
        max_extra: an optional cap on extra slots, for clinics with such a policy.
    """
    half_day = when(hour("scheduled_for") < AFTERNOON_START_HOUR, "morning")
    slots = materialize(
        scored.filter(col("doctor_id").isNotNull()).select(
            "appointment_id",
            "doctor_id",
            "clinic",
            trim("specialty").alias("specialty"),
            col("visit_date").alias("session_date"),
            half_day.otherwise("afternoon").alias("session"),
            (~is_true(~col("is_active_provider"))).alias("is_working"),
            col("miss_probability").alias("chance"),
        )
    )
    slots_by_level = union_all(
        [
            slots.drop("clinic").withColumn("level", lit("provider")),
            slots.filter("is_working")
            .drop("doctor_id")
            .withColumn("level", lit("pool")),
        ]
    )
    break_even = overflow_cost / (1 + overflow_cost)
    optimal_extra = col("sure") + size(
        F.filter("at_least", lambda prob: prob > break_even)
    )
    extra = when(col("is_working"), least(optimal_extra, lit(max_extra))).otherwise(0)
    tail_probs = F.slice(
        "at_least", 1, greatest(col("extra_slots") - col("sure"), lit(0))
    )
    metrics = {
        "expected_no_shows": col("expected_no_shows"),
        "overflow_risk": zeroifnull(1 - array_min(tail_probs)),
        "chairs_recovered": aggregate(
            tail_probs,
            least("extra_slots", "sure").cast("double"),
            lambda acc, x: acc + x,
        ),
    }
    return (
        _compute_miss_distribution(slots_by_level)
        .withColumn("extra_slots", extra)
        .select(
            *_GROUP_COLUMNS,
            "booked_slots",
            "extra_slots",
            *[F.round(value, 4).alias(name) for name, value in metrics.items()],
        )
    )


def _compute_miss_distribution(slots: DataFrame) -> DataFrame:
    """Compute the Poisson binomial distribution of each group's no-show count.

    ``sure`` is the effective lower bound, and ``at_least`` holds the probabilities of at least
    1, 2, ... further no-shows.

    The characteristic function is a product over slots, so its logarithm supports partial
    aggregation and a group's slots are never collected. It is inverted over a ``span`` of more than
    six standard deviations either side of the mean, which is accurate to eight decimal places.
    """
    prob, span = col("chance"), col("span")
    half_width = ceil(6 * sqrt(F.sum(prob * (1 - prob)))) + 12
    group_stats = slots.groupBy(*_GROUP_COLUMNS).agg(
        F.count("*").alias("booked_slots"),
        F.sum(prob).alias("expected_no_shows"),
        greatest(floor(F.sum(prob)) - half_width, lit(0)).alias("sure"),
        (2 * half_width + 1).alias("span"),
    )
    harmonics = sequence(lit(1), least(floor(span / 2), lit(_HARMONICS)))
    frequency = col("frequency")
    real = 1 - prob + prob * cos(frequency)
    imaginary = prob * sin(frequency)
    fourier_terms = (
        lookup(slots, group_stats, _GROUP_COLUMNS, "inner", null_safe=True)
        .withColumn(
            "frequency", explode(transform(harmonics, lambda n: n * math.tau / span))
        )
        .groupBy(*group_stats.columns, frequency)
        .agg(
            exp(F.sum(log(hypot(real, imaginary)))).alias("amplitude"),
            (F.sum(atan2(imaginary, real)) - frequency * (col("sure") - 0.5)).alias(
                "phase"
            ),
        )
        .groupBy(*group_stats.columns)
        .agg(
            sort_array(collect_list(struct(frequency, "amplitude", "phase"))).alias(
                "waves"
            )
        )
    )

    def tail_probability(count: Column) -> Column:
        def subtract_term(acc: Column, term: Column) -> Column:
            sine_diff = sin(term.phase) - sin(term.phase - term.frequency * count)
            return acc - term.amplitude * sine_diff / sin(term.frequency / 2) / span

        return F.round(aggregate("waves", 1 - count / span, subtract_term), 8)

    counts = sequence(lit(1), least(span - 1, col("booked_slots") - col("sure")))
    return fourier_terms.withColumn("at_least", transform(counts, tail_probability))
