"""No-show odds ratios for each booking feature, adjusted for the other features."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    exp,
    hour,
    lit,
    trim,
    when,
)

from slotledger.functions.statuses import is_attended_or_no_show, is_true
from slotledger.functions.times import day_of_week
from slotledger.learning.features import log_lead
from slotledger.learning.logistic import INTERCEPT, fit_logistic
from slotledger.models.facts import with_patient
from slotledger.models.staging import AGE_BAND_LIMITS, OLDEST_AGE_BAND
from slotledger.operators.frames import create_local_df, materialize

# Reference level for age bands. Visit types use the most frequent type as their reference.
REFERENCE_AGE_BAND = "35_49"
EARLY_CUTOFF_HOUR = 9

_MONDAY = 1
_SCHEMA = "term string, visits bigint, odds_ratio double"


def compute_odds_ratios(slots: DataFrame, patients: DataFrame) -> DataFrame:
    """Return each regression term's odds ratio and the number of visits it applies to.

    The result is empty unless the classified ``slots`` include both attended visits and no-shows.
    """
    features = _build_slot_features()
    has_timestamps = col("scheduled_for").isNotNull() & col("booked_at").isNotNull()
    visits = materialize(
        with_patient(
            slots.filter(has_timestamps & is_attended_or_no_show()), patients
        ).select(
            "is_true_no_show",
            trim("appointment_type").alias("type"),
            *[value.alias(name) for name, value in features.items()],
        )
    )
    counts = visits.agg(
        count("*").alias(INTERCEPT),
        count_if("is_true_no_show").alias("misses"),
        *[count_if(col(name).cast("boolean")).alias(name) for name in features],
    ).first()
    if not 0 < counts.misses < counts[INTERCEPT]:
        return create_local_df(slots.sparkSession, [], _SCHEMA)

    type_counts = visits.groupBy("type").count().dropna().toDF("level", "visits")
    reference_levels = [
        row.level for row in type_counts.orderBy(desc("visits"), "level").take(1)
    ]
    fit = fit_logistic(
        visits.withColumn(
            "type", when(~col("type").isin(reference_levels), col("type"))
        ),
        "is_true_no_show",
        list(features),
        "type",
        intercept=math.log(counts.misses / (counts[INTERCEPT] - counts.misses)),
    )
    rows = [
        (name, counts[name], math.exp(weight))
        for name, weight in fit.coefficients.items()
    ]
    type_odds_ratios = fit.levels.join(type_counts, "level").select(
        concat(lit("type_"), "level"), "visits", exp("coefficient")
    )
    return create_local_df(slots.sparkSession, rows, _SCHEMA).union(type_odds_ratios)


def _build_slot_features() -> dict[str, Column]:
    bands = [
        band
        for band in (*AGE_BAND_LIMITS, OLDEST_AGE_BAND)
        if band != REFERENCE_AGE_BAND
    ]
    return {
        "log_lead": log_lead(),
        "moved": col("is_reschedule_target"),
        "monday": day_of_week("scheduled_for") == _MONDAY,
        "early": hour("scheduled_for") < EARLY_CUTOFF_HOUR,
        **{f"age_{band}": is_true(col("age_band") == band) for band in bands},
    }
