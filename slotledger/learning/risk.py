"""Predict each slot's no-show probability.

The model is a logistic scorecard plus each patient's attendance history, both stored as tables.
It trains on visits before a cutoff and scores with features known at booking time, which prevents
leakage from later outcomes. ``slots`` must be classified, and ``patients`` and ``doctors`` staged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    hour,
    least,
    lit,
    log,
    trim,
    when,
    zeroifnull,
)

from slotledger.functions.statuses import is_attended_or_no_show
from slotledger.functions.times import day_of_week
from slotledger.learning.features import log_lead, season
from slotledger.learning.logistic import INTERCEPT, fit_logistic
from slotledger.models.facts import with_patient, with_provider
from slotledger.operators.frames import (
    create_local_df,
    materialize,
    explode_mappings,
    union_all,
)
from slotledger.operators.joins import lookup
from slotledger.sources.warehouse import Snapshot, Transaction

SCORECARD = "risk_scorecard"
PATIENT_RECORDS = "risk_patient_records"

# Pseudo-counts added to each history, so that one no-show doesn't dominate a new patient's score.
_PRIOR_MISSED, _PRIOR_KEPT = 1, 4

# Smooth each categorical level with this many pseudo-visits at the overall no-show rate.
_PRIOR_VISITS = 50

# Keeps the fit well defined until both classes have been observed.
_INTERCEPT_PENALTY = 0.1

# A tighter tolerance would cost another scan without changing any decision.
_TOLERANCE = 1e-3

# Clip log-odds so that probabilities stay distinguishable from 0 and 1 in double precision.
_MAX_LOG_ODDS = 30

_LABEL = "is_true_no_show"


def train(
    tables: Transaction, slots: DataFrame, patients: DataFrame, doctors: DataFrame
) -> None:
    """Train on the attended visits and no-shows in ``slots`` and store the model."""
    visits = slots.filter(is_attended_or_no_show())
    is_no_show = col(_LABEL)
    history = visits.groupBy("patient_id").agg(
        count_if(is_no_show).alias("missed"), count_if(~is_no_show).alias("kept")
    )
    tables.replace(PATIENT_RECORDS, history)

    # Exclude each visit's own outcome from the patient's history to avoid target leakage.
    leave_one_out = {
        "missed": col("missed") - is_no_show.cast("int"),
        "kept": col("kept") - (~is_no_show).cast("int"),
    }
    enriched = _with_history_and_context(
        visits, tables.read(PATIENT_RECORDS), patients, doctors
    )
    numeric = _build_numeric_features()
    categorical = _build_categorical_features()
    training_df = materialize(
        enriched.withColumns(leave_one_out)
        .withColumns(numeric | categorical)
        .select(is_no_show, *numeric, *categorical)
    )
    tables.replace(SCORECARD, _fit_scorecard(training_df).hint("rebalance"))


def score(
    tables: Snapshot, slots: DataFrame, patients: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Add context columns and the stored model's ``miss_probability`` to dated ``slots``."""
    scorecard = tables.read(SCORECARD)
    numeric = _build_numeric_features()
    categorical = _build_categorical_features()
    coefficients = dict(scorecard.filter(col("level").isNull()).drop("level").collect())
    enriched = _with_history_and_context(
        slots, tables.read(PATIENT_RECORDS), patients, doctors
    )
    log_odds = (
        coefficients[INTERCEPT]
        + sum(col(name).cast("double") * coefficients[name] for name in numeric)
        + sum(col(f"{name}_weight") for name in categorical)
    )
    clipped = greatest(least(log_odds, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS))
    weighted = _with_attribute_weights(
        enriched.withColumns(numeric | categorical), scorecard, categorical
    )
    return weighted.withColumn("miss_probability", 1 / (1 + exp(-clipped)))


def _with_attribute_weights(
    df: DataFrame, terms: DataFrame, categorical_cols: Iterable[str]
) -> DataFrame:
    """Add each categorical's coefficient as ``<name>_weight``; null and unseen levels get 0."""
    weighted = df
    for name in categorical_cols:
        weights = terms.filter(col("feature") == name).select(
            col("level").alias(name), col("coefficient").alias(f"{name}_weight")
        )
        weighted = lookup(
            weighted,
            weights,
            [name],
            spread_by=list(_build_numeric_features()),
            keys_from=df,
        )
    return weighted.fillna(0.0, [f"{name}_weight" for name in categorical_cols])


def _with_history_and_context(
    slots: DataFrame, history: DataFrame, patients: DataFrame, doctors: DataFrame
) -> DataFrame:
    enriched = lookup(
        with_patient(slots, patients), history, ["patient_id"], keys_from=slots
    )
    return with_provider(enriched, doctors, keys_from=slots)


def _build_numeric_features() -> dict[str, Column]:
    missed = zeroifnull("missed") + _PRIOR_MISSED
    attended = zeroifnull("kept") + _PRIOR_KEPT
    return {
        "log_lead": log_lead(),
        "was_moved": col("is_reschedule_target"),
        "record_log_odds": log(missed / attended),
        **season(),
    }


def _build_categorical_features() -> dict[str, Column]:
    return {
        "clinic": col("clinic"),
        "visit_type": trim("appointment_type"),
        "weekday": day_of_week("scheduled_for").cast("string"),
        "hour": hour("scheduled_for").cast("string"),
        "age_band": col("age_band"),
        "plan": trim("insurance_plan"),
        "field": trim("specialty"),
    }


def _fit_scorecard(training_df: DataFrame) -> DataFrame:
    """Fit one ``coefficient`` per numeric feature and per categorical ``level``.

    Each clinic has its own term. The other categoricals are encoded as weights of evidence (WoE),
    which the regression only scales. This keeps the model small and limits overfitting.
    """
    woe_cols = [name for name in _build_categorical_features() if name != "clinic"]
    woe_df = materialize(_compute_weights_of_evidence(training_df, woe_cols))
    fit = fit_logistic(
        materialize(
            _with_attribute_weights(training_df, woe_df, woe_cols).drop(*woe_cols)
        ),
        _LABEL,
        [*_build_numeric_features(), *[f"{name}_weight" for name in woe_cols]],
        category="clinic",
        intercept_penalty=_INTERCEPT_PENALTY,
        tolerance=_TOLERANCE,
    )
    scale = coalesce(
        *[
            when(col("feature") == name, fit.coefficients[f"{name}_weight"])
            for name in woe_cols
        ]
    )
    numeric_terms = [
        (name, None, fit.coefficients[name])
        for name in (INTERCEPT, *_build_numeric_features())
    ]
    return union_all(
        [
            create_local_df(training_df.sparkSession, numeric_terms, woe_df.schema),
            fit.levels.dropna().withColumn("feature", lit("clinic")),
            woe_df.withColumn("coefficient", col("coefficient") * scale),
        ]
    )


def _compute_weights_of_evidence(
    training_df: DataFrame, categorical_cols: Iterable[str]
) -> DataFrame:
    """Return each categorical level's smoothed no-show log-odds minus the overall log-odds."""
    counts = count("*").alias("visits"), count_if(_LABEL).alias("misses")
    overall = training_df.agg(*counts).first()
    base_rate = (overall.misses + 1) / (overall.visits + 2)
    rate = (col("misses") + _PRIOR_VISITS * base_rate) / (col("visits") + _PRIOR_VISITS)
    weight = log(rate / (1 - rate) * (1 - base_rate) / base_rate)
    feature_levels = explode_mappings(
        {"feature": name, "level": col(name)} for name in categorical_cols
    )
    return (
        training_df.select(_LABEL, feature_levels)
        .dropna()
        .groupBy("feature", "level")
        .agg(*counts)
        .select("feature", "level", weight.alias("coefficient"))
    )
