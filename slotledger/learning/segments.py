"""Segment patients by booking outcomes using k-means.

Many patients have identical feature vectors, so clustering runs on the distinct points, weighted
by patient count. A single random initialisation often converges to a poor local optimum, so many
trials share each pass over the points, and the worse half is dropped after every iteration.

Centroids are stored in an array of shape (trials, segments, outcome shares).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    log,
    min_by,
    posexplode,
    size,
)

from slotledger.functions.chance import uniform
from slotledger.functions.statuses import CANCELLED_STATUSES, count_status
from slotledger.operators.frames import materialize

NUM_SEGMENTS = 5

# Patients with fewer slots have too little history to show a pattern.
MIN_SLOTS = 3

SHARE_COLUMNS = ("attended_share", "miss_share", "rescheduled_share", "cancelled_share")

NUM_TRIALS = 32

# Stop once an iteration reduces the cost by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.0002


def compute_outcome_shares(slots: DataFrame, min_slots: int = MIN_SLOTS) -> DataFrame:
    """Return each outcome's share per patient with at least ``min_slots`` resolved ``slots``."""
    outcomes = [
        count_status("attended"),
        count_if("is_true_no_show"),
        count_status("rescheduled"),
        count_status(*CANCELLED_STATUSES),
    ]
    slot_count = F.count("*")
    shares = [
        (count / slot_count).alias(name)
        for name, count in zip(SHARE_COLUMNS, outcomes, strict=True)
    ]
    return (
        slots.filter(col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(slot_count.alias("slots"), *shares)
        .filter(col("slots") >= min_slots)
        .drop("slots")
    )


def with_segments(
    outcome_shares: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add each patient's ``segment``, numbered from 0 in descending order of attendance."""
    outcome_shares = materialize(outcome_shares)
    points = materialize(
        outcome_shares.groupBy(*SHARE_COLUMNS).agg(F.count("*").alias("patients"))
    )
    centroids = _init_centroids(points, num_segments)
    if not centroids.size:
        return outcome_shares.withColumn("segment", lit(0))
    best = _refine_centroids(points, centroids)
    best = best[np.argsort(-best[:, 0], kind="stable")]
    return _assign_clusters(outcome_shares, best[None]).select(
        *outcome_shares.columns, "segment"
    )


def _init_centroids(points: DataFrame, num_segments: int) -> np.ndarray:
    """Initialise each trial with k-means++, returning fewer centroids if there are too few points.

    Taking the minimum exponential key samples a point with probability proportional to its weight.
    """
    centroids = np.empty((NUM_TRIALS, 0, len(SHARE_COLUMNS)))
    for segment in range(num_segments):
        weight = col("patients") * coalesce("distance", lit(1))
        sample_key = -log(uniform(*SHARE_COLUMNS, "trial", size("centres"))) / weight
        sampled = (
            _assign_clusters(points, centroids)
            .filter(weight > 0)
            .groupBy("trial")
            .agg(*[min_by(name, sample_key) for name in SHARE_COLUMNS])
            .collect()
        )
        if not sampled:
            break
        centroids = np.insert(
            centroids, segment, np.array(sorted(sampled))[:, 1:], axis=1
        )
    return centroids


def _refine_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm until the last trial converges or all trials have an empty cluster."""
    best, best_cost = centroids[0], np.inf
    while True:
        costs, means = _run_lloyd_step(points, centroids)
        ranking = np.argsort(costs, kind="stable")[: np.isfinite(costs).sum()]
        if not len(ranking):
            return best
        best = centroids[ranking[0]]
        cost = costs[ranking[0]]
        if len(centroids) == 1 and cost >= best_cost * (1 - _CONVERGENCE_TOLERANCE):
            return best
        centroids = means[ranking[: max(len(centroids) // 2, 1)]]
        best_cost = cost


def _run_lloyd_step(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each trial's cost (infinite if any cluster is empty) and its cluster means.

    Decimal sums are order-independent, which keeps the iterations deterministic.
    """
    weighted = [
        (col("patients") * col(name)).cast("decimal(28,9)") for name in SHARE_COLUMNS
    ]
    cost = (col("patients") * col("distance")).cast("decimal(28,9)")
    segments = _assign_clusters(points, centroids).groupBy("trial", "segment")
    costs = np.full(centroids.shape[:2], np.inf)
    means = centroids.copy()
    for trial, segment, *sums in segments.agg(
        *map(F.sum, ["patients", cost, *weighted])
    ).collect():
        patient_count, costs[trial, segment], *totals = map(float, sums)
        means[trial, segment] = np.divide(totals, patient_count)
    return costs.sum(axis=1), means


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return the nearest ``segment`` and squared ``distance`` for each point and ``trial``."""
    trials = [
        ", ".join(f"{value!r}D" for value in trial.ravel().tolist())
        for trial in centroids
    ]
    arrays = ", ".join(f"array({trial})" for trial in trials)
    centroids_by_trial = expr(f"array({arrays})").cast("array<array<double>>")

    def squared_distance(segment: int) -> Column:
        offset = segment * len(SHARE_COLUMNS)
        diffs = [
            f"({name} - centres[{index}])"
            for index, name in enumerate(SHARE_COLUMNS, offset)
        ]
        return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

    distances = array(*map(squared_distance, range(centroids.shape[1]))).cast(
        "array<double>"
    )
    return (
        points.select("*", posexplode(centroids_by_trial).alias("trial", "centres"))
        .withColumn("distances", distances)
        .withColumn("distance", array_min("distances"))
        .withColumn(
            "segment", (array_position("distances", col("distance")) - 1).cast("int")
        )
    )
