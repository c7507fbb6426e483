"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

A document's score is the sum of its hashed text feature weights, and ordered thresholds map
scores to grades: P(grade >= k) = sigmoid(score - threshold k). These probabilities give the
expected grade and the tail probability used for filtering.

The model is trained on a bounded sample of the rated documents. All documents are scored in a
single pass without a shuffle; only the fixed-size weight vector is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    expr,
    lit,
    size,
    xxhash64,
)

from slotledger.llm.batches import list_column, map_texts
from slotledger.llm.expressions import doc_id
from slotledger.llm.text_features import NUM_FEATURES, extract_hashed_features
from slotledger.operators.frames import materialize


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Attributes:
        max_examples: maximum sample size; documents are sampled by a seeded hash of their IDs.
        max_features: maximum total feature count across the sample, at 4 bytes per feature.
        batch_size: documents per step; reduced if their features would exceed ``batch_features``.
        sparsity: L1 strength, as the evidence (in misgraded documents) needed for a nonzero weight.
    """

    max_examples: int = 12_000
    max_features: int = 12_000_000
    steps: int = 2_500
    batch_size: int = 64
    batch_features: int = 100_000
    learning_rate: float = 1.0
    sparsity: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class OrdinalModel:
    """Feature weights, ascending training ``grades``, and a threshold for each but the lowest."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame, ratings_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> OrdinalModel:
    """Train on ``ratings_df``, which has ``doc_id`` and an integer ``grade`` (higher is better).

    Ratings with nulls or no matching document are skipped. A document with multiple ratings uses
    their lower median. With one distinct grade the model always predicts it; with none, 0.
    """
    sampling_hash = xxhash64(lit(config.seed), "doc_id")
    sample_df = materialize(
        ratings_df.select(doc_id(), col("grade").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY grade)").alias("grade"))
        .orderBy(sampling_hash, "doc_id")
        .limit(config.max_examples)
    )
    examples_df = materialize(
        map_texts(
            docs.join(broadcast(sample_df), "doc_id", "semi"),
            lambda texts: [list_column(extract_hashed_features(texts))],
            "features array<int>",
        )
        .distinct()
        .join(broadcast(sample_df), "doc_id")
    )
    running_feature_count = F.sum(size("features")).over(
        Window.orderBy(sampling_hash, "doc_id", "features")
    )
    table = (
        examples_df.withColumn("so_far", running_feature_count)
        .filter(col("so_far") <= config.max_features)
        .toArrow()
        .sort_by("so_far")
    )
    return fit_ordinal(table["features"].to_numpy(), table["grade"].to_numpy(), config)


def score_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Compute ``score`` and ``expected_grade`` for every row, including duplicates and null IDs.

    ``tail_probability`` is P(grade >= ``min_grade``), and ``kept`` is true when it is at least
    ``min_probability``. Texts are never truncated. Null text is treated as empty; a text with no
    words has no features, so its numeric outputs are null and ``kept`` is false.
    Other columns are ignored.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_batch(texts: pa.Array) -> list:
        features = extract_hashed_features(texts)
        return [
            [
                broadcast_weights.value[indices].sum() if len(indices) else None
                for indices in features
            ]
        ]

    cutpoints = [-math.inf, *model.thresholds.tolist(), math.inf]
    tail_probs = [1 / (1 + exp(cutpoint - col("score"))) for cutpoint in cutpoints]
    grade_deltas = np.diff(model.grades, prepend=0).tolist()
    min_grade_prob = tail_probs[model.grades.searchsorted(min_grade)]
    return map_texts(docs, score_batch, "score double").withColumns(
        {
            "expected_grade": sum(
                delta * prob for delta, prob in zip(grade_deltas, tail_probs)
            ),
            "tail_probability": min_grade_prob,
            "kept": coalesce(min_grade_prob >= min_probability, lit(False)),
        }
    )


def fit_ordinal(
    features: Sequence[np.ndarray],
    grades: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> OrdinalModel:
    """Minimize the L1-regularized negative log-likelihood using seeded mini-batches.

    Weights are updated by AdaGrad dual averaging (Duchi, Hazan and Singer, JMLR 2011), which
    leaves most at exactly 0, so uninformative words in a long text add no noise to its score.
    """
    unique_grades, ranks = np.unique(grades, return_inverse=True)
    if len(unique_grades) < 2:
        return OrdinalModel(
            unique_grades if len(unique_grades) else np.zeros(1),
            np.empty(0),
            np.zeros(NUM_FEATURES),
        )
    cumulative_probs = np.bincount(ranks).cumsum()[:-1] / len(ranks)
    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    threshold_grad_sq_sum = np.ones(len(thresholds))
    grad_sum = np.zeros(NUM_FEATURES)
    grad_sq_sum = np.ones(NUM_FEATURES)
    max_batch_size = config.batch_features * len(ranks) // (sum(map(len, features)) + 1)
    batch_size = max(min(config.batch_size, max_batch_size), 1)

    def compute_weights(feature_ids: np.ndarray | slice, step: int) -> np.ndarray:
        penalty = config.sparsity * step * batch_size / len(ranks)
        soft_thresholded = grad_sum[feature_ids] - grad_sum[feature_ids].clip(
            -penalty, penalty
        )
        return (
            -config.learning_rate * soft_thresholded / np.sqrt(grad_sq_sum[feature_ids])
        )

    rng = np.random.default_rng(config.seed)
    for step in range(config.steps):
        batch_indices = rng.integers(len(ranks), size=batch_size)
        examples = [features[i] for i in batch_indices]
        feature_ids, col_indices = np.unique(
            np.concatenate(examples), return_inverse=True
        )
        row_indices = np.repeat(np.arange(len(batch_indices)), list(map(len, examples)))
        scores = np.bincount(
            row_indices,
            compute_weights(feature_ids, step)[col_indices],
            len(batch_indices),
        )
        score_grad, threshold_grad = compute_loss_gradients(
            scores, ranks[batch_indices], thresholds
        )

        weight_grad = np.bincount(
            col_indices, score_grad[row_indices], len(feature_ids)
        )
        grad_sum[feature_ids] += weight_grad
        grad_sq_sum[feature_ids] += weight_grad**2
        threshold_grad_sq_sum += threshold_grad**2
        thresholds = _enforce_increasing(
            thresholds - threshold_grad / np.sqrt(threshold_grad_sq_sum)
        )
    return OrdinalModel(
        unique_grades, thresholds, compute_weights(slice(None), config.steps)
    )


def compute_loss_gradients(
    scores: np.ndarray, ranks: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the scores and thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = cutpoints[ranks]
    upper = cutpoints[ranks + 1]
    prob_below = _sigmoid(lower - scores)
    prob_above = _sigmoid(scores - upper)
    spacing_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    cutpoint_grad = np.bincount(ranks, prob_below + spacing_term, len(cutpoints))
    cutpoint_grad -= np.bincount(ranks + 1, prob_above + spacing_term, len(cutpoints))
    return prob_above - prob_below, cutpoint_grad[1:-1]


def _enforce_increasing(thresholds: np.ndarray) -> np.ndarray:
    """Raise thresholds as needed so each exceeds the previous one by at least a small margin."""
    margins = 0.01 * np.arange(len(thresholds))
    return np.maximum.accumulate(thresholds - margins) + margins


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
