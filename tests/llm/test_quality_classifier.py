"""Test the ordinal model against numerical gradients, known parameters and held-out labels."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, pmod, xxhash64

from slotledger.llm.quality_classifier import (
    TrainingConfig,
    fit_ordinal,
    fit_quality_model,
    compute_loss_gradients,
    score_quality,
)
from slotledger.llm.queries import CLEAN, JUNK, TOXIC, labels_to_grades, read_documents
from slotledger.operators.frames import create_local_df
from tests.builders import index_by_key
from tests.llm.texts import make_random_text


@pytest.fixture
def ratings(spark):
    return lambda rows: create_local_df(spark, rows, "doc_id bigint, grade int")


def test_gradients_match_finite_differences():
    ranks = np.array([0, 1, 2, 3, 1])
    point = np.array([0.3, -2, 1, 0.5, 4, -1, 0.2, 1.5])

    def loss(params: np.ndarray) -> float:
        thresholds = np.array([-np.inf, *params[5:], np.inf])
        tail_probs = [
            1 / (1 + np.exp(thresholds[ranks + offset] - params[:5]))
            for offset in (0, 1)
        ]
        return -np.log(tail_probs[0] - tail_probs[1]).sum()

    numerical = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in 1e-6 * np.eye(8)
    ]
    analytical = np.concatenate(compute_loss_gradients(point[:5], ranks, point[5:]))
    np.testing.assert_allclose(analytical, numerical, atol=1e-6)


def test_fit_recovers_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2, -1.5, 1, 0])
    thresholds = np.array([-1, 0.5, 2])
    features = rng.random((20_000, 4)) < 0.5
    grades = thresholds.searchsorted(
        features @ weights + rng.logistic(size=len(features))
    )
    model = fit_ordinal(list(map(np.flatnonzero, features)), grades)
    np.testing.assert_allclose(model.weights[:4], weights, atol=0.25)
    np.testing.assert_allclose(model.thresholds, thresholds, atol=0.25)


def test_keeps_clean_and_rejects_junk_and_toxic_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    docs = read_documents(spark, data_dir)
    grades = labels_to_grades(spark.read.parquet(f"{data_dir}/labels.parquet"))
    is_held_out = pmod(xxhash64("doc_id"), 4) == 0
    model = fit_quality_model(docs, grades.filter(~is_held_out))
    metrics = (
        score_quality(docs, model, CLEAN)
        .join(grades.filter(is_held_out), "doc_id")
        .groupBy("grade")
        .agg(
            avg(col("kept").cast("int")).alias("kept"),
            avg("expected_grade").alias("mean"),
        )
    )
    keep_rates = index_by_key(metrics, "grade", "kept")
    assert (
        keep_rates[CLEAN] > 0.98
        and keep_rates[TOXIC] < 0.05
        and keep_rates[JUNK] < 0.05
    )
    assert index_by_key(metrics, "grade", "mean") == pytest.approx(
        {0: 0, 1: 1, 2: 2}, abs=0.3
    )


def test_expected_grade_and_min_grade_use_the_original_grade_scale(corpus, ratings):
    marker_words = {1: "poor", 3: "fair", 10: "fine"}
    grades = [grade for grade in marker_words for _ in range(40)]
    docs = corpus(
        [
            f"{make_random_text(20, i)} {marker_words[grade]}"
            for i, grade in enumerate(grades)
        ]
    )
    model = fit_quality_model(docs, ratings(enumerate(grades)))
    predicted_grades = index_by_key(
        score_quality(docs, model, 2), "doc_id", "expected_grade"
    )
    assert predicted_grades == pytest.approx(dict(enumerate(grades)), abs=0.6)
    kept_counts = [
        score_quality(docs, model, min_grade).filter("kept").count()
        for min_grade in (1, 2, 10, 11)
    ]
    assert kept_counts == [120, 80, 40, 0]
    refitted_model = fit_quality_model(
        docs.repartition(5), ratings(reversed(list(enumerate(grades))))
    )
    assert np.array_equal(refitted_model.weights, model.weights)


def test_training_sample_respects_max_examples(corpus, ratings):
    docs = corpus([make_random_text(5, i) for i in range(50)])
    model = fit_quality_model(
        docs, ratings(enumerate(range(50))), TrainingConfig(max_examples=7, steps=5)
    )
    assert len(model.grades) == 7 and (np.diff(model.thresholds) > 0).all()


@pytest.mark.parametrize(
    ("rows", "grade"), [([], 0), ([(4, 3), (4, 5), (4, None), (None, 1), (404, 1)], 3)]
)
def test_handles_edge_case_rows(odd, ratings, rows, grade):
    scored = score_quality(odd, fit_quality_model(odd, ratings(rows)), min_grade=2)
    blank_rows = {(doc_id, None, False): 1 for doc_id in (1, 2, 3)}
    nonblank_rows = {
        (doc_id, grade, grade >= 2): count
        for doc_id, count in {4: 2, 5: 1, None: 1}.items()
    }
    assert (
        Counter(scored.select("doc_id", "expected_grade", "kept").collect())
        == blank_rows | nonblank_rows
    )
