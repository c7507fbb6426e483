"""Test the ML models against brute-force results where exact, and on holdout visits otherwise."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from slotledger.definitions import build_standalone_sql
from slotledger.learning import jobs, overbooking, risk, segments
from slotledger.models.views import Views
from slotledger.operators.frames import create_local_df
from tests.builders import at, index_by_key, decision, make_patient, slot
from tests.comparison import run_sql
from tests.messy import make_messy_tables

HOLDOUT_START = at(jobs.HOLDOUT_START_DATE.isoformat())


@pytest.fixture(scope="module")
def typical(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(params=["typical", "messy"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def table(dependencies: str, sql: str, source: str) -> pd.DataFrame:
    columns, rows = run_sql(
        build_standalone_sql(f"-- uses: {dependencies}\n{sql}"), source
    )
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def is_held_out(row: dict) -> bool:
    return row["scheduled_for"] is not None and row["scheduled_for"] >= HOLDOUT_START


def log_loss(labels: pd.Series, probabilities) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@pytest.mark.parametrize(
    "job",
    [
        jobs.no_show_risk_model,
        jobs.no_show_odds_ratios,
        jobs.overbooking_plan,
        jobs.flagged_status_suggestion,
        jobs.no_show_forecast,
        jobs.patient_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


@pytest.fixture
def many_types(feeds) -> str:
    rng = Random(0)
    slots = [
        slot(i, rng.choice(["attended", "missed"]), appointment_type=f"t{i % 2_000}")
        for i in range(12_001)
    ]
    return feeds(raw_patients=[make_patient(1)], raw_appointments=slots)


@pytest.mark.parametrize("source", ["typical", "messy", "many_types"], indirect=True)
def test_odds_ratios_converge_to_optimum(spark, source):
    visits = table(
        "appointment_facts",
        """
        SELECT
            is_true_no_show AS missed, trim(appointment_type, ' ') AS type, 1 AS intercept,
            ln(1 + greatest(0, epoch_us(scheduled_for) - epoch_us(booked_at)) / 864e8) AS log_lead,
            is_reschedule_target AS moved, day_of_week = 1 AS monday, hour_of_day < 9 AS early,
            age_band AS age
        FROM appointment_facts
        WHERE (missed OR raw_status = 'attended') AND scheduled_for - booked_at IS NOT NULL
        """,
        source,
    )
    labels = visits.pop("missed")
    reference_type = visits["type"].mode()[0]
    design = (
        pd.get_dummies(visits)
        .drop(columns=["age_35_49", f"type_{reference_type}"])
        .astype(float)
    )

    actual = jobs.no_show_odds_ratios(spark, source).where("visits > 0").toPandas()
    actual = actual.set_index("term")
    design = design.loc[:, design.any()]
    assert actual["visits"].to_dict() == (design != 0).sum().to_dict()
    coefficients = np.log(actual["odds_ratio"])
    residuals = labels - 1 / (1 + np.exp(-design @ coefficients))
    gradient = design.T @ residuals - coefficients.where(
        coefficients.index != "intercept", 0
    )
    assert gradient.abs().max() < 1e-4


def test_single_class_training_data_yields_scores_but_no_odds_ratios(spark, feeds):
    train_slots = [slot(i, scheduled_for=at("2024-01-08 10:00")) for i in range(5)]
    source = feeds(
        raw_appointments=[
            *train_slots,
            slot(9, "scheduled", location="New", patient_id=None),
        ]
    )
    assert jobs.no_show_odds_ratios(spark, source).isEmpty()
    (prediction,) = jobs.no_show_risk_model(spark, source).collect()
    assert prediction.is_miss is None and 0 < prediction.miss_probability < 0.5


def test_risk_scores_beat_baselines_on_holdout(spark, typical, warehouse):
    visits = table(
        "resolved_slots",
        """
        SELECT appointment_id, scheduled_for, is_true_no_show AS missed,
            coalesce(epoch(scheduled_for - booked_at), 0) AS lead
        FROM resolved_slots WHERE missed OR raw_status = 'attended'
        """,
        typical,
    )
    train = visits[visits.scheduled_for < HOLDOUT_START]
    holdout = visits.merge(
        jobs.no_show_risk_model(spark, typical, warehouse.root).toPandas()
    )
    labels = holdout.missed
    probabilities = holdout.miss_probability
    assert len(holdout) == (visits.scheduled_for >= HOLDOUT_START).sum()
    assert (holdout.is_miss == labels).all()
    assert (
        log_loss(labels, probabilities) < log_loss(labels, train.missed.mean()) - 0.02
    )
    assert (
        area_under_roc(labels, probabilities)
        > area_under_roc(labels, holdout.lead) + 0.04
    )
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.02)

    metrics = warehouse.read(jobs.RISK_QUALITY).first()
    assert metrics.log_loss == pytest.approx(log_loss(labels, probabilities))
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(labels, probabilities), abs=1e-12
    )


def test_risk_scores_are_independent_of_holdout_labels_and_partitioning(
    spark, spark_at_scale, feeds
):
    tables = make_messy_tables(seed=2)
    scores = jobs.no_show_risk_model(spark, feeds(**tables))
    scores = index_by_key(scores, "appointment_id", "miss_probability")
    holdout_slots = list(filter(is_held_out, tables["raw_appointments"]))
    assert len(scores) == len(holdout_slots) and all(
        0 < score < 1 for score in scores.values()
    )

    for row in holdout_slots:
        row.update(
            status="missed",
            cancel_reason=None,
            rescheduled_to_id=None,
            checked_in_at=None,
        )
    rescored_df = jobs.no_show_risk_model(spark_at_scale, feeds(**tables))
    assert index_by_key(rescored_df, "appointment_id", "miss_probability") == scores


def test_rare_category_gets_its_own_weight(spark, feeds):
    train_fields = {"scheduled_for": at("2024-01-08 10:00")}
    slots = [
        slot(i, "attended" if i % 10 else "missed", patient_id=i, **train_fields)
        for i in range(10_000)
    ]
    slots += [
        slot(i, "missed", patient_id=i, appointment_type="rare", **train_fields)
        for i in range(10_000, 10_030)
    ]
    slots += [slot(-1, patient_id=-1), slot(-2, patient_id=-2, appointment_type="rare")]
    scores_df = jobs.no_show_risk_model(spark, feeds(raw_appointments=slots))
    probabilities = index_by_key(scores_df, "appointment_id", "miss_probability")
    assert probabilities[-1] == pytest.approx(0.1, abs=0.01) and probabilities[-2] > 0.8


@pytest.mark.parametrize(
    ("ceiling", "extra"), [(None, [1, 0, 3, 1, 993]), (2, [1, 0, 2, 1, 2])]
)
def test_overbooking_matches_exact_no_show_distribution(spark, ceiling, extra):
    sessions = {
        1: [0.7],
        2: [0.2, 0.3],
        3: [0.1, 0.5, 0.9, 0.4, 0.6, 0.3],
        4: [0.999, 0.6],
        5: [0.2] * 5_000,
    }
    rows = [
        (
            i,
            doctor_id,
            "north",
            at("2025-01-06 09:00"),
            date(2025, 1, 6),
            None,
            is_active,
            p,
        )
        for is_active in (None, False)
        for doctor_id, probabilities in sessions.items()
        for i, p in enumerate(probabilities)
    ]
    schema = """
        appointment_id bigint, doctor_id bigint, clinic string, scheduled_for timestamp_ntz,
        visit_date date, specialty string, is_active_provider boolean, miss_probability double
    """
    plan = overbooking.plan_sessions(
        create_local_df(spark, rows, schema), max_extra=ceiling
    ).collect()
    assert [row.extra_slots for row in plan if not row.is_working] == [0] * 5
    active_plans = {row.doctor_id: row for row in plan if row.is_working}
    assert [active_plans[doctor_id].extra_slots for doctor_id in sessions] == extra
    sessions[None] = [p for probabilities in sessions.values() for p in probabilities]
    for doctor_id, probabilities in sessions.items():
        row, pmf = active_plans[doctor_id], np.ones(1)
        for p in probabilities:
            pmf = np.convolve(pmf, [1 - p, p])
        recovered_slots = np.minimum(np.arange(len(pmf)), row.extra_slots)
        assert row.extra_slots == np.sum(pmf.cumsum()[:ceiling] < 0.4)
        assert row.overflow_risk == pytest.approx(
            pmf[: row.extra_slots].sum(), abs=1e-4
        )
        assert row.chairs_recovered == pytest.approx(pmf @ recovered_slots, abs=1e-4)


def test_overbooking_covers_all_open_slots_with_the_stored_model(
    spark, source, warehouse
):
    views = Views(spark, source)
    dated_df = views.slots.dropna(subset="scheduled_for")
    with warehouse.transaction() as txn:
        risk.train(txn, dated_df, views.patients, views.doctors)
    model_files = warehouse.read(risk.SCORECARD).inputFiles()
    plan = jobs.overbooking_plan(spark, source, warehouse.root).toPandas()
    upcoming_filter = "raw_status = 'scheduled' AND visit_date >= '2025-01-01' AND doctor_id IS NOT NULL"
    assert (
        plan[plan.level == "provider"].booked_slots.sum()
        == views.slots.where(upcoming_filter).count()
    )
    assert (plan.extra_slots <= plan.booked_slots).all() and (
        plan.overflow_risk <= 0.4
    ).all()
    assert warehouse.read(risk.SCORECARD).inputFiles() == model_files


def test_suggestions_beat_billing_hint_on_holdout(spark, typical):
    labeled = table(
        "flagged_slots, winning_decisions",
        """
        SELECT appointment_id, scheduled_for, billing_hint, confirmed_status
        FROM flagged_slots JOIN winning_decisions USING (appointment_id)
        """,
        typical,
    )
    train = labeled[labeled.scheduled_for < HOLDOUT_START]
    status_by_hint = train.groupby("billing_hint").confirmed_status.agg(
        lambda s: s.mode()[0]
    )
    holdout = labeled.merge(jobs.flagged_status_suggestion(spark, typical).toPandas())
    assert (holdout.label == holdout.confirmed_status).all()
    accuracy = (holdout.suggested_status == holdout.label).mean()
    assert (
        accuracy
        > (holdout.billing_hint.map(status_by_hint) == holdout.label).mean() + 0.05
    )
    assert holdout.confidence.mean() == pytest.approx(accuracy, abs=0.1)


def test_suggestion_uses_only_training_period_decisions(spark, feeds):
    def get_suggestion(*decisions: dict) -> tuple:
        slots = [slot(1, "void", scheduled_for=at("2024-06-30 23:59")), slot(2, None)]
        source = feeds(raw_appointments=slots, review_decisions=decisions)
        (row,) = jobs.flagged_status_suggestion(spark, source).collect()
        return tuple(row)

    holdout_decision = decision(2, "no_show")
    assert get_suggestion(holdout_decision) == (2, "no_show", None, None)
    assert get_suggestion(holdout_decision, decision(1, "attended")) == (
        2,
        "no_show",
        "attended",
        1,
    )


def test_forecast_beats_its_baseline(spark, sample_data):
    forecasts = jobs.no_show_forecast(spark, str(sample_data / "sf0.1")).toPandas()
    mse = (
        forecasts[["baseline", "forecast"]]
        .sub(forecasts.actual_misses, axis=0)
        .pow(2)
        .mean()
    )
    assert mse.forecast < 0.95 * mse.baseline


def test_forecast_is_robust_to_single_outlier(spark, feeds):
    mondays = [at("2024-11-25 10:00") - timedelta(weeks=lag) for lag in range(20)]
    timestamps = mondays * 10 + [mondays[2]] * 500
    slots = [slot(i, "missed", scheduled_for=ts) for i, ts in enumerate(timestamps)]
    forecast_df = jobs.no_show_forecast(spark, feeds(raw_appointments=slots))
    baseline, forecast = index_by_key(
        forecast_df, "visit_date", "baseline", "forecast"
    )[date(2024, 12, 2)]
    assert baseline == 72.5 and 9 < forecast < 12


def test_forecast_has_exact_counts_and_no_data_leakage(spark, feeds):
    start_date = date(2024, 12, 16)
    slots = make_messy_tables(seed=3)["raw_appointments"]
    dated_slots = [row for row in slots if row["scheduled_for"]]
    train_slots = [
        row for row in dated_slots if row["scheduled_for"].date() < start_date
    ]
    source = feeds(raw_appointments=slots)
    sql = "SELECT clinic, visit_date FROM resolved_slots WHERE is_true_no_show"
    no_show_counts = Counter(
        table("resolved_slots", sql, source).itertuples(index=False, name=None)
    )

    forecasts = sorted(jobs.no_show_forecast(spark, source, start_date).collect())
    assert len(forecasts) == 28 * len({"north", "north\t", "süd", ""})
    for row in forecasts:
        first_week_date = start_date + timedelta(
            days=(row.visit_date - start_date).days % 7
        )
        recent_counts = [
            no_show_counts[row.clinic, first_week_date - timedelta(weeks=lag)]
            for lag in range(1, 9)
        ]
        assert (row.actual_misses, row.baseline) == (
            no_show_counts[row[:2]],
            np.mean(recent_counts),
        )
        assert 0 <= row.forecast < math.inf
    train_only_forecasts = sorted(
        jobs.no_show_forecast(
            spark, feeds(raw_appointments=train_slots), start_date
        ).collect()
    )
    assert [row.forecast for row in train_only_forecasts] == [
        row.forecast for row in forecasts
    ]


def squared_distances_to_centroids(
    points: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def find_best_kmeans_cost(points: np.ndarray, num_restarts: int = 20) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        labels = rng.integers(segments.NUM_SEGMENTS, size=len(points))
        for _ in range(40):
            labels = squared_distances_to_centroids(points, labels).argmin(axis=1)
        costs.append(squared_distances_to_centroids(points, labels).min(axis=1).sum())
    return min(costs)


def test_segments_are_near_optimal_and_deterministic(spark, spark_at_scale, typical):
    actual = jobs.patient_segments(spark, typical).orderBy("patient_id").toPandas()
    expected_features = table(
        "resolved_slots",
        """
        SELECT patient_id,
            avg((final_status = 'attended')::INT), avg(is_true_no_show::INT),
            avg((final_status = 'rescheduled')::INT), avg((final_status LIKE 'cancelled%')::INT)
        FROM resolved_slots WHERE patient_id IS NOT NULL
        GROUP BY patient_id HAVING count(*) >= 3 ORDER BY patient_id
        """,
        typical,
    )
    np.testing.assert_allclose(actual.drop(columns="segment"), expected_features)

    points = actual[list(segments.SHARE_COLUMNS)].to_numpy()
    labels = actual.segment.to_numpy()
    distances = squared_distances_to_centroids(points, labels)
    assert set(labels) == set(range(5))
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.99
    assert distances[
        np.arange(len(points)), labels
    ].sum() <= 1.1 * find_best_kmeans_cost(points)
    rerun = (
        jobs.patient_segments(spark_at_scale, typical).orderBy("patient_id").toPandas()
    )
    assert rerun.equals(actual)


def test_few_distinct_feature_vectors_get_separate_segments(spark, feeds):
    status_by_patient = {1: "missed", 2: "attended", 3: "attended", None: "attended"}
    slots = [
        slot(10 * i + visit, status, patient_id=patient_id)
        for i, (patient_id, status) in enumerate(status_by_patient.items())
        for visit in range(3)
    ]
    segments_df = jobs.patient_segments(
        spark, feeds(raw_appointments=[*slots, slot(99, patient_id=4)])
    )
    assert index_by_key(segments_df, "patient_id", "segment") == {1: 1, 2: 0, 3: 0}
