"""Tests that estimates stay within their documented error bounds relative to exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from slotledger.definitions import build_standalone_sql
from slotledger.estimates import bootstrap, jobs, sketches
from slotledger.functions.chance import poisson
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["typical", "messy", "empty"])
def source(request, sample_data) -> str:
    if request.param == "typical":
        return str(sample_data / "sf0.1")
    return request.getfixturevalue(request.param)


def run_exact_query(sql: str, source: str) -> list[tuple]:
    return run_sql(build_standalone_sql(f"-- uses: resolved_slots\n{sql}"), source)[1]


def test_patient_reach_is_within_five_percent(spark, source):
    expected = run_exact_query(
        """
        SELECT
            ['clinic_month', 'clinic', 'month', 'total'][1 + grouping(clinic, appointment_month)],
            clinic, appointment_month, count(*),
            count(DISTINCT patient_id), count(DISTINCT patient_id) FILTER (is_true_no_show)
        FROM resolved_slots GROUP BY CUBE (clinic, appointment_month)
        """,
        source,
    )
    actual = {
        row[:4]: row[4:] for row in jobs.approx_patient_reach(spark, source).collect()
    }
    assert actual.keys() == {row[:4] for row in expected}
    for row in expected:
        for estimate, exact_count in zip(actual[row[:4]], row[4:], strict=True):
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_delay_quantiles_are_within_rank_error(spark, source):
    groups = run_exact_query(
        """
        SELECT measure, clinic, list(floor(micros / 1e6)::BIGINT) FROM (
            SELECT 'booking_lead' AS measure, clinic,
                epoch_us(scheduled_for) - epoch_us(booked_at) AS micros
            FROM resolved_slots
            UNION ALL
            SELECT 'posting_lag', clinic, epoch_us(posted_at) - epoch_us(service_at)
            FROM raw_billing LEFT JOIN resolved_slots USING (appointment_id)
        ) WHERE micros IS NOT NULL GROUP BY ALL
        """,
        source,
    )
    delays = {(measure, clinic): np.array(values) for measure, clinic, values in groups}
    actual = jobs.approx_delay_quantiles(spark, source).collect()
    assert {row[:2]: row.n for row in actual} == {
        key: len(group) for key, group in delays.items()
    }
    for row in actual:
        values = delays[row[:2]]
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert estimate in values
            assert np.mean(values < estimate) <= quantile + 0.001
            assert np.mean(values <= estimate) >= quantile - 0.001


def assert_finds_heavy_hitters(actual: list, no_shows: dict[str, Counter]) -> None:
    for row in actual:
        count, total = (
            no_shows[row.clinic][row.patient_id],
            no_shows[row.clinic].total(),
        )
        assert row.clinic_misses == total and count >= 0.0025 * total
        assert abs(row.estimated_misses - count) <= 0.00125 * total
    for clinic, counts in no_shows.items():
        threshold = 0.005 * counts.total()
        heavy_hitters = {
            (clinic, patient_id)
            for patient_id, count in counts.items()
            if count > threshold
        }
        assert heavy_hitters <= {row[:2] for row in actual}


def test_finds_no_show_heavy_hitters(spark, source):
    no_shows = defaultdict(Counter)
    sql = "SELECT clinic, patient_id FROM resolved_slots WHERE is_true_no_show"
    for clinic, patient_id in run_exact_query(
        f"{sql} AND patient_id IS NOT NULL", source
    ):
        no_shows[clinic][patient_id] += 1
    actual = jobs.approx_frequent_no_show_patients(spark, source).collect()
    assert_finds_heavy_hitters(actual, no_shows)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    patient_id = (
        when(row_id < 501, -1).when(row_id % 199 == 0, -2).when(row_id % 401 == 0, -3)
    )
    slots_df = spark.range(99_000, numPartitions=3).select(
        lit("north").alias("clinic"),
        patient_id.otherwise(row_id).alias("patient_id"),
        lit(True).alias("is_true_no_show"),
    )
    no_shows = Counter(row.patient_id for row in slots_df.collect())
    assert_finds_heavy_hitters(
        sketches.find_heavy_hitters(slots_df).collect(), {"north": no_shows}
    )


def test_confidence_interval_matches_patient_level_bootstrap(spark, source):
    clinics = run_exact_query(
        """
        SELECT clinic, list([visits, misses] ORDER BY patient_id) FROM (
            SELECT clinic, patient_id, count(*) AS visits, count_if(is_true_no_show) AS misses
            FROM resolved_slots WHERE is_intended_visit AND patient_id IS NOT NULL GROUP BY ALL
        ) GROUP BY clinic
        """,
        source,
    )
    actual = {
        row.clinic: row for row in jobs.no_show_rate_interval(spark, source).collect()
    }
    assert actual.keys() == dict(clinics).keys()
    for clinic, records in clinics:
        row, (visits, no_shows) = actual[clinic], np.array(records).T
        assert row[1:5] == (
            len(records),
            visits.sum(),
            no_shows.sum(),
            no_shows.sum() / visits.sum(),
        )
        if len(records) < bootstrap.MIN_PATIENTS:
            assert row.rate_low is None and row.rate_high is None
            continue
        rng = np.random.default_rng(0)
        resamples = (
            rng.integers(len(records), size=len(records)) for _ in range(2_000)
        )
        rates = np.array(
            [no_shows[indices].sum() / visits[indices].sum() for indices in resamples]
        )
        assert 0.005 <= np.mean(rates < row.rate_low) <= 0.05
        assert 0.005 <= np.mean(rates > row.rate_high) <= 0.05


def test_confidence_interval_is_independent_of_partitioning(
    spark, spark_at_scale, sample_data
):
    source = str(sample_data / "sf0.01")
    results = (
        jobs.no_show_rate_interval(session, source).collect()
        for session in (spark, spark_at_scale)
    )
    assert_same_rows(*results)


@pytest.mark.parametrize("mean", [1, 4, 100])
def test_samples_follow_poisson_distribution(spark, mean):
    samples = (
        spark.range(400_000).select(poisson(lit(mean), "id")).toArrow()[0].to_numpy()
    )
    actual = np.bincount(samples) / len(samples)
    expected = [
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        for k in range(len(actual))
    ]
    np.testing.assert_allclose(actual.cumsum(), np.cumsum(expected), atol=0.01)
