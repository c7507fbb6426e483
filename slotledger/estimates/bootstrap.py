"""Bootstrap confidence intervals for the no-show rate, resampling patients rather than visits.

No-shows cluster within patients, so treating visits as independent would make the interval too
narrow. Patients with the same visit and no-show counts are interchangeable, so resampling runs on
a histogram of those counts and has negligible cost at any table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, percentile, sequence

from slotledger.functions.chance import poisson
from slotledger.functions.rates import ratio, visit_counts
from slotledger.operators.joins import join_on
from slotledger.operators.skew import get_shuffle_partitions

REPLICATES = 2_000

# With fewer patients, the bootstrap does not reliably estimate the rate's sampling variability.
MIN_PATIENTS = 100

_INTERVAL_QUANTILES = {"rate_low": 0.025, "rate_high": 0.975}


def compute_rate_intervals(slots: DataFrame, replicates: int = REPLICATES) -> DataFrame:
    """Compute each clinic's no-show rate and 95% confidence interval from classified slots.

    Slots with a null patient id are excluded.
    """
    histogram = (
        slots.filter(col("is_intended_visit") & col("patient_id").isNotNull())
        .groupBy("clinic", "patient_id")
        .agg(*visit_counts())
        .groupBy("clinic", "intended_visits", "misses")
        .agg(count("*").alias("patients"))
    )
    patient_count = col("patients")
    clinic_totals = histogram.groupBy("clinic").agg(
        F.sum(patient_count).alias("patients"),
        *[
            F.sum(patient_count * col(name)).alias(name)
            for name in ("intended_visits", "misses")
        ],
    )
    has_min_patients = (
        F.sum(patient_count).over(Window.partitionBy("clinic")) >= MIN_PATIENTS
    )
    eligible_bins = histogram.withColumn("has_enough", has_min_patients).filter(
        "has_enough"
    )
    bounds = (
        _compute_bootstrap_rates(eligible_bins, replicates)
        .groupBy("clinic")
        .agg(
            *[
                percentile("rate", quantile).alias(name)
                for name, quantile in _INTERVAL_QUANTILES.items()
            ]
        )
    )
    rates = clinic_totals.withColumn("no_show_rate", ratio("misses", "intended_visits"))
    return join_on(rates, bounds, ["clinic"], "left", null_safe=True)


def _compute_bootstrap_rates(histogram: DataFrame, replicates: int) -> DataFrame:
    """Compute the no-show rate per clinic and replicate using the Poisson bootstrap.

    Each histogram bin is sampled independently and seeded by its own key, so no task needs all of
    a clinic's rows and the results are deterministic.
    """
    key_cols = ("clinic", "intended_visits", "misses")
    no_shows, visits = (
        F.sum(col("drawn") * col(name)) for name in ("misses", "intended_visits")
    )
    return (
        histogram.repartition(
            get_shuffle_partitions(histogram.sparkSession), F.hash(*key_cols)
        )
        .withColumn("replicate", explode(sequence(lit(1), lit(replicates))))
        .withColumn("drawn", poisson(col("patients"), *key_cols, "replicate"))
        .groupBy("clinic", "replicate")
        .agg(ratio(no_shows, visits).alias("rate"))
    )
