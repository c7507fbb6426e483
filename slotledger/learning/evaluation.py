"""Evaluation metrics for predicted no-show probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log, when

from slotledger.functions.rates import ratio, total
from slotledger.operators.running import sum_before, with_running_in_blocks


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics for ``miss_probability``, ignoring rows with a null ``is_miss``.

    ``constant_log_loss`` is a baseline: the log loss of always predicting the observed rate.
    """
    is_no_show = col("is_miss")
    probability = col("miss_probability")
    stats_by_score = (
        predictions.filter(is_no_show.isNotNull())
        .groupBy(lit(True).alias("is_scored"), probability)
        .agg(
            count_if(is_no_show).alias("missed"),
            count_if(~is_no_show).alias("kept"),
            F.sum(probability).alias("expected"),
            F.sum(-log(when(is_no_show, probability).otherwise(1 - probability))).alias(
                "loss"
            ),
        )
    )
    positives = col("missed")
    negatives = col("kept")
    ranked_scores = with_running_in_blocks(
        stats_by_score, ["is_scored"], [probability], kept_below=sum_before(negatives)
    )
    visits = total(positives + negatives)
    rate = ratio(F.sum(positives), visits)
    return ranked_scores.withColumn(
        "outranked", positives * (col("kept_below") + negatives / 2)
    ).agg(
        visits.alias("visits"),
        rate.alias("miss_rate"),
        ratio(F.sum("expected"), visits).alias("mean_probability"),
        ratio(F.sum("loss"), visits).alias("log_loss"),
        (-rate * log(rate) - (1 - rate) * log(1 - rate)).alias("constant_log_loss"),
        ratio(ratio(F.sum("outranked"), F.sum(positives)), F.sum(negatives)).alias(
            "area_under_roc"
        ),
    )
