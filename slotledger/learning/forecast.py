"""Four-week forecast of daily no-shows per clinic.

The forecast is a recent weekly level multiplied by a weekday share and a seasonal factor. A single
clinic's daily counts are too sparse to estimate those two factors, so they use a year of history
pooled across all clinics. Outliers, such as a mass-clinic day, are capped first.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    datediff,
    floor,
    least,
    lit,
    median,
    pmod,
    posexplode,
    struct,
    when,
)

from slotledger.functions.rates import total
from slotledger.functions.times import in_period

HORIZON_WEEKS = 4
RECENT_WEEKS = 8

_WEEKS_PER_YEAR = 52

# Prior strengths: the no-show counts at which a clinic's weekday pattern has the same weight as the
# pooled pattern, and at which last year's seasonal change has the same weight as no change.
_WEEKDAY_PRIOR_MISSES = 300
_SEASONAL_PRIOR_MISSES = 400

# Daily counts are capped at twice the weekday's median plus this noise margin.
_NOISE_MISSES = 3


def forecast_misses(slots: DataFrame, start_date: date) -> DataFrame:
    """Return actual, baseline and forecast no-shows per clinic and day from ``start_date``.

    The baseline is the mean for the same weekday over recent weeks. Both the baseline and the
    forecast use only the classified ``slots`` before ``start_date``.
    """
    clinic_stats = _aggregate_weekly_misses(slots, start_date)
    # A clinic that opened during last year's lookback window would inflate the seasonal factor.
    has_full_history = col("first_week") <= -_WEEKS_PER_YEAR - RECENT_WEEKS
    prior_year_expected = (
        total(when(has_full_history, col("recent_then"))) * HORIZON_WEEKS / RECENT_WEEKS
    )
    prior_year_actual = total(when(has_full_history, col("ahead_then")))
    pooled_stats = clinic_stats.agg(
        struct(
            array(*[F.sum(col("year")[day]) + 1 for day in range(7)]).alias("pattern"),
            (
                (prior_year_actual + _SEASONAL_PRIOR_MISSES)
                / (prior_year_expected + _SEASONAL_PRIOR_MISSES)
            ).alias("season"),
        )
    )

    weekday = col("day") % 7
    pooled_share = col("shared.pattern")[weekday] / _sum_weekdays("shared.pattern")
    weekday_share = (col("year")[weekday] + _WEEKDAY_PRIOR_MISSES * pooled_share) / (
        _sum_weekdays("year") + _WEEKDAY_PRIOR_MISSES
    )
    weekly_level = col("recent") / least(-col("first_week"), lit(RECENT_WEEKS))
    return (
        clinic_stats.withColumn("shared", pooled_stats.scalar())
        .select("*", posexplode("ahead").alias("day", "actual_misses"))
        .select(
            "clinic",
            date_add(lit(start_date), "day").alias("visit_date"),
            "actual_misses",
            (col("untrimmed")[weekday] / RECENT_WEEKS).alias("baseline"),
            (weekly_level * weekday_share * col("shared.season")).alias("forecast"),
        )
    )


def _aggregate_weekly_misses(slots: DataFrame, start_date: date) -> DataFrame:
    """Aggregate no-shows over several periods, with one row per clinic open before ``start_date``.

    Weeks and weekdays are relative to ``start_date``. ``year`` and ``untrimmed`` (uncapped recent
    weeks) are arrays indexed by weekday, and ``ahead`` is indexed by forecast day. The ``_then``
    columns cover the same periods a year earlier.
    """
    end_date = start_date + timedelta(weeks=HORIZON_WEEKS)
    daily_counts = (
        slots.filter(
            col("location").isNotNull() & in_period("scheduled_for", None, end_date)
        )
        .groupBy("clinic", datediff("visit_date", lit(start_date)).alias("day"))
        .agg(count_if("is_true_no_show").alias("misses"))
        .withColumns({"week": floor(col("day") / 7), "weekday": pmod("day", 7)})
    )
    weekday_window = Window.partitionBy("clinic", "weekday")
    weekday_median = median(when(col("day") < 0, col("misses"))).over(weekday_window)
    daily_counts = daily_counts.withColumn(
        "trimmed", least("misses", floor(2 * weekday_median) + _NOISE_MISSES)
    )

    def sum_if(count_col: str, condition: Column) -> Column:
        return total(when(condition, col(count_col)))

    def in_weeks(start_week: int, num_weeks: int) -> Column:
        return col("week").between(start_week, start_week + num_weeks - 1)

    def sum_by_weekday(count_col: str, condition: Column) -> Column:
        return array(
            *[
                sum_if(count_col, condition & (col("weekday") == day))
                for day in range(7)
            ]
        )

    horizon_actuals = [
        sum_if("misses", col("day") == day) for day in range(7 * HORIZON_WEEKS)
    ]
    clinic_stats = daily_counts.groupBy("clinic").agg(
        F.min("week").alias("first_week"),
        array(*horizon_actuals).alias("ahead"),
        sum_by_weekday("misses", in_weeks(-RECENT_WEEKS, RECENT_WEEKS)).alias(
            "untrimmed"
        ),
        sum_by_weekday("trimmed", in_weeks(-_WEEKS_PER_YEAR, _WEEKS_PER_YEAR)).alias(
            "year"
        ),
        sum_if("trimmed", in_weeks(-RECENT_WEEKS, RECENT_WEEKS)).alias("recent"),
        sum_if(
            "trimmed", in_weeks(-_WEEKS_PER_YEAR - RECENT_WEEKS, RECENT_WEEKS)
        ).alias("recent_then"),
        sum_if("trimmed", in_weeks(-_WEEKS_PER_YEAR, HORIZON_WEEKS)).alias(
            "ahead_then"
        ),
    )
    return clinic_stats.filter(col("first_week") < 0)


def _sum_weekdays(array_col: str) -> Column:
    return sum(col(array_col)[day] for day in range(7))
