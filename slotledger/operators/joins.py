"""Equi-join helpers, including a many-to-one lookup that salts hot keys to handle skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, sequence, when

from slotledger.operators.frames import materialize
from slotledger.operators.skew import build_hot_key_predicate, get_shuffle_partitions

# Salts hash to arbitrary partitions, so an even distribution needs several per partition.
_SALTS_PER_PARTITION = 4


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Join on shared column names, keeping the left side's join keys and column order.

    With ``null_safe``, null keys match each other, as they do in ``groupBy``.
    """
    key_aliases = {name: f"_right_{name}" for name in on}
    equals = Column.eqNullSafe if null_safe else Column.__eq__
    condition = reduce(and_, (equals(col(a), col(b)) for a, b in key_aliases.items()))
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[Column | str] = ("appointment_id",),
    null_safe: bool = False,
    likely_small: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-one join that tolerates skew in ``left``. Keys in ``right`` must be unique.

    If either side is within Spark's broadcast threshold, the other is not shuffled: a small
    ``right`` is broadcast, and a small ``left`` filters ``right`` during the scan. Otherwise, hot
    keys in ``left`` (including null) are salted with a hash of ``spread_by``, and only the
    ``right`` rows for those keys are replicated across the salts.

    Args:
        how: left, inner, semi or anti.
        spread_by: left columns used to derive the salt. They must vary within a key and be
            deterministic across task retries.
        likely_small: hint that ``right`` is usually much smaller than Spark estimates, e.g. after
            a selective aggregation. It is then materialized to get its actual size before a
            broadcast is ruled out.
        keys_from: a DataFrame with the same keys as ``left`` that is cheaper to sample.
    """
    if likely_small and not is_small(right):
        right = materialize(right)
    if is_small(right):
        return join_on(left, right, on, how, null_safe)
    if is_small(left):
        filtered_right = join_on(right, left.select(*on), on, "semi", null_safe)
        return join_on(left, filtered_right, on, how, null_safe)

    is_hot = build_hot_key_predicate(left if keys_from is None else keys_from, on)
    if is_hot is None:
        return join_on(left, right, on, how, null_safe)
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(left.sparkSession)
    salt = when(is_hot, pmod(F.hash(*spread_by), num_salts)).otherwise(0)
    salts = when(is_hot, sequence(lit(0), lit(num_salts - 1))).otherwise(array(lit(0)))
    return join_on(
        left.withColumn("_salt", salt),
        right.withColumn("_salt", explode(salts)),
        [*on, "_salt"],
        how,
        null_safe,
    ).drop("_salt")


def is_small(df: DataFrame) -> bool:
    """Whether Spark's own size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= sql_conf.autoBroadcastJoinThreshold()
