"""Text and array column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    zeroifnull,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimizer may inline a projected column into a lambda, where it is recomputed for every
    array element. It never inlines a lambda's own variable.
    """
    return transform(array(value), lambda x: body(x))[0]


def running_sums(array_col: Column) -> Column:
    """Compute the cumulative sums of an integer array in O(log n) passes."""

    def add_shifted_sums(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return transform(acc, lambda x, i: x + zeroifnull(get(acc, i - offset)))

    def compute_prefix_sums(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, values, add_shifted_sums)

    return let(array_col, compute_prefix_sums)
