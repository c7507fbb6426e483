"""Join decisions computed on narrow tables back to the full document rows.

The join key is ``doc_id`` plus a hash of the text, so decisions match the correct row even when
ids are null or duplicated. Rows with the same id and text get the same decision.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from slotledger.llm.expressions import text_or_empty
from slotledger.operators.frames import materialize

DOCUMENT_KEY = ("doc_id", "text_hash")

# Each key is a few fixed-width columns, so the broadcast hash table is about 100 MB at this limit.
MAX_BROADCAST_KEYS = 1_000_000


def text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def join_decisions(
    df: DataFrame, decisions: DataFrame, key: Mapping[str, Column], how: str
) -> tuple[DataFrame, Column]:
    """Join ``decisions`` to ``df`` using null-safe equality.

    ``key`` maps column names in ``decisions`` to expressions over ``df``. Returns the joined
    DataFrame and the decision struct column, which is named to avoid collisions with ``df``.
    """
    col_name = "_decision"
    while col_name in map(str.lower, df.columns):
        col_name += "_"
    decision = col(col_name)
    condition = reduce(
        and_, (expr.eqNullSafe(decision[field]) for field, expr in key.items())
    )
    return (
        df.join(decisions.select(struct("*").alias(col_name)), condition, how),
        decision,
    )


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter ``df`` with a semi or anti join on all columns of ``keys``, which must be fixed-width.

    The keys are counted first. Up to ``MAX_BROADCAST_KEYS`` are broadcast to avoid shuffling the
    wide rows of ``df``; larger key sets use a shuffle join.
    """
    keys = materialize(keys)
    if keys.count() <= MAX_BROADCAST_KEYS:
        keys = broadcast(keys)
    join_key = {
        name: text_hash() if name == "text_hash" else col(name) for name in keys.columns
    }
    return join_decisions(df, keys, join_key, how)[0]


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Remove the documents listed in ``rejected`` from ``docs``, preserving all columns."""
    return filter_by_keys(docs, rejected.select(*DOCUMENT_KEY), "anti")
