"""Uniqueness and referential integrity checks for IDs and links in the raw feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, spark_partition_id, when

from slotledger.functions.rates import total
from slotledger.operators.frames import (
    materialize,
    explode_mappings,
    stack_columns,
    union_all,
)
from slotledger.operators.joins import lookup
from slotledger.sources.feeds import Feeds

# A (table name, column name) pair.
FeedColumn = tuple[str, str]

# Columns where duplicate values should be investigated.
EXPECTED_UNIQUE = (
    ("raw_patients", "patient_id"),
    ("raw_doctors", "doctor_id"),
    ("raw_appointments", "appointment_id"),
    ("raw_appointments", "rescheduled_to_id"),
    ("raw_appointments", "rescheduled_from_id"),
    ("raw_billing", "billing_id"),
    ("review_decisions", "appointment_id"),
)

# Maps each parent key to the foreign keys that reference it.
FOREIGN_KEYS = {
    ("raw_patients", "patient_id"): (
        ("raw_appointments", "patient_id"),
        ("raw_billing", "patient_id"),
    ),
    ("raw_doctors", "doctor_id"): (("raw_appointments", "doctor_id"),),
    ("raw_appointments", "appointment_id"): (
        ("raw_appointments", "rescheduled_to_id"),
        ("raw_appointments", "rescheduled_from_id"),
        ("raw_billing", "appointment_id"),
        ("review_decisions", "appointment_id"),
    ),
}


def find_duplicate_keys(
    feeds: Feeds, columns: Sequence[FeedColumn] = EXPECTED_UNIQUE
) -> DataFrame:
    """Return each column's duplicate non-null values with their total and distinct row counts.

    Keys are counted first, so only rows with a duplicate key need a full-row comparison.
    """
    key = ["source", "value"]
    counts = _stack_key_values(feeds, columns).dropna().groupBy(key).count()
    duplicate_keys = materialize(counts.filter(col("count") > 1).select(key))

    def count_row_variants(table: str) -> DataFrame:
        values = explode_mappings(
            {"source": source_index, "value": col(column)}
            for source_index, (source_table, column) in enumerate(columns)
            if source_table == table
        )
        keyed_rows = (
            feeds.read(table).select(values, "*").filter(col("value").isNotNull())
        )
        # Identical rows can differ only by partition, so the partition ID is enough for salting.
        duplicates = lookup(
            keyed_rows, duplicate_keys, key, "semi", spread_by=[spark_partition_id()]
        )
        return duplicates.groupBy(keyed_rows.columns).count().select(*key, "count")

    table_name, column_name = (
        lit(list(names))[col("source")] for names in zip(*columns)
    )
    return (
        union_all(map(count_row_variants, dict(columns)))
        .groupBy(
            table_name.alias("table_name"),
            column_name.alias("column_name"),
            col("value").alias("key_value"),
        )
        .agg(F.sum("count").alias("occurrences"), count("*").alias("distinct_rows"))
    )


def orphan_counts(
    feeds: Feeds, foreign_keys: Mapping[FeedColumn, Sequence[FeedColumn]] = FOREIGN_KEYS
) -> DataFrame:
    """Count rows, nulls and values missing from the parent table for each foreign key."""
    counts = union_all(
        _count_orphans_for_parent(feeds, key, children)
        for key, children in foreign_keys.items()
    )
    return counts.withColumn(
        "status", when(col("orphan_rows") == 0, "pass").otherwise("error")
    )


def _count_orphans_for_parent(
    feeds: Feeds, parent: FeedColumn, children: Sequence[FeedColumn]
) -> DataFrame:
    """Count orphans by aggregating the parent and child keys together, avoiding join skew."""
    value_counts = (
        _stack_key_values(feeds, [parent, *children])
        .groupBy("value")
        .agg(
            *[
                count_if(col("source") == source_index).alias(f"rows_{source_index}")
                for source_index in range(1 + len(children))
            ]
        )
    )
    is_null = col("value").isNull()
    is_orphan = ~is_null & (col("rows_0") == 0)
    child_metrics = []
    for source_index, (table, column) in enumerate(children, start=1):
        row_count = col(f"rows_{source_index}")
        child_metrics.append(
            {
                "child_table": table,
                "child_column": column,
                "parent_table": parent[0],
                "child_rows": total(row_count),
                "null_rows": total(when(is_null, row_count)),
                "orphan_rows": total(when(is_orphan, row_count)),
                "orphan_values": count_if(is_orphan & (row_count > 0)),
            }
        )
    return value_counts.agg(explode_mappings(child_metrics))


def _stack_key_values(feeds: Feeds, columns: Sequence[FeedColumn]) -> DataFrame:
    key_dfs = (feeds.read(table).select(column) for table, column in columns)
    return stack_columns(dict(enumerate(key_dfs)))
