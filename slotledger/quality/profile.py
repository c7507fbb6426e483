"""Column profiling with exact counts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, trim, when

from slotledger.functions.statuses import normalize_text
from slotledger.operators.frames import sum_by_key, create_local_df, stack_columns

_TEXT_COUNTS = ("blank_count", "cleaned_distinct_count")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts for each column.

    String columns also get blank and normalized distinct counts. Each column is read once.
    Columns of the same type are aggregated together, so values keep their native type and are
    tagged with an integer index, which is cheaper to shuffle and compare than strings.
    """
    columns = [(table, *column) for table, df in tables.items() for column in df.dtypes]
    by_type = defaultdict(dict)
    for source_index, (table, name, dtype) in enumerate(columns):
        by_type[dtype][source_index] = tables[table].select(name)
    counts = [
        _compute_column_stats(stack_columns(column_dfs), dtype == "string")
        for dtype, column_dfs in by_type.items()
    ]

    spark = counts[0].sparkSession
    zero_counts = create_local_df(
        spark,
        [(source_index, 0, 0) for source_index in range(len(columns))],
        "source int, blank_count bigint, cleaned_distinct_count bigint",
    )
    table_name, column_name, dtype = (
        lit(list(values))[col("source")] for values in zip(*columns)
    )
    return sum_by_key([*counts, zero_counts], ["source"]).select(
        table_name.alias("table_name"),
        column_name.alias("column_name"),
        "row_count",
        "null_count",
        "distinct_count",
        *[when(dtype == "string", col(name)).alias(name) for name in _TEXT_COUNTS],
    )


def _compute_column_stats(stacked_values: DataFrame, is_string: bool) -> DataFrame:
    value, row_count = col("value"), col("count")
    metrics = {
        "row_count": F.sum(row_count),
        "null_count": F.sum(when(value.isNull(), row_count)),
        "distinct_count": count(value),
    }
    if is_string:
        metrics["blank_count"] = F.sum(when(trim(value) == "", row_count))
        metrics["cleaned_distinct_count"] = count_distinct(normalize_text(value))
    value_counts = stacked_values.groupBy("source", "value").count()
    return value_counts.groupBy("source").agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )
