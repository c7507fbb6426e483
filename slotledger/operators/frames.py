"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    grouping_id,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotledger.functions.rates import total
from slotledger.sources.files import scratch_path, short_lived_scratch


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def stack_columns(dfs_by_source: Mapping[int, DataFrame]) -> DataFrame:
    """Union same-typed single-column DataFrames as ``value``, with their keys as ``source``."""
    return union_all(
        df.toDF("value").withColumn("source", lit(source))
        for source, df in dfs_by_source.items()
    )


def sum_by_key(dfs: Iterable[DataFrame], key: Sequence[str] = ()) -> DataFrame:
    """Union the DataFrames and sum each non-key column per key, defaulting to 0.

    This combines counts from different tables without a join. Null keys are grouped together.
    """
    unioned_df = union_all(dfs)
    sums = [total(name).alias(name) for name in unioned_df.columns if name not in key]
    return unioned_df.groupBy(*key).agg(*sums)


def daily_balances(delta_dfs: Iterable[DataFrame], date_col: str) -> DataFrame:
    """Sum each non-date column per day and add its running total as ``<column>_to_date``.

    Rows with a null date form the opening balance and produce no output row. The unpartitioned
    window only processes daily sums, so its size depends on the number of days, not input rows.
    """
    daily_df = sum_by_key(delta_dfs, [date_col])
    window = Window.orderBy(date_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    balances = {
        f"{name}_to_date": F.sum(name).over(window) for name in daily_df.columns[1:]
    }
    return daily_df.withColumns(balances).where(col(date_col).isNotNull())


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its size."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    schema = schema.toNullable()
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def explode_mappings(mappings: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator expression that explodes each row into one row per name-value mapping."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in mapping.items()])
        for mapping in mappings
    ]
    return inline(array(*structs))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics. The directory is removed when the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch data."""
    path = scratch_path(spark, "step")
    with short_lived_scratch(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def max_row_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order`` values (nulls sort lowest).

    Uses an aggregate instead of a window, so each task shuffles only one row per key. The
    remaining columns break ties, which makes the result deterministic.
    """
    other_cols = [name for name in df.columns if name not in (*key, *order)]
    max_df = df.groupBy(*key).agg(F.max(struct(*order, *other_cols)).alias("_best"))
    return max_df.select(*key, "_best.*").select(df.columns)


def with_subtotals(
    df: DataFrame,
    levels: Mapping[str, Sequence[str]],
    measures: Sequence[Column],
    label: str = "level",
) -> DataFrame:
    """Aggregate ``df`` over each named grouping set in ``levels``.

    The ``label`` column holds the level name, which distinguishes subtotal nulls from nulls in
    the data. A level with no dimensions yields one grand total row, even if ``df`` is empty.
    """
    dimensions = list(dict.fromkeys(name for dims in levels.values() for name in dims))
    grouping_sets = {level: list(dims) for level, dims in levels.items() if dims}

    def is_level(dims: Sequence[str]) -> Column:
        bits = "".join("0" if dimension in dims else "1" for dimension in dimensions)
        return grouping_id() == int(bits, 2)

    level = coalesce(
        *[when(is_level(dims), name) for name, dims in grouping_sets.items()]
    )
    subtotals_df = df.groupingSets(list(grouping_sets.values()), *dimensions).agg(
        level.alias(label), *measures
    )
    grand_total_dfs = [
        df.agg(*measures).withColumn(label, lit(name))
        for name, dims in levels.items()
        if not dims
    ]
    result_df = union_all([subtotals_df, *grand_total_dfs])
    return result_df.select(
        label, *[name for name in result_df.columns if name != label]
    )
