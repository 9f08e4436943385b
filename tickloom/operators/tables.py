"""General-purpose DataFrame utilities."""

import datetime as dt
import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.columns import quoted
from tickloom.session import get_target_task_count, get_rows_per_task
from tickloom.storage import materialize


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid launching Python tasks."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return `df` unchanged, or raise a ValueError listing the missing columns."""
    if missing := [name for name in columns if name not in df.columns]:
        raise ValueError(
            f"absent columns: {', '.join(missing)} (found: {', '.join(df.columns)})"
        )
    return df


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike `DataFrame.drop`, raise an error if a column is missing."""
    return require_columns(df, columns).drop(*columns)


def filter_by_values(
    df: DataFrame, column: str, allowed: Sequence[str] | DataFrame | None
) -> DataFrame:
    """Keep rows whose `column` is in `allowed`, a list or a DataFrame with the same column.

    If `allowed` is None, all rows are kept.
    """
    if allowed is None:
        return df
    if isinstance(allowed, DataFrame):
        # Adaptive execution splits a skewed key only if both sides come directly from a shuffle.
        # The null-safe condition forces another shuffle of the allowed values after `distinct`.
        allowed_df = allowed.select(F.col(column).alias("_listed")).dropna().distinct()
        return df.join(
            allowed_df, F.col(column).eqNullSafe(F.col("_listed")), "left_semi"
        )
    return df.where(
        F.col(column).isin([allowed] if isinstance(allowed, str) else list(allowed))
    )


def union_all_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like `withColumn`, but evaluate an expensive expression once for later filters or loops.

    Spark inlines a projected expression into every predicate that uses it, which would parse
    each string several times. It does not inline the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest `order_col` per key, plus `extra_aggs`.

    `order_col` must have no ties. Uses an aggregation rather than a window, so duplicates are
    reduced before the shuffle.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    latest_aggs = [
        F.expr(f"max_by({name}, {quoted(order_col)}) AS {name}") for name in value_cols
    ]
    return df.groupBy(*keys).agg(*latest_aggs, *extra_aggs)


def collect_distinct_dates(df: DataFrame, column: str) -> list[dt.date]:
    """Collect a column's distinct non-null dates, sorted. The date range bounds the result size."""
    return sorted(day for (day,) in df.select(column).distinct().collect() if day)


def join_by_day(
    df: DataFrame, daily_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join `daily_df`, which has at most one narrow row per value of the date column `on`.

    `daily_df` is bounded at 36,525 rows per century, regardless of the number of tickers or curves.
    It is materialized first so that Spark knows its actual size: if it can be broadcast, `df`
    keeps its partitioning; otherwise both sides are shuffled.
    """
    return df.join(materialize(daily_df, "one-per-day"), on, how)


def repartition_for_parallelism(
    df: DataFrame, *keys: str, row_count: int = 0
) -> DataFrame:
    """Repartition small but compute-heavy data, which Spark would coalesce, across all cores.

    Given `row_count`, also create enough partitions to cap each at about `get_rows_per_task` rows.
    """
    spark = df.sparkSession
    return df.repartition(
        max(
            get_target_task_count(spark),
            math.ceil(row_count / get_rows_per_task(spark)),
        ),
        *keys,
    )


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by `keys` for a window or aggregation, targeting `get_rows_per_task` rows each.

    Spark sizes tasks by compressed bytes, although rows are many times larger once sorted, and
    never exceeds the session's shuffle partition count. Small inputs are returned unchanged.
    """
    spark = df.sparkSession
    if row_count <= get_rows_per_task(spark):
        return df
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(
        cores * math.ceil(row_count / get_rows_per_task(spark) / cores), *keys
    )
