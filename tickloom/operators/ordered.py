"""Skew-tolerant window operations (lags and ranks) for data with hot keys.

A standard window sorts each key in a single task. Here a hot key is range-partitioned into slices
at sampled boundaries, and each slice receives the overlap rows or row counts it needs from the
preceding slices. Sampling affects only the boundaries; results are exact. Without hot keys, the
plan is a standard window.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnLike, as_column
from tickloom.operators.skew import HotKeys
from tickloom.operators.tables import (
    repartition_by_row_count,
    repartition_for_parallelism,
    union_all_by_name,
)
from tickloom.storage import materialize

_SAMPLES_PER_SLICE = 32
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class _SliceBoundaries:
    """Evenly spaced range boundaries for hot keys, each the sort key of an actual row.

    A fixed number of rows is sampled per split, so the number of boundaries is bounded.
    """

    def __init__(self, df: DataFrame, order_by: Sequence[ColumnLike], hot: HotKeys):
        self._place = F.struct(
            *[as_column(column).alias(f"p{i}") for i, column in enumerate(order_by)]
        )
        stride = min(_SAMPLES_PER_SLICE, hot.piece_rows)
        sorted_samples = F.sort_array(F.collect_list(self._place))
        boundaries = F.filter(
            sorted_samples, lambda _, index: (index + 1) % stride == 0
        )
        boundaries_df = df.sample(stride / hot.piece_rows, seed=0).agg(
            boundaries.alias("places")
        )
        boundaries_json = F.transform(
            "places", lambda boundary: F.to_json(boundary, _LOSSLESS_JSON_OPTIONS)
        )
        self._texts = list(
            dict.fromkeys(boundaries_df.select(boundaries_json).first()[0])
        )
        self._type = boundaries_df.schema["places"].dataType

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, the number of boundaries at or before each row.

        Uses a binary search with one projection per step, which keeps it in generated code.
        """
        df = df.withColumn("_slice", F.lit(0))
        for level in reversed(range(len(self._texts).bit_length())):
            midpoints = self._literal(self._texts[2**level - 1 :: 2 ** (level + 1)])
            in_upper_half = (F.get(midpoints, "_slice") <= self._place).eqNullSafe(True)
            df = df.withColumn(
                "_slice", F.expr("2 * _slice") + in_upper_half.cast("int")
            )
        return df

    def is_on_cut(self) -> Column:
        """Return whether a row's sort key equals the lower boundary of its `_slice`."""
        return F.get(self._literal(self._texts), F.expr("_slice - 1")).eqNullSafe(
            self._place
        )

    def _literal(self, json_values: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(json_values)}]"), self._type, _LOSSLESS_JSON_OPTIONS
        )


def apply_series_window(
    df: DataFrame,
    hot: HotKeys,
    order_by: Sequence[ColumnLike],
    lookback: int,
    window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply `window_fn(df, window)` per key in ascending `order_by` order, which must have no ties.

    `window_fn` adds columns that look back at most `lookback` rows. Each slice of a hot key is
    padded with the trailing rows of the preceding slices, and this overlap is dropped afterwards.
    """
    keys = list(hot.columns)
    if not hot:
        df = repartition_by_row_count(df, hot.total_rows, *keys)
        return window_fn(df, Window.partitionBy(*keys).orderBy(*order_by))

    sliced_df = _SliceBoundaries(
        df.filter(hot.holds()), [*keys, *order_by], hot
    ).with_slice(df)
    slice_window = Window.partitionBy(*keys, "_slice")
    descending_window = slice_window.orderBy(
        *[as_column(column).desc() for column in order_by]
    )
    # Each slice contains at least its boundary row, so the previous `lookback` slices are enough.
    overlap_df = (
        sliced_df.filter(hot.holds())
        .withColumn("_from_end", F.row_number().over(descending_window))
        .filter(f"_from_end <= {lookback}")
        .withColumn(
            "_slice", F.expr(f"explode(sequence(_slice + 1, _slice + {lookback}))")
        )
    )
    padded_df = repartition_by_row_count(
        union_all_by_name([sliced_df, overlap_df]), hot.total_rows, *keys, "_slice"
    )
    windowed_df = window_fn(padded_df, slice_window.orderBy(*order_by))
    return windowed_df.filter("_from_end IS NULL").drop("_slice", "_from_end")


def with_ranks(
    df: DataFrame,
    hot: HotKeys,
    value_cols: Sequence[str],
    id_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Rank each row within its group by each of `value_cols`.

    Adds `<value>_below` (rows in the group with a smaller value), `<value>_through` (rows with a
    smaller or equal value) and `group_rows`. Groups are defined by the key columns plus the
    low-cardinality columns `within`; none of these may be null.
    """
    group_cols = [*hot.columns, *within]
    if not hot:
        return _rank_whole_groups(df, group_cols, value_cols)
    df = materialize(df.withColumn("_hot", hot.holds()), "to-rank", partition_by="_hot")
    non_hot_df, hot_df = (
        df.filter(condition).drop("_hot") for condition in ("NOT _hot", "_hot")
    )
    ranked_df = hot_df
    for value_col in value_cols:
        ranked_df = _rank_in_slices(
            ranked_df, hot_df, hot, group_cols, value_col, id_col
        )
    non_hot_df = repartition_for_parallelism(
        non_hot_df, *group_cols, row_count=non_hot_df.count()
    )
    return _rank_whole_groups(non_hot_df, group_cols, value_cols).unionByName(ranked_df)


def _rank_whole_groups(
    df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    for value_col in value_cols:
        rank_window = group_window.orderBy(value_col)
        count_below = (F.rank().over(rank_window) - 1).cast("bigint")
        count_through = F.count("*").over(rank_window)
        df = df.withColumns(
            {f"{value_col}_below": count_below, f"{value_col}_through": count_through}
        )
    return df.withColumn("group_rows", F.count("*").over(group_window))


def _rank_in_slices(
    df: DataFrame,
    materialized_df: DataFrame,
    hot: HotKeys,
    group_cols: Sequence[str],
    value_col: str,
    id_col: str,
) -> DataFrame:
    """Rank within each slice, then offset the ranks by the sizes of the preceding slices.

    Sizes are counted on `materialized_df`, which is cheaper to scan. Rows equal to a boundary get
    their own odd-numbered slice, and rows between boundaries an even-numbered one. A very frequent
    value is bound to become a boundary, and since its rows all tie they can be salted.
    """
    boundaries = _SliceBoundaries(materialized_df, [*group_cols, value_col], hot)

    def assign_slices(input_df: DataFrame) -> DataFrame:
        slice_id = F.expr("2 * _slice") - boundaries.is_on_cut().cast("int")
        return boundaries.with_slice(input_df).withColumn("_slice", slice_id)

    # One row per slice, so the size is bounded by the number of boundaries and hot keys.
    group_window = Window.partitionBy(*group_cols)
    slice_sizes_df = (
        assign_slices(materialized_df)
        .groupBy(*group_cols, "_slice")
        .agg(F.count("*").alias("_size"))
        .withColumn("_end", F.sum("_size").over(group_window.orderBy("_slice")))
        .withColumn("_total", F.sum("_size").over(group_window))
    )
    salted_df = assign_slices(df).withColumn(
        "_salt", F.when(F.expr("_slice % 2 = 1"), hot.salt([id_col]))
    )
    partition_cols = [*group_cols, "_slice", "_salt"]
    group_rank_exprs = {
        f"{value_col}_below": F.expr(f"_end - _size + {value_col}_below"),
        f"{value_col}_through": F.expr(
            f"if(_salt IS NULL, _end - _size + {value_col}_through, _end)"
        ),
        "group_rows": F.col("_total"),
    }
    return (
        _rank_whole_groups(
            repartition_for_parallelism(
                salted_df, *partition_cols, row_count=materialized_df.count()
            ),
            partition_cols,
            [value_col],
        )
        .join(F.broadcast(slice_sizes_df), [*group_cols, "_slice"])
        .withColumns(group_rank_exprs)
        .drop("_slice", "_salt", "_size", "_end", "_total")
    )
