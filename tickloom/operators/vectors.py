"""Utilities for time series stored as one array per row and processed with NumPy inside tasks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows passed to NumPy at a time. Bounds task memory regardless of Spark's batch size.
CHUNK_ROWS = 512

# Key column values, paired with a batch of consecutive rows that share them.
KeyedBatch = tuple[tuple[pa.Scalar, ...], pa.RecordBatch]


def collect_series(
    df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    *extra_aggs: Column,
    where: Column | None = None,
) -> DataFrame:
    """Collect `date` and `value_cols` into date-ordered arrays per key, plus `extra_aggs`.

    `df` must have at most one row per key and date, so that the date range bounds array size.
    Rows that fail `where` are excluded from the arrays but still included in `extra_aggs`.
    """
    point = F.struct("date", *value_cols)
    points = F.sort_array(
        F.collect_list(point if where is None else F.when(where, point))
    )
    series_df = df.groupBy(key).agg(points.alias("_points"), *extra_aggs)
    return series_df.select(
        "*", *[f"_points.{name}" for name in ("date", *value_cols)]
    ).drop("_points")


def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            yield batch.slice(start, CHUNK_ROWS)


def split_batches_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[KeyedBatch]:
    """Split batches wherever any of the `keys` changes. Keys must be non-null."""
    for batch in filter(len, batches):
        key_changes = [
            np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys
        ]
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.any(key_changes, axis=0)) + 1), len(batch)]
        ):
            yield tuple(batch[key][start] for key in keys), batch[start:end]


def rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of `batch_size`. Only the last batch may be smaller."""
    buffer = []
    for batch in batches:
        while len(batch) >= (rows_needed := batch_size - sum(map(len, buffer))):
            yield pa.concat_batches([*buffer, batch[:rows_needed]])
            buffer, batch = [], batch[rows_needed:]
        buffer.append(batch)
    if any(map(len, buffer)):
        yield pa.concat_batches(buffer)


def flat(list_array: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened values, with NaN for null, and the length of each list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten().to_numpy(zero_copy_only=False),
        list_array.value_lengths().to_numpy(),
    )


def padded(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a list column to a NaN-padded matrix with one row per list."""
    values, lengths = flat(list_array)
    matrix = np.full((len(lengths), lengths.max(initial=0)), np.nan)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def to_daily_matrix(
    series: pa.RecordBatch | pa.Table,
    value_col: str,
    calendar: np.ndarray | None = None,
) -> np.ndarray:
    """Convert series to a matrix with one column per date in `calendar` (default: their dates)."""
    (dates, lengths), (values, _) = flat(series["date"]), flat(series[value_col])
    calendar = np.unique(dates) if calendar is None else calendar
    matrix = np.full((len(lengths), len(calendar)), np.nan)
    matrix[
        np.repeat(np.arange(len(lengths)), lengths), np.searchsorted(calendar, dates)
    ] = values
    return matrix


def sum_over_chunks(
    df: DataFrame,
    statistic_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum per-chunk arrays of a fixed `shape` element-wise, within and then across partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            map(statistic_fn, iter_chunks(batches)), np.zeros(shape)
        ).ravel()
        yield pa.record_batch(
            {"cell": np.arange(partial_sum.size), "value": partial_sum}
        )

    partial_sums_df = df.mapInArrow(sum_partition, "cell bigint, value double")
    cell_sums = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return total
