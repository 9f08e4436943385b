"""Window function helpers. The `window` argument must define partitioning and ordering."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnLike


def expanding_window(window: WindowSpec) -> WindowSpec:
    """Return a frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, 0)


def trailing_window(window: WindowSpec, num_rows: int) -> WindowSpec:
    """Return a frame of `num_rows` rows ending at the current row."""
    return window.rowsBetween(1 - num_rows, 0)


def stddev_if_complete(
    value: ColumnLike, size: int, frame: WindowSpec | None = None
) -> Column:
    """Compute the sample stddev of a frame or group; null unless it has `size` non-null values."""
    count = F.count(value)
    stddev = F.stddev_samp(value)
    if frame is not None:
        count = count.over(frame)
        stddev = stddev.over(frame)
    return F.when(count == size, stddev)


def rolling_std(value: ColumnLike, num_rows: int, window: WindowSpec) -> Column:
    """Compute the sample stddev of the last `num_rows` rows; null if any value is missing."""
    return stddev_if_complete(value, num_rows, trailing_window(window, num_rows))
