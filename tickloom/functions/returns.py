"""Return calculations for price bars. None of them adjusts for splits.

Dividends are paid to overnight holders, so they are included in every return measured from the
previous close. Those returns are null if the dividend is null.
"""

from pyspark.sql import Column

from tickloom.functions.columns import ColumnLike, as_column
from tickloom.functions.numbers import log_change, relative_change


def simple_return(
    close: ColumnLike, dividends: ColumnLike, previous_close: ColumnLike
) -> Column:
    """Compute the close-to-close return, including dividends."""
    return relative_change(as_column(close) + as_column(dividends), previous_close)


def log_return(
    close: ColumnLike, dividends: ColumnLike, previous_close: ColumnLike
) -> Column:
    """Compute the close-to-close log return, including dividends."""
    return log_change(as_column(close) + as_column(dividends), previous_close)


def overnight_log_return(
    open_: ColumnLike, dividends: ColumnLike, previous_close: ColumnLike
) -> Column:
    """Compute the close-to-open log return, including dividends."""
    return log_return(open_, dividends, previous_close)


def intraday_log_return(open_: ColumnLike, close: ColumnLike) -> Column:
    """Compute the open-to-close log return."""
    return log_change(close, open_)
