"""Range joins over a trailing window of calendar days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.skew import HotKeys, salted_join


def lookback_join(
    anchors: DataFrame,
    history: DataFrame,
    key: str,
    lookback_days: int,
    hot_keys: HotKeys | None = None,
    salt_columns: Sequence[str] = (),
) -> DataFrame:
    """Join each anchor on `key` to history rows dated 0 to `lookback_days` days before its `as_of`.

    Dates are bucketed into blocks the length of the window, and each history row is replicated to
    its own block and the next. This turns the range join into an equi-join in which an anchor
    matches at most two blocks of rows, however long the history. The result keeps the `block`
    column: grouping by it along with the key and `as_of` reuses the join's partitioning. Pass
    `hot_keys` to salt the join if the anchors are skewed by key.
    """
    anchors = anchors.withColumn(
        "block", F.expr(f"floor(unix_date(as_of) / {lookback_days + 1})")
    )
    block_expr = f"floor(unix_date(date) / {lookback_days + 1})"
    history = history.withColumn(
        "block", F.expr(f"explode(array({block_expr}, {block_expr} + 1))")
    )
    if hot_keys:
        candidates = salted_join(
            anchors, history, hot_keys, salt_columns, also_on=["block"]
        )
    else:
        candidates = anchors.join(history, [key, "block"])
    return candidates.filter(f"date_diff(as_of, date) BETWEEN 0 AND {lookback_days}")
