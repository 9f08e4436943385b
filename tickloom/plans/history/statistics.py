"""Per-ticker statistics relating volume to returns, and approximate active ticker counts."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.dates import day_as_written
from tickloom.functions.numbers import correlation, has_multiple_values
from tickloom.operators.ordered import with_ranks
from tickloom.operators.skew import HotKeys
from tickloom.operators.tables import (
    with_column_computed_once,
    repartition_by_row_count,
)
from tickloom.plans.history.features import VOLUME_FEATURES, build_target_pairs

_MIN_PAIRS = 3


def compute_return_correlations(features: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Compute per-ticker Pearson and Spearman correlations of each volume feature with the return.

    Values equal to 12 decimal places are tied and get their average rank. `hot_keys` identifies
    tickers too large to rank in one task. All other tickers are shuffled in wide format and only
    unpivoted into pairs in the task that ranks them.
    """
    unskewed = features.filter(~hot_keys.holds()) if hot_keys else features
    unskewed = repartition_by_row_count(
        unskewed, hot_keys.total_rows * len(VOLUME_FEATURES), "ticker"
    )
    result = _compute_correlations(unskewed, replace(hot_keys, pieces_by_hash={}))
    return (
        result.unionByName(
            _compute_correlations(features.filter(hot_keys.holds()), hot_keys)
        )
        if hot_keys
        else result
    )


def _compute_correlations(features: DataFrame, hot_keys: HotKeys) -> DataFrame:
    pairs = build_target_pairs(features).selectExpr(
        "row_id",
        "ticker",
        "feature",
        "value",
        "log_returns",
        "rint(value * 1e12) AS x",
        "rint(log_returns * 1e12) AS y",
    )
    ranked = with_ranks(
        pairs, hot_keys, ["x", "y"], "row_id", within=["feature"]
    ).withColumns(
        {
            name: F.expr(f"({name}_below + 1 + {name}_through) / 2")
            for name in ("x", "y")
        }
    )
    is_defined = (
        (F.count("*") >= _MIN_PAIRS)
        & has_multiple_values("x")
        & has_multiple_values("y")
    )
    return ranked.groupBy("ticker", "feature").agg(
        F.count("*").alias("pairs"),
        F.when(is_defined, correlation("value", "log_returns")).alias("pearson"),
        F.when(is_defined, correlation("x", "y")).alias("spearman"),
    )


def compute_quintile_returns(features: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Summarize returns by ticker and quintile of lagged volume change. Ties share a quintile."""
    rows = features.selectExpr(
        "row_id", "ticker", "log_returns", "lagged_volume_change AS change"
    )
    quintile = F.expr("int(1 + 5 * change_below DIV group_rows) AS quintile")
    return (
        with_ranks(rows.dropna(), hot_keys, ["change"], "row_id")
        .groupBy("ticker", quintile)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(change) AS min_change"),
            F.expr("max(change) AS max_change"),
            F.expr("avg(log_returns) AS mean_return"),
            F.expr("count_if(log_returns > 0) / count(*) AS up_share"),
        )
    )


def estimate_active_tickers(history: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct tickers with positive volume per country by month, year and `all`.

    One scan builds monthly Theta sketches, which are merged into yearly and overall counts. Counts
    are exact up to `2 ** sketch_bits` tickers; above that, the default has about 0.8% error.
    """
    traded = history.filter("ticker IS NOT NULL AND country IS NOT NULL AND volume > 0")
    monthly_sketches = (
        with_column_computed_once(traded, "day", day_as_written("date"))
        .filter("day IS NOT NULL")
        .groupBy("country", F.trunc("day", "month").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg(F.xxhash64("ticker"), sketch_bits).alias("sketch"),
        )
    )
    periods = F.expr(
        "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')"
    )
    ticker_count = F.theta_sketch_estimate(F.theta_union_agg("sketch", sketch_bits))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("country", "period")
        .agg(F.sum("rows").alias("row_count"), ticker_count.alias("tickers"))
    )
