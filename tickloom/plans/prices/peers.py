"""Find tickers with correlated returns. Each function takes bars with return columns."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.dates import is_in_dates
from tickloom.operators import correlation
from tickloom.operators.skew import find_hot_keys, salted_join
from tickloom.operators.vectors import collect_series
from tickloom.storage import materialize


def collect_return_series(bars: DataFrame) -> DataFrame:
    """Return one row per ticker with `date` and `log_return` arrays and its latest industry."""
    industry = F.max_by("industry", "date").alias("industry")
    return collect_series(
        bars, "ticker", ["log_return"], industry, where=F.isnotnull("log_return")
    )


def find_industry_peers(
    bars: DataFrame, start: dt.date, end: dt.date, top_n: int = 3, min_days: int = 40
) -> DataFrame:
    """Find each ticker's most correlated industry peers from `start` through `end`."""
    series = materialize(
        collect_return_series(bars.filter(F.col("date").between(start, end))), "returns"
    )
    top_peers = correlation.find_top_peers(
        series, "ticker", "log_return", "industry", top_n, min_days
    )
    return top_peers.select(
        "ticker", "rank", "industry", "peer", "common_days", "correlation"
    )


def find_correlated_groups(
    bars: DataFrame, min_correlation: float = 0.8, min_days: int = 60
) -> DataFrame:
    """Group each industry's tickers into connected components of the return correlation graph."""
    series = materialize(collect_return_series(bars), "returns")
    components = correlation.find_correlated_components(
        series, "ticker", "log_return", "industry", min_correlation, min_days
    )
    components = materialize(components, "groups")
    sizes = components.groupBy("component").count()
    components = salted_join(
        components, sizes, find_hot_keys(components, ["component"]), ["ticker"]
    )
    return series.join(components, "ticker", "left").selectExpr(
        "ticker",
        "coalesce(component, ticker) AS group_ticker",
        "coalesce(count, 1) AS group_size",
        "coalesce(links, 0) AS links",
    )


def find_similar_tickers(
    bars: DataFrame,
    days: Sequence[dt.date],
    top_n: int = 5,
    min_correlation: float = 0.7,
) -> DataFrame:
    """Find each ticker's top peers across the market, among tickers with a return on all `days`.

    The search is approximate: it misses about 1% of pairs near the correlation threshold.
    """
    series = collect_return_series(bars.filter(is_in_dates("date", days))).drop(
        "industry"
    )
    complete_series = series.filter(f"size(date) = {len(days)}")
    top_peers = correlation.find_approximate_top_peers(
        complete_series, "ticker", "log_return", top_n, min_correlation
    )
    return top_peers.select("ticker", "peer", "rank", "correlation")
