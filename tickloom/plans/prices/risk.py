"""Daily risk metrics per ticker. Input bars must include the measures each function refers to."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.arrays import count_at_most
from tickloom.functions.windows import trailing_window, expanding_window
from tickloom.operators.tables import join_by_day
from tickloom.plans.prices.bars import LONG_WINDOW, ticker_date_window

# Volatilities and volatility differences up to this threshold are treated as rounding error.
ZERO_TOLERANCE = 1e-9

# Weights can reach e ** 500 without a weighted squared return overflowing a double.
_MAX_LOG_WEIGHT = 500

# The 95th percentile of the chi-square distribution with one degree of freedom.
_CHI_SQUARE_95 = 3.841459


def rank_most_volatile(bars: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` tickers by `volatility_p21` per industry and date.

    Spark applies the rank limit per task before the shuffle, so this scales to any industry size.
    """
    window = Window.partitionBy("industry", "date").orderBy(
        F.desc("volatility_p21"), "ticker"
    )
    rank = F.row_number().over(window).alias("rank")
    return (
        bars.dropna(subset=["industry", "volatility_p21"])
        .select("industry", "date", rank, "ticker", "volatility_p21")
        .filter(f"rank <= {top_n}")
    )


def detect_shocks(bars: DataFrame, z_threshold: float = 4.0) -> DataFrame:
    """Find bars whose absolute `log_return` exceeds `z_threshold` times the prior `volatility_p21`.

    Each shock is classified as a `split`, a `spike` (mostly reversed by the next bar), or a `move`.
    """
    lag_lead_columns = {
        "prior_volatility": F.lag("volatility_p21").over(ticker_date_window()),
        "next_return": F.lead("log_return").over(ticker_date_window()),
    }
    kind_sql = """CASE
        WHEN stock_splits > 0 THEN 'split'
        WHEN abs(log_return + next_return) < abs(log_return) / 4 THEN 'spike'
        ELSE 'move' END AS kind"""
    return (
        bars.withColumns(lag_lead_columns)
        .withColumn("score", F.try_divide("log_return", "prior_volatility"))
        .filter(f"prior_volatility > {ZERO_TOLERANCE} AND abs(score) > {z_threshold}")
        .selectExpr(
            "ticker", "date", "log_return", "prior_volatility", "score", kind_sql
        )
    )


def find_high_volatility_periods(bars: DataFrame) -> DataFrame:
    """Find runs of consecutive bars in which `volatility_p21` exceeds `volatility_p60`."""
    is_high_sql = f"coalesce(volatility_p21 - volatility_p60 > {ZERO_TOLERANCE}, false)"
    cumulative_window = expanding_window(ticker_date_window())
    return (
        bars.withColumn("high", F.expr(is_high_sql))
        .withColumns(
            {
                "calm_bars_before": F.expr("count_if(NOT high)").over(
                    cumulative_window
                ),
                "is_last": F.lead("date").over(ticker_date_window()).isNull(),
            }
        )
        .filter("high")
        .groupBy("ticker", "calm_bars_before")
        .agg(
            F.expr("min(date) AS start_date"),
            F.expr("max(date) AS end_date"),
            F.expr("int(count(*)) AS bars"),
            F.expr("max(volatility_p21) AS peak_volatility"),
            F.expr("bool_or(is_last) AS ongoing"),
        )
        .drop("calm_bars_before")
    )


def compute_market_beta(bars: DataFrame, window_size: int = LONG_WINDOW) -> DataFrame:
    """Compute `log_return` beta against the equal-weighted market over `window_size` trailing bars."""
    market_returns = bars.groupBy("date").agg(
        F.avg("log_return").alias("market_return")
    )
    window = trailing_window(ticker_date_window(), window_size)
    slope = F.try_divide(
        F.covar_samp("log_return", "market_return").over(window),
        F.var_samp("market_return").over(window),
    )
    beta = F.when(F.count("log_return").over(window) == window_size, slope)
    with_market = join_by_day(bars, market_returns, "date", "left")
    return with_market.select("ticker", "date", "market_return", beta.alias("beta"))


def value_at_risk(
    bars: DataFrame, window_size: int = LONG_WINDOW, tail_size: int = 3
) -> DataFrame:
    """Compute historical VaR from the `tail_size` worst of the previous `window_size` log returns."""
    prior_window = ticker_date_window().rowsBetween(-window_size, -1)
    tail_sum_sql = " + ".join(f"worst[{index}]" for index in range(tail_size))
    return (
        bars.withColumn("earlier", F.collect_list("log_return").over(prior_window))
        .filter(f"size(earlier) = {window_size}")
        .withColumn("worst", F.sort_array("earlier"))
        .selectExpr(
            "ticker",
            "date",
            "log_return",
            f"worst[{tail_size - 1}] AS value_at_risk",
            f"({tail_sum_sql}) / {tail_size} AS expected_shortfall",
            f"log_return < worst[{tail_size - 1}] - 1e-12 AS breach",
        )
    )


def run_kupiec_test(
    var_estimates: DataFrame, expected_rate: float = 3 / (LONG_WINDOW + 1)
) -> DataFrame:
    """Backtest each ticker's `value_at_risk` with the proportion-of-failures test (Kupiec, 1995).

    A new return falls below the third worst of 60 others with probability 3/61. A ticker is
    `rejected` if its `likelihood_ratio` against `expected_rate` is significant at the 5% level.
    """

    def build_likelihood_term(count: str, rate: float) -> str:
        return f"if({count} = 0, 0, 2 * ({count}) * ln(({count}) / (days * {rate}D)))"

    breach_term = build_likelihood_term("breaches", expected_rate)
    non_breach_term = build_likelihood_term("days - breaches", 1 - expected_rate)
    return (
        var_estimates.dropna(subset="breach")
        .groupBy("ticker")
        .agg(F.expr("count(*) AS days"), F.expr("count_if(breach) AS breaches"))
        .withColumn("breach_share", F.expr("breaches / days"))
        .withColumn("likelihood_ratio", F.expr(f"{breach_term} + {non_breach_term}"))
        .withColumn("rejected", F.col("likelihood_ratio") > _CHI_SQUARE_95)
    )


def with_ewma_volatility(bars: DataFrame, decay: float = 0.94) -> DataFrame:
    """Add `ewma_volatility`, the square root of `v = decay * v + (1 - decay) * log_return ** 2`.

    `v` is initialised to the first squared return. Null returns leave it unchanged.

    Unrolled, `v` is `decay ** n` times a running sum of squares weighted by `decay ** -k`. Those
    weights would overflow over a long history, so they reset in blocks of a few thousand returns,
    carrying over the previous block's total. Older terms have weights below `e ** -500` and are
    dropped.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie strictly between 0 and 1")
    block_size = max(1, int(_MAX_LOG_WEIGHT / -math.log(decay)))
    cumulative_window = expanding_window(ticker_date_window())
    by_block = Window.partitionBy("ticker").orderBy("_stretch")
    within_block = Window.partitionBy("ticker", "_stretch").orderBy("date")
    alpha_sql = f"if(_seen = 1, 1, 1 - {decay}D)"
    carry_sql = f"{decay**block_size}D * coalesce(_carry, 0)"
    variance_sql = f"pow({decay}D, _step) * (coalesce(_sum, 0) + {carry_sql})"
    return (
        bars.withColumn("_seen", F.count("log_return").over(cumulative_window))
        .selectExpr(
            "*", f"_seen DIV {block_size} AS _stretch", f"_seen % {block_size} AS _step"
        )
        .withColumn(
            "_term",
            F.expr(f"{alpha_sql} * log_return * log_return / pow({decay}D, _step)"),
        )
        .withColumn("_sum", F.sum("_term").over(within_block))
        .withColumn("_carry", F.sum("_term").over(by_block.rangeBetween(-1, -1)))
        .withColumn(
            "ewma_volatility", F.expr(f"if(_seen > 0, sqrt({variance_sql}), NULL)")
        )
        .select(*bars.columns, "ewma_volatility")
    )


def estimate_volatility_percentiles(
    bars: DataFrame, num_quantiles: int = 200
) -> DataFrame:
    """Estimate the fraction of each day's tickers with a `volatility_p21` at or below each bar's.

    Each day is summarised by `num_quantiles` quantiles from a mergeable sketch, which avoids
    sorting a whole day in one task. The error is at most `1.2 / num_quantiles`.
    """
    bars = bars.select("ticker", "date", "volatility_p21").dropna()
    probabilities = ", ".join(
        f"{i / num_quantiles}D" for i in range(1, num_quantiles + 1)
    )
    daily_quantiles = bars.groupBy("date").agg(
        F.expr(
            f"percentile_approx(volatility_p21, array({probabilities}), {5 * num_quantiles}) AS quantiles"
        )
    )
    quantile_rank = count_at_most(
        F.col("quantiles"), F.col("volatility_p21"), num_quantiles
    )
    return join_by_day(bars, daily_quantiles, "date").select(
        "ticker",
        "date",
        "volatility_p21",
        (quantile_rank / num_quantiles).alias("percentile"),
    )
