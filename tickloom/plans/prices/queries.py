"""Price analytics queries over the `daily_prices` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.tables import collect_distinct_dates
from tickloom.plans import defaults
from tickloom.plans.curves.interpolation import compute_daily_rates
from tickloom.plans.curves.queries import load_curves
from tickloom.plans.prices import ingest, peers, risk
from tickloom.plans.prices.bars import (
    LONG_WINDOW,
    MEASURES,
    to_bars,
    with_returns,
    with_volatilities,
)
from tickloom.sources.tables import load_table
from tickloom.storage import make_scratch_path


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw price lines."""
    return load_table(spark, data_dir, "daily_prices")


def load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated bars with their returns."""
    return with_returns(to_bars(load_lines(spark, data_dir)))


def load_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated bars with all nine measures. Spark prunes any that are unused."""
    return with_volatilities(load_returns(spark, data_dir))


def daily_prices_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate prices and return the quarantined lines with their rejection reasons."""
    tables = ingest.validate_lines(
        load_lines(spark, data_dir), make_scratch_path(spark, "validation")
    )
    return tables.quarantine.select("row_id", "file_date", "date", "ticker", "reason")


def price_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all day files into a new price table in batches and return its rows."""
    table = ingest.price_table(spark, make_scratch_path(spark, "price-table"))
    return ingest.merge_day_files(load_lines(spark, data_dir), table)


def day_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day file's line counts by timeliness and its maximum delivery delay."""
    return ingest.build_delivery_report(load_lines(spark, data_dir))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more bars with an unchanged close, which bias volatility toward zero."""
    return ingest.find_stale_runs(to_bars(load_lines(spark, data_dir)))


def ticker_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's missing trading days, which make its next return span multiple days."""
    return ingest.find_calendar_gaps(load_lines(spark, data_dir))


def daily_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all nine measures over each ticker's full corrected history."""
    return load_measures(spark, data_dir).select("ticker", "date", *MEASURES)


def volatility_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most volatile tickers per industry and date."""
    return risk.rank_most_volatile(load_measures(spark, data_dir))


def return_shock_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier returns relative to recent volatility, classified as splits, spikes or moves."""
    return risk.detect_shocks(load_measures(spark, data_dir))


def high_volatility_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a ticker's 21-day volatility exceeds its 60-day volatility."""
    return risk.find_high_volatility_periods(load_measures(spark, data_dir))


def rolling_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's rolling 60-day beta against the equal-weighted market."""
    return risk.compute_market_beta(load_returns(spark, data_dir))


def rolling_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily 5% value at risk (VaR) from the previous 60 returns and flag breaches."""
    return risk.value_at_risk(load_returns(spark, data_dir))


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each ticker's VaR breach rate differs significantly from the expected rate."""
    return risk.run_kupiec_test(rolling_value_at_risk(spark, data_dir))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted volatility, starting from each ticker's first return."""
    bars = risk.with_ewma_volatility(load_returns(spark, data_dir))
    return bars.select("ticker", "date", "log_return", "ewma_volatility")


def approx_volatility_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's daily cross-sectional volatility percentile to within 0.01."""
    return risk.estimate_volatility_percentiles(load_measures(spark, data_dir))


def industry_top_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's three most correlated industry peers over the lookback window."""
    bars = load_returns(spark, data_dir)
    return peers.find_industry_peers(
        bars, defaults.LOOKBACK_START, defaults.SNAPSHOT_DATE
    )


def correlated_ticker_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers that are directly or transitively linked by highly correlated returns."""
    return peers.find_correlated_groups(load_returns(spark, data_dir))


def approx_similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's approximate top peers across the market over the last 60 trading days."""
    trading_days = collect_distinct_dates(load_lines(spark, data_dir), "file_date")
    days = [day for day in trading_days if day <= defaults.SNAPSHOT_DATE][-LONG_WINDOW:]
    return peers.find_similar_tickers(load_returns(spark, data_dir), days)
