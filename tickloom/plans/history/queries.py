"""Analytical queries over the `price_history` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.skew import HotKeys, find_hot_keys
from tickloom.plans.history import charts, exports, statistics
from tickloom.plans.history.features import (
    filter_complete_rows,
    feature_table,
    filter_by_country,
    unpivot_features,
    build_target_pairs,
)
from tickloom.sources.tables import load_table
from tickloom.storage import make_scratch_path


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw price history."""
    return load_table(spark, data_dir, "price_history")


def table_volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features from `price_history` for all home market tickers in the study period."""
    return feature_table(filter_by_country(load_history(spark, data_dir)))


def complete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with no missing features."""
    return filter_complete_rows(table_volume_features(spark, data_dir))


def feature_series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five feature time series in long format."""
    return unpivot_features(table_volume_features(spark, data_dir))


def feature_target_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each volume feature with the log return from the same row."""
    return build_target_pairs(table_volume_features(spark, data_dir))


def feature_scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of log return against each volume feature across all tickers."""
    return charts.compute_scatter_density(table_volume_features(spark, data_dir))


def feature_monthly_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly min, mean and max of each feature per ticker."""
    return charts.compute_monthly_summary(table_volume_features(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly median, quartiles and tail percentiles of each feature."""
    return charts.compute_yearly_quantiles(table_volume_features(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform, deterministic sample of up to 200 points per ticker."""
    return charts.sample_points(table_volume_features(spark, data_dir))


def feature_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between each volume feature and the log return."""
    return statistics.compute_return_correlations(
        *_features_and_hot_tickers(spark, data_dir)
    )


def volume_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize returns by ticker and quintile of lagged volume change."""
    return statistics.compute_quintile_returns(
        *_features_and_hot_tickers(spark, data_dir)
    )


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct traded ticker counts per country by month, by year and overall."""
    return statistics.estimate_active_tickers(load_history(spark, data_dir))


def history_to_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as daily partitions and return a summary of each partition."""
    return exports.write_daily_partitions(
        load_history(spark, data_dir), make_scratch_path(spark, "day-files")
    )


def history_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the home market history, globally sorted by ticker and timestamp."""
    history = filter_by_country(load_history(spark, data_dir))
    return exports.export_sorted(history, make_scratch_path(spark, "sorted-history"))


def _features_and_hot_tickers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, HotKeys]:
    history = filter_by_country(load_history(spark, data_dir))
    hot_keys = find_hot_keys(history, ["ticker"])
    return feature_table(history, hot=hot_keys), hot_keys
