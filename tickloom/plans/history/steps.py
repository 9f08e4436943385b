"""Individual steps of the `price_history` feature job, exposed for inspection in isolation."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.dates import utc_instant
from tickloom.operators.ordered import apply_series_window
from tickloom.operators.skew import find_hot_keys
from tickloom.plans.history import exports, features
from tickloom.plans.history.queries import load_history


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the history to the home market."""
    return features.filter_by_country(load_history(spark, data_dir))


def parse_timestamp_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw date string and its parsed UTC timestamp."""
    return load_history(spark, data_dir).select(
        "row_id", "date", utc_instant("date").alias("ts")
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the timestamp followed by the feature input columns."""
    rows = exports.prepare_export_rows(load_history(spark, data_dir))
    return rows.select("ts", "ticker", "close", "volume", "row_id")


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop history rows with a null or NaN in any column."""
    return load_history(spark, data_dir).dropna()


def filter_key_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home market rows in the study period, with inclusive bounds."""
    return features.parse_history_rows(filter_equals(spark, data_dir)).filter(
        features.in_period()
    )


def sort_by_key_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the full history by ticker and timestamp, with nulls last."""
    return exports.prepare_export_rows(load_history(spark, data_dir)).orderBy(
        *exports.export_order()
    )


def grouped_log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute close-to-close log returns per ticker, across all countries and years."""
    return _compute_unfiltered_feature(spark, data_dir, "log_returns")


def grouped_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative volume change from the previous row per ticker."""
    return _compute_unfiltered_feature(spark, data_dir, "volume_change")


def grouped_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag the volume by one row per ticker."""
    return _compute_unfiltered_feature(spark, data_dir, "lagged_volume")


def lagged_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag the relative volume change by one row per ticker."""
    return _compute_unfiltered_feature(spark, data_dir, "lagged_volume_change")


def _compute_unfiltered_feature(
    spark: SparkSession, data_dir: str, feature: str
) -> DataFrame:
    history = load_history(spark, data_dir)
    rows = apply_series_window(
        features.parse_history_rows(history),
        find_hot_keys(history, ["ticker"]),
        features.time_order(),
        features.FEATURE_LOOKBACK_ROWS,
        features.add_features,
    )
    return rows.select("row_id", "ticker", "ts", feature)
