"""Individual steps of the daily job on `daily_prices`, exposed as queries for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.dates import day_as_written
from tickloom.operators.tables import drop_columns, filter_by_values, union_all_by_name
from tickloom.plans.defaults import LOOKBACK_DAYS, SNAPSHOT_DATE
from tickloom.plans.prices.bars import COLUMN_RENAMES, to_bars
from tickloom.plans.prices.queries import load_lines, load_measures, load_returns
from tickloom.plans.snapshots.daily import DROPPED_COLUMNS, folder_column
from tickloom.plans.snapshots.queries import load_runs
from tickloom.sources.delimited import read_written_csv
from tickloom.sources.sinks import write_csv_folders
from tickloom.sources.tables import load_table
from tickloom.storage import make_scratch_path


def date_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's date and the start of its lookback window."""
    runs = load_runs(spark, data_dir).select(
        "run_id", day_as_written("file_date").alias("date")
    )
    return runs.withColumn("lookback_start", F.date_sub("date", LOOKBACK_DAYS))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the price history and daily prices by column name, tagging each row with its `source`."""
    return union_all_by_name(
        load_table(spark, data_dir, name).select(F.lit(name).alias("source"), "*")
        for name in ("price_history", "daily_prices")
    )


def parse_datelike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw date string and its parsed date."""
    return load_lines(spark, data_dir).select(
        "row_id", "date", day_as_written("date").alias("day")
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the input columns to match the snapshot schema."""
    return load_lines(spark, data_dir).withColumnsRenamed(COLUMN_RENAMES)


def drop_unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the input columns that are excluded from snapshots."""
    return drop_columns(load_lines(spark, data_dir), DROPPED_COLUMNS)


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the lines to tickers requested by at least one run."""
    requested_tickers = load_runs(spark, data_dir).select(
        F.explode("tickers").alias("ticker")
    )
    return filter_by_values(
        drop_unused_columns(spark, data_dir), "ticker", requested_tickers
    )


def previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's close and the ticker's previous close."""
    return load_returns(spark, data_dir).select(
        "ticker", "date", "close", "previous_close"
    )


def simple_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's close-to-close return, including dividends."""
    return load_returns(spark, data_dir).select("ticker", "date", "simple_return")


def log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's close-to-close log return, including dividends."""
    return load_returns(spark, data_dir).select("ticker", "date", "log_return")


def overnight_log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's close-to-open log return, including dividends."""
    return load_returns(spark, data_dir).select("ticker", "date", "overnight_log_ret")


def today_log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's open-to-close log return."""
    return load_returns(spark, data_dir).select("ticker", "date", "today_log_ret")


def volatility_p21(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling volatility over the last 21 close-to-close log returns."""
    return load_measures(spark, data_dir).select("ticker", "date", "volatility_p21")


def volatility_p60(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling volatility over the last 60 close-to-close log returns."""
    return load_measures(spark, data_dir).select("ticker", "date", "volatility_p60")


def overnight_volatility_p21(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling volatility over the last 21 overnight log returns."""
    return load_measures(spark, data_dir).select(
        "ticker", "date", "overnight_volatility_p21"
    )


def today_volatility_p21(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling volatility over the last 21 open-to-close log returns."""
    return load_measures(spark, data_dir).select(
        "ticker", "date", "today_volatility_p21"
    )


def filter_as_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the bars to the snapshot date after computing their returns."""
    bars = load_returns(spark, data_dir).filter(F.col("date") == SNAPSHOT_DATE)
    return bars.select("ticker", "date", "close", "previous_close", "log_return")


def sink_daily_csv_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all bars as gzip CSV, one folder per date, and read them back."""
    bars = to_bars(load_lines(spark, data_dir)).select(
        "date", "ticker", "open", "close", "volume"
    )
    bars_with_folder = bars.withColumn("folder", folder_column("date"))
    folders = write_csv_folders(
        bars_with_folder, make_scratch_path(spark, "bars-by-day"), "folder"
    )
    return read_written_csv(spark, folders, bars.schema)
