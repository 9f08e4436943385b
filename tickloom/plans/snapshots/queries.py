"""Snapshot queries over the `daily_prices` and `snapshot_runs` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.tables import collect_distinct_dates
from tickloom.plans.defaults import SNAPSHOT_DATE
from tickloom.plans.prices.bars import MEASURES
from tickloom.plans.prices.queries import load_lines, load_returns
from tickloom.plans.snapshots.backfill import backfill_snapshots
from tickloom.plans.snapshots.daily import build_risk_snapshot
from tickloom.plans.snapshots.point_in_time import find_restatements, to_versions
from tickloom.plans.snapshots.runs import (
    compute_portfolio_volatility,
    find_run_problems,
    compute_run_snapshots,
    write_runs,
)
from tickloom.sources.tables import load_table
from tickloom.storage import materialize, make_scratch_path


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the table of daily job runs."""
    return load_table(spark, data_dir, "snapshot_runs")


def table_risk_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily snapshot for all tickers from `daily_prices` instead of the daily files."""
    return build_risk_snapshot(load_lines(spark, data_dir), SNAPSHOT_DATE)


def requested_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot rows for each run's date and tickers."""
    snapshots = compute_run_snapshots(
        load_runs(spark, data_dir), load_lines(spark, data_dir)
    )
    return snapshots.select("run_id", "ticker", "date", "close", *MEASURES)


def snapshot_run_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs with an unparseable date, no tickers, or a date after the last file."""
    return find_run_problems(load_runs(spark, data_dir), load_lines(spark, data_dir))


def snapshot_rerun_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all runs, with reruns overwriting earlier output, and summarize each output folder."""
    root = make_scratch_path(spark, "runs")
    return write_runs(load_runs(spark, data_dir), load_lines(spark, data_dir), root)


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the point-in-time snapshot for every file date and read the output back."""
    snapshots = backfill_snapshots(
        load_lines(spark, data_dir), make_scratch_path(spark, "backfill")
    )
    return snapshots.select("date", "ticker", "close", *MEASURES)


def snapshot_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published snapshot rows restated by late-arriving data or corrections."""
    lines = load_lines(spark, data_dir)
    versions = materialize(to_versions(lines), "versions")
    return find_restatements(versions, collect_distinct_dates(lines, "file_date"))


def watchlist_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 21-day volatility of each run's tickers as an equal-weighted portfolio."""
    return compute_portfolio_volatility(
        load_runs(spark, data_dir), load_returns(spark, data_dir)
    )
