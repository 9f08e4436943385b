"""Process a table of daily job runs in a single batch.

A *run* has a `run_id`, a `file_date` string, a list of `tickers` and an `output_directory`.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.dates import day_as_written
from tickloom.functions.paths import uri_decode
from tickloom.functions.windows import stddev_if_complete
from tickloom.operators.lookback import lookback_join
from tickloom.operators.skew import find_hot_keys, salted_join
from tickloom.operators.tables import (
    with_column_computed_once,
    collect_distinct_dates,
    get_latest_by_key,
)
from tickloom.plans.defaults import LOOKBACK_DAYS
from tickloom.plans.prices.bars import SHORT_WINDOW
from tickloom.plans.snapshots.backfill import filter_to_lookback_range
from tickloom.plans.snapshots.daily import folder_column
from tickloom.plans.snapshots.point_in_time import replay_snapshots, to_versions
from tickloom.sources.delimited import read_written_csv
from tickloom.sources.sinks import write_csv_folders
from tickloom.storage import FileSystem

log = logging.getLogger(__name__)

# Matches directory names that must be escaped before writing.
_INVALID_DIRECTORY_PATTERN = r"""(?x)
    (^|/) \.{0,2} (/|\z)   # empty, absolute, or leading out of the root or into another directory
  | [:\\\p{Cntrl}]         # not a path to Hadoop
  | (^|/) file_date=       # inside the output of another run
  | ^~                     # like an escaped name
"""


def find_run_problems(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the runs that fail validation, with the first failed check as `problem`."""
    last_file_date = lines.agg(F.max("file_date")).first()[0]
    problem = (
        F.when(F.isnull("as_of"), "unreadable date")
        .when(
            F.expr("tickers IS NULL OR size(array_compact(tickers)) = 0"), "no tickers"
        )
        .when(F.col("as_of") > last_file_date, "dated after the last file")
    )
    parsed_runs = with_column_computed_once(runs, "as_of", day_as_written("file_date"))
    return parsed_runs.select("run_id", "file_date", problem.alias("problem")).dropna(
        subset="problem"
    )


def compute_run_snapshots(
    runs: DataFrame, lines: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each run's snapshot rows along with the run's columns, logging validation failures.

    Each ticker and date is computed once, regardless of how many runs request it.
    """
    problem_summary = (
        find_run_problems(runs, lines)
        .groupBy("problem")
        .agg(F.min("run_id"), F.count("*"))
    )
    for problem, example, count in sorted(problem_summary.collect()):
        log.warning("%s: run %d (%d in all)", problem, example, count)

    runs = _parse_run_dates(runs)
    requests = _explode_tickers(runs).drop("file_date")
    versions = to_versions(
        filter_to_lookback_range(
            lines, collect_distinct_dates(runs, "as_of"), lookback_days
        )
    )
    snapshots = replay_snapshots(
        versions, requests.select("ticker", "as_of").distinct(), lookback_days
    )
    requests = requests.withColumnRenamed("as_of", "date")
    hot_keys = find_hot_keys(requests, ["date", "ticker"])
    run_snapshots = salted_join(requests, snapshots, hot_keys, ["run_id"])
    return run_snapshots.select(
        *requests.drop("date", "ticker").columns, *snapshots.columns
    )


def write_runs(
    runs: DataFrame, lines: DataFrame, root: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Write the runs to `root/output_directory/file_date=YYYYMMDD`, as if in `run_id` order.

    Each run would overwrite its folder, so only the latest run per folder is computed. Returns one
    row per folder, with the row count and the tickers read back from it.

    A directory that is outside the root or is not a valid path is logged and written as `~`
    followed by its URL-encoded name.
    """
    spark = runs.sparkSession
    runs = _parse_run_dates(runs).filter("output_directory IS NOT NULL")
    latest_runs = get_latest_by_key(runs, ["output_directory", "as_of"], "run_id")
    directory = _sanitize_directory("output_directory")
    escaped_runs = runs.filter(directory != F.col("output_directory"))
    example, count = escaped_runs.agg(
        F.min(directory), F.count_distinct(directory)
    ).first()
    if count:
        log.warning(
            "directory written under an escaped name: %s (%d in all)", example, count
        )
    latest_runs = latest_runs.withColumn(
        "folder", F.concat_ws("/", directory, folder_column("as_of"))
    )
    snapshots = compute_run_snapshots(latest_runs, lines, lookback_days).drop(
        "run_id", "output_directory"
    )
    folders = write_csv_folders(snapshots, root, "folder", latest_runs.select("folder"))

    root_depth = len(
        [
            segment
            for segment in FileSystem(spark, root).qualified(root).split("/")
            if segment
        ]
    )
    relative_folder_pattern = rf"^(?:[^/]+/+){{{root_depth}}}(.*)/[^/]*$"
    folder = F.regexp_extract(
        uri_decode("_metadata.file_path"), relative_folder_pattern, 1
    )
    # The collected list is bounded: a folder contains at most one run's tickers.
    folder_summary = (
        read_written_csv(spark, folders, snapshots.drop("folder").schema)
        .groupBy(folder.alias("folder"))
        .agg(
            F.expr("count(*) AS rows"),
            F.expr("sort_array(collect_list(ticker)) AS found"),
        )
    )
    return latest_runs.join(folder_summary, "folder", "left").selectExpr(
        "output_directory",
        "as_of AS date",
        "run_id",
        "coalesce(rows, 0) AS row_count",
        "concat_ws(',', found) AS tickers",
    )


def compute_portfolio_volatility(
    runs: DataFrame,
    bars: DataFrame,
    window_size: int = SHORT_WINDOW,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute each run's equal-weighted portfolio volatility over its last `window_size` days.

    `bars` must include returns. A day counts if any constituent has a `simple_return` on it.
    """
    runs = _parse_run_dates(runs).select("run_id", "as_of", "tickers")
    constituents = _explode_tickers(runs)
    returns = bars.select("ticker", "date", "simple_return").dropna()
    if run_dates := collect_distinct_dates(runs, "as_of"):
        lookback_start = F.date_sub(F.lit(str(run_dates[0])), lookback_days)
        returns = returns.filter(
            F.col("date").between(lookback_start, str(run_dates[-1]))
        )
    hot_keys = find_hot_keys(constituents, ["ticker"])
    newest_first = Window.partitionBy("run_id").orderBy(F.desc("date"))
    recent_return = F.expr(f"if(age <= {window_size}, portfolio_return, NULL)")
    volatility_by_run = (
        lookback_join(
            constituents, returns, "ticker", lookback_days, hot_keys, ["run_id"]
        )
        .groupBy("run_id", "date")
        .agg(F.avg("simple_return").alias("portfolio_return"))
        .withColumn("age", F.row_number().over(newest_first))
        .groupBy("run_id")
        .agg(
            F.max("age").alias("days"),
            stddev_if_complete(recent_return, window_size).alias("volatility"),
        )
    )
    return runs.join(volatility_by_run, "run_id", "left").selectExpr(
        "run_id",
        "as_of AS date",
        "coalesce(days, 0) AS days",
        f"volatility AS volatility_p{window_size}",
    )


def _parse_run_dates(runs: DataFrame) -> DataFrame:
    return with_column_computed_once(runs, "as_of", day_as_written("file_date")).filter(
        "as_of IS NOT NULL"
    )


def _explode_tickers(runs: DataFrame) -> DataFrame:
    ticker = F.explode(F.array_distinct(F.array_compact("tickers")))
    return runs.withColumn("ticker", ticker).drop("tickers")


def _sanitize_directory(column: str) -> Column:
    """Escape invalid directory names, leaving valid ones unchanged."""
    directory = F.col(column)
    escaped = F.concat(F.lit("~"), F.url_encode(directory))
    return F.when(directory.rlike(_INVALID_DIRECTORY_PATTERN), escaped).otherwise(
        directory
    )
