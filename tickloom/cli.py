"""Command-line interface for running jobs from a shell or with `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.dates import as_date, as_instant
from tickloom.plans import defaults
from tickloom.plans.history.features import run_volume_features
from tickloom.plans.prices.bars import DAY_FILE_SCHEMA, read_day_files
from tickloom.plans.prices.ingest import merge_day_files, price_table
from tickloom.plans.snapshots.backfill import backfill_snapshots
from tickloom.plans.snapshots.daily import run_daily_snapshot
from tickloom.registry import discover_queries
from tickloom.session import build_session
from tickloom.sources.dated import OUT_OF_BOUNDS_MODES
from tickloom.sources.tables import load_table
from tickloom.streaming.curves import LatestCurves
from tickloom.streaming.history import DailyBars, VolumeFeatures
from tickloom.streaming.job import read_table_stream
from tickloom.streaming.prices import DailySnapshots, LatestRisk, stream_dated_files

# Single-input streaming jobs, as name -> (job class, Parquet source table).
# Daily snapshots have no source table because they read daily gzip CSV files.
STREAMS = {
    "daily-snapshots": (DailySnapshots, None),
    "latest-risk": (LatestRisk, "daily_prices"),
    "volume-features": (VolumeFeatures, "price_history"),
    "daily-bars": (DailyBars, "price_history"),
    "latest-curves": (LatestCurves, "zero_curves"),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or build_session(), options)


def _run_snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    run_daily_snapshot(
        spark,
        options.template,
        options.date,
        options.tickers,
        options.output,
        options.lookback_days,
        options.on_out_of_bounds,
        ", ".join([DAY_FILE_SCHEMA, *options.keep]),
        options.keep_all,
    ).show()


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    prices_df = load_table(spark, options.data_dir, "daily_prices")
    backfill_snapshots(
        prices_df, options.output, options.start, options.end, options.lookback_days
    )


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> None:
    prices_df = read_day_files(spark, options.template, options.start, options.end)
    merge_day_files(prices_df, price_table(spark, options.table))


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job_class, table = STREAMS[options.name]
    if table is None:
        stream_df = stream_dated_files(spark, options.arrivals)
    else:
        stream_df = read_table_stream(spark, options.arrivals, table)
    job_class(spark, options.folder).start(
        stream_df, options.interval
    ).awaitTermination()


def _features(spark: SparkSession, options: argparse.Namespace) -> None:
    features_df = run_volume_features(
        spark,
        options.history,
        options.country,
        options.tickers,
        options.start,
        options.end,
        options.keep_all,
    )
    _write_or_show(features_df, options.output)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(
        discover_queries()[options.name](spark, options.data_dir), options.output
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Market time series on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe the ready-made queries")

    snapshot = commands.add_parser(
        "snapshot", help="write one day's risk snapshot from day files"
    )
    snapshot.add_argument("template", help="such as 'prices/{YYYYMMDD}.prices.csv.gz'")
    snapshot.add_argument("date", type=as_date)
    snapshot.add_argument(
        "--on-out-of-bounds", choices=OUT_OF_BOUNDS_MODES, default="warn"
    )
    snapshot.add_argument(
        "--keep", nargs="+", default=[], help="more columns, as 'high double'"
    )
    snapshot.set_defaults(run=_run_snapshot)

    backfill = commands.add_parser(
        "backfill", help="write or resume the snapshots of a period"
    )
    backfill.add_argument("data_dir", help="the folder that holds daily_prices.parquet")
    backfill.set_defaults(run=_run_backfill)

    merge = commands.add_parser(
        "merge", help="merge a period's new day files into a price table"
    )
    merge.add_argument("table", help="the price table's folder")
    merge.add_argument("template")
    merge.set_defaults(run=_run_merge)

    stream = commands.add_parser("stream", help="keep a result current as files arrive")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("arrivals", help="the folder in which files arrive")
    stream.add_argument(
        "folder", help="the job's own folder, for its result and checkpoint"
    )
    stream.add_argument(
        "--interval", help="such as '1 minute'; by default, stop once caught up"
    )
    stream.set_defaults(run=_run_stream)

    features = commands.add_parser(
        "features", help="compute volume features from a history CSV"
    )
    features.add_argument("history")
    features.add_argument("--country", default=defaults.HOME_MARKET)
    features.add_argument("--start", type=as_instant, default=defaults.STUDY_START)
    features.add_argument("--end", type=as_instant, default=defaults.STUDY_END)
    features.set_defaults(run=_features)

    query = commands.add_parser(
        "query", help="run a ready-made query on a folder of tables"
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("data_dir")
    query.set_defaults(run=_run_query)

    for command in (backfill, merge):
        command.add_argument("start", type=as_date)
        command.add_argument("end", type=as_date)
    for command in (snapshot, backfill):
        command.add_argument(
            "output", help="the folder that gets a file_date=YYYYMMDD per day"
        )
        command.add_argument(
            "--lookback-days", type=int, default=defaults.LOOKBACK_DAYS
        )
    for command in (snapshot, features):
        command.add_argument("--tickers", nargs="+", help="all tickers by default")
        command.add_argument(
            "--keep-all", action="store_true", help="pass all other columns on"
        )
    for command in (features, query):
        command.add_argument(
            "--output", help="a new Parquet folder; by default, show some rows"
        )
    return parser
