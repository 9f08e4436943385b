"""Price ingestion: validate raw lines, upsert them into the price table, and detect data gaps."""

import datetime as dt
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.arrays import count_at_most
from tickloom.functions.dates import day_as_written, date_array_literal, is_in_dates
from tickloom.functions.numbers import finite_or_null
from tickloom.functions.windows import expanding_window
from tickloom.operators.tables import (
    with_column_computed_once,
    collect_distinct_dates,
    require_columns,
)
from tickloom.plans.prices.bars import REQUIRED_COLUMNS, ticker_date_window, parse_lines
from tickloom.sources.stored import StoredTable
from tickloom.storage import materialize

log = logging.getLogger(__name__)

PRICE_TABLE_SCHEMA = """
    ticker string, date date, row_id bigint, open double, close double, volume bigint,
    dividends double, stock_splits double, industry string, first_file_date date,
    last_file_date date, deliveries bigint"""
_BAR_VALUE_COLUMNS = (
    "row_id",
    "open",
    "close",
    "volume",
    "dividends",
    "stock_splits",
    "industry",
)


class ValidationResult(NamedTuple):
    """The three tables that `validate_lines` writes."""

    accepted: DataFrame
    quarantine: DataFrame
    file_counts: DataFrame


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Add the parsed date as `day` and the first failed validation rule, if any, as `reason`."""
    require_columns(lines, ["row_id", "file_date", *REQUIRED_COLUMNS])
    lines = with_column_computed_once(lines, "day", day_as_written("date"))
    # Join on the unique row_id to avoid skew from heavily duplicated (ticker, day) keys.
    latest_ids = lines.groupBy("ticker", "day").agg(F.max("row_id").alias("row_id"))
    has_valid_prices = (finite_or_null("open") > 0) & (finite_or_null("close") > 0)
    reason = (
        F.when(F.isnull("ticker"), "no_ticker")
        .when(F.isnull("day"), "bad_date")
        .when(F.isnull("is_newest"), "superseded")
        .when(~has_valid_prices.eqNullSafe(True), "bad_price")
        .when(~(finite_or_null("dividends") >= 0).eqNullSafe(True), "bad_dividends")
    )
    flagged = lines.join(
        latest_ids.selectExpr("row_id", "true AS is_newest"), "row_id", "left"
    )
    return flagged.withColumn("reason", reason).drop("is_newest")


def validate_lines(lines: DataFrame, output_dir: str) -> ValidationResult:
    """Write lines to new `accepted` and `quarantine` tables, along with per-file counts of each."""
    validated = materialize(with_rejection_reason(lines), "checked-lines")
    counts = [
        F.expr("count_if(reason IS NULL) AS accepted"),
        F.count("reason").alias("rejected"),
    ]
    accepted = validated.filter("reason IS NULL").withColumn("date", F.col("day"))
    tables = ValidationResult(
        accepted=accepted.drop("day", "reason"),
        quarantine=validated.filter("reason IS NOT NULL").drop("day"),
        file_counts=validated.groupBy("file_date").agg(*counts),
    )
    written_tables = []
    for name, df in tables._asdict().items():
        df.write.parquet(f"{output_dir}/{name}")
        written_tables.append(
            lines.sparkSession.read.schema(df.schema).parquet(f"{output_dir}/{name}")
        )
    log.info("accepted and rejected lines per file are in %s/file_counts", output_dir)
    return ValidationResult(*written_tables)


def price_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of stored bars, with each bar's file date range and delivery count."""
    return StoredTable(spark, path, PRICE_TABLE_SCHEMA, keys=["ticker", "date"])


def merged_files(table: StoredTable) -> list[dt.date]:
    """Return the dates of the day files already merged into the price table."""
    return [dt.date.fromisoformat(day) for day in table.notes().get("merged_files", [])]


def merge_day_files(
    lines: DataFrame, table: StoredTable, files_per_batch: int = 200
) -> DataFrame:
    """Upsert unprocessed day files into the table, oldest first, and return its rows.

    Each batch's rows and the list of merged files are committed atomically, so the job can be
    restarted at any point without double-counting deliveries.
    """
    merged_dates = merged_files(table)
    pending_dates = sorted(
        set(collect_distinct_dates(lines, "file_date")) - set(merged_dates)
    )
    deliveries = parse_lines(lines).selectExpr(
        "ticker",
        "date",
        *_BAR_VALUE_COLUMNS,
        "file_date AS first_file_date",
        "file_date AS last_file_date",
        "1L AS deliveries",
    )
    for offset in range(0, len(pending_dates), files_per_batch):
        batch_dates = pending_dates[offset : offset + files_per_batch]
        updates = _merge_deliveries(
            deliveries.filter(is_in_dates("first_file_date", batch_dates))
        )
        if merged_dates:
            updates = materialize(updates, "new-bars")
            updates = _merge_deliveries(
                updates.unionByName(table.read(updates.select("ticker", "date")))
            )
        merged_dates += batch_dates
        table.write(
            updates,
            table.last_batch() + 1,
            {"merged_files": sorted(map(str, merged_dates))},
        )
    return table.read()


def build_delivery_report(lines: DataFrame) -> DataFrame:
    """Count unusable, early, on-time and late lines per day file, and report the maximum delay."""
    delay = F.when(
        F.isnotnull("ticker"), F.date_diff("file_date", day_as_written("date"))
    )
    return (
        with_column_computed_once(lines, "delay", delay)
        .groupBy("file_date")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count_if(delay IS NULL) AS unusable"),
            F.expr("count_if(delay < 0) AS early"),
            F.expr("count_if(delay = 0) AS on_time"),
            F.expr("count_if(delay > 0) AS late"),
            F.expr("max(delay) AS longest_delay"),
        )
    )


def find_stale_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of bars with an unchanged close (halts or stale feeds), which understate risk."""
    close_changed = ~(
        F.lag("close").over(ticker_date_window()) == F.col("close")
    ).eqNullSafe(True)
    matches_next_close = F.lead("close").over(ticker_date_window()) == F.col("close")
    run_start = F.expr("max(if(moved, date, NULL))").over(
        expanding_window(ticker_date_window())
    )
    return (
        bars.withColumns({"moved": close_changed, "stays": matches_next_close})
        # Filter early: most bars form single-bar runs, each of which would add an aggregation group.
        .filter("stays OR NOT moved" if min_bars > 1 else "true")
        .withColumn("start_date", run_start)
        .groupBy("ticker", "start_date")
        .agg(
            F.expr("max(date) AS end_date"),
            F.expr("int(count(*)) AS bars"),
            F.expr("max(close) AS close"),
            F.expr("int(count_if(volume > 0)) AS traded_bars"),
        )
        .filter(f"bars >= {min_bars}")
    )


def find_calendar_gaps(lines: DataFrame) -> DataFrame:
    """Find runs of missing trading days (dates with a file) between a ticker's consecutive rows."""
    trading_days = collect_distinct_dates(lines, "file_date")
    calendar = date_array_literal(trading_days)
    gaps = (
        parse_lines(lines)
        .select("ticker", "date")
        .distinct()
        .withColumn("next_seen", F.lead("date").over(ticker_date_window()))
        .filter("date_diff(next_seen, date) > 1")
    )
    gaps = with_column_computed_once(
        gaps, "passed", count_at_most(calendar, F.col("date"), len(trading_days))
    )
    gap_end_index = count_at_most(
        calendar, F.date_sub("next_seen", 1), len(trading_days)
    )
    return gaps.select(
        "ticker",
        F.col("date").alias("last_seen"),
        "next_seen",
        (gap_end_index - F.col("passed")).alias("missing_days"),
        F.get(calendar, "passed").alias("first_missing"),
    ).filter("first_missing < next_seen")


def _merge_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("ticker", "date").agg(
        *[F.expr(f"max_by({name}, row_id) AS {name}") for name in _BAR_VALUE_COLUMNS],
        F.expr("min(first_file_date) AS first_file_date"),
        F.expr("max(last_file_date) AS last_file_date"),
        F.expr("sum(deliveries) AS deliveries"),
    )
