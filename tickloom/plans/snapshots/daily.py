"""Daily job: compute one day's returns and volatilities per ticker from the last 90 days of files."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import quoted
from tickloom.functions.dates import DateLike, as_date, format_compact_date
from tickloom.operators.tables import drop_columns, filter_by_values, get_latest_by_key
from tickloom.plans.defaults import LOOKBACK_DAYS
from tickloom.plans.prices.bars import (
    DAY_FILE_SCHEMA,
    MEASURES,
    compute_latest_measures,
    read_day_files,
    parse_lines,
)
from tickloom.sources.delimited import Schema, read_written_csv, write_csv

DROPPED_COLUMNS = ("country", "brand_name")


def snapshot_columns(lines: DataFrame) -> list[str]:
    """Return the snapshot column names: the parsed lines' data columns, then the measures."""
    return [
        *[name for name in lines.columns if name not in ("row_id", "file_date")],
        *MEASURES,
    ]


def folder_name(day: dt.date) -> str:
    """Return the partition directory name for a day's snapshot."""
    return "file_date=" + day.isoformat().replace("-", "")


def folder_column(day: str) -> Column:
    """Return the equivalent of `folder_name` as an expression over a date column."""
    return F.concat(F.lit("file_date="), format_compact_date(day))


def build_risk_snapshot(
    lines: DataFrame,
    as_of: DateLike,
    tickers: Sequence[str] | DataFrame | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return one row per ticker that has a line dated `as_of`. Includes all tickers by default.

    Only lines whose `date` and `file_date` are both in the lookback window are used, so its length
    affects the result: 90 days cover 65 weekdays, and the 60-day volatility needs 61 bars.
    """
    end = as_date(as_of)
    start = end - dt.timedelta(days=lookback_days)
    lines = filter_by_values(lines, "ticker", tickers).filter(
        F.col("file_date").between(start, end)
    )
    lines = parse_lines(drop_columns(lines, DROPPED_COLUMNS))
    # `to_bars` would save a shuffle, but its hot key detection would decompress every file twice.
    bars = get_latest_by_key(
        lines.filter(F.col("date").between(start, end)), ["ticker", "date"], "row_id"
    )
    latest_bars = compute_latest_measures(bars, ["ticker"])
    return latest_bars.filter(F.col("date") == end).select(
        *map(quoted, snapshot_columns(lines))
    )


def run_daily_snapshot(
    spark: SparkSession,
    template: str,
    file_date: DateLike,
    tickers: Sequence[str] | None,
    output_dir: str,
    lookback_days: int = LOOKBACK_DAYS,
    on_out_of_bounds: str = "warn",
    schema: Schema = DAY_FILE_SCHEMA,
    keep_other_columns: bool = False,
) -> DataFrame:
    """Read the day files in the lookback window, write the snapshot, and read it back.

    `template` is the input path pattern, e.g. `prices/{YYYYMMDD}.prices.csv.gz`. Only the matching
    `file_date=YYYYMMDD` partition of `output_dir` is overwritten. A day without rows, such as a
    Sunday, produces a header-only file. Extra columns in `schema` pass through to the snapshot.
    With `keep_other_columns`, undeclared source columns also pass through, as strings.
    """
    end = as_date(file_date)
    start = end - dt.timedelta(days=lookback_days)
    lines = read_day_files(
        spark,
        template,
        start,
        end,
        on_out_of_bounds,
        schema,
        tickers,
        keep_other_columns,
    )
    snapshot = build_risk_snapshot(lines, end, lookback_days=lookback_days)
    partition_path = f"{output_dir}/{folder_name(end)}"
    write_csv(snapshot, partition_path)
    return read_written_csv(spark, [partition_path], snapshot.schema)
