"""Export the price history, either partitioned by date or globally sorted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.dates import day_as_written, utc_instant
from tickloom.functions.numbers import finite_or_null
from tickloom.functions.paths import fill_template
from tickloom.operators.tables import with_column_computed_once
from tickloom.sources.dated import validate_dated_template, extract_file_date
from tickloom.sources.delimited import read_written_csv
from tickloom.sources.sinks import (
    read_sorted_with_position,
    write_csv_folders,
    write_sorted,
)

DAY_OUTPUT_TEMPLATE = "prices/{YYYY}/{MM}/{YYYYMMDD}.prices.csv.gz"
QUARANTINE_FOLDER = "unreadable_dates.csv.gz"


def write_daily_partitions(
    history: DataFrame, root: str, template: str = DAY_OUTPUT_TEMPLATE
) -> DataFrame:
    """Write rows unchanged to daily gzip CSV partitions at the paths given by `template`.

    Rows without a parseable date go to `QUARANTINE_FOLDER`. A rerun overwrites each partition it
    writes. Returns one summary row per date, computed by reading the output back.
    """
    validate_dated_template(template)
    path = fill_template(F.lit(template), "file_date")
    rows = with_column_computed_once(history, "file_date", day_as_written("date"))
    rows = rows.select(
        *history.columns, F.coalesce(path, F.lit(QUARANTINE_FOLDER)).alias("path")
    )
    output_dirs = write_csv_folders(rows, root, "path", expected=[QUARANTINE_FOLDER])
    output_dirs.remove(f"{root}/{QUARANTINE_FOLDER}")
    return (
        read_written_csv(history.sparkSession, output_dirs, history.schema)
        .groupBy(extract_file_date().alias("file_date"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT ticker) AS tickers"),
            F.expr("sum(volume) AS volume"),
        )
        .select("file_date", path.alias("path"), "row_count", "tickers", "volume")
    )


def prepare_export_rows(history: DataFrame) -> DataFrame:
    """Select the export columns, parsing `date` into the UTC timestamp `ts` (null if invalid)."""
    ts = utc_instant("date").alias("ts")
    close = finite_or_null("close").alias("close")
    return history.select("row_id", "ticker", ts, close, "volume")


def export_order() -> list[Column]:
    """Return the export sort keys: ticker, timestamp and source row order, with nulls last."""
    return [F.asc_nulls_last(name) for name in ("ticker", "ts", "row_id")]


def export_sorted(history: DataFrame, output_dir: str) -> DataFrame:
    """Write the history to a new directory in `export_order` and return it with `position`."""
    write_sorted(prepare_export_rows(history), export_order(), output_dir)
    return read_sorted_with_position(history.sparkSession, output_dir)
