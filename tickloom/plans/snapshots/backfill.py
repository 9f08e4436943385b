"""Resumable backfill of daily snapshots."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.dates import DateLike, as_date
from tickloom.operators.tables import collect_distinct_dates
from tickloom.plans.defaults import LOOKBACK_DAYS
from tickloom.plans.prices.bars import MEASURES
from tickloom.plans.snapshots.daily import folder_column, folder_name
from tickloom.plans.snapshots.point_in_time import (
    find_nonempty_snapshot_dates,
    compute_published_snapshots,
    to_versions,
)
from tickloom.sources.delimited import to_struct_type, read_written_csv
from tickloom.sources.sinks import write_csv_folders
from tickloom.storage import CommitLog, FileSystem, materialize

SNAPSHOT_SCHEMA = f"""
    date date, ticker string, open double, close double, volume bigint, dividends double,
    stock_splits double, industry string, {", ".join(f"{name} double" for name in MEASURES)}"""


def filter_to_lookback_range(
    df: DataFrame, days: Sequence[dt.date], lookback_days: int
) -> DataFrame:
    """Filter lines or versions to the file date range needed for `days` (must be ascending)."""
    if not days:
        return df.filter("false")
    start = F.date_sub(F.lit(str(days[0])), lookback_days)
    return df.filter(F.col("file_date").between(start, str(days[-1])))


class SnapshotArchive:
    """Daily snapshots in `file_date=YYYYMMDD` partitions, with a commit log of completed days."""

    def __init__(
        self, spark: SparkSession, output_dir: str, lookback_days: int = LOOKBACK_DAYS
    ):
        self._spark = spark
        self._output_dir = output_dir
        self._lookback_days = lookback_days
        self._progress = CommitLog(spark, f"{output_dir}/_progress")

    def finished_days(self) -> list[dt.date]:
        """Return the days marked complete whose partition directories still exist."""
        partitions = set(
            FileSystem(self._spark, self._output_dir).names(self._output_dir, "*=*")
        )
        committed_days = map(
            dt.date.fromisoformat, self._progress.latest().get("days", [])
        )
        return [day for day in committed_days if folder_name(day) in partitions]

    def publish(self, versions: DataFrame, days: Sequence[dt.date]) -> None:
        """Write snapshots for any `days` not yet completed, then record them in the commit log."""
        completed_days = self.finished_days()
        days = sorted(set(days) - set(completed_days))
        if not days:
            return
        versions = filter_to_lookback_range(versions, days, self._lookback_days)
        snapshots = compute_published_snapshots(versions, days, self._lookback_days)
        snapshots = snapshots.to(to_struct_type(SNAPSHOT_SCHEMA)).withColumn(
            "folder", folder_column("date")
        )
        nonempty_partitions = list(
            map(
                folder_name,
                find_nonempty_snapshot_dates(versions, days, self._lookback_days),
            )
        )
        write_csv_folders(
            snapshots,
            self._output_dir,
            "folder",
            list(map(folder_name, days)),
            nonempty_partitions,
        )
        self._progress.add({"days": sorted(map(str, completed_days + days))})

    def read(self, days: Sequence[dt.date] | None = None) -> DataFrame:
        """Read the snapshots for the given completed days, or all completed days by default."""
        days = self.finished_days() if days is None else days
        partition_paths = [f"{self._output_dir}/{folder_name(day)}" for day in days]
        return read_written_csv(self._spark, partition_paths, SNAPSHOT_SCHEMA)


def backfill_snapshots(
    lines: DataFrame,
    output_dir: str,
    start: DateLike = dt.date.min,
    end: DateLike = dt.date.max,
    lookback_days: int = LOOKBACK_DAYS,
    days_per_batch: int = 366,
) -> DataFrame:
    """Publish and return the snapshots for every file date from `start` through `end`.

    Progress is committed after each batch, so a rerun skips the days already completed.
    """
    start, end = as_date(start), as_date(end)
    archive = SnapshotArchive(lines.sparkSession, output_dir, lookback_days)
    days = [
        day for day in collect_distinct_dates(lines, "file_date") if start <= day <= end
    ]
    if pending := sorted(set(days) - set(archive.finished_days())):
        versions = materialize(
            to_versions(filter_to_lookback_range(lines, pending, lookback_days)),
            "versions",
        )
        for offset in range(0, len(pending), days_per_batch):
            archive.publish(versions, pending[offset : offset + days_per_batch])
    return archive.read(days)
