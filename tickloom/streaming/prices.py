"""Streaming jobs for daily price rows."""

import datetime as dt
import logging
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.paths import parse_date_from_path
from tickloom.operators.skew import find_hot_keys
from tickloom.operators.tables import get_latest_by_key
from tickloom.plans.defaults import LOOKBACK_DAYS
from tickloom.plans.prices.bars import (
    DAY_FILE_TEMPLATE,
    LONG_WINDOW,
    extract_day_file_lines,
    compute_latest_measures,
    parse_lines,
)
from tickloom.plans.snapshots.backfill import SnapshotArchive, filter_to_lookback_range
from tickloom.plans.snapshots.point_in_time import (
    extract_versions,
    deduplicate_hot_versions,
)
from tickloom.sources.dated import DatedFile, list_dated_files, template_to_glob
from tickloom.sources.delimited import CsvFiles
from tickloom.sources.stored import StoredTable
from tickloom.streaming.job import DEFAULT_FILES_PER_BATCH, StreamJob

log = logging.getLogger(__name__)

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_VERSION_SCHEMA = """
    row_id bigint, file_date date, date date, ticker string, open double, close double,
    volume bigint, dividends double, stock_splits double, industry string"""
_LATEST_RISK_SCHEMA = """
    ticker string, date date, close double, log_return double, volatility_p21 double,
    volatility_p60 double,
    recent array<struct<date date, row_id bigint, open double, close double, dividends double>>"""
_BAR_FIELDS = ("date", "row_id", "open", "close", "dividends")


def stream_dated_files(
    spark: SparkSession, folder: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH
) -> DataFrame:
    """Stream the path `template` and `file_date` of each daily file that arrives in a folder."""
    reader = spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
    glob_pattern = template_to_glob(DAY_FILE_TEMPLATE)
    files_df = reader.load(
        folder, maxFilesPerTrigger=files_per_batch, pathGlobFilter=glob_pattern
    )
    template = F.lit(f"{folder}/{DAY_FILE_TEMPLATE}").alias("template")
    return files_df.select(
        template, parse_date_from_path("path").alias("file_date")
    ).dropna()


class DailySnapshots(StreamJob):
    """Publishes each day's snapshot once, when `stream_dated_files` discovers its file.

    Spark batches files by modification time, which is unrelated to the file date. A batch
    therefore only sets an upper bound: all pending files up to its latest date are ingested,
    oldest first and `days_per_step` at a time. Their columns are matched by name.

    Ingested rows are retained for the lookback period, so no file is read twice. A file that
    arrives after a later day was published is logged and does not change published snapshots.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lookback_days: int = LOOKBACK_DAYS,
        days_per_step: int = 250,
    ):
        super().__init__(spark, folder)
        self._lookback = dt.timedelta(days=lookback_days)
        self._days_per_step = days_per_step
        self._versions = StoredTable(spark, f"{folder}/versions", _VERSION_SCHEMA)
        self._archive = SnapshotArchive(spark, f"{folder}/snapshots", lookback_days)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        template, latest_day = batch_df.agg(
            F.max("template"), F.max("file_date")
        ).first()
        published_days = set(self._archive.finished_days())
        files = list_dated_files(self.spark, template)
        pending_files = [
            file
            for file in files
            if file.day <= latest_day and file.day not in published_days
        ]
        if (
            pending_files
            and published_days
            and (first_day := pending_files[0].day) < max(published_days)
        ):
            log.warning(
                "the file of %s missed the snapshots up to %s",
                first_day,
                max(published_days),
            )
        for chunk in batched(pending_files, self._days_per_step):
            self._keep_versions(chunk)
            days = [file.day for file in chunk]
            # Detect hot keys from the stored rows to avoid decompressing the files twice.
            versions_df = filter_to_lookback_range(
                self._versions.read(), days, self._lookback.days
            )
            hot_keys = find_hot_keys(versions_df, ["ticker"])
            self._archive.publish(deduplicate_hot_versions(versions_df, hot_keys), days)

    def read(self) -> DataFrame:
        return self._archive.read()

    def _keep_versions(self, dated_files: Sequence[DatedFile]) -> None:
        """Write row versions from unread files, along with metadata marking the files as read."""
        metadata = {"read": [], "ignore_ids": False} | self._versions.notes()
        unread_paths = {
            str(day): path
            for day, path in dated_files
            if str(day) not in metadata["read"]
        }
        if unread_paths and (
            csv_files := CsvFiles(self.spark, list(unread_paths.values()))
        ):
            ignore_ids = metadata["ignore_ids"] or not csv_files.all_have("row_id")
            self._versions.write(
                extract_versions(
                    extract_day_file_lines(csv_files, ignore_ids=ignore_ids)
                ),
                self._versions.last_batch() + 1,
                {"read": [*metadata["read"], *unread_paths], "ignore_ids": ignore_ids},
                retain=F.col("file_date") >= dated_files[0].day - self._lookback,
            )


class LatestRisk(StreamJob):
    """Maintains each ticker's latest return and volatilities, allowing out-of-order input.

    Each ticker's row also stores its last 61 bars. Bars can be corrected but are never deleted,
    so a bar that has left this window cannot affect future results.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = StoredTable(
            spark, f"{folder}/risk", _LATEST_RISK_SCHEMA, keys=["ticker"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_lines(stream_df).select("ticker", *_BAR_FIELDS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df = self._table.read(batch_df.select("ticker").distinct())
        combined_df = batch_df.unionByName(
            state_df.select("ticker", F.inline("recent"))
        )
        newest_first = Window.partitionBy("ticker").orderBy(F.desc("date"))
        recent_df = (
            get_latest_by_key(combined_df, ["ticker", "date"], "row_id")
            .withColumn("place", F.row_number().over(newest_first))
            .filter(f"place <= {LONG_WINDOW + 1}")
        )
        recent_bars_agg = F.collect_list(F.struct(*_BAR_FIELDS)).alias("recent")
        self._table.write(
            compute_latest_measures(recent_df, ["ticker"], recent_bars_agg), batch_id
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("recent")
