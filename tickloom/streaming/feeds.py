"""Streaming job for file arrival events, which may be out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.dates import to_utc_date
from tickloom.operators.tables import union_all_by_name
from tickloom.plans.feeds.catalog import deduplicate_listing, match_files_to_templates
from tickloom.sources.stored import StoredTable
from tickloom.storage import cached, materialize
from tickloom.streaming.job import StreamJob

_ARRIVAL_SCHEMA = """
    path_template string, file_date date, first_arrival timestamp, last_arrival timestamp"""
_FRESHNESS_SCHEMA = """
    path_template string, files bigint, first_date date, last_date date, late_files bigint,
    last_arrival timestamp"""


class FeedFreshness(StreamJob):
    """Maintains the file count, date range and late file count for each path template.

    A file is late if it first arrived after its file date, in UTC. `templates_df` must have a
    `path_template` column. Each batch retracts its files' previous contributions to the totals and
    adds the updated ones.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, templates_df: DataFrame):
        super().__init__(spark, folder)
        self._templates = materialize(
            templates_df.select("path_template").distinct(), "templates"
        )
        self._arrivals = StoredTable(
            spark,
            f"{folder}/arrivals",
            _ARRIVAL_SCHEMA,
            keys=["path_template", "file_date"],
        )
        self._freshness = StoredTable(
            spark, f"{folder}/freshness", _FRESHNESS_SCHEMA, keys=["path_template"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_listing(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(match_files_to_templates(batch_df, self._templates)) as arrivals_df:
            previous_df = self._arrivals.read(
                arrivals_df.select("path_template", "file_date")
            )
            totals_df = self._freshness.read(
                arrivals_df.select("path_template").distinct()
            )
            deltas_df = union_all_by_name(
                [
                    totals_df,
                    _to_freshness_deltas(previous_df, -1),
                    _to_freshness_deltas(arrivals_df, 1),
                ]
            )
            # Write the totals first, so a retry of this batch still sees the previous arrivals.
            self._freshness.write(_aggregate_freshness_deltas(deltas_df), batch_id)
            self._arrivals.write(arrivals_df, batch_id)

    def read(self) -> DataFrame:
        return self._freshness.read()


def _to_freshness_deltas(arrivals_df: DataFrame, weight: int) -> DataFrame:
    is_late = to_utc_date("first_arrival") > F.col("file_date")
    return arrivals_df.select(
        "path_template",
        F.lit(weight).alias("files"),
        F.col("file_date").alias("first_date"),
        F.col("file_date").alias("last_date"),
        F.when(is_late, weight).otherwise(0).alias("late_files"),
        "last_arrival",
    )


def _aggregate_freshness_deltas(deltas_df: DataFrame) -> DataFrame:
    return deltas_df.groupBy("path_template").agg(
        F.sum("files").alias("files"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("late_files").alias("late_files"),
        F.max("last_arrival").alias("last_arrival"),
    )
