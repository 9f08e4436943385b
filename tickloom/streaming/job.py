"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.session import PARTITIONS_SETTING, default_setting, get_target_task_count
from tickloom.sources.tables import SCHEMAS
from tickloom.storage import batched_listing, cached

# Cap the micro-batch size, regardless of how large a backlog builds up during downtime.
DEFAULT_FILES_PER_BATCH = 1_000


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder using the schema of the given input table."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one folder.

    On restart, Spark replays the last batch with the same batch ID. Writes are keyed by that ID
    and are idempotent, so no row is lost or double-counted. No job sets a watermark, so late data
    is never dropped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored result with one micro-batch of `prepare`'s output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Cache a micro-batch to avoid recomputation, and pass it to `store` if non-empty.

        Spark's streaming state advances only if the batch is fully materialized, so this must
        happen even for a replayed batch whose writes are all skipped.
        """
        with cached(batch_df) as cached_df:
            if cached_df.count():
                self.store(cached_df, batch_id)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` (e.g. "1 minute"), or `availableNow` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .foreachBatch(self.take_in)
            .trigger(**trigger)
        )
        partitions_conf = default_setting(
            self.spark, PARTITIONS_SETTING, str(get_target_task_count(self.spark))
        )
        with partitions_conf, batched_listing(self.spark):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()
