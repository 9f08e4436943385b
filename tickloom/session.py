"""Spark session configuration.

Results do not depend on these settings: every job returns the same rows in any time zone and with
ANSI mode on or off.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Target rows per task for sorts and aggregations whose input row count is known.
TASK_ROWS_SETTING = "spark.tickloom.taskRows"
DEFAULT_TASK_ROWS = 1 << 19

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams accept arbitrarily late data, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams and iterative model fits rerun the same plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "tickloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Leave `master` unset under `spark-submit`."""
    builder = SparkSession.builder.appName(name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_target_task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to keep all cores busy in a CPU-bound stage.

    A cluster may scale up, so Spark's default shuffle partition count is also a lower bound there.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark) and spark.conf.get(PARTITIONS_SETTING, None) is None:
        return cores
    return max(cores, int(spark.conf.get(PARTITIONS_SETTING)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a config value, unless the user has already set it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
