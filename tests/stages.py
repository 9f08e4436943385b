"""Collect metrics for the Spark stages run by a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    tasks: int
    rows_from_shuffle: int
    rows_shuffled: int
    rows_written: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list populated on exit with the block's stage metrics, including streaming stages."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []

    def list_stages() -> list:
        jvm_context.listenerBus().waitUntilEmpty()
        any_status = spark._jvm.java.util.ArrayList()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        jvm_stages = jvm_context.statusStore().stageList(
            any_status, False, False, no_quantiles, any_status
        )
        return [jvm_stages.apply(i) for i in range(jvm_stages.size())]

    baseline_stage_id = max((stage.stageId() for stage in list_stages()), default=-1)
    yield stages
    stages += [
        StageMetrics(
            stage.numTasks(),
            stage.shuffleReadRecords(),
            stage.shuffleWriteRecords(),
            stage.outputRecords(),
        )
        for stage in list_stages()
        if stage.stageId() > baseline_stage_id and stage.numCompleteTasks()
    ]


def peak_shuffle_rows_per_task(stages: list[StageMetrics]) -> float:
    """Return the highest per-stage average of shuffle records read per task."""
    return max(stage.rows_from_shuffle / stage.tasks for stage in stages)
