"""Run NumPy kernels in Spark tasks, on chunks sized independently of Spark's Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.arrays import run_offsets, slice_by_size
from tickloom.llm.tables import step_settings, unique_column_name

Batches = Iterator[pa.RecordBatch]
Kernel = Callable[[Iterator[pa.Array]], Iterable[Mapping[str, Sequence]]]

CHUNK_SIZE = 1 << 20

_CELLS_PER_SLICE = 1 << 14


def chunk_slices(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield slices of about `size` text bytes or list elements, without splitting any value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    yield from slice_by_size(length_fn(values).fill_null(0).to_numpy(), size)
    # Python workers are reused across tasks, and Arrow would otherwise retain its peak memory.
    pa.default_memory_pool().release_unused()


def chunks(batches: Batches, column: str, size: int = CHUNK_SIZE) -> Batches:
    """Split each batch using the `chunk_slices` of `column`."""
    return (
        batch[part] for batch in batches for part in chunk_slices(batch[column], size)
    )


def with_computed_columns(
    df: DataFrame,
    value: Column,
    kernel: Kernel,
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns in `schema` by running `kernel` on each task's chunks of `value`.

    Only `value` is serialized from the JVM to Python.
    """
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parts = (
            values[part]
            for values in batches
            for part in chunk_slices(values, chunk_size)
        )
        for columns in kernel(parts):
            yield pa.record_batch(dict(columns), arrow_schema).to_struct_array()

    # Spark would inline a deterministic UDF into a downstream filter and evaluate it twice.
    kernel_udf = F.arrow_udf(compute, return_type).asNondeterministic()
    struct_column = unique_column_name(df, "computed")
    fields = {name: F.col(struct_column)[name] for name in return_type.names}
    return (
        df.withColumn(struct_column, kernel_udf(value))
        .withColumns(fields)
        .drop(struct_column)
    )


def align_batches_to_groups(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by an integer key so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(run_offsets(batch[key].to_numpy())[-2])
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def iter_group_batches(batches: Batches, key: str) -> Batches:
    """Yield one batch per value of an integer key. The input must be sorted by that key."""
    for batch in align_batches_to_groups(batches, key):
        for start, stop in pairwise(run_offsets(batch[key].to_numpy()).tolist()):
            yield batch[start:stop]


def sum_partition_arrays(
    df: DataFrame,
    aggregate_partition: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Compute one array of a fixed `shape` per partition and sum them element-wise.

    The arrays are shuffled in slices and summed incrementally, so neither a task nor the driver
    holds more than one running total, regardless of the number of partitions.
    """
    schema = "start bigint, cells binary"

    def serialize_slice(start: int, cells: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"start": [start], "cells": [cells.tobytes()]})

    def emit_slices(batches: Batches) -> Batches:
        cells = aggregate_partition(batches).astype(np.float64).ravel()
        for start in range(0, len(cells), _CELLS_PER_SLICE):
            if (part := cells[start : start + _CELLS_PER_SLICE]).any():
                yield serialize_slice(start, part)

    def sum_slices(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, cells in zip(
                batch["start"].to_pylist(), batch["cells"], strict=True
            ):
                sums[start] = sums.get(start, 0) + np.frombuffer(cells.as_py())
        return (serialize_slice(start, cells) for start, cells in sums.items())

    total = np.zeros(shape).ravel()
    slices = (
        df.mapInArrow(emit_slices, schema)
        .repartition("start")
        .mapInArrow(sum_slices, schema)
    )
    with step_settings(df.sparkSession):
        for start, cells in slices.collect():
            total[start : start + _CELLS_PER_SLICE] = np.frombuffer(cells)
    return total.reshape(shape)
