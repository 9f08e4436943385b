from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import words_of
from tickloom.llm.arrays import slice_by_size, to_bytes
from tickloom.llm.batches import iter_group_batches, sum_partition_arrays
from tickloom.llm.tables import lookup_join, row_key, scratch_tables
from tickloom.llm.words import Shingles, split_words
from tickloom.operators.tables import create_small_dataframe
from tickloom.storage import FileSystem


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\0é \t\n\v ", max_size=40)), st.integers(1, 4))
def test_shingle_hashes_match_iff_words_match(texts, size):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    shingles = Shingles(split_words(*to_bytes(sliced)), size)
    expected = [
        [
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        ]
        for words in map(words_of, texts)
    ]
    assert np.diff(shingles.offsets).tolist() == list(map(len, expected))
    pairs = set(zip(shingles.hashes.tolist(), sum(expected, []), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({words for _, words in pairs})


@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_slices_cover_all_items_within_size_limit(sizes, limit):
    chunks = [
        sizes[chunk_slice] for chunk_slice in slice_by_size(np.array(sizes, int), limit)
    ]
    assert sum(chunks, []) == sizes and all(
        sum(chunk) <= limit or len(chunk) == 1 for chunk in chunks
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=20).map(sorted), st.lists(st.integers(0, 20))
)
def test_groups_are_not_split_at_batch_boundaries(keys, boundaries):
    batches = [
        pa.record_batch({"key": pa.array(keys[start:stop], pa.int64())})
        for start, stop in pairwise([0, *sorted(boundaries), 20])
    ]
    groups = [
        group["key"].to_pylist() for group in iter_group_batches(iter(batches), "key")
    ]
    assert groups == [list(run) for _, run in groupby(keys)]


def test_multi_slice_arrays_are_summed_across_partitions(spark):
    def compute_histogram(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % 40_000, None, 40_000)
            for batch in batches
        )

    total = sum_partition_arrays(
        spark.range(0, 100_000, 1, 3), compute_histogram, (2, 20_000)
    )
    assert (total == [[3], [2]]).all()


def test_row_key_distinguishes_nulls_and_column_boundaries(spark):
    rows = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        (None, None),
        ("-", "-"),
        ("-", "-"),
    ]
    keys = create_small_dataframe(spark, rows, "a string, b string").select(
        row_key("a", "b")
    )
    assert keys.distinct().count() == 6


def test_lookup_join_splits_hot_key_with_aggregated_lookup(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    facts = session.range(0, 100_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, id, NULL) AS key"
    )
    joined = lookup_join(facts, facts.groupBy("key").count(), "key")
    partition_ids = (
        joined.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_numpy()
    )
    assert len(partition_ids) == 100_000 and np.bincount(partition_ids).max() < 30_000


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        part_file = materialize(spark.range(1)).inputFiles()[0]
        assert FileSystem(spark, part_file).exists(part_file)
    assert not FileSystem(spark, part_file).exists(part_file)
