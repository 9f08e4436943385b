"""Data skew handling: hot key detection, deduplication and salted joins."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import quoted
from tickloom.operators.tables import get_latest_by_key
from tickloom.session import get_target_task_count, get_rows_per_task

# A key with at most this many rows is not worth splitting, regardless of its share of the table.
MIN_SPLIT_ROWS_SETTING = "spark.tickloom.minPieceRows"
DEFAULT_MIN_SPLIT_ROWS = 1 << 16

# A split is a quarter of the average or target rows per task, whichever is smaller. The number of
# splits in a table bounds the size of all hot key metadata that is collected or broadcast.
SPLITS_PER_TASK = 4
MAX_SPLITS = 1 << 15


@dataclass(frozen=True)
class HotKeys:
    """Keys with more than `piece_rows` rows in a table of `total_rows`. Falsy if there are none.

    Keys are identified by hash; a collision only causes a key to be split unnecessarily.
    """

    columns: Sequence[str]
    pieces_by_hash: Mapping[int, int]
    piece_rows: int
    total_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    def holds(self) -> Column:
        """Return whether a row's key is hot."""
        hashes_sql = ", ".join(f"{key_hash}L" for key_hash in self.pieces_by_hash)
        return F.expr(
            f"xxhash64({', '.join(map(quoted, self.columns))}) IN ({hashes_sql})"
        )

    def pieces(self) -> Column:
        """Return the number of splits for a row's key."""
        entries_sql = ", ".join(
            f"{key_hash}L, {split_count}"
            for key_hash, split_count in self.pieces_by_hash.items()
        )
        split_count = F.expr(f"map({entries_sql})")[F.xxhash64(*self.columns)]
        return F.when(self.holds(), split_count).otherwise(1)

    def salt(self, salt_cols: Sequence[str]) -> Column:
        """Return a row's salt. It depends only on the row, so it is stable across task retries."""
        return F.pmod(F.xxhash64(*salt_cols), self.pieces()).cast("int")


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Detect hot keys by counting rows per key in one pre-aggregated pass over the key columns.

    The counts only affect partitioning, so they may come from a cheaper superset of the rows.
    """
    spark = df.sparkSession
    min_split_rows = int(
        spark.conf.get(MIN_SPLIT_ROWS_SETTING, str(DEFAULT_MIN_SPLIT_ROWS))
    )
    target_splits = SPLITS_PER_TASK * get_target_task_count(spark)
    counts_df = df.select(F.xxhash64(*columns).alias("key")).rollup("key").count()
    candidates_df = counts_df.filter(f"count > {min_split_rows} OR key IS NULL")
    counts_by_hash = dict(candidates_df.orderBy(F.desc("count")).take(MAX_SPLITS + 1))
    total_rows = counts_by_hash.pop(None, 0)
    target_split_rows = min(
        total_rows / target_splits, get_rows_per_task(spark) / SPLITS_PER_TASK
    )
    split_rows = math.ceil(
        max(min_split_rows, target_split_rows, total_rows / MAX_SPLITS)
    )
    splits_by_hash = {
        key_hash: math.ceil(count / split_rows)
        for key_hash, count in counts_by_hash.items()
        if count > split_rows
    }
    return HotKeys(tuple(columns), splits_by_hash, split_rows, total_rows)


def deduplicate_hot_keys(
    df: DataFrame, hot: HotKeys, within: Sequence[str], order_col: str
) -> DataFrame:
    """Keep the row with the highest `order_col` per hot key and `within`, before any shuffle.

    Other keys pass through unchanged, since the downstream window has to shuffle them anyway.
    """
    if not hot:
        return df
    deduplicated_df = get_latest_by_key(
        df.filter(hot.holds()), [*hot.columns, *within], order_col
    )
    return df.filter(~hot.holds()).unionByName(deduplicated_df)


def deduplicate_stream(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Apply `dropDuplicates` to a stream in which a single row may be heavily duplicated.

    Streaming `dropDuplicates` has no partial aggregation, so all duplicates would go to one task.
    To avoid this, each task first drops exact duplicates within every Arrow batch it reads.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates(keys)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    hot: HotKeys,
    salt_cols: Sequence[str],
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join on `hot.columns` and `also_on`, salting the hot keys of `fact_df` across tasks.

    A hot key's fact rows are salted by a hash of `salt_cols`, and its lookup rows are replicated
    for every salt value. Adaptive execution cannot do this when a side comes from an aggregation.
    """
    if how not in ("inner", "left"):
        raise ValueError("a salted join is inner or left")
    join_keys = [*hot.columns, *also_on]
    if not hot:
        return fact_df.join(lookup_df, join_keys, how)
    if fact_df.select(*hot.columns).dtypes != lookup_df.select(*hot.columns).dtypes:
        raise TypeError(f"both sides need the same types for {', '.join(hot.columns)}")
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), hot.pieces() - 1))
    )
    salted_df = fact_df.withColumn("_salt", hot.salt(salt_cols))
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
