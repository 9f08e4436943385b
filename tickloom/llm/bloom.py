"""Exact set membership using a Bloom filter cascade, built and probed with SQL functions.

The first level contains the listed keys. The second contains the first level's false positives
within a known universe of keys, the third contains the second level's false positives, and so on
until a level has none. See Larisch et al., "CRLite" (2017).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tables import lookup_join, scratch_tables, unique_column_name

# The cascade is a literal in every task's query plan. Its size is linear in the list but only
# logarithmic in the universe: this limit fits about five million keys out of a trillion.
MAX_CASCADE_BYTES = 32 << 20

_MAX_ERROR_RATE = 1 / 16


class CascadeTooLarge(ValueError):
    """Raised when the cascade would be too large to send to every task."""


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of 64-bit `words`. Each key sets `probes` bits, hashed with `seed`."""

    seed: int
    probes: int
    words: Sequence[int]

    def may_hold(self, key: Column) -> Column:
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )

        def is_set(bit: Column) -> Column:
            return (
                F.getbit(F.get(words, F.shiftright(bit, 6).cast("int")), bit % 64) == 1
            )

        return F.forall(
            _bit_positions(key, self.seed, self.probes, len(self.words)), is_set
        )


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter levels that alternate between listed keys and false positives."""

    levels: Sequence[BloomFilter]

    def holds(self, key: Column) -> Column:
        """Check whether a key is listed. Exact only for keys in the list or the universe."""
        is_listed = F.when(key.isNull(), False)
        for depth, level in enumerate(self.levels):
            is_listed = is_listed.when(~level.may_hold(key), depth % 2 == 1)
        return is_listed.otherwise(len(self.levels) % 2 == 1)


def filter_listed_keys(
    df: DataFrame,
    keys_column: str,
    listed_keys: DataFrame,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Filter each row's key array to the keys in `listed_keys`, a single-column DataFrame.

    Uses a Bloom filter cascade built over the keys of all rows. Falls back to an equivalent join
    if the cascade would exceed `max_bytes`.
    """
    try:
        cascade = build_cascade(
            listed_keys, df.select(F.explode(keys_column)), max_bytes
        )
    except CascadeTooLarge:
        return _filter_keys_by_join(df, keys_column, listed_keys)
    return df.withColumn(
        keys_column, F.filter(keys_column, lambda key: cascade.holds(key))
    )


def build_cascade(
    listed_keys: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Build a cascade from two single-column DataFrames of keys, ignoring nulls and duplicates.

    Only the filter bits are collected. Raises `CascadeTooLarge` if they would exceed `max_bytes`.
    """
    levels: list[BloomFilter] = []
    with scratch_tables(listed_keys.sparkSession) as materializer:
        keys = listed_keys.toDF("key").withColumn("listed", F.lit(True))
        keys = keys.union(
            universe.toDF("key").withColumn("listed", F.lit(False))
        ).dropna()
        remaining = keys.groupBy("key").agg(F.max("listed").alias("listed"))
        while True:
            remaining, is_listed_level = materializer(remaining), len(levels) % 2 == 0
            is_member = F.col("listed") == is_listed_level
            n_members, n_others = remaining.agg(
                F.count_if(is_member), F.count_if(~is_member)
            ).first()
            if not n_members:
                return BloomCascade(levels)
            probes = math.ceil(
                -math.log2(min(_MAX_ERROR_RATE, n_members / max(n_others, 1)))
            )
            n_words = math.ceil(n_members * probes / math.log(2) / 64)
            if 8 * (n_words + sum(len(level.words) for level in levels)) > max_bytes:
                raise CascadeTooLarge(
                    f"the list needs a cascade of more than {max_bytes} bytes"
                )
            levels.append(
                _build_filter(remaining.filter(is_member), len(levels), probes, n_words)
            )
            remaining = remaining.filter(levels[-1].may_hold(F.col("key")))


def _filter_keys_by_join(
    df: DataFrame, keys_column: str, listed_keys: DataFrame
) -> DataFrame:
    """Filter key arrays with a join, looking up each distinct array only once."""
    exploded = (
        df.select(keys_column)
        .toDF("keys")
        .distinct()
        .withColumn("key", F.explode("keys"))
    )
    matches = lookup_join(
        exploded, listed_keys.toDF("key").dropna().distinct(), "key", "left_semi"
    )
    matches_column = unique_column_name(df, "found")
    lookup = (
        matches.groupBy("keys")
        .agg(F.collect_list("key"))
        .toDF(keys_column, matches_column)
    )
    filtered = F.filter(keys_column, lambda key: F.array_contains(matches_column, key))
    return (
        lookup_join(df, lookup, keys_column, "left")
        .withColumn(keys_column, filtered)
        .drop(matches_column)
    )


def _build_filter(keys: DataFrame, seed: int, probes: int, n_words: int) -> BloomFilter:
    bits = keys.select(
        F.explode(_bit_positions(F.col("key"), seed, probes, n_words)).alias("bit")
    )
    words_df = bits.groupBy(F.shiftright("bit", 6)).agg(
        F.expr("bit_or(shiftleft(1L, bit % 64))")
    )
    words = dict(zip(*words_df.toArrow().to_pydict().values(), strict=True))
    return BloomFilter(seed, probes, [words.get(index, 0) for index in range(n_words)])


def _bit_positions(key: Column, seed: int, probes: int, n_words: int) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.lit(probes)),
        lambda probe: F.pmod(F.xxhash64(F.lit(seed), probe, key), F.lit(64 * n_words)),
    )
