"""Correlation search that avoids materializing a row for every pair of series.

Series come from `collect_series`. Each group is hash-partitioned into blocks as large as a task's
memory allows, because each series is shuffled once per block. A task buffers one block and streams
another against it in tiles, each computed by matrix multiplication. A tile is immediately reduced
to a few rows per series, so larger groups need more compute but no more memory. Exact search is
still quadratic in group size; `find_approximate_top_peers` avoids that.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.components import connected_components
from tickloom.operators.skew import find_hot_keys, salted_join
from tickloom.operators.tables import repartition_for_parallelism
from tickloom.operators.vectors import (
    KeyedBatch,
    to_daily_matrix,
    iter_chunks,
    split_batches_by_key,
    flat,
    padded,
    rebatch,
)
from tickloom.session import default_setting
from tickloom.storage import materialize

SERIES_PER_BLOCK = 32_768
_VALUES_PER_BLOCK = 4 << 20
_TILE_SERIES = 512
_BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

# A sketch is a series scaled to this norm and quantised to int16. For up to a thousand days, the
# resulting correlation error is less than _SKETCH_ERROR.
_SKETCH_SCALE = 32_767
_SKETCH_ERROR = 1e-3

# A series is treated as constant over the common days if its variance is at most this fraction of
# its mean square.
_ZERO_VARIANCE_TOLERANCE = 1e-12

# The LSH signature length is chosen to give about this many series per bucket.
_SERIES_PER_BUCKET = 256
_MIN_SIGNATURE_BITS = 4


class _SeriesBlock(NamedTuple):
    """The series along one side of a tile, and the union of their dates."""

    rows: pa.RecordBatch
    days: np.ndarray


class Tile(NamedTuple):
    """A correlation submatrix between series `left` and `right`, both indexes into `ids`.

    Self-pairs and pairs that cannot be compared have a correlation of `-inf`.
    """

    ids: pa.Array
    left: np.ndarray
    right: np.ndarray
    correlation: np.ndarray
    common_days: np.ndarray

    def sides(self) -> list["Tile"]:
        """Return this tile and, if it is off the diagonal, its transpose."""
        if self.left is self.right:
            return [self]
        return [
            self,
            Tile(
                self.ids, self.right, self.left, self.correlation.T, self.common_days.T
            ),
        ]


def find_top_peers(
    series: DataFrame,
    key: str,
    value: str,
    group_column: str,
    num_peers: int,
    min_days: int,
    series_per_block: int = SERIES_PER_BLOCK,
) -> DataFrame:
    """Find each series' `num_peers` most correlated peers in its group, over their common days.

    Returns the group, the key, `peer`, `common_days`, `correlation` and `rank`.
    """
    tile_peers = _top_peers_per_tile(
        series, key, value, [group_column], num_peers, -1.0, min_days, series_per_block
    )
    return _rank_top_peers(tile_peers, key, num_peers)


def find_approximate_top_peers(
    series: DataFrame,
    key: str,
    value: str,
    num_peers: int,
    min_correlation: float,
    recall: float = 0.99,
    series_per_block: int = SERIES_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Find each series' `num_peers` most correlated peers by locality-sensitive hashing (LSH).

    All series must cover the same dates. Correlation is the cosine similarity of centred series,
    so the signs of random projections tend to match for correlated ones. Series are compared only
    when a whole band of signs matches. Bits per band grow with the number of series, and the number
    of bands is the minimum for a pair at `min_correlation` to collide with probability `recall`.

    Only keys and 16-bit sketches are shuffled per band. The full series are joined back to the
    deduplicated candidate pairs, so the returned correlations are exact.
    """
    non_constant = series.select(key, value).filter(
        f"array_min({value}) < array_max({value})"
    )
    series = materialize(repartition_for_parallelism(non_constant, key), "series")
    bits, bands = choose_lsh_parameters(series.count(), min_correlation, recall)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            unit_vectors = _to_unit_vectors(batch[value])
            hyperplanes = np.random.default_rng(seed).standard_normal(
                (unit_vectors.shape[1], bands * bits)
            )
            buckets = (unit_vectors @ hyperplanes > 0).reshape(-1, bands, bits) @ (
                1 << np.arange(bits)
            )
            sketches = np.rint(unit_vectors * _SKETCH_SCALE).astype(np.int16)
            yield pa.record_batch(
                [batch[key], [*sketches], [*buckets]], [key, value, "buckets"]
            )

    def compute_exact_correlations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            correlation = (
                (_to_unit_vectors(batch[value]) * _to_unit_vectors(batch["of_peer"]))
                .sum(axis=1)
                .clip(-1, 1)
            )
            yield batch.select([key, "peer"]).append_column(
                "correlation", pa.array(correlation)
            )

    signatures = series.mapInArrow(
        compute_signatures, f"{key} string, {value} array<short>, buckets array<long>"
    )
    group_columns = ["band", "bucket"]
    bucketed = signatures.select(
        key, value, F.posexplode("buckets").alias(*group_columns)
    )
    sketch_threshold = min_correlation - _SKETCH_ERROR
    tile_peers = _top_peers_per_tile(
        bucketed,
        key,
        value,
        group_columns,
        num_peers,
        sketch_threshold,
        2,
        series_per_block,
    )
    candidates = materialize(tile_peers.select(key, "peer").distinct(), "candidates")
    hot_keys = find_hot_keys(candidates, ["peer"])
    pairs = salted_join(
        candidates.join(series, key), series.toDF("peer", "of_peer"), hot_keys, [key]
    )
    pairs = pairs.mapInArrow(
        compute_exact_correlations, f"{key} string, peer string, correlation double"
    )
    return _rank_top_peers(
        pairs.filter(F.col("correlation") >= min_correlation), key, num_peers
    )


def choose_lsh_parameters(
    series_count: int, min_correlation: float, recall: float
) -> tuple[int, int]:
    """Return the bits per band that keep buckets small and the band count needed for `recall`."""
    bits = max(_MIN_SIGNATURE_BITS, (series_count // _SERIES_PER_BUCKET).bit_length())
    collision_prob = min((1 - math.acos(min_correlation) / math.pi) ** bits, recall)
    return bits, math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def find_correlated_components(
    series: DataFrame,
    key: str,
    value: str,
    group_column: str,
    min_correlation: float,
    min_days: int,
    series_per_block: int = SERIES_PER_BLOCK,
) -> DataFrame:
    """Find connected components within each group, linking pairs that reach `min_correlation`.

    Returns the key, `links` (degree) and `component` (minimum connected key) for each linked
    series. Each tile emits only one edge per series, which is enough to preserve connectivity.
    """

    def build_spanning_edges(tile: Tile) -> dict[str, pa.Array]:
        degrees = np.zeros(len(tile.ids), np.int64)
        for side in tile.sides():
            degrees[side.left] = (side.correlation >= min_correlation).sum(axis=1)
        rows, columns = np.nonzero(tile.correlation >= min_correlation)
        roots = _label_components(len(tile.ids), tile.left[rows], tile.right[columns])
        linked_idx = np.flatnonzero(degrees)
        return {
            key: tile.ids.take(linked_idx),
            "root": tile.ids.take(roots[linked_idx]),
            "links": pa.array(degrees[linked_idx]),
        }

    schema = f"{key} string, root string, links bigint"
    edges = _map_tiles(
        series,
        key,
        value,
        [group_column],
        min_days,
        series_per_block,
        build_spanning_edges,
        schema,
    )
    # Each row holds a full history, so Spark's default Arrow batches would be as large as a block.
    with default_setting(series.sparkSession, _BATCH_ROWS_SETTING, str(_TILE_SERIES)):
        edges = materialize(edges, "links")
    components = connected_components(edges.select(key, "root")).withColumnRenamed(
        "node", key
    )
    return edges.groupBy(key).agg(F.sum("links").alias("links")).join(components, key)


def pairwise_correlation(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return correlations and common-day counts for all row pairs, treating NaN as missing."""
    (x, mask_x), (y, mask_y) = _centre_values(left), _centre_values(right)
    if mask_x.all() and mask_y.all():
        mask_x, mask_y = mask_x[:1], mask_y[:1]
    common_days = mask_x @ mask_y.T
    sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
    sum_sq_x = (x * x) @ mask_y.T
    sum_sq_y = mask_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / common_days
        sq_dev_y = sum_sq_y - sum_y**2 / common_days
        correlation = (x @ y.T - sum_x * sum_y / common_days) / np.sqrt(
            sq_dev_x * sq_dev_y
        )
    non_constant = (sq_dev_x > _ZERO_VARIANCE_TOLERANCE * sum_sq_x) & (
        sq_dev_y > _ZERO_VARIANCE_TOLERANCE * sum_sq_y
    )
    correlation = np.where(
        non_constant & (common_days >= min_days), correlation.clip(-1, 1), -np.inf
    )
    return correlation, np.broadcast_to(common_days.astype(np.int32), correlation.shape)


def _centre_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    observed = ~np.isnan(values)
    centred = np.where(
        observed, values - np.nanmean(values, axis=1, keepdims=True), 0.0
    )
    return centred, observed.astype(float)


def _to_unit_vectors(list_array: pa.Array) -> np.ndarray:
    """Centre each series and scale it to unit norm. The series must have no missing values."""
    values = padded(list_array)
    values -= values.mean(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _label_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each of `size` nodes with its component's minimum node, given edges from `a` to `b`."""
    roots = np.arange(size)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _top_peers_per_tile(
    series: DataFrame,
    key: str,
    value: str,
    group_columns: Sequence[str],
    num_peers: int,
    min_correlation: float,
    min_days: int,
    series_per_block: int,
) -> DataFrame:
    def select_top_peers(tile: Tile) -> dict[str, pa.Array]:
        candidates = []
        for side in tile.sides():
            remaining = side.correlation.copy()
            rows = np.arange(len(side.left))
            for _ in range(min(num_peers, len(side.right))):
                columns = remaining.argmax(axis=1)
                common_days = side.common_days[rows, columns]
                correlation = remaining[rows, columns]
                candidates.append(
                    (side.left, side.right[columns], common_days, correlation)
                )
                remaining[rows, columns] = -np.inf
        series_idx, peer_idx, common_days, correlation = map(
            np.concatenate, zip(*candidates, strict=True)
        )
        meets_threshold = correlation >= min_correlation
        return {
            key: tile.ids.take(series_idx[meets_threshold]),
            "peer": tile.ids.take(peer_idx[meets_threshold]),
            "common_days": pa.array(common_days[meets_threshold]),
            "correlation": pa.array(correlation[meets_threshold]),
        }

    schema = f"{key} string, peer string, common_days int, correlation double"
    return _map_tiles(
        series,
        key,
        value,
        group_columns,
        min_days,
        series_per_block,
        select_top_peers,
        schema,
    )


def _rank_top_peers(pairs: DataFrame, key: str, num_peers: int) -> DataFrame:
    rank_window = Window.partitionBy(key).orderBy(F.desc("correlation"), "peer")
    return pairs.withColumn("rank", F.row_number().over(rank_window)).filter(
        f"rank <= {num_peers}"
    )


def _map_tiles(
    series: DataFrame,
    key: str,
    value: str,
    group_columns: Sequence[str],
    min_days: int,
    series_per_block: int,
    summarize: Callable[[Tile], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    """Apply `summarize` to each tile and return its output with the group columns.

    If there is no `date` column, all series are assumed to cover the same dates.
    """
    date_columns = ["date"] if "date" in series.columns else []
    series = series.select(*group_columns, key, *date_columns, value).filter(
        f"size({value}) >= {min_days} AND array_min({value}) < array_max({value})"
    )
    block_count_expr = f"greatest(count(*) / {series_per_block}, sum(size({value})) / {_VALUES_PER_BLOCK})"
    block_counts = series.groupBy(*group_columns).agg(
        F.expr(f"ceil({block_count_expr}) AS blocks")
    )
    with_block_counts = salted_join(
        series, block_counts, find_hot_keys(series, group_columns), [key]
    )
    # Each series is replicated once per block, so repartition to spread the explode over all cores.
    replicated = (
        repartition_for_parallelism(with_block_counts, key)
        .withColumn("block", F.expr(f"pmod(hash({key}), blocks)"))
        .withColumn("partner", F.expr("explode(sequence(0L, blocks - 1))"))
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
        .drop("blocks", "partner")
    )
    partition_keys = [*group_columns, "low", "high"]

    def compute_tile(first: _SeriesBlock, second: _SeriesBlock) -> Tile:
        calendar = np.union1d(first.days, second.days)
        batches = [first.rows] if first is second else [first.rows, second.rows]
        values = [
            (
                to_daily_matrix(batch, value, calendar)
                if date_columns
                else padded(batch[value])
            )
            for batch in batches
        ]
        correlation, common_days = pairwise_correlation(values[0], values[-1], min_days)
        ids = pa.concat_arrays([batch[key] for batch in batches])
        left = np.arange(len(first.rows))
        if first is second:
            np.fill_diagonal(correlation, -np.inf)
            return Tile(ids, left, left, correlation, common_days)
        return Tile(ids, left, np.arange(len(left), len(ids)), correlation, common_days)

    def iter_tiles(
        keyed_batches: Iterator[KeyedBatch], low: pa.Scalar, high: pa.Scalar
    ) -> Iterator[Tile]:
        """Yield a block pair's tiles, buffering only block `low` and streaming `high` in chunks."""
        buffered = []
        for (*_, block), block_batches in groupby(keyed_batches, itemgetter(0)):
            for batch in rebatch(map(itemgetter(1), block_batches), _TILE_SERIES):
                chunk = _SeriesBlock(
                    batch, np.unique(flat(batch["date"])[0] if date_columns else [])
                )
                if block == low:
                    buffered.append(chunk)
                if block == high:
                    yield from (compute_tile(first, chunk) for first in buffered)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keyed_batches = split_batches_by_key(batches, [*partition_keys, "block"])
        for (*group_values, low, high), pair_batches in groupby(
            keyed_batches, lambda item: item[0][:-1]
        ):
            for summary in map(summarize, iter_tiles(pair_batches, low, high)):
                group_arrays = [
                    pa.repeat(group_value, len(summary[key]))
                    for group_value in group_values
                ]
                yield pa.record_batch(
                    dict(zip(group_columns, group_arrays, strict=True)) | summary
                )
        # Workers are reused across tasks, and Arrow's pool would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()

    group_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in series.select(*group_columns).dtypes
    )
    ordered = repartition_for_parallelism(
        replicated, *partition_keys
    ).sortWithinPartitions(*partition_keys, "block", key)
    return ordered.mapInArrow(process_partition, f"{group_schema}, {schema}")
