"""Near-duplicate detection by exact cosine similarity, tiled along the vectors' principal axes.

Vectors are range-partitioned into blocks along the first axis, and block pairs that are too far
apart on it are skipped. Within a tile (a block pair), dot products are accumulated over the leading
axes first. The remaining axes contribute at most the product of the two residual norms, so a
vector is pruned as soon as it cannot reach the threshold with any candidate.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import to_offsets
from tickloom.llm.batches import (
    Batches,
    chunks,
    sum_partition_arrays,
    with_computed_columns,
)
from tickloom.llm.groups import (
    LINK_SCHEMA,
    build_distinct_nodes,
    label_connected_components,
    summarise_links,
)
from tickloom.llm.tables import Materializer, row_key, scratch_tables, materialize
from tickloom.operators.tables import (
    create_small_dataframe,
    repartition_for_parallelism,
)
from tickloom.session import get_target_task_count

# Number of bins over [-1, 1] on the first axis. Only the bin counts are collected to the driver.
_BINS = 4096
_LEADING_AXES = 16
# Tiles are processed as strips of one block against panels of the other, to fit the CPU cache.
_STRIP_ROWS, _PANEL_ROWS = 128, 4096
_VALUES_PER_BLOCK = 1 << 21
_TILES_PER_TASK = 2
# Rounding tolerance for bounds, which use rotated vectors. The final comparison has no tolerance.
_EPSILON = 1e-9


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int | None = None,
) -> DataFrame:
    """Group near-duplicate vectors, returning each row's id, `n_links`, `component_id` and `kept`.

    Two rows are linked if their double-precision cosine similarity is at least `threshold`.
    `component_id` is the minimum id in the connected component, and that row is marked `kept`.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different dimensions. Identical vectors are always linked, including in
    duplicate rows. Ids may be null or non-unique. `block_rows` only affects performance; by
    default blocks are as large as task memory and the number of tasks allow.
    """
    df = vectors.select(
        F.col(id_column).alias("id"),
        _valid_vector_or_null(vector_column).alias("vector"),
    )
    digest = F.when(F.col("vector").isNotNull(), row_key("vector"))
    df = df.withColumn("digest", digest).withColumn("key", row_key("id", "digest"))

    with scratch_tables(vectors.sparkSession) as materializer:
        df = materializer(df)
        nodes = build_distinct_nodes(df, materializer, "vector")
        # Each vector dimension corresponds to a different model and is searched separately.
        dim_counts = (
            nodes.groupBy(F.size("vector")).count().filter("count > 1").collect()
        )
        n_tasks = get_target_task_count(df.sparkSession)
        link_dfs = [
            _find_links(
                nodes,
                dim,
                threshold,
                block_rows or _choose_block_rows(count, dim, n_tasks),
                materializer,
            )
            for dim, count in dim_counts
        ]
        links = reduce(
            DataFrame.union,
            link_dfs,
            create_small_dataframe(df.sparkSession, [], LINK_SCHEMA),
        )
        labelled = label_connected_components(
            df.drop("vector"), nodes, links, materializer
        )
        return materialize(
            labelled.drop("key", "digest").withColumnRenamed("id", id_column)
        )


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per strip, the `left` and `right` row indices with cosine at least `threshold`."""
    stages = list(
        zip(
            _iter_pruning_stages(left, axes, 1),
            _iter_pruning_stages(right, axes, -1),
            strict=True,
        )
    )
    for start in range(0, len(left), _STRIP_ROWS):
        rows = np.arange(len(left))[start : start + _STRIP_ROWS]
        columns = np.arange(len(right))
        bounds = 1.0
        for a, b in stages:
            new_bounds = a[rows] @ b.take(columns, axis=0).T
            new_bounds += bounds
            is_candidate = new_bounds >= threshold - _EPSILON
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            bounds = new_bounds[np.ix_(row_mask, column_mask)]
            if not len(rows):
                break
        else:
            x, y = left[rows], right[columns]
            cosines = (
                x @ y.T / np.sqrt(np.outer((x * x).sum(axis=1), (y * y).sum(axis=1)))
            )
            row_indices, column_indices = np.nonzero(cosines >= threshold)
            yield rows[row_indices], columns[column_indices]


def _iter_pruning_stages(
    vectors: np.ndarray, axes: np.ndarray, sign: int
) -> Iterator[np.ndarray]:
    """Yield progressively wider coordinate slices with the residual norms after and before each.

    The product of two stages of opposite `sign` is the change in the cosine's upper bound: it adds
    the slice's dot product and replaces the previous product of residual norms with the new one.
    """
    rotated, start, stop = _normalize_rows(vectors) @ axes, 0, _LEADING_AXES
    while stop < len(axes):
        norm_before, norm_after = (
            np.linalg.norm(rotated[:, i:], axis=1) for i in (start, stop)
        )
        yield np.column_stack([rotated[:, start:stop], norm_after, sign * norm_before])
        start, stop = stop, 2 * stop


def _valid_vector_or_null(name: str) -> Column:
    """Return the vector, or null if it is empty, zero, or has a null or non-finite element."""
    is_finite = F.forall(name, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
    return F.when(is_finite & F.exists(name, lambda x: x != 0), F.col(name))


def _choose_block_rows(count: int, dim: int, n_tasks: int) -> int:
    """Use only enough blocks to keep all tasks busy, as each vector is shuffled once per block."""
    n_blocks = math.ceil(math.sqrt(2 * _TILES_PER_TASK * n_tasks))
    return max(_PANEL_ROWS, min(math.ceil(count / n_blocks), _VALUES_PER_BLOCK // dim))


def _find_links(
    nodes: DataFrame,
    dim: int,
    threshold: float,
    block_rows: int,
    materializer: Materializer,
) -> DataFrame:
    """Find the links between nodes whose vectors have dimension `dim`."""
    nodes = nodes.filter(F.size("vector") == dim).select("node", "copies", "vector")
    axes = _compute_principal_axes(nodes, dim)

    def assign_bins(parts: Iterator[pa.Array]) -> Iterator[dict]:
        for vectors in parts:
            bins = (
                (_normalize_rows(_to_scaled_matrix(vectors)) @ axes[:, 0] + 1)
                / 2
                * _BINS
            )
            yield {"bin": bins.astype(np.int64).clip(0, _BINS - 1)}

    def compare_blocks(block_pair: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        ids, copies, blocks = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        matrix = _to_scaled_matrix(tile["vector"].combine_chunks())
        left, right = (np.flatnonzero(blocks == block.as_py()) for block in block_pair)
        link_batches = _find_tile_pairs(matrix, left, right, axes, threshold)
        return pa.table(summarise_links(ids, copies, link_batches))

    binned = materializer(
        with_computed_columns(nodes, F.col("vector"), assign_bins, "bin bigint")
    )
    tiles = repartition_for_parallelism(
        _tiles(binned, threshold, block_rows), "low", "high"
    )
    return tiles.groupBy("low", "high").applyInArrow(compare_blocks, LINK_SCHEMA)


def _find_tile_pairs(
    matrix: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    axes: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run `find_similar_pairs` on two row blocks, yielding each pair once even in a self-join."""
    is_same_block = np.array_equal(left, right)
    for start in range(0, len(right), _PANEL_ROWS):
        panel = right[start : start + _PANEL_ROWS]
        left_rows = left[: start + _PANEL_ROWS] if is_same_block else left
        for left_idx, panel_idx in find_similar_pairs(
            matrix[left_rows], matrix[panel], axes, threshold
        ):
            rows = left_rows[left_idx]
            columns = panel[panel_idx]
            dedup_mask = (rows < columns) | (not is_same_block)
            yield rows[dedup_mask], columns[dedup_mask]


def _compute_principal_axes(nodes: DataFrame, dim: int) -> np.ndarray:
    """Return the unit vectors' principal axes as columns, ordered by descending eigenvalue.

    The vectors are not centred, as that would change their cosine similarities.
    """

    def sum_second_moments(batches: Batches) -> np.ndarray:
        matrices = (
            _normalize_rows(_to_scaled_matrix(chunk["vector"]))
            for chunk in chunks(batches, "vector")
        )
        return sum((matrix.T @ matrix for matrix in matrices), np.zeros((dim, dim)))

    moments = sum_partition_arrays(
        nodes.select("vector"), sum_second_moments, (dim, dim)
    )
    return np.linalg.eigh(moments).eigenvectors[:, ::-1].copy()


def _tiles(binned: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Replicate each row to every (`low`, `high`) block pair in which it could have a match.

    Unit vectors with cosine similarity t are `sqrt(2 - 2 t)` apart, which bounds their distance on
    any one axis. Rows in a skewed bin are hash-distributed across as many blocks as needed.
    """
    counts = np.zeros(_BINS, np.int64)
    for bin_index, count in binned.groupBy("bin").count().collect():
        counts[bin_index] = count
    ranks = to_offsets(counts)
    bins = np.flatnonzero(counts)
    radius = math.ceil(math.sqrt(max(0, 2 - 2 * threshold)) / 2 * _BINS) + 1
    bin_lookup = {
        "bin": bins,
        "rank": ranks[bins],
        "size": counts[bins],
        "nearest": ranks[np.maximum(bins - radius, 0)] // block_rows,
        "farthest": (ranks[np.minimum(bins + radius + 1, _BINS)] - 1) // block_rows,
    }
    bin_lookup = binned.sparkSession.createDataFrame(pa.table(bin_lookup))
    return (
        binned.join(F.broadcast(bin_lookup), "bin")
        .withColumn(
            "block", F.expr(f"(rank + pmod(xxhash64(node), size)) DIV {block_rows}")
        )
        .withColumn("other", F.explode(F.sequence("nearest", "farthest")))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select("low", "high", "block", "node", "copies", "vector")
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert to float64, scaling each row by a power of two so squares don't over- or underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
