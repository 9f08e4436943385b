"""Deterministic k-means from a given initial assignment.

MLlib's DataFrame k-means samples its initial centres per partition, so its clusters depend on how
the data is partitioned. Here each iteration is one aggregation that returns k rows.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Centres are rounded so that the result does not depend on the merge order of partial sums.
_CENTRE_DECIMALS = 12


def nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to each row, breaking ties by lowest index."""
    return _nearest_centre_struct(features, centres)["cluster"]


def kmeans(
    points: DataFrame,
    features: Sequence[str],
    init_column: str,
    num_clusters: int,
    tolerance: float = 0.005,
    max_iterations: int = 300,
) -> np.ndarray:
    """Run Lloyd's algorithm from the assignment in `init_column` and return the cluster centres.

    Converges when no cluster is empty and the fraction of points that the next iteration would
    reassign is at most `tolerance`. Requires at least `num_clusters` distinct points. Every
    iteration scans `points`, so it should be cheap to reread.
    """
    mean_expr = F.array(*[F.avg(name) for name in features])
    initial_means = (
        points.groupBy(init_column).agg(mean_expr).orderBy(init_column).collect()
    )
    centres = np.round([mean for _, mean in initial_means], _CENTRE_DECIMALS)
    previous_centres = None
    for _ in range(max_iterations):
        previous_cluster = (
            F.lit(-1)
            if previous_centres is None
            else nearest_centre(features, previous_centres)
        )
        cluster_stats = (
            points.withColumns(
                {
                    "_cluster": nearest_centre(features, centres),
                    "_was": previous_cluster,
                }
            )
            .groupBy("_cluster")
            .agg(mean_expr, F.count("*"), F.expr("count_if(_was != _cluster)"))
            .collect()
        )
        cluster_ids, means, sizes, reassigned_counts = map(
            list, zip(*sorted(cluster_stats), strict=True)
        )
        if len(cluster_stats) < num_clusters:
            centres = _add_farthest_centre(points, features, centres[cluster_ids])
            previous_centres = None
        elif sum(reassigned_counts) <= tolerance * sum(sizes):
            return previous_centres if any(reassigned_counts) else centres
        else:
            centres, previous_centres = np.round(means, _CENTRE_DECIMALS), centres
    raise RuntimeError(f"k-means has not settled in {max_iterations} steps")


def _nearest_centre_struct(features: Sequence[str], centres: np.ndarray) -> Column:
    candidates = []
    for index, centre in enumerate(centres.tolist()):
        diffs = [
            f"({name} - {value!r}D)"
            for name, value in zip(features, centre, strict=True)
        ]
        squared_distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
        candidates.append(f"struct({squared_distance} AS distance, {index} AS cluster)")
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _add_farthest_centre(
    points: DataFrame, features: Sequence[str], centres: np.ndarray
) -> np.ndarray:
    """Add a centre at the point farthest from its nearest existing centre."""
    distance_and_point = F.struct(
        _nearest_centre_struct(features, centres)["distance"], F.array(*features)
    )
    _, point = points.agg(F.max(distance_and_point)).first()[0]
    return np.vstack([centres, point])
