"""Linear regression from partial aggregates, without shuffling a group's rows into one task."""

import warnings
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Features are collinear if, after scaling, some linear combination of them is this close to zero.
_RANK_TOLERANCE = 1e-12
# A task flushes its partial aggregates once it buffers more than this many keys.
_MAX_OPEN_KEYS = 4_096


def least_squares(
    df: DataFrame, key: str, target: str, slope_names: dict[str, str]
) -> DataFrame:
    """Fit a least-squares regression of `target` per key, ignoring rows with missing values.

    `slope_names` maps each feature to its coefficient's output column. The result has the key,
    `row_count`, `intercept`, the slopes and `r_squared`. `r_squared` is null for a constant target,
    and all outputs except `row_count` are null if the coefficients are not unique.

    Before the shuffle, each task reduces a key's rows to the small R factor of their QR
    factorisation, and R factors are merged the same way. Covariances would be simpler to
    aggregate, but they lose most of their precision to a single very large volume.
    """
    variables = [*slope_names, target]
    values_sql = ", ".join(f"double({name})" for name in variables)
    matrix_df = df.dropna(subset=[key, *variables]).selectExpr(
        key, "1L AS row_count", f"array(1D, {values_sql}) AS matrix"
    )
    output_cols = ["intercept", *slope_names.values(), "r_squared"]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, counts, r_factors in _merge_qr_factors(batches, len(variables) + 1):
            matrices = [r_factor.ravel() for r_factor in r_factors]
            yield pa.record_batch({key: keys, "row_count": counts, "matrix": matrices})

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts, r_factors in _merge_qr_factors(batches, len(variables) + 1):
            fits = np.array([_solve_from_qr_factor(r_factor) for r_factor in r_factors])
            columns = [pa.array(column, from_pandas=True) for column in fits.T]
            yield pa.record_batch(
                [keys, counts, *columns], [key, "row_count", *output_cols]
            )

    base_schema = f"{key} {dict(df.dtypes)[key]}, row_count bigint"
    return (
        matrix_df.mapInArrow(
            aggregate_partition, f"{base_schema}, matrix array<double>"
        )
        .repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(
            solve_partition,
            ", ".join([base_schema, *[f"{name} double" for name in output_cols]]),
        )
    )


def _merge_qr_factors(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, pa.Array, Sequence[np.ndarray]]]:
    """Merge (key, count, flattened matrix) rows by key. Sorted input yields each key only once."""
    state_by_key: dict[object, tuple[int, np.ndarray]] = {}

    def flush(keys: list, key_type: pa.DataType) -> tuple:
        counts, r_factors = zip(*map(state_by_key.pop, keys), strict=True)
        return pa.array(keys, key_type), pa.array(counts, pa.int64()), r_factors

    for batch in batches:
        keys, counts, matrices = batch.sort_by(batch.schema.names[0]).columns
        runs = pc.run_end_encode(keys)
        run_ends = runs.run_ends.to_pylist()
        for key, start, end in zip(
            runs.values.to_pylist(), [0, *run_ends], run_ends, strict=False
        ):
            count, r_factor = state_by_key.get(key, (0, np.zeros((width, width))))
            stacked = np.append(matrices[start:end].flatten().to_numpy(), r_factor)
            count += pc.sum(counts[start:end]).as_py()
            state_by_key[key] = count, np.linalg.qr(
                stacked.reshape(-1, width), mode="r"
            )
        if len(state_by_key) > _MAX_OPEN_KEYS:
            yield flush(list(state_by_key)[:-1], keys.type)
    if state_by_key:
        yield flush(list(state_by_key), keys.type)


def _solve_from_qr_factor(r_factor: np.ndarray) -> np.ndarray:
    """Return coefficients and R squared from the R factor of [ones, features, target].

    All values are NaN if the design matrix is rank deficient.
    """
    column_norms = np.linalg.norm(r_factor, axis=0)
    design = r_factor[:-1, :-1]
    target = r_factor[:, -1]
    if (
        not column_norms[:-1].all()
        or np.linalg.norm(design / column_norms[:-1], -2) < _RANK_TOLERANCE
    ):
        return np.full(len(r_factor), np.nan)
    centered_norm = np.linalg.norm(target[1:])
    r_squared = (
        1 - (target[-1] / centered_norm) ** 2
        if centered_norm > _RANK_TOLERANCE * column_norms[-1]
        else np.nan
    )
    return np.append(np.linalg.solve(design, target[:-1]), r_squared)


def linear_score(coefficients: Sequence[float], features: Sequence[str]) -> Column:
    """Return the intercept (the first coefficient) plus the weighted sum of the features."""
    terms = zip(coefficients, ["1", *features], strict=True)
    return F.expr(" + ".join(f"{float(weight)!r}D * {name}" for weight, name in terms))


class HuberFit(NamedTuple):
    """Huber regression result. `coefficients` has the intercept first, or is None if not unique."""

    row_count: int
    coefficients: list[float] | None
    mean_loss: float | None


class _HuberStatistics(NamedTuple):
    row_count: int
    loss: float
    descent: np.ndarray
    curvature: np.ndarray
    curvature_bound: np.ndarray


def huber_regression(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    delta: float,
    tolerance: float = 1e-10,
    max_iterations: int = 200,
) -> HuberFit:
    """Fit a linear model with Huber loss: quadratic for residuals up to `delta`, linear beyond.

    Each iteration runs one aggregation over `df`, which should be cheap to rescan. Newton steps
    are exact once the set of outliers stops changing. If a step fails to reduce the loss, the next
    is damped towards the reweighted least-squares step, which is slower but always reduces it.
    """
    df = df.dropna(subset=[target, *features])
    coefficients = np.zeros(len(features) + 1)
    stats = _compute_huber_statistics(df, target, features, delta, coefficients)
    if stats.row_count == 0 or not _has_full_rank(stats.curvature_bound):
        return HuberFit(stats.row_count, None, None)

    min_damping = 1e-6
    damping = min_damping if _has_full_rank(stats.curvature) else 1.0
    for _ in range(max_iterations):
        damped_hessian = (
            1 - damping
        ) * stats.curvature + damping * stats.curvature_bound
        step = np.linalg.solve(damped_hessian, stats.descent)
        if np.abs(step).max() < tolerance:
            break
        trial_stats = _compute_huber_statistics(
            df, target, features, delta, coefficients + step
        )
        if trial_stats.loss <= stats.loss * (1 + 1e-12) or damping == 1.0:
            coefficients = coefficients + step
            stats = trial_stats
            damping = max(damping / 10, min_damping)
        else:
            damping = min(max(damping * 10, 0.1), 1.0)
    else:
        warnings.warn(
            f"the fit of {target} has not settled in {max_iterations} passes",
            stacklevel=2,
        )
    return HuberFit(stats.row_count, coefficients.tolist(), stats.loss)


def _compute_huber_statistics(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    delta: float,
    coefficients: np.ndarray,
) -> _HuberStatistics:
    terms = ["1D", *features]
    delta_sql = f"{delta!r}D"
    products = [f"{a} * {b}" for a, b in product(terms, repeat=2)]

    def build_means_sql(weight: str, values: Sequence[str]) -> str:
        return (
            "array(" + ", ".join(f"avg({weight} * {value})" for value in values) + ")"
        )

    residuals_df = df.withColumn(
        "_error", F.col(target) - linear_score(coefficients, features)
    )
    count, loss, negative_gradient, hessian, hessian_bound = (
        residuals_df.withColumn(
            "_pull", F.expr(f"greatest(-{delta_sql}, least({delta_sql}, _error))")
        )
        .selectExpr(
            "count(*)",
            "avg(_pull * (_error - _pull / 2))",
            build_means_sql("_pull", terms),
            build_means_sql(f"double(abs(_error) <= {delta_sql})", products),
            build_means_sql(
                f"{delta_sql} / greatest({delta_sql}, abs(_error))", products
            ),
        )
        .first()
    )
    shape = (len(terms), len(terms))
    hessian, hessian_bound = (
        np.array(entries, float).reshape(shape) for entries in (hessian, hessian_bound)
    )
    return _HuberStatistics(
        count, loss, np.array(negative_gradient, float), hessian, hessian_bound
    )


def _has_full_rank(moments: np.ndarray) -> bool:
    scale = np.sqrt(np.diag(moments))
    if not scale.all():
        return False
    return np.linalg.eigvalsh(moments / np.outer(scale, scale))[0] > _RANK_TOLERANCE
