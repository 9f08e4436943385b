"""Three-factor summaries of zero curves: Nelson-Siegel fits and PCA of daily rate changes."""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.tables import (
    create_small_dataframe,
    repartition_for_parallelism,
)
from tickloom.operators.vectors import iter_chunks, padded
from tickloom.plans.curves.knots import CURVE_KEY
from tickloom.plans.curves.term_structure import (
    STANDARD_MATURITIES,
    compute_constant_maturity_rates,
)

# Search bounds for the decay parameter tau, in days.
MIN_TAU, MAX_TAU = 30.0, 3650.0

# Adjacent grid points are 3% apart, which is fine enough to resolve closely spaced local minima.
_GRID_POINTS = 160
_NUM_LOCAL_MINIMA = 3
_BISECTIONS = 12
_PARAMETERS = ("level", "slope", "curvature", "tau", "rmse")


def nelson_siegel(curves: DataFrame, min_knots: int = 6) -> DataFrame:
    """Fit `level + slope * f + curvature * (f - exp(-x))` to each valid curve, in percent.

    Here `x = days / tau` and `f = (1 - exp(-x)) / x`; see Nelson and Siegel (1987).
    """

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            knot_counts = batch["knots"].to_numpy()
            for knot_count in np.unique(knot_counts):
                group = batch.filter(pa.array(knot_counts == knot_count))
                fits = _fit_nelson_siegel_parameters(
                    padded(group["days"]), padded(group["rates"])
                )
                passthrough = {name: group[name] for name in (*CURVE_KEY, "knots")}
                yield pa.record_batch(
                    passthrough | dict(zip(_PARAMETERS, fits, strict=True))
                )

    curves = curves.filter(f"size(days) >= {min_knots} AND array_min(days) > 0")
    curves = repartition_for_parallelism(
        curves.withColumn("knots", F.size("days"))
    ).sortWithinPartitions("knots")
    fields = ", ".join(f"{name} double" for name in _PARAMETERS)
    return curves.mapInArrow(
        fit_batches, f"curve_id string, curve_date date, knots int, {fields}"
    )


def principal_movements(
    curves: DataFrame,
    num_components: int = 3,
    maturities: Sequence[int] = STANDARD_MATURITIES,
) -> DataFrame:
    """Compute the principal components of all curves' daily changes at the given maturities.

    Spark aggregates the changes into a covariance matrix with one row per maturity.
    """
    changes = (
        compute_constant_maturity_rates(curves, maturities)
        .dropna(subset="change")
        .groupBy(*CURVE_KEY)
        .agg(
            *[
                F.expr(f"max(if(maturity = {m}, change, NULL)) AS at{m}")
                for m in maturities
            ]
        )
    )
    pairs = combinations_with_replacement(maturities, 2)
    covariance_exprs = [f"covar_samp(at{a}, at{b})" for a, b in pairs]
    count, *upper_triangle = changes.selectExpr("count(*)", *covariance_exprs).first()
    rows = []
    if count > len(maturities):
        covariance = np.zeros((len(maturities), len(maturities)))
        covariance[np.triu_indices(len(maturities))] = upper_triangle
        variances, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
        for component in range(1, num_components + 1):
            loadings = eigenvectors[:, -component]
            loadings = loadings * np.sign(loadings[np.abs(loadings).argmax()])
            share = (
                float(variances[-component] / variances.sum())
                if variances.any()
                else None
            )
            rows += [
                (component, *pair, share)
                for pair in zip(maturities, loadings, strict=True)
            ]
    schema = "component int, maturity int, loading double, variance_share double"
    return create_small_dataframe(curves.sparkSession, rows, schema)


def _fit_nelson_siegel_parameters(days: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Return the best-fit parameters for each row of knots.

    For a fixed tau the fit is linear. The error has few local minima in tau, often two close
    together, so a grid search finds the lowest ones and each is then refined.
    """
    grid = np.geomspace(MIN_TAU, MAX_TAU, _GRID_POINTS)
    errors = np.array(
        [
            _fit_shape_parameters(days, rates, np.full(len(days), tau))[-1]
            for tau in grid
        ]
    )
    padded_errors = np.pad(errors, ((1, 1), (0, 0)), constant_values=np.inf)
    minima = np.where(
        (errors <= padded_errors[:-2]) & (errors <= padded_errors[2:]), errors, np.inf
    )
    best = _fit_shape_parameters(days, rates, grid[errors.argmin(axis=0)])
    for start in minima.argsort(axis=0)[:_NUM_LOCAL_MINIMA]:
        has_min = np.isfinite(minima[start, np.arange(len(days))])
        refined = _refine_tau(
            days[has_min], rates[has_min], grid[start[has_min]], grid[1] / grid[0]
        )
        best[:, has_min] = _select_lower_error(best[:, has_min], refined)
    return best


def _refine_tau(
    days: np.ndarray, rates: np.ndarray, tau: np.ndarray, factor: float
) -> np.ndarray:
    best = _fit_shape_parameters(days, rates, tau)
    for _ in range(_BISECTIONS):
        tau, factor = best[-2], np.sqrt(factor)
        for trial in (tau / factor, tau * factor):
            best = _select_lower_error(
                best, _fit_shape_parameters(days, rates, trial.clip(MIN_TAU, MAX_TAU))
            )
    return best


def _select_lower_error(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.where(second[-1] < first[-1], second, first)


def _fit_shape_parameters(
    days: np.ndarray, rates: np.ndarray, tau: np.ndarray
) -> np.ndarray:
    """Fit each curve by least squares at its given tau, returning one row per parameter."""
    x = days / tau[:, None]
    slope_loading = -np.expm1(-x) / x
    curv_loading = slope_loading - np.exp(-x)
    u, v, y = (
        a - a.mean(axis=1, keepdims=True) for a in (slope_loading, curv_loading, rates)
    )
    v_on_u = _projection_coefficient(v, u)
    y_on_u = _projection_coefficient(y, u)
    curvature = _projection_coefficient(y - y_on_u * u, v - v_on_u * u)
    slope = y_on_u - curvature * v_on_u
    resid = rates - slope * slope_loading - curvature * curv_loading
    return np.array(
        [resid.mean(axis=1), slope[:, 0], curvature[:, 0], tau, resid.std(axis=1)]
    )


def _projection_coefficient(values: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return the coefficient of `values` projected on `basis`; 0 if `basis` is numerically zero."""
    sq_norm = (basis * basis).sum(axis=1, keepdims=True)
    return (values * basis).sum(axis=1, keepdims=True) / np.where(
        sq_norm > 1e-22, sq_norm, np.inf
    )
