"""GARCH(1,1) with variance targeting, fitted per ticker by Gaussian maximum likelihood.

The conditional variance `h` starts at the mean squared return `v`, and after each return `r`
becomes `v * (1 - alpha - beta) + alpha * r ** 2 + beta * h`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.operators.tables import repartition_for_parallelism
from tickloom.operators.vectors import iter_chunks, collect_series

MAX_PERSISTENCE = 0.999

_GRID_STEP = 0.02
_REFINEMENTS = 4
_RESULT_COLUMNS = ("variance", "alpha", "beta", "loss", "next_volatility")


def fit_garch(bars: DataFrame, min_returns: int = 250) -> DataFrame:
    """Estimate each ticker's shock response `alpha`, persistence `beta` and `next_volatility`."""
    series = collect_series(bars.dropna(subset="log_return"), "ticker", ["log_return"])
    series = series.filter(
        f"size(log_return) >= {min_returns} AND exists(log_return, r -> r != 0)"
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            fits = np.array(
                [
                    _fit_series(returns.values.to_numpy())
                    for returns in batch["log_return"]
                ]
            )
            base_columns = {
                "ticker": batch["ticker"],
                "observations": batch["log_return"].value_lengths(),
            }
            yield pa.record_batch(
                base_columns | dict(zip(_RESULT_COLUMNS, fits.T, strict=True))
            )

    schema = "ticker string, observations int, " + ", ".join(
        f"{name} double" for name in _RESULT_COLUMNS
    )
    return repartition_for_parallelism(series.drop("date")).mapInArrow(
        fit_partition, schema
    )


def _fit_series(returns: np.ndarray) -> tuple[float, ...]:
    """Fit one return series by coarse-to-fine grid search.

    The first grid spans all feasible (alpha, beta) pairs because jumps create several local minima.
    """
    variance = np.mean(returns**2)
    scaled_squares = returns**2 / variance
    alphas = betas = np.arange(0, 1, _GRID_STEP)
    for refinement in range(1, _REFINEMENTS + 2):
        loss, alpha, beta, next_variance_ratio = _grid_search(
            scaled_squares, alphas, betas
        )
        offsets = np.arange(-3, 4) * _GRID_STEP / 3**refinement
        alphas, betas = (
            np.unique((centre + offsets).clip(0)) for centre in (alpha, beta)
        )
    return (
        variance,
        alpha,
        beta,
        loss + np.log(variance),
        np.sqrt(variance * next_variance_ratio),
    )


def _grid_search(
    scaled_squares: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[float, ...]:
    """Return the minimum loss on the grid with its alpha, beta and next-day variance.

    Variances are in units of `v`, so `h = 1 + alpha * shock_sums`, where the discounted shock sums
    depend only on beta.
    """
    betas = betas[alphas[0] + betas <= MAX_PERSISTENCE]
    candidates = []
    for beta, shock_sums in zip(
        betas, _discounted_shock_sums(scaled_squares, betas), strict=True
    ):
        feasible_alphas = alphas[alphas + beta <= MAX_PERSISTENCE]
        variances = 1 + np.outer(feasible_alphas, shock_sums[:-1])
        losses = (np.log(variances) + scaled_squares / variances).mean(axis=1)
        alpha = feasible_alphas[losses.argmin()]
        candidates.append((losses.min(), alpha, beta, 1 + alpha * shock_sums[-1]))
    return min(candidates)


def _discounted_shock_sums(scaled_squares: np.ndarray, betas: np.ndarray) -> np.ndarray:
    """Return the sum of all earlier shocks for each beta and day, discounted by beta per day.

    Uses a prefix scan with a doubling span, which takes O(log n) array operations instead of one
    per day.
    """
    shock_sums = np.tile(np.append(0.0, scaled_squares - 1), (len(betas), 1))
    span = 1
    while span < len(scaled_squares):
        shock_sums[:, span:] += betas[:, None] ** span * shock_sums[:, :-span]
        span *= 2
    return shock_sums
