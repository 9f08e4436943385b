"""Common risk factors estimated from the panel of daily returns by alternating least squares.

A ticker's return is modelled as its exposures times the day's factor returns. Only observed returns
enter the fit, so gaps need no imputation. In each iteration, tasks solve for their tickers'
exposures and aggregate sufficient statistics per day. Only per-day arrays are transferred, so their
size is bounded by the calendar. (MLlib's ALS would gather all tickers for a day in one task.)
"""

import warnings
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.tables import (
    collect_distinct_dates,
    create_small_dataframe,
    repartition_for_parallelism,
)
from tickloom.operators.vectors import (
    to_daily_matrix,
    iter_chunks,
    collect_series,
    sum_over_chunks,
)
from tickloom.storage import materialize

# In days: a ticker's exposures are shrunk as if it had one extra day with a zero return.
_EXPOSURE_RIDGE = 1.0
_FACTOR_RIDGE = 0.1


class RiskModel(NamedTuple):
    """A model of uncorrelated, unit-variance factors, numbered by descending explained variance.

    `exposures` has one row per ticker: its `observations`, the daily log return `exposure_N` per
    unit of factor N, its `specific_volatility`, and the `explained_share` of its variance. All of
    these are computed from clipped returns. `clipped_days` counts the returns that were clipped,
    and `unclipped_specific_volatility` is the residual volatility of the raw returns.
    `factor_returns` has one row per `date`, with a `factor_N` column for each factor.
    """

    exposures: DataFrame
    factor_returns: DataFrame


def fit_risk_factors(
    bars: DataFrame,
    num_factors: int = 5,
    clip_medians: float | None = 8.0,
    tolerance: float = 2e-3,
    max_passes: int = 30,
    seed: int = 0,
) -> RiskModel:
    """Fit factors to bars with returns until the relative error reduction is below `tolerance`.

    Returns are clipped to `clip_medians` times the ticker's median nonzero absolute return, so that
    a stock split cannot become a factor; None disables clipping. Warns if the fit does not converge
    within `max_passes` iterations.
    """
    series = collect_series(bars.dropna(subset="log_return"), "ticker", ["log_return"])
    series = materialize(repartition_for_parallelism(series), "returns")
    dates = collect_distinct_dates(series.select(F.explode("date").alias("day")), "day")
    calendar = np.array(dates, "datetime64[D]")

    # Fit extra factors and drop them at the end: the requested ones then converge much faster.
    factor_returns = np.random.default_rng(seed).standard_normal(
        (len(dates), 2 * num_factors)
    )
    error = np.inf
    for iteration in range(1, max_passes + 1 if dates else 0):
        previous_error, (factor_returns, error) = error, _als_step(
            series, calendar, factor_returns, clip_medians
        )
        if error >= previous_error * (1 - tolerance):
            break
        if iteration == max_passes:
            warnings.warn(
                f"the risk factors have not settled in {iteration} passes", stacklevel=2
            )
    factor_returns = factor_returns[:, :num_factors]

    factor_ids = range(1, num_factors + 1)
    result_columns = [
        *[f"exposure_{n}" for n in factor_ids],
        "specific_volatility",
        "explained_share",
    ]
    result_columns.append("unclipped_specific_volatility")

    def compute_exposures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            raw = to_daily_matrix(batch, "log_return", calendar)
            clipped = _clip_outliers(raw, clip_medians)
            z_scores, observed, scale = _standardise(clipped)
            exposures = _solve_exposures(z_scores, observed, factor_returns)
            fitted = exposures @ factor_returns.T
            residual_variance = np.average(
                (z_scores - fitted) ** 2, axis=1, weights=observed
            )
            values = [
                *(exposures * scale[:, None]).T,
                scale * np.sqrt(residual_variance),
                pa.array(1 - residual_variance, mask=scale == 0),
                np.nanstd(raw - fitted * scale[:, None], axis=1),
            ]
            base_columns = {
                "ticker": batch["ticker"],
                "observations": batch["date"].value_lengths(),
            }
            base_columns["clipped_days"] = (np.abs(raw) > np.abs(clipped)).sum(
                axis=1, dtype=np.int32
            )
            yield pa.record_batch(
                base_columns | dict(zip(result_columns, values, strict=True))
            )

    base_schema = "ticker string, observations int, clipped_days int"
    exposure_schema = ", ".join(
        [base_schema, *[f"{name} double" for name in result_columns]]
    )
    factor_schema = ", ".join(f"factor_{n} double" for n in factor_ids)
    return RiskModel(
        series.mapInArrow(compute_exposures, exposure_schema),
        create_small_dataframe(
            bars.sparkSession,
            zip(dates, *factor_returns.T, strict=True),
            f"date date, {factor_schema}",
        ),
    )


def _als_step(
    series: DataFrame,
    calendar: np.ndarray,
    factor_returns: np.ndarray,
    clip_medians: float | None,
) -> tuple[np.ndarray, float]:
    """Return the factor returns after one ALS iteration and the input factors' squared error."""
    num_days, rank = factor_returns.shape

    def compute_daily_sums(batch: pa.RecordBatch) -> np.ndarray:
        z_scores, observed, _ = _standardise(
            _clip_outliers(to_daily_matrix(batch, "log_return", calendar), clip_medians)
        )
        exposures = _solve_exposures(z_scores, observed, factor_returns)
        error = (observed * (z_scores - exposures @ factor_returns.T) ** 2).sum(axis=0)
        return np.c_[
            observed.T @ _row_outer_products(exposures),
            z_scores.T @ exposures,
            observed.T @ exposures,
            error,
        ]

    sums = sum_over_chunks(
        series, compute_daily_sums, (num_days, rank * rank + 2 * rank + 1)
    )
    gram, rhs, exposure_sums, error = np.split(
        sums, rank * rank + rank * np.arange(3), axis=1
    )
    gram = gram.reshape(num_days, rank, rank)
    factor_returns = np.linalg.solve(
        gram + _FACTOR_RIDGE * np.eye(rank), rhs[..., None]
    )[..., 0]
    return (
        _rotate_to_principal_axes(
            factor_returns, gram.sum(axis=0), exposure_sums.sum(axis=0)
        ),
        error.sum(),
    )


def _rotate_to_principal_axes(
    factor_returns: np.ndarray, gram: np.ndarray, exposure_sums: np.ndarray
) -> np.ndarray:
    """Rotate to equivalent orthogonal, unit-scale factors in order of descending explained variance.

    Signs are chosen so that mean exposures are positive.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    axes, singular_values, _ = np.linalg.svd(
        factor_returns @ eigenvectors * np.sqrt(eigenvalues.clip(0)), False
    )
    axes *= np.where(factor_returns @ exposure_sums @ axes < 0, -1, 1) * (
        singular_values > 1e-6 * singular_values[0]
    )
    return np.pad(
        axes * np.sqrt(len(axes)),
        ((0, 0), (0, len(exposure_sums) - len(singular_values))),
    )


def _clip_outliers(values: np.ndarray, clip_medians: float | None) -> np.ndarray:
    if clip_medians is None:
        return values
    abs_values = np.ma.masked_where(~(np.abs(values) > 0), np.abs(values))
    limit = clip_medians * np.ma.median(abs_values, axis=1).filled(0)[:, None]
    return values.clip(-limit, limit)


def _standardise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row-wise z-scores (0 if missing), an observed-value mask and standard deviations."""
    values = values - np.nanmean(values, axis=1, keepdims=True)
    scale = np.nanstd(values, axis=1)
    z_scores = np.nan_to_num(values) / np.where(scale > 0, scale, np.inf)[:, None]
    return z_scores, np.isfinite(values).astype(float), scale


def _solve_exposures(
    z_scores: np.ndarray, observed: np.ndarray, factor_returns: np.ndarray
) -> np.ndarray:
    rank = factor_returns.shape[1]
    gram = (observed @ _row_outer_products(factor_returns)).reshape(
        -1, rank, rank
    ) + _EXPOSURE_RIDGE * np.eye(rank)
    return np.linalg.solve(gram, (z_scores @ factor_returns)[..., None])[..., 0]


def _row_outer_products(rows: np.ndarray) -> np.ndarray:
    return (rows[:, :, None] * rows[:, None, :]).reshape(len(rows), -1)
