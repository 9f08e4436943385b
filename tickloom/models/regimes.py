"""Calm and turbulent regimes: a two-state hidden Markov model shared by all tickers.

Each daily observation has an overnight and an intraday return. Both are scaled by the ticker's
typical absolute return of that type, so states are relative to the ticker's own volatility.
Emissions follow Student's t, whose heavy tails keep an isolated split or bad print from being
classified as a regime. The model is fitted by expectation-maximisation (EM): tasks run the
forward-backward algorithm for their tickers, and each iteration collects only sufficient statistics.
"""

import warnings
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.operators.tables import repartition_for_parallelism
from tickloom.operators.vectors import (
    iter_chunks,
    collect_series,
    padded,
    sum_over_chunks,
)
from tickloom.storage import materialize

RETURN_COLUMNS = ("overnight_log_ret", "today_log_ret")
DEGREES_OF_FREEDOM = 10.0

_MIN_SCALE = 0.1


class RegimeModel(NamedTuple):
    """Hidden Markov model parameters, where state 0 is calm.

    `transitions[a, b]` is the probability of moving from state a to state b. `scales` is indexed
    by state and return type.
    """

    transitions: np.ndarray
    scales: np.ndarray


_INITIAL_MODEL = RegimeModel(
    transitions=np.array([[0.98, 0.02], [0.04, 0.96]]),
    scales=np.array([[1.1, 1.1], [2.2, 2.2]]),
)


def detect_volatility_regimes(bars: DataFrame) -> DataFrame:
    """Fit the regime model to bars with returns, and label each bar with its state."""
    series = materialize(
        repartition_for_parallelism(collect_series(bars, "ticker", RETURN_COLUMNS)),
        "returns",
    )
    return label_regimes(series, fit_regimes(series))


def fit_regimes(
    series: DataFrame, tolerance: float = 1e-4, max_passes: int = 50
) -> RegimeModel:
    """Run EM until the log likelihood per return improves by less than `tolerance`."""
    model, log_likelihood = _INITIAL_MODEL, -np.inf
    for _ in range(max_passes):
        previous_log_likelihood, (model, log_likelihood) = log_likelihood, _em_step(
            series, model
        )
        if log_likelihood - previous_log_likelihood < tolerance:
            break
    else:
        warnings.warn(
            f"the regimes have not settled in {max_passes} passes", stacklevel=2
        )
    state_order = np.argsort(model.scales.prod(axis=1))
    return RegimeModel(
        model.transitions[np.ix_(state_order, state_order)], model.scales[state_order]
    )


def label_regimes(series: DataFrame, model: RegimeModel) -> DataFrame:
    """Return one row per ticker and day with its most likely `state`.

    `turbulent_probability` is smoothed over the ticker's full history. `filtered_probability` runs
    the recursion only up to that day, as a live system would, but uses the same model and scales.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            posteriors = _infer_posteriors(batch, model)
            present = posteriors.present
            turbulent_prob = posteriors.smoothed[..., 1].T[present.T]
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"].take(np.nonzero(present.T)[0]),
                    **{
                        name: batch[name].flatten()
                        for name in ("date", *RETURN_COLUMNS)
                    },
                    "state": pa.array(["calm", "turbulent"]).take(
                        (turbulent_prob > 0.5).astype(int)
                    ),
                    "turbulent_probability": turbulent_prob,
                    "filtered_probability": posteriors.filtered[..., 1].T[present.T],
                }
            )

    schema = """
        ticker string, date date, overnight_log_ret double, today_log_ret double, state string,
        turbulent_probability double, filtered_probability double"""
    return series.mapInArrow(label_partition, schema)


class _Posteriors(NamedTuple):
    """Forward-backward results for one chunk.

    Holds the scaled returns and state probabilities by day and ticker, along with the expected
    transition counts and total log likelihood.
    """

    moves: np.ndarray
    present: np.ndarray
    filtered: np.ndarray
    smoothed: np.ndarray
    transitions: np.ndarray
    likelihood: float


def _em_step(series: DataFrame, model: RegimeModel) -> tuple[RegimeModel, float]:
    """Return the model after one EM iteration and the input model's log likelihood per return."""

    def compute_sufficient_stats(batch: pa.RecordBatch) -> np.ndarray:
        posteriors = _infer_posteriors(batch, model)
        weights, squares = _weighted_squares(posteriors, model)
        fit_stats = np.diag(
            [posteriors.likelihood, np.isfinite(posteriors.moves).sum()]
        )
        return np.array(
            [
                posteriors.transitions,
                squares.sum((0, 1)),
                weights.sum((0, 1)),
                fit_stats,
            ]
        )

    transitions, squares, weights, fit_stats = sum_over_chunks(
        series, compute_sufficient_stats, (4, 2, 2)
    )
    # Add one pseudo-observation from the previous model to keep an unobserved state well defined.
    transitions = transitions + model.transitions
    transitions /= transitions.sum(axis=1, keepdims=True)
    scales = np.sqrt((squares + model.scales**2) / (weights + 1)).clip(_MIN_SCALE)
    return RegimeModel(transitions, scales), fit_stats[0, 0] / max(fit_stats[1, 1], 1)


def _infer_posteriors(batch: pa.RecordBatch, model: RegimeModel) -> _Posteriors:
    """Infer the state probabilities twice, refitting each ticker's scale in between.

    The median absolute return overestimates the scale of a ticker that was mostly turbulent.
    """
    returns, present = _scale_returns(batch)
    weights, squares = _weighted_squares(
        _forward_backward(returns, present, model), model
    )
    scale_correction = np.sqrt(
        ((squares / model.scales**2).sum((0, 2)) + 1) / (weights.sum((0, 2)) + 1)
    )
    posteriors = _forward_backward(returns / scale_correction, present, model)
    log_jacobian = (np.isfinite(returns) * np.log(scale_correction)).sum()
    return posteriors._replace(likelihood=posteriors.likelihood - log_jacobian)


def _weighted_squares(
    posteriors: _Posteriors, model: RegimeModel
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each return's weight and weighted square per state, downweighting outliers."""
    returns = posteriors.moves[:, :, None, :]
    robust_weights = (DEGREES_OF_FREEDOM + 1) / (
        DEGREES_OF_FREEDOM + (returns / model.scales) ** 2
    )
    weights = posteriors.smoothed[..., None] * robust_weights
    return np.nan_to_num(weights), np.nan_to_num(weights * returns**2)


def _scale_returns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Compute scaled returns by day, ticker and return type, and a mask of non-padded days.

    Missing returns are NaN. A day with no nonzero return is treated as a trading halt and also set
    to NaN, since it carries no information about the state.
    """
    returns = np.stack([padded(batch[name]).T for name in RETURN_COLUMNS], axis=-1)
    returns[~(np.abs(returns) > 0).any(axis=-1)] = np.nan
    abs_returns = np.ma.masked_where(~(np.abs(returns) > 0), np.abs(returns))
    present = (
        np.arange(len(returns))[:, None] < batch["date"].value_lengths().to_numpy()
    )
    return returns / np.ma.median(abs_returns, axis=0).filled(np.nan), present


def _forward_backward(
    returns: np.ndarray, present: np.ndarray, model: RegimeModel
) -> _Posteriors:
    """Run the forward-backward algorithm, vectorised across all tickers in a chunk."""
    log_terms = np.log1p(
        (returns[:, :, None, :] / model.scales) ** 2 / DEGREES_OF_FREEDOM
    )
    log_density = np.nansum(
        -(DEGREES_OF_FREEDOM + 1) / 2 * log_terms - np.log(model.scales), axis=-1
    )
    max_log_density = log_density.max(axis=-1, keepdims=True)
    density = np.exp(log_density - max_log_density)

    stationary_weights = np.array([model.transitions[1, 0], model.transitions[0, 1]])
    predicted = np.empty_like(density)
    filtered = np.empty_like(density)
    for day in range(len(density)):
        predicted[day] = (
            filtered[day - 1] @ model.transitions
            if day
            else stationary_weights / stationary_weights.sum()
        )
        joint = predicted[day] * density[day]
        filtered[day] = joint / joint.sum(axis=-1, keepdims=True)

    smoothed = filtered.copy()
    for day in reversed(range(len(density) - 1)):
        smoothed[day] *= (smoothed[day + 1] / predicted[day + 1]) @ model.transitions.T

    smoothing_ratio = (smoothed / predicted * present[..., None])[1:].reshape(-1, 2)
    transition_counts = (
        filtered[:-1].reshape(-1, 2).T @ smoothing_ratio * model.transitions
    )
    log_likelihood = (
        np.log((predicted * density).sum(axis=-1)).sum() + max_log_density.sum()
    )
    return _Posteriors(
        returns,
        present,
        filtered,
        smoothed.clip(0, 1),
        transition_counts,
        log_likelihood,
    )
