"""Vectorised measures for multiple snapshot dates, each using the versions in its lookback window.

This runs on executors, on rows that Spark has sorted by ticker, date and `row_id`. The formulas
match `compute_latest_measures`, with NaN representing null.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.operators.vectors import CHUNK_ROWS
from tickloom.plans.prices.bars import (
    LONG_WINDOW,
    MEASURES,
    SHORT_WINDOW,
    VOLATILITY_SPECS,
)

# Exceeds any date difference in days, so a ticker ID and a date pack into one sortable integer key.
_TICKER_STRIDE = 1 << 33


def rebatch_by_ticker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no ticker is split across batches."""
    buffer = []
    for batch in filter(len, batches):
        if last_ticker_start := pc.index(batch["ticker"], batch["ticker"][-1]).as_py():
            yield pa.concat_batches([*buffer, batch[:last_ticker_start]])
            buffer = []
        elif buffer and buffer[0]["ticker"][0] != batch["ticker"][0]:
            yield pa.concat_batches(buffer)
            buffer = []
        buffer.append(batch[last_ticker_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def compute_snapshot_batch(
    versions: pa.RecordBatch, lookback_days: int
) -> pa.RecordBatch:
    """Return the point-in-time version, if any, and its measures per `wanted` ticker and date."""
    prices = [
        np.append(versions[name].to_numpy(zero_copy_only=False), np.nan)
        for name in ("open", "close", "dividends")
    ]
    row_indices = [np.empty(0, int)]
    measures = [np.empty((len(MEASURES), 0))]
    for lookback_indices in _iter_lookback_indices(versions, lookback_days):
        row_indices.append(lookback_indices[:, 0].copy())
        measures.append(
            _compute_measures(*[values[lookback_indices] for values in prices])
        )
    snapshots = versions.take(np.concatenate(row_indices))
    for name, values in zip(MEASURES, np.hstack(measures), strict=True):
        snapshots = snapshots.append_column(name, pa.array(values, from_pandas=True))
    return snapshots


def _iter_lookback_indices(
    versions: pa.RecordBatch, lookback_days: int
) -> Iterator[np.ndarray]:
    """Yield index matrices into `versions`: one row per snapshot, latest bar first, padded with -1."""
    dates, file_dates = (
        np.asarray(versions[name]).astype(np.int64) for name in ("date", "file_date")
    )
    ticker_ids = (
        versions["ticker"].dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    bar_keys, bar_ids = np.unique(
        ticker_ids * _TICKER_STRIDE + dates, return_inverse=True
    )
    # Only a bar's last version per file can be selected, so the file date count bounds the search.
    _, reversed_indices = np.unique(
        (bar_ids * _TICKER_STRIDE + file_dates)[::-1], return_index=True
    )
    row_indices = np.sort(len(versions) - 1 - reversed_indices)
    valid_from = np.maximum(dates, file_dates)[row_indices]
    valid_to = np.minimum(dates, file_dates)[row_indices] + lookback_days
    bar_offsets = np.searchsorted(bar_ids[row_indices], np.arange(len(bar_keys) + 1))
    window_starts = np.searchsorted(bar_keys, bar_keys - lookback_days)
    requested_bars = np.unique(bar_ids[np.asarray(versions["wanted"])])
    for offset in range(0, len(requested_bars), CHUNK_ROWS):
        chunk_bars = requested_bars[offset : offset + CHUNK_ROWS, None]
        as_of = dates[row_indices[bar_offsets[chunk_bars]]]
        window_bars = chunk_bars - np.arange(
            max(LONG_WINDOW, (chunk_bars - window_starts[chunk_bars]).max()) + 1
        )
        selected = np.where(
            window_bars >= window_starts[chunk_bars],
            bar_offsets[window_bars.clip(0) + 1] - 1,
            -1,
        )
        row, lag = np.nonzero(
            (selected >= 0)
            & ((valid_from[selected] > as_of) | (valid_to[selected] < as_of))
        )
        while len(row):
            prev_version = selected[row, lag] - 1
            row_as_of = as_of[row, 0]
            has_prev = prev_version >= bar_offsets[window_bars[row, lag]]
            selected[row, lag] = np.where(has_prev, prev_version, -1)
            unresolved = has_prev & (
                (valid_from[prev_version] > row_as_of)
                | (valid_to[prev_version] < row_as_of)
            )
            row, lag = row[unresolved], lag[unresolved]
        selected = selected[selected[:, 0] >= 0]
        missing_last_order = np.argsort(selected < 0, axis=1, kind="stable")[
            :, : LONG_WINDOW + 1
        ]
        selected = np.take_along_axis(selected, missing_last_order, axis=1)
        yield np.where(selected >= 0, row_indices[selected], -1)


def _compute_measures(
    open_: np.ndarray, close: np.ndarray, dividends: np.ndarray
) -> np.ndarray:
    """Compute a (measures, snapshots) array from (snapshots, bars) inputs, latest bar first."""

    def finite_or_nan(values: np.ndarray) -> np.ndarray:
        return np.where(np.isfinite(values), values, np.nan)

    previous_close = close[:, 1:]
    short_slice = np.s_[:, :SHORT_WINDOW]
    with np.errstate(all="ignore"):
        gross_return = finite_or_nan((close + dividends)[:, :-1] / previous_close)
        overnight_gross_return = (
            open_[short_slice] + dividends[short_slice]
        ) / previous_close[short_slice]
        returns = {
            "log_return": finite_or_nan(np.log(gross_return)),
            "overnight_log_ret": finite_or_nan(np.log(overnight_gross_return)),
            "today_log_ret": finite_or_nan(
                np.log(close[short_slice] / open_[short_slice])
            ),
        }
    measures = {
        "previous_close": previous_close[:, 0],
        "simple_return": gross_return[:, 0] - 1,
    }
    measures |= {name: values[:, 0] for name, values in returns.items()}
    for name, (column, size) in VOLATILITY_SPECS.items():
        # Subtract the latest value so that constant returns have a standard deviation of exactly zero.
        measures[name] = (returns[column][:, :size] - returns[column][:, :1]).std(
            axis=1, ddof=1
        )
    return np.array([measures[name] for name in MEASURES])
