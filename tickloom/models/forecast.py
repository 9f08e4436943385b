"""Forecasting each ticker's volatility over its next 21 bars.

The forecast combines the ticker's typical absolute return over weekly, monthly and expanding
windows, as in Corsi's heterogeneous autoregressive (HAR) model (2009), with market-wide weights.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.dates import DateLike, as_date
from tickloom.functions.windows import trailing_window, expanding_window
from tickloom.operators.regression import huber_regression, linear_score
from tickloom.plans.prices.bars import SHORT_WINDOW, ticker_date_window
from tickloom.storage import materialize

# Nearly all residuals exceed this, so the fit approximates least absolute deviations.
_HUBER_DELTA = 0.002


def forecast_volatility(bars: DataFrame, test_start: DateLike) -> DataFrame:
    """Train on bars whose target was known before `test_start`, and forecast from that date on.

    `bars` must include the derived metrics. Returns each bar's `forecast`, and the `actual` value
    where enough later bars exist. With no training data, falls back to the current volatility.
    """
    test_start = as_date(test_start)
    ticker_window = ticker_date_window()
    windows = {
        "weekly_move": trailing_window(ticker_window, 5),
        "monthly_move": trailing_window(ticker_window, SHORT_WINDOW),
        "usual_move": expanding_window(ticker_window),
    }
    # Average square roots so that one stock split or bad tick does not dominate a whole window.
    sqrt_abs_return = F.expr("sqrt(abs(log_return))")
    features_df = bars.select(
        "ticker",
        "date",
        "volatility_p21",
        F.lead("volatility_p21", SHORT_WINDOW).over(ticker_window).alias("actual"),
        F.lead("date", SHORT_WINDOW).over(ticker_window).alias("known_on"),
        *[
            F.pow(F.avg(sqrt_abs_return).over(w), 2).alias(name)
            for name, w in windows.items()
        ],
    )
    features_df = materialize(
        features_df.dropna(subset="volatility_p21"), "volatilities"
    )
    train_df = features_df.filter(F.col("known_on") < test_start)
    weights = huber_regression(
        train_df, "actual", list(windows), _HUBER_DELTA, 1e-6
    ).coefficients
    if weights is None:
        forecast = F.col("volatility_p21")
    else:
        rounded_weights = [round(weight, 6) for weight in weights]
        forecast = F.greatest(linear_score(rounded_weights, list(windows)), F.lit(0.0))
    scored_df = features_df.filter(F.col("date") >= test_start).withColumn(
        "forecast", forecast
    )
    return scored_df.select("ticker", "date", "volatility_p21", "actual", "forecast")
