"""Linear models of returns: volume, three-factor and cross-sectional regressions."""

from pyspark.sql import DataFrame

from tickloom.operators.regression import huber_regression, least_squares
from tickloom.operators.tables import create_small_dataframe
from tickloom.plans.history.features import TARGET, VOLUME_FEATURES
from tickloom.storage import materialize

BETA_COLUMNS = {"mkt_rf": "beta_mkt", "smb": "beta_smb", "hml": "beta_hml"}
PREMIUM_COLUMNS = {
    "beta_mkt": "premium_mkt",
    "beta_smb": "premium_smb",
    "beta_hml": "premium_hml",
}


def fit_volume_regressions(features: DataFrame, min_rows: int = 30) -> DataFrame:
    """Regress each ticker's log return on the four volume features by least squares."""
    slope_columns = {name: f"b_{name}" for name in VOLUME_FEATURES}
    return least_squares(features, "ticker", TARGET, slope_columns).filter(
        f"row_count >= {min_rows}"
    )


def fit_robust_volume_regressions(
    features: DataFrame, delta: float = 0.02
) -> DataFrame:
    """Fit market-wide Huber regressions of return on current and on lagged log volume change.

    Residuals beyond `delta` are penalised linearly, so extreme returns cannot dominate the fit.
    """
    change_columns = ("volume_change", "lagged_volume_change")
    log_exprs = [f"ln(1 + {name}) AS {name}" for name in change_columns]
    points = materialize(
        features.selectExpr(TARGET, *log_exprs).dropna(subset=TARGET), "points"
    )
    result_rows = []
    for name in change_columns:
        fit = huber_regression(points, TARGET, [name], delta)
        result_rows.append(
            (name, fit.row_count, *(fit.coefficients or (None, None)), fit.mean_loss)
        )
    schema = (
        "feature string, pairs bigint, intercept double, slope double, mean_loss double"
    )
    return create_small_dataframe(features.sparkSession, result_rows, schema)


def estimate_factor_loadings(
    monthly_returns: DataFrame, min_months: int = 12
) -> DataFrame:
    """Estimate each ticker's monthly alpha and three betas from its monthly excess returns."""
    fits = least_squares(monthly_returns, "ticker", "excess_return", BETA_COLUMNS)
    fits = fits.withColumnsRenamed({"row_count": "months", "intercept": "alpha"})
    return fits.filter(f"months >= {min_months}").withColumn(
        "months", fits.months.cast("int")
    )


def estimate_risk_premia(monthly_returns: DataFrame, min_tickers: int = 5) -> DataFrame:
    """Estimate monthly factor risk premia with the second pass of Fama and MacBeth (1973)."""
    monthly_returns = materialize(
        monthly_returns.dropna(subset="excess_return"), "excess-returns"
    )
    with_betas = monthly_returns.join(
        estimate_factor_loadings(monthly_returns).select(
            "ticker", *BETA_COLUMNS.values()
        ),
        "ticker",
    )
    fits = least_squares(with_betas, "month", "excess_return", PREMIUM_COLUMNS)
    fits = fits.withColumnRenamed("row_count", "tickers").drop("r_squared")
    return fits.filter(f"tickers >= {min_tickers}")
