"""Queries that fit each model to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import curve_shapes, linear
from tickloom.models.direction import predict_directions
from tickloom.models.forecast import forecast_volatility
from tickloom.models.garch import fit_garch
from tickloom.models.profiles import cluster_risk_profiles
from tickloom.models.regimes import detect_volatility_regimes
from tickloom.models.risk_factors import fit_risk_factors
from tickloom.plans.curves.queries import load_curves
from tickloom.plans.defaults import DIRECTION_TEST_START, FORECAST_TEST_START
from tickloom.plans.history.queries import table_volume_features
from tickloom.plans.prices.queries import load_measures, load_returns
from tickloom.plans.snapshots.queries import table_risk_snapshot


def volume_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each ticker's log return on its four volume features."""
    return linear.fit_volume_regressions(table_volume_features(spark, data_dir))


def robust_volume_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit market-wide regressions of return on volume change that are robust to outliers."""
    return linear.fit_robust_volume_regressions(table_volume_features(spark, data_dir))


def return_direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a positive return in 2004 and 2005, training on earlier years."""
    return predict_directions(
        table_volume_features(spark, data_dir), DIRECTION_TEST_START
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ticker's 21-bar forward volatility from July 2014, training on earlier data."""
    return forecast_volatility(load_measures(spark, data_dir), FORECAST_TEST_START)


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's GARCH(1,1) parameters and next-day volatility."""
    return fit_garch(load_returns(spark, data_dir))


def risk_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the tickers in the daily snapshot into five risk profiles."""
    return cluster_risk_profiles(table_risk_snapshot(spark, data_dir))


def curve_shape_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Nelson-Siegel level, slope and curvature to every zero curve."""
    return curve_shapes.nelson_siegel(load_curves(spark, data_dir))


def curve_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of daily changes across all zero curves."""
    return curve_shapes.principal_movements(load_curves(spark, data_dir))


def statistical_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's exposures to five risk factors estimated from daily returns."""
    return fit_risk_factors(load_returns(spark, data_dir)).exposures


def statistical_factor_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily returns of the five statistical risk factors."""
    return fit_risk_factors(load_returns(spark, data_dir)).factor_returns


def volatility_regime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ticker's daily volatility regime as calm or turbulent."""
    return detect_volatility_regimes(load_returns(spark, data_dir))
