"""Test the models against brute-force references, held-out data and synthetic ground truth."""

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.awkward import days
from tests.compare import assert_same_rows, run_sql_definition
from tickloom.models import queries
from tickloom.models.curve_shapes import nelson_siegel
from tickloom.models.direction import predict_directions
from tickloom.models.forecast import forecast_volatility
from tickloom.models.garch import fit_garch
from tickloom.models.profiles import cluster_risk_profiles
from tickloom.models.regimes import (
    RETURN_COLUMNS,
    fit_regimes,
    detect_volatility_regimes,
)
from tickloom.models.risk_factors import fit_risk_factors
from tickloom.operators.tables import create_small_dataframe
from tickloom.operators.vectors import collect_series
from tickloom.plans.history.features import VOLUME_FEATURES
from tickloom.plans.history.queries import table_volume_features
from tickloom.plans.prices.bars import (
    VOLATILITY_SPECS,
    to_bars,
    with_returns,
    with_volatilities,
)
from tickloom.plans.prices.queries import load_lines, load_returns

FACTORS = ["mkt_rf", "smb", "hml"]
BETAS = ["beta_mkt", "beta_smb", "beta_hml"]


def fit_reference_regressions(
    pdf: pd.DataFrame, key: str, target: str, features: list, min_rows: int
) -> list[tuple]:
    """Fit OLS per key and return (key, row count, *coefficients, R squared) tuples."""
    fits = []
    for name, group in pdf.dropna(subset=[target, *features]).groupby(key):
        x = np.c_[np.ones(len(group)), group[features]]
        y = group[target].to_numpy()
        scale = np.abs(x).max(axis=0).clip(1e-300)
        weights, _, rank, _ = np.linalg.lstsq(x / scale, y, rcond=1e-12)
        r_squared = (
            1 - np.var(y - x / scale @ weights) / np.var(y) if np.ptp(y) else None
        )
        values = (
            [*weights / scale, r_squared]
            if rank == x.shape[1]
            else [None] * (x.shape[1] + 1)
        )
        fits += [(name, len(group), *values)] * (len(group) >= min_rows)
    return fits


def assert_rows(actual, expected: list[tuple], **tolerances) -> None:
    actual = actual.toArrow()
    records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert_same_rows(actual, pa.Table.from_pylist(records, actual.schema), **tolerances)


def make_panel_bars(spark, **panels: np.ndarray):
    """Build a bars DataFrame from ticker-by-day matrices, converting NaN to null."""
    num_tickers, num_days = next(iter(panels.values())).shape
    columns = {
        "ticker": np.repeat([f"t{n:03d}" for n in range(num_tickers)], num_days),
        "date": days("2010-01-01", num_days, weekdays_only=False) * num_tickers,
        **{
            name: pa.array(values.ravel(), from_pandas=True)
            for name, values in panels.items()
        },
    }
    return spark.createDataFrame(pa.table(columns))


def test_volume_regressions(spark, any_dir):
    pdf = run_sql_definition(any_dir, "complete_feature_rows").to_pandas()
    expected = fit_reference_regressions(
        pdf, "ticker", "log_returns", list(VOLUME_FEATURES), 30
    )
    assert_rows(
        queries.volume_return_regression(spark, any_dir), expected, rel=1e-7, abs=1e-18
    )


def test_robust_regression_matches_reweighted_least_squares(spark, any_dir):
    features = run_sql_definition(any_dir, "table_volume_features").to_pandas()
    expected = []
    for name in ("volume_change", "lagged_volume_change"):
        pdf = features[(features[name] > -1) & features.log_returns.notna()]
        x = np.c_[np.ones(len(pdf)), np.log(1 + pdf[name])]
        y = pdf.log_returns.to_numpy()
        errors = np.abs(y)
        for _ in range(500):
            weighted = x.T / errors.clip(0.02)
            coefficients = np.linalg.solve(weighted @ x, weighted @ y)
            errors = np.abs(y - x @ coefficients)
        loss = np.where(errors <= 0.02, errors**2 / 2, 0.02 * (errors - 0.01)).mean()
        expected.append((name, len(pdf), *coefficients, loss))
    assert_rows(queries.robust_volume_regression(spark, any_dir), expected, abs=1e-8)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_direction_classifier_generalizes_to_holdout_period(spark, data_dir):
    pdf = run_sql_definition(data_dir, "table_volume_features").to_pandas()
    pdf = pdf[pdf.ts >= "2004-01-01"].dropna(
        subset=["log_returns", "lagged_volume_change"]
    )
    scored = queries.return_direction_classifier(spark, data_dir).toPandas()
    assert sorted(scored.row_id) == sorted(pdf.row_id)
    scored = scored.merge(pdf, on="row_id")
    assert (scored.up == (scored.log_returns > 0)).all() and scored.probability.between(
        0, 1
    ).all()
    baseline_auc = area_under_curve(scored.lagged_volume_change, scored.up)
    assert area_under_curve(scored.probability, scored.up) >= baseline_auc - 0.01


def test_direction_classifier_has_no_data_leakage(spark, awkward_dir):
    features = table_volume_features(spark, awkward_dir)
    is_holdout = F.col("ts") >= dt.datetime(2004, 1, 1, tzinfo=dt.UTC)
    unlagged_columns = ("log_returns", "volume", "volume_change")
    perturbed = features.withColumns(
        {
            c: F.when(is_holdout, 1 - F.col(c)).otherwise(F.col(c))
            for c in unlagged_columns
        }
    )
    scores = [
        predict_directions(df, 20040101).drop("up") for df in (features, perturbed)
    ]
    assert_same_rows(*scores, rel=0, abs=0)
    untrained = (
        predict_directions(features, 19000101)
        .select("probability")
        .distinct()
        .collect()
    )
    assert untrained == [(0.5,)]


def test_volatility_forecast_beats_persistence_baseline(spark, data_dir):
    bars = run_sql_definition(data_dir, "measured_bars").to_pandas().sort_values("date")
    bars["actual"] = bars.groupby("ticker").volatility_p21.shift(-21)
    bars = bars[(bars.date >= dt.date(2014, 7, 1)) & bars.volatility_p21.notna()]
    expected = bars[["ticker", "date", "volatility_p21", "actual"]].reset_index(
        drop=True
    )
    result = queries.volatility_forecast(spark, data_dir).toArrow()
    assert_same_rows(result.drop("forecast"), pa.Table.from_pandas(expected))
    pdf = result.to_pandas()
    assert (pdf.forecast >= 0).all() and np.isfinite(pdf.forecast).all()
    mae = pdf[["forecast", "volatility_p21"]].sub(pdf.actual, axis=0).abs().mean()
    assert mae.forecast < 0.95 * mae.volatility_p21


def test_volatility_forecast_has_no_lookahead_bias(spark, data_dir):
    bars = to_bars(load_lines(spark, data_dir))
    cutoff_filter = "date <= DATE '2014-07-10'"
    forecasts = [
        forecast_volatility(with_volatilities(with_returns(df)), 20140701).drop(
            "actual"
        )
        for df in (bars, bars.where(cutoff_filter))
    ]
    assert_same_rows(forecasts[0].where(cutoff_filter), forecasts[1])


def compute_reference_garch(returns: np.ndarray, alpha, beta) -> tuple:
    variance = cond_variance = np.mean(returns**2)
    loss = 0
    for sq_return in returns**2:
        loss = loss + np.log(cond_variance) + sq_return / cond_variance
        cond_variance = (
            variance * (1 - alpha - beta) + alpha * sq_return + beta * cond_variance
        )
    return variance, loss / len(returns), np.sqrt(cond_variance)


def test_garch_fit_is_no_worse_than_grid_search(spark, any_dir):
    bars = (
        run_sql_definition(any_dir, "measured_bars")
        .to_pandas()
        .dropna(subset="log_return")
    )
    series = bars.sort_values("date").groupby("ticker").log_return.apply(np.array)
    fits = fit_garch(load_returns(spark, any_dir), min_returns=100).collect()
    assert {fit.ticker for fit in fits} == {
        t for t, r in series.items() if len(r) >= 100 and r.any()
    }
    grid = np.array([(a / 50, b / 50) for a in range(50) for b in range(50 - a)])
    for fit in fits:
        returns = series[fit.ticker]
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        actual = (fit.observations, fit.variance, fit.loss, fit.next_volatility)
        assert actual == pytest.approx(
            (len(returns), *compute_reference_garch(returns, fit.alpha, fit.beta)), 1e-9
        )
        assert fit.loss <= compute_reference_garch(returns, *grid.T)[1].min() + 1e-9


def assert_good_clusters(snapshot: pd.DataFrame, clusters: pd.DataFrame) -> None:
    columns = list(VOLATILITY_SPECS)
    pdf = snapshot[(snapshot[columns] > 1e-9).all(axis=1)].sort_values(
        ["volatility_p21", "ticker"]
    )
    assert sorted(clusters.ticker) == sorted(pdf.ticker)
    labels = clusters.set_index("ticker").cluster[pdf.ticker].to_numpy()
    logs = np.log(pdf[columns])
    points = ((logs - logs.mean()) / logs.std(ddof=0)).fillna(0) * (logs.nunique() > 1)
    num_clusters = min(5, len(points.drop_duplicates()))
    assert sorted(set(labels)) == list(range(1, num_clusters + 1))
    assert pdf.volatility_p21.groupby(labels).mean().is_monotonic_increasing

    centroid_offsets = (
        points.to_numpy()[:, None] - points.groupby(labels).mean().to_numpy()
    )
    assert (
        np.mean((centroid_offsets**2).sum(axis=2).argmin(axis=1) + 1 == labels) >= 0.99
    )
    inertia, baseline_inertia = (
        ((points - points.groupby(groups).transform("mean")) ** 2).to_numpy().sum()
        for groups in (labels, num_clusters * np.arange(len(pdf)) // len(pdf))
    )
    assert inertia <= baseline_inertia + 1e-9


def test_risk_profiles(spark, any_dir):
    snapshot = run_sql_definition(any_dir, "table_risk_snapshot").to_pandas()
    assert_good_clusters(
        snapshot, queries.risk_profile_clusters(spark, any_dir).toPandas()
    )


@pytest.mark.parametrize(
    "levels", [[0.1], [0.1] * 30 + [0.2, 0.3], [0.0, *[0.1] * 30, *range(1, 8)]]
)
def test_risk_profiles_with_few_distinct_points(spark, levels):
    snapshot = pd.DataFrame({name: levels for name in VOLATILITY_SPECS}).assign(
        volatility_p60=0.3
    )
    snapshot["ticker"] = snapshot.index.astype(str)
    assert_good_clusters(
        snapshot, cluster_risk_profiles(spark.createDataFrame(snapshot)).toPandas()
    )


def nelson_siegel_basis(maturities: np.ndarray, tau) -> np.ndarray:
    x = maturities / np.reshape(tau, (-1, 1))
    slope_loading = (1 - np.exp(-x)) / x
    return np.stack(
        [np.ones_like(x), slope_loading, slope_loading - np.exp(-x)], axis=-1
    )


def test_nelson_siegel_fit_is_no_worse_than_grid_search(spark, any_dir):
    knots = (
        run_sql_definition(any_dir, "usable_knots")
        .to_pandas()
        .groupby(["curve_id", "curve_date"])
    )
    curves = {
        key: group for key, group in knots if len(group) >= 6 and group.days.min() > 0
    }
    fits = queries.curve_shape_fit(spark, any_dir).collect()
    assert sorted((fit.curve_id, fit.curve_date) for fit in fits) == sorted(curves)
    for fit in fits:
        maturities, rates = (
            curves[fit.curve_id, fit.curve_date][["days", "rate"]].to_numpy().T
        )
        errors = (
            nelson_siegel_basis(maturities, fit.tau)
            @ [fit.level, fit.slope, fit.curvature]
            - rates
        )
        assert fit.rmse == pytest.approx(
            np.sqrt(np.mean(errors**2)), rel=1e-7, abs=1e-10
        )
        assert fit.knots == len(rates) and 30 <= fit.tau <= 3650
        bases = np.linalg.qr(
            nelson_siegel_basis(maturities, np.geomspace(30, 3650, 400))
        ).Q
        min_rmse = (
            (rates - np.einsum("tkb,tb->tk", bases, rates @ bases)).std(axis=1).min()
        )
        assert fit.rmse <= 1.001 * min_rmse + 1e-7


def test_nelson_siegel_recovers_known_parameters(spark):
    maturities = np.array([7, 30, 91, 182, 365, 730, 1825, 3650])
    rates = nelson_siegel_basis(maturities, 412.3)[0] @ [3.0, -2.5, 1.2]
    schema = "curve_id string, curve_date date, days array<int>, rates array<double>"
    curves = create_small_dataframe(
        spark, [("c", dt.date(2015, 1, 5), maturities.tolist(), rates)], schema
    )
    fit = nelson_siegel(curves).first()
    assert (
        fit[3:7] == pytest.approx((3.0, -2.5, 1.2, 412.3), rel=1e-4) and fit.rmse < 1e-6
    )


def test_curve_principal_components(spark, any_dir):
    rates = (
        run_sql_definition(any_dir, "constant_maturity_rates")
        .to_pandas()
        .dropna(subset="change")
    )
    changes = rates.pivot(
        index=["curve_id", "curve_date"], columns="maturity", values="change"
    )
    _, sigma, vt = np.linalg.svd(changes - changes.mean(), full_matrices=False)
    expected = [
        (
            n + 1,
            maturity,
            loading * np.sign(max(vt[n], key=abs)),
            sigma[n] ** 2 / (sigma @ sigma),
        )
        for n in range(3)
        for maturity, loading in zip(changes.columns, vt[n], strict=True)
    ]
    assert_rows(queries.curve_principal_components(spark, any_dir), expected, abs=1e-8)


def test_risk_factors_predict_held_out_returns(spark):
    rng = np.random.default_rng(3)
    exposures = rng.normal([1.0, 0, 0], [0.3, 0.6, 0.4], (120, 3)) / 100
    systematic = exposures @ rng.normal(size=(3, 200))
    returns = systematic + rng.normal(0, 0.004, systematic.shape)
    is_holdout = rng.random(systematic.shape) < 0.3
    is_holdout[:20, :150] = True
    returns[np.arange(120), rng.integers(200, size=120)] = np.log(0.5)
    returns[-1] = 0
    model = fit_risk_factors(
        make_panel_bars(spark, log_return=np.where(is_holdout, np.nan, returns)), 3
    )

    tickers = model.exposures.toPandas().sort_values("ticker")
    factors = (
        model.factor_returns.toPandas()
        .sort_values("date")
        .filter(like="factor_")
        .to_numpy()
    )
    predicted = tickers.filter(like="exposure_").to_numpy() @ factors.T
    assert (
        np.corrcoef(predicted[:-1][is_holdout[:-1]], systematic[:-1][is_holdout[:-1]])[
            0, 1
        ]
        > 0.97
    )
    assert factors.T @ factors / 200 == pytest.approx(np.eye(3), abs=1e-9)
    assert (tickers.exposure_1[:-1] > 0).mean() > 0.95
    assert (tickers.observations.to_numpy() == (~is_holdout).sum(axis=1)).all()
    assert not predicted[-1].any() and np.isnan(tickers.explained_share.iloc[-1])


def test_risk_factors_cover_every_ticker_with_a_return(spark, any_dir):
    bars = (
        run_sql_definition(any_dir, "measured_bars")
        .to_pandas()
        .dropna(subset="log_return")
    )
    tickers = queries.statistical_risk_factors(spark, any_dir).toPandas()
    assert sorted(tickers.ticker) == sorted(set(bars.ticker))
    assert np.isfinite(tickers.filter(like="exposure_")).all(axis=None)
    assert tickers.explained_share.median() > 0.2


def test_regimes_are_recovered_despite_jumps_and_missing_values(spark):
    rng = np.random.default_rng(4)
    is_turbulent = np.cumsum(rng.random((30, 400)) < 0.02, axis=1) % 2 == 1
    scale = np.where(is_turbulent, 2.5, 1.0) * rng.uniform(0.002, 0.03, (30, 1))
    overnight = rng.normal(0, scale / 2)
    intraday = rng.normal(0, scale)
    overnight[rng.random(scale.shape) < 0.005] = np.log(0.5)
    intraday[rng.random(scale.shape) < 0.05] = np.nan
    bars = make_panel_bars(spark, overnight_log_ret=overnight, today_log_ret=intraday)
    states = detect_volatility_regimes(bars).toPandas().sort_values(["ticker", "date"])
    assert np.mean((states.state == "turbulent") == is_turbulent.ravel()) > 0.96
    assert np.mean((states.filtered_probability > 0.5) == is_turbulent.ravel()) > 0.9


def test_every_bar_is_assigned_a_regime(spark, any_dir):
    bars = run_sql_definition(any_dir, "measured_bars")
    states = queries.volatility_regime_model(spark, any_dir).toArrow()
    input_columns = ["ticker", "date", "overnight_log_ret", "today_log_ret"]
    assert_same_rows(states.select(input_columns), bars.select(input_columns))
    assert states.to_pandas().turbulent_probability.between(0, 1).all()


def test_garch_requires_250_returns(spark, monkeypatch):
    returns = np.random.default_rng(0).normal(0, 0.01, (2, 250))
    returns[0, 17] = np.nan
    monkeypatch.setattr(
        queries, "load_returns", lambda *_: make_panel_bars(spark, log_return=returns)
    )
    assert [
        fit.observations for fit in queries.garch_volatility_fit(spark, "").collect()
    ] == [250]


def test_factor_residuals_match_reported_specific_volatility(spark, data_dir):
    factors = (
        queries.statistical_factor_returns(spark, data_dir).toPandas().set_index("date")
    )
    tickers = (
        queries.statistical_risk_factors(spark, data_dir).toPandas().set_index("ticker")
    )
    bars = (
        run_sql_definition(data_dir, "measured_bars")
        .to_pandas()
        .dropna(subset="log_return")
    )
    returns = bars.pivot(index="date", columns="ticker", values="log_return")[
        tickers.index
    ]
    assert sorted(factors.index) == list(returns.index)
    factors = factors.loc[returns.index].to_numpy()
    assert factors.T @ factors / len(factors) == pytest.approx(np.eye(5), abs=1e-9)

    residuals = returns - factors @ tickers.filter(like="exposure_").to_numpy().T
    assert list(tickers.unclipped_specific_volatility) == pytest.approx(
        list(residuals.std(ddof=0))
    )
    abs_returns = returns.abs()
    assert list(tickers.clipped_days) == list(
        (abs_returns > 8 * abs_returns[abs_returns > 0].median()).sum()
    )


def test_clipping_can_be_disabled_and_unconverged_fits_warn(spark):
    returns = np.random.default_rng(0).standard_cauchy((12, 40)) / 100
    bars = make_panel_bars(
        spark, log_return=returns, overnight_log_ret=returns, today_log_ret=returns
    )
    with pytest.warns(UserWarning, match="risk factors have not settled"):
        model = fit_risk_factors(bars, 2, clip_medians=None, max_passes=1)
    assert model.exposures.agg(F.max("clipped_days")).first() == (0,)
    with pytest.warns(UserWarning, match="regimes have not settled"):
        fit_regimes(collect_series(bars, "ticker", RETURN_COLUMNS), max_passes=1)
