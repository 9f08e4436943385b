"""Validate approximate queries against exact results."""

import datetime as dt

import numpy as np
import pandas as pd

from tests.compare import assert_same_rows, run_sql_definition, run_sql
from tickloom.plans.history import queries as history
from tickloom.plans.history.charts import sample_points
from tickloom.plans.history.statistics import estimate_active_tickers
from tickloom.plans.prices import queries as prices
from tickloom.plans.prices.risk import estimate_volatility_percentiles


def test_feature_quantiles_are_within_rank_tolerance(spark, any_dir):
    df = (
        run_sql_definition(any_dir, "feature_series_long")
        .to_pandas()
        .dropna(subset="value")
    )
    sorted_values = {
        key: np.sort(v) for key, v in df.groupby([df.ts.dt.year, "feature"]).value
    }
    estimates = history.approx_feature_quantiles(spark, any_dir).toPandas()
    assert len(estimates) == 5 * len(sorted_values)
    for key, group in estimates.sort_values("percentile").groupby(["year", "feature"]):
        assert list(group.percentile) == [1, 25, 50, 75, 99] and set(group.n) == {
            len(sorted_values[key])
        }
        assert group.estimate.is_monotonic_increasing
        min_rank = np.searchsorted(sorted_values[key], group.estimate - 1e-14) + 1
        max_rank = np.searchsorted(sorted_values[key], group.estimate + 1e-14, "right")
        target_rank = group.n * group.percentile / 100
        tolerance = 0.001 * group.n + 1
        assert (
            (min_rank <= max_rank)
            & (min_rank <= target_rank + tolerance)
            & (max_rank >= target_rank - tolerance)
        ).all()


def assert_close_percentiles(df: pd.DataFrame) -> None:
    df = df.sort_values("volatility_p21")
    by_date = df.groupby("date")
    assert (
        by_date.volatility_p21.rank("max", pct=True) - df.percentile
    ).abs().max() <= 0.01
    assert by_date.percentile.is_monotonic_increasing.all()
    assert (df.groupby(["date", "volatility_p21"]).percentile.nunique() == 1).all()


def test_volatility_percentiles(spark, any_dir):
    result = prices.approx_volatility_percentiles(spark, any_dir).toArrow()
    assert_same_rows(
        result.drop("percentile"),
        run_sql_definition(any_dir, "volatility_p21").drop_null(),
    )
    assert_close_percentiles(result.to_pandas())


def test_volatility_percentiles_for_large_date_group_with_ties(spark):
    volatility_expr = (
        "if(id % 3 = 0, 0.5D, pmod(hash(id), 1000000) / 1e6) AS volatility_p21"
    )
    bars = spark.range(100_000).selectExpr(
        "id AS ticker", "DATE '2015-01-02' AS date", volatility_expr
    )
    assert_close_percentiles(estimate_volatility_percentiles(bars).toPandas())


def test_active_tickers(spark, any_dir):
    df = (
        run_sql_definition(any_dir, "timed_history")
        .to_pandas()
        .dropna(subset=["ticker", "country", "ts"])
    )
    df = df[df.volume > 0]
    date_digits = df.date.str.strip().str.replace("-", "")
    periods = (
        date_digits.str[:4] + "-" + date_digits.str[4:6],
        date_digits.str[:4],
        "all",
    )
    df = pd.concat(df.assign(period=period) for period in periods)
    groups = df.groupby(["country", "period"])
    expected = (
        groups.ticker.agg(["size", "nunique"]).reset_index().itertuples(index=False)
    )
    assert sorted(history.approx_active_tickers(spark, any_dir).collect()) == sorted(
        expected
    )


def test_active_ticker_estimates_ignore_duplicates_at_high_cardinality(spark):
    df = spark.range(300_000).selectExpr(
        "string(id) AS ticker",
        "'usa' AS country",
        "concat('20040', 1 + id % 2, '01') AS date",
        "1 AS volume",
    )
    baseline = estimate_active_tickers(df).toPandas().set_index("period").sort_index()
    assert np.allclose(baseline.tickers, baseline.row_count, rtol=0.03)
    with_duplicates = (
        estimate_active_tickers(df.union(df).repartition(3))
        .toPandas()
        .set_index("period")
    )
    assert with_duplicates.tickers.sort_index().equals(baseline.tickers)


def test_similar_tickers(spark, any_dir):
    file_dates = run_sql(
        any_dir, "SELECT DISTINCT file_date FROM daily_prices ORDER BY 1"
    )[0]
    lookback_dates = [
        day for day in file_dates.to_pylist() if day <= dt.date(2015, 1, 2)
    ][-60:]
    bars = run_sql_definition(any_dir, "log_return").to_pandas()
    panel = bars.pivot(index="date", columns="ticker", values="log_return").reindex(
        lookback_dates
    )
    corr_matrix = panel.dropna(axis=1).corr().rename_axis(columns="peer")
    pairs = corr_matrix.mask(
        np.eye(len(corr_matrix), dtype=bool) | (corr_matrix < 0.7)
    ).stack()
    top_pairs = pairs.sort_values(ascending=False).groupby(level=0).head(5)

    actual = (
        prices.approx_similar_tickers(spark, any_dir)
        .toPandas()
        .set_index(["ticker", "peer"])
    )
    assert actual.index.is_unique and np.allclose(
        actual.correlation, pairs[actual.index], 1e-9
    )
    assert top_pairs.index.isin(actual.index).sum() >= 0.95 * len(top_pairs)
    for _, peers in actual.sort_values("rank").groupby("ticker"):
        assert list(peers["rank"]) == [1, 2, 3, 4, 5][: len(peers)]
        assert peers.correlation.is_monotonic_decreasing


def test_scatter_sample_is_unbiased_subset_of_expected_size(spark, any_dir):
    population = run_sql_definition(any_dir, "complete_feature_rows")
    sample = history.scatter_sample(spark, any_dir).toArrow()
    is_sampled = np.isin(population["row_id"], sample["row_id"])
    assert_same_rows(sample.drop("population"), population.filter(is_sampled))

    population_by_ticker = population.to_pandas().groupby("ticker")
    sample_by_ticker = sample.to_pandas().groupby("ticker")
    assert sample_by_ticker.size().equals(population_by_ticker.size().clip(upper=200))
    assert sample_by_ticker.population.max().equals(population_by_ticker.size())
    is_downsampled = population_by_ticker.ts.transform("size") > 200
    in_first_half = (
        population_by_ticker.ts.rank("first", pct=True)[is_sampled & is_downsampled]
        <= 0.5
    )
    assert abs(in_first_half.mean() - 0.5) <= 0.01 + 2.5 / np.sqrt(len(in_first_half))


def test_scatter_sample_is_independent_of_partitioning(spark, data_dir):
    features = history.table_volume_features(spark, data_dir)
    assert_same_rows(sample_points(features.repartition(5)), sample_points(features))
