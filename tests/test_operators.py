import gc
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.awkward import days
from tests.compare import assert_same_rows
from tickloom.operators import correlation
from tickloom.operators.clustering import kmeans
from tickloom.operators.components import connected_components
from tickloom.operators.ordered import apply_series_window, with_ranks
from tickloom.operators.regression import huber_regression, least_squares
from tickloom.operators.skew import find_hot_keys, salted_join
from tickloom.operators.tables import (
    drop_columns,
    join_by_day,
    filter_by_values,
    create_small_dataframe,
)
from tickloom.session import default_setting

SERIES_SCHEMA = "name string, kind string, date array<date>, value array<double>"


@pytest.fixture
def skewed(spark, small_pieces):
    """Return a DataFrame where half the rows share a key, half of them tied on time and value."""
    return spark.range(4_000).selectExpr(
        "id",
        "if(id % 2 = 0, 'hot', string(id % 101)) AS key",
        "if(id % 4 = 0, 500, pmod(hash(id), 1000)) AS time",
        "if(id % 4 = 0, 0.5D, pmod(hash(id, 1), 300) / 100) AS value",
    )


def test_only_high_frequency_keys_are_hot(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert skewed.where(hot_keys.holds()).select("key").distinct().collect() == [
        ("hot",)
    ]
    assert not find_hot_keys(skewed, ["id"])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    facts = skewed.withColumn("key", F.expr("if(id % 5 = 0, NULL, key)"))
    lookup = create_small_dataframe(
        spark, [("hot", 1), ("hot", 2), ("7", 3), (None, 4)], "key string, n int"
    )
    joined = salted_join(facts, lookup, find_hot_keys(facts, ["key"]), ["id"], how)
    assert_same_rows(joined, facts.join(lookup, "key", how))


@pytest.mark.parametrize("reach", [1, 2, 300])
def test_sliced_lags_match_standard_window(skewed, reach):
    def with_lag(df, window):
        return df.withColumn("earlier", F.lag("id", reach).over(window))

    sliced = apply_series_window(
        skewed, find_hot_keys(skewed, ["key"]), ["time", "id"], reach, with_lag
    )
    assert_same_rows(
        sliced, with_lag(skewed, Window.partitionBy("key").orderBy("time", "id"))
    )


def test_window_partition_size_is_bounded_for_hot_keys_with_ties(skewed):
    def with_row_number(df, window):
        return df.withColumn("place", F.row_number().over(window))

    sliced = apply_series_window(
        skewed, find_hot_keys(skewed, ["key"]), ["time", "id"], 2, with_row_number
    )
    assert sliced.agg(F.max("place")).first()[0] < 300


def test_sliced_ranks_match_pandas_ranks(skewed):
    ranked = with_ranks(
        skewed, find_hot_keys(skewed, ["key"]), ["value", "time"], "id"
    ).toPandas()
    assert len(ranked) == 4_000
    for name in ("value", "time"):
        groups = ranked.groupby("key")[name]
        assert (ranked[f"{name}_below"] == groups.rank("min") - 1).all()
        assert (ranked[f"{name}_through"] == groups.rank("max")).all()
        assert (ranked.group_rows == groups.transform("size")).all()


def test_drop_columns_raises_on_missing_column(spark):
    with pytest.raises(ValueError, match="absent columns: country"):
        drop_columns(spark.range(1), ["id", "country"])


def test_filter_by_values(spark):
    df = create_small_dataframe(spark, zip(["AB", "A", "a", None]), "ticker string")
    counts = [
        filter_by_values(df, "ticker", values).count()
        for values in (None, "AB", ["A", "A"], [])
    ]
    assert counts == [4, 1, 1, 0]
    assert filter_by_values(df, "ticker", df.union(df)).count() == 3


def test_filter_by_values_splits_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    df = session.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, id, -1) AS ticker"
    )
    filtered_df = filter_by_values(df, "ticker", df).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = np.bincount(filtered_df.toArrow()["task"].to_numpy())
    assert partition_sizes.sum() == 90_000 and partition_sizes.max() < 20_000


@pytest.mark.parametrize(("limit", "is_broadcast"), [("1m", True), ("1k", False)])
def test_join_by_day_broadcasts_only_below_threshold(
    spark, capsys, limit, is_broadcast
):
    df = spark.range(10**6).selectExpr("date_from_unix_date(int(id % 3000)) AS day")
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", limit):
        join_by_day(df, df.groupBy("day").count(), "day").explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_connected_components_on_long_chain_and_large_star(spark, small_pieces):
    chain = Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(300, n) for n in range(100, 300)],
        (999, 999),
    ]
    actual = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a int, b int")
        ).collect()
    )
    assert actual == dict.fromkeys(range(60), 0) | dict.fromkeys(range(100, 301), 100)


@pytest.fixture(scope="module")
def panel():
    """Return 40 series with missing values, where adjacent series are correlated.

    One series is constant and another is partly constant.
    """
    rng = np.random.default_rng(0)
    values = pd.DataFrame(rng.normal(size=(46, 80))).rolling(7).mean().dropna().T
    values.columns = [f"s{n:02d}" for n in rng.permutation(40)]
    values["s00"] = 0.1
    values.loc[:69, "s01"], values.loc[70:, "s02"] = 0.3, np.nan
    return values.mask(rng.random(values.shape) < 0.2)


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(correlation, "_TILE_SERIES", 4)


def make_series_df(spark, panel):
    calendar = np.array(days("2020-01-01", 200))
    rows = [
        (name, "k", list(calendar[values.dropna().index]), list(values.dropna()))
        for name, values in panel.items()
    ]
    return create_small_dataframe(spark, rows, SERIES_SCHEMA)


@pytest.mark.parametrize("block_series", [3, 1_000])
def test_top_peers_match_brute_force(spark, panel, small_tiles, block_series):
    pairs = panel.corr(min_periods=50).mask(np.eye(40, dtype=bool)).stack()
    expected = pairs.sort_values(ascending=False).groupby(level=0).head(3)
    series = make_series_df(spark, panel)
    actual = correlation.find_top_peers(
        series, "name", "value", "kind", 3, 50, block_series
    ).collect()
    assert {(row.name, row.peer): row.correlation for row in actual} == pytest.approx(
        dict(expected)
    )


@pytest.mark.parametrize("block_series", [6, 1_000])
def test_correlated_components_match_brute_force(
    spark, panel, small_tiles, block_series
):
    adjacency = panel.corr(min_periods=45).mask(np.eye(40, dtype=bool)) >= 0.8
    reachability = np.linalg.matrix_power(
        adjacency.to_numpy() | np.eye(40, dtype=bool), 40
    )
    expected = {
        name: (adjacency[name].sum(), min(panel.columns[reachable]))
        for name, reachable in zip(panel.columns, reachability, strict=True)
        if adjacency[name].any()
    }
    series = make_series_df(spark, panel)
    actual = correlation.find_correlated_components(
        series, "name", "value", "kind", 0.8, 45, block_series
    )
    assert {
        row.name: (row.links, row.component) for row in actual.collect()
    } == expected


def test_correlated_components_bound_task_memory_for_long_series(spark, monkeypatch):
    num_series = 6_000
    num_days = 200
    original_correlation = correlation.pairwise_correlation
    block_bytes = num_series // 2 * num_days * 12

    def correlate_with_memory_check(left, right, min_days):
        arrow_objects = [
            obj for obj in gc.get_objects() if type(obj) in (pa.RecordBatch, pa.Table)
        ]
        if sum(obj.nbytes for obj in arrow_objects) > 2 * block_bytes:
            raise MemoryError("a task holds more than both of its blocks")
        return original_correlation(left, right, min_days)

    monkeypatch.setattr(
        correlation, "pairwise_correlation", correlate_with_memory_check
    )
    series = spark.range(num_series).selectExpr(
        "string(id) AS name",
        "'k' AS kind",
        f"transform(sequence(1, {num_days}), n -> date_from_unix_date(n)) AS date",
        f"transform(sequence(1, {num_days}), n -> double(xxhash64(id DIV 2, n))) AS value",
    )
    actual = correlation.find_correlated_components(
        series, "name", "value", "kind", 0.8, 60, num_series // 2
    )
    assert actual.agg(F.sum("links"), F.count_distinct("component")).first() == (
        num_series,
        num_series // 2,
    )


def test_approximate_peers_have_high_recall_on_correlated_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 3_000))
    values = np.hstack([base, 0.75 * base + 0.66 * rng.normal(size=base.shape)])
    correlated_ids = [
        n
        for n in range(3_000)
        if np.corrcoef(values[:, n], values[:, n + 3_000])[0, 1] >= 0.7
    ]
    series = make_series_df(spark, pd.DataFrame(values).rename(columns=str))
    actual = correlation.find_approximate_top_peers(
        series, "name", "value", 5, 0.7
    ).collect()
    pairs = {(int(row.name), int(row.peer)) for row in actual}
    assert np.mean([(n, n + 3_000) in pairs for n in correlated_ids]) > 0.98


def test_lsh_candidate_fraction_decreases_with_series_count():
    lsh_params = [
        correlation.choose_lsh_parameters(10**power, 0.7, 0.99) for power in (5, 7, 9)
    ]
    fractions = [bands / 2**bits for bits, bands in lsh_params]
    assert fractions == sorted(fractions, reverse=True) and fractions[-1] < 0.001


def test_least_squares_on_degenerate_groups(spark):
    df = spark.range(60).selectExpr(
        "explode(array('exact', 'collinear', 'constant feature', 'constant target')) AS kind",
        "1e9 + id AS a",
        "id",
    )
    df = df.selectExpr(
        "kind",
        "a",
        "CASE kind WHEN 'collinear' THEN 0.3D * id WHEN 'constant feature' THEN 0.1D "
        "ELSE sin(id) END AS b",
        "if(kind = 'constant target', 0.7D, 2 * id - 3 * sin(id)) AS y",
    )
    fits = (
        least_squares(df, "kind", "y", {"a": "a", "b": "b"}).drop("row_count").collect()
    )
    assert {kind: values for kind, *values in fits} == {
        "exact": pytest.approx([-2e9, 2, -3, 1]),
        "collinear": [None] * 4,
        "constant feature": [None] * 4,
        "constant target": pytest.approx([0.7, 0, 0, None]),
    }


def test_least_squares_returns_one_row_per_key_at_high_cardinality(spark):
    df = spark.range(90_000, numPartitions=2).selectExpr(
        "id % 30000 AS k", "id AS x", "k + 2 * x AS y"
    )
    fits = least_squares(df, "k", "y", {"x": "slope"}).toPandas().sort_values("k")
    assert list(fits.k) == list(range(30_000)) and set(fits.row_count) == {3}
    assert np.allclose(fits.intercept, fits.k) and np.allclose(fits.slope, 2)


@pytest.mark.parametrize("noise", [0.01, 5.0])
def test_huber_fit_has_zero_loss_gradient(spark, noise):
    rng = np.random.default_rng(2)
    x = rng.normal(size=400)
    y = 3 + 2 * x + noise * rng.standard_cauchy(400)
    df = create_small_dataframe(spark, zip(x, y, strict=True), "x double, y double")
    intercept, slope = huber_regression(df, "y", ["x"], 0.02).coefficients
    clipped_residuals = np.clip(y - intercept - slope * x, -0.02, 0.02)
    assert [clipped_residuals.mean(), (clipped_residuals * x).mean()] == pytest.approx(
        [0, 0], abs=1e-9
    )


def test_huber_fit_requires_two_distinct_feature_values(spark):
    df = spark.range(9).selectExpr("0.3D AS x", "double(id) AS y")
    assert huber_regression(df, "y", ["x"], 0.02) == (9, None, None)
    assert huber_regression(df.where("false"), "y", ["x"], 0.02) == (0, None, None)


def test_kmeans_reinitializes_empty_clusters(spark):
    values = [0.0] * 20 + [1.0, 2.0, 9.0]
    rows = [(value, index * 4 // len(values)) for index, value in enumerate(values)]
    centroids = kmeans(
        create_small_dataframe(spark, rows, "x double, start int"), ["x"], "start", 4
    )
    assert sorted(centroids.ravel()) == [0, 1, 2, 9]
