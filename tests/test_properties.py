"""Tests for invariants that must hold for any input data."""

import numpy as np
import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickloom.plans.curves.interpolation import with_zero_rate
from tickloom.plans.curves.queries import (
    book_present_values,
    knot_sensitivities,
    load_curves,
)
from tickloom.plans.history.features import feature_table
from tickloom.plans.prices.bars import to_bars, with_returns, with_volatilities
from tickloom.plans.prices.queries import load_returns
from tickloom.registry import discover_queries
from tickloom.sources.tables import SCHEMAS, load_table, table_path

SERIES_JOBS = {
    "daily_prices": lambda df: with_volatilities(with_returns(to_bars(df))),
    "price_history": feature_table,
}
MODELS = {
    name: query
    for name, query in discover_queries().items()
    if ".models." in query.__module__
}


@pytest.mark.parametrize("table", SERIES_JOBS)
def test_results_are_independent_of_row_order_and_other_tickers(
    spark, awkward_dir, table
):
    df = load_table(spark, awkward_dir, table)
    job = SERIES_JOBS[table]
    single_ticker_df = (
        df.where("ticker = 'NA'").orderBy(F.hash("row_id")).repartition(7)
    )
    assert_same_rows(
        job(single_ticker_df), job(df).where("ticker = 'NA'"), rel=0, abs=0
    )


def test_simple_and_log_returns_are_consistent(spark, data_dir):
    bars = (
        load_returns(spark, data_dir)
        .select("simple_return", "log_return")
        .dropna()
        .toPandas()
    )
    assert np.allclose(
        np.expm1(bars.log_return), bars.simple_return, rtol=1e-12, atol=1e-15
    )


def test_interpolation_is_exact_at_knots(spark, data_dir):
    exploded_knots = F.expr("inline(arrays_zip(days, rates)) AS (maturity, rate)")
    rates = with_zero_rate(load_curves(spark, data_dir).select("*", exploded_knots))
    assert rates.agg(F.expr("max(abs(zero_rate - rate / 100))")).first()[0] < 1e-15


def test_total_dv01_by_knot_matches_total_by_book(spark, data_dir, tmp_path):
    for table, condition in (
        ("rate_requests", "book_id IS NOT NULL"),
        ("zero_curves", "true"),
    ):
        df = load_table(spark, data_dir, table).where(condition)
        df.write.parquet(table_path(str(tmp_path), table))
    by_book, by_knot = (
        query(spark, str(tmp_path)).agg(F.sum("dv01")).first()[0]
        for query in (book_present_values, knot_sensitivities)
    )
    assert by_knot == pytest.approx(by_book, rel=1e-10)


@pytest.mark.parametrize("name", MODELS)
def test_model_returns_no_estimates_for_empty_input(spark, data_dir, tmp_path, name):
    for table in SCHEMAS:
        empty_table = parquet.read_schema(table_path(data_dir, table)).empty_table()
        parquet.write_table(empty_table, table_path(str(tmp_path), table))
    rows = MODELS[name](spark, str(tmp_path)).collect()
    assert not any(isinstance(value, float) for row in rows for value in row)
