import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import markets
from tests.awkward import days
from tests.compare import assert_same_rows, run_sql_definition
from tests.stages import recorded_stages, peak_shuffle_rows_per_task
from tests.stops import stopped_at_commit
from tickloom.operators.tables import create_small_dataframe
from tickloom.plans.prices import ingest
from tickloom.plans.prices.bars import (
    VOLATILITY_SPECS,
    to_bars,
    with_returns,
    with_volatilities,
)
from tickloom.plans.prices.queries import load_lines
from tickloom.plans.prices.risk import with_ewma_volatility


def test_volatility_requires_full_window(spark):
    rows = [
        ("A", day, 10.0, 11.0, 0.0)
        for day in days("2015-01-01", 61, weekdays_only=False)
    ]
    bars = create_small_dataframe(
        spark,
        rows,
        "ticker string, date date, open double, close double, dividends double",
    )
    counts = (
        with_volatilities(with_returns(bars))
        .agg(*map(F.count, VOLATILITY_SPECS))
        .first()
    )
    assert tuple(counts) == (40, 1, 40, 41)


@pytest.mark.parametrize("decay", [0.94, 0.5])
def test_ewma_matches_pandas_over_long_history(spark, decay):
    rng = np.random.default_rng(0)
    returns = pd.Series(rng.normal(0, 0.02, 20_000)).mask(rng.random(20_000) < 0.05)
    returns[:3] = None
    dates = days("1960-01-01", len(returns), weekdays_only=False)
    bars = spark.createDataFrame(
        pd.DataFrame({"ticker": "A", "date": dates, "log_return": returns})
    )
    result = with_ewma_volatility(bars, decay).toPandas().sort_values("date")
    expected = np.sqrt(
        (returns**2).ewm(alpha=1 - decay, adjust=False, ignore_na=True).mean()
    )
    np.testing.assert_allclose(result.ewma_volatility, expected, rtol=1e-12)


def test_validation_splits_input_into_valid_and_quarantined_rows(
    spark, awkward_dir, tmp_path
):
    raw_df = load_lines(spark, awkward_dir)
    valid_df, quarantine_df, counts = ingest.validate_lines(raw_df, str(tmp_path))
    assert_same_rows(
        valid_df.drop("date").union(quarantine_df.drop("date", "reason")),
        raw_df.drop("date"),
    )
    assert dict(valid_df.dtypes)["date"] == "date"
    assert valid_df.select("ticker", "date").distinct().count() == valid_df.count()
    assert counts.groupBy().sum().first() == (valid_df.count(), quarantine_df.count())
    with pytest.raises(ValueError, match="absent columns: dividends"):
        ingest.validate_lines(raw_df.drop("dividends"), f"{tmp_path}/again")


def test_interrupted_merge_leaves_table_readable_and_resumes(
    spark, awkward_dir, tmp_path
):
    raw_df = load_lines(spark, awkward_dir)
    table = ingest.price_table(spark, str(tmp_path))
    with stopped_at_commit(2):
        ingest.merge_day_files(raw_df, table, files_per_batch=40)
    merged = ingest.merged_files(table)
    assert len(merged) == 40 and table.read().agg(F.max("last_file_date")).first() == (
        merged[-1],
    )

    expected = run_sql_definition(awkward_dir, "price_table_upsert")
    assert_same_rows(
        ingest.merge_day_files(raw_df, table, files_per_batch=70), expected
    )
    assert_same_rows(ingest.merge_day_files(raw_df, table), expected)


def test_ewma_shuffle_rows_per_task_stay_bounded(spark, small_tasks):
    bars = with_ewma_volatility(
        with_returns(to_bars(markets.generate_daily_prices(spark, 600, 10)))
    )
    with recorded_stages(spark) as stages:
        assert bars.toArrow()["ewma_volatility"].drop_null().length() == 600 * 9
    assert peak_shuffle_rows_per_task(stages) <= small_tasks
