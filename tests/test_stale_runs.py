import pytest

from tests.awkward import days
from tickloom.operators.tables import create_small_dataframe
from tickloom.plans.prices.ingest import find_stale_runs

CLOSES = [1.0, 2.0, 2.0, 3.0, 2.0, 2.0, 2.0, None, None, 4.0, 4.0]


@pytest.fixture
def bars(spark):
    dates = days("2015-01-01", len(CLOSES), weekdays_only=False)
    rows = [("A", day, close, 1) for day, close in zip(dates, CLOSES, strict=True)]
    return create_small_dataframe(
        spark, rows, "ticker string, date date, close double, volume bigint"
    )


@pytest.mark.parametrize("min_bars", [1, 2, 3])
def test_single_different_close_splits_stale_runs(bars, min_bars):
    run_lengths = {1: 1, 2: 2, 4: 1, 5: 3, 8: 1, 9: 1, 10: 2}
    actual = {
        run.start_date.day: run.bars
        for run in find_stale_runs(bars, min_bars).collect()
    }
    assert actual == {
        day: length for day, length in run_lengths.items() if length >= min_bars
    }


def test_single_bar_runs_are_filtered_before_aggregation(bars, capsys):
    find_stale_runs(bars).explain()
    assert "Filter" in capsys.readouterr().out.rpartition("HashAggregate")[2]
