"""Test physical plan structure, which determines how jobs scale beyond test data sizes."""

import re

import pytest

from tests.files import day_file_rows, write_day_files
from tickloom.operators.skew import MIN_SPLIT_ROWS_SETTING
from tickloom.plans.prices.bars import read_day_files, to_bars
from tickloom.registry import discover_queries
from tickloom.session import default_setting


@pytest.fixture
def plan(spark, data_dir, capsys):
    def explain(name: str, min_split_rows: int = 10**12) -> str:
        with (
            default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
            default_setting(spark, MIN_SPLIT_ROWS_SETTING, str(min_split_rows)),
        ):
            discover_queries()[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}$", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles", "sorts"),
    [
        ("table_volume_features", 1, 1),
        ("daily_risk_history", 1, 1),
        ("high_volatility_spells", 1, 1),
        ("feature_monthly_envelope", 1, 1),
        ("exchange_list_validation", 0, 0),
    ],
)
def test_series_queries_shuffle_at_most_once_without_python_udfs(
    plan, name, shuffles, sorts
):
    plan_text = plan(name)
    assert (
        count_plan_operators(plan_text, "Exchange"),
        count_plan_operators(plan_text, "Sort"),
    ) == (shuffles, sorts)
    assert not re.search("Python|Arrow|SortAggregate", plan_text)


def test_hot_ticker_lags_are_partitioned_by_slice(plan):
    plan_text = plan("table_volume_features", min_split_rows=100)
    shuffle_keys = re.findall(r"hashpartitioning\((.*?)\)", plan_text)
    assert len(shuffle_keys) == 2 and all("_slice" in keys for keys in shuffle_keys)
    assert (
        re.search(r"row_number\(\), 2, Partial", plan_text)
        and "SinglePartition" not in plan_text
    )


def test_hot_ticker_is_deduplicated_before_window(spark, small_pieces, capsys):
    df = spark.range(999).selectExpr(
        "id row_id", "string(id < 9) ticker", "'20150102' date"
    )
    to_bars(df).explain("formatted")
    assert "partial_max_by" in capsys.readouterr().out


def test_snapshot_scans_once_and_deduplicates_before_shuffle(plan):
    plan_text = plan("table_risk_snapshot")
    assert (
        count_plan_operators(plan_text, "Scan parquet ?"),
        count_plan_operators(plan_text, "Exchange"),
    ) == (1, 2)
    assert "partial_max_by" in plan_text and not re.search("Python|Arrow", plan_text)


def test_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("table_risk_snapshot")
    assert (
        "GreaterThanOrEqual(file_date,2014-10-04)" in plan_text
        and "brand_name" not in plan_text
    )
    assert "EqualTo(country,usa)" in plan("table_volume_features")
    assert "open:double" not in plan("volatility_p21")


def test_ticker_filter_is_pushed_down_to_day_file_scan(
    spark, awkward_dir, tmp_path, capsys
):
    template = write_day_files(tmp_path, day_file_rows(awkward_dir))
    read_day_files(spark, template, 20150101, 20150102, tickers=["AAA", "NA"]).explain(
        "formatted"
    )
    assert "In(ticker, [AAA,NA])" in capsys.readouterr().out


def test_each_date_string_is_parsed_once(plan):
    assert plan("table_volume_features").count("RLIKE") == 1


@pytest.mark.parametrize(
    "name",
    [
        "curve_interpolate",
        "zero_rate_as_of",
        "requested_snapshots",
        "watchlist_volatility",
        "available_dates_in_range",
        "industry_top_peers",
    ],
)
def test_range_and_pairwise_queries_avoid_cross_join_and_broadcast(plan, name):
    assert not re.search("Cartesian|Broadcast|SinglePartition", plan(name))


@pytest.mark.parametrize("name", ["volatility_leaders", "industry_top_peers"])
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))
