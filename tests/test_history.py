import pytest
from pyarrow import parquet

from tests import markets
from tests.compare import assert_same_rows, run_sql_definition
from tests.files import write_file
from tests.stages import recorded_stages, peak_shuffle_rows_per_task
from tickloom.plans.history.exports import QUARANTINE_FOLDER, write_daily_partitions
from tickloom.plans.history.features import (
    HISTORY_FILE_COLUMNS,
    read_history,
    run_volume_features,
)
from tickloom.plans.history.queries import feature_return_correlation, load_history
from tickloom.plans.history.steps import sort_by_key_time
from tickloom.session import default_setting
from tickloom.sources.delimited import read_written_csv


def write_history_file(directory, rows):
    """Write oldest-first (date, ticker, volume) rows to a newest-first CSV without row IDs."""
    records = [
        {
            "Open": 0,
            "Date": date,
            "Ticker": ticker,
            "Country": "usa",
            "Close": 1,
            "Volume": volume,
        }
        for date, ticker, volume in reversed(rows)
    ]
    return write_file(directory / "prices.csv", records)


def test_features_from_csv_match_sql_definition(spark, awkward_dir, tmp_path):
    history = parquet.read_table(f"{awkward_dir}/price_history.parquet")
    rows = history.rename_columns(["row_id", *HISTORY_FILE_COLUMNS]).to_pylist()
    features = run_volume_features(spark, write_file(tmp_path / "prices.csv", rows))
    assert_same_rows(features, run_sql_definition(awkward_dir, "table_volume_features"))


@pytest.mark.parametrize(
    ("volumes", "changes"),
    [([100, 0, 50], [None, -1.0, None]), ([100, None, 150], [None, None, None])],
)
def test_volume_changes_follow_file_order_without_filling_nulls(
    spark, tmp_path, volumes, changes
):
    path = write_history_file(
        tmp_path, [("2001-01-01", "A", volume) for volume in volumes]
    )
    oldest_first = sorted(run_volume_features(spark, path).collect(), reverse=True)
    assert [row.volume_change for row in oldest_first] == changes


def test_date_filter_is_applied_in_utc_after_computing_lags(spark, tmp_path):
    dates = ["2000-01-01 00:00:00+09:00", "2005-12-31", "2005-12-31 00:00:00-05:00"]
    rows = [
        (date, ticker, volume)
        for volume, date in enumerate(dates, 1)
        for ticker in "AB"
    ]
    features = run_volume_features(
        spark, write_history_file(tmp_path, rows), tickers=["A"]
    )
    assert features.select("ticker", "volume", "lagged_volume").collect() == [
        ("A", 2, 1)
    ]


def test_daily_partitions_and_quarantine_match_input_after_rerun(
    spark, awkward_dir, tmp_path
):
    history = load_history(spark, awkward_dir)
    write_daily_partitions(
        history.filter("date LIKE '2003-12-2_'").fillna(0), str(tmp_path)
    )
    report = write_daily_partitions(history, str(tmp_path)).collect()
    paths = [
        f"{tmp_path}/{name}"
        for name in (QUARANTINE_FOLDER, *[row.path for row in report])
    ]
    assert_same_rows(read_written_csv(spark, paths, history.schema), history)


def test_row_ids_are_ordered_by_part_file_name_not_size(spark, tmp_path):
    base_record = {"Date": "2001-01-01", "Ticker": "A", "Country": "usa", "Close": 1}
    for part, volumes in enumerate([range(3), range(3, 500), range(500, 540)]):
        records = [base_record | {"Volume": volume} for volume in volumes]
        write_file(tmp_path / f"prices.csv/part-{part}.csv", records)
    with default_setting(spark, "spark.sql.files.maxPartitionBytes", "4k"):
        history = read_history(spark, f"{tmp_path}/prices.csv").select(
            "row_id", "volume"
        )
    assert sorted(history.collect()) == [(n, n) for n in range(540)]


def test_keep_other_columns_preserves_input_columns(spark, tmp_path, small_pieces):
    path = write_history_file(
        tmp_path, [(f"2001-01-{day}", "A", day) for day in range(10, 30)]
    )
    default_df = run_volume_features(spark, path)
    full_df = run_volume_features(spark, path, keep_other_columns=True)
    assert full_df.columns == [*default_df.columns, "date", "country", "close", "Open"]
    assert_same_rows(full_df.select(default_df.columns), default_df)
    assert all(
        row[-4:] == (f"2001-01-{row.volume}", "usa", 1.0, "0")
        for row in full_df.collect()
    )


def test_history_is_sorted_with_nulls_last(spark, awkward_dir):
    rows = sort_by_key_time(spark, awkward_dir).toArrow().to_pylist()
    keys = [
        [(row[name] is None, row[name]) for name in ("ticker", "ts", "row_id")]
        for row in rows
    ]
    assert keys == sorted(keys) and rows[-1]["ticker"] is None


def test_correlations_avoid_shuffling_pairs_and_bound_task_size(
    spark, tmp_path, small_tasks
):
    history = markets.history(spark, 100, 24)
    parquet.write_table(history.toArrow(), tmp_path / "price_history.parquet")
    with recorded_stages(spark) as stages:
        actual = feature_return_correlation(spark, str(tmp_path)).toArrow()
    assert max(stage.rows_shuffled for stage in stages) == 100 * 24
    assert peak_shuffle_rows_per_task(stages) <= small_tasks
    assert_same_rows(
        actual, run_sql_definition(str(tmp_path), "feature_return_correlation")
    )
