"""Test that streaming jobs match the batch results after a mid-batch failure and restart."""

import os
import random

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql_definition
from tests.files import day_file_rows, write_day_files
from tests.stops import stopped_at_commit
from tickloom.functions.dates import as_date, as_instant, utc_instant
from tickloom.plans.curves.queries import load_curves
from tickloom.plans.prices.queries import load_lines
from tickloom.plans.snapshots.backfill import backfill_snapshots
from tickloom.sources.tables import load_table
from tickloom.streaming.curves import LatestCurves, RateResponses
from tickloom.streaming.feeds import FeedFreshness
from tickloom.streaming.history import DailyBars, VolumeFeatures
from tickloom.streaming.job import read_table_stream
from tickloom.streaming.prices import DailySnapshots, LatestRisk, stream_dated_files


@pytest.fixture
def resumed(spark, awkward_dir, tmp_path):
    """Return a helper that runs a job over three out-of-order micro-batches with one restart."""

    def run_with_restart(job, table, stop, after=False):
        arrow_table = parquet.read_table(f"{awkward_dir}/{table}.parquet")
        input_dir = tmp_path / "in"
        input_dir.mkdir()
        for file_index in range(3):
            parquet.write_table(
                arrow_table[file_index::3], input_dir / f"{file_index}.parquet"
            )
        with stopped_at_commit(stop, after):
            job.catch_up(
                read_table_stream(spark, str(input_dir), table, files_per_batch=1)
            )
        assert job.read().count() > 0
        return job.catch_up(
            read_table_stream(spark, str(input_dir), table, files_per_batch=1)
        )

    return run_with_restart


def test_latest_risk(spark, awkward_dir, tmp_path, resumed):
    result = resumed(
        LatestRisk(spark, f"{tmp_path}/job"), "daily_prices", stop=2, after=True
    )
    assert_same_rows(result, run_sql_definition(awkward_dir, "latest_risk"))


@pytest.mark.parametrize("stop", [5, 6])
def test_volume_features(spark, awkward_dir, tmp_path, small_pieces, resumed, stop):
    result = resumed(VolumeFeatures(spark, f"{tmp_path}/job"), "price_history", stop)
    assert_same_rows(result, run_sql_definition(awkward_dir, "table_volume_features"))


def test_volume_features_skip_stored_history_for_in_order_data(
    spark, awkward_dir, tmp_path
):
    history = load_table(spark, awkward_dir, "price_history")
    job = VolumeFeatures(spark, str(tmp_path))
    is_before_cutoff = utc_instant("date") < as_instant(20031227)
    for batch_df in (
        history.filter(is_before_cutoff),
        history.filter(~is_before_cutoff),
    ):
        batch_df.write.mode("append").parquet(f"{tmp_path}/in")
        result = job.catch_up(
            read_table_stream(spark, f"{tmp_path}/in", "price_history")
        )
        assert (history_files := list(tmp_path.glob("rows/*/*/part-*")))
        for path in history_files:
            # Deliberately corrupt the file so that reading the stored history would fail.
            path.write_bytes(b"not parquet")
    assert_same_rows(result, run_sql_definition(awkward_dir, "table_volume_features"))


@pytest.mark.parametrize("after", [False, True])
def test_daily_bars(spark, awkward_dir, tmp_path, resumed, after):
    result = resumed(
        DailyBars(spark, f"{tmp_path}/job"), "price_history", stop=2, after=after
    )
    assert_same_rows(result, run_sql_definition(awkward_dir, "daily_bars"))


@pytest.mark.parametrize("after", [False, True])
def test_rate_responses(spark, awkward_dir, tmp_path, resumed, after):
    job = RateResponses(spark, f"{tmp_path}/job", load_curves(spark, awkward_dir))
    totals = resumed(job, "rate_requests", stop=4, after=after)
    assert_same_rows(totals, run_sql_definition(awkward_dir, "request_totals"))
    columns = ["request_id", "zero_rate"]
    expected = run_sql_definition(awkward_dir, "curve_interpolate").select(columns)
    assert_same_rows(job.answers().select(columns), expected)


def test_latest_curves(spark, awkward_dir, tmp_path, resumed):
    result = resumed(LatestCurves(spark, f"{tmp_path}/job"), "zero_curves", stop=4)
    assert_same_rows(result, run_sql_definition(awkward_dir, "latest_curves"))


def test_feed_freshness(spark, awkward_dir, tmp_path, resumed):
    job = FeedFreshness(
        spark, f"{tmp_path}/job", load_table(spark, awkward_dir, "range_requests")
    )
    assert_same_rows(
        resumed(job, "file_listing", stop=4),
        run_sql_definition(awkward_dir, "feed_freshness"),
    )


def test_invalidated_curve_falls_back_to_previous_or_is_removed(spark, tmp_path):
    def ingest_knots(knots_sql: str) -> list:
        values_df = spark.sql(
            f"SELECT * FROM VALUES {knots_sql} AS knots(curve_id, day, days, rate)"
        )
        df = values_df.selectExpr(
            "curve_id", "make_date(2015, 1, day) curve_date", "days", "rate"
        )
        df.write.mode("append").parquet(f"{tmp_path}/in")
        stream = read_table_stream(spark, f"{tmp_path}/in", "zero_curves")
        latest_df = LatestCurves(spark, f"{tmp_path}/job").catch_up(stream)
        return [(row.curve_date.day, row.rate_30) for row in latest_df.collect()]

    initial_knots = (
        "('c', 1, 20, 1D), ('c', 1, 40, 3D), ('c', 2, 9, 5D), ('c', 2, 30, 4D)"
    )
    assert ingest_knots(initial_knots) == [(2, 0.04)]
    assert ingest_knots("('c', 2, 9, 6D)") == [(1, 0.02)]
    assert ingest_knots("('c', 1, 20, 0D), ('c', 2, 50, 1D)") == []


def test_late_arriving_file_is_published_with_warning(
    spark, awkward_dir, tmp_path, caplog
):
    files = day_file_rows(awkward_dir)
    job = DailySnapshots(spark, f"{tmp_path}/job")
    for day in map(as_date, (20141203, 20141202)):
        write_day_files(tmp_path / "in", {day: files[day]})
        result = job.catch_up(stream_dated_files(spark, f"{tmp_path}/in"))
    assert result.select("date").distinct().count() == 2
    assert (
        "the file of 2014-12-02 missed the snapshots up to 2014-12-03"
        in caplog.messages
    )


def test_daily_snapshots_do_not_reread_files_or_rewrite_partitions(
    spark, awkward_dir, tmp_path
):
    files = list(day_file_rows(awkward_dir).items())
    job = DailySnapshots(spark, f"{tmp_path}/job")
    write_day_files(tmp_path / "in", dict(files[:-12]))
    job.catch_up(stream_dated_files(spark, f"{tmp_path}/in"))
    published_files = set(tmp_path.glob("job/snapshots/file_date=*/part-*"))

    for path in (tmp_path / "in").iterdir():
        # Deliberately corrupt the file so that reading it again would fail.
        path.write_bytes(b"not gzip")
    write_day_files(tmp_path / "in", dict(files[-12:]))
    with stopped_at_commit(2):
        job.catch_up(stream_dated_files(spark, f"{tmp_path}/in"))
    result = job.catch_up(stream_dated_files(spark, f"{tmp_path}/in"))

    expected = run_sql_definition(awkward_dir, "snapshot_backfill")
    assert_same_rows(result.select(expected.column_names), expected)
    assert all(part_file.exists() for part_file in published_files)


def test_backlog_matches_backfill_regardless_of_arrival_order(
    spark, awkward_dir, tmp_path
):
    files = dict(list(day_file_rows(awkward_dir).items())[-30:])
    raw_df = load_lines(spark, awkward_dir).filter(F.col("file_date") >= min(files))
    expected = backfill_snapshots(raw_df, f"{tmp_path}/backfill").toArrow()
    write_day_files(tmp_path / "in", files)
    for offset, path in enumerate(
        random.Random(0).sample(sorted(tmp_path.glob("in/*")), 30)
    ):
        os.utime(path, (1e9 + offset, 1e9 + offset))

    def catch_up(files_per_batch: int):
        job = DailySnapshots(
            spark, f"{tmp_path}/job{files_per_batch}", days_per_step=18
        )
        return job.catch_up(
            stream_dated_files(spark, f"{tmp_path}/in", files_per_batch)
        )

    with stopped_at_commit(3, after=True):
        catch_up(4)
    for files_per_batch in (4, 15):
        assert_same_rows(catch_up(files_per_batch), expected)


def test_streamed_files_allow_missing_row_ids_and_any_column_order(spark, tmp_path):
    def make_row(day: int, close: float, **overrides) -> dict:
        prices = {"close": close, "open": 1.0, "dividends": 0.0}
        return {
            "ticker": "A",
            "date": day,
            **prices,
            "brand_name": "b",
            "country": "usa",
        } | overrides

    rows_by_date = {
        20150101: [make_row(20150101, 1.0), make_row(20150101, 100.0)],
        20150102: [
            make_row(20150101, 50.0, row_id=1),
            make_row(20150102, 55.0, row_id=2),
        ],
    }
    for day, rows in rows_by_date.items():
        write_day_files(tmp_path / "in", {as_date(day): rows})
        job = DailySnapshots(spark, f"{tmp_path}/job")
        result = job.catch_up(stream_dated_files(spark, f"{tmp_path}/in"))
    closes = result.orderBy("date").select("close", "previous_close").collect()
    assert closes == [(100.0, None), (55.0, 50.0)]
