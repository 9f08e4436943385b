import datetime as dt

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest

from tests.awkward import days
from tests.compare import assert_same_rows, run_sql_definition
from tests.files import day_file_rows, read_gzip_lines, write_day_files, write_file
from tests.stops import stopped_at_commit
from tickloom.operators.tables import create_small_dataframe
from tickloom.plans.prices.queries import load_lines
from tickloom.plans.snapshots.backfill import (
    SNAPSHOT_SCHEMA,
    SnapshotArchive,
    backfill_snapshots,
)
from tickloom.plans.snapshots.daily import run_daily_snapshot
from tickloom.plans.snapshots.runs import compute_run_snapshots, write_runs
from tickloom.session import default_setting
from tickloom.sources.dated import DateOutOfBoundsWarning
from tickloom.sources.delimited import to_struct_type
from tickloom.sources.tables import SCHEMAS

WEEKDAYS = days("2014-10-04", 91)


def line(day: dt.date, ticker: str, close: float, **overrides) -> dict:
    prices = {"open": close * 0.99, "close": close, "dividends": 0.0}
    return {
        "date": day,
        "ticker": ticker,
        **prices,
        "brand_name": "b",
        "country": "usa",
    } | overrides


def test_daily_snapshot_matches_sql_definition_with_schema_drift(
    spark, awkward_dir, tmp_path
):
    files = day_file_rows(awkward_dir)
    for day in list(files)[::3]:
        files[day] = [
            dict(reversed(row.items())) | {"lot size": 100} for row in files[day]
        ]
    template = write_day_files(tmp_path / "in", files)
    # Deliberately corrupt: files dated before the lookback window must never be opened.
    (tmp_path / "in/20141003.prices.csv.gz").write_bytes(b"not gzip")
    snapshot = run_daily_snapshot(spark, template, 20150102, None, f"{tmp_path}/out")
    assert_same_rows(snapshot, run_sql_definition(awkward_dir, "table_risk_snapshot"))


def test_daily_snapshot_matches_pandas_per_ticker(spark, tmp_path):
    closes = pd.Series(
        np.random.default_rng(0).lognormal(4, 0.02, len(WEEKDAYS)), WEEKDAYS
    )
    files = {
        day: [line(day, "A", 1.0), line(day, "B", 7.0), line(day, "C", 9.0)]
        for day in WEEKDAYS
    }
    for day, close in closes.items():
        files[day].append(line(day, "A", close))
    files[WEEKDAYS[-2]] = [
        row | {"row_id": n} for n, row in enumerate(files[WEEKDAYS[-2]])
    ]
    template = write_day_files(tmp_path / "in", files)
    row_a, row_b = sorted(
        run_daily_snapshot(
            spark, template, "2015-01-02", ["A", "B"], str(tmp_path)
        ).collect()
    )

    log_returns = np.log(closes).diff()
    assert (row_a.previous_close, row_a.log_return) == pytest.approx(
        (closes.iloc[-2], log_returns.iloc[-1])
    )
    assert row_a.volatility_p21 == pytest.approx(log_returns.tail(21).std())
    assert row_a.volatility_p60 == pytest.approx(log_returns.tail(60).std())
    assert (row_b.previous_close, row_b.volatility_p21, row_b.volatility_p60) == (
        7.0,
        0.0,
        0.0,
    )


def test_deduplication_keeps_last_row_across_splits_and_uneven_part_files(
    spark, tmp_path
):
    prev_day, day = WEEKDAYS[-2:]
    write_file(tmp_path / "20150101.csv/part-0.csv", [line(prev_day, "A", 1.0)] * 30)
    write_file(tmp_path / "20150101.csv/part-1.csv", [line(prev_day, "A", 2.0)])
    write_file(
        tmp_path / "20150102.csv", [line(day, "A", float(n)) for n in range(1, 223)]
    )
    with default_setting(spark, "spark.sql.files.maxPartitionBytes", "4k"):
        template = f"{tmp_path}/{{YYYYMMDD}}.csv"
        snapshot = run_daily_snapshot(spark, template, day, None, f"{tmp_path}/out")
    assert snapshot.select("previous_close", "close").collect() == [(2.0, 222.0)]


def test_correction_with_row_id_overrides_older_row_without_id(spark, tmp_path):
    prev_day, day = WEEKDAYS[-2:]
    files = {
        prev_day: [line(prev_day, "A", 100.0)],
        day: [line(prev_day, "A", 50.0, row_id=1), line(day, "A", 55.0, row_id=2)],
    }
    template = write_day_files(tmp_path / "in", files)
    snapshot = run_daily_snapshot(spark, template, day, None, str(tmp_path))
    assert snapshot.first().previous_close == 50


def test_snapshot_matches_schema_and_optionally_keeps_extra_columns(spark, tmp_path):
    day = WEEKDAYS[-1]
    extra_columns = {"high": 3.5, "adj. close": "n/a"}
    template = write_day_files(
        tmp_path / "in", {day: [line(day, "A", 2.0, **extra_columns)]}
    )
    base_df = run_daily_snapshot(spark, template, day, None, f"{tmp_path}/plain")
    assert base_df.schema == to_struct_type(SNAPSHOT_SCHEMA)
    full_df = run_daily_snapshot(
        spark, template, day, None, str(tmp_path), keep_other_columns=True
    )
    assert full_df.first().asDict() == base_df.first().asDict() | {
        "high": "3.5",
        "adj. close": "n/a",
    }


def test_volatility_p60_is_null_with_five_missing_weekdays(spark, tmp_path):
    missing_days = {"four": WEEKDAYS[10:14], "five": WEEKDAYS[20:25]}
    files = {
        day: [
            line(day, ticker, 5.0)
            for ticker, gap in missing_days.items()
            if day not in gap
        ]
        for day in WEEKDAYS
    }
    template = write_day_files(tmp_path / "in", files)
    snapshot = run_daily_snapshot(spark, template, 20150102, None, str(tmp_path))
    volatilities = dict(snapshot.select("ticker", "volatility_p60").collect())
    assert volatilities == {"four": 0.0, "five": None}


def test_rerun_overwrites_only_its_date_partition(spark, tmp_path):
    files = {day: [line(day, "A", 1.0), line(day, "B", 2.0)] for day in WEEKDAYS[-3:]}
    template = write_day_files(tmp_path / "in", files)
    for day, tickers in ((20150101, None), (20150102, None), (20150102, ["B"])):
        run_daily_snapshot(spark, template, day, tickers, f"{tmp_path}/out")
    with pytest.warns(DateOutOfBoundsWarning):
        sunday_df = run_daily_snapshot(
            spark, template, 20150104, None, f"{tmp_path}/out"
        )
    assert len(read_gzip_lines(tmp_path / "out/file_date=20150101")) == 3
    assert len(read_gzip_lines(tmp_path / "out/file_date=20150102")) == 2
    assert read_gzip_lines(tmp_path / "out/file_date=20150104") == [
        ",".join(sunday_df.columns)
    ]


@pytest.mark.parametrize("absent", ["country", "close"])
def test_daily_snapshot_raises_on_missing_columns_or_files(spark, tmp_path, absent):
    row = line(WEEKDAYS[-1], "A", 1.0)
    del row[absent]
    template = write_day_files(tmp_path / "in", {WEEKDAYS[-1]: [row]})
    with pytest.raises(ValueError, match=f"absent columns: {absent}"):
        run_daily_snapshot(spark, template, 20150102, None, f"{tmp_path}/out")
    with pytest.raises(FileNotFoundError, match="no file to read"):
        run_daily_snapshot(spark, template, 20140102, None, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_interrupted_backfill_recomputes_only_uncommitted_days(
    spark, awkward_dir, tmp_path
):
    start = dt.date(2014, 12, 29)
    end = dt.date(2015, 1, 2)

    def run_backfill():
        raw_df = load_lines(spark, awkward_dir)
        return backfill_snapshots(raw_df, str(tmp_path), start, end, days_per_batch=3)

    with stopped_at_commit(2):
        run_backfill()
    assert SnapshotArchive(spark, str(tmp_path)).finished_days() == WEEKDAYS[-5:-2]
    initial_files = set(tmp_path.glob("file_date=*/part-*"))
    expected = run_sql_definition(awkward_dir, "snapshot_backfill")
    expected = expected.filter((pc.field("date") >= start) & (pc.field("date") <= end))
    assert_same_rows(run_backfill().select(expected.column_names), expected)
    retained_days = {path.parent.name[-4:] for path in initial_files if path.exists()}
    assert retained_days == {"1229", "1230", "1231"}


def test_invalid_runs_are_logged_and_produce_no_rows(spark, awkward_dir, caplog):
    runs = [
        (1, "soon", ["NA"], None),
        (2, "20150102", [None], None),
        (3, "20990101", ["NA"], None),
        (4, "20141203", ["NA"], None),
    ]
    runs = create_small_dataframe(spark, runs, SCHEMAS["snapshot_runs"])
    assert [
        row.run_id
        for row in compute_run_snapshots(runs, load_lines(spark, awkward_dir)).collect()
    ] == [4]
    assert caplog.messages == [
        "dated after the last file: run 3 (1 in all)",
        "no tickers: run 2 (1 in all)",
        "unreadable date: run 1 (1 in all)",
    ]


def test_empty_run_overwrites_partition_with_header_only_file(
    spark, awkward_dir, tmp_path
):
    def write_and_collect(runs):
        runs = create_small_dataframe(spark, runs, SCHEMAS["snapshot_runs"])
        return sorted(
            write_runs(
                runs, load_lines(spark, awkward_dir), f"{tmp_path}/root"
            ).collect()
        )

    first_report = write_and_collect(
        [
            (1, "20141203", ["NA"], "a"),
            (2, "20141204", ["NA"], "a"),
            (3, "20141204", ["NA"], ".."),
        ]
    )
    assert [(row.run_id, row.tickers) for row in first_report] == [
        (3, "NA"),
        (1, "NA"),
        (2, "NA"),
    ]
    assert write_and_collect([(4, "2014-12-03", None, "a")]) == [
        ("a", dt.date(2014, 12, 3), 4, 0, "")
    ]
    header = ",".join(to_struct_type(SNAPSHOT_SCHEMA).names)
    assert read_gzip_lines(tmp_path / "root/a/file_date=20141203") == [header]
    assert len(read_gzip_lines(tmp_path / "root/a/file_date=20141204")) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["root"]


def test_only_invalid_directory_names_are_escaped(spark, awkward_dir, tmp_path, caplog):
    valid_names = ["résultats", "a+b", "it's ${x} [1]/100%", "_drafts"]
    escaped_names = {"../up": "~..%2Fup", "c:d": "~c%3Ad", "": "~", "~": "~%7E"}
    runs = [
        (n, "20141203", ["NA"], name)
        for n, name in enumerate([*valid_names, *escaped_names])
    ]
    runs = create_small_dataframe(spark, runs, SCHEMAS["snapshot_runs"])
    report = write_runs(runs, load_lines(spark, awkward_dir), str(tmp_path)).collect()
    assert [row.tickers for row in report] == ["NA"] * 8
    output_dirs = {
        str(path.parent.relative_to(tmp_path)) for path in tmp_path.rglob("file_date=*")
    }
    assert output_dirs == {*valid_names, *escaped_names.values()}
    assert "directory written under an escaped name: ~ (4 in all)" in caplog.messages
