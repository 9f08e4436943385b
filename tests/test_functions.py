import bisect
import datetime as dt
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward import INVALID_DATES, days
from tickloom.functions import dates, numbers, paths, returns
from tickloom.functions.arrays import count_at_most
from tickloom.operators.tables import create_small_dataframe

ZONES = st.integers(-18 * 60, 18 * 60).map(
    lambda n: dt.timezone(dt.timedelta(minutes=n))
)
TIMESTAMPS = st.datetimes(
    dt.datetime(2, 1, 1), dt.datetime(9998, 1, 1), timezones=ZONES
)


def evaluate(spark, expression, values, data_type="string"):
    df = create_small_dataframe(spark, zip(values), f"x {data_type}").select(expression)
    return df.toArrow()[0].to_pylist()


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(TIMESTAMPS, min_size=30, max_size=30), st.sampled_from(" T"))
def test_dates_round_trip(spark, timestamps, separator):
    timestamps = [ts.replace(microsecond=0) for ts in timestamps]
    strings = [ts.isoformat(separator) for ts in timestamps]
    assert evaluate(spark, dates.day_as_written("x"), strings) == [
        ts.date() for ts in timestamps
    ]
    assert evaluate(spark, dates.utc_instant("x"), strings) == timestamps


def test_date_without_time_or_offset_defaults_to_utc(spark):
    strings = [
        "20150102",
        " 2015-01-02 ",
        "2015-01-02 00:00:00",
        "2015-01-02T00:00:00Z",
    ]
    midnight = dt.datetime(2015, 1, 2, tzinfo=dt.UTC)
    assert evaluate(spark, dates.utc_instant("x"), strings) == [midnight] * 4
    assert [dates.as_instant(text) for text in strings] == [midnight] * 4
    assert evaluate(spark, dates.day_as_written("x"), [20150102], "int") == [
        midnight.date()
    ]
    assert dates.as_date(20150102) == dates.as_date(midnight) == midnight.date()


def test_invalid_dates(spark):
    for parse in (dates.day_as_written, dates.utc_instant):
        assert set(
            evaluate(spark, parse("x"), [*INVALID_DATES, "２０１５０１０２"])
        ) == {None}
    with pytest.raises(ValueError, match="not a readable date"):
        dates.as_date("2014-02-30")


def test_month_start_parses_yyyymm(spark):
    strings = ["192607", " 201512 ", "201513", "201500", "2015", "2015011", None]
    expected = [dt.date(1926, 7, 1), dt.date(2015, 12, 1), *[None] * 5]
    assert evaluate(spark, dates.month_start("x"), strings) == expected


def test_weekday_arithmetic(spark):
    calendar = days("1969-12-20", 30, weekdays_only=False)
    counts = np.array(evaluate(spark, dates.weekdays_before("x"), calendar, "date"))
    assert (counts - counts[0]).tolist() == np.busday_count(
        calendar[0], calendar
    ).tolist()
    next_days = np.busday_offset(calendar, 1, "backward")
    prev_days = np.busday_offset(calendar, -1, "forward")
    assert (
        evaluate(spark, dates.next_weekday("x"), calendar, "date") == next_days.tolist()
    )
    assert (
        evaluate(spark, dates.previous_weekday("x"), calendar, "date")
        == prev_days.tolist()
    )


def test_non_finite_results_become_null(spark):
    values = [2.0, 0.0, -2.0, math.nan, 1e-320, None]
    assert evaluate(spark, numbers.safe_divide(F.lit(1.0), "x"), values, "double") == [
        0.5,
        None,
        -0.5,
        *[None] * 3,
    ]
    log_changes = evaluate(spark, numbers.log_change(F.lit(2.0), "x"), values, "double")
    assert log_changes == [0.0, *[None] * 5]


def test_parse_number(spark):
    strings = ["  -1.25 ", "+.5", "1e2", "1d", "0x1p3", "NaN", "1e999", "", "n/a"]
    assert evaluate(spark, numbers.parse_number("x"), strings) == [
        -1.25,
        0.5,
        100.0,
        *[None] * 6,
    ]


def test_dividend_is_included_in_all_returns_except_intraday(spark):
    prev_close, open_, close, dividend = (
        F.lit(value) for value in (100.0, 101.0, 102.0, 1.0)
    )
    df = spark.range(1).select(
        returns.simple_return(close, dividend, prev_close),
        returns.log_return(close, dividend, prev_close),
        returns.overnight_log_return(open_, dividend, prev_close),
        returns.intraday_log_return(open_, close),
    )
    assert list(df.first()) == pytest.approx([0.03, *np.log([1.03, 1.02, 102 / 101])])


def test_date_token_is_extracted_from_basename(spark):
    names = [
        "a/20150102.csv",
        "20120630/notes.csv",
        "x/old_2015010212.csv",
        "1234567.csv",
    ]
    assert evaluate(spark, paths.date_token("x"), names) == [
        "20150102",
        None,
        "20150102",
        None,
    ]


def test_kwargs_add_and_override_template_tokens(spark):
    path_expr = paths.fill_template(
        "x", F.expr("DATE '0987-03-04'"), feed=F.lit("f"), DD=F.lit("last")
    )
    template = "{feed}/{YYYY}/{MM}/{DD}/{YYYYMMDD}.{unknown}"
    assert evaluate(spark, path_expr, [template]) == [
        "f/0987/03/last/09870304.{unknown}"
    ]


def test_file_format_is_inferred_from_extension(spark):
    names = [
        "a.CSV",
        "a.csv.gz",
        "a.Parquet",
        "a.feather",
        "a.gz",
        "a.csv.bak",
        "acsv",
        "a",
    ]
    assert evaluate(spark, paths.file_format("x"), names) == [
        *paths.FORMATS,
        *[None] * 4,
    ]


@pytest.mark.parametrize("size", [0, 1, 7, 8])
def test_count_at_most_matches_bisect(spark, size):
    values = [1, 3, 3, 3, 4, 8, 9, 9][:size]
    targets = list(range(11))
    counts = count_at_most(F.lit(values).cast("array<int>"), F.col("x"), size)
    assert evaluate(spark, counts, targets, "int") == [
        bisect.bisect(values, x) for x in targets
    ]
