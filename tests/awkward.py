"""Small input tables that cover nearly every supported edge case.

All data is synthetic, and the malformed dates, numbers and names are intentional.
"""

import datetime as dt
import math
from random import Random

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.sources.delimited import to_struct_type
from tickloom.sources.tables import SCHEMAS, table_path

INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5]
INVALID_DATES = [
    None,
    "",
    "n/a",
    "2014-02-30",
    "20141301",
    "0000-01-01",
    "2014-1-5",
    "2014-11-03\n",
]
INVALID_DATES += [
    "2014-11-03 24:00:00",
    "2014-11-03T10:00",
    "2014-11-03 10:00:00+9",
    "2014",
]
DATE_FORMATS = [
    "%Y%m%d",
    "%Y-%m-%d",
    " %Y-%m-%d ",
    "%Y-%m-%d 00:00:00-05:00",
    "%Y-%m-%dT23:59:59Z",
]
DATE_FORMATS += [
    "%Y-%m-%d 00:00:00+09:00",
    "%Y-%m-%d 12:30:00",
    "%Y-%m-%dT22:00:00-03:30",
]
TICKERS = ["AAA", "aaa", "AAA ", "NA", "", 'Q"\\,X', "ÉTÉ", "FLAT", "PAUSED", "LONE"]


def days(start_date: str, num_days: int, weekdays_only: bool = True) -> list[dt.date]:
    dates = (
        dt.date.fromisoformat(start_date) + dt.timedelta(n) for n in range(num_days)
    )
    return [day for day in dates if day.weekday() < 5 or not weekdays_only]


def write_edge_case_tables(output_dir: str) -> None:
    builders = (
        daily_prices,
        price_history,
        snapshot_runs,
        zero_curves,
        rate_requests,
        factor_files,
        exchange_lists,
        file_listing,
        range_requests,
    )
    for builder in builders:
        rng = Random(builder.__name__)
        rows = builder(rng)
        rng.shuffle(rows)
        schema = to_arrow_schema(to_struct_type(SCHEMAS[builder.__name__]))
        parquet.write_table(
            pa.Table.from_pylist(rows, schema), table_path(output_dir, builder.__name__)
        )


def maybe_replace(rng: Random, value, replacements: list, probability: float):
    return rng.choice(replacements) if rng.random() < probability else value


def format_date_randomly(
    rng: Random, day: dt.date, invalid_probability: float = 0.01
) -> str | None:
    return maybe_replace(
        rng, day.strftime(rng.choice(DATE_FORMATS)), INVALID_DATES, invalid_probability
    )


def assign_random_ids(rng: Random, id_column: str, rows: list[dict]) -> list[dict]:
    """Assign each row a unique random id, which may be negative."""
    ids = rng.sample(range(-50, 3 * len(rows)), len(rows))
    return [{id_column: row_id} | row for row_id, row in zip(ids, rows, strict=True)]


def daily_prices(rng: Random) -> list[dict]:
    calendar = days("2014-06-16", 215)
    market_returns = {day: rng.gauss(0, 0.02) for day in calendar}
    rows = []
    for ticker_index, ticker in enumerate([*TICKERS, None]):
        close = 50.0
        for day in calendar[-1:] if ticker == "LONE" else calendar:
            if ticker == "PAUSED" and 30 < (day - calendar[0]).days < 125:
                continue
            price_varies = ticker != "FLAT"
            open_ = close * (1 + price_varies * rng.gauss(0, 0.005))
            close *= 1 + price_varies * (
                market_returns[day] + rng.gauss(0, 0.002 * (1 + ticker_index))
            )
            delays = [maybe_replace(rng, 0, [1, 7, 95, -1, -4, -91], 0.02)]
            delays += [rng.choice([0, 1, 3, 30, 90, 91, -7])] * (rng.random() < 0.03)
            delays += [0] * (600 if (ticker, str(day)) == ("AAA", "2014-12-01") else 0)
            price_date = day + dt.timedelta(day.weekday() == 4 and rng.random() < 0.02)
            rows += [
                {
                    "file_date": day + dt.timedelta(delay),
                    "date": format_date_randomly(rng, price_date, 0.003),
                    "ticker": ticker,
                    "open": maybe_replace(rng, open_, INVALID_NUMBERS, 0.003),
                    "close": maybe_replace(
                        rng,
                        close + price_varies * copy_index / 1e3,
                        INVALID_NUMBERS,
                        0.003,
                    ),
                    "volume": maybe_replace(
                        rng, rng.randrange(10**6), [None, 0, -5, 2**33], 0.1
                    ),
                    "dividends": maybe_replace(
                        rng, 0.0, [0.25] * 20 + INVALID_NUMBERS, 0.02 * price_varies
                    ),
                    "stock_splits": maybe_replace(
                        rng, 0.0, [2.0, 0.25, *INVALID_NUMBERS], 0.03
                    ),
                    "brand_name": rng.choice(
                        [' The "Best", Inc. ', "商事", "two\nlines", None]
                    ),
                    "industry_tag": maybe_replace(
                        rng, "media, print", [None, " cafés", ""], 0.1
                    ),
                    "country": rng.choice(["usa", None]),
                }
                for copy_index, delay in enumerate(delays)
            ]
    return assign_random_ids(rng, "row_id", rows)


def price_history(rng: Random) -> list[dict]:
    start_dates = ("1999-12-20", "2003-12-20", "2005-12-15")
    calendar = [
        day
        for start_date in start_dates
        for day in days(start_date, 22, weekdays_only=False)
    ]
    rows = [
        {
            "date": format_date_randomly(rng, rng.choice(calendar)),
            "ticker": ticker,
            "country": maybe_replace(rng, "usa", ["USA", "usa ", "japan", None], 0.1),
            "close": maybe_replace(
                rng,
                9.0 + rng.randrange(num_price_levels) / 4,
                INVALID_NUMBERS[:3],
                0.03,
            ),
            "volume": maybe_replace(
                rng, rng.randrange(8) * 100, [None, -100, 2**33], 0.03
            ),
        }
        for ticker in [*TICKERS, None]
        for num_price_levels in [1 if ticker == "FLAT" else 12]
        for _ in range({"AAA": 900, "LONE": 1, "PAUSED": 4}.get(ticker, 90))
    ]
    rows += [
        rows[0] | {"close": invalid_close, "date": "2003-12-25"}
        for invalid_close in INVALID_NUMBERS
    ]
    rows += [
        rows[0] | {"date": "2003-12-24", "country": "usa", "close": 9.0, "volume": 100}
    ] * 700
    return assign_random_ids(rng, "row_id", rows)


def snapshot_runs(rng: Random) -> list[dict]:
    calendar = [*days("2014-12-30", 7, weekdays_only=False), dt.date(2016, 1, 4)]
    output_dirs = [
        "desk",
        "Desk",
        "desk/east",
        "a b",
        "../up",
        "/abs",
        "",
        "été*",
        "x=1",
        None,
    ]
    rows = [
        {
            "file_date": format_date_randomly(rng, rng.choice(calendar), 0.1),
            "tickers": maybe_replace(
                rng, rng.choices([*TICKERS, None, "NOPE"], k=8), [None, [], [None]], 0.2
            ),
            "output_directory": rng.choice(output_dirs),
        }
        for _ in range(70)
    ]
    return assign_random_ids(rng, "run_id", rows)


def zero_curves(rng: Random) -> list[dict]:
    rows = []
    for curve_id in ("usa.base", "USA.BASE", "eur"):
        for day in rng.sample(days("2014-10-08", 80), 50):
            maturities = [-5, 0, 7, 30, 31, 91, 200, 365, 730, 1500, 3650]
            for maturity in rng.sample(maturities, rng.choice([1, 2, 3, 6, 6, 7, 9])):
                rate = round(
                    math.log1p(abs(maturity) / 300) - 0.2 + rng.gauss(0, 0.05), 3
                )
                knot = {
                    "curve_id": curve_id,
                    "curve_date": day,
                    "days": maturity,
                    "rate": rate,
                }
                extra_knots = [
                    knot,
                    knot | {"days": None},
                    knot | {"rate": rng.choice(INVALID_NUMBERS)},
                ]
                rows += [
                    knot,
                    *maybe_replace(rng, [], [[extra] for extra in extra_knots], 0.15),
                ]
    return rows + rows[:1] * 400


def rate_requests(rng: Random) -> list[dict]:
    calendar = days("2014-10-01", 100, weekdays_only=False)
    rows = [
        {
            "book_id": maybe_replace(rng, 1, [None, *range(2, 60)], 0.6),
            "curve_id": rng.choice(
                ["usa.base"] * 5 + ["USA.BASE", "eur", "nope", None]
            ),
            "curve_date": maybe_replace(rng, calendar[14], [None, *calendar], 0.7),
            "maturity": rng.choice(
                [None, -9, 0, 1, 7, 30, 31, 200, 3650, 9000, 45, 800]
            ),
            "amount": maybe_replace(rng, rng.uniform(-1e5, 1e6), INVALID_NUMBERS, 0.1),
        }
        for _ in range(900)
    ]
    rows = assign_random_ids(rng, "request_id", rows)
    return rows + rng.choices(rows, k=100) + rows[:1] * 300


def factor_files(rng: Random) -> list[dict]:
    def generate_body(num_months: int) -> str:
        factors = rng.sample(
            ["Mkt-RF", " SMB ", "HML", "RF", "Other"], rng.choice([4, 5, 5])
        )
        labels = [
            f"{n // 12}{n % 12 + 1:02d}"
            for n in range(2015 * 12 - num_months, 2015 * 12)
        ]
        labels += [
            labels[-1],
            "201413",
            "",
            "title",
            " 2013",
            "2014",
            "2014",
            "1900",
            "footer",
        ]
        edge_case_values = [
            "",
            " ",
            "n/a",
            "inf",
            "NaN",
            "1d",
            "1e999",
            "-100.00",
            "-0.00",
            "+.5",
        ]
        lines = [
            ",".join(
                [label]
                + [
                    maybe_replace(
                        rng,
                        f"{Random(label + factor).gauss(0, 3):8.2f}",
                        edge_case_values,
                        0.01,
                    )
                    for factor in maybe_replace(rng, factors, [factors[:2]], 0.01)
                ]
            )
            for label in labels
        ]
        lines = ["201401,1,2,3,4", "note, two", "", ",".join(["", *factors]), *lines]
        return rng.choice(["\n", "\r\n"]).join(lines)

    bodies = [
        None,
        "",
        "one line",
        "a\nb\nc\n,Mkt-RF",
        *map(generate_body, [1195, 80, 80, 70, 20, 5, 90]),
    ]
    rows = [
        {
            "market": rng.choice(["usa", "usa", "usa", "USA"]),
            "released": dt.date(rng.choice([2015, 2016]), 3, 1),
            "body": body,
        }
        for body in bodies
    ]
    return assign_random_ids(rng, "file_id", rows)


def exchange_lists(rng: Random) -> list[dict]:
    def sample_entries(values: list) -> list | None:
        return maybe_replace(
            rng, rng.choices(values, k=rng.choice([1, 9, 9])), [None, []], 0.1
        )

    rows = [
        {
            "publisher": rng.choice(["p", "p", "P"]),
            "published": rng.choice(days("2014-01-01", 30)),
            "exchange_group": sample_entries(
                ["ASX", "asx", "ASX ", "", "null", "Zürich", None]
            ),
            "exchange_codes": sample_entries([3, 1, 2, -1, 2**40, None]),
        }
        for _ in range(60)
    ]
    return assign_random_ids(rng, "list_id", rows)


TEMPLATES = {
    "f1/{YYYYMMDD}.csv": "f1/%Y%m%d.csv",
    "f2/{YYYYMMDD}.csv": "f2/%Y%m%d.csv",
    "f_20120630/{YYYY}/{MM}/{DD}/v2_{YYYYMMDD}": "f_20120630/%Y/%m/%d/v2_%Y%m%d",
    "g/{YYYY}/{YYYYMMDD}.csv": "g/2014/%Y%m%d.csv",
    "g/2014/{YYYY}{MM}{DD}.csv": "g/2014/old_%Y%m%d.csv",
    "{YYYYMMDD}120000 (é).+": "%Y%m%d120000 (é).+",
    "f1/20141222.csv": "f1/20141222.csv",
    "unused/{YYYYMMDD}": "f1/2014%d99.csv",
    "f1/notes.csv": "f1/notes.csv",
}


def file_listing(rng: Random) -> list[dict]:
    def sample_arrival_time(day: dt.date) -> dt.datetime | None:
        midnight = dt.datetime.combine(day, dt.time(), dt.UTC)
        timestamp = midnight + dt.timedelta(
            seconds=rng.choice([0, 86_399, 86_400, 300_000])
        )
        return maybe_replace(rng, timestamp, [None], 0.2)

    calendar = days("2014-12-10", 40, weekdays_only=False)
    return [
        {
            "path": day.strftime(path_format),
            "size_bytes": rng.choice([0, None, 10, 10]),
            "modified_at": sample_arrival_time(day),
        }
        for path_format in TEMPLATES.values()
        for day in rng.choices(calendar, k=35)
    ]


def range_requests(rng: Random) -> list[dict]:
    calendar = [*days("2014-12-05", 50), *days("2000-01-01", 4, weekdays_only=False)]
    rows = [
        {
            "path_template": rng.choice([*TEMPLATES, None]),
            "start_date": format_date_randomly(rng, rng.choice(calendar), 0.05),
            "end_date": format_date_randomly(rng, rng.choice(calendar), 0.05),
            "on_out_of_bounds": rng.choice(["warn", "raise", "ignore", "RAISE", None]),
        }
        for _ in range(200)
    ]
    return assign_random_ids(rng, "range_id", rows)
