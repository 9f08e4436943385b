import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql_definition
from tests.files import write_file
from tickloom.operators.tables import create_small_dataframe
from tickloom.plans.curves.books import solve_flat_yields
from tickloom.plans.curves.interpolation import run_interpolation
from tickloom.plans.curves.knots import read_curve_files, validate_curves
from tickloom.plans.curves.queries import book_flat_yields
from tickloom.sources.tables import load_table

# The first three and last two knots of a USD curve, as (maturity in days, rate in percent).
KNOTS = [
    (7, 0.136752),
    (16, 0.149258),
    (44, 0.217175),
    (3544, 2.327751),
    (3635, 2.347729),
]
# Hand-calculated zero rates for maturities before, at, between and beyond those knots.
KNOWN_RATES = {
    0: 0.001270251111111,
    7: 0.00136752,
    16: 0.00149258,
    30: 0.001832165,
    3635: 0.02347729,
    4000: 0.024278605384615,
}


def test_interpolation_returns_known_rates_and_nulls_for_invalid_curves(
    spark, tmp_path, caplog
):
    curves = {
        "usa base": KNOTS[::-1] + KNOTS[:1],
        "conflict": [*KNOTS, (7, 9.9)],
        "single": KNOTS[:1],
    }
    for curve_id, knots in curves.items():
        rows = [{"days": days, "rate": rate} for days, rate in knots]
        write_file(tmp_path / curve_id / "20150105.zero_rate.csv", rows)
    lookups = [("usa base", maturity) for maturity in (*KNOWN_RATES, None)]
    lookups += [("conflict", 30), ("single", 30), ("unknown", 30)]
    requests = create_small_dataframe(
        spark,
        [
            (request_id, dt.date(2015, 1, 5), *lookup)
            for request_id, lookup in enumerate(lookups)
        ],
        "request_id bigint, curve_date date, curve_id string, maturity int",
    )
    results = sorted(
        run_interpolation(read_curve_files(spark, str(tmp_path)), requests).collect()
    )
    expected = [*KNOWN_RATES.values(), None, None, None, None]
    assert [row.zero_rate for row in results] == pytest.approx(expected, abs=1e-12)
    assert "same days twice: conflict of 2015-01-05 (1 in all)" in caplog.text


def test_validation_accounts_for_every_input_row(
    spark, awkward_dir, small_pieces, tmp_path
):
    report = validate_curves(
        load_table(spark, awkward_dir, "zero_curves"), str(tmp_path)
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/knots"),
        run_sql_definition(awkward_dir, "usable_knots"),
    )
    quarantined_counts = (
        spark.read.parquet(f"{tmp_path}/quarantine").groupBy("reason").sum("copies")
    )
    rejected_counts = (
        report.where("status != 'ok'")
        .groupBy("status")
        .agg(F.expr("sum(lines - bad_lines)"))
    )
    bad_line_count = report.agg(F.sum("bad_lines")).first()[0]
    assert dict(quarantined_counts.collect()) == dict(rejected_counts.collect()) | {
        "bad_line": bad_line_count
    }


def test_flat_yields_match_bisection(spark, any_dir):
    cash_flows = (
        run_sql_definition(any_dir, "priced_flows")
        .to_pandas()
        .dropna(subset=["book_id", "value"])
    )
    books = dict(
        list(cash_flows.query("amount > 0 and maturity > 0").groupby("book_id"))
    )
    yields = book_flat_yields(spark, any_dir).collect()
    assert sorted(row.book_id for row in yields) == sorted(books)
    for row in yields:
        book = books[row.book_id]
        amounts, maturities, present_values = (
            book[["amount", "maturity", "value"]].to_numpy().T
        )
        low, high = -10.0, 10.0
        while high - low > 1e-13:
            mid = (low + high) / 2
            too_low = amounts @ np.exp(-mid * maturities / 365) > present_values.sum()
            low, high = (mid, high) if too_low else (low, mid)
        assert row[1:] == pytest.approx(
            (len(present_values), present_values.sum(), low), rel=1e-12, abs=1e-11
        )


def test_yield_solver_raises_when_not_converged(spark):
    schema = "book_id int, maturity int, amount double, zero_rate double, value double"
    cash_flows = create_small_dataframe(
        spark, [(7, 365, 1.0, 0.0, 1.0), (7, 3650, 9.0, 0.2, 9 / np.e**2)], schema
    )
    with pytest.raises(Exception, match="book 7 has not settled in 2 steps"):
        solve_flat_yields(cash_flows, max_steps=2).collect()
