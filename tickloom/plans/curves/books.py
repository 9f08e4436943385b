"""Discount books of cash flows on interpolated curves, using continuous compounding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import finite_or_null
from tickloom.plans.curves.interpolation import DAYS_PER_YEAR, interpolate
from tickloom.plans.curves.knots import CURVE_KEY

BASIS_POINT = 0.0001

_YIELD_TOLERANCE = 1e-12
# A final step larger than this cannot be explained by rounding error.
_NON_CONVERGENCE_THRESHOLD = 1e-9


def price_cash_flows(requests_df: DataFrame, curves_df: DataFrame) -> DataFrame:
    """Add each cash flow's present `value` and `risk` (DV01, the change for a 1 bp rate rise).

    Both are null if the cash flow lacks a maturity, a finite amount or a usable curve.
    """
    discount_factor = F.expr(f"exp(-zero_rate * maturity / {DAYS_PER_YEAR})")
    return (
        interpolate(requests_df, curves_df)
        .withColumn("value", finite_or_null("amount") * discount_factor)
        .withColumn(
            "risk", F.expr(f"-value * maturity / {DAYS_PER_YEAR} * {BASIS_POINT}D")
        )
    )


def compute_present_values(cash_flows_df: DataFrame) -> DataFrame:
    """Compute each book's present value, DV01, and total and priced cash flow counts."""
    return (
        cash_flows_df.filter("book_id IS NOT NULL")
        .groupBy("book_id")
        .agg(
            F.expr("count(*) AS flows"),
            F.expr("count(value) AS priced_flows"),
            F.expr("sum(value) AS present_value"),
            F.expr("sum(risk) AS dv01"),
        )
    )


def allocate_risk_to_knots(cash_flows_df: DataFrame) -> DataFrame:
    """Allocate each cash flow's DV01 to its two knots by their interpolation weights."""
    allocations_sql = """inline(array(
        struct(t1 AS days, risk * (1 - weight) AS share),
        struct(t2 AS days, risk * weight AS share)))"""
    return (
        cash_flows_df.filter("risk IS NOT NULL")
        .withColumn("weight", F.expr("(double(maturity) - t1) / (double(t2) - t1)"))
        .selectExpr(*CURVE_KEY, allocations_sql)
        .groupBy(*CURVE_KEY, "days")
        .agg(F.expr("count(*) AS flows"), F.expr("sum(share) AS dv01"))
    )


def solve_flat_yields(cash_flows_df: DataFrame, max_steps: int = 100) -> DataFrame:
    """Solve for the flat yield that reproduces the present value of each book's future inflows.

    Inflows due on the same day are summed first, so the date range bounds the schedule size.
    Log present value is convex and decreasing in the rate, so Newton's method converges
    monotonically from the book's lowest zero rate. Fails if it needs more than `max_steps` steps.
    """
    schedules_df = (
        cash_flows_df.filter(
            "book_id IS NOT NULL AND value IS NOT NULL AND amount > 0 AND maturity > 0"
        )
        .groupBy("book_id", F.expr(f"maturity / {DAYS_PER_YEAR} AS years"))
        .agg(
            F.expr("count(*) AS due"),
            F.expr("sum(amount) AS payment"),
            F.expr("sum(value) AS worth"),
            F.expr("min(zero_rate) AS rate"),
        )
        .groupBy("book_id")
        .agg(
            F.expr("sum(due) AS flows"),
            F.expr("sum(worth) AS present_value"),
            F.expr("min(rate) AS lowest_rate"),
            F.expr("collect_list(struct(years, payment)) AS schedule"),
        )
    )
    newton_step_sql = """aggregate(
        schedule,
        struct(0D AS worth, 0D AS timed),
        (total, due) -> struct(
            total.worth + due.payment * exp(-(guess.rate + guess.step) * due.years),
            total.timed + due.payment * exp(-(guess.rate + guess.step) * due.years) * due.years),
        total -> try_divide((ln(total.worth) - ln(present_value)) * total.worth, total.timed))"""
    flat_yield_sql = f"""aggregate(
        sequence(1, {max_steps}),
        struct(lowest_rate AS rate, 0D AS step),
        (guess, n) -> if(
            n > 1 AND abs(guess.step) < {_YIELD_TOLERANCE},
            guess,
            struct(guess.rate + guess.step AS rate, {newton_step_sql} AS step)),
        guess -> if(
            nanvl(abs(guess.step), 0D) > {_NON_CONVERGENCE_THRESHOLD},
            raise_error('the yield of book ' || book_id || ' has not settled in {max_steps} steps'),
            guess.rate + guess.step))"""
    return schedules_df.selectExpr(
        "book_id", "flows", "present_value", f"{flat_yield_sql} AS flat_yield"
    )
