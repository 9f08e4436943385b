"""Term structure analytics for valid curves: forward rates, outlier knots, and daily changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.windows import rolling_std
from tickloom.plans.curves.interpolation import DAYS_PER_YEAR, interpolate_at_maturities
from tickloom.plans.curves.knots import CURVE_KEY

# The 1M, 3M, 6M, 1Y, 2Y, 5Y and 10Y maturities, in days.
STANDARD_MATURITIES = (30, 91, 182, 365, 730, 1825, 3650)


def compute_forward_rates(curves: DataFrame) -> DataFrame:
    """Compute each segment's continuously compounded forward rate and ending discount factor."""
    segments = curves.selectExpr(
        "*", "explode(sequence(1, size(days) - 1)) AS i"
    ).selectExpr(
        *CURVE_KEY,
        "days[i - 1] AS t1",
        "days[i] AS t2",
        "rates[i - 1] AS r1",
        "rates[i] AS r2",
    )
    return segments.selectExpr(
        *CURVE_KEY,
        "t1",
        "t2",
        "(r2 * t2 - r1 * t1) / (double(t2) - t1) / 100 AS forward_rate",
        f"exp(-r2 / 100 * t2 / {DAYS_PER_YEAR}) AS discount_factor",
        "r2 < r1 AS inverted",
    )


def find_max_error_knots(curves: DataFrame) -> DataFrame:
    """Return each curve's knot with the largest leave-one-out linear interpolation error.

    Errors are in percent. Ties within floating-point tolerance resolve to the shortest maturity.
    """
    slope = "(rates[i + 1] - rates[i - 1]) / (double(days[i + 1]) - days[i - 1])"
    expected_rate = (
        f"rates[i - 1] + {slope} * (double(days[i]) - days[i - 1]) AS expected_rate"
    )
    output_columns = ("days", "rate", "expected_rate", "error")
    return (
        curves.filter("size(days) >= 3")
        .selectExpr("*", "explode(sequence(1, size(days) - 2)) AS i")
        .selectExpr(*CURVE_KEY, "days[i] AS days", "rates[i] AS rate", expected_rate)
        .withColumn("error", F.expr("rate - expected_rate"))
        .withColumn(
            "largest", F.max(F.abs("error")).over(Window.partitionBy(*CURVE_KEY))
        )
        .filter("abs(error) >= largest - 1e-12")
        .groupBy(*CURVE_KEY)
        .agg(*[F.min_by(name, "days").alias(name) for name in output_columns])
    )


def compute_constant_maturity_rates(
    curves: DataFrame,
    maturities: Sequence[int] = STANDARD_MATURITIES,
    window_size: int = 21,
) -> DataFrame:
    """Compute constant-maturity zero rates, their daily changes, and the changes' volatility."""
    window = Window.partitionBy("curve_id", "maturity").orderBy("curve_date")
    return (
        interpolate_at_maturities(curves, maturities)
        .select(*CURVE_KEY, "maturity", "zero_rate")
        .withColumn("change", F.col("zero_rate") - F.lag("zero_rate").over(window))
        .withColumn(
            f"volatility_p{window_size}", rolling_std("change", window_size, window)
        )
    )
