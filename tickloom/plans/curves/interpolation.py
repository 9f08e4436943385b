"""Linear interpolation of zero rates, for any number of requests and curves.

Each request is equi-joined to its curve and its segment is looked up in the curve's arrays, which
avoids producing a row per request and knot. `curves_df` must contain only usable curves.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import percent_to_fraction
from tickloom.operators.skew import find_hot_keys, salted_join
from tickloom.operators.tables import with_column_computed_once
from tickloom.plans.curves.knots import (
    CURVE_KEY,
    aggregate_curves,
    filter_usable_and_log_conflicts,
)

DAYS_PER_YEAR = 365


def with_zero_rate(df: DataFrame) -> DataFrame:
    """Add `zero_rate` as a fraction, interpolated at `maturity` from a curve's `days` and `rates`.

    Also adds the knots used, `t1 < maturity <= t2`. Outside the curve's range these are the nearest
    two, so the rate is extrapolated. All three are null if the maturity or curve is missing.
    """
    knots_below_sql = (
        "array_position(sort_array(array_append(days, maturity)), maturity) - 1"
    )
    upper_index_sql = f"""if(
        maturity IS NULL OR days IS NULL, NULL,
        int(least(greatest({knots_below_sql}, 1), size(days) - 1)))"""
    rate_percent = F.expr(
        "r1 + (r2 - r1) / (double(t2) - t1) * (double(maturity) - t1)"
    )
    return (
        with_column_computed_once(df, "_upper", F.expr(upper_index_sql))
        .selectExpr(
            "*",
            "days[_upper - 1] AS t1",
            "days[_upper] AS t2",
            "rates[_upper - 1] AS r1",
            "rates[_upper] AS r2",
        )
        .withColumn("zero_rate", percent_to_fraction(rate_percent))
        .drop("_upper", "r1", "r2")
    )


def interpolate(requests_df: DataFrame, curves_df: DataFrame) -> DataFrame:
    """Deduplicate requests, join them to curves on exact id and date, and add the zero rate.

    Requests that cannot be interpolated are kept, with nulls.
    """
    hot = find_hot_keys(requests_df, CURVE_KEY)
    return with_zero_rate(
        salted_join(requests_df.distinct(), curves_df, hot, ["request_id"], "left")
    )


def run_interpolation(knots_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Interpolate requested rates from raw knot records, logging curves with conflicting rates."""
    interpolated_df = interpolate(
        requests_df, filter_usable_and_log_conflicts(aggregate_curves(knots_df))
    )
    return interpolated_df.select("request_id", "maturity", "t1", "t2", "zero_rate")


def interpolate_as_of(requests_df: DataFrame, curves_df: DataFrame) -> DataFrame:
    """Like `interpolate`, but use the latest curve as of the request date, adding its `used_date`.

    The as-of lookup runs over the distinct requested dates rather than over every request.
    """
    request_keys_df = requests_df.select(*CURVE_KEY).dropna().distinct()
    curve_struct = F.expr("struct(curve_date AS used_date, days, rates) AS found")
    timeline_df = curves_df.select(*CURVE_KEY, curve_struct).unionByName(
        request_keys_df, allowMissingColumns=True
    )
    as_of_window = Window.partitionBy("curve_id").orderBy(
        "curve_date", F.isnull("found")
    )
    as_of_curves_df = (
        timeline_df.withColumn(
            "latest", F.last("found", ignorenulls=True).over(as_of_window)
        )
        .filter("found IS NULL")
        .select(*CURVE_KEY, "latest.*")
    )
    return interpolate(requests_df, as_of_curves_df)


def interpolate_at_maturities(
    curves_df: DataFrame, maturities: Sequence[int]
) -> DataFrame:
    """Return one row per curve and `maturity`, with its zero rate."""
    return with_zero_rate(
        curves_df.withColumn("maturity", F.explode(F.lit(list(maturities))))
    )


def compute_daily_rates(
    curves_df: DataFrame, curve_id: str, maturity: int, end_date: dt.date
) -> DataFrame:
    """Forward-fill the `zero_rate` of `curve_id` for each calendar `day` through `end_date`."""
    history_df = curves_df.filter(
        (F.col("curve_id") == curve_id) & (F.col("curve_date") <= end_date)
    )
    next_date = F.lead("curve_date").over(
        Window.partitionBy("curve_id").orderBy("curve_date")
    )
    last_day = F.coalesce(F.date_sub(next_date, 1), F.lit(end_date))
    intervals_df = interpolate_at_maturities(history_df, [maturity]).select(
        "curve_date", last_day.alias("last_day"), "zero_rate"
    )
    return intervals_df.select(
        F.explode(F.sequence("curve_date", "last_day")).alias("day"), "zero_rate"
    )
