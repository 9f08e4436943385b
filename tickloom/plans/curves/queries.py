"""Curve jobs that run on the `zero_curves` and `rate_requests` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.curves import books, term_structure
from tickloom.plans.curves.interpolation import interpolate, interpolate_as_of
from tickloom.plans.curves.knots import (
    aggregate_curves,
    filter_usable_curves,
    validate_curves,
)
from tickloom.sources.tables import load_table
from tickloom.storage import make_scratch_path


def load_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the usable curves."""
    return filter_usable_curves(
        aggregate_curves(load_table(spark, data_dir, "zero_curves"))
    )


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cash flows that need a zero rate, including duplicates."""
    return load_table(spark, data_dir, "rate_requests")


def zero_curve_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each curve can be interpolated, and quarantine those that cannot."""
    raw_df = load_table(spark, data_dir, "zero_curves")
    return validate_curves(raw_df, make_scratch_path(spark, "curve-validation"))


def curve_segment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the two knots used to interpolate each request's rate."""
    interpolated_df = interpolate(
        load_requests(spark, data_dir), load_curves(spark, data_dir)
    )
    return interpolated_df.select("request_id", "maturity", "t1", "t2")


def curve_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each request's zero rate on the curve matching its exact id and date."""
    interpolated_df = interpolate(
        load_requests(spark, data_dir), load_curves(spark, data_dir)
    )
    return interpolated_df.select("request_id", "maturity", "t1", "t2", "zero_rate")


def zero_rate_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's zero rate and curve age from the latest usable curve as of its date."""
    interpolated_df = interpolate_as_of(
        load_requests(spark, data_dir), load_curves(spark, data_dir)
    )
    age_sql = "date_diff(curve_date, used_date) AS age_days"
    return interpolated_df.selectExpr("request_id", "used_date", age_sql, "zero_rate")


def constant_maturity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each curve's rates at the standard maturities, with daily change and volatility."""
    return term_structure.compute_constant_maturity_rates(load_curves(spark, data_dir))


def curve_forward_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forward rate and discount factor for each curve segment."""
    return term_structure.compute_forward_rates(load_curves(spark, data_dir))


def knot_interpolation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the knot with the largest interpolation error on each curve."""
    return term_structure.find_max_error_knots(load_curves(spark, data_dir))


def book_present_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's present value and DV01 (sensitivity to a 1 bp rate rise)."""
    return books.compute_present_values(_load_priced_cash_flows(spark, data_dir))


def knot_sensitivities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the DV01 of all cash flows to curve knots."""
    return books.allocate_risk_to_knots(_load_priced_cash_flows(spark, data_dir))


def book_flat_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the flat yield that reproduces the present value of each book's future inflows."""
    return books.solve_flat_yields(_load_priced_cash_flows(spark, data_dir))


def _load_priced_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return books.price_cash_flows(
        load_requests(spark, data_dir), load_curves(spark, data_dir)
    )
