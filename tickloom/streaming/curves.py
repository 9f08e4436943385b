"""Streaming jobs for rate requests and curve knots, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.skew import deduplicate_stream
from tickloom.operators.tables import union_all_by_name
from tickloom.plans.curves.interpolation import interpolate, with_zero_rate
from tickloom.plans.curves.knots import CURVE_KEY, aggregate_curves, is_usable
from tickloom.plans.defaults import RISK_FREE_MATURITY
from tickloom.sources.stored import StoredTable
from tickloom.storage import cached, materialize
from tickloom.streaming.job import StreamJob

_RESPONSE_SCHEMA = """
    request_id bigint, book_id bigint, curve_id string, curve_date date, maturity int,
    amount double, zero_rate double, extrapolated boolean"""
_TOTALS_SCHEMA = """
    curve_id string, curve_date date, requests bigint, answered bigint, extrapolated bigint,
    rate_sum double"""
_CURVE_SCHEMA = """
    curve_id string, curve_date date, days array<int>, rates array<double>, conflict boolean"""
_LATEST_CURVE_SCHEMA = "curve_id string, curve_date date, knots int, rate_30 double"


class RateResponses(StreamJob):
    """Computes a zero rate for each deduplicated request and maintains per-curve totals.

    Rates are interpolated from a snapshot of usable curves taken at startup.
    """

    def __init__(self, spark: SparkSession, folder: str, curves_df: DataFrame):
        super().__init__(spark, folder)
        self._curves = materialize(curves_df, "curves")
        self._answers = StoredTable(spark, f"{folder}/answers", _RESPONSE_SCHEMA)
        self._totals = StoredTable(
            spark, f"{folder}/totals", _TOTALS_SCHEMA, keys=CURVE_KEY
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df, ["request_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        responses_df = interpolate(batch_df, self._curves).drop("days", "rates")
        responses_df = responses_df.withColumn(
            "extrapolated", F.expr("maturity NOT BETWEEN t1 AND t2")
        )
        with cached(responses_df):
            self._answers.write(responses_df, batch_id)
            deltas_df = responses_df.dropna(subset=list(CURVE_KEY)).selectExpr(
                *CURVE_KEY,
                "1L AS requests",
                "bigint(zero_rate IS NOT NULL) AS answered",
                "bigint(extrapolated IS TRUE) AS extrapolated",
                "zero_rate AS rate_sum",
            )
            combined_df = deltas_df.unionByName(
                self._totals.read(deltas_df.select(*CURVE_KEY).distinct())
            )
            sum_exprs = [
                F.sum(name).alias(name) for name in deltas_df.drop(*CURVE_KEY).columns
            ]
            self._totals.write(
                combined_df.groupBy(*CURVE_KEY).agg(*sum_exprs), batch_id
            )

    def answers(self) -> DataFrame:
        """Return every request with its zero rate, which is null if it could not be computed."""
        return self._answers.read()

    def read(self) -> DataFrame:
        """Return the request counts and mean rate for each requested curve."""
        totals_df = self._totals.read()
        return totals_df.withColumn(
            "mean_rate", F.try_divide("rate_sum", "answered")
        ).drop("rate_sum")


class LatestCurves(StreamJob):
    """Maintains the latest usable curve and its 30-day rate for each curve ID as knots arrive.

    All curves are retained, because a late-arriving knot can invalidate the latest curve and force
    a fallback to an earlier one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._curves = StoredTable(
            spark, f"{folder}/curves", _CURVE_SCHEMA, keys=CURVE_KEY
        )
        self._latest = StoredTable(
            spark, f"{folder}/latest", _LATEST_CURVE_SCHEMA, keys=["curve_id"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        knots_expr = "inline(arrays_zip(days, rates)) AS (days, rate)"
        existing_df = self._curves.read(batch_df.select(*CURVE_KEY).distinct())
        knots_df = union_all_by_name(
            [batch_df, existing_df.selectExpr(*CURVE_KEY, knots_expr, "conflict")]
        )
        with cached(
            aggregate_curves(knots_df.fillna({"conflict": False}))
        ) as updated_df:
            self._curves.write(updated_df, batch_id)
            self._latest.write(self._new_latest(updated_df), batch_id)

    def read(self) -> DataFrame:
        return self._latest.read().filter("curve_date IS NOT NULL")

    def _new_latest(self, updated_df: DataFrame) -> DataFrame:
        current_df = self._latest.read(updated_df.select("curve_id").distinct())
        candidates = [
            _to_latest_curve_rows(updated_df),
            current_df.join(updated_df, list(CURVE_KEY), "left_anti"),
        ]
        invalidated_df = (
            updated_df.filter(~is_usable())
            .join(current_df, list(CURVE_KEY))
            .select("curve_id")
        )
        if not invalidated_df.isEmpty():
            candidates.append(_to_latest_curve_rows(self._curves.read(invalidated_df)))
        latest_expr = F.max(F.struct("curve_date", "knots", "rate_30")).alias("newest")
        latest_df = union_all_by_name(candidates).groupBy("curve_id").agg(latest_expr)
        return latest_df.select("curve_id", "newest.*")


def _to_latest_curve_rows(curves_df: DataFrame) -> DataFrame:
    """Convert curves to output rows. Unusable curves get a null date and act only as tombstones."""
    maturity = F.when(is_usable(), RISK_FREE_MATURITY)
    return with_zero_rate(curves_df.withColumn("maturity", maturity)).select(
        "curve_id",
        F.when(is_usable(), F.col("curve_date")).alias("curve_date"),
        F.size("days").alias("knots"),
        F.col("zero_rate").alias("rate_30"),
    )
