"""Read raw knot records, aggregate them into curves, and validate them.

A *knot* is a maturity in `days` with a finite `rate` in percent. A curve consists of the knots for
one `curve_id` and `curve_date`. It is *usable* if it has at least two knots and no maturity with
conflicting rates.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numbers import finite_or_null
from tickloom.functions.paths import parse_date_from_path, uri_decode
from tickloom.operators.skew import find_hot_keys, salted_join
from tickloom.sources.delimited import read_csv
from tickloom.storage import materialize

log = logging.getLogger(__name__)

CURVE_KEY = ("curve_id", "curve_date")
KNOT_SCHEMA = "days int, rate double"
CURVE_FILE_PATTERN = "[0-9]" * 8 + ".zero_rate.csv"


def read_knots(spark: SparkSession, path: str) -> DataFrame:
    """Read any number of curves from a CSV with the header `curve_id,curve_date,days,rate`."""
    return read_csv(spark, path, f"curve_id string, curve_date date, {KNOT_SCHEMA}")


def read_curve_files(spark: SparkSession, root: str) -> DataFrame:
    """Read one curve per `root/CURVE_ID/YYYYMMDD.zero_rate.csv` file, with header `days,rate`."""
    options = {"recursiveFileLookup": "true", "pathGlobFilter": CURVE_FILE_PATTERN}
    parent_dir = F.element_at(F.split("_metadata.file_path", "/"), -2)
    raw_df = read_csv(spark, root, KNOT_SCHEMA, **options).select(
        uri_decode(parent_dir).alias("curve_id"),
        parse_date_from_path("_metadata.file_name").alias("curve_date"),
        "days",
        "rate",
    )
    return raw_df.filter("curve_date IS NOT NULL")


def is_valid_knot() -> Column:
    return F.isnotnull("days") & F.isnotnull(finite_or_null("rate"))


def aggregate_curves(knots_df: DataFrame) -> DataFrame:
    """Aggregate to one row per curve, with ascending `days`, their `rates` and a `conflict` flag.

    Records are first deduplicated by maturity, so the date range bounds array size regardless of
    duplicates. If the input has a `conflict` column, those upstream conflicts are propagated.
    """
    upstream_conflict_sql = (
        "bool_or(conflict)" if "conflict" in knots_df.columns else "false"
    )
    return (
        knots_df.filter(is_valid_knot())
        .groupBy(*CURVE_KEY, "days")
        .agg(
            F.expr("min(rate) AS least_rate"),
            F.expr(f"min(rate) < max(rate) OR {upstream_conflict_sql} AS disputed"),
        )
        .groupBy(*CURVE_KEY)
        .agg(
            F.expr("sort_array(collect_list(struct(days, least_rate))) AS knots"),
            F.expr("bool_or(disputed) AS conflict"),
        )
        .selectExpr(
            *CURVE_KEY, "knots.days AS days", "knots.least_rate AS rates", "conflict"
        )
    )


def is_usable() -> Column:
    return F.expr("size(days) >= 2 AND NOT conflict")


def filter_usable_curves(curves_df: DataFrame) -> DataFrame:
    """Keep the aggregated curves that can be interpolated."""
    return curves_df.filter(is_usable()).drop("conflict")


def filter_usable_and_log_conflicts(curves_df: DataFrame) -> DataFrame:
    """Like `filter_usable_curves`, but materialize the curves and log a warning on conflicts."""
    curves_df = materialize(curves_df, "curves")
    conflict_count, example_key = (
        curves_df.filter("conflict")
        .agg(F.count("*"), F.min(F.struct(*CURVE_KEY)))
        .first()
    )
    if conflict_count:
        log.warning(
            "rejected for the same days twice: %s of %s (%d in all)",
            *example_key,
            conflict_count,
        )
    return filter_usable_curves(curves_df)


def validate_curves(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Write new `report`, `knots` and `quarantine` tables, and return the report.

    The report gives each curve's status: `conflict`, `too_few` or `ok`. `knots` holds the valid
    knots of `ok` curves. All other records are deduplicated and quarantined with their occurrence
    count (`copies`) and a `reason`.
    """
    distinct_df = raw_df.groupBy(*CURVE_KEY, "days", "rate").agg(
        F.count("*").alias("copies")
    )
    distinct_df = materialize(
        distinct_df.withColumn("knot", F.when(is_valid_knot(), F.col("days"))), "lines"
    )
    report_df = distinct_df.groupBy(*CURVE_KEY).agg(
        F.expr("sum(copies) AS lines"),
        F.expr("sum(if(knot IS NULL, copies, 0)) AS bad_lines"),
        F.expr("count(knot) AS knots"),
        F.expr("min(knot) AS min_days"),
        F.expr("max(knot) AS max_days"),
        F.expr("""CASE
            WHEN count(knot) > count(DISTINCT knot) THEN 'conflict'
            WHEN count(knot) < 2 THEN 'too_few'
            ELSE 'ok' END AS status"""),
    )
    report_df.write.parquet(f"{output_dir}/report")
    report_df = raw_df.sparkSession.read.schema(report_df.schema).parquet(
        f"{output_dir}/report"
    )

    status_df = report_df.select(*CURVE_KEY, "status")
    classified_df = salted_join(
        distinct_df, status_df, find_hot_keys(distinct_df, CURVE_KEY), ["days", "rate"]
    )
    classified_df = classified_df.selectExpr(
        *CURVE_KEY,
        "days",
        "rate",
        "copies",
        "if(knot IS NULL, 'bad_line', status) AS reason",
    )
    classified_df.filter("reason = 'ok'").drop("copies", "reason").write.parquet(
        f"{output_dir}/knots"
    )
    classified_df.filter("reason != 'ok'").write.parquet(f"{output_dir}/quarantine")
    return report_df
