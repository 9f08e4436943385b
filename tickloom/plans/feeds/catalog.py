"""Match a directory listing of any size against any number of path templates.

A path *matches* a template if rendering the template with the date in the file name produces
exactly that path. Empty files are treated as missing.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.dates import (
    day_as_written,
    next_weekday,
    previous_weekday,
    weekdays_before,
)
from tickloom.functions.paths import date_token, fill_template, parse_date_from_path
from tickloom.operators.skew import find_hot_keys, salted_join
from tickloom.operators.tables import with_column_computed_once
from tickloom.sources.dated import EARLIEST_DAY


def deduplicate_listing(listing: DataFrame) -> DataFrame:
    """Drop empty files and deduplicate by path, adding `first_arrival` and `last_arrival`."""
    return (
        listing.filter("size_bytes IS DISTINCT FROM 0")
        .groupBy("path")
        .agg(
            F.min("modified_at").alias("first_arrival"),
            F.max("modified_at").alias("last_arrival"),
        )
    )


def match_files_to_templates(files: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the files that match a template, with their `path_template` and `file_date`.

    To avoid a cross join, each template is rendered with the dates found in paths of the same
    `shape` (the path with each run of digits replaced by 0), then equi-joined to the files.
    """
    dummy_date = F.lit(EARLIEST_DAY)
    templates = templates.select("path_template").dropna().distinct()
    templates = templates.withColumn(
        "shape", _mask_digits(fill_template("path_template", dummy_date))
    )
    files = with_column_computed_once(files, "file_date", parse_date_from_path("path"))
    dates = files.select(_mask_digits(F.col("path")).alias("shape"), "file_date")
    hot_keys = find_hot_keys(templates, ["shape"])
    expected = salted_join(
        templates, dates.distinct(), hot_keys, ["path_template"]
    ).drop("shape")
    expected = with_column_computed_once(
        expected, "path", fill_template("path_template", "file_date")
    )
    return expected.join(files, ["path", "file_date"])


def write_catalog(listing: DataFrame, templates: DataFrame, path: str) -> DataFrame:
    """Write and return a new catalog table with the `status` of each listed path.

    The status is `no_date`, `bad_date`, `stray` (no matching template) or `dated`.
    """
    files = deduplicate_listing(listing)
    matches = match_files_to_templates(files, templates).groupBy("path")
    status = """CASE
        WHEN date_token IS NULL THEN 'no_date'
        WHEN file_date IS NULL THEN 'bad_date'
        WHEN path_template IS NULL THEN 'stray'
        ELSE 'dated' END AS status"""
    catalog = (
        files.withColumns(
            {
                "date_token": date_token("path"),
                "file_date": parse_date_from_path("path"),
            }
        )
        .join(
            matches.agg(F.min("path_template").alias("path_template")), "path", "left"
        )
        .withColumnRenamed("last_arrival", "modified_at")
        .selectExpr(
            "path", "date_token", "file_date", "path_template", status, "modified_at"
        )
    )
    catalog.write.parquet(path)
    return listing.sparkSession.read.schema(catalog.schema).parquet(path)


def build_template_calendars(matched_files: DataFrame) -> DataFrame:
    """Aggregate matched files into sorted `days`, `first_date` and `last_date` per template."""
    return matched_files.groupBy("path_template").agg(
        F.sort_array(F.collect_list("file_date")).alias("days"),
        F.min("file_date").alias("first_date"),
        F.max("file_date").alias("last_date"),
    )


def resolve_range_requests(
    requests: DataFrame, matched_files: DataFrame, min_date: dt.date = EARLIEST_DAY
) -> DataFrame:
    """Return the matched files in each requested date range, or one row with a null path if none.

    A range is out of bounds if it starts before `min_date` or ends after the latest file. The
    request's `on_out_of_bounds` then sets its status to `warned` (the default) or `raised`.
    """
    status = f"""CASE
        WHEN path_template IS NULL OR first_day IS NULL OR last_day IS NULL THEN 'bad_request'
        WHEN days IS NULL THEN 'no_files'
        WHEN first_day >= DATE '{min_date}' AND last_day <= last_date THEN 'ok'
        WHEN on_out_of_bounds = 'raise' THEN 'raised'
        WHEN coalesce(on_out_of_bounds, 'warn') = 'warn' THEN 'warned'
        ELSE 'ok' END"""
    dates_in_range = "filter(days, day -> day >= first_day AND day <= last_day)"
    hot_keys = find_hot_keys(requests, ["path_template"])
    return (
        salted_join(
            requests,
            build_template_calendars(matched_files),
            hot_keys,
            ["range_id"],
            "left",
        )
        .withColumn("first_day", day_as_written("start_date"))
        .withColumn("last_day", day_as_written("end_date"))
        .withColumn("status", F.expr(status))
        .withColumn(
            "file_date",
            F.expr(
                f"explode_outer(if(status IN ('ok', 'warned'), {dates_in_range}, NULL))"
            ),
        )
        .withColumn("path", fill_template("path_template", "file_date"))
        .select("range_id", "status", "first_date", "last_date", "file_date", "path")
    )


def find_outages(matched_files: DataFrame) -> DataFrame:
    """Find gaps of missing weekdays between each template's consecutive matched files."""
    window = Window.partitionBy("path_template").orderBy("file_date")
    missing_days = weekdays_before("resumed") - weekdays_before(
        F.date_add("file_date", 1)
    )
    return (
        matched_files.withColumn("resumed", F.lead("file_date").over(window))
        .select(
            "path_template",
            next_weekday("file_date").alias("first_missing"),
            previous_weekday("resumed").alias("last_missing"),
            missing_days.alias("missing_days"),
        )
        .filter("missing_days > 0")
        .withColumn("first_path", fill_template("path_template", "first_missing"))
    )


def _mask_digits(path: Column) -> Column:
    return F.regexp_replace(path, "[0-9]+", "0")
