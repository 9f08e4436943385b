"""Read incoming price files, handling mixed formats, schema drift and corrupt files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.dates import DateLike, day_as_written
from tickloom.functions.paths import parse_date_from_path
from tickloom.plans.prices.bars import COLUMN_RENAMES
from tickloom.sources.dated import find_dated_files_df
from tickloom.sources.delimited import Schema, to_struct_type
from tickloom.sources.files import DecodedFiles, read_files

PRICE_FILE_SCHEMA = """
    date string, ticker string, open double, close double, volume bigint, dividends double,
    `stock splits` double, brand_name string, industry_tag string, country string"""
STACKED_SCHEMA = """
    date string, ticker string, open double, close double, volume bigint, dividends double,
    `stock splits` double, industry_tag string, `lot size` bigint"""


def load_price_files(
    spark: SparkSession,
    paths: str | Sequence[str] | DataFrame,
    schema: Schema = PRICE_FILE_SCHEMA,
) -> DataFrame:
    """Load rows from all readable files. Missing, unsupported and corrupt files are logged."""
    return extract_price_rows(read_files(spark, paths, schema).reported())


def extract_price_rows(decoded: DecodedFiles) -> DataFrame:
    """Return the decoded rows, replacing spaces in column names with underscores."""
    rows = decoded.rows()
    return rows.toDF(*[name.replace(" ", "_") for name in rows.columns])


def build_read_report(
    decoded: DecodedFiles, schema: Schema = PRICE_FILE_SCHEMA
) -> DataFrame:
    """Report each file's read status, row count and schema drift."""
    expected_columns = F.lit(to_struct_type(schema).names)
    extra_columns = F.filter(
        "header", lambda name: ~F.array_contains(expected_columns, name)
    )
    return decoded.reports().select(
        "path",
        "format",
        "status",
        "row_count",
        F.array_join("header", ",").alias("header"),
        F.array_size(F.array_except(expected_columns, "header")).alias(
            "absent_columns"
        ),
        F.array_size(extra_columns).alias("extra_columns"),
    )


def union_day_files(
    spark: SparkSession,
    template: str,
    start: DateLike,
    end: DateLike,
    on_out_of_bounds: str = "warn",
) -> DataFrame:
    """Union a date range's daily files by column name and parse dates. No other file is opened.

    Files that cannot be decoded are logged and skipped. Raises an error if no files are found.
    """
    files = find_dated_files_df(spark, template, start, end, on_out_of_bounds)
    rows = load_price_files(spark, files, STACKED_SCHEMA)
    rows = rows.withColumnsRenamed(COLUMN_RENAMES).withColumn(
        "date", day_as_written("date")
    )
    return rows.select(
        "path",
        parse_date_from_path("path").alias("file_date"),
        *rows.drop("path").columns
    )
