"""Dates in file paths, and path templates such as `prices/{YYYY}/{YYYYMMDD}.prices.csv.gz`."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnLike, as_column
from tickloom.functions.dates import format_compact_date, day_as_written

# Path template placeholders. Each maps to the matching substring of a YYYYMMDD date.
DATE_TOKENS = ("YYYY", "MM", "DD", "YYYYMMDD")

# Supported input formats, named by file extension.
FORMATS = ("csv", "csv.gz", "parquet", "feather")


def base_name(path: ColumnLike) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def date_token(path: ColumnLike) -> Column:
    """Extract the first eight consecutive digits of the base name, or null if there are none."""
    return F.regexp_substr(base_name(path), F.lit(r"\d{8}"))


def parse_date_from_path(path: ColumnLike) -> Column:
    """Parse the date from a file name; null if the date token is missing or invalid."""
    return day_as_written(date_token(path))


def fill_template(template: ColumnLike, day: ColumnLike, **tokens: Column) -> Column:
    """Substitute the date tokens in a template. Keyword arguments add or override tokens."""
    digits = format_compact_date(day)
    date_parts = {
        name: digits.substr("YYYYMMDD".index(name) + 1, len(name))
        for name in DATE_TOKENS
    }
    path = as_column(template)
    for name, value in (date_parts | tokens).items():
        path = F.replace(path, F.lit(f"{{{name}}}"), value)
    return path


def file_format(path: ColumnLike) -> Column:
    """Infer the format from the file extension (case-insensitive); null if unsupported."""
    suffixes = "|".join(map(re.escape, FORMATS))
    return F.regexp_substr(F.lower(path), F.lit(rf"(?<=\.)(?:{suffixes})\z"))


def uri_decode(uri: ColumnLike) -> Column:
    """Decode a percent-encoded path such as `_metadata.file_path`, preserving plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
