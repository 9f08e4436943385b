"""Find and read daily files that match a path template.

A template must contain `{YYYYMMDD}` in its base name and may contain `{YYYY}`, `{MM}` and `{DD}`
anywhere. `*` matches within one path segment, and `**/` matches any number of folders. Without
`**/`, a daily "file" may also be a folder of part files.
"""

import datetime as dt
import posixpath
import re
import warnings
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.dates import DateLike, as_date
from tickloom.functions.paths import DATE_TOKENS, parse_date_from_path
from tickloom.operators.tables import with_column_computed_once
from tickloom.sources.delimited import CsvFiles, Schema, input_split_column
from tickloom.sources.remote import list_files
from tickloom.storage import FileSystem, materialize

# No feed has history before this date.
EARLIEST_DAY = dt.date(2000, 1, 3)

OUT_OF_BOUNDS_MODES = ("warn", "raise", "ignore")

_DATE_TOKEN_PATTERN = re.compile(r"\{(" + "|".join(DATE_TOKENS) + r")\}")


class DateOutOfBoundsWarning(UserWarning):
    """The requested date range extends beyond the dates for which files can exist."""


class DatedFile(NamedTuple):
    day: dt.date
    path: str


def validate_dated_template(template: str) -> None:
    """Require `{YYYYMMDD}` in the base name, since a file's date is parsed from its name."""
    if "{YYYYMMDD}" not in posixpath.basename(template):
        raise ValueError(f"the template's base name lacks {{YYYYMMDD}}: {template}")


def render_path_template(template: str, day: dt.date) -> str:
    """Substitute `day` into the template's date tokens."""
    year, month, day_of_month = day.isoformat().split("-")
    token_values = {
        "YYYY": year,
        "MM": month,
        "DD": day_of_month,
        "YYYYMMDD": year + month + day_of_month,
    }
    return _DATE_TOKEN_PATTERN.sub(lambda match: token_values[match[1]], template)


def template_to_glob(template: str) -> str:
    """Convert the template to a glob that matches any digits in place of its date tokens."""
    return _DATE_TOKEN_PATTERN.sub(lambda match: "[0-9]" * len(match[1]), template)


def list_dated_files(spark: SparkSession, template: str) -> list[DatedFile]:
    """List the files matching the template in date order, without opening them.

    A path must match the template rendered with the date in its own base name. This excludes
    `old_` copies, invalid dates and files in the wrong year's folder.
    """
    validate_dated_template(template)
    if "/**/" in template:
        return sorted(
            DatedFile(*row) for row in _list_matching_files(spark, template).collect()
        )
    fs = FileSystem(spark, template)
    template = fs.qualified(template)
    pattern = re.compile(_template_to_regex(template))
    return sorted(
        DatedFile(day, path)
        for path in fs.glob(template_to_glob(template))
        if (day := _parse_date_from_filename(path)) and pattern.match(path)
    )


def find_dated_files(
    spark: SparkSession,
    template: str,
    start: DateLike,
    end: DateLike,
    on_out_of_bounds: str = "warn",
    earliest: DateLike = EARLIEST_DAY,
) -> list[DatedFile]:
    """Return the matching files from `start` to `end` inclusive, raising if there are none.

    A date range that starts before `earliest` or ends after the last file is out of bounds.
    `on_out_of_bounds` controls whether to warn, raise or ignore it.
    """
    start, end = as_date(start), as_date(end)
    available = list_dated_files(spark, template)
    files_in_range = [file for file in available if start <= file.day <= end]
    bounds = as_date(earliest), available[-1].day if available else None
    _validate_date_range(
        template, start, end, len(files_in_range), bounds, on_out_of_bounds
    )
    return files_in_range


def find_dated_files_df(
    spark: SparkSession,
    template: str,
    start: DateLike,
    end: DateLike,
    on_out_of_bounds: str = "warn",
    earliest: DateLike = EARLIEST_DAY,
) -> DataFrame:
    """Like `find_dated_files`, but return a DataFrame of `day` and `path`.

    Scales to any number of senders: executors list the folders, and no paths are collected to the
    driver.
    """
    validate_dated_template(template)
    start, end = as_date(start), as_date(end)
    available = materialize(_list_matching_files(spark, template), "dated-files")
    is_in_range = F.col("day").between(start, end)
    last_day, file_count = available.agg(F.max("day"), F.count_if(is_in_range)).first()
    _validate_date_range(
        template,
        start,
        end,
        file_count,
        (as_date(earliest), last_day),
        on_out_of_bounds,
    )
    return available.filter(is_in_range)


def read_dated_csv(
    spark: SparkSession,
    template: str,
    start: DateLike,
    end: DateLike,
    schema: Schema,
    on_out_of_bounds: str = "warn",
) -> DataFrame:
    """Union a date range's CSV files by column name, adding `file_date`. No other file is opened."""
    paths = [
        file.path
        for file in find_dated_files(spark, template, start, end, on_out_of_bounds)
    ]
    return scan_dated_files(CsvFiles(spark, paths), schema).drop("_split")


def scan_dated_files(files: CsvFiles, schema: Schema) -> DataFrame:
    """Read dated files, adding `_split` (see `input_split_column`) and `file_date`."""
    df = files.read(schema, input_split_column())
    return with_column_computed_once(df, "file_date", extract_file_date("_split.path"))


def extract_file_date(uri_column: str = "_metadata.file_path") -> Column:
    """Extract the date from a row's file name, or from the folder name for a part file."""
    filename = F.substring_index(uri_column, "/", -1)
    dated_name = F.when(
        filename.startswith("part-"), F.substring_index(uri_column, "/", -2)
    ).otherwise(filename)
    # Skip percent-encoded sequences such as %20 so their digits are not parsed as part of the date.
    digits = F.regexp_extract(dated_name, r"^(?:%..|[^%])*?(\d{8})", 1)
    return F.try_to_date(digits, "yyyyMMdd")


def _validate_date_range(
    template: str,
    start: dt.date,
    end: dt.date,
    file_count: int,
    bounds: tuple[dt.date, dt.date | None],
    on_out_of_bounds: str,
) -> None:
    if on_out_of_bounds not in OUT_OF_BOUNDS_MODES:
        raise ValueError(f"on_out_of_bounds must be one of {OUT_OF_BOUNDS_MODES}")
    earliest, last_day = bounds
    if last_day and (start < earliest or end > last_day):
        message = f"{start} to {end} is out of bounds: {earliest} to {last_day}"
        if on_out_of_bounds == "raise":
            raise ValueError(message)
        if on_out_of_bounds == "warn":
            warnings.warn(message, DateOutOfBoundsWarning, stacklevel=3)
    if not file_count:
        raise FileNotFoundError(f"no file to read from {start} to {end} for {template}")


def _list_matching_files(spark: SparkSession, template: str) -> DataFrame:
    """Recursively list the template's static prefix and return the `day` and `path` of each match."""
    template = FileSystem(spark, template).qualified(template)
    base_dir = re.split("[*{]", template)[0].rpartition("/")[0]
    matching_files = list_files(spark, base_dir).filter(
        F.col("path").rlike(_template_to_regex(template))
    )
    return matching_files.select(
        parse_date_from_path("path").alias("day"), "path"
    ).dropna()


def _parse_date_from_filename(path: str) -> dt.date | None:
    try:
        return as_date(re.search("[0-9]{8}", posixpath.basename(path))[0])
    except ValueError:
        return None


def _template_to_regex(template: str) -> str:
    """Convert the template to a regex whose date tokens must match the date in the base name."""
    date_lookahead = r"^(?=.*/[^/]*?([0-9]{4})([0-9]{2})([0-9]{2})[^/]*$)"
    replacements = {r"/\*\*/": "/(?:.+/)?", r"\*": "[^/]*"}
    for token, backreferences in {
        "YYYY": r"\1",
        "MM": r"\2",
        "DD": r"\3",
        "YYYYMMDD": r"\1\2\3",
    }.items():
        replacements[re.escape(f"{{{token}}}")] = f"(?:{backreferences})"
    pattern = re.escape(template)
    for placeholder, replacement in replacements.items():
        pattern = pattern.replace(placeholder, replacement)
    return f"{date_lookahead}{pattern}$"
