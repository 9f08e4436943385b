"""Feed queries over `file_listing`, `range_requests` and `inbox_files` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.dates import day_as_written
from tickloom.functions.paths import date_token, file_format, fill_template
from tickloom.plans.feeds import catalog, inbox
from tickloom.sources.files import DecodedFiles, decode_files, read_table
from tickloom.sources.tables import load_file_table, load_table, table_path
from tickloom.storage import make_scratch_path


def load_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the file listing of the feed landing directories."""
    return load_table(spark, data_dir, "file_listing")


def load_range_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the file requests, each with a path template and date range."""
    return load_table(spark, data_dir, "range_requests")


def load_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming price files with their binary content."""
    return load_file_table(spark, data_dir, "inbox_files")


def dated_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listed path as `dated`, `no_date`, `bad_date` or `stray` (unmatched)."""
    listing = load_listing(spark, data_dir)
    templates = load_range_requests(spark, data_dir)
    return catalog.write_catalog(
        listing, templates, make_scratch_path(spark, "catalog")
    )


def file_date_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily files that match each template."""
    files = catalog.deduplicate_listing(load_listing(spark, data_dir))
    files = catalog.match_files_to_templates(
        files, load_range_requests(spark, data_dir)
    )
    return files.select("path_template", "file_date", "path")


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest file date for each template."""
    return catalog.build_template_calendars(file_date_catalog(spark, data_dir)).drop(
        "days"
    )


def available_dates_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily files per requested range, flagging or rejecting out-of-bounds ranges."""
    requests = load_range_requests(spark, data_dir)
    return catalog.resolve_range_requests(requests, file_date_catalog(spark, data_dir))


def missing_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's outages: consecutive weekdays with no file delivered."""
    return catalog.find_outages(file_date_catalog(spark, data_dir))


def extract_date_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed path with the first eight consecutive digits of its base name."""
    return load_listing(spark, data_dir).select(
        "path", date_token("path").alias("date_token")
    )


def date_tokens_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each request's path template with its start and end dates."""
    paths = [
        fill_template("path_template", day_as_written(f"{bound}_date")).alias(
            f"{bound}_path"
        )
        for bound in ("start", "end")
    ]
    return load_range_requests(spark, data_dir).select("range_id", *paths)


def file_read_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each incoming file's read status, row count and schema drift."""
    return inbox.build_read_report(_decode_price_files(load_inbox(spark, data_dir)))


def scan_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each incoming file's binary content into rows based on its file extension."""
    return inbox.extract_price_rows(_decode_price_files(load_inbox(spark, data_dir)))


def scan_feather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incoming Feather files, for which Spark has no built-in data source."""
    files = load_inbox(spark, data_dir).filter(file_format("path") == "feather")
    return inbox.extract_price_rows(_decode_price_files(files))


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the price history with its embedded schema, detecting the format by file extension."""
    return read_table(spark, table_path(data_dir, "price_history"))


def _decode_price_files(files: DataFrame) -> DecodedFiles:
    return decode_files(files, inbox.PRICE_FILE_SCHEMA)
