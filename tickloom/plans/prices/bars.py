"""Read raw price lines, deduplicate them into daily bars, and compute nine measures per bar.

A *line* is one row of a day file. Lines can be late, duplicated or corrected. A *bar* is the line
with the highest `row_id` for its ticker and date. A ticker therefore has at most one bar per
calendar day regardless of its line count, so windows over bars need no skew handling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions import returns
from tickloom.functions.columns import quoted
from tickloom.functions.dates import DateLike, day_as_written
from tickloom.functions.numbers import finite_or_null
from tickloom.functions.windows import stddev_if_complete, rolling_std, expanding_window
from tickloom.operators.skew import find_hot_keys, deduplicate_hot_keys
from tickloom.operators.tables import (
    with_column_computed_once,
    repartition_by_row_count,
    filter_by_values,
    require_columns,
)
from tickloom.sources.dated import find_dated_files, scan_dated_files
from tickloom.sources.delimited import (
    CsvFiles,
    Schema,
    to_struct_type,
    add_line_numbers,
)

DAY_FILE_TEMPLATE = "{YYYYMMDD}.prices.csv.gz"
DAY_FILE_SCHEMA = """
    row_id bigint, date string, ticker string, open double, close double, volume bigint,
    dividends double, `stock splits` double, brand_name string, industry_tag string,
    country string"""

# Columns required to compute returns, optional columns that default to null if no file has them,
# and the mapping from source to internal column names.
REQUIRED_COLUMNS = ("date", "ticker", "open", "close", "dividends")
OPTIONAL_COLUMNS = ("volume", "stock splits", "industry_tag")
COLUMN_RENAMES = {"stock splits": "stock_splits", "industry_tag": "industry"}

SHORT_WINDOW = 21
LONG_WINDOW = 60

# Maps each volatility column to its input return column and window size in bars.
VOLATILITY_SPECS = {
    "volatility_p21": ("log_return", SHORT_WINDOW),
    "volatility_p60": ("log_return", LONG_WINDOW),
    "overnight_volatility_p21": ("overnight_log_ret", SHORT_WINDOW),
    "today_volatility_p21": ("today_log_ret", SHORT_WINDOW),
}
MEASURES = (
    "previous_close",
    "simple_return",
    "log_return",
    "volatility_p21",
    "volatility_p60",
    "overnight_log_ret",
    "today_log_ret",
    "overnight_volatility_p21",
    "today_volatility_p21",
)

# A synthetic `row_id` packs the line number into this many low bits and the file date above them.
_LINE_BITS = 44


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending date."""
    return Window.partitionBy("ticker").orderBy("date")


def read_day_files(
    spark: SparkSession,
    template: str,
    start: DateLike,
    end: DateLike,
    on_out_of_bounds: str = "warn",
    schema: Schema = DAY_FILE_SCHEMA,
    tickers: Sequence[str] | None = None,
    keep_other_columns: bool = False,
) -> DataFrame:
    """Read the lines of day files in a date range, optionally keeping extra columns as strings."""
    dated_files = find_dated_files(spark, template, start, end, on_out_of_bounds)
    files = CsvFiles(spark, [file.path for file in dated_files])
    schema = files.with_other_columns(schema) if keep_other_columns else schema
    return extract_day_file_lines(files, schema, tickers)


def extract_day_file_lines(
    files: CsvFiles,
    schema: Schema = DAY_FILE_SCHEMA,
    tickers: Sequence[str] | None = None,
    ignore_ids: bool = False,
) -> DataFrame:
    """Read the `schema` columns present in the files, filling missing optional columns with null.

    Source IDs are not comparable with synthetic IDs. If any file lacks `row_id`, or `ignore_ids`
    is set, all lines therefore get synthetic IDs ordered by file date, then line number.
    Otherwise, a line with a null ID gets the lowest deduplication priority.
    """
    lines = require_columns(scan_dated_files(files, schema), REQUIRED_COLUMNS)
    lines = filter_by_values(lines, "ticker", tickers)
    if ignore_ids or not files.all_have("row_id") or "row_id" not in lines.columns:
        date_bits = F.shiftleft(F.unix_date("file_date").cast("bigint"), _LINE_BITS)
        lines = add_line_numbers(lines, "row_id").withColumn(
            "row_id", date_bits + F.col("row_id")
        )
    types = {
        field.name: field.dataType
        for field in to_struct_type(schema)
        if field.name != "row_id"
    }
    columns = [name for name in types if name in (*lines.columns, *OPTIONAL_COLUMNS)]
    null_columns = {
        name: F.lit(None).cast(types[name])
        for name in columns
        if name not in lines.columns
    }
    row_id = F.coalesce("row_id", F.lit(-(2**63))).alias("row_id")
    return lines.withColumns(null_columns).select(
        row_id, *map(quoted, columns), "file_date"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `date`, drop lines without a ticker or valid date, and null out non-finite values."""
    lines = lines.withColumnsRenamed(COLUMN_RENAMES).filter("ticker IS NOT NULL")
    finite_columns = {
        name: finite_or_null(name) for name, dtype in lines.dtypes if dtype == "double"
    }
    parsed = with_column_computed_once(lines, "date", day_as_written("date")).filter(
        "date IS NOT NULL"
    )
    return parsed.withColumns(finite_columns)


def to_bars(lines: DataFrame) -> DataFrame:
    """Deduplicate lines to one bar per ticker and date. Eagerly counts lines to detect hot keys."""
    hot_keys = find_hot_keys(lines, ["ticker"])
    lines = deduplicate_hot_keys(parse_lines(lines), hot_keys, ["date"], "row_id")
    return deduplicate_daily_lines(
        repartition_by_row_count(lines, hot_keys.total_rows, "ticker")
    )


def deduplicate_daily_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate parsed lines into bars. `ticker_date_window` reuses this shuffle and sort."""
    next_date = F.lead("date").over(
        Window.partitionBy("ticker").orderBy("date", "row_id")
    )
    return (
        lines.withColumn("_next", next_date).filter("NOT _next <=> date").drop("_next")
    )


def with_returns(bars: DataFrame) -> DataFrame:
    """Add the ticker's previous close, regardless of date gaps, and the four return columns."""
    previous_close = F.lag("close").over(ticker_date_window())
    return bars.withColumn("previous_close", previous_close).withColumns(
        _return_expressions()
    )


def with_volatilities(bars: DataFrame) -> DataFrame:
    """Add the four rolling volatilities (not annualised) to bars with returns."""
    window = ticker_date_window()
    return bars.withColumns(
        {
            name: rolling_std(column, size, window)
            for name, (column, size) in VOLATILITY_SPECS.items()
        }
    )


def compute_latest_measures(
    bars: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest bar per key, with its nine measures and any `extra_aggs`.

    Uses one aggregation per key instead of evaluating a sliding window for every bar.
    """
    latest_first = Window.partitionBy(*keys).orderBy(F.desc("date"))
    # Use string columns as grouping keys, because aggregating them would force a sort-based plan.
    string_columns = [
        name for name, dtype in bars.dtypes if dtype == "string" and name not in keys
    ]
    ranked = bars.withColumns(
        {
            "previous_close": F.lead("close").over(latest_first),
            "age": F.row_number().over(latest_first),
            **{
                name: F.first(quoted(name)).over(expanding_window(latest_first))
                for name in string_columns
            },
        }
    ).withColumns(_return_expressions())
    value_columns = [
        name for name in ranked.columns if name not in (*keys, *string_columns, "age")
    ]
    return ranked.groupBy(*keys, *map(quoted, string_columns)).agg(
        *[
            F.expr(f"min_by({name}, age) AS {name}")
            for name in map(quoted, value_columns)
        ],
        *[
            stddev_if_complete(
                F.expr(f"if(age <= {size}, {column}, NULL)"), size
            ).alias(name)
            for name, (column, size) in VOLATILITY_SPECS.items()
        ],
        *extra_aggs,
    )


def _return_expressions() -> dict[str, Column]:
    return {
        "simple_return": returns.simple_return("close", "dividends", "previous_close"),
        "log_return": returns.log_return("close", "dividends", "previous_close"),
        "overnight_log_ret": returns.overnight_log_return(
            "open", "dividends", "previous_close"
        ),
        "today_log_ret": returns.intraday_log_return("open", "close"),
    }
