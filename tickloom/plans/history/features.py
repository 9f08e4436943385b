"""Compute log returns, volume changes and lag features for each ticker.

The history includes intraday and duplicate rows, so the row count per ticker is unbounded. Lags
therefore use `apply_series_window`, which splits skewed tickers across multiple tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.columns import quoted
from tickloom.functions.dates import DateLike, as_instant, utc_instant
from tickloom.functions.numbers import finite_or_null, log_change, relative_change
from tickloom.operators.ordered import apply_series_window
from tickloom.operators.skew import HotKeys, find_hot_keys
from tickloom.operators.tables import (
    with_column_computed_once,
    filter_by_values,
    require_columns,
)
from tickloom.plans.defaults import HOME_MARKET, STUDY_END, STUDY_START
from tickloom.sources.delimited import CsvFiles, add_line_numbers, input_split_column
from tickloom.storage import materialize

HISTORY_FILE_COLUMNS = ("Date", "Ticker", "Country", "Close", "Volume")
HISTORY_FILE_SCHEMA = """
    row_id bigint, Date string, Ticker string, Country string, Close double, Volume bigint"""

TARGET = "log_returns"
VOLUME_FEATURES = ("volume", "lagged_volume", "volume_change", "lagged_volume_change")
FEATURES = (TARGET, *VOLUME_FEATURES)
FEATURE_TABLE_SCHEMA = """
    row_id bigint, ticker string, ts timestamp, log_returns double, volume bigint,
    volume_change double, lagged_volume bigint, lagged_volume_change double"""
FEATURE_TABLE_COLUMNS = tuple(
    field.split()[0] for field in FEATURE_TABLE_SCHEMA.split(",")
)

# `lagged_volume_change` requires a two-row lookback.
FEATURE_LOOKBACK_ROWS = 2


def read_history(
    spark: SparkSession, path: str, keep_other_columns: bool = False, **csv_options: str
) -> DataFrame:
    """Read a history CSV file or directory, optionally keeping extra columns as strings.

    If the input has no `row_id` column, rows are numbered by part file name, then line order.
    """
    files = CsvFiles(spark, [path])
    schema = HISTORY_FILE_SCHEMA
    if keep_other_columns:
        schema = files.with_other_columns(schema)
    history = files.read(schema, input_split_column(), **csv_options)
    if "row_id" not in require_columns(history, HISTORY_FILE_COLUMNS).columns:
        history = add_line_numbers(history, "row_id")
    history = history.select(
        "row_id", *map(quoted, history.drop("row_id", "_split").columns)
    )
    return history.withColumnsRenamed(
        {name: name.lower() for name in HISTORY_FILE_COLUMNS}
    )


def filter_by_country(history: DataFrame, country: str = HOME_MARKET) -> DataFrame:
    """Filter rows by exact match on `country`, including case and whitespace."""
    return history.filter(F.col("country") == country)


def in_period(start: DateLike = STUDY_START, end: DateLike = STUDY_END) -> Column:
    """Return a predicate for `start <= ts <= end`. Date-only bounds mean midnight UTC."""
    return F.col("ts").between(as_instant(start), as_instant(end))


def parse_history_rows(history: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `row_id`, `ticker`, `ts`, `close`, `volume` for rows with a ticker and valid date."""
    parsed = with_column_computed_once(
        history.filter("ticker IS NOT NULL"), "ts", utc_instant("date")
    )
    close = finite_or_null("close").alias("close")
    return parsed.filter("ts IS NOT NULL").select(
        "row_id", "ticker", "ts", close, "volume", *extra_columns
    )


def time_order() -> list[Column]:
    """Return oldest-first sort keys. Ties use descending `row_id`, as the file is newest first."""
    return [F.col("ts"), F.bitwise_not("row_id")]


def add_features(rows: DataFrame, series: WindowSpec) -> DataFrame:
    """Add the four derived features. Nulls are not forward-filled or backfilled."""
    return rows.withColumns(
        {
            "previous_close": F.lag("close").over(series),
            "lagged_volume": F.lag("volume").over(series),
            "twice_lagged_volume": F.lag("volume", 2).over(series),
        }
    ).withColumns(
        {
            "log_returns": log_change("close", "previous_close"),
            "volume_change": relative_change("volume", "lagged_volume"),
            "lagged_volume_change": relative_change(
                "lagged_volume", "twice_lagged_volume"
            ),
        }
    )


def feature_table(
    history: DataFrame,
    start: DateLike = STUDY_START,
    end: DateLike = STUDY_END,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute features for each parsed row in the date range, keeping rows with null features.

    Lags at the start of the range use earlier history. Pass `hot` to skip hot key detection if
    the skewed tickers are already known.
    """
    hot = find_hot_keys(history, ["ticker"]) if hot is None else hot
    rows = parse_history_rows(history).filter(F.col("ts") <= as_instant(end))
    return _with_features(rows, start, end, hot).select(*FEATURE_TABLE_COLUMNS)


def run_volume_features(
    spark: SparkSession,
    path: str,
    country: str = HOME_MARKET,
    tickers: Sequence[str] | DataFrame | None = None,
    start: DateLike = STUDY_START,
    end: DateLike = STUDY_END,
    keep_other_columns: bool = False,
) -> DataFrame:
    """Build one country's feature table from a history CSV file, optionally filtered by ticker.

    With `keep_other_columns`, source columns not already in the feature table are appended.
    """
    history = read_history(spark, path, keep_other_columns)
    history = filter_by_values(filter_by_country(history, country), "ticker", tickers)
    extra_columns = ["others"] if keep_other_columns else []
    extra_struct = F.struct(*map(quoted, history.drop(*FEATURE_TABLE_COLUMNS).columns))
    rows = parse_history_rows(
        history.withColumn("others", extra_struct), *extra_columns
    )
    rows = materialize(rows.filter(F.col("ts") <= as_instant(end)), "history")
    features = _with_features(rows, start, end, find_hot_keys(rows, ["ticker"]))
    return features.select(
        *FEATURE_TABLE_COLUMNS, *[f"{name}.*" for name in extra_columns]
    )


def filter_complete_rows(features: DataFrame) -> DataFrame:
    """Keep only rows in which all five features are present."""
    return features.dropna(subset=list(FEATURES))


def unpivot_features(features: DataFrame) -> DataFrame:
    """Unpivot the features into long format (`feature`, `value`), keeping null values."""
    return features.unpivot(
        ["row_id", "ticker", "ts"], list(FEATURES), "feature", "value"
    ).select("row_id", "feature", "ticker", "ts", "value")


def build_target_pairs(features: DataFrame) -> DataFrame:
    """Unpivot the volume features and pair each with the log return, dropping incomplete pairs."""
    # Unlike `unpivot`, a generator preserves the input partitioning.
    stack_args = ", ".join(f"'{name}', double({name})" for name in VOLUME_FEATURES)
    stack_expr = f"stack({len(VOLUME_FEATURES)}, {stack_args}) AS (feature, value)"
    pairs = features.dropna(subset=TARGET).selectExpr(
        "row_id", "ticker", "ts", TARGET, stack_expr
    )
    return pairs.dropna(subset="value").select(
        "row_id", "feature", "ticker", "ts", TARGET, "value"
    )


def _with_features(
    rows: DataFrame, start: DateLike, end: DateLike, hot: HotKeys
) -> DataFrame:
    features = apply_series_window(
        rows, hot, time_order(), FEATURE_LOOKBACK_ROWS, add_features
    )
    return features.filter(in_period(start, end))
