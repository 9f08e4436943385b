"""Streaming jobs for history rows that may arrive out of order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.dates import DateLike, as_instant, to_utc_date
from tickloom.functions.windows import trailing_window
from tickloom.operators.ordered import apply_series_window
from tickloom.operators.skew import HotKeys, deduplicate_stream, find_hot_keys
from tickloom.operators.tables import repartition_by_row_count, union_all_by_name
from tickloom.plans.defaults import HOME_MARKET, STUDY_END, STUDY_START
from tickloom.plans.history.features import (
    FEATURE_LOOKBACK_ROWS,
    FEATURE_TABLE_SCHEMA,
    add_features,
    filter_by_country,
    in_period,
    time_order,
    parse_history_rows,
)
from tickloom.session import get_rows_per_task
from tickloom.sources.stored import StoredTable
from tickloom.storage import cached
from tickloom.streaming.job import StreamJob

_ROW_SCHEMA = "row_id bigint, ticker string, ts timestamp, close double, volume bigint"
_TAIL_SCHEMA = f"ticker string, tail array<struct<{_ROW_SCHEMA}>>"
_BAR_SCHEMA = """
    ticker string, date date, first_close double, high double, low double, last_close double,
    volume bigint, row_count bigint"""
_BAR_KEYS = ["ticker", "date"]
_BAR_INPUT_SCHEMA = (
    "ticker string, date date, ts timestamp, close double, volume bigint"
)

# Broadcast join keys only if their count is at most this fraction of the per-task row limit.
_BROADCAST_FRACTION = 1 / 4


class VolumeFeatures(StreamJob):
    """Incrementally updates the feature table. A late row also updates the next two rows.

    In-order rows need only their ticker's last two rows, which are stored separately. The stored
    history is read only when a batch contains a late row, and then only that ticker's bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        country: str = HOME_MARKET,
        start: DateLike = STUDY_START,
        end: DateLike = STUDY_END,
    ):
        super().__init__(spark, folder)
        self._country = country
        self._start = start
        self._end = end
        self._rows = StoredTable(
            spark, f"{folder}/rows", _ROW_SCHEMA, bucket_by="ticker"
        )
        self._tails = StoredTable(
            spark, f"{folder}/tails", _TAIL_SCHEMA, keys=["ticker"]
        )
        self._features = StoredTable(
            spark, f"{folder}/features", FEATURE_TABLE_SCHEMA, keys=["ticker", "row_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = parse_history_rows(filter_by_country(stream_df, self._country))
        return parsed_df.filter(F.col("ts") <= as_instant(self._end))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        row_count = batch_df.count()
        tails_df = self._tails.read(batch_df.select("ticker").distinct())
        min_ts_df = batch_df.groupBy("ticker").agg(F.min("ts").alias("earliest_new"))
        is_late = F.expr("earliest_new <= array_max(tail.ts)")
        with cached(
            min_ts_df.join(tails_df, "ticker").withColumn("late", is_late)
        ) as state_df:
            combined_df = union_all_by_name(
                [batch_df.withColumn("new", F.lit(True)), self._neighbours(state_df)]
            )
            hot_keys = find_hot_keys(combined_df, ["ticker"])
            self._features.write(
                self._revised_features(combined_df, hot_keys),
                batch_id,
                row_count=row_count,
            )
            self._rows.write(batch_df, batch_id, row_count=row_count)
            self._tails.write(
                _tails(batch_df.unionByName(state_df.select(F.inline("tail")))),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self._features.read()

    def _neighbours(self, state_df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows that the batch updates or needs for lookback.

        Shuffling the history to select only those rows would cost more than it saves.
        """
        late_df = state_df.filter("late").select("ticker", "earliest_new")
        late_count = late_df.count()
        if late_count > _BROADCAST_FRACTION * get_rows_per_task(self.spark):
            return self._rows.read_near(state_df.select("ticker"))
        tails_df = state_df.filter("NOT late").select(F.inline("tail"))
        if not late_count:
            return tails_df
        return tails_df.unionByName(
            _get_history_for_late_tickers(
                late_df, self._rows.read_near(late_df.select("ticker"))
            )
        )

    def _revised_features(self, df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        def recompute_features(series_df: DataFrame, window: WindowSpec) -> DataFrame:
            needs_update = F.bool_or("new").over(
                trailing_window(window, FEATURE_LOOKBACK_ROWS + 1)
            )
            return add_features(series_df.withColumn("revised", needs_update), window)

        features_df = apply_series_window(
            df, hot_keys, time_order(), FEATURE_LOOKBACK_ROWS, recompute_features
        )
        return features_df.filter("revised").filter(in_period(self._start, self._end))


def _get_history_for_late_tickers(
    late_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return each late ticker's rows at or after `earliest_new`, plus the two preceding rows."""
    joined_df = history_df.join(F.broadcast(late_df), "ticker")
    lookback_df = _get_tail_rows(joined_df.filter("ts < earliest_new"))
    return (
        joined_df.filter("ts >= earliest_new")
        .unionByName(lookback_df)
        .drop("earliest_new")
    )


def _get_tail_rows(df: DataFrame) -> DataFrame:
    """Return each ticker's last two rows. Each task applies the limit before the shuffle."""
    newest_first = Window.partitionBy("ticker").orderBy(
        *[col.desc() for col in time_order()]
    )
    ranked_df = df.withColumn("from_end", F.row_number().over(newest_first))
    return ranked_df.filter(f"from_end <= {FEATURE_LOOKBACK_ROWS}").drop("from_end")


def _tails(df: DataFrame) -> DataFrame:
    return (
        _get_tail_rows(df)
        .groupBy("ticker")
        .agg(F.collect_list(F.struct("*")).alias("tail"))
    )


def daily_bars(history_df: DataFrame) -> DataFrame:
    """Deduplicate streaming or batch history and aggregate to one bar per ticker and UTC day."""
    return _aggregate_bars(deduplicate_stream(_select_bar_inputs(history_df)))


def _select_bar_inputs(history_df: DataFrame) -> DataFrame:
    df = (
        parse_history_rows(history_df)
        .filter("close IS NOT NULL")
        .withColumn("date", to_utc_date("ts"))
    )
    # Add zero to normalize -0.0 to 0.0; streaming state would treat them as distinct keys.
    return df.selectExpr(*_BAR_KEYS, "ts", "close + 0D AS close", "volume")


def _aggregate_bars(deduplicated_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return deduplicated_df.groupBy(*_BAR_KEYS).agg(
        F.expr("min(struct(ts, close)).close AS first_close"),
        F.expr("max(close) AS high"),
        F.expr("min(close) AS low"),
        F.expr("max(struct(ts, close)).close AS last_close"),
        F.expr("sum(volume) AS volume"),
        F.expr("count(*) AS row_count"),
        *extra_aggs,
    )


def _compute_changed_bars(df: DataFrame) -> DataFrame:
    """Return the bars with at least one input row that does not duplicate a `seen` row."""
    deduplicated_df = df.groupBy(*df.drop("seen").columns).agg(
        F.bool_or("seen").alias("seen")
    )
    return _aggregate_bars(deduplicated_df, F.bool_and("seen").alias("seen")).filter(
        "NOT seen"
    )


class DailyBars(StreamJob):
    """Incrementally updates `daily_bars` by re-aggregating affected bars from new and stored rows.

    Duplicates can arrive at any time, so all input rows are retained. They are stored in a table,
    where each batch reads only its own buckets and days; Spark's state store would need an entry
    per row and per bar.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = StoredTable(spark, f"{folder}/bars", _BAR_SCHEMA, keys=_BAR_KEYS)
        self._lines = StoredTable(
            spark, f"{folder}/lines", _BAR_INPUT_SCHEMA, bucket_by="ticker"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _select_bar_inputs(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        row_count = batch_df.count()
        last_batch_id = self._table.last_batch()
        if batch_id > last_batch_id:
            if self._lines.last_batch() != last_batch_id:
                raise ValueError(
                    f"{self.folder} lacks the lines of its bars and has to be rebuilt"
                )
            self._store_bars(batch_df, batch_id, row_count)
        # Write the input rows last, or a replayed batch would treat its own rows as duplicates.
        self._lines.write(batch_df, batch_id, row_count=row_count)

    def read(self) -> DataFrame:
        return self._table.read()

    def _store_bars(self, batch_df: DataFrame, batch_id: int, row_count: int) -> None:
        batch_keys_df = batch_df.select(*_BAR_KEYS)
        stored_df = self._lines.read_near(batch_keys_df).withColumn("seen", F.lit(True))
        if row_count <= _BROADCAST_FRACTION * get_rows_per_task(self.spark):
            stored_df = stored_df.join(
                F.broadcast(batch_keys_df), _BAR_KEYS, "left_semi"
            )
        combined_df = batch_df.withColumn("seen", F.lit(False)).unionByName(stored_df)
        hot_keys = find_hot_keys(combined_df, ["ticker"])
        # Both aggregations share one shuffle, except for hot keys, which need map-side aggregation.
        non_hot_df = combined_df.filter(~hot_keys.holds()) if hot_keys else combined_df
        bars_df = _compute_changed_bars(
            repartition_by_row_count(non_hot_df, hot_keys.total_rows, "ticker")
        )
        if hot_keys:
            bars_df = bars_df.unionByName(
                _compute_changed_bars(combined_df.filter(hot_keys.holds()))
            )
        self._table.write(bars_df, batch_id, row_count=row_count)
