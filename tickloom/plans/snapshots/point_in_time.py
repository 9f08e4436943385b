"""Point-in-time daily snapshots and their restatements.

Running the daily job once per date would shuffle each line about sixty times. Instead, dates are
bucketed into periods, each line is replicated to every period whose lookback range includes it,
and each task computes all dates of one period for its tickers. A ticker is *settled* on a date if
the final version of every bar in its lookback window had already arrived; only unsettled dates can
have restatements.
"""

import datetime as dt
import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import quoted
from tickloom.functions.dates import is_in_dates
from tickloom.functions.windows import expanding_window
from tickloom.operators.lookback import lookback_join
from tickloom.operators.skew import HotKeys, find_hot_keys, deduplicate_hot_keys
from tickloom.operators.tables import (
    collect_distinct_dates,
    drop_columns,
    repartition_for_parallelism,
)
from tickloom.plans.defaults import LOOKBACK_DAYS
from tickloom.plans.prices.bars import (
    MEASURES,
    deduplicate_daily_lines,
    compute_latest_measures,
    ticker_date_window,
    parse_lines,
)
from tickloom.plans.prices.risk import ZERO_TOLERANCE
from tickloom.plans.snapshots.daily import DROPPED_COLUMNS, snapshot_columns
from tickloom.plans.snapshots.lookbacks import compute_snapshot_batch, rebatch_by_ticker
from tickloom.session import get_rows_per_task

RESTATED_MEASURES = ("log_return", "volatility_p21", "volatility_p60")

# Up to this many days, replaying every ticker is cheaper than partitioning by period.
_FEW_DAYS = 2


def to_versions(lines: DataFrame) -> DataFrame:
    """Parse daily file lines into typed bar versions for each ticker and date.

    Hot tickers are deduplicated to the last line per date and file. The functions below scan the
    result more than once, so materialize it first.
    """
    return deduplicate_hot_versions(
        extract_versions(lines), find_hot_keys(lines, ["ticker"])
    )


def extract_versions(lines: DataFrame) -> DataFrame:
    """Drop unused columns and parse the lines in a single scan (first step of `to_versions`)."""
    return parse_lines(drop_columns(lines, DROPPED_COLUMNS))


def deduplicate_hot_versions(versions: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Keep each hot ticker's last line per date and file (second step of `to_versions`)."""
    return deduplicate_hot_keys(versions, hot_keys, ["date", "file_date"], "row_id")


def find_nonempty_snapshot_dates(
    versions: DataFrame, dates: Sequence[dt.date], lookback_days: int = LOOKBACK_DAYS
) -> list[dt.date]:
    """Return the sorted subset of `dates` that have a non-empty snapshot."""
    on_time = versions.filter(
        f"date_diff(date, file_date) BETWEEN 0 AND {lookback_days}"
    )
    return sorted(set(dates).intersection(collect_distinct_dates(on_time, "date")))


def compute_published_snapshots(
    versions: DataFrame, dates: Sequence[dt.date], lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute the daily job's output as of each of `dates`. Each task processes only one period."""
    if len(dates) <= _FEW_DAYS:
        requests = versions.filter(is_in_dates("date", dates)).selectExpr(
            "ticker", "date AS as_of"
        )
        return replay_snapshots(versions, requests.distinct(), lookback_days)

    output_columns = snapshot_columns(versions)
    null_measures = dict.fromkeys(MEASURES, F.lit(None).cast("double"))
    schema = (
        versions.withColumns(null_measures).select(*map(quoted, output_columns)).schema
    )

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_ticker(batches):
            yield compute_snapshot_batch(batch, lookback_days).select(output_columns)

    partitioned = _partition_by_period(versions, dates, lookback_days)
    return partitioned.sortWithinPartitions("ticker", "date", "row_id").mapInArrow(
        compute_partition, schema
    )


def replay_snapshots(
    versions: DataFrame, requests: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Recompute the daily job's row, if any, for each distinct `ticker` and `as_of` in `requests`."""
    snapshot_keys = ["ticker", "block", "as_of"]
    newest_first = Window.partitionBy(*snapshot_keys).orderBy(
        F.desc("date"), F.desc("row_id")
    )
    bars = (
        lookback_join(requests, versions, "ticker", lookback_days)
        .filter(f"date_diff(as_of, file_date) BETWEEN 0 AND {lookback_days}")
        .withColumn(
            "superseded", F.lag("date").over(newest_first).eqNullSafe(F.col("date"))
        )
        .filter("NOT superseded")
    )
    return (
        compute_latest_measures(bars, snapshot_keys)
        .filter("date = as_of")
        .select(snapshot_columns(versions))
    )


def find_restatements(
    versions: DataFrame, dates: Sequence[dt.date], lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return old and new values of the snapshot rows on `dates` that later files `added` or `changed`."""
    candidates = _select_unsettled_days(
        _build_corrected_bars(versions, lookback_days).filter(
            is_in_dates("date", dates)
        )
    )
    backdated_versions = versions.withColumn("file_date", F.least("file_date", "date"))

    def replay_with_prefix(source_versions: DataFrame, prefix: str) -> DataFrame:
        measure_exprs = [f"{name} AS {prefix}_{name}" for name in RESTATED_MEASURES]
        snapshots = replay_snapshots(source_versions, candidates, lookback_days)
        return snapshots.selectExpr(
            "date", "ticker", f"true AS has_{prefix}", *measure_exprs
        )

    change_condition = " OR ".join(
        f"isnull(old_{name}) != isnull(new_{name}) OR abs(old_{name} - new_{name}) > {ZERO_TOLERANCE}"
        for name in RESTATED_MEASURES
    )
    return (
        replay_with_prefix(backdated_versions, "new")
        .join(replay_with_prefix(versions, "old"), ["date", "ticker"], "left")
        .selectExpr(
            "date",
            "ticker",
            f"CASE WHEN has_old IS NULL THEN 'added' WHEN {change_condition} THEN 'changed' END AS change",
            *[
                f"{prefix}_{name}"
                for name in RESTATED_MEASURES
                for prefix in ("old", "new")
            ],
        )
        .filter("change IS NOT NULL")
    )


def _partition_by_period(
    versions: DataFrame, dates: Sequence[dt.date], lookback_days: int
) -> DataFrame:
    """Repartition by period and ticker hash, including each period's lookback rows.

    Rows on a period's own requested dates are flagged `wanted`. Periods are longer than the
    lookback window, so a version is replicated to at most two of them.
    """
    spark = versions.sparkSession
    total_days = (max(dates) - min(dates)).days + 1
    num_periods = max(1, total_days // (max(lookback_days, LOOKBACK_DAYS) + 1))
    offset = f"date_diff(date, DATE '{min(dates)}')"
    period_days = math.ceil(total_days / num_periods)
    own_period = f"floor({offset} / {period_days})"
    last_period = f"floor(({offset} + {lookback_days}) / {period_days})"
    replicated = versions.withColumn(
        "period", F.expr(f"explode(sequence({own_period}, {last_period}))")
    )
    replicated = replicated.filter(f"period BETWEEN 0 AND {num_periods - 1}")
    row_counts = dict(replicated.groupBy("period").count().collect())
    # About half of a task's rows serve only as lookback history.
    rows_per_task = min(
        2 * get_rows_per_task(spark),
        sum(row_counts.values()) / spark.sparkContext.defaultParallelism,
    )
    task_counts = [
        max(1, round(row_counts.get(period, 0) / max(rows_per_task, 1)))
        for period in range(num_periods)
    ]
    period = F.col("period").cast("int")
    partition_offset = F.lit(list(accumulate(task_counts, initial=0)))[period]
    partition_id = partition_offset + F.pmod(
        F.hash("ticker"), F.lit(task_counts)[period]
    )
    is_requested = is_in_dates("date", dates) & F.expr(f"period = {own_period}")
    return (
        replicated.repartitionById(sum(task_counts), partition_id)
        .withColumn("wanted", is_requested)
        .drop("period")
    )


def _build_corrected_bars(versions: DataFrame, lookback_days: int) -> DataFrame:
    """Build the corrected bars, flagging whether the ticker was `settled` on each bar's date."""
    # A late bar is not visible until its file arrives. An early bar drops out of the lookback
    # window with its file, so it stays unsettled for as long as its date is in the window.
    unsettled_until = F.expr(f"""CASE
        WHEN file_date > date THEN least(date_sub(file_date, 1), date_add(date, {lookback_days}))
        WHEN file_date < date THEN date_add(date, {lookback_days}) END""")
    cumulative_window = expanding_window(ticker_date_window())
    is_settled = F.coalesce(
        F.max(unsettled_until).over(cumulative_window) < F.col("date"), F.lit(True)
    )
    return deduplicate_daily_lines(
        repartition_for_parallelism(versions, "ticker")
    ).withColumn("settled", is_settled)


def _select_unsettled_days(bars: DataFrame) -> DataFrame:
    return bars.filter("NOT settled").selectExpr("ticker", "date AS as_of")
