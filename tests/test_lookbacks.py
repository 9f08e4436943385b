import pytest
from pyspark.sql import functions as F

from tests import markets
from tests.awkward import days
from tests.compare import assert_same_rows
from tests.stages import recorded_stages
from tickloom.plans.snapshots.point_in_time import (
    compute_published_snapshots,
    replay_snapshots,
    to_versions,
)
from tickloom.session import default_setting


@pytest.mark.parametrize("lookback_days", [3, 90, 130])
def test_snapshots_match_replay_and_shuffle_rows_at_most_twice(spark, lookback_days):
    prices = markets.generate_daily_prices(spark, 4, 300).withColumn(
        "copy", F.explode(F.lit([0, 1, 2]))
    )
    delay_sql = (
        "if(pmod(hash(row_id, copy), 25) = 0 OR copy > 0, hash(copy, row_id) % 120, 0)"
    )
    close_sql = "CASE WHEN row_id % 397 = 0 THEN 0 WHEN ticker = 'T0' THEN 7 ELSE close + copy END"
    overrides = {
        "file_date": F.expr(f"date_add(file_date, {delay_sql})"),
        "close": F.expr(close_sql),
        "row_id": F.expr("3 * row_id + copy"),
    }
    versions = to_versions(prices.withColumns(overrides).drop("copy"))
    calendar = days("2001-01-10", 285, weekdays_only=False)
    small_batches = default_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "90"
    )
    with small_batches, recorded_stages(spark) as stages:
        actual = compute_published_snapshots(
            versions, calendar, lookback_days
        ).toArrow()
    assert sum(stage.rows_shuffled for stage in stages) <= 2 * versions.count()
    requests = versions.filter(F.col("date").between(calendar[0], calendar[-1]))
    requests = requests.selectExpr("ticker", "date AS as_of").distinct()
    assert_same_rows(actual, replay_snapshots(versions, requests, lookback_days))
