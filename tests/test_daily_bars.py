import pytest

from tests import markets
from tests.compare import assert_same_rows
from tests.stops import stopped_at_commit
from tickloom.streaming.history import DailyBars, daily_bars
from tickloom.streaming.job import read_table_stream


@pytest.mark.parametrize("stop", [3, 4])
def test_large_batches_resume_after_failure_without_state_store(
    spark, tmp_path, small_tasks, small_pieces, stop
):
    many_tickers_df = markets.history(spark, 60, 10)
    many_days_df = markets.history(spark, 1, 300)
    batches = [
        many_tickers_df.filter("row_id % 3 > 0"),
        many_tickers_df.union(many_days_df).union(many_days_df),
        many_days_df.limit(20),
    ]
    for batch_df in batches:
        batch_df.coalesce(1).write.parquet(f"{tmp_path}/in", mode="append")
    stream = read_table_stream(
        spark, f"{tmp_path}/in", "price_history", files_per_batch=1
    )
    job = DailyBars(spark, f"{tmp_path}/job")
    with stopped_at_commit(stop):
        job.catch_up(stream)
    assert_same_rows(
        job.catch_up(stream), daily_bars(many_tickers_df.union(many_days_df))
    )
    assert not (tmp_path / "job/_checkpoint/state").exists()
