import pytest

from tests import markets
from tests.compare import assert_same_rows
from tests.stages import recorded_stages
from tickloom.plans.history.features import feature_table
from tickloom.streaming.history import VolumeFeatures
from tickloom.streaming.job import read_table_stream


@pytest.mark.parametrize("tickers", [40, 80])
def test_large_late_batch_shuffles_each_row_once(spark, tmp_path, small_tasks, tickers):
    history = markets.history(spark, tickers, 4_000 // tickers)
    job_dir = f"{tmp_path}/job"
    in_first_batch = "if(ticker = 'T0', row_id < 2000, pmod(hash(row_id), 2) = 0)"
    for condition in (in_first_batch, f"NOT {in_first_batch}"):
        history.filter(condition).write.parquet(f"{tmp_path}/in", mode="append")
        stream = read_table_stream(spark, f"{tmp_path}/in", "price_history")
        with recorded_stages(spark) as stages:
            result = VolumeFeatures(spark, job_dir).catch_up(stream)
    assert sum(stage.rows_shuffled for stage in stages) < 1.5 * 4_000
    assert_same_rows(result, feature_table(history))
