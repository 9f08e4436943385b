import pytest

from tests import markets
from tests.stages import recorded_stages
from tickloom.plans.snapshots.backfill import backfill_snapshots
from tickloom.sources.sinks import write_csv_folders


def test_snapshot_rows_are_written_once_and_never_shuffled(spark, tmp_path):
    prices = markets.generate_daily_prices(spark, 200, 10).replace(
        "2001-01-05", "n/a", "date"
    )
    with recorded_stages(spark) as stages:
        snapshots = backfill_snapshots(prices, str(tmp_path))
    assert snapshots.count() == 1_800
    assert (
        len({part_file.parent for part_file in tmp_path.glob("file_date=*/part-*")})
        == 10
    )
    # Row versions are written and shuffled once; the empty date partition adds one header row.
    assert sum(stage.rows_written for stage in stages) == 2 * 1_800 + 1
    assert [stage.rows_shuffled for stage in stages if stage.rows_shuffled > 900] == [
        1_800
    ]


def test_write_rejects_rows_for_undeclared_partition(spark, tmp_path):
    df = spark.range(2).selectExpr("string(id) AS to", "id")
    with pytest.raises(Exception, match="rows for an unlisted folder: 1"):
        write_csv_folders(df, str(tmp_path), "to", filled=["0"])
