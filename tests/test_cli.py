import datetime as dt

from tests.compare import assert_same_rows, run_sql_definition
from tests.files import read_gzip_lines, write_day_files, write_file
from tickloom.cli import main
from tickloom.plans.prices.ingest import price_table
from tickloom.registry import discover_queries
from tickloom.sources.tables import load_table
from tickloom.streaming.prices import LatestRisk


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())


def test_snapshot(spark, tmp_path):
    prices = {
        "open": 1,
        "close": 2,
        "dividends": 0,
        "brand_name": "b",
        "country": "usa",
    }
    rows = [
        {"date": 20150102, "ticker": ticker, "day high": 3} | prices for ticker in "ABC"
    ]
    path_template = write_day_files(tmp_path, {dt.date(2015, 1, 2): rows})
    options = ["--tickers", "A", "C", "--keep", "`day high` double"]
    main(["snapshot", path_template, "20150102", f"{tmp_path}/out", *options])
    header, *lines = read_gzip_lines(tmp_path / "out/file_date=20150102")
    source_columns = (
        "date,ticker,open,close,volume,dividends,stock_splits,industry,day high"
    )
    assert header.startswith(f"{source_columns},previous_close,")
    assert sorted(line.split(",")[1:9:7] for line in lines) == [
        ["A", "3.0"],
        ["C", "3.0"],
    ]


def test_backfill(spark, awkward_dir, tmp_path):
    main(["backfill", awkward_dir, "2015-01-01", "2015-01-02", str(tmp_path)])
    assert len(list(tmp_path.glob("file_date=*"))) == 2


def test_merge_ingests_only_new_files_and_upserts_corrections(spark, tmp_path):
    prices = {
        "open": 1,
        "volume": 1,
        "dividends": 0,
        "stock splits": 0,
        "industry_tag": "x",
    }
    for day, close in ((2, 5.0), (5, 6.0)):
        row = {"date": 20150102, "ticker": "A", "close": close} | prices
        path_template = write_day_files(tmp_path, {dt.date(2015, 1, day): [row]})
        main(["merge", f"{tmp_path}/table", path_template, "20150101", f"2015010{day}"])
    table = price_table(spark, f"{tmp_path}/table")
    assert table.read().select("close", "deliveries").collect() == [(6.0, 2)]


def test_stream(spark, awkward_dir, tmp_path):
    load_table(spark, awkward_dir, "daily_prices").write.parquet(f"{tmp_path}/in")
    main(["stream", "latest-risk", f"{tmp_path}/in", f"{tmp_path}/job"])
    result = LatestRisk(spark, f"{tmp_path}/job").read()
    assert_same_rows(result, run_sql_definition(awkward_dir, "latest_risk"))


def test_features(spark, tmp_path, capsys):
    row = {
        "Date": "2020-01-01",
        "Ticker": "XYZ",
        "Country": "japan",
        "Close": 1,
        "Volume": 2,
    }
    path = write_file(tmp_path / "prices.csv", [row])
    main(["features", path, "--country", "japan", "--end", "2020-01-01"])
    assert "XYZ" in capsys.readouterr().out


def test_query(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "exchange_list_validation",
            awkward_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 60
