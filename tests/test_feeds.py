import datetime as dt

import pyarrow as pa
import pytest
from pyarrow import parquet

from tests.compare import assert_same_rows
from tests.files import write_file
from tests.inbox import read_delivered_rows, read_decodable_files
from tickloom.functions.paths import FORMATS
from tickloom.plans.feeds import queries
from tickloom.plans.feeds.inbox import PRICE_FILE_SCHEMA, union_day_files
from tickloom.sources.delimited import to_struct_type


@pytest.mark.parametrize(
    ("query", "suffix"), [("scan_by_extension", ""), ("scan_feather", "feather")]
)
def test_decoded_rows_match_reference_reader(spark, data_dir, query, suffix):
    actual = getattr(queries, query)(spark, data_dir).toArrow()
    expected = [
        row
        for row in read_delivered_rows(data_dir)
        if row["path"].lower().endswith(suffix)
    ]
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))


def test_read_report(spark, data_dir):
    decodable_files = read_decodable_files(data_dir)
    schema_columns = set(to_struct_type(PRICE_FILE_SCHEMA).names)
    expected = []
    for file in parquet.read_table(f"{data_dir}/inbox_files.parquet").to_pylist():
        path = file["path"]
        file_format = next(
            (name for name in FORMATS if path.lower().endswith(f".{name}")), None
        )
        if path in decodable_files:
            header, rows = decodable_files[path]
            schema_drift = len(schema_columns - set(header)), len(
                set(header) - schema_columns
            )
            expected.append(
                (path, file_format, "ok", len(rows), ",".join(header), *schema_drift)
            )
        else:
            status = (
                "missing"
                if file["content"] is None
                else "corrupt" if file_format else "unsupported"
            )
            expected.append((path, file_format, status, None, None, None, None))
    assert sorted(queries.file_read_report(spark, data_dir).collect()) == sorted(
        expected
    )


def test_day_files_are_unioned_by_name_within_date_range(spark, tmp_path, caplog):
    record = {"date": "2015-01-02 00:00:00+09:00", "ticker": "NA", "stock splits": 2}
    write_file(tmp_path / "a/20150102.prices.csv.gz", [record])
    write_file(tmp_path / "a/old_20150102.prices.csv.gz", [record])
    write_file(
        tmp_path / "b/c/20141231.prices.csv.gz",
        [{"lot size": 9, "ticker": "B", "date": "?"}],
    )
    for day in ("20150101", "20150105"):
        # Deliberately corrupt. Only the file within the date range should be reported.
        (tmp_path / f"a/{day}.prices.csv.gz").write_bytes(b"not gzip")
    template = f"{tmp_path}/**/{{YYYYMMDD}}.prices.csv.gz"

    df = union_day_files(spark, template, 20141231, 20150102)
    df = df.select("file_date", "date", "ticker", "stock_splits", "lot_size")
    assert sorted(df.collect()) == [
        (dt.date(2014, 12, 31), None, "B", None, 9),
        (dt.date(2015, 1, 2), dt.date(2015, 1, 2), "NA", 2.0, None),
    ]
    assert "20150101.prices.csv.gz (1 in all)" in caplog.text
    with pytest.raises(FileNotFoundError, match="no file to read"):
        union_day_files(spark, template, 20140101, 20140102)
