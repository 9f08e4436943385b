import datetime as dt
import gzip
import warnings

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.files import read_gzip_lines, write_file
from tickloom import storage
from tickloom.operators.tables import create_small_dataframe
from tickloom.sources import delimited
from tickloom.sources.dated import (
    DateOutOfBoundsWarning,
    find_dated_files_df,
    find_dated_files,
    list_dated_files,
    read_dated_csv,
)
from tickloom.sources.delimited import read_csv, read_csv_by_name, read_written_csv
from tickloom.sources.files import read_files, read_table
from tickloom.sources.sinks import (
    read_sorted_with_position,
    write_csv_folders,
    write_sorted,
)
from tickloom.sources.stored import StoredTable

ROWS = [
    {"name": ' The "Best", Inc. ', "price": 1.5, "volume": 2**33},
    {"name": "NA", "price": None, "volume": 0},
    {"name": "back\\slash 商事", "price": -1e-7, "volume": None},
]
SCHEMA = "name string, price double, volume bigint"
FILE_NAMES = ["a.csv", "a.CSV", "a.csv.gz", "a.Parquet", "100% a.feather"]


@pytest.mark.parametrize("name", FILE_NAMES)
@pytest.mark.parametrize("schema", [None, SCHEMA])
def test_all_file_formats_return_same_rows(spark, tmp_path, name, schema):
    df = read_table(spark, write_file(tmp_path / name, ROWS), schema)
    assert [row.asDict() for row in df.collect()] == ROWS


@pytest.mark.parametrize(
    ("name", "options"), [("a.csv.gz", {}), ("a.csv", {"multiLine": "true"})]
)
def test_reads_multiline_quoted_fields(spark, tmp_path, name, options):
    path = write_file(tmp_path / name, [{"text": "two\nlines", "number": 1}])
    assert read_table(spark, path, **options).collect() == [("two\nlines", 1)]


def test_integers_written_as_floats_are_parsed_losslessly(spark, tmp_path):
    volumes = [1200.0, 2**62 + 1, -5, 12.5, "n/a", 2**63]
    path = write_file(tmp_path / "a.csv", [{"volume": volume} for volume in volumes])
    rows = read_table(spark, path, "volume bigint").collect()
    assert [row.volume for row in rows] == [1200, 2**62 + 1, -5, None, None, None]


def test_missing_and_unsupported_files_raise_distinct_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="file does not exist"):
        read_table(spark, f"{tmp_path}/absent.csv")
    with pytest.raises(ValueError, match="unsupported file type"):
        read_table(spark, write_file(tmp_path / "a.txt", ROWS))


@pytest.mark.parametrize("name", ["p[1].csv", "p{1,2}.parquet", "p*.feather"])
def test_glob_characters_in_path_are_treated_literally(spark, tmp_path, name):
    write_file((tmp_path / name).with_stem("p1"), ROWS[:1])
    assert read_table(spark, write_file(tmp_path / name, ROWS)).count() == len(ROWS)


def test_hidden_file_is_rejected_by_read_table_but_accepted_by_read_files(
    spark, tmp_path
):
    path = write_file(tmp_path / "_x.csv", ROWS)
    with pytest.raises(ValueError, match="use read_files"):
        read_table(spark, path, SCHEMA)
    assert read_files(spark, path, SCHEMA).rows().count() == len(ROWS)


def test_feather_schemas_merge_losslessly_or_raise(spark, tmp_path):
    write_file(tmp_path / "all.feather/1.feather", [{"a": 1}])
    write_file(tmp_path / "all.feather/2.feather", [{"b": "x", "a": 1.5}])
    rows = read_table(spark, f"{tmp_path}/all.feather").select("a", "b").collect()
    assert sorted(rows) == [(1.0, None), (1.5, "x")]
    write_file(tmp_path / "all.feather/3.feather", [{"a": "text"}])
    with pytest.raises(ValueError, match="do not fit one schema"):
        read_table(spark, f"{tmp_path}/all.feather")


def test_large_file_is_decoded_in_chunks(spark, tmp_path):
    path = write_file(tmp_path / "a.csv", [{"n": n} for n in range(10_000)])
    decoded = read_files(spark, path, "n int").reported()
    assert sorted(row.n for row in decoded.rows().collect()) == list(range(10_000))
    assert decoded.parts.agg(F.max(F.size("rows"))).first()[0] < 5_000
    assert decoded.reports().select("status", "row_count").collect() == [("ok", 10_000)]


def test_bad_files_are_reported_without_blocking_valid_files(spark, tmp_path, caplog):
    valid_paths = [write_file(tmp_path / name, ROWS) for name in FILE_NAMES]
    # Deliberately corrupt files: truncated, empty, or not UTF-8.
    corrupt_files = {
        f"cut {name}": (tmp_path / name).read_bytes()[:-12] for name in FILE_NAMES
    }
    corrupt_files |= {
        "empty.csv": b"",
        "empty.csv.gz": b"",
        "latin.csv": b"name\ncaf\xe9\n",
    }
    for name, content in corrupt_files.items():
        (tmp_path / name).write_bytes(content)
    expected_statuses = {f"{tmp_path}/{name}": "corrupt" for name in corrupt_files}
    expected_statuses |= {
        write_file(tmp_path / "a.txt", ROWS): "unsupported",
        f"{tmp_path}/no.txt": "missing",
    }

    decoded = read_files(spark, [*valid_paths, *expected_statuses], SCHEMA).reported()
    assert (
        dict(decoded.problems().select("path", "status").collect()) == expected_statuses
    )
    rows = [(path, *row.values()) for path in valid_paths for row in ROWS]
    assert_same_rows(
        decoded.rows(), create_small_dataframe(spark, rows, f"path string, {SCHEMA}")
    )
    assert f"file does not exist: {tmp_path}/no.txt (1 in all)" in caplog.messages
    assert len(caplog.messages) == 3


def test_csv_decoding_matches_columns_by_name_and_nulls_invalid_numbers(
    spark, tmp_path
):
    lines = [
        "\ufeffvolume,extra,price",
        "1200.0,x,n/a",
        "12.5,x, 2 ",
        "1e400,x,inf",
        f"{2**63},,",
    ]
    (tmp_path / "a.csv").write_bytes("\r\n".join(lines).encode())
    rows = (
        read_files(spark, f"file:{tmp_path}/a.csv", SCHEMA)
        .rows()
        .drop("path")
        .collect()
    )
    assert rows == [
        (None, None, 1200),
        (None, 2.0, None),
        (None, None, None),
        (None, None, None),
    ]


def test_csv_files_with_different_headers_are_unioned_by_name(spark, tmp_path):
    paths = [
        write_file(tmp_path / "1.csv.gz", [{"a": 1, "b": 2}]),
        write_file(tmp_path / "2.csv.gz", [{"b": 4, "unknown": 0, "a": 3, "c": 5}]),
    ]
    df = read_csv_by_name(spark, paths, "a int, b int, c int, never int")
    assert df.columns == ["a", "b", "c"] and sorted(df.collect()) == [
        (1, 2, None),
        (3, 4, 5),
    ]
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_csv(spark, paths[0], "b int, a int").collect()


@pytest.mark.parametrize("name", ["a.csv", "a.csv.gz"])
@pytest.mark.parametrize("header", ["\ufeffb,x,a", 'b,,"a"', "b,A,a", "b,b,a"])
def test_csv_headers_allow_byte_order_mark_and_blank_or_duplicate_names(
    spark, tmp_path, name, header
):
    content = f"{header}\r\n2,0,one\r\n\r\n".encode()
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    df = read_csv_by_name(spark, [f"{tmp_path}/{name}"], "a string, b int")
    assert df.collect() == [("one", 2)]


@pytest.fixture
def template(tmp_path):
    valid_names = [
        "2014/12/20141231.csv",
        "2015/01/20150102.csv",
        "2015/01/20150105.csv",
    ]
    invalid_names = [
        "2015/01/old_20150102.csv",
        "2015/01/20150199.csv",
        "2014/01/20150103.csv",
    ]
    for name in [
        *valid_names,
        *invalid_names,
        "2015/01/notes.csv",
        "2015/01/20150106.csv.tmp",
    ]:
        write_file(tmp_path / "feed 20120630" / name, ROWS)
    return f"{tmp_path}/feed 20120630/{{YYYY}}/{{MM}}/{{YYYYMMDD}}.csv"


def test_lists_only_files_matching_date_template(spark, tmp_path, template):
    expected_dates = ["2014-12-31", "2015-01-02", "2015-01-05"]
    assert [
        str(file.day) for file in list_dated_files(spark, template)
    ] == expected_dates
    recursive_matches = list_dated_files(spark, f"{tmp_path}/**/{{YYYYMMDD}}.csv")
    assert [str(file.day) for file in recursive_matches] == sorted(
        [*expected_dates, "2015-01-03"]
    )
    assert (
        recursive_matches[0]
        == list_dated_files(spark, f"{tmp_path}/*/*/*/{{YYYYMMDD}}.csv")[0]
    )


def test_distributed_file_listing_matches_driver_listing(spark, template):
    with pytest.warns(DateOutOfBoundsWarning):
        files_df = find_dated_files_df(spark, template, 20150101, 20150106)
    assert sorted(files_df.collect()) == find_dated_files(
        spark, template, 20150101, 20150105
    )


@pytest.mark.parametrize("period", [(20000102, 20150102), (20150102, 20150106)])
def test_date_range_out_of_bounds(spark, template, period):
    with pytest.warns(DateOutOfBoundsWarning):
        files = find_dated_files(spark, template, *period)
    with pytest.raises(ValueError, match="out of bounds"):
        find_dated_files(spark, template, *period, "raise")
    with warnings.catch_warnings(action="error", category=DateOutOfBoundsWarning):
        assert (
            find_dated_files(spark, template, *period, "ignore") == files
            and len(files) == 2
        )


def test_date_range_in_bounds(spark, template):
    assert (
        len(find_dated_files(spark, template, 20000103, dt.date(2015, 1, 5), "raise"))
        == 3
    )
    with pytest.raises(FileNotFoundError, match="no file to read"):
        find_dated_files(spark, template, 20150103, 20150104)
    with pytest.raises(ValueError, match="on_out_of_bounds"):
        find_dated_files(spark, template, 20150102, 20150102, "RAISE")


@pytest.mark.parametrize(
    "direct_headers", [0, 9], ids=["headers in tasks", "headers directly"]
)
def test_read_dated_csv_handles_empty_files_directories_and_spaces_in_names(
    spark, tmp_path, monkeypatch, direct_headers
):
    monkeypatch.setattr(delimited, "MAX_DIRECT_HEADERS", direct_headers)
    write_file(tmp_path / "day 20150102.csv.gz", [{"a": 1}])
    write_file(tmp_path / "day 20150105.csv.gz/part-00000-19991231.csv.gz", [{"a": 2}])
    (tmp_path / "day 20150106.csv.gz").touch()
    df = read_dated_csv(
        spark, f"{tmp_path}/day {{YYYYMMDD}}.csv.gz", 20150101, 20150106, "a int"
    )
    assert sorted(df.collect()) == [(1, dt.date(2015, 1, 2)), (2, dt.date(2015, 1, 5))]


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    strings = [
        "",
        None,
        " padded ",
        'quote " and, comma',
        "two\nlines",
        "back\\",
        "NA",
        "#note",
    ]
    numbers = [
        0.1 + 0.2,
        1e-300,
        -0.0,
        None,
        float("inf"),
        float("nan"),
        2.0**60,
        1 / 3,
    ]
    df = create_small_dataframe(
        spark, zip(strings, numbers, strict=True), "text string, number double"
    )
    folders = write_csv_folders(
        df.withColumn("to", F.lit("a b/c=1%")), str(tmp_path), "to"
    )
    assert folders == [f"{tmp_path}/a b/c=1%"]
    assert_same_rows(read_written_csv(spark, folders, df.schema), df, rel=0, abs=0)


def test_second_write_overwrites_only_target_folders(spark, tmp_path):
    def write_rows(rows, expected=()):
        write_csv_folders(
            create_small_dataframe(spark, rows, "to string, a int, b int"),
            str(tmp_path),
            "to",
            expected,
        )

    write_rows([("kept", 1, 1), ("replaced", 2, 2), ("emptied", 3, 3)])
    write_rows([("replaced", 4, 4)], expected=["emptied", "new/empty"])
    assert read_gzip_lines(tmp_path / "kept") == ["a,b", "1,1"]
    assert read_gzip_lines(tmp_path / "replaced") == ["a,b", "4,4"]
    assert (
        read_gzip_lines(tmp_path / "emptied")
        == read_gzip_lines(tmp_path / "new/empty")
        == ["a,b"]
    )
    for invalid_folder in ("../kept", "/kept", "."):
        with pytest.raises(ValueError, match="not a plain relative folder"):
            write_rows([(invalid_folder, 5, 5)])


def test_rerun_job_count_does_not_scale_with_folder_count(spark, tmp_path):
    def count_rerun_jobs(num_folders: int) -> int:
        root = f"{tmp_path}/{num_folders}"
        df = spark.range(num_folders).selectExpr("string(id) AS to", "id")
        write_csv_folders(df.withColumn("id", F.lit(-1)), root, "to")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", root)
        write_csv_folders(df, root, "to", expected=df.select("to"))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert read_gzip_lines(tmp_path / f"{num_folders}/1") == ["id", "1"]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(root))

    assert 0 < count_rerun_jobs(40) <= count_rerun_jobs(2) + 1
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_write_sorted_produces_ordered_balanced_files_with_skewed_key(spark, tmp_path):
    df = spark.range(5_000).selectExpr("if(id % 2 = 0, 7, hash(id)) AS key", "id")
    write_sorted(df, [F.col("key"), F.col("id")], f"{tmp_path}/out")
    parts = [
        parquet.read_table(path).to_pylist()
        for path in sorted(tmp_path.glob("out/part-*"))
    ]
    written_rows = [tuple(row.values()) for part in parts for row in part]
    assert written_rows == sorted(df.collect()) and max(map(len, parts)) < 1_500
    numbered_rows = sorted(
        read_sorted_with_position(spark, f"{tmp_path}/out").collect()
    )
    assert numbered_rows == [
        (position, *row) for position, row in enumerate(written_rows, 1)
    ]


def test_stored_table_upserts_are_idempotent_across_compaction(spark, tmp_path):
    schema = "key int, value string"
    table = StoredTable(spark, str(tmp_path), schema, ["key"], max_layers=2)
    expected = {}
    assert table.read().count() == 0 and table.last_batch() == -1
    for batch_id, updates in enumerate(
        [{1: "a", 2: "b"}, {2: None}, {}, {1: "c", 3: "d"}, {3: "e"}]
    ):
        table.write(create_small_dataframe(spark, updates.items(), schema), batch_id)
        table.write(create_small_dataframe(spark, [(9, "repeat")], schema), batch_id)
        expected |= updates
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert table.read(
        create_small_dataframe(spark, [(3,), (3,)], "key int")
    ).collect() == [(3, "e")]


def test_compaction_applies_retention_filter_to_appended_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint", max_layers=2)
    for batch_id in range(3):
        table.write(
            spark.range(batch_id, batch_id + 2), batch_id, retain=F.col("id") > 0
        )
    assert sorted(row.id for row in table.read().collect()) == [1, 1, 2, 2, 3]


def test_stored_table_limits_write_amplification_and_prunes_buckets(spark, tmp_path):
    def open_table() -> StoredTable:
        return StoredTable(
            spark, str(tmp_path), "key int, value bigint", bucket_by="key"
        )

    open_table().write(
        spark.range(80_000).selectExpr("int(id % 50) key", "xxhash64(id) value"), 0
    )
    initial_files = set(tmp_path.glob("batch-*/*/part-*"))
    table = open_table()
    for batch_id in range(1, 41):
        table.write(
            spark.range(0, 10, 1, 1).selectExpr("-1 AS key", "id AS value"), batch_id
        )
    new_files = set(tmp_path.glob("batch-*/*/part-*")) - initial_files
    (bucket,) = {path.parent.name for path in new_files}
    assert (
        400 < sum(parquet.read_metadata(path).num_rows for path in new_files) <= 4 * 400
    )
    assert (
        len(new_files) - len(table.unused_folders()) <= 10
        and table.read().count() == 80_400
    )

    for path in initial_files:
        if path.parent.name != bucket:
            # Deliberately corrupt the file so that reading any other bucket would fail.
            path.write_bytes(b"not parquet")
    assert (
        table.read(create_small_dataframe(spark, [(-1,)], "key bigint")).count() == 400
    )


def test_commit_log_rejects_conflicting_commit(spark, tmp_path):
    writer_1, writer_2 = (storage.CommitLog(spark, str(tmp_path)) for _ in range(2))
    assert writer_1.latest() == writer_2.latest() == {}
    writer_1.add({"writer": 1})
    with pytest.raises(FileExistsError):
        writer_2.add({"writer": 2})
    assert (
        writer_2.latest()
        == storage.CommitLog(spark, str(tmp_path)).latest()
        == {"writer": 1}
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, tmp_path, monkeypatch):
    conf = {storage.CHECKPOINT_SETTING: str(tmp_path)}
    monkeypatch.setattr(spark.conf, "get", conf.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert storage.make_scratch_path(spark, "rows").startswith(str(tmp_path))
    conf.clear()
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.make_scratch_path(spark, "rows")
