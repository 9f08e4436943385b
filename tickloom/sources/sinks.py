"""Writers that split a DataFrame into named folders or into globally sorted files."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate, batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import quoted
from tickloom.operators.tables import create_small_dataframe
from tickloom.session import default_setting, get_target_task_count
from tickloom.sources.delimited import WRITE_OPTIONS
from tickloom.storage import FileSystem, materialize

# Spark pads part file numbers to five digits, so any more files would not sort correctly by name.
MAX_SORTED_FILES = 100_000

_FOLDER_COLUMN = "target_folder"
_FOLDERS_PER_STATEMENT = 1_000
_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
# The header line is already CSV-encoded, so it is written as a single unquoted field.
_HEADER_OPTIONS = {"compression": "gzip", "sep": "\x01", "quote": "", "escape": ""}


def write_csv_folders(
    df: DataFrame,
    root: str,
    folder_column: str,
    expected: Sequence[str] | DataFrame = (),
    filled: Sequence[str] | None = None,
) -> list[str]:
    """Write each row as gzip CSV to the folder named in `folder_column`, relative to `root`.

    Folders in `expected`, a list or single-column DataFrame, get a header-only file if they have
    no rows. Target folders are overwritten, and all others are left unchanged. Returns the written
    paths so they can be read back.

    A single job writes all non-empty folders, splitting large ones into several part files, and
    Spark replaces their contents only when that job commits. A rerun costs the same as a first run.

    If each task writes to only a few folders, pass the exact list of non-empty folders as `filled`.
    The rows are then written directly, without first being materialized and shuffled by folder.
    """
    spark = df.sparkSession
    data_columns = df.drop(folder_column).columns
    if not isinstance(expected, DataFrame):
        expected = create_small_dataframe(
            spark, zip(expected), f"{_FOLDER_COLUMN} string"
        )
    df = df.withColumnRenamed(folder_column, _FOLDER_COLUMN)
    if filled is None:
        folders_df = df = materialize(df, "folder-rows")
    else:
        folders_df = create_small_dataframe(
            spark, zip(filled), f"{_FOLDER_COLUMN} string"
        )
    header = F.to_csv(F.struct(*map(F.lit, data_columns)), {"escape": '"'})
    empty_folders_df = expected.toDF(_FOLDER_COLUMN).subtract(
        folders_df.select(_FOLDER_COLUMN).distinct()
    )
    written_paths = _overwrite_partitions(
        df, root, WRITE_OPTIONS, None if filled is None else folders_df
    )
    return written_paths + _overwrite_partitions(
        empty_folders_df.withColumn("line", header), root, _HEADER_OPTIONS
    )


def write_sorted(df: DataFrame, sort_columns: Sequence[Column], folder: str) -> None:
    """Write a new folder of Parquet files that are globally sorted when read in file name order.

    End `sort_columns` with a unique column so that a hot key can be split across files.
    """
    file_count = min(get_target_task_count(df.sparkSession), MAX_SORTED_FILES)
    df.repartitionByRange(file_count, *sort_columns).sortWithinPartitions(
        *sort_columns
    ).write.parquet(folder)


def read_sorted_with_position(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_sorted` and add a 1-based `position`, without sorting again."""
    stored_df = spark.read.parquet(folder)
    indexed_df = stored_df.select("*", "_metadata.file_name", "_metadata.row_index")
    # Collects one row per file, so the result is bounded by MAX_SORTED_FILES.
    row_counts = dict(sorted(indexed_df.groupBy("file_name").count().collect()))
    file_offsets = zip(
        row_counts, accumulate(row_counts.values(), initial=0), strict=False
    )
    offsets_df = create_small_dataframe(
        spark, file_offsets, "file_name string, before bigint"
    )
    return indexed_df.join(F.broadcast(offsets_df), "file_name").select(
        F.expr("before + row_index + 1 AS position"), *stored_df.columns
    )


def _overwrite_partitions(
    df: DataFrame, root: str, options: dict[str, str], filled: DataFrame | None = None
) -> list[str]:
    """Run a dynamic partition overwrite on a table whose partitions point at the target folders."""
    spark = df.sparkSession
    fs = FileSystem(df.sparkSession, root)
    folders_df = df if filled is None else filled
    folders = sorted(
        folders_df.select(_FOLDER_COLUMN, F.md5(_FOLDER_COLUMN)).distinct().collect()
    )
    target_paths = [_join_path(root, name) for name, _ in folders]
    if not folders:
        return []
    partition_key = F.md5(_FOLDER_COLUMN)
    if filled is not None:
        is_listed = F.expr(
            f"{_FOLDER_COLUMN} IN ({', '.join(_to_sql_literal(name) for name, _ in folders)})"
        )
        unlisted_error = F.raise_error(
            F.concat(F.lit("rows for an unlisted folder: "), _FOLDER_COLUMN)
        )
        partition_key = F.when(is_listed, partition_key).otherwise(unlisted_error)
    keyed_df = df.select(
        *map(quoted, df.drop(_FOLDER_COLUMN).columns),
        partition_key.alias(_FOLDER_COLUMN),
    )
    output_df = (
        keyed_df.hint("rebalance", _FOLDER_COLUMN) if filled is None else keyed_df
    )
    root_uri = fs.qualified(root)
    with fs.staging_folder(root_uri) as staging, _temporary_csv_table(
        keyed_df, staging, options
    ) as table:
        for chunk in batched(folders, _FOLDERS_PER_STATEMENT):
            partition_specs = [
                f"({_FOLDER_COLUMN} = '{key}') LOCATION {_to_sql_literal(f'{root_uri}/{name}')}"
                for name, key in chunk
            ]
            spark.sql(
                f"ALTER TABLE {table} ADD PARTITION {' PARTITION '.join(partition_specs)}"
            )
        # Creating many files is slow regardless of their size, so keep enough tasks for all cores.
        with default_setting(spark, _MIN_PARTITION_SIZE_SETTING, "1KB"):
            output_df.write.insertInto(table, overwrite=True)
    return target_paths


@contextmanager
def _temporary_csv_table(
    df: DataFrame, location: str, options: dict[str, str]
) -> Iterator[str]:
    """Create an empty external CSV table for `df`, and drop it on exit without deleting files."""
    spark = df.sparkSession
    table = f"tickloom_folders_{uuid.uuid4().hex}"
    options = options | {"partitionOverwriteMode": "dynamic"}
    spark.sql(f"""CREATE TABLE {table} ({df.schema.toNullable().toDDL()}) USING csv
            OPTIONS ({", ".join(f"{_to_sql_literal(name)} {_to_sql_literal(options[name])}" for name in options)})
            PARTITIONED BY ({_FOLDER_COLUMN}) LOCATION {_to_sql_literal(location)}""")
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE {table}")


def _to_sql_literal(value: str) -> str:
    """Quote and escape a value as a SQL string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def _join_path(root: str, folder: str) -> str:
    if any(segment in ("", ".", "..") for segment in folder.split("/")):
        raise ValueError(f"not a plain relative folder name: {folder!r}")
    return f"{root}/{folder}"
