"""Read and write CSV files with headers using Spark's built-in splittable CSV source."""

import csv
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from tickloom.functions.columns import quoted
from tickloom.functions.numbers import parse_integer
from tickloom.functions.paths import uri_decode
from tickloom.operators.tables import (
    create_small_dataframe,
    repartition_for_parallelism,
    union_all_by_name,
)
from tickloom.sources import remote
from tickloom.storage import FileSystem, batched_listing, literal, materialize

Schema = StructType | str

# Quotes inside quoted fields are escaped by doubling. Leading and trailing whitespace is preserved.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Only an unquoted empty field is null: `NA` is a ticker and `""` is an empty string. A header
# that does not match the schema is an error, since Spark would otherwise swap columns silently.
# The parser's default buffer of 2 MB per file would dominate the cost of reading a small file.
READ_OPTIONS = _CSV_DIALECT | {
    "nullValue": "\0",
    "enforceSchema": "false",
    "inputBufferSize": "65536",
}
# Higher compression levels take several times as long and gain little on numeric data.
WRITE_OPTIONS = _CSV_DIALECT | {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
}

# Up to this many headers are read on the driver. Beyond that, a Spark job is worth the overhead.
MAX_DIRECT_HEADERS = 256


def to_struct_type(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: Schema | None = None,
    **options: str,
) -> DataFrame:
    """Read plain or gzip CSV files with the same header, inferring the schema if none is given.

    Multiline quoted fields are supported in gzip files, which are not splittable anyway. Plain
    files need the `multiLine` option for this, which limits each file to a single task.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    all_gzip = all(path.lower().endswith(".gz") for path in paths)
    reader = spark.read.options(**(READ_OPTIONS | {"multiLine": all_gzip} | options))
    with batched_listing(spark):
        return (
            scan_csv(reader, paths, schema)
            if schema
            else reader.csv(paths, inferSchema=True)
        )


def scan_csv(
    reader: DataFrameReader, paths: str | list[str], schema: Schema
) -> DataFrame:
    """Read CSV with a schema, parsing integers from strings because Spark would read `1200.0` as null."""
    fields = to_struct_type(schema).fields
    integer_fields = [
        field for field in fields if isinstance(field.dataType, IntegralType)
    ]
    read_fields = [
        _string_field(field.name) if field in integer_fields else field
        for field in fields
    ]
    parsed_integers = {
        field.name: parse_integer(quoted(field.name), field.dataType)
        for field in integer_fields
    }
    return (
        reader.schema(StructType(read_fields)).csv(paths).withColumns(parsed_integers)
    )


class CsvFiles:
    """CSV files, or folders of part files, whose headers may differ. Empty inputs are skipped."""

    def __init__(self, spark: SparkSession, paths: Sequence[str]):
        self._spark = spark
        self._paths_by_header = defaultdict(list)
        header_lines = _read_header_lines(spark, paths)
        for path in paths:
            if header := next(
                csv.reader([(header_lines[path] or "").removeprefix("\ufeff")])
            ):
                self._paths_by_header[tuple(header)].append(literal(path))

    def __bool__(self) -> bool:
        return bool(self._paths_by_header)

    def all_have(self, column: str) -> bool:
        return all(column in header for header in self._paths_by_header)

    def with_other_columns(self, schema: Schema) -> StructType:
        """Return `schema` extended with a string field for every other named column in the files."""
        fields = {field.name.lower(): field for field in to_struct_type(schema)}
        for name in (
            name for header in self._paths_by_header for name in header if name
        ):
            fields.setdefault(name.lower(), _string_field(name))
        return StructType(list(fields.values()))

    def read(self, schema: Schema, *extra_columns: Column, **options: str) -> DataFrame:
        """Read the files and union them by column name.

        Spark matches CSV columns by position, so each distinct header gets one scan. The result
        has the declared columns present in at least one file (null for files that lack them),
        followed by `extra_columns`, which may reference `_metadata`.
        """
        if not self:
            raise ValueError("nothing to read: all files are empty")
        declared_fields = {field.name: field for field in to_struct_type(schema)}
        scans = []
        for header, paths in self._paths_by_header.items():
            file_schema = _build_header_schema(header, declared_fields)
            # Spark can validate each part file's header only if no column had to be renamed.
            read_options = {
                "enforceSchema": tuple(file_schema.names) != header
            } | options
            columns = [quoted(name) for name in declared_fields if name in header]
            scans.append(
                read_csv(self._spark, paths, file_schema, **read_options).select(
                    *columns, *extra_columns
                )
            )
        df = union_all_by_name(scans)
        output_columns = [name for name in declared_fields if name in df.columns]
        output_columns += [name for name in df.columns if name not in declared_fields]
        return df.select(*map(quoted, output_columns))


def read_csv_by_name(
    spark: SparkSession,
    paths: Sequence[str],
    schema: Schema,
    *extra_columns: Column,
    **options: str,
) -> DataFrame:
    """Read `paths` and union them by column name. See `CsvFiles.read`."""
    return CsvFiles(spark, paths).read(schema, *extra_columns, **options)


def input_split_column() -> Column:
    """Return a `_split` struct with a line's file `path` and its input split's `start` byte offset."""
    return F.expr(
        "struct(_metadata.file_path AS path, _metadata.file_block_start AS start) _split"
    )


def add_line_numbers(lines: DataFrame, name: str) -> DataFrame:
    """Replace `_split` with zero-based line numbers, ordered by path and position in the file.

    `lines` must come straight from a scan that includes `input_split_column`. Spark assigns splits
    to tasks in arbitrary order, so lines are numbered within their split and materialized. Only
    the split summary, with one small row per split, then needs a global sort.
    """
    indexed = materialize(
        lines.withColumn("_count", F.monotonically_increasing_id()), "lines"
    )
    splits = indexed.groupBy("_split").agg(
        F.count("*").alias("n"), F.max("_count").alias("last")
    )
    cumulative_count = F.sum("n").over(
        Window.orderBy(uri_decode("_split.path"), "_split.start")
    )
    offsets = splits.select(
        "_split", (cumulative_count - 1 - F.col("last")).alias("_shift")
    )
    with_offsets = indexed.join(materialize(offsets, "splits"), "_split")
    return with_offsets.withColumn(name, F.expr("_count + _shift")).drop(
        "_split", "_count", "_shift"
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite `folder` with `df` as gzip CSV. An empty DataFrame writes only a header."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(folder)


def read_written_csv(
    spark: SparkSession, folders: Sequence[str], schema: Schema
) -> DataFrame:
    """Read back folders of gzip CSV output, including multiline fields."""
    return read_csv(spark, list(map(literal, folders)), schema, multiLine="true")


def _read_header_lines(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, str | None]:
    if len(paths) <= MAX_DIRECT_HEADERS:
        return dict(
            zip(paths, map(FileSystem(spark, paths[0]).first_line, paths), strict=True)
        )

    def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            header_lines = map(remote.first_line, batch["path"].to_pylist())
            yield batch.append_column("line", pa.array(header_lines, pa.string()))

    paths_df = repartition_for_parallelism(
        create_small_dataframe(spark, zip(paths), "path string"), "path"
    )
    return dict(paths_df.mapInArrow(read_headers, "path string, line string").collect())


def _build_header_schema(
    header: tuple[str, ...], declared_fields: dict[str, StructField]
) -> StructType:
    """Build a schema from the header, replacing blank and duplicate names, which Spark rejects."""
    name_counts = Counter(name.lower() for name in header)
    fields = []
    for position, name in enumerate(header):
        if name in declared_fields and position == header.index(name):
            fields.append(declared_fields[name])
        else:
            fields.append(
                _string_field(
                    name if name and name_counts[name.lower()] == 1 else f"_c{position}"
                )
            )
    return StructType(fields)


def _string_field(name: str) -> StructField:
    return StructField(name, StringType())
