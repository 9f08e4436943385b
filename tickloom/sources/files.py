"""Readers for CSV, gzip CSV, Parquet and Feather files, with the format detected by extension.

`read_table` reads one trusted path of any size and fails fast. `read_files` ingests many files
with per-file error isolation: each is loaded or rejected in full, without affecting the others.
"""

import logging
import posixpath
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tickloom.functions.paths import FORMATS, file_format
from tickloom.operators.tables import (
    create_small_dataframe,
    repartition_for_parallelism,
)
from tickloom.sources.decoding import CorruptFileError, conform_to_schema, decode
from tickloom.sources.delimited import Schema, to_struct_type, read_csv
from tickloom.sources.remote import read_file_bytes
from tickloom.storage import FileSystem, literal, materialize

log = logging.getLogger(__name__)

FILE_ERROR_MESSAGES = {
    "missing": "file does not exist",
    "unsupported": "unsupported file type",
    "corrupt": "file cannot be decoded",
}

# A task flushes its buffered results once they reach this many bytes.
_FLUSH_BYTES = 16 << 20
_ROWS_PER_CHUNK = 4_096


class DecodedFiles(NamedTuple):
    """Decoded file contents and per-file status.

    `parts` has one row per chunk, holding up to a few thousand `rows` from offset `first_row`.
    Every file has at least one chunk, and each chunk repeats the columns of `reports`.
    """

    parts: DataFrame

    def rows(self) -> DataFrame:
        """Return the data rows of all readable files, each with its source `path`."""
        return self.parts.select("path", F.inline("rows"))

    def reports(self) -> DataFrame:
        """Return each file's `path`, `format` and `status`, plus `header` and `row_count` if ok."""
        return self.parts.where("first_row = 0").drop("first_row", "rows")

    def problems(self) -> DataFrame:
        """Return the files that failed to load, with their `status` and an error `message`."""
        messages = F.create_map(
            *[F.lit(text) for pair in FILE_ERROR_MESSAGES.items() for text in pair]
        )
        failed_df = self.reports().where("status != 'ok'")
        return failed_df.select(
            "path", "status", messages[F.col("status")].alias("message")
        )

    def reported(self) -> "DecodedFiles":
        """Materialize the result so files are decoded once, and log a warning per error type."""
        materialized = DecodedFiles(materialize(self.parts, "decoded-files"))
        error_summary_df = (
            materialized.problems().groupBy("message").agg(F.min("path"), F.count("*"))
        )
        for message, example_path, count in sorted(error_summary_df.collect()):
            log.warning("%s: %s (%d in all)", message, example_path, count)
        return materialized


def read_table(
    spark: SparkSession, path: str, schema: Schema | None = None, **csv_options: str
) -> DataFrame:
    """Read a file or a folder of part files. If `schema` is omitted, it is taken from the data."""
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"{FILE_ERROR_MESSAGES['missing']}: {path}")
    name = posixpath.basename(path.lower().rstrip("/"))
    if name.startswith(("_", ".")):
        raise ValueError(
            f"Spark skips names that start with _ or .; use read_files for {path}"
        )
    if name.endswith((".csv", ".csv.gz")):
        return read_csv(spark, literal(path), schema, **csv_options)
    if name.endswith(".parquet"):
        return (spark.read.schema(schema) if schema else spark.read).parquet(
            literal(path)
        )
    if name.endswith(".feather"):
        return read_feather(spark, literal(path), schema)
    raise ValueError(
        f"{FILE_ERROR_MESSAGES['unsupported']}: {path} (expected one of {', '.join(FORMATS)})"
    )


def read_feather(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read Feather files of up to 2 GiB each.

    If `schema` is omitted, the schemas of all files are merged and types are widened as needed.
    Incompatible types, such as string and numeric, raise an error.
    """
    content_df = spark.read.format("binaryFile").load(path).select("content")
    schema = (
        to_struct_type(schema) if schema else _infer_feather_schema(content_df, path)
    )
    arrow_schema = to_arrow_schema(schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield from conform_to_schema(
                    decode(content.as_py(), "feather"), arrow_schema
                ).to_batches()

    return content_df.mapInArrow(decode_partition, schema)


def read_files(
    spark: SparkSession, paths: str | Sequence[str] | DataFrame, schema: Schema
) -> DecodedFiles:
    """Read and decode files on the executors, using PyArrow file systems.

    `paths` is a single path, a list, or a DataFrame of any size with a `path` column.
    """
    if not isinstance(paths, DataFrame):
        paths = create_small_dataframe(
            spark, zip([paths] if isinstance(paths, str) else paths), "path string"
        )
    return decode_files(
        repartition_for_parallelism(paths.select("path"), "path"), schema
    )


def decode_files(files_df: DataFrame, schema: Schema) -> DecodedFiles:
    """Decode a DataFrame of `path` and `content`, where null content means a missing file.

    If there is no `content` column, each task reads the bytes from `path`.
    """
    row_type = to_struct_type(schema)
    result_type = to_struct_type(
        "path string, format string, status string, header array<string>"
    )
    result_type = result_type.add("row_count", "long").add("first_row", "long")
    result_type = result_type.add("rows", ArrayType(row_type))
    row_schema = to_arrow_schema(row_type)
    result_schema = to_arrow_schema(result_type)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reports, tables, buffered_bytes = [], [], 0
        for report, table in _iter_decoded_chunks(batches, row_schema):
            reports.append(report)
            tables.append(table)
            buffered_bytes += table.nbytes
            if buffered_bytes >= _FLUSH_BYTES or len(reports) == _ROWS_PER_CHUNK:
                yield _build_nested_batch(reports, tables, result_schema)
                reports, tables, buffered_bytes = [], [], 0
        if reports:
            yield _build_nested_batch(reports, tables, result_schema)

    input_columns = [name for name in ("path", "content") if name in files_df.columns]
    with_format_df = files_df.select(
        *input_columns, file_format("path").alias("format")
    )
    return DecodedFiles(with_format_df.mapInArrow(decode_partition, result_type))


def _iter_decoded_chunks(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[tuple[dict, pa.Table]]:
    for batch in batches:
        for index in range(batch.num_rows):
            report, table = _decode_file(batch.slice(index, 1).to_pylist()[0], schema)
            for start in range(0, max(table.num_rows, 1), _ROWS_PER_CHUNK):
                yield report | {"first_row": start}, table.slice(start, _ROWS_PER_CHUNK)


def _decode_file(file: dict, schema: pa.Schema) -> tuple[dict, pa.Table]:
    content = (
        file.pop("content") if "content" in file else read_file_bytes(file["path"])
    )
    if content is None:
        return file | {"status": "missing"}, schema.empty_table()
    if file["format"] is None:
        return file | {"status": "unsupported"}, schema.empty_table()
    try:
        table = decode(content, file["format"])
        metadata = {
            "status": "ok",
            "header": table.column_names,
            "row_count": table.num_rows,
        }
        return file | metadata, conform_to_schema(table, schema)
    except CorruptFileError:
        return file | {"status": "corrupt"}, schema.empty_table()


def _build_nested_batch(
    reports: list[dict], tables: list[pa.Table], schema: pa.Schema
) -> pa.RecordBatch:
    """Build a batch with one row per report, nesting the corresponding table in `rows`."""
    offsets = [0]
    for table in tables:
        offsets.append(offsets[-1] + table.num_rows)
    field = schema.field("rows")
    combined_table = pa.concat_tables(tables)
    columns = [column.combine_chunks() for column in combined_table.columns]
    records = pa.StructArray.from_arrays(columns, fields=list(combined_table.schema))
    nested_rows = pa.ListArray.from_arrays(offsets, records, field.type)
    batch = pa.RecordBatch.from_pylist(reports, schema)
    return batch.set_column(schema.get_field_index("rows"), field, nested_rows)


def _infer_feather_schema(content_df: DataFrame, path: str) -> StructType:
    def extract_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_schemas = [
                decode(content.as_py(), "feather").schema
                for content in batch["content"]
            ]
            serialized = [
                schema.remove_metadata().serialize().to_pybytes()
                for schema in file_schemas
            ]
            yield pa.record_batch({"schema": serialized})

    distinct_schemas = sorted(
        content_df.mapInArrow(extract_schemas, "schema binary").distinct().collect()
    )
    if not distinct_schemas:
        raise CorruptFileError(f"{FILE_ERROR_MESSAGES['corrupt']}: {path} is empty")
    arrow_schemas = [
        pa.ipc.read_schema(pa.py_buffer(schema)) for (schema,) in distinct_schemas
    ]
    try:
        merged_schema = pa.unify_schemas(arrow_schemas, promote_options="permissive")
    except pa.ArrowException as error:
        raise ValueError(
            f"the files of {path} do not fit one schema: {error}"
        ) from error
    return from_arrow_schema(merged_schema, prefer_timestamp_ntz=True).toNullable()
