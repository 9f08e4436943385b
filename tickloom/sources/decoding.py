"""Decode a file's bytes into an Arrow table. Runs on executors."""

import csv
import gzip
import zlib

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyarrow import feather, parquet

from tickloom.functions.numbers import NUMBER_PATTERN


class CorruptFileError(ValueError):
    """The file cannot be fully decoded in the format indicated by its extension."""


def decode(content: bytes, file_format: str) -> pa.Table:
    """Decode an entire file, preserving its column names. CSV fields are read as strings."""
    try:
        if file_format == "parquet":
            return parquet.ParquetFile(pa.BufferReader(content)).read(use_threads=False)
        if file_format == "feather":
            table = feather.read_table(pa.BufferReader(content), use_threads=False)
            table.validate(full=True)
            return table
        return _decode_csv(
            gzip.decompress(content) if file_format == "csv.gz" else content
        )
    except (
        pa.ArrowException,
        OSError,
        EOFError,
        UnicodeError,
        zlib.error,
        csv.Error,
    ) as error:
        raise CorruptFileError(str(error)) from error


def conform_to_schema(table: pa.Table, schema: pa.Schema) -> pa.Table:
    """Cast to `schema` by exact column name, filling missing columns with nulls and dropping extras."""
    names = table.column_names
    columns = [
        (
            _cast_column(table.column(names.index(field.name)), field.type)
            if field.name in names
            else pa.nulls(table.num_rows, field.type)
        )
        for field in schema
    ]
    return pa.table(columns, schema=schema)


def _decode_csv(content: bytes) -> pa.Table:
    header = next(csv.reader([content.partition(b"\n")[0].decode("utf-8-sig")]))
    return arrow_csv.read_csv(
        pa.BufferReader(content if content.endswith(b"\n") else content + b"\n"),
        read_options=arrow_csv.ReadOptions(use_threads=False),
        parse_options=arrow_csv.ParseOptions(newlines_in_values=True),
        convert_options=arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(header, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
        ),
    )


def _cast_column(values: pa.ChunkedArray, target_type: pa.DataType) -> pa.ChunkedArray:
    """Cast a column. For numeric types, unparseable and non-finite values become null."""
    try:
        converted = values.cast(target_type)
    except pa.ArrowException as error:
        if not (
            pa.types.is_floating(target_type) or pa.types.is_signed_integer(target_type)
        ):
            raise CorruptFileError(str(error)) from error
        converted = _coerce_numeric(values, target_type)
    if pa.types.is_floating(target_type):
        return pc.if_else(pc.is_finite(converted), converted, None)
    return converted


def _coerce_numeric(
    values: pa.ChunkedArray, target_type: pa.DataType
) -> pa.ChunkedArray:
    try:
        text = pc.utf8_trim_whitespace(values.cast(pa.string()))
    except pa.ArrowException as error:
        raise CorruptFileError(str(error)) from error
    if pa.types.is_floating(target_type):
        return pc.if_else(
            pc.match_substring_regex(text, NUMBER_PATTERN), text, None
        ).cast(target_type)
    # Writers that store integers as floats emit values such as "1200.0".
    integers = pc.if_else(
        pc.match_substring_regex(text, r"^[+-]?[0-9]{1,19}(\.0{0,9})?$"), text, None
    )
    integers = integers.cast(pa.decimal128(38, 0))
    limit = 1 << (target_type.bit_width - 1)
    is_in_range = pc.and_(
        pc.greater_equal(integers, -limit), pc.less_equal(integers, limit - 1)
    )
    return pc.if_else(is_in_range, integers, None).cast(target_type)
