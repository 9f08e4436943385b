"""Non-vectorized reference decoder for delivered files, used to verify the Arrow decoder."""

import csv
import gzip
import io

import pyarrow as pa
from pyarrow import feather, parquet

NUMBER_TYPES = dict.fromkeys(["open", "close", "dividends", "stock splits"], float)
NUMBER_TYPES |= dict.fromkeys(["volume", "lot size"], int)


def read_decodable_files(data_dir: str) -> dict[str, tuple[list[str], list[dict]]]:
    """Return the header and rows of each delivered file that can be decoded, keyed by path."""
    decoded = {}
    for file in parquet.read_table(f"{data_dir}/inbox_files.parquet").to_pylist():
        path = file["path"].lower()
        content = file["content"]
        try:
            if content and path.endswith((".parquet", ".feather")):
                format_module = parquet if path.endswith(".parquet") else feather
                table = format_module.read_table(io.BytesIO(content))
                decoded[file["path"]] = table.column_names, table.to_pylist()
            elif content and path.endswith((".csv", ".csv.gz")):
                csv_bytes = (
                    gzip.decompress(content) if path.endswith(".gz") else content
                )
                reader = csv.DictReader(io.StringIO(csv_bytes.decode()))
                rows = [
                    {column: _value(column, field) for column, field in row.items()}
                    for row in reader
                ]
                decoded[file["path"]] = reader.fieldnames, rows
        except (EOFError, OSError, pa.ArrowInvalid):
            continue
    return decoded


def read_delivered_rows(data_dir: str) -> list[dict]:
    """Return the rows of all decodable files, with their `path` and underscored column names."""
    return [
        {"path": path}
        | {column.replace(" ", "_"): value for column, value in row.items()}
        for path, (_, rows) in read_decodable_files(data_dir).items()
        for row in rows
    ]


def _value(column: str, field: str):
    try:
        return NUMBER_TYPES.get(column, str)(field) if field else None
    except ValueError:
        return None
