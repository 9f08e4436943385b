"""File I/O helpers that use only the standard library and PyArrow."""

import csv
import datetime as dt
import gzip
import io
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
from pyarrow import feather, parquet


def csv_bytes(rows: list[dict]) -> bytes:
    """Serialize rows to CSV, with nulls as empty fields and empty strings quoted."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, rows[0], quoting=csv.QUOTE_STRINGS, lineterminator="\n"
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().encode()


def write_file(path: Path, rows: list[dict]) -> str:
    """Write rows to `path`, inferring the format from the file extension."""
    path.parent.mkdir(parents=True, exist_ok=True)
    match path.suffix.lower():
        case ".parquet":
            parquet.write_table(pa.Table.from_pylist(rows), path)
        case ".feather":
            feather.write_feather(pa.Table.from_pylist(rows), path)
        case ".gz":
            path.write_bytes(gzip.compress(csv_bytes(rows)))
        case _:
            path.write_bytes(csv_bytes(rows))
    return str(path)


def day_file_rows(data_dir: str) -> dict[dt.date, list[dict]]:
    """Return the rows of each daily file in date order, using the source files' column names."""
    prices = parquet.read_table(f"{data_dir}/daily_prices.parquet").sort_by("file_date")
    rows_by_date = defaultdict(list)
    for row in prices.rename_columns({"stock_splits": "stock splits"}).to_pylist():
        rows_by_date[row.pop("file_date")].append(row)
    return dict(rows_by_date)


def write_day_files(output_dir: Path, rows_by_date: dict[dt.date, list[dict]]) -> str:
    """Write one gzipped CSV file per date and return the path template."""
    for day, rows in rows_by_date.items():
        write_file(output_dir / f"{day:%Y%m%d}.prices.csv.gz", rows)
    return f"{output_dir}/{{YYYYMMDD}}.prices.csv.gz"


def read_gzip_lines(directory: Path) -> list[str]:
    """Read the lines of all gzipped CSV part files in a directory."""
    part_files = sorted(directory.glob("part-*.csv.gz"))
    return [
        line
        for path in part_files
        for line in gzip.decompress(path.read_bytes()).decode().splitlines()
    ]
