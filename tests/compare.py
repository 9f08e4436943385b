"""Helpers to compare Spark results with DuckDB results or each other, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.definitions import load_sql_definition
from tickloom.sources.tables import SCHEMAS, table_path

Rows = DataFrame | pa.Table


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against views of the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            if Path(table_path(data_dir, table_name)).exists():
                connection.read_parquet(table_path(data_dir, table_name)).create_view(
                    table_name
                )
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run the library's SQL definition with the given name in DuckDB."""
    return run_sql(data_dir, load_sql_definition(name))


def assert_same_rows(
    actual: Rows, expected: Rows, rel: float = 1e-9, abs: float = 1e-12
) -> None:
    """Assert that column names, types and rows match. Floats may differ within the tolerances."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        matches = actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
        if pa.types.is_floating(actual_col.type):
            matches &= np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rel, abs, equal_nan=True
            )
        elif not actual_col.equals(expected_col):
            matches &= [
                a == b
                for a, b in zip(
                    actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                )
            ]
        mismatches = np.flatnonzero(~matches)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} of {len(matches)} rows, first in\n"
            f"{actual.take(mismatches[:2]).to_pylist()}\n{expected.take(mismatches[:2]).to_pylist()}"
        )


def _normalize_table(rows: Rows) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    fields = [
        pa.field(
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field.type))
    return table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
