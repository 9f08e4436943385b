"""Helpers for referencing columns and quoting column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name, such as `stock splits` or `Mkt-RF`, for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
