"""Numeric column expressions that convert NaN and infinity to null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tickloom.functions.columns import ColumnLike, as_column

# A decimal number with an optional exponent. A plain cast would also accept "1d" and "NaN".
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide two columns, returning null if the result is not finite."""
    return finite_or_null(F.try_divide(numerator, denominator))


def relative_change(new: ColumnLike, old: ColumnLike) -> Column:
    """Return `new / old - 1`."""
    return safe_divide(new, old) - 1


def log_change(new: ColumnLike, old: ColumnLike) -> Column:
    """Return `ln(new / old)`, or null if the ratio is not positive."""
    return F.ln(safe_divide(new, old))


def parse_number(text: ColumnLike) -> Column:
    """Trim a string and parse it as a finite double; null if invalid."""
    text = F.trim(text)
    return F.when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: ColumnLike, data_type: DataType | str = "bigint") -> Column:
    """Parse an integer; null if invalid. Accepts `1200.0`, as some sources write floats."""
    text = as_column(text)
    cleaned = F.when(
        text.contains("."), F.regexp_replace(text, r"\.0* *\z", "")
    ).otherwise(text)
    return cleaned.try_cast(data_type)


def percent_to_fraction(percent: ColumnLike) -> Column:
    """Convert a percentage to a fraction, e.g. 2.5 to 0.025."""
    return as_column(percent) / 100


def has_multiple_values(value: ColumnLike) -> Column:
    """Aggregate function: check whether a group has more than one distinct value.

    Comparing the variance to zero is unreliable, because merging partial aggregates can leave a
    rounding error in the variance of a constant.
    """
    return F.min(value) < F.max(value)


def correlation(x: ColumnLike, y: ColumnLike) -> Column:
    """Aggregate function: Pearson correlation of non-null pairs; null if either variance is 0."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
