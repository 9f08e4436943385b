"""Shared helpers for the corpus operators: scratch tables, row keys, joins and sampling."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import quoted
from tickloom.session import default_setting
from tickloom.storage import FileSystem, make_scratch_path

Materializer = Callable[[DataFrame], DataFrame]

_DEFAULT_STEP_CONFIG = {
    # Delete shuffle files once the result is materialized, to free local disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed partitions even if the next step then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint directory for the lifetime of the application."""
    return _write_and_reload(df, make_scratch_path(df.sparkSession, "corpus"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    parent = make_scratch_path(spark, "corpus-steps")
    with FileSystem(spark, parent).staging_folder(parent) as staging_dir:
        yield lambda df: _write_and_reload(df, f"{staging_dir}/{uuid.uuid4().hex}")


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Apply Spark config defaults around a write or collect. User settings take precedence."""
    with ExitStack() as stack:
        for name, value in _DEFAULT_STEP_CONFIG.items():
            stack.enter_context(default_setting(spark, name, value))
        yield


def row_key(*columns: str) -> Column:
    """Hash `columns` into a 16-byte row key, for data whose ids may be null or duplicated."""
    digests = [F.md5(F.col(quoted(name)).cast("string")) for name in columns]
    return F.unhex(
        F.md5(F.concat(*[F.coalesce(digest, F.lit("-")) for digest in digests]))
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def run_with_temp_columns(
    df: DataFrame,
    temp_columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` and drop its temporary columns, keeping input columns of the same name."""
    aliases = {name: unique_column_name(df, name.lower()) for name in df.columns}
    aliases = {
        name: alias for name, alias in aliases.items() if name.lower() in temp_columns
    }
    result = transform(df.withColumnsRenamed(aliases)).drop(*temp_columns)
    return result.withColumnsRenamed({alias: name for name, alias in aliases.items()})


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table with unique keys to facts that may be skewed on any key, including null.

    AQE splits skewed partitions only if both sides come directly from a shuffle. The null-safe
    condition forces a shuffle of the lookup table, even if it was just grouped by the join key.
    """
    lookup_key = unique_column_name(facts, "lookup_key")
    lookup = lookup.withColumnRenamed(on, lookup_key)
    return facts.join(lookup, F.col(on).eqNullSafe(F.col(lookup_key)), how).drop(
        lookup_key
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with step_settings(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
