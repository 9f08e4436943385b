"""Small test corpora and pure-Python reference implementations. All text is synthetic."""

import random
import re
from collections.abc import Callable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.definitions import load_sql_definition
from tickloom.operators.tables import create_small_dataframe

# Names that the operators use for internal temporary columns.
TEMP_COLUMN_NAMES = (
    *(
        "id",
        "key",
        "KEY_",
        "lookup_key",
        "computed",
        "copies",
        "count",
        "data",
        "digest",
        "node",
    ),
    *(
        "size",
        "rate",
        "name",
        "hits",
        "best",
        "draw",
        "offset",
        "vector",
        "block",
        "with.dot",
    ),
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ta re mi so lu ken dor va pli nes"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*TEMP_COLUMN_NAMES, *extra_columns)}
    )


def assert_input_columns_preserved(results: Sequence, *extra_columns: str) -> None:
    assert results and all(
        row[name] == "mine"
        for row in results
        for name in TEMP_COLUMN_NAMES + extra_columns
    )


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return parquet.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql_definition(data_dir: str, name: str, table_name: str) -> pa.Table:
    """Run a single-table SQL definition in DuckDB."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(load_sql_definition(name)).to_arrow_table()


def brute_force_groups(
    ids: Sequence[int | None], items: Sequence, is_linked: Callable
) -> list[tuple[int, int | None]]:
    """Compare all pairs to get each item's link count and its connected component's minimum id."""
    link_counts = [0] * len(ids)
    components = [{index} for index in range(len(ids))]
    for i, j in combinations(range(len(ids)), 2):
        if is_linked(items[i], items[j]):
            link_counts[i] += 1
            link_counts[j] += 1
            for index in (merged := components[i] | components[j]):
                components[index] = merged
    component_ids = [
        min({ids[index] for index in component} - {None}, default=None)
        for component in components
    ]
    return list(zip(link_counts, component_ids, strict=True))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
