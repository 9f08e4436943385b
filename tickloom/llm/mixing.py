"""Resample sources to target weights by entropy balancing, using only SQL functions.

Entropy balancing meets each source's target word count with the document sampling rates that are
closest, in relative entropy, to sampling every document once. Those rates are
`min(max_copies, exp(tilt * size))`, with one tilt per source that minimises a convex dual. Long
documents therefore deviate most from one copy. See Hainmueller, "Entropy Balancing" (2012).

Per-source state stays in a DataFrame throughout, so the number of sources is not limited.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.tables import (
    Materializer,
    lookup_join,
    row_key,
    scratch_tables,
    materialize,
    deterministic_uniform,
    unique_column_name,
)
from tickloom.llm.words import WORD_PATTERN
from tickloom.operators.tables import create_small_dataframe

Weights = Mapping[str | None, float] | Sequence[float]
_Join = Callable[[DataFrame, DataFrame], DataFrame]

# Up to this many sources, the narrow per-source table is broadcast to avoid a shuffle.
_MAX_BROADCAST_SOURCES = 100_000
_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-4
_DOCS_PER_BUCKET = 128


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row's id, `key`, `size` in words, `source_size`, `target`, `rate` and `copies`.

    `budget` times the total word count is split across sources by weight. `weights` is either a
    mapping of source name to weight, defaulting to 0, or a sequence that is cycled over the sources
    in code point order, nulls last. Each target is capped at `max_copies` times its source's size,
    and the excess is redistributed to the other sources.

    A null source is treated as a regular source. A null or empty text has size 0 and zero copies.
    Rows with the same id, source and text get the same number of copies. The result is independent
    of row order and partitioning, and empty input produces an empty plan.
    """
    word_count = F.regexp_count(F.coalesce(text_column, F.lit("")), F.lit(WORD_PATTERN))
    doc_sizes = docs.select(
        F.col(id_column).alias("id"),
        row_key(id_column, source_column, text_column).alias("key"),
        F.col(source_column).alias("name"),
        F.xxhash64(source_column).alias("source"),
        word_count.cast("bigint").alias("size"),
    )
    with scratch_tables(docs.sparkSession) as store:
        doc_sizes = store(doc_sizes)
        histogram = store(
            doc_sizes.groupBy("source", "name", "size").agg(F.count("*").alias("docs"))
        )
        totals = [
            F.expr("sum(size * docs) AS source_size"),
            F.expr("sum(docs) AS source_docs"),
        ]
        sources = _with_weights(
            histogram.groupBy("source", "name").agg(*totals), weights, store
        )
        join_hint = (
            F.broadcast if sources.count() <= _MAX_BROADCAST_SOURCES else lambda df: df
        )

        def join_on_source(fact_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
            return lookup_join(fact_df, join_hint(lookup_df), "source")

        sources = _with_targets(sources, budget, max_copies)
        sources = _with_tilts(
            sources, histogram.drop("name"), max_copies, join_on_source, store
        )
        doc_rates = join_on_source(doc_sizes, sources).withColumn(
            "rate", _sampling_rate(max_copies)
        )
        plan = lookup_join(doc_rates, _round_rates_to_copies(doc_rates), "key")
        output_columns = ("key", "size", "source_size", "target", "rate", "copies")
        return materialize(plan.select(F.col("id").alias(id_column), *output_columns))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row unchanged, repeated as many times as `plan_mix` specifies."""
    plan = plan_mix(
        docs, weights, budget, max_copies, id_column, text_column, source_column
    )
    key_column = unique_column_name(docs, "key")
    copies_column = unique_column_name(docs, "copies")
    copy_counts = (
        plan.filter("copies > 0")
        .select("key", "copies")
        .distinct()
        .toDF(key_column, copies_column)
    )
    keyed_docs = docs.withColumn(
        key_column, row_key(id_column, source_column, text_column)
    )
    copy_index = F.explode(F.sequence(F.lit(1), F.col(copies_column)))
    return (
        lookup_join(keyed_docs, copy_counts, key_column)
        .withColumn(copies_column, copy_index)
        .drop(key_column, copies_column)
    )


def _with_weights(
    sources: DataFrame, weights: Weights, store: Materializer
) -> DataFrame:
    """Add each source's `weight` and drop its `name`."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("a mix needs weights, and none may be negative")
    if isinstance(weights, Mapping):
        weights_df = create_small_dataframe(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        return store(
            lookup_join(sources, weights_df, "name", "left").fillna(0).drop("name")
        )

    # Number the sorted rows per partition, then offset by the row count of earlier partitions.
    index_columns = {
        "task": F.spark_partition_id(),
        "number": F.monotonically_increasing_id(),
    }
    ordered = store(
        sources.orderBy(F.asc_nulls_last("name")).withColumns(index_columns)
    )
    partition_stats = ordered.groupBy("task").agg(
        F.count("*").alias("n"), F.max("number").alias("last")
    )
    offset = F.sum("n").over(Window.orderBy("task")) - 1 - F.col("last")
    indexed = ordered.join(
        F.broadcast(partition_stats.select("task", offset.alias("shift"))), "task"
    )
    weight_index = F.expr(f"int((number + shift) % {len(values)})")
    weight = F.get(F.lit([float(value) for value in values]), weight_index)
    return store(indexed.select(*sources.drop("name").columns, weight.alias("weight")))


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add `target` by water-filling: raise words per unit weight until no new source is capped."""
    cap = max_copies * F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_words = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = next_level


def _sampling_rate(max_copies: int) -> Column:
    """Return a document's expected copy count. Zero and capped targets have no finite tilt."""
    return F.expr(f"""CASE WHEN size = 0 OR target = 0 THEN 0D
                 WHEN target >= {max_copies} * source_size THEN {max_copies}D
                 ELSE least({max_copies}D, exp(tilt * size)) END""")


def _with_tilts(
    sources: DataFrame,
    histogram: DataFrame,
    max_copies: int,
    join_on_source: _Join,
    store: Materializer,
) -> DataFrame:
    """Solve the dual for `tilt` by Newton's method, aggregating the size histogram once per step.

    The gradient is a source's expected word count minus its target. Each document has one source,
    so the Hessian is diagonal. A step that would leave the root's bracket falls back to bisection.
    """
    rate = _sampling_rate(max_copies)
    word_count = F.col("docs") * F.col("size").cast("double")
    gradient = _deterministic_sum(word_count * rate) - F.col("target")
    curvature = _deterministic_sum(
        F.when(rate < max_copies, word_count * F.col("size") * rate)
    )
    converged = F.abs("gradient") <= F.greatest(
        _TOLERANCE * F.col("target"), F.lit(0.5)
    )
    bracket = {
        "low": F.expr("if(gradient < 0, tilt, low)"),
        "high": F.expr("if(gradient > 0, tilt, high)"),
        "newton": F.expr("tilt - try_divide(gradient, curvature)"),
    }
    next_tilt = F.expr("if(newton BETWEEN low AND high, newton, (low + high) / 2)")

    initial_state = {
        "tilt": F.lit(0.0),
        "low": F.expr("least(0D, ln(try_divide(target, source_size)))"),
        "high": F.lit(math.log(max_copies)),
    }
    state = sources.withColumns(initial_state)
    for _ in range(_MAX_NEWTON_STEPS):
        derivatives = join_on_source(histogram, state).groupBy(*state.columns)
        derivatives = store(
            derivatives.agg(gradient.alias("gradient"), curvature.alias("curvature"))
        )
        if not derivatives.agg(F.count_if(~converged)).first()[0]:
            return derivatives.select(*sources.columns, "tilt")
        tilt = F.when(converged, F.col("tilt")).otherwise(next_tilt)
        state = (
            derivatives.withColumns(bracket)
            .withColumn("tilt", tilt)
            .select(*state.columns)
        )
    raise RuntimeError(f"the mix is not balanced after {_MAX_NEWTON_STEPS} steps")


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals. A sum of doubles is order-dependent, so copy counts could vary on rerun."""
    return F.sum(value.cast("decimal(38, 9)")).cast("double")


def _round_rates_to_copies(doc_rates: DataFrame) -> DataFrame:
    """Return `key` and `copies`, rounding each rate up or down to preserve its source's total.

    Each source is hashed into small buckets. A bucket is processed from longest document to
    shortest, so the carried rounding error (`owed`) is corrected in progressively smaller steps.
    """
    distinct_docs = doc_rates.groupBy(
        "source", "source_docs", "key", "size", "rate"
    ).count()
    bucket = F.pmod(F.hash("key"), F.ceil(F.col("source_docs") / _DOCS_PER_BUCKET))
    doc_struct = F.struct(
        F.expr("if(rate % 1 > 0, size * count, 0) AS words"),
        "key",
        "rate",
        deterministic_uniform("key").alias("draw"),
    )
    longest_first = F.sort_array(F.collect_list(doc_struct), asc=False)
    buckets = distinct_docs.groupBy("source", bucket).agg(longest_first.alias("docs"))

    initial_state = F.struct(
        F.expr(
            "aggregate(docs, 0D, (sum, doc) -> sum + doc.rate % 1 * doc.words) AS wanted"
        ),
        F.expr("aggregate(docs, 0L, (sum, doc) -> sum + doc.words) AS available"),
        F.lit(0.0).alias("owed"),
        F.array().cast("array<bigint>").alias("copies"),
    )
    rounded = buckets.select(
        "docs.key",
        F.aggregate("docs", initial_state, _rounding_step)["copies"].alias("n"),
    )
    return rounded.select(F.inline(F.arrays_zip("key", "n"))).toDF("key", "copies")


def _rounding_step(state: Column, doc: Column) -> Column:
    """Round one rate, randomly only if the remaining documents can compensate for either choice."""
    words = doc["words"]
    residual = state["owed"] + doc["rate"] % 1 * words
    excess = F.greatest(F.lit(0.0), words - state["wanted"])
    shortfall = F.greatest(F.lit(0.0), state["wanted"] - (state["available"] - words))
    round_up = F.when(excess == shortfall, residual > doc["draw"] * words).otherwise(
        excess < shortfall
    )
    extra_copy = (round_up & (words > 0)).cast("bigint")
    return F.struct(
        (state["wanted"] - extra_copy * words).alias("wanted"),
        (state["available"] - words).alias("available"),
        (residual - extra_copy * words).alias("owed"),
        F.concat(state["copies"], F.array(F.floor(doc["rate"]) + extra_copy)).alias(
            "copies"
        ),
    )
