"""Aggregate per-tile links between distinct items into a component id and link count per row.

Rows with identical content are deduplicated into one node. Rather than emitting every pair, a tile
emits one row per linked node, with its link count and the root of its component within that tile.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tables import Materializer, lookup_join
from tickloom.operators.components import connected_components

LINK_SCHEMA = "node bigint, root bigint, n_links bigint"


def build_distinct_nodes(
    members: DataFrame, materializer: Materializer, *shared_columns: str
) -> DataFrame:
    """Deduplicate rows of `id`, `key` and `digest` by `digest`, retaining `shared_columns`.

    Each node has a unique id (`node`), a row count (`copies`) and its first row by id (`first`).
    """
    first = F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "key")).alias("first")
    grouped = members.filter("digest IS NOT NULL").groupBy("digest")
    nodes = grouped.agg(
        F.count("*").alias("copies"),
        first,
        *[F.first(c).alias(c) for c in shared_columns],
    )
    return materializer(nodes.withColumn("node", F.monotonically_increasing_id()))


def summarise_links(
    nodes: np.ndarray,
    copies: np.ndarray,
    link_batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Aggregate batches of links, given as index pairs into `nodes`, into `LINK_SCHEMA` rows."""
    size = len(nodes)
    n_links, roots = np.zeros(size), np.arange(size)
    for left, right in link_batches:
        n_links += np.bincount(left, copies[right], size) + np.bincount(
            right, copies[left], size
        )
        roots = _union_components(roots, left, right)
    summary = {"node": nodes, "root": nodes[roots], "n_links": n_links.astype(np.int64)}
    return pa.record_batch(summary).filter(n_links > 0)


def label_connected_components(
    members: DataFrame, nodes: DataFrame, links: DataFrame, materializer: Materializer
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` columns to `members`.

    A row with a null digest is its own component. A component's id is null only if all its ids are.
    """
    links = materializer(links)
    components = connected_components(links.select("node", "root"))
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("to_others"))
    nodes = materializer(
        nodes.join(degrees.join(components, "node"), "node", "left").selectExpr(
            "digest",
            "first",
            "coalesce(component, node) AS component",
            "coalesce(to_others, 0) + copies - 1 AS n_links",
        )
    )
    representatives = nodes.groupBy("component").agg(F.min("first").alias("head"))
    labels = lookup_join(nodes, representatives, "component").select(
        "digest", "n_links", "head"
    )
    return lookup_join(members, labels, "digest", "left").selectExpr(
        *members.columns,
        "coalesce(n_links, 0) AS n_links",
        "if(digest IS NULL, id, head.id) AS component_id",
        "digest IS NULL OR key = head.key AS kept",
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the pairs into `roots` with union-find, using each component's lowest index as root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
