"""Exact Jaccard self-join on word shingles, using blocked incidence matrix multiplication.

Filters based on set size prune candidate pairs without introducing false negatives:

- Prefix filter: a matching set lacks at most `n - ceil(t n)` of a set's shingles. Under any global
  shingle ordering, prefixes that are k longer than that must share k shingles. Rare shingles sort
  first, so the prefix alone eliminates most sets. See Wang, Li and Feng, "Can We Beat the Prefix
  Filtering?" (2012).
- Length filter: the smaller set of a linked pair is at least `t` times the size of the larger.
  Similarly sized sets that share a prefix shingle form a block, identified by its minimum node id.
- Verification: a pair in a block is linked if its overlap is at least `t / (1 + t)` times the sum
  of the set sizes.

Identical sets are deduplicated first, and large blocks are split into tiles. Shingles are 64-bit
hashes.

When only the groups are needed, oversized blocks take two passes. The first compares adjacent
parts to connect near-duplicate clusters. The second compares all pairs except those within the
block's largest connected component.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import run_offsets, slice_by_size, spans, to_bytes
from tickloom.llm.batches import (
    Batches,
    chunk_slices,
    chunks,
    iter_group_batches,
    sum_partition_arrays,
)
from tickloom.llm.groups import (
    LINK_SCHEMA,
    build_distinct_nodes,
    label_connected_components,
    summarise_links,
)
from tickloom.llm.tables import (
    Materializer,
    lookup_join,
    row_key,
    scratch_tables,
    materialize,
    unique_column_name,
)
from tickloom.llm.words import Shingles, Words, split_words
from tickloom.operators.components import connected_components

_COUNTER_BITS = 20
# Require about one match per this many prefix shingles, which rarely happens by chance.
_PREFIX_PER_MATCH = 10
_SHINGLES_PER_TILE_SIDE = 1 << 19
# For blocks with up to this many parts, one all-pairs pass is cheaper than two passes.
_MAX_PARTS_IN_ONE_PASS = 8
_CELLS_PER_STEP = 1 << 20
# Multiplications a dense product performs in the time it takes to enumerate and count one pair.
_DENSE_SPEEDUP = 256


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = 1024,
    count_links: bool = True,
) -> DataFrame:
    """Return each row's id, `key`, `n_shingles`, `n_links`, `component_id` and `kept` flag.

    Each text becomes a set of shingles of `shingle_words` words, with ASCII letters lowercased.
    Shorter texts form a single shingle. Two rows are linked if their Jaccard similarity is at least
    `threshold`. `component_id` is the minimum id in the connected component, and that row is `kept`.

    Null texts and texts without words have no links. Rows with null or duplicate ids remain separate
    documents, and duplicate rows link to each other. `tile_rows` affects performance only.

    Counting links is quadratic in the size of a near-duplicate cluster. With `count_links=False`,
    `n_links` is omitted and the same groups are found in time linear in the cluster size.
    """
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < min_similarity <= 1:
        raise ValueError("the threshold is above 0 and at most 1")
    texts = docs.select(id_column, row_key(id_column, text_column), text_column)
    texts = texts.toDF("id", "key", "text")

    with scratch_tables(docs.sparkSession) as store:
        profiles = store(_build_shingle_profiles(texts, shingle_words, min_similarity))
        nodes = build_distinct_nodes(profiles, store, "n_shingles", "prefix", "matches")
        members = _find_block_members(nodes, min_similarity, store)
        assignments = _build_block_assignments(members, tile_rows)

        def compare_tiles(batches: Batches) -> Batches:
            for tile in iter_group_batches(batches, "tile"):
                yield from _find_tile_links(tile, shingle_words, min_similarity)

        def find_links(places: DataFrame) -> DataFrame:
            return _tiles(texts, members, places).mapInArrow(compare_tiles, LINK_SCHEMA)

        if count_links:
            links = find_links(_assign_parts_within_range(assignments, reach="parts"))
        else:
            links = _find_spanning_links(
                store(assignments), find_links, tile_rows, store
            )
        labelled = label_connected_components(
            profiles.drop("prefix", "matches"), nodes, links, store
        )
        labelled = labelled if count_links else labelled.drop("n_links")
        return materialize(labelled.drop("digest").withColumnRenamed("id", id_column))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each `jaccard_groups` group, preserving all columns."""
    groups = jaccard_groups(
        docs, shingle_words, threshold, id_column, text_column, count_links=False
    )
    join_key = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(
        join_key, row_key(id_column, text_column)
    ).dropDuplicates([join_key])
    retained_keys = (
        groups.filter("kept").select(F.col("key").alias(join_key)).distinct()
    )
    return keyed_docs.join(retained_keys, join_key, "left_semi").drop(join_key)


def incidence_product(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the sets in `left` and `right`.

    Columns shared by many pairs use batched dense multiplication. The remaining columns use sparse
    accumulation, incrementing the count of each pair that shares them.
    """
    a, b = _Columns.of(left), _Columns.of(right)
    _, cols_a, cols_b = np.intersect1d(
        a.values, b.values, assume_unique=True, return_indices=True
    )
    overlaps = np.zeros((a.height, b.height))
    is_dense = a.sizes[cols_a] * b.sizes[cols_b] * _DENSE_SPEEDUP > overlaps.size

    dense_a = cols_a[is_dense]
    dense_b = cols_b[is_dense]
    for batch in slice_by_size(
        np.full(len(dense_a), a.height + b.height), _CELLS_PER_STEP
    ):
        overlaps += a.dense(dense_a[batch]) @ b.dense(dense_b[batch]).T
    cols_a = cols_a[~is_dense]
    cols_b = cols_b[~is_dense]
    for batch in slice_by_size(a.sizes[cols_a] * b.sizes[cols_b], _CELLS_PER_STEP):
        matched_cols = np.repeat(cols_b[batch], a.sizes[cols_a[batch]])
        cells = np.repeat(
            a.rows_of(cols_a[batch]), b.sizes[matched_cols]
        ) * b.height + b.rows_of(matched_cols)
        overlaps += np.bincount(cells, minlength=overlaps.size).reshape(overlaps.shape)
    return overlaps.astype(np.int64)


class _Columns(NamedTuple):
    """A binary matrix in compressed sparse column form, mapping `values` to the `rows` containing them."""

    height: int
    values: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, sets: Sequence[np.ndarray]) -> "_Columns":
        entries = np.concatenate(sets)
        order = np.argsort(entries)
        entries = entries[order]
        rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))
        offsets = run_offsets(entries)
        return cls(
            len(sets),
            entries[offsets[:-1]],
            offsets[:-1],
            np.diff(offsets),
            rows[order],
        )

    def rows_of(self, columns: np.ndarray) -> np.ndarray:
        return self.rows[spans(self.starts[columns], self.sizes[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.height, len(columns)), np.float32)
        matrix[
            self.rows_of(columns),
            np.repeat(np.arange(len(columns)), self.sizes[columns]),
        ] = 1
        return matrix


class _Frequencies(NamedTuple):
    """Estimates shingle frequencies from corpus-wide hashed word and shingle counters.

    The estimate is the product of the word frequencies, plus any shingle frequency above the noise
    floor. It is only used to order shingles, so errors affect performance but not correctness.
    """

    word_shares: np.ndarray
    excess_shares: np.ndarray

    @classmethod
    def count(cls, texts: DataFrame, shingle_words: int) -> "_Frequencies":
        shape = (2, 1 << _COUNTER_BITS)

        def count_partition(batches: Batches) -> np.ndarray:
            counts = np.zeros(shape, np.int64)
            for chunk in chunks(batches, "text"):
                words = _split_lowercase_words(chunk["text"])
                np.add.at(counts[0], _counter_index(words.hashes), 1)
                np.add.at(
                    counts[1], _counter_index(Shingles(words, shingle_words).hashes), 1
                )
            return counts

        word_counts, shingle_counts = sum_partition_arrays(
            texts.select("text"), count_partition, shape
        )
        total = max(word_counts.sum(), 1)
        median_count = np.median(shingle_counts)
        excess = np.maximum(
            0, shingle_counts - median_count - 4 * np.sqrt(median_count + 1)
        )
        return cls(
            (word_counts / total).astype(np.float32),
            (excess / total).astype(np.float32),
        )

    def estimate(self, words: Words, shingles: Shingles) -> np.ndarray:
        word_freqs = self.word_shares[_counter_index(words.hashes)].astype(np.float64)
        return (
            shingles.fold(word_freqs, np.multiply, 1)
            + self.excess_shares[_counter_index(shingles.hashes)]
        )


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _COUNTER_BITS)).view(np.int64)


def _split_lowercase_words(texts: pa.Array) -> Words:
    data, offsets = to_bytes(texts)
    return split_words(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)


def _build_shingle_profiles(
    texts: DataFrame, shingle_words: int, min_similarity: Fraction
) -> DataFrame:
    """Compute each row's shingle set size, `digest` (null if empty) and prefix of rarest shingles."""
    frequencies = _Frequencies.count(texts, shingle_words)
    numer, denom = min_similarity.as_integer_ratio()

    def profile_batches(batches: Batches) -> Batches:
        for chunk in chunks(batches, "text"):
            words = _split_lowercase_words(chunk["text"])
            shingles = Shingles(words, shingle_words)
            hashes = shingles.hashes.view(np.int64)
            estimates = frequencies.estimate(words, shingles)
            sizes, digests, prefixes = [], [], []
            for start, stop in pairwise(shingles.offsets.tolist()):
                distinct, first_indices = np.unique(
                    hashes[start:stop], return_index=True
                )
                frequency_order = np.argsort(
                    estimates[start:stop][first_indices], kind="stable"
                )
                sizes.append(size := len(distinct))
                digests.append(
                    blake2b(distinct, digest_size=16).digest() if size else None
                )
                # The prefix must cover the overlap required by the largest possible matching set.
                min_overlap = _min_prefix_overlap(size * denom // numer, min_similarity)
                prefixes.append(
                    distinct[
                        frequency_order[: size * (denom - numer) // denom + min_overlap]
                    ]
                )
            profile_columns = {
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "matches": [
                    _min_prefix_overlap(size, min_similarity) for size in sizes
                ],
            }
            yield pa.record_batch(
                {"id": chunk["id"], "key": chunk["key"]} | profile_columns
            )

    schema = (
        "key binary, n_shingles long, digest binary, prefix array<long>, matches long"
    )
    return texts.mapInArrow(profile_batches, f"id {dict(texts.dtypes)['id']}, {schema}")


def _min_prefix_overlap(size: int, min_similarity: Fraction) -> int:
    """Return a set's required prefix overlap, which never exceeds its overlap with a matching set."""
    max_missing = (
        size
        * (min_similarity.denominator - min_similarity.numerator)
        // min_similarity.denominator
    )
    return min(size - max_missing, max_missing // _PREFIX_PER_MATCH + 2)


def _filter_shared_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose `token` occurs more than once, adding its minimum `node` as `block`."""
    token_stats = postings.groupBy("token").agg(
        F.min("node").alias("block"), F.count("*").alias("n")
    )
    return lookup_join(postings, token_stats.filter("n > 1").drop("n"), "token")


def _find_block_members(
    nodes: DataFrame, min_similarity: Fraction, store: Materializer
) -> DataFrame:
    """Return the candidate nodes, each with its sorted block ids in `blocks`."""
    shared = _filter_shared_postings(
        nodes.select("node", F.explode("prefix").alias("token"))
    )
    shared = shared.groupBy("node").agg(F.collect_list("token").alias("shared"))
    candidates = nodes.join(shared, "node").filter("size(shared) >= matches")
    candidates = store(
        candidates.select("node", "first.key", "n_shingles", "copies", "shared")
    )

    # Linked sets fall in the same or adjacent size buckets, so also add each set to the next bucket.
    size_bucket = F.floor(F.log("n_shingles") / (1e-6 - math.log(min_similarity)))
    bucketed = candidates.withColumn(
        "class", F.explode(F.array(size_bucket, size_bucket + 1))
    )
    postings = bucketed.withColumn("shingle", F.explode("shared"))
    postings = postings.selectExpr("node", "xxhash64(shingle, class) AS token")
    blocks = F.sort_array(F.collect_set("block")).alias("blocks")
    return store(
        candidates.drop("shared").join(
            _filter_shared_postings(postings).groupBy("node").agg(blocks), "node"
        )
    )


def _part_count(tile_rows: int) -> Column:
    """Return an aggregate for the number of `parts` needed so that each fits one side of a tile."""
    required_parts = (
        f"greatest(count(*) / {tile_rows}, sum(n_shingles) / {_SHINGLES_PER_TILE_SIDE})"
    )
    return F.expr(f"least(count(*), ceil({required_parts})) AS parts")


def _build_block_assignments(members: DataFrame, tile_rows: int) -> DataFrame:
    """Return one row per `node` and non-redundant `block`, with the block's number of `parts`."""
    assignments = members.selectExpr(
        "node", "n_shingles", "blocks[0] lowest", "explode(blocks) block"
    )
    block_stats = assignments.groupBy("block").agg(
        _part_count(tile_rows),
        # Each pair is compared in its lowest shared block, so a block is redundant when all its
        # members share a lower one.
        F.expr("min(lowest) = max(lowest) AND min(lowest) < block AS covered"),
    )
    return lookup_join(assignments, block_stats.filter("NOT covered"), "block").drop(
        "lowest", "covered"
    )


def _assign_parts_within_range(assignments: DataFrame, reach: str) -> DataFrame:
    """Hash each node to a `part`, to be compared with parts `low` to `high` (those within `reach`)."""
    return assignments.withColumn(
        "part", F.pmod(F.xxhash64("node"), "parts")
    ).selectExpr(
        "node",
        "block",
        "part",
        f"greatest(part - {reach}, 0) AS low",
        f"least(part + {reach}, parts - 1) AS high",
    )


def _find_spanning_links(
    assignments: DataFrame,
    find_links: Callable[[DataFrame], DataFrame],
    tile_rows: int,
    store: Materializer,
) -> DataFrame:
    """Find enough links to produce the same connected components as the full set of links."""
    is_oversized = f"parts > {_MAX_PARTS_IN_ONE_PASS}"
    links = find_links(
        _assign_parts_within_range(assignments, reach=f"if({is_oversized}, 1, parts)")
    )
    oversized = assignments.filter(is_oversized).drop("parts")
    if oversized.isEmpty():
        return links
    components = connected_components(links.select("node", "root"))
    labelled = oversized.join(components, "node", "left")
    labelled = store(labelled.withColumn("component", F.coalesce("component", "node")))
    known_links = components.selectExpr("node", "component AS root", "0L AS n_links")
    return known_links.union(
        find_links(store(_assign_parts_by_largest_component(labelled, tile_rows)))
    )


def _assign_parts_by_largest_component(
    assignments: DataFrame, tile_rows: int
) -> DataFrame:
    """Assign parts to compare all pairs in a block except those within its largest `component`.

    That component gets the block's last parts, which are only compared with the preceding `others`.
    """
    component_sizes = assignments.groupBy("block", "component").agg(
        F.count("*").alias("n")
    )
    largest = component_sizes.groupBy("block").agg(
        F.expr("max(struct(n, component)).component AS largest")
    )
    assignments = lookup_join(assignments, largest, "block").withColumn(
        "inside", F.expr("component = largest")
    )
    parts_per_side = assignments.groupBy("block", "inside").agg(_part_count(tile_rows))
    part_counts = parts_per_side.groupBy("block").agg(
        F.expr("sum(if(inside, parts, 0)) AS own"),
        F.expr("sum(if(inside, 0, parts)) AS others"),
    )
    return lookup_join(
        assignments, part_counts.filter("others > 0"), "block"
    ).selectExpr(
        "node",
        "block",
        "if(inside, others + pmod(xxhash64(node), own), pmod(xxhash64(node), others)) AS part",
        "0L AS low",
        "if(inside, others, others + own) - 1 AS high",
    )


def _tiles(texts: DataFrame, members: DataFrame, places: DataFrame) -> DataFrame:
    """Partition and sort member texts by `tile`, with one tile per compared pair of block parts."""
    assignment = F.struct("block", "part", "low", "high")
    members = members.join(
        places.groupBy("node").agg(F.collect_list(assignment).alias("at")), "node"
    )
    member_texts = lookup_join(texts.drop("id"), members, "key").dropDuplicates(
        ["node"]
    )
    member_texts = member_texts.select("*", F.inline("at")).drop("key", "at")
    replicated = member_texts.withColumn(
        "other", F.explode(F.sequence("low", "high"))
    ).drop("low", "high")
    tile = F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other"))
    return (
        replicated.withColumns(
            {"tile": tile, "blocks": F.expr("filter(blocks, b -> b < block)")}
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
    )


def _find_tile_links(
    tile: pa.RecordBatch, shingle_words: int, min_similarity: Fraction
) -> Batches:
    numer, denom = min_similarity.as_integer_ratio()
    nodes, copies, sizes, blocks, parts, other_parts = (
        tile[name].to_numpy()
        for name in ("node", "copies", "n_shingles", "block", "part", "other")
    )
    left, right = np.flatnonzero(parts <= other_parts), np.flatnonzero(
        parts >= other_parts
    )
    a, b = left[:, None], right
    is_candidate = (denom * sizes[a] >= numer * sizes[b]) & (
        denom * sizes[b] >= numer * sizes[a]
    )
    # Guard against tile hash collisions, and count each pair once by ordering on part, then node.
    is_candidate &= (
        (blocks[a] == blocks[b])
        & (parts[a] == other_parts[b])
        & (other_parts[a] == parts[b])
    )
    is_candidate &= (parts[a] < parts[b]) | (nodes[a] < nodes[b])
    if is_candidate.any() and len(tile["blocks"].flatten()) > 1:
        lower_blocks = [block_ids.values.to_numpy() for block_ids in tile["blocks"]]
        is_candidate &= (
            incidence_product(
                [lower_blocks[i] for i in left], [lower_blocks[i] for i in right]
            )
            == 0
        )
    if not is_candidate.any():
        return

    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    left, right, is_candidate = (
        left[row_mask],
        right[col_mask],
        is_candidate[row_mask][:, col_mask],
    )
    candidate_rows = np.union1d(left, right)
    sets = dict(
        zip(
            candidate_rows,
            _iter_shingle_sets(tile["text"].take(candidate_rows), shingle_words),
            strict=True,
        )
    )
    overlaps = incidence_product([sets[i] for i in left], [sets[i] for i in right])
    is_candidate &= (denom + numer) * overlaps >= numer * (
        sizes[left, None] + sizes[right]
    )
    left_matches, right_matches = np.nonzero(is_candidate)
    if len(left_matches):
        yield summarise_links(
            nodes, copies, [(left[left_matches], right[right_matches])]
        )


def _iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    for chunk_slice in chunk_slices(texts):
        shingles = Shingles(_split_lowercase_words(texts[chunk_slice]), shingle_words)
        for start, stop in pairwise(shingles.offsets.tolist()):
            sorted_hashes = np.sort(shingles.hashes[start:stop])
            yield sorted_hashes[run_offsets(sorted_hashes)[:-1]]
