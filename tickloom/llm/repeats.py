"""Exact substring deduplication: remove all repeated passages using sharded suffix arrays.

A window is a byte sequence of the minimum repeat length. Identical windows must land in the same
shard, so they are partitioned by anchor: their minimizer, the smallest hash of their substrings.
Adjacent windows usually share an anchor and are shuffled together as one piece of text.

1. Count anchors. A piece whose anchor occurs only once in the corpus is dropped before the shuffle.
2. Deduplicate identical pieces, keeping a count, before shuffling them.
3. Build a suffix array per shard, in which identical windows are adjacent. Anchors whose pieces
   all have duplicates skip this step, since each of their windows is already known to repeat.
4. Repartition skewed anchors (those with too many distinct pieces) by longer substrings, and
   finally by the whole window, so every shard fits in a task and no match is lost.

Hashes are only used for partitioning. Repeats are detected by comparing the actual bytes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    pack_uint64_windows,
    from_bytes,
    run_offsets,
    mix64,
    slice_by_size,
    spans,
    to_bytes,
    to_offsets,
)
from tickloom.llm.batches import CHUNK_SIZE, Batches, chunks, align_batches_to_groups
from tickloom.llm.suffix_array import compute_permuted_lcp, suffix_array
from tickloom.llm.tables import (
    Materializer,
    lookup_join,
    row_key,
    scratch_tables,
    materialize,
    unique_column_name,
    run_with_temp_columns,
)

MIN_WINDOW, MAX_WINDOW = 8, 1 << 14

_SHARD_BYTES = 3 << 19
_MAX_PIECE_WINDOWS = 256
# Anchors are computed in blocks of windows that fit in the CPU cache. Each substring's position in
# the block replaces the low bits of its hash, so ties go to the leftmost substring.
_BLOCK_WINDOWS = 1 << 15
_POSITION_BITS = 16


def with_repeated_spans(
    docs: DataFrame,
    window: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_pieces_per_anchor: int = 1024,
) -> DataFrame:
    """Add `spans`: the maximal byte ranges, as `start` and `end`, covered by repeats.

    A repeat is a substring of `window` UTF-8 bytes that also occurs elsewhere, in the same text or
    another. Every occurrence is marked, including overlapping ones, and matches never cross
    document boundaries. Null, empty and shorter texts have no spans. Duplicate rows count as
    repeats of each other, and ids may be null or non-unique. `max_pieces_per_anchor` affects
    performance only.
    """
    if not MIN_WINDOW <= window <= MAX_WINDOW:
        raise ValueError(f"a window has {MIN_WINDOW} to {MAX_WINDOW} bytes")
    key_column = unique_column_name(docs, "key")
    keyed_docs = docs.drop("spans").withColumn(
        key_column, row_key(id_column, text_column)
    )
    texts = keyed_docs.select(
        key_column, F.col(text_column).cast("binary"), F.lit(1).cast("bigint")
    )
    texts = texts.toDF("key", "data", "copies").filter(F.length("data") >= window)

    anchor_sizes = sorted(
        {max(MIN_WINDOW, window * percent // 100) for percent in (16, 92, 100)}
    )
    with scratch_tables(docs.sparkSession) as store:
        finder = _RepeatFinder(window, max_pieces_per_anchor, store)
        repeated_spans = materialize(
            _merge_ranges(finder.repeated_ranges(texts, anchor_sizes))
        )
    docs_with_spans = lookup_join(
        keyed_docs,
        repeated_spans.withColumnRenamed("key", key_column),
        key_column,
        "left",
    )
    return docs_with_spans.withColumn("spans", F.coalesce("spans", F.array())).drop(
        key_column
    )


def remove_repeats(
    docs: DataFrame,
    window: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by `with_repeated_spans` from each text, keeping all rows.

    A character is removed if any of its bytes is in a span. A null text stays null.
    """

    def deduplicate_text(df: DataFrame) -> DataFrame:
        docs_with_spans = with_repeated_spans(df, window, id_column, text_column)
        remaining_bytes = bytes_outside_spans(
            text_column, "spans", whole_characters=True
        )
        return docs_with_spans.withColumn(text_column, remaining_bytes.cast("string"))

    return run_with_temp_columns(docs, ["spans"], deduplicate_text)


def bytes_outside_spans(
    text_column: str, spans_column: str, whole_characters: bool = False
) -> Column:
    """Return a text's bytes outside its spans. `whole_characters` also drops partial characters."""

    def remove_spans(text: bytes | None, text_spans: list[dict]) -> bytes | None:
        if not text_spans:
            return text
        bounds = [
            0,
            *(span[field] for span in text_spans for field in ("start", "end")),
            len(text),
        ]
        parts = [
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    @F.arrow_udf("binary")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        record_batches = (
            pa.record_batch(list(pair), ["text", "spans"]) for pair in batches
        )
        for chunk in chunks(record_batches, "text"):
            yield pa.array(map(remove_spans, *chunk.to_pydict().values()), pa.binary())

    # Spark would inline a deterministic UDF into a downstream filter and evaluate it twice.
    return remove_spans_udf.asNondeterministic()(
        F.col(text_column).cast("binary"), spans_column
    )


@dataclass(frozen=True)
class _RepeatFinder:
    window: int
    max_pieces_per_anchor: int
    store: Materializer

    def repeated_ranges(
        self, texts: DataFrame, anchor_sizes: Sequence[int]
    ) -> DataFrame:
        """Return repeats as `key`, `start` and `end`, given rows of `key`, `data` and `copies`."""
        pieces = self.store(_find_shared_pieces(texts, self.window, anchor_sizes[0]))
        distinct_pieces = pieces.groupBy("anchor", "data").agg(
            F.sum("copies").alias("copies")
        )
        distinct_pieces = self.store(distinct_pieces).withColumn(
            "key", F.unhex(F.md5("data"))
        )
        piece_counts = distinct_pieces.groupBy("anchor").count()
        skewed_anchors = self.store(
            piece_counts.filter(F.col("count") > self.max_pieces_per_anchor)
        )

        if len(anchor_sizes) == 1 or skewed_anchors.isEmpty():
            piece_ranges = _search_shards(distinct_pieces, self.window)
        else:
            non_skewed_pieces = lookup_join(
                distinct_pieces, skewed_anchors, "anchor", "left_anti"
            )
            skewed_pieces = self.store(
                lookup_join(distinct_pieces, skewed_anchors, "anchor").select(
                    *texts.columns
                )
            )
            piece_ranges = self.store(
                self.repeated_ranges(skewed_pieces, anchor_sizes[1:])
            )
            piece_ranges = piece_ranges.union(
                _search_shards(non_skewed_pieces, self.window)
            )

        occurrences = pieces.select(
            "key", "offset", F.unhex(F.md5("data")).alias("piece")
        )
        ranges = lookup_join(
            occurrences, piece_ranges.withColumnRenamed("key", "piece"), "piece"
        )
        return ranges.selectExpr(
            "key", "offset + start AS start", "offset + end AS end"
        )


class _Pieces(NamedTuple):
    """Runs of windows that share an anchor. `echoes` is true if the anchor recurs within a run."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    echoes: np.ndarray


def _find_shared_pieces(texts: DataFrame, window: int, anchor_size: int) -> DataFrame:
    """Return pieces with a non-unique anchor, along with their text's `key` and their `offset`."""

    def extract_anchors(batches: Batches) -> Batches:
        for chunk in chunks(batches, "data"):
            pieces = _split_at_anchor_changes(
                *to_bytes(chunk["data"]), window, anchor_size
            )
            is_repeated = pieces.echoes | (chunk["copies"].to_numpy()[pieces.rows] > 1)
            key_hashes = pa.array(
                chunk["holder"].to_numpy()[pieces.rows], mask=is_repeated
            )
            yield pa.record_batch({"anchor": pieces.anchors, "holder": key_hashes})

    def extract_shared_pieces(batches: Batches) -> Batches:
        for chunk in chunks(batches, "data"):
            data, offsets = to_bytes(chunk["data"])
            pieces = _split_at_anchor_changes(data, offsets, window, anchor_size)
            is_unique = pc.is_in(pieces.anchors, chunk["lone"].flatten())
            shared_indices = np.flatnonzero(~is_unique.to_numpy(zero_copy_only=False))
            for batch_slice in slice_by_size(
                pieces.lengths[shared_indices], CHUNK_SIZE
            ):
                rows, starts, lengths, anchors, _ = (
                    field[shared_indices[batch_slice]] for field in pieces
                )
                contents = from_bytes(data[spans(starts, lengths)], to_offsets(lengths))
                columns = [starts - offsets[rows], anchors, contents.cast(pa.binary())]
                columns += chunk.select(["key", "copies"]).take(rows).columns
                yield pa.record_batch(
                    columns, ["offset", "anchor", "data", "key", "copies"]
                )

    # Hash collisions on `holder` are harmless: the texts just receive each other's unique anchors.
    texts = texts.withColumn("holder", F.xxhash64("key"))
    unique_anchors = (
        texts.mapInArrow(extract_anchors, "anchor bigint, holder bigint")
        .groupBy("anchor")
        .agg(F.expr("if(count(*) = 1, min(holder), NULL) AS holder"))
        .dropna()
        .groupBy("holder")
        .agg(F.collect_list("anchor").alias("lone"))
    )
    schema = "offset bigint, anchor bigint, data binary, key binary, copies bigint"
    return lookup_join(texts, unique_anchors, "holder", "left").mapInArrow(
        extract_shared_pieces, schema
    )


def _split_at_anchor_changes(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_size: int
) -> _Pieces:
    """Split texts wherever the anchor changes. Each text must be at least one window long."""
    stops = offsets[1:] - window + 1
    boundaries = np.concatenate([offsets, stops])
    blocks = []
    for block_start in range(0, len(data) - window + 1, _BLOCK_WINDOWS):
        minimizers = _compute_minimizers(
            data[block_start : block_start + _BLOCK_WINDOWS + window - 1],
            window,
            anchor_size,
        )
        anchors = (minimizers >> _POSITION_BITS).view(np.int64)
        local_boundaries = (
            boundaries[
                (boundaries > block_start)
                & (boundaries < block_start + len(minimizers))
            ]
            - block_start
        )
        splits = np.sort(np.concatenate([run_offsets(anchors), local_boundaries]))
        n_pieces = -(-np.diff(splits) // _MAX_PIECE_WINDOWS)
        first_windows = np.repeat(splits[:-1], n_pieces) + _MAX_PIECE_WINDOWS * spans(
            0, n_pieces
        )
        last_windows = np.append(first_windows[1:], len(minimizers)) - 1
        rows = np.searchsorted(offsets, block_start + first_windows, "right") - 1
        in_bounds = block_start + first_windows < stops[rows]
        rows = rows[in_bounds]
        first_windows = first_windows[in_bounds]
        last_windows = last_windows[in_bounds]
        anchor_recurs = minimizers[first_windows] != minimizers[last_windows]
        blocks.append(
            (
                rows,
                block_start + first_windows,
                last_windows - first_windows + window,
                anchors[first_windows],
                anchor_recurs,
            )
        )
    return _Pieces(*map(np.concatenate, zip(*blocks, strict=True)))


def _compute_minimizers(data: np.ndarray, window: int, anchor_size: int) -> np.ndarray:
    """Return each window's minimum `anchor_size`-byte substring hash, packed with its position."""
    hashes = mix64(pack_uint64_windows(data)[: len(data) - 7].copy())
    for step in _doubling_steps(8, anchor_size):
        hashes = (hashes[:-step] ^ (hashes[:-step] >> 29)) * GOLDEN_GAMMA + hashes[
            step:
        ]
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(1, window - anchor_size + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    return minimizers


def _doubling_steps(size: int, target: int) -> Iterator[int]:
    while size < target:
        yield (step := min(size, target - size))
        size += step


def _search_shards(pieces: DataFrame, window: int) -> DataFrame:
    """Find repeats in distinct pieces with suffix arrays, keeping each anchor in a single shard."""

    def search_partition(batches: Batches) -> Batches:
        for shard in align_batches_to_groups(
            chunks(batches, "data", _SHARD_BYTES), "anchor"
        ):
            group_offsets = run_offsets(shard["anchor"].to_numpy())
            min_copies = np.minimum.reduceat(
                shard["copies"].to_numpy(), group_offsets[:-1]
            )
            needs_search = np.repeat(min_copies == 1, np.diff(group_offsets))
            yield _to_full_repeat_ranges(shard.filter(~needs_search))
            if needs_search.any():
                yield _find_repeats_in_shard(shard.filter(needs_search), window)

    partitioned = pieces.repartition("anchor").sortWithinPartitions("anchor")
    return partitioned.mapInArrow(
        search_partition, "key binary, start bigint, end bigint"
    )


def _to_full_repeat_ranges(pieces: pa.RecordBatch) -> pa.RecordBatch:
    ends = pc.binary_length(pieces["data"]).cast(pa.int64())
    return pa.record_batch(
        {"key": pieces["key"], "start": np.zeros_like(ends), "end": ends}
    )


def _find_repeats_in_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = to_bytes(shard["data"])
    # Weight each suffix by its piece's copy count, or 0 if its window extends past the piece.
    window_counts = np.diff(offsets) - window + 1
    copies = np.minimum(shard["copies"].to_numpy(), 2)
    weights = np.zeros(len(data), np.uint8)
    weights[spans(offsets[:-1], window_counts)] = np.repeat(copies, window_counts)

    suffixes = suffix_array(data)
    is_new_window = compute_permuted_lcp(data, suffixes) < window
    valid_ranks = np.flatnonzero(weights[suffixes])
    window_ids = np.cumsum(is_new_window[suffixes], dtype=np.int32)[valid_ranks]
    starts = suffixes[valid_ranks]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[starts] = np.bincount(window_ids, weights[starts])[window_ids] > 1

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    rows = np.searchsorted(offsets, run_starts, "right") - 1
    start = run_starts - offsets[rows]
    end = run_ends - 1 + window - offsets[rows]
    return pa.record_batch({"key": shard["key"].take(rows), "start": start, "end": end})


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges for each key.

    With starts and ends sorted independently, there is a gap wherever an end precedes the next
    start.
    """
    ranges_by_key = ranges.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("found")
    )
    ranges_by_key = ranges_by_key.selectExpr(
        "key", "sort_array(found.start) starts", "sort_array(found.end) ends"
    )
    return ranges_by_key.selectExpr(
        "key",
        "filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1)) AS start",
        "filter(ends, (end, i) -> coalesce(end < get(starts, i + 1), true)) AS end",
    ).select("key", F.arrays_zip("start", "end").alias("spans"))
