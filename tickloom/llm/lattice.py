"""Viterbi search over the lattice of matching vocabulary pieces, vectorised across many texts.

For a unigram model, the best path has the highest score, summed in single precision, with ties
broken by the longest last piece. For a BPE model, a piece may only follow another if the merge
rules would keep the two separate. Exactly one path satisfies that rule: the model's own encoding.

A *word* is a text segment whose boundaries no piece can cross, so its path is context-independent.
"""

from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import GOLDEN_GAMMA, from_bytes, run_offsets, to_bytes
from tickloom.llm.vocabulary import Vocabulary

# Returns the start offset and piece id of every match in a byte array.
PieceFinder = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

# UTF-8 never uses this byte, so no piece matches across it.
SEPARATOR = 0xFF
# Words are deduplicated within a batch of this size, so each is solved only once.
BATCH_BYTES = 3 << 20

_BLOCK_BYTES = 1 << 18
_MEMO_BITS = 20
_MAX_CACHED_PAIRS = 1 << 14
# Below this many edges per step, a plain loop is faster than numpy.
_MIN_EDGES_PER_STEP = 48
# Above this magnitude, the unigram tokenizer resets the running score to zero to keep precision.
_MAX_RUNNING_SCORE = 100_000
# UTF-8 character length by leading byte; 0 for continuation bytes and the separator.
_CHARACTER_BYTES = np.repeat(
    np.array([1, 0, 2, 3, 4, 0], np.int32), [128, 64, 32, 16, 8, 8]
)


class BestPaths(NamedTuple):
    """The best path to each position in `data`, which holds the distinct words of a batch.

    `counts` is each path's token count and `last` is its final piece. `word_ends` gives the
    position where each word's full path ends. `offsets` splits the word indices in `words` by text.
    """

    data: np.ndarray
    last: np.ndarray
    counts: np.ndarray
    scores: np.ndarray
    word_ends: np.ndarray
    words: np.ndarray
    offsets: np.ndarray


class Lattice:
    """Finds best paths by relaxing the edges from a `PieceFinder`. Use one instance per task."""

    def __init__(self, vocabulary: Vocabulary, find_pieces: PieceFinder):
        self._vocabulary = vocabulary
        self._find_pieces = find_pieces
        self._longest = int(vocabulary.lengths.max())
        self._memo = np.full(1 << _MEMO_BITS, -1, np.int64)
        if merge_order := vocabulary.merge_order:
            self._stays_apart = lru_cache(_MAX_CACHED_PAIRS)(
                merge_order.pair_stays_apart
            )
        self._is_border = _build_word_boundary_table(vocabulary)

    def solve(self, texts: pa.Array) -> BestPaths:
        """Find the best paths through normalised texts, treating nulls as empty."""
        data, offsets = to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_border[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_bytes(data, boundaries).dictionary_encode()

        data, word_offsets = to_bytes(words.dictionary)
        data = np.insert(data, word_offsets[1:], SEPARATOR)
        word_offsets = word_offsets + np.arange(len(word_offsets))
        paths = BestPaths(
            data,
            last=np.full(len(data), self._vocabulary.size, np.int32),
            counts=np.zeros(len(data), np.int32),
            scores=np.full(len(data), -np.inf, np.float32),
            word_ends=word_offsets[1:] - 1,
            words=words.indices.to_numpy(),
            offsets=np.searchsorted(boundaries, offsets),
        )
        paths.scores[word_offsets[:-1]] = 0
        for block_start in range(0, len(data), _BLOCK_BYTES):
            block = data[block_start : block_start + _BLOCK_BYTES + self._longest]
            starts, pieces = self._edges(block)
            # Edges that start at the same offset within their words are independent.
            depths = _offsets_within_words(block)[starts]
            order = np.argsort(depths, kind="stable")
            starts = block_start + starts[order]
            pieces = pieces[order]
            step_offsets = run_offsets(depths[order])
            tail_start = step_offsets[1:][
                np.diff(step_offsets) >= _MIN_EDGES_PER_STEP
            ].max(initial=0)
            for first, stop in pairwise(
                step_offsets[step_offsets <= tail_start].tolist()
            ):
                self._relax(paths, starts[first:stop], pieces[first:stop])
            self._relax_one_by_one(paths, starts[tail_start:], pieces[tail_start:])
        return paths

    def _edges(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the edges that start in a block, with a placeholder for each unknown character."""
        starts, pieces = self._find_pieces(block)
        unknown_lengths = _CHARACTER_BYTES[block]
        unknown_lengths[
            starts[unknown_lengths[starts] == self._vocabulary.lengths[pieces]]
        ] = 0
        unknown_starts = np.flatnonzero(unknown_lengths)
        starts = np.concatenate([starts, unknown_starts])
        pieces = np.concatenate(
            [pieces, self._vocabulary.size + unknown_lengths[unknown_starts]]
        )
        in_block = starts < _BLOCK_BYTES
        return starts[in_block], pieces[in_block]

    def _relax(self, paths: BestPaths, starts: np.ndarray, pieces: np.ndarray) -> None:
        vocabulary = self._vocabulary
        if vocabulary.merge_order is None:
            self._restart_scores(paths, starts)
        else:
            allowed = np.flatnonzero(self._may_follow(paths.last[starts], pieces))
            starts, pieces = starts[allowed], pieces[allowed]
        ends = starts + vocabulary.lengths[pieces]
        scores = paths.scores[starts] + vocabulary.scores[pieces]
        is_better = scores > paths.scores[ends]
        starts = starts[is_better]
        ends = ends[is_better]
        pieces = pieces[is_better]
        # Unknown characters take one token per byte with byte fallback, otherwise one per run.
        byte_fallback = vocabulary.byte_ids is not None
        unknown_counts = (
            ends - starts if byte_fallback else paths.last[starts] <= vocabulary.size
        )
        added_counts = np.where(pieces < vocabulary.size, 1, unknown_counts)
        paths.scores[ends], paths.last[ends] = scores[is_better], pieces
        paths.counts[ends] = paths.counts[starts] + added_counts

    def _relax_one_by_one(
        self, paths: BestPaths, starts: np.ndarray, pieces: np.ndarray
    ) -> None:
        """Sequential version of `_relax`, for dependent edges in the tails of a few long words."""
        vocabulary = self._vocabulary
        vocab_size = self._vocabulary.size
        last, counts, scores = map(memoryview, (paths.last, paths.counts, paths.scores))
        float32_buffer = memoryview(np.zeros(1, np.float32))
        edges = (
            starts,
            starts + vocabulary.lengths[pieces],
            pieces,
            vocabulary.scores[pieces],
        )
        byte_fallback = vocabulary.byte_ids is not None
        for start, end, piece, score in zip(*map(memoryview, edges), strict=True):
            if vocabulary.merge_order is None:
                if abs(scores[start]) > _MAX_RUNNING_SCORE:
                    self._restart_scores(paths, np.array([start]))
            elif not self._stays_apart(last[start], piece):
                continue
            float32_buffer[0] = scores[start] + score
            if float32_buffer[0] > scores[end]:
                unknown_count = (
                    end - start if byte_fallback else last[start] <= vocab_size
                )
                scores[end], last[end] = float32_buffer[0], piece
                counts[end] = counts[start] + (
                    1 if piece < vocab_size else unknown_count
                )

    def _restart_scores(self, paths: BestPaths, starts: np.ndarray) -> None:
        for start in set(starts[np.abs(paths.scores[starts]) > _MAX_RUNNING_SCORE]):
            word_end = paths.word_ends[np.searchsorted(paths.word_ends, start)]
            paths.scores[
                start : min(start + self._longest, word_end) + 1
            ] -= paths.scores[start]

    def _may_follow(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Memoised `MergeOrder.stay_apart`. Each entry is a pair with its result in the low bit."""
        pairs = previous.astype(np.int64) << 32 | pieces << 1
        slots = (pairs.view(np.uint64) * GOLDEN_GAMMA >> (64 - _MEMO_BITS)).view(
            np.int64
        )
        results = self._memo[slots] ^ pairs
        if len(misses := np.flatnonzero(results >> 1)):
            results[misses] = self._vocabulary.merge_order.stay_apart(
                previous[misses], pieces[misses]
            )
            self._memo[slots[misses]] = pairs[misses] | results[misses]
        return results == 1


def _build_word_boundary_table(vocabulary: Vocabulary) -> np.ndarray:
    """Build a lookup table of byte pairs that are word boundaries, as no piece contains them."""
    is_boundary = np.zeros((256, 256), bool)
    if vocabulary.merge_order is None:
        # A unigram model's rounding depends on the running score, so its texts are never split.
        return is_boundary
    spellings = [vocabulary.spellings[piece] for piece in vocabulary.matchable]
    if vocabulary.byte_ids is None:
        # A run of unknown characters is one token, so a word must start with a known character.
        is_boundary[
            :, [spelling[0] for spelling in spellings if len(spelling) == 1]
        ] = True
    else:
        is_boundary[:, _CHARACTER_BYTES > 0] = True
    piece_bytes = np.frombuffer(bytes([SEPARATOR]).join(spellings), np.uint8)
    is_boundary[piece_bytes[:-1], piece_bytes[1:]] = False
    return is_boundary


def _offsets_within_words(block: np.ndarray) -> np.ndarray:
    """Return each position's distance from the previous separator, or from the block start."""
    positions = np.arange(len(block), dtype=np.int32)
    depths = positions - np.maximum.accumulate(
        np.where(block == SEPARATOR, positions, 0)
    )
    return depths.astype(np.min_scalar_type(depths.max()))
