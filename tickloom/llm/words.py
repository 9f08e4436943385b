"""Vectorized splitting of texts into words and shingles, represented as 64-bit hashes."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    pack_uint64_windows,
    mix64,
    spans,
    to_offsets,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The `hashes` and byte `lengths` of all words, with per-text `offsets` into those arrays."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash the matches of `WORD_PATTERN` in a buffer of concatenated UTF-8 texts."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    # Hash each word in 8-byte chunks, mixing in the number of bytes remaining from each chunk on.
    chunk_counts = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * spans(0, chunk_counts)
    remaining_bytes = np.repeat(ends, chunk_counts) - chunk_starts
    chunks = (
        pack_uint64_windows(data)[chunk_starts]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    hashes = mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)
    hashes = np.add.reduceat(hashes, to_offsets(chunk_counts)[:-1])
    return Words(hashes, ends - starts, np.searchsorted(starts, offsets))


class Shingles:
    """All word n-grams of length `size` in each text, including duplicates.

    A shorter text yields one shingle containing all its words. A text with no words yields none.
    """

    def __init__(self, words: Words, size: int):
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
        # Pad between texts so that no shingle crosses a text boundary.
        text_starts = words.offsets[:-1] + size * np.arange(len(shingle_counts))
        self._size = size
        self._room = len(words.hashes) + size * (len(shingle_counts) + 1)
        self._word_places = spans(text_starts, word_counts)
        self._starts = spans(text_starts, shingle_counts)
        self.offsets = to_offsets(shingle_counts)
        self.hashes = mix64(
            self.fold(words.hashes, lambda acc, word: acc * GOLDEN_GAMMA + word, 0)
        )

    def fold(
        self, word_values: np.ndarray, combine: Callable, fill_value: float
    ) -> np.ndarray:
        """Reduce each shingle's word values with `combine`, from left to right."""
        padded = np.full(self._room, fill_value, word_values.dtype)
        padded[self._word_places] = word_values
        acc = padded
        for step in range(1, self._size):
            acc = combine(acc[:-1], padded[step:])
        return acc[self._starts]
