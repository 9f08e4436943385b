"""Suffix array construction by induced sorting (SA-IS), and the permuted LCP array.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting"
(2009), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

import numpy as np

from tickloom.llm.arrays import pack_uint64_windows, run_offsets

_MAX_BLOCK_BITS = 13


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of an array of small non-negative integers.

    Each suffix is S-type (smaller than the next suffix) or L-type (larger). The leftmost S-type
    (LMS) suffixes are sorted first, by recursing on the ranks of the LMS substrings. A forward pass
    then induces the order of the L-type suffixes, and a backward pass that of the S-type suffixes.
    """
    if len(text) < 2:
        return np.arange(len(text))
    s_type = _is_s_type(text)
    lms_starts = np.flatnonzero(s_type[1:] & ~s_type[:-1]) + 1
    if len(lms_starts) > 1:
        ranks = _rank_lms_substrings(text, s_type, lms_starts)
        are_distinct = ranks.max() + 1 == len(ranks)
        lms_starts = lms_starts[
            np.argsort(ranks) if are_distinct else suffix_array(ranks)
        ]
    forward = _induced_sort(text, ~s_type, lms_starts)
    return _induced_sort(text.max() - text, s_type, forward[~s_type[forward]][::-1])[
        ::-1
    ]


def compute_permuted_lcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in the suffix array, in text order.

    If both suffixes are preceded by the same byte, the LCP is one less than at the previous
    position. Only the remaining, irreducible values need a comparison, done eight bytes at a time.
    """
    size = len(data)
    bwt = data[suffixes - 1].astype(np.int16)
    bwt[suffixes == 0] = -1
    irreducible = run_offsets(bwt)[1:-1]
    starts = suffixes[irreducible]
    prev_starts = suffixes[irreducible - 1]

    match_ends = np.arange(size, dtype=np.int32)
    words = pack_uint64_windows(data)
    matched = 0
    while len(starts):
        max_lcp = size - np.maximum(starts, prev_starts)
        diff_bits = words[starts + matched] ^ words[prev_starts + matched]
        equal_bytes = (
            np.bitwise_count(~diff_bits & (diff_bits - 1)).astype(np.int32) >> 3
        )
        match_ends[starts] = starts + np.minimum(max_lcp, matched + equal_bytes)
        matched += 8
        active = (diff_bits == 0) & (max_lcp > matched)
        starts = starts[active]
        prev_starts = prev_starts[active]
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. The last is L-type, since the end sentinel sorts first."""
    runs = run_offsets(text)
    symbols = text[runs[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], False), np.diff(runs))


def _rank_lms_substrings(
    text: np.ndarray, s_type: np.ndarray, lms_starts: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring (from one LMS position through the next).

    The substrings are short, so they are sorted a few symbols at a time, packed into one integer
    key. With the S/L types encoded, no substring is a proper prefix of another.
    """
    encoded = np.append(2 * text.astype(np.int32) + s_type + 1, np.int32(0))
    bits = int(encoded.max()).bit_length()
    key_len = (63 - len(lms_starts).bit_length()) // bits
    ends = np.append(lms_starts[1:], len(text))
    ranks = np.zeros(len(lms_starts), np.int64)
    tied = np.arange(len(lms_starts))
    offset = 0
    while len(tied):
        keys = ranks[tied]
        starts = lms_starts[tied] + offset
        tied_ends = ends[tied]
        for step in range(key_len):
            keys = keys << bits | encoded[np.minimum(starts + step, tied_ends)]
        order = np.argsort(keys)
        keys = keys[order]
        tied = tied[order]
        offset = offset + key_len
        new = run_offsets(keys)
        old = run_offsets(keys >> bits * key_len)
        ranks[tied] += np.repeat(new[:-1], np.diff(new)) - np.repeat(
            old[:-1], np.diff(old)
        )
        tied = tied[
            np.repeat(np.diff(new) > 1, np.diff(new))
            & (starts + key_len <= tied_ends)[order]
        ]
    return (np.cumsum(np.bincount(ranks) > 0, dtype=np.int32) - 1)[ranks]


def _induced_sort(
    symbols: np.ndarray, mask: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Sort the suffixes selected by `mask`, placing the sorted `seeds` at the end of their buckets.

    The queue is scanned once, and each suffix appends its predecessor to the predecessor's bucket.
    All entries before the first empty slot are final, so they are processed as one block.
    """
    seed_buckets = symbols[seeds]
    bucket_count = int(symbols.max()) + 1
    induced_counts = np.bincount(symbols[mask], minlength=bucket_count)
    sizes = induced_counts + np.bincount(seed_buckets, minlength=bucket_count)
    heads = 1 + np.cumsum(sizes) - sizes
    queue = np.full(1 + sizes.sum(), -1, np.int32)
    queue[0] = len(symbols)
    queue[np.cumsum(induced_counts)[seed_buckets] + np.arange(1, len(seeds) + 1)] = (
        seeds
    )

    # A key packs a predecessor's bucket, index in the block and position. Negative means skip.
    position_bits = len(symbols).bit_length()
    index_bits = min(_MAX_BLOCK_BITS, 63 - position_bits - bucket_count.bit_length())
    bucket_shift = position_bits + index_bits
    indices = np.arange(1 << index_bits)
    keys = symbols.astype(np.int64) << bucket_shift | np.arange(len(symbols))
    prev_keys = np.append(-1, np.where(mask, keys, -1))
    index_keys = indices << position_bits

    cursor, lookahead = 0, 1
    while cursor < len(queue):
        block = queue[cursor : cursor + lookahead]
        if block[min_index := block.argmin()] < 0:
            block = block[:min_index]
        cursor = cursor + len(block)
        lookahead = min(4 * len(block) + 256, len(indices))
        keys = prev_keys.take(block) | index_keys[: len(block)]
        keys = keys[keys >= 0]
        keys.sort()
        buckets = keys >> bucket_shift
        ranks = indices[: len(keys)]
        # With repeated indices, the last write wins. Each head is first reduced by the bucket's
        # lowest rank, then set to the slot after the bucket's last entry.
        heads[buckets[::-1]] = (heads[buckets] - ranks)[::-1]
        slots = heads[buckets] + ranks
        heads[buckets] = slots + 1
        queue[slots] = keys & ((1 << position_bits) - 1)
    return queue[1:].astype(np.int64)
