"""SentencePiece encoding and decoding.

The distinct words of a batch are concatenated and indexed by a suffix array. Two binary
searches find all occurrences of a piece, which become the edges of the lattice.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import from_bytes, spans, to_bytes, to_offsets
from tickloom.llm.batches import with_computed_columns
from tickloom.llm.lattice import BATCH_BYTES, Lattice, BestPaths, PieceFinder
from tickloom.llm.suffix_array import suffix_array
from tickloom.llm.vocabulary import Vocabulary


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add a `token_ids` column matching the model's own tokenizer output for each full text.

    Null text yields null, and empty text an empty array. BOS and EOS tokens are not added, and
    their string forms are treated as ordinary text. Rows are encoded independently.
    """

    def encode_kernel(chunks: Iterator[pa.Array]) -> Iterator[dict]:
        return ({"token_ids": ids} for ids in _encode_chunks(chunks, vocabulary))

    text = vocabulary.normalized(text_column)
    return with_computed_columns(
        docs, text, encode_kernel, "token_ids array<int>", BATCH_BYTES
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a `decoded` text column. A null array yields null.

    This restores the original text if the model has byte fallback and preserves all spaces, except
    that `▁` decodes to a space. Null or out-of-range ids are treated as the unknown piece,
    and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_kernel(chunks: Iterator[pa.Array]) -> Iterator[dict]:
        return ({"decoded": _decode_token_ids(ids, vocabulary)} for ids in chunks)

    return with_computed_columns(df, F.col(ids_column), decode_kernel, "decoded string")


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Encode and decode in a single UDF, so the ids are transferred to the JVM only once."""

    def round_trip_kernel(chunks: Iterator[pa.Array]) -> Iterator[dict]:
        for ids in _encode_chunks(chunks, vocabulary):
            yield {"token_ids": ids, "decoded": _decode_token_ids(ids, vocabulary)}

    text = vocabulary.normalized(text_column)
    schema = "token_ids array<int>, decoded string"
    return with_computed_columns(docs, text, round_trip_kernel, schema, BATCH_BYTES)


def suffix_array_finder(vocabulary: Vocabulary) -> PieceFinder:
    """Build a finder that locates pieces by range search in a suffix array.

    Every byte is incremented by one. This maps the separator to 0, matching NumPy's string
    padding, and frees 255 as a sentinel that sorts after every continuation of a piece.
    """
    spellings = [vocabulary.spellings[piece] for piece in vocabulary.matchable]
    shifted = [spelling.translate(bytes([*range(1, 256), 0])) for spelling in spellings]
    upper_keys = np.array([spelling + b"\xff" for spelling in shifted])
    lower_keys = np.array(shifted, upper_keys.dtype)
    key_order = np.argsort(lower_keys)
    ids, lower_keys, upper_keys = (
        vocabulary.matchable[key_order],
        lower_keys[key_order],
        upper_keys[key_order],
    )

    def find_pieces(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text = block + np.uint8(1)
        order = suffix_array(text)
        windows = sliding_window_view(
            np.pad(text, (0, upper_keys.itemsize)), upper_keys.itemsize
        )
        suffixes = windows[order].view(upper_keys.dtype).ravel()
        starts = np.searchsorted(suffixes, lower_keys)
        counts = np.searchsorted(suffixes, upper_keys) - starts
        return order[spans(starts, counts)], np.repeat(ids, counts)

    return find_pieces


def _encode_chunks(
    chunks: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.ListArray]:
    lattice = Lattice(vocabulary, suffix_array_finder(vocabulary))
    for texts in chunks:
        ids, offsets = _backtrack_token_ids(lattice.solve(texts), vocabulary)
        yield pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())


def _backtrack_token_ids(
    paths: BestPaths, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray]:
    """Backtrack each word's best path and concatenate the resulting token ids."""
    on_path = np.zeros(len(paths.data), bool)
    positions = paths.word_ends
    while len(positions):
        on_path[positions] = True
        positions = positions - vocabulary.lengths[paths.last[positions]]
        positions = positions[paths.last[positions] != vocabulary.size]
    ends = np.flatnonzero(on_path)
    pieces = paths.last[ends]
    starts = ends - vocabulary.lengths[pieces]
    id_counts = paths.counts[ends] - paths.counts[starts]

    ids = np.repeat(pieces, id_counts)
    is_unknown = pieces > vocabulary.size
    unknown_bytes = paths.data[spans(starts[is_unknown], id_counts[is_unknown])]
    has_byte_ids = vocabulary.byte_ids is not None
    fallback_ids = (
        vocabulary.byte_ids[unknown_bytes] if has_byte_ids else vocabulary.unknown_id
    )
    ids[ids > vocabulary.size] = fallback_ids

    distinct_word_tokens = pa.ListArray.from_arrays(
        to_offsets(paths.counts[paths.word_ends]), ids
    )
    word_tokens = distinct_word_tokens.take(paths.words)
    return word_tokens.values, word_tokens.offsets.to_numpy()[paths.offsets]


def _decode_token_ids(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < vocabulary.size), ids, vocabulary.unknown_id)
    data, offsets = to_bytes(
        pa.array(vocabulary.spellings, pa.large_binary()).take(ids)
    )
    text_bytes = from_bytes(
        data, offsets[to_offsets(id_lists.value_lengths().fill_null(0))]
    )
    texts = [_bytes_to_text(text, vocabulary) for text in text_bytes.to_pylist()]
    return pa.array(
        texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
    )


def _bytes_to_text(text_bytes: bytes, vocabulary: Vocabulary) -> str:
    text = text_bytes.decode(errors="replace")
    if vocabulary.squeezes_spaces:
        # Keep the space before the unknown-piece marker, since it is part of that piece.
        return re.sub("^ +(?!⁇)", "", text)
    return text.removeprefix(" ") if vocabulary.adds_space else text
