"""Token counting without materializing token ids.

An Aho-Corasick automaton finds the matching pieces. The lattice search tracks a score and a token
count for each best path, so it never needs to backtrack or emit ids.
"""

from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.arrays import to_offsets
from tickloom.llm.batches import with_computed_columns
from tickloom.llm.lattice import BATCH_BYTES, Lattice, PieceFinder
from tickloom.llm.vocabulary import Vocabulary


def with_token_count(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the number of tokens the model's tokenizer produces for the full text.

    Null or empty text has a count of zero. Rows are counted independently.
    """

    def count_tokens(chunks: Iterator[pa.Array]) -> Iterator[dict]:
        lattice = Lattice(vocabulary, automaton_finder(vocabulary))
        for paths in map(lattice.solve, chunks):
            tokens_per_word = paths.counts[paths.word_ends][paths.words]
            yield {"n_tokens": np.diff(to_offsets(tokens_per_word)[paths.offsets])}

    text = vocabulary.normalized(text_column)
    return with_computed_columns(
        docs, text, count_tokens, "n_tokens bigint", BATCH_BYTES
    )


def automaton_finder(vocabulary: Vocabulary) -> PieceFinder:
    """Build a single-pass piece matcher. Decoding as Latin-1 makes positions byte offsets."""
    automaton = ahocorasick.Automaton()
    for piece_id in vocabulary.matchable.tolist():
        automaton.add_word(vocabulary.spellings[piece_id].decode("latin-1"), piece_id)
    automaton.make_automaton()

    def find_pieces(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        matches = chain.from_iterable(automaton.iter(block.tobytes().decode("latin-1")))
        end_indices, piece_ids = np.fromiter(matches, np.int32).reshape(-1, 2).T
        return end_indices + 1 - vocabulary.lengths[piece_ids], piece_ids

    return find_pieces
