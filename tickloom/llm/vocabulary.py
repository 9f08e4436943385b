"""Parsing of SentencePiece model files into the arrays used by the lattice search.

Pieces are stored as UTF-8 bytes, with a plain space in place of the model's `▁`.
"""

import os
import struct
from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm.arrays import to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"

# Piece type and model type enum values from the SentencePiece protobuf schema.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
# A model file contains the pieces (field 1), trainer spec (2) and normalizer spec (3). These map
# the fields needed from each message to their field number and default value.
_PIECE_FIELDS = {"text": (1, b""), "score": (2, bytes(4)), "kind": (3, _NORMAL)}
_TRAINER_FIELDS = {
    "kind": (3, _UNIGRAM),
    "marks_word_ends": (24, 0),
    "has_bytes": (35, 0),
}
_NORMALIZER_FIELDS = {
    "character_map": (2, b""),
    "adds_space": (3, 1),
    "squeezes_spaces": (4, 1),
}

_UNKNOWN_SURFACE = " ⁇ "
_UNKNOWN_PENALTY = 10


@dataclass(frozen=True)
class MergeOrder:
    """The BPE merges that build each piece from its characters, stored as a sequence of states.

    A state holds its first and last symbol, `head` and `tail`, and the score of the next merge.
    `pairs` and `pair_scores` list all mergeable symbol pairs.
    """

    first_state: np.ndarray
    head: np.ndarray
    tail: np.ndarray
    next_score: np.ndarray
    pairs: np.ndarray
    pair_scores: np.ndarray

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces, when concatenated, encodes back to the same pair.

        Merges are replayed in score order, leftmost first, until one crosses the piece boundary.
        """
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        a = self.first_state[left]
        b = self.first_state[right]
        while len(pending):
            pairs = self.tail[a] * len(self.first_state) + self.head[b]
            indices = np.searchsorted(self.pairs, pairs)
            cross_score = np.where(
                self.pairs[indices] == pairs, self.pair_scores[indices], -np.inf
            )
            left_score = self.next_score[a]
            right_score = self.next_score[b]
            merged = (cross_score > left_score) & (cross_score >= right_score)
            compatible[pending[merged]] = False
            active = ~merged & (np.maximum(left_score, right_score) > -np.inf)
            a = (a + (left_score >= right_score))[active]
            b = (b + (left_score < right_score))[active]
            pending = pending[active]
        return compatible

    def pair_stays_apart(self, left: int, right: int) -> bool:
        """Scalar version of `stay_apart` for a single pair."""
        a = self.first_state[left]
        b = self.first_state[right]
        while True:
            pair = self.tail[a] * len(self.first_state) + self.head[b]
            index = self.pairs.searchsorted(pair)
            cross_score = (
                self.pair_scores[index] if self.pairs[index] == pair else -np.inf
            )
            left_score = self.next_score[a]
            right_score = self.next_score[b]
            if cross_score > left_score and cross_score >= right_score:
                return False
            if left_score == right_score == -np.inf:
                return True
            a, b = (a + 1, b) if left_score >= right_score else (a, b + 1)


@dataclass(frozen=True)
class Vocabulary:
    """`spellings` holds each id's decoded bytes, and `matchable` the ids that can match input text.

    `scores` and `lengths` have five extra entries: index `size` is an empty piece that precedes
    every word, and `size + n` is an out-of-vocabulary character of n bytes.
    """

    spellings: list[bytes]
    matchable: np.ndarray
    scores: np.ndarray
    lengths: np.ndarray
    unknown_id: int
    byte_ids: np.ndarray | None
    merge_order: MergeOrder | None
    adds_space: bool
    squeezes_spaces: bool

    @property
    def size(self) -> int:
        return len(self.spellings)

    def normalized(self, text_column: str) -> Column:
        """Apply the model's text normalization to a column."""
        text = F.make_valid_utf8(text_column)
        if self.squeezes_spaces:
            text = F.regexp_replace(text, "^ +| +(?= )", "")
        text = F.replace(text, F.lit("▁"), F.lit(" "))
        if self.squeezes_spaces:
            text = F.rtrim(text)
        return F.regexp_replace(text, r"(?s)\A(?=.)", " ") if self.adds_space else text


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a local model file, defaulting to `DEFAULT_MODEL` in `$TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return parse_vocabulary(file.read_bytes())


def parse_vocabulary(model: bytes) -> Vocabulary:
    """Parse a unigram or BPE model. Unsupported models are rejected rather than approximated."""
    fields = _parse_protobuf_fields(model)
    trainer = _settings(b"".join(fields[2]), _TRAINER_FIELDS)
    normalizer = _settings(b"".join(fields[3]), _NORMALIZER_FIELDS)
    pieces = [_settings(piece, _PIECE_FIELDS) for piece in fields[1]]
    texts = [piece["text"].decode().replace("▁", " ") for piece in pieces]
    scores = [struct.unpack("<f", piece["score"])[0] for piece in pieces]
    kinds = [piece["kind"] for piece in pieces]
    if trainer["kind"] not in (_UNIGRAM, _BPE) or trainer["marks_word_ends"]:
        raise ValueError(
            "only unigram and BPE models that mark the starts of words can be read"
        )
    if normalizer["character_map"]:
        raise ValueError("models that rewrite characters, as by NFKC, cannot be read")
    if not set(kinds) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
        raise ValueError("models with user-defined or unused pieces cannot be read")

    ids = {
        text: piece_id
        for piece_id, text in enumerate(texts)
        if kinds[piece_id] == _NORMAL
    }
    scores += [0.0] + [
        min(scores[piece_id] for piece_id in ids.values()) - _UNKNOWN_PENALTY
    ] * 4
    matchable, merge_order = list(ids.values()), None
    if trainer["kind"] == _BPE:
        matchable, merge_order = _replay_merges(ids, scores)
    piece_bytes = list(map(_piece_to_bytes, texts, kinds))
    byte_tokens = [f"<0x{byte:02X}>" for byte in range(256)]
    return Vocabulary(
        piece_bytes,
        np.array(matchable, np.int32),
        np.array(scores, np.float32),
        np.array([*map(len, piece_bytes), *range(5)], np.int32),
        kinds.index(_UNKNOWN),
        np.array(list(map(texts.index, byte_tokens))) if trainer["has_bytes"] else None,
        merge_order,
        adds_space=bool(normalizer["adds_space"]),
        squeezes_spaces=bool(normalizer["squeezes_spaces"]),
    )


def _piece_to_bytes(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes.fromhex(text[3:5])
    return {_UNKNOWN: _UNKNOWN_SURFACE, _CONTROL: ""}.get(kind, text).encode()


def _replay_merges(
    ids: dict[str, int], scores: list[float]
) -> tuple[list[int], MergeOrder]:
    """Return the ids of the pieces reachable by BPE merges, and the merge states of each piece."""
    if not set("".join(ids)) <= ids.keys():
        raise ValueError(
            "a BPE model needs a piece for every character of its longer pieces"
        )
    score_by_text = {text: scores[piece_id] for text, piece_id in ids.items()}
    states = [[(piece_id, piece_id, -np.inf)] for piece_id in range(len(scores))]
    reachable, pairs = [], {len(scores) ** 2: -np.inf}
    for text, piece_id in ids.items():
        for split in range(1, len(text)):
            if text[:split] in ids and text[split:] in ids:
                pairs[ids[text[:split]] * len(scores) + ids[text[split:]]] = scores[
                    piece_id
                ]
        symbols, steps = list(text), []
        while merge_scores := [
            score_by_text.get(a + b, -np.inf) for a, b in pairwise(symbols)
        ]:
            if (best_score := max(merge_scores)) == -np.inf:
                break
            steps.append((ids[symbols[0]], ids[symbols[-1]], best_score))
            pos = merge_scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        else:
            reachable.append(piece_id)
            states[piece_id][:0] = steps
    head, tail, next_score = map(
        np.array, zip(*(step for sequence in states for step in sequence))
    )
    keys, pair_scores = map(np.array, zip(*sorted(pairs.items())))
    first_state = to_offsets(list(map(len, states)))[:-1]
    return reachable, MergeOrder(first_state, head, tail, next_score, keys, pair_scores)


def _settings(message: bytes, schema: dict[str, tuple[int, object]]) -> dict:
    fields = _parse_protobuf_fields(message)
    return {
        name: [default, *fields[number]][-1]
        for name, (number, default) in schema.items()
    }


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, else raw bytes."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        wire_type = tag & 7
        value, pos = (
            _read_varint(message, pos)
            if wire_type in (0, 2)
            else (8 if wire_type == 1 else 4, pos)
        )
        if wire_type:
            value, pos = message[pos : pos + value], pos + value
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    if message[pos] < 0x80:
        return message[pos], pos + 1
    high_bits, end = _read_varint(message, pos + 1)
    return message[pos] & 0x7F | high_bits << 7, end
