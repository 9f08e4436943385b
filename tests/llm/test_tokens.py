"""Validate encoding and token counting against `sentencepiece` for BPE and unigram models."""

import base64
import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tickloom.llm import lattice
from tickloom.llm.encoding import decode, encode
from tickloom.llm.queries import document_token_counts, encoded_documents
from tickloom.llm.token_counts import automaton_finder, with_token_count
from tickloom.llm.vocabulary import DEFAULT_MODEL, parse_vocabulary
from tickloom.operators.tables import create_small_dataframe

# Protobuf fragments that override the model type when appended to a serialized model.
AS_UNIGRAM, AS_BPE, AS_WORDS = (b"\x12\x02\x18" + bytes([kind]) for kind in (1, 2, 3))

EDGE_CASE_TEXTS = [
    "",
    " ",
    "   a  b ",
    "\n",
    "<s> </s> <unk> <0x41>",
    "▁a▁ ▁",
    "\0",
    "𝔘😀梦ǅ",
    " " * 70,
]


def public_model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


def tied_model() -> bytes:
    """Build a synthetic model with many equal-score segmentations and no byte-fallback pieces."""
    texts = ["▁", "a", "b", "ab", "ba", "aa", "▁a", "aba", "bbb"]
    pieces = [(b"<unk>", 0, 2), *[(text.encode(), -len(text), 1) for text in texts]]
    serialized_pieces = [
        b"\x0a%c%s\x15%s\x18%c"
        % (len(text), text, struct.pack("<f", score), piece_type)
        for text, score, piece_type in pieces
    ]
    return b"".join(b"\x0a%c%s" % (len(piece), piece) for piece in serialized_pieces)


def random_texts(parts: list[str], count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(count)]


@pytest.mark.parametrize("kind", [AS_BPE, AS_UNIGRAM], ids=["bpe", "unigram"])
@pytest.mark.parametrize("read_model", [public_model, tied_model])
def test_ids_counts_and_decoding_match_sentencepiece(spark, read_model, kind):
    model = read_model() + kind
    tokenizer = SentencePieceProcessor(model_proto=model)
    vocabulary = parse_vocabulary(model)
    pieces = [tokenizer.id_to_piece(n).replace("▁", " ") for n in range(len(tokenizer))]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(pieces, 500),
        *random_texts([*"aab  é?=\r"], 500),
    ]
    docs = documents(spark, [(None, text) for text in texts * 2])
    results = with_token_count(
        decode(encode(docs, vocabulary), vocabulary), vocabulary
    ).collect()
    for text, row in zip(texts * 2, results, strict=True):
        ids = tokenizer.encode(text)
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            tokenizer.decode(ids),
        )


def test_null_and_very_long_texts(spark):
    model = public_model()
    tokenizer = SentencePieceProcessor(model_proto=model)
    vocabulary = parse_vocabulary(model)
    texts = [
        generate_text(0, 90_000, "ta é 梦 ken 😀 dor 7 Qu x y z w"),
        generate_text(1, 50_000).replace(" ", ""),
    ]
    docs = documents(spark, list(enumerate([None, *texts, "a" * 3_000])))
    docs = with_conflicting_columns(docs, "token_ids", "n_tokens")
    encoded_df = with_token_count(
        decode(encode(docs, vocabulary), vocabulary), vocabulary
    )
    null_row, *results = encoded_df.collect()
    assert (null_row.token_ids, null_row.decoded, null_row.n_tokens) == (None, None, 0)
    for row in results:
        assert row.token_ids == tokenizer.encode(row.text) and row.decoded == row.text
        assert row.n_tokens == len(row.token_ids)
    assert_input_columns_preserved(results)
    assert (
        with_token_count(encode(docs.filter("false"), vocabulary), vocabulary).collect()
        == []
    )


@pytest.mark.parametrize("kind", [AS_BPE, AS_UNIGRAM], ids=["bpe", "unigram"])
def test_long_texts_without_spaces(spark, kind):
    model = public_model() + kind
    tokenizer = SentencePieceProcessor(model_proto=model)
    vocabulary = parse_vocabulary(model)
    # Base64-encode random bytes to simulate an embedded file.
    blob = base64.b64encode(random.Random(0).randbytes(30_000)).decode()
    texts = ["a" * 300_001, "=" * 20_003, "数据处理引擎，没有空格。𝔘" * 2_000, blob]
    docs = documents(spark, list(enumerate(texts)))
    for row in with_token_count(encode(docs, vocabulary), vocabulary).collect():
        assert row.token_ids == tokenizer.encode(row.text) and row.n_tokens == len(
            row.token_ids
        )


@pytest.mark.parametrize("kind", [AS_BPE, AS_UNIGRAM], ids=["bpe", "unigram"])
@pytest.mark.parametrize("read_model", [public_model, tied_model])
def test_vectorized_and_sequential_lattice_search_return_same_paths(
    monkeypatch, read_model, kind
):
    vocabulary = parse_vocabulary(read_model() + kind)
    pieces = [
        vocabulary.spellings[piece_id].decode() for piece_id in vocabulary.matchable
    ]
    texts = pa.array(
        [*EDGE_CASE_TEXTS, *random_texts(pieces, 300), *random_texts([*"aab é𝔘="], 300)]
    )
    results = []
    for min_edges in (0, 1 << 40):
        monkeypatch.setattr(lattice, "_MIN_EDGES_PER_STEP", min_edges)
        results.append(
            lattice.Lattice(vocabulary, automaton_finder(vocabulary)).solve(texts)
        )
    assert all(map(np.array_equal, *results))


def test_repeated_word_is_segmented_once_regardless_of_surrounding_spaces():
    vocabulary = parse_vocabulary(public_model())
    solver = lattice.Lattice(vocabulary, automaton_finder(vocabulary))
    single, repeated = (
        solver.solve(pa.array(["没有空格。line\n" * count])) for count in (1, 1_000)
    )
    assert len(repeated.data) == len(single.data)


def test_decode_handles_control_and_invalid_token_ids(spark):
    # Deliberately malformed input: control IDs, a truncated UTF-8 sequence and invalid IDs.
    id_lists = [[1, 264, 2], [3 + 0xC3], [264, None, -5, 10**6]]
    df = create_small_dataframe(spark, zip(id_lists), "ids array<int>")
    results = decode(df, parse_vocabulary(public_model()), "ids").collect()
    assert [row.decoded for row in results] == ["a", "�", "a" + " ⁇ " * 3]


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="only unigram and BPE"):
        parse_vocabulary(tied_model() + AS_WORDS)


def test_sample_documents_match_sentencepiece(spark, data_dir):
    tokenizer = SentencePieceProcessor(model_proto=public_model())
    docs = read_sample_rows(data_dir, "documents")
    expected = {row["doc_id"]: tokenizer.encode(row["text"] or "") for row in docs}
    results = encoded_documents(spark, data_dir).toArrow().to_pylist()
    assert {row["doc_id"]: row["token_ids"] or [] for row in results} == expected
    assert all(row["round_trips"] for row in results)
    token_counts = dict(document_token_counts(spark, data_dir).collect())
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
