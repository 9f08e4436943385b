import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tickloom.llm.queries import repeated_passages
from tickloom.llm.repeats import remove_repeats, with_repeated_spans
from tickloom.llm.suffix_array import compute_permuted_lcp, suffix_array


def brute_force_spans(
    texts: list[str | None], window: int
) -> list[list[tuple[int, int]]]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_hashes = [
        [
            hash(text[offset : offset + window])
            for offset in range(len(text) - window + 1)
        ]
        for text in encoded_texts
    ]
    hash_counts = Counter(h for doc_hashes in window_hashes for h in doc_hashes)
    spans = []
    for text, doc_hashes in zip(encoded_texts, window_hashes, strict=True):
        repeat_mask = bytearray(len(text))
        for offset in (
            offset for offset, h in enumerate(doc_hashes) if hash_counts[h] > 1
        ):
            repeat_mask[offset : offset + window] = b"x" * window
        spans.append([run.span() for run in re.finditer(b"x+", repeat_mask)])
    return spans


def assert_valid_suffix_array_and_lcp(text: bytes) -> None:
    data = np.frombuffer(text, np.uint8)
    suffix_offsets = suffix_array(data)
    assert sorted(suffix_offsets) == list(range(len(text)))
    plcp = compute_permuted_lcp(data, suffix_offsets).tolist()
    for prev_offset, offset in zip(
        [len(text), *suffix_offsets.tolist()], suffix_offsets.tolist()
    ):
        a, b = (
            text[start : start + plcp[offset] + 1] for start in (prev_offset, offset)
        )
        assert a < b and len(os.path.commonprefix([a, b])) == plcp[offset]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"abab", b"aab" * 5]), max_size=40
    )
)
def test_suffix_array_is_sorted_and_lcp_is_exact(parts):
    assert_valid_suffix_array_and_lcp(b"".join(parts))


def test_suffix_array_handles_multiple_blocks_and_levels():
    prev_word, fibonacci_word = b"a", b"ab"
    for _ in range(15):
        prev_word, fibonacci_word = fibonacci_word, fibonacci_word + prev_word
    assert_valid_suffix_array_and_lcp(
        generate_text(0, 12_000).encode()
        + fibonacci_word
        + generate_text(0, 300).encode()
    )


@pytest.mark.parametrize(("window", "max_pieces"), [(200, 2048), (200, 3), (12, 5)])
def test_spans_match_brute_force_including_skewed_anchors(spark, window, max_pieces):
    passage = generate_text(0, 90, "é ta 梦 ken dor")
    texts = [
        f"{generate_text(n, n)} {passage[n % 7 :]} {generate_text(-n, 50 - n)}"
        for n in range(1, 40)
    ]
    exact = generate_text(50, 99)[:window]
    short = generate_text(51, 99)[: window - 1]
    text_to_split = generate_text(52, 200)[: 2 * window - 2]
    texts += [
        exact,
        f"<{exact}>",
        f"[{exact}{exact}]{exact}",
        f"({short})",
        f"[{short}]",
        short,
    ]
    texts += [text_to_split[: window - 1], text_to_split[window - 1 :], text_to_split]
    texts += [
        None,
        "",
        "x" * window,
        "y" * (window + 1),
        "za" * 700,
        "Der " * 51,
        "\0" * 300,
    ]
    texts += [
        generate_text(60, 30_000)
        + passage
        + generate_text(61, 9_000)
        + generate_text(60, 80)
    ]
    rows = [
        *enumerate(texts),
        (None, passage),
        (3, generate_text(70, 99)),
        *[(99, generate_text(71, 99))] * 2,
    ]

    docs = with_conflicting_columns(documents(spark, rows), "spans").repartition(3)
    results = with_repeated_spans(
        docs, window, max_pieces_per_anchor=max_pieces
    ).collect()
    actual = Counter(
        ((row.doc_id, row.text), tuple(map(tuple, row.spans))) for row in results
    )
    expected = brute_force_spans([text for _, text in rows], window)
    assert actual == Counter(zip(rows, map(tuple, expected), strict=True))
    assert_input_columns_preserved(results)


def test_remove_repeats_respects_utf8_character_boundaries(spark):
    # The repeated span includes the last byte of `é` and `©`, and the first byte of `è` and `ü`.
    passage = generate_text(0, 60)
    rows = [
        (1, f"aé{passage}èb"),
        (2, f"c©{passage}üd"),
        (3, passage),
        (4, None),
        (5, "short"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "spans")
    cleaned_df = remove_repeats(docs)
    results = sorted(cleaned_df.collect())
    assert [row.text for row in results] == ["ab", "cd", "", None, "short"]
    assert cleaned_df.columns == docs.columns
    assert (
        get_physical_plan(cleaned_df.filter("text != ''")).count("ArrowEvalPython") == 1
    )
    assert_input_columns_preserved(results, "spans")


def test_handles_empty_input_and_rejects_invalid_window(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="a window has"):
        remove_repeats(documents(spark, []), window=3)


def test_sample_documents_match_brute_force(spark, data_dir):
    docs = read_sample_rows(data_dir, "documents")
    expected = []
    for doc, spans in zip(
        docs, brute_force_spans([doc["text"] for doc in docs], 200), strict=True
    ):
        text = (doc["text"] or "").encode()
        remaining_bytes = bytearray(text)
        for start, end in reversed(spans):
            del remaining_bytes[start:end]
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                len(text),
                len(text) - len(remaining_bytes),
                len(spans),
                digest,
            )
        )
    assert sorted(repeated_passages(spark, data_dir).collect()) == sorted(expected)
