import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_input_columns_preserved,
    run_sql_definition,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tickloom.llm.quality import fit_quality, with_quality, with_statistics
from tickloom.llm.queries import document_quality, load_corpus_table
from tickloom.llm.trees import fit_forest
from tickloom.operators.tables import create_small_dataframe

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_counts(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "a ", "A", "é😀", "#|", "\n", "\r\n", "\x1c\xa0", "\f"]
    texts = [
        None,
        "",
        " \n \n",
        "a a a a",
        "a a a a a",
        "a a a a a a",
        generate_text(0, 250_000),
    ]
    texts += ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)]
    stats_df = with_statistics(documents(spark, list(enumerate(texts))))
    assert stats_df.select(*COUNT_COLUMNS).collect() == list(map(plain_counts, texts))


@pytest.mark.parametrize(
    "labels", [[], [(None, 0), (1, None), (2, 1), (2, 1), (2, 0), (99, 0)]]
)
def test_base_rule_thresholds_apply_regardless_of_labels(spark, labels):
    def make_text(num_distinct: int, repeated: str = "") -> str:
        return " ".join([repeated, *map(str, range(num_distinct)), repeated])

    texts = [
        None,
        "",
        make_text(9),
        make_text(10),
        make_text(10),
        make_text(39, "a b c d e"),
        make_text(40, "a b c d e"),
    ]
    docs = documents(spark, list(zip([None, 1, 2, 2, 2, 3, 4], texts, strict=True)))
    stats_df = with_statistics(with_conflicting_columns(docs, "kept"))
    forest = fit_quality(
        stats_df, create_small_dataframe(spark, labels, "doc_id bigint, quality int")
    )
    results = with_quality(stats_df, forest).collect()
    assert [row.kept for row in results] == [
        False,
        False,
        False,
        True,
        True,
        False,
        True,
    ]
    assert all(row.base_failed != row.kept for row in results)
    assert_input_columns_preserved(results)
    assert with_quality(stats_df.filter("false"), forest).collect() == []


def test_forest_learns_feature_interaction():
    features = np.random.default_rng(0).random((4_000, 3))
    labels = ((features[:, 0] > 0.3) != (features[:, 1] > 0.6)).astype(float)
    forest = fit_forest(features[:3_000], labels[:3_000], [0, 0, 0])
    assert (
        np.mean((forest.probability(features[3_000:]) > 0.5) == labels[3_000:]) > 0.97
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(1)
    features = rng.random((2_000, 3))
    x, y, z = features.T
    signal = np.sin(9 * x) + 2 * x - y + np.cos(9 * y * z)
    labels = (signal + rng.normal(0, 0.3, 2_000) > 0.8).astype(float)

    def compute_probability_deltas(
        constraints: list[int], feature_index: int
    ) -> np.ndarray:
        forest = fit_forest(features, labels, constraints)
        sweeps = np.repeat(features[:50], 40, axis=0)
        sweeps[:, feature_index] = np.tile(np.linspace(0, 1, 40), 50)
        return np.diff(forest.probability(sweeps).reshape(50, 40))

    increasing = compute_probability_deltas([1, -1, 0], 0)
    decreasing = compute_probability_deltas([1, -1, 0], 1)
    assert increasing.min() > -1e-12 and increasing.max() > 0.05
    assert decreasing.max() < 1e-12 and decreasing.min() < -0.05
    assert compute_probability_deltas([0, 0, 0], 0).min() < -0.05


def test_model_predicts_held_out_labels(spark, data_dir):
    stats_df = with_statistics(load_corpus_table(spark, data_dir, "documents"))
    labels = load_corpus_table(spark, data_dir, "labels").dropna(subset="quality")
    forest = fit_quality(stats_df, labels.filter("doc_id % 3 != 0"), sample_size=250)
    holdout_df = with_quality(stats_df, forest).join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    results = holdout_df.filter("NOT base_failed").collect()
    assert np.mean([row.kept for row in results if row.quality]) > 0.98
    assert np.mean([row.kept for row in results if not row.quality]) < 0.2


def test_sample_documents_match_sql_definition(spark, data_dir):
    quality_df = document_quality(spark, data_dir)
    expected = run_sql_definition(data_dir, "document_statistics", "documents")
    assert_same_rows(quality_df.select(expected.column_names), expected)
    assert quality_df.filter("base_failed AND kept").isEmpty()
