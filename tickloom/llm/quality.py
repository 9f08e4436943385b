"""Document quality filtering: two hard rules, then boosted trees over document-level statistics."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    count_per_segment,
    to_segment_ids,
    spans,
    to_bytes,
)
from tickloom.llm.batches import with_computed_columns
from tickloom.llm.tables import lookup_join, scratch_tables, deterministic_uniform
from tickloom.llm.trees import Forest, fit_forest
from tickloom.llm.words import Shingles, Words, split_words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# The ASCII characters counted by each statistic.
_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_exclamations": "!?",
    "n_stops": ".,;:",
}
STATISTICS = (
    *(
        "n_words",
        "word_chars",
        "n_short_words",
        "n_repeat_words",
        "n_lines",
        "n_dup_lines",
    ),
    *_CHARACTERS,
)
# Feature expressions and their monotonic constraints: 1 increasing, -1 decreasing, 0 none.
FEATURES = {
    "n_words": 1,
    "word_chars / greatest(n_words, 1)": 0,
    "n_short_words / greatest(n_words, 1)": 0,
    "n_repeat_words / greatest(n_words, 1)": -1,
    "n_dup_lines / greatest(n_lines, 1)": -1,
    "n_words / greatest(n_lines, 1)": 0,
    "n_symbols / greatest(n_words, 1)": -1,
    "n_capitals / greatest(word_chars, 1)": -1,
    "n_digits / greatest(word_chars, 1)": -1,
    "n_exclamations / greatest(n_words, 1)": -1,
    "n_stops / greatest(n_words, 1)": 0,
}

_SHORT_WORD_BYTES = 3


def with_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the count columns listed in `STATISTICS`. All are 0 for a null or empty text.

    `word_chars` counts the code points in words. `n_lines` counts non-blank lines, and
    `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts the words in
    five-word windows that occur more than once in the text, including the first occurrence.
    """
    schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    text_bytes = F.col(text_column).cast("binary")
    return with_computed_columns(
        docs, text_bytes, lambda chunks: map(_compute_statistics, chunks), schema
    )


def fit_quality(
    doc_stats: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    label_column: str = "quality",
    sample_size: int = 50_000,
) -> Forest:
    """Fit trees to at most `sample_size` labelled rows from `with_statistics`, sampled by hash.

    A label is 1 for good and 0 for bad. Null ids and labels are ignored, and multiple labels for
    the same id are averaged. Without labels, every document scores 0.5.
    """
    labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label")
    )
    labels = labels.dropna().groupBy("id").agg(F.expr("avg(double(label)) AS label"))
    doc_features = doc_stats.select(
        F.col(id_column).alias("id"), _features().alias("features")
    )
    with scratch_tables(doc_stats.sparkSession) as store:
        labelled = store(lookup_join(doc_features, labels, "id"))
        with_sample_key = labelled.withColumn(
            "draw", deterministic_uniform("id", "features")
        )
        candidates = with_sample_key.filter(
            F.col("draw") * labelled.count() < 1.25 * sample_size
        )
        sample = candidates.orderBy("draw").limit(sample_size).toArrow()
    features = _to_feature_matrix(sample["features"].combine_chunks())
    return fit_forest(features, sample["label"].to_numpy(), list(FEATURES.values()))


def with_quality(
    doc_stats: DataFrame, forest: Forest, min_score: float = 0.5
) -> DataFrame:
    """Add `quality_score`, `base_failed` and `kept` to the output of `with_statistics`.

    A text fails the base rules if it is null, has fewer than ten words, or has more than 20% of
    its words in repeats. It is kept if it passes and scores at least `min_score`. Rows are scored
    independently.
    """

    def score_chunks(chunks: Iterator[pa.Array]) -> Iterator[dict]:
        return (
            {"quality_score": forest.probability(_to_feature_matrix(chunk))}
            for chunk in chunks
        )

    fails_base_rules = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        with_computed_columns(
            doc_stats, _features(), score_chunks, "quality_score double"
        )
        .withColumn("base_failed", F.expr(fails_base_rules))
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality_score") >= min_score)
        )
    )


def _features() -> Column:
    return F.array(*[F.expr(f"double({feature})") for feature in FEATURES])


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_bytes(texts)
    words = split_words(data, offsets)
    word_bytes = np.diff(np.append(0, words.lengths.cumsum())[words.offsets])
    lines_per_doc = [
        list(filter(bytes.strip, (text or b"").split(b"\n")))
        for text in texts.to_pylist()
    ]
    char_classes = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTERS.values(), 1):
        char_classes[list(characters.encode())] = class_id
    char_classes = char_classes.take(data)
    return {
        "n_words": np.diff(words.offsets),
        # Every UTF-8 byte starts a code point, except continuation bytes (10xxxxxx).
        "word_chars": word_bytes - count_per_segment(data >> 6 == 2, offsets),
        "n_short_words": count_per_segment(
            words.lengths <= _SHORT_WORD_BYTES, words.offsets
        ),
        "n_repeat_words": count_per_segment(_repeated_word_mask(words), words.offsets),
        "n_lines": np.array([len(lines) for lines in lines_per_doc]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_doc]
        ),
    } | {
        name: count_per_segment(char_classes == class_id, offsets)
        for class_id, name in enumerate(_CHARACTERS, 1)
    }


def _repeated_word_mask(words: Words) -> np.ndarray:
    """Return a mask of the words covered by a shingle that occurs more than once in their text."""
    shingles = Shingles(words, REPEAT_WINDOW)
    keys = (
        shingles.hashes
        + to_segment_ids(shingles.offsets).view(np.uint64) * GOLDEN_GAMMA
    )
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    shingle_starts = spans(words.offsets[:-1], np.diff(shingles.offsets))
    repeat_starts = shingle_starts[order[np.concatenate([duplicates, duplicates + 1])]]
    mask = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeat_starts + offset] = True
    return mask
