"""Nearest-centroid language identification with multiple TF-IDF centroids per language."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    Batches,
    chunks,
    sum_partition_arrays,
    with_computed_columns,
)
from tickloom.llm.tables import (
    materialize,
    deterministic_uniform,
    run_with_temp_columns,
)
from tickloom.operators.tables import create_small_dataframe

UNDETERMINED = "und"

# The model is shipped to every task. At one float per feature per centroid, this caps it at 256 MB.
MAX_CENTROIDS = 1024

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_SIZE = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 8
_PREDICTION_COLUMNS = ("lang_pred", "score", "rejected")

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid language classifier.

    `centroids` has one unit-norm column per entry of `languages` and `noise`. A text with n n-grams
    has a typical cosine similarity of `1 / sqrt(1 + noise / n)` to its own centroid.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    noise: np.ndarray

    def classify(
        self, ngrams: SparseVector, tolerance: float
    ) -> tuple[str, float, bool]:
        """Return the nearest centroid's language, its cosine similarity and a rejection flag."""
        features, counts = ngrams
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True
        similarities = _normalized_tfidf(ngrams, self.idf) @ self.centroids.take(
            features, axis=0
        )
        nearest = similarities.argmax()
        similarity = min(1.0, float(similarities[nearest]))
        expected_similarity = (1 + self.noise[nearest] / counts.sum()) ** -0.5
        return (
            self.languages[nearest],
            similarity,
            bool(similarity < tolerance * expected_similarity),
        )


def fit_languages(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    centroids_per_language: int = 4,
    sample_size: int = 1000,
) -> LanguageModel:
    """Fit a model on rows that have a language label and text containing at least one letter.

    Document frequencies are computed over all such rows. Each language's centroids are fitted with
    spherical k-means on a hash-based sample of at most `sample_size` distinct texts.
    If no rows qualify, the model has no languages.
    """
    labelled = docs.select(
        F.make_valid_utf8(text_column).alias("text"),
        F.col(language_column).alias("lang"),
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    max_languages = MAX_CENTROIDS // centroids_per_language
    distinct_texts = F.approx_count_distinct("text")
    language_counts = (
        labelled.groupBy("lang")
        .agg(F.count("*"), distinct_texts)
        .take(max_languages + 1)
    )
    if len(language_counts) > max_languages:
        raise ValueError(
            f"a model has room for {max_languages} languages of that many centroids"
        )

    frequencies = sum_partition_arrays(
        labelled.select("text"), _count_document_frequencies, (_NUM_FEATURES,)
    )
    num_docs = sum(row_count for _, row_count, _ in language_counts)
    idf = (1 + np.log((1 + num_docs) / (1 + frequencies))).astype(np.float32)

    def fit_group(sample: pa.Table) -> pa.Table:
        return _fit_centroids(sample.sort_by("draw"), idf, centroids_per_language)

    language_counts = create_small_dataframe(
        docs.sparkSession, language_counts, "lang string, rows bigint, texts bigint"
    )
    # Materialize to avoid two Python steps in one task, which would keep two workers alive indefinitely.
    sample = materialize(
        _with_ngrams(_sample_per_language(labelled, language_counts, sample_size)).drop(
            "text"
        )
    )
    schema = "lang string, place bigint, noise double, centroid binary"
    centroid_rows = sorted(
        sample.groupBy("lang").applyInArrow(fit_group, schema).collect()
    )
    centroids = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), np.float32
    )
    return LanguageModel(
        idf,
        centroids.reshape(-1, _NUM_FEATURES).T.copy(),
        [row.lang for row in centroid_rows],
        np.array([row.noise for row in centroid_rows]),
    )


def with_language(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    tolerance: float = 0.3,
) -> DataFrame:
    """Add `lang_pred`, `score` (cosine similarity to the nearest centroid) and `rejected` columns.

    A text is rejected if its score is below `tolerance` times the typical score for its length, but
    it is still assigned the nearest language. Ties are broken by language in code point order.
    Null texts and texts without letters are labelled `und`, scored 0 and rejected, as are all texts
    if the model has no languages. Texts are not truncated, and rows are classified independently.
    """

    def predict(text_batches: Iterator[pa.Array]) -> Iterator[dict]:
        counter = _NgramCounter()
        for texts in text_batches:
            predictions = [
                model.classify(ngrams, tolerance) for ngrams in counter.count(texts)
            ]
            yield dict(
                zip(_PREDICTION_COLUMNS, zip(*predictions, strict=True), strict=True)
            )

    schema = "lang_pred string, score double, rejected boolean"
    return with_computed_columns(docs, F.make_valid_utf8(text_column), predict, schema)


def drop_rejected(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    tolerance: float = 0.3,
) -> DataFrame:
    """Drop the rows rejected by `with_language`, preserving the input schema."""

    def filter_accepted(df: DataFrame) -> DataFrame:
        return with_language(df, model, text_column, tolerance).filter("NOT rejected")

    return run_with_temp_columns(docs, _PREDICTION_COLUMNS, filter_accepted)


class _NgramCounter:
    """Counts hashed lowercase character bigrams and trigrams. Non-letter runs become one separator."""

    def __init__(self):
        code_points = np.arange(0x110000, dtype=np.uint32)
        self._letters = code_points * np.char.isalpha(code_points.view("U1"))

    def count(self, texts: pa.Array) -> Iterator[SparseVector]:
        for text in texts.to_pylist():
            code_points = np.frombuffer(
                f" {text or ''} ".lower().encode("utf-32-le"), np.uint32
            )
            letters = self._letters[code_points]
            is_letter = letters != 0
            letters = letters[
                np.append(is_letter[:-1] | is_letter[1:], is_letter.any())
            ]
            hashes = [letters * _HASH_MULTIPLIER]
            for offset in range(1, _MAX_NGRAM_SIZE):
                prefix_hashes = hashes[-1][:-1]
                hashes.append(
                    ((prefix_hashes ^ (prefix_hashes >> 15)) + letters[offset:] + 1)
                    * _HASH_MULTIPLIER
                )
            yield np.unique(
                np.concatenate(hashes[1:]) >> (32 - _FEATURE_BITS), return_counts=True
            )


def _normalized_tfidf(ngrams: SparseVector, idf: np.ndarray) -> np.ndarray:
    features, counts = ngrams
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return weights / np.linalg.norm(weights)


def _count_document_frequencies(batches: Batches) -> np.ndarray:
    counter = _NgramCounter()
    frequencies = np.zeros(_NUM_FEATURES, np.int64)
    for chunk in chunks(batches, "text"):
        features = np.concatenate(
            [features for features, _ in counter.count(chunk["text"])]
        )
        frequencies += np.bincount(features, minlength=_NUM_FEATURES)
    return frequencies


def _sample_per_language(
    labelled: DataFrame, language_counts: DataFrame, sample_size: int
) -> DataFrame:
    """Sample each language's distinct texts with the lowest `draw`, prefiltering to reduce the shuffle."""
    hashed = labelled.join(F.broadcast(language_counts), "lang").withColumn(
        "draw", deterministic_uniform("text")
    )
    candidates = hashed.filter(F.col("draw") * F.col("texts") < 1.25 * sample_size)
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = (
        candidates.select("lang", "draw", "text")
        .distinct()
        .withColumn("place", row_number)
    )
    return ranked.filter(F.col("place") <= sample_size).drop("place")


def _with_ngrams(sample: DataFrame) -> DataFrame:
    def count_ngrams(text_batches: Iterator[pa.Array]) -> Iterator[dict]:
        counter = _NgramCounter()
        for texts in text_batches:
            features, counts = zip(*counter.count(texts), strict=True)
            yield {
                "features": [indices.astype(np.int32) for indices in features],
                "counts": counts,
            }

    return with_computed_columns(
        sample, F.col("text"), count_ngrams, "features array<int>, counts array<bigint>"
    )


def _fit_centroids(sample: pa.Table, idf: np.ndarray, num_centroids: int) -> pa.Table:
    """Run fixed-iteration spherical k-means on one language's sample, initialized round-robin."""
    ngrams = [
        (features.values.to_numpy(), counts.values.to_numpy())
        for features, counts in zip(sample["features"], sample["counts"], strict=True)
    ]
    vectors = [
        (doc_ngrams[0], _normalized_tfidf(doc_ngrams, idf)) for doc_ngrams in ngrams
    ]
    clusters = np.arange(len(vectors)) % num_centroids
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((num_centroids, _NUM_FEATURES), np.float32)
        for cluster, (features, weights) in zip(clusters, vectors, strict=True):
            sums[cluster, features] += weights
        sums = sums[sums.any(axis=1)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        similarities = np.array(
            [centroids[:, features] @ weights for features, weights in vectors]
        )
        clusters = similarities.argmax(axis=1)
    lengths = np.array([counts.sum() for _, counts in ngrams])
    noise = np.median(lengths * (similarities.max(axis=1).clip(max=1) ** -2 - 1))
    return pa.table(
        {
            "lang": sample["lang"][: len(centroids)],
            "place": np.arange(len(centroids)),
            "noise": np.full(len(centroids), noise),
            "centroid": [centroid.tobytes() for centroid in centroids],
        }
    )
