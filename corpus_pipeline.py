"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input columns, regardless of their names. Ids, languages and sources may
be null or duplicated, texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.encoding import encode
from tickloom.llm.jaccard import drop_near_duplicates
from tickloom.llm.language import drop_rejected, fit_languages
from tickloom.llm.mixing import mix_sources
from tickloom.llm.queries import (
    MAX_COPIES,
    MIX_BUDGET,
    MIX_WEIGHTS,
    is_held_out,
    load_corpus_table,
)
from tickloom.llm.repeats import remove_repeats
from tickloom.llm.tables import materialize
from tickloom.llm.vocabulary import load_vocabulary


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are far from every language centroid.

    Null texts and texts without letters are also dropped. With no labelled training documents,
    the result is empty.
    """
    return drop_rejected(docs, fit_languages(docs.filter(~is_held_out())))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Duplicate rows count as one document. Null texts and texts without words never match, so they
    are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 200-byte substrings and recompute `n_chars`.

    Documents left with null or empty text are dropped. Duplicate rows count as repeats of each
    other.
    """
    deduplicated = remove_repeats(docs, window=200).filter("text != ''")
    return deduplicated.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents by source, keeping their ids. Drop those without words."""
    return mix_sources(docs, MIX_WEIGHTS, MIX_BUDGET, MAX_COPIES)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and token count. Null text yields null token ids."""
    encoded = encode(docs, load_vocabulary()).drop("text")
    return encoded.withColumn(
        "n_tokens", F.expr("bigint(coalesce(array_size(token_ids), 0))")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
