"""Queries that run the corpus operators with production settings, given `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.embeddings import embedding_groups
from tickloom.llm.encoding import round_trip
from tickloom.llm.html_text import with_main_text
from tickloom.llm.jaccard import jaccard_groups
from tickloom.llm.language import fit_languages, with_language
from tickloom.llm.mixing import plan_mix
from tickloom.llm.quality import fit_quality, with_quality, with_statistics
from tickloom.llm.repeats import bytes_outside_spans, with_repeated_spans
from tickloom.llm.tables import materialize
from tickloom.llm.token_counts import with_token_count
from tickloom.llm.url_filter import Rule, with_url_verdict
from tickloom.llm.vocabulary import load_vocabulary
from tickloom.sources.tables import table_path

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
# Tracking, adult, gambling, pharmacy and link-farm sites.
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "free-bets",
        "cheap-pills",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Flag the 25% of documents held out from language model training. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = with_main_text(load_corpus_table(spark, data_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out set."""
    docs = load_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out()
    )
    predictions = with_language(docs, fit_languages(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter verdict and matching rule for each page's URL."""
    pages = load_corpus_table(spark, data_dir, "pages")
    verdicts = with_url_verdict(pages, URL_RULES, BLOCKED_DOMAINS)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "blocklisted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and score it with trees fitted to the quality labels."""
    docs = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    doc_stats = materialize(with_statistics(docs).drop("text"))
    forest = fit_quality(doc_stats, load_corpus_table(spark, data_dir, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_columns = ("base_failed", "kept", "quality_score")
    return with_quality(doc_stats, forest).select(
        "doc_id", *count_columns, *quality_columns
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mixing plan, with the number of words sampled from each document."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, MIX_WEIGHTS, MIX_BUDGET, MAX_COPIES).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "rate",
        "copies",
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as token ids and check that they decode to the original text."""
    docs = load_corpus_table(spark, data_dir, "documents")
    vocabulary = load_vocabulary()
    return round_trip(docs, vocabulary).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(coalesce(array_size(token_ids), 0)) AS n_tokens",
        "decoded <=> text AS round_trips",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return with_token_count(docs, load_vocabulary()).select("doc_id", "n_tokens")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into connected components by cosine similarity of at least 0.95."""
    groups = embedding_groups(
        load_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )
    return groups.withColumn("kept", F.expr("vec_id <=> component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    docs = load_corpus_table(spark, data_dir, "documents")
    groups = jaccard_groups(docs, shingle_words=3, threshold=0.9)
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's repeats of 200 bytes or more, and hash the remaining bytes."""
    docs_with_spans = with_repeated_spans(
        load_corpus_table(spark, data_dir, "documents"), window=200
    )
    return docs_with_spans.select(
        "doc_id",
        F.expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        F.expr(
            "aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start) AS n_removed"
        ),
        F.expr("bigint(size(spans)) AS n_spans"),
        F.sha2(F.coalesce(bytes_outside_spans("text", "spans"), F.lit(b"")), 256).alias(
            "kept_sha256"
        ),
    )
