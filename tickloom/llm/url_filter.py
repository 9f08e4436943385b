"""URL filtering by allow/block rules and a domain blocklist, using SQL functions instead of a join.

Each URL is expanded into a few candidate keys that a rule or blocked domain could match. The keys
of the whole corpus form the universe of a Bloom filter cascade, which makes membership tests exact.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.bloom import MAX_CASCADE_BYTES, filter_listed_keys
from tickloom.llm.tables import unique_column_name
from tickloom.operators.tables import create_small_dataframe

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_USER_AND_PORT_PATTERN = r"^.*@|\.?(:[0-9]*)?$"
# Keys are `<host><path>#<kind>`. The kind is a rule's verdict, or this value for a blocked domain.
_LISTED = "listed"


class Rule(NamedTuple):
    """An `allow` or `block` rule for a host and its subdomains, matching on a `path` prefix."""

    verdict: str
    host: str
    path: str = ""


def with_url_verdict(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    blocked_domains: Sequence[str] | DataFrame = (),
    url_column: str = "url",
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `blocklisted` and `verdict`.

    The longest matching rule wins; ties go to the longer host, then to `block`. If no rule matches,
    a URL is blocked when its host, ignoring userinfo and port, is a blocked domain or a subdomain
    of one. `blocked_domains` is a list or single-column DataFrame of any size. If its cascade would
    exceed `max_cascade_bytes`, the lookup falls back to a join with the same results.

    A URL that is null or lacks `://` gets an empty host and path, and is allowed. Duplicate rows
    are preserved, and empty input produces empty output.
    """
    url = F.coalesce(url_column, F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    pages = pages.withColumns({"host": _ascii_lower(host), "path": path})

    rules_df = _build_rule_table(pages, rules, blocked_domains)
    rule_keys = rules_df.select(
        _make_rule_key(F.col("host"), F.col("path"), F.col("kind"))
    )

    hits = unique_column_name(pages, "hits")
    best = unique_column_name(pages, "best")
    rule_matches = F.transform(
        F.filter(hits, lambda key: ~key.endswith(_LISTED)), _rule_precedence
    )
    blocklisted = F.exists(hits, lambda key: key.endswith(_LISTED))
    default_verdict = F.when(blocklisted, "block").otherwise("allow")
    verdicts = {
        "rule": F.col(best)["rule"],
        "blocklisted": blocklisted,
        "verdict": F.coalesce(F.col(best)["verdict"], default_verdict),
    }
    pages = pages.withColumn(hits, _candidate_keys(rules_df))
    pages = filter_listed_keys(pages, hits, rule_keys, max_cascade_bytes)
    return (
        pages.withColumn(best, F.array_max(rule_matches))
        .withColumns(verdicts)
        .drop(hits, best)
    )


def _build_rule_table(
    pages: DataFrame, rules: Sequence[Rule], domains: Sequence[str] | DataFrame
) -> DataFrame:
    """Union the rules and blocked domains into one DataFrame of `kind`, `host` and `path`."""
    for rule in rules:
        if rule.verdict not in ("allow", "block") or rule.path[:1] not in ("", "/"):
            raise ValueError(
                f"a rule allows or blocks, and its path starts with a slash: {rule}"
            )
    spark = pages.sparkSession
    if not isinstance(domains, DataFrame):
        domains = create_small_dataframe(spark, zip(domains), "host string")
    rules_df = create_small_dataframe(
        spark, rules, "kind string, host string, path string"
    )
    rules_df = rules_df.union(
        domains.toDF("host").select(F.lit(_LISTED), "host", F.lit(""))
    )
    return rules_df.withColumn("host", _ascii_lower(F.col("host"))).filter("host != ''")


def _candidate_keys(rules_df: DataFrame) -> Column:
    """Build a URL's lookup key for each distinct rule shape (kind, host label count, path length).

    There is at most one shape per rule, plus one for each distinct depth of a blocked domain.
    """
    shape = F.struct(
        "kind",
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("length"),
    )
    shapes = rules_df.agg(F.to_json(F.collect_set(shape))).first()[0]
    shapes = F.from_json(
        F.lit(shapes), "array<struct<kind string, labels int, length int>>"
    )

    def build_key(shape: Column) -> Column:
        hostname = F.regexp_replace("host", _USER_AND_PORT_PATTERN, "")
        host = F.when(shape["kind"] == _LISTED, hostname).otherwise(F.col("host"))
        suffix = F.call_function("substring_index", host, F.lit("."), -shape["labels"])
        return _make_rule_key(
            suffix, F.left(F.col("path"), shape["length"]), shape["kind"]
        )

    return F.transform(shapes, build_key)


def _make_rule_key(host: Column, path: Column, kind: Column) -> Column:
    return F.concat(host, path, F.lit("#"), kind)


def _rule_precedence(key: Column) -> Column:
    rule = F.substring_index(key, "#", 1)
    return F.struct(
        F.length(rule).alias("length"),
        F.length(F.substring_index(rule, "/", 1)).alias("host_length"),
        F.substring_index(key, "#", -1).alias("verdict"),
        rule.alias("rule"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
