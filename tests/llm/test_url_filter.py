import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_input_columns_preserved,
    run_sql_definition,
    get_physical_plan,
    with_conflicting_columns,
)
from tickloom.llm.bloom import build_cascade
from tickloom.llm.queries import URL_RULES, url_verdicts
from tickloom.llm.url_filter import Rule, with_url_verdict
from tickloom.operators.tables import create_small_dataframe


def test_bloom_cascade_is_exact_over_universe_despite_first_level_false_positives(
    spark,
):
    universe = spark.range(30_000).selectExpr(
        "concat('key', id) AS key", "id % 17 = 0 AS listed"
    )
    members = universe.filter("listed").select("key")
    cascade = build_cascade(members.union(members), universe.select("key"))
    predicates = cascade.holds(F.col("key")), cascade.levels[0].may_hold(F.col("key"))
    error_counts = [
        F.count_if(predicate != F.col("listed")) for predicate in predicates
    ]
    cascade_errors, first_level_errors = universe.agg(*error_counts).first()
    assert cascade_errors == 0 < first_level_errors and len(cascade.levels) > 2
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_cascade(members, universe.select("key"), max_bytes=100)


def test_edge_case_urls(spark):
    # All URLs are synthetic, including the credentials embedded in one of them.
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://WWW.Éxample.NET/En/x?y#z": (
            "www.Éxample.net",
            "/En/x",
            "net/",
            "block",
        ),
        "http://example.net/en/": ("example.net", "/en/", "example.net/en/", "allow"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://a.net?to=http://b.org/fr/": ("a.net", "", None, "allow"),
        "://org/fr/\n1": ("org", "/fr/\n1", "org/fr/", "allow"),
        "http://m.bad.org/fr/": ("m.bad.org", "/fr/", "org/fr/", "allow"),
        "http://me:pw@bad.org.:80/": ("me:pw@bad.org.:80", "/", None, "block"),
        "http://notbad.org/": ("notbad.org", "/", None, "allow"),
        f"http://{'a.' * 50_000}bad.org": (
            f"{'a.' * 50_000}bad.org",
            "",
            None,
            "block",
        ),
    }
    pages = with_conflicting_columns(
        create_small_dataframe(spark, zip([*expected] * 2), "url string"), "rule"
    )
    verdicts_df = with_url_verdict(pages, URL_RULES, ["BAD.org", None, ""])
    results = verdicts_df.collect()
    actual = [(row.url, (row.host, row.path, row.rule, row.verdict)) for row in results]
    assert actual == [*expected.items()] * 2
    assert_input_columns_preserved(results)
    assert not any(
        operator in get_physical_plan(verdicts_df)
        for operator in ("Join", "Exchange", "Python", "Arrow")
    )


def test_verdicts_for_random_rules_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abc", k=rng.randint(1, 3)))
        return host, "".join(rng.choices(["/x", "/y", "/"], k=rng.randint(0, 3)))

    rules = [
        Rule(rng.choice(["allow", "block"]), *generate_host_and_path())
        for _ in range(60)
    ]
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(400)]
    for row in with_url_verdict(
        create_small_dataframe(spark, zip(urls), "url string"), rules
    ).collect():
        matching_rules = [
            (len(host + path), len(host), verdict, host + path)
            for verdict, host, path in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.verdict, row.rule) == max(
            matching_rules, default=(0, 0, "allow", None)
        )[2:]


def test_oversized_blocklist_falls_back_to_join_with_same_verdicts(spark):
    # Synthetic URLs, skewed so that a third of them share the `site0` host prefix.
    suffixes = ("example.net/en/", "example.com/de/", "org/fr/", "org/")
    urls = [
        f"http://site{n % 50 * bool(n % 3)}.{suffixes[n % 4]}{n}" for n in range(300)
    ]
    pages = create_small_dataframe(
        spark, zip([*urls, *urls[:9], None, ""]), "url string"
    )
    pages = with_conflicting_columns(pages, "found", "keys")
    blocklist = [None, "site3.org", *(f"site{n}.org" for n in range(0, 90, 3))]
    cascade_results = with_url_verdict(pages, URL_RULES, blocklist).collect()
    fallback_df = with_url_verdict(pages, URL_RULES, blocklist, max_cascade_bytes=8)
    results = fallback_df.collect()
    assert Counter(results) == Counter(cascade_results) and "Join" in get_physical_plan(
        fallback_df
    )
    assert len({(row.verdict, row.blocklisted) for row in results}) == 4
    assert_input_columns_preserved(results, "found", "keys")


def test_handles_empty_input_or_rules_and_rejects_invalid_rule(spark):
    pages = create_small_dataframe(spark, [("http://a.net/",)], "url string")
    assert with_url_verdict(pages.filter("false"), URL_RULES).collect() == []
    assert with_url_verdict(pages).first().verdict == "allow"
    with pytest.raises(ValueError, match="starts with a slash"):
        with_url_verdict(pages, [Rule("block", "net", "en")])


def test_sample_pages_match_sql_definition(spark, data_dir):
    assert_same_rows(
        url_verdicts(spark, data_dir),
        run_sql_definition(data_dir, "url_verdicts", "pages"),
    )
