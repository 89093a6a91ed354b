"""Test URL filtering against a pure-Python reference implementation. All hosts are fictional."""

import random
import re

import pytest
from pyspark.errors import SparkRuntimeException

from giftgraph.llm import url_filter
from giftgraph.llm.url_filter import classify_urls
from tests.helpers import largest_task_share, collect_tuples
from tests.llm.corpora import generate_fuzz_texts, with_conflicting_columns

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/en/1", "block"),
    ("Ads.test", None, "block"),
]


def collect_verdicts(spark, pages, rules, **options):
    pages = with_conflicting_columns(
        spark.createDataFrame(pages, "page_id bigint, url string")
    )
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    return collect_tuples(classify_urls(pages, rules, **options))


def reference_verdict(url, rules):
    parts = re.search("://([^/?#]*)([^?#]*)", url)
    host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
        for suffix, prefix, verdict in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_classifies_example_urls(spark):
    cases = {
        "https://WWW.Example.ORG/en/17?q=/x#y": (
            "www.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/en/1": ("notexample.org", "/en/1", "org/", "allow"),
        "http://example.org?u=http://ads.test/": ("example.org", "", None, "allow"),
        "http://example.org:80/en/1": ("example.org:80", "/en/1", None, "allow"),
        "x://É.ads.test#/": ("É.ads.test", "", "ads.test", "block"),
        "example.org/en/1": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert collect_verdicts(spark, list(enumerate(cases)), RULES) == [
        (n, *row) for n, row in enumerate(cases.values())
    ]


def test_many_rules_with_colliding_hash_prefixes_and_no_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(url_filter, "HASH_PREFIX_BYTES", 1)
    rng = random.Random(0)
    hosts = generate_fuzz_texts(1, ["a", "b", ".a", ".b"], 700, 6)
    paths = generate_fuzz_texts(2, ["/", "/x", "y", "é"], 700, 5)
    rules = [
        (host, f"/{path}", rng.choice(["allow", "block"]))
        for host, path in zip(hosts[:300], paths)
        if host
    ]
    urls = [f"http://{host}/{path}" for host, path in zip(hosts, paths[::-1])] + [
        "http://hot.a/x"
    ] * 400
    expected = [
        (page_id, *reference_verdict(url, rules)) for page_id, url in enumerate(urls)
    ]
    assert collect_verdicts(spark, list(enumerate(urls)), rules) == sorted(
        expected, key=repr
    )


def test_preserves_duplicate_rows_null_ids_and_long_urls(spark):
    long_url = "http://" + "a." * 50_000 + "org/" + "p" * 500_000
    rows = collect_verdicts(
        spark,
        [(1, "x://ads.test"), (1, "x://ads.test"), (None, long_url), (None, None)],
        RULES,
    )
    assert [(row[0], row[3]) for row in rows] == [
        (1, "ads.test"),
        (1, "ads.test"),
        (None, None),
        (None, "org/"),
    ]


def test_identical_rows_do_not_cause_partition_skew(spark, as_if_large):
    pages = spark.range(6000, numPartitions=60).selectExpr(
        "CAST(NULL AS BIGINT) AS page_id", "'x://ads.test' AS url"
    )
    classified_df = classify_urls(
        pages, spark.createDataFrame(RULES, "host string, path string, verdict string")
    )
    assert (
        collect_tuples(classified_df)
        == [(None, "ads.test", "", "ads.test", "block")] * 6000
    )
    assert largest_task_share(classified_df) < 0.5


def test_block_wins_ties_and_default_applies_without_rules(spark):
    pages = [(0, "x://a.test/")]
    assert (
        collect_verdicts(
            spark,
            pages,
            [("test", "/", "allow"), ("test", "/", "block"), (None, "/", "allow")],
        )[0][4]
        == "block"
    )
    assert collect_verdicts(spark, pages, [], default="block") == [
        (0, "a.test", "/", None, "block")
    ]
    assert collect_verdicts(spark, [], RULES) == []


def test_unknown_verdict_raises(spark):
    with pytest.raises(SparkRuntimeException, match="Bad URL rule: test/"):
        collect_verdicts(spark, [], [("test", "/", "deny")])
