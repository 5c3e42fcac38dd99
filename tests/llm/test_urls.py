"""Tests for URL rule matching, precedence and hash collision handling."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from footfall.llm.urls import BLOCK, build_rule_index, apply_url_rules
from footfall.runtime import session_settings
from tests.support.rows import make_df, sort_rows, values

RULES_SCHEMA = "verdict string, host string, path string"
COLUMNS = ["url", "host", "path", "rule", "verdict"]


def judged(spark, urls, rules, **options):
    pages_df = make_df(spark, list(zip(urls)), "url string")
    extra_columns = {name: F.lit("extra") for name in ("best", "host", "verdict")}
    index = build_rule_index(make_df(spark, rules, RULES_SCHEMA), **options)
    return apply_url_rules(pages_df.withColumns(extra_columns), index)


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("allow", "com", "/"),
        ("block", "Example.com", "/en/"),
        ("allow", "example.com", "/en/"),
        ("allow", "www.example.com", "/en/"),
        ("block", "bücher.org", None),
        ("allow", "a.net", "/"),
        ("block", "net", "/xy"),
        *[
            ("block", None, "/"),
            ("block", "", ""),
            ("block", "co", "m/"),
            (None, "org", "/"),
        ],
    ]
    long_host = "a." * 20_000 + "example.com"
    expected = [
        (
            "https://M.EXAMPLE.com/en/x?y/z",
            "m.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "http://www.example.com/en/#a",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        *[("http://example.com/EN/", "example.com", "/EN/", "com/", "allow")] * 2,
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (
            "http://xwww.example.com/en/",
            "xwww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com?to=x://a.com/", "example.com", "", None, "allow"),
        ("ftp://bücher.org", "bücher.org", "", "bücher.org", "block"),
        ("ftp://BÜCHER.org/\n", "bÜcher.org", "/\n", None, "allow"),
        ("x://a.net/xyz", "a.net", "/xyz", "a.net/", "allow"),
        (f"://{long_host}/en/", long_host, "/en/", "example.com/en/", "block"),
        ("file:///en/", "", "/en/", None, "allow"),
        *[(url, "", "", None, "allow") for url in ("example.com/en/", "", None)],
    ]
    result_df = judged(spark, [url for url, *_ in expected], rules)
    assert values(result_df, *COLUMNS) == sort_rows(expected)
    assert set(values(result_df, "best")) == {("extra",)}


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_rule_index_matches_linear_scan(spark, digest_bits):
    rng = random.Random(1)
    hosts = [
        ".".join(labels)
        for depth in (1, 2, 3)
        for labels in product("abcd", repeat=depth)
    ]
    host_paths = list(product(hosts, ["", "/", "/x", "/x/y", "/xy"]))
    rules = [
        (rng.choice(["allow", "block"]), *host_path)
        for host_path in rng.sample(host_paths, 90)
    ]

    def find_longest_match(host, path):
        matches = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches)[2:] if matches else (None, "allow")

    expected = [
        (f"http://{host}{path}", host, path, *find_longest_match(host, path))
        for host, path in host_paths
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        result_df = judged(
            spark, [url for url, *_ in expected], rules, digest_bits=digest_bits
        )
    assert values(result_df, *COLUMNS) == sort_rows(expected)


def test_empty_rules_use_default_verdict_and_empty_input_returns_no_rows(spark):
    index = build_rule_index(make_df(spark, [], RULES_SCHEMA))
    pages_df = make_df(spark, [("http://a.com/",)], "url string")
    assert values(
        apply_url_rules(pages_df, index, default=BLOCK), "rule", "verdict"
    ) == [(None, "block")]
    assert apply_url_rules(pages_df.limit(0), index).isEmpty()
