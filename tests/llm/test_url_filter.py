"""Test URL canonicalization, allow/block rules and the Bloom-filtered blocklist. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import get_executed_plan, table, add_extra_columns
from wearline.llm import url_filter
from wearline.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    build_bloom_filter,
    canonical_url,
    evaluate_urls,
    probe_bloom_filter,
)


def make_urls_df(spark, urls):
    return table(spark, [(url,) for url in urls], "url string")


def test_equivalent_urls_share_a_canonical_form(spark):
    expected = {
        "http://example.com": "example.com/",
        " HTTPS://me@WWW.Example.COM.:443//a/./b/../c/?z=1&utm_source=x&a=2&&gclid#top\n": "example.com/a/c?a=2&z=1",
        "example.com:8080/A": "example.com:8080/A",
        "//example.com/../../%7euser%2f%41%zz%?q=%c3%a9": "example.com/~user%2FA%zz%?q=%C3%A9",
        "http://example.com?fbclid=1#a?b": "example.com/",
        "http://example.com/?to=http://other.test/": "example.com/?to=http://other.test/",
        "http:///path": None,
        "": None,
        None: None,
    }
    assert (
        dict(
            make_urls_df(spark, expected)
            .select("url", canonical_url(col("url")))
            .collect()
        )
        == expected
    )


def test_longest_matching_rule_overrides_other_rules_and_blocklist(spark):
    rules = [
        Rule(BLOCK, "net", "/"),
        Rule(ALLOW, "example.net", "/en/"),
        Rule(ALLOW, "t.org"),
        Rule(BLOCK, "t.org"),
    ]
    expected = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://É.internet/a://b.net/": ("É.internet", "/a://b.net/", None, ALLOW),
        "http://t.org": ("t.org", "", "t.org", BLOCK),
        "https://www.listed.com/page/#x": ("www.listed.com", "/page/", None, BLOCK),
        "http://listed.com/page/2": ("listed.com", "/page/2", None, ALLOW),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist_df = make_urls_df(
        spark, ["listed.com/page", "listed.com/page", "a.example.net/en/1?x", None, ""]
    )
    pages_df = add_extra_columns(
        make_urls_df(spark, expected), "HOST", "verdict", "block", "possible"
    )

    rows = evaluate_urls(pages_df, blocklist_df, rules).collect()

    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert [(row.block, row.possible) for row in rows] == [
        ("own block", "own possible")
    ] * len(expected)
    with pytest.raises(ValueError):
        Rule("maybe", "net")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df = spark.range(40_000).selectExpr(
        "id", "concat('site.test/', id) AS canonical_url"
    )
    n_blocks = 4000 // url_filter.ENTRIES_PER_BLOCK
    probed_df = probe_bloom_filter(
        candidates_df,
        build_bloom_filter(candidates_df.filter("id < 4000"), n_blocks),
        n_blocks,
    )
    true_positives, false_positives = (
        probed_df.filter("possible")
        .selectExpr("count_if(id < 4000)", "count_if(id >= 4000)")
        .first()
    )
    assert true_positives == 4000 and false_positives < 0.003 * 36_000


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(
    spark, as_if_large
):
    long_url = "http://site.test/" + "a/" * 100_000
    blocklist = [f"http://site.test/{i}" for i in range(0, 2000, 2)] + [long_url]
    page_urls = [f"http://site.test/{i}" for i in [*range(1000), *[2, 3] * 400]] + [
        long_url,
        long_url + "b",
    ]

    verdicts_df = evaluate_urls(
        make_urls_df(spark, page_urls), make_urls_df(spark, blocklist), max_blocks=1
    ).select("url", "verdict")

    assert sorted(verdicts_df.collect()) == sorted(
        (url, BLOCK if url in blocklist else ALLOW) for url in page_urls
    )
    assert "ShuffledHashJoin" in get_executed_plan(
        verdicts_df
    ) and "Python" not in get_executed_plan(verdicts_df)


def test_handles_empty_pages_or_blocklist(spark):
    urls_df = make_urls_df(spark, ["http://site.test/"])
    empty_df = make_urls_df(spark, [])
    assert [row.verdict for row in evaluate_urls(urls_df, empty_df).collect()] == [
        ALLOW
    ]
    assert evaluate_urls(empty_df, urls_df).collect() == []
