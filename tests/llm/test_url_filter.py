"""Tests for URL filtering. All URLs are synthetic."""

import re

import pytest
from pyspark.sql.functions import col, format_string, lit

from tests.building import make_df
from tests.comparing import get_physical_plan, collect_sorted
from tests.llm.corpus import CONFLICTING_COLUMNS, PYTHON_NODES, with_conflicting_columns
from tillhouse.llm.bloom import build_bloom_filter
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    canonicalize_url,
    classify_urls,
)

RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
]


def make_urls(spark, urls):
    return make_df(spark, "url string", [(url,) for url in urls])


def test_longest_matching_rule_wins_with_blocklist_as_fallback(spark):
    expected = {
        "http://Blog.EXAMPLE.com/en/1?x#y": (
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "http://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?u=a://b/c": ("example.com", "", None, ALLOW),
        "http://É.example/bad": ("É.example", "/bad", None, ALLOW),
        "https://shady.example/bad/": ("shady.example", "/bad/", None, BLOCK),
        "shady.example/bad": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist = make_urls(
        spark, ["http://shady.example/bad", "http://notexample.com/en/", None, ""] * 2
    )
    classified = classify_urls(
        make_urls(spark, [*expected] * 2), blocklist, RULES
    ).collect()
    assert len(classified) == 2 * len(expected)
    assert {p.url: (p.host, p.path, p.rule, p.verdict) for p in classified} == expected


def test_equivalent_urls_share_one_canonical_url(spark):
    equivalent_urls = [
        "http://a.example/p?x=1&y=2",
        "HTTPS://user@WWW.A.example.:443//p/?y=2&utm_source=feed&x=1#top",
        "https://a.example:80/p/index.html?&x=1&y=2",
    ]
    distinct_urls = [
        "http://a.example/P?x=1&y=2",
        "http://a.example:8080/p",
        "http://a.example/p#?x=1",
    ]
    actual = collect_sorted(
        make_urls(spark, equivalent_urls + distinct_urls)
        .select(canonicalize_url("url"))
        .distinct()
    )
    assert [url for (url,) in actual] == [
        "a.example/P?x=1&y=2",
        "a.example/p",
        "a.example/p?x=1&y=2",
        "a.example:8080/p",
    ]


def test_percent_encoding_and_dot_segments_do_not_bypass_blocklist(spark):
    blocklist_paths = ["/bad/é+", "/x/y", "/caf%E9", "/100%"]
    blocked = [
        "/%62ad/%C3%a9%2B",
        "/../good/.././bad//é+",
        "/z/%2e%2E/x/y/",
        *blocklist_paths,
    ]
    allowed = ["/bad/é%20", "/x%2Fy", "/caf%E8", "/x/y/..", "/%2562ad/é+"]

    def make_same_host_urls(paths):
        return make_urls(spark, [f"http://a.example{path}" for path in paths])

    classified = classify_urls(
        make_same_host_urls(blocked + allowed), make_same_host_urls(blocklist_paths)
    )
    expected = dict.fromkeys(blocked, BLOCK) | dict.fromkeys(allowed, ALLOW)
    assert dict(collect_sorted(classified.select("path", "verdict"))) == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(40_000).select("id", col("id").cast("string").alias("key"))
    bloom = build_bloom_filter(
        keys.filter("id < 10000"), "key", bits_per_key=16, max_bytes=1 << 20
    )
    positives = (
        bloom.probe(keys, "key").filter("possible").groupBy(col("id") < 10_000).count()
    )
    counts = dict(collect_sorted(positives))
    assert counts[True] == 10_000 and counts.get(False, 0) < 100


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(spark):
    pages = spark.range(3000).withColumn(
        "url", format_string("http://a.example/%d", "id")
    )
    classified = classify_urls(pages, pages.filter("id % 3 = 0"), max_filter_bytes=64)
    assert collect_sorted(classified.filter("verdict = 'block'").select("id")) == [
        *zip(range(0, 3000, 3))
    ]
    assert "ShuffledHashJoin" in get_physical_plan(classified) and not re.search(
        PYTHON_NODES, get_physical_plan(classified)
    )


@pytest.mark.parametrize("addresses", [[], ["http://a.example/" + "x" * 500_000]])
def test_empty_blocklist_allows_all_urls_and_preserves_other_columns(spark, addresses):
    pages = with_conflicting_columns(make_urls(spark, addresses)).withColumn(
        "Verdict", lit(0)
    )
    classified = classify_urls(pages, make_urls(spark, [])).collect()
    assert [
        (*page[1 : 1 + len(CONFLICTING_COLUMNS)], page.verdict) for page in classified
    ] == [(*CONFLICTING_COLUMNS, ALLOW) for _ in addresses]
