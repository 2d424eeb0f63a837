import re

import pytest
from pyspark.sql import functions as F

from millrace.llm.url_filter import classify_urls, probe_bloom_filter
from millrace.sources.literals import create_dataframe
from tests.support import (
    get_executed_plan,
    max_partition_share,
    collect_sorted_rows,
    settings,
)


def make_pages(spark, rows):
    pages = create_dataframe(spark, rows, "page_id long, url string")
    return pages.withColumns(
        dict.fromkeys(
            ["host", "rule", "verdict", "block", "listed", "parts"], F.lit("clash")
        )
    )


# All URLs in these tests are synthetic.
def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.ORG/es/x?q#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/EN/17": ("example.org", "/EN/17", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://example.org?next=/es/": ("example.org", "", None, "allow"),
        "https://example.org:8080/es/": ("example.org:8080", "/es/", None, "allow"),
        "x://com/de/\nhttp://org/": ("com", "/de/\nhttp://org/", "com/de/", "block"),
        "http://Ü.example.com/fr/"
        + "x" * 200_000: ("Ü.example.com", "/fr/" + "x" * 200_000, "com/fr/", "allow"),
        "file:///de/": ("", "/de/", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = make_pages(spark, enumerate(cases))
    classified_df = classify_urls(pages, pages.limit(0))
    expected = [(page_id, *result) for page_id, result in enumerate(cases.values())]
    assert (
        collect_sorted_rows(classified_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_blocklist_blocks_equivalent_urls_unless_overridden_by_rule(spark):
    blocklist = ["http://bad.example/a/b?x=1&y=2"] * 2 + [
        "http://bad.example.org/a",
        None,
        "no scheme",
    ]
    rows = [
        (1, "HTTPS://user@WWW.Bad.Example.:443/a//b/?y=2&utm_source=feed&x=1#top"),
        (1, "http://m.bad.example/a/b/index.html?x=1&y=2"),
        (None, "http://bad.example/a/b?x=1&y=2"),
        (2, "http://bad.example/a/B?x=1&y=2"),
        (3, "http://bad.example/a/b?x=1"),
        (4, "http://bad.example.org/a"),
        (5, None),
        (6, "no scheme"),
    ]
    classified_df = classify_urls(
        make_pages(spark, rows), make_pages(spark, enumerate(blocklist))
    )
    expected_blocked = [(None, "block", True), (1, "block", True), (1, "block", True)]
    assert collect_sorted_rows(
        classified_df, "page_id", "verdict", "listed"
    ) == expected_blocked + [(i, "allow", i == 4) for i in range(2, 7)]
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(classified_df)
    )


@pytest.mark.parametrize("most_blocks", [1, 1000])
def test_removes_false_positives_regardless_of_bloom_filter_saturation(
    spark, most_blocks
):
    pages = spark.range(20_000).selectExpr(
        "id AS page_id", "concat('http://site.example/', id) AS url"
    )
    classified_df = classify_urls(
        pages, pages.filter("page_id < 3000"), most_blocks=most_blocks
    )
    assert collect_sorted_rows(classified_df, "page_id", "listed") == [
        (page_id, page_id < 3000) for page_id in range(20_000)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls = spark.range(50_000).selectExpr("id", "string(id) AS canonical_url")
    candidates_df = probe_bloom_filter(urls, urls.filter("id < 10000")).filter(
        "possible"
    )
    assert candidates_df.filter("id < 10000").count() == 10_000
    assert candidates_df.filter("id >= 10000").count() < 400


def test_hot_blocklisted_url_does_not_cause_partition_skew(spark):
    pages = spark.range(30_000).selectExpr(
        "id AS page_id", "'http://hot.example/' AS url"
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        assert max_partition_share(classify_urls(pages, pages.limit(1))) < 0.5


def test_handles_empty_input(spark):
    assert (
        classify_urls(
            make_pages(spark, []), make_pages(spark, [(1, "http://bad.example/")])
        ).count()
        == 0
    )
