import pytest
from pyspark.sql import functions as F

from corkwise.llm.bloom import BlockedBloomFilter
from corkwise.llm.url_filter import SiteRule, canonical_url, classify_urls
from corkwise.sources.tables import create_local_table
from tests.support import assert_same_rows, rows

RULES = [
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("allow", "net", "/es/"),
    SiteRule("block", "net", "/es/"),
]


def make_pages_df(spark, urls):
    df = create_local_table(spark, enumerate(urls), "page_id long, url string")
    return df.withColumns(
        {name: F.lit(1) for name in ("host", "block", "listed", "verdict")}
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark, at_any_size):
    long_path = "/" + "a" * 200_000
    expected = {
        "https://WWW.Example.com/en/1?x=/": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/#top": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
        "http://a.net/es/\n": ("a.net", "/es/\n", "net/es/", "block"),
        "http://É.org:80/listed/": ("É.org:80", "/listed/", None, "block"),
        f"http://a.org{long_path}": ("a.org", long_path, None, "block"),
        f"http://a.org{long_path}b": ("a.org", long_path + "b", None, "allow"),
        **dict.fromkeys(["example.com/en/", "", None], ("", "", None, "allow")),
    }
    blocklist = [
        "https://É.org/listed",
        f"http://a.org{long_path}",
        "http://badexample.com/en/",
        "",
        None,
    ]
    duplicated_df = make_pages_df(spark, expected).union(make_pages_df(spark, expected))
    verdicts_df = classify_urls(
        duplicated_df, make_pages_df(spark, 2 * blocklist), RULES
    )
    assert_same_rows(
        verdicts_df.select("host", "path", "rule", "verdict"),
        2 * list(expected.values()),
    )


def test_equivalent_urls_share_canonical_url(spark):
    equivalent_urls = [
        "http://example.org/a/b?x=1&y=2",
        "HTTPS://user@WWW.Example.org.:443//a/b/index.html?y=2&utm_source=feed&x=1#part",
    ]
    actual = rows(
        make_pages_df(spark, equivalent_urls).select(canonical_url(F.col("url")))
    )
    assert actual == [("example.org/a/b?x=1&y=2",)] * 2


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr("id", "string(id) AS key")
    probed_df = BlockedBloomFilter(keys_df.where("id < 10000"), "key").probe(
        keys_df, "possible"
    )
    hit_rates = dict(
        rows(probed_df.groupBy(F.expr("id < 10000")).agg(F.expr("avg(int(possible))")))
    )
    assert hit_rates[True] == 1 and hit_rates[False] < 0.005


@pytest.mark.parametrize("bits", [16, 0.1])
def test_false_positives_are_removed(spark, bits):
    urls = [f"http://site{i % 7}.org/{i}" for i in range(3000)]
    verdicts_df = classify_urls(
        make_pages_df(spark, urls), make_pages_df(spark, urls[::3]), bits_per_url=bits
    )
    assert_same_rows(
        verdicts_df.select("page_id", "listed"), [(i, i % 3 == 0) for i in range(3000)]
    )


def test_empty_tables(spark):
    single_page_df = make_pages_df(spark, ["http://a.org/"])
    empty_df = make_pages_df(spark, [])
    assert classify_urls(empty_df, single_page_df).isEmpty()
    assert rows(classify_urls(single_page_df, empty_df).select("verdict")) == [
        ("allow",)
    ]
