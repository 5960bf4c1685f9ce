import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_ordered_rows, collect_rows, create_df
from tillhouse.llm import queries
from tillhouse.llm.bloom import BlockedBloomFilter
from tillhouse.llm.urls import canonicalize_url

PAGES_SCHEMA = "page_id long, url string"
# Synthetic URLs.
BLOCKLISTED_URLS = [
    "http://bad.test/x?b=2&a=1",
    "http://bad.test/x?b=2&a=1",
    "https://fine.org/",
    None,
    "no address",
]
CASES = [
    (
        "https://WWW.Example.ORG/es/1?q#f",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "https://example.org/en/123",
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    ("https://example.org/EN/123", "example.org", "/EN/123", "org/", "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("https://example.org?x=/es/", "example.org", "", None, "allow"),
    ("ftp://com/de/", "com", "/de/", "com/de/", "block"),
    ("http://a.com/fr/?next=http://b.com/de/", "a.com", "/fr/", "com/fr/", "allow"),
    ("http://Ä.telecom/de/\n", "Ä.telecom", "/de/\n", None, "allow"),
    (
        "https://me@www.BAD.test:443/x/?a=1&utm_source=z&b=2#top",
        "me@www.bad.test:443",
        "/x/",
        None,
        "block",
    ),
    ("http://bad.test/X?a=1&b=2", "bad.test", "/X", None, "allow"),
    ("http://fine.org/", "fine.org", "/", "org/", "allow"),
    (
        "http://long.test/" + "a" * 100_000,
        "long.test",
        "/" + "a" * 100_000,
        None,
        "allow",
    ),
    ("no address", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_rules_take_precedence_over_blocklist(spark):
    pages = with_conflicting_columns(
        create_df(
            spark,
            PAGES_SCHEMA,
            [(page_id, case[0]) for page_id, case in enumerate(CASES)] * 2,
        )
    )
    verdicts = queries.url_verdicts(
        pages, create_df(spark, "url string", zip(BLOCKLISTED_URLS))
    )
    assert [row[:5] for row in collect_rows(verdicts)] == [
        (page_id, *case[1:]) for page_id, case in enumerate(CASES) for _ in "12"
    ]


def test_canonicalizes_urls(spark):
    urls = [
        "HTTP://www.A.test.:80/P//?z=1&&ref=x&refer=y#f",
        "https://a.test:8080",
        "a.test/p",
    ]
    result = create_df(spark, "url string", zip(urls)).select(
        canonicalize_url(F.col("url"))
    )
    assert collect_ordered_rows(result) == [
        ("a.test/P?refer=y&z=1",),
        ("a.test:8080",),
        (None,),
    ]


@pytest.mark.parametrize(
    "max_blocks, least, most", [(2**20, 0, 100), (2, 15_000, 18_000)]
)
def test_bloom_false_positives_are_within_bounds_and_always_removed(
    spark, max_blocks, least, most
):
    df = spark.range(20_000).selectExpr("id AS row", "CAST(id AS string) AS key")
    bloom = BlockedBloomFilter(
        df.filter("row < 2000").select("key"), max_blocks=max_blocks
    )
    assert (
        least <= bloom.probe(df).filter("maybe_listed AND row >= 2000").count() <= most
    )
    assert collect_rows(bloom.mark(df).select("row", "listed")) == [
        (row, row < 2000) for row in range(20_000)
    ]


def test_handles_empty_blocklist_and_empty_input(spark):
    empty_df = create_df(spark, PAGES_SCHEMA, [])
    assert (
        queries.url_verdicts(
            create_df(spark, PAGES_SCHEMA, [(1, "http://a.test/")]), empty_df
        )
        .first()
        .verdict
        == "allow"
    )
    assert queries.url_verdicts(empty_df, empty_df).isEmpty()
