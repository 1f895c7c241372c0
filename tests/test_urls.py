import random

import pytest
from pyspark.sql import functions as F

from crawlgraph.functions.urls import (
    is_url,
    normalize_url,
    reversed_host,
    sanitize_url,
    url_host,
)
from crawlgraph.operators.urls import resolve_links
from tests.helpers import assert_same_rows, rows
from tests.models import urls as model

PAGE_URL = "https://www.Example.com/dir/page.html?z=1"
SITE_URL = "http://www.example.com"

RESOLUTION_CASES = {
    "x.html": (f"{SITE_URL}/dir/x.html", ""),
    "../../a/./b/": (f"{SITE_URL}/a/b", ""),
    "/": (SITE_URL, ""),
    "": (f"{SITE_URL}/dir/page.html?z=1", ""),
    "?b=2&a=3&a=1": (f"{SITE_URL}/dir/page.html?a=1&a=3&b=2", ""),
    "?a-b=1&a=2": (f"{SITE_URL}/dir/page.html?a=2&a-b=1", ""),
    "/p?k": (f"{SITE_URL}/p?k=", ""),
    "/p?": (f"{SITE_URL}/p", ""),
    "/p?%zz": (f"{SITE_URL}/p?%zz", ""),
    "/p?%zz&a=/?": (f"{SITE_URL}/p?a=/?", ""),
    "/p?q=a%20b": (f"{SITE_URL}/p?q=a+b", ""),
    "HTTPS://H.example:443/A": ("http://h.example/A", ""),
    "http://h.example:443/": ("http://h.example:443", ""),
    "https://h.example:80/": ("http://h.example:80", ""),
    "http://User@H.example:80": ("http://User@h.example", ""),
    "//h.example/a、b": ("http://h.example/a%E3%80%81b", ""),
    "/für a,b": (f"{SITE_URL}/f%C3%BCr%20a,b", ""),
    "/%7e%41%ef": (f"{SITE_URL}/~A%EF", ""),
    "/a//b//": (f"{SITE_URL}/a//b/", ""),
    "/p#a%20b+c%ff": (f"{SITE_URL}/p", "a b+c"),
    "mailto:A@b.example": ("mailto:A@b.example", ""),
    "/a\tb": ("", ""),
    "/bad%zz": ("", ""),
    "https://h.example/#q=54%+x": ("", ""),
    "567:x": ("", ""),
    "http://[::1/": ("", ""),
}

URL_PREFIXES = [
    "",
    "",
    "/",
    "//",
    "http://",
    "https://",
    "HTTP://",
    "http://a.test",
    "https://a.test/",
    "mailto:",
    "x:/",
]
URL_TOKENS = [
    *"//////..?&&==#:@[] +%aaBé~_|\t\n\x7f",
    "..",
    "/./",
    "/../",
    ":80",
    ":443",
    "%2F",
    "%2e",
    "%e9",
    "%20",
    "www",
    "1",
]


def random_urls(seed, count):
    rng = random.Random(seed)
    return [
        rng.choice(URL_PREFIXES) + "".join(rng.choices(URL_TOKENS, k=rng.randrange(8)))
        for _ in range(count)
    ]


def test_known_hrefs_resolve(spark):
    hrefs_df = spark.createDataFrame(
        [(PAGE_URL, href) for href in RESOLUTION_CASES], "page_url string, href string"
    )
    assert {
        row.href: (row.link, row.fragment) for row in resolve_links(hrefs_df).collect()
    } == RESOLUTION_CASES


@pytest.mark.parametrize(
    ("page", "href", "link"),
    [
        ("http://a.test/dir/", "x.html", "http://a.test/x.html"),
        ("http://a.test", "x", "http://a.test/x"),
        ("a.test/dir/page", "x", "/a.test/dir/x"),
        (None, None, ""),
        ("http://a b/", "http://c.test/", ""),
    ],
)
def test_hrefs_resolve_against_normalized_page_url(spark, page, href, link):
    assert (
        resolve_links(
            spark.createDataFrame([(page, href)], "page_url string, href string")
        )
        .first()
        .link
        == link
    )


def test_random_urls_match_reference_model(spark):
    urls = random_urls(1, 30_000)
    url_col = F.col("url")
    spark_fns = (sanitize_url, is_url, normalize_url, reversed_host, url_host)
    actual_df = spark.createDataFrame([(u,) for u in urls], "url string").select(
        url_col, *(f(url_col) for f in spark_fns)
    )
    reference_fns = (
        model.sanitize,
        model.is_valid,
        model.normalize,
        model.reversed_host,
        model.host,
    )
    assert_same_rows(actual_df, [(u, *(f(u) for f in reference_fns)) for u in urls])


def test_random_hrefs_match_reference_model(spark):
    pairs = list(zip(random_urls(2, 30_000), random_urls(3, 30_000)))

    def resolve_with_model(page_url, href):
        base_url = model.normalize(model.sanitize(page_url))
        return ("", "") if base_url is None else model.resolve(base_url, href)

    actual_df = resolve_links(
        spark.createDataFrame(pairs, "page_url string, href string")
    )
    assert_same_rows(actual_df, [(*pair, *resolve_with_model(*pair)) for pair in pairs])


def test_very_long_urls_do_not_overflow_the_stack(spark):
    urls = [
        "http://a.test" + "/%41" * 50_000,
        "http://a.test" + "/a" * 50_000,
        "http://a.test?" + "b=1&" * 20_000,
    ]
    actual_df = spark.createDataFrame([(u,) for u in urls], "url string").select(
        normalize_url(F.col("url"))
    )
    assert rows(actual_df) == [(model.normalize(u),) for u in urls]


def test_resolves_one_megabyte_of_dot_segments_quickly(spark):
    url = "http://a.test" + "/dir/." * 100_000 + "/.." * 99_999 + "/page"
    assert (
        spark.createDataFrame([(url,)], "url string")
        .select(normalize_url(F.col("url")))
        .first()[0]
        == "http://a.test/dir/page"
    )
