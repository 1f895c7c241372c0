import random

import pytest
from pyspark.sql import functions as F

from crawlgraph.functions.entities import decode_entities
from crawlgraph.operators.events import (
    select_errors,
    select_markers,
    extract_page_events,
)
from crawlgraph.operators.links import extract_links
from tests.helpers import assert_same_rows
from tests.models import pages, records

PAGE_URL = "https://www.Example.com/dir/page.html?z=1"
SITE_URL = "http://www.example.com"
NORMALIZED_PAGE_URL = f"{SITE_URL}/dir/page.html?z=1"

LINK_CASES = {
    "<A HREF=/x> Next <b>page</b></A>": [("a", f"{SITE_URL}/x", "Nextpage")],
    '<a href="/1" href="/2">t</a>': [("a", f"{SITE_URL}/1", "t")],
    '<link href="/1" href="/2" rel="icon"/>': [("link", f"{SITE_URL}/2", "icon")],
    '<link href="/1" href>': [],
    '<a name="n">t</a>': [("a", NORMALIZED_PAGE_URL, "t")],
    '<a href="#t">t</a><a href="javascript:f()">j</a>': [],
    '<a href="JavaScript:f()">j</a>': [("a", "javascript:f()", "j")],
    '<area href="#r" alt="R">': [("area", NORMALIZED_PAGE_URL, "R")],
    '<form action="/s" method="POST"><form action=" ">': [
        ("form", f"{SITE_URL}/s", "POST")
    ],
    '<script src="/j">"<a href=/x>t</a>"</script>': [("script", f"{SITE_URL}/j", "")],
    "<script><!--<script></script><a href=/x>t</a>--></script><a href=/y>u</a>": [
        ("a", f"{SITE_URL}/y", "u")
    ],
    "<!-- <a href=/x>t</a> --><img src=/i><noscript><a href=/x>t</a></noscript>": [],
    "<a href=/1>p<a href=/2>q<area href=/3></a>": [("a", f"{SITE_URL}/1", "pq")],
    "<link href=/1><a href=/2>open<link href=/3>": [("link", f"{SITE_URL}/1", "")],
    '<a href="#"><area href=/3></a>': [("area", f"{SITE_URL}/3", "")],
    '<a href="/%zz"><area href=/3></a>': [("area", f"{SITE_URL}/3", "")],
    "<a href=/x>&amp;lt;</a>": [("a", f"{SITE_URL}/x", "<")],
    '<a title="a>b" href="?a=1&copy=2&amp;b">t</a>': [
        ("a", f"{SITE_URL}/dir/page.html?a=1&b=&copy=2", "t")
    ],
    '<base href="http://o.example/"><a href=x>t</a>': [("a", f"{SITE_URL}/dir/x", "t")],
    f"<a href=/x>x{'é' * 200}</a>": [("a", f"{SITE_URL}/x", "x" + "é" * 127)],
}

# Synthetic, deliberately malformed markup.
FRAGMENTS = [
    *(
        "<a href=/1>",
        '<a href="#">',
        "<a href='%zz'>",
        "<A\nHREF = 'x y' href=/2 >",
        "<a>",
        "<a ",
        "<abbr>",
    )
    * 2,
    *(
        '<a href="/3?b&amp;a">',
        '<a id="href=" href="1:2">',
        '<area href="#m"',
        '<script src="s" ',
        ' href="/4"',
        '<form src="f">',
    ),
    *("</a>", "</a>", "</a>", "</A >", "</a x='>'>", "</a", "</>", "</ a>") * 2,
    *(
        "<link href=/l rel=",
        "<area alt='&lt;\r\n' href=/m/>",
        "<form action=/f method=GET action=/g>",
        " href=",
    ),
    *(
        "<script src=/s>",
        "<script>",
        "</script>",
        "<script/>",
        "<title>",
        "</title>",
        "<xmp>",
        "</xmp ",
        "<plaintext",
    ),
    *(
        "<!--",
        "-->",
        "--!>",
        "<!-->",
        "<!",
        "<?",
        "<",
        ">",
        ">",
        '"',
        "'",
        "=",
        "/",
        "-",
        "<b>",
        "</b>",
    ),
    *(
        " ",
        "\r\n",
        "\r",
        "\0",
        "\xa0",
        "text",
        "é",
        "&amp;",
        "&amp;lt;",
        "&#35;",
        "&copy",
        "&nbsp;",
        "&notit;",
        "&",
    ),
]


def extract_events(spark, documents, url=PAGE_URL):
    pages_df = spark.createDataFrame(
        [(html, url, html) for html in documents], "key string, url string, html string"
    )
    return extract_page_events(pages_df, F.lit(0), F.lit("crawl"), keep=["key"])


def test_extracts_expected_links(spark):
    actual = {html: [] for html in LINK_CASES}
    for row in (
        extract_events(spark, LINK_CASES)
        .where("kind = 'link'")
        .orderBy("pos")
        .collect()
    ):
        actual[row.key].append((row.tag, row.link, row.extras))
    assert actual == LINK_CASES


def test_extract_links_preserves_passthrough_columns(spark):
    pages_df = spark.createDataFrame(
        [(f" {PAGE_URL}", "<area href=/x>", "mine")],
        "url string, html string, status string",
    )
    assert_same_rows(
        extract_links(pages_df, ["url", "status"]).select("url", "status"),
        [(f" {PAGE_URL}", "mine")],
    )
    assert_same_rows(
        extract_links(pages_df), [(0, "area", f"{SITE_URL}/x", "", True, "")]
    )


@pytest.mark.parametrize("url", [PAGE_URL, ""])
def test_random_markup_matches_reference_model(spark, url):
    rng = random.Random(url)
    documents = {
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(16))) for _ in range(20_000)
    }
    expected = {html: records.page_markers(url, html, 0, "crawl") for html in documents}
    events = extract_events(spark, documents, url)
    assert_same_rows(
        select_markers(events, "key", "pos"),
        [
            (html, pos, *marker)
            for html, (markers, _) in expected.items()
            for pos, marker in enumerate(markers)
        ],
    )
    assert_same_rows(
        select_errors(events, "key").drop("OriginalMessage"),
        [(html, *error) for html, (_, errors) in expected.items() for error in errors],
    )


@pytest.mark.parametrize("in_attribute", [False, True])
def test_entity_decoding_matches_reference_model(spark, in_attribute):
    rng = random.Random(5)
    tokens = [
        "&",
        "&#",
        "&#x",
        ";",
        "=",
        "amp",
        "not",
        "in",
        "copy",
        "0",
        "9",
        "150",
        "d800",
        "feff",
        "1F600",
        "z",
    ]
    texts = [f"&{name}" for name in pages.html5] + [
        "&#" + "9" * 40,
        "&#" + "0" * 40 + "65;",
        "&#x81;",
    ]
    texts += ["".join(rng.choices(tokens, k=6)) for _ in range(10_000)]
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    actual = texts_df.select("text", decode_entities(F.col("text"), in_attribute))
    assert_same_rows(
        actual, [(text, pages.unescape(text, in_attribute)) for text in texts]
    )


@pytest.mark.parametrize(
    ("html", "links"),
    [
        pytest.param("<a " + 'x="y" ' * 100_000 + "href=/x>t</a>", 1, id="long tag"),
        pytest.param("<a href=/x>t" * 50_000 + "</a>", 1, id="unclosed anchors"),
        pytest.param(
            "<!--" + "- " * 200_000 + "--><a href=/x>" + "< " * 200_000 + "</a>",
            1,
            id="stray signs",
        ),
        pytest.param("<link " + "href=/x " * 50_000 + ">", 1, id="repeated attribute"),
        pytest.param("<a " * 100_000, 0, id="cut tag"),
    ],
)
def test_pathological_pages_are_fully_parsed(spark, html, links):
    assert (
        extract_events(spark, [html])
        .where("kind = 'link' and extras is not null")
        .count()
        == links
    )
