"""Test main text extraction on synthetic pages with various layouts."""

import html
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlgraph.llm import dom, furniture, queries, text_density
from crawlgraph.llm.main_text import Page, extract, extract_main_text
from crawlgraph.llm.text_density import composite_density
from tests.helpers import assert_same_rows, rows, read_table_rows
from tests.llm.samples import documents, random_text, with_conflicting_columns

ONE, TWO, THREE, ASIDE = (random_text(seed, 60) for seed in range(4))
ARTICLE = f"Title\n\n{ONE}\n\nOk.\n\n{TWO}\n\n{THREE}"
TITLE = "<h1>Title</h1>"
FIRST = f"<p>{ONE}</p><p>Ok.</p>"
REST = f"<p>{TWO}</p><p>{THREE}</p>"
BODY = TITLE + FIRST + REST
POST = BODY.replace("h1", "h2")
NAV_LINKS_HTML = "<ul>" + "<li><a href='/x'>Another page</a></li>" * 6 + "</ul>"
ASIDE_HTML = f"<p>{ASIDE}</p>" * 9

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{BODY}"
    f"</article></main><aside>{ASIDE_HTML}</aside>",
    "named": f"<div id=topNav>{NAV_LINKS_HTML}</div><div class='cookie-notice'>{ASIDE}</div>"
    f"<div>{BODY}</div><div class=comments>{ASIDE_HTML}",
    "nameless": f"<div>{NAV_LINKS_HTML}</div><div>We use cookies, so please agree.</div><div>"
    f"<div>{BODY}</div><div>{NAV_LINKS_HTML}</div></div><p>(c)",
    "table": f"<table><tr><td colspan=2>{NAV_LINKS_HTML}<tr><td>{NAV_LINKS_HTML}<td>{BODY}<tr><td>All rights reserved</table>",
    "sections": f"<article><header>{TITLE}</header><section>{FIRST}</section>"
    f"<section>{REST}</section></article><p>{ASIDE}",
    "split": f"{NAV_LINKS_HTML}<div>{TITLE}<div class=text>{FIRST}</div><div>Buy now</div>"
    f"<div class=text>{REST}</div></div>{NAV_LINKS_HTML}",
    "interrupted": f"<article>{TITLE}{FIRST}<div class=ad>{ASIDE}</div>{NAV_LINKS_HTML}"
    f"<form>Sign up</form>{REST}<footer>Tags</footer>",
    "wrapped": f"<form><div class='page sidebar-left'><nav>{NAV_LINKS_HTML}</nav>"
    f"<div class='post tag-social'>{BODY}</div></div></form>",
    "unclosed": f"<title>Site</title><nav>{NAV_LINKS_HTML}</nav><div><h1>Title<p><b>{ONE}<p>Ok.<p>{TWO}</i><p>{THREE}",
    "breaks": f"{NAV_LINKS_HTML}<div>{TITLE}{ONE}<br><br>Ok.<br> <br>{TWO}<hr>{THREE}</div>",
    "talkative": f"<article>{BODY}</article><div>{ASIDE_HTML}</div>",
    "talkative and nameless": f"<div><div>{BODY}</div><div>{ASIDE_HTML}</div></div>",
    "anchored": f"<div><h1 id=related-work>Title</h1>{FIRST}{REST}</div>",
    "hidden": f"<script>a='<p>x</p>'</script><div>{BODY}<p hidden>no"
    f"<p style='display: none'>no</p><!-- no --><style>p{{}}</style>",
    "open for comments": f"{NAV_LINKS_HTML}<article class='post comments-open'>{POST}</article><p>{ASIDE}",
    "beside a sidebar": f"{NAV_LINKS_HTML}<div class=content-sidebar-wrap><div>{POST}</div><div class=sidebar>{ASIDE}</div>",
    "in a form": f"<form>{NAV_LINKS_HTML}<div class=post>{POST}</div><div class=footer>{ASIDE}</div></form>",
    "discussed": f"<article>{POST}</article><div id=discussion>{ASIDE_HTML * 9}</div>",
    "commented on": f"<div>{POST}</div><div id=comments><h2>9 replies</h2>"
    + f"<article>{ASIDE_HTML}</article>" * 9,
    "scholarly": f"<article><h2 class=section-header>Title</h2><section id=related-work>{FIRST}</section>"
    f"<section id=social-impact>{REST}</section><div class=related-posts>{ASIDE}</div></article>",
    "in three parts": f"{NAV_LINKS_HTML}<main>{TITLE}<div class=intro>{ONE}</div>"
    f"<div class=body><p>Ok.<p>{TWO}</div><div class=conclusion>{THREE}</div></main>",
    "around a box": f"{NAV_LINKS_HTML}<div>{TITLE}{FIRST}<div><p>{TWO}</p></div><p>{THREE}</p></div>{NAV_LINKS_HTML}",
    "titled above": f"<main>{TITLE}<article>{FIRST}{REST}</article></main><div>{ASIDE}</div>",
    "titled in a header": f"{NAV_LINKS_HTML}<div><header>{TITLE}</header><div>{FIRST}{REST}</div></div>{NAV_LINKS_HTML}",
    "under the site's name": f"<div><div id=header><h1>Site</h1></div>{NAV_LINKS_HTML}<div>{POST}</div></div>",
    "with its comments": f"<article>{BODY}<div class=user-comments><header><h4>Bob</h4></header>{ASIDE_HTML}</div></article>",
    "teased": f"<div>{BODY}</div>"
    + "<article><h3>More</h3><p>Read this other story too.</article>" * 3,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract(LAYOUTS[layout]) == ARTICLE


def test_composite_density_matches_formula():
    base = math.log(100 / 80 * 20 + 0.1 * 100 + math.e)
    assert composite_density(100, 20, 4, 2, 0.1) == pytest.approx(
        25 * math.log(5 * 2) / math.log(base)
    )
    assert (
        composite_density(100, 100, 4, 4, 0.1) == composite_density(0, 0, 0, 0, 0) == 0
    )


def test_keeps_inline_text_with_boilerplate_class_and_paragraphs_beside_large_block():
    inline_page = f"<article><p>{ONE} closed at <span class=share-price>42 dollars</span> today</article>"
    assert extract(inline_page) == f"{ONE} closed at 42 dollars today"
    nested_page = f"{NAV_LINKS_HTML}<div>{FIRST}<div>{ASIDE_HTML}</div><p>{TWO}</div>"
    assert extract(nested_page) == "\n\n".join([ONE, "Ok.", *[ASIDE] * 9, TWO])


@pytest.mark.parametrize(
    "page",
    [
        "<div><h1>{}</h1><p>{}</p><div>{}</div><p>{}</p></div>",
        "<div><h2>{}</h2><div class=intro>{}</div><div class=body>{}</div><div class=conclusion><p>{}</div></div>",
        "<main><header><h1>{}</h1></header><article><p>{}<p>{}<h2>{}</h2></article></main>",
        NAV_LINKS_HTML
        + "<main><h1>{}</h1><p>{}<div>{}</div><div><table><tr><td>{}</table></div></main>",
        "<article><h2>{}</h2><p>{}<p>{}<p>{}</article><div id=discussion>" + ASIDE_HTML,
    ],
)
def test_keeps_short_article_blocks(page):
    blocks = ["Title", "A short line comes first.", ONE, "That is all for today."]
    assert extract(page.format(*blocks)).split("\n\n") == blocks


def random_tree(rng, depth):
    """Return a random element as a (tag, children) tuple, with text nodes as strings."""
    if depth == 0 or rng.random() < 0.2:
        return rng.choice(
            [("p", ["x" * rng.randint(2, 300)]), ("a", ["y" * rng.randint(2, 30)])]
        )
    return rng.choice(["div", "section"]), [
        random_tree(rng, depth - 1) for _ in range(rng.randint(1, 4))
    ]


def markup(tree):
    return (
        tree
        if isinstance(tree, str)
        else f"<{tree[0]} href=x>{''.join(map(markup, tree[1]))}</{tree[0]}>"
    )


def counts(tree, in_link):
    """Count the characters, link characters, tags and links inside a node."""
    if isinstance(tree, str):
        return len(tree), len(tree) * in_link, 0, 0
    child_tags = [child[0] for child in tree[1] if not isinstance(child, str)]
    child_counts = [counts(child, in_link or tree[0] == "a") for child in tree[1]]
    return tuple(
        map(sum, zip(*child_counts, (0, 0, len(child_tags), child_tags.count("a"))))
    )


def walk_densities(tree, link_ratio, min_density=math.inf):
    """Yield each element's tag, density sum and minimum density along its path to the body."""
    tag, children = tree
    min_density = min(min_density, composite_density(*counts(tree, False), link_ratio))
    yield tag, sum(
        composite_density(*counts(child, tag == "a"), link_ratio) for child in children
    ), min_density
    for child in children:
        yield from (
            ()
            if isinstance(child, str)
            else walk_densities(child, link_ratio, min_density)
        )


@pytest.mark.parametrize("seed", range(40))
def test_density_sums_core_node_and_threshold_match_recursive_reference(seed):
    rng = random.Random(seed)
    tree = "body", [random_tree(rng, 4) for _ in range(3)]
    chars, link_chars, _, _ = counts(tree, False)
    tags, sums, thresholds = zip(*walk_densities(tree, link_chars / chars))
    core_index = max(
        (i for i, tag in enumerate(tags) if tag not in ("p", "a")), key=sums.__getitem__
    )

    page = Page(dom.parse(markup(tree)))
    elements = [node for node in page.nodes if node.tag != dom.TEXT]
    assert [page.densities.sums[node.place] for node in elements] == pytest.approx(sums)
    assert (page.path[0], page.threshold) == (
        elements[core_index],
        pytest.approx(thresholds[core_index]),
    )


def test_extraction_works_without_name_heuristics_but_degrades_without_density(
    monkeypatch,
):
    page = f"<div>{NAV_LINKS_HTML}Menu</div><div><div>{BODY}</div><div>{NAV_LINKS_HTML}</div></div><div><p>(c)<p>2024{NAV_LINKS_HTML}</div>"
    with monkeypatch.context() as patch:
        patch.setattr(furniture, "own_doubts", lambda nodes, _: [0.0] * len(nodes))
        assert extract(page) == ARTICLE
    monkeypatch.setattr(text_density, "composite_density", lambda *_: 1.0)
    assert (
        sum(extract(layout) == ARTICLE for layout in LAYOUTS.values())
        < len(LAYOUTS) * 0.7
    )


def test_normalizes_html_entities_whitespace_and_inline_markup():
    page = "<p> a&amp;b &lt;c&gt;&#233;&#x1F600;\n\t&nbsp;un<b>bro</b>ken<br>line <a href=x>link</a> </p>"
    page += "<p> </p><ul><li>x<li>y"
    assert extract(page) == "a&b <c>é😀 unbroken line link\n\nx\n\ny"


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract("<div><b>" * 10_000 + "deep") == "deep"
    assert (
        extract("a &#" + "9" * 5000 + "; &#" + "0" * 5000 + "98;" + "<a <!--" * 100_000)
        == "a \ufffd b"
    )
    assert extract("<p>some words" * 20_000) == "\n\n".join(["some words"] * 20_000)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *re.findall("<[^>]*>", "".join(LAYOUTS.values())),
                "text",
                "<",
                "&#",
                "<![x",
                "</p >",
            ]
        )
    )
)
def test_arbitrary_markup_produces_trimmed_blocks(fragments):
    text = extract("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_handles_null_empty_and_duplicate_pages(spark):
    pages_df = with_conflicting_columns(
        documents(
            spark, [None, "", f"<nav>{ASIDE}</nav>", NAV_LINKS_HTML, "plain", "plain"]
        )
    )
    assert (
        rows(pages_df.select(extract_main_text("text")))
        == [("",)] * 4 + [("plain",)] * 2
    )
    assert documents(spark, []).select(extract_main_text("text")).collect() == []


def test_page_texts_query_extracts_corpus_articles(spark, data_dir):
    expected = []
    for page in read_table_rows(data_dir, "pages"):
        article = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in article.split("<p>")
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, data_dir), expected)
