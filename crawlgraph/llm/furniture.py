"""Boilerplate detection: assign each element a *penalty* based on how unlikely its markup is to hold article text.

A penalty does not remove anything. It is the fraction of the element's text counted as link text, which lowers the
element's text density.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import islice

from crawlgraph.llm import dom
from crawlgraph.llm.dom import BLOCKS, HEADINGS, Node

# Penalty levels. A form or "sidebar-left" may wrap a whole page, so it is weak evidence. A comment section never
# does, and a nav is boilerplate by definition.
_SLIGHT, _STRONG, _CERTAIN = 0.3, 0.9, 1.0

# Elements whose content is never rendered as readable text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Tags and ARIA roles that indicate boilerplate.
_TAG_PENALTIES = dict.fromkeys("aside dialog footer menu nav".split(), _CERTAIN) | {
    "form": _SLIGHT,
    "header": _SLIGHT,
}
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog menu menubar navigation search toolbar".split()
)
# Words in class names and ids that indicate boilerplate.
_WORD_PENALTIES = dict.fromkeys(
    "comment commentlist comments disqus replies".split(), _STRONG
) | dict.fromkeys(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies
    copyright footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related share sharing sidebar signup social sponsor sponsored subscribe topbar""".split(),
    _SLIGHT,
)
# Neutral words that only describe an element's position or its part within a component.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons container content entry form global icons info
    inline inner item items law leaderboard left link links list main media mobile outer overlay page panel post posts
    primary reader right secondary section site slot stories text thread tools top unit user widget wrap wrapper
    """.split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Two paragraphs of this length count as body text rather than a teaser or an article header.
_PARAGRAPH_CHARS = 80
# A candidate with less than this fraction of the page's text only qualifies if it is marked up as an article.
_MIN_SHARE = 0.2
# More links than this after a heading indicate a menu rather than a byline.
_BYLINE_LINKS = 3


def is_unseen(node: Node) -> bool:
    attributes = node.attributes
    return node.tag in _NON_TEXT_TAGS or bool(
        attributes
        and (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
    )


def is_article(node: Node) -> bool:
    return "article" in (node.tag, node.attributes.get("role"))


def is_main(node: Node) -> bool:
    return "main" in (node.tag, node.attributes.get("role"))


def own_doubts(nodes: list[Node], non_link_lengths: Sequence[int]) -> list[float]:
    """Return the penalty each node applies to its subtree, given each node's own non-link character count.

    If the page has article candidates, everything outside them is penalised except their ancestors.
    Boilerplate that is outside the candidates, or too small to wrap an article, gets the maximum penalty.
    """
    h1_counts = dom.totals(nodes, (node.tag == "h1" for node in nodes))
    main_counts = dom.totals(
        nodes,
        (
            is_main(node) or is_article(node) and h1_counts[node.place] > 0
            for node in nodes
        ),
    )
    penalties = [
        0.0 if main_counts[node.place] else _boilerplate_penalty(node) for node in nodes
    ]
    inherited_penalties = dom.propagate_ancestor_max(nodes, penalties)
    content_lengths = (
        length * (penalty < _STRONG)
        for length, penalty in zip(non_link_lengths, inherited_penalties)
    )
    chars = dom.totals(nodes, content_lengths)
    heading_counts = dom.totals(nodes, (node.tag in HEADINGS for node in nodes))
    candidates = _find_article_candidates(nodes, chars, h1_counts)
    is_candidate = [node in candidates for node in nodes]
    in_candidate = dom.propagate_ancestor_max(nodes, is_candidate)
    contains_candidate = dom.totals(nodes, is_candidate)
    title = _find_title(nodes, non_link_lengths, inherited_penalties)
    contains_title = dom.totals(nodes, (node is title for node in nodes))
    for i, node in enumerate(nodes[1:], 1):
        is_outside = bool(candidates) and not in_candidate[i]
        is_article_header = (
            in_candidate[i]
            and heading_counts[i]
            and "header" in (node.tag, *_boilerplate_words(node))
        )
        if contains_candidate[i] or contains_title[i] or is_article_header:
            penalties[i] = 0.0
        elif penalties[i] and (
            is_outside or not heading_counts[i] and chars[i] < 2 * _PARAGRAPH_CHARS
        ):
            penalties[i] = _CERTAIN
        elif is_outside and contains_candidate[node.parent.place]:
            penalties[i] = _STRONG
    return penalties


def _find_article_candidates(
    nodes: list[Node], chars: list[int], h1_counts: list[int]
) -> set[Node]:
    """Return the elements likely to hold the article, using the strongest structural heuristic that matches."""

    def has_body_text(node: Node) -> bool:
        paragraphs = (child for child in dom.children(nodes, node) if child.tag == "p")
        return (
            sum(chars[paragraph.place] >= _PARAGRAPH_CHARS for paragraph in paragraphs)
            > 1
        )

    articles = list(filter(is_article, nodes))
    large_nodes = [
        node for node in nodes[1:] if chars[node.place] > _MIN_SHARE * chars[0]
    ]
    return (
        {node for node in articles if h1_counts[node.place]}
        or {
            node
            for node in articles
            if chars[node.place] > _MIN_SHARE * chars[0] or has_body_text(node)
        }
        or {
            node
            for node in large_nodes
            if h1_counts[node.place] and has_body_text(node)
        }
        or {
            node
            for node in articles
            if len(articles) == 1 and chars[node.place] >= _PARAGRAPH_CHARS
        }
        or set(filter(is_main, large_nodes))
    )


def _find_title(
    nodes: list[Node], non_link_lengths: Sequence[int], penalties: list[float]
) -> Node | None:
    """Return the last ``h1`` if it is outside the page header and is followed by text before any menu or heading."""
    title = next(
        (
            node
            for node in reversed(nodes)
            if node.tag == "h1" and penalties[node.place] < _STRONG
        ),
        None,
    )
    banners = (
        child for child in dom.children(nodes, nodes[0]) if penalties[child.place]
    )
    if not title or any(banner.place <= title.place < banner.end for banner in banners):
        return None
    links = chars = 0
    for node in islice(nodes, title.end, None):
        links = links + (node.tag == "a")
        chars = chars + non_link_lengths[node.place] * (not penalties[node.place])
        if node.tag in HEADINGS or links > _BYLINE_LINKS or chars >= _PARAGRAPH_CHARS:
            break
    return title if chars >= _PARAGRAPH_CHARS else None


def _boilerplate_penalty(node: Node) -> float:
    """Return the penalty implied by an element's tag, role, class names and id.

    Inline elements and headings are exempt because their names describe their content, as in ``share-price``.
    """
    if node.tag not in BLOCKS or node.tag in HEADINGS:
        return 0.0
    role_penalty = _CERTAIN * (node.attributes.get("role") in _BOILERPLATE_ROLES)
    return max(
        role_penalty,
        _TAG_PENALTIES.get(node.tag, 0.0),
        *map(_WORD_PENALTIES.get, _boilerplate_words(node)),
    )


def _boilerplate_words(node: Node) -> set[str]:
    """Return boilerplate words from unambiguous class names and ids: ``related-posts``, but not ``related-work``."""
    names = (
        f"{node.attributes.get('class', '')} {node.attributes.get('id', '')}".split()
    )
    word_sets = (
        {word.lower() for word in _NAME_WORD.findall(name)} - _LAYOUT_WORDS
        for name in names
    )
    return {
        word for words in word_sets if words <= _WORD_PENALTIES.keys() for word in words
    }
