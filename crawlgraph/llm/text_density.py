"""Composite text density (Sun, Song and Liao, 2011), used to find text-heavy, link-poor regions of a DOM tree.

A node's density is its characters per tag, discounted by its proportion of links. The container with the highest
sum of child densities is the *core* of the article. The minimum density on the path from the core to the body is
the *threshold* that subtrees branching off this path must reach to be included in the article.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from crawlgraph.llm import dom
from crawlgraph.llm.dom import BLOCKS, Node

# Elements that can contain a whole article, unlike a paragraph or a list.
CONTAINERS = frozenset("article body center div form main section td".split())

_LINE_CHARS = 16


class Densities(NamedTuple):
    """Per-node metrics indexed by ``Node.place``: density, sum of child densities, and non-link character count.

    ``line_density`` is the density that a short line of plain text would have on this page.
    """

    density: list[float]
    sums: list[float]
    plain_chars: list[float]
    line_density: float


def composite_density(
    chars: int, link_chars: float, tags: int, link_tags: float, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that is large for plain text and 0 for link-only text."""
    if link_chars >= chars:
        return 0.0
    tags = max(tags, 1)
    link_tags = max(link_tags, 1)
    clamped_link_chars = max(link_chars, 1)
    base = math.log(
        chars / (chars - link_chars) * clamped_link_chars
        + page_link_ratio * chars
        + math.e
    )
    return chars / tags * math.log(chars / clamped_link_chars * tags / link_tags, base)


def measure(
    nodes: list[Node], lengths: Sequence[int], link_weights: Sequence[float]
) -> Densities:
    """Compute the density of every subtree from each node's own text length and its fractional weight as a link.

    Inline formatting tags are not counted, so that a bold word does not halve its paragraph's density.
    """
    own_tags = [node.tag in BLOCKS or node.tag == "a" for node in nodes]
    own_links = [tag * weight for tag, weight in zip(own_tags, link_weights)]
    chars = dom.totals(nodes, lengths)
    link_chars = dom.totals(
        nodes, (length * weight for length, weight in zip(lengths, link_weights))
    )
    tags = (total - own for total, own in zip(dom.totals(nodes, own_tags), own_tags))
    link_tags = (
        total - own for total, own in zip(dom.totals(nodes, own_links), own_links)
    )
    page_link_ratio = link_chars[0] / max(chars[0], 1)
    density = [
        composite_density(*counts, page_link_ratio)
        for counts in zip(chars, link_chars, tags, link_tags)
    ]
    sums = [0.0] * len(nodes)
    for node in nodes[1:]:
        sums[node.parent.place] += density[node.place]
    plain_chars = [total - linked for total, linked in zip(chars, link_chars)]
    return Densities(
        density,
        sums,
        plain_chars,
        composite_density(_LINE_CHARS, 0, 0, 0, page_link_ratio),
    )


def core_path(nodes: list[Node], densities: Densities) -> list[Node]:
    """Return the core and its ancestors up to the body. Ties for the core go to the first container."""
    path = [
        max(
            (node for node in nodes if node.tag in CONTAINERS),
            key=lambda node: densities.sums[node.place],
        )
    ]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def path_threshold(path: list[Node], densities: Densities) -> float:
    return min(densities.density[node.place] for node in path)
