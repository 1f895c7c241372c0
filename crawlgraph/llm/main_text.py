"""Extract the main text of web pages using :mod:`text_density`.

Each page is scored in two passes. The first only down-weights boilerplate (see :mod:`furniture`) and selects the
densest container as the core, regardless of how it or its ancestors are named. The second counts boilerplate off the
core-to-body path as link text, and the path's density threshold determines which branches belong to the article.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column

from crawlgraph.llm import dom, furniture, text_density
from crawlgraph.llm.dom import BLOCKS, HEADINGS, Node
from crawlgraph.llm.text_density import CONTAINERS
from crawlgraph.llm.texts import map_texts

# Elements that are evaluated individually. Sibling paragraphs, lists and inline text are kept or dropped as a group.
_CONTAINER_TAGS = CONTAINERS | frozenset(
    "aside footer header li nav tbody tfoot th thead tr".split()
)
_LIST_TAGS = frozenset("dl ol table ul".split())
# A container or list below the density threshold is a menu if at least this fraction of its text is link text.
_MENU_LINK_SHARE = 0.8


def extract_main_text(html: Column | str) -> Column:
    """Return each page's article text: blocks in document order, whitespace collapsed, separated by blank lines.

    Null, empty and navigation-only pages give an empty string. Malformed markup is tolerated, and pages of any length
    or depth are parsed in full. If containers tie on density sum, the first becomes the core. This is a column
    expression, so it preserves duplicate rows and other columns, and works on an empty DataFrame.
    """
    return map_texts(
        html,
        lambda pages: pa.array(map(extract, pages.to_pylist()), pa.string()),
        "string",
    )


def extract(html: str) -> str:
    """Return the main text of a single page. See :func:`extract_main_text`."""
    blocks = _iter_text_blocks(Page(dom.parse(html)).article())
    return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


class Page:
    """A scored page, with the ``path`` from its core to the body, its text ``densities``, and their ``threshold``."""

    def __init__(self, nodes: list[Node]) -> None:
        self.nodes = nodes
        self._unseen = dom.propagate_ancestor_max(
            nodes, map(furniture.is_unseen, nodes)
        )
        lengths = [
            0 if is_hidden else len(node.text.strip())
            for node, is_hidden in zip(nodes, self._unseen)
        ]
        in_link = dom.propagate_ancestor_max(
            nodes, (node.tag == "a" and "href" in node.attributes for node in nodes)
        )
        penalties = furniture.own_doubts(
            nodes, [length * (not is_link) for length, is_link in zip(lengths, in_link)]
        )
        initial_densities = text_density.measure(
            nodes,
            lengths,
            list(map(max, in_link, dom.propagate_ancestor_max(nodes, penalties))),
        )
        self.path = text_density.core_path(nodes, initial_densities)

        for node in self.path:
            penalties[node.place] = 0.0
        self._doubted = dom.propagate_ancestor_max(nodes, map(bool, penalties))
        self.densities = text_density.measure(
            nodes, lengths, list(map(max, in_link, self._doubted))
        )
        self.threshold = text_density.path_threshold(self.path, self.densities)
        content_lengths = [
            length * (not is_boilerplate)
            for length, is_boilerplate in zip(lengths, self._doubted)
        ]
        in_heading = dom.propagate_ancestor_max(
            nodes, (node.tag in HEADINGS for node in nodes)
        )
        self._chars = dom.totals(nodes, content_lengths)
        self._heading_chars = dom.totals(
            nodes,
            (
                length * is_heading
                for length, is_heading in zip(content_lengths, in_heading)
            ),
        )

    def article(self) -> Iterator[Node]:
        """Yield the article's nodes in document order. An excluded block is yielded without its descendants."""
        rejected = set(self._rejected_branches())
        index = 0
        while index < len(self.nodes):
            node = self.nodes[index]
            is_excluded = node in rejected or self._unseen[index] or self._is_menu(node)
            if not is_excluded or node.tag in BLOCKS:
                yield node
            index = node.end if is_excluded else index + 1

    def _rejected_branches(self) -> Iterator[Node]:
        """Yield the siblings to drop along the path, starting at the core or its enclosing article or main element."""
        semantic_flags = (
            furniture.is_article(node) or furniture.is_main(node) for node in self.path
        )
        start_level = next(
            (level for level, is_semantic in enumerate(semantic_flags) if is_semantic),
            0,
        )
        for node in self.path[start_level:-1]:
            siblings = [
                sibling
                for sibling in dom.children(self.nodes, node.parent)
                if sibling is not node
            ]
            passing = {
                sibling
                for sibling in siblings
                if self._is_dense(sibling) or self._is_title(sibling, node)
            }
            has_unwrapped_text = any(
                sibling.tag not in _CONTAINER_TAGS for sibling in passing
            )
            failing = (sibling for sibling in siblings if sibling not in passing)
            yield from (
                sibling
                for sibling in failing
                if sibling.tag in _CONTAINER_TAGS or not has_unwrapped_text
            )

    def _is_dense(self, node: Node) -> bool:
        """Return whether the node meets the density threshold.

        A body without links is as dense as its article, so the threshold is capped to let a line of plain text pass.
        """
        density = self.densities.density[node.place]
        return density > 0 and density >= min(
            self.threshold, self.densities.line_density
        )

    def _is_title(self, branch: Node, content_node: Node) -> bool:
        """Return whether ``branch`` is a heading before ``content_node``. Headings are too short to pass on density."""
        is_heading = 2 * self._heading_chars[branch.place] > self._chars[branch.place]
        return (
            is_heading
            and branch.place < content_node.place
            and self.densities.plain_chars[branch.place] > 0
        )

    def _is_menu(self, node: Node) -> bool:
        """Return whether the node is below the threshold because of links or boilerplate rather than short lines."""
        index = node.place
        if self._is_dense(node) or not (
            node.tag in _CONTAINER_TAGS
            or node.tag in _LIST_TAGS
            or self._doubted[index]
        ):
            return False
        return (
            self.densities.plain_chars[index]
            <= (1 - _MENU_LINK_SHARE) * self._chars[index]
        )


def _iter_text_blocks(nodes: Iterable[Node]) -> Iterator[str]:
    """Join text nodes into blocks, splitting at block element boundaries and at consecutive line breaks."""
    fragments, block_ends, after_break = [], [], False
    for node in nodes:
        ends_block = node.tag in BLOCKS or node.tag == "br" and after_break
        while block_ends and block_ends[-1] <= node.place:
            ends_block = bool(block_ends.pop())
        if ends_block:
            yield "".join(fragments)
            fragments = []
        if node.tag in BLOCKS:
            block_ends.append(node.end)
        fragments.append(" " if node.tag == "br" else node.text)
        after_break = node.tag == "br" or after_break and not node.text.strip()
    yield "".join(fragments)
