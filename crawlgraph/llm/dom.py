"""Parse HTML into a flat list of nodes in document order, so any nesting depth can be handled without recursion."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

TEXT = "#text"

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
    """.split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tag -> (elements it implicitly closes, scope boundaries that prevent this when open inside that element).
_IMPLIED_END_TAGS = {
    "a": (("a",), ("table",)),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "option": (("option",), ("select",)),
}
# End tag patterns for raw text elements, whose content is neither markup nor visible text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in (
        "iframe",
        "noembed",
        "noframes",
        "noscript",
        "script",
        "style",
        "textarea",
        "title",
    )
}

# Unterminated markup matches to the end of the page, which avoids repeatedly rescanning the input.
_MARKUP = re.compile(
    r"""<(?: !--(?: -?> | .*?(?:--!?>|\Z) )
           | (/?)([A-Za-z][^\s/>]*)( (?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )* )>?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Truncate numeric references: no valid code point has eight digits, and Python rejects ints with thousands of digits.
_LONG_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Node:
    """An element or text node. ``place`` is its index in the node list, and its subtree is ``nodes[place:end]``."""

    tag: str
    attributes: dict[str, str]
    parent: Node | None
    place: int
    end: int
    text: str = ""


def parse(html: str) -> list[Node]:
    """Parse possibly malformed HTML into nodes, decoding character references. The first node is the ``body``."""
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP.search(html, pos):
        builder.add_text(html[pos : match.start()])
        (is_end_tag, tag, attributes), pos = match.groups(), match.end()
        if is_end_tag:
            builder.end(tag.lower())
        elif tag and tag.lower() not in _RAW_TEXT_END_PATTERNS:
            builder.start(tag.lower(), attributes)
        elif tag and not attributes.endswith("/"):
            pos = _RAW_TEXT_END_PATTERNS[tag.lower()].search(html, pos).start()
    builder.add_text(html[pos:])
    builder.close_from(0)
    return builder.nodes


def children(nodes: list[Node], parent: Node) -> list[Node]:
    child_nodes, index = [], parent.place + 1
    while index < parent.end:
        child_nodes.append(nodes[index])
        index = nodes[index].end
    return child_nodes


def totals(nodes: list[Node], values: Iterable[float]) -> list[float]:
    """Sum the per-node values over each subtree."""
    sums = list(values)
    for node in nodes[:0:-1]:
        sums[node.parent.place] += sums[node.place]
    return sums


def propagate_ancestor_max(nodes: list[Node], values: Iterable[float]) -> list[float]:
    """Return, for each node, the maximum value (or flag) over the node and its ancestors."""
    maxima = list(values)
    for node in nodes[1:]:
        if maxima[node.parent.place] > maxima[node.place]:
            maxima[node.place] = maxima[node.parent.place]
    return maxima


class _TreeBuilder:
    """Builds the node list, tracking the stack of ``open`` elements and the stack ``depths`` of each open tag."""

    def __init__(self) -> None:
        self.nodes = [Node("body", {}, None, 0, 1)]
        self.open = self.nodes.copy()
        self.depths: dict[str, list[int]] = defaultdict(list, body=[0])

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCKS:
            self._close(("p",), ("button", "object", "template"))
            if self.open[-1].tag in HEADINGS and (tag == "p" or tag in HEADINGS):
                self.close_from(len(self.open) - 1)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        node = self._add(
            tag,
            {
                name.lower(): "".join(value)
                for name, *value in reversed(_ATTRIBUTE.findall(attributes))
            },
        )
        if tag not in _VOID_TAGS and not (
            attributes.endswith("/") and tag not in BLOCKS and tag != "a"
        ):
            self.depths[tag].append(len(self.open))
            self.open.append(node)

    def end(self, tag: str) -> None:
        if tag in ("html", "head", "body") or not self.depths[tag]:
            return
        self._close((tag,), () if tag == "table" else ("table",))

    def add_text(self, text: str) -> None:
        if text:
            self._add(TEXT, {}).text = (
                unescape(_LONG_NUMERIC_CHAR_REF.sub(r"&#\1", text))
                if "&" in text
                else text
            )

    def close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            node = self.open.pop()
            node.end = len(self.nodes)
            self.depths[node.tag].pop()

    def _add(self, tag: str, attributes: dict[str, str]) -> Node:
        self.nodes.append(
            Node(tag, attributes, self.open[-1], len(self.nodes), len(self.nodes) + 1)
        )
        return self.nodes[-1]

    def _close(self, tags: tuple[str, ...], scope_boundaries: tuple[str, ...]) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_boundaries):
            self.close_from(depth)

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            [self.depths[tag][-1] for tag in tags if self.depths[tag]], default=0
        )
