"""Finding link tags, attributes and anchor text in HTML, as JVM expressions.

Pages are read as the flat token stream of the WHATWG standard; no tree is built. Every token
pattern also ends at the end of the page and never backtracks, so a scan takes linear time
whatever the markup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlgraph.functions.entities import decode_entities
from crawlgraph.functions.text import (
    REPLACEMENT_CHAR,
    ascii_lower,
    bind,
    find_all,
    contains_none_of,
    map_matches,
    replace,
    trim_space,
)

# Besides anchors, the tags that link: the attribute with the URL and the one that describes the link.
RESOURCE_ATTRIBUTES = {
    "link": ("href", "rel"),
    "script": ("src", "type"),
    "form": ("action", "method"),
    "area": ("href", "alt"),
}
RESOURCE_TAGS = tuple(RESOURCE_ATTRIBUTES)
LINK_TAGS = ("a", *RESOURCE_TAGS)
# The link store keeps this much of an anchor's text.
ANCHOR_TEXT_BYTES = 256

# Elements whose content holds no tags, besides script and plaintext. Only the first kind has entities.
_ESCAPABLE_TEXT_TAGS = ("title", "textarea")
_RAW_TEXT_TAGS = ("style", "noscript", "iframe", "noembed", "noframes", "xmp")

# The tokens. A tag that the end of the page cuts short is still consumed, but is no start tag.
_SPACE = r"\t\n\f\r "
_NAME_END = rf"(?=[{_SPACE}/>])"
_EQUALS = rf"[{_SPACE}]*=[{_SPACE}]*"
_ATTRIBUTE = rf"""[^{_SPACE}/>][^{_SPACE}/>=]*(?:{_EQUALS}(?:"[^"]*"?|'[^']*'?|[^{_SPACE}>]*))?"""
_ATTRIBUTE_SEPARATOR = rf"[{_SPACE}/]*"
_ATTRIBUTES = rf"(?:{_ATTRIBUTE_SEPARATOR}{_ATTRIBUTE})*+{_ATTRIBUTE_SEPARATOR}"
_TAG = rf"</?[a-z][^{_SPACE}/>]*(?:>|{_ATTRIBUTES}>?)"
# Doctypes, processing instructions and malformed end tags are read as comments too.
_COMMENT = r"<!--(?:-?>|(?:[^-]+|-(?!-!?>))*+(?:--!?>)?)|<(?:[!?]|/(?![a-z]))[^>]*>?"
_TEXT = r"(?:[^<]+|<(?![a-z!?/]))++"


def _tag_open_pattern(*names: str) -> str:
    """Match the start of a tag with one of the names. Most tags are ruled out by their first letter."""
    return rf"<(?=[{''.join(sorted({name[0] for name in names}))}])(?:{'|'.join(names)}){_NAME_END}"


def _start_tag_pattern(*names: str) -> str:
    """Match a complete start tag with one of the names."""
    return f"{_tag_open_pattern(*names)}{_ATTRIBUTES}>"


# Inside "<!--" in a script, a nested "<script" makes the next "</script" part of the content.
_SCRIPT_END = rf"</script{_NAME_END}"
_IN_SCRIPT_COMMENT = rf"[^<-]+|(?!-->|{_SCRIPT_END})[<-]"
_NESTED_SCRIPT = rf"<script{_NAME_END}(?:{_IN_SCRIPT_COMMENT})*+(?:{_SCRIPT_END})?"
_SCRIPT_CONTENT = rf"(?:[^<]+|<!(?=--)(?:{_NESTED_SCRIPT}|{_IN_SCRIPT_COMMENT})*+|(?!{_SCRIPT_END})<)*+"

_TEXT_ONLY_TAGS = ("script", "plaintext", *_ESCAPABLE_TEXT_TAGS, *_RAW_TEXT_TAGS)
_TEXT_ONLY_CONTENT = {
    name: rf"(?:[^<]+|<(?!/{name}{_NAME_END}))*+" for name in _TEXT_ONLY_TAGS
} | {
    "script": _SCRIPT_CONTENT,
    "plaintext": ".*",
}
_TEXT_ONLY_ELEMENT = "|".join(
    _start_tag_pattern(name) + content for name, content in _TEXT_ONLY_CONTENT.items()
)
_TEXT_ONLY_OPEN = _tag_open_pattern(*_TEXT_ONLY_TAGS)
_LINK_OPEN = _tag_open_pattern(*LINK_TAGS)
_ANCHOR_CLOSE = rf"</a{_NAME_END}"

# Any one token; a start tag takes its text-only content along.
_TOKEN = (
    rf"(?:(?!{_TEXT_ONLY_OPEN}){_TAG}|{_TEXT}|{_COMMENT}|{_TEXT_ONLY_ELEMENT}|{_TAG})"
)


def _tokens_before_pattern(stop: str) -> str:
    """Match whole tokens up to the first that starts with ``stop``."""
    return rf"(?:[^<]+|(?!{stop}){_TOKEN})*+"


# The empty second group is set only by a script tag, and then lets the match skip the script's content.
_ANCHOR_SPAN = (
    rf"{_start_tag_pattern('a')}{_tokens_before_pattern(_ANCHOR_CLOSE)}(?:{_TAG})?"
)
_RESOURCE_SPAN = _start_tag_pattern("script()", *RESOURCE_TAGS)
_SPANS = rf"(?is)\G{_tokens_before_pattern(_LINK_OPEN)}({_ANCHOR_SPAN}|{_RESOURCE_SPAN})(?:\2{_SCRIPT_CONTENT})?"
_PIECES = rf"(?is)\G{_TOKEN}{_tokens_before_pattern(_start_tag_pattern(*LINK_TAGS))}"

# For reading a page in pieces. A token's end is certain once more characters stand behind it than an end tag has.
# CLOSED_MARKUP is the longest start of a page after which no token and no anchor is open, whatever follows.
_SOME_TEXT = r"[^<]{1,4096}|<(?![a-z!?/])"
_CERTAIN = "(?=.{16})"
CLOSED_MARKUP = rf"(?is)(?:(?>{_SOME_TEXT}|{_ANCHOR_SPAN}|{_TOKEN}){_CERTAIN})*+"
TAGLESS_START = rf"(?is)<!--|{_start_tag_pattern(*_TEXT_ONLY_TAGS)}"

# An anchor with so plain an href, or none, becomes a link on any page that has a host. Once it has more letters
# outside entities than are stored of its text, it is full: the filling up to its end tag can change nothing.
_SAFE_URL = r"""(?:https?://[a-z0-9.-]++(?![^/"' >])|(?!//))[a-z0-9/._?=-]*+"""
_SAFE_HREF = rf"""href=(?:"{_SAFE_URL}"|'{_SAFE_URL}'|(?=[a-z/]){_SAFE_URL}(?=[ >]))"""
_SAFE_ANCHOR = rf"{_tag_open_pattern('a')}(?:{_ATTRIBUTE_SEPARATOR}(?!href){_ATTRIBUTE})*+{_ATTRIBUTE_SEPARATOR}(?:{_SAFE_HREF}{_ATTRIBUTES})?>"
_ANCHOR_TEXT_LETTER = rf"(?:[^<&a-z]+|(?=[<&])(?!{_ANCHOR_CLOSE}){_TOKEN})*+[a-z]"
_UP_TO_SAFE_ANCHOR = (
    _tokens_before_pattern(f"{_SAFE_ANCHOR}|{_ANCHOR_CLOSE}") + _SAFE_ANCHOR
)
ANCHOR_AT_TEXT_LIMIT = (
    f"(?is){_UP_TO_SAFE_ANCHOR}(?:{_ANCHOR_TEXT_LETTER}){{{ANCHOR_TEXT_BYTES}}}+"
)
ANCHOR_CONTENT = rf"(?is)(?:(?!{_ANCHOR_CLOSE})(?>{_SOME_TEXT}|{_TOKEN}){_CERTAIN})*+"

# Most spans hold one link tag, are closed, and have one URL attribute whose quoted value needs no
# cleaning and has no entity but "&amp;". This captures the value from such a span.
_URL_ATTRIBUTES = {"a": "href"} | {
    tag: attributes[0] for tag, attributes in RESOURCE_ATTRIBUTES.items()
}
_NO_URL_ATTRIBUTES = rf"(?:{_ATTRIBUTE_SEPARATOR}(?!{'|'.join(sorted(set(_URL_ATTRIBUTES.values())))}){_ATTRIBUTE})*+{_ATTRIBUTE_SEPARATOR}"
_UP_TO_URL = "|".join(
    f"{tag} {_NO_URL_ATTRIBUTES}{name}" for tag, name in _URL_ATTRIBUTES.items()
)
_PLAIN_SPAN = (
    rf"""(?i)\A<(?:{_UP_TO_URL})="((?-i:['-~]+|[!#$%]|&amp;)++)"{_NO_URL_ATTRIBUTES}>"""
    rf"(?:[^<]+|(?!{_LINK_OPEN})<)*+(?<=>)\z"
)

# Most anchors hold only ordinary tags and text that needs no decoding. Each match captures one such run, trimmed.
_PLAIN_TEXT_RUNS = (
    rf"(?i)\G(?:[{_SPACE}]+|(?!{_TEXT_ONLY_OPEN}){_TAG})*+"
    rf"(?:\z|(?![\s\p{{Z}}\x85])((?>[^<&\r]*[^<&\s]))(?<![\p{{Z}}\x85])[{_SPACE}]*(?:</a>|(?=<)))"
)


def extract_link_spans(html: Column) -> Column:
    """Return the stretches of a page that can yield links, in document order.

    A span is one resource tag, or reaches from an anchor tag through the next ``</a>``. It ends in
    ``>`` unless it is an anchor that is never closed.
    """
    return find_all(F.concat(html, F.lit("\n")), _SPANS, 1)


def split_span(span: Column) -> Column:
    """Cut a span before each of its link tags."""
    return find_all(span, _PIECES)


def extract_plain_span_url(span: Column) -> Column:
    """Return the URL of a span in one step if it is of the usual, simple kind, and else empty text."""
    return replace(F.regexp_extract(span, _PLAIN_SPAN, 1), "&amp;", "&")


def extract_meta_tags(html: Column) -> Column:
    """Return the complete ``meta`` tags that stand outside comments and other tags."""
    others = rf"(?:{_TEXT}|{_COMMENT}|(?!<meta{_NAME_END}){_TAG})*+"
    return find_all(html, rf"(?is)\G{others}({_start_tag_pattern('meta')})", 1)


def extract_tag_name(markup: Column) -> Column:
    """Return the lower-case name of the tag that ``markup`` starts with."""
    usual = (F.when(markup.startswith(f"<{name} "), name) for name in LINK_TAGS)
    return F.coalesce(
        *usual, ascii_lower(F.regexp_extract(markup, r"\A<([A-Za-z]+)", 1))
    )


def extract_raw_attribute(markup: Column, name: str, last: bool = False) -> Column:
    """Return the undecoded value of the first or ``last`` attribute ``name`` of a start tag; empty if absent."""
    named = rf"{name}[{_SPACE}/>=]"
    others = (
        rf"(?:{_ATTRIBUTE_SEPARATOR}(?!{named}){_ATTRIBUTE})*+{_ATTRIBUTE_SEPARATOR}"
    )
    repeats = rf"(?:(?>{_ATTRIBUTE}){others}(?={named}))*+" if last else ""
    value = rf"""["']?+((?<=")[^"]*|(?<=')[^']*|[^{_SPACE}>]*)"""
    return F.regexp_extract(
        markup, rf"(?is)\A<[a-z]++{others}{repeats}{name}{_EQUALS}{value}", 1
    )


def decode_attribute(raw: Column) -> Column:
    """Decode a :func:`raw_attribute` value."""

    def decoded(value: Column) -> Column:
        text = decode_entities(
            replace(_normalize_newlines(value), "\0", REPLACEMENT_CHAR),
            in_attribute=True,
        )
        return F.when(contains_none_of(value, r"&\r\x00"), value).otherwise(text)

    return bind(raw, decoded)


def extract_anchor_text(markup: Column) -> Column:
    """Return the text of an anchor element: its text runs, each decoded twice and trimmed, without separators."""
    runs = map_matches(
        _normalize_newlines(markup), f"(?is){_TOKEN}", _extract_token_text
    )
    # Where the plain runs end early, the rest of the markup is left over, and with it the closing tag.
    plain = F.regexp_replace(markup, _PLAIN_TEXT_RUNS, "$1")
    return bind(plain, lambda text: F.when(text.endswith(">"), runs).otherwise(text))


def _extract_token_text(token: Column) -> Column:
    """Return what one token adds to anchor text. Raw text has no entities of its own, so it is decoded only once."""
    is_text = ~token.rlike(r"\A<[A-Za-z!?/]")
    content = replace(
        F.regexp_replace(token, rf"(?is)\A{_TAG}", ""), "\0", REPLACEMENT_CHAR
    )
    passes = F.when(
        is_text | extract_tag_name(token).isin(*_ESCAPABLE_TEXT_TAGS), 2
    ).otherwise(1)
    run = F.when(is_text, token).otherwise(content)
    decoded = F.aggregate(
        F.array_repeat(F.lit(0), passes), run, lambda text, _: decode_entities(text)
    )
    return F.when(
        is_text | token.rlike(rf"(?i)\A{_TEXT_ONLY_OPEN}"), trim_space(decoded)
    )


def _normalize_newlines(text: Column) -> Column:
    return F.regexp_replace(text, r"\r\n?", "\n")
