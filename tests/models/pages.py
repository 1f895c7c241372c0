"""Reference HTML tokenizer and link extractor, following the WHATWG tokenizer states."""

import re
from html.entities import html5

from tests.models import urls

HTML_WHITESPACE = "\t\n\f "
RESOURCE_ATTRIBUTES = {
    "link": ("href", "rel"),
    "script": ("src", "type"),
    "form": ("action", "method"),
    "area": ("href", "alt"),
}
RAW_TEXT_TAGS = (
    "script style title textarea noscript iframe noembed noframes xmp plaintext".split()
)


def decode_numeric_entity(codepoint):
    if codepoint == 0 or codepoint > 0x10FFFF or 0xD800 <= codepoint <= 0xDFFF:
        return "\N{REPLACEMENT CHARACTER}"
    return (
        bytes([codepoint]).decode("cp1252", "ignore") or chr(codepoint)
        if 0x80 <= codepoint <= 0x9F
        else chr(codepoint)
    )


def unescape(text, in_attribute=False):
    output, *parts = text.split("&")
    for part in parts:
        numeric_match = re.match("#(?:([0-9]+)|[xX]([0-9A-Fa-f]+));?", part)
        name = next((part[:n] for n in range(33, 0, -1) if part[:n] in html5), None)
        if numeric_match:
            output += (
                decode_numeric_entity(
                    int(numeric_match[1])
                    if numeric_match[1]
                    else int(numeric_match[2], 16)
                )
                + part[numeric_match.end() :]
            )
        elif name and not (
            in_attribute
            and name[-1] != ";"
            and re.match("[A-Za-z0-9=]", part[len(name) :])
        ):
            output += html5[name] + part[len(name) :]
        else:
            output += "&" + part
    return output


def replace_nul(text):
    return text.replace("\0", "\N{REPLACEMENT CHARACTER}")


def parse_tag(html, pos):
    """Return the name, attributes and end offset of the tag whose name starts at ``pos``.

    Raises IndexError if the tag is truncated.
    """

    def consume_while(predicate):
        nonlocal pos
        start = pos
        while predicate(html[pos]):
            pos += 1
        return html[start:pos]

    name, attributes = (
        consume_while(lambda c: c not in HTML_WHITESPACE + "/>").lower(),
        [],
    )
    while (
        consume_while(lambda c: c in HTML_WHITESPACE + "/") is not None
        and html[pos] != ">"
    ):
        pos += 1
        key, value = (
            html[pos - 1] + consume_while(lambda c: c not in HTML_WHITESPACE + "/>="),
            "",
        )
        consume_while(lambda c: c in HTML_WHITESPACE)
        if html[pos] == "=":
            pos += 1
            consume_while(lambda c: c in HTML_WHITESPACE)
            if html[pos] in "\"'":
                pos += 1
                value = consume_while(html[pos - 1].__ne__)
                pos += 1
            else:
                value = consume_while(lambda c: c not in HTML_WHITESPACE + ">")
        attributes.append(
            (key.lower(), unescape(replace_nul(value), in_attribute=True))
        )
    return name, attributes, pos + 1


def find_raw_text_end(html, pos, name):
    def matches_tag(tag):
        return html[pos : pos + len(tag)].lower() == tag and html[
            pos + len(tag) : pos + len(tag) + 1
        ] in (*HTML_WHITESPACE, "/", ">")

    escape_level = 0
    while pos < len(html):
        if name != "plaintext" and html[pos] == "<" and matches_tag("</" + name):
            if escape_level < 2:
                break
            escape_level = 1
        elif name == "script":
            if (
                escape_level == 0
                and html.startswith("<!--", pos)
                or escape_level == 1
                and matches_tag("<script")
            ):
                escape_level += 1
            elif html.startswith("-->", pos):
                escape_level = 0
        pos += 1
    return pos


def tokens(html):
    html = html.replace("\r\n", "\n").replace("\r", "\n")
    pos = 0
    while markup_match := re.compile("<[A-Za-z!?/]").search(html, pos):
        yield "text", unescape(html[pos : markup_match.start()]), None
        pos = markup_match.start()
        if tag_match := re.compile("<(/?)[A-Za-z]").match(html, pos):
            try:
                name, attributes, pos = parse_tag(html, tag_match.end() - 1)
            except IndexError:
                return
            yield "end" if tag_match[1] else "start", name, attributes
            if not tag_match[1] and name in RAW_TEXT_TAGS:
                end = find_raw_text_end(html, pos, name)
                text, pos = replace_nul(html[pos:end]), end
                yield "text", (
                    unescape(text) if name in ("title", "textarea") else text
                ), None
        else:
            comment_pattern = (
                r"<!---?>|<!--.*?--!?>" if html.startswith("<!--", pos) else "[^>]*>"
            )
            comment_match = re.compile(comment_pattern, re.DOTALL).match(html, pos)
            pos = comment_match.end() if comment_match else len(html)


def classify_href(tag, href, base_url):
    """Return the sanitized href, its verdict, the resolved link and the fragment."""
    href = urls.sanitize(href) if tag == "a" else (href or "").strip(urls.WHITESPACE)
    link, fragment = urls.resolve(base_url, href)
    if tag == "a":
        verdict = (
            "skip"
            if href.startswith(("javascript:", "#"))
            else "keep" if link else "log"
        )
    else:
        verdict = "keep" if href and link else "skip"
    return href, verdict, link, fragment


def find_links(html, base_url):
    """Return the links as (tag, href, link, fragment, extras), and the anchor hrefs that failed to resolve."""
    links = []
    invalid_hrefs = []
    open_anchor = None
    anchor_text = ""
    for token_type, data, attributes in tokens(html):
        if open_anchor:
            if token_type == "text":
                anchor_text += unescape(data).strip(urls.WHITESPACE)
            elif (token_type, data) == ("end", "a"):
                links.append(
                    (
                        *open_anchor,
                        urls.drop_invalid_utf8(urls.to_bytes(anchor_text)[:256]),
                    )
                )
                open_anchor, anchor_text = None, ""
        elif (token_type, data) == ("start", "a"):
            href, verdict, link, fragment = classify_href(
                "a", dict(reversed(attributes)).get("href"), base_url
            )
            if verdict == "keep":
                open_anchor = ("a", href, link, fragment)
            elif verdict == "log":
                invalid_hrefs.append(urls.drop_invalid_utf8(href))
        elif token_type == "start" and data in RESOURCE_ATTRIBUTES:
            raw_href, extras = (
                dict(attributes).get(name, "") for name in RESOURCE_ATTRIBUTES[data]
            )
            href, verdict, link, fragment = classify_href(data, raw_href, base_url)
            if verdict == "keep":
                links.append(
                    (data, href, link, fragment, urls.drop_invalid_utf8(extras))
                )
    return links, invalid_hrefs
