"""Link extraction rules: which tags of a page become links, and what is stored for each.

A page's links are built as a single array within its row, so numbering them and dropping the tags
nested in an anchor require neither a shuffle nor a window function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlgraph.functions.html import (
    ANCHOR_TEXT_BYTES,
    RESOURCE_ATTRIBUTES,
    extract_anchor_text,
    decode_attribute,
    extract_link_spans,
    extract_plain_span_url,
    extract_raw_attribute,
    split_span,
    extract_tag_name,
)
from crawlgraph.functions.text import bind, scrub_utf8, trim_space
from crawlgraph.functions.urls import is_url, is_resolvable, sanitize_url

KEEP, SKIP, LOG = "keep", "skip", "log"


def clean_href(tag: Column, href: Column) -> Column:
    """Sanitize the href of an anchor, or just trim it for other tags. Null becomes an empty string."""

    def clean_value(text: Column) -> Column:
        is_visible_ascii = text.rlike(r"\A(?>[!-~]*)\z")
        return (
            F.when(is_visible_ascii, text)
            .when(tag == "a", sanitize_url(text))
            .otherwise(trim_space(text))
        )

    return bind(F.coalesce(href, F.lit("")), clean_value)


def classify_href(tag: Column, href: Column, base: Column) -> Column:
    """Classify a cleaned ``href`` as kept, skipped or logged as an error. ``base`` is the page's ``url_base``."""
    is_anchor = tag == "a"
    should_skip = F.when(is_anchor, _is_in_page_href(href)).otherwise(href == "")
    return (
        F.when(should_skip, SKIP)
        .when(is_resolvable(base, href), KEEP)
        .when(is_anchor, LOG)
        .otherwise(SKIP)
    )


def is_secure_page(url: Column) -> Column:
    """Return whether a sanitized page URL uses HTTPS. The normalized URL does not retain this information."""
    return url.startswith("https")


def is_secure_link(secure_page: Column, href: Column) -> Column:
    """Return whether a link is secure, meaning that either its page or its href uses HTTPS."""
    return secure_page | href.startswith("https:")


def extract_link_description(tag: Column, markup: Column) -> Column:
    """Return the text of an anchor, or the description attribute of any other link tag."""
    return F.when(tag == "a", extract_anchor_text(markup)).otherwise(
        decode_attribute(_extract_resource_attribute(tag, markup, 1))
    )


def format_extras(tag: Column, description: Column) -> Column:
    """Convert a link's description bytes to valid UTF-8, truncating anchor text to ``ANCHOR_TEXT_BYTES``."""
    max_bytes = F.when(tag == "a", ANCHOR_TEXT_BYTES).otherwise(2**31 - 1)
    return scrub_utf8(F.substring(description, 1, max_bytes))


def make_tag_struct(
    markup: Column, tag: Column, href: Column, verdict: Column
) -> Column:
    return F.struct(
        tag.alias("tag"),
        href.alias("href"),
        verdict.alias("verdict"),
        markup.alias("markup"),
    )


def extract_page_links(html: Column, base: Column) -> Column:
    """Return a page's link tags in document order, except those nested in a kept anchor. ``base`` is its ``url_base``.

    Each is a struct of ``tag``, cleaned ``href``, ``verdict`` and the ``markup`` for :func:`extract_link_description`.
    """

    def classify_tag(markup: Column, tag: Column) -> Column:
        raw_href = F.when(tag == "a", extract_raw_attribute(markup, "href")).otherwise(
            _extract_resource_attribute(tag, markup, 0)
        )
        href = clean_href(tag, decode_attribute(raw_href))
        return bind(
            href,
            lambda cleaned: make_tag_struct(
                markup, tag, cleaned, classify_href(tag, cleaned, base)
            ),
        )

    def extract_span_links(span: Column, plain_url: Column) -> Column:
        use_fast_path = (
            (plain_url != "")
            & ~_is_in_page_href(plain_url)
            & (base["origin"] != "")
            & is_url(plain_url)
        )
        tags = F.transform(
            split_span(span),
            lambda markup: bind(
                extract_tag_name(markup), lambda tag: classify_tag(markup, tag)
            ),
        )
        single_link = F.array(
            make_tag_struct(span, extract_tag_name(span), plain_url, F.lit(KEEP))
        )
        return F.when(use_fast_path, single_link).otherwise(
            bind(tags, _filter_visible_tags)
        )

    links_per_span = F.transform(
        extract_link_spans(html),
        lambda span: bind(
            extract_plain_span_url(span), lambda url: extract_span_links(span, url)
        ),
    )
    return F.flatten(links_per_span)


def _is_in_page_href(href: Column) -> Column:
    return href.startswith("javascript:") | href.startswith("#")


def _filter_visible_tags(tags: Column) -> Column:
    """Merge the tags after a span's first kept anchor into its markup, and drop that anchor if it is unclosed."""
    is_closed = F.element_at(tags, -1)["markup"].endswith(">")

    def merge_into_anchor(position: Column) -> Column:
        preceding = F.slice(tags, 1, position - 1)
        markup = F.array_join(F.slice(tags["markup"], position, F.size(tags)), "")
        anchor = F.element_at(tags, position).withField("markup", markup)
        return (
            F.when(position == 0, tags)
            .when(is_closed, F.concat(preceding, F.array(anchor)))
            .otherwise(preceding)
        )

    kept_anchor_mask = F.transform(
        tags, lambda link: (link["tag"] == "a") & (link["verdict"] == KEEP)
    )
    return bind(F.array_position(kept_anchor_mask, True).cast("int"), merge_into_anchor)


def _extract_resource_attribute(tag: Column, markup: Column, index: int) -> Column:
    """Return the raw URL (``index`` 0) or description (1) of a resource tag, using the last of any duplicates."""
    return F.coalesce(
        *(
            F.when(
                tag == name, extract_raw_attribute(markup, attributes[index], last=True)
            )
            for name, attributes in RESOURCE_ATTRIBUTES.items()
        )
    )
