"""Link and marker extraction for non-archive inputs: decoded pages and raw hrefs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgraph.functions.html import LINK_TAGS
from crawlgraph.functions.links import KEEP, is_secure_link, format_extras
from crawlgraph.functions.text import scrub_utf8
from crawlgraph.operators.events import (
    LINK,
    LINK_STORE_RULES,
    Rules,
    extract_page_events,
)
from crawlgraph.operators.urls import classify_hrefs, link_target
from crawlgraph.schema import MARKER_COLUMNS


def extract_links(
    pages: DataFrame,
    keep: Sequence[str] = (),
    tags: Sequence[str] = LINK_TAGS,
    rules: Rules = LINK_STORE_RULES,
) -> DataFrame:
    """Extract links from pages (``url``, ``html``), passing through the columns listed in ``keep``.

    ``pos`` indexes all links on a page in document order, including those filtered out by ``tags``.
    """
    if unknown_tags := set(tags) - set(LINK_TAGS):
        raise ValueError(
            f"{sorted(unknown_tags)} are not among the link tags {LINK_TAGS}"
        )
    events = extract_page_events(pages, F.lit(None), F.lit(None), keep, rules)
    link_events = events.where((F.col("kind") == LINK) & F.col("tag").isin(*tags))
    return link_events.select(
        *keep, "pos", "tag", "link", "fragment", "secure", "extras"
    )


def hrefs_to_markers(raw_links: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert rows of ``date``, ``data_origin``, ``page_url``, ``tag``, ``href`` and binary ``extras`` to markers."""
    marker_columns = link_target() | {
        "secure": is_secure_link(F.col("secure"), F.col("cleaned")),
        "extras": format_extras(F.col("tag"), F.coalesce("extras", F.lit(b""))),
    }
    return (
        classify_hrefs(raw_links)
        .where(F.col("verdict") == KEEP)
        .withColumns(marker_columns)
        .select(*keep, *MARKER_COLUMNS)
    )


def scrub_invalid_utf8(df: DataFrame, column: str) -> DataFrame:
    """Add ``scrubbed`` (``column`` with invalid UTF-8 bytes removed) and the ``removed_bytes`` count."""
    raw_bytes = F.coalesce(F.col(column).cast("binary"), F.lit(b""))
    scrubbed = df.withColumn("scrubbed", scrub_utf8(raw_bytes))
    return scrubbed.withColumn(
        "removed_bytes", F.octet_length(raw_bytes) - F.octet_length("scrubbed")
    )
