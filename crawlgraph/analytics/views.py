"""Shared predicates and views for analysing the link store.

* A *visit* is a marker with an empty link, and a *capture* is a visit with status 200.
* An *anchor* is a link marker with tag ``a``.
* A page is *live* if its latest visit is a capture.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgraph.functions.urls import url_host
from crawlgraph.operators.planning import with_columns_evaluated_once
from crawlgraph.operators.skew import lookup

REDIRECT_STATUSES = ("301", "302", "303", "307", "308")
PERMANENT_REDIRECT_STATUSES = ("301", "308")
# Tags whose links a user can follow.
HYPERLINK_TAGS = ("a", "area")


def is_visit() -> Column:
    return F.col("link") == ""


def is_link() -> Column:
    return F.col("link") != ""


def is_capture() -> Column:
    return is_visit() & (F.col("tag") == "200")


def is_redirect() -> Column:
    return is_visit() & F.col("tag").isin(*REDIRECT_STATUSES) & (F.col("extras") != "")


def is_anchor() -> Column:
    return is_link() & (F.col("tag") == "a")


def is_hyperlink() -> Column:
    return is_link() & F.col("tag").isin(*HYPERLINK_TAGS)


def is_error_status(status: Column) -> Column:
    return status.rlike(r"\A[45][0-9]{2}\z")


def latest_visit() -> Column:
    """Aggregate visits to a struct with the latest ``tag`` and ``extras``, breaking ties by the smallest values."""
    return F.min(F.struct(F.bitwise_not("date").alias("age"), "tag", "extras"))


def latest_visits(markers: DataFrame) -> DataFrame:
    """Return ``source``, ``date``, ``status`` and ``redirect_to`` of each page's latest visit."""
    pages = (
        markers.where(is_visit())
        .groupBy("source")
        .agg(F.max("date").alias("date"), latest_visit().alias("last"))
    )
    return pages.select(
        "source",
        "date",
        F.col("last.tag").alias("status"),
        F.col("last.extras").alias("redirect_to"),
    )


def live_pages(latest_visits_df: DataFrame) -> DataFrame:
    """Return ``source`` and ``date`` of the :func:`latest_visits` that are captures."""
    return latest_visits_df.where(F.col("status") == "200").select("source", "date")


def get_latest_captures(markers: DataFrame) -> DataFrame:
    """Return ``source`` and ``date`` of each page's latest capture, ignoring later visits with other statuses."""
    return (
        markers.where(is_capture()).groupBy("source").agg(F.max("date").alias("date"))
    )


def get_capture_links(
    links: DataFrame, captures: DataFrame, *columns: str, join: Callable = lookup
) -> DataFrame:
    """Join the given link ``columns`` to ``captures`` on ``source`` and ``date``, and deduplicate the result."""
    return join(
        links.select("source", "date", *columns), captures, ["source", "date"]
    ).distinct()


def get_cross_host_links(markers: DataFrame, tag: str = "a") -> DataFrame:
    """Return links with the given ``tag`` that point to another host, adding ``from_host`` and ``to_host``."""
    source, link, from_host, to_host = (
        F.col(name) for name in ("source", "link", "from_host", "to_host")
    )
    links = with_columns_evaluated_once(
        markers.where(F.col("tag") == tag),
        from_host=url_host(source),
        to_host=url_host(link),
    )
    return links.where((from_host != "") & (to_host != "") & (from_host != to_host))


def with_host(df: DataFrame, url_column: str = "source") -> DataFrame:
    """Add a ``host`` column parsed from ``url_column``, dropping rows whose URL has no host."""
    return with_columns_evaluated_once(df, host=url_host(F.col(url_column))).where(
        F.col("host") != ""
    )


def get_page_edges(markers: DataFrame) -> DataFrame:
    """Return the distinct ``source`` and ``link`` pairs of anchors, excluding self-links."""
    return (
        markers.where(is_anchor() & (F.col("link") != F.col("source")))
        .select("source", "link")
        .distinct()
    )


def get_crawl_edges(markers: DataFrame) -> DataFrame:
    """Return the hyperlink and redirect edges a crawler can follow, as ``source``, ``target`` and ``date``."""
    target = F.when(is_visit(), F.col("extras")).otherwise(F.col("link"))
    return markers.where(is_hyperlink() | is_redirect()).select(
        "source", target.alias("target"), "date"
    )
