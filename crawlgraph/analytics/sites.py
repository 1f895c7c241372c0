"""Site structure analysis: embedded scripts, forms and navigation links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgraph.analytics.views import (
    get_cross_host_links,
    is_anchor,
    get_capture_links,
    get_latest_captures,
    with_host,
)
from crawlgraph.functions.dates import utc_year
from crawlgraph.functions.urls import url_host
from crawlgraph.operators.skew import lookup


def count_third_party_scripts(markers: DataFrame) -> DataFrame:
    """Count the hosts and pages that embed scripts from each third-party host, per year.

    ``reach`` is the fraction of that year's crawled hosts that embed a script from the host.
    """
    year = utc_year(F.col("date")).alias("year")
    embed_counts = (
        get_cross_host_links(markers, "script")
        .groupBy(year, F.col("to_host").alias("script_host"))
        .agg(
            F.count_distinct("from_host").alias("hosts"),
            F.count_distinct("source").alias("pages"),
            F.count_distinct("link").alias("scripts"),
        )
    )
    hosts_per_year = (
        with_host(markers).groupBy(year).agg(F.count_distinct("host").alias("crawled"))
    )
    return (
        lookup(embed_counts, hosts_per_year, "year")
        .withColumn("reach", F.col("hosts") / F.col("crawled"))
        .drop("crawled")
    )


def find_insecure_forms(markers: DataFrame) -> DataFrame:
    """Find unencrypted POST forms in each page's latest capture, grouped by host and ``action``."""
    insecure_forms = markers.where(
        (F.col("tag") == "form")
        & ~F.col("secure")
        & F.col("extras").rlike(r"(?i)\A *post *\z")
    )
    action_host = url_host(F.col("action"))
    return (
        with_host(
            get_capture_links(insecure_forms, get_latest_captures(markers), "link")
        )
        .groupBy("host", F.col("link").alias("action"))
        .agg(F.count("*").alias("pages"), F.max("date").alias("last_seen"))
        .where(action_host != "")
        .withColumn("cross_host", action_host != F.col("host"))
    )


def find_sitewide_links(
    markers: DataFrame, min_pages: int = 5, min_percent: int = 80
) -> DataFrame:
    """Find anchors that appear in the latest captures of at least ``min_percent`` percent of a host's pages."""
    pages = with_host(get_latest_captures(markers))
    page_counts = (
        pages.groupBy("host")
        .agg(F.count("*").alias("host_pages"))
        .where(F.col("host_pages") >= min_pages)
    )
    link_counts = (
        get_capture_links(markers.where(is_anchor()), pages, "link")
        .groupBy("host", "link")
        .agg(F.count("*").alias("pages"))
        .where(F.col("pages") * 100 >= min_pages * min_percent)
    )
    sitewide = lookup(link_counts, page_counts, "host").where(
        F.col("pages") * 100 >= F.col("host_pages") * min_percent
    )
    return sitewide.withColumn("external", url_host(F.col("link")) != F.col("host"))
