"""Backlink and anchor text indexes, link popularity rankings and degree distributions of the page graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlgraph.analytics.views import get_cross_host_links, is_anchor, get_page_edges
from crawlgraph.functions.dates import utc_year
from crawlgraph.operators.planning import with_columns_evaluated_once
from crawlgraph.operators.skew import lookup, number_rows, top_n_per_group


def build_backlink_index(markers: DataFrame, redirect_chains: DataFrame) -> DataFrame:
    """List the pages that link to each ``target``, resolving each link to the final URL of its redirect chain."""
    final_urls = redirect_chains.where(F.col("final_url").isNotNull()).select(
        F.col("source").alias("link"), "final_url"
    )
    anchors = lookup(
        markers.where(is_anchor()).select("source", "date", "link"),
        final_urls,
        "link",
        "left",
    )
    return (
        anchors.withColumn("target", F.coalesce("final_url", "link"))
        .where(F.col("target") != F.col("source"))
        .groupBy("target", "source")
        .agg(
            F.min("date").alias("first_seen"),
            F.max("date").alias("last_seen"),
            F.count_distinct("date").alias("sightings"),
            F.max(F.col("final_url").isNull()).alias("direct"),
        )
    )


def count_anchor_phrases(markers: DataFrame) -> DataFrame:
    """Count distinct linking ``pages`` per ``link`` and ``phrase`` (normalized anchor text), excluding self-links."""
    phrase = F.trim(F.regexp_replace(F.lower("extras"), r"\p{IsWhite_Space}+", " "))
    anchors = markers.where(
        is_anchor() & (F.col("link") != F.col("source")) & (F.col("extras") != "")
    )
    normalized = with_columns_evaluated_once(anchors, phrase=phrase).where(
        F.col("phrase") != ""
    )
    return normalized.groupBy("link", "phrase").agg(
        F.count_distinct("source").alias("pages")
    )


def build_anchor_text_index(markers: DataFrame) -> DataFrame:
    """Rank each URL's inbound anchor phrases by the number of other pages that use them."""
    ranked = number_rows(
        count_anchor_phrases(markers),
        ["link"],
        [F.desc("pages"), "phrase"],
        "rank",
        {"all_pages": "pages"},
    )
    return ranked.select(
        "link",
        "phrase",
        "pages",
        (F.col("pages") / F.col("all_pages")).alias("share"),
        "rank",
    )


def rank_most_linked_pages(markers: DataFrame, limit: int = 100) -> DataFrame:
    """Rank each year's URLs by the number of external referring hosts, then by referring pages."""
    targets = (
        get_cross_host_links(markers)
        .groupBy(utc_year(F.col("date")).alias("year"), "link", "from_host")
        .agg(F.count_distinct("source").alias("pages"))
        .groupBy("year", "link")
        .agg(
            F.count("*").alias("referring_hosts"),
            F.sum("pages").alias("referring_pages"),
        )
    )
    top_targets = top_n_per_group(
        targets,
        ["year"],
        [F.desc("referring_hosts"), F.desc("referring_pages"), "link"],
        limit,
    )
    return top_targets.select(
        "year", "rank", "link", "referring_hosts", "referring_pages"
    )


def compute_degree_distribution(markers: DataFrame) -> DataFrame:
    """Count pages by in-degree and out-degree, with the fraction of pages that have at least that degree (CCDF)."""
    endpoints = get_page_edges(markers).select(
        F.posexplode(F.array("source", "link")).alias("end", "url")
    )
    sources = markers.select(F.lit(None).cast("int"), "source")
    endpoint_index = F.col("end")
    degrees = (
        endpoints.union(sources)
        .groupBy("url")
        .agg(
            F.count_if(endpoint_index == 1).alias("in"),
            F.count_if(endpoint_index == 0).alias("out"),
        )
    )
    histogram = degrees.unpivot([], ["in", "out"], "direction", "degree").groupBy(
        "direction", "degree"
    )
    # A graph of E edges has fewer than 2 sqrt(E) + 1 distinct degrees, so these window partitions stay small.
    direction_window = Window.partitionBy("direction")
    tail_share = F.sum("pages").over(
        direction_window.orderBy(F.desc("degree"))
    ) / F.sum("pages").over(direction_window)
    return histogram.agg(F.count("*").alias("pages")).withColumn(
        "tail_share", tail_share
    )
