"""Transitive traversal of redirects, URL aliases and hyperlinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgraph.analytics.views import (
    PERMANENT_REDIRECT_STATUSES,
    REDIRECT_STATUSES,
    get_crawl_edges,
    is_link,
    latest_visits,
    get_capture_links,
    live_pages,
)
from crawlgraph.graph.components import connected_components
from crawlgraph.graph.depths import breadth_first_search
from crawlgraph.graph.iteration import iterating
from crawlgraph.graph.model import Graph
from crawlgraph.operators.skew import lookup
from crawlgraph.operators.urls import with_source_columns
from crawlgraph.runtime import materialize, materialize_with_count


def resolve_redirect_chains(markers: DataFrame) -> DataFrame:
    """Resolve the ``final_url`` of each URL whose latest visit is a redirect.

    The ``outcome`` is ``resolved``, ``unvisited`` if the final URL was never fetched, or ``loop``.
    Uses pointer jumping, so each iteration doubles the hops covered. Once an iteration terminates no new
    chain, only cycles remain, because a longer finite chain would have a suffix of the length just covered.
    """
    latest = materialize(latest_visits(markers), "latest-visits")
    target = F.col("target")
    has_ended = F.col("ended")
    chains, redirect_count = materialize_with_count(
        _get_redirect_edges(latest, REDIRECT_STATUSES).withColumns(
            {"hops": F.lit(1).cast("long"), "ended": F.lit(False)}
        ),
        "redirects",
    )
    extended_columns = (
        F.coalesce("further_target", target).alias("target"),
        (F.col("hops") + F.coalesce("further_hops", F.lit(0))).alias("hops"),
        F.coalesce("further_ended", F.lit(True)).alias("ended"),
    )
    with iterating(markers.sparkSession, redirect_count) as loop:
        previous_ended_count, ended_count = -1, 0
        while previous_ended_count < ended_count < redirect_count:
            next_segments = chains.toDF(
                "target", "further_target", "further_hops", "further_ended"
            )
            extended_chains = lookup(chains, next_segments, "target", "left").select(
                "source", *extended_columns
            )
            chains, metrics = loop.measure(extended_chains, ended=F.count_if(has_ended))
            previous_ended_count, ended_count = ended_count, metrics["ended"]

    statuses = latest.select(F.col("source").alias("target"), "status")
    outcome = (
        F.when(~has_ended, "loop")
        .when(F.col("status").isNull(), "unvisited")
        .otherwise("resolved")
    )
    return lookup(chains, statuses, "target", "left").select(
        "source",
        outcome.alias("outcome"),
        F.when(has_ended, target).alias("final_url"),
        F.when(has_ended, F.col("hops").cast("int")).alias("hops"),
        F.when(has_ended, F.col("status")).alias("final_status"),
    )


def cluster_url_aliases(markers: DataFrame) -> DataFrame:
    """Cluster URLs connected by permanent redirects or canonical links, as of their latest visits.

    A cluster's ``representative`` is its smallest live URL, or its smallest URL if none is live.
    """
    latest = materialize(latest_visits(markers), "latest-visits")
    is_canonical = (
        is_link()
        & (F.col("tag") == "link")
        & F.col("extras").rlike("(?i)(?<![^ ])canonical(?![^ ])")
    )
    canonical_links = get_capture_links(
        markers.where(is_canonical & (F.col("link") != F.col("source"))),
        live_pages(latest),
        "link",
    )
    graph = Graph.from_edges(
        _get_redirect_edges(latest, PERMANENT_REDIRECT_STATUSES).union(
            canonical_links.select("source", "link")
        )
    )
    with iterating(markers.sparkSession, graph.size) as loop:
        members = loop.cut(graph.named(connected_components(graph.edges), "url"))

    live_urls = live_pages(latest).select(
        F.col("source").alias("url"), F.col("source").alias("live_url")
    )
    clusters = (
        members.join(live_urls, "url", "left")
        .groupBy("component")
        .agg(
            F.coalesce(F.min("live_url"), F.min("url")).alias("representative"),
            F.count("*").alias("cluster_size"),
        )
    )
    return lookup(members, clusters, "component").drop("component")


def compute_crawl_depth(markers: DataFrame, start_urls: DataFrame) -> DataFrame:
    """Return the ``depth`` and smallest ``parent`` of each URL reachable from a start URL by hyperlinks and redirects."""
    normalized_urls = with_source_columns(start_urls, "url").select(
        F.col("source").alias("name")
    )
    seed_urls = materialize(
        normalized_urls.where(F.col("name").startswith("http://")), "starts"
    )
    edges = (
        get_crawl_edges(markers)
        .where(F.col("source") != F.col("target"))
        .select("source", "target")
        .distinct()
    )
    graph = Graph.from_edges(edges, seed_urls)
    depths = breadth_first_search(graph, graph.vertices.join(seed_urls, "name", "semi"))
    return graph.with_names(depths.toDF("url", "depth", "parent"), "url", "parent")


def _get_redirect_edges(latest: DataFrame, statuses: tuple[str, ...]) -> DataFrame:
    target = F.col("redirect_to")
    is_valid_redirect = (
        F.col("status").isin(*statuses) & (target != "") & (target != F.col("source"))
    )
    return latest.where(is_valid_redirect).select("source", target.alias("target"))
