"""Query entry points that run the graph algorithms on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from crawlgraph.graph import (
    centrality,
    cohesion,
    communities,
    components,
    export,
    paths,
    ranking,
)
from crawlgraph.graph.model import build_host_link_graph, build_page_link_graph
from crawlgraph.runtime import new_scratch_path
from crawlgraph.sources.tables import load_markers, load_table


def page_graph_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the page graph with dense integer ids, and return it as adjacency lists."""
    graph = build_page_link_graph(load_markers(spark, data_dir))
    return export.build_adjacency_lists(
        *export.export_graph(graph, new_scratch_path(spark, "page-graph"))
    )


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every page."""
    return ranking.page_rank(build_page_link_graph(load_markers(spark, data_dir)))


def yearly_host_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted PageRank on each year's host graph, to track site authority over time."""
    return ranking.yearly_host_rank(load_markers(spark, data_dir))


def trust_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TrustRank from the curated seed sites, to identify hosts that are far from them."""
    return ranking.trust_rank(
        build_host_link_graph(load_markers(spark, data_dir)),
        load_table(spark, data_dir, "start_urls"),
    )


def hubs_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HITS hub and authority scores of each host."""
    return ranking.hubs_and_authorities(
        build_host_link_graph(load_markers(spark, data_dir))
    )


def harmonic_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host's harmonic centrality, a ranking that is robust to link farms."""
    return centrality.estimate_harmonic_centrality(
        build_host_link_graph(load_markers(spark, data_dir))
    )


def redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every redirect to its final URL, flagging loops and unvisited targets."""
    return paths.resolve_redirect_chains(load_markers(spark, data_dir))


def url_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster URLs that are aliases of the same page, and pick a representative URL for each cluster."""
    return paths.cluster_url_aliases(load_markers(spark, data_dir))


def crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each URL's distance in hops from the start URLs, and its parent on a shortest path."""
    return paths.compute_crawl_depth(
        load_markers(spark, data_dir), load_table(spark, data_dir, "start_urls")
    )


def host_bow_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the components of the host graph and each host's region in its bow-tie structure."""
    return components.compute_bow_tie(
        build_host_link_graph(load_markers(spark, data_dir))
    )


def host_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reciprocal links and triangles per host, both common indicators of link farms."""
    return cohesion.count_host_triangles(
        build_host_link_graph(load_markers(spark, data_dir))
    )


def host_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core decomposition of the host graph."""
    return cohesion.compute_core_numbers(
        build_host_link_graph(load_markers(spark, data_dir))
    )


def host_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of hosts that link mostly to each other."""
    return communities.find_communities(
        build_host_link_graph(load_markers(spark, data_dir))
    )
