"""Query entry points that run each report or index on the tables in a data directory.

Results consumed by other systems are written to a new path in shared storage and read back.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgraph.analytics import (
    crawls,
    decay,
    history,
    hosts,
    indexes,
    search,
    similarity,
    sites,
    sketches,
)
from crawlgraph.graph.paths import resolve_redirect_chains
from crawlgraph.operators.links import hrefs_to_markers
from crawlgraph.runtime import materialize, new_scratch_path
from crawlgraph.sources.manifests import read_manifests
from crawlgraph.sources.sinks import write_markers
from crawlgraph.sources.tables import (
    STORE_PREFIX,
    load_for_parsing,
    load_markers,
    load_table,
    restore_archives,
    restore_manifests,
)

# 2022-07-01T00:00:00Z
SNAPSHOT_INSTANT = 1656633600
SEARCHES = (
    "Home",
    "read on",
    "more details, more",
    "Vorlapedo",
    "news.obratel.co.example",
    "qqq",
)


def host_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up crawl counts at every level of the host name hierarchy."""
    return hosts.rollup_host_tree(load_markers(spark, data_dir))


def https_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hosts that serve pages over HTTPS, by year and top-level domain."""
    return hosts.compute_https_adoption(load_markers(spark, data_dir))


def host_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weighted graph of hyperlinks between hosts, with first and last seen dates."""
    return materialize(hosts.host_graph(load_markers(spark, data_dir)), "host-graph")


def domain_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph of hyperlinks between registered domains."""
    edges = hosts.host_graph(load_markers(spark, data_dir))
    return materialize(
        hosts.domain_graph(edges, load_table(spark, data_dir, "suffix_rules")),
        "domain-graph",
    )


def domain_extract(
    spark: SparkSession, data_dir: str, domain: str = "ac.test"
) -> DataFrame:
    """Write one domain's subset of the link store, including inbound links, as a separate collection."""
    return write_markers(
        hosts.extract_domain(load_markers(spark, data_dir), domain),
        new_scratch_path(spark, "extract"),
    )


def crawl_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the URL overlap between every pair of crawls."""
    return crawls.compute_crawl_overlap(load_markers(spark, data_dir))


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the next crawl's fetch queues."""
    return materialize(
        crawls.build_crawl_frontier(load_markers(spark, data_dir)), "fetch-list"
    )


def crawler_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unbounded URL spaces, such as calendars and session ids."""
    return crawls.find_crawler_traps(load_markers(spark, data_dir))


def page_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse visits into intervals in which a URL's status and redirect target were unchanged."""
    return history.build_page_status_history(load_markers(spark, data_dir))


def link_snapshot(
    spark: SparkSession, data_dir: str, as_of: int = SNAPSHOT_INSTANT
) -> DataFrame:
    """Build a point-in-time snapshot of the link graph at ``as_of`` (epoch seconds)."""
    return history.build_link_snapshot(load_markers(spark, data_dir), as_of)


def link_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each link was added to a page and when it was removed."""
    return history.link_lifetimes(load_markers(spark, data_dir))


def link_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each page's links changed from one capture to the next."""
    return history.link_churn(load_markers(spark, data_dir))


def most_linked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's top 100 URLs by the number of external referring hosts."""
    return indexes.rank_most_linked_pages(load_markers(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions of the page graph."""
    return indexes.compute_degree_distribution(load_markers(spark, data_dir))


def backlink_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the index of each URL's backlinks, following redirects."""
    markers = load_markers(spark, data_dir)
    return materialize(
        indexes.build_backlink_index(markers, resolve_redirect_chains(markers)),
        "backlinks",
    )


def anchor_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the index of each URL's inbound anchor text, for archive search."""
    return materialize(
        indexes.build_anchor_text_index(load_markers(spark, data_dir)), "anchor-texts"
    )


def archive_search(
    spark: SparkSession, data_dir: str, queries: Iterable[str] = SEARCHES
) -> DataFrame:
    """Build an inverted index of inbound anchor text and return the top ten URLs for each query."""
    index_path = new_scratch_path(spark, "search-index")
    search.build_search_index(load_markers(spark, data_dir), index_path)
    return search.search(spark, index_path, queries)


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hyperlinks whose target returned an error on the visit nearest in time."""
    return decay.find_broken_links(load_markers(spark, data_dir))


def link_rot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure link rot by the year in which the links were first seen."""
    return decay.compute_link_rot(load_markers(spark, data_dir))


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live pages that no other page currently links to."""
    return decay.find_orphan_pages(load_markers(spark, data_dir))


def third_party_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sites that embed scripts from each third-party host, by year."""
    return sites.count_third_party_scripts(load_markers(spark, data_dir))


def insecure_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites whose latest pages still post form data without encryption."""
    return sites.find_insecure_forms(load_markers(spark, data_dir))


def sitewide_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect navigation and footer links, so that rankings can discount them."""
    return sites.find_sitewide_links(load_markers(spark, data_dir))


def host_cocitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to ten related sites per host, ranked by co-citation count."""
    return similarity.compute_host_cocitation(load_markers(spark, data_dir))


def mirror_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of hosts that serve nearly the same paths."""
    return similarity.find_mirror_hosts(load_markers(spark, data_dir))


def approx_referrer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pages that link to each host, by year and overall, from saved sketches."""
    path = new_scratch_path(spark, "referrer-sketches")
    sketches.write_referrer_sketches(load_markers(spark, data_dir), path)
    return sketches.estimate_referrer_counts(spark, path)


def approx_top_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: link targets that account for at least 0.1% of all links."""
    return sketches.find_top_targets(load_markers(spark, data_dir))


def approx_outdegree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate page out-degree quantiles for each crawl."""
    return sketches.estimate_outdegree_quantiles(load_markers(spark, data_dir))


def seen_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a compact membership filter of the visited URLs and probe it with the newly discovered links."""
    path = new_scratch_path(spark, "seen-urls")
    sketches.write_seen_filter(load_markers(spark, data_dir), path)
    discovered_urls = (
        hrefs_to_markers(load_for_parsing(spark, data_dir, "raw_links"))
        .select(F.col("link").alias("url"))
        .distinct()
    )
    return sketches.probe_seen_filter(discovered_urls, path)


def page_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long pages stay online, treating those still live when last seen as right-censored."""
    return decay.estimate_page_survival(load_markers(spark, data_dir))
