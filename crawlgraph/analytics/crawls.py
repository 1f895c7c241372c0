"""Planning and comparing crawls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlgraph.analytics.views import get_crawl_edges, is_visit, with_host
from crawlgraph.operators.skew import number_rows
from crawlgraph.runtime import materialize


def compute_crawl_overlap(markers: DataFrame) -> DataFrame:
    """Compute the overlap and Jaccard similarity of the visited URLs for every pair of crawls.

    URLs are pre-aggregated by the set of crawls that visited them, so crawl pairs are generated
    once per distinct set, not once per URL. Set size is bounded by the number of crawls.
    """
    crawls = F.sort_array(F.collect_set("data_origin")).alias("crawls")
    visited = markers.where(is_visit()).select("source", "data_origin").distinct()
    coverage = materialize(
        visited.groupBy("source").agg(crawls).groupBy("crawls").count(), "coverage"
    )
    # Add the set of all crawls with a zero count, so that pairs with no shared URLs still get a row.
    all_crawls = coverage.select(F.explode("crawls").alias("data_origin")).agg(
        crawls, F.lit(0).alias("count")
    )
    exploded = coverage.union(all_crawls).select(
        "*", F.posexplode("crawls").alias("position", "origin_a")
    )
    remaining_crawls = F.slice("crawls", F.col("position") + 1, F.size("crawls"))
    pairs = exploded.withColumn("origin_b", F.explode(remaining_crawls)).groupBy(
        "origin_a", "origin_b"
    )

    shared = F.col("shared_urls")
    is_self_pair = F.col("origin_a") == F.col("origin_b")
    urls_a, urls_b = (
        F.max(F.when(is_self_pair, shared)).over(Window.partitionBy(f"origin_{side}"))
        for side in "ab"
    )
    return (
        pairs.agg(F.sum("count").alias("shared_urls"))
        .select(
            "origin_a",
            "origin_b",
            urls_a.alias("urls_a"),
            urls_b.alias("urls_b"),
            shared,
        )
        .where(~is_self_pair)
        .withColumn("jaccard", shared / (F.col("urls_a") + F.col("urls_b") - shared))
    )


def build_crawl_frontier(markers: DataFrame) -> DataFrame:
    """Build a per-host queue of unvisited link and redirect targets, ordered by descending referrer count."""
    targets = (
        get_crawl_edges(markers)
        .where(F.col("target").startswith("http://"))
        .groupBy(F.col("target").alias("url"))
        .agg(
            F.count_distinct("source").alias("referrers"),
            F.min("date").alias("first_seen"),
        )
    )
    visited = markers.where(is_visit()).select(F.col("source").alias("url")).distinct()
    unvisited = with_host(targets.join(visited, "url", "anti"), "url").select(
        "url", "host", "referrers", "first_seen"
    )
    return number_rows(
        unvisited,
        ["host"],
        [F.desc("referrers"), "first_seen", "url"],
        "queue_position",
    )


def find_crawler_traps(markers: DataFrame, min_urls: int = 20) -> DataFrame:
    """Find URL stems with many distinct query strings, along with each stem's highest-cardinality parameter."""
    url_structs = F.array(
        F.struct(F.col("source").alias("url"), is_visit().alias("fetched")),
        F.struct(F.col("link").alias("url"), F.lit(False).alias("fetched")),
    )
    url = F.col("url")
    urls = (
        markers.select(F.inline(url_structs))
        .where(url.startswith("http://") & url.contains("?"))
        .groupBy("url")
        .agg(F.max("fetched").alias("fetched"))
    )
    # Count each URL once, on its first query parameter.
    is_first_param = F.col("position") == 0
    query_params = urls.select(
        F.substring_index(url, "?", 1).alias("stem"),
        "fetched",
        F.posexplode(F.split(F.regexp_extract(url, r"(?s)\?(.*)", 1), "&")).alias(
            "position", "pair"
        ),
    )
    param_stats = query_params.groupBy(
        "stem", F.substring_index("pair", "=", 1).alias("name")
    ).agg(
        F.count_if(is_first_param).alias("urls"),
        F.count_if(is_first_param & F.col("fetched")).alias("fetched_urls"),
        F.count_distinct(F.regexp_extract("pair", "(?s)=(.*)", 1)).alias("values"),
    )
    stem_stats = param_stats.groupBy("stem").agg(
        F.sum("urls").alias("urls"),
        F.sum("fetched_urls").alias("fetched_urls"),
        F.min(F.struct(-F.col("values"), "name"))["name"].alias("top_parameter"),
        F.max("values").alias("top_values"),
    )
    return stem_stats.where(F.col("urls") >= min_urls)
