"""Approximate analytics using bounded-size sketches and Bloom filters."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgraph.analytics.views import is_capture, is_link, is_visit, with_host
from crawlgraph.functions.dates import utc_year
from crawlgraph.operators.skew import lookup

# 2^13 registers give a standard error of 1.1% in at most 8 KiB; small sets use far less space and are exact.
REFERRER_SKETCH_BITS = 13

# With this many counters, the frequent-items sketch has a count error below 0.035% of the total row count.
_MAX_TRACKED_TARGETS = 10_000
_SKETCH_ERROR = 3.5 / _MAX_TRACKED_TARGETS

# Each Bloom filter block has four 64-bit words, and a URL sets two bits in each: about 0.15% false positives.
_FILTER_WORDS = tuple(f"word_{index}" for index in range(4))
_URLS_PER_BLOCK = 16


def write_referrer_sketches(markers: DataFrame, path: str) -> None:
    """Append HyperLogLog sketches of referring pages, per target host and year, to the table at ``path``.

    Sketches of overlapping input merge without double counting, so new crawls can simply be appended.
    """
    links = with_host(markers.where(is_link()), "link")
    sketches = links.groupBy(
        F.col("host").alias("target_host"), utc_year(F.col("date")).alias("year")
    ).agg(
        # Hash first: the sketch ignores empty strings, but an empty source must still count as a referrer.
        F.hll_sketch_agg(F.xxhash64("source"), REFERRER_SKETCH_BITS).alias("sketch")
    )
    sketches.write.mode("append").parquet(path)


def estimate_referrer_counts(spark: SparkSession, path: str) -> DataFrame:
    """Estimate each host's ``referrers`` from the saved sketches, per year and overall (``period`` is ``all``)."""
    sketches = spark.read.schema("target_host string, year int, sketch binary").parquet(
        path
    )
    return (
        sketches.withColumn(
            "period", F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
        )
        .groupBy("target_host", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("referrers"))
    )


def find_top_targets(markers: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find every link with at least ``min_share`` of all link rows. Slightly rarer links may also be returned.

    Tasks keep a fixed number of counters instead of one per URL, and their sketches are merged in a
    two-level aggregation.
    """
    if min_share <= 2 * _SKETCH_ERROR:
        raise ValueError(
            f"min_share must be above {2 * _SKETCH_ERROR}, twice the error of the sketch"
        )
    share_threshold = min_share - _SKETCH_ERROR / 2
    num_groups = markers.sparkSession.sparkContext.defaultParallelism
    merged = (
        markers.where(is_link())
        .select("link", (F.spark_partition_id() % num_groups).alias("group"))
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(link, {_MAX_TRACKED_TARGETS})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
        # Without a grouping key, a task with no rows would emit an empty sketch, which Spark cannot serialize.
        .groupBy(F.lit("all"))
        .agg(
            F.expr("approx_top_k_combine(sketch)").alias("sketch"),
            F.sum("rows").alias("total_links"),
        )
    )
    top_links = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {_MAX_TRACKED_TARGETS})")
    ).alias("link", "occurrences")
    return merged.select(top_links, "total_links").where(
        F.col("occurrences") >= share_threshold * F.col("total_links")
    )


def estimate_outdegree_quantiles(markers: DataFrame) -> DataFrame:
    """Return each crawl's approximate p50, p90, p99 and exact maximum of distinct links per successful fetch."""
    fetch_key = ["data_origin", "source", "date"]
    degrees = (
        markers.where(is_link() | is_capture())
        .select(*fetch_key, "link")
        .distinct()
        .groupBy(*fetch_key)
        .agg(F.count_if(is_link()).alias("degree"), F.max(is_visit()).alias("captured"))
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "degree", [percentile / 100 for percentile in percentiles], 10_000
    )
    return (
        degrees.where("captured")
        .groupBy("data_origin")
        .agg(
            F.count("*").alias("fetches"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
            F.max("degree").alias("max_degree"),
        )
    )


def write_seen_filter(markers: DataFrame, path: str) -> None:
    """Write a blocked Bloom filter of the visited URLs as a table with one row per block, using two bytes per URL.

    Storing the filter as a table lets it be built and probed in parallel, without having to fit on one machine.
    """
    visited = markers.where(is_visit()).select(F.col("source").alias("url"))
    num_blocks = (
        math.ceil(
            visited.agg(F.approx_count_distinct("url")).first()[0] / _URLS_PER_BLOCK
        )
        + 1
    )
    word_aggs = (F.bit_or(_bloom_bit_mask(word)).alias(word) for word in _FILTER_WORDS)
    visited.groupBy(_bloom_block_index(num_blocks)).agg(*word_aggs).withColumn(
        "blocks", F.lit(num_blocks)
    ).write.parquet(path)


def probe_seen_filter(urls: DataFrame, path: str) -> DataFrame:
    """Add ``seen`` by probing the saved Bloom filter for each ``url``, with rare false positives and no false negatives."""
    bloom_filter = urls.sparkSession.read.parquet(path)
    first_block = bloom_filter.select("blocks").first()
    probes = urls.select(
        "*", _bloom_block_index(first_block.blocks if first_block else 1)
    )
    has_unset_bits = (
        _bloom_bit_mask(word).bitwiseAND(F.bitwise_not(F.coalesce(word, F.lit(0)))) != 0
        for word in _FILTER_WORDS
    )
    return lookup(probes, bloom_filter, "block", "left").select(
        *urls.columns, (~F.greatest(*has_unset_bits)).alias("seen")
    )


def _bloom_block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("url"), F.lit(num_blocks)).alias("block")


def _bloom_bit_mask(word: str) -> Column:
    url_hash = F.xxhash64(F.lit(word), "url")
    positions = (
        F.shiftright(url_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return first_bit.bitwiseOR(second_bit)
