"""Host similarity by co-citation and by shared paths (mirror detection). Both results are exact."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgraph.analytics.views import get_cross_host_links, is_capture, with_host
from crawlgraph.operators.skew import lookup, number_rows, tiled_join, top_n_per_group
from crawlgraph.runtime import materialize, materialize_with_count

# A fetch that links to more hosts than this is treated as a directory page and excluded from all-pairs expansion.
DIRECTORY_HOST_THRESHOLD = 128

_FETCH_KEYS = ["source", "date"]
_PAIR_KEYS = ["host", "related_host"]


def compute_host_cocitation(
    markers: DataFrame,
    limit: int = 10,
    directory_threshold: int = DIRECTORY_HOST_THRESHOLD,
) -> DataFrame:
    """Rank each host's related hosts by the number of pages that link to both, requiring at least two such pages.

    A regular fetch generates a bounded number of pairs per link. Directory pages would generate a quadratic
    number, so they are only probed for candidate pairs that can still reach a host's top ``limit``.
    """
    citations = (
        get_cross_host_links(markers)
        .select(*_FETCH_KEYS, F.col("to_host").alias("host"))
        .distinct()
    )
    citations = materialize(citations, "citations")
    out_degrees = citations.groupBy(*_FETCH_KEYS).agg(F.count("*").alias("width"))
    directories, directory_count = materialize_with_count(
        out_degrees.where(F.col("width") > directory_threshold), "directories"
    )

    cocitations = _pair_hosts_within_fetches(
        lookup(citations, directories, _FETCH_KEYS, "anti")
    )
    if directory_count:
        cocitations = materialize(cocitations.distinct(), "pairs")
        directory_links = materialize(
            lookup(citations, directories, _FETCH_KEYS), "listings"
        )
        candidates = (
            cocitations.select(*_PAIR_KEYS)
            .union(_find_directory_candidates(directory_links, limit))
            .distinct()
        )
        cocitations = cocitations.union(
            _find_shared_directories(candidates, directory_links)
        )

    pair_counts = cocitations.groupBy(*_PAIR_KEYS).agg(
        F.count_distinct("source").alias("cociting_pages")
    )
    reversed_pair = F.struct(
        F.col("related_host").alias("host"), F.col("host").alias("related_host")
    )
    symmetric_pairs = pair_counts.where(F.col("cociting_pages") >= 2).select(
        F.inline(F.array(F.struct(*_PAIR_KEYS), reversed_pair)), "cociting_pages"
    )
    top_related = top_n_per_group(
        symmetric_pairs, ["host"], [F.desc("cociting_pages"), "related_host"], limit
    )
    return top_related.select("host", "rank", "related_host", "cociting_pages")


def find_mirror_hosts(
    markers: DataFrame, min_jaccard: float = 0.7, min_paths: int = 5
) -> DataFrame:
    """Find the pairs of hosts whose sets of captured paths have at least the given Jaccard similarity.

    Identical path sets, such as those of parked domains, are deduplicated before the similarity join.
    """
    path = F.regexp_replace("source", r"\Ahttp://[^/?]*", "").alias("path")
    host_paths = materialize(
        with_host(markers.where(is_capture())).select("host", path).distinct(), "paths"
    )
    hosts = host_paths.groupBy("host").agg(
        F.count("*").alias("size"), _set_digest("path").alias("set")
    )
    hosts = materialize(hosts.where(F.col("size") >= min_paths), "path-sets")
    path_sets = hosts.groupBy("set", "size").agg(
        F.min("host").alias("host"), F.count("*").alias("hosts")
    )

    elements = lookup(host_paths, path_sets.drop("hosts"), "host").select(
        "set", "size", "path"
    )
    identical_pairs = path_sets.where(F.col("hosts") > 1).select(
        "set", "set", "size", F.lit(1.0)
    )
    similar_pairs = materialize(
        _find_similar_sets(elements, Fraction(str(min_jaccard))).union(identical_pairs),
        "similar-sets",
    )
    for side in "ab":
        members = hosts.select(
            F.col("set").alias(f"set_{side}"), F.col("host").alias(f"host_{side}")
        )
        similar_pairs = materialize(
            tiled_join(similar_pairs, members, [f"set_{side}"]), "mirrors"
        )
    host_a, host_b = F.col("host_a"), F.col("host_b")
    return similar_pairs.where(
        (F.col("set_a") != F.col("set_b")) | (host_a < host_b)
    ).select(
        F.least(host_a, host_b).alias("host_a"),
        F.greatest(host_a, host_b).alias("host_b"),
        "shared_paths",
        "jaccard",
    )


def _set_digest(*element_cols: str) -> Column:
    """Aggregate distinct elements into an order-independent 128-bit hash, without collecting them into an array."""
    hashes = (
        F.hex(F.bit_xor(F.xxhash64(F.lit(seed), *element_cols))) for seed in range(2)
    )
    return F.concat_ws("-", *hashes)


def _ordered_pair(left_col: str, right_col: str) -> tuple[Column, Column]:
    return F.least(left_col, right_col).alias("host"), F.greatest(
        left_col, right_col
    ).alias("related_host")


def _pair_hosts_within_fetches(citations: DataFrame) -> DataFrame:
    """Generate all host pairs within each fetch of bounded out-degree, deduplicating unchanged refetches first."""
    fetches = citations.groupBy(*_FETCH_KEYS).agg(
        F.sort_array(F.collect_list("host")).alias("hosts")
    )
    page_versions = (
        fetches.where(F.size("hosts") > 1).select("source", "hosts").distinct()
    )
    exploded = page_versions.select(
        "*", F.posexplode("hosts").alias("position", "host")
    )
    remaining_hosts = F.slice("hosts", F.col("position") + 2, F.size("hosts"))
    return exploded.select(
        "host", F.explode(remaining_hosts).alias("related_host"), "source"
    )


def _find_directory_candidates(directory_links: DataFrame, limit: int) -> DataFrame:
    """Return the pairs that could reach a host's top ``limit`` from directory co-citations alone.

    Such a pair shares at least two pages, so it is still found after dropping each host's largest directory page.
    Hosts listed in exactly the same directories tie, so only the first ``limit + 1`` by name can rank.
    """
    signatures = directory_links.groupBy("host").agg(
        _set_digest(*_FETCH_KEYS).alias("signature")
    )
    eligible_hosts = top_n_per_group(
        signatures, ["signature"], ["host"], limit + 1
    ).select("host")

    page_key = F.struct("page_width", "source")
    sized_links = lookup(
        directory_links,
        directory_links.groupBy("source").agg(F.max("width").alias("page_width")),
        "source",
    )
    largest_pages = sized_links.groupBy("host").agg(F.max(page_key).alias("widest"))
    pruned_links = materialize(
        lookup(sized_links, largest_pages, "host")
        .where(page_key != F.col("widest"))
        .select(*_FETCH_KEYS, "host"),
        "listings",
    )
    partners = lookup(pruned_links, eligible_hosts, "host", "semi").withColumnRenamed(
        "host", "partner"
    )
    return (
        tiled_join(pruned_links, partners, _FETCH_KEYS)
        .where("host != partner")
        .select(*_ordered_pair("host", "partner"))
    )


def _find_shared_directories(pairs: DataFrame, directory_links: DataFrame) -> DataFrame:
    """Return each pair with the directory pages that link to both hosts, probing from the less frequent host."""
    host_counts = directory_links.groupBy("host").count()
    pairs_with_counts = lookup(
        lookup(pairs, host_counts.toDF("host", "own"), "host"),
        host_counts.toDF("related_host", "its"),
        "related_host",
    )
    probe_order = F.when(F.col("own") <= F.col("its"), F.array(*_PAIR_KEYS)).otherwise(
        F.array(*reversed(_PAIR_KEYS))
    )
    probes = materialize(
        pairs_with_counts.select(
            probe_order[0].alias("host"), probe_order[1].alias("other")
        ),
        "probes",
    )
    candidate_fetches = tiled_join(
        probes, directory_links.select(*_FETCH_KEYS, "host"), ["host"]
    )
    shared_fetches = lookup(
        candidate_fetches,
        directory_links.select(*_FETCH_KEYS, F.col("host").alias("other")),
        [*_FETCH_KEYS, "other"],
        "semi",
    )
    return shared_fetches.select(*_ordered_pair("host", "other"), "source")


def _find_similar_sets(elements: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``set_a``, ``set_b``, ``shared_paths`` and ``jaccard`` for pairs of distinct sets that meet the threshold.

    Uses prefix filtering (Xiao et al., 2008): with each set's paths sorted by ascending frequency, two similar
    sets must share a path in both prefixes. Common paths like ``/`` therefore generate no candidate pairs.
    """
    numerator, denominator = threshold.as_integer_ratio()
    size, position = F.col("size"), F.col("position")
    elements_with_freq = lookup(elements, elements.groupBy("path").count(), "path")
    ranked = materialize(
        number_rows(elements_with_freq, ["set"], ["count", "path"], "position").where(
            "count > 1"
        ),
        "paths",
    )

    def select_side(df: DataFrame, suffix: str) -> DataFrame:
        return df.select("set", "size", "path").toDF(
            f"set_{suffix}", f"size_{suffix}", "path"
        )

    # Set a is the smaller set. A path is in the prefix if enough paths remain, itself included, to meet the threshold.
    remaining = size - position + 1
    prefix_a = select_side(
        ranked.where(remaining * (numerator + denominator) >= 2 * numerator * size), "a"
    )
    prefix_b = select_side(
        ranked.where(remaining * denominator >= numerator * size), "b"
    )
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    shared = F.col("shared_paths")
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (F.col("set_a") < F.col("set_b"))
    )
    prefix_matches = tiled_join(prefix_a, prefix_b, ["path"]).where(
        is_ordered & (size_a * denominator >= numerator * size_b)
    )
    candidates = materialize(prefix_matches.drop("path").distinct(), "candidates")

    probes = tiled_join(candidates, select_side(ranked, "a").drop("size_a"), ["set_a"])
    union_size = size_a + size_b - shared
    return (
        lookup(
            probes, select_side(ranked, "b").drop("size_b"), ["set_b", "path"], "semi"
        )
        .groupBy("set_a", "set_b", "size_a", "size_b")
        .agg(F.count("*").alias("shared_paths"))
        .where(shared * denominator >= numerator * union_size)
        .select("set_a", "set_b", shared, (shared / union_size).alias("jaccard"))
    )
