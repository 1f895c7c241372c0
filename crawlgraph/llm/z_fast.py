"""A z-fast trie (Belazzougui, Boldi and Vigna, 2010) stored as a DataFrame, with join-based search and insertion.

Each row is a compacted node, represented by its ``edge``: the :mod:`prefix_paths` path from its parent to itself. Nodes
are keyed by their *handle*, the prefix on the edge whose depth has the most trailing zero bits. A search that always
probes the depth with the most trailing zero bits in its remaining range finds its exit node in a logarithmic number of
lookups. Each lookup is a single join for all paths.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from crawlgraph.graph.iteration import StateStore
from crawlgraph.operators.skew import lookup
from crawlgraph.runtime import materialize, materialize_with_count

# Seed a new trie with 1 in N paths to create the common prefixes, so that few paths are deferred to later batches.
_INSERT_SAMPLING_RATE = 8


def two_fattest(lower: Column, upper: Column) -> Column:
    """Return the 2-fattest number in ``(lower, upper]``, i.e. the one with the most trailing zero bits."""
    trailing_bits = F.length(F.bin(lower.bitwiseXOR(upper))) - 1
    return upper.bitwiseAND(
        F.call_function("shiftleft", F.lit(-1).cast("long"), trailing_bits)
    )


def first_path_element(path: Column | str) -> Column:
    return F.get(path, 0)


def last_path_element(path: Column | str) -> Column:
    return F.try_element_at(path, F.lit(-1))


def insert_paths(nodes: DataFrame | None, paths: DataFrame) -> DataFrame:
    """Insert paths into the trie ``nodes``, or a new trie if it is None, so that each ``path`` ends at a node.

    In each batch, all pending paths find their exit point and split the edge there. Among paths that continue on the
    same branch, a random one becomes a leaf and the rest are deferred to the next batch. This halves each group of
    conflicting paths on average, so the number of batches is logarithmic even for a deep trie.
    """
    pending = (
        paths.groupBy(last_path_element("path"))
        .agg(F.first("path").alias("path"))
        .select("path", _initial_match_depth())
    )
    pending, pending_count = materialize_with_count(pending, "paths")
    state_store = StateStore()
    if nodes is None:
        is_sampled = (
            F.pmod(F.xxhash64(last_path_element("path")), F.lit(_INSERT_SAMPLING_RATE))
            == 0
        )
        nodes = state_store.save(_build_leaf_nodes(pending.where(is_sampled)))
    while pending_count:
        exits = find_exit_nodes(nodes, pending)
        leaves = materialize(_build_leaf_nodes(exits), "leaves")
        nodes = state_store.save(_split(nodes, exits).union(leaves))
        leaf_ends = leaves.select(last_path_element("edge").alias("end"))
        remaining = (
            exits.where(_has_unmatched_suffix())
            .withColumn("end", last_path_element("path"))
            .join(leaf_ends, "end", "anti")
        )
        pending, pending_count = materialize_with_count(
            remaining.select("path", "reached"), "paths"
        )
    return nodes


def find_exit_nodes(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Find the depth of each ``path``'s longest prefix match in the trie, using fat binary search.

    In the result, ``reached`` is that depth and ``exit`` is the node whose edge contains it, or null if the match ends
    exactly at a node. If ``paths`` already has a ``reached`` column, the search resumes from the node at that depth.
    """
    if "reached" not in paths.columns:
        paths = paths.select("*", _initial_match_depth())
    candidate_keys = paths.select(
        F.explode(
            _slice_by_depth(
                "path", F.col("reached"), last_path_element("path")["depth"]
            )
        ).alias("key")
    ).distinct()
    handles = materialize(
        nodes.select(F.explode(_keys()).alias("key"), "edge").join(
            candidate_keys, "key", "semi"
        ),
        "handles",
    )
    initial_state = {
        "limit": last_path_element("path")["depth"],
        "exit": F.when(F.lit(False), first_path_element("path")),
        "done": F.lit(False),
    }
    searches = paths.withColumns(initial_state)
    finished = []
    unfinished = True
    while unfinished:
        observation = Observation()
        observed = _probe(searches, handles).observe(
            observation, F.count_if(~F.col("done")).alias("unfinished")
        )
        probed = materialize(observed, "probe")
        finished.append(probed.where("done"))
        searches = probed.where("NOT done")
        unfinished = observation.get["unfinished"]
    return reduce(DataFrame.union, finished).drop("limit", "done")


def _keys() -> Column:
    """Return a node's lookup keys: its handle and the first prefix of its edge, used to descend from its parent."""
    handle = _element_at_depth(
        "edge",
        two_fattest(
            first_path_element("edge")["depth"], last_path_element("edge")["depth"]
        ),
    )
    return F.array_distinct(F.array(handle, F.get("edge", 1)))


def _probe(searches: DataFrame, handles: DataFrame) -> DataFrame:
    """Look up one prefix per path. Invariant: the deepest fully matched node is between ``reached`` and ``limit``."""
    reached = F.col("reached")
    limit = F.col("limit")
    common_depth = F.col("common")
    probe_depth = F.when(reached < limit, two_fattest(reached, limit)).otherwise(
        reached + 1
    )
    common_prefixes = F.filter(
        "edge", lambda prefix: prefix == _element_at_depth("path", prefix["depth"])
    )
    joined = lookup(
        searches.withColumn("key", _element_at_depth("path", probe_depth)),
        handles,
        "key",
        "left",
    )
    is_miss = common_depth.isNull()
    exits_mid_edge = common_depth < last_path_element("edge")["depth"]
    next_state = {
        "reached": F.coalesce(common_depth, reached),
        "limit": F.when(is_miss, probe_depth - 1).otherwise(limit),
        "exit": F.when(exits_mid_edge, last_path_element("edge")),
        "done": F.when(is_miss, reached >= limit).otherwise(
            exits_mid_edge | (common_depth == last_path_element("path")["depth"])
        ),
    }
    return (
        joined.withColumn("common", last_path_element(common_prefixes)["depth"])
        .withColumns(next_state)
        .select(*searches.columns)
    )


def _build_leaf_nodes(exits: DataFrame) -> DataFrame:
    """Build one leaf node per new branch from the unmatched suffix of one of the branch's paths."""
    random_path = F.min_by(
        F.struct("path", "reached"), F.xxhash64("reached", last_path_element("path"))
    )
    representatives = (
        exits.where(_has_unmatched_suffix())
        .groupBy(_element_at_depth("path", F.col("reached") + 1))
        .agg(random_path.alias("leader"))
    )
    edge = _slice_by_depth("path", F.col("reached"), last_path_element("path")["depth"])
    return representatives.select("leader.*").select(edge.alias("edge"))


def _split(nodes: DataFrame, exits: DataFrame) -> DataFrame:
    """Split each edge at the depths where paths diverge or end. Each segment's handle is derived from its new range."""
    split_points = (
        exits.where("exit IS NOT NULL")
        .groupBy("exit")
        .agg(F.sort_array(F.collect_set("reached")).alias("at"))
    )
    starts = F.array_prepend("at", first_path_element("edge")["depth"])
    ends = F.array_append("at", last_path_element("edge")["depth"])
    segments = F.coalesce(
        F.zip_with(
            starts, ends, lambda start, end: _slice_by_depth("edge", start, end)
        ),
        F.array("edge"),
    )
    joined = nodes.withColumn("exit", last_path_element("edge")).join(
        split_points, "exit", "left"
    )
    return joined.select(F.explode(segments).alias("edge"))


def _initial_match_depth() -> Column:
    return first_path_element("path")["depth"].alias("reached")


def _has_unmatched_suffix() -> Column:
    return F.col("reached") < last_path_element("path")["depth"]


def _element_at_depth(path: str, depth: Column) -> Column:
    return F.get(path, (depth - first_path_element(path)["depth"]).cast("int"))


def _slice_by_depth(path: str, start: Column, end: Column) -> Column:
    return F.slice(
        path,
        (start - first_path_element(path)["depth"] + 1).cast("int"),
        (end - start + 1).cast("int"),
    )
