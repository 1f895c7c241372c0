"""Exact multi-source shortest path distances, for graphs that are shallow apart from arbitrarily long chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgraph.graph.iteration import iterating
from crawlgraph.graph.model import Graph, with_endpoint_values
from crawlgraph.operators.skew import lookup, top_n_per_group
from crawlgraph.runtime import materialize, materialize_with_count

# Nearly all of the web is within this many BFS levels. Deeper vertices are searched using shortcut edges.
_SHALLOW_LEVELS = 16
# Per-vertex limits on the edges, and the shortcuts of each length, to extend. These affect runtime, not results.
_EDGES_EXTENDED, _SHORTCUTS_KEPT = 24, 8


def breadth_first_search(graph: Graph, sources: DataFrame) -> DataFrame:
    """Return the ``id``, ``depth`` and smallest ``parent`` of each vertex reachable from ``sources``.

    Only the frontier is joined to the edges, and each level is materialized once.
    """
    with iterating(sources.sparkSession, graph.size) as run, run.adjacency(
        graph.edges
    ) as adjacency:
        initial_frontier = sources.select(
            "id", F.lit(0).alias("depth"), F.lit(None).cast("long").alias("parent")
        )
        visited = frontier = materialize(initial_frontier, "level")
        for _ in range(_SHALLOW_LEVELS):
            messages_by_dst = adjacency.send(frontier).groupBy(F.col("dst").alias("id"))
            candidates = messages_by_dst.agg(
                (F.min("depth") + 1).alias("depth"), F.min("src").alias("parent")
            )
            frontier, frontier_size = materialize_with_count(
                candidates.join(visited, "id", "anti"), "level"
            )
            if not frontier_size:
                return visited
            visited = visited.union(frontier)
    remaining_edges = lookup(
        graph.edges, visited.select(F.col("id").alias("dst")), "dst", "anti"
    )
    return visited.union(
        _search_with_shortcuts(remaining_edges, frontier.drop("parent"))
    )


def _search_with_shortcuts(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Continue the search from ``frontier``, relaxing the edges into unvisited vertices until depths converge.

    Each pass adds shortcuts twice as long as the previous ones, so a chain of n hops takes about log n passes.
    Every shortcut represents a real walk, so depths are never underestimated.
    """
    edges, edge_count = materialize_with_count(
        edges.select("src", "dst", F.lit(1).alias("hops")), "edges"
    )
    out_degrees = materialize(
        edges.groupBy(F.col("src").alias("dst")).agg(F.count("*").alias("fanout")),
        "fanouts",
    )
    shortcuts = _prune_shortcuts(
        edges.withColumn("walks", F.lit(1.0)), out_degrees, _EDGES_EXTENDED
    )
    depth, augmented_edges = F.col("depth"), edges
    previous_depth = F.min(F.when(~F.col("fell"), depth))
    depths = frontier.withColumn("fell", F.lit(True))
    has_updates = True
    with iterating(edges.sparkSession, edge_count) as run:
        hops, shortcut_count = 1, edge_count
        while has_updates:
            messages = lookup(
                augmented_edges,
                depths.where("fell").withColumnRenamed("id", "src"),
                "src",
            )
            candidates = depths.withColumn("fell", F.lit(False)).union(
                messages.select("dst", depth + F.col("hops"), "fell")
            )
            min_depths = candidates.groupBy("id").agg(
                F.min(depth).alias("depth"),
                (~F.min(depth).eqNullSafe(previous_depth)).alias("fell"),
            )
            depths, metrics = run.measure(min_depths, falling=F.count_if("fell"))
            has_updates, hops = metrics["falling"], 2 * hops
            if has_updates and shortcut_count and hops <= edge_count:
                shortcuts = _prune_shortcuts(
                    _double_paths(shortcuts), out_degrees, _SHORTCUTS_KEPT
                )
                shortcuts, shortcut_count = materialize_with_count(
                    shortcuts, "shortcuts"
                )
                augmented_edges = augmented_edges.union(shortcuts.drop("walks"))
    parent_edges = with_endpoint_values(edges, depths.drop("fell")).where(
        F.col("src_value") + 1 == F.col("dst_value")
    )
    return parent_edges.groupBy("dst", "dst_value").agg(F.min("src"))


def _double_paths(paths: DataFrame) -> DataFrame:
    """Self-join ``paths`` into paths of twice the length, and count the ``walks`` that each one represents."""
    continuations = paths.select(
        F.col("src").alias("via"), "dst", F.col("walks").alias("onward")
    )
    joined = lookup(paths.withColumnRenamed("dst", "via"), continuations, "via").where(
        "src != dst"
    )
    walk_count = F.sum(F.col("walks") * F.col("onward")).alias("walks")
    return joined.groupBy("src", "dst", (2 * F.col("hops")).alias("hops")).agg(
        walk_count
    )


def _prune_shortcuts(paths: DataFrame, out_degrees: DataFrame, limit: int) -> DataFrame:
    """Keep the ``limit`` paths with the fewest walks for each source vertex, excluding dead ends.

    This favours distant targets: for a given length, many indirect walks reach a nearby vertex, while only
    direct ones reach the farthest.
    """
    order_by = "walks", F.desc("fanout"), "dst"
    return top_n_per_group(
        lookup(paths, out_degrees, "dst"), ["src"], order_by, limit
    ).select("src", "dst", "hops", "walks")
