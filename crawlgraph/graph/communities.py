"""Community detection using the Louvain method (Blondel et al., 2008) with parallel vertex moves."""

from __future__ import annotations

import math
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgraph.graph.components import connected_components
from crawlgraph.graph.iteration import (
    ShardedAdjacency,
    IterativeRun,
    StateStore,
    iterating,
)
from crawlgraph.graph.model import (
    Graph,
    symmetrize_edges,
    build_self_loops,
    with_endpoint_values,
)
from crawlgraph.operators.skew import lookup

# Move only a sample of the vertices each round; otherwise neighbours would swap communities indefinitely.
_MOVE_PERCENT = 70
# Parallel moves can cancel out, so a level also ends after this many consecutive rounds without improvement.
_MAX_STALLED_ROUNDS = 3
# A level has converged when the combined modularity gain of the best moves is below this fraction.
_MIN_GAIN = 0.02
_NEGLIGIBLE_GAIN = 1e-4


class _LevelResult(NamedTuple):
    """The best community assignment for one Louvain level, and whether the level converged without any merges."""

    communities: DataFrame
    is_final: bool


def find_communities(graph: Graph) -> DataFrame:
    """Return each ``host``'s ``community``, labelled by its smallest host, and the ``community_size``.

    The graph is treated as undirected. Every community is connected, and the result is deterministic.
    """
    spark = graph.edges.sparkSession
    with iterating(spark, 2 * graph.size) as run:
        symmetric_edges, total_weight = run.count(
            symmetrize_edges(graph.edges).distinct()
        )
        self_loops = build_self_loops(graph.vertices)
        edges = symmetric_edges.withColumn("weight", F.lit(1)).union(
            self_loops.withColumn("weight", F.lit(0))
        )
        membership = graph.vertices.select("id", F.col("id").alias("group"))
        for level in count():
            level_result = _move_vertices(edges, max(total_weight, 1), level, run)
            if level_result.is_final:
                break
            reassigned = lookup(
                membership, level_result.communities.toDF("group", "merged"), "group"
            )
            membership = reassigned.select("id", F.col("merged").alias("group"))
            community_edges = (
                with_endpoint_values(edges, level_result.communities)
                .groupBy("src_value", "dst_value")
                .sum("weight")
            )
            edges = run.cut(community_edges.toDF("src", "dst", "weight"))

        # Parallel moves can disconnect a community. Splitting it into connected components never lowers modularity.
        internal_edges = with_endpoint_values(
            graph.edges.union(self_loops), run.cut(membership)
        ).where("src_value = dst_value")
        communities = run.cut(
            connected_components(run.cut(internal_edges.select("src", "dst")))
        ).toDF("id", "community")
    sizes = communities.groupBy("community").agg(F.count("*").alias("community_size"))
    return graph.with_names(
        graph.named(lookup(communities, sizes, "community"), "host"), "community"
    )


def _move_vertices(
    edges: DataFrame, total_weight: int, level: int, run: IterativeRun
) -> _LevelResult:
    """Run the local moving phase of one Louvain level, starting from singleton communities.

    ``total_weight`` is the sum of the weights of ``edges``. Modularity values here are not normalized by it.
    """
    degrees = edges.groupBy("dst").agg(F.sum("weight").alias("degree"))
    # Sum as decimals so the result is independent of row order and runs are deterministic.
    modularity_aggs = {
        name: F.sum(F.col(name).cast("decimal(28, 9)")) for name in ("stay", "move")
    }
    with run.adjacency(lookup(edges, degrees, "dst"), replan=True) as adjacency:
        vertices = adjacency.edges.where("src = dst").selectExpr(
            "src AS id", "degree", "src AS community"
        )
        vertices = vertices.withColumn("luck", F.xxhash64("id", F.lit(level)))
        best_assignment, best_modularity, best_round = vertices, -math.inf, 0
        state_store = StateStore(keep=_MAX_STALLED_ROUNDS + 1)
        for round_index in count():
            moves, metrics = state_store.measure(
                _find_best_moves(adjacency, vertices, total_weight), **modularity_aggs
            )
            modularity, projected_modularity = (
                float(metrics[name] or 0) for name in modularity_aggs
            )
            if modularity > best_modularity:
                best_assignment, best_modularity, best_round = (
                    moves.select("id", "community"),
                    modularity,
                    round_index,
                )
            has_converged = projected_modularity - modularity <= max(
                _MIN_GAIN * modularity, _NEGLIGIBLE_GAIN
            )
            if has_converged or round_index - best_round == _MAX_STALLED_ROUNDS:
                return _LevelResult(best_assignment, is_final=round_index == 0)
            community_expr = (
                f"if(pmod(luck, 100) < {_MOVE_PERCENT}, destination, community)"
            )
            vertices = moves.selectExpr(
                "id",
                "degree",
                f"{community_expr} AS community",
                "xxhash64(luck) AS luck",
            )


def _find_best_moves(
    adjacency: ShardedAdjacency, vertices: DataFrame, total_weight: int
) -> DataFrame:
    """Find each vertex's best ``destination`` and its modularity contribution there (``move``) and now (``stay``).

    A vertex receives its own community and its next pseudorandom number (``luck``) through its self-loop.
    """
    community_degrees = vertices.groupBy("community").agg(
        F.expr("sum(degree) AS total")
    )
    messages = adjacency.send(
        lookup(vertices.drop("degree"), community_degrees, "community")
    )
    candidates = messages.groupBy("dst", "degree", "community", "total").agg(
        F.expr("sum(if(src = dst, 0, weight)) AS tie"),
        F.expr("sum(if(src = dst, weight, NULL)) AS inner_weight"),
        F.expr("max(if(src = dst, luck, NULL)) AS luck"),
        F.expr("max(src = dst) AS is_own"),
    )
    scored = candidates.selectExpr(
        "*",
        "dst AS id",
        f"tie - degree / {total_weight} * (total + if(is_own, 0, degree)) AS worth",
    )
    return scored.groupBy("id", "degree").agg(
        F.expr("max(if(is_own, community, NULL)) AS community"),
        F.expr("max(luck) AS luck"),
        F.expr(
            "max(struct(worth, is_own, xxhash64(community), community)).community AS destination"
        ),
        F.expr("max(worth) + sum(inner_weight) AS move"),
        F.expr("max(worth + inner_weight) AS stay"),
    )
