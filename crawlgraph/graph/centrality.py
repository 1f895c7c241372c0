"""Approximate harmonic centrality using HyperBall (Boldi and Vigna, 2013)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgraph.graph.iteration import StateStore, iterating
from crawlgraph.graph.model import Graph, build_self_loops

# 2^11 registers give a standard error of 2.3%, and small sets are counted exactly.
SKETCH_BITS = 11

_STEPS_PER_JOB = 4
_EDGE_BYTES = 32


def estimate_harmonic_centrality(
    graph: Graph, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate each ``host``'s harmonic ``centrality`` and how many other hosts can reach it (``reached_by``).

    Harmonic centrality is the sum of the inverse distances from those hosts. Each vertex holds a
    HyperLogLog sketch of the vertices within a given distance, and each iteration extends that distance
    by one hop by merging its predecessors' sketches. Only sketches that grew are propagated again.
    """
    is_self_loop = F.col("src") == F.col("dst")
    merge_aggs = (
        F.hll_union_agg("ball").alias("ball"),
        F.max(F.when(is_self_loop, F.col("size"))).alias("previous_size"),
        F.max(F.when(is_self_loop, F.col("centrality"))).alias("centrality"),
    )
    size = F.hll_sketch_estimate("ball")
    size_delta = size - F.col("previous_size")
    sketches = graph.vertices.groupBy("id").agg(
        F.hll_sketch_agg("name", sketch_bits).alias("ball")
    )
    sketches = sketches.withColumns(
        {"size": size, "centrality": F.lit(0.0), "grew": F.lit(True)}
    )

    with (
        iterating(
            graph.edges.sparkSession, graph.size, 1 + 2**sketch_bits // _EDGE_BYTES
        ) as run,
        run.adjacency(graph.edges.union(build_self_loops(graph.vertices))) as adjacency,
    ):
        state_store = StateStore()
        for distance in count(1):
            merged = (
                adjacency.send(sketches)
                .where(is_self_loop | F.col("grew"))
                .groupBy(F.col("dst").alias("id"))
                .agg(*merge_aggs)
            )
            centrality = F.col("centrality") + size_delta / distance
            sketches = merged.withColumns(
                {"size": size, "centrality": centrality, "grew": size_delta != 0}
            )
            if distance % _STEPS_PER_JOB == 0:
                sketches, metrics = state_store.measure(
                    sketches, growing=F.count_if("grew")
                )
                if not metrics["growing"]:
                    break
    estimates = sketches.select(
        "id", F.col("size") - 1, F.greatest("centrality", F.lit(0.0))
    )
    return graph.named(estimates.toDF("id", "reached_by", "centrality"), "host")
