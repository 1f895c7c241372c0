"""Link analysis: PageRank, its variants, and HITS."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgraph.analytics.views import get_cross_host_links
from crawlgraph.functions.dates import utc_year
from crawlgraph.functions.urls import url_host
from crawlgraph.graph.iteration import (
    ShardedAdjacency,
    IterativeRun,
    StateStore,
    iterating,
)
from crawlgraph.graph.model import Graph
from crawlgraph.operators.skew import lookup
from crawlgraph.operators.urls import with_source_columns

DAMPING = 0.85
# Convergence threshold on the maximum relative error of any score.
TOLERANCE = 3e-4

_ITERATIONS_PER_JOB = 10


def page_rank(
    graph: Graph, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the PageRank ``score`` of each ``url``. Scores sum to 1."""
    visits, total = _expected_visits(graph, graph.vertices, damping, tolerance)
    return graph.named(
        visits.select("id", (F.col("visits") / total).alias("score")), "url"
    )


def yearly_host_rank(
    markers: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute PageRank on each year's host graph, weighting edges by their number of distinct linking pages.

    The years are disjoint subgraphs of a single graph, so one run ranks all of them.
    """
    year = utc_year(F.col("date")).alias("year")
    endpoints = (
        F.struct(year, F.col(column).alias("host")).alias(column)
        for column in ("from_host", "to_host")
    )
    graph = Graph.from_edges(
        get_cross_host_links(markers)
        .groupBy(*endpoints)
        .agg(F.count_distinct("source").alias("weight"))
    )
    visits, _ = _expected_visits(graph, graph.vertices, damping, tolerance)
    hosts = graph.named(visits, "vertex").select("vertex.*", "visits")
    yearly_totals = hosts.groupBy("year").agg(F.sum("visits").alias("total"))
    return lookup(hosts, yearly_totals, "year").select(
        "year", "host", (F.col("visits") / F.col("total")).alias("score")
    )


def trust_rank(
    graph: Graph,
    start_urls: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Propagate ``trust`` from the hosts of the ``trusted`` start URLs. Unreachable hosts score 0."""
    trusted_hosts = with_source_columns(start_urls.where("trusted"), "url").select(
        url_host(F.col("source")).alias("name")
    )
    visits, total = _expected_visits(
        graph, graph.vertices.join(trusted_hosts, "name", "semi"), damping, tolerance
    )
    return graph.named(
        visits.select("id", (F.col("visits") / total).alias("trust")), "host"
    ).fillna(0.0)


def hubs_and_authorities(graph: Graph, iterations: int = 20) -> DataFrame:
    """Return each ``host``'s HITS ``hub`` and ``authority`` scores. Each score column sums to 1.

    Normalization commutes with the sums, so it is applied only between jobs, to keep the values in range.
    """
    reversed_edges = graph.edges.select(
        F.col("dst").alias("src"), F.col("src").alias("dst")
    )
    with (
        iterating(graph.edges.sparkSession, graph.size) as loop,
        loop.adjacency(graph.edges) as forward,
        loop.adjacency(reversed_edges) as backward,
    ):
        hubs = graph.vertices.select("id", F.lit(1.0).alias("score"))
        for remaining in reversed(range(iterations)):
            authorities = _sum_neighbor_scores(forward, hubs)
            if remaining % (_ITERATIONS_PER_JOB // 2) == 0:
                authorities = _normalize_scores(loop, authorities)
            hubs = _sum_neighbor_scores(backward, authorities)
        hubs = _normalize_scores(loop, hubs)
    scores = hubs.toDF("id", "hub").join(
        authorities.toDF("id", "authority"), "id", "full"
    )
    return graph.named(scores, "host").fillna(0.0)


def _sum_neighbor_scores(adjacency: ShardedAdjacency, scores: DataFrame) -> DataFrame:
    return (
        adjacency.send(scores)
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum("score").alias("score"))
    )


def _normalize_scores(loop: IterativeRun, scores: DataFrame) -> DataFrame:
    scores, metrics = loop.measure(scores, total=F.sum("score"))
    return scores.withColumn("score", F.col("score") / (metrics["total"] or 1.0))


def _expected_visits(
    graph: Graph, seeds: DataFrame, damping: float, tolerance: float
) -> tuple[DataFrame, float]:
    """Return the expected ``visits`` per vertex, given one random walk from each seed, and their total.

    A walk continues with probability ``damping`` and ends at a dangling vertex. The counts are proportional
    to the PageRank in which dangling vertices teleport to the seeds, so no iteration needs a global sum.
    """
    weight = F.col("weight") if "weight" in graph.edges.columns else F.lit(1)
    seed_visits = F.coalesce("own", F.lit(0.0))
    arrivals = F.coalesce("arrivals", F.lit(0.0))
    target = F.col("dst").alias("id")
    arrivals_agg = F.sum((seed_visits + arrivals) * F.col("share")).alias("arrivals")
    delta = arrivals - F.coalesce("before", F.lit(0.0))
    metric_aggs = {
        "change": F.max(F.abs(F.try_divide(delta, seed_visits + arrivals))),
        "total": F.sum(seed_visits + arrivals),
    }
    # The remaining error is bounded by the tail of a geometric series starting from the last job's change.
    decay = damping**_ITERATIONS_PER_JOB
    tail_factor = decay / (1 - decay)

    with iterating(graph.edges.sparkSession, graph.size) as loop:
        seeds = loop.cut(seeds.select("id", F.lit(1.0).alias("own")))
        out_weights = graph.edges.groupBy("src").agg(F.sum(weight).alias("outgoing"))
        transitions = lookup(
            graph.edges,
            out_weights.join(seeds.toDF("src", "own"), "src", "left"),
            "src",
        ).select(
            "src", "dst", "own", (damping * weight / F.col("outgoing")).alias("share")
        )
        state_store, state, previous_change = (
            StateStore(),
            seeds.withColumn("arrivals", F.lit(0.0)),
            0.0,
        )
        with loop.adjacency(transitions) as adjacency:
            while True:
                current = state.select("id", "arrivals")
                for _ in range(_ITERATIONS_PER_JOB):
                    current = (
                        adjacency.send(current, "left")
                        .groupBy(target)
                        .agg(arrivals_agg)
                    )
                joined = state.select(
                    "id", "own", F.col("arrivals").alias("before")
                ).join(current, "id", "full")
                state, metrics = state_store.measure(joined, **metric_aggs)
                change = metrics["change"] or 0.0
                if change * tail_factor <= tolerance:
                    return (
                        state.select("id", (seed_visits + arrivals).alias("visits")),
                        metrics["total"] or 1.0,
                    )
                # Walks in a rank sink decay at exactly this rate, so extrapolate by summing the geometric series.
                if math.isclose(change, decay * previous_change, rel_tol=0.1):
                    state = state.withColumn("arrivals", arrivals + tail_factor * delta)
                previous_change = change
