"""Cohesion metrics on the undirected host graph: triangle counts and k-core decomposition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgraph.graph.iteration import ShardedAdjacency, StateStore, iterating
from crawlgraph.graph.model import (
    Graph,
    symmetrize_edges,
    build_self_loops,
    with_endpoint_values,
)
from crawlgraph.runtime import materialize

_STEPS_PER_JOB = 4
_MAX_LONG = 2**63 - 1


def count_host_triangles(graph: Graph) -> DataFrame:
    """Compute each ``host``'s ``neighbours``, ``mutual`` link and ``triangles`` counts and ``clustering`` coefficient.

    Each edge is oriented towards its higher-degree endpoint. In a graph with E edges, this bounds the
    out-degree of every vertex by sqrt(2E) regardless of its degree. Each triangle is found exactly once,
    by intersecting the successors of its two lower-ranked vertices.
    """
    src = F.col("src")
    dst = F.col("dst")
    degree = F.col("neighbours")
    undirected_edges = graph.edges.groupBy(
        F.least(src, dst).alias("src"), F.greatest(src, dst).alias("dst")
    ).count()
    degrees = (
        symmetrize_edges(undirected_edges)
        .groupBy(src.alias("id"))
        .agg(
            F.count("*").alias("neighbours"),
            F.count_if(F.col("count") == 2).alias("mutual"),
        )
    )
    degrees = materialize(degrees, "degrees")
    ranked_edges = with_endpoint_values(
        undirected_edges, degrees.select("id", F.struct(degree, "id"))
    )
    endpoints = F.least("src_value", "dst_value")["id"].alias("src"), F.greatest(
        "src_value", "dst_value"
    )["id"].alias("dst")
    oriented_edges = materialize(ranked_edges.select(*endpoints), "pointed-edges")

    with_successors = with_endpoint_values(
        oriented_edges, oriented_edges.groupBy(src).agg(F.collect_list(dst))
    )
    triangles = with_successors.select(
        src, dst, F.explode(F.array_intersect("src_value", "dst_value")).alias("third")
    )
    triangle_counts = (
        triangles.select(F.explode(F.array(src, dst, "third")).alias("id"))
        .groupBy("id")
        .count()
    )
    hosts = degrees.join(triangle_counts.toDF("id", "triangles"), "id", "left")
    clustering = F.try_divide(2 * F.col("triangles"), degree * (degree - 1))
    return graph.named(hosts.withColumn("clustering", clustering), "host").fillna(0)


def compute_core_numbers(graph: Graph) -> DataFrame:
    """Compute each ``host``'s degree (``neighbours``) and exact ``core_number``.

    Each vertex starts with its degree as an estimate and repeatedly replaces it with the h-index of its
    neighbours' estimates, which converges to the core number (Lu et al., 2016). Each vertex stores a
    histogram of those estimates, with all values at or above its own in a single bin, so only neighbours
    whose estimate decreased need to send an update.
    """
    symmetric_edges = symmetrize_edges(graph.edges).distinct()
    core = F.col("core")
    with (
        iterating(graph.edges.sparkSession, 2 * graph.size) as run,
        run.adjacency(
            symmetric_edges.union(build_self_loops(graph.vertices))
        ) as adjacency,
    ):
        degrees = run.cut(
            adjacency.edges.where("src != dst")
            .groupBy("src")
            .count()
            .toDF("id", "core")
        )
        cores = degrees.withColumns(
            {
                "previous": F.lit(_MAX_LONG),
                "histogram": F.array(_histogram_bin(core, core)),
            }
        )
        state_store, has_updates = StateStore(), True
        while has_updates:
            for _ in range(_STEPS_PER_JOB):
                cores = _update_core_estimates(adjacency, cores)
            cores, metrics = state_store.measure(
                cores, falling=F.count_if(core < F.col("previous"))
            )
            has_updates = metrics["falling"]
    hosts = degrees.toDF("id", "neighbours").join(
        cores.select("id", core.cast("int").alias("core_number")), "id"
    )
    return graph.named(hosts, "host")


def _update_core_estimates(adjacency: ShardedAdjacency, cores: DataFrame) -> DataFrame:
    """Apply decreased estimates to the neighbours' histograms and recompute the h-indexes.

    Deltas are pre-aggregated by value, so a hub collects a short list instead of one entry per neighbour.
    """
    core = F.col("core")
    previous = F.col("previous")
    is_self_loop = F.col("src") == F.col("dst")
    payload = F.when(is_self_loop, F.col("histogram")).when(
        core < previous, F.array(_histogram_bin(previous, -1), _histogram_bin(core, 1))
    )
    messages = adjacency.send(cores).select(
        F.col("dst").alias("id"),
        F.when(is_self_loop, core).alias("own"),
        F.inline(payload),
    )
    bin_counts = messages.groupBy("id", "value").agg(
        F.sum("count").alias("count"), F.max("own").alias("own")
    )
    sorted_bins = F.sort_array(
        F.collect_list(F.struct("value", "count")), asc=False
    ).alias("bars")
    histograms = bin_counts.groupBy("id").agg(
        sorted_bins, F.max("own").alias("previous")
    )

    upper_bins = F.filter("bars", lambda bin_: bin_["value"] >= core)
    lower_bins = F.filter(
        "bars", lambda bin_: (bin_["value"] < core) & (bin_["count"] > 0)
    )
    top_bin = _histogram_bin(
        core,
        F.aggregate(
            upper_bins, F.lit(0).cast("long"), lambda acc, bin_: acc + bin_["count"]
        ),
    )
    updated = histograms.withColumn("core", _h_index(F.col("bars")))
    return updated.select(
        "id", core, previous, F.array_append(lower_bins, top_bin).alias("histogram")
    )


def _histogram_bin(value: Column | int, count: Column | int) -> Column:
    return F.struct(
        F.lit(value).cast("long").alias("value"),
        F.lit(count).cast("long").alias("count"),
    )


def _h_index(bins: Column) -> Column:
    """Return the largest h such that at least h values are >= h. ``bins`` must be sorted by descending value."""

    def accumulate(acc: Column, bin_: Column) -> Column:
        cumulative_count = acc["count"] + bin_["count"]
        return _histogram_bin(
            F.greatest(acc["value"], F.least(bin_["value"], cumulative_count)),
            cumulative_count,
        )

    return F.aggregate(bins, _histogram_bin(0, 0), accumulate)["value"]
