"""Weakly and strongly connected components, and the bow-tie structure of a graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgraph.graph.iteration import IterativeRun, StateStore, iterating
from crawlgraph.graph.model import Graph, symmetrize_edges, with_endpoint_values
from crawlgraph.operators.skew import lookup
from crawlgraph.runtime import materialize, materialize_with_count

_STEPS_PER_JOB = 6
_MIN_PRIORITY = -(2**63)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex ``id`` in ``edges`` with the smallest id in its weakly connected ``component``.

    Each pass contracts every vertex into the vertex with the minimum hash within two hops, which shrinks
    each component by a constant factor regardless of its diameter (Boegeholz et al., 2020). XXH64 is a
    bijection on longs, so the hashes can be used as the ids for the next pass.
    """
    src_label = F.col("src_value")
    dst_label = F.col("dst_value")
    mappings, has_edges = [], True
    while has_edges:
        mappings.append(materialize(_find_min_neighbour_hashes(edges), "merges"))
        cross_edges = with_endpoint_values(edges, mappings[-1]).where(
            src_label != dst_label
        )
        contracted = cross_edges.select(
            F.least(src_label, dst_label).alias("src"),
            F.greatest(src_label, dst_label).alias("dst"),
        )
        edges, has_edges = materialize_with_count(contracted.distinct(), "contracted")

    # Rehash the labels of components that converged early once per later pass, to avoid label collisions.
    labels = mappings.pop()
    rehashed_label = F.col("label")
    for mapping in reversed(mappings):
        rehashed_label = F.xxhash64(rehashed_label)
        joined = lookup(mapping, labels.toDF("label", "final"), "label", "left")
        labels = joined.select("id", F.coalesce("final", rehashed_label).alias("label"))
    return _relabel_by_min_id(materialize(labels, "labels"))


def compute_bow_tie(graph: Graph) -> DataFrame:
    """Return each ``host``'s weak and strong component, labelled by their smallest hosts, and its ``region``.

    The ``core`` is the largest strongly connected component. Other hosts are ``in`` if they can reach it, ``out``
    if they are reachable from it, ``tendril`` if they are only weakly connected to it, and ``disconnected`` otherwise.
    """
    with iterating(graph.edges.sparkSession, 2 * graph.size) as run:
        wcc = run.cut(connected_components(graph.edges))
        # The best-connected vertex is almost always in the core, in which case one search also yields the regions.
        pivot = _select_pivot(graph.edges)
        reachability = _propagate_min_priorities(graph.edges, pivot, run)
        scc = run.cut(_find_strong_components(graph, reachability, pivot, run))

        scc_sizes = scc.groupBy("component").agg(
            F.count("*").alias("size"), F.max(F.col("id") == pivot).alias("pivotal")
        )
        core = scc_sizes.orderBy(F.desc("size"), "component").first()
        if core and not core.pivotal:
            reachability = _propagate_min_priorities(graph.edges, core.component, run)
        core_wcc_id = (
            core and wcc.where(F.col("id") == core.component).first().component
        )

    reachable_from_core = F.col("forward") == _MIN_PRIORITY
    reaches_core = F.col("backward") == _MIN_PRIORITY
    region = (
        F.when(reachable_from_core & reaches_core, "core")
        .when(reaches_core, "in")
        .when(reachable_from_core, "out")
        .when(F.col("weak_component") == F.lit(core_wcc_id), "tendril")
        .otherwise("disconnected")
    )
    membership = (
        wcc.toDF("id", "weak_component")
        .join(scc.toDF("id", "strong_component"), "id")
        .join(reachability, "id")
    )
    hosts = graph.named(
        membership.select(
            "id", "weak_component", "strong_component", region.alias("region")
        ),
        "host",
    )
    return graph.with_names(hosts, "weak_component", "strong_component")


def _find_min_neighbour_hashes(edges: DataFrame) -> DataFrame:
    symmetric_edges = symmetrize_edges(edges)
    one_hop_min = symmetric_edges.groupBy("dst").agg(
        F.least(F.xxhash64("dst"), F.min(F.xxhash64("src"))).alias("label")
    )
    return (
        lookup(symmetric_edges, one_hop_min, "dst")
        .groupBy(F.col("src").alias("id"))
        .agg(F.min("label").alias("label"))
    )


def _relabel_by_min_id(labels: DataFrame) -> DataFrame:
    min_ids = labels.groupBy("label").agg(F.min("id").alias("component"))
    return lookup(labels, min_ids, "label").select("id", "component")


def _select_pivot(edges: DataFrame) -> int:
    endpoints = edges.select(
        F.posexplode(F.array("src", "dst")).alias("incoming", "id")
    )
    degree_products = endpoints.groupBy("id").agg(
        (F.sum("incoming").cast("double") * F.sum(1 - F.col("incoming"))).alias("paths")
    )
    return degree_products.agg(F.max_by("id", F.struct("paths", "id"))).first()[0] or 0


def _priority(vertex_id: Column, pivot: int) -> Column:
    """Return a unique pseudorandom priority for each vertex, with ``pivot`` getting the minimum."""
    return (
        F.xxhash64(vertex_id)
        .bitwiseXOR(F.xxhash64(F.lit(pivot).cast("long")))
        .bitwiseXOR(F.lit(_MIN_PRIORITY))
    )


def _propagate_min_priorities(
    edges: DataFrame, pivot: int, run: IterativeRun
) -> DataFrame:
    """Label each vertex with the minimum priority among its ancestors (``forward``) and descendants (``backward``).

    Both include the vertex itself. The two searches run together on two copies of the graph: vertex v is
    2v in the original and 2v + 1 in the reversed copy. Only labels that changed in the last step are propagated.
    """
    src = F.col("src")
    dst = F.col("dst")
    label = F.col("label")
    arcs = [(2 * src, 2 * dst), (2 * dst + 1, 2 * src + 1)]
    arcs += [(endpoint, endpoint) for arc in arcs for endpoint in arc]
    doubled_edges = edges.select(
        F.inline(F.array(*(F.struct(a.alias("src"), b.alias("dst")) for a, b in arcs)))
    ).distinct()
    label_aggs = F.min(label).alias("label"), (
        F.min(label) < F.min(F.when(src == dst, label))
    ).alias("changed")

    with run.adjacency(doubled_edges) as adjacency:
        initial_priority = _priority(F.shiftright(src, 1), pivot)
        labels = adjacency.edges.where(src == dst).select(
            src.alias("id"), initial_priority.alias("label")
        )
        state_store, labels, has_updates = (
            StateStore(),
            labels.withColumn("changed", F.lit(True)),
            True,
        )
        while has_updates:
            for _ in range(_STEPS_PER_JOB):
                messages = adjacency.send(labels).where((src == dst) | F.col("changed"))
                labels = messages.groupBy(dst.alias("id")).agg(*label_aggs)
            labels, metrics = state_store.measure(labels, changed=F.count_if("changed"))
            has_updates = metrics["changed"]
    is_reversed = F.col("id") % 2 == 1
    forward = F.min(F.when(~is_reversed, label))
    backward = F.min(F.when(is_reversed, label))
    return run.cut(
        labels.groupBy(F.shiftright("id", 1))
        .agg(forward, backward)
        .toDF("id", "forward", "backward")
    )


def _find_strong_components(
    graph: Graph, labels: DataFrame, pivot: int, run: IterativeRun
) -> DataFrame:
    """Return each vertex's strong ``component``, given :func:`_propagate_min_priorities` labels for the full graph.

    A vertex whose forward and backward labels match belongs to that label's component. Two vertices with
    different labels are in different components, so the edge between them is dropped before the next search.
    """
    is_resolved = F.col("forward") == F.col("backward")
    resolved_dfs, edges = [], graph.edges
    while True:
        resolved_dfs.append(labels.where(is_resolved).select("id", "forward"))
        unresolved = labels.where(~is_resolved).select(
            "id", F.struct("forward", "backward")
        )
        same_label_edges = with_endpoint_values(edges, unresolved).where(
            F.col("src_value") == F.col("dst_value")
        )
        edges, edge_count = run.count(same_label_edges.select("src", "dst"))
        if not edge_count:
            break
        labels = _propagate_min_priorities(edges, pivot, run)
    all_vertices = graph.vertices.join(
        reduce(DataFrame.union, resolved_dfs), "id", "left"
    )
    # An unresolved vertex with no remaining edges is a singleton component.
    label = F.coalesce("forward", _priority(F.col("id"), pivot))
    return _relabel_by_min_id(all_vertices.select("id", label.alias("label")))
