"""Predict which hosts each host will link to next.

A pair's score is a linear combination of three features, with learned non-negative weights:

* ``popularity``: the logarithm of the target's in-degree;
* ``reciprocal``: whether the target already links back;
* ``introductions``: the resource allocation index, i.e. the sum of 1 / degree over all common neighbors (``broker``).

The top-k search is exact, but avoids enumerating all pairs of a hub's neighbors. Host ids are assigned by descending
popularity, and each source scans its neighbors' adjacency lists in that order. If a list belongs to a pair's
lowest-degree common neighbor, the pair's ``introductions`` is bounded by ``rest``, the total weight of that neighbor
and all higher-degree ones. A list is pruned as soon as this upper bound cannot put its next host in the top k.
A hub's bound is very small, so its list is pruned early.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlgraph.analytics.views import get_cross_host_links
from crawlgraph.graph.model import symmetrize_edges
from crawlgraph.learning.classifier import feature_vector, fit_classifier
from crawlgraph.operators.skew import (
    assign_dense_ids,
    lookup,
    number_rows,
    tiled_join,
    top_n_per_group,
)
from crawlgraph.runtime import materialize, materialize_with_count

log = logging.getLogger(__name__)

FEATURES = ("popularity", "reciprocal", "introductions")

_EDGE_COLUMNS = ["src", "dst"]
# Temporal split: this earliest fraction of the known edges supplies the features, and the rest supply the labels.
_EARLY_SPLIT_FRACTION = 0.8
_RANKS_PER_ROW = 10_000
# Neighbor weights are summed as fixed-point integers, so the result does not depend on summation order.
_FIXED_POINT_SCALE = 1 << 36
# Each pass scans this many times deeper into the adjacency lists than the previous one. Does not affect results.
_DEPTH_GROWTH_FACTOR = 8


class Predictions(NamedTuple):
    """Predicted links, model weights, and hit counts for the model and for an in-degree baseline."""

    rows: DataFrame
    weights: dict[str, float]
    hits: int
    in_degree_hits: int


class _IndexedGraph(NamedTuple):
    """``hosts`` with an ``id`` assigned by descending in-degree, the ``edges`` between those ids, and ``ties``.

    ``ties`` holds the undirected adjacency lists. Each row has a vertex (``broker``) with its ``degree`` and
    ``weight``, and one neighbor (``id``) with its list position (``place``), ``popularity`` and upper bound (``rest``).
    """

    hosts: DataFrame
    edges: DataFrame
    ties: DataFrame


def predict_links(markers: DataFrame, cutoff: int, limit: int = 10) -> Predictions:
    """Rank the most likely new targets of each linking host, using anchors before ``cutoff`` (epoch seconds).

    Equal scores are ordered by descending target in-degree, then by target name.
    Later markers are used only to count hits.
    """
    edges = (
        get_cross_host_links(markers).groupBy("from_host", "to_host").agg(F.min("date"))
    )
    edges = materialize(edges.toDF(*_EDGE_COLUMNS, "first_date"), "dated-edges")
    known = edges.where(F.col("first_date") < cutoff)
    weights = _learn_weights(known, limit)
    graph = _build_indexed_graph(known.select(*_EDGE_COLUMNS))

    seeds = materialize(
        _compute_pair_features(graph, _seeds(graph, limit)), "candidates"
    )
    top_k = materialize(
        _ids_to_hosts(graph, _top_k_targets(graph, seeds, weights, limit)),
        "predictions",
    )
    baseline = _ids_to_hosts(graph, top_n_per_group(seeds, ["src"], ["dst"], limit))
    hits, in_degree_hits = (
        ranking.join(edges, _EDGE_COLUMNS, "semi").count()
        for ranking in (top_k, baseline)
    )
    log.info(
        "link prediction: %d hits, against %d when ranking by in-degree",
        hits,
        in_degree_hits,
    )
    rows = top_k.select("src", "rank", "dst", "score").toDF(
        "from_host", "rank", "to_host", "score"
    )
    return Predictions(rows, weights, hits, in_degree_hits)


def _learn_weights(known: DataFrame, limit: int) -> dict[str, float]:
    """Fit the feature weights on a temporal split of the known edges. Use equal weights if a class is missing.

    The training examples are the search's initial candidates: the seeds and the first hosts of every adjacency list.
    """
    split_date = known.agg(
        F.percentile_approx("first_date", _EARLY_SPLIT_FRACTION)
    ).first()[0]
    is_early = F.col("first_date") <= F.lit(split_date)
    graph = _build_indexed_graph(known.where(is_early).select(*_EDGE_COLUMNS))
    later_edges = known.where(~is_early)
    pairs = _seeds(graph, limit).union(
        _listed(graph, _source_neighbors(graph), 0, limit).select(*_EDGE_COLUMNS)
    )
    examples = _ids_to_hosts(graph, _compute_pair_features(graph, pairs)).join(
        later_edges, _EDGE_COLUMNS, "left"
    )
    label = F.col("first_date").isNotNull().alias("label")
    model = fit_classifier(
        materialize(examples, "examples").select(
            *_EDGE_COLUMNS, label, feature_vector([F.col(name) for name in FEATURES])
        ),
        _EDGE_COLUMNS,
        regParam=1e-4,
        lowerBoundsOnCoefficients=Matrices.dense(
            1, len(FEATURES), [0.0] * len(FEATURES)
        ),
    )
    return dict(
        zip(FEATURES, model.coefficients.tolist() if model else [1.0] * len(FEATURES))
    )


def _build_indexed_graph(edges: DataFrame) -> _IndexedGraph:
    is_target = F.col("end") == 1
    degrees = (
        edges.select(F.posexplode(F.array(*_EDGE_COLUMNS)).alias("end", "host"))
        .groupBy("host")
        .agg(
            (-F.count_if(is_target)).alias("obscurity"),
            F.count_if(~is_target).alias("out_degree"),
        )
    )
    hosts = assign_dense_ids(degrees, "obscurity", "host")[0].withColumn(
        "popularity", F.log1p(-F.col("obscurity"))
    )
    edges = materialize(
        _relabel_pairs(edges, hosts.select("host", "id")).select(*_EDGE_COLUMNS),
        "edges",
    )

    adjacency = (
        symmetrize_edges(edges)
        .distinct()
        .toDF("broker", "id")
        .withColumn("one", F.lit(1))
    )
    adjacency = number_rows(
        adjacency, ["broker"], ["id"], "place", {"degree": "one"}
    ).withColumns(
        {
            "place": F.col("place") - 1,
            "weight": F.ceil(_FIXED_POINT_SCALE / F.col("degree")),
            "size": F.floor(F.log2("degree")),
        }
    )
    # Bucket neighbors by log2 of their degree, so no window partition holds a hub's entire adjacency list.
    bucket_weights = adjacency.groupBy("id", "size").agg(F.sum("weight").alias("rest"))
    upper_bounds = bucket_weights.withColumn(
        "rest", F.sum("rest").over(Window.partitionBy("id").orderBy(F.desc("size")))
    )
    adjacency = lookup(
        adjacency,
        upper_bounds.join(hosts.select("id", "popularity"), "id"),
        ["id", "size"],
    )
    return _IndexedGraph(
        hosts, edges, materialize(adjacency.drop("one", "size"), "ties")
    )


def _seeds(graph: _IndexedGraph, limit: int) -> DataFrame:
    """Pair each linking host with its in-neighbors, and with enough popular hosts to include ``limit`` new targets."""
    sources = graph.hosts.where("out_degree > 0").select(
        F.col("id").alias("src"), "out_degree"
    )
    popular_pairs = _explode_range(
        sources, F.lit(0), F.col("out_degree") + limit, "dst"
    ).select(*_EDGE_COLUMNS)
    return popular_pairs.union(
        lookup(graph.edges.toDF("dst", "src"), sources, "src", "semi").select(
            *_EDGE_COLUMNS
        )
    )


def _top_k_targets(
    graph: _IndexedGraph, seeds: DataFrame, weights: dict[str, float], limit: int
) -> DataFrame:
    """Return each source's top ``limit`` targets, scanning progressively deeper into the adjacency lists.

    A list is pruned once it cannot beat the source's threshold (``bar``), the last entry of its current top k.
    """

    def compute_score(*features: Column) -> Column:
        return sum(weights[name] * value for name, value in zip(FEATURES, features))

    def score_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.select(
            *_EDGE_COLUMNS, compute_score(*map(F.col, FEATURES)).alias("score")
        )

    def can_beat_threshold(max_neighbor_weight: Column) -> Column:
        upper_bound = compute_score(
            F.col("popularity"), F.lit(0.0), max_neighbor_weight / _FIXED_POINT_SCALE
        )
        return F.struct((-upper_bound).alias("deficit"), "dst") < F.col("bar")

    candidates = score_pairs(seeds)
    active_scans = _source_neighbors(graph)
    first = 0
    stop = limit * _DEPTH_GROWTH_FACTOR
    while True:
        top_k = materialize(
            top_n_per_group(candidates, ["src"], [F.desc("score"), "dst"], limit),
            "best",
        )
        # A source with fewer candidates than the limit has no threshold, as its seeds already covered every host.
        threshold = F.struct((-F.col("score")).alias("deficit"), "dst").alias("bar")
        with_threshold = lookup(
            active_scans.drop("bar"),
            top_k.where(F.col("rank") == limit).select("src", threshold),
            "src",
        )
        unpruned_scans = _listed(graph, with_threshold, first, first + 1).where(
            can_beat_threshold(F.col("own_rest"))
        )
        active_scans, active_count = materialize_with_count(
            unpruned_scans.select(*with_threshold.columns), "askers"
        )
        if not active_count:
            return top_k
        pairs = _listed(graph, active_scans, first, stop).where(
            can_beat_threshold(F.least("own_rest", "rest"))
        )
        candidates = score_pairs(
            _compute_pair_features(graph, pairs.join(top_k, _EDGE_COLUMNS, "anti"))
        ).union(top_k.drop("rank"))
        first, stop = stop, stop * _DEPTH_GROWTH_FACTOR


def _source_neighbors(graph: _IndexedGraph) -> DataFrame:
    source_adjacency = lookup(
        graph.ties, graph.hosts.where("out_degree > 0"), "id", "semi"
    )
    return source_adjacency.select(
        "broker", "degree", F.col("id").alias("src"), F.col("rest").alias("own_rest")
    )


def _listed(
    graph: _IndexedGraph, askers: DataFrame, first: int, stop: int
) -> DataFrame:
    """Join each row of ``askers`` to the hosts at positions [``first``, ``stop``) in its ``broker``'s adjacency list."""
    positions = _explode_range(
        askers.where(F.col("degree") > first),
        F.lit(first),
        F.least("degree", F.lit(stop)) - 1,
        "place",
    )
    targets = graph.ties.select(
        "broker", "place", F.col("id").alias("dst"), "popularity", "rest"
    )
    return lookup(positions, targets, ["broker", "place"])


def _compute_pair_features(graph: _IndexedGraph, pairs: DataFrame) -> DataFrame:
    """Compute features for the distinct pairs that are not already edges.

    Common neighbors are found by expanding the lower-degree endpoint and probing the other's adjacency list.
    """
    hosts, edges, adjacency = graph
    non_edges = (
        pairs.select(*_EDGE_COLUMNS)
        .where("src != dst")
        .distinct()
        .join(edges, _EDGE_COLUMNS, "anti")
    )
    host_degrees = hosts.withColumn("links", F.col("out_degree") - F.col("obscurity"))
    non_edges = lookup(
        non_edges, host_degrees.select("id", "links").toDF("src", "own_links"), "src"
    )
    non_edges = lookup(
        non_edges,
        host_degrees.select("id", "links", "popularity").withColumnRenamed("id", "dst"),
        "dst",
    )
    lower_degree_id = F.when(
        F.col("own_links") < F.col("links"), F.col("src")
    ).otherwise(F.col("dst"))
    non_edges = materialize(
        non_edges.select(*_EDGE_COLUMNS, "popularity", lower_degree_id.alias("id")),
        "pairs",
    )

    neighbors = tiled_join(
        non_edges.drop("popularity"), adjacency.select("id", "broker", "weight"), ["id"]
    )
    common_neighbors = lookup(
        neighbors.withColumn("id", F.col("src") + F.col("dst") - F.col("id")),
        adjacency,
        ["broker", "id"],
        "semi",
    )
    weight_sums = common_neighbors.groupBy(*_EDGE_COLUMNS).agg(
        (F.sum("weight") / _FIXED_POINT_SCALE).alias("introductions")
    )
    reversed_edges = edges.toDF("dst", "src").withColumn("reciprocal", F.lit(1.0))
    return (
        non_edges.join(weight_sums, _EDGE_COLUMNS, "left")
        .join(reversed_edges, _EDGE_COLUMNS, "left")
        .select(*_EDGE_COLUMNS, *FEATURES)
        .fillna(0.0)
    )


def _ids_to_hosts(graph: _IndexedGraph, pairs: DataFrame) -> DataFrame:
    return _relabel_pairs(pairs, graph.hosts.select("id", "host"))


def _relabel_pairs(pairs: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace both endpoints of each pair using a ``mapping`` table of (old label, new label)."""
    for endpoint in _EDGE_COLUMNS:
        pairs = (
            lookup(pairs, mapping.toDF(endpoint, "label"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    return pairs


def _explode_range(
    rows: DataFrame, first: Column, last: Column, name: str
) -> DataFrame:
    """Explode each row over the integers from ``first`` to ``last`` inclusive, in chunks to avoid one large array."""
    start = F.col("start")
    chunks = rows.withColumn(
        "start", F.explode(F.sequence(first, last, F.lit(_RANKS_PER_ROW)))
    )
    return chunks.withColumn(
        name, F.explode(F.sequence(start, F.least(last, start + _RANKS_PER_ROW - 1)))
    )
