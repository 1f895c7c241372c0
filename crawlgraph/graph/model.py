"""Graphs with integer vertex ids, so that iterations shuffle 8 bytes per vertex instead of a URL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgraph.analytics.views import get_cross_host_links, get_page_edges
from crawlgraph.operators.skew import assign_dense_ids, lookup
from crawlgraph.runtime import materialize, materialize_with_count


@dataclass(frozen=True)
class Graph:
    """Materialized ``vertices`` (``id``, ``name``) and directed ``edges`` (``src``, ``dst``, attributes).

    Ids are assigned from 0 in name order. The smallest id in a set therefore belongs to its smallest
    name, and an algorithm that hashes ids gives the same result under any partitioning.
    """

    vertices: DataFrame
    edges: DataFrame
    vertex_count: int
    edge_count: int

    @classmethod
    def from_edges(
        cls, edges: DataFrame, extra_names: DataFrame | None = None
    ) -> Graph:
        """Build a graph, assigning dense ids to the edge endpoints and to any ``extra_names``.

        The first two columns of ``edges`` are the endpoints. Edges must be distinct and have no self-loops.
        """
        attributes = edges.columns[2:]
        named_edges, edge_count = materialize_with_count(
            edges.toDF("from_name", "to_name", *attributes), "named-edges"
        )
        names = named_edges.select(
            F.explode(F.array("from_name", "to_name")).alias("name")
        )
        if extra_names is not None:
            names = names.union(extra_names)
        indexed_names, vertex_count = assign_dense_ids(names.distinct(), "name")
        vertices = indexed_names.select("id", "name")
        with_src_ids = lookup(
            named_edges, vertices.toDF("src", "from_name"), "from_name"
        )
        encoded_edges = lookup(
            with_src_ids, vertices.toDF("dst", "to_name"), "to_name"
        ).select("src", "dst", *attributes)
        return cls(
            vertices, materialize(encoded_edges, "edges"), vertex_count, edge_count
        )

    @property
    def size(self) -> int:
        return self.vertex_count + self.edge_count

    def named(self, values: DataFrame, name_column: str) -> DataFrame:
        """Left join the vertices to ``values`` on ``id``, replacing the id with the vertex name in ``name_column``."""
        return (
            self.vertices.toDF("id", name_column).join(values, "id", "left").drop("id")
        )

    def with_names(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the vertex ids in ``columns`` with names."""
        result = df
        for column in columns:
            result = lookup(
                result.withColumnRenamed(column, "_id"),
                self.vertices.toDF("_id", column),
                "_id",
                "left",
            )
            result = result.select(*df.columns)
        return result


def build_host_link_graph(markers: DataFrame) -> Graph:
    """Return the host graph, with an edge wherever a page on one host has an anchor to another host."""
    return Graph.from_edges(
        get_cross_host_links(markers).select("from_host", "to_host").distinct()
    )


def build_page_link_graph(markers: DataFrame) -> Graph:
    """Return the graph of anchors between pages. Every source is a vertex, even if it has no edges."""
    return Graph.from_edges(get_page_edges(markers), markers.select("source"))


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, using a single scan."""
    forward = F.struct("src", "dst")
    backward = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(
        F.inline(F.array(forward, backward)), *edges.drop("src", "dst").columns
    )


def build_self_loops(vertices: DataFrame) -> DataFrame:
    """Return a self-loop for each ``id``, which lets a vertex carry its state into the next iteration."""
    return vertices.select(F.col("id").alias("src"), F.col("id").alias("dst"))


def with_endpoint_values(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Inner join both edge endpoints to ``values`` (id, value), adding ``src_value`` and ``dst_value``."""
    return lookup(
        lookup(edges, values.toDF("src", "src_value"), "src"),
        values.toDF("dst", "dst_value"),
        "dst",
    )
