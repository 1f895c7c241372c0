"""Export graphs as vertex and edge tables or adjacency lists for external graph tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgraph.graph.model import Graph
from crawlgraph.runtime import save_table


def export_graph(graph: Graph, path: str) -> tuple[DataFrame, DataFrame]:
    """Write and return the tables ``vertices`` (``vertex_id``, ``url``) and ``edges`` (``from_id``, ``to_id``)."""
    vertices = save_table(graph.vertices.toDF("vertex_id", "url"), f"{path}/vertices")
    return vertices, save_table(
        graph.edges.select("src", "dst").toDF("from_id", "to_id"), f"{path}/edges"
    )


def build_adjacency_lists(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each exported vertex with its sorted ``successors`` and its ``in_degree``.

    Each list is a single array with 8 bytes per successor. Use the edge table if that is too large for one row.
    """
    successors = edges.groupBy(F.col("from_id").alias("vertex_id")).agg(
        F.collect_list("to_id").alias("targets")
    )
    in_degrees = edges.groupBy(F.col("to_id").alias("vertex_id")).count()
    return (
        vertices.join(successors, "vertex_id", "left")
        .join(in_degrees, "vertex_id", "left")
        .select(
            "vertex_id",
            "url",
            F.coalesce(F.sort_array("targets"), F.array().cast("array<long>")).alias(
                "successors"
            ),
            F.coalesce("count", F.lit(0)).alias("in_degree"),
        )
    )
