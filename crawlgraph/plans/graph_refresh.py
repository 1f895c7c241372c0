"""Incrementally merge new deliveries of archives into a persisted host graph.

Each delivery writes a full snapshot of the graph to ``version=<n>/delivery=<name>``. Versions are
immutable, so an interrupted refresh leaves the previous one intact. Refreshes are idempotent: a
delivery whose name is already committed is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgraph import files
from crawlgraph.analytics.hosts import host_graph
from crawlgraph.operators.events import select_markers
from crawlgraph.plans.ingest import extract_archive_events
from crawlgraph.runtime import save_table
from crawlgraph.sources.sinks import format_partition_dir, parse_partition_value

_EDGE_KEYS = ("from_host", "to_host")
_SCHEMA = "from_host string, to_host string, links long, added_links long, first_date long, last_date long, change string"


def merge_archives_into_graph(
    archives: DataFrame, path: str, delivery: str
) -> DataFrame:
    """Merge the links from a catalog of archives into the graph at ``path``; see :func:`merge_markers_into_graph`."""
    return merge_markers_into_graph(
        select_markers(extract_archive_events(archives)), path, delivery
    )


def merge_markers_into_graph(markers: DataFrame, path: str, delivery: str) -> DataFrame:
    """Merge the links in ``markers`` into the graph at ``path``, creating it if needed, and return the graph.

    ``added_links`` and ``change`` describe how the latest delivery affected each edge. Distinct page
    counts cannot be updated without the earlier markers, so the persisted graph omits them.
    """
    spark = markers.sparkSession
    versions = _list_complete_versions(spark, path)
    existing_df = spark.read.schema(_SCHEMA).parquet(versions[-1]) if versions else None
    delivery_dir = format_partition_dir("delivery", delivery)
    if any(version.endswith(f"/{delivery_dir}") for version in versions):
        return existing_df

    links = F.col("links")
    added_links = F.col("added_links")
    edges_df = host_graph(markers).select(
        *_EDGE_KEYS, links, "first_date", "last_date", links.alias("added_links")
    )
    if existing_df is not None:
        edges_df = edges_df.union(
            existing_df.select(*_EDGE_KEYS, links, "first_date", "last_date", F.lit(0))
        )
    merged_df = edges_df.groupBy(*_EDGE_KEYS).agg(
        F.sum(links).alias("links"),
        F.sum(added_links).alias("added_links"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    change_type = (
        F.when(added_links == 0, "unchanged")
        .when(added_links == links, "inserted")
        .otherwise("updated")
    )
    next_version = max(_list_version_numbers(spark, path), default=-1) + 1
    return save_table(
        merged_df.withColumn("change", change_type),
        f"{path}/version={next_version}/{delivery_dir}",
    )


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    return sorted(
        int(parse_partition_value(name))
        for name in files.list_child_names(spark, path, prefix="version=")
    )


def _list_complete_versions(spark: SparkSession, path: str) -> list[str]:
    version_dirs = (
        f"{path}/version={version}" for version in _list_version_numbers(spark, path)
    )
    delivery_dirs = (
        f"{version_dir}/{name}"
        for version_dir in version_dirs
        for name in files.list_child_names(spark, version_dir)
    )
    return [
        delivery_dir
        for delivery_dir in delivery_dirs
        if files.is_committed(spark, delivery_dir)
    ]
