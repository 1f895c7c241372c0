"""Prepare the removal of given domains' captures from the archives and link store, e.g. for a legal request.

Like all other jobs, this one never deletes files. It removes the domains' rows from the store's current version, writes
a filtered replacement for each archive containing their records, and lists the files to delete. The data is only
physically erased once an operator has processed that list.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgraph import files
from crawlgraph.functions.text import bind
from crawlgraph.functions.urls import url_host
from crawlgraph.operators.urls import with_source_columns
from crawlgraph.plans.link_store import LinkStore
from crawlgraph.runtime import materialize, save_table, use_small_arrow_batches
from crawlgraph.sources.catalog import CATALOG_SCHEMA
from crawlgraph.sources.reading import ScanOptions
from crawlgraph.sources.warc import read_warc, scan_archives
from crawlgraph.sources.writing import archive_writer


class TakedownResult(NamedTuple):
    """The output tables of a takedown.

    ``receipt`` counts the ``banned`` and ``kept`` records per archive and rows per crawl. ``removals`` lists the
    ``location`` of each file to delete and its ``replacement``, if any. ``unchecked`` lists the archives that
    may contain undetected banned records because of corruption or invalid target URIs.
    """

    receipt: DataFrame
    removals: DataFrame
    unchecked: DataFrame


def is_in_domains(url: Column, domains: Collection[str]) -> Column:
    """Return whether the host of a normalized URL is one of ``domains`` or a subdomain of one."""
    suffixes = F.lit([f".{domain.lower()}" for domain in domains]).cast("array<string>")
    is_match = bind(
        F.concat(F.lit("."), url_host(url)),
        lambda host: F.exists(suffixes, lambda suffix: host.endswith(suffix)),
    )
    return is_match.eqNullSafe(True)


def prepare_takedown(
    domains: Collection[str], archives: DataFrame, store: LinkStore, output: str
) -> TakedownResult:
    """Write replacement archives and result tables to the new directory ``output``.

    Kept records and rows are counted by reading them back. Records of any type are matched on their target URI and
    markers on their source page, so inbound links from other pages are retained, as are error entries. A corrupt
    archive's replacement ends at the point of corruption. The store's removals include every file that its new version
    does not reference, so deleting them also erases its version history.
    """
    if not all(domains):
        raise ValueError("a domain must not be empty")
    is_banned = is_in_domains(F.col("source"), domains)
    archive_stats = materialize(
        _count_banned_records(archives, is_banned), "inspection"
    )
    unchecked = archive_stats.where("damaged OR invalid_targets > 0").select(
        "path", "damaged", "invalid_targets"
    )
    unchecked = save_table(unchecked, f"{output}/unchecked")

    affected_archives = materialize(
        archives.join(archive_stats.where("banned > 0"), "path", "semi"), "catalog"
    )
    with use_small_arrow_batches(archives.sparkSession):
        replacements = materialize(
            _write_filtered_archives(
                affected_archives, is_banned, f"{output}/archives"
            ),
            "catalog",
        )
    rewritten_records = read_warc(
        replacements.withColumn("data_origin", F.lit("")),
        fail_on_damage=True,
        content=False,
    )
    archive_counts = archive_stats.join(
        rewritten_records.groupBy(F.col("file").alias("path")).count(), "path", "left"
    )
    kept_count = F.when(F.col("banned") > 0, F.zeroifnull("count")).otherwise(
        F.col("records")
    )
    receipt = archive_counts.select(
        F.lit("archives"), "path", "banned", kept_count
    ).toDF("store", "name", "banned", "kept")

    version = store.delete(is_banned)
    replacement_mapping = affected_archives.select("path", "location").join(
        replacements.withColumnRenamed("location", "replacement"), "path"
    )
    unreferenced_files = store.versions.unused_files(version).select(
        "location", F.lit(None)
    )
    removals = save_table(
        replacement_mapping.select("location", "replacement").union(unreferenced_files),
        f"{output}/removals",
    )
    return TakedownResult(
        save_table(
            receipt.union(_count_rows_by_crawl(store, version)), f"{output}/receipt"
        ),
        removals,
        unchecked,
    )


def _count_banned_records(archives: DataFrame, is_banned: Column) -> DataFrame:
    records = with_source_columns(
        scan_archives(archives, ScanOptions(headers_only=True)), "target_uri"
    )
    return records.groupBy(F.col("file").alias("path")).agg(
        F.count("content").alias("records"),
        F.count_if(is_banned).alias("banned"),
        F.count_if(F.col("source").isNull()).alias("invalid_targets"),
        (F.count("damage") > 0).alias("damaged"),
    )


def _write_filtered_archives(
    archives: DataFrame, is_banned: Column, folder: str
) -> DataFrame:
    """Rewrite each archive without its banned records in a single task, preserving record order without a shuffle."""
    scan = scan_archives(archives, ScanOptions(places=True), spread=False)
    records = with_source_columns(scan, "target_uri").where(~is_banned)
    location = F.format_string(
        "%s/%s.warc.gz",
        F.lit(files.qualify_path(archives.sparkSession, folder)),
        F.sha2("file", 256),
    )
    retained_records = records.select(
        "file", location, F.concat("place.head", "content")
    ).toDF("path", "location", "record")
    return retained_records.mapInArrow(_write_archives, CATALOG_SCHEMA)


def _write_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write one file per archive. A trailing sentinel row with no record ensures that even empty ones are written."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (path, location), archive_rows in groupby(
        rows, lambda row: (row["path"], row["location"])
    ):
        with archive_writer(location) as append:
            size = sum(append(row["record"]) for row in archive_rows if row["record"])
        yield pa.record_batch({"path": [path], "location": [location], "size": [size]})


def _count_rows_by_crawl(store: LinkStore, version: int) -> DataFrame:
    counts_before, counts_after = (
        store.markers(number).groupBy("data_origin").count()
        for number in (version - 1, version)
    )
    kept_count = F.zeroifnull("kept")
    joined = counts_before.join(
        counts_after.withColumnRenamed("count", "kept"), "data_origin", "left"
    )
    return joined.select(
        F.lit("markers"), "data_origin", F.col("count") - kept_count, kept_count
    )
