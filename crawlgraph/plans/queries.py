"""Ingestion and maintenance jobs that run on the tables in a data directory.

Each job writes to a new path in the shared scratch directory, then reads back and returns its output.
"""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgraph.functions import http
from crawlgraph.operators.events import Rules, extract_record_targets
from crawlgraph.operators.responses import filter_http_responses, unpack_bodies
from crawlgraph.plans.graph_refresh import (
    merge_archives_into_graph,
    merge_markers_into_graph,
)
from crawlgraph.plans.ingest import (
    ingest,
    ingest_manifests,
    ingest_per_archive,
    ingest_records,
)
from crawlgraph.plans.link_store import LinkStore, compact_markers, upsert_records
from crawlgraph.plans.quarantine import audit_markers
from crawlgraph.plans.revisits import resolve_revisits
from crawlgraph.plans.summaries import sync_host_graph
from crawlgraph.plans.takedown import prepare_takedown
from crawlgraph.runtime import run_concurrently, materialize, new_scratch_path
from crawlgraph.sources.manifests import read_manifests
from crawlgraph.sources.reading import HEADER_COLUMNS, ScanOptions
from crawlgraph.sources.sinks import read_errors, read_markers, write_markers
from crawlgraph.sources.tables import (
    STORE_PREFIX,
    load_for_parsing,
    load_markers,
    load_table,
    restore_archives,
    restore_manifests,
)
from crawlgraph.sources.warc import build_damage_report, read_warc, scan_archives
from crawlgraph.sources.warc_format import load_warc, save_warc

# 2024-04-01T00:00:00Z, the cutoff that splits the archives into two deliveries.
SECOND_DELIVERY_DATE = 1711929600
# 2023-01-01T00:00:00Z, the cutoff that splits the stored markers into two loads.
SECOND_LOAD_DATE = 1672531200
BANNED_DOMAINS = ("blogs.example", "zindora.example")


def warc_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plain, gzip and bzip2 archives into one row per record."""
    return read_warc(restore_archives(spark, data_dir)).drop("data_origin")


def archive_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List corrupt or truncated archives so they can be redelivered before ingestion."""
    return build_damage_report(
        scan_archives(restore_archives(spark, data_dir), ScanOptions(html_only=True))
    )


def manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plain and gzipped manifests into one prefixed path per line."""
    return read_manifests(restore_manifests(spark, data_dir), STORE_PREFIX).drop("line")


def warc_to_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all archives and return the marker table."""
    run_dir = new_scratch_path(spark, "ingest")
    ingest(restore_archives(spark, data_dir), f"{run_dir}/markers", f"{run_dir}/errors")
    return read_markers(spark, f"{run_dir}/markers")


def error_log_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all archives and return the error log."""
    run_dir = new_scratch_path(spark, "ingest")
    ingest(restore_archives(spark, data_dir), f"{run_dir}/markers", f"{run_dir}/errors")
    return read_errors(spark, f"{run_dir}/errors", archive="string")


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all archives and return record, marker and reject counts per archive."""
    run_dir = new_scratch_path(spark, "ingest")
    ingest(
        restore_archives(spark, data_dir),
        f"{run_dir}/markers",
        f"{run_dir}/errors",
        f"{run_dir}/metrics",
    )
    return spark.read.parquet(f"{run_dir}/metrics").drop("failure")


def strict_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each archive atomically and return its outcome with counts of published markers and logged errors."""
    run_dir = new_scratch_path(spark, "ingest")
    ingest(
        restore_archives(spark, data_dir),
        f"{run_dir}/markers",
        f"{run_dir}/errors",
        f"{run_dir}/metrics",
        strict=True,
    )
    marker_counts = (
        read_markers(spark, f"{run_dir}/markers", path="string").groupBy("path").count()
    )
    archive_metrics = spark.read.parquet(f"{run_dir}/metrics").join(
        marker_counts, "path", "left"
    )
    error_count = (
        F.col("date_errors")
        + F.col("url_errors")
        + F.col("link_errors")
        + F.col("damaged").cast("int")
    )
    return archive_metrics.select(
        "path",
        F.coalesce("failure", F.lit("completed")).alias("outcome"),
        F.coalesce("count", F.lit(0)).alias("markers"),
        error_count.alias("errors"),
    )


def manifest_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archives listed in the manifests, with one output per archive name, and return the markers."""
    run_dir = new_scratch_path(spark, "ingest")
    manifests = restore_manifests(spark, data_dir)
    archives = restore_archives(spark, data_dir)
    ingest_manifests(
        manifests, STORE_PREFIX, f"{run_dir}/markers", f"{run_dir}/errors", archives
    )
    return read_markers(spark, f"{run_dir}/markers", archive="string")


def records_to_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pre-split records and return their markers, each with its position within the record."""
    run_dir = new_scratch_path(spark, "ingest")
    ingest_records(
        load_for_parsing(spark, data_dir, "warc_records"),
        ["record_id"],
        f"{run_dir}/markers",
        f"{run_dir}/errors",
    )
    return read_markers(spark, f"{run_dir}/markers", record_id="long", pos="int")


def packed_page_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pre-split records with de-chunked, decompressed bodies, and return each visit's body and link targets."""
    run_dir = new_scratch_path(spark, "ingest")
    records = load_for_parsing(spark, data_dir, "warc_records")
    ingest_records(
        records,
        ["record_id", "file"],
        f"{run_dir}/markers",
        f"{run_dir}/errors",
        rules=Rules(unpack_bodies=True),
    )
    visits = extract_record_targets(
        unpack_bodies(filter_http_responses(records)),
        ["record_id", "packing", "content"],
    )
    body = http.body_bytes(F.col("content"), http.head_length(F.col("content")))
    return visits.select(
        "record_id", F.col("packing").alias("outcome"), body.alias("body"), "links"
    )


def markers_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored markers in the link store's file format and read them back."""
    return write_markers(
        load_markers(spark, data_dir), new_scratch_path(spark, "markers")
    )


def markers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive records into a copy of the link store, replacing redelivered fetches."""
    return _build_merged_store(spark, data_dir).markers()


def link_store_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the markers added to or removed from the link store by upserting the archive records."""
    store = _build_merged_store(spark, data_dir)
    with store.sized_for_changes(since=1):
        return materialize(store.changes(since=1), "changes")


def markers_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the link store without the duplicates caused by repeated loads."""
    return compact_markers(
        load_markers(spark, data_dir), new_scratch_path(spark, "compacted")
    )


def link_store_versions(
    spark: SparkSession, data_dir: str, withdrawn_crawl: str = "wide-2023b"
) -> DataFrame:
    """Load a link store, delete a crawl, roll the delete back, and summarize each named version by crawl and host.

    Two deliveries of archives are ingested concurrently. The first delete attempt is staged but
    never committed.
    """
    root = new_scratch_path(spark, "store")
    archives = restore_archives(spark, data_dir)
    store = LinkStore(spark, root)
    is_withdrawn = F.col("data_origin") == withdrawn_crawl
    versions = store.versions
    is_first_delivery = F.col("arrived_at") < F.timestamp_seconds(
        F.lit(SECOND_DELIVERY_DATE)
    )

    versions.give_name("base", store.add(load_markers(spark, data_dir)))
    run_concurrently(
        spark,
        *(
            partial(ingest_per_archive, archives.where(condition), root)
            for condition in (is_first_delivery, ~is_first_delivery)
        ),
    )
    versions.give_name("loaded")
    store.prepare_delete(is_withdrawn)
    versions.give_name("withdrawn", store.delete(is_withdrawn))
    versions.give_name("restored", versions.roll_back("loaded"))

    version_names = "base", "loaded", "withdrawn", "restored"
    snapshots = (
        store.markers(name).withColumn("version", F.lit(name)) for name in version_names
    )
    is_visit = F.col("link") == ""
    count_aggs = F.count_if(is_visit).alias("visits"), F.count_if(~is_visit).alias(
        "links"
    )
    by_host = reduce(DataFrame.union, snapshots).groupBy(
        "version", "data_origin", "source_host"
    )
    return by_host.agg(*count_aggs, F.max("date").alias("last_date"))


def takedown_plan(
    spark: SparkSession, data_dir: str, domains: Collection[str] = BANNED_DOMAINS
) -> DataFrame:
    """Prepare a takedown of ``domains`` on copies of the archives and the link store, and return the receipt."""
    run_dir = new_scratch_path(spark, "takedown")
    store = LinkStore(spark, f"{run_dir}/store")
    store.add(load_markers(spark, data_dir))
    return prepare_takedown(
        domains, restore_archives(spark, data_dir), store, f"{run_dir}/takedown"
    ).receipt


def host_graph_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the link store's host graph, merge the archives into it, and report which edges changed."""
    graph_path = new_scratch_path(spark, "host-graph")
    merge_markers_into_graph(
        load_markers(spark, data_dir), graph_path, "stored_markers"
    )
    return merge_archives_into_graph(
        restore_archives(spark, data_dir), graph_path, "warc_files"
    )


def host_graph_follow(
    spark: SparkSession, data_dir: str, withdrawn_crawl: str = "wide-2023b"
) -> DataFrame:
    """Incrementally sync a saved host graph with a link store across two loads and the deletion of a crawl."""
    run_dir = new_scratch_path(spark, "follow")
    markers = load_markers(spark, data_dir)
    store = LinkStore(spark, f"{run_dir}/store")
    is_first_load = F.col("date") < SECOND_LOAD_DATE
    for condition in (is_first_load, ~is_first_load):
        store.add(markers.where(condition))
        sync_host_graph(store, f"{run_dir}/graph")
    store.delete(F.col("data_origin") == withdrawn_crawl)
    return sync_host_graph(store, f"{run_dir}/graph")


def archive_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the response and revisit records to new archives and read them back."""
    captures = load_warc(restore_archives(spark, data_dir), headers=True).where(
        "warc_type IN ('response', 'revisit')"
    )
    new_archives = save_warc(
        captures, new_scratch_path(spark, "collection")
    ).withColumn("data_origin", F.lit(""))
    return read_warc(new_archives, fail_on_damage=True).select(
        *HEADER_COLUMNS, "content"
    )


def link_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the link store into a clean table and a quarantine table of invalid fetches, and return their union."""
    return audit_markers(
        load_markers(spark, data_dir), new_scratch_path(spark, "audit")
    ).all_rows()


def revisit_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the visits and links of revisit records from earlier captures in the link store."""
    run_dir = new_scratch_path(spark, "revisits")
    records = load_table(spark, data_dir, "warc_records")
    return resolve_revisits(
        records,
        load_markers(spark, data_dir),
        f"{run_dir}/markers",
        f"{run_dir}/errors",
    ).markers


def _build_merged_store(spark: SparkSession, data_dir: str) -> LinkStore:
    run_dir = new_scratch_path(spark, "upsert")
    store = LinkStore(spark, f"{run_dir}/store")
    store.add(load_markers(spark, data_dir))
    upsert_records(
        load_table(spark, data_dir, "warc_records"),
        f"{run_dir}/store",
        f"{run_dir}/errors",
        "warc_records",
    )
    return store
