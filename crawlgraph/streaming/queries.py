"""Queries that backfill each streaming job from the tables in a data directory and return its final output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgraph.plans.link_store import LinkStore
from crawlgraph.runtime import limit_listing_parallelism, new_scratch_path
from crawlgraph.schema import MARKER_COLUMNS
from crawlgraph.sources.catalog import restore_files
from crawlgraph.sources.sinks import archive_name, read_markers
from crawlgraph.sources.tables import TABLE_SCHEMAS, load_table, table_path
from crawlgraph.streaming import monitors
from crawlgraph.streaming.arrivals import (
    announce_archives,
    process_available_arrivals,
    read_arrivals,
)
from crawlgraph.streaming.ingest import (
    ingest_arriving_archives,
    ingest_record_feed,
    load_arriving_archives,
    metrics_path,
    watch_folder,
)
from crawlgraph.streaming.progress import build_batch_report, saved_progress
from crawlgraph.streaming.redirects import follow_redirects, read_followed_redirects
from crawlgraph.streaming.running import StartJob, replay_table


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archives from a watched directory, restarting the stream between the earlier and later halves."""
    run_dir = new_scratch_path(spark, "stream")
    for archives_df in _split_early_and_late_archives(spark, data_dir):
        catalog_df = restore_files(archives_df, f"{run_dir}/inbox")
        _run_ingest(watch_folder(spark, f"{run_dir}/inbox"), catalog_df, run_dir)
    return read_markers(spark, f"{run_dir}/markers", path="string").select(
        archive_name("path"), *MARKER_COLUMNS
    )


def stream_arrival_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archives listed in arrival manifests, restarting midway, and return per-batch metrics."""
    run_dir = new_scratch_path(spark, "stream")
    for archives_df in _split_early_and_late_archives(spark, data_dir):
        catalog_df = restore_files(archives_df, f"{run_dir}/store")
        announce_archives(catalog_df, f"{run_dir}/lists")
        _run_ingest(
            read_arrivals(spark, f"{run_dir}/lists", f"{run_dir}/checkpoint"),
            catalog_df,
            run_dir,
        )
    return build_batch_report(spark, metrics_path(f"{run_dir}/markers")).drop(
        "started_at", "seconds", "discovery_seconds"
    )


def stream_store_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a backlog of arrival manifests into a link store and return the markers added by each ``version``."""
    run_dir = new_scratch_path(spark, "stream")
    manifest_dir = f"{run_dir}/lists"
    checkpoint = f"{run_dir}/checkpoint"
    store = LinkStore(spark, f"{run_dir}/links")
    catalog_dfs = [
        restore_files(archives_df, f"{run_dir}/store")
        for archives_df in _split_early_and_late_archives(spark, data_dir)
    ]
    for catalog_df in catalog_dfs:
        announce_archives(catalog_df, manifest_dir)
    arrivals_df, catalog_df = read_arrivals(
        spark, manifest_dir, checkpoint, lists_per_batch=1
    ), reduce(DataFrame.union, catalog_dfs)

    def load_archives() -> None:
        load_arriving_archives(
            arrivals_df, store.versions.root, checkpoint, catalog_df
        ).awaitTermination()

    def get_added_markers(version: int) -> DataFrame:
        return store.changes(max(version - 1, 0), version).select(
            F.lit(version).alias("version"), "*"
        )

    process_available_arrivals(spark, manifest_dir, checkpoint, load_archives)
    return reduce(
        DataFrame.union, map(get_added_markers, range(store.versions.newest() + 1))
    )


def stream_record_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract markers from a stream of archive records with at-least-once delivery."""
    run_dir = new_scratch_path(spark, "stream")
    output_dirs = [f"{run_dir}/{name}" for name in ("markers", "errors", "checkpoint")]
    _replay_named_table(
        spark,
        data_dir,
        "warc_records",
        lambda stream_df: ingest_record_feed(stream_df, *output_dirs),
    )
    return read_markers(
        spark, f"{run_dir}/markers", file="string", record_no="long", pos="int"
    )


def stream_host_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches, failures and links found per host and hour."""
    return _run_monitor(spark, data_dir, "stored_markers", monitors.HOST_ACTIVITY)


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the record reject rate over a one-hour sliding window."""
    return _run_monitor(spark, data_dir, "warc_records", monitors.REJECT_RATE)


def stream_page_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each URL's latest status from visits that arrive out of order."""
    return _run_monitor(spark, data_dir, "stored_markers", monitors.PAGE_STATE)


def stream_link_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record when and on which page each linked URL was first discovered."""
    return _run_monitor(spark, data_dir, "stored_markers", monitors.LINK_DISCOVERY)


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the crawler's visits to each host to monitor its load on sites."""
    return _run_monitor(spark, data_dir, "stored_markers", monitors.CRAWL_SESSIONS)


def stream_redirect_follow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each redirect's target is fetched within an hour."""
    run_dir = new_scratch_path(spark, "stream")
    _replay_named_table(
        spark,
        data_dir,
        "stored_markers",
        lambda stream_df: follow_redirects(
            stream_df, f"{run_dir}/table", f"{run_dir}/checkpoint"
        ),
    )
    return read_followed_redirects(spark, f"{run_dir}/table")


def _split_early_and_late_archives(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    archives_df = load_table(spark, data_dir, "warc_files")
    arrival_micros = F.unix_micros("arrived_at")
    is_early = arrival_micros <= F.lit(
        archives_df.agg(F.percentile_approx(arrival_micros, 0.5)).first()[0]
    )
    return archives_df.where(is_early), archives_df.where(~is_early)


def _run_ingest(arrivals_df: DataFrame, catalog_df: DataFrame, run_dir: str) -> None:
    output_dirs = (f"{run_dir}/{name}" for name in ("markers", "errors", "checkpoint"))
    with limit_listing_parallelism(arrivals_df.sparkSession), saved_progress(
        arrivals_df.sparkSession, metrics_path(f"{run_dir}/markers")
    ):
        ingest_arriving_archives(
            arrivals_df, *output_dirs, origin=catalog_df
        ).awaitTermination()


def _run_monitor(
    spark: SparkSession, data_dir: str, table_name: str, monitor: monitors.Monitor
) -> DataFrame:
    run_dir = new_scratch_path(spark, "stream")
    _replay_named_table(
        spark,
        data_dir,
        table_name,
        lambda stream_df: monitor.start(
            stream_df, f"{run_dir}/table", f"{run_dir}/checkpoint"
        ),
    )
    return monitor.read(spark, f"{run_dir}/table")


def _replay_named_table(
    spark: SparkSession, data_dir: str, table_name: str, start_job: StartJob
) -> None:
    replay_table(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name], start_job
    )
