"""Command-line entry points for ingestion jobs, maintenance jobs and named queries."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgraph.analytics.search import build_search_index, search
from crawlgraph.operators.events import Rules
from crawlgraph.plans.captures import index_captures
from crawlgraph.plans.ingest import ingest, ingest_manifests, ingest_per_archive
from crawlgraph.plans.link_store import LinkStore, compact_markers, upsert_records
from crawlgraph.plans.quarantine import audit_markers
from crawlgraph.plans.repack import TARGET_BYTES, repack_archives
from crawlgraph.plans.resume import BATCH_BYTES, ingest_resumably
from crawlgraph.plans.summaries import sync_host_graph
from crawlgraph.plans.takedown import prepare_takedown
from crawlgraph.runtime import (
    build_session,
    limit_listing_parallelism,
    temporary_scratch,
)
from crawlgraph.sources.catalog import list_files
from crawlgraph.sources.sinks import read_markers, write_markers
from crawlgraph.sources.versions import VersionId, Versions
from crawlgraph.sources.warc_format import load_warc, save_warc
from crawlgraph.streaming.arrivals import (
    LISTS_PER_BATCH,
    announce_archives,
    process_available_arrivals,
    read_arrivals,
)
from crawlgraph.streaming.ingest import (
    ingest_arriving_archives,
    load_arriving_archives,
    metrics_path,
    watch_folder,
)
from crawlgraph.streaming.progress import build_batch_report, saved_progress

DEFAULT_ERRORS_PATH = "./errors/"

_QUERY_PACKAGES = ("operators", "plans", "analytics", "graph", "streaming", "learning")
_MAX_DISPLAY_ROWS = 1000
_ARCHIVES_HELP = "archive file, folder or glob pattern"

# Registers a subcommand with its handler and returns the subparser.
AddCommand = Callable[[str, Callable], argparse.ArgumentParser]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. Invalid arguments print the usage and exit with status 2."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(stream=sys.stdout, format="%(message)s")
    logging.getLogger("crawlgraph").setLevel(logging.INFO)
    spark = build_session()
    with temporary_scratch(spark):
        return options.run(spark, options) or 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``queries`` modules, keyed by name."""
    modules = [
        importlib.import_module(f"crawlgraph.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Ingest archives into a new marker table and an error log."""
    paths = options.output, options.errors_path, options.metrics_path
    report = ingest(
        _list_input_archives(spark, options),
        *paths,
        strict=options.strict,
        rules=_build_rules(options),
    )
    return int(report.failed > 0 and (options.strict or report.records == 0))


def _resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest archives in batches, skipping those already ingested into the same output."""
    limits = options.batch_bytes, options.max_batches
    ingest_resumably(
        _list_input_archives(spark, options),
        options.output,
        options.errors_path,
        *limits,
        _build_rules(options),
    )


def _manifests(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest the archives listed in manifests into a link store, with one output folder per archive."""
    paths = options.prefix, options.output, options.errors_path
    ingest_manifests(
        list_files(spark, options.inputs), *paths, options.origin, _build_rules(options)
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest archives as they arrive in a folder or in arrival lists, exactly once across restarts."""
    (folder,), output, checkpoint = options.inputs, options.output, options.checkpoint
    stream_args = options.origin, options.interval, _build_rules(options)

    def run_stream(arrivals: DataFrame) -> None:
        with limit_listing_parallelism(spark), saved_progress(
            spark, metrics_path(checkpoint if options.to_store else output)
        ):
            if options.to_store:
                load_arriving_archives(
                    arrivals, output, checkpoint, *stream_args
                ).awaitTermination()
            else:
                ingest_arriving_archives(
                    arrivals, output, options.errors_path, checkpoint, *stream_args
                ).awaitTermination()

    if options.lists:
        arrivals = read_arrivals(spark, folder, checkpoint, options.lists_per_batch)
    else:
        arrivals = watch_folder(spark, folder, options.files_per_batch)
    if options.lists and not options.interval:
        process_available_arrivals(
            spark, folder, checkpoint, lambda: run_stream(arrivals)
        )
    else:
        run_stream(arrivals)


def _announce(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish complete archives as the next arrival list, for `watch --lists`."""
    announce_archives(_list_input_archives(spark, options), options.output)


def _progress(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show counts and timings for the latest micro-batches of `watch`."""
    build_batch_report(spark, metrics_path(options.output)).orderBy(
        F.desc("batch")
    ).show(_MAX_DISPLAY_ROWS, truncate=False)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the markers and errors from archives into a link store as a single version."""
    ingest_per_archive(
        _list_input_archives(spark, options),
        options.output,
        rules=_build_rules(options),
    )


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete one crawl's markers from a link store by committing a new version."""
    _store(spark, options).delete(F.col("data_origin") == options.origin)


def _versions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the version history of a link store or error log, optionally rolling back or naming the latest version first."""
    versions = _load_existing_versions(spark, options)
    if options.roll_back is not None:
        versions.roll_back(options.roll_back)
    if options.name:
        versions.give_name(options.name)
    versions.history().orderBy(F.desc("version")).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a link store version, or its changes since another version, as plain Parquet partitioned by crawl."""
    store = _store(spark, options)
    version = options.version
    export_df = (
        store.markers(version)
        if options.since is None
        else store.changes(options.since, version)
    )
    write_markers(export_df, options.output, "data_origin")


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update a saved host graph from a link store, reading only the changed files."""
    edges = sync_host_graph(_store(spark, options), options.graph)
    if options.output:
        edges.write.parquet(options.output)


def _takedown(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove domains from a link store, rewrite archives without them, and list the old files to delete."""
    prepare_takedown(
        options.domain,
        _list_input_archives(spark, options),
        _store(spark, options),
        options.output,
    )


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a manifest of the files that a link store or error log no longer needs."""
    _load_existing_versions(spark, options).unused_files(options.keep_from).select(
        "location"
    ).write.text(options.output)


def _verify(spark: SparkSession, options: argparse.Namespace) -> int:
    """Show link store or error log files that are missing or have changed size, and exit with 1 if there are any."""
    invalid_files = _load_existing_versions(spark, options).lost_files(options.version)
    invalid_files.show(_MAX_DISPLAY_ROWS, truncate=False)
    return int(not invalid_files.isEmpty())


def _search(spark: SparkSession, options: argparse.Namespace) -> None:
    """Search an index of URLs by their inbound anchor text."""
    if options.build_from:
        build_search_index(read_markers(spark, options.build_from), options.index)
    search(spark, options.index, options.searches).orderBy("search", "rank").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write markers to a new link store, deduplicating rows from repeated loads."""
    compact_markers(read_markers(spark, options.markers), options.store)


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert a Parquet table of archive records into a link store."""
    upsert_records(
        spark.read.parquet(options.records),
        options.store,
        options.errors_path,
        options.delivery,
    )


def _repack(spark: SparkSession, options: argparse.Namespace) -> None:
    """Repack archives into well-formed, evenly sized files, gzipped per record."""
    repack_archives(
        _list_input_archives(spark, options), options.output, options.target_bytes
    )


def _collect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the records that match a condition to a folder of archives."""
    save_warc(
        load_warc(_list_input_archives(spark, options), headers=True).where(
            options.where
        ),
        options.output,
    )


def _index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Index the captures in archives by URL and time."""
    index_captures(_list_input_archives(spark, options), options.output)


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Split markers into a clean table and a quarantine table of invalid fetches, and show the counts."""
    audit_markers(read_markers(spark, options.markers), options.output).counts.show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over a data folder, and show its first rows or write it as Parquet."""
    result = discover_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _list_input_archives(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return list_files(spark, options.inputs).withColumn(
        "data_origin", F.lit(options.origin)
    )


def _load_existing_versions(
    spark: SparkSession, options: argparse.Namespace
) -> Versions:
    versions = Versions(spark, options.store)
    if not versions.exist():
        raise FileNotFoundError(f"{options.store} has no versions")
    return versions


def _store(spark: SparkSession, options: argparse.Namespace) -> LinkStore:
    return LinkStore(spark, _load_existing_versions(spark, options).root)


def _build_rules(options: argparse.Namespace) -> Rules:
    return Rules(options.lenient_headers, options.original_base, options.unpack_bodies)


def _version(text: str) -> VersionId:
    return int(text) if text.isdecimal() else text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="crawlgraph", description="Extract and analyse the links of web crawls."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    for add_command_group in (
        _add_ingest_commands,
        _add_store_commands,
        _add_archive_commands,
        _add_report_commands,
    ):
        add_command_group(add_command)
    return parser


def _add_errors_path(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--errors-path",
        default=DEFAULT_ERRORS_PATH,
        help="error log folder (default: %(default)s)",
    )


def _add_ingest_commands(command: AddCommand) -> None:
    def add_ingest_command(
        name: str, handler: Callable, inputs_help: str, nargs: str | int = "+"
    ) -> argparse.ArgumentParser:
        subparser = command(name, handler)
        subparser.add_argument("inputs", nargs=nargs, metavar="input", help=inputs_help)
        subparser.add_argument("output", help="folder of the markers")
        subparser.add_argument(
            "origin", help="label of the crawl, stored in data_origin"
        )
        subparser.add_argument(
            "--lenient-headers",
            action="store_true",
            help="read HTTP headers in any case and spacing",
        )
        subparser.add_argument(
            "--original-base",
            action="store_true",
            help="resolve hrefs against the URL as fetched",
        )
        subparser.add_argument(
            "--unpack-bodies",
            action="store_true",
            help="undo the chunking and compression of pages",
        )
        return subparser

    ingest_parser = add_ingest_command("ingest", _ingest, _ARCHIVES_HELP)
    ingest_parser.add_argument(
        "--strict",
        action="store_true",
        help="publish nothing of a damaged archive, and exit with 1",
    )
    ingest_parser.add_argument(
        "--metrics-path", help="folder for a table of counts per archive"
    )

    resume_parser = add_ingest_command("resume", _resume, _ARCHIVES_HELP)
    resume_parser.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="archive bytes per batch"
    )
    resume_parser.add_argument(
        "--max-batches", type=int, help="stop after this many batches"
    )

    manifests_parser = add_ingest_command(
        "manifests", _manifests, "manifest file, folder or glob pattern"
    )
    manifests_parser.add_argument(
        "--prefix", default="", help="text to put before each listed path"
    )

    watch_parser = add_ingest_command(
        "watch", _watch, "folder in which archives, or arrival lists, appear", nargs=1
    )
    watch_parser.add_argument(
        "checkpoint", help="folder in which the stream keeps its progress"
    )
    watch_parser.add_argument(
        "--interval", help="keep running and look this often, such as '1 minute'"
    )
    source_group = watch_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--files-per-batch",
        type=int,
        help="most archives in one batch (default: 2 GiB for each core)",
    )
    source_group.add_argument(
        "--lists",
        action="store_true",
        help="the folder holds the arrival lists 1, 2, ...",
    )
    watch_parser.add_argument(
        "--lists-per-batch",
        type=int,
        default=LISTS_PER_BATCH,
        help="arrival lists in one batch",
    )
    watch_parser.add_argument(
        "--to-store",
        action="store_true",
        help="commit markers and errors as versions of a link store",
    )

    add_ingest_command("load", _load, _ARCHIVES_HELP)
    for command_parser in (
        ingest_parser,
        resume_parser,
        manifests_parser,
        watch_parser,
    ):
        _add_errors_path(command_parser)


def _add_store_commands(command: AddCommand) -> None:
    def add_store_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = command(name, handler)
        subparser.add_argument("store", help="folder of the link store")
        return subparser

    compact_parser = command("compact", _compact)
    compact_parser.add_argument("markers", help="marker table or link store to read")
    compact_parser.add_argument("store", help="folder of the new link store")

    merge_parser = command("merge", _merge)
    merge_parser.add_argument("records", help="Parquet table of archive records")
    merge_parser.add_argument("store", help="folder of the link store")
    merge_parser.add_argument(
        "delivery", help="name under which the rejects are logged"
    )
    _add_errors_path(merge_parser)

    add_store_command("withdraw", _withdraw).add_argument(
        "origin", help="label of the crawl"
    )

    versions_parser = add_store_command("versions", _versions)
    versions_parser.add_argument(
        "--roll-back",
        type=_version,
        metavar="VERSION",
        help="number or name to make current again",
    )
    versions_parser.add_argument("--name", help="name for the newest version")

    export_parser = add_store_command("export", _export)
    export_parser.add_argument("output", help="folder of the new table")
    export_parser.add_argument(
        "--version", type=_version, help="number or name (default: the newest)"
    )
    export_parser.add_argument(
        "--since",
        type=_version,
        metavar="VERSION",
        help="write only the changes, with signed copies",
    )

    follow_parser = add_store_command("follow", _follow)
    follow_parser.add_argument("graph", help="folder in which the graph is kept")
    follow_parser.add_argument(
        "--output", help="new folder for its edges as plain Parquet"
    )

    takedown_parser = command("takedown", _takedown)
    takedown_parser.add_argument(
        "inputs", nargs="+", metavar="input", help=_ARCHIVES_HELP
    )
    takedown_parser.add_argument("store", help="folder of the link store")
    takedown_parser.add_argument(
        "output",
        help="new folder for the replacements, the list of removals and the receipt",
    )
    takedown_parser.add_argument(
        "--domain",
        action="append",
        required=True,
        help="banned with its subdomains; repeatable",
    )
    takedown_parser.set_defaults(origin="")

    verify_parser = add_store_command("verify", _verify)
    verify_parser.add_argument(
        "--version", type=_version, help="number or name (default: the newest)"
    )

    unused_parser = add_store_command("unused", _unused)
    unused_parser.add_argument("output", help="folder for the manifest")
    unused_parser.add_argument(
        "--keep-from",
        type=_version,
        metavar="VERSION",
        help="oldest version that must stay readable",
    )


def _add_archive_commands(command: AddCommand) -> None:
    def add_archive_command(
        name: str, handler: Callable, output_help: str
    ) -> argparse.ArgumentParser:
        subparser = command(name, handler)
        subparser.add_argument(
            "inputs", nargs="+", metavar="input", help=_ARCHIVES_HELP
        )
        subparser.add_argument("output", help=output_help)
        subparser.set_defaults(origin="")
        return subparser

    add_archive_command("announce", _announce, "folder of the arrival lists")
    add_archive_command("index", _index, "folder of the new index")
    collect_parser = add_archive_command(
        "collect", _collect, "folder of the collection"
    )
    collect_parser.add_argument(
        "--where", required=True, help="SQL condition on the columns of the records"
    )
    repack_parser = add_archive_command(
        "repack", _repack, "folder for the new archives and the table of places"
    )
    repack_parser.add_argument(
        "--origin", default="", help="label of the crawl, stored in the table of places"
    )
    repack_parser.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_BYTES,
        help="unpacked bytes per new archive",
    )


def _add_report_commands(command: AddCommand) -> None:
    command("progress", _progress).add_argument(
        "output", help="output of `watch`; with --to-store, its checkpoint"
    )

    audit_parser = command("audit", _audit)
    audit_parser.add_argument("markers", help="marker table or link store to read")
    audit_parser.add_argument(
        "output", help="folder for the clean table, the quarantine and the counts"
    )

    search_parser = command("search", _search)
    search_parser.add_argument("index", help="folder of the index")
    search_parser.add_argument(
        "searches", nargs="*", metavar="search", help="words to look for"
    )
    search_parser.add_argument(
        "--build-from",
        metavar="MARKERS",
        help="first build the index from this table or link store",
    )

    query_parser = command("query", _query)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("data_dir", help="folder with the Parquet tables")
    query_parser.add_argument("--output", help="folder for the result")
