"""Ingest archives into a marker table and an error log."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from crawlgraph import files
from crawlgraph.operators.events import (
    ERROR,
    LINK,
    LINK_STORE_RULES,
    VISIT,
    Rules,
    select_errors,
    select_markers,
    extract_record_events,
)
from crawlgraph.operators.responses import filter_http_responses
from crawlgraph.operators.skew import lookup
from crawlgraph.plans.drafts import StagedEvents, drafted
from crawlgraph.plans.link_store import STORE_PARTITION_COLUMNS, LinkStore
from crawlgraph.runtime import materialize
from crawlgraph.schema import BAD_DATE, BAD_LINK, BAD_URL, FAILURE_TYPES
from crawlgraph.sources.catalog import stat_files
from crawlgraph.sources.manifests import get_distinct_paths, read_manifests
from crawlgraph.sources.reading import ScanOptions
from crawlgraph.sources.sinks import (
    ERRORS,
    MARKERS,
    archive_name,
    archive_partition_key,
    reset_batch_dir,
    replace_errors,
    write_error_files,
    write_errors,
    write_markers,
)
from crawlgraph.sources.warc import scan_archives

log = logging.getLogger(__name__)

# Pages are parsed in chunks of about this size, which bounds task memory without affecting the markers.
PAGE_PIECE_BYTES = 2 << 20


@dataclass(frozen=True)
class IngestReport:
    """Summary metrics for one ingest run. ``failed`` counts the missing or corrupt archives."""

    archives: int
    failed: int
    records: int
    markers: int
    errors: int
    seconds: float

    def __str__(self) -> str:
        return (
            f"wrote {self.markers} markers and {self.errors} errors from {self.records} records "
            f"of {self.archives} archives ({self.failed} missing or damaged) in {self.seconds:.1f} s"
        )


def extract_archive_events(
    archives: DataFrame, rules: Rules = LINK_STORE_RULES
) -> DataFrame:
    """Extract the events from a catalog of archives, each with its archive's ``path``.

    One event per archive holds the record count in ``records``, even if the archive is empty.
    """
    options = ScanOptions(
        html_only=True, piece_bytes=PAGE_PIECE_BYTES, unpack=rules.unpack_bodies
    )
    scanned_df = scan_archives(archives, options).withColumnRenamed("file", "path")
    records_df = scanned_df.withColumn(
        "records", F.when(F.col("content").isNull(), F.col("record_no"))
    )
    return extract_record_events(records_df, ["path", "records"], rules)


def archive_metrics(events: DataFrame) -> DataFrame:
    """Count the records, markers and errors per archive in the output of :func:`extract_archive_events`."""
    kind = F.col("kind")
    error_type = F.col("error.ErrorType")
    return events.groupBy("path").agg(
        F.max("records").alias("records"),
        F.count_if(kind == VISIT).alias("page_markers"),
        F.count_if(kind == LINK).alias("link_markers"),
        F.count_if(error_type == BAD_DATE).alias("date_errors"),
        F.count_if(error_type == BAD_URL).alias("url_errors"),
        F.count_if(error_type == BAD_LINK).alias("link_errors"),
        (F.count_if(_is_failure()) > 0).alias("damaged"),
    )


def get_archive_failures(events: DataFrame) -> DataFrame:
    """Return the ``path`` and error type (``failure``) of each missing or corrupt archive."""
    return events.where(_is_failure()).select(
        "path", F.col("error.ErrorType").alias("failure")
    )


def ingest(
    archives: DataFrame,
    output: str,
    errors_path: str,
    metrics_path: str | None = None,
    strict: bool = False,
    rules: Rules = LINK_STORE_RULES,
) -> IngestReport:
    """Write the markers from a catalog of archives to a new table, and overwrite each archive's error log.

    A corrupt archive yields the markers of the records before the corruption. With ``strict`` it yields
    none, and markers include their archive's ``path`` so that output can be traced to each archive.
    The report counts corrupt archives in both modes. If ``metrics_path`` is set, each archive's counts
    and failure, if any, are written to a new table there, and markers also include ``path``.
    """
    _raise_if_output_exists(archives, output)
    run = _IngestRun(archives, rules)
    with drafted(
        run.events, output, ["path"] if strict or metrics_path else []
    ) as staged:
        replace_errors(select_errors(staged.notes, "path"), errors_path, archives)
        if metrics_path:
            _compute_metrics(staged).join(
                get_archive_failures(staged.notes), "path", "left"
            ).write.parquet(metrics_path)
        if strict and run.totals.get["failed"]:
            # Materialize the failures so Spark knows their size and, if small, broadcasts them to avoid shuffling the markers.
            failures_df = materialize(get_archive_failures(staged.notes), "failures")
            valid_markers_df = write_markers(
                lookup(
                    select_markers(staged.markers, "path"), failures_df, "path", "anti"
                ),
                output,
            )
            return run.finish(markers=valid_markers_df.count())
        staged.publish(output)
        return run.finish()


def ingest_per_archive(
    archives: DataFrame,
    store: str,
    errors_path: str | None = None,
    rules: Rules = LINK_STORE_RULES,
    metrics_path: str | None = None,
    operation: str = "ingest",
) -> IngestReport:
    """Commit a new link store version that replaces any existing markers from these archives.

    Each archive has its own files, so no existing markers are rewritten. Errors are committed in the same
    version, unless ``errors_path`` specifies a separate log. Any number of ingests may run concurrently.
    ``metrics_path`` is a new table for per-archive counts, and ``operation`` is recorded in the store's history.
    """
    versions = LinkStore(archives.sparkSession, store).versions
    run = _IngestRun(archives, rules)
    keyed_events = run.events.select(
        "*", archive_name("path"), archive_partition_key("path")
    )
    with drafted(
        keyed_events, f"{versions.root}/{MARKERS}", ["path"], STORE_PARTITION_COLUMNS
    ) as staged:
        if metrics_path:
            _compute_metrics(staged).write.parquet(metrics_path)
        errors_df = select_errors(staged.notes, "path")
        written_files = [versions.write(MARKERS, staged.publish)]
        if errors_path:
            replace_errors(errors_df, errors_path, archives)
        else:
            written_files.append(write_error_files(errors_df, versions))
    versions.replace(
        operation,
        [MARKERS, ERRORS],
        archives.select(archive_partition_key("path")),
        *written_files,
    )
    return run.finish()


def ingest_manifests(
    manifests: DataFrame,
    prefix: str,
    output: str,
    errors_path: str,
    origin: str | DataFrame,
    rules: Rules = LINK_STORE_RULES,
) -> IngestReport:
    """Ingest the distinct archives that a catalog of manifests lists under ``prefix`` into the link store ``output``.

    ``origin`` is either the crawl's label, in which case the listed paths are looked up in the file
    system, or a catalog of the archive store that provides each path's location and label.
    """
    paths_df = get_distinct_paths(read_manifests(manifests, prefix))
    if isinstance(origin, str):
        archives = stat_files(paths_df).withColumn("data_origin", F.lit(origin))
    else:
        archives = materialize(paths_df.join(origin, "path", "left"), "catalog")
    return ingest_per_archive(archives, output, errors_path, rules)


def ingest_batch(
    archives: DataFrame,
    batch: int,
    output: str,
    errors_path: str,
    metrics_path: str | None = None,
    rules: Rules = LINK_STORE_RULES,
) -> IngestReport:
    """Write one batch of a multi-batch ingest to the ``batch=<n>`` partitions, including each marker's ``path``.

    The write is idempotent: rerunning a batch overwrites any earlier attempt, so no rows are duplicated.
    The metrics are written last, so their presence indicates that the batch is complete.
    """
    spark = archives.sparkSession
    run = _IngestRun(archives, rules)
    batch_dir = reset_batch_dir(spark, output, batch)
    with drafted(run.events, batch_dir, ["path"]) as staged:
        metrics_df = (
            materialize(_compute_metrics(staged), "metrics") if metrics_path else None
        )
        staged.publish(batch_dir)
        write_errors(
            select_errors(staged.notes, archive_name("path")),
            errors_path,
            output,
            batch,
        )
    if metrics_path:
        metrics_df.write.parquet(reset_batch_dir(spark, metrics_path, batch))
    return run.finish()


def ingest_records(
    records: DataFrame,
    keys: list[str],
    output: str,
    errors_path: str,
    batch: int | None = None,
    rules: Rules = LINK_STORE_RULES,
) -> None:
    """Write the markers (with ``pos``) and errors from already parsed records. Both include the ``keys`` columns.

    The marker table must not exist yet, unless a ``batch`` number is given as in :func:`ingest_batch`.
    Errors are partitioned by archive if ``file`` is one of the keys.
    """
    output_dir = (
        output
        if batch is None
        else reset_batch_dir(records.sparkSession, output, batch)
    )
    _raise_if_output_exists(records, output_dir)
    with drafted(
        extract_record_events(filter_http_responses(records), keys, rules),
        output_dir,
        [*keys, "pos"],
    ) as staged:
        archive_col = archive_name("file" if "file" in keys else F.lit(""))
        write_errors(
            select_errors(staged.notes, *keys, archive_col),
            errors_path,
            output,
            batch or 0,
        )
        staged.publish(output_dir)


def _raise_if_output_exists(inputs: DataFrame, output: str) -> None:
    if files.exists(inputs.sparkSession, output):
        raise FileExistsError(f"{output} already exists")


def _is_failure() -> Column:
    return F.col("error.ErrorType").isin(*FAILURE_TYPES)


def _compute_metrics(staged: StagedEvents) -> DataFrame:
    return archive_metrics(
        staged.marker_kinds.unionByName(staged.notes, allowMissingColumns=True)
    )


class _IngestRun:
    """The events of an ingest run, with an ``Observation`` that collects report metrics as they are written."""

    def __init__(self, archives: DataFrame, rules: Rules) -> None:
        self.started = time.monotonic()
        self.totals = Observation()
        self.events = extract_archive_events(archives, rules).observe(
            self.totals,
            F.count("records").alias("archives"),
            F.count_if(_is_failure()).alias("failed"),
            F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
            F.count_if(F.col("kind").isin(LINK, VISIT)).alias("markers"),
            F.count_if(F.col("kind") == ERROR).alias("errors"),
        )

    def finish(self, **overrides: int) -> IngestReport:
        report = IngestReport(
            **self.totals.get | overrides, seconds=time.monotonic() - self.started
        )
        log.info("%s", report)
        return report
