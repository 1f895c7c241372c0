"""Persistent streaming progress metrics, with one entry per batch regardless of restarts.

Spark notifies listeners only after a batch commits, and the event is lost if the job crashes at that point. Each
batch therefore writes its counts with its other outputs, and the listener adds only Spark's timings and offsets.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from crawlgraph import files
from crawlgraph.runtime import limit_listing_parallelism

_TIMING_SCHEMA = "batch long, started_at timestamp, seconds double, discovery_seconds double, end_offset string"
_COUNT_COLUMNS = (
    "records",
    "page_markers",
    "link_markers",
    "date_errors",
    "url_errors",
    "link_errors",
)
# Spark drops events when its queue is full, so waiting for the termination event needs a timeout.
_LAST_EVENT_TIMEOUT_SECONDS = 60


@contextmanager
def saved_progress(spark: SparkSession, metrics_path: str) -> Iterator[None]:
    """Save batch timings under ``metrics_path`` for the query that starts and stops within this context."""
    listener = _BatchTimingListener(
        files.qualify_path(spark, _timings_dir(metrics_path))
    )
    spark.streams.addListener(listener)
    try:
        yield
        if listener.run is not None:
            listener.has_ended.wait(_LAST_EVENT_TIMEOUT_SECONDS)
    finally:
        spark.streams.removeListener(listener)


def build_batch_report(spark: SparkSession, metrics_path: str) -> DataFrame:
    """Return archive, record, marker and reject counts for each ingest ``batch``, with timings where available."""
    schema = ", ".join(
        ["batch long", "damaged boolean", *(f"{name} long" for name in _COUNT_COLUMNS)]
    )
    timing_dirs = [
        path for path in [_timings_dir(metrics_path)] if files.exists(spark, path)
    ]
    with limit_listing_parallelism(spark):
        metrics_df = spark.read.schema(schema).parquet(metrics_path)
        timings_df = spark.read.schema(_TIMING_SCHEMA).json(timing_dirs)
    sum_exprs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    counts_df = metrics_df.groupBy("batch").agg(
        F.count("*").alias("archives"),
        F.count_if("damaged").alias("damaged"),
        *sum_exprs,
    )
    return counts_df.join(timings_df, "batch", "left")


def _timings_dir(metrics_path: str) -> str:
    return f"{metrics_path}/_progress/batches"


class _BatchTimingListener(StreamingQueryListener):
    """Record batch timings for the first query started. Files are named by batch ID, so replays are idempotent."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.has_ended = threading.Event()
        self.run: UUID | None = None

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self.run = self.run or event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        durations_ms = event.progress.durationMs
        if progress.runId == self.run and "addBatch" in durations_ms:
            entry = {
                "batch": progress.batchId,
                "started_at": progress.timestamp,
                "seconds": durations_ms["triggerExecution"] / 1000,
                "discovery_seconds": durations_ms.get("latestOffset", 0) / 1000,
                "end_offset": progress.sources[0].endOffset,
            }
            files.write_if_absent(
                f"{self.folder}/{progress.batchId}.json", json.dumps(entry).encode()
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self.run:
            self.has_ended.set()
