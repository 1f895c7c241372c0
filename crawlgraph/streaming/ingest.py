"""Streaming ingestion of archives and records, with exactly-once semantics across restarts.

The checkpoint tracks what has been read. Each batch writes to its own ``batch=<n>`` directories, which are
overwritten on replay, so a failure between the two writes does not duplicate either output.
When writing to a link store, each batch is instead committed as one version, which is detected on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlgraph import files
from crawlgraph.operators.events import LINK_STORE_RULES, Rules
from crawlgraph.operators.responses import filter_http_responses
from crawlgraph.plans.ingest import ingest_batch, ingest_per_archive, ingest_records
from crawlgraph.plans.link_store import LinkStore
from crawlgraph.runtime import cached
from crawlgraph.sources.catalog import absolute_path
from crawlgraph.sources.reading import HEADER_COLUMNS
from crawlgraph.sources.sinks import reset_batch_dir
from crawlgraph.streaming.running import file_source_options, start_stream

# Roughly two archives of typical size.
BATCH_BYTES_PER_CORE = 2 << 30

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def ingest_arriving_archives(
    arrivals: DataFrame,
    output_path: str,
    errors_path: str,
    checkpoint: str,
    origin: str | DataFrame,
    interval: str | None = None,
    rules: Rules = LINK_STORE_RULES,
) -> StreamingQuery:
    """Start ingesting the archives in a stream from :func:`watch_folder` or :func:`~.arrivals.read_arrivals`.

    ``origin`` is the crawl label, or a catalog that maps each location to its ``path`` and ``data_origin``. The
    stream contains only file names; tasks read the archives directly. Each batch writes its archive metrics
    under :func:`metrics_path`.
    """
    for directory in (metrics_path(output_path), errors_path):
        files.make_folder(arrivals.sparkSession, directory)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_build_arrival_catalog(batch_df, origin)) as archives:
            ingest_batch(
                archives,
                batch_id,
                output_path,
                errors_path,
                metrics_path(output_path),
                rules,
            )

    return start_stream(arrivals, checkpoint, write_batch, interval=interval)


def load_arriving_archives(
    arrivals: DataFrame,
    store_path: str,
    checkpoint: str,
    origin: str | DataFrame,
    interval: str | None = None,
    rules: Rules = LINK_STORE_RULES,
) -> StreamingQuery:
    """Like :func:`ingest_arriving_archives`, but commit each batch's markers and errors as a link store version.

    A redelivered archive replaces its previous output, which avoids duplicates without any per-archive streaming
    state. Other streams and jobs may modify the store concurrently. Commits are idempotent: replaying a batch after a
    crash does not restore rows that were deleted in the meantime. Empty batches do not create a version.
    Metrics are written under the :func:`metrics_path` of the ``checkpoint``, since the store is shared.
    """
    spark = arrivals.sparkSession
    versions, checkpoint = LinkStore(spark, store_path).versions, files.qualify_path(
        spark, checkpoint
    )
    files.make_folder(spark, metrics_path(checkpoint))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Record the latest version on a batch's first attempt, so retries only need to check later versions.
        operation = f"ingest batch {batch_id} of {checkpoint}"
        base_version_path = f"{checkpoint}/bases/{batch_id}"
        files.write_if_absent(base_version_path, str(versions.newest()).encode())
        is_committed = operation in versions.operations_after(
            int(files.read_file_bytes(base_version_path))
        )
        with cached(
            _build_arrival_catalog(batch_df, origin).dropDuplicates(["path"])
        ) as archives:
            if archives.count() and not is_committed:
                metrics_dir = reset_batch_dir(spark, metrics_path(checkpoint), batch_id)
                ingest_per_archive(
                    archives,
                    store_path,
                    rules=rules,
                    metrics_path=metrics_dir,
                    operation=operation,
                )

    return start_stream(arrivals, checkpoint, write_batch, interval=interval)


def watch_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``location`` and ``size`` of new archives anywhere under ``folder``. Files must appear atomically.

    Each batch has seconds of fixed overhead, so batches are limited by bytes unless ``files_per_batch`` is given.
    Spark lists the whole directory on each trigger and tracks every file it has seen. Arrival lists avoid both costs.
    """
    files.make_folder(spark, folder)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    num_cores = spark.sparkContext.defaultParallelism
    batch_limit = (
        (num_cores * BATCH_BYTES_PER_CORE, "Bytes")
        if files_per_batch is None
        else (files_per_batch, "Files")
    )
    file_stream = reader.options(**file_source_options(*batch_limit)).load(folder)
    return file_stream.select(
        F.col("path").alias("location"), F.col("length").alias("size")
    ).coalesce(num_cores)


def metrics_path(output_path: str) -> str:
    return f"{output_path}/_metrics"


def ingest_record_feed(
    records: DataFrame,
    output_path: str,
    errors_path: str,
    checkpoint: str,
    interval: str | None = None,
    rules: Rules = LINK_STORE_RULES,
) -> StreamingQuery:
    """Start ingesting a stream of individual WARC records, deduplicating repeated deliveries.

    The deduplication key consists of a record's position, origin, headers and payload. The state store
    holds a 32-byte digest of the key for each record, so duplicates are detected however late they arrive.
    """
    dedup_key = F.struct(
        "file", "record_no", "data_origin", *HEADER_COLUMNS, F.sha2("content", 256)
    )
    responses = filter_http_responses(records).withColumn(
        "digest", F.unhex(F.sha2(F.to_json(dedup_key), 256))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_records(
            batch_df, ["file", "record_no"], output_path, errors_path, batch_id, rules
        )

    return start_stream(
        responses.dropDuplicates(["digest"]), checkpoint, write_batch, interval=interval
    )


def _build_arrival_catalog(arrivals: DataFrame, origin: str | DataFrame) -> DataFrame:
    """Build an archive catalog by adding ``path`` and ``data_origin`` to each arrival."""
    if isinstance(origin, str):
        return arrivals.withColumns(
            {"path": absolute_path("location"), "data_origin": F.lit(origin)}
        )
    unmatched_error = F.raise_error(F.concat(F.lit("not in the catalog: "), "location"))
    enriched = arrivals.join(
        origin.select("location", "path", "data_origin"), "location", "left"
    )
    return enriched.withColumn("path", F.coalesce("path", unmatched_error))
