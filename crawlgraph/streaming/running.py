"""Helpers for starting streaming queries and replaying static tables as streams."""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crawlgraph import files
from crawlgraph.runtime import new_scratch_path, settings

StartJob = Callable[[DataFrame], StreamingQuery]

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}
_REPLAY_BATCHES = 3
_FILES_PER_BATCH = 1000
_STATE_PARTITION_BYTES = 128 << 20


def start_stream(
    stream_df: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that processes available data and stops, or triggers every ``interval``, e.g. ``"1 minute"``."""
    spark = stream_df.sparkSession
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    with settings(
        spark,
        {
            key: value
            for key, value in _STATE_STORE_DEFAULTS.items()
            if spark.conf.get(key, None) is None
        },
    ):
        return writer.foreachBatch(write_batch).start()


def read_feed(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    files_per_batch: int = _FILES_PER_BATCH,
    glob_pattern: str = "*",
) -> DataFrame:
    """Stream the Parquet files in ``source_dir`` whose names match ``glob_pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob_pattern)
    return reader.options(**file_source_options(files_per_batch)).parquet(source_dir)


def file_source_options(
    max_per_trigger: int, unit: Literal["Files", "Bytes"] = "Files"
) -> dict[str, str]:
    """Return file source options that limit batch size and accept late files.

    By default, Spark skips files that are more than a week older than the newest file.
    """
    return {f"max{unit}PerTrigger": str(max_per_trigger), "maxFileAge": "100000d"}


def replay_table(
    spark: SparkSession, path: str, schema: StructType | str, start_job: StartJob
) -> None:
    """Replay a Parquet table in several micro-batches through the streaming job launched by ``start_job``.

    This backfills the job's tables from historical data. The job stops after its first batch and restarts
    from its checkpoint, so recovery failures surface immediately. The table is read in place unless it
    has too few files for the batches, in which case it is first split into a temporary copy with more files.
    """
    file_count, first_file_name = _count_files(spark, path)
    if file_count < _REPLAY_BATCHES:
        source_df = spark.read.schema(schema).parquet(path)
        path = new_scratch_path(spark, "replay")
        source_df.write.option(
            "maxRecordsPerFile", math.ceil(source_df.count() / _REPLAY_BATCHES)
        ).parquet(path)
        file_count, first_file_name = _count_files(spark, path)
    files_per_batch = min(
        max(1, math.ceil((file_count - 1) / (_REPLAY_BATCHES - 1))), _FILES_PER_BATCH
    )
    first_batch_glob = re.sub(r"[^\w-]", "?", first_file_name)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        files.get_total_bytes(spark, path) // _STATE_PARTITION_BYTES,
    )
    for glob_pattern in (first_batch_glob, "*"):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            query = start_job(
                read_feed(spark, path, schema, files_per_batch, glob_pattern)
            )
        query.awaitTermination()


def _count_files(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Return a table's file count and its first file name in sort order."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.agg(F.count("*"), F.min(F.substring_index("path", "/", -1))).first()
