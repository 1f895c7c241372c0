"""Bulk ingestion that can be interrupted at any point and resumed.

Archives are processed in batches. A batch is complete once its metrics, one row per archive, are
committed to the ledger under the output directory. Batch IDs are sequential, so only the batch after
the last completed one can be partially written, and the next run overwrites it.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgraph import files
from crawlgraph.operators.events import LINK_STORE_RULES, Rules
from crawlgraph.plans.ingest import IngestReport, ingest_batch
from crawlgraph.runtime import materialize

# Limits both the work lost to an interruption and the scratch space that a batch needs.
BATCH_BYTES = 1 << 40


def ledger_path(output: str) -> str:
    return f"{output}/_ledger"


def count_finished_batches(spark: SparkSession, output: str) -> int:
    return next(
        batch_id
        for batch_id in count()
        if not files.is_committed(spark, f"{ledger_path(output)}/batch={batch_id}")
    )


def get_pending_archives(archives: DataFrame, output: str) -> DataFrame:
    """Return the archives in the catalog that are not part of any completed batch."""
    spark = archives.sparkSession
    batch_dirs = [
        f"{ledger_path(output)}/batch={batch_id}"
        for batch_id in range(count_finished_batches(spark, output))
    ]
    return (
        archives.join(
            spark.read.schema("path string").parquet(*batch_dirs), "path", "anti"
        )
        if batch_dirs
        else archives
    )


def ingest_resumably(
    archives: DataFrame,
    output: str,
    errors_path: str,
    batch_bytes: int = BATCH_BYTES,
    max_batches: int | None = None,
    rules: Rules = LINK_STORE_RULES,
) -> list[IngestReport]:
    """Ingest the pending archives in batches, stopping after ``max_batches`` if it is set."""
    pending = materialize(get_pending_archives(archives, output), "pending")
    num_buckets = max(
        1, math.ceil((pending.agg(F.sum("size")).first()[0] or 0) / batch_bytes)
    )
    bucket = F.pmod(F.xxhash64("path"), F.lit(num_buckets))
    non_empty_buckets = sorted(
        row[0] for row in pending.select(bucket).distinct().collect()
    )
    next_batch_id = count_finished_batches(archives.sparkSession, output)
    return [
        ingest_batch(
            pending.where(bucket == bucket_id),
            batch_id,
            output,
            errors_path,
            ledger_path(output),
            rules,
        )
        for batch_id, bucket_id in enumerate(
            non_empty_buckets[:max_batches], start=next_batch_id
        )
    ]
