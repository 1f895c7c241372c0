"""Build a capture index of WARC archives, sorted by URL key and timestamp, with an external merge sort.

Tasks read archives and write sorted *runs* of index lines in small *blocks*. Sampled lines range-partition
the key space into *shards*, so the captures of one URL may span shards. For each shard, a loser tree merges
that shard's slices of all runs. Blocks arrive in the order the merge consumes them (forecasting), so it
only needs one block per run in memory.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlgraph.llm.captures import DETAILS_SCHEMA, index_lines
from crawlgraph.llm.loser_tree import merge_runs
from crawlgraph.operators.skew import lookup
from crawlgraph.runtime import save_table, staged

# ``previous`` and ``next`` are the lines adjacent to a block in its run. A slice keeps them only if they are in its shard.
_BLOCK_SCHEMA = pa.schema(
    {"previous": pa.string(), "lines": pa.list_(pa.string()), "next": pa.string()}
)
_SLICE_SCHEMA = _BLOCK_SCHEMA.append(pa.field("shard", pa.int32()))
_BLOCK_COLUMNS = "previous string, lines array<string>, next string"

_BLOCK_LINES = 64
_BATCH_LINES = 8192
_SAMPLES_PER_SHARD = 32
_TASK_BYTES = 256 << 20


def build_capture_index(
    archives: DataFrame, path: str, run_lines: int = 100_000, shard_lines: int = 500_000
) -> DataFrame:
    """Index the response and revisit records of an archive catalog into a new table at ``path`` and return it.

    ``shard`` and ``position`` define the global sort order: ``url_key``, then ``captured_at`` (null if the
    date cannot be parsed; nulls first), then the remaining details. Pass the fields of ``place`` to
    :func:`~crawlgraph.sources.positions.read_record_at` to fetch a record. Duplicate catalog entries are
    indexed once, a corrupt or missing archive fails the job, and an empty catalog produces an empty index.
    """
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    unique_archives = archives.select("location", "size").distinct()
    num_tasks = max(
        parallelism,
        math.ceil((archives.agg(F.sum("size")).first()[0] or 0) / _TASK_BYTES),
    )
    with staged(
        unique_archives.repartition(num_tasks).mapInArrow(
            partial(_sorted_runs, run_lines), _BLOCK_COLUMNS
        )
    ) as blocks:
        num_lines = blocks.agg(F.sum(F.size("lines"))).first()[0] or 0
        boundaries = _compute_shard_boundaries(
            blocks, num_lines, max(parallelism, math.ceil(num_lines / shard_lines))
        )
        slices = blocks.mapInArrow(
            partial(_split_blocks_by_shard, boundaries), f"{_BLOCK_COLUMNS}, shard int"
        )
        sorted_slices = slices.repartitionById(
            len(boundaries) + 1, "shard"
        ).sortWithinPartitions("previous")
        merged = sorted_slices.mapInArrow(
            _merge, "shard int, position long, line string"
        )
        with_fields = merged.withColumn("fields", F.split("line", " ", 3))
        entries = with_fields.select(
            "shard",
            "position",
            F.get("fields", 0).alias("url_key"),
            F.try_to_timestamp(F.get("fields", 1)).alias("captured_at"),
            F.inline(F.array(F.from_json(F.get("fields", 2), DETAILS_SCHEMA))),
        )
        return save_table(entries, path)


def capture_histories(index: DataFrame) -> DataFrame:
    """Add ``capture_no``, the 1-based row number within each URL key, and ``n_captures``, the key's total count.

    The index is already sorted, so the window functions only need one aggregate row per key and shard.
    """
    shard_stats = index.groupBy("url_key", "shard").agg(
        F.count("*").alias("size"), F.max("position").alias("last")
    )
    key_window = Window.partitionBy("url_key")
    offsets = shard_stats.select(
        "url_key",
        "shard",
        (F.sum("size").over(key_window.orderBy("shard")) - F.col("last")).alias(
            "shift"
        ),
        F.sum("size").over(key_window).alias("n_captures"),
    )
    with_offsets = lookup(index, offsets, ["url_key", "shard"], "left")
    return with_offsets.select(
        *index.columns,
        (F.col("position") + F.col("shift")).alias("capture_no"),
        "n_captures",
    )


def _sorted_runs(
    run_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lines = chain.from_iterable(
        index_lines(location)
        for batch in batches
        for location in batch["location"].to_pylist()
    )
    while run := sorted(islice(lines, run_lines)):
        blocks = [
            run[start : start + _BLOCK_LINES]
            for start in range(0, len(run), _BLOCK_LINES)
        ]
        prev_lines = [None, *(block[-1] for block in blocks[:-1])]
        next_lines = [*(block[0] for block in blocks[1:]), None]
        yield pa.record_batch([prev_lines, blocks, next_lines], _BLOCK_SCHEMA)


def _compute_shard_boundaries(
    blocks: DataFrame, num_lines: int, num_shards: int
) -> list[str]:
    """Sample the index lines and return the inclusive lower bound of every shard except the first."""
    stride = max(1, num_lines // (num_shards * _SAMPLES_PER_SHARD))
    sampled = blocks.select(F.explode("lines").alias("line")).where(
        F.pmod(F.xxhash64("line"), F.lit(stride)) == 0
    )
    sample = sorted(row.line for row in sampled.distinct().collect())
    return sorted(
        {
            sample[len(sample) * shard // num_shards]
            for shard in range(1, num_shards)
            if sample
        }
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_LINES // _BLOCK_LINES):
            yield from batch.slice(start, _BATCH_LINES // _BLOCK_LINES).to_pylist()


def _split_blocks_by_shard(
    boundaries: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split blocks into slices at shard boundaries."""
    get_shard = partial(bisect_right, boundaries)

    def split_block(block: dict) -> Iterator[dict]:
        for shard, lines in groupby(block["lines"], get_shard):
            neighbors = {
                side: block[side]
                for side in ("previous", "next")
                if block[side] and get_shard(block[side]) == shard
            }
            yield {"shard": shard, "lines": list(lines), **neighbors}

    slices = chain.from_iterable(map(split_block, _rows(batches)))
    while chunk := list(islice(slices, _BATCH_LINES // _BLOCK_LINES)):
        yield pa.RecordBatch.from_pylist(chunk, _SLICE_SCHEMA)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """K-way merge one shard. Slices must be sorted by ``previous``, nulls first, so each run's first slice leads.

    A run needs another slice exactly when the merge passes that slice's ``previous`` line, so it is always next in the input.
    """
    slices, first_slices = _rows(batches), []
    for run_slice in slices:
        if run_slice["previous"] is not None:
            slices = chain([run_slice], slices)
            break
        first_slices.append(run_slice)

    def iter_run(run_slice: dict) -> Iterator[str]:
        yield from run_slice["lines"]
        while run_slice["next"] is not None:
            run_slice = next(slices)
            yield from run_slice["lines"]

    merged = merge_runs([iter_run(first_slice) for first_slice in first_slices])
    position = 0
    while lines := list(islice(merged, _BATCH_LINES)):
        shard = pa.repeat(pa.scalar(first_slices[0]["shard"], pa.int32()), len(lines))
        yield pa.record_batch(
            {
                "shard": shard,
                "position": range(position, position + len(lines)),
                "line": lines,
            }
        )
        position += len(lines)
