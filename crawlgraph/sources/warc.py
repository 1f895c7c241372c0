"""Read WARC archives into DataFrames with one row per record."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crawlgraph.runtime import materialize
from crawlgraph.sources.reading import ScanOptions, batch_rows, range_rows
from crawlgraph.sources.splitting import FULL_FILE_RANGE, split_archives

TASK_BYTES = 128 << 20
# Below this size, parsing an archive in the task that reads it is faster than distributing it across tasks.
_OVERSIZED_BYTES = 4 << 20
MIN_RANGE_BYTES = 8 << 20


@dataclass(frozen=True)
class ScanPlan:
    """The archive byte ``ranges`` to scan and the number of ``tasks`` to distribute them across.

    ``long_ranges`` holds the ranges that could not be split and are much larger than the input size per core.
    """

    ranges: DataFrame
    tasks: int
    long_ranges: DataFrame | None = None

    @property
    def all_ranges(self) -> DataFrame:
        return (
            self.ranges
            if self.long_ranges is None
            else self.ranges.union(self.long_ranges)
        )


def read_warc(
    archives: DataFrame,
    fail_on_damage: bool = False,
    all_headers: bool = False,
    record_types: Collection[str] | None = None,
    content: bool = True,
) -> DataFrame:
    """Return one row per complete record in a catalog of archives. The catalog must have a ``data_origin`` column.

    A corrupt archive yields the records before the corruption with a warning, or fails the job if ``fail_on_damage``
    is set. ``all_headers`` adds the ``headers`` map. The reader skips records whose type is not in ``record_types``,
    and skips all payloads if ``content`` is false. Original record numbers are preserved.
    """
    options = ScanOptions(
        keep=(
            None
            if record_types is None
            else lambda row: row["warc_type"] in record_types
        ),
        headers_only=not content,
        all_headers=all_headers,
        on_damage="fail" if fail_on_damage else "warn",
    )
    excluded_columns = [
        name
        for name, include in (("headers", all_headers), ("content", content))
        if not include
    ]
    records = scan_archives(archives, options).where("content IS NOT NULL")
    return records.drop("omitted_bytes", "place", "damage", *excluded_columns)


def build_damage_report(scan: DataFrame) -> DataFrame:
    """Return one row per missing or corrupt archive in a :func:`scan_archives` result, with its valid record count."""
    return scan.where(F.col("damage").isNotNull()).select(
        "file", F.col("record_no").alias("records"), "damage.*"
    )


def scan_archives(
    archives: DataFrame, options: ScanOptions, spread: bool = True
) -> DataFrame:
    """Scan a catalog of archives on the executors, in batches of bounded size.

    Each archive's records are followed by one trailer row with null ``content``, the record count
    in ``record_no``, and the error that stopped the read, if any, in ``damage``.

    An archive much larger than the input size per core is split into byte ranges. If it cannot be
    split, its records are repartitioned across all cores, so the far more expensive parsing still runs in parallel.
    If ``spread`` is false, a single task emits all rows of an archive consecutively.
    """
    plan = plan_scan(archives, spread)
    read_range = partial(range_rows, options=options)
    scan = map_ranges(plan.ranges, plan.tasks, read_range, options.schema)
    if plan.long_ranges is None:
        return scan
    num_cores = archives.sparkSession.sparkContext.defaultParallelism
    return (
        map_ranges(plan.long_ranges, num_cores, read_range, options.schema)
        .repartition(plan.tasks)
        .union(scan)
    )


def plan_scan(archives: DataFrame, spread: bool = True) -> ScanPlan:
    """Plan one byte range per archive in a catalog, splitting very large archives into several."""
    num_cores = archives.sparkSession.sparkContext.defaultParallelism
    size = F.coalesce("size", F.lit(0))
    num_archives, total_bytes, max_bytes = (
        x or 0 for x in archives.agg(F.count("*"), F.sum(size), F.max(size)).first()
    )
    num_tasks = max(num_cores, total_bytes // TASK_BYTES)
    skew_threshold = max(2 * total_bytes // num_cores, _OVERSIZED_BYTES)

    archives = archives.select("path", "location", "size", "data_origin")
    ranges = archives.withColumns(
        {name: F.lit(value).cast("long") for name, value in FULL_FILE_RANGE.items()}
    )
    if max_bytes <= skew_threshold or not spread:
        return ScanPlan(ranges, max(1, min(num_archives, num_tasks)))
    range_bytes = max(total_bytes // num_tasks // 2, MIN_RANGE_BYTES)
    if max_bytes > 4 * range_bytes:
        split_ranges = split_archives(
            archives.where(size > skew_threshold), range_bytes, num_tasks
        )
        ranges = materialize(
            ranges.where(size <= skew_threshold).union(split_ranges), "ranges"
        )
    is_oversized = F.coalesce("end", size) - F.col("start") > skew_threshold
    return ScanPlan(ranges.where(~is_oversized), num_tasks, ranges.where(is_oversized))


def map_ranges(
    ranges: DataFrame,
    num_tasks: int,
    read_range: Callable[[dict], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Distribute ranges across ``num_tasks`` partitions and return the rows that ``read_range`` yields for each."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batch_rows(
            (
                row
                for batch in batches
                for split in batch.to_pylist()
                for row in read_range(split)
            ),
            schema,
        )

    return ranges.repartition(num_tasks).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )
