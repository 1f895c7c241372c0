"""Readers for manifests: plain or gzipped lists with one archive path per line."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crawlgraph import files
from crawlgraph.sources.compression import CorruptDataError, open_gzip_stream

_LINE_SCHEMA = pa.schema(
    {"manifest": pa.string(), "line_no": pa.int64(), "line": pa.string()}
)
_BATCH_ROWS = 10_000


def read_manifests(manifests_df: DataFrame, prefix: str = "") -> DataFrame:
    """Return ``manifest``, ``line_no``, ``line`` and the prefixed ``path`` for each line of the files in a catalog.

    A manifest is treated as gzipped if its path ends in ``gz``. Empty and duplicate lines are kept and
    nothing is trimmed. A corrupt gzip stream yields the complete lines before the corruption. A missing
    manifest fails the job, since all of its archives would otherwise be silently skipped.
    """
    repartitioned_df = manifests_df.select("path", "location").repartition(
        manifests_df.sparkSession.sparkContext.defaultParallelism
    )
    lines_df = repartitioned_df.mapInArrow(
        _read_line_batches, from_arrow_schema(_LINE_SCHEMA)
    )
    return lines_df.withColumn("path", F.concat(F.lit(prefix), "line"))


def get_distinct_paths(lines_df: DataFrame) -> DataFrame:
    """Return the distinct paths from the non-empty lines returned by :func:`read_manifests`."""
    return lines_df.where(F.col("line") != "").select("path").distinct()


def iter_manifest_lines(path: str, location: str) -> Iterator[dict]:
    """Yield one row per line of a manifest."""
    with files.open_stream(location) as stream:
        try:
            for line_no, line in enumerate(
                open_gzip_stream(stream) if path.endswith("gz") else stream
            ):
                text = (
                    line.removesuffix(b"\n")
                    .removesuffix(b"\r")
                    .decode("utf-8", "ignore")
                )
                yield {"manifest": path, "line_no": line_no, "line": text}
        except CorruptDataError:
            return


def _read_line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lines = (
        line
        for batch in batches
        for manifest in batch.to_pylist()
        for line in iter_manifest_lines(**manifest)
    )
    while rows := list(islice(lines, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(rows, _LINE_SCHEMA)
