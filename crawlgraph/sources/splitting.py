"""Split very large archives into ranges that tasks can read independently.

Archives have no index, and a payload may itself look like a sequence of records, so split points are first guessed
and then verified: if a range starts on a record boundary and parses cleanly to its end, the next range also
starts on a record boundary. From the first range that fails, the rest of the archive is left unsplit.

In a bzip2 archive, a split point is a block plus a byte offset into its decompressed content. The checksum spans all
ranges, so the archive is split only if it is valid throughout.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from crawlgraph import files
from crawlgraph.runtime import materialize
from crawlgraph.sources.bzip2_blocks import (
    CrcAccumulator,
    read_range_chunks,
    read_blocks,
)
from crawlgraph.sources.compression import (
    BZIP2_SIGNATURE,
    GZIP_SIGNATURE,
    CorruptDataError,
    chunks_to_stream,
    unpacked,
)
from crawlgraph.sources.framing import read_frames
from crawlgraph.sources.positions import CountingStream

# The columns that describe a range, with their values for an unsplit archive. Skips are null except for bzip2.
FULL_FILE_RANGE = {
    "start": 0,
    "start_skip": None,
    "end": None,
    "end_skip": None,
    "first_record": 0,
    "unpacked_before": 0,
}

_VERSION_LINE = b"WARC/"
_SEPARATOR = b"\r\n\r\n"
# How far past a target split offset to search for a record boundary. If none is found, the split is skipped.
_SEARCH_BYTES = 4 << 20


def split_archives(archives: DataFrame, range_bytes: int, num_tasks: int) -> DataFrame:
    """Split each archive in a catalog into ranges, described by the ``FULL_FILE_RANGE`` columns.

    The last range has a null ``end``. An archive compressed as a single gzip member remains one range.
    """
    range_window = Window.partitionBy("path").orderBy("start")
    offsets = archives.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes)))
    )
    candidates = _with_udf_fields(
        offsets.repartition(num_tasks),
        _guess_record_start,
        ["location", "offset"],
        ["start", "start_skip"],
    )
    starts = (
        materialize(candidates.drop("offset"), "cuts")
        .where("start IS NOT NULL")
        .distinct()
    )
    end, end_skip = (
        F.lead(name).over(range_window) for name in ("start", "start_skip")
    )
    ranges = starts.withColumns({"end": end, "end_skip": end_skip})
    input_cols = ["location", "start", "start_skip", "end", "end_skip"]
    output_cols = ["records", "unpacked", "blocks", "check"]
    range_stats = materialize(
        _with_udf_fields(
            ranges.repartition(num_tasks), _measure_range, input_cols, output_cols
        ),
        "ranges",
    )
    return _keep_verified_ranges(range_stats).select(
        *archives.columns, *FULL_FILE_RANGE
    )


def _keep_verified_ranges(ranges: DataFrame) -> DataFrame:
    """Keep the ranges with a verified start, extending the last one to the end of its archive."""
    archive_window = Window.partitionBy("path")
    has_failed = F.col("records").isNull()
    preceding_window = archive_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_preceding(column: str | Column) -> Column:
        return F.zeroifnull(F.sum(column).over(preceding_window))

    repeated_crc = F.shiftleft("check", 32).bitwiseOR(F.col("check"))
    rotated_crc = F.call_function(
        "shiftright", repeated_crc, (sum_preceding("blocks") % 32).cast("int")
    ).bitwiseAND(0xFFFFFFFF)
    cumulative_df = ranges.withColumns(
        {
            "failures": sum_preceding(has_failed.cast("int")),
            "first_record": sum_preceding("records"),
            "unpacked_before": sum_preceding("unpacked"),
            "rotated": rotated_crc,
        }
    )
    is_invalid = F.bool_or(has_failed).over(archive_window) | (
        F.bit_xor("rotated").over(archive_window) != 0
    )
    flagged_df = cumulative_df.withColumn(
        "stays_whole", F.col("start_skip").isNotNull() & is_invalid
    )
    is_split = ~has_failed & ~F.col("stays_whole")
    verified_df = flagged_df.where(
        (F.col("failures") == 0) & (~F.col("stays_whole") | (F.col("start") == 0))
    )
    return verified_df.withColumns(
        {
            name: F.when(is_split, F.col(name))
            for name in ("start_skip", "end", "end_skip")
        }
    )


def _with_udf_fields(
    df: DataFrame, func: Callable, input_cols: list[str], output_cols: list[str]
) -> DataFrame:
    """Apply ``func`` to each row's ``input_cols`` and add its integer results as ``output_cols`` (null if corrupt)."""
    result_type = pa.struct(dict.fromkeys(output_cols, pa.int64()))

    def try_apply(row: dict) -> tuple | None:
        try:
            return func(**row)
        except CorruptDataError:
            return None

    @F.arrow_udf(from_arrow_type(result_type))
    def apply(rows: pa.Array) -> pa.Array:
        return pa.array(map(try_apply, rows.to_pylist()), result_type)

    return df.withColumn("found", apply(F.struct(*input_cols))).select(
        *df.columns, "found.*"
    )


def _guess_record_start(location: str, offset: int) -> tuple[int, int | None] | None:
    """Return the first candidate record boundary at or after ``offset``."""
    with files.open_stream(location, 0, len(BZIP2_SIGNATURE)) as stream:
        signature = stream.read()
    if signature == BZIP2_SIGNATURE:
        return _guess_bzip2_record_start(location, offset) if offset else (0, 0)
    if offset == 0:
        return 0, None
    with files.open_stream(location, offset) as stream:
        buffer = stream.read(_SEARCH_BYTES)
    index = (
        _find_gzip_member_start(buffer)
        if signature.startswith(GZIP_SIGNATURE)
        else _find_record_start(buffer)
    )
    return None if index is None else (offset + index, None)


def _guess_bzip2_record_start(location: str, offset: int) -> tuple[int, int] | None:
    for block in takewhile(
        lambda block: block.offset < offset + _SEARCH_BYTES,
        read_blocks(location, offset),
    ):
        if block.content and (index := _find_record_start(_SEPARATOR + block.content)):
            return block.offset, index - len(_SEPARATOR)
    return None


def _find_record_start(data: bytes) -> int | None:
    index = data.find(_SEPARATOR + _VERSION_LINE)
    return index + len(_SEPARATOR) if index >= 0 else None


def _find_gzip_member_start(data: bytes) -> int | None:
    index = -1
    while (index := data.find(GZIP_SIGNATURE, index + 1)) >= 0:
        if _decompresses_to_warc_record(data[index : index + 1024]):
            return index
    return None


def _decompresses_to_warc_record(data: bytes) -> bool:
    try:
        return (
            zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(data, len(_VERSION_LINE))
            == _VERSION_LINE
        )
    except zlib.error:
        return False


def _measure_range(
    location: str,
    start: int,
    start_skip: int | None,
    end: int | None,
    end_skip: int | None,
) -> tuple | None:
    """Count a range's records, decompressed bytes and blocks. The last range is read only for the bzip2 checksum."""
    if end is None and (start == 0 or start_skip is None):
        return None
    crc = CrcAccumulator()
    with files.open_stream(location, start, end) as stream:
        blocks = read_range_chunks(location, start, start_skip, end, end_skip, crc)
        content = CountingStream(
            unpacked(stream) if start_skip is None else chunks_to_stream(blocks)
        )
        record_count = sum(
            1 for _ in read_frames(content, more_follows=end is not None)
        )
    return record_count, content.position, crc.blocks, crc.check
