"""I/O for tables partitioned by archive, which can contain a large number of small files.

Spark's file sources add milliseconds of overhead per file, and list and commit every file on the driver. For a small
archive this far exceeds the parsing cost. Here, tasks open files directly and the file listing is a DataFrame.
"""

from __future__ import annotations

import gzip
import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, groupby, pairwise
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlgraph import files

ROW_GROUP_BYTES, PAGE_BYTES = 8 << 20, 2 << 20
# The placeholder Spark uses in directory names for an empty partition value.
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Characters that Spark escapes in partition directory names.
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_GZIP_LEVEL = 6
_BATCH_ROWS, _BATCH_BYTES = 10_000, 2 << 20
# Target input size per read task, and the estimated cost in bytes of opening a file.
_TASK_BYTES, _OPEN_BYTES = 16 << 20, 4 << 10

Batches = Iterator[pa.RecordBatch]
Encoder = Callable[[pa.NativeFile, Batches], None]


def write_partitioned_parquet(
    df: DataFrame, root: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Lazily write gzip Parquet files, returning each file's ``name`` (relative to ``root``) and ``size``.

    Files are written when the result is evaluated. The string columns ``partition_cols`` become partition
    directories, as with ``partitionBy``.
    """
    return _write_partitioned_files(
        df, root, partition_cols, _encode_parquet, "gz.parquet"
    )


def write_partitioned_json(
    df: DataFrame, root: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`write_partitioned_parquet`, but for gzipped JSON Lines."""
    lines = df.select(
        *partition_cols,
        F.to_json(F.struct(*df.drop(*partition_cols).columns)).alias("line"),
    )
    return _write_partitioned_files(
        lines, root, partition_cols, _encode_lines, "json.gz"
    )


def read_parquet_files(listing: DataFrame, root: str, schema: StructType) -> DataFrame:
    """Read the files listed by ``name`` under the URI ``root``, scaling the task count to their total ``size``.

    Columns missing from a file are filled from its partition values, or null. A ``file`` column holds its encoded URI.
    """
    cost_bytes = listing.agg(F.sum(F.col("size") + _OPEN_BYTES)).first()[0] or 0
    num_tasks = max(
        listing.sparkSession.sparkContext.defaultParallelism,
        math.ceil(cost_bytes / _TASK_BYTES),
    )
    return (
        listing.select("name")
        .repartition(num_tasks)
        .mapInArrow(partial(_read, root, to_arrow_schema(schema)), schema)
    )


def _write_partitioned_files(
    df: DataFrame,
    root: str,
    partition_cols: Sequence[str],
    encode: Encoder,
    extension: str,
) -> DataFrame:
    sorted_df = df.withColumns(
        {key: F.coalesce(key, F.lit("")) for key in partition_cols}
    ).sortWithinPartitions(*partition_cols)
    write = partial(
        _write,
        files.qualify_path(df.sparkSession, root),
        list(partition_cols),
        encode,
        extension,
    )
    return sorted_df.mapInArrow(write, "name string, size long")


def _write(
    root: str,
    partition_cols: list[str],
    encode: Encoder,
    extension: str,
    batches: Batches,
) -> Batches:
    """Write one file per task and partition directory. Names are deterministic, so a retry overwrites its output."""
    file_name = f"part-{TaskContext.get().partitionId():05d}.{extension}"
    for partition_dir, group in groupby(
        _split_batches_by_key(batches, partition_cols), lambda item: item[0]
    ):
        with files.open_output(f"{root}/{partition_dir}/{file_name}") as stream:
            encode(stream, (batch for _, batch in group))
            size = stream.tell()
        yield pa.record_batch(
            {"name": [f"{partition_dir}/{file_name}"], "size": [size]}
        )


def _split_batches_by_key(
    batches: Batches, partition_cols: list[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches at partition key boundaries, yielding each slice's partition directory and data columns."""
    for batch in filter(len, batches):
        key_columns, values = {
            key: batch[key] for key in partition_cols
        }, batch.drop_columns(partition_cols)
        is_boundary = reduce(
            pc.or_,
            (pc.not_equal(column[1:], column[:-1]) for column in key_columns.values()),
        )
        boundaries = (
            index + 1 for index in pc.indices_nonzero(is_boundary).to_pylist()
        )
        for start, end in pairwise((0, *boundaries, len(batch))):
            partition_dir = "/".join(
                f"{key}={_escape_partition_value(column[start].as_py())}"
                for key, column in key_columns.items()
            )
            yield partition_dir, values.slice(start, end - start)


def _escape_partition_value(value: str) -> str:
    return (
        _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
        or EMPTY_PARTITION
    )


def _encode_parquet(stream: pa.NativeFile, batches: Batches) -> None:
    first_batch = next(batches)
    options = {
        "compression": "gzip",
        "compression_level": _GZIP_LEVEL,
        "data_page_size": PAGE_BYTES,
    }
    with pq.ParquetWriter(
        stream, first_batch.schema, store_schema=False, **options
    ) as writer:
        for row_group in _coalesce_batches(
            chain([first_batch], batches), ROW_GROUP_BYTES
        ):
            writer.write_table(row_group)


def _encode_lines(stream: pa.NativeFile, batches: Batches) -> None:
    with gzip.GzipFile("", "wb", _GZIP_LEVEL, stream, mtime=0) as gzip_file:
        for batch in batches:
            gzip_file.write(
                "".join(f"{line}\n" for line in batch["line"].to_pylist()).encode()
            )


def _read(root: str, schema: pa.Schema, lists: Batches) -> Batches:
    names = (name for listing in lists for name in listing["name"].to_pylist())
    for table in _coalesce_batches(
        (batch for name in names for batch in _read_file_batches(root, name, schema)),
        _BATCH_BYTES,
    ):
        yield from table.combine_chunks().to_batches()


def _read_file_batches(root: str, name: str, schema: pa.Schema) -> Batches:
    partitions = (dir_name.partition("=") for dir_name in name.split("/")[:-1])
    constants = {
        key: None if value == EMPTY_PARTITION else unquote(value)
        for key, _, value in partitions
    }
    constants["file"] = quote(f"{root}/{name}")
    fs, path = files.open_system(f"{root}/{name}")
    with fs.open_input_file(path) as file:
        reader = pq.ParquetFile(file)
        file_cols = [
            column for column in reader.schema_arrow.names if column in schema.names
        ]
        fill_values = {
            field.name: pa.scalar(constants.get(field.name), field.type)
            for field in schema
            if field.name not in file_cols
        }
        for batch in reader.iter_batches(
            _BATCH_ROWS, columns=file_cols, use_threads=False
        ):
            columns = [
                (
                    pa.repeat(fill_values[column], len(batch))
                    if column in fill_values
                    else batch[column]
                )
                for column in schema.names
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= target_bytes:
            yield pa.Table.from_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)
