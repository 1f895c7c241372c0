"""File catalogs: DataFrames of input file metadata, without the file contents.

A catalog has one row per file with its ``path`` (the name used in outputs and logs), its
``location`` (the URI that tasks open) and its ``size``, which is null if the file does not exist.
Unlike Spark's file sources, a catalog keeps empty and missing files, which ingestion must account for.
"""

from __future__ import annotations

import errno
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgraph import files
from crawlgraph.runtime import materialize, use_small_arrow_batches

CATALOG_SCHEMA = "path string, location string, size long"
_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "location": pa.string(), "size": pa.int64()}
)
_BATCH_ROWS = 10_000


def list_files(spark: SparkSession, inputs: Iterable[str]) -> DataFrame:
    """Return a catalog of the given files, directories (listed recursively) and glob patterns.

    Directory listings skip names that start with ``.`` or ``_``. An input that matches nothing
    is listed as a missing file. Files are deduplicated by absolute path, however they were specified.
    """
    locations = set()
    for input_path in inputs:
        matches = (
            [] if files.exists(spark, input_path) else files.glob(spark, input_path)
        )
        locations.update(matches or [files.qualify_path(spark, input_path)])
    roots_df = spark.createDataFrame(
        pa.table({"location": pa.array(sorted(locations), pa.string())})
    )
    pending_df = roots_df.select(
        absolute_path("location").alias("path"),
        "location",
        F.lit(None).cast("long").alias("size"),
    )
    top_level_df = pending_df.mapInArrow(
        partial(_expand_directories, recursive=False), CATALOG_SCHEMA
    )
    repartitioned_df = top_level_df.repartition(spark.sparkContext.defaultParallelism)
    return materialize(
        repartitioned_df.mapInArrow(
            partial(_expand_directories, recursive=True), CATALOG_SCHEMA
        ).distinct(),
        "catalog",
    )


def absolute_path(location: str) -> Column:
    """Strip the ``file:`` scheme from a location, giving the default path for files not named by a manifest or table."""
    return F.regexp_replace(location, r"\Afile:", "")


def stat_files(paths_df: DataFrame) -> DataFrame:
    """Return a catalog of the literal file names in the ``path`` column, fetching their sizes on the executors."""
    spark = paths_df.sparkSession
    path = F.col("path")
    uri_prefix = (
        F.when(path.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:/"), "")
        .when(path.startswith("/"), files.qualify_path(spark, "/").rstrip("/"))
        .otherwise(files.qualify_path(spark, ".").rstrip("/") + "/")
    )
    locations_df = paths_df.select("path", F.concat(uri_prefix, path).alias("location"))
    catalog_df = locations_df.repartition(
        spark.sparkContext.defaultParallelism
    ).mapInArrow(_add_file_sizes, CATALOG_SCHEMA)
    return materialize(catalog_df, "catalog")


def restore_files(table: DataFrame, folder: str) -> DataFrame:
    """Write files stored as ``path`` and ``content`` rows to ``folder``, and return their catalog.

    Other columns are passed through to the catalog. Files are named by a hash of their path to
    prevent path traversal, and each one is written atomically.
    """
    spark = table.sparkSession
    location = F.concat(
        F.lit(files.qualify_path(spark, folder) + "/"), F.sha2("path", 256)
    )
    files_df = table.withColumns(
        {"location": location, "size": F.octet_length("content").cast("long")}
    )
    with use_small_arrow_batches(spark):
        return materialize(
            files_df.mapInArrow(_write_files, files_df.drop("content").schema),
            "catalog",
        )


def iter_catalog_entries(location: str) -> Iterator[dict]:
    """Yield the catalog rows for one file or directory. Unlike :func:`list_files`, this needs no Spark session."""
    return _list_child_entries(
        {"path": location.removeprefix("file:"), "location": location}, recursive=True
    )


def file_size(location: str) -> int | None:
    """Return the file's size in bytes, or None if it is missing.

    Manifest lines can contain arbitrary text, so an invalid file name is treated as a missing file.
    """
    if "\0" in location:
        return None
    filesystem, fs_path = files.open_system(location)
    try:
        info = filesystem.get_file_info(fs_path)
    except OSError as error:
        if error.errno != errno.ENAMETOOLONG:
            raise
        return None
    return info.size if info.is_file else None


def _make_entry(path: str, location: str, info: arrow_fs.FileInfo) -> dict:
    return {
        "path": path,
        "location": location,
        "size": info.size if info.is_file else None,
    }


def _add_file_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = [
            row | {"size": file_size(row["location"])} for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(entries, _ARROW_SCHEMA)


def _expand_directories(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace null-size entries with their listings. Unless ``recursive``, subdirectories remain null-size entries."""
    rows = (row for batch in batches for row in batch.to_pylist())
    expand = (
        partial(_list_child_entries, recursive=True)
        if recursive
        else _descend_single_subdirs
    )
    entries = (
        entry
        for row in rows
        for entry in (expand(row) if row["size"] is None else [row])
    )
    while batch_entries := list(islice(entries, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch_entries, _ARROW_SCHEMA)


def _descend_single_subdirs(entry: dict) -> Iterator[dict]:
    """List a directory, descending while there is only one subdirectory, to find several to distribute across tasks."""
    subdirs = []
    for child in _list_child_entries(entry, recursive=False):
        if child["size"] is None and child != entry:
            subdirs.append(child)
        else:
            yield child
    yield from _descend_single_subdirs(subdirs[0]) if len(subdirs) == 1 else subdirs


def _list_child_entries(entry: dict, recursive: bool) -> Iterator[dict]:
    path, location = entry["path"], entry["location"]
    filesystem, fs_path = files.open_system(location)
    root_info = filesystem.get_file_info(fs_path)
    if root_info.type != arrow_fs.FileType.Directory:
        yield _make_entry(path, location, root_info)
        return
    for info in filesystem.get_file_info(
        arrow_fs.FileSelector(fs_path, recursive=recursive)
    ):
        path_suffix = info.path[len(fs_path) :]
        should_include = info.is_file or (
            info.type == arrow_fs.FileType.Directory and not recursive
        )
        if should_include and "/." not in path_suffix and "/_" not in path_suffix:
            yield _make_entry(path + path_suffix, location + path_suffix, info)


def _write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for location, content in zip(batch["location"].to_pylist(), batch["content"]):
            files.write_if_absent(location, content.as_buffer())
        yield batch.drop_columns(["content"])
