"""Readers and writers for marker tables and error logs.

Multiple jobs can share a log, even concurrently. Jobs that run in batches write to their own partitions,
``job=<id>/batch=<name>/archive=<name>``. Other jobs commit their per-archive logs through :mod:`versions`.
"""

from __future__ import annotations

import hashlib
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from crawlgraph import files
from crawlgraph.runtime import materialize, limit_listing_parallelism
from crawlgraph.schema import ERROR_SCHEMA, MARKER_SCHEMA, prepend_schema_columns
from crawlgraph.sources.small_files import (
    EMPTY_PARTITION,
    PAGE_BYTES,
    ROW_GROUP_BYTES,
    write_partitioned_json,
)
from crawlgraph.sources.versions import VersionId, Versions

# The link store's file format: gzip, 8 MiB row groups and 2 MiB pages.
PARQUET_OPTIONS = {
    "compression": "gzip",
    "parquet.block.size": ROW_GROUP_BYTES,
    "parquet.page.size": PAGE_BYTES,
}

# The names of the two tables in a versioned store.
MARKERS, ERRORS = "markers", "errors"


def marker_writer(markers: DataFrame) -> DataFrameWriter:
    """Return a writer configured for the link store's file format."""
    return markers.write.format("parquet").options(**PARQUET_OPTIONS)


def error_writer(errors: DataFrame) -> DataFrameWriter:
    """Return a writer configured for gzipped JSON Lines."""
    return errors.write.format("json").option("compression", "gzip")


def write_markers(markers: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new table in the link store's format and return it. Fails if ``path`` already exists."""
    marker_writer(markers).partitionBy(*partition_by).save(path)
    return _load(markers.sparkSession, "parquet", path, markers.schema.toDDL()).select(
        *markers.columns
    )


def read_markers(
    spark: SparkSession, path: str, version: VersionId = None, /, **extra_cols: str
) -> DataFrame:
    """Read an unversioned marker table or a link store, prepending any extra columns given as ``name="type"``."""
    store = Versions(spark, path)
    schema = prepend_schema_columns(MARKER_SCHEMA, **extra_cols)
    if version is None and not store.exist():
        return _load(spark, "parquet", path, schema).select(
            *extra_cols, *MARKER_SCHEMA.names
        )
    return restore_empty_partition_values(
        store.read(MARKERS, "parquet", schema, version)
    ).select(*extra_cols, *MARKER_SCHEMA.names)


def read_errors(
    spark: SparkSession, path: str, version: VersionId = None, /, **extra_cols: str
) -> DataFrame:
    """Read an error log or a link store's errors, prepending any extra columns given as ``name="type"``."""
    store = Versions(spark, path)
    schema = prepend_schema_columns(ERROR_SCHEMA, **extra_cols)
    columns = [*extra_cols, *ERROR_SCHEMA.names]
    batch_errors = _load(spark, "json", path, schema).select(*columns)
    if not store.exist():
        return batch_errors
    return batch_errors.union(
        restore_empty_partition_values(
            store.read(ERRORS, "json", schema, version)
        ).select(*columns)
    )


def archive_name(path: Column | str) -> Column:
    """Return the basename of an archive's path, used to partition its output."""
    return F.substring_index(path, "/", -1).alias("archive")


def archive_partition_key(path: Column | str) -> Column:
    """Hash the path to distinguish archives with the same basename. A full path can be too long as a directory name."""
    return F.substring(F.sha2(path, 256), 1, 32).alias("unit")


def write_errors(
    errors: DataFrame, log_path: str, output_path: str, batch_id: int | str
) -> None:
    """Log one batch's errors, partitioned by ``archive``, for the job that writes the table at ``output_path``.

    Overwrites only the partition for this job and batch. Readers never see a partially written batch.
    """
    spark = errors.sparkSession
    job_id = hashlib.sha256(
        files.qualify_path(spark, output_path).encode()
    ).hexdigest()[:16]
    with files.temporary_folder(spark, log_path, "_draft") as staging_dir:
        if files.tasks_can_open(spark, staging_dir):
            write_partitioned_json(
                errors, f"{staging_dir}/errors", ["archive"]
            ).write.format("noop").mode("append").save()
            files.touch(spark, f"{staging_dir}/errors/_SUCCESS")
        else:
            error_writer(errors).partitionBy("archive").save(f"{staging_dir}/errors")
        batch_dir = files.prepare_overwrite(
            spark,
            log_path,
            f"job={job_id}/{format_partition_dir('batch', str(batch_id))}",
        )
        files.rename(spark, f"{staging_dir}/errors", batch_dir)


def replace_errors(errors: DataFrame, log_path: str, archives: DataFrame) -> None:
    """Atomically replace the log entries for ``archives`` with ``errors``. Both need an archive ``path`` column."""
    store = Versions(errors.sparkSession, log_path)
    store.replace(
        "ingest",
        [ERRORS],
        archives.select(archive_partition_key("path")),
        write_error_files(errors, store),
    )


def write_error_files(errors: DataFrame, store: Versions) -> DataFrame:
    """Write errors to new files partitioned by archive ``path``, and return the file listing to commit."""
    keyed_errors = errors.select(
        *ERROR_SCHEMA.names, archive_name("path"), archive_partition_key("path")
    )
    partition_cols = ["archive", "unit"]
    if files.tasks_can_open(errors.sparkSession, store.root):
        return store.write(
            ERRORS,
            lambda output_dir: materialize(
                write_partitioned_json(keyed_errors, output_dir, partition_cols),
                "files",
            ),
        )
    return store.write(
        ERRORS, error_writer(keyed_errors).partitionBy(*partition_cols).save
    )


def reset_batch_dir(spark: SparkSession, table_path: str, batch_id: int) -> str:
    """Clear any output from a previous attempt at a batch and return its partition directory."""
    return files.prepare_overwrite(spark, table_path, f"batch={batch_id}")


def format_partition_dir(column: str, value: str) -> str:
    """Return the ``column=value`` partition directory name, URL-encoding the value so any string is safe."""
    return f"{column}={quote(value, safe='') or EMPTY_PARTITION}"


def parse_partition_value(dir_name: str) -> str:
    """Decode the value from a ``column=value`` partition directory name."""
    value = dir_name.partition("=")[2]
    return "" if value == EMPTY_PARTITION else unquote(value)


def restore_empty_partition_values(df: DataFrame) -> DataFrame:
    """Restore empty strings in partition columns, which Spark reads back as null."""
    partition_cols = [name for name in ("archive", "data_origin") if name in df.columns]
    return df.withColumns(
        {name: F.coalesce(name, F.lit("")) for name in partition_cols}
    )


def _load(spark: SparkSession, file_format: str, path: str, schema: str) -> DataFrame:
    with limit_listing_parallelism(spark):
        return restore_empty_partition_values(
            spark.read.format(file_format).schema(schema).load(path)
        )
