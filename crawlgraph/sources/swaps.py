"""Crash-safe replacement of a table's files, with the renames distributed across Spark tasks.

A swap is staged under ``_swaps/pending`` and committed once its move manifest is written. If the
commit is interrupted, the next swap completes it. New files are moved in before old ones are moved
out, and the replaced files are retained under ``_swaps/done`` for rollback.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgraph import files
from crawlgraph.sources.catalog import list_files

_PENDING_DIR = "_swaps/pending"
_DONE_DIR = "_swaps/done"
_MOVE_SCHEMA = "name string, is_new boolean"


def list_table_files(spark: SparkSession, table: str) -> DataFrame:
    """Return each data file's path relative to the table root as ``name``, along with its ``size``."""
    name_start = len(f"{files.qualify_path(spark, table)}/") + 1
    return list_files(spark, [table]).select(
        F.substr("location", F.lit(name_start)).alias("name"), "size"
    )


def swap_files(
    table: str, outdated_df: DataFrame, write_new_files: Callable[[str], None]
) -> None:
    """Replace the files listed by ``name`` in ``outdated_df`` with the output of ``write_new_files``.

    ``write_new_files`` receives the staging directory to write to.
    Call :func:`commit_pending_swaps` before determining which files are outdated.
    """
    spark = outdated_df.sparkSession
    staging_dir = f"{table}/{_PENDING_DIR}/{uuid.uuid4().hex}"
    write_new_files(f"{staging_dir}/new")
    new_files_df = list_table_files(spark, f"{staging_dir}/new").select(
        "name", F.lit(True).alias("is_new")
    )
    new_files_df.union(outdated_df.select("name", F.lit(False))).write.parquet(
        f"{staging_dir}/moves"
    )
    commit_pending_swaps(spark, table)


def commit_pending_swaps(spark: SparkSession, table: str) -> None:
    """Commit all fully staged swaps. Every step is idempotent."""
    table = files.qualify_path(spark, table)
    for swap_id in files.list_child_names(spark, f"{table}/{_PENDING_DIR}"):
        staging_dir = f"{table}/{_PENDING_DIR}/{swap_id}"
        if files.is_committed(spark, f"{staging_dir}/moves"):
            moves_df = spark.read.schema(_MOVE_SCHEMA).parquet(f"{staging_dir}/moves")
            move_files(moves_df.where("is_new"), f"{staging_dir}/new", table)
            move_files(moves_df.where("NOT is_new"), table, f"{staging_dir}/replaced")
            files.rename(spark, staging_dir, f"{table}/{_DONE_DIR}/{swap_id}")


def move_files(names: DataFrame, source: str, target: str) -> None:
    """Move files from ``source`` to ``target``, preserving the relative path in ``name`` and skipping missing files."""
    repartitioned_df = names.select("name").repartition(
        names.sparkSession.sparkContext.defaultParallelism
    )
    repartitioned_df.mapInArrow(
        partial(_move_files, source, target), "name string"
    ).write.format("noop").mode("append").save()


def _move_files(
    source: str, target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (fs, source), (_, target) = files.open_system(source), files.open_system(target)
    for batch in batches:
        for name in batch["name"].to_pylist():
            if fs.get_file_info(f"{source}/{name}").is_file:
                fs.create_dir(f"{target}/{name}".rpartition("/")[0])
                fs.move(f"{source}/{name}", f"{target}/{name}")
        yield batch
