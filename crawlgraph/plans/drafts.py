"""Stage both outputs of an ingest in a single pass, writing each marker only once.

A Spark write has a single schema, so errors and record counts are encoded in the marker columns and written
to a separate ``notes`` partition. The ``markers`` partition is then published by renaming its directory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlgraph import files
from crawlgraph.operators.events import ERROR, IGNORED, LINK, VISIT
from crawlgraph.runtime import materialize, settings
from crawlgraph.schema import ERROR_COLUMNS, MARKER_COLUMNS
from crawlgraph.sources.sinks import marker_writer
from crawlgraph.sources.small_files import write_partitioned_parquet, read_parquet_files

# The marker columns that store the error fields, archive path and record count in the ``notes`` partition.
_ERROR_COLUMN_MAPPING = dict(zip(ERROR_COLUMNS, ("source", "tag", "link", "extras")))
_ARCHIVE_COLUMN_MAPPING = {"path": "fragment", "records": "date"}
# Concurrent output writers let a task skip sorting its rows by the partition columns.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 8}


@dataclass(frozen=True)
class StagedEvents:
    """Events written to a staging directory but not yet published. ``marker_files`` lists the marker files, if known."""

    spark: SparkSession
    folder: str
    schema: StructType
    marker_files: DataFrame | None = None

    @property
    def markers(self) -> DataFrame:
        """The link and visit events. Readable only until they are published."""
        return self._read("markers").withColumn("kind", _marker_kind())

    @property
    def marker_kinds(self) -> DataFrame:
        """The ``path`` and ``kind`` columns of :attr:`markers`. Skips file listing if ``marker_files`` is set."""
        if self.marker_files is None:
            return self.markers.select("path", "kind")
        read_schema = StructType([self.schema["path"], self.schema["link"]])
        markers_df = read_parquet_files(
            self.marker_files, f"{self.folder}/part=markers", read_schema
        )
        return markers_df.select("path", _marker_kind().alias("kind"))

    @property
    def notes(self) -> DataFrame:
        """The error events and the events that hold each archive's record count."""
        error = F.struct(
            *(
                F.col(marker_col).alias(name)
                for name, marker_col in _ERROR_COLUMN_MAPPING.items()
            )
        )
        kind = F.when(error["ErrorType"].isNull(), IGNORED).otherwise(ERROR)
        restored_columns = {
            name: F.col(marker_col)
            for name, marker_col in _ARCHIVE_COLUMN_MAPPING.items()
        } | {"error": error, "kind": kind}
        return self._read("notes").withColumns(restored_columns).drop(*MARKER_COLUMNS)

    def publish(self, output: str) -> DataFrame | None:
        """Publish the staged markers as a new table at ``output``, and return ``marker_files``."""
        files.touch(self.spark, f"{self.folder}/part=markers/_SUCCESS")
        files.rename(self.spark, f"{self.folder}/part=markers", output)
        return self.marker_files

    def _read(self, partition: str) -> DataFrame:
        files.make_folder(self.spark, f"{self.folder}/part={partition}")
        return self.spark.read.schema(self.schema).parquet(
            f"{self.folder}/part={partition}"
        )


@contextmanager
def drafted(
    events: DataFrame,
    output: str,
    keys: Sequence[str] = (),
    partition_cols: Sequence[str] = (),
) -> Iterator[StagedEvents]:
    """Stage ``events`` and their ``keys`` in a hidden directory next to ``output``.

    The markers are partitioned by ``partition_cols``.
    """
    spark = events.sparkSession
    is_marker = F.col("kind").isin(LINK, VISIT)
    note_columns = {
        marker_col: F.col("error")[name]
        for name, marker_col in _ERROR_COLUMN_MAPPING.items()
    }
    is_note = F.col("kind") == ERROR
    if "records" in events.columns:
        note_columns |= {
            marker_col: F.col(name)
            for name, marker_col in _ARCHIVE_COLUMN_MAPPING.items()
        }
        is_note |= F.col("records").isNotNull()
    column_names = dict.fromkeys((*MARKER_COLUMNS, *partition_cols))
    output_columns = (
        F.when(is_marker, F.col(name)).otherwise(note_columns.get(name)).alias(name)
        for name in column_names
    )
    partition = F.when(is_marker, "markers").when(is_note, "notes")
    staged_df = events.select(
        *keys,
        *output_columns,
        F.explode(F.array_compact(F.array(partition))).alias("part"),
    )
    with files.temporary_folder(
        spark, files.qualify_path(spark, output).rpartition("/")[0], prefix="_draft"
    ) as staging_dir:
        marker_files = _write(staged_df, f"{staging_dir}/events", partition_cols)
        yield StagedEvents(
            spark,
            f"{staging_dir}/events",
            StructType(staged_df.schema.fields[:-1]),
            marker_files,
        )


def _marker_kind() -> Column:
    return F.when(F.col("link") == "", VISIT).otherwise(LINK)


def _write(df: DataFrame, root: str, partition_cols: Sequence[str]) -> DataFrame | None:
    spark, prefix = df.sparkSession, "part=markers/"
    if partition_cols and files.tasks_can_open(spark, root):
        written_files = materialize(
            write_partitioned_parquet(df, root, ["part", *partition_cols]), "files"
        )
        marker_files = written_files.where(F.col("name").startswith(prefix))
        return marker_files.withColumn("name", F.substr("name", F.lit(len(prefix) + 1)))
    with settings(spark, _CONCURRENT_WRITERS_CONF):
        marker_writer(df).partitionBy("part", *partition_cols).save(root)
    return None
