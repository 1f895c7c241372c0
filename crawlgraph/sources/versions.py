"""Versioned table storage with snapshot isolation for readers and optimistic concurrency control for writers.

Data files are immutable. Each *write* adds a directory ``_data/write=<id>/part=<table>``, which is invisible until a
*version* lists its files in a manifest. The manifest is a Parquet table, so changes are joins and unions of manifests.
It is committed by renaming a directory to the next available number under ``_versions``. On a commit conflict, the
writer reapplies its change to the latest manifest and retries, without rewriting its data.

Manifests are stored in :mod:`layers`, so adding files or replacing units rarely reads or writes the full manifest.

Directory renames must be atomic, as they are on HDFS, POSIX file systems and stores with a hierarchical namespace.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from crawlgraph import files
from crawlgraph.functions.text import replace
from crawlgraph.runtime import limit_listing_parallelism
from crawlgraph.sources.catalog import stat_files
from crawlgraph.sources.layers import METADATA_FILE, LayerLog, plan_layer_compaction
from crawlgraph.sources.small_files import read_parquet_files

# With at least this many files of at most this size, listing and opening them costs more than reading their rows.
MANY_FILES, SMALL_FILE_BYTES = 256, 128 << 10

# A version number or name; None means the latest. Version 0 is empty.
VersionId = int | str | None
# Transforms the latest version's manifest into the next version's manifest.
Transform = Callable[[DataFrame], DataFrame]

# A file's path under ``_data``, its size, its unit of replacement (such as an archive), and the
# total number of files in the same write.
_FILE_COLUMNS = ("name", "size", "unit", "written_with")
# An entry with a null name is a *tombstone*. It masks a unit's files in the table ``ended_part`` in all lower layers.
_MANIFEST_ENTRY_SCHEMA = (
    "name string, size long, unit string, written_with long, ended_part string"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_COMMIT_INFO_SCHEMA = "version long, at timestamp, operation string, name string"


class Versions:
    """Manages versions of the tables under ``root``. Supports concurrent readers and writers."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._data, self._log = f"{self.root}/_data", LayerLog(
            spark, f"{self.root}/_versions", _MANIFEST_ENTRY_SCHEMA
        )

    def exist(self) -> bool:
        """Return whether a writer has initialized the version log."""
        return files.exists(self.spark, self._log.root)

    def newest(self) -> int:
        return self._log.newest()

    def number(self, version: VersionId) -> int:
        """Resolve a version to its number, or raise ``LookupError`` if it does not exist."""
        if version is None:
            return self.newest()
        if version != 0 and not self._log.has(version):
            raise LookupError(f"{self.root} has no version {version!r}")
        return (
            self._log.note(version)["version"] if isinstance(version, str) else version
        )

    def history(self) -> DataFrame:
        """Return each ``version`` with its commit time ``at``, its ``operation`` and its ``names``."""
        metadata_paths = (
            [f"{files.escape_glob(self._log.root)}/[0-9n]*/{METADATA_FILE}"]
            if self.newest()
            else []
        )
        with limit_listing_parallelism(self.spark):
            commits = self.spark.read.schema(_COMMIT_INFO_SCHEMA).json(metadata_paths)
        names = F.sort_array(F.collect_list("name")).alias("names")
        return commits.groupBy("version").agg(
            F.min("at").alias("at"), F.max("operation").alias("operation"), names
        )

    def operations_after(self, version: int) -> list[str]:
        """Return the operations committed after ``version``, without reading earlier versions."""
        return [
            self._log.note(number)["operation"]
            for number in range(version + 1, self.newest() + 1)
        ]

    def file_list(self, version: VersionId) -> DataFrame:
        """Return the manifest of a version's data files."""
        layers = [
            self._log.read(layer.number)
            for layer in self._log.layers(self.number(version))
        ]
        return _select_file_entries(_merged(*layers) if layers else self._log.read())

    def read(
        self, part: str, file_format: str, schema: str, version: VersionId = None
    ) -> DataFrame:
        """Read a snapshot of one table as of a version. Later commits do not affect the result."""
        return self.read_files(
            self.file_list(version).where(belongs_to_table(part)), file_format, schema
        )

    def read_files(
        self, manifest: DataFrame, file_format: str, schema: str, placed: bool = False
    ) -> DataFrame:
        """Read the files in a manifest. If ``placed`` is set, include each row's ``unit`` and source ``file`` URI.

        When there are many small Parquet files, tasks open them directly, so their names are not collected to the
        driver. Spark plans the scan of the other files from their paths, using a single path per fully included write.
        """
        first_names = manifest.select("name").head(MANY_FILES)
        if len(first_names) < MANY_FILES:
            return self._scan(first_names, file_format, schema, placed)
        is_small = F.col("size") <= SMALL_FILE_BYTES
        can_open = file_format == "parquet" and files.tasks_can_open(
            self.spark, self._data
        )
        if not can_open or manifest.where(is_small).count() < MANY_FILES:
            return self._scan(
                _get_root_paths(manifest).collect(), file_format, schema, placed
            )
        large_file_rows = self._scan(
            _get_root_paths(manifest.where(~is_small)).collect(),
            file_format,
            schema,
            placed,
        )
        return large_file_rows.union(
            read_parquet_files(
                manifest.where(is_small), self._data, large_file_rows.schema
            )
        )

    def write(
        self, part: str, write_fn: Callable[[str], DataFrame | None]
    ) -> DataFrame:
        """Call ``write_fn`` on a new directory and return manifest entries. ``unit`` must be a partition column.

        If ``write_fn`` returns each file's relative ``name`` and its ``size``, the directory listing is skipped.
        """
        prefix = f"write={uuid.uuid4().hex}/part={part}"
        files.make_folder(self.spark, self._log.root)
        new_files = write_fn(f"{self._data}/{prefix}")
        if new_files is None:
            entries = self._list(f"{self._data}/{prefix}")
        else:
            entries = new_files.select(
                *_manifest_entry_columns(
                    F.concat(F.lit(f"{prefix}/"), "name"), F.col("size")
                )
            )
        return entries.withColumn("written_with", F.lit(entries.count()).cast("long"))

    def commit(self, operation: str, transform: Transform) -> int:
        """Commit the next version and return its number. ``transform`` is reapplied after a commit conflict."""
        while True:
            next_version = self.newest() + 1
            manifest = transform(self.file_list(next_version - 1))
            if self._log.publish(
                next_version,
                {"version": next_version, "operation": operation},
                manifest,
            ):
                return next_version

    def append(self, operation: str, new_entries: DataFrame) -> int:
        """Like :meth:`commit`, for a change that only appends manifest entries."""
        new_layer = self._log.read().unionByName(new_entries, allowMissingColumns=True)
        while True:
            next_version = self.newest() + 1
            retained, to_compact = plan_layer_compaction(
                self._log.layers(next_version - 1)
            )
            entries = _merged(*map(self._log.read, to_compact), new_layer)
            metadata = {"version": next_version, "operation": operation}
            if self._log.publish(
                next_version,
                metadata,
                entries if retained else _select_file_entries(entries),
                retained,
            ):
                return next_version

    def replace(
        self,
        operation: str,
        tables: Iterable[str],
        units: DataFrame,
        *new_files: DataFrame,
    ) -> int:
        """Replace the files of ``units`` (a single-column DataFrame) in ``tables`` with ``new_files`` in one commit."""
        tombstones = units.toDF("unit").withColumn(
            "ended_part", F.explode(F.lit(list(tables)))
        )
        new_entries = reduce(DataFrame.unionByName, new_files)
        return self.append(
            operation, new_entries.unionByName(tombstones, allowMissingColumns=True)
        )

    def roll_back(self, version: VersionId) -> int:
        """Restore an earlier version as a new commit. Intermediate versions remain readable.

        If that version has :meth:`lost_files`, raise ``FileNotFoundError`` and leave the store unchanged.
        """
        target_version = self.number(version)
        if lost_file := self.lost_files(target_version).first():
            raise FileNotFoundError(
                f"version {target_version} cannot come back without {lost_file.location}"
            )
        return self.commit(
            f"roll back to {target_version}", lambda _: self.file_list(target_version)
        )

    def give_name(self, name: str, version: VersionId = None) -> None:
        """Tag a version with a permanent name. Raise ``FileExistsError`` if the name is already in use."""
        if not self._log.publish(name, {"version": self.number(version), "name": name}):
            raise FileExistsError(f"{self.root} has a version {name!r} already")

    def lost_files(self, version: VersionId = None) -> DataFrame:
        """Return the ``location`` and expected ``size`` of a version's files that are missing or differ in size.

        ``found`` is the actual size, or null for a missing file. Executors stat the files without reading them.
        """
        expected = self.file_list(version).select(self._location(), "size")
        actual = stat_files(
            expected.select(F.col("location").alias("path"))
        ).selectExpr("location", "size AS found")
        return expected.join(actual, "location").where(
            ~F.col("size").eqNullSafe(F.col("found"))
        )

    def unused_files(self, oldest_retained: VersionId = None) -> DataFrame:
        """Return ``location`` and ``size`` of data files not referenced by ``oldest_retained`` or any later version.

        This includes replaced files and files from aborted writes, but also files from writes still in progress.
        """
        min_version = self.number(oldest_retained)
        added_since = _select_file_entries(
            self._log.read(*range(min_version + 1, self.newest() + 1))
        )
        unreferenced = self._list(self._data).join(
            self.file_list(min_version).union(added_since), "name", "anti"
        )
        return unreferenced.select(self._location(), "size")

    def _location(self) -> Column:
        return F.concat(F.lit(f"{self._data}/"), "name").alias("location")

    def _list(self, folder: str) -> DataFrame:
        reader = (
            self.spark.read.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .option("recursiveFileLookup", True)
        )
        with limit_listing_parallelism(self.spark):
            listing = reader.load(files.escape_glob(folder))
        return listing.select(
            *_manifest_entry_columns(
                F.substring_index("path", "/_data/", -1), F.col("length")
            )
        )

    def _scan(
        self, names: Iterable[Row], file_format: str, schema: str, placed: bool
    ) -> DataFrame:
        paths = [files.escape_glob(f"{self._data}/{name}") for (name,) in names]
        reader = self.spark.read.format(file_format).schema(
            f"{schema}, write string, part string, unit string"
        )
        with limit_listing_parallelism(self.spark):
            df = (reader.option("basePath", self._data) if paths else reader).load(
                paths
            )
        df = (
            df.withColumn("file", F.col("_metadata.file_path"))
            if placed
            else df.drop("unit")
        )
        return df.drop("write", "part")


def belongs_to_table(part: str) -> Column:
    """Return a predicate matching the manifest entries of the table ``part``."""
    return _write_folder().endswith(f"/part={part}")


def manifest_file_name(file_path: Column | str) -> Column:
    """Convert a ``_metadata.file_path`` to the file's ``name`` in the manifest."""
    return F.url_decode(
        replace(F.substring_index(file_path, "/_data/", -1), "+", "%2B")
    ).alias("name")


def _write_folder() -> Column:
    return F.substring_index("name", "/", 2)


def _manifest_entry_columns(name: Column, size: Column) -> list[Column]:
    return [
        name.alias("name"),
        size.alias("size"),
        F.regexp_extract(name, "/unit=([^/]*)/", 1).alias("unit"),
    ]


def _get_root_paths(manifest: DataFrame) -> DataFrame:
    """Return the directory of each write whose files are all in the manifest, plus the names of the remaining files."""
    manifest = manifest.withColumn("folder", _write_folder())
    file_counts = manifest.groupBy("folder", "written_with").count()
    complete_dirs = file_counts.where(F.col("count") == F.col("written_with")).select(
        "folder"
    )
    return (
        manifest.join(complete_dirs, "folder", "anti")
        .select("name")
        .union(complete_dirs)
    )


def _select_file_entries(entries: DataFrame) -> DataFrame:
    return entries.where("name IS NOT NULL").select(*_FILE_COLUMNS)


def _merged(*layers: DataFrame) -> DataFrame:
    """Merge layers, ordered lowest first, into a single equivalent layer."""
    if len(layers) == 1:
        return layers[0]
    entries = reduce(
        DataFrame.union,
        (layer.withColumn("level", F.lit(level)) for level, layer in enumerate(layers)),
    )
    tombstones = (
        entries.where("name IS NULL")
        .groupBy("ended_part", "unit")
        .agg(F.max("level").alias("level"))
    )
    is_deleted = (
        (F.substring_index(_write_folder(), "/part=", -1) == F.col("ended_part"))
        & (F.col("unit") == F.col("ended_unit"))
        & (F.col("level") < F.col("ended_at"))
    )
    file_entries = entries.where("name IS NOT NULL").drop("ended_part")
    live_entries = file_entries.join(
        tombstones.toDF("ended_part", "ended_unit", "ended_at"), is_deleted, "anti"
    )
    return live_entries.unionByName(tombstones, allowMissingColumns=True).drop("level")
