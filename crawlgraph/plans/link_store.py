"""The link store: a versioned table of markers and the errors from their source archives.

Every change is a single atomic commit through :mod:`~crawlgraph.sources.versions`, so readers never see a partial
write, even if the writer fails. Concurrent changes are serializable.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlgraph import files
from crawlgraph.analytics.views import is_capture
from crawlgraph.operators.events import (
    select_errors,
    select_markers,
    extract_record_events,
)
from crawlgraph.operators.responses import filter_http_responses
from crawlgraph.operators.skew import (
    HOT_KEY_ROWS,
    key_hash,
    lookup,
    split_off,
    top_n_per_group,
)
from crawlgraph.runtime import (
    materialize,
    materialize_with_count,
    settings,
    small_partitions_for,
    use_small_tasks,
    staged,
)
from crawlgraph.schema import MARKER_COLUMNS, MARKER_SCHEMA, prepend_schema_columns
from crawlgraph.sources.sinks import (
    MARKERS,
    archive_name,
    marker_writer,
    format_partition_dir,
    read_errors,
    read_markers,
    restore_empty_partition_values,
    write_errors,
)
from crawlgraph.sources.versions import (
    VersionId,
    Versions,
    belongs_to_table,
    manifest_file_name,
)

# Columns that identify a single fetch of a page.
FETCH_KEYS = ("data_origin", "source", "date")
# With this partitioning, replacing an archive or withdrawing a crawl only drops whole files from the manifest.
STORE_PARTITION_COLUMNS = ("archive", "unit", "data_origin")

# Sort order of stored rows. It compresses well and lets readers skip row groups by host.
_CLUSTERING_COLUMNS = ("data_origin", "source_host", "source", "date", "link")
# Ordered from least to most variable within a fetch. A variable-length string shifts every later field in the
# serialized row, so this order gives adjacent rows long identical byte runs and improves shuffle compression.
_SHUFFLE_COLUMN_ORDER = (
    "data_origin",
    "source_host",
    "source",
    "date",
    "secure",
    "tag",
    "fragment",
    "link",
    "extras",
)
# Maximum number of copies of one row that a single task writes.
COPIES_PER_TASK = 100_000
# Approximate on-disk size of one marker.
STORED_MARKER_BYTES = 10
# Rough lower bound on a record's memory footprint, measured in markers.
_MARKERS_PER_RECORD = 20
# Keeping one writer open per crawl means a task does not have to buffer and sort its rows by crawl.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 16}

_STORED_SCHEMA = prepend_schema_columns(MARKER_SCHEMA, path="string", archive="string")

RowFilter = Callable[[DataFrame], DataFrame]


class LinkStore:
    """A link store in the directory ``root``, created on its first commit.

    Use :func:`~crawlgraph.plans.ingest.ingest_per_archive` to add archives, and ``versions`` to list, name and roll
    back versions. A directory containing an unversioned table is rejected, because versioned reads would hide its rows.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        if unexpected := [
            name
            for name in files.list_child_names(spark, root)
            if not name.startswith(("_", "."))
        ]:
            raise ValueError(
                f"{root} is not a link store, as it holds {unexpected[0]}; make one from it with `compact`"
            )
        self.spark = spark
        self.versions = Versions(spark, root)

    def markers(self, version: VersionId = None, **leading_columns: str) -> DataFrame:
        """Read the markers of a version. For markers from archives, ``path`` and ``archive`` can also be requested."""
        return read_markers(
            self.spark,
            self.versions.root,
            self.versions.number(version),
            **leading_columns,
        )

    def errors(self, version: VersionId = None) -> DataFrame:
        """Read the error entries of a version, including the ``archive`` column."""
        return read_errors(
            self.spark,
            self.versions.root,
            self.versions.number(version),
            archive="string",
        )

    def changes(
        self,
        since: VersionId,
        until: VersionId = None,
        key_fn: RowFilter = lambda df: df,
    ) -> DataFrame:
        """Return each marker whose count differs between two versions, with the signed delta in ``copies``.

        Only files present in exactly one of the versions are read, so the cost scales with the size of the change.
        ``key_fn`` can map each marker to other rows, which are then counted instead.
        """
        old_files, new_files = (
            self.versions.file_list(version).where(belongs_to_table(MARKERS))
            for version in (since, until)
        )

        def read_with_sign(manifest: DataFrame, sign: int) -> DataFrame:
            markers = restore_empty_partition_values(
                self.versions.read_files(
                    manifest, "parquet", prepend_schema_columns(MARKER_SCHEMA)
                )
            )
            return key_fn(markers.select(*MARKER_COLUMNS)).withColumn(
                "copies", F.lit(sign)
            )

        return sum_signed_copies(
            read_with_sign(new_files.join(old_files, "name", "anti"), 1).union(
                read_with_sign(old_files.join(new_files, "name", "anti"), -1)
            )
        )

    def sized_for_changes(
        self, since: VersionId, until: VersionId = None
    ) -> AbstractContextManager[None]:
        """Return a context manager that keeps tasks small while computing :meth:`changes`, however large the diff."""
        old_files, new_files = (
            self.versions.file_list(version).where(belongs_to_table(MARKERS))
            for version in (since, until)
        )
        return _task_sizing_for_files(
            old_files.union(new_files)
            .groupBy("name", "size")
            .count()
            .where("count = 1")
        )

    def add(self, markers: DataFrame) -> int:
        """Append markers that are not associated with an archive, and return the new version."""
        return self.versions.append("add", self._write(markers))

    def delete(self, condition: Column) -> int:
        """Delete the markers for which ``condition`` is true, and return the new version."""
        return self.prepare_delete(condition).commit()

    def prepare_delete(self, condition: Column) -> CopyOnWriteDelete:
        """Stage a :meth:`delete`. It is not visible to readers until committed."""
        should_delete = condition.eqNullSafe(True)
        return CopyOnWriteDelete(
            self.versions,
            lambda df: df.where(should_delete),
            lambda df: df.where(~should_delete),
        )

    def merge(self, markers: DataFrame) -> int:
        """Upsert ``markers`` by fetch: replace the stored rows of existing fetches and insert new fetches.

        Only files that contain a replaced fetch are rewritten. Merging the same rows again leaves the data unchanged.
        """
        fetches = materialize(markers.select(*FETCH_KEYS).distinct(), "fetches")
        crawls, min_date, max_date = fetches.agg(
            F.collect_set("data_origin"), F.min("date"), F.max("date")
        ).first()
        pruning_filter = F.col("data_origin").isin(crawls) & F.col("date").between(
            F.lit(min_date), F.lit(max_date)
        )

        def find_matched_fetches(df: DataFrame) -> DataFrame:
            return lookup(
                df.where(pruning_filter).select(*FETCH_KEYS, "file").distinct(),
                fetches,
                FETCH_KEYS,
                "semi",
            )

        pending_delete = CopyOnWriteDelete(
            self.versions,
            find_matched_fetches,
            lambda df: lookup(df, fetches, FETCH_KEYS, "anti"),
        )
        added_files = self._write(markers)
        return self.versions.commit(
            "merge",
            lambda manifest: pending_delete.revise(manifest).unionByName(added_files),
        )

    def _write(self, markers: DataFrame) -> DataFrame:
        no_archive_dir = "/".join(
            format_partition_dir(column, "") for column in STORE_PARTITION_COLUMNS[:-1]
        )
        writer = marker_writer(markers.select(*MARKER_COLUMNS)).partitionBy(
            "data_origin"
        )
        with use_small_tasks(self.spark), settings(
            self.spark, _CONCURRENT_WRITERS_CONF
        ):
            return self.versions.write(
                MARKERS, lambda folder: writer.save(f"{folder}/{no_archive_dir}")
            )


class CopyOnWriteDelete:
    """Deletes rows from a store by rewriting the files that contain them.

    ``select_deleted`` returns the rows to delete (only ``file`` is required), and ``select_retained`` returns the rest.
    The rewrite runs eagerly against the latest version. Concurrent commits are reconciled at commit time.
    """

    def __init__(
        self, versions: Versions, select_deleted: RowFilter, select_retained: RowFilter
    ) -> None:
        self._versions = versions
        self._doomed = select_deleted
        self._spared = select_retained
        self._start_over()
        self.revise(versions.file_list(None))

    def commit(self) -> int:
        return self._versions.commit("delete", self.revise)

    def revise(self, manifest: DataFrame) -> DataFrame:
        """Return the manifest with the delete applied, reading only files that have not been scanned yet."""
        manifest = materialize(manifest, "files")
        if not self._outdated.join(manifest, "name", "anti").isEmpty():
            # A concurrent writer replaced a file that was already rewritten here. Restart to avoid restoring stale rows.
            self._start_over()
        unscanned_files = manifest.where(belongs_to_table(MARKERS)).join(
            self._examined, "name", "anti"
        )
        matched_files = (
            self._doomed(_read_stored_rows(self._versions, unscanned_files))
            .select("file")
            .distinct()
        )
        with _task_sizing_for_files(unscanned_files):
            outdated_files, outdated_count = materialize_with_count(
                matched_files.select(manifest_file_name("file")), "outdated"
            )
        if outdated_count:
            files_to_rewrite = manifest.join(outdated_files, "name", "semi")
            retained_rows = self._spared(
                _read_stored_rows(self._versions, files_to_rewrite)
            ).drop("file")
            with _task_sizing_for_files(files_to_rewrite):
                new_files = self._versions.write(
                    MARKERS,
                    marker_writer(retained_rows)
                    .partitionBy(*STORE_PARTITION_COLUMNS)
                    .save,
                )
            self._outdated, self._added = self._outdated.union(
                outdated_files
            ), self._added.unionByName(new_files)
        self._examined = manifest
        return manifest.join(self._outdated, "name", "anti").unionByName(self._added)

    def _start_over(self) -> None:
        self._examined = self._added = self._versions.file_list(0)
        self._outdated = self._added.select("name")


def compact_markers(
    markers: DataFrame, output: str, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Write ``markers`` to a new store, dropping duplicates caused by repeated loads, and return the written markers.

    A fetch loaded k times has k copies of its successful visit, so a link stored n times for that
    fetch appeared on the page n / k times. Visits are deduplicated to a single copy.
    """
    store = LinkStore(markers.sparkSession, output)
    if store.versions.newest():
        raise FileExistsError(f"{output} already exists")
    row_count = markers.count()
    with use_small_tasks(store.spark, row_count):
        regular, skewed = split_off(
            markers,
            FETCH_KEYS,
            _find_skewed_fetches(markers, min(HOT_KEY_ROWS, copies_per_task)),
        )
        compacted_regular = _compact_by_sorting(
            regular, small_partitions_for(store.spark, row_count)
        )
        return store.markers(
            store.add(
                compacted_regular.union(
                    _compact_by_aggregation(skewed, copies_per_task)
                )
            )
        )


def _find_skewed_fetches(markers: DataFrame, max_rows: int) -> DataFrame:
    """Return the key hashes of fetches that one sort task cannot handle: those with too many rows or multiple hosts."""
    host_counts = markers.groupBy(key_hash(FETCH_KEYS), "source_host").count()
    fetch_stats = host_counts.groupBy("_hash").agg(
        F.sum("count").alias("rows"), F.count("*").alias("hosts")
    )
    return materialize(
        fetch_stats.where((F.col("rows") > max_rows) | (F.col("hosts") > 1)).select(
            "_hash"
        ),
        "fetches",
    )


def _compact_by_sorting(markers: DataFrame, partitions: int) -> DataFrame:
    """Compact small, single-host fetches by reusing the sort needed for the write, which makes duplicates adjacent."""
    partition_keys = _CLUSTERING_COLUMNS[:-1]
    fetch_window = Window.partitionBy(*partition_keys)
    ordered_window = fetch_window.orderBy(
        "link", *(name for name in MARKER_COLUMNS if name not in _CLUSTERING_COLUMNS)
    )
    preceding_duplicates = F.row_number().over(ordered_window) - F.rank().over(
        ordered_window
    )
    copy_index = F.col("copy")
    # Rows with a null key belong to no fetch, so repeated loads cannot be detected for them.
    has_key = (
        F.col("data_origin").isNotNull()
        & F.col("source").isNotNull()
        & F.col("date").isNotNull()
    )
    load_count = F.max(
        F.when(is_capture() & has_key, copy_index + 1).otherwise(1)
    ).over(fetch_window)
    return (
        markers.select(*_SHUFFLE_COLUMN_ORDER)
        .repartitionByRange(partitions, *partition_keys)
        .withColumn("copy", preceding_duplicates)
        .withColumn("loads", load_count)
        .where(
            F.when(F.col("link") == "", copy_index == 0).otherwise(
                copy_index % F.col("loads") == 0
            )
        )
        .select(*MARKER_COLUMNS)
        .sortWithinPartitions(*_CLUSTERING_COLUMNS)
    )


def _compact_by_aggregation(markers: DataFrame, copies_per_task: int) -> DataFrame:
    """Compact fetches of any size or host count by aggregating duplicate rows into counts before shuffling."""
    row_counts = markers.groupBy(*MARKER_COLUMNS).agg(F.count("*").alias("copies"))
    copies = F.col("copies")
    reloaded_fetches = (
        row_counts.where(is_capture() & (copies > 1))
        .groupBy(*FETCH_KEYS)
        .agg(F.max("copies").alias("loads"))
    )
    copies_to_keep = F.when(F.col("link") == "", 1).otherwise(
        F.ceil(copies / F.coalesce("loads", F.lit(1)))
    )
    load_counts = materialize(reloaded_fetches, "loads")

    def adjust_for_reloads(df: DataFrame) -> DataFrame:
        return lookup(df, load_counts, FETCH_KEYS, "left").select(
            *MARKER_COLUMNS, copies_to_keep.alias("copies")
        )

    first_chunks = (
        adjust_for_reloads(row_counts)
        .withColumn("skipped", F.lit(0))
        .repartitionByRange(*_CLUSTERING_COLUMNS)
    )
    overflow_chunks = (
        adjust_for_reloads(row_counts.where(copies > copies_per_task))
        .where(copies > copies_per_task)
        .withColumn(
            "skipped",
            F.explode(
                F.sequence(F.lit(copies_per_task), copies - 1, F.lit(copies_per_task))
            ),
        )
        .repartition(markers.sparkSession.sparkContext.defaultParallelism)
    )
    chunk_size = F.least(copies - F.col("skipped"), F.lit(copies_per_task)).cast("int")
    exploded = first_chunks.union(overflow_chunks).withColumn(
        "copy", F.explode(F.array_repeat(F.lit(True), chunk_size))
    )
    return exploded.select(*MARKER_COLUMNS).sortWithinPartitions(*_CLUSTERING_COLUMNS)


def upsert_records(
    records: DataFrame, store: str, errors_path: str, delivery: str
) -> None:
    """Upsert the markers extracted from archive records into the store, and log rejects under the name ``delivery``.

    Records are deduplicated on (``file``, ``record_no``), keeping the lowest ``record_id``.
    """
    target = LinkStore(records.sparkSession, store)
    keys = ["file", "record_no"]
    deduplicated = top_n_per_group(records, keys, ["record_id"], 1)
    parsed = extract_record_events(filter_http_responses(deduplicated), keys)
    with use_small_tasks(target.spark, _MARKERS_PER_RECORD * records.count()), staged(
        parsed
    ) as events:
        # Rebalance by archive to avoid small files: its records span all tasks, and each would write its own log file.
        errors = select_errors(events, *keys, archive_name("file")).hint(
            "rebalance", "archive"
        )
        write_errors(errors, errors_path, store, delivery)
        target.merge(select_markers(events))


def sum_signed_copies(deltas: DataFrame) -> DataFrame:
    """Sum ``copies`` grouped by all other columns, and drop rows that net to zero."""
    return (
        deltas.groupBy(*deltas.drop("copies").columns)
        .agg(F.sum("copies").alias("copies"))
        .where("copies != 0")
    )


def _task_sizing_for_files(manifest: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that configures small tasks for the estimated marker count of the manifest's files."""
    return use_small_tasks(
        manifest.sparkSession,
        (manifest.agg(F.sum("size")).first()[0] or 0) // STORED_MARKER_BYTES,
    )


def _read_stored_rows(versions: Versions, manifest: DataFrame) -> DataFrame:
    """Read the manifest's files with all stored columns, plus the ``file`` that each row came from."""
    df = versions.read_files(manifest, "parquet", _STORED_SCHEMA, placed=True)
    return restore_empty_partition_values(
        df.select("file", "path", "archive", "unit", *MARKER_COLUMNS)
    )
