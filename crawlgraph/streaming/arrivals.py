"""Streaming source for archives announced in numbered arrival lists.

Once its archives are fully written, a producer publishes the next list (``1``, ``2``, ...) in a directory. A list is
a manifest, or a directory of manifests, with one absolute path or URI per line. The stream's only state is the
number of lists read, and it polls for new data by checking the next sequence numbers. A trigger therefore needs no
directory listing or per-archive state, and its cost does not grow with the number of archives already processed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from crawlgraph import files
from crawlgraph.sources.catalog import file_size, iter_catalog_entries
from crawlgraph.sources.manifests import iter_manifest_lines

LISTS_PER_BATCH = 100


def announce_archives(archives: DataFrame, folder: str) -> int:
    """Publish each archive's ``location`` in the next list and return its number. Safe for concurrent producers."""
    spark = archives.sparkSession
    write_list = archives.select("location").hint("rebalance").write.mode("append").text
    while True:
        next_number = 1 + files.count_consecutive(
            lambda number: files.exists(spark, f"{folder}/{number}")
        )
        if files.claim_folder(spark, f"{folder}/{next_number}", write_list):
            return next_number


def read_arrivals(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    lists_per_batch: int = LISTS_PER_BATCH,
) -> DataFrame:
    """Stream the ``location`` and ``size`` of each archive in the arrival lists. Missing archives have a null size.

    Lists are consumed in order, stopping at any gap, and archives are not deduplicated. A backlog is processed
    ``lists_per_batch`` lists at a time, so a failure loses the work of only one batch rather than the whole backlog.
    """
    if lists_per_batch < 1:
        raise ValueError("a batch must take at least one list")
    spark.dataSource.register(_ArrivalDataSource)
    offsets_dir = files.qualify_path(spark, _offsets_dir(checkpoint))
    reader = spark.readStream.format(_ArrivalDataSource.name()).options(
        marks=offsets_dir, lists_per_batch=lists_per_batch
    )
    return reader.load(files.qualify_path(spark, folder))


def process_available_arrivals(
    spark: SparkSession, folder: str, checkpoint: str, run_query: Callable[[], object]
) -> None:
    """Process all currently available lists by repeatedly calling ``run_query``.

    ``run_query`` must run a :func:`read_arrivals` stream until it terminates. Without a trigger interval, Spark stops
    a Python source after one batch, even if that batch only replays an uncommitted one.
    """

    def count_entries(directory: str, known: int = 0) -> int:
        return files.count_consecutive(
            lambda number: files.exists(spark, f"{directory}/{number}"), known
        )

    offsets_dir = _offsets_dir(checkpoint)
    end_offset = count_entries(folder, known=count_entries(offsets_dir))
    run_query()
    while (offset := count_entries(offsets_dir)) < end_offset and files.exists(
        spark, f"{folder}/{offset + 1}"
    ):
        run_query()


class ArrivalReader(DataSourceStreamReader):
    """Stream reader whose offset is a count of arrival lists. Each list in a batch gets its own partition.

    Spark does not pass the last offset to a restarted reader, so the reader writes a numbered marker file for each
    list it discovers and recovers the offset by binary search. Lists in committed batches are never accessed again.
    Lists marked just before a crash but not yet assigned to a batch are added to the next batch, beyond its limit.
    """

    def __init__(
        self, folder: str, marks: str, lists_per_batch: float = math.inf
    ) -> None:
        self._folder = folder
        self._marks = marks
        self._lists_per_batch = lists_per_batch
        self._seen = 0

    def initialOffset(self) -> dict:
        return {"lists": 0}

    def latestOffset(self) -> dict:
        self._seen = self._seen or files.count_consecutive(
            lambda number: _exists(f"{self._marks}/{number}")
        )
        max_offset = self._seen + self._lists_per_batch
        while self._seen < max_offset and _exists(f"{self._folder}/{self._seen + 1}"):
            self._seen += 1
            files.write_if_absent(f"{self._marks}/{self._seen}", b"")
        return {"lists": self._seen}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition(offset + 1) for offset in range(start["lists"], end["lists"])
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple[str, int | None]]:
        for manifest in iter_catalog_entries(f"{self._folder}/{partition.value}"):
            locations = (
                entry["line"]
                for entry in iter_manifest_lines(manifest["path"], manifest["location"])
            )
            yield from (
                (location, file_size(location)) for location in locations if location
            )


class _ArrivalDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "arrival_lists"

    def schema(self) -> str:
        return "location string, size long"

    def streamReader(self, schema: StructType) -> ArrivalReader:
        return ArrivalReader(
            self.options["path"],
            self.options["marks"],
            int(self.options["lists_per_batch"]),
        )


def _offsets_dir(checkpoint: str) -> str:
    return f"{checkpoint}/arrivals"


def _exists(uri: str) -> bool:
    fs, path = files.open_system(uri)
    return fs.get_file_info(path).type != arrow_fs.FileType.NotFound
