"""The ``warc`` data source for readers, writers and SQL, with filter pushdown to the record parser.

Spark 4.1 caches one reader per ``load`` of a Python data source, along with the most recently pushed filters, and
reuses it for every query on that DataFrame. Applying only those filters would drop rows in a union or a later
query. Instead, each pushed filter set is persisted to a shared directory, tasks keep the rows that match any set, and
Spark reapplies each query's own filters.
"""

from __future__ import annotations

import hashlib
import json
import operator
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from crawlgraph import files
from crawlgraph.runtime import new_scratch_path
from crawlgraph.sources.catalog import iter_catalog_entries, list_files
from crawlgraph.sources.reading import (
    HEADER_COLUMNS,
    SCAN_SCHEMA,
    ScanOptions,
    batch_rows,
    range_rows,
)
from crawlgraph.sources.splitting import FULL_FILE_RANGE
from crawlgraph.sources.warc import TASK_BYTES, plan_scan
from crawlgraph.sources.warc_sink import BatchWriter, StreamWriter

# Columns that are available before the payload is read.
_FILTER_COLUMNS = ("file", "data_origin", "record_no", *HEADER_COLUMNS)
_COMPARISONS = {
    "EqualTo": operator.eq,
    "GreaterThan": operator.gt,
    "GreaterThanOrEqual": operator.ge,
    "LessThan": operator.lt,
    "LessThanOrEqual": operator.le,
    "In": lambda value, choices: value in choices,
    "StringStartsWith": str.startswith,
    "StringEndsWith": str.endswith,
    "StringContains": operator.contains,
}
_NULL_TESTS = {
    "IsNull": operator.is_,
    "IsNotNull": operator.is_not,
    "EqualNullSafe": operator.eq,
}


def register_warc_format(spark: SparkSession) -> None:
    """Register the data source for ``format("warc")`` and ``USING warc``, and enable filter pushdown in the session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.dataSource.register(WarcFormat)


def load_warc(archives: DataFrame, **options: str | bool) -> DataFrame:
    """Load the records in a catalog of archives. See :class:`WarcFormat` for the ``options``.

    Filters on the result's position and header columns are pushed down to the tasks, which skip non-matching
    records and prune archives without opening them. Very large archives are split into byte ranges.
    """
    spark = archives.sparkSession
    plan = plan_scan(archives)
    register_warc_format(spark)
    plan_dir = new_scratch_path(spark, "warc-scan")
    plan.all_ranges.repartition(plan.tasks).write.parquet(f"{plan_dir}/ranges")
    records = spark.read.format("warc").options(plan=plan_dir, **options).load()
    # This always-true predicate ensures that even an unfiltered query persists a filter set.
    return records.where(F.col("record_no") >= 0)


def save_warc(records: DataFrame, path: str, **options: str | int) -> DataFrame:
    """Append records as WARC archives under ``path`` and return a catalog of all archives there."""
    spark = records.sparkSession
    register_warc_format(spark)
    files.make_folder(spark, path)
    records.write.format("warc").mode("append").options(**options).save(
        files.qualify_path(spark, path)
    )
    return list_files(spark, [path])


class WarcFormat(ds.DataSource):
    """One row per complete record of the archives under an absolute path, or in the ``plan`` of :func:`load_warc`.

    Options: ``origin`` fills ``data_origin``; ``record_types`` is a comma-separated list of the types to keep;
    ``headers=true`` adds the map of all headers; ``content=false`` leaves out the payloads, as does a schema without
    that column; and ``fail_on_damage=true`` fails the job at a damaged archive instead of warning.

    Rows of this kind can be appended to a path, by a batch or a stream; only ``content`` is required. Each task writes
    its rows in order, gzipped per record, and starts a new archive once one has ``file_bytes``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        optional = (
            name
            for name in ("headers", "content")
            if _get_bool_option(self.options, name, name == "content")
        )
        fields = [SCAN_SCHEMA.field(name) for name in (*_FILTER_COLUMNS, *optional)]
        return from_arrow_schema(pa.schema(fields)).add("content_length", "long")

    def reader(self, schema: StructType) -> ds.DataSourceReader:
        return (_PlanReader if "plan" in self.options else _DirectoryReader)(
            dict(self.options), to_arrow_schema(schema)
        )

    def writer(self, schema: StructType, overwrite: bool) -> BatchWriter:
        _reject_overwrite(overwrite)
        return BatchWriter(self.options, schema)

    def streamWriter(self, schema: StructType, overwrite: bool) -> StreamWriter:
        _reject_overwrite(overwrite)
        return StreamWriter(self.options, schema)


class _DirectoryReader(ds.DataSourceReader):
    """Lists the archives under a path and packs them into partitions without splitting them."""

    def __init__(self, options: dict[str, str], schema: pa.Schema) -> None:
        self.options, self.schema = options, schema

    def partitions(self) -> list[ds.InputPartition]:
        file_groups, group_bytes = [[]], 0
        for entry in iter_catalog_entries(self.options["path"]):
            if group_bytes >= TASK_BYTES:
                file_groups, group_bytes = [*file_groups, []], 0
            file_groups[-1].append(
                entry
                | FULL_FILE_RANGE
                | {"data_origin": self.options.get("origin", "")}
            )
            group_bytes += entry["size"] or 0
        return list(map(ds.InputPartition, file_groups))

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        return self.batches(partition.value, notes=[[]])

    def batches(
        self, ranges: Iterable[dict], notes: list[list]
    ) -> Iterator[pa.RecordBatch]:
        if "record_types" in self.options:
            notes = [
                [
                    *filters,
                    ("warc_type", "In", self.options["record_types"].split(","), True),
                ]
                for filters in notes
            ]
        options = ScanOptions(
            keep=partial(_matches_pushed_filters, notes),
            headers_only="content" not in self.schema.names,
            all_headers="headers" in self.schema.names,
            on_damage=(
                "fail"
                if _get_bool_option(self.options, "fail_on_damage", False)
                else "warn"
            ),
        )
        matching_ranges = (
            split
            for split in ranges
            if _matches_pushed_filters(
                notes, {"file": split["path"], "data_origin": split["data_origin"]}
            )
        )
        records = (
            row
            for split in matching_ranges
            for row in range_rows(split, options)
            if "content" in row
        )
        records_with_length = (
            row | {"content_length": len(row["content"]) + row["omitted_bytes"]}
            for row in records
        )
        return batch_rows(records_with_length, self.schema)


class _PlanReader(_DirectoryReader):
    """Creates one partition per file of the ranges table, so planning cost is independent of the archive count."""

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        serialized = json.dumps(
            list(filter(None, map(_translate_filter, filters)))
        ).encode()
        files.write_if_absent(
            f"{self.options['plan']}/filters/{hashlib.sha256(serialized).hexdigest()}",
            serialized,
        )
        return filters

    def partitions(self) -> list[ds.InputPartition]:
        return [
            ds.InputPartition(entry["location"])
            for entry in iter_catalog_entries(f"{self.options['plan']}/ranges")
        ]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        filter_files = iter_catalog_entries(f"{self.options['plan']}/filters")
        filter_sets = [
            json.loads(files.read_file_bytes(entry["location"]))
            for entry in filter_files
        ]
        return self.batches(
            pq.read_table(
                pa.BufferReader(files.read_file_bytes(partition.value))
            ).to_pylist(),
            filter_sets,
        )


def _reject_overwrite(overwrite: bool) -> None:
    if overwrite:
        raise ValueError("the warc format only appends; it never removes an archive")


def _get_bool_option(options: Mapping[str, str], name: str, default: bool) -> bool:
    return options.get(name, str(default)).lower() == "true"


def _translate_filter(spark_filter: ds.Filter, expected: bool = True) -> tuple | None:
    """Translate a filter to (column, operator, operand, expected result), or None if it cannot be pushed down."""
    if isinstance(spark_filter, ds.Not):
        return _translate_filter(spark_filter.child, not expected)
    op = type(spark_filter).__name__
    column = spark_filter.attribute[0]
    is_supported = column in _FILTER_COLUMNS and (
        op in _COMPARISONS or op in _NULL_TESTS
    )
    return (
        (column, op, getattr(spark_filter, "value", None), expected)
        if is_supported
        else None
    )


def _matches_pushed_filters(notes: list[list], known: dict) -> bool:
    """Return whether the column values ``known`` so far satisfy all predicates of any filter set in ``notes``."""

    def evaluate_predicate(
        column: str, op: str, operand: object, expected: bool
    ) -> bool:
        if column not in known:
            return True
        if op in _NULL_TESTS:
            return _NULL_TESTS[op](known[column], operand) == expected
        return (
            None not in (known[column], operand)
            and _COMPARISONS[op](known[column], operand) == expected
        )

    return any(
        all(evaluate_predicate(*predicate) for predicate in filters)
        for filters in notes
    )
