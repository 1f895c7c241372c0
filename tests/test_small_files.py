"""Tests for small-file handling in stores and logs with one file per archive. All archives are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crawlgraph import files
from crawlgraph.plans.drafts import StagedEvents
from crawlgraph.plans.ingest import ingest_manifests, ingest_per_archive
from crawlgraph.plans.link_store import LinkStore, upsert_records
from crawlgraph.runtime import limit_listing_parallelism, settings
from crawlgraph.schema import ERROR_SCHEMA, prepend_schema_columns
from crawlgraph.sources import versions
from crawlgraph.sources.sinks import read_errors, read_markers, write_errors
from crawlgraph.sources.small_files import write_partitioned_parquet, read_parquet_files
from crawlgraph.sources.tables import TABLE_SCHEMAS
from crawlgraph.streaming.ingest import watch_folder
from crawlgraph.streaming.running import start_stream
from tests.helpers import (
    create_archive_catalog,
    assert_same_rows,
    link,
    markers,
    rows,
    warc_record,
    write_files,
)

SPECIAL_CHAR_NAMES = ["plain", "a+b %[1]}", "c=d:%20é", "007", "{#'\"*?^\\"]
# Produces one link, one visit and one rejected record.
ARCHIVE = warc_record() + warc_record(date="never")


@pytest.fixture
def archives(spark, tmp_path):
    return create_archive_catalog(
        spark, tmp_path / "in", {f"x/{name}": ARCHIVE for name in SPECIAL_CHAR_NAMES}
    )


def test_partitioned_write_is_idempotent_and_readable_by_both_readers(spark, tmp_path):
    expected = [
        (number, name)
        for number in range(5)
        for name in (*SPECIAL_CHAR_NAMES, "a/b", None)
    ]
    df = spark.createDataFrame(expected, "number long, archive string").coalesce(2)
    written_files_df = write_partitioned_parquet(df, str(tmp_path), ["archive"])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        first_attempt = rows(written_files_df)
    assert_same_rows(
        read_parquet_files(written_files_df, f"file:{tmp_path}", df.schema), expected
    )
    assert_same_rows(spark.read.schema(df.schema).parquet(str(tmp_path)), expected)
    part_files = list(tmp_path.rglob("part-*"))
    assert_same_rows(
        first_attempt,
        [(str(path.relative_to(tmp_path)), path.stat().st_size) for path in part_files],
    )
    assert pq.read_metadata(part_files[0]).row_group(0).column(0).compression == "GZIP"


@pytest.mark.parametrize("tasks_can_open", [True, False])
def test_small_store_files_are_excluded_from_planned_scan(
    spark, archives, tmp_path, monkeypatch, tasks_can_open
):
    monkeypatch.setattr(versions, "MANY_FILES", 3)
    monkeypatch.setattr(versions, "SMALL_FILE_BYTES", 6000)
    if not tasks_can_open:
        monkeypatch.setattr(files, "tasks_can_open", lambda spark, path: False)
    store = LinkStore(spark, f"{tmp_path}/store")
    store.add(markers(spark, [link("p", str(i**3)) for i in range(3000)]).coalesce(1))
    ingest_per_archive(archives, store.versions.root)
    planned_files = [file for file in store.markers().inputFiles() if "/_data/" in file]
    assert len(planned_files) == (1 if tasks_can_open else 1 + len(SPECIAL_CHAR_NAMES))

    store.delete(F.col("link") == "")
    counts_df = (
        store.markers(path="string", archive="string")
        .groupBy("path", "archive", "data_origin")
        .count()
    )
    assert_same_rows(
        counts_df,
        [
            (None, "", "crawl", 3000),
            *((f"x/{name}", name, "crawl", 1) for name in SPECIAL_CHAR_NAMES),
        ],
    )
    assert rows(store.changes(2).select("tag", "copies")) == [
        ("200", -len(SPECIAL_CHAR_NAMES))
    ]


def test_small_archive_backlog_runs_as_one_batch_with_few_partitions(spark, tmp_path):
    def record_batch_stats(batch_df, batch_id):
        batch_stats.append(
            (
                batch_df.count(),
                batch_df.rdd.getNumPartitions()
                <= spark.sparkContext.defaultParallelism,
            )
        )

    batch_stats = []
    write_files(tmp_path / "in", {f"a{i}": ARCHIVE for i in range(1100)})
    with limit_listing_parallelism(spark):
        start_stream(
            watch_folder(spark, f"{tmp_path}/in"),
            f"{tmp_path}/checkpoint",
            record_batch_stats,
        ).awaitTermination()
    assert batch_stats == [(1100, True)]


def test_batch_error_log_preserves_special_chars_and_is_overwritten_by_empty_batch(
    spark, tmp_path
):
    entries = [
        (name, None, "type", 'é\n"\\ ', "") for name in (*SPECIAL_CHAR_NAMES, "")
    ] * 2
    errors_df = spark.createDataFrame(
        entries, prepend_schema_columns(ERROR_SCHEMA, archive="string")
    )
    for batch_df, expected in ((errors_df, entries), (errors_df.limit(0), [])):
        write_errors(batch_df, f"{tmp_path}/log", f"{tmp_path}/out", 0)
        assert_same_rows(
            read_errors(spark, f"{tmp_path}/log", archive="string"), expected
        )


def test_manifest_archives_are_committed_without_directory_listing(
    spark, archives, tmp_path, monkeypatch
):
    monkeypatch.delattr(versions.Versions, "_list")
    lines = "\n".join((*SPECIAL_CHAR_NAMES, "gone")).encode()
    manifests_df = create_archive_catalog(spark, tmp_path / "lists", {"list": lines})
    ingest_manifests(manifests_df, "x/", f"{tmp_path}/out", f"{tmp_path}/log", archives)
    markers_df = read_markers(spark, f"{tmp_path}/out", archive="string").select(
        "archive"
    )
    assert_same_rows(markers_df, [(name,) for name in SPECIAL_CHAR_NAMES] * 2)
    errors_df = read_errors(spark, f"{tmp_path}/log", archive="string").select(
        "archive", "Message"
    )
    assert_same_rows(
        errors_df,
        [("gone", "x/gone"), *((name, "never") for name in SPECIAL_CHAR_NAMES)],
    )
    assert len(list((tmp_path / "out/_data").rglob("*.gz.parquet"))) == len(
        SPECIAL_CHAR_NAMES
    )


def test_upsert_logs_rejected_records_in_one_file_per_archive(spark, tmp_path):
    invalid_record = (
        "crawl",
        None,
        "response",
        "application/http",
        "never",
        "http://a.test",
        b"",
    )
    input_rows = [(i, f"x/a{i % 3}", i, *invalid_record) for i in range(90)]
    records_df = spark.createDataFrame(input_rows, TABLE_SCHEMAS["warc_records"])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        upsert_records(records_df, f"{tmp_path}/store", f"{tmp_path}/log", "monday")
    assert len(list((tmp_path / "log").rglob("part-*"))) == 3
    assert read_errors(spark, f"{tmp_path}/log").count() == 90


def test_ingest_counts_markers_without_directory_listing(
    spark, archives, tmp_path, monkeypatch
):
    monkeypatch.delattr(StagedEvents, "markers")
    ingest_per_archive(
        archives, f"{tmp_path}/store", metrics_path=f"{tmp_path}/metrics"
    )
    metrics_df = spark.read.parquet(f"{tmp_path}/metrics")
    assert_same_rows(
        metrics_df,
        [(f"x/{name}", 2, 1, 1, 1, 0, 0, False) for name in SPECIAL_CHAR_NAMES],
    )
