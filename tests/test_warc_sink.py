"""Round-trip tests for the ``warc`` format writer. All records are synthetic."""

import gzip
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlgraph.cli import main
from crawlgraph.plans import queries
from crawlgraph.sources.warc_format import register_warc_format, save_warc
from crawlgraph.sources.warc_sink import BatchWriter, record_bytes
from tests.helpers import assert_same_rows, rows, warc_record, write_files


@pytest.fixture
def read(spark):
    register_warc_format(spark)
    return (
        lambda path: spark.read.format("warc")
        .options(headers=True, fail_on_damage=True)
        .load(str(path))
    )


def make_numbered_records(spark, *range_args):
    return spark.range(*range_args).select(
        F.col("id").cast("string").cast("binary").alias("content")
    )


def collect_record_numbers(records_df):
    return [
        int(row.content) for row in records_df.orderBy("file", "record_no").collect()
    ]


def test_columns_override_header_map_and_header_injection_is_prevented():
    headers = [
        ("WARC-TYPE", "old"),
        ("content-length", "99"),
        ("warc-record-id", "<a>"),
        ("warc-date", "2024"),
    ]
    row = {
        "headers": headers,
        "warc_type": "new",
        "warc_date": None,
        "target_uri": "x\nWARC-Type: y",
        "content": None,
    }
    assert record_bytes(row).split(b"\r\n") == [
        b"WARC/1.0",
        b"WARC-Type: new",
        b"Content-Length: 0",
        b"WARC-Record-ID: <a>",
        b"WARC-Target-URI: xWARC-Type: y",
        b"",
        b"",
    ]
    with pytest.raises(ValueError):
        record_bytes({"headers": [("a:b", "c")], "content": b""})


def test_archives_roll_over_by_size_and_preserve_record_order(spark, read, tmp_path):
    sizes = [
        row.size
        for row in save_warc(
            make_numbered_records(spark, 0, 200, 1, 3), str(tmp_path), file_bytes=2000
        ).collect()
    ]
    assert len(sizes) > 6 and max(sizes) < 2200
    assert collect_record_numbers(read(tmp_path)) == list(range(200))


def test_failed_or_empty_writes_add_no_records_and_later_write_appends(
    spark, read, tmp_path
):
    save_warc(make_numbered_records(spark, 2), str(tmp_path))
    failing_df = make_numbered_records(spark, 0, 40, 1, 4).where(
        "assert_true(string(content) != '39', 'made-up fault') IS NULL"
    )
    with pytest.raises(Exception, match="made-up fault"):
        save_warc(failing_df, str(tmp_path))
    save_warc(make_numbered_records(spark, 0), str(tmp_path))
    save_warc(make_numbered_records(spark, 1, 3), str(tmp_path))
    assert sorted(collect_record_numbers(read(tmp_path))) == [0, 1, 1, 2]


def test_only_committed_task_attempt_is_published(read, tmp_path, monkeypatch):
    writer = BatchWriter(
        {"path": str(tmp_path), "file_bytes": "1"},
        StructType().add("content", "binary"),
    )
    with monkeypatch.context() as patch:
        patch.setattr(TaskContext, "get", lambda: SimpleNamespace(partitionId=int))
        writer.write([pa.record_batch({"content": [b"1", b"2", b"3"]})])
        writer.commit([writer.write([pa.record_batch({"content": [b"2", b"1"]})])])
        writer.write([pa.record_batch({"content": [b"4"]})])
    assert collect_record_numbers(read(tmp_path)) == [2, 1]


@pytest.mark.parametrize(
    "mode, column, path, reason",
    [
        ("overwrite", "content", None, "only appends"),
        ("append", "body", None, "column content"),
        ("append", "content", "relative", "absolute path"),
    ],
)
def test_rejects_invalid_save_mode_schema_or_path(
    spark, read, tmp_path, mode, column, path, reason
):
    with pytest.raises(Exception, match=f"the warc format.*{reason}"):
        make_numbered_records(spark, 1).toDF(column).write.format("warc").mode(
            mode
        ).save(path or str(tmp_path))


def test_replayed_micro_batch_is_written_exactly_once(spark, read, tmp_path):
    def run_stream():
        stream_df = spark.readStream.schema("content binary").parquet(
            f"{tmp_path}/feed"
        )
        writer = stream_df.writeStream.format("warc").option(
            "checkpointLocation", f"{tmp_path}/checkpoint"
        )
        writer.trigger(availableNow=True).start(f"{tmp_path}/out").awaitTermination()

    make_numbered_records(spark, 3).write.parquet(f"{tmp_path}/feed")
    run_stream()
    for commit_file in (tmp_path / "checkpoint/commits").iterdir():
        commit_file.unlink()
    make_numbered_records(spark, 3, 5).write.mode("append").parquet(f"{tmp_path}/feed")
    run_stream()
    assert sorted(collect_record_numbers(read(tmp_path / "out"))) == list(range(5))
    assert [
        batch_dir.name[-1] for batch_dir in sorted((tmp_path / "out").iterdir())
    ] == ["0", "1"]


def test_collect_command_preserves_all_headers_and_nested_warc_payload(read, tmp_path):
    expected_record = warc_record("http://b.test/é", warc_record()).replace(
        b"\r\n", b"\r\nWARC-Record-ID: <a>\r\n", 1
    )
    write_files(tmp_path, {"in/a": warc_record() + expected_record})
    main(
        [
            "collect",
            f"{tmp_path}/in",
            f"{tmp_path}/out",
            "--where",
            "target_uri LIKE 'http://b.%'",
        ]
    )
    assert [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "out").rglob("*.warc.gz")
    ] == [expected_record]


def test_archive_collection_matches_source_response_and_revisit_records(
    spark, data_dir
):
    collection_df = queries.archive_collection(spark, data_dir)
    records = rows(queries.warc_scan(spark, data_dir).select(*collection_df.columns))
    assert_same_rows(
        collection_df,
        [record for record in records if record[0] in ("response", "revisit")],
    )
