"""Tests for the ``warc`` data source, using synthetic archives."""

import gzip

import pytest
from pyspark.errors import PythonException
from crawlgraph.sources.warc import read_warc
from crawlgraph.sources.warc_format import load_warc, register_warc_format
from tests.helpers import (
    create_archive_catalog,
    assert_same_rows,
    rows,
    warc_record,
    write_files,
)

LARGE_PAYLOAD = bytes(1 << 20)
UNTYPED_RECORD = b"WARC/1.0\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
MIXED_ARCHIVE = (
    warc_record(payload=b"info", kind="warcinfo")
    + warc_record("http://b.test/é", LARGE_PAYLOAD) * 2
    + UNTYPED_RECORD
)
ARCHIVES = {
    "plain": MIXED_ARCHIVE,
    "zipped": gzip.compress(MIXED_ARCHIVE),
    "cut": MIXED_ARCHIVE[:-100],
    "empty": b"",
}


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    return create_archive_catalog(spark, tmp_path_factory.mktemp("archives"), ARCHIVES)


def count_scan_output_rows(df):
    """Execute ``df`` and return its scan's output row count, before Spark applies any post-scan filters."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_pruned_payloads_are_not_sent_to_jvm(catalog):
    assert count_scan_output_rows(load_warc(catalog).where("length(content) = 4")) == 10
    assert (
        count_scan_output_rows(load_warc(catalog).where("warc_type = 'warcinfo'")) == 3
    )
    sizes_df = load_warc(catalog, content=False)
    assert (
        "content" not in sizes_df.columns
        and sizes_df.where(sizes_df.content_length == len(LARGE_PAYLOAD)).count() == 5
    )


@pytest.mark.parametrize(
    "condition",
    [
        "warc_type != 'response'",
        "NOT warc_type <=> 'response'",
        "warc_type IS NULL",
        "warc_type IN ('warcinfo', 'request') AND file NOT IN ('cut', 'x')",
        "target_uri LIKE 'http://b%' AND target_uri LIKE '%é' AND warc_date LIKE '%-01-%'",
        "record_no BETWEEN 1 AND 2 AND warc_date > '2023' AND file < 'z'",
    ],
)
def test_filter_pushdown_matches_spark_filtering(catalog, condition):
    expected = rows(read_warc(catalog).where(condition))
    filtered_df = load_warc(catalog).where(condition).drop("content_length")
    assert count_scan_output_rows(filtered_df) == len(expected) > 0
    assert_same_rows(filtered_df, expected)


def test_loaded_dataframe_is_reusable_with_different_filters(catalog):
    records_df = load_warc(catalog)
    warcinfo_df, responses_df = (
        records_df.where(records_df.warc_type == warc_type)
        for warc_type in ("warcinfo", "response")
    )
    single_byte_df = records_df.where("length(content) = 1")
    counts = [
        df.count()
        for df in (
            warcinfo_df,
            warcinfo_df.union(responses_df),
            records_df,
            warcinfo_df,
            single_byte_df,
        )
    ]
    assert counts == [3, 8, 10, 3, 2]


def test_archives_pruned_by_filter_are_not_opened(catalog):
    assert load_warc(catalog, fail_on_damage=True).where("file != 'cut'").count() == 8
    with pytest.raises(PythonException, match="cut after 2 records"):
        load_warc(catalog, fail_on_damage=True).where("warc_type = 'warcinfo'").count()


def test_reads_directory_via_dataframe_reader_and_sql(spark, tmp_path):
    write_files(tmp_path, {"deep/a b.warc": MIXED_ARCHIVE, ".hidden": MIXED_ARCHIVE})
    register_warc_format(spark)
    reader = spark.read.format("warc").options(
        origin="spring", headers=True, record_types="warcinfo,request"
    )
    (record,) = reader.load(str(tmp_path)).collect()
    assert (record.file, record.data_origin, record.content) == (
        f"{tmp_path}/deep/a b.warc",
        "spring",
        b"info",
    )
    assert record.headers["warc-type"] == "warcinfo"
    spark.sql(
        f"CREATE TEMP VIEW sizes (record_no long, content_length long) USING warc OPTIONS (path '{tmp_path}')"
    )
    assert_same_rows(
        spark.table("sizes").where("record_no > 1"), [(2, len(LARGE_PAYLOAD)), (3, 1)]
    )


def test_read_warc_filters_record_types_and_omits_payloads(catalog):
    responses_df = read_warc(catalog, record_types=["response"], content=False)
    assert "content" not in responses_df.columns
    expected = [("plain", 1), ("plain", 2), ("zipped", 1), ("zipped", 2), ("cut", 1)]
    assert_same_rows(responses_df.select("file", "record_no"), expected)
