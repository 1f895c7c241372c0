"""Test archive round trips and check the capture index against an in-memory sort. All pages are synthetic."""

import gzip
import hashlib
import random
from collections import defaultdict
from importlib.resources import files

import pytest
from pyspark.sql import functions as F

from crawlgraph.llm import queries
from crawlgraph.llm.archives import write_archives
from crawlgraph.llm.capture_index import build_capture_index, capture_histories
from crawlgraph.llm.captures import index_lines, url_key
from crawlgraph.llm.loser_tree import merge_runs
from crawlgraph.sources.compression import CorruptDataError
from crawlgraph.sources.positions import read_record_at
from tests.helpers import create_archive_catalog, assert_same_rows, rows, warc_record
from tests.llm.samples import run_duckdb_query, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 64])
def test_loser_tree_merges_any_number_of_runs(count):
    rng = random.Random(count)
    runs = [sorted(rng.choices(range(30), k=rng.randrange(12))) for _ in range(count)]
    assert list(merge_runs([iter(run) for run in runs])) == sorted(sum(runs, []))


@pytest.mark.parametrize(
    "url, key",
    [
        ("HTTPS://me@WWW.Example.org:443/A?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://a.test:8080", "test,a:8080)/"),
        ("http://a.test/é b\n", "test,a)/%c3%a9%20b%0a"),
        ("dns:a.test", ")dns:a.test"),
        ("", ")/"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


def test_payloads_round_trip_through_index(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 100_000
    pages = [
        (1, "http://a/", large_html),
        (7, "http://b/", large_html),
        (7, "http://b/", large_html),
        (None, None, large_html),
    ]
    pages += [
        (2, "u\r\nWARC-Type: x", small_html),
        (3, "", small_html),
        (4, "http://c/", None),
        (5, "http://c/", ""),
        (6, "d", warc_like_html),
    ]
    archives_df = write_archives(
        with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA)),
        f"{tmp_path}/with space",
    )
    index_df = build_capture_index(archives_df, f"{tmp_path}/index")

    expected = []
    for page_id, _, html in pages:
        payload, is_revisit = (html or "").encode(), html == large_html and page_id != 7
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                7 if is_revisit else None,
                payload,
            )
        )
    entries = index_df.collect()
    responses_by_id = {
        entry.record_id: entry for entry in entries if entry.record_type == "response"
    }

    def read_capture(entry):
        response = responses_by_id[entry.refers_to or entry.record_id]
        payload = read_record_at(*response.place).split(b"\r\n\r\n", 2)[2]
        return (
            entry.page_id,
            entry.payload_bytes,
            entry.payload_digest,
            entry.refers_to_page,
            payload,
        )

    assert_same_rows(map(read_capture, entries), expected)


def test_histories_are_sorted_across_runs_and_shards(spark, tmp_path):
    rng = random.Random(0)
    captures = [
        (
            n,
            f"http://h{rng.randrange(300) * (n % 2)}.test/",
            rng.randrange(-500, 500) * 10**11 + n % 2,
        )
        for n in range(6000)
    ]
    pages_df = spark.createDataFrame(captures, "page_id long, url string, micros long")
    pages_df = pages_df.withColumns(
        {"html": F.lit("page"), "time": F.timestamp_micros("micros")}
    )
    archives_df = write_archives(
        pages_df, f"{tmp_path}/archives", time_column="time", archive_bytes=100_000
    )
    assert archives_df.count() > pages_df.rdd.getNumPartitions()
    index_df = build_capture_index(
        archives_df.union(archives_df),
        f"{tmp_path}/index",
        run_lines=400,
        shard_lines=700,
    )
    histories_df = capture_histories(index_df).orderBy("shard", "position")
    actual = rows(
        histories_df.select(
            "url_key", F.unix_micros("captured_at"), "capture_no", "n_captures", "shard"
        )
    )

    times_by_key = defaultdict(list)
    for _, url, micros in captures:
        times_by_key[url_key(url)].append(micros)
    expected = [
        (key, captured_at, n, len(times_by_key[key]))
        for key in sorted(times_by_key)
        for n, captured_at in enumerate(sorted(times_by_key[key]), 1)
    ]
    assert [row[:4] for row in actual] == expected
    assert len({row[4] for row in actual if row[0] == "test,h0)/"}) > 2


def test_indexes_third_party_uncompressed_and_whole_file_gzip_archives(spark, tmp_path):
    records = [
        warc_record(date="2024-01-01T02:00:00+03:00"),
        warc_record(kind="request"),
        warc_record(date="soon"),
    ]
    contents = {
        "plain": b"".join(records),
        "whole": gzip.compress(warc_record() * 2),
        "empty": b"",
    }
    index_df = build_capture_index(
        create_archive_catalog(spark, tmp_path / "in", contents), f"{tmp_path}/index"
    )
    entries = (
        index_df.orderBy("shard", "position")
        .withColumn("second", F.unix_seconds("captured_at"))
        .collect()
    )
    assert [entry.second for entry in entries] == [
        None,
        1704063600,
        1704067200,
        1704067200,
    ]
    assert [read_record_at(*entry.place) + b"\r\n\r\n" for entry in entries] == [
        records[2],
        records[0],
        *[warc_record()] * 2,
    ]


def test_indexing_truncated_archive_raises(tmp_path):
    (tmp_path / "cut").write_bytes((gzip.compress(warc_record()) * 2)[:-9])
    with pytest.raises(CorruptDataError):
        list(index_lines(str(tmp_path / "cut")))


def test_empty_table_produces_no_histories(spark, tmp_path):
    archives_df = write_archives(
        spark.createDataFrame([], PAGE_SCHEMA), f"{tmp_path}/archives"
    )
    assert (
        capture_histories(
            build_capture_index(archives_df, f"{tmp_path}/index")
        ).collect()
        == []
    )


def test_archived_pages_matches_reference_sql(spark, data_dir):
    sql = (files("crawlgraph.llm") / "sql" / "page_records.sql").read_text("utf-8")
    assert_same_rows(
        [row[:5] for row in rows(queries.archived_pages(spark, data_dir))],
        run_duckdb_query(sql, data_dir, "pages"),
    )


def test_archived_pages_reports_large_duplicates_as_revisits(spark, tmp_path):
    payloads = ["é" * 500, "x" * 999, "é" * 500, "x" * 999, None, "é" * 500, ""]
    pages_df = spark.createDataFrame(
        [(n, f"http://a.test/{n % 2}", html) for n, html in enumerate(payloads)],
        PAGE_SCHEMA,
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    expected = [
        (
            n,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *(("revisit", 5) if n in (0, 2) else ("response", None)),
        )
        for n, payload in enumerate((html or "").encode() for html in payloads)
    ]
    assert_same_rows(
        [row[:5] for row in rows(queries.archived_pages(spark, str(tmp_path)))],
        expected,
    )
