"""Tests for reading archives and manifests. The corrupt files are synthetic."""

import bz2
import gzip
import io
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from crawlgraph.sources.catalog import _descend_single_subdirs, list_files, stat_files
from crawlgraph.sources.compression import (
    BadGzipHeaderError,
    CorruptDataError,
    unpacked,
)
from crawlgraph.sources.framing import read_frames
from crawlgraph.sources.manifests import read_manifests
from crawlgraph.sources.reading import ScanOptions, range_rows
from crawlgraph.sources.splitting import FULL_FILE_RANGE, split_archives
from crawlgraph.sources.warc import build_damage_report, read_warc, scan_archives
from tests.helpers import (
    create_archive_catalog,
    assert_same_rows,
    http_response,
    warc_record,
    write_files,
)

PAYLOADS = [b"first", b"", warc_record(), b"last\r\n\r\n"]
RECORDS = [warc_record(payload=payload) for payload in PAYLOADS]
UNCOMPRESSED_ARCHIVE = b"".join(RECORDS)
GZIP_MEMBERS = [gzip.compress(record) for record in RECORDS]


def read_payloads_and_damage(content):
    payloads = []
    try:
        for frame in read_frames(unpacked(io.BufferedReader(io.BytesIO(content)))):
            payloads.append(b"".join(frame.chunks))
    except CorruptDataError as error:
        return payloads, type(error)
    return payloads, None


@pytest.mark.parametrize(
    ("content", "sound_records", "damage"),
    [
        pytest.param(UNCOMPRESSED_ARCHIVE, 4, None, id="plain"),
        pytest.param(UNCOMPRESSED_ARCHIVE[:-4], 4, None, id="no final separator"),
        pytest.param(gzip.compress(UNCOMPRESSED_ARCHIVE), 4, None, id="gzip"),
        pytest.param(b"".join(GZIP_MEMBERS), 4, None, id="gzip per record"),
        pytest.param(bz2.compress(UNCOMPRESSED_ARCHIVE), 4, None, id="bzip2"),
        pytest.param(
            b"".join(map(bz2.compress, RECORDS)), 4, None, id="bzip2 per record"
        ),
        pytest.param(b"", 0, None, id="empty"),
        pytest.param(UNCOMPRESSED_ARCHIVE[:-5], 3, CorruptDataError, id="cut payload"),
        pytest.param(
            UNCOMPRESSED_ARCHIVE + b"WARC/1.0\r\nContent-Length: 0",
            4,
            CorruptDataError,
            id="cut headers",
        ),
        pytest.param(
            RECORDS[0] + warc_record(length="+5") + UNCOMPRESSED_ARCHIVE,
            1,
            CorruptDataError,
            id="signed length",
        ),
        pytest.param(
            RECORDS[0] + warc_record(length="9" * 18),
            1,
            CorruptDataError,
            id="enormous length",
        ),
        pytest.param(b"".join(GZIP_MEMBERS)[:-40], 3, CorruptDataError, id="cut gzip"),
        pytest.param(
            GZIP_MEMBERS[0] + GZIP_MEMBERS[1][:10] + b"\xff" * 50,
            1,
            CorruptDataError,
            id="corrupt member",
        ),
        pytest.param(
            gzip.compress(UNCOMPRESSED_ARCHIVE)[:-8] + b"checksum",
            4,
            CorruptDataError,
            id="bad checksum",
        ),
        pytest.param(
            bz2.compress(UNCOMPRESSED_ARCHIVE)[:-40],
            0,
            CorruptDataError,
            id="cut bzip2",
        ),
        pytest.param(
            b"\x1f\x8b\x00" + GZIP_MEMBERS[0][3:],
            0,
            BadGzipHeaderError,
            id="bad gzip method",
        ),
        pytest.param(
            b"\x1f\x8b\x08\x08\0\0\0\0\0\0name",
            0,
            BadGzipHeaderError,
            id="cut gzip header",
        ),
    ],
)
def test_reads_records_preceding_corruption(content, sound_records, damage):
    assert read_payloads_and_damage(content) == (PAYLOADS[:sound_records], damage)


@pytest.mark.parametrize("pack", [bytes, gzip.compress, bz2.compress])
def test_large_payloads_round_trip(pack):
    payloads = [random.Random(0).randbytes(1_500_000), bytes(3_000_000)]
    assert read_payloads_and_damage(
        pack(b"".join(warc_record(payload=payload) for payload in payloads))
    ) == (payloads, None)


def test_html_only_scan_omits_only_non_html_bodies(spark, tmp_path):
    image, page = (
        http_response(b"body", headers=[header])
        for header in ("Content-Type: image/png", "content-type:TEXT/HTML")
    )
    content = warc_record(payload=image) + warc_record(payload=page)
    scan_df = scan_archives(
        create_archive_catalog(spark, tmp_path, {"a": content}),
        ScanOptions(html_only=True),
    )
    expected = [
        (image.removesuffix(b"body"), 4, None),
        (page, 0, None),
        (None, None, None),
    ]
    assert_same_rows(scan_df.select("content", "omitted_bytes", "damage"), expected)


def test_headers_are_case_insensitive_and_keep_last_duplicate(spark, tmp_path):
    content = b"WARC/1.1\r\nwarc-type: a\r\nWARC-TYPE:\xc2\xa0 b\xff\t\r\nno colon\r\ncontent-length: 01\r\n\r\nx"
    record = read_warc(
        create_archive_catalog(spark, tmp_path, {"a": content}), all_headers=True
    ).first()
    assert (record.warc_type, record.warc_date, record.content) == ("b", None, b"x")
    assert record.headers == {"warc-type": "b", "content-length": "01"}


def test_corruption_is_reported_or_fails_job(spark, tmp_path):
    catalog_df = create_archive_catalog(
        spark,
        tmp_path,
        {
            "sound": UNCOMPRESSED_ARCHIVE,
            "cut": UNCOMPRESSED_ARCHIVE[:-9],
            "../../bad": b"\x1f\x8b",
        },
    )
    report_df = build_damage_report(scan_archives(catalog_df, ScanOptions())).select(
        "file", "records", "ErrorType"
    )
    assert_same_rows(
        report_df,
        [("cut", 3, "Record malformed"), ("../../bad", 0, "WARC Reader failed")],
    )
    assert read_warc(catalog_df).count() == 7
    with pytest.raises(PythonException, match="cut after 3 records"):
        read_warc(catalog_df.where("size > 2"), fail_on_damage=True).count()


def gzip_each(records):
    return b"".join(gzip.compress(record, 0) for record in records)


@pytest.mark.parametrize(
    ("pack", "odd_record"),
    [
        pytest.param(b"".join, None, id="plain"),
        pytest.param(gzip_each, None, id="gzip per record"),
        pytest.param(
            lambda records: gzip.compress(b"".join(records), 1),
            None,
            id="gzip as a whole",
        ),
        pytest.param(
            lambda records: bz2.compress(b"".join(records), 1), None, id="bzip2"
        ),
        pytest.param(b"".join, "nested", id="an archive as payload"),
        pytest.param(gzip_each, "damaged", id="damage in the middle"),
    ],
)
def test_oversized_archive_is_split_across_tasks(
    spark, tmp_path, monkeypatch, pack, odd_record
):
    monkeypatch.setattr("crawlgraph.sources.warc.MIN_RANGE_BYTES", 1)
    payloads = [random.Random(seed).randbytes(10_000) for seed in range(1000)]
    if odd_record == "nested":
        payloads[400] = warc_record(payload=payloads[400]) * 300
    raw_records = [warc_record(payload=payload) for payload in payloads]
    if odd_record == "damaged":
        raw_records[700], payloads = warc_record(length="x"), payloads[:700]

    scan_df = scan_archives(
        create_archive_catalog(
            spark, tmp_path, {"big": pack(raw_records), "small": UNCOMPRESSED_ARCHIVE}
        ),
        ScanOptions(),
    )
    scanned_rows = scan_df.withColumn("task", F.spark_partition_id()).collect()
    *records, trailer_row = sorted(
        (row for row in scanned_rows if row.file == "big"),
        key=lambda row: row.record_no,
    )
    assert [(row.record_no, row.content) for row in records] == list(
        enumerate(payloads)
    )
    assert (trailer_row.record_no, bool(trailer_row.damage)) == (
        len(payloads),
        odd_record == "damaged",
    )
    assert len(scanned_rows) == len(payloads) + len(PAYLOADS) + 2
    assert max(Counter(row.task for row in records).values()) < len(records) / 2


def test_bzip2_archives_split_at_block_boundaries_only_if_rows_are_unchanged(
    spark, tmp_path
):
    rng = random.Random(0)
    payloads = [
        rng.randbytes(rng.choice([10, 3000, 9000])).hex().encode() for _ in range(150)
    ]
    raw_records = [
        warc_record(payload=payload)
        for payload in [
            *payloads[:70],
            b"".join(payloads[:40]),
            bytes(9 << 20),
            *payloads[70:],
        ]
    ]
    single_stream = bz2.compress(b"".join(raw_records), 1)
    per_record_streams = list(map(bz2.compress, raw_records))
    splittable = {
        "one stream": single_stream,
        "a stream for each record": b"".join(per_record_streams),
        "several streams": single_stream
        + bz2.compress(b"")
        + bz2.compress(b"".join(raw_records), 2),
    }
    unsplittable = {
        "cut short": single_stream[:-30_000],
        "corrupt block": single_stream[:300_000] + b"damage" + single_stream[300_006:],
        "wrong stream checksum": single_stream[:-3]
        + bytes([single_stream[-3] ^ 1])
        + single_stream[-2:]
        + single_stream,
        "other bytes behind": single_stream + b"\0" + single_stream,
        "an archive as payload": bz2.compress(
            warc_record(payload=b"".join(raw_records)), 1
        ),
        "no empty lines": b"".join(
            bz2.compress(warc_record(payload=rng.randbytes(60_000))[:-4])
            for _ in range(5)
        ),
    }
    catalog_df = create_archive_catalog(spark, tmp_path, splittable | unsplittable)
    splits = [
        row.asDict()
        for row in split_archives(catalog_df, 50_000, 8).orderBy("start").collect()
    ]
    for name in splittable | unsplittable:
        file_splits, options = [
            split for split in splits if split["path"] == name
        ], ScanOptions(places=True)
        assert (
            len(file_splits) > 5 if name in splittable else len(file_splits) == 1
        ), name
        split_rows = [
            row for split in file_splits for row in range_rows(split, options)
        ]
        assert split_rows == list(
            range_rows(file_splits[0] | FULL_FILE_RANGE, options)
        ), name


def test_listing_keeps_empty_and_missing_files(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "in/a b%20[1].warc": b"x",
            "in/deep/empty": b"",
            "in/.hidden": b"x",
            "other.gz": b"xy",
        },
    )
    inputs = [
        f"{tmp_path}/{name}" for name in ("in/", "in/a b%20[1].warc", "*.gz", "gone")
    ]
    expected = {"in/a b%20[1].warc": 1, "in/deep/empty": 0, "other.gz": 2, "gone": None}
    sizes = [(f"{tmp_path}/{name}", size) for name, size in expected.items()]
    assert_same_rows(list_files(spark, inputs).select("path", "size"), sizes)
    assert_same_rows(
        stat_files(spark.createDataFrame(sizes, "path string, x long")).select(
            "path", "size"
        ),
        sizes,
    )


def test_listing_descends_to_first_level_with_multiple_subdirs(tmp_path):
    write_files(
        tmp_path,
        {
            "crawl/readme": b"x",
            "crawl/segments/1/a": b"",
            "crawl/segments/2/deep/b": b"",
        },
    )
    entries = _descend_single_subdirs(
        {"path": "", "location": str(tmp_path), "size": None}
    )
    expected = {
        "/crawl/readme": 1,
        "/crawl/segments/1": None,
        "/crawl/segments/2": None,
    }
    assert {entry["path"]: entry["size"] for entry in entries} == expected


def test_invalid_paths_are_treated_as_missing_files(spark):
    paths_df = spark.createDataFrame([("a\0b",), ("x" * 5000,)], "path string")
    assert_same_rows(stat_files(paths_df).select("size"), [(None,), (None,)])


def test_manifest_lines(spark, tmp_path):
    manifests = {
        "plain": b"a \r\n\nb\rc\r\r\nlast",
        "listgz": gzip.compress(b"x\n"),
        "bad.gz": b"x\n",
        "empty.gz": b"",
    }
    lines_df = read_manifests(
        create_archive_catalog(spark, tmp_path, manifests), "p/"
    ).drop("line")
    expected = [
        ("plain", line_no, f"p/{line}")
        for line_no, line in enumerate(["a ", "", "b\rc\r", "last"])
    ]
    assert_same_rows(lines_df, [*expected, ("listgz", 0, "p/x")])
