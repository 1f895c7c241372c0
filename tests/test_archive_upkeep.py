"""Test archive indexing, repacking and revisit resolution against plain-Python reference models."""

import gzip
import hashlib
from collections import defaultdict

import pytest

from crawlgraph.cli import main
from crawlgraph.plans import queries
from crawlgraph.plans.revisits import resolve_revisits
from crawlgraph.sources.sinks import read_errors
from crawlgraph.sources.tables import TABLE_SCHEMAS
from tests.helpers import (
    assert_same_rows,
    http_response,
    link,
    markers,
    rows,
    read_table_rows,
    visit,
    warc_record,
    write_files,
)
from tests.models import records


def read_original_records(data_dir):
    return {
        (row["path"], record_no): (row, record)
        for row in read_table_rows(data_dir, "warc_files")
        for record_no, record in enumerate(records.parse_archive(row["content"])[0])
    }


def test_repack_rerun_does_not_duplicate_records(spark, tmp_path):
    write_files(tmp_path, {"damaged": warc_record() * 3 + warc_record(length="x")})
    for target_bytes in ("1", "10000"):
        main(
            [
                "repack",
                f"{tmp_path}/damaged",
                f"{tmp_path}/out",
                "--target-bytes",
                target_bytes,
            ]
        )
    assert [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "out/archives").iterdir()
    ] == [warc_record() * 3]
    assert spark.read.parquet(f"{tmp_path}/out/damage").count() == 1


@pytest.mark.parametrize(
    "given", ["out/archives", "out/archives/a", "out", "out/x/../arch*", "out/damage"]
)
def test_repack_rejects_input_overlapping_output(spark, tmp_path, given):
    write_files(
        tmp_path, {"out/archives/a": warc_record(), "out/damage": warc_record()}
    )
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(ValueError, match="lies where the output goes"):
        main(["repack", f"{tmp_path}/{given}", f"file://{tmp_path}/out/"])
    assert set(tmp_path.rglob("*")) == paths_before


def test_revisit_copies_links_from_latest_capture_as_of_its_date(spark, tmp_path):
    def make_revisit(record_id, date, status="200 OK", record_no=None):
        metadata = record_id, "file", record_no or record_id, "new", None
        return (
            *metadata,
            "revisit",
            "application/http",
            date,
            "http://p",
            http_response(b"<a href=x>x</a>", status),
        )

    url, day_seconds = "http://p", 86400
    stored_markers = [
        visit(url, 10),
        *[link(url, "a", 10, secure=secure) for secure in (True, False)],
        visit(url, 20, "404"),
    ]
    stored_markers += [visit(url, day_seconds + 30), link(url, "b", day_seconds + 30)]
    revisits = [
        make_revisit(1, "1970-01-01T00:00:09Z"),
        make_revisit(2, "1970-01-02T00:00:29Z"),
        make_revisit(3, "1970-01-02T00:00:30Z"),
    ]
    revisits += [
        make_revisit(4, "1970-01-02T00:00:30Z", "304 X"),
        make_revisit(5, "never"),
        make_revisit(6, "1970-01-09T00:00:00Z", record_no=1),
    ]
    records_df = spark.createDataFrame(revisits, TABLE_SCHEMAS["warc_records"])
    result = resolve_revisits(
        records_df,
        markers(spark, stored_markers),
        f"{tmp_path}/markers",
        f"{tmp_path}/errors",
    )
    visits = [
        (1, None, 9),
        (2, 10, day_seconds + 29),
        (3, day_seconds + 30, day_seconds + 30),
        (4, None, day_seconds + 30),
    ]
    expected = [(*row, "", False) for row in visits] + [
        (*visits[1], "a", True),
        (*visits[2], "b", False),
    ]
    assert_same_rows(
        result.markers.select("record_id", "original_date", "date", "link", "secure"),
        expected,
    )
    assert result.unresolved == read_errors(spark, f"{tmp_path}/errors").count() == 1


def test_revisit_resolution_on_sample_data(spark, data_dir):
    capture_dates, links, expected = defaultdict(list), defaultdict(dict), []
    for date, _, secure, source, *link_fields, _ in (
        row.values() for row in read_table_rows(data_dir, "stored_markers")
    ):
        if link_fields[0]:
            links[source, date][tuple(link_fields)] = secure or links[source, date].get(
                tuple(link_fields), False
            )
        elif link_fields[2] == "200":
            capture_dates[source].append(date)
    sorted_records = sorted(
        read_table_rows(data_dir, "warc_records"), key=lambda row: -row["record_id"]
    )
    for row in {
        (row["file"], row["record_no"]): row for row in sorted_records
    }.values():
        as_response = row | {
            "warc_type": "response" if row["warc_type"] == "revisit" else None
        }
        for page_marker in records.extract_record_markers(
            as_response, row["data_origin"]
        )[0][-1:]:
            date, host, secure, source = page_marker[:4]
            original_date = max(
                (
                    ts
                    for ts in capture_dates[source]
                    if ts <= date and source and page_marker[6] == "200"
                ),
                default=None,
            )
            copied_markers = [
                (date, host, secure or was_secure, source, *link_fields, page_marker[8])
                for link_fields, was_secure in links[source, original_date].items()
            ]
            expected += [
                (row["record_id"], original_date, *marker)
                for marker in (page_marker, *copied_markers)
            ]
    assert any(row[1] for row in expected)
    assert_same_rows(queries.revisit_resolution(spark, data_dir), expected)
