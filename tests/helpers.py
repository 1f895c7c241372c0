"""Test data builders and assertion helpers. All URLs, pages and archives are synthetic."""

import math
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from crawlgraph.schema import MARKER_SCHEMA
from crawlgraph.sources.catalog import restore_files
from tests.models import urls


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def host_edges(data_dir, before=math.inf):
    anchors = (
        row
        for row in read_table_rows(data_dir, "stored_markers")
        if row["tag"] == "a" and row["date"] < before
    )
    host_pairs = {(urls.host(row["source"]), urls.host(row["link"])) for row in anchors}
    return {
        (source, target)
        for source, target in host_pairs
        if source and target and source != target
    }


def plain(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    return bytes(value) if isinstance(value, bytearray) else value


def rows(result):
    return [
        plain(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats to nine decimal places."""

    def to_multiset(result):
        return Counter(
            tuple(f"{v:.9f}" if isinstance(v, float) else v for v in row)
            for row in rows(result)
        )

    actual, expected = to_multiset(actual), to_multiset(expected)
    extra, missing = (
        sorted(difference, key=repr)
        for difference in (actual - expected, expected - actual)
    )
    assert not (
        extra or missing
    ), f"{len(extra)} unexpected: {extra[:4]}\n{len(missing)} missing: {missing[:4]}"


def assert_close(actual, expected, tolerance):
    assert actual.keys() == expected.keys()
    for key, value in expected.items():
        assert math.isclose(actual[key], value, rel_tol=tolerance), (
            key,
            actual[key],
            value,
        )


def visit(
    source,
    date=0,
    status="200",
    target="",
    origin="crawl",
    secure=False,
    host="test.site",
):
    return (date, host, secure, source, "", "", status, target, origin)


def link(
    source,
    target,
    date=0,
    tag="a",
    extras="",
    origin="crawl",
    secure=False,
    host="test.site",
):
    return (date, host, secure, source, target, "", tag, extras, origin)


def markers(spark, marker_rows):
    return spark.createDataFrame(marker_rows, MARKER_SCHEMA)


def http_response(body=b"", status="200 OK", headers=("Content-Type: text/html",)):
    return "\r\n".join((f"HTTP/1.1 {status}", *headers, "", "")).encode() + body


def warc_record(
    url="http://a.test/",
    payload=None,
    date="2024-01-01T00:00:00Z",
    kind="response",
    length=None,
):
    payload = http_response(b'<a href="/x">x</a>') if payload is None else payload
    headers = (
        "WARC/1.0",
        f"WARC-Type: {kind}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {url}",
        f"Content-Length: {len(payload) if length is None else length}",
    )
    return "\r\n".join((*headers, "", "")).encode() + payload + b"\r\n\r\n"


def write_files(output_dir, contents):
    for name, content in contents.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(content)


def create_archive_catalog(spark, output_dir, contents):
    """Write archives to a new directory and return their catalog, using the keys of ``contents`` as paths."""
    archives_df = spark.createDataFrame(
        [(*item, "crawl") for item in contents.items()],
        "path string, content binary, data_origin string",
    )
    return restore_files(archives_df, str(output_dir))


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
