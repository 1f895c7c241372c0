"""Write pages to WARC archives (ISO 28500), deduplicating payloads with revisit records."""

from __future__ import annotations

import base64
import gzip
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgraph import files
from crawlgraph.llm.texts import chunk_slices, sanitize_text
from crawlgraph.operators.skew import lookup
from crawlgraph.runtime import materialize, save_table
from crawlgraph.sources.catalog import CATALOG_SCHEMA

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    time_column: str | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one gzipped record per page to archives of about ``archive_bytes`` and return their catalog.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response record and the others as revisit records. Ids are integers, stored in the
    ``Page-ID`` header. Null ids sort lowest, and rows tied for the largest id are all written as responses.
    A null URL or HTML value is treated as empty, and a missing timestamp defaults to the Unix epoch.
    Pages are never truncated, other columns are ignored, and empty input produces no archives.

    The catalog is also saved as the ``_catalog`` table in ``folder``. Only the files it lists are
    valid output, because task retries may leave orphaned files behind.
    """
    folder = files.qualify_path(pages.sparkSession, folder)
    epoch_micros = (
        F.coalesce(F.unix_micros(time_column), F.lit(0)) if time_column else F.lit(0)
    )
    utc_time = F.timestamp_add(
        "MICROSECOND",
        epoch_micros.cast("long"),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    capture = F.struct(
        F.col(id_column).cast("long").alias("id"),
        F.date_format(utc_time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("date"),
        sanitize_text(url_column).alias("url"),
    )
    captures = pages.select(
        capture.alias("capture"),
        sanitize_text(html_column).cast("binary").alias("payload"),
    )
    captures = captures.withColumn("digest", F.sha1("payload"))
    records = lookup(
        captures,
        _mark_revisits(captures, min_revisit_bytes),
        ["capture", "digest"],
        "left",
    )
    return save_table(
        records.mapInArrow(partial(_write, folder, archive_bytes), CATALOG_SCHEMA),
        f"{folder}/_catalog",
    )


def _mark_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate capture to its ``original``. Payloads are dropped first to avoid shuffling them by digest."""
    candidates = materialize(
        captures.where(F.length("payload") >= min_bytes).select("capture", "digest"),
        "digests",
    )
    originals = candidates.groupBy("digest").agg(F.max("capture").alias("original"))
    duplicates = lookup(candidates, originals, "digest", "left").where(
        ~F.col("capture.id").eqNullSafe(F.col("original.id"))
    )
    return materialize(duplicates.distinct(), "revisits")


def _write(
    folder: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for chunk in chunk_slices(batch["payload"])
        for row in batch[chunk].to_pylist()
    )
    gzip_members = (
        gzip.compress(_serialize_record(**row), compresslevel=6, mtime=0)
        for row in rows
    )
    fs, directory = files.open_system(folder)
    for first_member in gzip_members:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        fs.create_dir(directory)
        with fs.open_output_stream(
            f"{directory}/{filename}", compression=None, buffer_size=1 << 20
        ) as archive:
            bytes_written = 0
            for member in chain([first_member], gzip_members):
                bytes_written += archive.write(member)
                if bytes_written >= archive_bytes:
                    break
        yield pa.record_batch(
            {
                "path": [filename],
                "location": [f"{folder}/{filename}"],
                "size": [bytes_written],
            }
        )


def _serialize_record(
    capture: dict, digest: str, payload: bytes, original: dict | None
) -> bytes:
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_header if original else http_header + payload
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _escape_url(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": capture["id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["id"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"


def _record_id(capture: dict, digest: str) -> str:
    """Build a deterministic record id, so that a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '{id} {date} {url} '.format(**capture) + digest).urn}>"


def _escape_url(url: str) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", url)
