"""Executor-side reader that streams archive ranges into size-bounded Arrow batches."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import Literal, NamedTuple

import pyarrow as pa

from crawlgraph import files
from crawlgraph.functions.charsets import SNIFF_BYTES
from crawlgraph.functions.codings import (
    UNPACKED,
    Chunks,
    parse_codings,
    read_at_least,
    read_head,
    unpack_body,
    get_unpack_outcome,
)
from crawlgraph.schema import (
    ERROR_COLUMNS,
    MALFORMED_RECORD,
    MALFORMED_RECORD_MESSAGE,
    MISSING_FILE,
    UNREADABLE_ARCHIVE,
)
from crawlgraph.sources.bzip2_blocks import read_range_chunks
from crawlgraph.sources.compression import (
    BadGzipHeaderError,
    CorruptDataError,
    chunks_to_stream,
)
from crawlgraph.sources.framing import Frame, may_be_html, read_frames
from crawlgraph.sources.pieces import is_splittable, split_page
from crawlgraph.sources.positions import CountingStream, read_frames_with_offsets

log = logging.getLogger(__name__)

# Maps each record column to its source WARC header.
HEADER_COLUMNS = {
    "warc_type": "warc-type",
    "warc_content_type": "content-type",
    "warc_date": "warc-date",
    "target_uri": "warc-target-uri",
}

SCAN_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "data_origin": pa.string(),
        "record_no": pa.int64(),
        **dict.fromkeys(HEADER_COLUMNS, pa.string()),
        "headers": pa.map_(pa.string(), pa.string()),
        "content": pa.binary(),
        "omitted_bytes": pa.int64(),
        "place": pa.struct(
            {
                "head": pa.binary(),
                **dict.fromkeys(
                    ("seek_offset", "skip_bytes", "record_bytes"), pa.int64()
                ),
            }
        ),
        "damage": pa.struct(dict.fromkeys(ERROR_COLUMNS, pa.string())),
    }
)
_PAGE_CHUNK_FIELDS = {
    "packing": pa.string(),
    "page_start": pa.binary(),
    "is_sequel": pa.bool_(),
}

_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 2000
# Payloads with more chunks than this are read twice, rather than buffered, to check that they are complete.
_MAX_BUFFERED_CHUNKS = 16


class RecordPosition(NamedTuple):
    """A record's raw header bytes and its file position, as expected by :func:`~.positions.read_record_at`."""

    head: bytes
    seek_offset: int
    skip_bytes: int
    record_bytes: int


@dataclass(frozen=True)
class ScanOptions:
    """Options that control what a scan reads and how it handles corrupt archives.

    ``keep`` is a filter predicate over a record's position and header columns. ``html_only`` skips the bodies of
    non-HTML responses, and ``headers_only`` skips all payloads; skipped bytes are counted in ``omitted_bytes``.
    ``all_headers`` populates the ``headers`` map. ``places`` populates the ``place`` struct with the record's raw
    bytes preceding ``content`` and its position in the file.

    Pages larger than ``piece_bytes``, if set, are split into multiple rows, each holding the HTTP headers and one chunk
    (see :mod:`pieces`). Each row carries ``page_start`` for charset detection, and all but the first are flagged
    ``is_sequel``. Such a scan can also ``unpack`` chunked and compressed bodies, reporting the outcome in ``packing``.

    Read errors are always recorded in the archive's trailer row. ``on_damage="warn"`` also
    writes a warning to the executor log, and ``"fail"`` fails the job.
    """

    keep: Callable[[dict], bool] | None = None
    html_only: bool = False
    headers_only: bool = False
    all_headers: bool = False
    places: bool = False
    piece_bytes: int | None = None
    unpack: bool = False
    on_damage: Literal["note", "warn", "fail"] = "note"

    @property
    def schema(self) -> pa.Schema:
        return (
            pa.schema([*SCAN_SCHEMA, *_PAGE_CHUNK_FIELDS.items()])
            if self.piece_bytes
            else SCAN_SCHEMA
        )


def range_rows(archive: dict, options: ScanOptions) -> Iterator[dict]:
    """Yield the records in one archive range, followed by a trailer row after the last range or a read error."""
    position = {
        "file": archive["path"],
        "data_origin": archive["data_origin"],
        "record_no": archive["first_record"],
    }
    # A lazy second reader over the range, opened and advanced only when a large payload needs validating.
    lookahead = enumerate(_read_range_frames(archive), archive["first_record"])

    def reread_payload() -> Chunks:
        return next(
            frame.chunks
            for record_no, (frame, _, _) in lookahead
            if record_no == position["record_no"]
        )

    error_entry = None
    try:
        for frame, offset, skip in _read_range_frames(archive):
            row = position | {
                column: frame.headers.get(header)
                for column, header in HEADER_COLUMNS.items()
            }
            if options.keep is None or options.keep(row):
                row["headers"] = frame.headers if options.all_headers else None
                row["place"] = (
                    RecordPosition(frame.head, offset, skip, frame.size)
                    if options.places
                    else None
                )
                for payload in _read_payload_rows(frame, options, reread_payload):
                    yield row | payload
            frame.skip()
            position["record_no"] += 1
    except FileNotFoundError as error:
        error_entry = _make_error_entry(MISSING_FILE, archive["path"], error)
    except BadGzipHeaderError as error:
        error_entry = _make_error_entry(UNREADABLE_ARCHIVE, archive["path"], error)
    except CorruptDataError as error:
        error_entry = _make_error_entry(
            MALFORMED_RECORD, MALFORMED_RECORD_MESSAGE, error
        )
    if error_entry is None and archive["end"] is not None:
        return
    if error_entry and options.on_damage != "note":
        message = (
            "{ErrorType}: {file} after {record_no} records: {OriginalMessage}".format(
                **error_entry, **position
            )
        )
        if options.on_damage == "fail":
            raise CorruptDataError(message)
        log.warning("%s", message)
    yield position | {"damage": error_entry}


def batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches bounded by row count and total ``content`` size."""
    pending, pending_bytes = [], 0
    for row in rows:
        pending.append(row)
        pending_bytes += len(row.get("content", b""))
        if len(pending) >= _BATCH_ROWS or pending_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(pending, schema)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, schema)


def _read_range_frames(archive: dict) -> Iterator[tuple[Frame, int, int]]:
    """Yield each record in a range with its file seek offset and the decompressed bytes to skip from there."""
    if archive["size"] is None:
        raise FileNotFoundError("no such file")
    location = archive["location"]
    start = archive["start"]
    end = archive["end"]
    if archive["start_skip"] is None:
        with files.open_stream(location, start, end) as stream:
            yield from (
                (frame, start + offset, skip)
                for frame, offset, skip in read_frames_with_offsets(stream)
            )
    else:
        chunks = read_range_chunks(
            location, start, archive["start_skip"], end, archive["end_skip"]
        )
        content = CountingStream(chunks_to_stream(chunks))
        for frame in read_frames(content):
            yield frame, 0, archive["unpacked_before"] + content.position - len(
                frame.head
            )


def _read_payload_rows(
    frame: Frame, options: ScanOptions, reread_payload: Callable[[], Chunks]
) -> Iterable[dict]:
    """Return the payload columns for a record's rows. Rows are emitted only once the record is known to be complete."""
    data, body_start = (b"", 0) if options.headers_only else read_head(frame.chunks)
    head = data[:body_start]
    if options.headers_only or options.html_only and not may_be_html(head):
        frame.skip()
        return [{"content": head, "omitted_bytes": frame.length - body_start}]

    codings = parse_codings(head) if options.unpack else []
    size_in_chunks = frame.length / options.piece_bytes if options.piece_bytes else 0
    if size_in_chunks > _MAX_BUFFERED_CHUNKS:
        lookahead = reread_payload()
        probe_body = chain([read_head(lookahead)[0][body_start:]], lookahead)
        body = chain([data[body_start:]], frame.chunks)
    else:
        data = b"".join((data, *frame.chunks))
        if not codings and size_in_chunks <= 1:
            return [{"content": data, "omitted_bytes": 0}]
        probe_body = body = [data[body_start:]]
    unpack_outcome = get_unpack_outcome(probe_body, codings)
    deque(probe_body, 0)
    page = unpack_body(body, codings) if unpack_outcome == UNPACKED else iter(body)
    chunk_rows = _page_chunk_rows(
        frame.headers.get(HEADER_COLUMNS["target_uri"], ""),
        head,
        page,
        options.piece_bytes,
    )
    return ({"omitted_bytes": 0, "packing": unpack_outcome} | row for row in chunk_rows)


def _page_chunk_rows(
    url: str, head: bytes, page: Chunks, chunk_bytes: int | None
) -> Iterator[dict]:
    prefix = read_at_least(page, SNIFF_BYTES)
    page = chain([prefix], page)
    page_start = prefix[:SNIFF_BYTES]
    chunks = (
        split_page(page, chunk_bytes)
        if chunk_bytes and is_splittable(url, head, page_start)
        else [b"".join(page)]
    )
    for index, chunk in enumerate(chunks):
        yield {
            "content": head + chunk,
            "page_start": page_start,
            "is_sequel": index > 0,
        }


def _make_error_entry(
    error_type: str, message: str, error: Exception
) -> dict[str, str]:
    return dict(zip(ERROR_COLUMNS, ("", error_type, message, str(error))))
