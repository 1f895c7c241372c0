"""Streaming parser that splits a WARC archive (ISO 28500) into records."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from crawlgraph.functions.text import WHITE_SPACE
from crawlgraph.sources.compression import CorruptDataError

_CHUNK_BYTES = 1 << 20
# Cap the line length so that a non-WARC file without line breaks is rejected without loading it all into memory.
_MAX_LINE_BYTES = 64 << 20
_EMPTY_LINES = (b"\r\n", b"\n")


class Frame(NamedTuple):
    """A record with a lazily read payload: ``chunks`` yields ``length`` bytes, and raises if the payload is truncated.

    ``headers`` is keyed by lowercase name, and ``head`` holds the raw bytes from the version line up to the payload.
    """

    headers: dict[str, str]
    head: bytes
    length: int
    chunks: Iterator[bytes]

    @property
    def size(self) -> int:
        return len(self.head) + self.length

    def skip(self) -> None:
        deque(self.chunks, 0)


class Record(NamedTuple):
    """A :class:`Frame` whose payload has been read."""

    headers: dict[str, str]
    head: bytes
    payload: bytes

    @property
    def size(self) -> int:
        return len(self.head) + len(self.payload)


def read_frames(stream: BinaryIO, more_follows: bool = False) -> Iterator[Frame]:
    """Yield the records of a decompressed archive. Raise ``CorruptDataError`` on malformed data.

    The blank lines after the last record are optional, unless ``more_follows`` says the archive extends past the stream.
    """
    while version_line := _read_line(stream):
        if version_line in _EMPTY_LINES:
            continue
        headers, header_lines = _read_headers(stream)
        raw_length = headers.get("content-length", "")
        if not re.fullmatch("0*[0-9]{1,19}", raw_length):
            raise CorruptDataError(f"unusable Content-Length {raw_length!r}")
        payload_length = int(raw_length[-19:])
        frame = Frame(
            headers,
            version_line + header_lines,
            payload_length,
            _read_chunks(stream, payload_length),
        )
        yield frame
        frame.skip()
        for _ in range(2):
            if (line := stream.readline(2)).strip(b"\r\n") or more_follows and not line:
                raise CorruptDataError("no empty lines after the payload")


def may_be_html(http_head: bytes) -> bool:
    return "text/html" in http_head.decode("utf-8", "ignore").lower()


def _read_line(stream: BinaryIO) -> bytes:
    line = stream.readline(_MAX_LINE_BYTES)
    if len(line) == _MAX_LINE_BYTES:
        raise CorruptDataError("a header line does not end")
    return line


def _read_headers(stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    headers, lines = {}, []
    while (line := _read_line(stream)) not in _EMPTY_LINES:
        if not line:
            raise CorruptDataError("the record ends within its headers")
        lines.append(line)
        name, colon, value = line.partition(b":")
        if colon:
            text = value.decode("utf-8", "surrogateescape").strip(WHITE_SPACE)
            headers[name.lower().decode("utf-8", "replace")] = text.encode(
                "utf-8", "ignore"
            ).decode()
    return headers, b"".join(lines) + line


def _read_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Yield ``length`` bytes in bounded chunks, because a corrupt header can declare an arbitrary length."""
    while length:
        chunk = stream.read(min(length, _CHUNK_BYTES))
        if not chunk:
            raise CorruptDataError("the record ends within its payload")
        length -= len(chunk)
        yield chunk
