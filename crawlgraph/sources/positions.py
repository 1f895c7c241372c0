"""Read archive records along with their raw bytes and their offsets in the stored file."""

from __future__ import annotations

import io
from collections import deque
from collections.abc import Iterator
from typing import BinaryIO

from crawlgraph import files
from crawlgraph.sources.compression import unpacked
from crawlgraph.sources.framing import Frame, Record, read_frames

_SKIP_BYTES = 1 << 20


def read_frames_with_offsets(
    stream: io.BufferedReader,
) -> Iterator[tuple[Frame, int, int]]:
    """Yield each record with the file offset to seek to and the number of decompressed bytes to skip from there.

    The seek offset is the start of the record for an uncompressed archive, the start of the member in
    which the record begins for gzip, and 0 for bzip2.
    """
    member_offsets: deque[tuple[int, int]] = deque([(0, 0)])
    content = CountingStream(unpacked(stream, member_offsets.append))
    for frame in read_frames(content):
        record_start = content.position - len(frame.head)
        while len(member_offsets) > 1 and member_offsets[1][1] <= record_start:
            member_offsets.popleft()
        seek_offset, decompressed_offset = (
            (record_start, record_start)
            if content.stream is stream
            else member_offsets[0]
        )
        yield frame, seek_offset, record_start - decompressed_offset


def read_records_with_offsets(
    stream: io.BufferedReader,
) -> Iterator[tuple[Record, int, int]]:
    """Like :func:`read_frames_with_offsets`, but reads each payload into memory."""
    for frame, seek_offset, skip_bytes in read_frames_with_offsets(stream):
        yield Record(
            frame.headers, frame.head, b"".join(frame.chunks)
        ), seek_offset, skip_bytes


def read_record_at(
    location: str, seek_offset: int, skip_bytes: int, record_bytes: int
) -> bytes:
    """Return the bytes of the record at a position reported by :func:`read_frames_with_offsets`."""
    with files.open_stream(location, seek_offset) as stream:
        content = unpacked(stream)
        for skipped in range(0, skip_bytes, _SKIP_BYTES):
            content.read(min(_SKIP_BYTES, skip_bytes - skipped))
        return content.read(record_bytes)


class CountingStream:
    """A stream wrapper that tracks the number of bytes read."""

    def __init__(self, stream: BinaryIO) -> None:
        self.stream, self.position = stream, 0

    def read(self, size: int) -> bytes:
        return self._count(self.stream.read(size))

    def readline(self, size: int = -1) -> bytes:
        return self._count(self.stream.readline(size))

    def _count(self, data: bytes) -> bytes:
        self.position += len(data)
        return data
