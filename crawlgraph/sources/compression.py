"""Streaming decompression that recovers every byte before the point of corruption.

Python's ``gzip`` and ``bz2`` file objects read ahead and discard already decompressed data when they
hit an error, which would drop valid records from a corrupt archive.
"""

from __future__ import annotations

import bz2
import io
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

GZIP_SIGNATURE = b"\x1f\x8b"
BZIP2_SIGNATURE = b"BZh"

_CHUNK_BYTES = 1 << 15
_GZIP_WINDOW = 16 + zlib.MAX_WBITS

# Called with the (compressed, decompressed) start offsets of each gzip member.
MemberCallback = Callable[[tuple[int, int]], None]


class CorruptDataError(Exception):
    """A file's bytes do not conform to its format. Unlike an I/O error, this is not retryable."""


class BadGzipHeaderError(CorruptDataError):
    """A file does not start with a valid gzip header."""


def unpacked(
    stream: io.BufferedReader, on_member: MemberCallback | None = None
) -> BinaryIO:
    """Return a decompressed stream, detecting plain, gzip or bzip2 input from its magic bytes."""
    prefix = stream.peek(len(BZIP2_SIGNATURE))
    if prefix.startswith(GZIP_SIGNATURE):
        return open_gzip_stream(stream, on_member)
    if prefix.startswith(BZIP2_SIGNATURE):
        return chunks_to_stream(_bzip2_chunks(stream))
    return stream


def open_gzip_stream(
    stream: io.BufferedReader, on_member: MemberCallback | None = None
) -> BinaryIO:
    """Return a stream of the decompressed content of all gzip members."""
    if not _has_gzip_header(stream.peek(_CHUNK_BYTES)):
        raise BadGzipHeaderError("invalid gzip header")
    return chunks_to_stream(_gzip_chunks(stream, on_member))


def chunks_to_stream(chunks: Iterator[bytes]) -> io.BufferedReader:
    return io.BufferedReader(_ChunkReader(chunks), _CHUNK_BYTES)


def _has_gzip_header(data: bytes) -> bool:
    """Check that the fixed part of the header (RFC 1952) is valid and that its optional fields are complete."""
    if (
        len(data) < 10
        or not data.startswith(GZIP_SIGNATURE + b"\x08")
        or data[3] >= 0x20
    ):
        return False
    has_checksum, has_extra, has_name, has_comment = (
        bool(data[3] & bit) for bit in (2, 4, 8, 16)
    )
    end = 12 + int.from_bytes(data[10:12], "little") if has_extra else 10
    for _ in range(has_name + has_comment):
        end = data.find(b"\0", end) + 1 or len(data) + 1
    if has_checksum:
        return data[end : end + 2] == (zlib.crc32(data[:end]) & 0xFFFF).to_bytes(
            2, "little"
        )
    return end <= len(data)


def _gzip_chunks(stream: BinaryIO, on_member: MemberCallback | None) -> Iterator[bytes]:
    decompressor = None
    data = b""
    bytes_in = 0
    bytes_out = 0
    while data := data or stream.read(_CHUNK_BYTES):
        if on_member and not decompressor:
            on_member((bytes_in, bytes_out))
        decompressor = decompressor or zlib.decompressobj(_GZIP_WINDOW)
        snapshot = decompressor.copy()
        try:
            chunk = decompressor.decompress(data)
        except zlib.error as error:
            yield from _recover_partial_chunk(snapshot, data)
            raise CorruptDataError(str(error)) from error
        yield chunk
        bytes_in = bytes_in + len(data) - len(decompressor.unused_data)
        bytes_out = bytes_out + len(chunk)
        decompressor, data = (
            (None, decompressor.unused_data)
            if decompressor.eof
            else (decompressor, b"")
        )
    if decompressor:
        raise CorruptDataError("the gzip stream is cut short")


def _recover_partial_chunk(decompressor, data: bytes) -> Iterator[bytes]:
    """Replay a failed chunk one byte at a time, to recover the output that precedes the error."""
    for position in range(len(data)):
        try:
            yield decompressor.decompress(data[position : position + 1])
        except zlib.error:
            return


def _bzip2_chunks(stream: BinaryIO) -> Iterator[bytes]:
    decompressor, data = None, b""
    while data := data or stream.read(io.DEFAULT_BUFFER_SIZE):
        decompressor = decompressor or bz2.BZ2Decompressor()
        try:
            yield decompressor.decompress(data, _CHUNK_BYTES)
            while not decompressor.eof and (
                chunk := decompressor.decompress(b"", _CHUNK_BYTES)
            ):
                yield chunk
        except OSError as error:
            raise CorruptDataError(str(error)) from error
        decompressor, data = (
            (None, decompressor.unused_data)
            if decompressor.eof
            else (decompressor, b"")
        )
    if decompressor:
        raise CorruptDataError("the bzip2 stream is cut short")


class _ChunkReader(io.RawIOBase):
    """A readable stream over an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        self._rest = self._rest or memoryview(next(self._chunks, b""))
        count = min(len(buffer), len(self._rest))
        buffer[:count], self._rest = self._rest[:count], self._rest[count:]
        return count
