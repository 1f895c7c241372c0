"""Streaming decoders for the transfer and content encodings of stored HTTP bodies (RFC 9110 and 9112).

Each decoder maps one iterator of chunks to another, so memory use is bounded regardless of the decompressed size.
"""

from __future__ import annotations

import io
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

from crawlgraph.sources.compression import GZIP_SIGNATURE, chunks_to_stream

# Decoding outcomes: no decoding needed, decoded, or left as stored because it is unsupported or malformed.
PLAIN = "plain"
UNPACKED = "unpacked"
UNSUPPORTED = "unsupported"
BROKEN = "broken"

_HEAD_END = re.compile(rb"(?:\A|\n)\r?\n")
_CODING_HEADERS = (b"content-encoding", b"transfer-encoding")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;|\r?\n)")
_EMPTY_LINES = (b"\r\n", b"\n")
_BUFFER_BYTES = 1 << 16

Chunks = Iterator[bytes]


class MalformedBodyError(Exception):
    """Raised when an encoding layer of a body is malformed or truncated."""


def read_head(chunks: Chunks) -> tuple[bytes, int]:
    """Read a payload at least through its first empty line. Return the bytes read and the body's offset in them."""
    data = next(chunks, b"")
    while not (head_end := _HEAD_END.search(data)) and (
        next_data := read_at_least(chunks, len(data))
    ):
        data += next_data
    return data, head_end.end() if head_end else len(data)


def read_at_least(chunks: Chunks, size: int) -> bytes:
    """Concatenate chunks until at least ``size`` bytes are read or the iterator is exhausted."""
    parts = []
    for chunk in chunks:
        parts.append(chunk)
        if (size := size - len(chunk)) <= 0:
            break
    return b"".join(parts)


def parse_codings(head: bytes) -> list[bytes]:
    """Return the lowercase content and transfer codings in the order they were applied."""
    header_values = (
        value
        for name in _CODING_HEADERS
        for value in re.findall(b"(?m)^%b:(.*)" % name, head.lower())
    )
    codings = (
        coding.strip() for value in header_values for coding in value.split(b",")
    )
    return [coding for coding in codings if coding not in (b"", b"identity")]


def unpack_payload(payload: bytes) -> tuple[str, bytes]:
    """Return the decoding outcome and the full HTTP response, with its body decoded if possible."""
    _, body_start = read_head(iter([payload]))
    head = payload[:body_start]
    body = [payload[body_start:]]
    outcome = get_unpack_outcome(body, codings := parse_codings(head))
    return outcome, (
        b"".join((head, *unpack_body(body, codings)))
        if outcome == UNPACKED
        else payload
    )


def get_unpack_outcome(body: Iterable[bytes], codings: Sequence[bytes]) -> str:
    """Return the outcome of decoding a body, discarding the decoded output."""
    chunks = filter(None, body)
    if not codings or not (first_chunk := next(chunks, b"")):
        return PLAIN
    if not set(codings) <= _DECODERS.keys():
        return UNSUPPORTED
    try:
        deque(unpack_body(chain([first_chunk], chunks), codings), 0)
    except MalformedBodyError:
        return BROKEN
    return UNPACKED


def unpack_body(body: Iterable[bytes], codings: Sequence[bytes]) -> Chunks:
    """Decode supported codings in reverse order. Trailing bytes after the end of a layer are ignored."""
    chunks, layers = iter(body), []
    for coding in reversed(codings):
        layers.append(chunks := _DECODERS[coding](chunks))
    try:
        yield from chunks
        # Drain every layer: an outer layer can still be malformed after the inner one has ended.
        deque(chain(*reversed(layers)), 0)
    except (zlib.error, RecursionError) as error:
        raise MalformedBodyError(str(error)) from error


def _decode_chunked(chunks: Chunks) -> Chunks:
    stream = chunks_to_stream(chunks)
    while remaining := _read_chunk_size(stream):
        while remaining:
            if not (data := stream.read(min(remaining, _BUFFER_BYTES))):
                raise MalformedBodyError("a chunk is cut short")
            remaining -= len(data)
            yield data
        if _read_line_prefix(stream) not in _EMPTY_LINES:
            raise MalformedBodyError("a chunk is longer than its size")
    while _read_line_prefix(stream) not in _EMPTY_LINES:
        pass


def _read_chunk_size(stream: io.BufferedReader) -> int:
    if not (size_match := _CHUNK_SIZE.match(_read_line_prefix(stream))):
        raise MalformedBodyError("a chunk has no size")
    return int(size_match[1], 16)


def _read_line_prefix(stream: io.BufferedReader) -> bytes:
    """Consume a line of any length, such as a trailer, and return at most its first ``_BUFFER_BYTES`` bytes."""
    prefix = data = stream.readline(_BUFFER_BYTES)
    while not data.endswith(b"\n"):
        if not (data := stream.readline(_BUFFER_BYTES)):
            raise MalformedBodyError("a line is cut short")
    return prefix


def _decode_gzip(chunks: Chunks) -> Chunks:
    data = yield from _inflate(b"", chunks, 16 + zlib.MAX_WBITS)
    while (data := _ensure_two_bytes(data, chunks)).startswith(GZIP_SIGNATURE):
        data = yield from _inflate(data, chunks, 16 + zlib.MAX_WBITS)


def _decode_deflate(chunks: Chunks) -> Chunks:
    """Decode ``deflate``, which servers send as either a zlib stream (RFC 1950) or raw DEFLATE (RFC 1951)."""
    data = _ensure_two_bytes(b"", chunks)
    header = int.from_bytes(data[:2], "big")
    is_zlib = header & 0x8F00 == 0x0800 and header % 31 == 0
    yield from _inflate(data, chunks, zlib.MAX_WBITS if is_zlib else -zlib.MAX_WBITS)


def _ensure_two_bytes(data: bytes, chunks: Chunks) -> bytes:
    return data if len(data) >= 2 else data + read_at_least(chunks, 2)


def _inflate(data: bytes, chunks: Chunks, wbits: int) -> Chunks:
    """Yield decompressed chunks of the stream that starts with ``data``, and return any bytes read past its end."""
    decompressor = zlib.decompressobj(wbits)
    while not decompressor.eof:
        output = decompressor.decompress(data, _BUFFER_BYTES)
        data = decompressor.unconsumed_tail
        yield output
        if not (
            output or data or decompressor.eof or (data := read_at_least(chunks, 1))
        ):
            raise MalformedBodyError("a compressed stream is cut short")
    return decompressor.unused_data


_DECODERS = {
    b"chunked": _decode_chunked,
    b"gzip": _decode_gzip,
    b"x-gzip": _decode_gzip,
    b"deflate": _decode_deflate,
}
