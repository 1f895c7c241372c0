"""Split a page of any size into pieces that can be parsed independently and yield exactly the links of the full page.

A piece ends only where no tag, comment, script or anchor is open. Unclosed markup is carried over to the next piece,
minus what cannot affect the result: comment, script and style content, and anchor text beyond the stored limit.
Memory use grows only with the size of a single tag, or of an anchor whose href is too unusual to validate here.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

from crawlgraph.functions.charsets import NOT_ASCII_COMPATIBLE
from crawlgraph.functions.codings import Chunks, read_at_least
from crawlgraph.functions.encodings import get_encoding_labels
from crawlgraph.functions.html import (
    ANCHOR_CONTENT,
    CLOSED_MARKUP,
    ANCHOR_AT_TEXT_LIMIT,
    TAGLESS_START,
)

_WIDE_LABELS = "|".join(
    label
    for label, name in get_encoding_labels().items()
    if name in NOT_ASCII_COMPATIBLE
)
_WIDE_CHARSET_PATTERN = re.compile(rf"(?i)charset\W*(?:{_WIDE_LABELS})".encode())
# The closing delimiter of an unclosed comment or element can only start within this many bytes of the buffer's end.
_LOOKAHEAD_BYTES = 64


def is_splittable(url: str, head: bytes, page_start: bytes) -> bool:
    """Return whether a page has an HTTP(S) URL and an ASCII-compatible encoding, so its markup can be matched as bytes."""
    has_utf16_bom = page_start.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
    is_ascii_incompatible = has_utf16_bom or _WIDE_CHARSET_PATTERN.search(
        head + page_start
    )
    return url.lower().startswith(("http://", "https://")) and not is_ascii_incompatible


def split_page(chunks: Chunks, piece_bytes: int) -> Iterator[bytes]:
    """Split a page into one or more pieces. The read size grows with the carryover, which keeps the run time linear."""
    chunks = (
        chunk[start : start + piece_bytes]
        for chunk in chunks
        for start in range(0, len(chunk), piece_bytes)
    )
    carryover, read_size = b"", piece_bytes
    while len(data := read_at_least(chunks, read_size)) >= read_size:
        markup = carryover + data
        if split_pos := _match_end(CLOSED_MARKUP, markup):
            yield markup[:split_pos]
        carryover = _trim_carryover(markup[split_pos:])
        read_size = max(piece_bytes, len(carryover))
    yield carryover + data


def _trim_carryover(unclosed_markup: bytes) -> bytes:
    anchor = unclosed_markup[: _match_end(ANCHOR_AT_TEXT_LIMIT, unclosed_markup)]
    rest = (
        unclosed_markup[_match_end(ANCHOR_CONTENT, unclosed_markup, len(anchor)) :]
        if anchor
        else unclosed_markup
    )
    content_start = _match_end(TAGLESS_START, rest)
    # A comment inside a script affects where the script ends, so it must be kept.
    comment_start = rest.find(b"<!--", content_start)
    keep_from = min(
        len(rest) - _LOOKAHEAD_BYTES, comment_start if comment_start >= 0 else len(rest)
    )
    return anchor + (
        rest[:content_start] + b" " + rest[keep_from:]
        if keep_from > content_start > 0
        else rest
    )


def _match_end(pattern: str, markup: bytes, start: int = 0) -> int:
    """Return the end offset of the match at ``start``, or ``start`` if there is none.

    The patterns are large and few tasks need them, so they are compiled on first use.
    """
    match = re.compile(pattern.encode()).match(markup, start)
    return match.end() if match else start
