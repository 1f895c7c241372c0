"""Read the captures of an archive as index lines that sort by URL key, then timestamp, then JSON details."""

from __future__ import annotations

import base64
import hashlib
import json
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

from crawlgraph import files
from crawlgraph.sources.framing import Record
from crawlgraph.sources.positions import read_records_with_offsets

DETAILS_SCHEMA = """url string, page_id long, record_id string, record_type string, payload_bytes long, payload_digest string,
    refers_to string, refers_to_page long,
    place struct<location: string, seek_offset: long, skip_bytes: long, record_bytes: long>"""

_URL = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*))?([^?#]*)(?:\?([^#]*))?"
)
_PORT = re.compile(r"(?::(\d*))?\Z")
_KEY_SAFE_CHARS = "".join(map(chr, range(0x21, 0x7F)))
_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d{1,18})\b", re.IGNORECASE)
_BASE32_SHA1 = re.compile(r"sha1:([A-Z2-7]{32})")


def index_lines(location: str) -> Iterator[str]:
    """Yield an index line per response or revisit record. Raise ``CorruptDataError`` if the archive is corrupt."""
    with files.open_stream(location) as stream:
        for record, offset, skip in read_records_with_offsets(stream):
            headers = record.headers
            if headers.get("warc-type") in ("response", "revisit"):
                url = headers.get("warc-target-uri", "")
                locator = {
                    "location": location,
                    "seek_offset": offset,
                    "skip_bytes": skip,
                    "record_bytes": record.size,
                }
                details = {
                    "url": url,
                    **_extract_record_details(record),
                    "place": locator,
                }
                yield f"{url_key(url)} {_normalize_timestamp(headers.get('warc-date', ''))} {json.dumps(details)}"


def url_key(url: str) -> str:
    """Spell a URL so that its variants are equal and a site's pages sort together: ``org,example)/a?x=1&y=2``.

    Scheme, user, ``www.``, default ports, fragment, case and the order of the query do not count.
    """
    authority, path, query = _URL.match(url.lower()).groups("")
    port = _PORT.search(authority)
    host = ",".join(reversed(authority[: port.start()].strip(".").split(".")))
    host += "" if port[1] in (None, "", "80", "443") else port[0]
    return quote(
        f"{host}){path or '/'}{'?' * bool(query)}{'&'.join(sorted(query.split('&')))}",
        _KEY_SAFE_CHARS,
    ).lower()


def _extract_record_details(record: Record) -> dict:
    """Extract record metadata. Payload size and digest are computed for a response and read from headers for a revisit."""
    headers = record.headers
    body_start = _HEADER_END.search(record.payload).end()
    if headers["warc-type"] == "response":
        size = len(record.payload) - body_start
        digest = hashlib.sha1(memoryview(record.payload)[body_start:]).hexdigest()
    else:
        size_match = _CONTENT_LENGTH.search(record.payload, 0, body_start)
        digest_match = _BASE32_SHA1.fullmatch(headers.get("warc-payload-digest", ""))
        size = size_match and int(size_match[1])
        digest = digest_match and base64.b32decode(digest_match[1]).hex()
    return {
        "page_id": _parse_int(headers.get("page-id", "")),
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": headers.get("warc-refers-to"),
        "refers_to_page": _parse_int(headers.get("refers-to-page-id", "")),
    }


def _parse_int(text: str) -> int | None:
    return int(text) if re.fullmatch(r"-?[0-9]{1,19}", text) else None


def _normalize_timestamp(date: str) -> str:
    """Format a date as fixed-width ISO 8601 in UTC. An unparseable date becomes ``-``, which sorts first."""
    try:
        timestamp = datetime.fromisoformat(date.replace("Z", "+00:00"))
        timestamp = (
            timestamp.astimezone(timezone.utc)
            if timestamp.tzinfo
            else timestamp.replace(tzinfo=timezone.utc)
        )
    except (ValueError, OverflowError):
        return "-"
    return timestamp.isoformat(timespec="microseconds")
