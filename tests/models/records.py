"""Plain-Python reference model for parsing WARC archives and HTTP responses and extracting markers per record."""

import bz2
import codecs
import re
import zlib
from datetime import datetime

from crawlgraph.functions.encodings import decode_page, get_encoding_labels
from tests.models import pages, urls

ENCODING_LABELS = get_encoding_labels()
HEADERS = {
    "warc_type": b"warc-type",
    "warc_content_type": b"content-type",
    "warc_date": b"warc-date",
    "target_uri": b"warc-target-uri",
}


def unpack(content):
    """Decompress gzip or bzip2 content, returning the recovered bytes and whether they are complete."""
    if not content.startswith((b"\x1f\x8b", b"BZh")):
        return content, True
    data = b""
    is_gzip = content.startswith(b"\x1f\x8b")
    while content:
        decompressor = zlib.decompressobj(31) if is_gzip else bz2.BZ2Decompressor()
        try:
            data += decompressor.decompress(content)
        except (zlib.error, OSError):
            return data, False
        if not decompressor.eof:
            return data, False
        content = decompressor.unused_data
    return data, True


def parse_archive(content):
    """Return the parsed records of an archive and its error type, or None if it is intact."""
    if content.startswith(b"\x1f\x8b") and (len(content) < 10 or content[2] != 8):
        return [], "WARC Reader failed"
    data, is_complete = unpack(content)
    records = []
    while data:
        header_block, separator, data = data.partition(b"\r\n\r\n")
        fields = (line.partition(b":") for line in header_block.split(b"\r\n")[1:])
        headers = {
            name.lower(): urls.drop_invalid_utf8(value).strip(urls.WHITESPACE)
            for name, _, value in fields
        }
        length = headers.get(b"content-length", "")
        if (
            not separator
            or not re.fullmatch("[0-9]+", length)
            or int(length) > len(data)
        ):
            return records, "Record malformed"
        records.append({column: headers.get(name) for column, name in HEADERS.items()})
        records[-1]["content"], data = data[: int(length)], data[int(length) + 4 :]
    return records, None if is_complete else "Record malformed"


def is_response(record):
    return record["warc_type"] == "response" and (
        record["warc_content_type"] or ""
    ).startswith("application/http")


def parse_crawl_date(text):
    match = re.fullmatch(
        r"(\d{4}-\d\d-\d\dT[012]\d:\d\d:\d\d)(?:\.\d+)?(Z|[+-]\d\d:[0-5]\d)",
        text or "",
        re.ASCII,
    )
    try:
        return match and int(
            datetime.strptime(match[1] + match[2], "%Y-%m-%dT%H:%M:%S%z").timestamp()
        )
    except ValueError:
        return None


def parse_http_response(content, lenient=False):
    status = location = content_type = b""
    while content:
        line, line_end, content = content.partition(b"\n")
        line = line.removesuffix(b"\r") if line_end else line
        if not line:
            break
        if lenient:
            name, _, value = line.partition(b":")
            if line.startswith(b"HTTP/"):
                status = [*filter(None, line.split(b" ")), b""][1]
            elif name.lower() == b"location":
                location = value.strip(b" \t") or location
            elif name.lower() == b"content-type":
                content_type = value.strip(b" \t") or content_type
        elif line.startswith(b"HTTP/") and len(line) >= 12:
            status = line[9:12]
        elif line.startswith(b"Location:") and len(line) >= 10:
            location = line[10:]
        elif line.startswith(b"Content-Type:") and len(line) >= 14:
            content_type = line[14:]
    return (
        urls.drop_invalid_utf8(status),
        urls.drop_invalid_utf8(location),
        urls.drop_invalid_utf8(content_type),
        content,
    )


def declared_charsets(body, content_type):
    for parameter in content_type.split(";")[1:]:
        name, _, value = parameter.partition("=")
        if name.strip().lower() == "charset":
            yield ENCODING_LABELS.get(value.strip(' "').lower())
    prefix = re.sub(r"(?s)<!--.*?(-->|\Z)", "", body[:1024].decode("latin-1"))
    for label in re.findall(
        r"""(?i)<meta\s[^>]*charset=["']?([^\s"';>]*)[^>]*>""", prefix
    ):
        name = ENCODING_LABELS.get(label.lower())
        yield "utf-8" if name in ("utf-16le", "utf-16be") else name


def decode(body, content_type):
    """Return the charset and decoded text. When UTF-8 is inferred, invalid bytes become lone surrogates."""
    for charset, bom in (
        ("utf-8", codecs.BOM_UTF8),
        ("utf-16le", codecs.BOM_LE),
        ("utf-16be", codecs.BOM_BE),
    ):
        if body.startswith(bom):
            return charset, body[len(bom) :].decode(charset, "replace")
    charset = next(filter(None, declared_charsets(body, content_type)), None)
    if charset is None:
        prefix = codecs.getincrementaldecoder("utf-8")("surrogateescape").decode(
            body[:1024]
        )
        if not prefix.isascii() and urls.drop_invalid_utf8(prefix) == prefix:
            return "utf-8", body.decode("utf-8", "surrogateescape")
    return charset or "windows-1252", decode_page(
        body, charset or "windows-1252", False
    )


def page_markers(
    url, html, date, origin, status="200", location="", original_base=False
):
    """Return the markers and errors for a page. The URL must be sanitized and valid."""
    source = urls.normalize(url)
    secure = url.startswith("https")
    base_url = url if original_base else source
    links, failed_hrefs = pages.find_links(html, base_url)
    redirect = (
        urls.resolve(base_url, location.strip(urls.WHITESPACE))[0]
        if location and status != "200"
        else ""
    )
    markers = [
        (
            date,
            urls.reversed_host(url),
            secure or href.startswith("https:"),
            source,
            link,
            fragment,
            tag,
            extras,
            origin,
        )
        for tag, href, link, fragment, extras in [
            *links,
            (status, "", "", "", redirect),
        ]
    ]
    return markers, [
        (source, "Link normalization failed", href) for href in failed_hrefs
    ]


def extract_record_markers(record, origin, lenient=False):
    """Return the markers and errors for a record. Errors omit the free-form diagnostic message."""
    if not is_response(record):
        return [], []
    date = parse_crawl_date(record["warc_date"])
    url = urls.sanitize(record["target_uri"])
    if date is None:
        return [], [("", "Date parsing error", record["warc_date"] or "")]
    if not urls.is_valid(url):
        return [], [("", "Not an URL", url)]
    status, location, content_type, body = parse_http_response(
        record["content"], lenient
    )
    is_html_page = status == "200" and (
        content_type.lower() if lenient else content_type
    ).startswith("text/html")
    html = decode(body, content_type)[1] if is_html_page else ""
    return page_markers(
        url, html, date, origin, status, location, original_base=lenient
    )


def extract_archive_markers(path, content, origin):
    """Return the markers and errors for an archive."""
    records, error_type = parse_archive(content)
    results = [extract_record_markers(record, origin) for record in records]
    errors = [error for _, errors in results for error in errors]
    if error_type:
        errors.append(
            (
                "",
                error_type,
                (
                    path
                    if error_type == "WARC Reader failed"
                    else "The reader failed to process the record"
                ),
            )
        )
    return [marker for markers, _ in results for marker in markers], errors
