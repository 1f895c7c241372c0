"""Column expressions for parsing the head (status line and headers) and body of a stored HTTP response."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlgraph.functions.text import bytes_as_latin1, replace, scrub_utf8

# Greedily skips lines so that the last matching line is the one captured.
_LAST_LINE_PREFIX = r"(?s)\A(?:.*\n)?"


def head_length(content: Column) -> Column:
    """Return the number of bytes before the first empty line, or at least the content length if there is none."""
    text = F.concat(F.lit("\n"), content.cast("string"))
    before_crlf = F.concat(F.substring_index(text, "\n\r\n", 1), F.lit("\n\n"))
    return F.octet_length(F.substring_index(before_crlf, "\n\n", 1))


def decode_head(content: Column, head_size: Column) -> Column:
    """Decode the head as Latin-1 (one character per byte) and normalize CRLF line endings to LF."""
    return replace(bytes_as_latin1(F.substring(content, 1, head_size)), "\r\n", "\n")


def body_bytes(content: Column, head_size: Column) -> Column:
    """Return the raw bytes after the empty line, without de-chunking or decompressing them."""
    separator_size = F.when(
        F.substring(content, head_size + 1, 1) == F.lit(b"\r"), 2
    ).otherwise(1)
    return F.substr(content, head_size + separator_size + 1)


def extract_status_code(head: Column, lenient: bool = False) -> Column:
    """Return the unvalidated status code: bytes 9 to 11 of the status line, or its second word if ``lenient``."""
    return _extract_last_value(
        head, r"HTTP/[^ \n]*+ *+([^ \n]*)" if lenient else r"HTTP/[^\n]{4}([^\n]{3})"
    )


def extract_header_value(head: Column, name: str, lenient: bool = False) -> Column:
    """Return the last value of a header, or an empty string if it is absent.

    By default the name is case-sensitive and one byte after the colon is skipped. With
    ``lenient`` the name is case-insensitive, the value is trimmed and empty values are ignored.
    """
    trimmed_value = r"[ \t]*+([^\n]*[^ \t\n])"
    return _extract_last_value(
        head, f"(?i:{name}):{trimmed_value}" if lenient else rf"{name}:[^\n]([^\n]*)"
    )


def is_html_page(status: Column, content_type: Column, lenient: bool = False) -> Column:
    """Return whether a response is an HTML page with status 200. Links are extracted only from these."""
    is_html = (
        content_type.rlike(r"(?i)\Atext/html")
        if lenient
        else content_type.startswith("text/html")
    )
    return (status == "200") & is_html


def _extract_last_value(head: Column, line_pattern: str) -> Column:
    return scrub_utf8(
        F.encode(
            F.regexp_extract(head, _LAST_LINE_PREFIX + line_pattern, 1), "ISO-8859-1"
        )
    )
