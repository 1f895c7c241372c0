"""Charset detection and decoding for HTML bodies."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crawlgraph.functions.encodings import (
    RAW_BYTE_MARKER,
    decode_page,
    get_encoding_labels,
)
from crawlgraph.functions.html import extract_meta_tags, extract_raw_attribute
from crawlgraph.functions.text import (
    ascii_lower,
    bind,
    bytes_as_latin1,
    scrub_utf8,
    trim_space,
    unescape_bytes,
)

# Number of leading bytes that the HTML standard prescans to detect a body's encoding.
SNIFF_BYTES = 1024

_BYTE_ORDER_MARKS = {
    "utf-8": b"\xef\xbb\xbf",
    "utf-16le": b"\xff\xfe",
    "utf-16be": b"\xfe\xff",
}
NOT_ASCII_COMPATIBLE = ("utf-16le", "utf-16be", "iso-2022-jp", "replacement")
_TRUNCATED_UTF8_CHAR = (
    r"(?:[\xc2-\xdf]|[\xe0-\xef][\x80-\xbf]?|[\xf0-\xf4][\x80-\xbf]{0,2})\z"
)


def get_declared_charset(body: Column, content_type: Column) -> Column:
    """Return the encoding declared by a byte-order mark, the content type or a meta tag, or null if there is none."""
    bom_charsets = [
        F.when(body.startswith(F.lit(bom)), name)
        for name, bom in _BYTE_ORDER_MARKS.items()
    ]
    header_charset = _resolve_encoding_label(
        F.regexp_extract(content_type, r'(?i);\s*charset\s*=\s*"?([^";]*)', 1)
    )
    meta_charsets = F.transform(
        extract_meta_tags(bytes_as_latin1(F.substring(body, 1, SNIFF_BYTES))),
        _extract_meta_charset,
    )
    return F.coalesce(
        *bom_charsets,
        header_charset,
        F.get(F.filter(meta_charsets, lambda name: name.isNotNull()), 0),
    )


def guess_charset(body: Column) -> Column:
    """Guess UTF-8 if a body starts with valid UTF-8 that is not all ASCII, and windows-1252 otherwise."""
    trimmed_prefix = F.regexp_replace(
        bytes_as_latin1(F.substring(body, 1, SNIFF_BYTES)), _TRUNCATED_UTF8_CHAR, ""
    )
    return bind(
        F.encode(trimmed_prefix, "ISO-8859-1").cast("string"),
        lambda prefix: F.when(
            F.is_valid_utf8(prefix) & ~_is_single_byte_text(prefix), "utf-8"
        ).otherwise("windows-1252"),
    )


def strip_byte_order_mark(body: Column) -> Column:
    bom_lengths = [
        F.when(body.startswith(F.lit(bom)), len(bom))
        for bom in _BYTE_ORDER_MARKS.values()
    ]
    return F.substr(body, F.coalesce(*bom_lengths, F.lit(0)) + 1)


def needs_decoding(body: Column, charset: Column) -> Column:
    """Return whether decoding would change the bytes. It is a no-op for valid UTF-8 and plain ASCII."""
    text = body.cast("string")
    is_utf8_compatible = (charset == "utf-8") | (
        ~charset.isin(*NOT_ASCII_COMPATIBLE) & _is_single_byte_text(text)
    )
    return ~(is_utf8_compatible & F.is_valid_utf8(text))


def decode_body(
    body: Column, charset: Column, guessed: Column, should_decode: Column
) -> Column:
    """Decode a body to text. Only rows with ``should_decode`` (see :func:`needs_decoding`) send their bytes to the UDF.

    Invalid bytes in ``guessed`` UTF-8 are preserved as raw-byte escapes, because they must be
    percent-encoded when they appear in a URL. :func:`strip_raw_bytes` removes the escapes.
    """
    decoded = F.arrow_udf(_decode_batch, StringType())(
        F.when(should_decode, body), charset, guessed
    )
    return F.coalesce(decoded, body.cast("string"))


def strip_raw_bytes(text: Column, has_raw_bytes: Column) -> Column:
    """Remove the invalid bytes preserved by :func:`decode_body`, in rows where ``has_raw_bytes`` is true."""
    return F.when(
        has_raw_bytes, scrub_utf8(unescape_bytes(text, RAW_BYTE_MARKER))
    ).otherwise(text)


def _decode_batch(bodies: pa.Array, charsets: pa.Array, guessed: pa.Array) -> pa.Array:
    rows = zip(bodies.to_pylist(), charsets.to_pylist(), guessed.to_pylist())
    return pa.array(
        [None if row[0] is None else decode_page(*row) for row in rows], pa.string()
    )


def _is_single_byte_text(text: Column) -> Column:
    return F.length(text) == F.octet_length(text)


def _resolve_encoding_label(label: Column) -> Column:
    encodings_by_label = F.from_json(
        F.lit(json.dumps(get_encoding_labels())), "map<string, string>"
    )
    return bind(
        label,
        lambda text: F.when(
            text != "",
            F.try_element_at(encodings_by_label, ascii_lower(trim_space(text))),
        ),
    )


def _extract_meta_charset(tag: Column) -> Column:
    content_charset = F.regexp_extract(
        extract_raw_attribute(tag, "content"),
        r"""(?i)charset\s*=\s*["']?([^"';\s]*)""",
        1,
    )
    is_pragma = ascii_lower(extract_raw_attribute(tag, "http-equiv")) == "content-type"
    label = bind(
        extract_raw_attribute(tag, "charset"),
        lambda attr: F.when(attr != "", attr).when(is_pragma, content_charset),
    )
    # A page whose meta tag can be parsed as ASCII cannot be UTF-16, regardless of what the tag declares.
    return bind(
        _resolve_encoding_label(label),
        lambda name: F.when(name.startswith("utf-16"), "utf-8")
        .when(name == "x-user-defined", "windows-1252")
        .otherwise(name),
    )
