"""Parse archive records into HTTP responses and decoded pages.

Building a large Column expression takes many JVM calls, so the builders are cached. A streaming job
would otherwise pay that cost in every micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgraph.functions import charsets, codings, http
from crawlgraph.functions.dates import parse_crawl_date
from crawlgraph.operators.planning import with_columns_evaluated_once
from crawlgraph.operators.urls import validate_urls, with_source_columns
from crawlgraph.schema import BAD_DATE, BAD_URL

_DECODED_PAYLOAD_TYPE = pa.struct({"packing": pa.string(), "content": pa.binary()})
_DECODED_BATCH_BYTES = 8 << 20


def is_http_response() -> Column:
    return F.coalesce(
        (F.col("warc_type") == "response")
        & F.col("warc_content_type").startswith("application/http"),
        F.lit(False),
    )


def filter_http_responses(records: DataFrame) -> DataFrame:
    """Filter to HTTP responses, dropping requests, revisits, DNS responses and other records."""
    return records.where(F.col("warc_type") == "response").where(is_http_response())


def with_crawl_date(records: DataFrame) -> DataFrame:
    """Add ``date``: ``warc_date`` in epoch seconds, or null if it is not an RFC 3339 timestamp."""
    return with_columns_evaluated_once(records, date=_crawl_date())


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add ``date``, ``url``, ``valid`` and ``error_type`` (the rejection reason, or null for a valid response)."""
    validated_df = validate_urls(with_crawl_date(responses), "target_uri")
    return validated_df.withColumn(
        "error_type",
        F.when(F.col("date").isNull(), BAD_DATE).when(~F.col("valid"), BAD_URL),
    )


def filter_valid_responses(records: DataFrame) -> DataFrame:
    """Filter to HTTP responses with a valid date and target URI, adding ``date`` and the ``with_source_columns`` columns."""
    valid_date_df = with_crawl_date(filter_http_responses(records)).where(
        F.col("date").isNotNull()
    )
    return with_source_columns(valid_date_df, "target_uri").where(
        F.col("source").isNotNull()
    )


def unpack_bodies(records: DataFrame) -> DataFrame:
    """Dechunk and decompress the body in each response's ``content``, recording the outcome in ``packing``.

    Only responses with a Content-Encoding or Transfer-Encoding header are sent to the Python UDF. A body that is
    corrupt, or uses an encoding other than chunked, gzip or deflate, is left unchanged.
    """
    content = F.col("content")
    unpacked = F.col("_unpacked")
    has_encoding_header = http.decode_head(content, http.head_length(content)).rlike(
        r"(?im)^(?:content|transfer)-encoding:"
    )
    unpack_udf = F.arrow_udf(
        _decode_payloads, "struct<packing: string, content: binary>"
    )
    unpacked_df = records.withColumn(
        "_unpacked",
        unpack_udf(F.when(is_http_response() & has_encoding_header, content)),
    )
    defaults = {"packing": F.lit(codings.PLAIN), "content": content}
    return unpacked_df.withColumns(
        {
            name: F.coalesce(unpacked[name], default)
            for name, default in defaults.items()
        }
    ).drop("_unpacked")


def parse_http_responses(responses: DataFrame, lenient: bool = False) -> DataFrame:
    """Replace ``content`` with ``status``, ``location``, ``content_type`` and ``body``."""
    content = F.col("content")
    head_length = F.col("head_length")
    head_length_df = responses.withColumn("head_length", http.head_length(content))
    parsed_df = with_columns_evaluated_once(
        head_length_df.withColumn("head", http.decode_head(content, head_length)),
        **_http_header_columns(lenient),
    )
    return parsed_df.withColumn("body", http.body_bytes(content, head_length)).drop(
        "content", "head", "head_length"
    )


def html_pages(responses: DataFrame, lenient: bool = False) -> DataFrame:
    """Filter parsed responses to successfully fetched HTML pages."""
    return responses.where(
        http.is_html_page(F.col("status"), F.col("content_type"), lenient)
    )


def with_charset(responses: DataFrame) -> DataFrame:
    """Add the ``charset`` of ``body`` and whether it was ``guessed`` rather than declared. A null body has no charset.

    If a body is one chunk of a page, the charset is detected from its ``page_start`` column.
    """
    declared_charset, guessed_charset = _charset_candidates(
        "page_start" in responses.columns
    )
    charset_columns = {
        "charset": F.coalesce("declared", guessed_charset),
        "guessed": F.col("declared").isNull(),
    }
    return (
        responses.withColumn("declared", declared_charset)
        .withColumns(charset_columns)
        .drop("declared")
    )


def decode_bodies(responses: DataFrame, keep_raw_bytes: bool = False) -> DataFrame:
    """Replace ``body`` with its ``charset`` and its decoded text, ``html``.

    Invalid bytes are dropped from pages that are only guessed to be UTF-8. With ``keep_raw_bytes`` they are
    preserved as placeholders for link extraction, and the ``marked`` column flags the rows that contain any.
    """
    body, charset, guessed, recode = (
        F.col(name) for name in ("body", "charset", "guessed", "recode")
    )
    body_without_bom, needs_decoding = _body_decoding_exprs()
    text_columns = {
        "html": charsets.decode_body(body, charset, guessed, recode),
        "marked": recode & guessed & (charset == "utf-8"),
    }
    decoded_df = (
        with_charset(responses)
        .withColumn("body", body_without_bom)
        .withColumn("recode", needs_decoding)
        .withColumns(text_columns)
        .drop("body", "guessed", "recode")
    )
    if keep_raw_bytes:
        return decoded_df
    return decoded_df.withColumn(
        "html", charsets.strip_raw_bytes(F.col("html"), F.col("marked"))
    ).drop("marked")


def _decode_payloads(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Decode payloads, flushing at a size threshold because small payloads can decompress to any size."""
    for payloads in batches:
        results, buffered_bytes = [], 0
        for payload in payloads.to_pylist():
            results.append(payload and codings.unpack_payload(payload))
            buffered_bytes += len(results[-1][1]) if payload else 0
            if buffered_bytes > _DECODED_BATCH_BYTES:
                yield pa.array(results, _DECODED_PAYLOAD_TYPE)
                results, buffered_bytes = [], 0
        yield pa.array(results, _DECODED_PAYLOAD_TYPE)


@cache
def _crawl_date() -> Column:
    return parse_crawl_date(F.col("warc_date"))


@cache
def _http_header_columns(lenient: bool) -> dict[str, Column]:
    head = F.col("head")
    return {
        "status": http.extract_status_code(head, lenient),
        "location": http.extract_header_value(head, "Location", lenient),
        "content_type": http.extract_header_value(head, "Content-Type", lenient),
    }


@cache
def _charset_candidates(has_page_start: bool) -> tuple[Column, Column]:
    body = F.col("body")
    page_start = F.coalesce("page_start", body) if has_page_start else body
    declared_charset = charsets.get_declared_charset(page_start, F.col("content_type"))
    return F.when(body.isNotNull(), declared_charset), F.when(
        body.isNotNull(), charsets.guess_charset(page_start)
    )


@cache
def _body_decoding_exprs() -> tuple[Column, Column]:
    body = F.col("body")
    return charsets.strip_byte_order_mark(body), charsets.needs_decoding(
        body, F.col("charset")
    )
