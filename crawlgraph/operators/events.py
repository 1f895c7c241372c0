"""Single-pass extraction of *events* from records or pages.

An event is a link marker, a visit marker or an error, as indicated by ``kind``. Each input row is
parsed once and exploded by one generator, with no shuffle; ``select_markers`` and ``select_errors``
then derive both outputs from the same result. ``pos`` is the zero-based index of a marker within its
input row: links come first, in document order, followed by the visit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgraph.functions import codings, links
from crawlgraph.functions.charsets import strip_raw_bytes
from crawlgraph.functions.encodings import RAW_BYTE_MARKER
from crawlgraph.functions.html import ANCHOR_TEXT_BYTES
from crawlgraph.functions.http import is_html_page
from crawlgraph.functions.text import bind, trim_space, unescape_bytes
from crawlgraph.functions.urls import is_url, resolve_url, restore_percent_escapes
from crawlgraph.operators.planning import restored, backup_columns
from crawlgraph.operators.responses import (
    filter_valid_responses,
    decode_bodies,
    is_http_response,
    parse_http_responses,
    unpack_bodies,
    with_crawl_date,
)
from crawlgraph.operators.urls import link_target, with_base_url, with_source_columns
from crawlgraph.schema import (
    BAD_DATE,
    BAD_LINK,
    BAD_URL,
    BROKEN_BODY,
    ERROR_COLUMNS,
    ERROR_SCHEMA,
    MARKER_COLUMNS,
    UNSUPPORTED_CODING,
)

# Event kinds. An input row that produces neither a marker nor an error emits one IGNORED event.
LINK = "link"
VISIT = "visit"
ERROR = "error"
IGNORED = "ignored"

# Verdict of the sentinel tag appended to a page's tags to emit an error when its body could not be decoded.
_STILL_ENCODED = "still packed"


@dataclass(frozen=True)
class Rules:
    """Options that override the default extraction rules of the link store.

    ``lenient_headers`` accepts HTTP headers with any case and whitespace, and status lines such as
    ``HTTP/2 200``. ``original_base`` resolves hrefs against the page URL as fetched instead of the
    normalized URL, so that ``x.html`` on the page ``/dir/`` resolves to ``/dir/x.html`` and not ``/x.html``.
    ``unpack_bodies`` dechunks and decompresses bodies, so that encoded and unencoded pages yield the same links.
    """

    lenient_headers: bool = False
    original_base: bool = False
    unpack_bodies: bool = False


LINK_STORE_RULES = Rules()


def extract_record_events(
    records: DataFrame, keep: Sequence[str] = (), rules: Rules = LINK_STORE_RULES
) -> DataFrame:
    """Extract events from archive records, passing through the columns listed in ``keep``.

    ``records`` must have ``warc_type``, ``warc_content_type``, ``warc_date``, ``target_uri``, ``content``
    and ``data_origin``. Archive scans add optional columns: ``damage`` is also reported as an error, bodies with
    ``packing`` are not unpacked again, and continuation rows (``is_sequel``) emit only the events from their tags.
    """
    pages = _validate_and_decode_records(backup_columns(records, keep), rules)
    if "damage" in records.columns:
        pages = pages.withColumn("reject", F.coalesce("damage", "reject"))
    if "is_sequel" in records.columns:
        is_first = ~F.col("is_sequel").eqNullSafe(True)
        pages = pages.withColumns(
            {
                name: F.when(is_first, F.col(name))
                for name in ("accepted", "reject", "packing")
            }
        )
    return _explode_events(
        pages.withColumn("redirect", _redirect_href()), keep, rules, rules.unpack_bodies
    )


def extract_record_targets(
    records: DataFrame, keep: Sequence[str] = (), rules: Rules = LINK_STORE_RULES
) -> DataFrame:
    """Return one row per record that produces a visit, with its link marker targets in the ``links`` array."""
    pages = with_base_url(
        _validate_and_decode_records(backup_columns(records, keep), rules).where(
            "accepted"
        ),
        rules.original_base,
    )

    def resolve_target(link_tag: Column) -> Column:
        resolved = bind(
            _escape_raw_bytes(link_tag["href"]),
            lambda href: resolve_url(F.col("base"), href),
        )
        return bind(resolved, lambda url: strip_raw_bytes(url, F.col("marked")))

    valid_tags = F.filter(
        _link_tags(), lambda link_tag: link_tag["verdict"] == links.KEEP
    )
    return pages.select(
        *restored(keep), F.transform(valid_tags, resolve_target).alias("links")
    )


def extract_page_events(
    pages: DataFrame,
    date: Column,
    data_origin: Column,
    keep: Sequence[str] = (),
    rules: Rules = LINK_STORE_RULES,
) -> DataFrame:
    """Extract events from decoded pages (``url``, ``html``), treating each as fetched with status 200."""
    fetch_columns = {
        "date": date.cast("long"),
        "data_origin": data_origin,
        "status": F.lit("200"),
        "redirect": F.lit(None).cast("string"),
        "accepted": F.lit(True),
        "reject": F.lit(None).cast(ERROR_SCHEMA),
        "marked": F.lit(False),
    }
    valid_pages = with_source_columns(backup_columns(pages, keep), "url").where(
        F.col("source").isNotNull()
    )
    return _explode_events(valid_pages.withColumns(fetch_columns), keep, rules)


def extract_visit_markers(
    records: DataFrame, keep: Sequence[str] = (), rules: Rules = LINK_STORE_RULES
) -> DataFrame:
    """Return only the visit markers of :func:`extract_record_events`, without decoding or scanning any page."""
    responses = with_base_url(
        parse_http_responses(filter_valid_responses(records), rules.lenient_headers),
        rules.original_base,
    )
    empty = F.lit("")
    marker_columns = {
        "link": empty,
        "fragment": empty,
        "tag": F.col("status"),
        "extras": F.coalesce(link_target()["link"], empty),
    }
    return (
        responses.withColumn("cleaned", _redirect_href())
        .withColumns(marker_columns)
        .select(*keep, *MARKER_COLUMNS)
    )


def select_markers(events: DataFrame, *keep: str | Column) -> DataFrame:
    """Select the link and visit markers from ``events``."""
    return events.where(F.col("kind").isin(LINK, VISIT)).select(*keep, *MARKER_COLUMNS)


def select_errors(events: DataFrame, *keep: str | Column) -> DataFrame:
    """Select the error log entries from ``events``."""
    return events.where(F.col("kind") == ERROR).select(*keep, "error.*")


def _validate_and_decode_records(records: DataFrame, rules: Rules) -> DataFrame:
    """Add the ``accepted`` flag and ``reject`` error to each record, and decode the accepted HTML pages."""
    if rules.unpack_bodies and "packing" not in records.columns:
        records = unpack_bodies(records)
    validated = with_source_columns(with_crawl_date(records), "target_uri").withColumns(
        _record_validation_columns()
    )
    is_page = F.col("accepted") & is_html_page(
        F.col("status"), F.col("content_type"), rules.lenient_headers
    )
    responses = parse_http_responses(validated, rules.lenient_headers).withColumn(
        "body", F.when(is_page, F.col("body"))
    )
    return decode_bodies(responses, keep_raw_bytes=True)


def _explode_events(
    pages: DataFrame, keep: Sequence[str], rules: Rules, has_packing: bool = False
) -> DataFrame:
    """Explode each row into its links, then one row-level event (where ``found`` is null), then its other errors.

    Links and redirects are both resolved after the explode, so queries that do not use targets skip URL resolution.
    """
    pages_with_tags = with_base_url(pages, rules.original_base).withColumn(
        "tags", _link_tags()
    )
    exploded = pages_with_tags.select(
        "*", _explode_events_expr(has_packing)
    ).withColumn("cleaned", _event_href())
    return exploded.withColumns(link_target()).select(
        *restored(keep), "pos", *_event_columns(has_packing)
    )


def _error_struct(
    source_page: Column, error_type: str, message: Column, explanation: str
) -> Column:
    values = (source_page, F.lit(error_type), message, F.lit(explanation))
    return F.struct(*(value.alias(name) for name, value in zip(ERROR_COLUMNS, values)))


@cache
def _record_validation_columns() -> dict[str, Column]:
    empty_source = F.lit("")
    is_bad_date = F.col("date").isNull()
    is_bad_url = F.col("source").isNull()
    date_error = _error_struct(
        empty_source,
        BAD_DATE,
        F.coalesce("warc_date", F.lit("")),
        "not an RFC 3339 date and time",
    )
    url_error = _error_struct(
        empty_source, BAD_URL, F.col("url"), "the target URI does not parse"
    )
    record_error = F.when(is_bad_date, date_error).when(is_bad_url, url_error)
    return {
        "accepted": is_http_response() & ~is_bad_date & ~is_bad_url,
        "reject": F.when(is_http_response(), record_error),
    }


@cache
def _redirect_href() -> Column:
    location = F.col("location")
    href = bind(trim_space(location), lambda trimmed: F.when(is_url(trimmed), trimmed))
    return F.when(
        F.col("source").isNotNull() & (F.col("status") != "200") & (location != ""),
        href,
    )


@cache
def _link_tags() -> Column:
    return links.extract_page_links(F.coalesce("html", F.lit("")), F.col("base"))


@cache
def _explode_events_expr(has_packing: bool) -> Column:
    def filter_by_verdict(verdict: str) -> Column:
        return F.filter("tags", lambda link_tag: link_tag["verdict"] == verdict)

    tag_arrays = [
        F.array_append(filter_by_verdict(links.KEEP), F.lit(None)),
        filter_by_verdict(links.LOG),
    ]
    if has_packing:
        sentinel_tag = links.make_tag_struct(*map(F.lit, ("", "", "", _STILL_ENCODED)))
        has_decoding_error = F.col("accepted") & F.col("packing").isin(
            codings.BROKEN, codings.UNSUPPORTED
        )
        tag_arrays.append(F.filter(F.array(sentinel_tag), lambda _: has_decoding_error))
    return F.posexplode(F.concat(*tag_arrays)).alias("pos", "found")


def _escape_raw_bytes(href: Column) -> Column:
    return F.when(
        F.col("marked"), restore_percent_escapes(href, RAW_BYTE_MARKER)
    ).otherwise(href)


@cache
def _event_href() -> Column:
    link_tag = F.col("found")
    return F.when(link_tag.isNull(), F.col("redirect")).when(
        link_tag["verdict"] == links.KEEP, _escape_raw_bytes(link_tag["href"])
    )


def _body_decoding_error() -> Column:
    source, url = F.col("source"), F.col("url")
    malformed_error = _error_struct(
        source, BROKEN_BODY, url, "a layer is malformed or cut short"
    )
    unsupported_error = _error_struct(
        source, UNSUPPORTED_CODING, url, "only chunked, gzip and deflate are undone"
    )
    return F.when(F.col("packing") == codings.BROKEN, malformed_error).otherwise(
        unsupported_error
    )


@cache
def _event_columns(has_packing: bool) -> tuple[Column, ...]:
    link_tag, record_error, has_raw_bytes, target = (
        F.col(name) for name in ("found", "reject", "marked", "link")
    )
    tag_name, href = link_tag["tag"], link_tag["href"]
    is_link = link_tag["verdict"] == links.KEEP

    def format_description(text: Column) -> Column:
        text_bytes = F.when(
            has_raw_bytes, unescape_bytes(text, RAW_BYTE_MARKER)
        ).otherwise(text.cast("binary"))
        needs_formatting = has_raw_bytes | (F.octet_length(text) > ANCHOR_TEXT_BYTES)
        return F.when(
            needs_formatting, links.format_extras(tag_name, text_bytes)
        ).otherwise(text)

    description = bind(
        links.extract_link_description(tag_name, link_tag["markup"]), format_description
    )
    link_error = _error_struct(
        F.col("source"),
        BAD_LINK,
        strip_raw_bytes(href, has_raw_bytes),
        "the href does not resolve",
    )
    error = F.when(link_tag["verdict"] == links.LOG, link_error)
    if has_packing:
        error = error.when(
            link_tag["verdict"] == _STILL_ENCODED, _body_decoding_error()
        )
    kind = (
        F.when(is_link, LINK)
        .when(link_tag.isNotNull() | record_error.isNotNull(), ERROR)
        .when(F.col("accepted"), VISIT)
    )
    columns = {
        "kind": kind.otherwise(IGNORED),
        "date": F.col("date"),
        "source_host": F.col("source_host"),
        "secure": F.when(
            is_link, links.is_secure_link(F.col("secure"), href)
        ).otherwise(F.col("secure")),
        "source": F.col("source"),
        "link": F.when(is_link, strip_raw_bytes(target, has_raw_bytes)).otherwise(""),
        "fragment": F.when(is_link, F.col("fragment")).otherwise(""),
        "tag": F.coalesce(tag_name, "status"),
        "extras": F.when(is_link, description).otherwise(F.coalesce(target, F.lit(""))),
        "data_origin": F.col("data_origin"),
        "error": error.otherwise(record_error),
    }
    return tuple(value.alias(name) for name, value in columns.items())
