"""Test the extraction queries against plain-Python reference models on the full sample tables."""

import pytest
from crawlgraph.operators import queries
from crawlgraph.plans.queries import records_to_markers
from tests.helpers import assert_same_rows, rows, read_table_rows
from tests.models import pages, records, urls


@pytest.fixture(scope="module")
def all_records(data_dir):
    return {row["record_id"]: row for row in read_table_rows(data_dir, "warc_records")}


@pytest.fixture(scope="module")
def envelopes(all_records):
    return {
        key: records.parse_http_response(row["content"])
        for key, row in all_records.items()
        if records.is_response(row)
    }


@pytest.fixture(scope="module")
def extracted(all_records):
    return {
        key: records.extract_record_markers(row, row["data_origin"])
        for key, row in all_records.items()
    }


@pytest.fixture(scope="module")
def raw_links(data_dir):
    return {
        row["link_id"]: row | {"url": urls.sanitize(row["page_url"])}
        for row in read_table_rows(data_dir, "raw_links")
    }


def expected_markers_with_positions(page_rows, id_column, date, origin):
    return [
        (row[id_column], pos, *marker)
        for row in page_rows
        if urls.is_valid(url := urls.sanitize(row["url"]))
        for pos, marker in enumerate(
            records.page_markers(url, row["html"] or "", date, origin)[0]
        )
    ]


@pytest.fixture(scope="module")
def page_links(data_dir):
    markers = expected_markers_with_positions(
        read_table_rows(data_dir, "html_pages"), "html_id", 0, ""
    )
    return [
        (key, pos, tag, link, fragment, secure, extras)
        for key, pos, _, _, secure, _, link, fragment, tag, extras, _ in markers
        if link
    ]


def test_target_urls(spark, data_dir, all_records):
    targets = [
        (key, urls.sanitize(row["target_uri"])) for key, row in all_records.items()
    ]
    assert_same_rows(
        queries.target_url_validate(spark, data_dir),
        [(k, url, urls.is_valid(url)) for k, url in targets],
    )
    assert_same_rows(
        queries.url_normalize(spark, data_dir),
        [(k, urls.normalize(url)) for k, url in targets],
    )
    hosts = [(k, urls.reversed_host(url)) for k, url in targets if urls.is_valid(url)]
    assert_same_rows(queries.host_reverse(spark, data_dir), hosts)


def test_http_response_parsing(spark, data_dir, envelopes):
    assert_same_rows(
        queries.http_envelope(spark, data_dir),
        [(key, *fields) for key, fields in envelopes.items()],
    )


def test_html_filtering_and_decoding(spark, data_dir, envelopes):
    html_pages = [
        (k, content_type, body)
        for k, (status, _, content_type, body) in envelopes.items()
        if status == "200" and content_type[:9] == "text/html"
    ]
    assert_same_rows(
        queries.html_page_filter(spark, data_dir),
        [(key, content_type, len(body)) for key, content_type, body in html_pages],
    )
    decoded = [
        (key, *records.decode(body, content_type))
        for key, content_type, body in html_pages
    ]
    assert_same_rows(
        queries.charset_decode(spark, data_dir),
        [(k, charset, urls.drop_invalid_utf8(text)) for k, charset, text in decoded],
    )


def test_page_markers_and_redirect_targets(spark, data_dir, extracted):
    visits = [(key, *markers[-1]) for key, (markers, _) in extracted.items() if markers]
    assert_same_rows(queries.page_markers(spark, data_dir), visits)
    redirects = [
        (key, source, tag, extras)
        for key, _, _, _, source, _, _, tag, extras, _ in visits
        if extras
    ]
    assert_same_rows(queries.redirect_target(spark, data_dir), redirects)


def test_records_to_markers(spark, data_dir, extracted):
    expected = [
        (key, pos, *marker)
        for key, (markers, _) in extracted.items()
        for pos, marker in enumerate(markers)
    ]
    assert_same_rows(records_to_markers(spark, data_dir), expected)


def test_error_rows(spark, data_dir, extracted):
    expected = [
        (key, *error) for key, (_, errors) in extracted.items() for error in errors
    ]
    assert_same_rows(
        queries.error_rows(spark, data_dir).drop("OriginalMessage"), expected
    )


def test_lenient_markers(spark, data_dir, all_records):
    expected = [
        (key, pos, *marker)
        for key, row in all_records.items()
        for pos, marker in enumerate(
            records.extract_record_markers(row, row["data_origin"], lenient=True)[0]
        )
    ]
    assert_same_rows(queries.lenient_markers(spark, data_dir), expected)


def test_href_resolution(spark, data_dir, raw_links):
    def resolve_href(url, href):
        return (
            urls.resolve(urls.normalize(url), href or "")
            if urls.is_valid(url)
            else ("", "")
        )

    expected = [
        (key, *resolve_href(row["url"], row["href"])) for key, row in raw_links.items()
    ]
    assert_same_rows(queries.link_resolve(spark, data_dir), expected)
    fragments = [
        (key, resolve_href("", row["href"])[1]) for key, row in raw_links.items()
    ]
    assert_same_rows(queries.link_fragment(spark, data_dir), fragments)


def test_href_classification_and_link_markers(spark, data_dir, raw_links):
    classifications, markers, secure_flags = [], [], []
    for key, row in raw_links.items():
        tag = row["tag"]
        url = row["url"]
        source = urls.normalize(row["url"])
        href, classification, link, fragment = pages.classify_href(
            tag, row["href"], source or ""
        )
        secure = url.startswith("https") or href.startswith("https:")
        secure_flags.append((key, url.startswith("https"), secure))
        if source is not None and tag in ("a", *pages.RESOURCE_ATTRIBUTES):
            classifications.append((key, tag, href, classification))
            extras = urls.drop_invalid_utf8(
                (row["extras"] or b"")[: 256 if tag == "a" else None]
            )
            marker = (
                row["date"],
                urls.reversed_host(url),
                secure,
                source,
                link,
                fragment,
                tag,
                extras,
                row["data_origin"],
            )
            markers += [(key, *marker)] * (classification == "keep")
    assert_same_rows(queries.secure_flag(spark, data_dir), secure_flags)
    assert_same_rows(queries.href_filter(spark, data_dir), classifications)
    assert_same_rows(queries.link_markers(spark, data_dir), markers)
    expected_union = [
        row[1:] for row in markers + rows(queries.page_markers(spark, data_dir))
    ]
    assert_same_rows(queries.markers_union(spark, data_dir), expected_union)


def test_drops_invalid_utf8_from_extras(spark, data_dir, raw_links):
    raw_extras = [(key, row["extras"] or b"") for key, row in raw_links.items()]
    expected = [
        (
            key,
            urls.drop_invalid_utf8(data),
            len(data) - len(urls.drop_invalid_utf8(data).encode()),
        )
        for key, data in raw_extras
    ]
    assert_same_rows(queries.utf8_scrub(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "tags"),
    [
        (queries.extract_links, "a link script form area"),
        (queries.resource_links, "link script form area"),
        (queries.link_tag_links, "link"),
        (queries.script_links, "script"),
        (queries.form_links, "form"),
        (queries.area_links, "area"),
    ],
)
def test_link_extraction_by_tag(spark, data_dir, page_links, query, tags):
    assert_same_rows(
        query(spark, data_dir), [row for row in page_links if row[2] in tags.split()]
    )


def test_anchor_links_and_text(spark, data_dir, page_links):
    anchors = [
        (key, pos, link, fragment, text)
        for key, pos, tag, link, fragment, _, text in page_links
        if tag == "a"
    ]
    assert_same_rows(queries.anchor_links(spark, data_dir), anchors)
    texts = [(key, pos, text, len(text.encode())) for key, pos, _, _, text in anchors]
    assert_same_rows(queries.anchor_text(spark, data_dir), texts)


def test_resource_links_rejects_unknown_tag(spark, data_dir):
    with pytest.raises(ValueError, match="img"):
        queries.resource_links(spark, data_dir, ["img"])


def test_pages_to_markers(spark, data_dir):
    expected = expected_markers_with_positions(
        read_table_rows(data_dir, "pages"), "page_id", 1704067200, "pages"
    )
    assert_same_rows(queries.pages_to_markers(spark, data_dir), expected)
