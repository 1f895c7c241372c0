"""Test that split and unsplit pages produce the same output. All pages are synthetic."""

import gzip
import random
import tracemalloc

import pytest

from crawlgraph.operators.events import select_errors, select_markers
from crawlgraph.plans import ingest
from crawlgraph.sources.pieces import split_page
from crawlgraph.sources.reading import ScanOptions, range_rows
from crawlgraph.sources.splitting import FULL_FILE_RANGE
from tests.helpers import (
    create_archive_catalog,
    assert_same_rows,
    http_response,
    rows,
    warc_record,
)
from tests.models import pages
from tests.test_html import FRAGMENTS

FILLERS = [
    "x" * 90,
    "<a href=/p>text</a>",
    *"<!-- --> <script> </script> <style> </style> </a> </a>".split(),
]
ANCHORS = [
    f"<a {attributes}>"
    for attributes in (
        "name=top",
        "href=/p",
        "href='//'",
        'href="#x"',
        "href=%zz href=/q",
    )
]
LONG_TEXTS = ["word " * 70, "&nbsp;" * 80, "<b>bold</b>" * 40]


def random_page(rng):
    return "".join(
        rng.choices(
            [*FRAGMENTS, *(FILLERS + ANCHORS + LONG_TEXTS) * 3], k=rng.randrange(80)
        )
    )


def iter_chunks(data, chunk_size):
    return (
        data[start : start + chunk_size] for start in range(0, len(data), chunk_size)
    )


def test_splitting_random_markup_preserves_links():
    rng, split_count = random.Random(0), 0
    for _ in range(1500):
        page = random_page(rng).encode()
        chunk_size = rng.randint(1, 60)
        pieces = split_page(iter_chunks(page, chunk_size), chunk_size)
        piece_results = [
            pages.find_links(piece.decode("latin-1"), "http://a.test")
            for piece in pieces
        ]
        expected = pages.find_links(page.decode("latin-1"), "http://a.test")
        assert [sum(part, []) for part in zip(*piece_results)] == list(expected), page
        split_count += len(piece_results) - 1
    assert split_count > 5000


def test_ingest_with_page_splitting_preserves_markers_and_errors(
    spark, tmp_path, monkeypatch
):
    def make_record(body, content_type="text/html", status="200 OK", **fields):
        return warc_record(
            payload=http_response(body, status, [f"Content-Type: {content_type}"]),
            **fields,
        )

    def collect_outputs():
        events = ingest.extract_archive_events(catalog)
        return (
            rows(select_markers(events, "path")),
            rows(select_errors(events, "path")),
            rows(ingest.archive_metrics(events)),
        )

    rng = random.Random(1)
    text = "<p>表示ソ能 ま</p><a href='/ソ'>表示</a><a href=%zz>x</a>" * 60
    encoded_records = [
        make_record(b"<meta charset=shift_jis>" + text.encode("shift_jis")),
        make_record(text.encode("gb18030"), "text/html; charset=gb18030"),
        make_record(text.encode("iso2022_jp"), "text/html; charset=ISO-2022-JP"),
        make_record(text.encode("utf-16")),
        make_record(text.encode("utf-8-sig")),
        make_record(text.encode() + b"<a href=/\xff>\xfe</a>" + text.encode()),
        make_record(b" " * 1024 + text.encode()),
        make_record(text.encode(), status="404 Not Found"),
        make_record(text.encode(), date="never"),
    ]
    archives = {
        "random": b"".join(
            make_record(random_page(rng).encode() * 2) for _ in range(150)
        ),
        "encoded": gzip.compress(b"".join(encoded_records)),
        "cut in its second page": (encoded_records[0] * 2)[:-100],
    }
    catalog = create_archive_catalog(spark, tmp_path, archives)
    unsplit_outputs = collect_outputs()
    monkeypatch.setattr(ingest, "PAGE_PIECE_BYTES", 100)
    for actual, expected in zip(collect_outputs(), unsplit_outputs):
        assert_same_rows(actual, expected)
    assert (
        ingest.extract_archive_events(catalog)
        .where("kind = 'ignored' AND path = 'encoded'")
        .count()
        > 50
    )


@pytest.mark.parametrize(
    ("opening", "filling", "closing"),
    [
        (b"", b"<p>x</p>", b""),
        (b"", b"1 < 2 ", b""),
        (b"<!--", b"<a>", b"-->"),
        (b"<script>", b"a<b;", b"</script>"),
        (b"<a name=top><pre>", b"a line of a log", b"</a>"),
        (b"<a href='#'>", b"<a href=/x>never closed", b"</a>"),
    ],
)
def test_peak_memory_is_bounded_for_large_pages(tmp_path, opening, filling, closing):
    body = (
        opening + (filling + b" " * 200) * 200_000 + closing + b"<a href=/last>last</a>"
    )
    file_size = (tmp_path / "a").write_bytes(warc_record(payload=http_response(body)))
    archive = FULL_FILE_RANGE | {
        "path": "a",
        "location": f"{tmp_path}/a",
        "size": file_size,
        "data_origin": "",
    }
    tracemalloc.start()
    match_count = sum(
        b"/last" in row.get("content", b"")
        for row in range_rows(archive, ScanOptions(piece_bytes=1 << 18))
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert match_count == 1 and peak_bytes < file_size / 2
