"""Tests for parsing dates, HTTP headers, charsets and invalid bytes. The corrupted payloads are synthetic."""

import codecs
import random

import pytest

from crawlgraph.functions.encodings import decode_page, get_encoding_labels
from crawlgraph.operators.events import (
    Rules,
    select_errors,
    select_markers,
    extract_record_events,
    extract_visit_markers,
)
from crawlgraph.operators.links import scrub_invalid_utf8
from crawlgraph.operators.responses import (
    decode_bodies,
    parse_http_responses,
    with_crawl_date,
)
from tests.helpers import assert_same_rows, http_response, rows
from tests.models import records as model

REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
RECORD_SCHEMA = (
    "id long, data_origin string, warc_type string, warc_content_type string, warc_date string, target_uri string, "
    "content binary"
)

DATE_CASES = {
    "2019-07-27T12:00:00.987+02:00": 1564221600,
    "2024-02-29T00:00:00Z": 1709164800,
    "1969-12-31T23:59:59.9Z": -1,
    "1970-01-01T00:00:00-23:59": 86340,
    "0000-01-01T00:00:00Z": -62167219200,
    **dict.fromkeys(
        [
            "2023-02-29T00:00:00Z",
            "2024-01-01T24:00:00Z",
            "2024-01-01T00:00:60Z",
            "2024-01-01t00:00:00Z",
        ]
    ),
    **dict.fromkeys(
        [
            "2024-01-01T00:00:00",
            "2024-01-01T00:00:00Z\n",
            "2024-01-01T00:00:00+0100",
            "2019-07-27",
            "",
            None,
        ]
    ),
}

PADDING = b" " * 1024
DECODING_CASES = [
    ("text/html; charset=iso-8859-1", b"\x80\xe9\x81", "windows-1252", "€é\x81"),
    ('text/html; Charset="KOI8-R"', b"\xc4\xc1", "koi8-r", "да"),
    (
        "text/html; charset=koi8-r",
        codecs.BOM_UTF8 + b"\xc3\xa9\xff",
        "utf-8",
        "é" + REPLACEMENT_CHAR,
    ),
    ("text/html", codecs.BOM_LE + b"a\0", "utf-16le", "a"),
    ("text/html; charset=utf-16", b"a\0", "utf-16le", "a"),
    (
        "text/html; charset=none",
        b"<META CHARSET=x-sjis>\x90\xce",
        "shift_jis",
        "<META CHARSET=x-sjis>石",
    ),
    (
        "text/html",
        b"<meta charset=no><meta charset=utf-16>",
        "utf-8",
        "<meta charset=no><meta charset=utf-16>",
    ),
    (
        "text/html",
        b"<!-- <meta charset=koi8-r> -->\xe9 ",
        "windows-1252",
        "<!-- <meta charset=koi8-r> -->é ",
    ),
    (
        "text/html",
        b"<meta name=x content='charset=gbk'>",
        "windows-1252",
        "<meta name=x content='charset=gbk'>",
    ),
    (
        "text/html",
        PADDING + b"<meta charset=utf-8>",
        "windows-1252",
        " " * 1024 + "<meta charset=utf-8>",
    ),
    ("text/html", b"\xc3\xa9" + PADDING + b"\xffx", "utf-8", "é" + " " * 1024 + "x"),
    ("text/html", PADDING[1:] + b"\xc3\xa9", "windows-1252", " " * 1023 + "Ã©"),
    (
        "text/html",
        b"\xc3\xa9" + PADDING[3:] + b"\xc3\xa9",
        "utf-8",
        "é" + " " * 1021 + "é",
    ),
    ("text/html; charset=hz-gb-2312", b"abc", "replacement", REPLACEMENT_CHAR),
    ("text/html", b"", "windows-1252", ""),
]


def random_bytes(seed, fragments, count, length):
    rng = random.Random(seed)
    return list(
        {
            b"".join(rng.choices(fragments, k=rng.randrange(length)))
            for _ in range(count)
        }
    )


def test_crawl_dates(spark):
    assert (
        dict(
            rows(
                with_crawl_date(
                    spark.createDataFrame(
                        [(text,) for text in DATE_CASES], "warc_date string"
                    )
                )
            )
        )
        == DATE_CASES
    )


def test_scrubbing_removes_only_invalid_utf8_bytes(spark):
    fragments = [
        bytes([byte])
        for byte in b"a\0zr\x80\x90\xa0\xbd\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xff"
    ] + [REPLACEMENT_CHAR.encode()]
    values = random_bytes(1, fragments, 30_000, 8)
    df = spark.createDataFrame([(value,) for value in [*values, None]], "data binary")
    cleaned = {value: value.decode("utf-8", "ignore") for value in values}
    expected = [
        (value, text, len(value) - len(text.encode()))
        for value, text in cleaned.items()
    ]
    assert_same_rows(scrub_invalid_utf8(df, "data"), [*expected, (None, "", 0)])


@pytest.mark.parametrize("lenient", [False, True])
def test_random_http_headers_match_reference_model(spark, lenient):
    fragments = [
        b"\r\n",
        b"\r\n",
        b"\n",
        b"\r",
        b" ",
        b"\t",
        b"x",
        b"\xff",
        b"\xc3\xa9",
        b"\xe2",
        b"\x85",
        b"HTTP/",
    ]
    fragments += [
        b"HTTP/1.1 200",
        b"\nHTTP/2 404",
        b"\nLocation:",
        b"\r\nlocation: ",
        b"\nContent-Type:",
        b"Content-Type: ",
    ]
    payloads = random_bytes(2, fragments, 20_000, 12)
    df = spark.createDataFrame(
        [(payload, payload) for payload in payloads], "key binary, content binary"
    )
    assert_same_rows(
        parse_http_responses(df, lenient),
        [
            (payload, *model.parse_http_response(payload, lenient))
            for payload in payloads
        ],
    )


def test_charset_precedence(spark):
    cases = [(case_id, *case[:2]) for case_id, case in enumerate(DECODING_CASES)]
    decoded_df = decode_bodies(
        spark.createDataFrame(cases, "id long, content_type string, body binary")
    )
    assert rows(decoded_df.orderBy("id").select("charset", "html")) == [
        case[2:] for case in DECODING_CASES
    ]


@pytest.mark.parametrize(
    ("charset", "body", "text"),
    [
        ("gbk", b"\x80\x81<\x81\xffa", f"€{REPLACEMENT_CHAR}<{REPLACEMENT_CHAR}a"),
        (
            "shift_jis",
            b"\x85\x80a\xfd\x81<",
            f"{REPLACEMENT_CHAR}a{REPLACEMENT_CHAR}{REPLACEMENT_CHAR}<",
        ),
        ("euc-jp", b"\xa4<\xa4", f"{REPLACEMENT_CHAR}<{REPLACEMENT_CHAR}"),
        ("windows-1253", b"\x81\xaa", f"\x81{REPLACEMENT_CHAR}"),
    ],
)
def test_invalid_sequence_yields_one_replacement_char_and_preserves_markup(
    charset, body, text
):
    assert decode_page(body, charset, guessed=False) == text


def test_every_encoding_decodes_all_byte_values():
    assert len(get_encoding_labels()) == 228
    for charset in set(get_encoding_labels().values()):
        assert decode_page(bytes(range(256)) * 2, charset, guessed=False).encode()


@pytest.mark.parametrize("lenient", [False, True])
def test_edge_case_records_match_reference_model(spark, lenient):
    utf8_prefix = "é".encode() + PADDING
    invalid_utf8_html = (
        b'<a href="//H\xff.test/\xe9?k\xe9=\xe9#\xc3%a9\xff">'
        + b"\xff" * 250
        + b"abcdefgh</a><a href=%\xe9></a>"
    )
    payloads = [
        http_response(
            utf8_prefix
            + invalid_utf8_html
            + b"<area href='mailto:\xe9x' alt='\xe9\xef\xb7\x9041'>"
        ),
        http_response(
            invalid_utf8_html, headers=["Content-Type: text/html; charset=utf-8"]
        ),
        http_response(b"<a href=x>t</a>", headers=["content-type: TEXT/HTML"]),
        http_response(
            b"<a href=x>t</a>", headers=["Content-Type:text/html", "Location: /n"]
        ),
        http_response(
            b"<a href=x>t</a>",
            "301 Moved",
            ["Location:  n/#f ", "Content-Type: text/html"],
        ),
        http_response(b"", "404", ["Location: %zz"]),
        http_response(b"", "302", ["Location:  "]),
        b"",
    ]
    record_types = [
        ("response", "application/http"),
        ("request", "application/http"),
        ("response", None),
        (None, None),
    ]
    records = [
        ("crawl", *record_type, date, url, payload)
        for record_type in record_types
        for date in ("2024-01-01T00:00:00Z", "2024", None)
        for url in (
            " https://u@WWW.A.test:443/dir/\n",
            "HTTPS://a.test",
            "http://a b/",
            None,
        )
        for payload in payloads
    ]
    records_df = spark.createDataFrame(
        [(record_id, *record) for record_id, record in enumerate(records)],
        RECORD_SCHEMA,
    )
    expected = {
        row.id: model.extract_record_markers(row.asDict(), "crawl", lenient)
        for row in records_df.collect()
    }
    rules = Rules(lenient, lenient)
    events_df = extract_record_events(records_df, ["id"], rules)
    assert_same_rows(
        select_markers(events_df, "id", "pos"),
        [
            (key, pos, *marker)
            for key, (markers, _) in expected.items()
            for pos, marker in enumerate(markers)
        ],
    )
    assert_same_rows(
        select_errors(events_df, "id").drop("OriginalMessage"),
        [(key, *error) for key, (_, errors) in expected.items() for error in errors],
    )
    assert_same_rows(
        extract_visit_markers(records_df, ["id"], rules),
        [(key, *markers[-1]) for key, (markers, _) in expected.items() if markers],
    )
