"""Test reports on small synthetic tables against hand-computed results."""

from crawlgraph.analytics import queries
from crawlgraph.plans.quarantine import audit_markers
from tests.helpers import assert_same_rows, link, markers, visit
from tests.odd_tables import write_tables

DAY = 86400
TIMESTAMP_IN_1971 = 400 * DAY


def test_domain_graph(spark, tmp_path):
    marker_rows = [
        link("http://www.a.co.example/1", "http://x.city.region.test", 5),
        link("http://a.co.example", "http://city.region.test", 9),
    ]
    marker_rows += [
        link("http://a.co.example", target, 7)
        for target in (
            "http://m.a.co.example",
            "http://x.y.z.region.test",
            "http://1.2.3.4",
        )
    ]
    rules = [("co.example",), ("*.region.test",), ("!city.region.test",)]
    expected = [
        ("city.region.test", 2, 2, 5, 9),
        ("y.z.region.test", 1, 1, 7, 7),
        ("1.2.3.4", 1, 1, 7, 7),
    ]
    result = queries.domain_graph(
        spark, write_tables(tmp_path, stored_markers=marker_rows, suffix_rules=rules)
    )
    assert_same_rows(result, [("a.co.example", *row) for row in expected])


def test_link_rot(spark, tmp_path):
    marker_rows = [
        link("p", target, 10)
        for target in ("alive", "moved", "dead", "unclear", "early", "never", "alive")
    ]
    marker_rows += [
        visit("alive", 10),
        visit("alive", 10, "404"),
        visit("moved", 11, "301"),
        visit("dead", 11),
        visit("dead", 12, "410"),
    ]
    marker_rows += [
        visit("unclear", 11, "500"),
        visit("early", 9),
        link("p", "dead", TIMESTAMP_IN_1971),
        link("q", "dead", TIMESTAMP_IN_1971),
    ]
    result = queries.link_rot(spark, write_tables(tmp_path, stored_markers=marker_rows))
    assert_same_rows(
        result, [(1970, 6, 1, 1, 1, 1, 2, 0.25), (1971, 1, 0, 0, 0, 0, 1, None)]
    )


def test_https_adoption(spark, tmp_path):
    marker_rows = [
        visit("http://a.test"),
        visit("http://b.test:8/x", secure=True),
        visit("http://d.test", status="404", secure=True),
    ]
    marker_rows += [
        visit(f"http://{host}.test", TIMESTAMP_IN_1971, secure=host != "d")
        for host in "abcd"
    ]
    result = queries.https_adoption(
        spark, write_tables(tmp_path, stored_markers=marker_rows)
    )
    assert_same_rows(
        result, [(1970, "test", 2, 1, 0, 0.5), (1971, "test", 4, 3, 1, 0.75)]
    )


def test_crawler_traps(spark, tmp_path):
    marker_rows = [
        link("p", f"http://a/{path}?day={n}&view={n % 2}")
        for path, count in (("trap", 20), ("fine", 19))
        for n in range(count)
    ]
    marker_rows += [visit("http://a/trap?day=0&view=0"), visit("http://a/trap?day")]
    result = queries.crawler_traps(
        spark, write_tables(tmp_path, stored_markers=marker_rows)
    )
    assert_same_rows(result, [("http://a/trap", 21, 2, "day", 21)])


def test_sitewide_links(spark, tmp_path):
    pages = [f"http://a/{n}" for n in range(5)]
    marker_rows = [visit(page, date) for page in pages for date in (1, 2)] + [
        link(page, "http://gone", 1) for page in pages
    ]
    for target, num_linking_pages in (
        ("http://a/home", 5),
        ("http://b", 4),
        ("http://c", 3),
    ):
        marker_rows += [link(page, target, 2) for page in pages[:num_linking_pages] * 2]
    result = queries.sitewide_links(
        spark, write_tables(tmp_path, stored_markers=marker_rows)
    )
    assert_same_rows(
        result, [("a", "http://a/home", 5, 5, False), ("a", "http://b", 4, 5, True)]
    )


def test_page_survival(spark, tmp_path):
    marker_rows = [visit(page) for page in "abcd"] + [
        visit("a", DAY, "404"),
        visit("a", 9 * DAY, "404"),
        visit("d", 3 * DAY, "410"),
    ]
    marker_rows += [
        visit("b", DAY, "404"),
        visit("b", 2 * DAY),
        visit("b", 2 * DAY, "404"),
        visit("c", 4 * DAY - 1),
    ]
    result = queries.page_survival(
        spark, write_tables(tmp_path, stored_markers=marker_rows)
    )
    assert_same_rows(
        result,
        [(1970, 1, 4, 1, 0, 0.75), (1970, 2, 3, 0, 1, 0.75), (1970, 3, 2, 1, 1, 0.375)],
    )


def test_invalid_marker_quarantines_entire_fetch(spark, tmp_path):
    valid_rows = [
        visit("a"),
        visit("a", status="404"),
        link("a", "x", extras="é" * 128),
    ]
    quarantined_rows = [
        visit(""),
        visit("b", status="600"),
        link("c", "x"),
        visit("d"),
        link("d", "x", extras="é" * 129),
    ]
    audit = audit_markers(markers(spark, valid_rows + quarantined_rows), str(tmp_path))
    assert_same_rows(audit.clean, valid_rows)
    violations = ["no_source", "bad_status", "no_visit", None, "bad_link"]
    assert_same_rows(
        audit.quarantine,
        [(*row, violation) for row, violation in zip(quarantined_rows, violations)],
    )
    assert_same_rows(
        audit.counts,
        [
            ("crawl", None, False, 3),
            *(("crawl", violation, True, 1) for violation in violations),
        ],
    )
