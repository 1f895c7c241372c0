"""Jobs over the whole link store must shuffle non-skewed pages' markers once and split hot keys. Data is synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from crawlgraph import runtime
from crawlgraph.analytics.history import sequence_captures, link_churn, link_lifetimes
from crawlgraph.operators import skew
from crawlgraph.plans.link_store import LinkStore, compact_markers
from crawlgraph.runtime import materialize, settings
from crawlgraph.sources.tables import load_markers
from tests.helpers import assert_same_rows, get_final_plan, link, markers, visit
from tests.test_against_sql import run_sql

PAGES = [f"http://p{i}.test" for i in range(20)]
# Each page is captured three times, with one of its three links replaced between captures.
STORED_MARKERS = [
    row
    for page in PAGES
    for date in range(3)
    for row in (
        visit(page, date),
        *(link(page, f"http://t{date + i}.test", date) for i in range(3)),
    )
]
# One page with duplicates, an empty capture, a non-200 status and a link without a visit, plus rows with nulls.
EDGE_CASE_MARKERS = [
    *(visit("p", date) for date in (1, 1, 2, 3, 5, 6, None)),
    visit("p", 4, "404"),
    visit("p", 7, None),
    *(link("p", "to", date) for date in (1, 1, 3, 4, 5, 7, 8, None)),
    link("p", "untagged", 6, tag=None),
    link("p", None, 2),
    *(row for date in (1, 2) for row in (visit(None, date), link(None, "to", date))),
]


def get_shuffles(df):
    """Execute ``df`` and return the partitioning type and key columns of each shuffle in its final plan."""
    exchanges = re.findall(r"\bExchange (\w+)partitioning\((.*)", get_final_plan(df))
    return [
        (partitioning, *re.findall(r"(\w+)#\d+", columns))
        for partitioning, columns in exchanges
    ]


def read_column_by_file(store_path, column):
    return [
        pq.ParquetFile(file).read()[column].to_pylist()
        for file in store_path.rglob("data_origin=*/*.parquet")
    ]


@pytest.fixture
def added(monkeypatch):
    """Record the DataFrames passed to ``LinkStore.add`` during the test."""
    added_dfs, original_add = [], LinkStore.add
    monkeypatch.setattr(
        LinkStore,
        "add",
        lambda store, df: added_dfs.append(df) or original_add(store, df),
    )
    return added_dfs


@pytest.fixture
def shuffles_of(spark, monkeypatch):
    """Provide a function that runs a report with auto-broadcast disabled and returns its rows and all its shuffles."""

    def run_report(report, rows):
        markers_df = materialize(markers(spark, rows))
        shuffles = []
        original_save = runtime.save_table
        monkeypatch.setattr(
            runtime,
            "save_table",
            lambda df, path: shuffles.extend(get_shuffles(df))
            or original_save(df, path),
        )
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            result_df = report(markers_df)
            return result_df.collect(), shuffles + get_shuffles(result_df)

    return run_report


def test_compaction_shuffles_non_skewed_fetches_once(spark, added, tmp_path):
    assert_same_rows(
        compact_markers(
            materialize(markers(spark, STORED_MARKERS * 2)), f"{tmp_path}/store"
        ),
        STORED_MARKERS,
    )
    assert_same_rows(added[0], STORED_MARKERS)
    assert get_shuffles(added[0]) == [
        ("range", "data_origin", "source_host", "source", "date")
    ]


def test_compaction_puts_fetch_level_columns_first_in_shuffle(
    spark, added, tmp_path, capsys
):
    compacted_df = compact_markers(
        materialize(markers(spark, STORED_MARKERS * 2)), f"{tmp_path}/store"
    )
    added[0].explain("formatted")
    (shuffle_input,) = re.findall(
        r"Input \[9\]: (.*)\nArguments: rangepartitioning", capsys.readouterr().out
    )
    columns = re.findall(r"(\w+)#\d+", shuffle_input)
    assert columns[:4] == ["data_origin", "source_host", "source", "date"]
    assert columns[-2:] == ["link", "extras"]
    assert compacted_df.columns == markers(spark, []).columns


def test_compaction_splits_large_fetch_across_files(spark, tmp_path):
    hot_markers = [visit("hot"), *[link("hot", "again")] * 95]
    compacted_df = compact_markers(
        markers(spark, (STORED_MARKERS + hot_markers) * 2),
        f"{tmp_path}/store",
        copies_per_task=10,
    )
    assert_same_rows(compacted_df, STORED_MARKERS + hot_markers)
    assert (
        sum("hot" in sources for sources in read_column_by_file(tmp_path, "source")) > 1
    )


def test_compacted_files_are_range_partitioned_by_host(spark, tmp_path):
    input_rows = [
        link(page, "target", host=f"test.{-i % 7}") for i, page in enumerate(PAGES)
    ]
    compact_markers(markers(spark, input_rows), f"{tmp_path}/store")
    hosts_by_file = read_column_by_file(tmp_path, "source_host")
    assert len(hosts_by_file) > 1
    assert [host for hosts in sorted(hosts_by_file) for host in hosts] == sorted(
        row[1] for row in input_rows
    )


@pytest.mark.parametrize("copies_per_task", [2, 100])
def test_compaction_edge_cases(spark, tmp_path, copies_per_task):
    copies_before_and_after = {
        # A fetch's load count applies to all of its hosts and comes from its most duplicated capture.
        visit("hosts", host="test.a"): (2, 1),
        link("hosts", "to", host="test.b"): (4, 2),
        link("hosts", "to", host=None): (3, 2),
        visit("twins"): (2, 1),
        visit("twins", secure=True): (3, 1),
        link("twins", "to"): (7, 3),
        link("twins", "to", extras=None): (3, 1),
        link("twins", None): (6, 2),
        # Duplicate visits with a non-200 status or a null key do not indicate a duplicate load.
        visit("gone", status="404"): (2, 1),
        visit("gone", status=None): (2, 1),
        link("gone", "to"): (2, 2),
        visit(None): (2, 1),
        link(None, "to"): (2, 2),
        visit("undated", None): (2, 1),
        link("undated", "to", None): (2, 2),
    }
    input_rows, expected = (
        [
            row
            for row, counts in copies_before_and_after.items()
            for _ in range(counts[i])
        ]
        for i in (0, 1)
    )
    input_rows += [visit("stray", origin=None), link("stray", "to", origin=None)] * 2
    expected += [visit("stray", origin=""), *[link("stray", "to", origin="")] * 2]
    assert_same_rows(
        compact_markers(
            markers(spark, input_rows), f"{tmp_path}/store", copies_per_task
        ),
        expected,
    )


def test_lifetimes_shuffle_non_skewed_pages_by_page_only(shuffles_of):
    actual, shuffles = shuffles_of(link_lifetimes, STORED_MARKERS)
    runs = [
        (0, 0, 1, 1),
        (0, 1, 2, 2),
        (0, 2, 3, None),
        (1, 2, 2, None),
        (2, 2, 1, None),
    ]
    assert_same_rows(
        actual,
        [
            (page, f"http://t{n}.test", *run)
            for page in PAGES
            for n, run in enumerate(runs)
        ],
    )
    assert not [shuffle for shuffle in shuffles if "link" in shuffle]


def test_lifetimes_order_non_skewed_captures_with_one_shuffle(shuffles_of):
    _, shuffles = shuffles_of(link_lifetimes, STORED_MARKERS)
    # One shuffle to order the captures, plus one per side to co-partition captures and links.
    assert [shuffle for shuffle in shuffles if "source" in shuffle] == [
        ("hash", "source")
    ] * 3


@pytest.mark.parametrize("hot", [False, True])
def test_sequence_captures_edge_cases(spark, hot):
    distant_date = 10**9
    result_df = sequence_captures(
        markers(
            spark,
            [*EDGE_CASE_MARKERS, visit("", -distant_date), visit("", distant_date)],
        ),
        hot,
    )
    columns = ["source", "date", "ordinal", "previous_date", "next_date"]
    # The capture with a null date is dropped but still takes the first ordinal.
    page_sequence = [
        (1, 1, None, 2),
        (2, 2, 1, 3),
        (3, 3, 2, 5),
        (5, 4, 3, 6),
        (6, 5, 5, None),
    ]
    assert result_df.dtypes == [
        ("source", "string"),
        *((name, "bigint") for name in columns[1:]),
    ]
    assert_same_rows(
        result_df,
        [
            ("", -distant_date, 0, None, distant_date),
            ("", distant_date, 1, -distant_date, None),
            *(("p", *row) for row in page_sequence),
        ],
    )
    assert_same_rows(sequence_captures(markers(spark, []), hot), [])


def test_lifetimes_partition_hot_page_by_link(shuffles_of, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    actual, shuffles = shuffles_of(
        link_lifetimes,
        [*STORED_MARKERS, visit("hot"), *(link("hot", page) for page in PAGES)],
    )
    assert_same_rows(
        [row for row in actual if row.source == "hot"],
        [("hot", page, 0, 0, 1, None) for page in PAGES],
    )
    assert ("hash", "source", "link", "_part") in shuffles


@pytest.mark.parametrize("hot_key_rows", [0, 100])
def test_lifetimes_edge_cases(spark, monkeypatch, hot_key_rows):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    expected = [
        ("p", "to", 1, 1, 1, 2),
        ("p", "to", 3, 5, 2, 6),
        ("p", "untagged", 6, 6, 1, None),
    ]
    assert_same_rows(link_lifetimes(markers(spark, EDGE_CASE_MARKERS)), expected)


def test_churn_shuffles_non_skewed_pages_by_page_only(shuffles_of):
    actual, shuffles = shuffles_of(link_churn, STORED_MARKERS)
    assert_same_rows(
        actual,
        [(page, date, date - 1, 1, 1, 2, 0.5) for page in PAGES for date in (1, 2)],
    )
    assert not [shuffle for shuffle in shuffles if "link" in shuffle]


def test_churn_orders_non_skewed_captures_without_shuffling_by_day(shuffles_of):
    _, shuffles = shuffles_of(link_churn, STORED_MARKERS)
    assert {shuffle for shuffle in shuffles if "source" in shuffle} == {
        ("hash", "source")
    }


def test_churn_partitions_hot_page_by_link(shuffles_of, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    hot_markers = [
        visit("hot"),
        visit("hot", 1),
        *(link("hot", page) for page in PAGES),
    ]
    actual, shuffles = shuffles_of(link_churn, STORED_MARKERS + hot_markers)
    assert_same_rows(
        [row for row in actual if row.source == "hot"],
        [("hot", 1, 0, 0, len(PAGES), 0, 1.0)],
    )
    assert ("hash", "source", "date", "link") in shuffles


@pytest.mark.parametrize("hot_key_rows", [0, 100])
def test_churn_edge_cases(spark, monkeypatch, hot_key_rows):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    expected = [
        (2, 1, 0, 1, 0, 1.0),
        (3, 2, 1, 0, 0, 1.0),
        (5, 3, 0, 0, 1, 0.0),
        (6, 5, 1, 1, 0, 1.0),
    ]
    assert_same_rows(
        link_churn(markers(spark, EDGE_CASE_MARKERS)), [("p", *row) for row in expected]
    )


@pytest.mark.parametrize("report", [link_lifetimes, link_churn])
def test_mixed_hot_and_non_skewed_pages_match_reference_sql(
    spark, odd_dir, monkeypatch, report
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    assert_same_rows(
        report(load_markers(spark, odd_dir)), run_sql(report.__name__, odd_dir)[1]
    )
