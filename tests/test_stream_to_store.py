"""Tests for streaming into a link store and processing arrival list backlogs. All archives are synthetic."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from crawlgraph.cli import main
from crawlgraph.plans.link_store import LinkStore
from crawlgraph.plans.queries import warc_to_markers
from crawlgraph.runtime import run_concurrently
from crawlgraph.schema import MARKER_COLUMNS
from crawlgraph.sources.versions import Versions
from crawlgraph.streaming.arrivals import (
    ArrivalReader,
    process_available_arrivals,
    read_arrivals,
)
from crawlgraph.streaming.ingest import metrics_path
from crawlgraph.streaming.progress import build_batch_report
from crawlgraph.streaming.queries import stream_store_ingest
from tests.helpers import assert_same_rows, rows, warc_record, write_files

SOUND = warc_record()
REJECTED = warc_record(date="never")
WATCH_COMMAND = (
    "watch @lists @store crawl @checkpoint --lists --lists-per-batch 1 --to-store"
)


@pytest.fixture
def store(spark, tmp_path):
    return LinkStore(spark, f"{tmp_path}/store")


def run(folder, command):
    assert main(command.replace("@", f"{folder}/").split()) == 0


def announce(folder, *arrival_lists):
    """Write one numbered arrival list per string, treating each character as an archive name."""
    contents = (
        "".join(f"{folder}/{name}\n" for name in names).encode()
        for names in arrival_lists
    )
    write_files(
        folder / "lists",
        {str(number): content for number, content in enumerate(contents, 1)},
    )


def count_markers_by_archive(store):
    return dict(rows(store.markers(archive="string").groupBy("archive").count()))


def test_duplicate_arrivals_of_an_archive_are_stored_once(spark, store, tmp_path):
    write_files(tmp_path, {"a": SOUND + REJECTED, "b": SOUND * 2})
    announce(tmp_path, "aa", "", "abc")
    run(tmp_path, WATCH_COMMAND)
    assert store.versions.newest() == 2
    assert count_markers_by_archive(store) == {"a": 2, "b": 4}
    errors_df = store.errors().select("archive", "ErrorType")
    assert_same_rows(errors_df, [("a", "Date parsing error"), ("c", "File not found")])
    report_df = build_batch_report(spark, metrics_path(f"{tmp_path}/checkpoint"))
    counts_df = report_df.select(
        "batch", "archives", "records", "link_markers", "end_offset"
    )
    assert_same_rows(
        counts_df, [(0, 1, 2, 1, '{"lists": 1}'), (2, 3, 4, 3, '{"lists": 3}')]
    )


def test_batch_commits_exactly_once_with_crash_before_or_after_commit(
    spark, store, tmp_path, monkeypatch
):
    write_files(tmp_path, {"a": SOUND, "b": SOUND})
    announce(tmp_path, "a", "b")

    def crash_after(step):
        def crash(*args):
            step(*args)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(Versions, "append", crash)
            run(tmp_path, WATCH_COMMAND)

    crash_after(lambda *_: None)
    assert store.versions.newest() == 0
    crash_after(Versions.append)
    assert count_markers_by_archive(store) == {"a": 2}
    run(tmp_path, "withdraw @store crawl")
    run(tmp_path, WATCH_COMMAND)
    assert count_markers_by_archive(store) == {"b": 2} and store.versions.newest() == 3
    report_df = build_batch_report(spark, metrics_path(f"{tmp_path}/checkpoint"))
    assert_same_rows(report_df.select("batch", "records"), [(0, 1), (1, 1)])


def test_concurrent_streams_write_to_same_store(spark, store, tmp_path):
    write_files(tmp_path, {"a": SOUND, "inbox/b": SOUND * 2})
    announce(tmp_path, "a")
    commands = WATCH_COMMAND, "watch @inbox @store other @other-checkpoint --to-store"
    run_concurrently(spark, *(partial(run, tmp_path, command) for command in commands))
    assert (
        count_markers_by_archive(store) == {"a": 2, "b": 4}
        and store.versions.newest() == 2
    )


@pytest.mark.parametrize(
    ("present", "offsets"),
    [("", [0]), ("12345", [2, 4, 5]), ("13", [1]), ("1237", [2, 3])],
)
def test_backlog_is_processed_in_bounded_batches_until_first_gap(
    spark, tmp_path, present, offsets
):
    write_files(tmp_path, {f"lists/{number}": b"" for number in present})
    lists_dir, end_offsets = f"{tmp_path}/lists", []
    create_reader = partial(ArrivalReader, lists_dir, f"{tmp_path}/arrivals", 2)
    process_available_arrivals(
        spark,
        lists_dir,
        str(tmp_path),
        lambda: end_offsets.append(create_reader().latestOffset()["lists"]),
    )
    assert end_offsets == offsets


def test_rejects_zero_lists_per_batch(spark, tmp_path):
    with pytest.raises(ValueError):
        read_arrivals(spark, f"{tmp_path}/lists", f"{tmp_path}/checkpoint", 0)


def test_streamed_versions_sum_to_batch_ingest_result(spark, data_dir):
    changes_df = stream_store_ingest(spark, data_dir)
    expected_df = warc_to_markers(spark, data_dir).groupBy(*MARKER_COLUMNS).count()
    assert_same_rows(
        changes_df.groupBy(*MARKER_COLUMNS).agg(F.sum("copies")), expected_df
    )
    assert_same_rows(changes_df.select("version").distinct(), [(1,), (2,)])
