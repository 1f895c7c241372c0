from collections import Counter, defaultdict
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from crawlgraph.schema import MARKER_SCHEMA
from crawlgraph.sources import swaps
from crawlgraph.streaming import monitors, queries, redirects
from crawlgraph.streaming.keyed_table import KeyedTable
from crawlgraph.streaming.redirects import follow_redirects, read_followed_redirects
from crawlgraph.streaming.running import read_feed, replay_table
from tests.helpers import assert_same_rows, markers, read_table_rows, visit
from tests.models import records
from tests.odd_tables import make_edge_case_markers


@pytest.fixture
def deliver(spark, tmp_path):
    """Append markers to the feed, then run a job from its checkpoint until all available data is processed."""

    def append_and_run(start_query, marker_rows):
        markers(spark, marker_rows).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/feed"
        )
        feed_df = read_feed(spark, f"{tmp_path}/feed", MARKER_SCHEMA)
        start_query(
            feed_df, f"{tmp_path}/table", f"{tmp_path}/checkpoint"
        ).awaitTermination()
        return f"{tmp_path}/table"

    return append_and_run


def test_deduplicates_redelivered_records(spark, data_dir):
    deliveries = [
        row | {"record_id": None, "received_at": None}
        for row in read_table_rows(data_dir, "warc_records")
    ]
    expected = [
        (row["file"], row["record_no"], pos, *marker)
        for row in {tuple(row.values()): row for row in deliveries}.values()
        for pos, marker in enumerate(
            records.extract_record_markers(row, row["data_origin"])[0]
        )
    ]
    assert_same_rows(queries.stream_record_ingest(spark, data_dir), expected)


def test_reject_rates(spark, data_dir):
    windows = defaultdict(Counter)
    for row in filter(records.is_response, read_table_rows(data_dir, "warc_records")):
        marker_rows, errors = records.extract_record_markers(row, "")
        for slide_offset in range(4):
            window_start = (
                int(row["received_at"].timestamp()) // 900 - slide_offset
            ) * 900
            windows[window_start, row["data_origin"]][
                None if marker_rows else errors[0][1]
            ] += 1
    expected = [
        (
            *key,
            counts.total(),
            counts["Date parsing error"],
            counts["Not an URL"],
            1 - counts[None] / counts.total(),
        )
        for key, counts in windows.items()
    ]
    assert_same_rows(queries.stream_reject_rate(spark, data_dir), expected)


def test_late_visit_merges_two_sessions(spark, deliver):
    job = monitors.CRAWL_SESSIONS
    table_path = deliver(job.start, [visit("p", 0), visit("p", 3600, "429")])
    assert_same_rows(
        job.read(spark, table_path).drop("data_origin", "source_host"),
        [(0, 0, 1, 0), (3600, 3600, 1, 1)],
    )
    deliver(job.start, [visit("p", 1800), visit("p", 0)])
    assert_same_rows(
        job.read(spark, table_path).drop("data_origin", "source_host"),
        [(0, 3600, 3, 1)],
    )


def test_batch_retry_is_idempotent_after_post_write_failure(
    spark, deliver, monkeypatch
):
    job = monitors.PAGE_STATE
    upsert = KeyedTable.upsert

    def write_and_crash(*args):
        upsert(*args)
        raise InterruptedError

    deliver(job.start, [visit("p", 5, "404")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", write_and_crash)
        deliver(job.start, [visit("p", 3)])
    assert_same_rows(
        job.read(spark, deliver(job.start, [visit("p", 1)])),
        [("p", "404", "", 1, 5, 3, 3)],
    )


def test_redirects_are_matched_regardless_of_arrival_order(spark, deliver):
    def read_outcomes(table_path):
        return read_followed_redirects(spark, table_path).select(
            "source", "delay_seconds", "target_status"
        )

    midnight = 86400
    table_path = deliver(
        follow_redirects,
        [visit("a", midnight - 1, "301", "x"), visit("y", midnight + 3599, "404")],
    )
    assert_same_rows(read_outcomes(table_path), [("a", None, None)])
    deliver(
        follow_redirects,
        [visit("x", midnight + 9), visit("b", midnight - 1, "302", "y")],
    )
    assert_same_rows(read_outcomes(table_path), [("a", 10, "200"), ("b", 3600, "404")])
    deliver(
        follow_redirects,
        [visit("x", midnight, "503"), visit("y", midnight, origin="other")],
    )
    assert_same_rows(read_outcomes(table_path), [("a", 1, "503"), ("b", 3600, "404")])


def test_late_batch_prunes_unrelated_day_partitions(spark, tmp_path, deliver):
    start_query = partial(follow_redirects, period_days=1)
    deliver(
        start_query,
        [visit("a", 5000, "301", "x"), visit("x", 2 * 86400), visit("b", 200 * 86400)],
    )
    unrelated_files = list(tmp_path.glob("table/visits/period=[!0]*/part-*"))
    for log_file in unrelated_files:
        log_file.write_bytes(b"deliberately corrupted, so that reading this file fails")
    table_path = deliver(start_query, [visit("x", 5007)])
    assert len(unrelated_files) == 2
    assert_same_rows(
        read_followed_redirects(spark, table_path),
        [("crawl", "a", 5000, "x", 7, "200")],
    )


def test_log_compaction_merges_only_small_files_and_recovers_from_crash(
    spark, tmp_path, deliver, monkeypatch
):
    start_query = partial(follow_redirects, compact_after=3)
    move_files = swaps.move_files
    monkeypatch.setattr(redirects, "_SMALL_FILE_BYTES", 10_000)

    def list_log_files():
        return set(tmp_path.glob("table/visits/period=*/part-*"))

    def move_and_crash(*args):
        move_files(*args)
        raise InterruptedError

    deliver(
        start_query,
        [*(visit(f"page{n}", n) for n in range(20_000)), visit("alone", -1)],
    )
    ineligible_files = list_log_files()
    deliver(start_query, [visit("a", 5000, "301", "x")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(swaps, "move_files", move_and_crash)
        deliver(start_query, [visit("y", 5009, "404")])
    table_path = deliver(start_query, [visit("x", 5007), visit("b", 5000, "302", "y")])
    assert (
        ineligible_files < list_log_files()
        and len(list_log_files() - ineligible_files) == 2
    )
    assert spark.read.parquet(f"{table_path}/visits").count() == 20_005
    expected = [
        ("crawl", "a", 5000, "x", 7, "200"),
        ("crawl", "b", 5000, "y", 9, "404"),
    ]
    assert_same_rows(read_followed_redirects(spark, table_path), expected)


@pytest.mark.parametrize("file_count", [1, 7])
def test_replay_restarts_query_regardless_of_file_count(spark, tmp_path, file_count):
    job = monitors.HOST_ACTIVITY
    history_df = markers(spark, make_edge_case_markers())
    batch_counts_at_start = []
    history_df.repartition(file_count).write.parquet(f"{tmp_path}/history")

    def start_query(feed_df):
        batch_counts_at_start.append(len(list(tmp_path.glob("table/changes/*"))))
        return job.start(feed_df, f"{tmp_path}/table", f"{tmp_path}/checkpoint")

    replay_table(spark, f"{tmp_path}/history", MARKER_SCHEMA, start_query)
    assert_same_rows(job.read(spark, f"{tmp_path}/table"), job.aggregate(history_df))
    assert batch_counts_at_start == [0, 1]
    assert len(list((tmp_path / "table/changes").iterdir())) == 3


def test_keyed_table_compacts_changes_and_ignores_uncommitted_batches(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], "key long, value long", fold_after=2
    )
    expected = {}
    assert table.read().collect() == []
    for batch_id in (0, 1, 1, 2, 3, 4):
        updates = {batch_id: batch_id, -1: batch_id}
        expected |= updates
        table.upsert(
            spark.createDataFrame(list(updates.items()), table.schema), batch_id
        )
        assert_same_rows(table.read(), expected.items())
    (tmp_path / "changes/batch=4/_SUCCESS").unlink()
    assert_same_rows(
        table.read(), spark.read.parquet(f"{tmp_path}/snapshots/batch=3").drop("period")
    )


def test_compaction_rewrites_only_changed_partitions_and_recovers_from_crash(
    spark, tmp_path
):
    week, expected = 7 * 86400, {}
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["time"],
        "time long, value long",
        time_key="time",
        fold_after=1,
    )

    def upsert(batch_id, *timestamps):
        expected.update(dict.fromkeys(timestamps, batch_id))
        table.upsert(
            spark.createDataFrame(
                [(timestamp, batch_id) for timestamp in timestamps], table.schema
            ),
            batch_id,
        )
        assert_same_rows(table.read(), expected.items())
        return {
            partition_dir.name
            for partition_dir in tmp_path.glob(f"snapshots/batch={batch_id}/period=*")
        }

    assert len(upsert(0, -1, None, 5, week, week + 1)) == 3
    assert upsert(1, week + 1, week + 2) == {f"period={week}"}
    assert upsert(2) == set()
    assert upsert(3, None) == {"period=0"}
    (tmp_path / "folds/batch=3/_SUCCESS").unlink()
    assert_same_rows(table.read(), expected.items())
    assert upsert(3, None) == {"period=0"}


def test_compaction_skips_base_layer_until_enough_changes_accumulate(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], "key long, value long", fold_after=1
    )
    expected = {}

    def upsert(batch_id, keys):
        """Upsert the keys and return the number of rows written by compaction and the resulting layer count."""
        expected.update(dict.fromkeys(keys, batch_id))
        table.upsert(
            spark.createDataFrame(
                [(key, batch_id) for key in keys], table.schema
            ).coalesce(1),
            batch_id,
        )
        assert_same_rows(table.read(), expected.items())
        return tuple(
            spark.read.parquet(f"{tmp_path}/{subdir}/batch={batch_id}").count()
            for subdir in ("snapshots", "folds")
        )

    assert upsert(0, [None, *range(999)]) == (1000, 1)
    assert upsert(1, range(950, 1050)) == (100, 2)
    assert upsert(2, [None, 950, 1049]) == (3, 3)
    assert upsert(3, [950, 5]) == (4, 3)
    (tmp_path / "folds/batch=3/_SUCCESS").unlink()
    assert upsert(3, [950, 5]) == (4, 3)
    assert upsert(4, range(200)) == (1051, 1)
