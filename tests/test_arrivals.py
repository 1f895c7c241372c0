"""Test streaming ingestion from arrival lists and progress reporting. All archives are synthetic."""

import gzip
from functools import partial

from crawlgraph import files
from crawlgraph.cli import main
from crawlgraph.runtime import run_concurrently
from crawlgraph.sources.sinks import read_errors, read_markers
from crawlgraph.streaming.arrivals import ArrivalReader, announce_archives
from crawlgraph.streaming.ingest import metrics_path
from crawlgraph.streaming.progress import build_batch_report
from tests.helpers import assert_same_rows, warc_record, write_files

SOUND = warc_record()
REJECTED = warc_record(date="never")


def test_ingestion_and_metrics_are_exactly_once_across_restarts_and_replays(
    spark, tmp_path, capsys
):
    def run_cli(command):
        assert main(command.replace("@", f"{tmp_path}/").split()) == 0

    watch_command = "watch @lists @out crawl @checkpoint --lists --errors-path @errors"
    write_files(
        tmp_path,
        {
            "first/a b": SOUND + REJECTED,
            "first/empty": b"",
            "second": SOUND * 2,
            "unlisted": SOUND,
        },
    )
    run_cli(watch_command)
    run_cli("announce @first @lists")
    run_cli(watch_command)
    lines = f"{tmp_path}/second\r\n\n".encode(), f"{tmp_path}/gone".encode()
    write_files(
        tmp_path / "lists",
        {"2": lines[0], "3/part.gz": gzip.compress(lines[1]), "5": lines[0]},
    )
    run_cli(watch_command)
    # Delete the last commit to simulate a crash after the batch was written but before it was committed.
    last_batch_id = max(
        int(commit.name) for commit in (tmp_path / "checkpoint/commits").glob("[0-9]*")
    )
    for commit in (tmp_path / "checkpoint/commits").glob(f"*{last_batch_id}*"):
        commit.unlink()
    run_cli(watch_command)
    assert (tmp_path / "out/_replaced").exists()

    path_counts_df = (
        read_markers(spark, f"{tmp_path}/out", path="string").groupBy("path").count()
    )
    assert_same_rows(
        path_counts_df, [(f"{tmp_path}/first/a b", 2), (f"{tmp_path}/second", 4)]
    )
    errors_df = read_errors(spark, f"{tmp_path}/errors", archive="string").select(
        "archive", "ErrorType"
    )
    assert_same_rows(
        errors_df, [("a b", "Date parsing error"), ("gone", "File not found")]
    )
    report_df = build_batch_report(spark, metrics_path(f"{tmp_path}/out")).where(
        "seconds > 0 AND started_at IS NOT NULL"
    )
    metrics_df = report_df.select(
        "archives", "damaged", "records", "link_markers", "date_errors", "end_offset"
    )
    assert_same_rows(
        metrics_df, [(2, 0, 2, 1, 1, '{"lists": 1}'), (2, 1, 2, 2, 0, '{"lists": 3}')]
    )
    run_cli("progress @out")
    assert '{"lists": 3}' in capsys.readouterr().out


def test_trigger_cost_does_not_grow_with_processed_archives(tmp_path, monkeypatch):
    fs_calls, open_system = [], files.open_system

    class FileSystemSpy:
        def __init__(self, filesystem):
            self.system = filesystem

        def __getattr__(self, name):
            fs_calls.append(name)
            return getattr(self.system, name)

    def run_trigger(reader, start):
        fs_calls.clear()
        end = reader.latestOffset()
        return (
            end,
            [
                row
                for partition in reader.partitions(start, end)
                for row in reader.read(partition)
            ],
            len(fs_calls),
        )

    monkeypatch.setattr(
        files,
        "open_system",
        lambda uri: (FileSystemSpy(open_system(uri)[0]), open_system(uri)[1]),
    )
    call_counts = []
    for num_processed in (3, 3000):
        lists_dir = tmp_path / str(num_processed)
        offset = {"lists": num_processed}
        write_files(
            lists_dir, {str(index + 1): b"/done" for index in range(num_processed)}
        )
        assert (
            ArrivalReader(str(lists_dir), f"{lists_dir}-marks").latestOffset() == offset
        )
        (lists_dir / "1").unlink()
        restarted_reader = ArrivalReader(str(lists_dir), f"{lists_dir}-marks")
        *empty_batch, restart_call_count = run_trigger(restarted_reader, offset)
        assert (
            empty_batch == [offset, []]
            and restart_call_count <= 2 * num_processed.bit_length() + 2
        )
        assert run_trigger(restarted_reader, offset) == (offset, [], 1)
        write_files(lists_dir, {str(num_processed + 1): b"/new"})
        *new_batch, call_count = run_trigger(restarted_reader, offset)
        assert new_batch == [{"lists": num_processed + 1}, [("/new", None)]]
        call_counts.append(call_count)
    assert call_counts[0] == call_counts[1]


def test_concurrent_announcements_write_separate_lists(spark, tmp_path):
    catalogs = [
        spark.createDataFrame([(f"/archive{index}",)], "location string")
        for index in range(4)
    ]
    list_ids = run_concurrently(
        spark,
        *(partial(announce_archives, catalog, str(tmp_path)) for catalog in catalogs),
    )
    reader = ArrivalReader(str(tmp_path), f"{tmp_path}/marks")
    partitions = reader.partitions(reader.initialOffset(), reader.latestOffset())
    assert {
        partition.value: list(reader.read(partition)) for partition in partitions
    } == {
        list_id: [(f"/archive{index}", None)] for index, list_id in enumerate(list_ids)
    }
