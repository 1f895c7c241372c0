"""Tests for the ingest jobs and their CLI commands, using small synthetic archives."""

import gzip
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crawlgraph import files
from crawlgraph.cli import main
from crawlgraph.operators.events import select_markers
from crawlgraph.plans import ingest as jobs
from crawlgraph.plans.resume import ingest_resumably
from crawlgraph.sources.sinks import (
    PARQUET_OPTIONS,
    read_errors,
    read_markers,
    write_markers,
)
from crawlgraph.sources.tables import TABLE_SCHEMAS
from crawlgraph.streaming.ingest import metrics_path
from crawlgraph.streaming.progress import build_batch_report
from tests.helpers import (
    create_archive_catalog,
    assert_same_rows,
    get_final_plan,
    http_response,
    rows,
    warc_record,
    write_files,
)

MALFORMED_DATE = 'é"\\\x01'
VALID_RECORD = warc_record("https://www.a.test/")
REJECTED_RECORD = warc_record(date=MALFORMED_DATE)
DAMAGED_ARCHIVE = VALID_RECORD + warc_record(length="x")
MARKERS = [
    (
        1704067200,
        "test.a.www",
        True,
        "http://www.a.test",
        "http://www.a.test/x",
        "",
        "a",
        "x",
        "crawl",
    ),
    (1704067200, "test.a.www", True, "http://www.a.test", "", "", "200", "", "crawl"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""

    def run_command(command):
        return main(
            [
                arg.replace("@", f"{tmp_path}/")
                for arg in f"{command} --errors-path @errors".split()
            ]
        )

    return run_command


def test_ingest_writes_gzip_parquet_and_gzip_json(spark, tmp_path, run, caplog):
    write_files(
        tmp_path, {"in/a.warc.gz": gzip.compress(VALID_RECORD + REJECTED_RECORD)}
    )
    assert run("ingest @in @new/markers crawl") == 0
    assert_same_rows(spark.read.parquet(f"{tmp_path}/new/markers"), MARKERS)
    assert "wrote 2 markers and 1 errors from 2 records of 1 archives" in caplog.text

    (parquet_file,) = (tmp_path / "new/markers").glob("part-*")
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "GZIP"
    (error_log,) = (tmp_path / "errors").rglob("archive=a.warc.gz/*/part-*.json.gz")
    entry = json.loads(gzip.decompress(error_log.read_bytes()))
    assert list(entry) == ["SourcePage", "ErrorType", "Message", "OriginalMessage"]
    assert list(entry.values())[:3] == ["", "Date parsing error", MALFORMED_DATE]


def test_missing_arguments_print_usage(capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["ingest", "only-input", "and-output"])
    assert exc_info.value.code == 2
    assert "usage: crawlgraph ingest" in capsys.readouterr().err


def test_ingest_rejects_existing_output_path(tmp_path, run):
    write_files(tmp_path, {"a": VALID_RECORD, "out/precious": b"x"})
    with pytest.raises(FileExistsError, match="already exists"):
        run("ingest @a @out crawl")
    assert (tmp_path / "out/precious").exists()


def test_ingest_fails_when_no_input_is_readable(spark, tmp_path, run):
    assert run("ingest @gone @out crawl") == 1
    assert rows(
        read_errors(spark, f"{tmp_path}/errors").select("ErrorType", "Message")
    ) == [("File not found", f"{tmp_path}/gone")]


def test_strict_mode_excludes_damaged_archives(spark, tmp_path, run):
    write_files(
        tmp_path,
        {"in/sound": VALID_RECORD + REJECTED_RECORD, "in/damaged": DAMAGED_ARCHIVE},
    )
    assert run("ingest @in @out crawl --strict") == 1
    published_df = read_markers(spark, f"{tmp_path}/out", path="string")
    assert_same_rows(
        published_df, [(f"{tmp_path}/in/sound", *marker) for marker in MARKERS]
    )


def test_cli_options_are_passed_to_extraction(spark, tmp_path, run):
    payload = http_response(b"<a href=x>t</a>", headers=["content-type: text/html"])
    write_files(tmp_path, {"a": warc_record("http://a.test/dir/", payload)})
    run("ingest @a @out crawl --lenient-headers --original-base")
    assert_same_rows(
        read_markers(spark, f"{tmp_path}/out").select("link"),
        [("http://a.test/dir/x",), ("",)],
    )


def test_rerun_overwrites_only_archives_in_manifest(spark, tmp_path, run):
    def counts(read, directory):
        return dict(
            rows(
                read(spark, f"{tmp_path}/{directory}", archive="string")
                .groupBy("archive")
                .count()
            )
        )

    archive_contents = {
        "x/twin": VALID_RECORD,
        "y/twin": VALID_RECORD,
        "007": VALID_RECORD + REJECTED_RECORD,
        "a=b%20:[c]": DAMAGED_ARCHIVE,
        "unlisted": VALID_RECORD,
    }
    write_files(tmp_path / "store", archive_contents)
    write_files(
        tmp_path,
        {
            "first": b"x/twin\ny/twin\nx/twin\n\n007\na=b%20:[c]\nlate\nx/\n",
            "second.gz": gzip.compress(b"late\na=b%20:[c]"),
        },
    )
    for _ in range(2):
        run("manifests @first @out crawl --prefix @store/")
        assert counts(read_markers, "out") == {"twin": 4, "007": 2, "a=b%20:[c]": 2}
        assert counts(read_errors, "errors") == {
            "007": 1,
            "a=b%20:[c]": 1,
            "late": 1,
            "": 1,
        }

    write_files(tmp_path / "store", {"late": VALID_RECORD, "a=b%20:[c]": b""})
    run("manifests @second.gz @out crawl --prefix @store/")
    assert counts(read_markers, "out") == {"twin": 4, "007": 2, "late": 2}
    assert counts(read_errors, "errors") == {"007": 1, "": 1}
    assert (
        read_markers(spark, f"{tmp_path}/out", 1, archive="string")
        .where("archive != 'late'")
        .count()
        == 8
    )


def test_stale_task_output_from_killed_run_is_not_published(spark, tmp_path):
    catalog_df = create_archive_catalog(spark, tmp_path / "in", {"a": VALID_RECORD})
    jobs.ingest_per_archive(catalog_df, f"{tmp_path}/out")
    part_file = next((tmp_path / "out/_data").rglob("part-*"))
    stale_path = "/".join(part_file.parts[-5:])
    for directory in ("_temporary/0", "_data/write=0"):
        write_files(tmp_path / "out" / directory, {stale_path: part_file.read_bytes()})
    jobs.ingest_per_archive(catalog_df, f"{tmp_path}/out")
    assert_same_rows(read_markers(spark, f"{tmp_path}/out"), MARKERS)


def test_all_commands_can_share_the_default_error_log(spark, tmp_path):
    job_names = ("resume1", "resume2", "watch1", "watch2", "ingest")
    write_files(
        tmp_path, {f"{job}/{job}": VALID_RECORD + REJECTED_RECORD for job in job_names}
    )
    record = (
        1,
        "x/merge",
        0,
        "crawl",
        None,
        "response",
        "application/http",
        "never",
        "http://a.test",
        b"",
    )
    spark.createDataFrame([record], TABLE_SCHEMAS["warc_records"]).write.parquet(
        f"{tmp_path}/records"
    )
    commands = [f"{job.rstrip('12')} {job} {job}-out crawl" for job in job_names]
    commands[2:4] = [f"{commands[i]} {tmp_path}/{job_names[i]}-state" for i in (2, 3)]

    fs, working_dir = files._hadoop(spark, str(tmp_path))
    original_working_dir = fs.getWorkingDirectory()
    fs.setWorkingDirectory(working_dir)
    try:
        for command in (
            *commands,
            "compact ingest-out store",
            "merge records store monday",
        ):
            assert main(command.split()) == 0
        # Delete the checkpoint commit to force a replay of the batch.
        for commit_file in (tmp_path / "watch1-state/commits").glob("*0*"):
            commit_file.unlink()
        main(commands[2].split())
        assert (tmp_path / "watch1-out/_replaced").exists()
    finally:
        fs.setWorkingDirectory(original_working_dir)
    errors_df = read_errors(spark, f"{tmp_path}/errors", archive="string").select(
        "archive"
    )
    assert_same_rows(errors_df, [(job,) for job in (*job_names, "merge")])


def test_parquet_row_group_and_page_sizes_match_store_settings(spark, tmp_path):
    high_entropy_df = spark.range(400_000, numPartitions=1).select(
        F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("noise")
    )
    (parquet_file,) = write_markers(high_entropy_df, f"{tmp_path}/table").inputFiles()
    assert (
        6 << 20
        < pq.read_metadata(files.open_system(parquet_file)[1])
        .row_group(0)
        .total_byte_size
        < 9 << 20
    )
    assert PARQUET_OPTIONS["parquet.page.size"] == 2 << 20


def test_bulk_ingest_processes_archives_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    archive_contents = {
        f"archive-{i}": VALID_RECORD + REJECTED_RECORD for i in range(8)
    } | {"empty": b"", "damaged": DAMAGED_ARCHIVE}
    catalog_df = create_archive_catalog(spark, tmp_path / "in", archive_contents)
    output_dirs = f"{tmp_path}/out", f"{tmp_path}/errors"
    (first_batch,) = ingest_resumably(
        catalog_df, *output_dirs, batch_bytes=2000, max_batches=1
    )

    def simulate_crash(events):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(jobs, "archive_metrics", simulate_crash)
        ingest_resumably(catalog_df, *output_dirs, batch_bytes=2000)

    (resumed_batch,) = ingest_resumably(catalog_df, *output_dirs)
    assert first_batch.archives + resumed_batch.archives == len(archive_contents)
    assert ingest_resumably(catalog_df, *output_dirs) == []
    non_empty_paths = [path for path in archive_contents if path != "empty"]
    assert_same_rows(
        read_markers(spark, output_dirs[0], path="string"),
        [(p, *marker) for p in non_empty_paths for marker in MARKERS],
    )
    assert_same_rows(
        read_errors(spark, output_dirs[1], archive="string").select("archive"),
        [(path,) for path in non_empty_paths],
    )


def test_resume_ingests_only_new_archives(spark, tmp_path, run):
    for name in ("a", "b"):
        write_files(tmp_path / "in", {name: VALID_RECORD})
        run("resume @in @out crawl")
    assert_same_rows(read_markers(spark, f"{tmp_path}/out"), MARKERS * 2)


def test_watch_handles_late_files_and_replayed_batches(spark, tmp_path, run):
    watch_command = "watch @in @out crawl @checkpoint --files-per-batch 1"
    write_files(
        tmp_path / "in",
        {
            "a b%20.warc": VALID_RECORD + REJECTED_RECORD,
            "deep/damaged": DAMAGED_ARCHIVE,
        },
    )
    run(watch_command)
    # Delete the last checkpoint commit to simulate a crash just after the batch was written.
    for commit_file in (tmp_path / "checkpoint/commits").glob("*1*"):
        commit_file.unlink()
    write_files(tmp_path / "in", {"late": VALID_RECORD})
    os.utime(tmp_path / "in/late", (1e9, 1e9))
    run(watch_command)
    assert_same_rows(read_markers(spark, f"{tmp_path}/out"), MARKERS * 3)
    errors_df = read_errors(spark, f"{tmp_path}/errors", archive="string").select(
        "archive"
    )
    assert_same_rows(errors_df, [("a b%20.warc",), ("damaged",)])
    report_df = build_batch_report(spark, metrics_path(f"{tmp_path}/out")).dropna()
    assert_same_rows(
        report_df.select("batch", "archives", "page_markers"),
        [(batch_id, 1, 1) for batch_id in range(3)],
    )


def test_only_file_names_are_shuffled_and_each_page_is_scanned_once(spark, tmp_path):
    plan = get_final_plan(
        select_markers(
            jobs.extract_archive_events(
                create_archive_catalog(
                    spark, tmp_path, {"a": VALID_RECORD, "b": VALID_RECORD}
                )
            )
        )
    )
    assert plan.count("MapInArrow") == 1
    assert "Exchange" not in plan.partition("MapInArrow")[0]
    assert plan.count("script()") == 1
