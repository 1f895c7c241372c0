"""Tests for the link store and error log under crashes and concurrent writes. All archives are synthetic."""

import itertools
import threading
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crawlgraph import files
from crawlgraph.cli import main
from crawlgraph.plans.ingest import ingest, ingest_per_archive
from crawlgraph.plans.link_store import LinkStore
from crawlgraph.runtime import run_concurrently
from crawlgraph.sources.sinks import read_errors, read_markers
from crawlgraph.sources.versions import Versions
from tests.helpers import (
    create_archive_catalog,
    assert_same_rows,
    http_response,
    markers,
    rows,
    visit,
    warc_record,
    write_files,
)


@pytest.fixture
def store(spark, tmp_path):
    return LinkStore(spark, f"{tmp_path}/store")


@pytest.fixture
def delivery(spark, tmp_path):
    """Create archives, each with one visit to ``http://<label>`` and one invalid record with the label as its date."""
    dir_ids = itertools.count()

    def create_archives(label, *paths):
        content = warc_record(f"http://{label}", http_response()) + warc_record(
            date=label
        )
        return create_archive_catalog(
            spark, tmp_path / f"in-{next(dir_ids)}", dict.fromkeys(paths, content)
        )

    return create_archives


def state(store, version=None):
    markers_df = store.markers(version, path="string").select("path", "source")
    return Counter(
        rows(markers_df.union(store.errors(version).select("archive", "Message")))
    )


def loaded(label, *paths):
    return Counter(
        row
        for path in paths
        for row in ((path, f"http://{label}"), (path.rpartition("/")[2], label))
    )


def list_data_files(tmp_path):
    return set((tmp_path / "store/_data").rglob("part-*"))


class PreCallHook:
    """Wrap a function to run a hook before each call. The hook is dropped when pickled for Spark tasks."""

    def __init__(self, function, first):
        self.function, self.first = function, first

    def __call__(self, *args):
        self.first()
        return self.function(*args)

    def __reduce__(self):
        return partial, (self.function,)


def force_commit_conflict(monkeypatch, num_writers):
    """Block writers at a barrier until all of them try to commit the same version number."""
    barrier = threading.Barrier(num_writers)
    calls = itertools.count()
    synchronized_claim = PreCallHook(
        files.claim_folder, lambda: next(calls) < num_writers and barrier.wait(300)
    )
    monkeypatch.setattr(files, "claim_folder", synchronized_claim)


def test_ingest_is_atomic_for_readers(store, delivery, monkeypatch):
    ingest_per_archive(
        delivery("old", "a+b %[1]}", "x/twin", "y/twin"), store.versions.root
    )
    old_state = loaded("old", "a+b %[1]}", "x/twin", "y/twin")
    new_state = loaded("new", "a+b %[1]}", "x/twin", "added") + loaded("old", "y/twin")
    archives = delivery("new", "a+b %[1]}", "x/twin", "added")
    snapshots = []

    # A killed writer does no cleanup, so reading before each file operation shows what a crash there would leave.
    for name in ("make_folder", "rename", "touch", "write_text"):
        monkeypatch.setattr(
            files,
            name,
            PreCallHook(getattr(files, name), lambda: snapshots.append(state(store))),
        )
    ingest_per_archive(archives, store.versions.root)
    assert len(snapshots) > 5 and snapshots == [old_state] * len(snapshots)
    assert state(store) == new_state


def test_crashed_writer_does_not_block_others_and_orphan_files_are_listed(
    store, delivery, tmp_path, monkeypatch
):
    def crash(*args):
        raise InterruptedError

    ingest_per_archive(delivery("old", "a"), store.versions.root)
    snapshot_df = store.markers().select("source")
    committed_files = list_data_files(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "claim_folder", crash)
        ingest_per_archive(delivery("lost", "a", "b"), store.versions.root)
    orphan_files = list_data_files(tmp_path) - committed_files
    ingest_per_archive(delivery("new", "a"), store.versions.root)

    assert state(store) == loaded("new", "a")
    assert rows(snapshot_df) == [("http://old",)]
    for min_retained_version, expected_files in (
        (1, orphan_files),
        (2, orphan_files | committed_files),
    ):
        unused_df = store.versions.unused_files(min_retained_version).select("location")
        assert_same_rows(unused_df, [(f"file:{path}",) for path in expected_files])


def test_concurrent_ingests_each_commit_once_without_copying_data(
    spark, store, delivery, tmp_path, monkeypatch
):
    store.add(markers(spark, [visit("stored")]))
    paths_by_label = {"one": ("x/twin", "a"), "two": ("y/twin", "b"), "none": ()}
    catalogs = [delivery(label, *paths) for label, paths in paths_by_label.items()]
    jobs = [
        partial(ingest_per_archive, catalog, store.versions.root)
        for catalog in catalogs
    ]
    force_commit_conflict(monkeypatch, len(jobs))
    assert [report.archives for report in run_concurrently(spark, *jobs)] == [2, 2, 0]
    assert state(store) == Counter([(None, "stored")]) + loaded(
        "one", "x/twin", "a"
    ) + loaded("two", "y/twin", "b")
    assert store.versions.newest() == 4
    assert len(list_data_files(tmp_path)) == 1 + 2 * 4
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_concurrent_ingests_share_error_log(spark, delivery, tmp_path, monkeypatch):
    log_path = f"{tmp_path}/errors"
    paths_by_label = {"one": ("x/twin", "both"), "two": ("y/twin", "both")}
    jobs = [
        partial(ingest, delivery(label, *paths), f"{tmp_path}/{label}", log_path)
        for label, paths in paths_by_label.items()
    ]
    force_commit_conflict(monkeypatch, len(jobs))
    run_concurrently(spark, *jobs)
    shared_error, *other_errors = sorted(
        rows(
            read_errors(spark, log_path, archive="string").select("archive", "Message")
        )
    )
    assert shared_error in [("both", "one"), ("both", "two")]
    assert other_errors == [("twin", "one"), ("twin", "two")]


def test_store_used_as_error_log_preserves_markers(store, delivery, tmp_path):
    ingest_per_archive(delivery("old", "a"), store.versions.root)
    ingest(delivery("new", "a"), f"{tmp_path}/elsewhere", store.versions.root)
    assert state(store) == Counter([("a", "http://old"), ("a", "new")])


def test_exactly_one_concurrent_folder_claim_succeeds(spark, tmp_path):
    barrier = threading.Barrier(8)

    def claim(folder, writer_name):
        def write_contents(staging_dir):
            files.touch(spark, f"{staging_dir}/{writer_name}")
            barrier.wait(60)

        return files.claim_folder(spark, folder, write_contents)

    for attempt in range(20):
        folder = f"{tmp_path}/{attempt}"
        claim_results = run_concurrently(
            spark, *(partial(claim, folder, f"w{i}") for i in range(8))
        )
        assert sum(claim_results) == 1
        assert files.list_child_names(spark, folder, "w") == [
            f"w{claim_results.index(True)}"
        ]


def test_delete_rewrites_only_partially_matched_files(spark, store, tmp_path):
    marker_rows = [
        visit(page, origin=origin)
        for origin in ("", "a/b +é%", "kept")
        for page in "pq"
    ]
    store.add(markers(spark, marker_rows).coalesce(1))
    files_before = list_data_files(tmp_path)
    store.delete(F.col("data_origin") == "")
    assert list_data_files(tmp_path) == files_before

    store.delete(F.when(F.col("data_origin") != "kept", F.col("source") == "p"))
    (rewritten_file,) = list_data_files(tmp_path) - files_before
    assert pq.read_metadata(rewritten_file).row_group(0).column(0).compression == "GZIP"
    for version, start_index in ((1, 0), (2, 2), (None, 3)):
        assert_same_rows(store.markers(version), marker_rows[start_index:])


def test_prepared_delete_rebases_onto_intervening_commits(spark, store):
    def add_visits(*pages):
        store.add(markers(spark, list(map(visit, pages))).coalesce(1))

    add_visits("bad", "worse", "good")
    first_delete, second_delete = (
        store.prepare_delete(F.col("source") == page) for page in ("bad", "worse")
    )
    assert store.markers().count() == 3
    add_visits("bad", "late")
    first_delete.commit()
    assert_same_rows(store.markers(), map(visit, ("worse", "good", "late")))
    second_delete.commit()
    assert_same_rows(store.markers(), map(visit, ("good", "late")))


def test_reingest_replaces_archive_after_data_file_rewrite(
    spark, store, delivery, tmp_path
):
    ingest_per_archive(
        create_archive_catalog(spark, tmp_path / "in", {"x/a": warc_record()}),
        store.versions.root,
    )
    store.delete(F.col("link") != "")
    assert state(store) == Counter([("x/a", "http://a.test")])
    ingest_per_archive(delivery("new", "x/a"), store.versions.root)
    assert state(store) == loaded("new", "x/a")


def test_cli_load_tag_withdraw_rollback_and_export(spark, store, tmp_path, capsys):
    def run_cli(command):
        assert main(command.replace("@", f"{tmp_path}/").split()) == 0

    write_files(tmp_path, {"a": warc_record(), "b": warc_record() * 2})
    for command in (
        "load @a @store one",
        "load @b @store two",
        "versions @store --name all/2",
    ):
        run_cli(command)
    files_before = list_data_files(tmp_path)
    for command in (
        "withdraw @store two",
        "versions @store --roll-back all/2",
        "export @store @plain --version 3",
    ):
        run_cli(command)
    run_cli("unused @store @unused")
    run_cli("export @store @changes --since 3")
    assert (
        rows(spark.read.parquet(f"{tmp_path}/changes").select("data_origin", "copies"))
        == [("two", 2)] * 2
    )
    with pytest.raises(FileNotFoundError):
        run_cli("withdraw @mistyped two")

    assert (
        list_data_files(tmp_path) == files_before
        and spark.read.text(f"{tmp_path}/unused").isEmpty()
    )
    assert [store.markers(version).count() for version in range(5)] == [0, 2, 6, 2, 6]
    assert spark.read.parquet(f"{tmp_path}/plain").count() == 2
    assert read_markers(spark, f"{tmp_path}/store").count() == 6
    expected_history = [
        (1, "ingest", ()),
        (2, "ingest", ("all/2",)),
        (3, "delete", ()),
        (4, "roll back to 2", ()),
    ]
    assert_same_rows(store.versions.history().dropna().drop("at"), expected_history)
    assert "roll back to 2" in capsys.readouterr().out
    with pytest.raises(FileExistsError):
        store.versions.give_name("all/2")
    for unknown_version in (5, -1, "other"):
        with pytest.raises(LookupError):
            store.markers(unknown_version)


def test_driver_filesystem_calls_do_not_grow_with_archive_count(
    spark, delivery, tmp_path, monkeypatch
):
    calls = []
    original_hadoop = files._hadoop
    call_counts = []
    monkeypatch.setattr(
        files, "_hadoop", lambda *args: calls.append(1) or original_hadoop(*args)
    )
    for num_archives in (1, 40):
        paths = [f"a{i}" for i in range(num_archives)]
        archives = delivery("label", *paths)
        store = LinkStore(spark, f"{tmp_path}/{num_archives}")
        calls.clear()
        for _ in range(2):
            ingest_per_archive(archives, store.versions.root)
        assert state(store) == loaded("label", *paths)
        call_counts.append(len(calls))
    assert call_counts[0] == call_counts[1]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 8, 1000, 10**9])
def test_count_consecutive_uses_logarithmic_number_of_probes(count):
    probes = []
    assert (
        files.count_consecutive(lambda number: probes.append(number) or number <= count)
        == count
    )
    assert len(probes) <= 2 * count.bit_length() + 1


def test_folder_without_versions_has_empty_history(spark, tmp_path):
    assert Versions(spark, str(tmp_path)).history().isEmpty()
