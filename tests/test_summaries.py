"""Tests comparing incremental aggregates with a full recount of the store. All markers are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crawlgraph import files
from crawlgraph.cli import main
from crawlgraph.plans.link_store import LinkStore
from crawlgraph.plans.summaries import IncrementalAggregate
from crawlgraph.runtime import run_concurrently
from crawlgraph.sources import layers
from tests.helpers import assert_same_rows, link, markers, rows, visit


def targets(markers_df):
    return markers_df.select(F.nullif("link", F.lit("")).alias("target"))


@pytest.fixture
def store(spark, tmp_path):
    store = LinkStore(spark, f"{tmp_path}/store")
    links = [link("http://a", f"http://t{i % 50}", origin="old") for i in range(120)]
    store.add(markers(spark, [visit("http://a", origin="old"), *links]))
    return store


@pytest.fixture
def summary(store, tmp_path, monkeypatch):
    monkeypatch.setattr(layers, "SMALL_LAYER_BYTES", 0)
    return IncrementalAggregate(store, f"{tmp_path}/summary", targets)


def assert_counts(summary, store, version):
    expected = Counter(rows(targets(store.markers(version))))
    assert summary.version() == version
    assert_same_rows(summary.read(), [(*key, count) for key, count in expected.items()])


def test_refresh_handles_all_change_types_and_earlier_versions(spark, store, summary):
    assert_counts(summary, store, 0)
    for apply_change in (
        lambda: store.add(markers(spark, [link("http://b", "http://t1")] * 2)),
        lambda: store.merge(
            markers(spark, [visit("http://b"), link("http://b", "http://new")])
        ),
        lambda: store.delete(F.col("link").isin("", "http://t2")),
        lambda: store.versions.roll_back(2),
    ):
        version = apply_change()
        assert summary.refresh() == version
        assert_counts(summary, store, version)
    assert_counts(summary, store, summary.refresh(1))


def test_refresh_reads_and_writes_only_changed_data(spark, store, summary, tmp_path):
    summary.refresh()
    for unchanged_file in (tmp_path / "store/_data").rglob("part-*"):
        unchanged_file.write_bytes(b"deliberately unreadable")
    store.add(markers(spark, [link("http://b", "http://t1")]))
    summary.refresh()
    assert pq.read_table(tmp_path / "summary/00000002/files").to_pylist() == [
        {"target": "http://t1", "copies": 1}
    ]
    assert dict(rows(summary.read()))["http://t1"] == 4


def test_change_is_applied_once_despite_crash_and_concurrent_refreshes(
    spark, store, summary, monkeypatch
):
    def crash(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "rename", crash)
        summary.refresh()
    assert_counts(summary, store, 0)
    assert run_concurrently(spark, *[summary.refresh] * 3) == [1, 1, 1]
    assert_counts(summary, store, 1)


def test_rejects_directory_of_another_aggregate(spark, store, summary, tmp_path):
    summary.refresh()
    for source, select_keys in (
        (store, lambda df: df.select("tag")),
        (LinkStore(spark, f"{tmp_path}/new"), targets),
    ):
        with pytest.raises(ValueError, match="counts"):
            IncrementalAggregate(source, f"{tmp_path}/summary", select_keys).refresh()


def test_follow_command_drops_edge_when_its_last_link_is_deleted(
    spark, store, tmp_path
):
    command = ["follow", store.versions.root, f"{tmp_path}/graph"]
    main(command)
    store.delete(F.col("link") != "http://t1")
    main([*command, "--output", f"{tmp_path}/edges"])
    assert rows(spark.read.parquet(f"{tmp_path}/edges")) == [("a", "t1", 3, 1)]
