"""Jobs that sort or group markers must scale their task count with input size. All markers are synthetic."""

import uuid
from contextlib import contextmanager

import pytest

from crawlgraph import runtime
from crawlgraph.analytics.history import link_churn
from crawlgraph.learning.changes import forecast_changes
from crawlgraph.plans import link_store
from crawlgraph.plans.link_store import LinkStore, compact_markers
from crawlgraph.plans.summaries import sync_host_graph
from crawlgraph.runtime import materialize, settings
from tests.helpers import assert_same_rows, link, markers, visit

PAGES = [f"http://p{i}.test" for i in range(100)]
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
TASK_ROWS = 100


@pytest.fixture
def stored(spark):
    return materialize(markers(spark, STORED_MARKERS).coalesce(1))


@pytest.fixture
def in_small_tasks(spark, monkeypatch):
    """Scale task size limits to the test data and assert the block honors them despite only two shuffle partitions."""

    @contextmanager
    def assert_min_task_count():
        sc = spark.sparkContext
        job_group = uuid.uuid4().hex
        monkeypatch.setattr(runtime, "SMALL_TASK_ROWS", TASK_ROWS)
        monkeypatch.setitem(
            runtime.SMALL_TASK_CONF,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            1,
        )
        session_conf = {
            "spark.sql.shuffle.partitions": 2,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
        }
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            with settings(spark, session_conf):
                yield
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        stage_ids = (
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        )
        assert (
            max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
            >= len(STORED_MARKERS) / TASK_ROWS
        )

    return assert_min_task_count


def test_link_churn_runs_in_small_tasks(stored, in_small_tasks):
    with in_small_tasks():
        churn = link_churn(stored).collect()
    assert_same_rows(
        churn,
        [(page, date, date - 1, 1, 1, 2, 0.5) for page in PAGES for date in (1, 2)],
    )


def test_forecast_examples_are_built_in_small_tasks(stored, in_small_tasks, tmp_path):
    with in_small_tasks():
        forecasts = forecast_changes(stored, 2, f"{tmp_path}/model").rows.collect()
    assert_same_rows(forecasts, [(page, 2, True, 0.5) for page in PAGES])


def test_markers_are_compacted_in_small_tasks(stored, in_small_tasks, tmp_path):
    with in_small_tasks():
        compacted_df = compact_markers(stored.union(stored), f"{tmp_path}/store")
    assert_same_rows(compacted_df, STORED_MARKERS)


def test_host_graph_sync_runs_in_small_tasks(
    spark, stored, in_small_tasks, tmp_path, monkeypatch
):
    monkeypatch.setattr(link_store, "STORED_MARKER_BYTES", 1)
    store = LinkStore(spark, f"{tmp_path}/store")
    store.add(stored)
    with in_small_tasks():
        edges = sync_host_graph(store, f"{tmp_path}/graph").collect()
    counts = list(enumerate((1, 2, 3, 2, 1)))
    assert_same_rows(
        edges,
        [
            (page[7:], f"t{target}.test", link_count, 1)
            for page in PAGES
            for target, link_count in counts
        ],
    )


def test_load_splits_large_file_into_small_tasks(spark, stored, tmp_path, monkeypatch):
    monkeypatch.setitem(
        runtime.SMALL_TASK_CONF, "spark.sql.files.maxPartitionBytes", 1000
    )
    stored.write.option("parquet.block.size", 1000).parquet(f"{tmp_path}/table")
    store = LinkStore(spark, f"{tmp_path}/store")
    store.add(spark.read.parquet(f"{tmp_path}/table"))
    assert len(store.markers().inputFiles()) > 3
    assert_same_rows(store.markers(), STORED_MARKERS)


def test_merge_rewrites_files_in_small_tasks(
    spark, stored, in_small_tasks, tmp_path, monkeypatch
):
    monkeypatch.setattr(link_store, "STORED_MARKER_BYTES", 1)
    store = LinkStore(spark, f"{tmp_path}/store")
    updates = [visit(page, 0, "404") for page in PAGES]
    store.add(stored)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), in_small_tasks():
        store.merge(markers(spark, updates).coalesce(1))
    assert_same_rows(
        store.markers(), [*updates, *(row for row in STORED_MARKERS if row[0])]
    )
