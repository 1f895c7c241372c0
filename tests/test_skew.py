"""Skew-aware operators that split hot keys must return the same results as their standard equivalents."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crawlgraph.analytics.similarity import compute_host_cocitation, find_mirror_hosts
from crawlgraph.graph.iteration import IterativeRun
from crawlgraph.operators.skew import (
    assign_dense_ids,
    lookup,
    number_rows,
    tiled_join,
    top_n_per_group,
)
from crawlgraph.operators.timeline import merge_consecutive_runs, with_sequence_columns
from crawlgraph.runtime import settings
from tests.helpers import assert_same_rows, get_final_plan, link, markers, rows, visit


@pytest.fixture
def hot_rows(spark):
    """Yield a DataFrame with key 0 in two thirds of its rows, using tiny AQE partitions and no auto-broadcast."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, overrides):
        yield spark.range(30_000, numPartitions=8).selectExpr(
            "if(id % 3 > 0, 0, id % 999) AS key", "id"
        )


def largest_task_share(df):
    partition_sizes = [
        size
        for _, size in rows(
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_uses_skew_join_between_aggregations(spark, hot_rows, how):
    original_conf = spark.conf.getAll
    max_ids_df = (
        hot_rows.groupBy("key").agg(F.max("id").alias("last")).where("last % 2 = 1")
    )
    joined_df = lookup(hot_rows, max_ids_df, "key", how)
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(F.sum(F.hash(*joined_df.columns)))
    )
    assert_same_rows(joined_df, hot_rows.join(max_ids_df, "key", how))
    assert spark.conf.getAll == original_conf


def test_lookup_never_broadcasts_fact_table(spark):
    joined_df = lookup(spark.range(10), spark.range(5, 1000), "id")
    assert_same_rows(joined_df, [(i,) for i in range(5, 10)])
    assert "BuildLeft" not in get_final_plan(joined_df)


def test_top_n_applies_partial_limit_before_shuffle(hot_rows):
    assert "Partial" in get_final_plan(top_n_per_group(hot_rows, ["key"], ["id"], 3))


def test_rows_are_numbered_across_range_partitions(hot_rows):
    key_window = Window.partitionBy("key")
    expected_df = hot_rows.select(
        "*",
        F.row_number().over(key_window.orderBy(F.desc("id"))),
        F.sum("id").over(key_window),
    )
    assert_same_rows(
        number_rows(hot_rows, ["key"], [F.desc("id")], "number", {"total": "id"}),
        expected_df,
    )


def test_dense_ids_follow_sort_order(hot_rows):
    numbered_df, count = assign_dense_ids(hot_rows.toDF("key", "value"), "key", "value")
    assert count == 30_000
    assert_same_rows(
        numbered_df,
        [(*row, dense_id) for dense_id, row in enumerate(sorted(rows(hot_rows)))],
    )


def test_tiled_join_distributes_hot_key_across_partitions(hot_rows):
    left_df = hot_rows.where("id < 9000")
    right_df = hot_rows.where("id < 6000").toDF("key", "other")
    aggregates = F.count("*"), F.sum(F.hash("id", "other"))
    assert rows(tiled_join(left_df, right_df, ["key"]).agg(*aggregates)) == rows(
        left_df.join(right_df, "key").agg(*aggregates)
    )
    assert largest_task_share(tiled_join(left_df, right_df, ["key"])) < 0.35


def test_hub_edges_are_distributed_across_partitions(hot_rows):
    with IterativeRun(rows=30_000, partitions=8).adjacency(
        hot_rows.toDF("src", "dst")
    ) as adjacency:
        assert adjacency.hubs == [0]
        assert largest_task_share(adjacency.edges) < 0.35
        assert adjacency.send(hot_rows.select("id")).count() == 30_000


def test_sequences_span_day_boundaries(hot_rows):
    events_df = hot_rows.select("key", (F.col("id") * 997 - 1_000_000).alias("date"))
    date_window = Window.partitionBy("key").orderBy("date")
    adjacent_dates = F.lag("date").over(date_window), F.lead("date").over(date_window)
    assert_same_rows(
        with_sequence_columns(events_df, ["key"]),
        events_df.select("*", F.row_number().over(date_window) - 1, *adjacent_dates),
    )


@pytest.mark.parametrize("block", [1, 4, 1000])
def test_runs_are_merged_across_blocks(spark, block):
    states = random.Random(0).choices("aaaab", k=300)
    observations = [
        (state, n, 10 * n, 10 * n + 10 if n < 299 else None)
        for n, state in enumerate(states)
    ]
    runs = [
        list(run) for _, run in itertools.groupby(observations, key=lambda row: row[0])
    ]
    df = spark.createDataFrame(
        observations, "state string, ordinal long, date long, next_date long"
    )
    result_df = merge_consecutive_runs(df, ["state"], block).select(
        "state", "length", "first_date", "last_date", "next_date"
    )
    assert_same_rows(
        result_df, [(run[0][0], len(run), run[0][2], *run[-1][2:]) for run in runs]
    )


@pytest.mark.parametrize("directory_hosts", [0, 4])
def test_cocitation_is_exact_with_directory_pages(spark, directory_hosts):
    rng = random.Random(directory_hosts)
    fetches = {
        (f"p{rng.randrange(25)}", date): rng.sample(range(30), rng.randrange(9))
        for date in range(60)
    }
    fetches |= {
        ("all", 0): range(90),
        ("all", 1): range(100),
        ("copy", 0): range(10, 70),
        ("p1", -1): range(50, 95),
    }
    pages_by_host_pair = defaultdict(set)
    for (page, _), hosts in fetches.items():
        for host_id, other_host in itertools.permutations(hosts, 2):
            pages_by_host_pair[f"h{host_id}", f"h{other_host}"].add(page)
    ranks, expected = Counter(), []
    for (host, other_host), citing_pages in sorted(
        pages_by_host_pair.items(), key=lambda item: (-len(item[1]), item[0])
    ):
        ranks[host] += 1
        expected += [(host, ranks[host], other_host, len(citing_pages))] * (
            ranks[host] <= 3 and len(citing_pages) >= 2
        )
    link_rows = [
        link(f"http://{page}", f"http://h{host}", date)
        for (page, date), hosts in fetches.items()
        for host in hosts
    ]
    assert_same_rows(
        compute_host_cocitation(markers(spark, link_rows), 3, directory_hosts), expected
    )


def test_mirror_detection_is_exact_with_common_paths(spark):
    rng = random.Random(0)
    host_paths = {
        f"h{n}": set(rng.sample(range(14), rng.randrange(3, 13))) for n in range(120)
    }
    host_paths |= {f"parked{n}": set(range(7)) for n in range(20)} | {
        "wider": set(range(10))
    }
    expected = [
        (
            a,
            b,
            len(host_paths[a] & host_paths[b]),
            len(host_paths[a] & host_paths[b]) / len(host_paths[a] | host_paths[b]),
        )
        for a, b in itertools.combinations(
            sorted(host for host in host_paths if len(host_paths[host]) >= 5), 2
        )
    ]
    markers_df = markers(
        spark,
        [
            visit(f"http://{host}/{path}")
            for host, paths in host_paths.items()
            for path in paths
        ],
    )
    assert_same_rows(
        find_mirror_hosts(markers_df), [pair for pair in expected if pair[3] >= 0.7]
    )
