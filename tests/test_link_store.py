import math
from collections import Counter

import pytest

from crawlgraph import files
from crawlgraph.cli import main
from crawlgraph.plans import queries
from crawlgraph.plans.graph_refresh import merge_markers_into_graph
from crawlgraph.plans.link_store import LinkStore, compact_markers
from crawlgraph.sources.sinks import read_errors, read_markers
from tests.helpers import assert_same_rows, link, markers, read_table_rows, visit
from tests.models import records


def fetch_of(marker):
    return marker[8], marker[3], marker[0]


def read_stored_rows(folder):
    return [tuple(row.values()) for row in read_table_rows(folder, "stored_markers")]


def merged(stored, incoming):
    incoming_keys = set(map(fetch_of, incoming))
    return [
        marker for marker in stored if fetch_of(marker) not in incoming_keys
    ] + incoming


def compacted(stored):
    row_counts, load_counts = Counter(stored), {}
    for marker, count in row_counts.items():
        if marker[4] == "" and marker[6] == "200":
            load_counts[fetch_of(marker)] = max(
                count, load_counts.get(fetch_of(marker), 1)
            )
    deduplicated_counts = {
        m: math.ceil(count / load_counts.get(fetch_of(m), 1)) if m[4] else 1
        for m, count in row_counts.items()
    }
    return list(Counter(deduplicated_counts).elements())


def test_parquet_round_trip_preserves_markers(spark, store_dir):
    assert_same_rows(
        queries.markers_parquet_sink(spark, store_dir), read_stored_rows(store_dir)
    )


def test_compaction_drops_only_duplicate_loads(spark, store_dir):
    assert_same_rows(
        queries.markers_compaction(spark, store_dir),
        compacted(read_stored_rows(store_dir)),
    )


def test_compaction_splits_skewed_rows_and_is_idempotent(spark, tmp_path):
    page_rows = [visit("p")] + [
        link("p", f"to-{copies}")
        for copies in (1, 9, 10, 11, 20, 95)
        for _ in range(copies)
    ]
    assert_same_rows(
        compact_markers(
            markers(spark, page_rows * 2), f"{tmp_path}/once", copies_per_task=10
        ),
        page_rows,
    )
    main(["compact", f"{tmp_path}/once", f"{tmp_path}/twice"])
    assert_same_rows(read_markers(spark, f"{tmp_path}/twice"), page_rows)
    with pytest.raises(FileExistsError):
        main(["compact", f"{tmp_path}/once", f"{tmp_path}/twice"])


def test_upsert_and_change_feed_match_reference_model(spark, data_dir):
    records_by_id_desc = sorted(
        read_table_rows(data_dir, "warc_records"), key=lambda row: -row["record_id"]
    )
    deduplicated_records = {
        (row["file"], row["record_no"]): row for row in records_by_id_desc
    }.values()
    incoming = [
        marker
        for row in deduplicated_records
        for marker in records.extract_record_markers(row, row["data_origin"])[0]
    ]
    row_counts = Counter(merged(read_stored_rows(data_dir), incoming))
    assert_same_rows(queries.markers_upsert(spark, data_dir), row_counts.elements())
    row_counts.subtract(read_stored_rows(data_dir))
    assert min(row_counts.values()) < 0
    assert_same_rows(
        queries.link_store_changes(spark, data_dir),
        [(*row, n) for row, n in row_counts.items() if n],
    )


def test_merge_is_idempotent_for_store_and_error_log(spark, data_dir, tmp_path):
    store_path = f"{tmp_path}/store"
    errors_path = f"{tmp_path}/errors"
    LinkStore(spark, store_path).add(markers(spark, [visit("p")]))
    command = [
        "merge",
        f"{data_dir}/warc_records.parquet",
        store_path,
        "../monday",
        "--errors-path",
        errors_path,
    ]
    main(command)
    before = (
        read_markers(spark, store_path).collect(),
        read_errors(spark, errors_path, batch="string").collect(),
    )
    main(command)
    assert_same_rows(read_markers(spark, store_path), before[0])
    assert_same_rows(read_errors(spark, errors_path, batch="string"), before[1])


@pytest.mark.parametrize("has_committed", [False, True])
def test_interrupted_merge_is_atomic_and_retryable(
    spark, tmp_path, monkeypatch, has_committed
):
    stored = [
        row
        for o in ("", "a/b +é", "kept")
        for row in (link("p", "old", origin=o), *[visit("q", origin=o)] * 2)
    ]
    incoming = [
        link("p", "new", origin=origin) for origin in ("", "a/b +é", "a/b +é", "new")
    ]
    store = LinkStore(spark, f"{tmp_path}/store")
    original_rename = files.rename
    store.add(markers(spark, stored))

    def failing_rename(*args):
        if has_committed:
            original_rename(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "rename", failing_rename)
        store.merge(markers(spark, incoming))
    assert_same_rows(
        store.markers(), merged(stored, incoming) if has_committed else stored
    )
    store.merge(markers(spark, incoming))
    assert_same_rows(store.markers(), merged(stored, incoming))


def test_merge_rewrites_only_files_with_matching_fetch_keys(spark, tmp_path):
    store = LinkStore(spark, str(tmp_path))
    incoming = [visit("replaced", status="404"), visit("new")]
    for page in ("untouched", "replaced"):
        store.add(markers(spark, [visit(page)]))
    store.merge(markers(spark, incoming))
    untouched_files, files_before, files_after = (
        set(store.markers(version).inputFiles()) for version in (1, 2, 3)
    )
    assert files_after & files_before == untouched_files
    assert_same_rows(
        store.changes(2), [(*visit("replaced"), -1), *((*row, 1) for row in incoming)]
    )
    assert (
        set(store.changes(2).inputFiles()) == files_after ^ files_before
        and store.changes(3).isEmpty()
    )
    assert_same_rows(
        read_markers(spark, str(tmp_path)), [visit("untouched"), *incoming]
    )


@pytest.mark.parametrize(
    "folder", ["", "batch=0", "archive=a", "data_origin=crawl/year=1970"]
)
def test_merge_rejects_incompatible_layout_before_writing(
    spark, data_dir, tmp_path, folder
):
    markers(spark, [visit("p")]).write.parquet(f"{tmp_path}/table/{folder}")
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(ValueError, match="not a link store"):
        LinkStore(spark, f"{tmp_path}/table").merge(markers(spark, [visit("q")]))
    with pytest.raises(ValueError, match="not a link store"):
        main(
            [
                "merge",
                f"{data_dir}/warc_records.parquet",
                f"{tmp_path}/table",
                "x",
                "--errors-path",
                f"{tmp_path}/log",
            ]
        )
    assert set(tmp_path.rglob("*")) == paths_before


def test_batch_is_merged_into_graph_exactly_once(spark, tmp_path):
    initial_df = markers(
        spark, [link("http://a", "http://b", 5), link("http://a", "http://c", 5)]
    )
    incoming_df = markers(
        spark, [link("http://a", "http://b", 1), link("http://b", "http://a", 9)]
    )
    merge_markers_into_graph(initial_df, str(tmp_path), "old")
    # Simulate a directory left behind by an attempt that failed before committing.
    (tmp_path / "version=1/delivery=new").mkdir(parents=True)
    expected = [
        ("a", "b", 2, 1, 1, 5, "updated"),
        ("a", "c", 1, 0, 5, 5, "unchanged"),
        ("b", "a", 1, 1, 9, 9, "inserted"),
    ]
    for _ in range(2):
        assert_same_rows(
            merge_markers_into_graph(incoming_df, str(tmp_path), "new"), expected
        )
