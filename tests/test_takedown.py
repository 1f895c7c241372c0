"""Tests for takedown preparation. All domains and archives in the small test cases are synthetic."""

import gzip
from collections import Counter
from pathlib import Path

from crawlgraph.cli import main
from crawlgraph.plans import queries, takedown
from crawlgraph.plans.link_store import LinkStore
from crawlgraph.sources import catalog
from tests.helpers import (
    assert_same_rows,
    link,
    markers,
    rows,
    read_table_rows,
    visit,
    warc_record,
    write_files,
)
from tests.models import records, urls


def test_takedown_lists_all_files_with_banned_data_without_modifying_them(
    spark, tmp_path
):
    def run_takedown(output):
        main(
            [
                "takedown",
                *(f"{tmp_path}/{name}" for name in ("in", "store", output)),
                "--domain",
                "Bad.test",
            ]
        )
        return [
            spark.read.parquet(f"{tmp_path}/{output}/{name}")
            for name in ("receipt", "removals", "unchecked")
        ]

    banned_records = warc_record(
        " HTTPS://me@WWW.Bad.test:8080/x", kind="request"
    ) + warc_record("http://bad.test")
    allowed_records = [
        warc_record(url)
        for url in (
            "http://notbad.test",
            "http://a.test/bad.test",
            "http://bad.test/%zz",
        )
    ]
    mixed_archive = banned_records.join(allowed_records) + warc_record(length="x")
    archives = {
        "mixed": mixed_archive,
        "only": gzip.compress(banned_records),
        "none": allowed_records[0],
    }
    write_files(tmp_path / "in", archives)
    store = LinkStore(spark, f"{tmp_path}/store")
    allowed_markers = [link("http://a.test", "http://bad.test"), visit("", origin="c")]
    store.add(
        markers(
            spark,
            [
                *allowed_markers,
                visit("http://x.bad.test"),
                visit("http://bad.test", origin="b"),
            ],
        ).coalesce(1)
    )

    receipt_df, removals_df, unchecked_df = run_takedown("first")
    counts = [
        ("archives", f"{tmp_path}/in/{name}", *row)
        for name, row in zip(archives, [(4, 3), (2, 0), (0, 1)])
    ]
    assert_same_rows(
        receipt_df,
        [
            *counts,
            ("markers", "crawl", 1, 1),
            ("markers", "b", 1, 0),
            ("markers", "c", 0, 1),
        ],
    )
    assert rows(unchecked_df) == [(f"{tmp_path}/in/mixed", True, 1)]
    assert {
        name: (tmp_path / "in" / name).read_bytes() for name in archives
    } == archives
    assert store.markers(1).count() == removals_df.count() == 4

    for location, replacement in rows(removals_df):
        Path(location.removeprefix("file:")).write_bytes(
            Path(replacement[5:]).read_bytes() if replacement else b""
        )
    assert gzip.decompress((tmp_path / "in/mixed").read_bytes()) == b"".join(
        allowed_records
    )
    assert_same_rows(store.markers(), allowed_markers)
    assert run_takedown("second")[0].where("banned > 0").isEmpty()


def test_receipt_matches_reference_model_on_sample_data(spark, data_dir):
    def is_banned(url):
        return f".{urls.host(url)}".endswith(
            tuple(f".{domain}" for domain in queries.BANNED_DOMAINS)
        )

    def count_banned_and_allowed(banned_flags):
        counts = Counter(banned_flags)
        return counts[True], counts[False]

    expected = []
    stored_markers = read_table_rows(data_dir, "stored_markers")
    for row in read_table_rows(data_dir, "warc_files"):
        target_urls = (
            urls.sanitize(record["target_uri"])
            for record in records.parse_archive(row["content"])[0]
        )
        banned_flags = (
            bool(urls.is_valid(url)) and is_banned(urls.normalize(url))
            for url in target_urls
        )
        expected.append(
            ("archives", row["path"], *count_banned_and_allowed(banned_flags))
        )
    for crawl in {row["data_origin"] for row in stored_markers}:
        banned_flags = (
            is_banned(row["source"])
            for row in stored_markers
            if row["data_origin"] == crawl
        )
        expected.append(("markers", crawl, *count_banned_and_allowed(banned_flags)))
    assert {row[0] for row in expected if row[2]} == {"archives", "markers"}
    assert_same_rows(queries.takedown_plan(spark, data_dir), expected)


def test_arrow_batch_size_is_bounded_for_files_and_records(
    spark, tmp_path, monkeypatch
):
    def with_size_check(write_fn):
        def check_batch_size(batch):
            if batch.nbytes > 3 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            return batch

        return lambda batches: write_fn(map(check_batch_size, batches))

    monkeypatch.setattr(catalog, "_write_files", with_size_check(catalog._write_files))
    monkeypatch.setattr(
        takedown, "_write_archives", with_size_check(takedown._write_archives)
    )
    allowed_record = warc_record(payload=b"x" * 100_000)
    contents = {
        "mixed": gzip.compress(warc_record("http://bad.test") + allowed_record * 60)
    } | {str(n): allowed_record for n in range(60)}
    files_df = spark.createDataFrame(
        [(*item, "crawl") for item in contents.items()],
        ["path", "content", "data_origin"],
    )
    archives = catalog.restore_files(files_df.coalesce(1), f"{tmp_path}/in")
    store = LinkStore(spark, f"{tmp_path}/store")
    store.add(markers(spark, [visit("http://a.test")]))
    receipt_df = takedown.prepare_takedown(
        ["bad.test"], archives, store, f"{tmp_path}/out"
    ).receipt
    assert rows(receipt_df.where("banned > 0")) == [("archives", "mixed", 1, 60)]
