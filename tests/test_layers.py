"""Test layered manifests against a set-based reference, and detection of lost files. All files are synthetic."""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crawlgraph.cli import main
from crawlgraph.plans.link_store import LinkStore
from crawlgraph.runtime import run_concurrently
from crawlgraph.sources import layers
from crawlgraph.sources.layers import Layer, plan_layer_compaction
from crawlgraph.sources.versions import Versions
from tests.helpers import markers, visit


@pytest.fixture
def versions(spark, tmp_path, monkeypatch):
    """Return a version store that uses layers for even the smallest manifests."""
    monkeypatch.setattr(layers, "SMALL_LAYER_BYTES", 0)
    return Versions(spark, f"{tmp_path}/store")


def write(versions, part, units):
    """Write one file per unit and return the manifest and its file names."""

    def write_unit_files(folder):
        for unit in units:
            path = Path(folder.removeprefix("file:"), f"unit={unit}", "file")
            path.parent.mkdir(parents=True)
            path.write_text("x")

    manifest = versions.write(part, write_unit_files)
    return manifest, names(manifest)


def names(manifest):
    file_names = [row.name for row in manifest.collect()]
    assert len(file_names) == len(set(file_names))
    return set(file_names)


def make_units_df(spark, units):
    return spark.range(1).select(F.explode(F.lit(list(map(str, units)))))


def make_large_manifest(spark, num_files):
    name = F.format_string(
        "write=w/part=a/unit=%d/%s", "id", F.md5(F.col("id").cast("string"))
    )
    manifest = spark.range(num_files).select(
        name, "id", F.col("id").cast("string"), F.lit(num_files).cast("long")
    )
    return manifest.toDF("name", "size", "unit", "written_with")


@pytest.mark.parametrize(
    "sizes", [[10**5] * 5000, [10**9] + [10**5] * 5000, range(10**6, 10**5, -200)]
)
def test_compaction_bounds_layer_count_and_write_amplification(sizes):
    stack, bytes_written = [], 0
    for version, size in enumerate(sizes, 1):
        retained, merged_versions = plan_layer_compaction(stack)
        assert [layer.number for layer in retained] + merged_versions == [
            layer.number for layer in stack
        ]
        stack = [
            *retained,
            Layer(version, size + sum(layer.size for layer in stack[len(retained) :])),
        ]
        bytes_written += stack[-1].size
        assert len(stack) <= 2 + math.log2(version)
    assert bytes_written <= sum(sizes) * math.log2(len(sizes))


def test_layered_manifest_matches_reference_set_at_every_version(spark, versions):
    rng = random.Random(5)
    versions.append("load", make_large_manifest(spark, 1000))
    expected = [set(), names(make_large_manifest(spark, 1000))]
    on_disk = set()
    for _ in range(8):
        parts, units = rng.choice([["a"], ["b"], ["a", "b"]]), rng.sample(range(5), 3)
        manifest, added = write(versions, parts[-1], units[:2])
        versions.replace("replace", parts, make_units_df(spark, units), manifest)
        replaced_partitions = [
            f"/part={part}/unit={unit}/" for part in parts for unit in units
        ]
        expected.append(
            {
                name
                for name in expected[-1]
                if not any(partition in name for partition in replaced_partitions)
            }
            | added
        )
        on_disk |= added

    assert [
        names(versions.file_list(version)) for version in range(len(expected))
    ] == expected
    for oldest_version in (1, 6, 9):
        unused = {
            row.location.partition("/_data/")[2]
            for row in versions.unused_files(oldest_version).collect()
        }
        assert unused == on_disk.difference(*expected[oldest_version:])


def test_small_update_to_large_manifest_writes_only_delta(spark, tmp_path):
    versions = Versions(spark, f"{tmp_path}/store")
    versions.append("load", make_large_manifest(spark, 50_000))
    versions.replace(
        "replace", ["a"], make_units_df(spark, [7, 8]), write(versions, "a", [7])[0]
    )
    assert pq.read_table(tmp_path / "store/_versions/00000002/files").num_rows == 3
    assert versions.file_list(None).count() == 49_999


def test_concurrent_writers_do_not_lose_layers(spark, versions):
    versions.append("load", make_large_manifest(spark, 1000))
    staged_writes = [write(versions, "a", [unit, "shared"]) for unit in range(3)]

    def make_writer(unit):
        return lambda: versions.replace(
            "replace",
            ["a"],
            make_units_df(spark, [unit, "shared"]),
            staged_writes[unit][0],
        )

    committed_versions = run_concurrently(spark, *map(make_writer, range(3)))
    current_files = names(versions.file_list(None))
    assert sorted(committed_versions) == [2, 3, 4] and len(current_files) == 1001
    assert [len(added & current_files) for _, added in staged_writes] == [
        2 if version == 4 else 1 for version in committed_versions
    ]


def test_missing_or_truncated_files_are_reported_and_block_rollback(spark, tmp_path):
    store = LinkStore(spark, f"{tmp_path}/store")
    store.add(
        markers(
            spark,
            [
                visit("http://a", origin=origin)
                for origin in ("gone +%", "cut", "kept /%20")
            ],
        )
    )
    store.delete(~F.col("data_origin").startswith("kept"))
    truncated_file, missing_file = sorted(
        Path(row.location.removeprefix("file:"))
        for row in store.versions.unused_files().collect()
    )
    truncated_file.write_bytes(b"PAR1")
    missing_file.unlink()

    lost_files = {
        (row.location, row.found) for row in store.versions.lost_files(1).collect()
    }
    assert lost_files == {(f"file:{truncated_file}", 4), (f"file:{missing_file}", None)}
    with pytest.raises(FileNotFoundError):
        store.versions.roll_back(1)
    assert store.versions.newest() == 2
    assert [
        main(["verify", store.versions.root, *version_args])
        for version_args in ([], ["--version", "1"])
    ] == [0, 1]
