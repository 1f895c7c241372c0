from pathlib import Path
from types import SimpleNamespace

import pytest

from crawlgraph import files
from crawlgraph.cli import main
from crawlgraph.runtime import (
    CHECKPOINT_DIR_KEY,
    materialize,
    settings,
    get_shared_dir,
    temporary_scratch,
)


def test_scratch_tables_are_written_to_shared_dir(spark):
    scratch_file, *_ = materialize(spark.range(3)).inputFiles()
    assert Path(files.open_system(scratch_file)[1]).is_relative_to(
        spark.conf.get(CHECKPOINT_DIR_KEY)
    )


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_scratch_removes_only_its_own_tables(spark):
    existing_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        scratch_file, *_ = materialize(spark.range(3)).inputFiles()
    assert not files.exists(spark, scratch_file)
    assert existing_df.count() == 3


def test_settings_are_restored_after_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False}
    original_values = [spark.conf.get(key, None) for key in overrides]
    with pytest.raises(InterruptedError), settings(spark, overrides):
        raise InterruptedError
    assert [spark.conf.get(key, None) for key in overrides] == original_values


def test_query_command_writes_result(spark, odd_dir, tmp_path):
    assert main(["query", "host_graph", odd_dir, "--output", f"{tmp_path}/graph"]) == 0
    assert spark.read.parquet(f"{tmp_path}/graph").count() > 0
