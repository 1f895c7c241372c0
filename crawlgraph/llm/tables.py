"""Helpers to load corpus tables, each stored as ``<name>.parquet``, and to locate tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from crawlgraph import files
from crawlgraph.sources.tables import table_path

# Spark's minimum input split size. A table with fewer bytes than this per core leaves cores idle.
_MIN_SPLIT_BYTES = 4 << 20


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows cost far more to process than to shuffle, repartitioning it across all cores if small."""
    df = load_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        files.get_total_bytes(spark, table_path(data_dir, name))
        < num_cores * _MIN_SPLIT_BYTES
    )
    return df.repartition(num_cores) if is_small else df


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"
