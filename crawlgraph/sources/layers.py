"""A versioned commit log in which each commit adds a delta layer to a table instead of rewriting it.

A commit is a directory with a Parquet table and a metadata file, published by an atomic rename. The metadata lists
the earlier layers it builds on. Each commit compacts the layers that are small relative to the newer ones. Layer sizes
therefore grow geometrically with age, so both the number of layers and the write amplification are logarithmic.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crawlgraph import files

METADATA_FILE = "note.json"
# Rewriting a layer this small is cheaper than making every reader merge it with the next one.
SMALL_LAYER_BYTES = 64 << 10
_GROWTH_FACTOR = 2


class Layer(NamedTuple):
    """The table written by commit ``number``, and its ``size`` in bytes."""

    number: int
    size: int


class LayerLog:
    """The commits under ``root``, with versions starting at 1. Safe for concurrent readers and writers."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.root = root
        self._schema = schema

    def has(self, commit_id: int | str) -> bool:
        return files.exists(self.spark, self._folder(commit_id))

    def newest(self) -> int:
        return files.count_consecutive(self.has)

    def note(self, commit_id: int | str) -> dict:
        return json.loads(
            files.read_text(self.spark, f"{self._folder(commit_id)}/{METADATA_FILE}")
        )

    def layers(self, version: int) -> list[Layer]:
        """Return the layers that make up the table as of ``version``, oldest first. Version 0 has none."""
        if not version:
            return []
        metadata = self.note(version)
        return [
            *map(Layer._make, metadata.get("below", [])),
            Layer(version, metadata.get("size", 0)),
        ]

    def read(self, *versions: int) -> DataFrame:
        """Return the rows written by the given commits."""
        paths = [
            files.escape_glob(f"{self._folder(version)}/files") for version in versions
        ]
        df = self.spark.read.schema(self._schema).parquet(*paths)
        # limit(0) tells the optimizer that the table is empty, so it can eliminate joins with it.
        return df if paths else df.limit(0)

    def publish(
        self,
        commit_id: int | str,
        metadata: dict,
        rows: DataFrame | None = None,
        below: Sequence[Layer] = (),
    ) -> bool:
        """Commit a version, or a metadata-only entry if given a name. Return False if another job committed it first."""

        def write_commit(commit_dir: str) -> None:
            commit_info = {"at": datetime.now(timezone.utc).isoformat()}
            if rows is not None:
                rows.hint("rebalance").write.parquet(f"{commit_dir}/files")
                commit_info |= {
                    "below": below,
                    "size": files.get_total_bytes(self.spark, commit_dir),
                }
            files.write_text(
                self.spark,
                f"{commit_dir}/{METADATA_FILE}",
                json.dumps(metadata | commit_info),
            )

        return files.claim_folder(self.spark, self._folder(commit_id), write_commit)

    def _folder(self, commit_id: int | str) -> str:
        return f"{self.root}/" + (
            f"name-{quote(commit_id, safe='')}"
            if isinstance(commit_id, str)
            else f"{commit_id:08d}"
        )


def plan_layer_compaction(layers: Sequence[Layer]) -> tuple[Sequence[Layer], list[int]]:
    """Return the older layers to keep as they are, and the versions of the layers to compact into the next commit."""

    def is_small(index: int) -> bool:
        return layers[index].size <= SMALL_LAYER_BYTES + _GROWTH_FACTOR * sum(
            newer.size for newer in layers[index + 1 :]
        )

    split_index = next(filter(is_small, range(len(layers))), len(layers))
    return layers[:split_index], [layer.number for layer in layers[split_index:]]
