"""A Parquet table that supports streaming upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgraph import files
from crawlgraph.functions.dates import DAY, period_start
from crawlgraph.operators.skew import top_n_per_group
from crawlgraph.runtime import limit_listing_parallelism
from crawlgraph.sources.sinks import reset_batch_dir, parse_partition_value

_PERIOD_SECONDS = 7 * DAY
_COMPACTION_SCHEMA = "period long, snapshot long, rows long"
# Compaction skips a layer whose row count exceeds this multiple of the newer rows being compacted.
_LAYER_RATIO = 4


class _Layer(NamedTuple):
    snapshot: int
    rows: int


# The layers of each period, oldest first.
_LayersByPeriod = dict[int, list[_Layer]]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per value of ``keys``.

    Each batch writes only its changed rows to ``changes/batch=<n>``, so its cost is independent of
    table size. Readers take each key's row from the latest batch. Only committed directories are
    visible, and rewriting a batch overwrites it.

    Every ``fold_after`` batches, the changes are compacted into snapshots. These are partitioned by the
    week of ``time_key``, a key column in epoch seconds, or form a single period if it is unset. Each period
    is a stack of geometrically smaller layers. Compaction merges the changes with only the top layers of
    comparable size and writes the result to ``snapshots/batch=<n>``, so both the layer count and write
    amplification are logarithmic in table size. It then writes a manifest of the current layers to
    ``folds/batch=<n>``.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: str
    time_key: str | None = None
    fold_after: int = 100

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, which must contain at most one row per key."""
        updates_df.write.parquet(self._vacant("changes", batch_id))
        if (batch_id + 1) % self.fold_after == 0 and not files.is_committed(
            self.spark, self._folder("folds", batch_id)
        ):
            self._fold(batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._merged(*self._contents())

    def _fold(self, batch_id: int) -> None:
        layers_by_period, changes_df = self._contents()
        change_counts = changes_df.groupBy(self._period()).count().collect()
        layers_to_compact = {
            period: _pop_layers_to_compact(
                layers_by_period.setdefault(period, []), row_count
            )
            for period, row_count in change_counts
        }
        compacted_df = (
            self._merged(layers_to_compact, changes_df)
            .withColumn("period", self._period())
            .hint("rebalance", "period")
        )
        compacted_df.write.partitionBy("period").parquet(
            self._vacant("snapshots", batch_id)
        )
        snapshot_df = self._read(
            "snapshots", [f"{batch_id}/period={period}" for period in layers_to_compact]
        )
        for period, row_count in snapshot_df.groupBy(self._period()).count().collect():
            layers_by_period[period].append(_Layer(batch_id, row_count))
        manifest_rows = [
            (period, *layer)
            for period, layers in layers_by_period.items()
            for layer in layers
        ]
        self.spark.createDataFrame(manifest_rows, _COMPACTION_SCHEMA).coalesce(
            1
        ).write.parquet(self._vacant("folds", batch_id))

    def _contents(self) -> tuple[_LayersByPeriod, DataFrame]:
        """Return the layers of each period and the changes since the last compaction.

        The manifest is safe to collect because the table's date range bounds the number of periods.
        """
        last_compacted_id = max(self._committed("folds", after=-1), default=-1)
        layers_by_period = {}
        if last_compacted_id >= 0:
            manifest_df = (
                self.spark.read.schema(_COMPACTION_SCHEMA)
                .parquet(self._folder("folds", last_compacted_id))
                .fillna(0)
            )
            for period, *layer in sorted(manifest_df.collect()):
                layers_by_period.setdefault(period, []).append(_Layer(*layer))
        return layers_by_period, self._read(
            "changes", self._committed("changes", after=last_compacted_id)
        )

    def _merged(
        self, layers_by_period: _LayersByPeriod, changes_df: DataFrame
    ) -> DataFrame:
        """Return each key's latest row. Base layers hold most rows, so they are anti-joined instead of ranked."""
        base_dirs, delta_dirs = [], []
        for period, layers in layers_by_period.items():
            for level, layer in enumerate(layers):
                (delta_dirs if level else base_dirs).append(
                    f"{layer.snapshot}/period={period}"
                )
        if delta_dirs:
            changes_df = changes_df.union(self._read("snapshots", delta_dirs))
        latest_df = top_n_per_group(changes_df, self.keys, [F.desc("batch")], 1).drop(
            "batch", "rank"
        )
        if not base_dirs:
            return latest_df
        base_df = self._read("snapshots", base_dirs).drop("batch")
        join_condition = [base_df[key].eqNullSafe(changes_df[key]) for key in self.keys]
        return base_df.join(
            changes_df.select(*self.keys), join_condition, "anti"
        ).union(latest_df)

    def _read(self, subdir: str, batches: Sequence[int | str]) -> DataFrame:
        """Read the given batches, or partitions within them, including the ``batch`` column."""
        reader = self.spark.read.schema(f"{self.schema}, batch long")
        if batches:
            reader = reader.option("basePath", f"{self.path}/{subdir}")
        with limit_listing_parallelism(self.spark):
            return reader.parquet(
                *(self._folder(subdir, batch) for batch in batches)
            ).drop("period")

    def _period(self) -> Column:
        event_time = F.coalesce(self.time_key, F.lit(0)) if self.time_key else F.lit(0)
        return period_start(event_time, _PERIOD_SECONDS)

    def _folder(self, subdir: str, batch: int | str) -> str:
        return f"{self.path}/{subdir}/batch={batch}"

    def _vacant(self, subdir: str, batch_id: int) -> str:
        return reset_batch_dir(self.spark, f"{self.path}/{subdir}", batch_id)

    def _committed(self, subdir: str, after: int) -> list[int]:
        dir_names = files.list_child_names(
            self.spark, f"{self.path}/{subdir}", prefix="batch="
        )
        batch_ids = sorted(
            batch_id
            for name in dir_names
            if (batch_id := int(parse_partition_value(name))) > after
        )
        return [
            batch_id
            for batch_id in batch_ids
            if files.is_committed(self.spark, self._folder(subdir, batch_id))
        ]


def _pop_layers_to_compact(layers: list[_Layer], row_count: int) -> list[_Layer]:
    """Pop and return the top layers to compact together with ``row_count`` new rows."""
    layers_to_compact = []
    while layers and layers[-1].rows <= _LAYER_RATIO * row_count:
        layers_to_compact.insert(0, layers.pop())
        row_count += layers_to_compact[0].rows
    return layers_to_compact
