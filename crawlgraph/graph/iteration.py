"""Utilities for iterative algorithms: reliable checkpointing and edges pre-partitioned for repeated joins."""

from __future__ import annotations

import json
import math
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crawlgraph.files import ScratchFolder
from crawlgraph.runtime import (
    MIN_PARTITIONS,
    cached,
    materialize,
    partitions_for,
    save_table,
    create_scratch_dir,
    settings,
    get_shared_dir,
)

# Checkpoints inherit Spark's size estimate, which every join multiplies. Writing a table resets it.
# The interval is odd so that a loop that alternately checkpoints two DataFrames resets both.
_CHECKPOINTS_PER_TABLE = 5

# Shards are hash-partitioned, so they must be much smaller than a partition to distribute evenly.
_SHARDS_PER_PARTITION = 8

# An unrolled loop repeats the same step many times. These settings let the steps reuse generated code and
# disable analyses whose cost is superlinear in the plan size.
_LOOP_SETTINGS = {
    "spark.sql.codegen.useIdInClassName": False,
    "spark.sql.analyzer.failAmbiguousSelfJoin": False,
    "spark.sql.constraintPropagation.enabled": False,
    "spark.sql.ui.explainMode": "simple",
}
_STATIC_PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@dataclass
class IterativeRun:
    """A single run of an iterative algorithm over approximately ``rows`` rows."""

    rows: int
    partitions: int
    cuts: int = 0

    def cut(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` to the shared directory, truncating its lineage for both planning and failure recovery."""
        self.cuts += 1
        return (
            df.checkpoint()
            if self.cuts % _CHECKPOINTS_PER_TABLE
            else materialize(df, "iteration")
        )

    def measure(self, df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
        """Like :meth:`cut`, but also return aggregate metrics of ``df`` computed in the same pass."""
        return _compute_with_metrics(self.cut, df, aggregates)

    def count(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`cut`, but also return the row count."""
        result, metrics = self.measure(df, rows=F.count("*"))
        return result, metrics["rows"]

    @contextmanager
    def adjacency(
        self, edges: DataFrame, replan: bool = False
    ) -> Iterator[ShardedAdjacency]:
        """Partition ``edges`` by source and cache them for reuse by all joins within the block.

        Hubs are sharded, so edge joins have no hot keys and re-planning each step would only add overhead.
        Adaptive query execution is therefore disabled in the block. Set ``replan`` if other joins there need it.
        """
        hub_shards = self._hubs(edges)
        shard_count = _shard_count(hub_shards) if hub_shards else None
        if hub_shards:
            sharded_edges = edges.withColumn(
                "shard", F.pmod(F.hash("dst"), shard_count)
            )
            partitioned_edges = sharded_edges.repartition(
                self.partitions, "src", "shard"
            )
        else:
            partitioned_edges = edges.repartition(self.partitions, "src")
        with cached(partitioned_edges):
            # Spark only knows the partitioning of a cached DataFrame once it has been materialized.
            partitioned_edges.count()
            with settings(edges.sparkSession, {} if replan else _STATIC_PLAN_SETTINGS):
                yield ShardedAdjacency(partitioned_edges, list(hub_shards), shard_count)

    def _hubs(self, edges: DataFrame) -> dict[int, int]:
        """Return the shard count for each source vertex whose edges would fill more than half a partition.

        Shard counts are proportional to out-degree, so there are at most a few hubs and shards per partition.
        """
        if self.partitions <= MIN_PARTITIONS:
            return {}
        rows_per_partition = self.rows / self.partitions
        hub_degrees = (
            edges.groupBy("src").count().where(F.col("count") > rows_per_partition / 2)
        )
        return {
            hub: math.ceil(_SHARDS_PER_PARTITION * degree / rows_per_partition)
            for hub, degree in hub_degrees.collect()
        }


class StateStore:
    """Stores the states of a long-running iteration in the shared directory, retaining only the latest ``keep``.

    A state is deleted only after its successor has been written, so recovery from executor loss never needs it.
    """

    def __init__(self, keep: int = 1) -> None:
        self._keep = keep
        self._folders: deque[ScratchFolder] = deque()

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the latest state and return it."""
        self._folders.append(create_scratch_dir(df.sparkSession, "state"))
        state = save_table(df, f"{self._folders[-1].uri}/table")
        if len(self._folders) > self._keep:
            self._folders.popleft().remove()
        return state

    def measure(self, df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
        """Like :meth:`save`, but also return aggregate metrics of ``df`` computed in the same pass."""
        return _compute_with_metrics(self.save, df, aggregates)


@dataclass(frozen=True)
class ShardedAdjacency:
    """Cached, pre-partitioned edges that can be joined to vertex states without reshuffling the edges.

    To avoid skew, the edges of each vertex in ``hubs`` are salted into ``shards`` shards, and its state is
    replicated to every shard.
    """

    edges: DataFrame
    hubs: list[int]
    shards: Column | None

    def send(self, states: DataFrame, how: str = "inner") -> DataFrame:
        """Join each edge to the row of ``states`` whose ``id`` is its source."""
        src_states = states.withColumnRenamed("id", "src")
        join_keys = ["src"]
        if self.hubs:
            src_states = src_states.withColumn(
                "shard", F.explode(F.sequence(F.lit(0), self.shards - 1))
            )
            join_keys = ["src", "shard"]
        return self.edges.join(src_states.hint("shuffle_hash"), join_keys, how)


@contextmanager
def iterating(
    spark: SparkSession, row_count: int, row_weight: int = 1
) -> Iterator[IterativeRun]:
    """Configure the session for an iterative algorithm within the block.

    Shuffle partitions are sized for ``row_count`` rows, each ``row_weight`` times the size of an edge row.
    """
    get_shared_dir(spark)
    run = IterativeRun(row_count, partitions_for(spark, row_count * row_weight))
    with settings(
        spark, _LOOP_SETTINGS | {"spark.sql.shuffle.partitions": run.partitions}
    ):
        yield run


def _compute_with_metrics(
    compute_fn: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    aggregates: dict[str, Column],
) -> tuple[DataFrame, dict]:
    observation = Observation()
    result = compute_fn(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return result, observation.get


def _shard_count(hub_shards: dict[int, int]) -> Column:
    shard_counts = F.from_json(F.lit(json.dumps(hub_shards)), "map<string, int>")
    return F.when(
        F.col("src").isin(list(hub_shards)), shard_counts[F.col("src").cast("string")]
    ).otherwise(1)
