"""Skew-tolerant joins and rankings for data in which one key has a large share of all rows."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlgraph.runtime import (
    reuse_join_partitioning,
    materialize,
    partitions_for,
    small_partitions_for,
    use_small_tasks,
)

# A key with more rows than this is hot: it would take up more than a tenth of a small task.
HOT_KEY_ROWS = 20_000

# ``monotonically_increasing_id`` stores the partition ID above this many low-order bits.
_ROW_BITS = 33
_TILE_ROWS = 1000
_INLINE_ROW_EXPR = "inline(array(struct(*)))"


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``facts``, which may have hot keys, to a ``dimension`` with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle
    and no downstream operator reuses the join's partitioning. The dimension, which may just have been
    aggregated by the same keys, and the output join keys therefore pass through generators, which hide
    their partitioning from the planner.

    Spark broadcasts the dimension if it is small enough. It estimates Parquet inputs by their compressed size and
    could also pick the fact table for broadcast, so an inner join is run as a left outer join to prevent that.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_row = F.array(F.struct(*keys))
    if how == "inner":
        joined_df = facts.join(
            dimension.selectExpr(_INLINE_ROW_EXPR, "true AS _found"), keys, "left"
        )
        key_row = F.when(F.col("_found"), key_row)
    else:
        joined_df = facts.join(dimension.selectExpr(_INLINE_ROW_EXPR), keys, how)
    alias_to_key = {f"_key{index}": key for index, key in enumerate(keys)}
    return (
        joined_df.select(F.inline(key_row).alias(*alias_to_key), "*")
        .drop(*keys, "_found")
        .withColumnsRenamed(alias_to_key)
    )


def lookup_in_place(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle hash join inputs with small partitions and no hot keys, so that later steps can reuse the partitioning."""
    return facts.join(dimension.hint("shuffle_hash"), list(keys), how)


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of ``keys``, aliased as ``_hash``. Null keys also get a non-null hash."""
    return F.xxhash64(*keys).alias("_hash")


def split_off(
    df: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (unmatched, matched) rows by whether their :func:`key_hash` is in ``hashes``.

    No key appears in both. The matched rows are expected to be few and are materialized to avoid rescanning ``df``.
    """
    hashed_df = df.select("*", key_hash(keys))
    unmatched_df, matched_df = (
        lookup(hashed_df, hashes, "_hash", how).drop("_hash")
        for how in ("anti", "semi")
    )
    return unmatched_df, materialize(matched_df, "split-off")


def compute_per_key(
    tables: Sequence[DataFrame],
    key: str,
    transform: Callable[..., DataFrame],
    rows: int,
) -> DataFrame:
    """Materialize and return ``transform(*tables, hot)``. Each of its groupings, windows and joins must include ``key``.

    The tables are repartitioned by ``key`` once and all steps reuse that partitioning. That would send all rows of a
    hot key to one task, so hot keys are processed separately with ``hot=True``. ``rows`` is the largest row count
    that any step handles.
    """
    spark = tables[0].sparkSession
    num_partitions = small_partitions_for(spark, rows)
    key_counts = (
        reduce(DataFrame.union, (table.select(key_hash([key])) for table in tables))
        .groupBy("_hash")
        .count()
    )
    with use_small_tasks(spark, rows):
        hot_keys = materialize(
            key_counts.where(F.col("count") > HOT_KEY_ROWS).select("_hash"), "hot-keys"
        )
        regular_tables, hot_tables = zip(
            *(split_off(table, [key], hot_keys) for table in tables)
        )
        hot_result_df = materialize(transform(*hot_tables, hot=True), "report")
        with reuse_join_partitioning(spark, num_partitions):
            regular_result_df = transform(
                *(table.repartition(num_partitions, key) for table in regular_tables),
                hot=False,
            )
            return materialize(regular_result_df, "report").union(hot_result_df)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based ``rank``.

    For limits up to 1,000, Spark applies the group limit map-side, so a hot group is never shuffled in full.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= limit)


def assign_dense_ids(df: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """Add a consecutive 0-based ``id``, sorted by ``order``, and return the DataFrame and its row count.

    Each partition of a global sort numbers its own rows. Only the partition sizes are collected to the driver.
    """
    sorted_df = _materialize_sorted_ranges(df, order)
    partition_sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<long>"),
        F.col("_range").cast("int"),
    )
    return (
        sorted_df.select(
            *df.columns, (offset + F.col("_row") % 2**_ROW_BITS).alias("id")
        ),
        offsets[-1],
    )


def number_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as the column ``name``, without shuffling a whole group to one task.

    A global sort splits a hot group into ranges, at most one per partition. Each range numbers its own
    rows and is offset by the sizes of the group's preceding ranges. ``order`` must have no ties.
    ``totals`` maps output column names to the columns to sum over each group.
    """
    totals = totals or {}
    sorted_df = _materialize_sorted_ranges(df, [*group, *order])
    range_stats = sorted_df.groupBy(*group, "_range").agg(
        F.count("*").alias("_size"),
        F.max("_row").alias("_last"),
        *(F.sum(column).alias(total) for total, column in totals.items()),
    )
    group_window = Window.partitionBy(*group)
    offsets_df = range_stats.select(
        *group,
        "_range",
        (F.sum("_size").over(group_window.orderBy("_range")) - F.col("_last")).alias(
            "_shift"
        ),
        *(F.sum(total).over(group_window).alias(total) for total in totals),
    )
    row_number = F.col("_row") + F.col("_shift")
    return lookup(sorted_df, offsets_df, [*group, "_range"]).select(
        *df.columns, row_number.alias(name), *totals
    )


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many join, salting both sides to split each key's cross product into tiles of bounded size.

    The number of partitions is based on the output row count, which is computed first. A broadcast join,
    or coalescing partitions by input size, would merge the tiles back together.
    """
    keys = list(keys)
    left_rows = F.col("_left_rows")
    right_rows = F.col("_right_rows")
    left_counts = left.groupBy(*keys).agg(F.count("*").alias("_left_rows"))
    key_counts = left_counts.join(
        right.groupBy(*keys).agg(F.count("*").alias("_right_rows")), keys
    )
    total_pairs, max_pairs_per_key = key_counts.agg(
        F.sum(left_rows * right_rows), F.max(left_rows * right_rows)
    ).first()

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        num_tiles, num_other_tiles = (
            F.ceil(F.col(f"{name}_rows") / _TILE_ROWS)
            for name in (salt_col, other_salt_col)
        )
        return lookup(df, key_counts, keys).select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), num_tiles).alias(salt_col),
            F.explode(F.sequence(F.lit(0), num_other_tiles - 1)).alias(other_salt_col),
        )

    join_keys = keys
    if total_pairs and max_pairs_per_key > _TILE_ROWS**2:
        left = add_salt(left, "_left", "_right")
        right = add_salt(right, "_right", "_left")
        join_keys = [*keys, "_left", "_right"]
    num_partitions = partitions_for(left.sparkSession, total_pairs or 0)
    joined_df = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return joined_df.drop("_left", "_right")


def _materialize_sorted_ranges(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Sort and materialize ``df``, pinning each row's partition (``_range``) and its consecutive ``_row`` ID within it."""
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()), "sorted"
    )
    return sorted_df.withColumn("_range", F.shiftright("_row", _ROW_BITS))
