"""Skew-tolerant window operations over each key's history, ordered by the ``date`` column (epoch seconds).

A plain window would sort the whole history of a hot URL in one task. Here each window partition holds
at most one day of a key's rows, or one summary row per day, unless the caller knows that there are
no hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crawlgraph.functions.dates import DAY, period_start
from crawlgraph.operators.skew import lookup
from crawlgraph.runtime import materialize

# Runs are first merged within blocks of this many observations.
RUN_BLOCK_SIZE = 1 << 16


class RunningAggregate(NamedTuple):
    """An aggregate over the rows strictly before, or strictly after, the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    ahead: bool = False


def max_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least, ahead=True)


def sum_before(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
    )


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates to rows that are unique by ``keys`` and ``date``."""

    def build_window(
        partition_cols: Sequence[str], order_col: str, agg: RunningAggregate
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc(order_col) if agg.ahead else order_col
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    day_keys = [*keys, "_day"]
    bucketed_df = df.withColumn("_day", period_start(F.col("date"), DAY))
    daily_df = bucketed_df.groupBy(*day_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
    )
    daily_running_df = daily_df.withColumns(
        {
            name: agg.aggregate(F.col(name)).over(build_window(keys, "_day", agg))
            for name, agg in columns.items()
        }
    )
    merged_columns = {
        name: agg.merge(
            F.col(name),
            agg.aggregate(agg.value).over(build_window(day_keys, "date", agg)),
        )
        for name, agg in columns.items()
    }
    return (
        bucketed_df.join(daily_running_df, day_keys)
        .withColumns(merged_columns)
        .drop("_day")
    )


def with_sequence_columns(
    df: DataFrame, keys: Sequence[str], hot: bool = True
) -> DataFrame:
    """Add a 0-based ``ordinal``, ``previous_date`` and ``next_date`` to rows unique by ``keys`` and ``date``.

    Rows with a null key or date are dropped. Pass ``hot=False`` if there are no hot keys: each key's history is then
    sorted in a single window, which avoids a shuffle when the rows are already partitioned by key.
    """
    date = F.col("date")
    if hot:
        return with_running_aggregates(
            df,
            keys,
            ordinal=sum_before(F.lit(1)),
            previous_date=max_before(date),
            next_date=min_after(date),
        )
    key_window = Window.partitionBy(*keys).orderBy(date)
    return df.select(
        "*",
        (F.row_number().over(key_window) - 1).cast("long").alias("ordinal"),
        F.lag(date).over(key_window).alias("previous_date"),
        F.lead(date).over(key_window).alias("next_date"),
    ).dropna(subset=[*keys, "date"])


def find_nearest_visits(
    queries: DataFrame, visits: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each distinct ``keys`` and ``date`` in ``queries``, find the nearest preceding and following visit.

    ``before`` and ``after`` are structs of the visit's ``date`` and ``tag``, or null. Both include a
    visit in the same second, and ties within a second go to the smallest tag. Queries and visits are
    unioned into one timeline, which avoids joining each query to every visit of its URL.
    """
    timeline = (
        queries.select(
            *keys,
            "date",
            F.lit(None).cast("string").alias("tag"),
            F.lit(True).alias("asked"),
        )
        .union(visits.select(*keys, "date", "tag", F.lit(False)))
        .groupBy(*keys, "date")
        .agg(F.min("tag").alias("tag"), F.max("asked").alias("asked"))
    )
    visit = F.when(F.col("tag").isNotNull(), F.struct("date", "tag"))
    neighbors_df = with_running_aggregates(
        timeline, keys, before=max_before(visit), after=min_after(visit)
    )
    nearest_columns = (
        F.coalesce(visit, F.col(name)).alias(name) for name in ("before", "after")
    )
    return neighbors_df.where("asked").select(*keys, "date", *nearest_columns)


def merge_consecutive_runs(
    observations: DataFrame,
    keys: Sequence[str],
    block_size: int | None = RUN_BLOCK_SIZE,
) -> DataFrame:
    """Merge observations with equal ``keys`` and consecutive ordinals into runs (gaps and islands).

    The input comes from :func:`with_sequence_columns`. Each run has a ``first_date``, ``last_date``, ``length``
    and the ``next_date`` of its last observation. Runs are first merged within blocks of ordinals; only those
    that touch a block boundary, at most two per block, are then merged across the whole key. Pass
    ``block_size=None`` if every key is known to have few observations.
    """
    first_ordinal = F.col("first")
    last_ordinal = F.col("first") + F.col("length") - 1
    single_row_runs = observations.select(
        *keys,
        F.col("ordinal").alias("first"),
        F.lit(1).cast("long").alias("length"),
        F.col("date").alias("first_date"),
        F.col("date").alias("last_date"),
        "next_date",
    )
    if block_size is None:
        return _merge_adjacent_runs(single_row_runs, keys, F.lit(0)).drop("first")
    block_runs = _merge_adjacent_runs(
        single_row_runs, keys, F.floor(first_ordinal / block_size)
    )
    at_block_boundary = (first_ordinal % block_size == 0) | (
        last_ordinal % block_size == block_size - 1
    )
    return _merge_adjacent_runs(
        block_runs, keys, F.when(at_block_boundary, -1).otherwise(first_ordinal)
    ).drop("first")


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    window = Window.partitionBy(*keys, "_part").orderBy("first")
    first_ordinal = F.col("first")
    end_exclusive = F.col("first") + F.col("length")
    is_run_start = F.col("_opens")
    is_run_end = F.col("_closes")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start_columns = {
        name: F.max(F.when(is_run_start, F.col(name))).over(running_window)
        for name in ("first", "first_date")
    }
    # Keep the last row of each merged run, with its start values forward-filled from the run's first row.
    return (
        runs.withColumn("_part", bucket)
        .withColumn(
            "_opens", ~F.lag(end_exclusive).over(window).eqNullSafe(first_ordinal)
        )
        .withColumn(
            "_closes", ~F.lead(first_ordinal).over(window).eqNullSafe(end_exclusive)
        )
        .where(is_run_start | is_run_end)
        .withColumns(
            {**start_columns, "length": end_exclusive - start_columns["first"]}
        )
        .where(is_run_end)
        .select(*runs.columns)
    )


def asof_join_latest_date(
    queries: DataFrame, events: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """For each distinct ``keys`` and ``date`` in ``queries``, add the latest event date at or before it as ``output_col``.

    Uses the latest event of the same day, falling back to the summaries of earlier days, which are few per key.
    """
    date, is_event = F.col("date"), F.col("_event")
    timeline = queries.select(*keys, date, F.lit(False).alias("_event")).union(
        events.select(*keys, date, F.lit(True))
    )
    timeline = materialize(
        timeline.distinct().withColumn("_day", period_start(date, DAY)), "timeline"
    )
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_df = timeline.groupBy(*keys, "_day").agg(
        F.max(F.when(is_event, date)).alias("_last")
    )
    prior_days_df = daily_df.select(
        *keys, "_day", F.max("_last").over(prior_days_window).alias("_before")
    )
    same_day_latest = F.max(F.when(is_event, date)).over(
        Window.partitionBy(*keys, "_day").orderBy(date)
    )
    same_day_df = timeline.withColumn("_today", same_day_latest).where(~is_event)
    return lookup(same_day_df, prior_days_df, [*keys, "_day"]).select(
        *keys, date, F.coalesce("_today", "_before").alias(output_col)
    )
