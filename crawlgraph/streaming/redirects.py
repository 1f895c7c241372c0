"""Check during a crawl whether each redirect's target is fetched within the follow-up window.

A stream-stream outer join requires a watermark, which would drop late visits, and it would match a
redirect with every visit to its target. Instead, each batch appends its visits to a log and recomputes
only the redirects those visits can affect. Event time is bucketed into *slots* as long as the follow-up
window, so a follow-up falls in either the redirect's slot or the next one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlgraph import files
from crawlgraph.analytics.views import is_redirect, is_visit
from crawlgraph.functions.dates import DAY, HOUR, period_start
from crawlgraph.operators.skew import lookup
from crawlgraph.runtime import limit_listing_parallelism, staged, temporary_scratch
from crawlgraph.sources.swaps import commit_pending_swaps, swap_files, list_table_files
from crawlgraph.streaming.keyed_table import KeyedTable
from crawlgraph.streaming.running import start_stream

FOLLOW_WINDOW_SECONDS = HOUR

_REDIRECT_KEYS = ["data_origin", "source", "date", "target"]
_SLOT_KEYS = ["data_origin", "target", "slot"]
_VISIT_SCHEMA = (
    "data_origin string, source string, date long, tag string, target string, slot long"
)
_RESULT_SCHEMA = "data_origin string, source string, date long, target string, delay_seconds long, target_status string"
_SMALL_FILE_BYTES = 16 << 20
_COMPACTED_FILE_BYTES = 128 << 20


def follow_redirects(
    markers: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    period_days: int = 7,
    compact_after: int = 100,
) -> StreamingQuery:
    """Start a query that matches redirects in a marker stream to target visits, regardless of arrival order.

    The visit log is partitioned into ``period_days`` of event time; this value must not change across
    restarts. Each batch reads only the partitions around its own visits. A replayed batch appends duplicate
    visits, which do not affect results. Every ``compact_after`` batches, each partition's small files are compacted.
    """
    results_table = _get_results_table(markers.sparkSession, path)
    log_path = f"{path}/visits"
    period_seconds = period_days * DAY

    def write_batch(visits: DataFrame, batch_id: int) -> None:
        period = period_start(F.col("slot"), period_seconds)
        with staged(visits.distinct()) as new_visits_df:
            _log_writer(
                new_visits_df.repartitionByRange("slot", "source"), period
            ).mode("append").save(log_path)
            slots_df = new_visits_df.select(_explode_slots(-1, 0, 1)).distinct()
            nearby_visits_df = lookup(
                _read_periods(log_path, slots_df.select(period).distinct()),
                slots_df,
                "slot",
                "semi",
            )
            results_table.upsert(
                _find_earliest_follow_ups(
                    _find_affected_redirects(nearby_visits_df, new_visits_df),
                    nearby_visits_df,
                ),
                batch_id,
            )
        if (batch_id + 1) % compact_after == 0:
            with temporary_scratch(visits.sparkSession):
                _compact_log(visits.sparkSession, log_path, period)

    target = F.when(
        is_redirect() & (F.col("extras") != F.col("source")), F.col("extras")
    ).alias("target")
    slot = period_start(F.col("date"), FOLLOW_WINDOW_SECONDS).alias("slot")
    visits = markers.where(is_visit()).select(
        "data_origin", "source", "date", "tag", target, slot
    )
    return start_stream(visits, checkpoint, write_batch, interval=interval)


def read_followed_redirects(spark: SparkSession, path: str) -> DataFrame:
    """Return all redirects processed so far with their follow-up delay and status, or nulls if not yet followed."""
    return _get_results_table(spark, path).read()


def _get_results_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{path}/redirects", _REDIRECT_KEYS, _RESULT_SCHEMA, time_key="date"
    )


def _explode_slots(*offsets: int) -> Column:
    """Explode each row into one row per offset, shifting ``slot`` by that number of slots."""
    return F.explode(
        F.array(*(F.col("slot") + offset * FOLLOW_WINDOW_SECONDS for offset in offsets))
    ).alias("slot")


def _log_writer(visits: DataFrame, period: Column) -> DataFrameWriter:
    sorted_df = visits.withColumn("period", period).sortWithinPartitions(
        "period", "slot"
    )
    return sorted_df.write.format("parquet").partitionBy("period")


def _compact_log(spark: SparkSession, log_path: str, period: Column) -> None:
    """Compact the small files in each partition that has more than one. Large files are not read or rewritten."""
    commit_pending_swaps(spark, log_path)
    small_files_df = list_table_files(spark, log_path).where(
        F.col("size") < _SMALL_FILE_BYTES
    )
    small_files_df = small_files_df.withColumn(
        "period", F.regexp_extract("name", r"\Aperiod=([^/]*)/", 1)
    )
    fragmented_periods_df = (
        small_files_df.groupBy("period")
        .count()
        .where(F.col("count") > 1)
        .select("period")
    )
    files_to_compact_df = small_files_df.join(fragmented_periods_df, "period", "semi")
    if total_bytes := files_to_compact_df.agg(F.sum("size")).first()[0]:
        visits = (
            _read_periods(log_path, fragmented_periods_df)
            .where(F.col("_metadata.file_size") < _SMALL_FILE_BYTES)
            .distinct()
        )
        compacted_df = visits.repartitionByRange(
            math.ceil(total_bytes / _COMPACTED_FILE_BYTES), "slot", "source"
        )
        swap_files(
            log_path, files_to_compact_df, _log_writer(compacted_df, period).save
        )


def _read_periods(log_path: str, periods_df: DataFrame) -> DataFrame:
    """Read the given log partitions without listing files in any others.

    The periods are safe to collect because the log's date range bounds their number.
    """
    spark = periods_df.sparkSession
    partition_names = {f"period={start}" for (start,) in periods_df.collect()} & set(
        files.list_child_names(spark, log_path)
    )
    with limit_listing_parallelism(spark):
        return spark.read.schema(_VISIT_SCHEMA).parquet(
            *(f"{log_path}/{name}" for name in sorted(partition_names))
        )


def _find_affected_redirects(visits: DataFrame, new_visits_df: DataFrame) -> DataFrame:
    """Return new redirects, plus logged redirects whose target has a new visit in the same or the next slot."""
    has_target = F.col("target").isNotNull()
    fetched_targets_df = new_visits_df.select(
        "data_origin", F.col("source").alias("target"), _explode_slots(-1, 0)
    ).distinct()
    matched_redirects_df = lookup(
        visits.where(has_target), fetched_targets_df, _SLOT_KEYS, "semi"
    )
    return matched_redirects_df.unionByName(new_visits_df.where(has_target))


def _find_earliest_follow_ups(redirects_df: DataFrame, visits: DataFrame) -> DataFrame:
    """Find each redirect's earliest follow-up. Each slot's array is bounded to one visit per second."""
    deduplicated_df = (
        visits.withColumn("target", F.col("source"))
        .groupBy(*_SLOT_KEYS, "date")
        .agg(F.min("tag").alias("tag"))
    )
    slot_visits_df = deduplicated_df.groupBy(*_SLOT_KEYS).agg(
        F.collect_list(F.struct("date", "tag")).alias("visits")
    )
    visits_in_window = F.filter(
        "visits",
        lambda visit: (visit["date"] - F.col("date")).between(0, FOLLOW_WINDOW_SECONDS),
    )
    follow_up = F.min(F.array_min(visits_in_window))
    return (
        lookup(
            redirects_df.select(*_REDIRECT_KEYS, _explode_slots(0, 1)),
            slot_visits_df,
            _SLOT_KEYS,
            "left",
        )
        .groupBy(*_REDIRECT_KEYS)
        .agg(
            (follow_up["date"] - F.col("date")).alias("delay_seconds"),
            follow_up["tag"].alias("target_status"),
        )
    )
