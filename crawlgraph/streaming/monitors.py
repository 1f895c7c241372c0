"""Streaming aggregations that monitor a crawl. Results include late data and are independent of arrival order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlgraph.analytics.views import (
    is_capture,
    is_error_status,
    is_link,
    is_visit,
    latest_visit,
)
from crawlgraph.functions.dates import HOUR, period_start
from crawlgraph.operators.responses import filter_http_responses, validate_responses
from crawlgraph.schema import BAD_DATE, BAD_URL, MARKER_COLUMNS
from crawlgraph.streaming.keyed_table import KeyedTable
from crawlgraph.streaming.running import start_stream

SESSION_GAP_SECONDS = 1800
THROTTLED_STATUSES = ("429", "503")


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation whose changed rows are upserted into a table with the given ``keys`` and ``schema``.

    ``aggregate`` also works on static DataFrames. ``time_key`` is the key used to partition the table.
    ``present`` transforms the stored rows into the final result at read time.
    """

    aggregate: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    schema: str
    time_key: str | None = None
    present: Callable[[DataFrame], DataFrame] | None = None

    def start(
        self,
        stream_df: DataFrame,
        path: str,
        checkpoint: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        table = self._table(stream_df.sparkSession, path)
        return start_stream(
            self.aggregate(stream_df), checkpoint, table.upsert, "update", interval
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Return the result for all data processed so far."""
        stored_df = self._table(spark, path).read()
        return self.present(stored_df) if self.present else stored_df

    def _table(self, spark: SparkSession, path: str) -> KeyedTable:
        return KeyedTable(spark, path, self.keys, self.schema, self.time_key)


def host_activity(markers: DataFrame) -> DataFrame:
    """Count visits, visit outcomes and discovered links per host and UTC hour."""
    status = F.col("tag")
    return markers.groupBy(
        period_start(F.col("date"), HOUR).alias("window_start"), "source_host"
    ).agg(
        F.count_if(is_visit()).alias("visits"),
        F.count_if(is_capture()).alias("ok"),
        F.count_if(is_visit() & status.rlike(r"\A3[0-9]{2}\z")).alias("redirects"),
        F.count_if(is_visit() & is_error_status(status)).alias("failures"),
        F.count_if(is_link()).alias("links"),
    )


def reject_rate(records: DataFrame) -> DataFrame:
    """Compute each crawl's rate of invalid response dates or URLs over 1-hour windows sliding every 15 minutes."""
    error_type = F.col("error_type")
    windowed_df = (
        validate_responses(filter_http_responses(records))
        .groupBy(F.window("received_at", "1 hour", "15 minutes"), "data_origin")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(error_type == BAD_DATE).alias("bad_dates"),
            F.count_if(error_type == BAD_URL).alias("bad_urls"),
            (F.count(error_type) / F.count("*")).alias("reject_rate"),
        )
    )
    return windowed_df.select(
        F.unix_seconds("window.start").alias("window_start"), *windowed_df.columns[1:]
    )


def page_state(markers: DataFrame) -> DataFrame:
    """Return each URL's latest status and redirect target, with its visit time range and visit count."""
    return (
        markers.where(is_visit())
        .groupBy("source")
        .agg(
            latest_visit()["tag"].alias("status"),
            latest_visit()["extras"].alias("redirect_to"),
            F.min("date").alias("first_visit"),
            F.max("date").alias("last_visit"),
            F.max(F.when(is_capture(), F.col("date"))).alias("last_ok"),
            F.count("*").alias("visits"),
        )
    )


def link_discovery(markers: DataFrame) -> DataFrame:
    """Return the earliest occurrence of each linked URL."""
    occurrence = F.struct(
        F.col("date").alias("discovered_at"),
        F.col("source").alias("found_on"),
        "tag",
        "data_origin",
    )
    return (
        markers.where(is_link())
        .groupBy("link")
        .agg(F.min(occurrence).alias("first"))
        .select("link", "first.*")
    )


def visit_slots(markers: DataFrame) -> DataFrame:
    """Aggregate deduplicated visits by crawl, host and slot, a tumbling window as long as the session gap.

    A session gap cannot fit inside a slot, so sessions consist of whole slots. This avoids skew: even
    a hot host needs only one small aggregate state row per slot, and these are spread across all partitions.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*MARKER_COLUMNS)), 256))
    visits_df = markers.where(is_visit()).select(
        "data_origin", "source_host", "date", "tag", digest.alias("digest")
    )
    return (
        visits_df.dropDuplicates(["digest"])
        .groupBy(
            "data_origin",
            "source_host",
            period_start(F.col("date"), SESSION_GAP_SECONDS).alias("slot"),
        )
        .agg(
            F.min("date").alias("first_visit"),
            F.max("date").alias("last_visit"),
            F.count("*").alias("visits"),
            F.count_if(F.col("tag").isin(*THROTTLED_STATUSES)).alias("throttled"),
        )
    )


def sessions(slots_df: DataFrame) -> DataFrame:
    """Sessionize :func:`visit_slots`, including open sessions. Each host has at most 48 slots per day to sort."""
    host_keys = ["data_origin", "source_host"]
    host_window = Window.partitionBy(*host_keys).orderBy("slot")
    is_new_session = (
        F.col("first_visit") - F.lag("last_visit").over(host_window)
        > SESSION_GAP_SECONDS
    )
    return (
        slots_df.withColumn("after_gap", is_new_session)
        .withColumn("session", F.count_if("after_gap").over(host_window))
        .groupBy(*host_keys, "session")
        .agg(
            F.min("first_visit").alias("session_start"),
            F.max("last_visit").alias("session_end"),
            F.sum("visits").alias("visits"),
            F.sum("throttled").alias("throttled"),
        )
        .drop("session")
    )


HOST_ACTIVITY = Monitor(
    host_activity,
    ["window_start", "source_host"],
    "window_start long, source_host string, visits long, ok long, redirects long, failures long, links long",
    time_key="window_start",
)
REJECT_RATE = Monitor(
    reject_rate,
    ["window_start", "data_origin"],
    "window_start long, data_origin string, responses long, bad_dates long, bad_urls long, reject_rate double",
    time_key="window_start",
)
PAGE_STATE = Monitor(
    page_state,
    ["source"],
    "source string, status string, redirect_to string, first_visit long, last_visit long, last_ok long, visits long",
)
LINK_DISCOVERY = Monitor(
    link_discovery,
    ["link"],
    "link string, discovered_at long, found_on string, tag string, data_origin string",
)
CRAWL_SESSIONS = Monitor(
    visit_slots,
    ["data_origin", "source_host", "slot"],
    "data_origin string, source_host string, slot long, first_visit long, last_visit long, visits long, throttled long",
    time_key="slot",
    present=sessions,
)
