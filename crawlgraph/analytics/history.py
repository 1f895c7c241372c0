"""How pages and their links change over time."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgraph.analytics.views import (
    is_capture,
    is_link,
    is_visit,
    latest_visits,
    get_capture_links,
    live_pages,
)
from crawlgraph.operators.skew import lookup, lookup_in_place, compute_per_key
from crawlgraph.operators.timeline import (
    RUN_BLOCK_SIZE,
    merge_consecutive_runs,
    with_sequence_columns,
)
from crawlgraph.runtime import materialize, small_partitions_for


def sequence_captures(markers: DataFrame, hot: bool = True) -> DataFrame:
    """Return each page's captures with their ``ordinal``, ``previous_date`` and ``next_date``."""
    return with_sequence_columns(
        markers.where(is_capture()).select("source", "date").distinct(), ["source"], hot
    )


def build_page_status_history(markers: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of each URL's status and redirect target. Current rows have a null ``valid_to``."""
    state = F.struct(F.col("tag").alias("status"), F.col("extras").alias("redirect_to"))
    visits = (
        markers.where(is_visit())
        .groupBy("source", "date")
        .agg(F.min(state).alias("state"))
    )
    observations = with_sequence_columns(
        visits.select("source", "date", "state.*"), ["source"]
    )
    return merge_consecutive_runs(
        observations, ["source", "status", "redirect_to"]
    ).select(
        "source",
        F.col("first_date").alias("valid_from"),
        F.col("next_date").alias("valid_to"),
        "status",
        "redirect_to",
        F.col("length").alias("observations"),
    )


def link_lifetimes(markers: DataFrame) -> DataFrame:
    """Return each run of consecutive captures in which a page contained a link, and the next capture without it."""
    return _compute_per_page(markers, _compute_link_lifetimes, markers.count())


def _compute_link_lifetimes(
    links: DataFrame, captures: DataFrame, hot: bool
) -> DataFrame:
    capture_links = get_capture_links(
        links,
        captures.drop("previous_date"),
        "link",
        join=lookup if hot else lookup_in_place,
    )
    return merge_consecutive_runs(
        capture_links, ["source", "link"], RUN_BLOCK_SIZE if hot else None
    ).select(
        "source",
        "link",
        F.col("first_date").alias("first_seen"),
        F.col("last_date").alias("last_seen"),
        F.col("length").alias("captures"),
        F.col("next_date").alias("gone_at"),
    )


def link_churn(markers: DataFrame) -> DataFrame:
    """Count the links that each capture added, removed and kept since the page's previous capture.

    Each link is emitted for its own capture and the next one, which avoids collecting link sets into arrays.
    """
    return _compute_per_page(markers, _compute_link_churn, 2 * markers.count())


def _compute_link_churn(links: DataFrame, captures: DataFrame, hot: bool) -> DataFrame:
    capture_keys = ["source", "date"]
    join_fn = lookup if hot else lookup_in_place
    captures = captures.drop("ordinal")
    links = join_fn(links, captures.drop("previous_date"), capture_keys)
    in_current = F.col("now")
    in_previous = F.col("before")
    changes = (
        links.select(
            "source",
            "link",
            F.posexplode(F.array("date", "next_date")).alias("lag", "date"),
        )
        .where(F.col("date").isNotNull())
        .groupBy(*capture_keys, "link")
        .agg((F.min("lag") == 0).alias("now"), (F.max("lag") == 1).alias("before"))
        .groupBy(*capture_keys)
        .agg(
            F.count_if(~in_previous).alias("added"),
            F.count_if(~in_current).alias("removed"),
            F.count_if(in_current & in_previous).alias("kept"),
            (F.count_if(in_current != in_previous) / F.count("*")).alias("churn"),
        )
    )
    later_captures = captures.where(F.col("previous_date").isNotNull()).drop(
        "next_date"
    )
    return lookup_in_place(later_captures, changes, capture_keys, "left").fillna(0)


def _compute_per_page(
    markers: DataFrame, report_fn: Callable[..., DataFrame], row_count: int
) -> DataFrame:
    """Apply ``report_fn`` to links and sequenced captures.

    ``report_fn`` must process each page independently. See :func:`compute_per_key`.
    """

    def compute_report(page_markers: DataFrame, hot: bool) -> DataFrame:
        # Materialize separately, so the tasks that process the links don't also need memory to sort the captures.
        captures = materialize(sequence_captures(page_markers, hot), "captures")
        if not hot:
            captures = captures.repartition(
                small_partitions_for(markers.sparkSession, row_count), "source"
            )
        return report_fn(
            page_markers.where(is_link()).select("source", "date", "link"),
            captures,
            hot,
        )

    links_and_captures = markers.where(is_link() | is_capture()).select(
        "source", "date", "link", "tag"
    )
    return compute_per_key([links_and_captures], "source", compute_report, row_count)


def build_link_snapshot(markers: DataFrame, as_of: int) -> DataFrame:
    """Return the links of pages that were live at ``as_of`` (epoch seconds), with each target's status at that time."""
    markers_as_of = markers.where(F.col("date") <= as_of)
    latest = materialize(
        latest_visits(markers_as_of).drop("redirect_to"), "latest-visits"
    )
    links = get_capture_links(
        markers_as_of.where(is_link()), live_pages(latest), "link", "tag"
    )
    statuses = latest.select(
        F.col("source").alias("link"), F.col("status").alias("target_status")
    )
    return lookup(links, statuses, "link", "left").select(
        "source", "link", "tag", F.col("date").alias("as_of"), "target_status"
    )
