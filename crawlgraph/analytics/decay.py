"""Broken links, link rot, orphan pages and page survival."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlgraph.analytics.views import (
    REDIRECT_STATUSES,
    is_anchor,
    is_error_status,
    is_hyperlink,
    is_visit,
    latest_visits,
    live_pages,
)
from crawlgraph.functions.dates import DAY, utc_year
from crawlgraph.operators.skew import lookup
from crawlgraph.operators.timeline import find_nearest_visits
from crawlgraph.runtime import materialize

_GONE_STATUSES = ("404", "410")
_LINK_STATES = ("alive", "moved", "dead", "unclear", "unchecked")


def find_broken_links(markers: DataFrame) -> DataFrame:
    """Find anchors whose target returned an error on the visit nearest in time; ties use the earlier visit.

    Only URLs that returned an error at least once can qualify, so the rest are filtered out before the as-of join.
    """
    visits = markers.where(is_visit()).select(
        F.col("source").alias("link"), "date", "tag"
    )
    error_urls = materialize(
        visits.where(is_error_status(F.col("tag"))).select("link").distinct(),
        "suspects",
    )
    anchors = lookup(
        markers.where(is_anchor()).select("source", "date", "link"),
        error_urls,
        "link",
        "semi",
    )
    anchors = materialize(anchors.distinct(), "suspect-links")

    date = F.col("date")
    before = F.col("before")
    after = F.col("after")
    nearest = F.when(
        before.isNull() | (after["date"] - date < date - before["date"]), after
    ).otherwise(before)
    statuses = find_nearest_visits(
        anchors, lookup(visits, error_urls, "link", "semi"), ["link"]
    ).select(
        "link",
        "date",
        nearest["tag"].alias("target_status"),
        nearest["date"].alias("checked_at"),
    )
    broken = lookup(
        anchors,
        statuses.where(is_error_status(F.col("target_status"))),
        ["link", "date"],
    )
    return broken.select("source", "date", "link", "target_status", "checked_at")


def compute_link_rot(markers: DataFrame) -> DataFrame:
    """Count anchors by their target's state at its latest visit, grouped by the year the anchor was first seen."""
    links = (
        markers.where(is_anchor())
        .groupBy("source", "link")
        .agg(F.min("date").alias("first_date"))
    )
    targets = latest_visits(markers).select(
        F.col("source").alias("link"), "date", "status"
    )
    status = F.when(F.col("date") >= F.col("first_date"), F.col("status"))
    link_state = (
        F.when(status.isNull(), "unchecked")
        .when(status == "200", "alive")
        .when(status.isin(*REDIRECT_STATUSES), "moved")
        .when(status.isin(*_GONE_STATUSES), "dead")
        .otherwise("unclear")
    )
    cohorts = (
        lookup(links.drop("source"), targets, "link", "left")
        .withColumn("fate", link_state)
        .groupBy(utc_year(F.col("first_date")).alias("cohort"))
        .agg(
            F.count("*").alias("links"),
            *(F.count_if(F.col("fate") == state).alias(state) for state in _LINK_STATES)
        )
    )
    return cohorts.withColumn(
        "rot_rate", F.try_divide("dead", F.col("links") - F.col("unchecked"))
    )


def find_orphan_pages(markers: DataFrame) -> DataFrame:
    """Find live pages with no current inbound link from another live page, and when each was last linked."""
    live = materialize(live_pages(latest_visits(markers)), "live-pages")
    hyperlinks = markers.where(
        is_hyperlink() & (F.col("link") != F.col("source"))
    ).select("source", "date", "link")
    linked_urls = (
        lookup(
            hyperlinks,
            live.withColumn("current", F.lit(True)),
            ["source", "date"],
            "left",
        )
        .groupBy(F.col("link").alias("url"))
        .agg(F.max("date").alias("last_linked"), F.max("current").alias("current"))
    )
    return (
        live.toDF("url", "last_visit")
        .join(linked_urls, "url", "left")
        .where(F.col("current").isNull())
        .drop("current")
    )


def estimate_page_survival(markers: DataFrame) -> DataFrame:
    """Return a Kaplan-Meier curve of how long pages stay online, for each year of first capture (``cohort``).

    The death event is a page's first 404 or 410 after its last capture. A page without one is
    right-censored (``censored``): it counts as at risk only up to its last capture.
    """
    date, tag = F.col("date"), F.col("tag")
    visits = markers.where(is_visit() & (F.col("source") != ""))
    pages = (
        visits.where(tag == "200")
        .groupBy("source")
        .agg(F.min(date).alias("birth"), F.max(date).alias("last_seen"))
    )
    gone_visits = lookup(
        visits.where(tag.isin("404", "410")).select("source", date), pages, "source"
    )
    deaths = (
        gone_visits.where(date > F.col("last_seen"))
        .groupBy("source")
        .agg(F.min(date).alias("death"))
    )
    age_days = F.floor((F.coalesce("death", "last_seen") - F.col("birth")) / DAY)
    event_counts = (
        pages.join(deaths, "source", "left")
        .groupBy(utc_year(F.col("birth")).alias("cohort"), age_days.alias("age_days"))
        .agg(
            F.count("death").alias("died"),
            F.count_if(F.isnull("death")).alias("censored"),
        )
    )
    # Window partitions stay small: a cohort has at most one row per day of the archive's history.
    cohort_window = Window.partitionBy("cohort")
    at_risk = F.sum(F.col("died") + F.col("censored")).over(
        cohort_window.orderBy(F.desc("age_days"))
    )
    survival = F.product(1 - F.col("died") / F.col("at_risk")).over(
        cohort_window.orderBy("age_days")
    )
    return event_counts.select(
        "cohort", "age_days", at_risk.alias("at_risk"), "died", "censored"
    ).withColumn("survival", survival)
