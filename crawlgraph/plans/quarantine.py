"""Checking the link store before it is published, and setting faulty fetches aside."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgraph.analytics.views import is_capture, is_link, is_visit
from crawlgraph.operators.skew import lookup
from crawlgraph.plans.link_store import FETCH_KEYS
from crawlgraph.runtime import materialize, save_table
from crawlgraph.schema import MARKER_COLUMNS
from crawlgraph.sources.sinks import write_markers

_LINK_TAGS = ("a", "link", "script", "form", "area")
_ANCHOR_TEXT_BYTES = 256


class AuditResult(NamedTuple):
    """The written tables: sound markers, the rows of faulty fetches, and ``rows`` by crawl, fault and table."""

    clean: DataFrame
    quarantine: DataFrame
    counts: DataFrame

    def all_rows(self) -> DataFrame:
        """Return the rows of both tables with their own ``fault``, if any, and whether they are ``quarantined``."""
        return _union_clean_and_quarantine(self.clean, self.quarantine)


def audit_markers(markers: DataFrame, output: str) -> AuditResult:
    """Split ``markers`` into the tables ``clean`` and ``quarantine`` under ``output``, with ``counts`` beside them.

    A fetch goes into quarantine whole if any of its rows has a fault: ``no_source``; ``bad_status``, for
    a visit; ``no_visit``, for a link whose page was not fetched successfully; or ``bad_link``, for
    one that no ingest would write.
    """
    evidence = F.bool_or(is_capture()).alias("captured"), F.bool_or(is_link()).alias(
        "has_links"
    )
    fetches = markers.groupBy(*FETCH_KEYS).agg(
        *evidence, F.count(_fault_reason(F.lit(True))).alias("faults")
    )
    # Few fetches are faulty. As a written table they have a known size, which can spare the markers a shuffle.
    faulty = materialize(
        fetches.where("faults > 0 OR has_links AND NOT captured").select(
            *FETCH_KEYS, "captured"
        ),
        "faulty",
    )
    clean = write_markers(
        lookup(markers, faulty, FETCH_KEYS, "anti").select(*MARKER_COLUMNS),
        f"{output}/clean",
    )
    suspect = lookup(markers, faulty, FETCH_KEYS).select(
        *MARKER_COLUMNS, _fault_reason(F.col("captured")).alias("fault")
    )
    quarantine = write_markers(suspect, f"{output}/quarantine")
    counts = (
        _union_clean_and_quarantine(clean, quarantine)
        .groupBy("data_origin", "fault", "quarantined")
        .agg(F.count("*").alias("rows"))
    )
    return AuditResult(clean, quarantine, save_table(counts, f"{output}/counts"))


def _fault_reason(captured: Column) -> Column:
    tag = F.col("tag")
    overlong = (tag == "a") & (F.octet_length("extras") > _ANCHOR_TEXT_BYTES)
    return (
        F.when(F.col("source") == "", "no_source")
        .when(is_visit(), F.when(~tag.rlike(r"\A[1-5][0-9]{2}\z"), "bad_status"))
        .when(~captured, "no_visit")
        .when(
            ~tag.isin(*_LINK_TAGS) | F.col("link").startswith("https:") | overlong,
            "bad_link",
        )
    )


def _union_clean_and_quarantine(clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    sound = clean.withColumns(
        {"fault": F.lit(None).cast("string"), "quarantined": F.lit(False)}
    )
    return sound.union(quarantine.withColumn("quarantined", F.lit(True)))
