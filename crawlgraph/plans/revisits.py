"""Recover the markers of pages that a deduplicating crawler recorded only as revisits."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgraph.analytics.views import is_capture, is_link
from crawlgraph.operators.events import (
    select_errors,
    select_markers,
    extract_record_events,
)
from crawlgraph.operators.skew import lookup, tiled_join
from crawlgraph.operators.timeline import asof_join_latest_date
from crawlgraph.runtime import materialize, staged
from crawlgraph.schema import MARKER_COLUMNS
from crawlgraph.sources.sinks import archive_name, write_errors, write_markers

log = logging.getLogger(__name__)

_ORIGINAL_CAPTURE_KEYS = ["source", "original_date"]
_LINK_COLUMNS = ("link", "fragment", "tag", "extras")


class RevisitResolution(NamedTuple):
    """The written markers and the number of successful revisits with no matching original capture."""

    markers: DataFrame
    unresolved: int


def deduplicate_revisits(records: DataFrame) -> DataFrame:
    """Keep revisits with the lowest ``record_id`` per record. Only key columns are read for other record types."""
    keys = ["file", "record_no"]
    min_record_ids = records.groupBy(*keys).agg(F.min("record_id").alias("record_id"))
    return records.where(F.col("warc_type") == "revisit").join(
        min_record_ids, [*keys, "record_id"], "semi"
    )


def resolve_revisits(
    records: DataFrame, stored_markers: DataFrame, output: str, errors_path: str
) -> RevisitResolution:
    """Write each revisit's visit marker and, if it succeeded, the distinct links of the latest capture as of its date.

    Markers include the revisit's ``record_id`` and that capture's ``original_date``. Redelivered records
    are deduplicated, keeping the lowest ``record_id``. Invalid dates and target URIs go to the error log.
    """
    revisits = deduplicate_revisits(records).withColumn("warc_type", F.lit("response"))
    with staged(extract_record_events(revisits, ["record_id", "file"])) as events:
        write_errors(
            select_errors(events, "record_id", archive_name("file")),
            errors_path,
            output,
            0,
        )
        visits = select_markers(events, "record_id").where(~is_link())
        revisit_keys = visits.where(is_capture() & (F.col("source") != "")).select(
            "source", "date"
        )
        captures = lookup(
            stored_markers.where(is_capture()),
            revisit_keys.select("source").distinct(),
            "source",
            "semi",
        )
        originals = asof_join_latest_date(
            revisit_keys, captures, ["source"], "original_date"
        ).withColumn("tag", F.lit("200"))
        visits = materialize(
            lookup(visits, originals, ["source", "date", "tag"], "left"), "revisits"
        )

    resolved = visits.where(F.col("original_date").isNotNull()).drop(*_LINK_COLUMNS)
    stored_links = stored_markers.where(is_link()).withColumnRenamed(
        "date", "original_date"
    )
    links = lookup(
        stored_links,
        resolved.select(*_ORIGINAL_CAPTURE_KEYS).distinct(),
        _ORIGINAL_CAPTURE_KEYS,
        "semi",
    )
    links = materialize(
        links.groupBy(*_ORIGINAL_CAPTURE_KEYS, *_LINK_COLUMNS).agg(
            F.bool_or("secure").alias("was_secure")
        ),
        "links",
    )
    recovered_links = tiled_join(resolved, links, _ORIGINAL_CAPTURE_KEYS).withColumn(
        "secure", F.col("secure") | F.col("was_secure")
    )
    columns = "record_id", "original_date", *MARKER_COLUMNS
    unresolved_count = visits.where(
        is_capture() & F.col("original_date").isNull()
    ).count()
    log.info("%d revisits found no original", unresolved_count)
    return RevisitResolution(
        write_markers(
            visits.select(*columns).union(recovered_links.select(*columns)), output
        ),
        unresolved_count,
    )
