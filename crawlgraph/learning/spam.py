"""Score hosts for link spam with a classifier trained on reviewer labels."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgraph.analytics.views import (
    get_cross_host_links,
    is_anchor,
    is_capture,
    is_link,
    is_visit,
    with_host,
)
from crawlgraph.functions.dates import DAY
from crawlgraph.learning.classifier import (
    ScoredResult,
    feature_vector,
    fit_save_and_score,
    roc_auc,
)
from crawlgraph.operators.skew import lookup
from crawlgraph.runtime import materialize

log = logging.getLogger(__name__)

# About one in this many labelled hosts is held out for testing.
_TEST_SPLIT_MODULUS = 4
_DIRECTIONS = ("out", "in", "mutual")


def majority_host_labels(host_labels: DataFrame) -> DataFrame:
    """Return each host's majority-vote ``label`` and a ``split`` based on a hash of its name. Tied hosts are dropped."""
    votes = (
        host_labels.where(F.col("is_spam").isNotNull())
        .select("host", "reviewer", "is_spam")
        .distinct()
    )
    margins = votes.groupBy("host").agg(
        F.sum(F.when(F.col("is_spam"), 1).otherwise(-1)).alias("margin")
    )
    split = F.when(
        F.crc32(F.col("host").cast("binary")) % _TEST_SPLIT_MODULUS == 0, "test"
    ).otherwise("train")
    return margins.where("margin != 0").select(
        "host", split.alias("split"), (F.col("margin") > 0).alias("label")
    )


def classify_spam_hosts(
    markers: DataFrame, host_labels: DataFrame, model_path: str
) -> ScoredResult:
    """Return every crawled host's ``split``, ``label`` and spam ``score``, and save the model to ``model_path``.

    Features cover a host's page statistics and how many of its neighbors are labelled spam. Neighbor
    counts use only training labels to avoid leakage, so test labels affect only the reported AUC.
    """
    labels = majority_host_labels(host_labels)
    is_training = F.col("split") == "train"
    hosts = (
        _aggregate_page_stats(markers)
        .join(_count_neighbors(markers, labels.where(is_training)), "host", "left")
        .join(labels, "host", "left")
        .fillna(0)
        .fillna({"split": "unlabelled"})
    )
    hosts = materialize(
        hosts.select("host", "split", "label", feature_vector(_feature_columns())),
        "spam-features",
    )
    scored = fit_save_and_score(
        hosts.where(is_training), hosts, ["host"], model_path
    ).drop("features")
    auc = roc_auc(scored.where(F.col("split") == "test"))
    log.info("spam classifier: AUC on the test hosts is %s", auc)
    return ScoredResult(scored, auc)


def _aggregate_page_stats(markers: DataFrame) -> DataFrame:
    counts = {
        "visits": F.count_if(is_visit()),
        "captures": F.count_if(is_capture()),
        "secure_visits": F.count_if(is_visit() & F.col("secure")),
        "anchors": F.count_if(is_anchor()),
        "resources": F.count_if(is_link() & ~is_anchor()),
        "anchor_characters": F.sum(F.when(is_anchor(), F.length("extras"))),
    }
    pages = markers.groupBy("source").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
    )
    return (
        with_host(pages)
        .groupBy("host")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.count("*").alias("pages"),
            ((F.max("last") - F.min("first")) / DAY).alias("days_seen"),
        )
    )


def _count_neighbors(markers: DataFrame, train_labels: DataFrame) -> DataFrame:
    """Count each host's total, spam and non-spam (``sound``) neighbors by link direction."""
    edges = get_cross_host_links(markers).groupBy("from_host", "to_host").count()
    both_directions = F.stack(
        F.lit(2),
        *(F.col("from_host"), F.col("to_host"), F.col("count"), F.lit(False)),
        *(F.col("to_host"), F.col("from_host"), F.lit(0).cast("long"), F.lit(True)),
    )
    neighbors = (
        edges.select(both_directions.alias("host", "neighbour", "links", "in"))
        .groupBy("host", "neighbour")
        .agg(
            F.sum("links").alias("links"),
            (F.sum("links") > 0).alias("out"),
            F.max("in").alias("in"),
        )
        .withColumn("mutual", F.col("out") & F.col("in"))
    )
    label_conditions = {
        "hosts": F.lit(True),
        "spam": F.col("label"),
        "sound": ~F.col("label"),
    }
    return (
        lookup(
            neighbors,
            train_labels.select(F.col("host").alias("neighbour"), "label"),
            "neighbour",
            "left",
        )
        .groupBy("host")
        .agg(
            F.sum("links").alias("external_anchors"),
            *(
                F.count_if(F.col(direction) & condition).alias(
                    f"{direction}_{category}"
                )
                for direction in _DIRECTIONS
                for category, condition in label_conditions.items()
            ),
        )
    )


def _feature_columns() -> list[Column]:
    features = [
        F.log1p("pages"),
        F.log1p("days_seen"),
        F.try_divide("captures", "visits"),
        F.try_divide("secure_visits", "visits"),
        F.log1p(F.try_divide("anchors", "captures")),
        F.log1p(F.try_divide("resources", "captures")),
        F.log1p(F.try_divide("anchor_characters", "anchors")),
        F.try_divide("external_anchors", "anchors"),
        F.try_divide("mutual_hosts", "out_hosts"),
    ]
    for direction in _DIRECTIONS:
        features += [
            F.log1p(f"{direction}_hosts"),
            F.log1p(f"{direction}_spam") - F.log1p(f"{direction}_sound"),
        ]
    return features
