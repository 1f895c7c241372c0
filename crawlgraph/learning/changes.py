"""Forecast whether a page's links will have changed by its next fetch."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgraph.analytics.history import link_churn
from crawlgraph.functions.dates import DAY
from crawlgraph.functions.urls import url_host
from crawlgraph.learning.classifier import (
    ScoredResult,
    feature_vector,
    fit_save_and_score,
    roc_auc,
)
from crawlgraph.operators.skew import lookup
from crawlgraph.operators.timeline import sum_before, with_running_aggregates
from crawlgraph.runtime import materialize, materialize_with_count, use_small_tasks

log = logging.getLogger(__name__)

# Change rate prior: a page with no history is assumed to change once in this many days.
_PRIOR_DAYS = 365


def forecast_changes(markers: DataFrame, cutoff: int, model_path: str) -> ScoredResult:
    """Train on the recaptures before ``cutoff`` (epoch seconds) and score the remaining ones.

    Each row has the capture's ``source`` and ``date``, whether its links ``changed``, and the predicted
    ``probability`` of a change. Features come only from strictly earlier captures of the page and its host.
    """
    examples = link_churn(markers).select(
        "source",
        "date",
        url_host(F.col("source")).alias("host"),
        (F.col("added") + F.col("removed") > 0).alias("label"),
        (F.col("date") - F.col("previous_date")).alias("gap"),
        (F.col("removed") + F.col("kept")).alias("previous_links"),
    )
    examples, example_count = materialize_with_count(examples, "recaptures")
    features_df = examples
    for key in ("source", "host"):
        features_df = lookup(features_df, _change_history(examples, key), [key, "date"])
    features_df = features_df.select(
        "source", "date", "label", feature_vector(_feature_columns())
    )
    with use_small_tasks(markers.sparkSession, example_count):
        features_df = materialize(features_df, "change-features")

    train_df = features_df.where(F.col("date") < cutoff)
    test_df = features_df.where(F.col("date") >= cutoff)
    scored = fit_save_and_score(train_df, test_df, ["source", "date"], model_path)
    auc = roc_auc(scored)
    log.info("change forecast: AUC on the later captures is %s", auc)
    forecasts = scored.select(
        "source",
        "date",
        F.col("label").alias("changed"),
        F.col("score").alias("probability"),
    )
    return ScoredResult(forecasts, auc)


def _change_history(examples: DataFrame, key: str) -> DataFrame:
    """Return running totals of earlier recaptures, changes and elapsed seconds for each ``key`` and date."""
    aggregates = {
        "recaptures": F.count("*"),
        "changes": F.count_if("label"),
        "seconds": F.sum("gap"),
    }
    totals_by_date = examples.groupBy(key, "date").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return with_running_aggregates(
        totals_by_date,
        [key],
        **{f"{key}_{name}": sum_before(F.col(name)) for name in aggregates},
    ).drop(*aggregates)


def _feature_columns() -> list[Column]:
    gap_days = F.col("gap") / DAY
    features = [
        F.log1p(gap_days),
        F.log1p("previous_links"),
        F.col("previous_links") == 0,
        F.log1p(F.regexp_count("source", F.lit("/"))),
        F.col("source").contains("?"),
    ]
    for key in ("source", "host"):
        recaptures = F.col(f"{key}_recaptures")
        changes = F.col(f"{key}_changes")
        expected_changes = (
            gap_days * (changes + 1) / (F.col(f"{key}_seconds") / DAY + _PRIOR_DAYS)
        )
        features += [
            F.log1p(changes) - F.log1p(recaptures - changes),
            1 - F.exp(-expected_changes),
        ]
    return features
