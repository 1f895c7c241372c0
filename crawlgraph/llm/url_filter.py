"""A URL filter: rules label the URLs they match, and two character language models trained on those classify the rest.

A URL's score is its log-likelihood ratio between the rejected and the accepted model,
normalized by length. Held-out URLs are used to calibrate the score into a probability.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgraph.llm.markov import train_markov_models, log_likelihood_ratios
from crawlgraph.llm.texts import text_digest, sanitize_text
from crawlgraph.operators.planning import with_columns_evaluated_once
from crawlgraph.operators.skew import lookup
from crawlgraph.runtime import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_CALIBRATION_FOLDS = 5
# Scores are mean log ratios, so they span only a few dozen units and the number of bins stays bounded.
_BINS_PER_UNIT = 1000
_NEWTON_STEPS = 50


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule],
    id_column: str = "page_id",
    url_column: str = "url",
    order: int = 5,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``id``, ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability``.

    The longest matching rule takes precedence, with ties broken by longer host and then in favor of blocking.
    If no rule matches, a URL is blocked when its probability exceeds ``threshold``. The models are trained on
    deduplicated rule-matched URLs and use up to ``order`` characters of context. The probability is 0 unless
    the training and calibration sets each contain both allowed and blocked URLs.

    A null URL is treated as empty, and a URL without ``://`` has an empty host and path. Every row gets a verdict,
    even if its id or URL is null or duplicated. URLs are never truncated, other columns are
    ignored, and empty input returns no rows.
    """
    if unknown_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"unknown verdicts: {sorted(unknown_verdicts)}")
    df = pages_df.select(
        F.col(id_column).alias("id"), sanitize_text(url_column).alias("string")
    )
    df = _apply_rules(df, rules).withColumn("key", text_digest("string"))
    urls_df = materialize(df.select("key", "string", "rejected").distinct(), "urls")
    is_holdout = F.pmod(F.xxhash64("key"), F.lit(_CALIBRATION_FOLDS)) == 0
    labelled_df = urls_df.where(F.col("rejected").isNotNull())

    scores_df = materialize(
        log_likelihood_ratios(
            urls_df, train_markov_models(labelled_df.where(~is_holdout), order)
        ),
        "url_scores",
    )
    num_train_classes = (
        labelled_df.where(~is_holdout).select("rejected").distinct().count()
    )
    probability = (
        _calibrated_probability(labelled_df.where(is_holdout).join(scores_df, "key"))
        if num_train_classes == 2
        else F.lit(0.0)
    )
    scored_df = lookup(df, scores_df, "key", "left").withColumn(
        "block_probability", probability
    )
    verdict = F.when(
        F.coalesce("rejected", F.col("block_probability") > threshold), BLOCK
    ).otherwise(ALLOW)
    return scored_df.select(
        "id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "log_ratio",
        "block_probability",
    )


def fit_platt_scaling(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept of a logistic curve to per-score class counts. Smoothed targets keep both finite."""
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    totals = positives + negatives
    inputs = np.stack([scores, np.ones(len(scores))])

    def loss(coefs: np.ndarray) -> float:
        return np.sum(
            totals * np.logaddexp(0, coefs @ inputs) - targets * (coefs @ inputs)
        )

    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        fitted = (1 + np.tanh(coefs @ inputs / 2)) / 2
        hessian = inputs * (totals * fitted * (1 - fitted)) @ inputs.T
        step = np.linalg.lstsq(hessian, inputs @ (targets - totals * fitted))[0]
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs += step
    return tuple(coefs.tolist())


def _apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, the highest-precedence matching ``rule`` and its ``rejected`` flag."""
    host = F.translate(
        F.regexp_extract("string", _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    df = with_columns_evaluated_once(
        df, host=host, path=F.regexp_extract("string", _HOST_AND_PATH_PATTERN, 2)
    )
    host, path = F.col("host"), F.col("path")
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, rejected: boolean>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        decision = F.lit(rule.host + rule.path).alias("rule"), F.lit(
            rule.verdict == BLOCK
        ).alias("rejected")
        best_match = best_match.when(is_match, F.struct(*decision))
    return df.select("*", F.inline(F.array(best_match)))


def _calibrated_probability(holdout_df: DataFrame) -> Column:
    """Return the probability of rejection as a function of ``log_ratio``, fitted to all held-out URLs."""
    bins = holdout_df.groupBy(
        F.round(F.col("log_ratio") * _BINS_PER_UNIT) / _BINS_PER_UNIT
    )
    counts = sorted(
        bins.agg(F.count_if("rejected"), F.count_if(~F.col("rejected"))).collect()
    )
    scores, rejected, accepted = np.array(counts, float).reshape(-1, 3).T
    if not (rejected.any() and accepted.any()):
        return F.lit(0.0)
    slope, intercept = fit_platt_scaling(scores, rejected, accepted)
    return 1 / (1 + F.exp(-(slope * F.col("log_ratio") + intercept)))
