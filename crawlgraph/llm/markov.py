"""Variable-order Markov models for binary string classification, one per class, stored and applied as DataFrames.

Symbols are UTF-8 bytes. Witten-Bell smoothing interpolates each context with the next shorter one, so the effective
order depends on the available data. N-gram counts cover every string and are never collected or broadcast.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgraph.functions.text import bind
from crawlgraph.operators.skew import lookup
from crawlgraph.runtime import materialize

CLASSES = ("accepted", "rejected")

# These bytes never occur in UTF-8, so they are safe to use as start and end sentinels.
_BEGIN, _END = b"\xfe", b"\xff"
_ALPHABET_SIZE = 256


class MarkovModels(NamedTuple):
    """``counts`` has one row per n-gram (``gram``) of up to ``order`` + 1 symbols, with a struct for each class.

    Each struct holds the n-gram's count (``seen``), its count as a context (``followed``), and the number of
    distinct symbols that follow it (``followers``).
    """

    counts: DataFrame
    order: int


def train_markov_models(examples: DataFrame, order: int) -> MarkovModels:
    """Train one model per class on the ``string`` column of ``examples``, labeled by the boolean ``rejected``."""
    ngrams = examples.select("rejected", F.explode(_ngrams(order)).alias("gram"))
    max_order_counts = ngrams.groupBy("gram").agg(
        F.count_if(~F.col("rejected")).alias("accepted"),
        F.count_if("rejected").alias("rejected"),
    )
    suffix_counts = max_order_counts.select(
        F.explode(_suffixes(order)).alias("gram"), *CLASSES
    )
    ngram_counts = suffix_counts.groupBy("gram").agg(
        *(F.sum(label).alias(label) for label in CLASSES)
    )
    with_contexts = ngram_counts.select(
        F.posexplode(F.array("gram", _context("gram"))).alias("as_context", "gram"),
        *CLASSES,
    )
    as_context = F.col("as_context")
    class_aggs = (
        F.struct(
            F.sum(F.col(label) * (1 - as_context)).alias("seen"),
            F.sum(F.col(label) * as_context).alias("followed"),
            F.count_if(F.col(label) * as_context > 0).alias("followers"),
        ).alias(label)
        for label in CLASSES
    )
    return MarkovModels(
        materialize(with_contexts.groupBy("gram").agg(*class_aggs), "grams"), order
    )


def log_likelihood_ratios(strings: DataFrame, models: MarkovModels) -> DataFrame:
    """Return each ``key`` with the mean per-symbol ``log_ratio`` of its ``string``: rejected vs. accepted likelihood."""
    ngrams = strings.select("key", F.explode(_ngrams(models.order)).alias("gram"))
    log_ratios = _ngram_log_ratios(ngrams.select("gram").distinct(), models)
    # Aggregate as decimals so the result does not depend on summation order.
    mean = F.avg(F.col("log_ratio").cast("decimal(12, 8)")).cast("double")
    return (
        lookup(ngrams, log_ratios, "gram", "left")
        .groupBy("key")
        .agg(mean.alias("log_ratio"))
    )


def _ngram_log_ratios(ngrams: DataFrame, models: MarkovModels) -> DataFrame:
    """Return the log ratio of the rejected and accepted probabilities of each n-gram's last symbol."""
    levels = ngrams.select(
        "gram", F.posexplode(_suffixes(models.order)).alias("level", "suffix")
    )
    counts = models.counts.select("gram", F.struct(*CLASSES))
    levels = lookup(
        levels, counts.toDF("suffix", "of_suffix"), "suffix", "left"
    ).withColumn("context", _context("suffix"))
    levels = lookup(levels, counts.toDF("context", "of_context"), "context", "left")
    backoff_chains = levels.groupBy("gram").agg(
        F.sort_array(
            F.collect_list(F.struct("level", "of_suffix", "of_context"))
        ).alias("levels")
    )

    def smoothed_probability(label: str) -> Column:
        def interpolate(lower_order_prob: Column, level: Column) -> Column:
            count = F.coalesce(level["of_suffix"][label]["seen"], F.lit(0))
            context = level["of_context"][label]
            prob = F.try_divide(
                count + context["followers"] * lower_order_prob,
                context["followed"] + context["followers"],
            )
            return F.coalesce(prob, lower_order_prob)

        return F.aggregate("levels", F.lit(1 / _ALPHABET_SIZE), interpolate)

    return backoff_chains.select(
        "gram",
        F.log(
            smoothed_probability("rejected") / smoothed_probability("accepted")
        ).alias("log_ratio"),
    )


def _ngrams(order: int) -> Column:
    """Return the n-grams of ``string``: each symbol, including the end sentinel, with its ``order`` preceding symbols."""
    padded = F.concat(
        F.lit(_BEGIN * order), F.col("string").cast("binary"), F.lit(_END)
    )

    def extract_ngrams(symbols: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(symbols) - order),
            lambda pos: F.substring(symbols, pos, order + 1),
        )

    return bind(padded, extract_ngrams)


def _suffixes(order: int) -> Column:
    return F.array(
        *(F.substring("gram", -length, length) for length in range(1, order + 2))
    )


def _context(ngram_column: str) -> Column:
    return F.substring(ngram_column, 1, F.length(ngram_column) - 1)
