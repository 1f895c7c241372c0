"""Weighted MinHash fingerprints using improved consistent weighted sampling (Ioffe, 2010), in pure Spark SQL.

Each text is treated as a bag of lowercase words weighted by term frequency. The probability that two fingerprints
match at a given sample equals the generalised Jaccard similarity of the bags, ``sum(min) / sum(max)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgraph.functions.text import bind, find_all
from crawlgraph.llm.texts import sanitize_text

NUM_SAMPLES = 48

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_HEX_DIGITS = 4
# (bit offset, width) of the four uniform variates taken from one hash. The second is the widest because it
# determines which term is sampled in long texts.
_BIT_FIELDS = ((0, 12), (12, 26), (38, 13), (51, 13))


def compute_fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    samples: int = NUM_SAMPLES,
) -> DataFrame:
    """Return the ``keys`` and a ``fingerprint`` of each full text, with four hex digits per sample.

    All texts without words, including nulls, share one fingerprint. Keys may be null. Rows with the same
    keys and text are deduplicated, other columns are ignored, and empty input gives empty output.
    Only each text's minimum hash values are shuffled, never its words.
    """
    key_aliases = [f"key{i}" for i in range(len(keys))]
    texts = docs.select(*keys, sanitize_text(text_column)).toDF(*key_aliases, "text")
    words = F.sort_array(
        F.transform(
            find_all(F.lower("text"), _WORD_PATTERN), lambda word: F.xxhash64(word)
        )
    )
    bags = texts.select(
        *key_aliases,
        F.xxhash64("text").alias("text_hash"),
        bind(words, _term_frequencies).alias("bag"),
    )
    terms = bags.select(*key_aliases, "text_hash", F.inline_outer("bag")).fillna(
        {"term": 0, "weight": 1.0}
    )
    # A hash value depends only on the term and its quantised weight, so the minimum alone identifies the sample.
    min_hashes = (
        f"lpad(hex(hash(min({_weighted_sample_sql(sample)})) & 65535), {_HEX_DIGITS}, '0')"
        for sample in range(samples)
    )
    fingerprint = F.lower(F.concat(*map(F.expr, min_hashes))).alias("fingerprint")
    return (
        terms.groupBy(*key_aliases, "text_hash")
        .agg(fingerprint)
        .drop("text_hash")
        .toDF(*keys, "fingerprint")
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the similarity of two fingerprints as the fraction of matching samples. Null if either is null."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(_HEX_DIGITS))
    matches = F.filter(
        starts,
        lambda pos: F.substring(left, pos, _HEX_DIGITS)
        == F.substring(right, pos, _HEX_DIGITS),
    )
    return F.when(
        F.isnotnull(left) & F.isnotnull(right), F.size(matches) / F.size(starts)
    )


def _term_frequencies(words: Column) -> Column:
    """Run-length encode a sorted array into its distinct elements (``term``) and their counts (``weight``)."""
    indices = F.sequence(F.lit(0), F.size(words))
    boundaries = F.filter(
        indices, lambda i: ~F.get(words, i - 1).eqNullSafe(F.get(words, i))
    )

    def encode_runs(boundaries: Column) -> Column:
        def encode_run(end: Column, run_index: Column) -> Column:
            weight = (end - F.get(boundaries, run_index)).cast("double")
            return F.struct(F.get(words, end - 1).alias("term"), weight.alias("weight"))

        return F.transform(F.slice(boundaries, 2, F.size(boundaries)), encode_run)

    return bind(boundaries, encode_runs)


def _weighted_sample_sql(sample: int) -> str:
    """Return SQL for a term's hash value ``c / exp(r * (t - beta + 1))``, where ``t = floor(ln(weight) / r + beta)``.

    ``r = -ln(u1 * u2)`` and ``c = -ln(u3 * u4)`` are Gamma(2, 1), and ``beta = -ln(u1) / r`` is uniform
    and independent of both. The value then simplifies to ``c * u2 * (u1 * u2) ** t``. Nearly all terms have
    a quantised weight ``t`` of 0 or 1, so those cases are detected without computing a logarithm.
    """
    u1, u2, u3, u4 = (
        f"(((shiftright(xxhash64(term ^ {sample}L), {offset}) & {2**width - 1}L) + 0.5D) * {2.0**-width!r}D)"
        for offset, width in _BIT_FIELDS
    )
    step = f"({u1} * {u2})"
    return f"""-ln({u3} * {u4}) * if(weight * {u2} < 1D, {u2},
        if(weight * {u2} * {step} < 1D, {u2} * {step},
        {u2} * pow({step}, floor(ln({u1} / weight) / ln({step})))))"""
