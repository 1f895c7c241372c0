"""Keyword search over an archive, using an inverted index of each URL's inbound anchor text.

This also finds pages whose content was never stored or never fetched. Matches are ranked by Okapi BM25.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgraph.analytics.indexes import count_anchor_phrases
from crawlgraph.operators.skew import lookup, top_n_per_group
from crawlgraph.runtime import materialize, staged

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
# Scores are rounded to this many decimals for ranking, so floating-point summation order doesn't affect ranks.
_DECIMALS = 6
# Small row groups, sorted by word, let predicate pushdown skip nearly all of the index.
_ROW_GROUP_BYTES = 8 << 20


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase tokens of Unicode letters and decimal digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]++"), 0)


def build_search_index(markers: DataFrame, path: str) -> None:
    """Write the index to the new directory ``path``. Each word in a phrase counts once per page using that phrase.

    ``postings`` has one row per ``word`` and ``url``, with the term frequency (``count``) and the URL's ``length``,
    the sum of its counts. It is sorted by word and URL, so the posting list of a very common word spans many files.
    ``totals`` has a single row of corpus statistics.
    """
    word = F.explode(tokenize("phrase")).alias("word")
    tokens = count_anchor_phrases(markers).select(
        F.col("link").alias("url"), "pages", word
    )
    with staged(
        tokens.groupBy("word", "url").agg(F.sum("pages").alias("count"))
    ) as term_freqs:
        doc_lengths = materialize(
            term_freqs.groupBy("url").agg(F.sum("count").alias("length")), "lengths"
        )
        postings = lookup(term_freqs, doc_lengths, "url").orderBy("word", "url")
        postings.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            f"{path}/postings"
        )
    doc_lengths.agg(
        F.count("*").alias("urls"), F.avg("length").alias("mean_length")
    ).write.parquet(f"{path}/totals")


def search(
    spark: SparkSession, path: str, queries: Iterable[str], limit: int = 10
) -> DataFrame:
    """Return ``search``, ``rank``, ``url`` and ``score`` of the top URLs for each query, from a saved index.

    A URL matches if it is indexed under any query term. Queries and their terms are deduplicated, and ties are
    broken by ascending URL. Only the postings of the query terms are read.
    """
    queries_df = spark.createDataFrame(
        pa.table({"search": pa.array(list(queries), pa.string())})
    )
    query_terms = queries_df.select(
        "search", F.explode(tokenize("search")).alias("word")
    ).distinct()
    words = [word for (word,) in query_terms.select("word").distinct().collect()]
    num_docs, mean_length = spark.read.parquet(f"{path}/totals").first()
    postings = spark.read.parquet(f"{path}/postings").where(F.col("word").isin(words))

    doc_freq, term_freq = F.count("*"), F.col("count")
    idf = postings.groupBy("word").agg(
        F.log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    )
    length_norm = SATURATION * (
        1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean_length)
    )
    score = F.sum(
        F.col("rarity") * (SATURATION + 1) * term_freq / (term_freq + length_norm)
    ).alias("score")
    scores = (
        lookup(postings, query_terms.join(idf, "word"), "word")
        .groupBy("search", "url")
        .agg(score)
    )
    top_results = top_n_per_group(
        scores, ["search"], [F.round("score", _DECIMALS).desc(), "url"], limit
    )
    return top_results.select("search", "rank", "url", "score")
