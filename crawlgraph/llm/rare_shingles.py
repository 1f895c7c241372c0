"""A lossless prefix filter for probability Jaccard, which prunes pairs of texts that share only boilerplate.

Shingles are globally ordered by ascending document frequency. A shingle's ``rest`` in a text is its suffix
weight: the fraction of the text's weight from that shingle onward. The overlap of two texts lies entirely in the
suffixes starting at their first shared shingle, so those weights bound their similarity. Boilerplate sorts
last, and only produces a candidate pair if it alone could make the texts near duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgraph.llm import ragged
from crawlgraph.llm.prob_minhash import Shingles, weighted_shingles
from crawlgraph.llm.texts import lookup_indices
from crawlgraph.operators.skew import lookup
from crawlgraph.runtime import materialize


def rare_shingles(texts: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Explode each ``text`` into one row per ``shingle`` that passes the prefix filter, with its ``rest``.

    Any two texts with a similarity of at least ``threshold`` share an output shingle whose ``rest`` values
    satisfy :func:`can_reach_threshold`. The texts of one ``block`` must fit in a single task. Shingles that
    they share are shuffled only once per block.
    """

    def extract_shingles(block: pa.Table) -> Shingles:
        return weighted_shingles(block["text"].combine_chunks(), shingle_words)

    def count_doc_freqs(block: pa.Table) -> pa.Table:
        hashes, doc_freqs = np.unique(
            extract_shingles(block).hashes.view(np.int64), return_counts=True
        )
        return pa.table(
            {
                "group": pa.repeat(block["group"][0], len(hashes)),
                "shingle": hashes,
                "holders": doc_freqs,
            }
        )

    def filter_block(block: pa.Table, shared: pa.Table) -> pa.Table:
        rows, hashes, suffix_weights = _prefix_filter(
            extract_shingles(block), shared, threshold
        )
        selected = block.drop_columns(["group", "text"]).take(rows)
        return selected.append_column("shingle", [hashes]).append_column(
            "rest", [suffix_weights]
        )

    blocks = texts.withColumn("group", F.xxhash64("block")).groupBy("group")
    counts = materialize(
        blocks.applyInArrow(count_doc_freqs, "group long, shingle long, holders long"),
        "shingles",
    )
    totals = (
        counts.groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
        .where(F.col("holders") > 1)
    )
    shared = lookup(counts.drop("holders"), totals, "shingle")
    schema = texts.drop("text").schema.add("shingle", "long").add("rest", "double")
    return blocks.cogroup(shared.groupBy("group")).applyInArrow(filter_block, schema)


def can_reach_threshold(
    left_suffix_weight: Column, right_suffix_weight: Column, threshold: float
) -> Column:
    """Return whether two texts that share at most these fractions of their weight can reach ``threshold``."""
    return 1 / left_suffix_weight + 1 / right_suffix_weight <= 1 + 1 / threshold


def _prefix_filter(
    shingles: Shingles, shared: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and suffix weight of each ``shared`` shingle with suffix weight >= ``threshold``."""
    hashes = shingles.hashes.view(np.int64)
    rows = ragged.offsets_to_row_indices(shingles.offsets)
    indices = lookup_indices(pa.array(hashes), shared["shingle"].combine_chunks())
    doc_freqs = np.append(shared["holders"].to_numpy(), 1)[indices]
    order = np.lexsort((hashes, doc_freqs, rows))
    cum_weights = ragged.lengths_to_offsets(shingles.weights[order])
    starts = cum_weights[shingles.offsets[rows]]
    ends = cum_weights[shingles.offsets[rows + 1]]
    suffix_weights = (ends - cum_weights[:-1]) / (ends - starts)
    mask = (suffix_weights >= threshold) & (doc_freqs[order] > 1)
    return rows[mask], hashes[order][mask], suffix_weights[mask]
