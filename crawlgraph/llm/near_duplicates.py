"""Near-duplicate document clustering using ProbMinHash signatures, LSH banding and exact verification.

Exact duplicates are merged first. Texts that then share an LSH *bucket* (one band key) are candidates.
A candidate pair is skipped only if it is already known to be connected, but pairs are never materialized as
rows: texts are compared in bounded-size *tiles*, and each tile returns only a spanning forest of its edges.

1. Each candidate is assigned a *home* node: the most connected text in its largest bucket. Texts with the same
   home are partitioned into tiles, and the home is replicated to each tile. This resolves small groups and
   connects most of a very large group in linear time.
2. Buckets that still span multiple tiles and multiple classes are resolved by comparing blocks of their
   texts pairwise, skipping pairs of blocks that are both connected to the same home.
3. A *skewed* bucket has too many such blocks, for example when many different texts share a long passage.
   It is first split by the texts' rarest shingles, which preserves every pair that reaches the threshold.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgraph.graph.components import connected_components
from crawlgraph.graph.iteration import iterating
from crawlgraph.llm import ragged
from crawlgraph.llm.prob_minhash import (
    Shingles,
    band_keys,
    probability_jaccard,
    weighted_shingles,
)
from crawlgraph.llm.rare_shingles import can_reach_threshold, rare_shingles
from crawlgraph.llm.rows import keyed_rows, row_key
from crawlgraph.llm.sieve import split_by_bloom_filter
from crawlgraph.llm.texts import factorize, map_texts, sanitize_text
from crawlgraph.operators.skew import lookup, tiled_join
from crawlgraph.runtime import materialize, materialize_with_count

# Added to each text's size, so that the block size limit also bounds the number of pairs in a block.
_TEXT_OVERHEAD_BYTES = 4096
# Prevents rounding error from pushing a similarity equal to the threshold below it.
_ROUNDING_TOLERANCE = 1e-9
# Replicating a text to up to this many blocks costs no more than counting its shingles. Both give the same edges.
_PAIRED_BLOCKS = 8


class SimilarityConfig(NamedTuple):
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability ``(1 - s**band_rows) ** bands``: with the
    defaults, 6e-5 at 0.8 and 3e-11 at 0.9. ``block_bytes`` bounds task memory and does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    block_bytes: int = 4 << 20

    @classmethod
    def at(
        cls, threshold: float, registers: int = 256, miss: float = 1e-4
    ) -> SimilarityConfig:
        """Choose the longest bands that fit in ``registers`` with a false negative rate <= ``miss`` at ``threshold``.

        With five-word shingles, a threshold of 0.8 allows about 2% of a text's words to differ, and 0.5 about 7%.
        """
        for band_rows in range(registers, 0, -1):
            for bands in range(1, registers // band_rows + 1):
                if (1 - threshold**band_rows) ** bands <= miss:
                    return cls(threshold, bands=bands, band_rows=band_rows)
        raise ValueError(
            f"{registers} registers are too few for a threshold of {threshold}"
        )


def near_duplicate_classes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return each row's ``id``, the smallest id in its class as ``class_id``, and the class's row count as ``class_size``.

    A class is a connected component of the pairs whose count-weighted word shingles have a probability
    Jaccard similarity at or above the threshold. Null text is treated as empty, and a text without words
    matches only its exact duplicates. Each row is assigned by its own text, even if its id is null or
    duplicated; ``class_id`` is null only if every id in the class is null. Texts are never truncated,
    other columns are ignored, and empty input returns no rows.
    """
    classes = _compute_classes(docs, id_column, text_column, similarity)
    keys = docs.select(row_key(id_column, text_column).alias("key")).select("key.*")
    return lookup(keys, classes, "digest", "left").select(
        "id", F.col("first.id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unmodified row with the smallest id from each of the :func:`near_duplicate_classes`.

    Ties on id are broken by the smallest text digest. Among rows with the same id and text, an arbitrary one is kept.
    """
    classes = materialize(
        _compute_classes(docs, id_column, text_column, similarity).where(
            "class_size > 1"
        ),
        "classes",
    )
    canonical_keys = classes.where(F.col("digest") == F.col("first.digest")).select(
        F.col("first").alias("key")
    )
    candidates, unique_rows = split_by_bloom_filter(
        keyed_rows(docs, id_column, text_column),
        F.col("key.digest"),
        classes.select("digest"),
    )
    return (
        candidates.dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
        .union(unique_rows.select("row.*"))
    )


def _compute_classes(
    docs: DataFrame, id_column: str, text_column: str, similarity: SimilarityConfig
) -> DataFrame:
    """Map each distinct text's ``digest`` to the ``first`` row key of its class and the ``class_size``."""
    rows = docs.select(
        row_key(id_column, text_column).alias("key"),
        sanitize_text(text_column).alias("text"),
    )
    distinct_texts = materialize(_distinct_texts(rows, similarity), "texts")
    candidates = materialize(
        _find_candidates(rows, distinct_texts, similarity), "candidates"
    )
    home_edges, home_count = materialize_with_count(
        _link_within_home_buckets(candidates, similarity), "links"
    )
    remaining_edges, remaining_count = materialize_with_count(
        _link_remaining_candidates(candidates, home_edges, similarity), "links"
    )
    with iterating(docs.sparkSession, 2 * (home_count + remaining_count)):
        components = materialize(
            connected_components(home_edges.union(remaining_edges)), "components"
        )

    label = F.coalesce("component", "node").alias("label")
    labelled = distinct_texts.join(
        components.toDF("node", "component"), "node", "left"
    ).select("id", "digest", "copies", label)
    classes = labelled.groupBy("label").agg(
        F.min_by(
            F.struct("id", "digest"), F.struct(F.isnull("id"), "id", "digest")
        ).alias("first"),
        F.sum("copies").alias("class_size"),
    )
    return lookup(labelled, classes, "label", "left").select(
        "digest", "first", "class_size"
    )


def _distinct_texts(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Deduplicate texts and assign each a ``node`` id, which is stable only once the result is materialized."""
    lsh_params = {
        name: getattr(similarity, name)
        for name in ("shingle_words", "bands", "band_rows")
    }
    signatures = rows.select(
        "key.*",
        (F.octet_length("text") + _TEXT_OVERHEAD_BYTES).alias("cost"),
        map_texts("text", partial(band_keys, **lsh_params), "array<long>").alias(
            "bands"
        ),
    )
    distinct_texts = signatures.groupBy("digest", "cost", "bands").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    return distinct_texts.withColumn("node", F.monotonically_increasing_id())


def _find_candidates(
    rows: DataFrame, distinct_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the texts with ``shared`` buckets, each with its ``home`` node and its partition (``part``) of that home."""
    members = distinct_texts.select("node", F.explode("bands").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").count().where(F.col("count") > 1)
    candidates = (
        lookup(members, bucket_sizes, "bucket")
        .groupBy("node")
        .agg(
            F.collect_list("bucket").alias("shared"),
            F.sum("count").alias("reach"),
            F.max_by("bucket", F.struct("count", "bucket")).alias("largest"),
        )
    )
    candidates = materialize(candidates.join(distinct_texts, "node"), "crowded")
    candidate_buckets = candidates.select(
        "node", "reach", F.explode("shared").alias("largest")
    )
    homes = candidate_buckets.groupBy("largest").agg(
        F.max_by("node", F.struct("reach", "node")).alias("home")
    )
    partitioned = _assign_parts(
        lookup(candidates, homes, "largest", "left"), ["home"], similarity
    )
    partitioned = partitioned.select(
        F.struct("id", "digest").alias("key"),
        "node",
        "cost",
        "bands",
        "shared",
        "home",
        "part",
    )
    prefiltered, _ = split_by_bloom_filter(
        rows, F.col("key"), candidates.select(F.struct("id", "digest"))
    )
    return lookup(prefiltered, partitioned, "key").drop("key").dropDuplicates(["node"])


def _assign_parts(
    texts: DataFrame, group: list[str], similarity: SimilarityConfig
) -> DataFrame:
    """Hash-partition each group's texts into enough ``parts`` for each ``part`` to fit in a block."""
    part_counts = texts.groupBy(*group).agg(
        F.ceil(F.sum("cost") / similarity.block_bytes).alias("parts")
    )
    return lookup(texts, part_counts, group, "left").withColumn(
        "part", F.pmod(F.xxhash64("node"), F.col("parts"))
    )


def _link_within_home_buckets(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Link each text to its home if they are connected within the tile, otherwise to one text of its class in the tile."""
    columns = "home", "part", "node", "bands", "text"
    tiles = candidates.select("home", "part", F.col("home").alias("node")).distinct()
    homes = lookup(
        tiles, candidates.select("node", "bands", "text"), "node", "left"
    ).select(*columns)
    is_not_home = F.col("node") != F.col("home")
    texts = candidates.where(is_not_home).select(*columns).union(homes)
    texts = texts.withColumns(
        {"known": F.col("node"), "late": is_not_home, "all_pairs": F.lit(True)}
    )
    return _link_tiles(texts, F.struct("home", "part"), similarity)


def _link_remaining_candidates(
    candidates: DataFrame, home_edges: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Link the candidates that have not been compared in a tile and are not known to be connected."""
    texts = candidates.drop("text", "bands").join(
        home_edges.toDF("node", "known"), "node", "left"
    )
    texts = texts.withColumn("known", F.coalesce("known", "node"))
    members = texts.select("*", F.explode("shared").alias("bucket")).drop("shared")

    def varies(column: str) -> Column:
        return F.min(column) != F.max(column)

    bucket_status = members.groupBy("bucket").agg(
        (varies("known") & (varies("home") | varies("part"))).alias("open")
    )
    members = lookup(members, bucket_status.where("open"), "bucket", "left_semi")
    texts = members.groupBy("node", "cost", "home", "known").agg(
        F.collect_list("bucket").alias("open")
    )
    texts = materialize(
        texts.withColumn("tied", F.col("known") == F.col("home")), "unsettled"
    )
    texts = _assign_parts(texts, ["home", "tied"], similarity).withColumn(
        "block", F.struct("home", "tied", "part")
    )
    members = materialize(
        texts.select(
            "node", "known", "block", "parts", F.explode("open").alias("bucket")
        ),
        "members",
    )
    members = _split_skewed_buckets(
        members.withColumn("rest", F.lit(1.0)), candidates, similarity
    )

    threshold = similarity.threshold - _ROUNDING_TOLERANCE
    bucket_blocks = members.groupBy("bucket", "block", "parts").agg(
        F.max("rest").alias("rest")
    )
    assignments = tiled_join(
        members.drop("parts"),
        _block_pairs(bucket_blocks, threshold),
        ["bucket", "block"],
    )
    assignments = assignments.where(
        can_reach_threshold(F.col("rest"), F.col("other_rest"), threshold)
    )
    assignments = assignments.select("node", "known", "block", "other").distinct()
    tile_texts = lookup(
        assignments, candidates.select("node", "bands", "text"), "node", "left"
    )
    block = F.col("block")
    other_block = F.col("other")
    tile_texts = tile_texts.withColumns(
        {"late": block > other_block, "all_pairs": block == other_block}
    )
    return _link_tiles(
        tile_texts,
        F.array(F.least(block, other_block), F.greatest(block, other_block)),
        similarity,
    )


def _split_skewed_buckets(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Reassign members of skewed buckets to one bucket per :func:`rare_shingles` entry, with that shingle's ``rest``."""
    block_counts = (
        members.select("bucket", "block.*")
        .distinct()
        .groupBy("bucket", "home", "tied")
        .count()
    )
    unresolved_blocks = (
        F.sum("count") - F.max(F.col("count") * F.col("tied").cast("int"))
    ).alias("loose")
    skewed_buckets = (
        block_counts.groupBy("bucket")
        .agg(unresolved_blocks)
        .where(F.col("loose") > _PAIRED_BLOCKS)
    )
    skewed_buckets, skewed_count = materialize_with_count(skewed_buckets, "crowds")
    if not skewed_count:
        return members
    texts = (
        lookup(members, skewed_buckets, "bucket", "left_semi")
        .drop("bucket", "rest")
        .distinct()
    )
    texts = materialize(
        texts.join(candidates.select("node", "text"), "node"), "crowd_texts"
    )
    split_members = rare_shingles(
        texts, similarity.shingle_words, similarity.threshold - _ROUNDING_TOLERANCE
    )
    unskewed_members = lookup(members, skewed_buckets, "bucket", "left_anti")
    return materialize(
        unskewed_members.unionByName(
            split_members.withColumnRenamed("shingle", "bucket")
        ),
        "members",
    )


def _block_pairs(bucket_blocks: DataFrame, threshold: float) -> DataFrame:
    """Pair each ``block`` in a bucket with every ``other`` block it must be compared with, in both directions.

    ``other_rest`` is the maximum ``rest`` in the other block. Two kinds of pairs are never generated: two blocks
    connected to the bucket's largest home, and two *weak* blocks. A block is weak if its ``rest`` is too small to
    reach the threshold against an equal ``rest``.
    """
    home = F.col("block.home")
    is_tied = F.col("block.tied")
    rest = F.col("rest")
    other_rest = F.col("other_rest")
    largest_homes = bucket_blocks.groupBy("bucket").agg(
        F.max_by(home, F.struct(is_tied, "parts", home)).alias("largest")
    )
    bucket_blocks = materialize(
        lookup(bucket_blocks, largest_homes, "bucket", "left"), "cells"
    )
    is_weak = ~can_reach_threshold(rest, rest, threshold)
    left = bucket_blocks.where(~is_tied | (home != F.col("largest"))).select(
        "bucket", is_weak.alias("weak"), "block", "rest"
    )
    weak_join_key = F.explode(
        F.when(is_weak, F.lit([False])).otherwise(F.lit([False, True]))
    )
    right = bucket_blocks.select("bucket", weak_join_key, "block", "rest").toDF(
        "bucket", "weak", "other", "other_rest"
    )
    pairs = tiled_join(left, right, ["bucket", "weak"]).where(
        can_reach_threshold(rest, other_rest, threshold)
    )
    pairs = pairs.where(~is_tied | ~F.col("other.tied") | (home != F.col("other.home")))
    reversed_pair = F.struct(
        F.col("other").alias("block"),
        F.col("block").alias("other"),
        rest.alias("other_rest"),
    )
    symmetric_pairs = F.inline(
        F.array(F.struct("block", "other", "other_rest"), reversed_pair)
    )
    return materialize(pairs.select("bucket", symmetric_pairs).distinct(), "blocks")


def _link_tiles(
    texts: DataFrame, tile: Column, similarity: SimilarityConfig
) -> DataFrame:
    def link_tile(table: pa.Table) -> pa.Table:
        return _spanning_links(table, similarity)

    tile_texts = texts.select(
        tile.alias("tile"), "node", "known", "late", "all_pairs", "bands", "text"
    )
    return tile_texts.groupBy("tile").applyInArrow(link_tile, "src long, dst long")


def _spanning_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Verify a tile's candidate pairs and link each ``known`` class to the first class in its connected component.

    ``late`` texts sort last. Unless ``all_pairs`` is set, only pairs of one late and one non-late text are compared.
    """
    tile = tile.sort_by([("late", "ascending"), ("node", "ascending")])
    shingles = weighted_shingles(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    class_codes, class_ids = factorize(tile["known"].combine_chunks())
    labels = class_codes.copy()
    bounds = _UpperBounds(shingles)
    threshold = similarity.threshold - _ROUNDING_TOLERANCE
    all_pairs = tile["all_pairs"][0].as_py()
    first_late = np.count_nonzero(~tile["late"].to_numpy())

    for i in range(len(tile) - 1 if all_pairs else first_late):
        start = i + 1 if all_pairs else first_late
        candidates = start + np.flatnonzero(labels[start:] != labels[i])
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        for j in (
            candidates[bounds.between(i, candidates) >= threshold]
            if len(candidates)
            else ()
        ):
            low, high = sorted(labels[[i, j]])
            if (
                low != high
                and probability_jaccard(shingles.of(i), shingles.of(j)) >= threshold
            ):
                labels[labels == high] = low
    merged_codes, first_indices = np.unique(
        class_codes[labels != class_codes], return_index=True
    )
    return pa.table(
        {
            "src": class_ids.take(merged_codes),
            "dst": class_ids.take(labels[labels != class_codes][first_indices]),
        }
    )


class _UpperBounds:
    """Vectorized upper bounds on the similarity between one text and many others.

    If the common shingles account for fractions a and b of two texts' total weights, their probability
    Jaccard similarity is at most ``ab / (a + b - ab)``. The bound is exact when no shingle repeats.
    """

    def __init__(self, shingles: Shingles) -> None:
        codes, unique_hashes = factorize(pa.array(shingles.hashes))
        total_weights = np.add.reduceat(shingles.weights, shingles.offsets[:-1])
        self.sizes = np.diff(shingles.offsets)
        self.codes = np.split(codes.astype(np.int64), shingles.offsets[1:-1])
        self.shares = np.split(
            shingles.weights / np.repeat(total_weights, self.sizes),
            shingles.offsets[1:-1],
        )
        self.share_by_code = np.zeros(len(unique_hashes))

    def between(self, one: int, others: np.ndarray) -> np.ndarray:
        self.share_by_code[self.codes[one]] = self.shares[one]
        shares_a = self.share_by_code[
            np.concatenate([self.codes[other] for other in others.tolist()])
        ]
        self.share_by_code[self.codes[one]] = 0
        shares_b = np.concatenate([self.shares[other] for other in others.tolist()]) * (
            shares_a > 0
        )
        starts = ragged.lengths_to_offsets(self.sizes[others])[:-1]
        a = np.add.reduceat(shares_a, starts)
        b = np.add.reduceat(shares_b, starts)
        return a * b / np.maximum(a + b - a * b, _ROUNDING_TOLERANCE)
