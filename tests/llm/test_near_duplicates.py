"""Test ProbMinHash against its definition, and near-duplicate clusters against an all-pairs comparison."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crawlgraph.llm import near_duplicates, queries, sieve
from crawlgraph.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from crawlgraph.llm.prob_minhash import (
    arrivals,
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from crawlgraph.llm.rare_shingles import can_reach_threshold, rare_shingles
from tests.helpers import assert_same_rows, rows, read_table_rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.models import graphs


def count_shingles(text, size=5):
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def similarity(x, y):
    weights = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in weights.items())
        for (a, b), n in weights.items()
        if a and b
    )


def brute_force_clusters(docs):
    bags = {text or "": count_shingles(text or "") for _, text in docs}
    postings = defaultdict(list)
    for text, bag in bags.items():
        for shingle in bag:
            postings[shingle].append(text)
    candidates = {
        pair
        for texts in set(map(tuple, postings.values()))
        for pair in itertools.combinations(texts, 2)
    }
    adjacency = graphs.undirected_adjacency(
        {(a, b) for a, b in candidates if similarity(bags[a], bags[b]) >= 0.8 - 1e-9}
    )
    labels = {
        text: (
            min(graphs.bfs_distances(adjacency, [text])) if text in adjacency else text
        )
        for text in bags
    }
    clusters = defaultdict(list)
    for doc_id, text in docs:
        clusters[labels[text or ""]].append(doc_id)
    return [
        (doc_id, min(set(ids) - {None}, default=None), len(ids))
        for ids in clusters.values()
        for doc_id in ids
    ]


def mutate_text(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def test_probability_jaccard_matches_definition():
    texts = [random_text(seed, 5 + 20 * seed, 8) for seed in range(8)]
    shingles = weighted_shingles(pa.array(texts), 1)
    for i, j in itertools.product(range(8), repeat=2):
        expected = similarity(count_shingles(texts[i], 1), count_shingles(texts[j], 1))
        assert probability_jaccard(shingles.of(i), shingles.of(j)) == pytest.approx(
            expected
        )


def test_early_stopping_does_not_change_signatures():
    shingles = weighted_shingles(
        pa.array(["one", random_text(0, 40, 10), random_text(1, 3000, 900)]), 1
    )
    for text_index, signature in enumerate(compute_signatures(shingles, 32)):
        hashes, weights, _ = shingles.of(text_index)
        interarrival_times, registers = arrivals(hashes, 0, 800, 32)
        times = np.cumsum(interarrival_times, axis=0) / weights
        min_indices = [
            np.where(registers == register, times, np.inf).min(axis=0).argmin()
            for register in range(32)
        ]
        assert list(signature) == list(hashes[min_indices])


def test_register_collision_rate_matches_probability_jaccard():
    shingles = weighted_shingles(
        pa.array(
            ["a " * 30 + "b c d e", "a b " + "c " * 10 + "d e", "a b c d e f g h"]
        ),
        1,
    )
    signatures = compute_signatures(shingles, 20_000)
    for i, j in itertools.combinations(range(3), 2):
        expected = probability_jaccard(shingles.of(i), shingles.of(j))
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            expected, abs=0.015
        )


@pytest.fixture
def visits(monkeypatch):
    """Record the number of texts that each verification step passes to `_link_tiles`."""
    counts = []
    link_tiles = near_duplicates._link_tiles
    monkeypatch.setattr(
        near_duplicates,
        "_link_tiles",
        lambda *args: counts.append(args[0].count()) or link_tiles(*args),
    )
    return counts


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_rare_shingle_candidates_include_all_similar_pairs(spark, threshold):
    texts = [
        mutate_text(random_text(seed % 3, 30, 12), seed, seed % 7) + " w1" * (seed % 5)
        for seed in range(60)
    ]
    texts_df = spark.createDataFrame(
        [(n, n % 4, text) for n, text in enumerate(texts)],
        "n long, block long, text string",
    )
    rare_df = rare_shingles(texts_df, 1, threshold - 1e-9).drop("block")
    pairs_df = (
        rare_df.toDF("one", "shingle", "a")
        .join(rare_df.toDF("other", "shingle", "b"), "shingle")
        .where("one < other")
    )
    candidates = set(
        rows(
            pairs_df.where(
                can_reach_threshold(F.col("a"), F.col("b"), threshold - 1e-9)
            ).select("one", "other")
        )
    )
    bags = [count_shingles(text, 1) for text in texts]
    all_pairs = set(itertools.combinations(range(60), 2))
    assert (
        set()
        < {(a, b) for a, b in all_pairs if similarity(bags[a], bags[b]) >= threshold}
        <= candidates
        < all_pairs
    )


@pytest.mark.parametrize("paired_blocks", [0, near_duplicates._PAIRED_BLOCKS, 10**6])
def test_clusters_match_brute_force_when_groups_span_many_blocks(
    spark, monkeypatch, paired_blocks
):
    monkeypatch.setattr(near_duplicates, "_PAIRED_BLOCKS", paired_blocks)
    base = random_text(0, 120)
    chain = list(
        itertools.accumulate(
            range(40),
            lambda text, n: mutate_text(text, n, 2),
            initial=random_text(1, 120),
        )
    )
    variants = [mutate_text(base, seed, 1 + seed % 4) for seed in range(150)]
    two_hop_variants = [
        mutate_text(text, seed, 1) for seed, text in enumerate(variants[3::4], 1000)
    ]
    at_threshold = [
        random_text(2, 44),
        random_text(2, 54),
        random_text(3, 43),
        random_text(3, 54),
    ]
    weighted = [
        random_text(4, 30),
        f"{random_text(4, 30)} " * 2,
        random_text(4, 30) + " spam" * 200,
    ]
    long_texts = [random_text(5, 100_000), mutate_text(random_text(5, 100_000), 0, 500)]
    texts = [
        *variants,
        *two_hop_variants,
        *chain,
        *[base] * 50,
        *at_threshold,
        *weighted,
        *long_texts,
        *EDGE_CASE_TEXTS,
        "WORD!",
        "?!…",
    ]
    docs = [
        *enumerate(texts),
        (None, base),
        (None, random_text(6)),
        (0, random_text(7)),
        (0, variants[0]),
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(docs, DOCUMENT_SCHEMA))
    assert_same_rows(
        near_duplicate_classes(
            docs_df, similarity=SimilarityConfig(block_bytes=60_000)
        ),
        brute_force_clusters(docs),
    )


def test_large_cluster_is_resolved_without_pairwise_block_comparison(spark, visits):
    docs_df = documents(
        spark, [mutate_text(random_text(0, 200), seed, 1) for seed in range(1000)]
    )
    clusters_df = near_duplicate_classes(
        docs_df, similarity=SimilarityConfig(block_bytes=100_000)
    )
    assert_same_rows(clusters_df, [(doc_id, 0, 1000) for doc_id in range(1000)])
    assert sum(visits) < 1100


def test_finds_near_duplicates_without_pairing_texts_that_only_share_boilerplate(
    spark, visits
):
    originals = [
        f"{random_text(0, 170)} {random_text(seed, 34)}" for seed in range(1, 1001)
    ]
    duplicates = [
        mutate_text(text, seed, 1) for seed, text in enumerate(originals[:20])
    ]
    assert similarity(
        count_shingles(originals[0]), count_shingles(originals[1])
    ) == pytest.approx(0.71, abs=0.01)
    clusters_df = near_duplicate_classes(
        documents(spark, originals + duplicates),
        similarity=SimilarityConfig(block_bytes=60_000),
    )
    assert_same_rows(
        clusters_df,
        [(doc_id, doc_id % 1000, 1 + (doc_id % 1000 < 20)) for doc_id in range(1020)],
    )
    assert sum(visits) < 1500


def test_lower_threshold_detects_duplicates_with_up_to_six_percent_of_words_changed(
    spark,
):
    originals = [
        f"{random_text(0, 40)} {random_text(seed, 160)}" for seed in range(1, 201)
    ]
    duplicates = [
        mutate_text(text, seed, 6 + seed % 7) for seed, text in enumerate(originals)
    ]
    clusters_df = near_duplicate_classes(
        documents(spark, originals + duplicates), similarity=SimilarityConfig.at(0.5)
    )
    assert_same_rows(clusters_df, [(doc_id, doc_id % 200, 2) for doc_id in range(400)])


def test_bloom_filter_split_preserves_all_rows_with_few_false_positives(spark):
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        spark.range(50_000), F.col("id"), spark.range(0, 50_000, 10)
    )
    assert (
        candidates_df.where("id % 10 = 0").count() == 5000
        and candidates_df.count() < 5500
    )
    assert (
        candidates_df.union(unmatched_df).distinct().count()
        == candidates_df.count() + unmatched_df.count()
        == 50_000
    )


@pytest.mark.parametrize("sieve_words", [0, 1, sieve.MAX_WORDS])
def test_keeps_one_unmodified_row_per_cluster(spark, monkeypatch, sieve_words):
    monkeypatch.setattr(sieve, "MAX_WORDS", sieve_words)
    originals = [
        (1, random_text(1)),
        (1, random_text(2)),
        (None, random_text(3)),
        (4, None),
    ]
    duplicates = [
        (1, random_text(1)),
        (None, random_text(1)),
        (9, mutate_text(random_text(2), 0, 1)),
        (None, random_text(3)),
        (5, ""),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(originals + duplicates, DOCUMENT_SCHEMA)
    )
    assert_same_rows(drop_near_duplicates(docs_df), rows(docs_df)[: len(originals)])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_duplicate_classes_query_matches_brute_force(spark, data_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert_same_rows(
        queries.duplicate_classes(spark, data_dir), brute_force_clusters(docs)
    )
