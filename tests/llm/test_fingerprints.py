"""Test fingerprint similarity estimates against the exact generalised Jaccard similarity."""

import re
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from crawlgraph.llm.__main__ import main
from crawlgraph.llm.fingerprints import compute_fingerprints, estimate_similarity
from tests.helpers import get_final_plan, rows, read_table_rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

# Pairs of bag-of-words count vectors over a shared vocabulary.
WEIGHT_VECTOR_PAIRS = [
    ([1], [2]),
    ([3], [400]),
    ([1, 1, 1, 0], [0, 1, 1, 1]),
    ([50, 1, 1, 1], [1, 1, 1, 1]),
    ([30, 10, 5, 2, 0], [20, 15, 5, 0, 4]),
    ([300] + [1] * 300, [300] + [0] * 300),
]


def test_sample_collision_rate_matches_generalised_jaccard_similarity(spark):
    texts = [
        (
            case,
            trial,
            side,
            "".join(f"t{trial}w{word} " * count for word, count in enumerate(weights)),
        )
        for case, pair in enumerate(WEIGHT_VECTOR_PAIRS)
        for trial in range(200)
        for side, weights in enumerate(pair)
    ]
    texts_df = spark.createDataFrame(
        texts, "pair int, trial int, side int, text string"
    )
    grouped_by_trial = compute_fingerprints(
        texts_df, ["pair", "trial", "side"]
    ).groupBy("pair", "trial")
    estimates = rows(
        grouped_by_trial.agg(
            estimate_similarity(F.min("fingerprint"), F.max("fingerprint"))
        )
    )
    for case, (left, right) in enumerate(WEIGHT_VECTOR_PAIRS):
        expected = sum(map(min, left, right)) / sum(map(max, left, right))
        assert mean(
            value for pair, _, value in estimates if pair == case
        ) == pytest.approx(expected, abs=0.02)


def test_handles_edge_case_long_and_duplicate_texts(spark):
    long_text = random_text(0, 200_000)
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "b, A a"),
        (20, "a a b"),
        (20, "a a b"),
        (20, "c"),
        (21, long_text),
        (22, long_text + " z" * 10**5),
    ]
    result_df = compute_fingerprints(
        with_conflicting_columns(spark.createDataFrame(docs, DOCUMENT_SCHEMA))
    )
    actual = rows(result_df)
    assert len(actual) == len(set(docs)) and all(
        re.fullmatch("[0-9a-f]{192}", value) for _, value in actual
    )
    fingerprint_by_id = dict(actual)
    assert len({fingerprint_by_id[doc_id] for doc_id in range(5)}) == 1
    assert (20, fingerprint_by_id[None]) in actual and fingerprint_by_id[
        21
    ] != fingerprint_by_id[22]
    assert Counter(Counter(value for _, value in actual).values()) == {5: 1, 2: 1, 1: 8}
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result_df))


def test_estimate_similarity_compares_whole_samples(spark):
    pairs_df = spark.createDataFrame(
        [("aaaabbbb", "aaaabbbc"), ("aaaa", "aaaa"), ("aaaa", None)],
        "one string, other string",
    )
    assert rows(pairs_df.select(estimate_similarity("one", "other"))) == [
        (0.5,),
        (1.0,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert compute_fingerprints(documents(spark, []), samples=2).collect() == []


def test_cli_assigns_same_fingerprint_to_identical_documents(spark, data_dir, tmp_path):
    main(["document_fingerprints", data_dir, "--output", f"{tmp_path}/result"])
    fingerprints = dict(rows(spark.read.parquet(f"{tmp_path}/result")))
    docs = read_table_rows(data_dir, "documents")
    assert len({(row["text"], fingerprints[row["doc_id"]]) for row in docs}) == len(
        {row["text"] for row in docs}
    )
