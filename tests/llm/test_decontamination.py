"""Test positional index search against a brute-force scan of every position."""

import random
import re
from importlib.resources import files

import pytest

from crawlgraph.llm import queries
from crawlgraph.llm.decontamination import summarize_contamination, drop_contaminated
from crawlgraph.llm.phrase_index import build_index, search
from tests.helpers import assert_same_rows, rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    run_duckdb_query,
    random_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, items, window, slop):
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        for phrase in (
            item_words[i : i + window]
            for i in range(max(len(item_words) - window + 1, bool(item_words)))
        ):
            for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
                span_words = iter(
                    enumerate(words[start : start + len(phrase) + slop], start)
                )
                positions = [
                    next((pos for pos, word in span_words if word == term), None)
                    for term in phrase
                ]
                if None not in positions:
                    matched_positions |= set(range(start, positions[-1] + 1))
                    matched_item_ids |= {item_id} - {None}
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids)),
        sorted(matched_positions),
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, rng.randrange(60), 6) for seed in range(120)),
        "W1 " * 3000,
    ]
    return [*enumerate(texts), (None, texts[20]), (21, texts[21]), (21, texts[22])]


@pytest.fixture(scope="module")
def index(spark, corpus, tmp_path_factory):
    docs_df = with_conflicting_columns(spark.createDataFrame(corpus, DOCUMENT_SCHEMA))
    return build_index(
        docs_df, f"{tmp_path_factory.mktemp('index')}/postings", segment_bytes=600
    )


@pytest.mark.parametrize(
    "window, slop, block_bytes",
    [(10, 0, 10_000), (4, 0, 200), (5, 2, 10_000), (1, 1, 10_000)],
)
def test_phrase_and_proximity_search_match_brute_force(
    spark, corpus, index, window, slop, block_bytes
):
    texts = [
        None,
        "",
        "--",
        "NAïVE, İstanbul",
        "ΣΊΣΥΦΟΣ".lower(),
        "w1 " * 12,
        "w0-w5 w0",
        corpus[30][1],
        corpus[45][1][:70],
    ]
    items = [
        *enumerate(texts, 5),
        (None, "w2 w2 w3"),
        (12, "w4 w4 w4"),
        (12, "w4 w4 w4"),
    ]
    matches_df = search(
        index,
        spark.createDataFrame(items, ITEM_SCHEMA),
        window=window,
        slop=slop,
        block_bytes=block_bytes,
    )
    actual = [
        (*row[:4], [n for span in row[4] for n in range(*span)])
        for row in rows(summarize_contamination(index, matches_df))
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, *brute_force_contamination(text, items, window, slop))
            for doc_id, text in corpus
        ],
    )


def test_multiple_query_blocks_scan_index_once(spark, corpus, index):
    rows_read = spark.sparkContext.accumulator(0)
    tracked_df = index.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        index.schema,
    )
    items = [item for item in corpus[20:60] if len(item[1]) > 50]
    matches_df = search(
        tracked_df, spark.createDataFrame(items, ITEM_SCHEMA), block_bytes=50
    )
    assert matches_df.select("query_id").distinct().count() == len(items) > 10
    assert rows_read.value == index.count()


def test_phrase_does_not_match_across_document_boundaries(spark, tmp_path):
    index = build_index(
        documents(spark, ["one two", "three four"]).coalesce(1), f"{tmp_path}/index"
    )
    assert (
        search(
            index, spark.createDataFrame([(1, "two three")], ITEM_SCHEMA), slop=1
        ).collect()
        == []
    )


def test_drops_only_contaminated_rows(spark):
    passage = random_text(0, 10)
    clean = [
        (1, random_text(1)),
        (1, random_text(1)),
        (None, None),
        (2, passage.rpartition(" ")[0]),
    ]
    contaminated = [
        (1, random_text(2, 200_000) + " " + passage.upper()),
        (None, passage),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(clean + contaminated, DOCUMENT_SCHEMA)
    )
    assert_same_rows(
        drop_contaminated(docs_df, spark.createDataFrame([(1, passage)], ITEM_SCHEMA)),
        rows(docs_df)[: len(clean)],
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        drop_contaminated(
            documents(spark, []), spark.createDataFrame([(1, "word")], ITEM_SCHEMA)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, ["word"]), spark.createDataFrame([], ITEM_SCHEMA)
        ).count()
        == 1
    )


def test_benchmark_contamination_query_matches_reference_sql(spark, data_dir):
    sql = (files("crawlgraph.llm") / "sql" / "benchmark_contamination.sql").read_text(
        "utf-8"
    )
    expected = run_duckdb_query(sql, data_dir, "documents", "benchmark")
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, data_dir), expected)
