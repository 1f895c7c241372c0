"""Test the prefix trie against a brute-force dictionary of all prefixes. All chat turns are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from crawlgraph.llm import prefix_paths, prefix_trie, queries, z_fast
from crawlgraph.llm.prefix_trie import (
    build_trie,
    ending_digests,
    expand_nodes,
    extend_trie,
    longest_prefix_depths,
)
from tests.helpers import assert_same_rows, rows, read_table_rows
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.trie_model import group_conversations, build_trie_nodes

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def turns_from_words(words, first_id=0):
    """Build turn rows with one conversation per word and one turn per letter."""
    return [
        (conv_id, n, "user", letter * 3)
        for conv_id, word in enumerate(words, first_id)
        for n, letter in enumerate(word)
    ]


def assert_trie_matches_reference(trie, turn_rows, empty_conv_ids=()):
    conversations = dict.fromkeys(empty_conv_ids, ()) | group_conversations(turn_rows)
    assert_same_rows(
        expand_nodes(trie).drop("node"), build_trie_nodes(conversations).values()
    )


def test_two_fattest_matches_brute_force(spark):
    ranges = [
        (a, b, max(range(a + 1, b + 1), key=lambda n: n & -n))
        for b in range(40)
        for a in range(b)
    ]
    df = spark.createDataFrame(
        [*ranges, (2**40 - 1, 2**40 + 9, 2**40)], "a long, b long, fattest long"
    )
    assert df.where(
        z_fast.two_fattest(F.col("a"), F.col("b")) != F.col("fattest")
    ).isEmpty()


def test_conversation_prefixes_match_reference_on_corpus(spark, data_dir):
    conversations = group_conversations(
        tuple(row.values()) for row in read_table_rows(data_dir, "conversations")
    )
    assert_same_rows(
        queries.conversation_prefixes(spark, data_dir),
        build_trie_nodes(conversations).values(),
    )


def test_highly_branched_trie_is_compacted_and_can_be_extended(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices("aaab", k=rng.randint(1, 11))) for _ in range(120)]
    initial_rows = turns_from_words(words[:60])
    new_rows = turns_from_words(words[60:], 60)
    trie = extend_trie(
        build_trie(spark.createDataFrame(initial_rows, TURN_SCHEMA)),
        spark.createDataFrame(new_rows, TURN_SCHEMA),
    )
    assert_trie_matches_reference(trie, initial_rows + new_rows)
    conversations = group_conversations(initial_rows + new_rows)
    branching_prefixes = {
        prefix
        for prefix, node in build_trie_nodes(conversations).items()
        if prefix and node[4] > 1
    }
    assert trie.nodes.count() == len(branching_prefixes | set(conversations.values()))


def test_handles_edge_case_rows_and_multi_layer_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefix_paths, "_BLOCK_LAYERS", 3)
    turn_rows = turns_from_words(
        ["ab" * 50, "ab" * 50, "ab" * 6, "ab" * 20 + "c", "b" + "ab" * 6]
    )
    turn_rows += [
        (conv_id, None, role, text)
        for conv_id, role in ((-1, None), (-2, ""))
        for text in EDGE_CASE_TEXTS
    ]
    turn_rows += [
        (7, 1, "a", "bc"),
        (8, 1, "ab", "c"),
        *[(9, 5, "a", "bc")] * 2,
        (9, None, "z", "é" * 10**6),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(turn_rows, TURN_SCHEMA)
    ).withColumn("depth", F.lit(1))
    assert_trie_matches_reference(
        build_trie(turns_df, spark.range(8, 12).toDF("conv_id"), layer_turns=4),
        turn_rows,
        [10, 11],
    )


def test_sorts_by_text_only_when_distinct_turns_share_a_turn_number(spark, monkeypatch):
    number_rows = prefix_paths.number_rows
    sorted_texts = []

    def number_rows_spy(df, *args):
        sorted_texts.extend(
            text for (text,) in df.select("tie.text").dropna().collect()
        )
        return number_rows(df, *args)

    monkeypatch.setattr(prefix_paths, "number_rows", number_rows_spy)
    turn_rows = [
        *turns_from_words(["ab", "c"]) * 2,
        (2, 0, "user", "z"),
        (2, 0, "user", "yy"),
        (2, 1, "user", "last"),
    ]
    steps_df = prefix_paths.turn_steps(spark.createDataFrame(turn_rows, TURN_SCHEMA))
    assert sorted(sorted_texts) == ["yy", "z"] and steps_df.count() == len(turn_rows)
    assert_same_rows(
        steps_df.where("conv_id = 2").select("depth", "chars"), [(1, 2), (2, 1), (3, 4)]
    )


def test_handles_empty_input_empty_conversations_and_null_ids(spark):
    empty_df = spark.createDataFrame([], TURN_SCHEMA)
    assert expand_nodes(build_trie(empty_df)).collect() == []
    assert_trie_matches_reference(
        build_trie(empty_df, spark.range(3, 5).toDF("conv_id")), [], [3, 4]
    )
    null_id_trie = build_trie(
        spark.createDataFrame(
            [(None, 0, "user", "hi"), (5, 0, "user", "hi")], TURN_SCHEMA
        )
    )
    assert_same_rows(
        expand_nodes(null_id_trie).drop("node"),
        [(5, 0, None, 2, 1, 1, 2), (5, 1, 5, 2, 0, 1, 2)],
    )


def test_split_and_probe_counts_are_bounded_on_unbalanced_trie(spark, monkeypatch):
    calls = []
    for name in ("_probe", "_split"):
        original = getattr(z_fast, name)
        monkeypatch.setattr(
            z_fast,
            name,
            lambda *args, name=name, original=original: calls.append(name)
            or original(*args),
        )
    trie = build_trie(
        spark.createDataFrame(
            turns_from_words("a" * depth + "bcd" for depth in range(40)), TURN_SCHEMA
        )
    )
    assert calls.count("_split") <= 12

    calls.clear()
    expected_depths = {
        "a" * 37 + "x": 37,
        "a" * 21 + "bcx": 23,
        "a" * 60: 39,
        "a" * 12 + "bcd": 15,
        "x": 0,
        "a" * 70: 39,
    }
    result_df = longest_prefix_depths(
        trie, spark.createDataFrame(turns_from_words(expected_depths), TURN_SCHEMA)
    )
    assert_same_rows(result_df, enumerate(expected_depths.values()))
    assert len(calls) <= 8


def test_large_group_ids_are_hashed_in_ranges(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_ID_RANGE_BITS", 3)
    trie = build_trie(
        spark.createDataFrame(turns_from_words(["a"] * 300 + ["b"], -100), TURN_SCHEMA)
    )
    expected = (
        hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        for ids in (range(-100, 200), [200])
    )
    assert {digest for _, digest in rows(ending_digests(trie))} == set(expected)
