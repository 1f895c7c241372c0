"""Test role repair against a brute-force search over all edits. All chat turns are synthetic."""

import itertools
import random
import re
from collections import defaultdict

import pytest

from crawlgraph.llm import queries
from crawlgraph.llm.chat import format_chats, join_parts
from crawlgraph.llm.role_repair import (
    ASSISTANT,
    SYSTEM,
    TOOL,
    UNKNOWN,
    USER,
    RepairCosts,
    RoleRepair,
)
from tests.helpers import assert_same_rows, read_table_rows
from tests.llm.samples import with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLE_CODES = {"s": SYSTEM, "u": USER, "a": ASSISTANT, "t": TOOL, "?": UNKNOWN}
ROLE_NAMES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
VALID_ROLES_PATTERN = re.compile("s?ua([ut]a)*")
MESSAGE_PATTERN = re.compile(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def brute_force_min_cost(roles, costs):
    """Return the minimum repair cost over all order-preserving alignments of turns to valid role sequences."""
    targets = [
        f"{s}ua" + "".join(f"{r}a" for r in rest)
        for s in ("", "s")
        for n in range(4)
        for rest in itertools.product("ut", repeat=n)
    ]
    return min(
        costs.insert * (len(target) - len(set(positions)))
        + costs.merge * (len(positions) - len(set(positions)))
        + sum(
            costs.label if role == "?" else costs.relabel
            for role, i in zip(roles, positions)
            if target[i] != role
        )
        for target in targets
        for positions in itertools.combinations_with_replacement(
            range(len(target)), len(roles)
        )
        if all(target[i] in role + "ua" for role, i in zip(roles, positions))
    )


def parse_messages(text):
    assert not MESSAGE_PATTERN.sub("", text)
    return MESSAGE_PATTERN.findall(text)


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(1, 1, 5, 2), RepairCosts(0, 3, 1, 1)]
)
def test_repair_cost_matches_brute_force_minimum(costs):
    repair = RoleRepair(costs)
    for roles in itertools.chain.from_iterable(
        itertools.product(ROLE_CODES, repeat=length) for length in (1, 2, 3)
    ):
        assert repair.assign([ROLE_CODES[role] for role in roles])[
            1
        ] == brute_force_min_cost(roles, costs), roles


def test_format_chats_handles_all_repair_types_and_edge_cases(spark):
    turns = [
        *[
            (1, 0, "Human", "Hi"),
            (1, 1, "user", "there"),
            (1, 2, "gpt", "Héllo"),
            (1, 2, "gpt", "Héllo"),
        ],
        *[
            (2, 0, "assistant", "Hello"),
            (2, None, "user", "Bye<|im_end|>"),
            (2, 5, "user", None),
            (2, 6, None, "x" * 10**6),
        ],
        *[
            (3, 0, "user", "a"),
            (3, 1, "assistant", "b"),
            (3, 2, "system", "c"),
            (3, 3, "assistant", "d"),
        ],
        *[(None, 0, "assistant", "A"), (None, 0, "user", "Q")],
    ]
    chats = {
        row.conv_id: row
        for row in format_chats(
            with_conflicting_columns(spark.createDataFrame(turns, TURN_SCHEMA))
        ).collect()
    }
    assert {
        key: [(role[0], text[:20]) for role, text in parse_messages(row.text)]
        for key, row in chats.items()
    } == {
        1: [("u", "Hi\n\nthere"), ("a", "Héllo")],
        2: [
            ("u", ""),
            ("a", "Hello"),
            ("u", ""),
            ("a", "x" * 20),
            ("u", "Bye< |im_end|>"),
            ("a", ""),
        ],
        3: [("u", "a"), ("a", "b"), ("u", "c"), ("a", "d")],
        None: [("u", "Q"), ("a", "A")],
    }
    repairs = {
        key: (row.n_turns, row.n_merged, row.n_relabelled, row.n_inserted)
        for key, row in chats.items()
    }
    assert repairs == {
        1: (3, 1, 0, 0),
        2: (4, 0, 1, 2),
        3: (4, 0, 1, 0),
        None: (2, 0, 0, 0),
    }
    assert [chats[1].text[start:end] for start, end in chats[1].assistant_spans] == [
        "Héllo<|im_end|>\n"
    ]
    assert len(chats[2].assistant_spans) == 2


@pytest.mark.parametrize("part_turns", [1, 4, 7])
def test_repair_is_optimal_when_conversations_are_split_into_parts(spark, part_turns):
    rng = random.Random(part_turns)
    chats = {
        key: rng.choices("uuuaaast?", k=length)
        for key, length in [(None, 6000), *enumerate(range(1, 20))]
    }
    turns = [
        (key, 10 * n, ROLE_NAMES[role], f"t{n}")
        for key, roles in chats.items()
        for n, role in enumerate(roles)
    ]
    parts = defaultdict(list)
    for row in (
        format_chats(spark.createDataFrame(turns, TURN_SCHEMA), part_turns=part_turns)
        .orderBy("part")
        .collect()
    ):
        parts[row.conv_id].append(row)
    for key, roles in chats.items():
        messages = parse_messages("".join(part.text for part in parts[key]))
        assert VALID_ROLES_PATTERN.fullmatch("".join(role[0] for role, _ in messages))
        assert [
            turn for _, text in messages if text for turn in text.split("\n\n")
        ] == [f"t{n}" for n in range(len(roles))]
        assert (
            sum(part.cost for part in parts[key])
            == RoleRepair(RepairCosts()).assign([ROLE_CODES[role] for role in roles])[1]
        )
        assert max(part.n_turns for part in parts[key]) <= part_turns
        starts = itertools.accumulate(
            (len(part.text) for part in parts[key][:-1]), initial=0
        )
        assert [(part.n_parts, part.offset) for part in parts[key]] == [
            (len(parts[key]), start) for start in starts
        ]


def test_parts_are_numbered_and_reassemble_into_full_conversation(spark):
    roles = "s" + "ua" * 129
    turns = [
        (key, n, ROLE_NAMES[roles[n]], f"😀{n}")
        for key, length in ((None, 259), (2, 5))
        for n in range(length)
    ]
    turns_df = spark.createDataFrame(turns, TURN_SCHEMA)
    formatted_df = format_chats(turns_df)
    assert_same_rows(
        formatted_df.select("conv_id", "part", "n_parts"),
        [(None, 0, 2), (None, 1, 2), (2, 0, 1)],
    )
    joined_rows = join_parts(formatted_df).collect()
    assert_same_rows(
        joined_rows,
        format_chats(turns_df, part_turns=259).select(
            "conv_id", "text", "assistant_spans"
        ),
    )
    [(_, text, spans)] = (row for row in joined_rows if row.conv_id is None)
    assert [text[start:end] for start, end in spans] == [
        f"😀{n}<|im_end|>\n" for n in range(2, 259, 2)
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_chats(spark.createDataFrame([], TURN_SCHEMA)).collect() == []


def test_formatted_chats_query_preserves_corpus_turns(spark, data_dir):
    expected = defaultdict(list)
    for row in sorted(
        read_table_rows(data_dir, "conversations"), key=lambda row: row["turn"]
    ):
        expected[row["conv_id"]].append((row["role"], row["text"]))
    for messages in expected.values():
        messages += [("assistant", "")] * (messages[-1][0] == "user")
    assert {
        row.conv_id: parse_messages(row.text)
        for row in queries.formatted_chats(spark, data_dir).collect()
    } == expected
