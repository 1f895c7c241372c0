"""Format conversations as training text: apply a minimum-cost role repair, then render with a chat template.

The repair is exact for conversations of any length, without collecting them into one row. Long conversations are
split into parts, each reduced to a small state-to-state cost matrix. These matrices determine the boundary states.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from crawlgraph.llm.role_repair import (
    ASSISTANT,
    START,
    STATES,
    SYSTEM,
    TOOL,
    UNKNOWN,
    USER,
    RepairCosts,
    RoleRepair,
    compose_transfers,
)
from crawlgraph.llm.texts import sanitize_text
from crawlgraph.operators.skew import lookup, number_rows
from crawlgraph.runtime import materialize

# The names that chat datasets commonly use for each role.
_ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human", "prompter"),
    ASSISTANT: ("assistant", "gpt", "bot", "model"),
    TOOL: ("tool", "function", "observation"),
}
_RESULT_SCHEMA = """text string, messages array<struct<role: string, content: string, n_turns: int>>,
    assistant_spans array<struct<start: long, end: long>>, n_turns int, n_merged int, n_relabelled int, n_inserted int,
    cost double"""
_PARTS_PER_BATCH = 256
_STEPS_PER_GROUP = 64
_PARTS_PER_GROUP = 4096


class Template(NamedTuple):
    """A chat template: the message prefix and suffix, and the special tokens to escape in message content."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")


def format_chats(
    turns: DataFrame,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    costs: RepairCosts = RepairCosts(),
    template: Template = Template(),
    part_turns: int = 256,
) -> DataFrame:
    """Repair and render conversations, returning one row per 0-based ``part`` of up to ``part_turns`` turns.

    A row is a complete conversation if ``n_parts`` is 1. Otherwise it is a fragment whose ``text`` starts ``offset``
    code points into the full text; use :func:`join_parts` to reassemble the fragments. The total ``cost`` across
    parts is minimal. ``messages`` lists the repaired messages with their turn counts (0 for an inserted
    message); the first may continue the last message of the previous part. ``assistant_spans`` are the code
    point ranges to train on: the assistant's content and its closing delimiter. Merged turns are separated by a
    blank line, and special tokens in the content are escaped by inserting a space.

    Turns with a null id form one conversation. Null text is treated as empty, null or unknown roles are
    inferred, and null positions sort last. Ties on position are broken by role, then by text,
    and rows are deduplicated on all four columns. Text is never truncated, other
    columns are ignored, and empty input produces no rows.
    """
    if not 0 <= costs.merge <= costs.insert or min(costs) < 0:
        raise ValueError(
            "no cost may be negative, and a merge may not cost more than an insertion"
        )
    repair = RoleRepair(costs)
    position = F.col(order_column)
    turn = F.struct(
        position.isNull().alias("unplaced"),
        position.alias("position"),
        _role_code(role_column).alias("role"),
        sanitize_text(text_column).alias("text"),
    )
    chat_turns = turns.select(
        F.struct(F.col(id_column).alias("id")).alias("chat"), turn.alias("turn")
    )
    long_chats = materialize(
        chat_turns.groupBy("chat")
        .count()
        .where(F.col("count") > part_turns)
        .select("chat"),
        "long_chats",
    )
    short_chats = (
        lookup(chat_turns, long_chats, "chat", "left_anti")
        .groupBy("chat")
        .agg(_in_order())
    )
    short_chats = short_chats.withColumns({"part": F.lit(0), "seams": F.lit(None)})
    parts = _split_into_parts(
        lookup(chat_turns, long_chats, "chat", "left_semi"), repair, part_turns
    )

    schema = StructType.fromDDL(_RESULT_SCHEMA)
    render = partial(_render, repair, template)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def render_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _PARTS_PER_BATCH):
                yield pa.array(
                    [
                        render(**part)
                        for part in batch.slice(start, _PARTS_PER_BATCH).to_pylist()
                    ],
                    arrow_type,
                )

    render_args = F.struct(
        F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"), "seams"
    )
    short_chats, parts = (
        df.select("chat", "part", render_parts(render_args).alias("result"))
        for df in (short_chats, parts)
    )
    short_chats = short_chats.withColumns({"n_parts": F.lit(1), "offset": F.lit(0)})
    results = short_chats.unionByName(_add_part_offsets(materialize(parts, "rendered")))
    return results.select(
        F.col("chat.id").alias(id_column), "part", "n_parts", "offset", "result.*"
    )


def join_parts(formatted: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Reassemble the ``text`` and ``assistant_spans`` from :func:`format_chats` into one row per conversation.

    Only fragments are shuffled. Each conversation must fit in one row, so filter on ``n_parts`` first if some may not.
    """

    def shift_span(span: Column) -> Column:
        return F.struct(
            *(
                (span[field] + F.col("offset")).alias(field)
                for field in ("start", "end")
            )
        )

    spans = F.transform("assistant_spans", shift_span).alias("spans")
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "text", spans)))
    fragments = (
        formatted.where("n_parts > 1")
        .groupBy(id_column)
        .agg(sorted_parts.alias("parts"))
    )
    reassembled = fragments.select(
        id_column, F.array_join("parts.text", ""), F.flatten("parts.spans")
    )
    return (
        formatted.where("n_parts = 1")
        .select(id_column, "text", "assistant_spans")
        .union(reassembled)
    )


def _add_part_offsets(parts: DataFrame) -> DataFrame:
    """Add ``n_parts`` and ``offset`` using a two-level prefix sum of lengths, within and across groups of parts."""
    group = F.floor(F.col("part") / _PARTS_PER_GROUP).alias("group")
    length = F.col("length")
    lengths = parts.select(
        "chat", "part", group, F.length("result.text").alias("length")
    )
    groups = lengths.groupBy("chat", "group").agg(
        F.sum(length).alias("length"), F.count("*").alias("n_parts")
    )
    chat_window = Window.partitionBy("chat")
    group_window = Window.partitionBy("chat", "group").orderBy("part")
    totals = {
        "n_parts": F.sum("n_parts").over(chat_window),
        "start": F.sum(length).over(chat_window.orderBy("group")) - length,
    }
    with_totals = lookup(
        lengths, groups.withColumns(totals).drop("length"), ["chat", "group"]
    )
    offset = F.col("start") + F.sum(length).over(group_window) - length
    part_offsets = with_totals.select(
        "chat", "part", F.col("n_parts").cast("int"), offset.alias("offset")
    )
    return lookup(parts, part_offsets, ["chat", "part"])


def _role_code(role_column: str) -> Column:
    map_entries = [
        F.lit(entry)
        for code, names in _ROLE_ALIASES.items()
        for name in names
        for entry in (name, code)
    ]
    return F.coalesce(
        F.try_element_at(F.create_map(*map_entries), F.lower(F.trim(role_column))),
        F.lit(UNKNOWN),
    )


def _in_order() -> Column:
    return F.sort_array(F.collect_set("turn")).alias("turns")


def _split_into_parts(
    chat_turns: DataFrame, repair: RoleRepair, part_turns: int
) -> DataFrame:
    """Split conversations into parts and attach each part's boundary states (``seams``) in the optimal repair.

    ``seams`` holds the state before the part (``entry``), the role of its ``first`` turn and, except for the
    last part, the state after it (``leave``) and whether its last message continues in the next (``goes_on``).
    Each part is reduced to two cost matrices, one for its first turn and one for the rest, so that adjacent
    parts agree on whether a message spans their boundary.
    """
    numbered = number_rows(chat_turns.distinct(), ["chat"], ["turn"], "number")
    part = F.floor((F.col("number") - 1) / part_turns).cast("int").alias("part")
    parts = materialize(numbered.groupBy("chat", part).agg(_in_order()), "parts")

    @F.arrow_udf("array<array<array<double>>>")
    def compute_transfers(role_lists: pa.Array) -> pa.Array:
        matrices = [
            [repair.transfer(roles[:1]), repair.transfer(roles[1:])]
            for roles in role_lists.to_pylist()
        ]
        return pa.array(matrices, pa.list_(pa.list_(pa.list_(pa.float64()))))

    transfers = parts.select(
        "chat",
        "part",
        F.posexplode(compute_transfers("turns.role")).alias("half", "transfer"),
    )
    steps = transfers.select(
        "chat",
        (2 * F.col("part").cast("long") + F.col("half")).alias("step"),
        "transfer",
    )
    entry_states = _resolve_step_states(steps, repair).where(F.col("step") % 2 == 0)
    entry_states = entry_states.select(
        "chat", F.shiftright("step", 1).cast("int"), "entry", "leave"
    )
    entry_states = materialize(
        entry_states.toDF("chat", "part", "entry", "first"), "openings"
    )
    exit_states = entry_states.select(
        "chat", F.col("part") - 1, "entry", F.col("entry") == F.col("first")
    )
    part_states = entry_states.join(
        exit_states.toDF("chat", "part", "leave", "goes_on"), ["chat", "part"], "left"
    )
    boundaries = part_states.select(
        "chat", "part", F.struct("entry", "first", "leave", "goes_on").alias("seams")
    )
    return lookup(parts, boundaries, ["chat", "part"], "left")


def _resolve_step_states(steps: DataFrame, repair: RoleRepair) -> DataFrame:
    """Return the states before (``entry``) and after (``leave``) each ``step`` of a chat in the optimal repair.

    Steps are collected into groups of bounded size. Each group becomes one step of a smaller problem, which
    is solved recursively to get the group's start and end states.
    """

    @F.arrow_udf("array<array<double>>")
    def compose_groups(groups: pa.Array) -> pa.Array:
        return pa.array(
            [compose_transfers(group.as_py()) for group in groups],
            pa.list_(pa.list_(pa.float64())),
        )

    @F.arrow_udf("array<int>")
    def find_state_paths(groups: pa.Array) -> pa.Array:
        return pa.array(
            [repair.waypoints(**group.as_py()) for group in groups],
            pa.list_(pa.int32()),
        )

    sorted_transfers = F.sort_array(F.collect_list(F.struct("step", "transfer")))[
        "transfer"
    ].alias("transfers")
    group = F.floor(F.col("step") / _STEPS_PER_GROUP).alias("group")
    groups = materialize(steps.groupBy("chat", group).agg(sorted_transfers), "steps")
    if groups.where(F.col("group") > 0).isEmpty():
        group_states = groups.withColumns(
            {"entry": F.lit(START), "leave": F.lit(None).cast("int")}
        )
    else:
        coarse_steps = groups.select("chat", "group", compose_groups("transfers")).toDF(
            *steps.columns
        )
        group_states = lookup(
            groups,
            _resolve_step_states(coarse_steps, repair).withColumnRenamed(
                "step", "group"
            ),
            ["chat", "group"],
        )
    states = F.array_prepend(
        find_state_paths(F.struct("transfers", "entry", "leave")), F.col("entry")
    )
    exploded = group_states.withColumn("states", states).select(
        "*", F.posexplode("transfers").alias("place", "transfer")
    )
    return exploded.select(
        "chat",
        (F.col("group") * _STEPS_PER_GROUP + F.col("place")).alias("step"),
        F.get("states", F.col("place")).alias("entry"),
        F.get("states", F.col("place") + 1).alias("leave"),
    )


def _render(
    repair: RoleRepair,
    template: Template,
    roles: list[int],
    texts: list[str],
    seams: dict | None,
) -> dict:
    entry_state, first_role, exit_state, continues_in_next = (
        seams.values() if seams else (START, None, None, False)
    )
    assigned_roles, cost = repair.assign(roles, entry_state, first_role, exit_state)
    continues_previous = assigned_roles[0] == entry_state
    messages, state = [(entry_state, [])] if continues_previous else [], entry_state
    for role, text in zip(assigned_roles, texts):
        if role != state:
            messages += [
                (new_role, []) for new_role in (*repair.between[state, role], role)
            ]
        messages[-1][1].append(_escape_special_tokens(text, template))
        state = role
    if exit_state is None:
        messages += [(new_role, []) for new_role in repair.ending(state)]

    rendered, spans, offset = [], [], 0
    for message_no, (role, contents) in enumerate(messages, 1):
        prefix = (
            "\n\n"
            if message_no == 1 and continues_previous
            else template.opening.format(role=STATES[role])
        )
        suffix = (
            ""
            if message_no == len(messages) and continues_in_next
            else template.closing
        )
        rendered.append(prefix + "\n\n".join(contents) + suffix)
        if role == ASSISTANT and contents:
            spans.append((offset + len(prefix), offset + len(rendered[-1])))
        offset += len(rendered[-1])
    return {
        "text": "".join(rendered),
        "messages": [
            (STATES[role], "\n\n".join(contents), len(contents))
            for role, contents in messages
        ],
        "assistant_spans": spans,
        "n_turns": len(roles),
        "n_merged": sum(
            role == prev_role
            for role, prev_role in zip(assigned_roles, [entry_state, *assigned_roles])
        ),
        "n_relabelled": sum(
            role != original_role for role, original_role in zip(assigned_roles, roles)
        ),
        "n_inserted": sum(not contents for _, contents in messages),
        "cost": cost,
    }


def _escape_special_tokens(text: str, template: Template) -> str:
    for token in template.reserved:
        if token in text:
            text = re.sub(f"(?={re.escape(token)})(.)", r"\1 ", text, flags=re.DOTALL)
    return text
