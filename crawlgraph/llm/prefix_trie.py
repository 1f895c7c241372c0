"""A trie of conversation prefixes, used to measure how much prefix caching would save.

It is built as a :mod:`z_fast` trie. Aggregates are computed over its compacted nodes, and edges are expanded last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from crawlgraph.graph.iteration import StateStore, iterating
from crawlgraph.llm.prefix_paths import (
    LAYER_TURNS,
    conversation_paths,
    empty_prefix,
    turn_steps,
)
from crawlgraph.llm.z_fast import (
    last_path_element,
    insert_paths,
    find_exit_nodes,
    first_path_element,
)
from crawlgraph.operators.skew import lookup
from crawlgraph.runtime import materialize, materialize_with_count

# Row size of a typical conversation path, relative to a graph edge row.
_PATH_WEIGHT = 8
# A node's conversation ids are serialized in ranges of 2**_ID_RANGE_BITS.
_ID_RANGE_BITS = 14
_BATCH_ROWS = 10_000


class PrefixTrie(NamedTuple):
    """A compacted trie: its ``nodes``, and ``ends``, which maps each ``conv_id`` to its terminal ``node``."""

    nodes: DataFrame
    ends: DataFrame
    layer_turns: int


def build_trie(
    turns: DataFrame, members: DataFrame | None = None, layer_turns: int = LAYER_TURNS
) -> PrefixTrie:
    """Build a prefix trie from ``conv_id, turn, role, text`` rows.

    Turns are ordered by number, nulls first, with ties broken by role and text. A null role or text is treated as
    empty, texts are never truncated, and duplicate rows count as separate turns. Rows with a null ``conv_id`` form
    one conversation. ``members`` may list additional ids for conversations without turns. Other columns are ignored,
    and empty input gives a trie without nodes. ``layer_turns`` bounds the row size and does not affect results.
    """
    return trie_of_steps(turn_steps(turns), members, layer_turns)


def trie_of_steps(
    steps: DataFrame, members: DataFrame | None = None, layer_turns: int = LAYER_TURNS
) -> PrefixTrie:
    """Like :func:`build_trie`, but from :func:`~.prefix_paths.turn_steps` output, which is far cheaper to shuffle."""
    return _insert_conversations(None, steps, members, layer_turns)


def extend_trie(trie: PrefixTrie, turns: DataFrame) -> PrefixTrie:
    """Insert new conversations without re-reading the existing ones. Their ids must not already be in the trie."""
    extended = _insert_conversations(
        trie.nodes, turn_steps(turns), None, trie.layer_turns
    )
    return extended._replace(ends=trie.ends.union(extended.ends))


def longest_prefix_depths(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Return the ``depth`` of the longest prefix match in the trie for each ``conv_id`` in ``turns``."""
    exit_nodes = find_exit_nodes(
        trie.nodes,
        materialize(conversation_paths(turn_steps(turns), trie.layer_turns), "paths"),
    )
    depth = F.when(
        F.col("reached") > first_path_element("path")["depth"], F.col("reached")
    ).otherwise(0)
    return exit_nodes.groupBy("conv_id").agg(F.max(depth).alias("depth"))


def expand_nodes(trie: PrefixTrie) -> DataFrame:
    """Return one row per distinct prefix (``node``), including the empty prefix.

    A node's members are the conversations that start with its prefix. ``conv_id`` is the smallest member id,
    ``parent_conv_id`` is the parent's smallest member id, and ``n_convs`` is the member count.
    ``n_leaves`` and ``saved_chars`` are aggregated over the node's subtree: the number of leaves, and the
    code points saved by storing each node's text once instead of once per member.
    """
    contributions, node_count = materialize_with_count(
        _node_contributions(trie), "nodes"
    )
    with iterating(contributions.sparkSession, node_count, _PATH_WEIGHT):
        totals = _subtree_totals(contributions)
    is_root = F.col("node.depth") == 0
    parent_min_ids = totals.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("above")
    )
    edges = trie.nodes.select(
        last_path_element("edge").alias("node"),
        first_path_element("edge").alias("parent"),
        "edge",
    ).join(totals, "node")
    steps = lookup(edges, parent_min_ids, "parent", "left").select(
        "*", F.posexplode(F.slice("edge", 2, F.size("edge"))).alias("step", "prefix")
    )
    prev_chars = F.get("edge", F.col("step"))["chars"]
    non_root_nodes = steps.select(
        F.col("prefix").alias("node"),
        "conv_id",
        "prefix.depth",
        F.when(F.col("step") == 0, F.col("above"))
        .otherwise(F.col("conv_id"))
        .alias("parent_conv_id"),
        "n_convs",
        F.when(F.col("prefix") == F.col("node"), F.col("n_children"))
        .otherwise(1)
        .alias("n_children"),
        "n_leaves",
        (
            F.col("surplus")
            - F.col("n_convs") * prev_chars
            + prev_chars
            - F.col("parent.chars")
        ).alias("saved_chars"),
    )
    root_columns = (
        "node",
        "conv_id",
        "node.depth",
        F.lit(None),
        "n_convs",
        "n_children",
        "n_leaves",
        "surplus",
    )
    return non_root_nodes.union(totals.where(is_root).select(*root_columns))


def ending_digests(trie: PrefixTrie) -> DataFrame:
    """For each terminal ``node``, return the SHA-256 of the sorted, comma-joined ids of the conversations ending there.

    Id ranges are sorted and serialized in parallel. Only hashing is sequential, and it streams one range at a time.
    """
    ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    ranges = trie.ends.dropna().groupBy(
        "node", F.shiftright("conv_id", _ID_RANGE_BITS).alias("range")
    )
    sorted_ranges = (
        ranges.agg(ids.alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "range")
    )
    schema = sorted_ranges.select("node", F.col("ids").alias("ends_sha256")).schema
    return sorted_ranges.mapInArrow(
        partial(_hash_ranges, to_arrow_schema(schema)), schema
    )


def _insert_conversations(
    nodes: DataFrame | None,
    steps: DataFrame,
    members: DataFrame | None,
    layer_turns: int,
) -> PrefixTrie:
    paths, path_count = materialize_with_count(
        conversation_paths(steps, layer_turns), "paths"
    )
    ends = paths.select("conv_id", last_path_element("path").alias("node"))
    if members is not None:
        ends = ends.union(members.select("conv_id", empty_prefix()))
    ends = materialize(ends.groupBy("conv_id").agg(F.max("node").alias("node")), "ends")
    with iterating(
        steps.sparkSession,
        path_count + (0 if nodes is None else nodes.count()),
        _PATH_WEIGHT,
    ):
        return PrefixTrie(insert_paths(nodes, paths), ends, layer_turns)


def _subtree_aggregates() -> list[Column]:
    sums = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("n_convs", "n_children", "n_leaves", "surplus")
    )
    return [F.max("up").alias("up"), F.min("conv_id").alias("conv_id"), *sums]


def _node_contributions(trie: PrefixTrie) -> DataFrame:
    """Return each node's own contribution to the subtree totals.

    ``surplus`` is the total length of the conversations ending at the node minus its edge length, in code points.
    """
    node = last_path_element("edge").alias("node")
    parent = first_path_element("edge")
    one = F.lit(1)
    partials = (
        trie.nodes.select(
            node,
            parent.alias("up"),
            (parent["chars"] - last_path_element("edge")["chars"]).alias("surplus"),
        )
        .unionByName(
            trie.nodes.select(parent.alias("node"), one.alias("n_children")),
            allowMissingColumns=True,
        )
        .unionByName(
            trie.ends.withColumns({"n_convs": one, "surplus": F.col("node.chars")}),
            allowMissingColumns=True,
        )
    )
    nodes = (
        partials.withColumn("n_leaves", F.lit(0))
        .groupBy("node")
        .agg(*_subtree_aggregates())
    )
    return nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))


def _subtree_totals(contributions: DataFrame) -> DataFrame:
    """Aggregate each subtree by pointer doubling: in iteration k, a node sends its totals 2**k levels ``up``.

    The root would be a hot key, receiving a message from every node, so it is excluded and gets the grand totals.
    """
    null_node = F.lit(None).cast(contributions.schema["node"].dataType)

    def build_messages(senders: DataFrame, target: Column) -> DataFrame:
        return senders.withColumns(
            {"node": target, "up": null_node, "n_children": F.lit(0)}
        )

    initial_state = contributions.withColumn(
        "up", F.when(F.col("up.depth") > 0, F.col("up"))
    )
    state = initial_state
    root_messages = build_messages(
        contributions.where("node.depth > 0"), empty_prefix()
    )
    store, active = StateStore(), True
    while active:
        senders = state.where(F.col("up").isNotNull())
        jumps = senders.select(F.col("node").alias("up"), F.col("up").alias("further"))
        advanced = (
            lookup(senders, jumps, "up", "left")
            .withColumn("up", F.col("further"))
            .drop("further")
        )
        partials = (
            state.where(F.col("up").isNull())
            .unionByName(advanced)
            .union(build_messages(senders, F.col("up")))
            .union(root_messages)
        )
        state, metrics = store.measure(
            partials.groupBy("node").agg(*_subtree_aggregates()), climbing=F.count("up")
        )
        root_messages = root_messages.limit(0)
        active = metrics["climbing"]
    return state.drop("up")


def _hash_ranges(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def hash_node_ids(node: dict, ranges: Iterator[dict]) -> dict:
        hasher = hashlib.sha256(next(ranges)["ids"].encode())
        for id_range in ranges:
            hasher.update(f",{id_range['ids']}".encode())
        return {"node": node, "ends_sha256": hasher.hexdigest()}

    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (
        hash_node_ids(*group) for group in groupby(rows, lambda row: row["node"])
    )
    while chunk := list(islice(digests, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
