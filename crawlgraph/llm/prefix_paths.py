"""Represent conversations as paths of prefix signatures, which replace the texts in all downstream processing.

A *step* is a turn without its text: ``conv_id``, a 1-based ``depth``, a ``digest`` of role and text, and ``chars``.

A *prefix* is a struct of its ``depth`` in turns, a 128-bit signature (``high``, ``low``) and its length in code points
(``chars``). The signature is the XOR of the turns' position-dependent hashes, so it supports partial aggregation.

A *path* is an array of consecutive prefixes. A conversation is split into paths every ``LAYER_TURNS`` turns, each
starting with the last prefix of the previous one. This bounds row size and spreads a long conversation across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlgraph.llm.texts import text_digest, sanitize_text
from crawlgraph.operators.skew import lookup, number_rows
from crawlgraph.runtime import materialize, materialize_with_count

LAYER_TURNS = 64

# Number of layers of a conversation in each window partition when computing running totals.
_BLOCK_LAYERS = 256
_PREFIX_AGGREGATES = {"high": F.bit_xor, "low": F.bit_xor, "chars": F.sum}


def empty_prefix() -> Column:
    return F.struct(
        *(F.lit(0).cast("long").alias(name) for name in ("depth", *_PREFIX_AGGREGATES))
    )


def turn_steps(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows to a materialized table of steps.

    Texts are hashed before any shuffle. They are only re-read to break ties when different turns share a turn number.
    """
    role = sanitize_text("role").alias("role")
    text = sanitize_text("text").alias("text")
    rows = turns.select(F.struct("conv_id", "turn").alias("place"), role, text).select(
        "place",
        F.concat(text_digest("role"), text_digest("text")).alias("digest"),
        F.length("text").cast("long").alias("chars"),
        F.spark_partition_id().alias("salt"),
        F.struct("role", "text").alias("tie"),
    )
    hashed = materialize(
        rows.withColumn("tie", F.when(F.lit(False), F.col("tie"))), "turns"
    )
    digests_differ = F.min(F.xxhash64("digest")) != F.max(F.xxhash64("digest"))
    conflicts = (
        hashed.groupBy("place").agg(digests_differ.alias("differ")).where("differ")
    )
    ties, tie_count = materialize_with_count(conflicts.select("place"), "ties")
    if tie_count:
        hashed = materialize(
            lookup(hashed, ties, "place", "anti").union(
                lookup(rows, ties, "place", "semi")
            ),
            "turns",
        )
    keyed = hashed.withColumns(
        {"conv": F.struct("place.conv_id"), "turn": F.col("place.turn")}
    ).drop("place")
    numbered = number_rows(keyed, ["conv"], ["turn", "tie", "salt"], "depth")
    return materialize(
        numbered.select("conv.conv_id", "depth", "digest", "chars"), "steps"
    )


def conversation_paths(steps: DataFrame, layer_turns: int = LAYER_TURNS) -> DataFrame:
    """Return ``conv_id`` and ``path`` for each layer of each conversation. Step depths must be consecutive."""
    depth = F.col("depth")
    hashes = {
        name: F.xxhash64(F.lit(name), depth, "digest") for name in ("high", "low")
    }
    steps = steps.withColumns(
        hashes
        | {"conv": F.struct("conv_id"), "layer": F.floor((depth - 1) / layer_turns)}
    )
    steps = steps.withColumn("block", F.floor(F.col("layer") / _BLOCK_LAYERS))

    blocks = steps.groupBy("conv", "block").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in _PREFIX_AGGREGATES.items())
    )
    conv_window = Window.partitionBy("conv").orderBy("block")
    carry = F.struct(
        *(
            agg_fn(name).over(conv_window).alias(name)
            for name, agg_fn in _PREFIX_AGGREGATES.items()
        )
    )
    carries = blocks.select(
        "conv", F.lead("block").over(conv_window).alias("block"), carry.alias("carry")
    )
    carries = materialize(carries.where(F.col("block").isNotNull()), "carries")

    block_window = (
        Window.partitionBy("conv", "block")
        .orderBy(depth)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding = F.struct(
        *(
            agg_fn(name).over(block_window).alias(name)
            for name, agg_fn in _PREFIX_AGGREGATES.items()
        )
    )
    steps = lookup(steps, carries, ["conv", "block"], "left").withColumn(
        "earlier", preceding
    )
    steps = steps.withColumn(
        "before", _concat_prefixes(depth - 1, F.col("carry"), F.col("earlier"))
    )
    prefixes = F.collect_list(
        _concat_prefixes(depth, F.col("before"), F.struct(*_PREFIX_AGGREGATES))
    )
    path = F.sort_array(F.array_append(prefixes, F.min("before")))
    return (
        steps.groupBy("conv", "block", "layer")
        .agg(path.alias("path"))
        .select("conv.conv_id", "path")
    )


def _concat_prefixes(depth: Column, first: Column, second: Column) -> Column:
    """Combine two consecutive segments of turns into one prefix. A null segment is treated as empty."""
    left, right = (
        {name: F.zeroifnull(segment[name]) for name in _PREFIX_AGGREGATES}
        for segment in (first, second)
    )
    signature = (
        left[name].bitwiseXOR(right[name]).alias(name) for name in ("high", "low")
    )
    return F.struct(
        depth.alias("depth"),
        *signature,
        (left["chars"] + right["chars"]).alias("chars"),
    )
