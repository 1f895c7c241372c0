"""A size-bounded Bloom filter that pre-filters a join, so that most non-matching rows are never shuffled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgraph.runtime import materialize

# Maximum filter size in 64-bit words, capped because the filter is broadcast.
MAX_WORDS = 1 << 21

_BITS_PER_KEY = 4
# The target load gives a false positive rate of 1 in 200. At the maximum load, most non-matching keys pass and the
# filter is not worth broadcasting.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 32


def split_by_bloom_filter(
    rows: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of ``key`` in the single-column ``keys_df``."""
    num_keys = keys_df.count()
    if num_keys > _MOST_KEYS_PER_WORD * MAX_WORDS:
        return rows, rows.limit(0)
    size = min(num_keys // _KEYS_PER_WORD + 1, MAX_WORDS)
    build_key = keys_df[0]
    filter_df = keys_df.groupBy(_word(build_key, size).alias("_word")).agg(
        F.bit_or(_bits(build_key)).alias("_bits")
    )
    probed_df = rows.join(
        F.broadcast(materialize(filter_df, "sieve")),
        _word(key, size) == F.col("_word"),
        "left",
    )
    might_match = _bits(key).bitwiseAND(F.bitwise_not(F.zeroifnull("_bits"))) == 0
    return probed_df.where(might_match).select(*rows.columns), probed_df.where(
        ~might_match
    ).select(*rows.columns)


def _word(key: Column, size: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(size))


def _bits(key: Column) -> Column:
    key_hash = F.hash(key)
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    return reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ),
    )
