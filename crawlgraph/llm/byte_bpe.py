"""Byte-level BPE encoding and decoding with a two-tier lookup.

Pre-tokens that are already in the vocabulary are resolved with a minimal perfect hash. The rest fall back
to heap-based BPE merging. Pre-tokens are deduplicated within each chunk of text before either tier runs.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlgraph import files
from crawlgraph.functions.text import WHITE_SPACE
from crawlgraph.llm import ragged
from crawlgraph.llm.heap_merge import token_starts
from crawlgraph.llm.perfect_hash import PerfectHash
from crawlgraph.llm.texts import (
    CHUNK_BYTES,
    classify_bytes,
    factorize,
    first_true,
    is_any_of,
    map_texts,
    lookup_indices,
)

# Each match of this pattern is a pre-token. ``pre_tokenize`` is the vectorized implementation.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_WHITE_SPACE = 1

_REMEMBERED_BYTES = 16 << 20
# The linked list used for merging needs on the order of a hundred bytes of memory per input byte.
_MERGE_BATCH_SIZE = 1 << 14


class Vocabulary:
    """A byte-level BPE vocabulary in which each token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for each byte")
        self.ranks = dict(ranks)
        self._hash = PerfectHash(pa.array(list(ranks), pa.large_binary()))
        self._ids = np.array([*ranks.values(), -1], np.int32)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        with files.open_stream(path) as stream:
            lines = [line.split() for line in stream if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def ids_of(self, strings: pa.Array) -> np.ndarray:
        """Return the token id of each string, or -1 if it is not in the vocabulary."""
        return self._ids[self._hash.find(strings)]

    def bytes_for(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains an unknown id."""
        ids = id_lists.flatten()
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens))),
            ids,
            None,
        )
        decoded = pc.binary_join(
            ragged.lists(
                self._tokens.take(valid_ids), ragged.lengths_to_offsets(lengths)
            ),
            b"",
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode a text column to arrays of token ids, without truncation.

    Null or empty text yields no tokens, and special tokens are encoded as plain text. Pairs of equal rank are
    merged leftmost first. As a column expression, this preserves all rows and columns and accepts empty input.
    """
    return map_texts(text, _Encoder(vocabulary), "array<int>")


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode arrays of token ids to bytes. The result is null if the array is null or has a null or unknown id."""

    @F.arrow_udf("binary")
    def join_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
            for chunk in ragged.bounded_slices(lengths, CHUNK_BYTES // 4):
                yield vocabulary.bytes_for(batch[chunk])

    return join_tokens(ids)


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of the ``ids`` from :func:`encode` and their ``decoded`` bytes, using a single Python UDF."""
    encoder = _Encoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.bytes_for(ids)], ["ids", "decoded"]
        )

    return map_texts(
        text, encode_and_decode, "struct<ids: array<int>, decoded: binary>"
    )


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts with :data:`SPLIT_PATTERN` and return a flat array of pre-tokens and each text's offset into it."""
    data, text_offsets = ragged.to_byte_buffers(texts)
    char_classes = classify_bytes(data, _classify_characters)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # The last whitespace character before non-whitespace is its own pre-token, unless it is a space, which prefixes the next.
    last_whitespace = np.flatnonzero(
        (char_classes == _WHITE_SPACE) & is_start[1:] & ~is_text_boundary[1:]
    )
    is_start[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    for _ in range(2):
        last_whitespace -= data[last_whitespace] & 0xC0 == 0x80
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + distance]]
            matches = matches[data[matches + distance] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    offsets = np.flatnonzero(is_start)
    return ragged.from_byte_buffers(data, offsets), np.searchsorted(
        offsets, text_offsets
    )


def _classify_characters(characters: pa.Array) -> pa.Array:
    return first_true(
        is_any_of(characters, WHITE_SPACE),
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
    )


class _Encoder:
    """Per-task BPE encoder with a size-bounded cache of merge results."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        all_pairs = np.arange(1 << 16, dtype=">u2").view(np.uint8)
        self.pair_ranks = vocabulary.ids_of(
            ragged.from_byte_buffers(all_pairs, np.arange(0, len(all_pairs) + 1, 2))
        )
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        pre_tokens, offsets = pre_tokenize(texts)
        codes, uniques = factorize(pre_tokens)
        vocab_ids = self.vocabulary.ids_of(uniques)
        oov_indices = np.flatnonzero(vocab_ids < 0)
        take_indices = np.arange(len(uniques))
        take_indices[oov_indices] = len(uniques) + np.arange(len(oov_indices))
        id_lists = pa.concat_arrays(
            [
                ragged.lists(vocab_ids, np.arange(len(vocab_ids) + 1)),
                self._merged(uniques.take(oov_indices)),
            ]
        )
        encoded = id_lists.take(take_indices[codes])
        return ragged.lists(encoded.values, encoded.offsets.to_numpy()[offsets])

    def _forget(self) -> None:
        self.seen, self.seen_ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _merged(self, pre_tokens: pa.Array) -> pa.Array:
        if self.seen.nbytes + self.seen_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_indices = lookup_indices(pre_tokens, self.seen).copy()
        uncached = pre_tokens.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.seen) + np.arange(len(uncached))
        chunks = ragged.bounded_slices(
            pc.binary_length(uncached).to_numpy(), _MERGE_BATCH_SIZE
        )
        self.seen_ids = pa.concat_arrays(
            [self.seen_ids, *(self._merge(uncached[chunk]) for chunk in chunks)]
        )
        self.seen = pa.concat_arrays([self.seen, uncached])
        return self.seen_ids.take(cache_indices)

    def _merge(self, pre_tokens: pa.Array) -> pa.Array:
        data, offsets = ragged.to_byte_buffers(pre_tokens)
        pair_ranks = self.pair_ranks[data.astype(np.int64) << 8 | np.roll(data, -1)]
        starts = token_starts(
            data.tobytes(), offsets, pair_ranks, self.vocabulary.ranks
        )
        ids = self.vocabulary.ids_of(
            ragged.from_byte_buffers(data, np.append(starts, len(data)))
        )
        return ragged.lists(ids, np.searchsorted(starts, offsets))
