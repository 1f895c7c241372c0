"""Exact SentencePiece BPE token counts using vectorized merges.

The distinct pre-tokens of a chunk of text are stored in one ragged array of symbols. In each iteration, every
sequence merges its own lowest-ranked pair, and sequences with no merges left are removed from the active set.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from crawlgraph.llm import ragged
from crawlgraph.llm.heap_merge import token_starts
from crawlgraph.llm.piece_model import SPACE_MARKER, PieceModel
from crawlgraph.llm.texts import (
    code_points,
    factorize,
    map_texts,
    lookup_indices,
    utf8_lengths,
)

# One merge per iteration takes quadratic time, so longer sequences, such as a page of spaces, are merged with a heap.
_MAX_VECTORIZED_LENGTH = 512
# A merge is packed into one integer as (rank << 32) | merged symbol.
_SYMBOL_MASK = 0xFFFFFFFF
_NO_MERGE = (2**31 - 1) << 32


def count_tokens(text: Column | str, model: PieceModel) -> Column:
    """Count the tokens in each text, without truncation and excluding BOS and EOS tokens.

    Null and empty texts have 0 tokens. Control token names are treated as plain text, and an out-of-vocabulary
    character counts as one token per byte. Among pairs with equal scores, the leftmost merges first. The result
    is a column expression, so it preserves all rows and columns, including duplicates, and works on empty input.
    """
    return map_texts(text, _TokenCounter(model), "long")


class _TokenCounter:
    """Counts tokens with array-based merge tables. A symbol is a piece's index, or -1 for an unknown character."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        symbols = {piece: symbol for symbol, piece in enumerate(model.ranks)}
        self.characters = pa.array(
            [ord(piece) if len(piece) == 1 else None for piece in symbols], pa.uint32()
        )
        merges = {
            symbols[piece[:split]] << 32
            | symbols[piece[split:]]: rank << 32
            | symbols[piece]
            for piece, rank in model.ranks.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self.pairs, self.merges = np.array(
            [*sorted(merges.items()), (2**63 - 1, _NO_MERGE)]
        ).T.copy()
        bigrams = {
            symbols[left] << 32 | symbols[right]
            for piece in symbols
            for left, right in pairwise(piece)
        }
        self.neighbours = pa.array(sorted(bigrams), pa.int64())

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self.model.dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        data, text_offsets = ragged.to_byte_buffers(
            pc.replace_substring(texts, SPACE_MARKER, " ")
        )
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_word_start[text_offsets] = True
        offsets = np.flatnonzero(is_word_start)
        codes, words = factorize(ragged.from_byte_buffers(data, offsets))
        counts = self._count_words(
            pc.replace_substring(words.cast(pa.string()), " ", SPACE_MARKER)
        )
        return pa.array(
            np.diff(
                ragged.lengths_to_offsets(counts[codes])[
                    np.searchsorted(offsets, text_offsets)
                ]
            )
        )

    def _count_words(self, words: pa.Array) -> np.ndarray:
        codepoints = code_points(ragged.to_byte_buffers(words)[0])
        word_offsets = ragged.lengths_to_offsets(pc.utf8_length(words).to_numpy())
        symbols = lookup_indices(pa.array(codepoints), self.characters).astype(np.int64)
        # No token can span a character bigram that occurs in no piece. Splitting there segments unspaced scripts.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            lookup_indices(pa.array(symbols[:-1] << 32 | symbols[1:]), self.neighbours)
            < 0
        )
        is_boundary[word_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        lengths = np.diff(offsets)

        counts = np.where(
            symbols[offsets[:-1]] < 0, utf8_lengths(codepoints[offsets[:-1]]), 1
        )
        is_short = (lengths > 1) & (lengths <= _MAX_VECTORIZED_LENGTH)
        is_long = lengths > _MAX_VECTORIZED_LENGTH
        counts[is_short] = self._merge_in_step(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        in_long_sequence = np.repeat(is_long, lengths)
        counts[is_long] = self._merge_by_heap(
            symbols[in_long_sequence], codepoints[in_long_sequence], lengths[is_long]
        )
        return np.diff(
            ragged.lengths_to_offsets(counts)[np.searchsorted(offsets, word_offsets)]
        )

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        codes, uniques = factorize(pa.array(left << 32 | right))
        indices = np.searchsorted(self.pairs, uniques.to_numpy())
        return np.where(
            self.pairs[indices] == uniques.to_numpy(), self.merges[indices], _NO_MERGE
        )[codes]

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the number of symbols left in each sequence after applying all merges."""
        counts = lengths.copy()
        active = np.arange(len(lengths))
        merges = self._merge_of(symbols, np.roll(symbols, -1))
        merges[np.cumsum(lengths) - 1] = _NO_MERGE
        while len(active):
            offsets = ragged.lengths_to_offsets(counts[active])
            best = np.minimum.reduceat(
                merges & ~_SYMBOL_MASK | np.arange(len(merges)), offsets[:-1]
            )
            has_merge = best < _NO_MERGE
            keep_mask = np.repeat(has_merge, counts[active])
            active = active[has_merge]
            left = best[has_merge] & _SYMBOL_MASK
            counts[active] -= 1
            symbols[left], keep_mask[left + 1] = merges[left] & _SYMBOL_MASK, False

            merges[left] = _NO_MERGE
            inner = left[left + 2 < offsets[1:][has_merge]]
            merges[inner] = self._merge_of(symbols[inner], symbols[inner + 2])
            inner = left[left > offsets[:-1][has_merge]]
            merges[inner - 1] = self._merge_of(symbols[inner - 1], symbols[inner])
            symbols = symbols[keep_mask]
            merges = merges[keep_mask]
        return counts

    def _merge_by_heap(
        self, symbols: np.ndarray, codepoints: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        offsets = ragged.lengths_to_offsets(lengths)
        merges = self._merge_of(symbols, np.roll(symbols, -1))
        pair_ranks = np.where(merges == _NO_MERGE, -1, merges >> 32)
        starts = token_starts(
            codepoints.tobytes().decode("utf-32-le"),
            offsets,
            pair_ranks,
            self.model.ranks,
        )
        return np.diff(np.searchsorted(starts, offsets))
