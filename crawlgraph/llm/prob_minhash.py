"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures (Ertl, 2020)."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from crawlgraph.llm import ragged
from crawlgraph.llm.texts import split_words

# Approximate number of shingles plus registers per batch, small enough to keep the arrays in the CPU cache.
_BATCH_SIZE = 1 << 15


class Shingles(NamedTuple):
    """A ragged array of each text's distinct shingles: sorted ``hashes``, with occurrence counts as ``weights``."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, start: int, stop: int | None = None) -> Shingles:
        """Select the text at index ``start``, or the texts in ``[start, stop)`` if ``stop`` is given."""
        offsets = self.offsets[start : (start + 1 if stop is None else stop) + 1]
        span = slice(offsets[0], offsets[-1])
        return Shingles(self.hashes[span], self.weights[span], offsets - offsets[0])


def weighted_shingles(texts: pa.Array, size: int) -> Shingles:
    """Hash every window of ``size`` words, ignoring case. A shorter, non-empty text yields a single shingle."""
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that its shingles do not overlap the next text.
    starts = ragged.lengths_to_offsets(lengths + size)
    padded = np.zeros(starts[-1] + size, np.uint64)
    padded[ragged.ranges(starts[:-1], lengths)] = ragged.mix(
        ragged.hash_strings(words.vocabulary)
    )[words.codes]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(size):
        rolling_hashes *= ragged.GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]

    counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    hashes = ragged.mix(rolling_hashes[ragged.ranges(starts[:-1], counts)])
    offsets = ragged.lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return Shingles(
        hashes[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Return the sum of ``1 / sum_j max(x[j] / x[i], y[j] / y[i])`` over the shingles i shared by both texts.

    This equals the Jaccard index when no shingle repeats. With shingles sorted by x / y, the maximum is the
    second term up to i and the first term after it, so two cumulative sums give all the denominators.
    """
    _, left_indices, right_indices = np.intersect1d(
        left.hashes, right.hashes, assume_unique=True, return_indices=True
    )
    x = left.weights[left_indices]
    y = right.weights[right_indices]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = left.weights.sum() - np.cumsum(x)
    y_prefix_sum = right.weights.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Return a row of ``num_registers`` shingle hashes for each text, or zeros for a text without shingles.

    Two texts match in a register with probability equal to their :func:`probability_jaccard`.
    """
    batches = ragged.bounded_slices(
        np.diff(shingles.offsets) + num_registers, _BATCH_SIZE
    )
    return np.vstack(
        [
            _fill_registers(shingles.of(batch.start, batch.stop), num_registers)
            for batch in batches
        ]
    )


def band_keys(
    texts: pa.Array, shingle_words: int, bands: int, band_rows: int
) -> pa.Array:
    """Return each text's LSH keys: one hash per band, covering its index and its ``band_rows`` registers.

    A text without words gets no keys.
    """
    shingles = weighted_shingles(texts, shingle_words)
    has_words = np.diff(shingles.offsets) > 0
    salted = compute_signatures(shingles, bands * band_rows)[has_words] + np.arange(
        bands * band_rows, dtype=np.uint64
    )
    keys = ragged.mix(salted).reshape(-1, band_rows).sum(axis=1)
    return ragged.lists(
        keys.view(np.int64), ragged.lengths_to_offsets(has_words * bands)
    )


def arrivals(
    hashes: np.ndarray, start: int, count: int, num_registers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw ``count`` arrivals of each shingle's Poisson process, as Exp(1) waiting times and register indices."""
    steps = (
        np.arange(start + 1, start + count + 1, dtype=np.uint64) * ragged.GOLDEN_GAMMA
    )
    bits = ragged.mix(steps[:, None] + hashes)
    uniform = ((bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40
    return -np.log(uniform), (bits.view(np.int64) & 0xFFFFFF) * num_registers >> 24


def _fill_registers(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Fill each register with the first shingle to arrive. Shingles hit random registers at a rate equal to their weight.

    A shingle is pruned once its arrival time passes its text's largest register time, as it can no longer update any.
    """
    shape = len(shingles.offsets) - 1, num_registers
    min_times = np.full(shape, np.inf)
    signatures = np.zeros(shape, np.uint64)
    hashes = shingles.hashes
    weights = shingles.weights
    rows = ragged.offsets_to_row_indices(shingles.offsets)
    elapsed, num_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        count = 1 + num_drawn // 2
        waits, slots = arrivals(hashes, num_drawn, count, num_registers)
        times = elapsed + (np.cumsum(waits, axis=0) if count > 1 else waits) / weights
        slots = (slots + rows * num_registers).ravel()
        np.minimum.at(min_times.ravel(), slots, times.ravel())
        min_indices = np.flatnonzero(min_times.ravel()[slots] == times.ravel())
        signatures.ravel()[slots[min_indices]] = hashes[min_indices % len(hashes)]
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[rows])
        hashes = hashes[active]
        weights = weights[active]
        rows = rows[active]
        elapsed = times[-1][active]
        num_drawn += count
    return signatures
