"""Byte-pair merging with a heap over a linked list, in O(n log n) for a sequence of any length."""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np

_POSITION_MASK = 0xFFFFFFFF


def token_starts(
    symbols: bytes | str, offsets: np.ndarray, pair_ranks: np.ndarray, ranks: Mapping
) -> np.ndarray:
    """Apply BPE merges to each sequence in ``symbols``, delimited by ``offsets``, and return the token start positions.

    The adjacent pair whose concatenation has the lowest rank in ``ranks`` merges first, with ties going to the
    leftmost pair. ``pair_ranks`` holds the rank of each symbol concatenated with the next, or -1 if there is none.
    """
    size = len(symbols)
    # A heap entry packs a pair as rank * 2**32 + the position of its left token. ``valid_entries`` holds the
    # current entry for each position, so entries made stale by a merge can stay in the heap (lazy deletion).
    entries = np.where(
        pair_ranks >= 0, pair_ranks.astype(np.int64) << 32 | np.arange(size), -1
    )
    entries[offsets[1:] - 1] = -1
    pair_positions = np.flatnonzero(entries >= 0)
    initial_entries = entries[pair_positions].tolist()
    valid_entries = entries.tolist()
    positions = list(range(-1, size + 1))
    prev_pos, next_pos = positions[:-1], positions[2:]
    is_start = bytearray(b"\1") * size
    get_rank = ranks.get

    for (start, end), (low, high) in zip(
        pairwise(offsets.tolist()),
        pairwise(np.searchsorted(pair_positions, offsets).tolist()),
    ):
        heap = initial_entries[low:high]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            left = entry & _POSITION_MASK
            if valid_entries[left] != entry:
                continue
            right = next_pos[left]
            successor = next_pos[left] = next_pos[right]
            is_start[right] = 0
            valid_entries[left] = valid_entries[right] = -1
            if successor < end:
                prev_pos[successor] = left
                if (rank := get_rank(symbols[left : next_pos[successor]])) is not None:
                    valid_entries[left] = entry = rank << 32 | left
                    heappush(heap, entry)
            if left > start:
                predecessor = prev_pos[left]
                if (rank := get_rank(symbols[predecessor:successor])) is None:
                    valid_entries[predecessor] = -1
                else:
                    valid_entries[predecessor] = entry = rank << 32 | predecessor
                    heappush(heap, entry)
    return np.flatnonzero(np.frombuffer(is_start, bool))
