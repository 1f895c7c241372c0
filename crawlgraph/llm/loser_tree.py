"""K-way merge using a loser tree, which needs one comparison per tree level for each item."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import TypeVar

T = TypeVar("T")


def merge_runs(runs: Sequence[Iterator[T]]) -> Iterator[T]:
    """Merge sorted runs, buffering one item per run. The merge is stable: ties go to the earlier run."""
    if not runs:
        return
    num_runs = len(runs)
    heads = [next(run, None) for run in runs]

    def precedes(i: int, j: int) -> bool:
        return heads[i] is not None and (
            heads[j] is None or (heads[i], i) < (heads[j], j)
        )

    # Node n has children 2n and 2n + 1, and the leaf for run r is at index num_runs + r.
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
