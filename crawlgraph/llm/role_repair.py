"""Minimum-cost repair of a role sequence into a valid conversation, by dynamic programming over a state machine.

The state is the role of the last message. Each turn is assigned a role, which may *relabel* it, and then
either *merges* into the last message or starts a new one, after *inserting* any empty messages needed
to make the transition valid.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT, TOOL = range(5)
STATES = ("start", "system", "user", "assistant", "tool")
# A missing or unrecognized role.
UNKNOWN = -1

# An optional system message, then alternating user and assistant messages. A tool may respond to the assistant.
ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT,),
}
FINAL_STATE = ASSISTANT

# The minimum cost of a segment of turns, indexed by entry state and exit state.
TransferMatrix = list[list[float]]


class RepairCosts(NamedTuple):
    """The cost of each repair operation. ``label`` applies when assigning a role to a turn whose role is unknown."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 3.0
    label: float = 0.5


class RoleRepair:
    """Repair roles under fixed costs. Turns are only relabelled as user or assistant, never as a privileged role."""

    def __init__(self, costs: RepairCosts) -> None:
        self.costs = costs
        self.between = {
            (state, role): _messages_between(state, role)
            for state in ALLOWED_TRANSITIONS
            for role in ALLOWED_TRANSITIONS
        }
        self._moves = {
            input_role: list(self._moves_for(input_role))
            for input_role in (UNKNOWN, SYSTEM, USER, ASSISTANT, TOOL)
        }

    def ending(self, state: int) -> tuple[int, ...]:
        """Return the roles of the empty messages needed to complete a conversation from ``state``."""
        return (
            ()
            if state == FINAL_STATE
            else (*self.between[state, FINAL_STATE], FINAL_STATE)
        )

    def transfer(self, roles: Sequence[int]) -> TransferMatrix:
        """Return the minimum cost of the turns for every pair of entry and exit states."""
        return [
            _viterbi(entry, map(self._moves.get, roles))[0]
            for entry in ALLOWED_TRANSITIONS
        ]

    def assign(
        self,
        roles: Sequence[int],
        entry: int = START,
        first_role: int | None = None,
        leave: int | None = None,
    ) -> tuple[list[int], float]:
        """Return the optimal role for each turn and the total cost.

        The path ends in state ``leave`` or, if that is None, completes the conversation.
        ``first_role`` fixes the role of the first turn.
        """
        steps = [self._moves[role] for role in roles]
        steps[0] = [
            transition for transition in steps[0] if first_role in (None, transition[1])
        ]
        return self._best(entry, steps, leave)

    def waypoints(
        self, transfers: Sequence[TransferMatrix], entry: int, leave: int | None
    ) -> list[int]:
        """Return the exit state of each consecutive segment on the optimal path to ``leave``, or to a valid ending."""
        return self._best(entry, list(map(_to_transitions, transfers)), leave)[0]

    def _best(
        self, entry: int, steps: list, leave: int | None
    ) -> tuple[list[int], float]:
        totals, backpointers = _viterbi(entry, steps)
        if leave is None:
            totals = [
                total + self.costs.insert * len(self.ending(state))
                for state, total in enumerate(totals)
            ]
            leave = totals.index(min(totals))
        states = [leave]
        for predecessors in reversed(backpointers):
            states.append(predecessors[states[-1]])
        return states[-2::-1], totals[leave]

    def _moves_for(self, input_role: int):
        change_cost = self.costs.label if input_role == UNKNOWN else self.costs.relabel
        for role in sorted({input_role, USER, ASSISTANT} - {UNKNOWN}):
            for state in ALLOWED_TRANSITIONS:
                if state == role:
                    yield state, role, self.costs.merge + change_cost * (
                        role != input_role
                    )
                elif (inserted := self.between[state, role]) is not None:
                    yield state, role, self.costs.insert * len(
                        inserted
                    ) + change_cost * (role != input_role)


def compose_transfers(transfers: Sequence[TransferMatrix]) -> TransferMatrix:
    """Compose the transfer matrices of consecutive segments into one (their min-plus product)."""
    steps = list(map(_to_transitions, transfers))
    return [_viterbi(entry, steps)[0] for entry in ALLOWED_TRANSITIONS]


def _to_transitions(costs: TransferMatrix) -> list[tuple[int, int, float]]:
    return [
        (state, role, costs[state][role])
        for state in ALLOWED_TRANSITIONS
        for role in ALLOWED_TRANSITIONS
    ]


def _messages_between(state: int, role: int) -> tuple[int, ...] | None:
    """Return the shortest sequence of roles to insert between ``state`` and ``role``, or None if it is unreachable."""
    paths = [(state,)]
    for path in paths:
        if role in ALLOWED_TRANSITIONS[path[-1]]:
            return path[1:]
        paths += [
            (*path, successor)
            for successor in ALLOWED_TRANSITIONS[path[-1]]
            if successor not in path
        ]
    return None


def _viterbi(entry: int, steps) -> tuple[list[float], list[list[int]]]:
    """Take one (from, to, cost) transition per step. Return each exit state's minimum cost, and the backpointers."""
    totals = [0.0 if state == entry else math.inf for state in ALLOWED_TRANSITIONS]
    backpointers = []
    for transitions in steps:
        next_totals = [math.inf] * len(totals)
        predecessors = [START] * len(totals)
        for state, role, cost in transitions:
            if totals[state] + cost < next_totals[role]:
                next_totals[role], predecessors[role] = totals[state] + cost, state
        totals = next_totals
        backpointers.append(predecessors)
    return totals, backpointers
