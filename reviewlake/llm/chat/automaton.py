"""State machine of valid role transitions, and minimum-cost repair of role sequences.

A state is the role of the last message. Each logged turn transitions to the role it has after repair,
so its options form a state-to-state cost matrix. The minimum-cost repair is a shortest path through
these matrices, and their min-plus product reduces any range of consecutive turns to a single matrix.
"""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np

STATES = ("start", "user", "assistant", "system", "tool")
START, USER, ASSISTANT, SYSTEM, TOOL = range(len(STATES))

# Valid next roles for each state. A conversation must end with an assistant message.
ALLOWED_TRANSITIONS = {
    START: (USER, SYSTEM),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT,),
}

# Maps alternative role names found in logs to canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "function": "tool",
}


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each repair operation. `assign` applies to turns with a missing or unknown role."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 3.0
    assign: float = 1.0

    def turn(self, role: str | None) -> np.ndarray:
        """Return the cost matrix for a turn logged with `role`, indexed by [from_state, to_state]."""
        if role not in STATES[1:]:
            return self._moves + self.assign
        return self._moves + self.relabel * (
            np.arange(len(STATES)) != STATES.index(role)
        )

    def merges(self, from_state: int, to_state: int) -> bool:
        """Return whether a turn should merge into the previous message rather than be separated by empty messages."""
        return from_state == to_state and self.merge <= self._apart(
            from_state, to_state
        )

    @cached_property
    def ending(self) -> np.ndarray:
        """The cost of ending the conversation in each state."""
        return np.array(
            [
                self.insert * len(find_closing_roles(state))
                for state in range(len(STATES))
            ]
        )

    @cached_property
    def _moves(self) -> np.ndarray:
        states = range(len(STATES))
        transition_costs = np.array(
            [
                [self.merge if self.merges(a, b) else self._apart(a, b) for b in states]
                for a in states
            ]
        )
        transition_costs[:, START] = np.inf
        return transition_costs

    def _apart(self, from_state: int, to_state: int) -> float:
        bridging_roles = find_bridging_roles(from_state, to_state)
        return np.inf if bridging_roles is None else self.insert * len(bridging_roles)


def find_bridging_roles(from_state: int, to_state: int) -> list[int] | None:
    """Return the shortest role sequence to insert between two states, or None if `to_state` is unreachable."""
    paths, seen = deque([[from_state]]), set()
    while paths:
        path = paths.popleft()
        if to_state in ALLOWED_TRANSITIONS[path[-1]]:
            return path[1:]
        paths += (
            [*path, role] for role in ALLOWED_TRANSITIONS[path[-1]] if role not in seen
        )
        seen.update(ALLOWED_TRANSITIONS[path[-1]])
    return None


def find_closing_roles(state: int) -> list[int]:
    """Return the shortest role sequence to append so the conversation ends in a valid state."""
    return (
        []
        if state == ASSISTANT
        else [*find_bridging_roles(state, ASSISTANT), ASSISTANT]
    )


def min_plus_product(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum cost of traversing the matrices in order, for every pair of start and end states."""
    return reduce(lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), matrices)


def find_min_cost_path(
    matrices: Sequence[np.ndarray],
    start_state: int,
    end_state: int | None,
    end_costs: np.ndarray,
) -> list[int]:
    """Return the states on a minimum-cost path, including both endpoints. Ties go to the lowest state index.

    The path ends in `end_state` or, if that is None, in the state with the lowest total cost including `end_costs`.
    """
    min_costs = [np.where(np.arange(len(STATES)) == start_state, 0.0, np.inf)]
    for matrix in matrices:
        min_costs.append((min_costs[-1][:, None] + matrix).min(axis=0))
    states = [
        int((min_costs[-1] + end_costs).argmin()) if end_state is None else end_state
    ]
    for matrix, prev_costs in zip(
        reversed(matrices), reversed(min_costs[:-1]), strict=True
    ):
        states.append(int((prev_costs + matrix[:, states[-1]]).argmin()))
    return states[::-1]
