"""Find the minimum-cost edits that make a role sequence valid, by dynamic programming over a turn state machine."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

START = ""

# The roles allowed to follow each role.
ALLOWED_TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}


class TurnEdit(NamedTuple):
    """An edit to one turn: the empty turns inserted before it, its role, and whether it merges into the prior message."""

    cost: float
    inserted: tuple[str, ...]
    role: str
    merged: bool = False


# Cost of each (source, target) state transition in one step. Impossible transitions are omitted.
Costs = Mapping[tuple[str, str], float]


def find_min_cost_paths(
    step_costs: Sequence[Costs], start: str
) -> dict[str, tuple[float, list[str]]]:
    """Return the minimum cost and the state after each step, per reachable end state. Earlier entries win ties."""
    costs, backpointers = {start: 0.0}, []
    for transition_costs in step_costs:
        next_costs, predecessors = {}, {}
        for (source, target), cost in transition_costs.items():
            if costs.get(source, math.inf) + cost < next_costs.get(target, math.inf):
                next_costs[target], predecessors[target] = costs[source] + cost, source
        costs = next_costs
        backpointers.append(predecessors)

    def reconstruct_path(state: str) -> list[str]:
        states = [state]
        for predecessors in reversed(backpointers):
            states.append(predecessors[states[-1]])
        return states[-2::-1]

    return {state: (cost, reconstruct_path(state)) for state, cost in costs.items()}


@dataclass(frozen=True)
class TurnRules:
    """A state machine whose state is the previous turn's role, with a cost for each type of edit.

    A merge appends a turn to the previous message, and also incurs the ``relabel`` cost if their roles differ.
    Assigning a role to a turn with a null or unknown role costs ``label``.
    """

    successors: Mapping[str, Sequence[str]] = field(
        default_factory=ALLOWED_TRANSITIONS.copy
    )
    final_roles: Sequence[str] = ("assistant",)
    merge: float = 2
    insert: float = 3
    relabel: float = 4
    label: float = 1

    def __post_init__(self) -> None:
        if min(self.merge, self.insert, self.relabel, self.label) < 0:
            raise ValueError("edits cannot have negative costs")
        if not all(
            any(role in self.final_roles for role in [state, *self._routes[state]])
            for state in self._routes
        ):
            raise ValueError("a final role must be reachable from every role")

    def repair(
        self, roles: Sequence[str | None], start: str = START, end: str | None = None
    ) -> list[TurnEdit]:
        """Return each turn's edit on the minimum-cost path from ``start`` to ``end`` (default: the best end state)."""
        paths = find_min_cost_paths([self.costs_of(role) for role in roles], start)
        _, states = paths[self.best_end(paths) if end is None else end]
        return [
            self._moves_of(role)[transition]
            for role, transition in zip(roles, zip([start, *states], states))
        ]

    def costs_of(self, role: str | None) -> Costs:
        """Return the state transition costs for a turn with the given role."""
        return self._costs.get(role, self._costs[None])

    def best_end(self, paths: Mapping[str, tuple[float, list[str]]]) -> str:
        """Return the end state from :func:`find_min_cost_paths` with the lowest cost, including its closing turns."""
        return min(
            paths,
            key=lambda state: paths[state][0] + self.insert * len(self.closing(state)),
        )

    def closing(self, state: str) -> tuple[str, ...]:
        """Return the shortest sequence of empty turns that leads from ``state`` to a final state."""
        routes = {**self._routes[state], state: ()}
        return min(
            (routes[role] for role in self.final_roles if role in routes), key=len
        )

    def _moves_of(self, role: str | None) -> dict[tuple[str, str], TurnEdit]:
        return self._moves.get(role, self._moves[None])

    @cached_property
    def _routes(self) -> dict[str, dict[str, tuple[str, ...]]]:
        """The shortest non-empty turn sequence from each state to each reachable role, by breadth-first search."""
        routes = {}
        for state in self.successors:
            shortest_routes = {}
            queue = [(role,) for role in self.successors[state]]
            for route in queue:
                if shortest_routes.setdefault(route[-1], route) is route:
                    queue.extend((*route, role) for role in self.successors[route[-1]])
            routes[state] = shortest_routes
        return routes

    @cached_property
    def _moves(self) -> dict[str | None, dict[tuple[str, str], TurnEdit]]:
        def find_best_edit(
            input_role: str | None, source: str, target: str
        ) -> TurnEdit | None:
            label_cost = (
                self.label
                if input_role is None
                else self.relabel * (input_role != target)
            )
            options = (
                [TurnEdit(label_cost + self.merge, (), target, merged=True)]
                if source == target
                else []
            )
            if route := self._routes[source].get(target):
                options.append(
                    TurnEdit(
                        label_cost + self.insert * (len(route) - 1), route[:-1], target
                    )
                )
            return min(options, default=None)

        roles = [state for state in self.successors if state != START]
        transitions = [
            (source, target) for source in self.successors for target in roles
        ]
        return {
            role: {
                transition: edit
                for transition in transitions
                if (edit := find_best_edit(role, *transition))
            }
            for role in [*roles, None]
        }

    @cached_property
    def _costs(self) -> dict[str | None, Costs]:
        return {
            role: {transition: edit.cost for transition, edit in edits.items()}
            for role, edits in self._moves.items()
        }
