"""Bounded-memory Viterbi search for the minimum-cost edits that make a conversation well formed.

A well-formed conversation is either empty, or an optional system turn followed by user/assistant
turn pairs. Each state of that grammar has one survivor path, the cheapest path to it so far. Survivor
paths are the leaves of a reference-counted backpointer tree. A branch is pruned when its count
drops to zero, and the prefix shared by all survivor paths is final and is emitted.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from typing import Any

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# Maps each state to the expected role and the next state.
_EXPECTED_TURN = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}


@dataclass(frozen=True)
class Transition:
    """A transition to `state`. Each of its `edits` is a (name, role) pair; the role is None unless the edit sets it."""

    state: int
    cost: int
    edits: tuple[tuple[str, str | None], ...] = ()


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus a penalty for truncated rows that are not deleted. Keeping has no base cost."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError("Every edit must cost something")

    def of(self, edit: str, fault: str | None = None) -> int:
        """Return the cost of applying `edit` to a row with the given `fault`."""
        penalty = (
            self.truncated if fault == "truncated" and edit in ("keep", "rerole") else 0
        )
        return penalty + (0 if edit == "keep" else getattr(self, edit))

    def moves(self, state: int, initial: str, fault: str | None) -> list[Transition]:
        """Return the transitions that consume a row whose role starts with `initial`, sorted by their edits.

        Consecutive inserts are never needed here, and an insert before a delete is equivalent to one after it.
        """

        def consume_turn(
            state: int, *prior_edits: tuple[str, str]
        ) -> tuple[tuple, int]:
            role, target = _EXPECTED_TURN[state]
            return (
                *prior_edits,
                ("keep", None) if initial == role[0] else ("rerole", role),
            ), target

        options = [((("delete", None),), state)]
        if fault in (None, "truncated"):
            role, after_insert = _EXPECTED_TURN[state]
            options.append(consume_turn(after_insert, ("insert", role)))
            if (state, initial) == (START, "s"):
                options.append(((("keep", None),), AFTER_SYSTEM))
            options.append(consume_turn(state))
        return [
            Transition(target, sum(self.of(edit, fault) for edit, _ in edits), edits)
            for edits, target in options
        ]

    def closing(self, state: int) -> list[Transition]:
        """Return the transition that inserts the missing turns of a conversation ending in `state`."""
        edits = []
        while state not in (START, AFTER_ASSISTANT):
            role, state = _EXPECTED_TURN[state]
            edits.append(("insert", role))
        return [Transition(AFTER_ASSISTANT, self.insert * len(edits), tuple(edits))]


@dataclass(eq=False)
class _Node:
    """A node in the backpointer tree. `references` counts its children and any survivor path that ends here."""

    parent: "_Node | None"
    step: tuple[Any, Transition] | None
    references: int = 1
    children: list["_Node"] = field(default_factory=list)


class ViterbiSearch:
    """Incremental Viterbi search from a given start state.

    Survivor paths are kept in lexicographic order of their full pending edit sequences. No sequence
    is a prefix of another, so extending them in order preserves that order: among equal-cost
    candidates, the first has the smallest sequence, no matter how far back the paths diverge.
    """

    def __init__(self, costs: EditCosts, state: int = START):
        self._root = _Node(None, None)
        self._alive = {state: (0, self._root)}
        # Pruning margins: relative to a completed pair, these states can save at most one system turn deletion.
        self._leeway = {START: costs.delete, AFTER_SYSTEM: 0}

    def outcomes(self) -> list[Transition]:
        """Return the end state and total cost of each survivor path, ordered by edit sequence."""
        return [Transition(state, cost) for state, (cost, _) in self._alive.items()]

    def advance(
        self, item: Any, transition_fn: Callable[[int], Iterable[Transition]]
    ) -> list[tuple[Any, Transition]]:
        """Consume one item and return any newly finalized (item, transition) steps."""
        best: dict[int, tuple[int, _Node, Transition]] = {}
        for state, (cost, node) in self._alive.items():
            for transition in transition_fn(state):
                if (
                    transition.state not in best
                    or cost + transition.cost < best[transition.state][0]
                ):
                    best.pop(transition.state, None)
                    best[transition.state] = cost + transition.cost, node, transition
        # Deleting every row is always valid, so without pruning that path would never converge with the others.
        for state, margin in self._leeway.items():
            if (
                state in best
                and AFTER_ASSISTANT in best
                and best[state][0] > best[AFTER_ASSISTANT][0] + margin
            ):
                del best[state]
        previous_paths, self._alive = self._alive, {}
        for state, (cost, parent, transition) in best.items():
            parent.children.append(_Node(parent, (item, transition)))
            parent.references += 1
            self._alive[state] = cost, parent.children[-1]
        return self._release(previous_paths)

    def settle(self, state: int) -> list[tuple[Any, Transition]]:
        """Commit to the survivor path ending in `state` and return its pending steps."""
        discarded_paths, self._alive = self._alive, {state: self._alive.pop(state)}
        return self._release(discarded_paths)

    def _release(
        self, paths: dict[int, tuple[int, _Node]]
    ) -> list[tuple[Any, Transition]]:
        for _, node in paths.values():
            node.references -= 1
            while not node.references:
                node.parent.children.remove(node)
                node = node.parent
                node.references -= 1
        finalized = []
        while self._root.references == 1 and self._root.children:
            self._root = self._root.children.pop()
            finalized.append(self._root.step)
            self._root.parent = self._root.step = None
        return finalized
