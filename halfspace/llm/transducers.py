"""Deterministic weighted transducers that read and write one symbol per step."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from typing import NamedTuple


class Arc(NamedTuple):
    state: Hashable
    output: int
    weight: float = 1.0


class Transducer:
    """A transition table built from ``step`` over all reachable states. The start state is 0."""

    def __init__(
        self,
        alphabet: Iterable[int],
        start: Hashable,
        step: Callable[[Hashable, int], Arc],
    ):
        self.alphabet = list(alphabet)
        self.arcs: list[dict[int, Arc]] = []
        states, state_ids = [start], {start: 0}
        for state in states:
            outgoing_arcs = {}
            for symbol in self.alphabet:
                target, output, weight = step(state, symbol)
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
                outgoing_arcs[symbol] = Arc(state_ids[target], output, weight)
            self.arcs.append(outgoing_arcs)

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that feeds this one's output to ``other``, multiplying weights."""

        def step(states: tuple[int, int], symbol: int) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        return Transducer(self.alphabet, (0, 0), step)
