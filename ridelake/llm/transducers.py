"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

Transition = tuple[str, float, Hashable]
Readings = Sequence[tuple[str, float]]


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer with start state 0.

    ``arcs[state][input_symbol]`` lists the (output, weight, next state) transitions.
    """

    arcs: list[dict[str, list[tuple[str, float, int]]]]
    finals: frozenset[int]

    @classmethod
    def from_rule(
        cls,
        start: Hashable,
        symbols: Iterable[str],
        transition_fn: Callable[[Hashable, str], Iterable[Transition]],
        is_final: Callable[[Hashable], bool] = lambda state: True,
    ) -> Transducer:
        """Build a transducer from the states reachable from ``start`` via ``transition_fn``."""
        state_ids, states, arcs, symbols = {start: 0}, [start], [], list(symbols)
        for state in states:
            outgoing_arcs = {symbol: [] for symbol in symbols}
            for symbol in symbols:
                for output, weight, next_state in transition_fn(state, symbol):
                    if next_state not in state_ids:
                        state_ids[next_state] = len(states)
                        states.append(next_state)
                    outgoing_arcs[symbol].append(
                        (output, weight, state_ids[next_state])
                    )
            arcs.append(outgoing_arcs)
        return cls(
            arcs, frozenset(state_ids[state] for state in states if is_final(state))
        )

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that applies ``other`` to this transducer's output."""

        def get_transitions(
            states: tuple[int, int], symbol: str
        ) -> Iterator[Transition]:
            for intermediate, weight, next_state in self.arcs[states[0]][symbol]:
                for output, other_weight, other_next_state in other.arcs[states[1]].get(
                    intermediate, ()
                ):
                    yield output, weight * other_weight, (next_state, other_next_state)

        def is_final(states: tuple[int, int]) -> bool:
            return states[0] in self.finals and states[1] in other.finals

        return Transducer.from_rule((0, 0), self.arcs[0], get_transitions, is_final)

    def total_weight(self, words: Iterable[Readings]) -> float:
        """Sum the weights of all accepting paths, given each word's weighted input symbols."""
        state_weights = {0: 1.0}
        for readings in words:
            next_weights = defaultdict(float)
            for state, prefix_weight in state_weights.items():
                for symbol, weight in readings:
                    for _, arc_weight, next_state in self.arcs[state][symbol]:
                        next_weights[next_state] += prefix_weight * weight * arc_weight
            state_weights = next_weights
        return sum(
            weight for state, weight in state_weights.items() if state in self.finals
        )
