"""Weighted finite-state transducers that rewrite one symbol per transition.

Weights are summed along a path, and the maximum-weight path is selected.
"""

from collections.abc import Callable, Hashable, Iterable
from functools import cache
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition to ``state`` that emits ``output``."""

    state: Hashable
    output: Hashable
    weight: float = 0.0


class Transducer(NamedTuple):
    """A transducer whose ``arcs`` returns the transitions for a state and an input symbol."""

    start: Hashable
    arcs: Callable[[Hashable, Hashable], Iterable[Arc]]
    accepts: Callable[[Hashable], bool] = lambda state: True


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers so that ``second`` consumes the output of ``first``.

    Each composed state is a pair of states. Arcs are computed lazily and cached.
    """

    @cache
    def arcs(state: tuple, symbol: Hashable) -> list[Arc]:
        return [
            Arc(
                (first_arc.state, second_arc.state),
                second_arc.output,
                first_arc.weight + second_arc.weight,
            )
            for first_arc in first.arcs(state[0], symbol)
            for second_arc in second.arcs(state[1], first_arc.output)
        ]

    def accepts(state: tuple) -> bool:
        return first.accepts(state[0]) and second.accepts(state[1])

    return Transducer((first.start, second.start), arcs, accepts)


def best_path(
    transducer: Transducer, symbols: Iterable[Hashable]
) -> tuple[float, list]:
    """Return the weight and output of the maximum-weight accepting path (Viterbi algorithm)."""
    paths: dict[Hashable, tuple[float, tuple]] = {transducer.start: (0.0, ())}
    for symbol in symbols:
        next_paths: dict[Hashable, tuple[float, tuple]] = {}
        for state, (weight, backpointer) in paths.items():
            for arc in transducer.arcs(state, symbol):
                if (
                    arc.state not in next_paths
                    or weight + arc.weight > next_paths[arc.state][0]
                ):
                    next_paths[arc.state] = weight + arc.weight, (
                        backpointer,
                        arc.output,
                    )
        paths = next_paths

    accepting_paths = (
        path for state, path in paths.items() if transducer.accepts(state)
    )
    weight, backpointer = max(accepting_paths, key=lambda path: path[0])
    output = []
    while backpointer:
        backpointer, symbol = backpointer
        output.append(symbol)
    return weight, output[::-1]
