"""Small weighted finite-state transducers. Weights multiply along a path, and the maximum over paths is used."""

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass

Arc = tuple[Hashable, Hashable, float]


@dataclass(frozen=True)
class Transducer:
    """A lazily evaluated weighted transducer.

    ``arcs(state, symbol)`` yields (next state, output symbol, weight). ``final(state)`` is 0 for non-accepting states.
    """

    start: Hashable
    arcs: Callable[[Hashable, Hashable], Iterable[Arc]]
    final: Callable[[Hashable], float] = lambda state: 1.0

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output into ``other``."""

        def composed_arcs(state: tuple, symbol: Hashable) -> Iterable[Arc]:
            for left_state, intermediate, left_weight in self.arcs(state[0], symbol):
                for right_state, output, right_weight in other.arcs(
                    state[1], intermediate
                ):
                    yield (left_state, right_state), output, left_weight * right_weight

        return Transducer(
            (self.start, other.start),
            composed_arcs,
            lambda state: self.final(state[0]) * other.final(state[1]),
        )

    def expand(self, alphabet: Sequence[Hashable]) -> "Machine":
        """Precompute the transition table for all reachable states, so that each transition is a single lookup."""
        states = [self.start]
        state_ids = {self.start: 0}
        transitions = []
        for state in states:
            row = {symbol: [] for symbol in alphabet}
            for symbol in alphabet:
                for next_state, output, weight in self.arcs(state, symbol):
                    if state_ids.setdefault(next_state, len(states)) == len(states):
                        states.append(next_state)
                    row[symbol].append((state_ids[next_state], output, weight))
            transitions.append(row)
        return Machine(transitions, [self.final(state) for state in states])


@dataclass(frozen=True)
class Machine:
    """A transducer with a precomputed transition table. State 0 is the start state."""

    arcs: list[dict[Hashable, list[Arc]]]
    finals: list[float]

    def best_path(
        self,
        symbols: Iterable[Hashable],
        input_weights: Iterable[float],
        scored_output: Hashable,
    ) -> float:
        """Return the weight of the best accepting path, using the Viterbi algorithm.

        Arcs that emit ``scored_output`` are also multiplied by the weight of their input symbol.
        """
        scores = {0: 1.0}
        for symbol, input_weight in zip(symbols, input_weights):
            next_scores: dict[int, float] = {}
            for state, score in scores.items():
                for next_state, output, weight in self.arcs[state][symbol]:
                    next_score = (
                        score
                        * weight
                        * (input_weight if output == scored_output else 1.0)
                    )
                    if next_score > next_scores.get(next_state, 0.0):
                        next_scores[next_state] = next_score
            scores = next_scores
        return max(
            (score * self.finals[state] for state, score in scores.items()), default=0.0
        )
