"""Learn the format of a set of strings as a probabilistic automaton (Carrasco and Oncina, 1994).

Builds a prefix tree with counts, then visits states from the root, most frequent first. A state
that is statistically compatible with a retained state is merged into it, which creates cycles;
otherwise it is retained. A fixed prefix thus stays a chain, and a random body becomes one loop.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

END = ""
# Additive smoothing: the pseudocount per symbol and the assumed alphabet size.
_SMOOTHING = 0.01
_ALPHABET = 96


@dataclass(frozen=True)
class Automaton:
    """Per-state transitions as symbol -> (log2 probability, next state). The start state is 0."""

    moves: tuple[dict[str, tuple[float, int]], ...]
    unseen_bits: tuple[float, ...]

    @classmethod
    def from_counts(
        cls, states: Iterable[Mapping[str, tuple[int, int]]]
    ) -> "Automaton":
        """Build a smoothed automaton from transitions given as symbol -> (count, next state)."""
        transitions, unseen_log_probs = [], []
        for counts in states:
            total = sum(count for count, _ in counts.values()) + _SMOOTHING * _ALPHABET
            unseen_log_probs.append(math.log2(_SMOOTHING / total))
            transitions.append(
                {
                    sym: (math.log2((n + _SMOOTHING) / total), target)
                    for sym, (n, target) in counts.items()
                }
            )
        return cls(tuple(transitions), tuple(unseen_log_probs))

    def log2_likelihood(self, string: str) -> float:
        """Score a string. Unseen symbols get a low probability and do not change the state."""
        state, total = 0, 0.0
        for symbol in (*string, END):
            log_prob, state = self.moves[state].get(symbol) or (
                self.unseen_bits[state],
                state,
            )
            total += log_prob
        return total


class _State:
    __slots__ = ("counts", "targets", "total")

    def __init__(self):
        self.counts: Counter[str] = Counter()
        self.targets: dict[str, _State] = {}
        self.total = 0


def infer_automaton(strings: Iterable[str], significance: float = 0.001) -> Automaton:
    """Infer an automaton from the strings. A larger `significance` merges fewer states."""
    retained = {_build_prefix_tree(strings): 0}
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    while frontier := [
        (s, sym)
        for s in retained
        for sym, target in s.targets.items()
        if target not in retained
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].targets[edge[1]].total)
        state = parent.targets[symbol]
        # With few strings most states are compatible, so the best fit is tried first.
        candidates = sorted(retained, key=lambda other: -_log_likelihood(other, state))
        merge_target = next(
            (other for other in candidates if _are_compatible(other, state, tolerance)),
            None,
        )
        if merge_target is None:
            retained[state] = len(retained)
        else:
            parent.targets[symbol] = merge_target
            _merge_subtree(state, merge_target)
    return Automaton.from_counts(
        {
            sym: (count, retained.get(state.targets.get(sym), 0))
            for sym, count in state.counts.items()
        }
        for state in retained
    )


def _build_prefix_tree(strings: Iterable[str]) -> _State:
    root = _State()
    for string in sorted(strings):
        state = root
        for symbol in (*string, END):
            state.counts[symbol] += 1
            state.total += 1
            if symbol != END:
                state = state.targets.get(symbol) or state.targets.setdefault(
                    symbol, _State()
                )
    return root


def _log_likelihood(retained: _State, state: _State) -> float:
    """Return the log likelihood of a state's next symbols under a retained state's distribution."""
    total = retained.total + _SMOOTHING * _ALPHABET
    return sum(
        n * math.log((retained.counts[sym] + _SMOOTHING) / total)
        for sym, n in state.counts.items()
    )


def _are_compatible(retained: _State, state: _State, tolerance: float) -> bool:
    """Check that symbol frequencies agree within the Hoeffding bound, including in successors."""
    stack = [(retained, state)]
    while stack:
        left, right = stack.pop()
        bound = tolerance * (left.total**-0.5 + right.total**-0.5)
        if bound < 1:
            for symbol in left.counts.keys() | right.counts.keys():
                if (
                    abs(
                        left.counts[symbol] / left.total
                        - right.counts[symbol] / right.total
                    )
                    > bound
                ):
                    return False
            stack += [
                (left.targets[sym], child)
                for sym, child in right.targets.items()
                if sym in left.targets
            ]
    return True


def _merge_subtree(state: _State, merge_target: _State) -> None:
    """Merge the counts and transitions of the subtree rooted at `state` into `merge_target`."""
    stack = [(state, merge_target)]
    while stack:
        source, target = stack.pop()
        target.counts.update(source.counts)
        target.total += source.total
        for symbol, child in source.targets.items():
            if target.targets.setdefault(symbol, child) is not child:
                stack.append((child, target.targets[symbol]))
