"""Probabilistic automata inferred from example strings by state merging.

Implements ALERGIA: Carrasco and Oncina, "Learning stochastic regular grammars by means of a state merging method"
(1994). A fixed prefix remains a chain of states, while the states of a random part merge into a loop over its alphabet.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

END = ""
SIGNIFICANCE = 0.01
MAX_STATES = 64
# Alphabet size assumed when smoothing unseen symbols: the printable ASCII characters plus END.
N_SYMBOLS = 96
# In a large alphabet, individual characters are too rare to distinguish states, so character classes are tested too.
SYMBOL_GROUPS = (
    string.digits,
    string.hexdigits,
    string.ascii_lowercase,
    string.ascii_uppercase,
)


@dataclass(eq=False)
class _State:
    """An automaton state, with a count for each next symbol (including ``END``) and its successor states.

    States are expanded lazily, so a long example does not allocate a state per character. An unexpanded state only
    stores its pending suffixes in ``tails``, as (text, position) pairs.
    """

    counts: Counter = field(default_factory=Counter)
    successors: dict[str, "_State"] = field(default_factory=dict)
    n_strings: int = 0
    tails: list[tuple[str, int]] | None = field(default_factory=list)

    def add(self, text: str, position: int) -> None:
        """Insert ``text[position:]``, updating counts along its path up to the first unexpanded state."""
        state = self
        while state.tails is None:
            symbol = text[position : position + 1]
            position = position + 1
            state.counts[symbol] += 1
            state.n_strings += 1
            if symbol == END:
                return
            state = state.successors.get(symbol) or state.successors.setdefault(
                symbol, _State()
            )
        state.tails.append((text, position))
        state.n_strings += 1

    def branched(self) -> "_State":
        """Expand this state in place and return it, counting its pending suffixes and pushing them to successors."""
        if self.tails is not None:
            suffixes, self.tails, self.n_strings = self.tails, None, 0
            for suffix in suffixes:
                self.add(*suffix)
        return self

    def log_probability(self, symbol: str | None) -> float:
        """Return the Witten-Bell smoothed log probability: more distinct symbols make an unseen one more likely."""
        n_distinct = len(self.counts) or 1
        return math.log(
            (self.counts[symbol] + n_distinct / N_SYMBOLS)
            / (self.n_strings + n_distinct)
        )

    def frequency(self, symbols: Iterable[str]) -> float:
        return sum(self.counts[symbol] for symbol in symbols) / self.n_strings


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        root.add(example, 0)
    return root.branched()


def _are_compatible(red_state: _State, candidate: _State) -> bool:
    """Return whether two states, and all pairs of corresponding successors, agree within the Hoeffding bound."""
    stack = [(red_state, candidate)]
    while stack:
        left, right = stack.pop()
        bound = math.sqrt(math.log(2 / SIGNIFICANCE) / 2) * (
            left.n_strings**-0.5 + right.n_strings**-0.5
        )
        if bound >= 1:
            continue
        left, right = left.branched(), right.branched()
        events = [
            *SYMBOL_GROUPS,
            *([symbol] for symbol in left.counts.keys() | right.counts.keys()),
        ]
        if any(
            abs(left.frequency(event) - right.frequency(event)) > bound
            for event in events
        ):
            return False
        shared_symbols = left.successors.keys() & right.successors.keys()
        stack += [
            (left.successors[symbol], right.successors[symbol])
            for symbol in shared_symbols
        ]
    return True


def _merge_subtree(red_state: _State, subtree: _State) -> None:
    """Merge the counts and transitions of ``subtree`` into the corresponding states reachable from ``red_state``."""
    stack = [(red_state, subtree)]
    while stack:
        target, source = stack.pop()
        if source.tails is not None and (
            target.tails is not None or source.n_strings == 1
        ):
            for suffix in source.tails:
                target.add(*suffix)
            continue
        target = target.branched()
        source = source.branched()
        target.counts.update(source.counts)
        target.n_strings += source.n_strings
        for symbol, successor in source.successors.items():
            if symbol in target.successors:
                stack.append((target.successors[symbol], successor))
            else:
                target.successors[symbol] = successor
        source.successors.clear()


def _merge_states(root: _State) -> list[_State]:
    """Run red-blue state merging and return the red (retained) states.

    Candidates are visited most frequent first. Each is merged into the compatible red state that gives it the highest
    likelihood, or promoted to red if there is none. Compatibility is not checked once ``MAX_STATES`` is reached.
    """
    red_states = [root]
    frontier = {(root, symbol): None for symbol in root.successors}
    while frontier:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        candidate = parent.successors[symbol].branched()
        targets = (
            red_states
            if len(red_states) == MAX_STATES
            else [state for state in red_states if _are_compatible(state, candidate)]
        )
        if targets:
            symbol_counts = candidate.counts.items()
            best_target = max(
                targets,
                key=lambda state: sum(
                    n * state.log_probability(s) for s, n in symbol_counts
                ),
            )
            parent.successors[symbol] = best_target
            _merge_subtree(best_target, candidate)
        else:
            red_states.append(candidate)
        red_set = set(red_states)
        frontier = {
            (state, s): None
            for state in red_states
            for s, successor in state.successors.items()
            if successor not in red_set
        }
    return red_states


class Automaton(NamedTuple):
    """Per-state transition tables mapping a symbol to (log probability, next state). None covers unseen symbols."""

    moves: list[dict[str | None, tuple[float, int]]]

    @staticmethod
    def infer(examples: Iterable[str]) -> "Automaton":
        """Infer an automaton with at most ``MAX_STATES`` states. The result is independent of example order."""
        states = _merge_states(_build_prefix_tree(sorted(examples)))
        state_ids = {state: state_id for state_id, state in enumerate(states)}

        def build_transitions(state: _State) -> dict:
            default_successor = state.successors.get(
                max(state.successors, key=state.counts.get, default=None), state
            )
            return {
                symbol: (
                    state.log_probability(symbol),
                    state_ids[state.successors.get(symbol, default_successor)],
                )
                for symbol in [*state.counts, None]
            }

        return Automaton(list(map(build_transitions, states)))

    def log_likelihood(self, text: str) -> float:
        """Return the log probability of generating exactly this text."""
        total, state = 0.0, 0
        for symbol in [*text, END]:
            transitions = self.moves[state]
            log_probability, state = transitions.get(symbol) or transitions[None]
            total += log_probability
        return total
