"""Probabilistic automata for token formats, inferred from examples by state merging.

Implements ALERGIA (Carrasco and Oncina, 1994). The examples form a frequency prefix tree, and a
state is merged into an accepted one when a Hoeffding test finds no significant difference between
their suffix distributions. The result is a chain of states for a format's fixed prefix and loops
for its random parts.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

# Classes of characters that formats treat as equivalent. Letters are split into hex and non-hex.
CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
    "_",
    "-",
)
ALPHABET = "".join(CHAR_CLASSES).encode()
# Within the prefix, a character is a literal if its frequency at that position meets the threshold.
PREFIX_LENGTH = 16
LITERAL_FREQUENCY_THRESHOLD = 0.25

# A symbol is an ASCII code, a character class, or the end-of-token marker.
_FIRST_CLASS_SYMBOL = 128
_END_SYMBOL = _FIRST_CLASS_SYMBOL + len(CHAR_CLASSES)
# Below this many tokens, a scalar loop is faster than the vectorized one.
_MIN_VECTORIZED_TOKENS = 64


class Automaton(NamedTuple):
    """A deterministic automaton that assigns a probability to each token over ``ALPHABET``."""

    symbols: np.ndarray
    following: np.ndarray
    log_probability: np.ndarray

    def log_likelihood(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        penalty_limit: float = math.inf,
    ) -> np.ndarray:
        """Score the tokens at the given spans of ``data``, returning -inf for impossible tokens.

        The length penalty for continuing where a token could end applies only to its first
        ``penalty_limit`` positions. Later transitions are conditioned on the token not ending.
        """
        log_continue = np.logaddexp.reduce(
            self.log_probability[:, :_END_SYMBOL], axis=1, keepdims=True
        )
        log_probs = self.log_probability, self.log_probability - np.nan_to_num(
            log_continue, neginf=0
        )
        scores = np.zeros(len(starts))
        states = np.zeros(len(starts), np.int64)
        active, pos = np.flatnonzero(lengths), 0
        while len(active) >= (1 if pos < PREFIX_LENGTH else _MIN_VECTORIZED_TOKENS):
            symbols = self.symbols[min(pos, PREFIX_LENGTH), data[starts[active] + pos]]
            scores[active] += log_probs[pos >= penalty_limit][states[active], symbols]
            states[active] = self.following[states[active], symbols]
            pos += 1
            active = active[(lengths[active] > pos) & np.isfinite(scores[active])]
        log_probs, transitions = [
            table.tolist() for table in log_probs
        ], self.following.tolist()
        for token in active:
            score = float(scores[token])
            state = int(states[token])
            suffix = data[starts[token] + pos : starts[token] + lengths[token]]
            for i, symbol in enumerate(
                self.symbols[PREFIX_LENGTH, suffix].tobytes(), pos
            ):
                score = score + log_probs[i >= penalty_limit][state][symbol]
                state = transitions[state][symbol]
                if score == -math.inf:
                    break
            scores[token], states[token] = score, state
        return scores + self.log_probability[states, _END_SYMBOL]


class _PrefixTree:
    """A frequency prefix tree that stores symbol counts and transitions by state index."""

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.counts, self.following = [Counter()], [{}]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                self.counts[state][symbol] += 1
                state = self.following[state].setdefault(symbol, len(self.counts))
                if state == len(self.counts):
                    self.counts.append(Counter())
                    self.following.append({})
            self.counts[state][_END_SYMBOL] += 1

    def distance(self, a: int, b: int) -> float:
        """Return the largest difference in next-symbol frequency between two states."""
        counts_a = self.counts[a]
        counts_b = self.counts[b]
        n, m = counts_a.total(), counts_b.total()
        return max(
            abs(counts_a[symbol] / n - counts_b[symbol] / m)
            for symbol in {*counts_a, *counts_b}
        )

    def compatible(self, accepted: int, candidate: int, significance: float) -> bool:
        """Return whether two states and their successors pass the Hoeffding compatibility test."""
        bound_factor = math.sqrt(math.log(2 / significance) / 2)
        pairs = [(accepted, candidate)]
        while pairs:
            a, b = pairs.pop()
            bound = bound_factor * (
                self.counts[a].total() ** -0.5 + self.counts[b].total() ** -0.5
            )
            if self.distance(a, b) > bound:
                return False
            # Below this sample size, no difference deeper in the subtree can be significant.
            if self.counts[b].total() > bound_factor**2:
                common_symbols = self.following[a].keys() & self.following[b].keys()
                pairs += [
                    (self.following[a][s], self.following[b][s]) for s in common_symbols
                ]
        return True

    def fold(self, accepted: int, candidate: int) -> None:
        """Merge the counts and transitions of the ``candidate`` subtree into ``accepted``."""
        pairs = [(accepted, candidate)]
        while pairs:
            a, b = pairs.pop()
            self.counts[a].update(self.counts[b])
            for symbol, child in self.following[b].items():
                if self.following[a].setdefault(symbol, child) != child:
                    pairs.append((self.following[a][symbol], child))

    def merge_states(self, significance: float) -> list[int]:
        """Merge or accept each state, highest count first, and return the accepted states."""
        accepted = [0]
        while frontier := [
            (self.counts[child].total(), parent, symbol, child)
            for parent in accepted
            for symbol, child in self.following[parent].items()
            if child not in accepted
        ]:
            _, parent, symbol, candidate = max(frontier)
            matches = [
                (self.distance(state, candidate), state)
                for state in accepted
                if self.compatible(state, candidate, significance)
            ]
            if matches:
                _, closest = min(matches)
                self.following[parent][symbol] = closest
                self.fold(closest, candidate)
            else:
                accepted.append(candidate)
        return accepted


def _build_symbol_table(examples: Sequence[bytes]) -> np.ndarray:
    table = np.zeros((PREFIX_LENGTH + 1, 256), np.uint8)
    for class_index, chars in enumerate(CHAR_CLASSES):
        table[:, list(chars.encode())] = _FIRST_CLASS_SYMBOL + class_index
    char_counts = Counter(
        pair for example in examples for pair in enumerate(example[:PREFIX_LENGTH])
    )
    for (pos, char), count in char_counts.items():
        if count >= LITERAL_FREQUENCY_THRESHOLD * len(examples):
            table[pos, char] = char
    return table


def infer_automaton(
    examples: Sequence[bytes], significance: float = 0.001
) -> Automaton:
    """Infer one format's automaton. A lower ``significance`` merges and generalizes more."""
    symbols = _build_symbol_table(examples)
    tree = _PrefixTree(
        symbols[
            np.minimum(np.arange(len(example)), PREFIX_LENGTH), list(example)
        ].tolist()
        for example in sorted(examples)
    )
    states = tree.merge_states(significance)
    chars_per_symbol = (
        [1] * _FIRST_CLASS_SYMBOL + [len(chars) for chars in CHAR_CLASSES] + [1]
    )
    transitions = np.zeros((len(states), _END_SYMBOL + 1), np.int32)
    log_probability = np.full(transitions.shape, -np.inf)
    for row, state in enumerate(states):
        for symbol, count in tree.counts[state].items():
            frequency = count / tree.counts[state].total()
            log_probability[row, symbol] = math.log(
                frequency / chars_per_symbol[symbol]
            )
        for symbol, child in tree.following[state].items():
            transitions[row, symbol] = states.index(child)
    return Automaton(symbols, transitions, log_probability)
