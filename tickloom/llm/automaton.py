"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, ACL 2003).

Each history seen in training is a state. Each observed n-gram is an arc from its history's state, weighted by its
log-probability. A token with no matching arc follows the state's failure arc, adds the backoff weight, and retries
from the next shorter history.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tickloom.llm.words import ranges

ROOT = 0

_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Dirichlet smoothing: ``P(w | h) = (c(hw) + a * P(w | shorter h)) / (c(h) + a)``, down to add-``k`` unigrams.

    The prior weight is ``a = strength * c(h) ** growth``. It approximates the number of distinct words following the
    history, which grows similarly, so the model depends only on raw counts. Each state's probabilities sum to one over
    the vocabulary, the end-of-sequence token and a single unknown token.
    """

    k: float = 0.1
    strength: float = 8.0
    growth: float = 0.75

    def unigram(
        self, counts: np.ndarray | int, total_tokens: int, vocab_size: int
    ) -> np.ndarray | float:
        """Return the add-``k`` smoothed probabilities of words with the given training ``counts``."""
        return (counts + self.k) / (total_tokens + self.k * (vocab_size + 1))

    def prior(self, history_counts: np.ndarray) -> np.ndarray:
        """Return the weight that each history gives to its lower-order distribution."""
        return self.strength * np.maximum(history_counts, 1) ** self.growth


@dataclass(frozen=True)
class NGrams:
    """Distinct n-grams of a single order n > 1, each with its training count and last ``word``.

    ``prefix`` and ``suffix`` index the (n-1)-grams obtained by dropping the last and the first word, respectively.
    """

    counts: np.ndarray
    word: np.ndarray
    prefix: np.ndarray
    suffix: np.ndarray


class BackoffAutomaton:
    """The subset of a model reachable from a set of texts, with the full model's weights."""

    def __init__(
        self,
        counts: np.ndarray,
        higher_orders: Sequence[NGrams],
        totals: tuple[int, int],
        smoothing: Smoothing,
    ):
        """Build the automaton from unigram ``counts``. ``totals`` is the training token count and vocabulary size."""
        self._words = len(counts)
        self._memory = len(higher_orders)
        probabilities = smoothing.unigram(counts, *totals)
        source_states = suffix_states = np.full(len(counts), ROOT)
        words, num_states = np.arange(len(counts)), 1
        arc_keys, weights, targets = [], [], []
        failure_targets = [[ROOT]]
        backoff_weights = [[np.log10(smoothing.unigram(0, *totals))]]
        for next_order in (*higher_orders, None):
            is_observed = counts > 0
            ngram_states = (
                suffix_states
                if next_order is None
                else num_states + np.cumsum(is_observed) - 1
            )
            arc_keys.append(
                source_states[is_observed] * self._words + words[is_observed]
            )
            weights.append(np.log10(probabilities[is_observed]))
            targets.append(ngram_states[is_observed])
            if next_order is None:
                break
            prior = smoothing.prior(counts)
            num_states = num_states + is_observed.sum()
            failure_targets.append(suffix_states[is_observed])
            backoff_weights.append(np.log10(prior / (counts + prior))[is_observed])
            pseudocounts = prior[next_order.prefix] * probabilities[next_order.suffix]
            probabilities = (next_order.counts + pseudocounts) / (counts + prior)[
                next_order.prefix
            ]
            source_states = ngram_states[next_order.prefix]
            suffix_states = ngram_states[next_order.suffix]
            counts, words = next_order.counts, next_order.word
        self._arcs = pd.Index(np.concatenate(arc_keys))
        self._weights = np.concatenate(weights)
        self._targets = np.concatenate(targets)
        self._failures = np.concatenate(failure_targets)
        self._backoffs = np.concatenate(backoff_weights)

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word in each state and return the next states and the words' log10 probabilities.

        The root's failure arc consumes an unknown word and loops back to the root.
        """
        states, log_probs, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            arcs = self._arcs.get_indexer(
                states[pending] * self._words + words[pending]
            )
            matched, arcs, unmatched = (
                pending[arcs >= 0],
                arcs[arcs >= 0],
                pending[arcs < 0],
            )
            log_probs[matched] += self._weights[arcs]
            states[matched] = self._targets[arcs]
            pending = unmatched[states[unmatched] != ROOT]
            log_probs[unmatched] += self._backoffs[states[unmatched]]
            states[unmatched] = self._failures[states[unmatched]]
        return states, log_probs

    def scores(self, tokens: np.ndarray, sequence_offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's log10 probability conditioned on its first token, which only sets the start state.

        State propagates from left to right, so sequences are split into chunks (lanes) that NumPy advances together.
        Each lane first consumes the n-1 tokens before it. The result is exact because a state depends only on those.
        """
        lane_counts = -(-(np.diff(sequence_offsets) - 1) // _LANE_TOKENS)
        sequence_indices = np.repeat(np.arange(len(lane_counts)), lane_counts)
        sequence_starts = sequence_offsets[sequence_indices]
        sequence_ends = sequence_offsets[sequence_indices + 1]
        lane_starts = (
            sequence_starts
            + 1
            + _LANE_TOKENS * ranges(np.zeros_like(lane_counts), lane_counts)
        )
        states = np.full(len(lane_starts), ROOT)
        lane_log_probs = np.zeros(len(lane_starts))
        for offset in range(-self._memory, _LANE_TOKENS):
            active = np.flatnonzero(
                (lane_starts + offset >= sequence_starts)
                & (lane_starts + offset < sequence_ends)
            )
            states[active], log_probs = self.step(
                states[active], tokens[lane_starts[active] + offset]
            )
            if offset >= 0:
                lane_log_probs[active] += log_probs
        return np.bincount(sequence_indices, lane_log_probs, len(lane_counts))
