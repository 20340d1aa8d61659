"""Vectorized bounded heaps that each keep their top-k scores. Ties are broken by the smaller id."""

import numpy as np

NO_SCORE = np.iinfo(np.int64).min


def _is_worse(
    score: np.ndarray, item: np.ndarray, other_score: np.ndarray, other_item: np.ndarray
) -> np.ndarray:
    return (score < other_score) | ((score == other_score) & (item > other_item))


class TopKHeaps:
    """``count`` binary min-heaps of ``size`` entries, each with its lowest-ranked entry at the root.

    A heap's contents do not depend on insertion order, so heaps built from different candidates can be merged by
    keeping the top ``size`` of their combined entries.
    """

    def __init__(self, count: int, size: int):
        self._scores, self._items = np.full((2, count, size), NO_SCORE)

    def offer(
        self, heaps: np.ndarray, scores: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Try to insert one entry into each of the distinct ``heaps``, and return a mask of the accepted entries."""
        accepted = (scores != NO_SCORE) & _is_worse(*self._at(heaps, 0), scores, items)
        heaps = heaps[accepted]
        scores = scores[accepted]
        items = items[accepted]
        node = np.zeros(len(heaps), np.int64)
        last = self._scores.shape[1] - 1
        while len(heaps):
            left = np.minimum(2 * node + 1, last)
            right = np.minimum(2 * node + 2, last)
            child = np.where(
                _is_worse(*self._at(heaps, right), *self._at(heaps, left)), right, left
            )
            sift_down = (2 * node < last) & _is_worse(
                *self._at(heaps, child), scores, items
            )
            node_entries = np.where(sift_down, self._at(heaps, child), (scores, items))
            self._scores[heaps, node], self._items[heaps, node] = node_entries
            heaps = heaps[sift_down]
            scores = scores[sift_down]
            items = items[sift_down]
            node = child[sift_down]
        return accepted

    def offer_rows(
        self, heaps: np.ndarray, scores: np.ndarray, mask: np.ndarray, items: np.ndarray
    ) -> None:
        """Update each heap from its row of ``scores``, using only the entries where ``mask`` is true.

        ``items`` labels the columns and must be sorted in ascending order.
        """
        scores = np.where(mask, scores, NO_SCORE)
        while len(heaps):
            best_idx = np.arange(len(heaps)), scores.argmax(axis=1)
            accepted = self.offer(heaps, scores[best_idx], items[best_idx[1]])
            scores[best_idx] = NO_SCORE
            if not accepted.all():
                heaps, scores = heaps[accepted], scores[accepted]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the heap index, score and item of every entry."""
        heaps, nodes = np.nonzero(self._scores != NO_SCORE)
        return heaps, *self._at(heaps, nodes)

    def _at(
        self, heaps: np.ndarray, nodes: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._scores[heaps, nodes], self._items[heaps, nodes]
