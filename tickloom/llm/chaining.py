"""Collinear chaining and alignment of exact matches between two texts. All positions are word offsets."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_NO_CHAIN = (float("-inf"), -1)


class Anchor(NamedTuple):
    """An exact match of ``length`` words, starting at ``at`` in the text and ``source_at`` in the source."""

    at: int
    source_at: int
    length: int

    @property
    def end(self) -> int:
        """Exclusive end offset in the text."""
        return self.at + self.length

    @property
    def source_end(self) -> int:
        """Exclusive end offset in the source."""
        return self.source_at + self.length


class Alignment(NamedTuple):
    """Two aligned word ranges and the number of insertions, deletions and substitutions between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class PrefixMaxTree:
    """A Fenwick tree with O(log n) point updates and prefix maximum queries."""

    def __init__(self, size: int):
        self._size, self._nodes = size, {}

    def offer(self, position: int, value: tuple[float, int]) -> None:
        """Set ``position`` to the maximum of its current value and ``value``."""
        node = position + 1
        while node <= self._size:
            self._nodes[node] = max(self._nodes.get(node, _NO_CHAIN), value)
            node += node & -node

    def best(self, position: int) -> tuple[float, int]:
        """Return the maximum value at or before ``position``."""
        node, prefix_max = position + 1, _NO_CHAIN
        while node:
            prefix_max = max(prefix_max, self._nodes.get(node, _NO_CHAIN))
            node -= node & -node
        return prefix_max


def merge_anchors(matches: np.ndarray) -> list[Anchor]:
    """Merge overlapping or adjacent matches on the same diagonal into anchors, sorted by position.

    Each row of ``matches`` is ``(at, source_at, length)``.
    """
    pos, source_pos, length = matches.astype(np.int64).T
    sort_keys = ((pos - source_pos) << 32) + pos
    order = np.argsort(sort_keys)
    starts = sort_keys[order]
    ends = np.maximum.accumulate((sort_keys + length)[order])
    first_idx = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
    lengths = np.maximum.reduceat(ends, first_idx) - starts[first_idx]
    return sorted(
        map(
            Anchor,
            pos[order[first_idx]].tolist(),
            source_pos[order[first_idx]].tolist(),
            lengths.tolist(),
        )
    )


def prune_redundant_anchors(
    anchors: Sequence[Anchor], passage_words: int
) -> list[Anchor]:
    """Drop anchors that are covered by other anchors of at least ``passage_words`` words each.

    A highly repetitive text matches its source at every offset, and each offset would otherwise become a chain.
    """
    cover: list[Anchor] = []
    for anchor in sorted(anchors, key=lambda anchor: (anchor.at, -anchor.length)):
        if anchor.length >= passage_words and not (
            cover and anchor.end <= cover[-1].end
        ):
            while len(cover) > 1 and anchor.at <= cover[-2].end:
                cover.pop()
            cover.append(anchor)
    starts = [anchor.at for anchor in cover]
    ends = [0, *(anchor.end for anchor in cover)]
    short = [anchor for anchor in anchors if anchor.length < passage_words]
    return sorted(
        [
            *cover,
            *(
                anchor
                for anchor in short
                if anchor.end > ends[bisect_right(starts, anchor.at)]
            ),
        ]
    )


def collinear_chains(
    anchors: Sequence[Anchor], gap_cost: float, overlap: int = 0
) -> Iterator[list[Anchor]]:
    """Partition position-sorted anchors into collinear chains, yielding the highest-scoring chain first.

    A chain's score is its total anchor length minus ``gap_cost`` per word skipped in either text. Consecutive anchors
    may overlap by up to ``overlap`` words. The gap cost separates into one term per endpoint, so the best predecessor
    is a prefix maximum over source positions among the anchors that have already ended. Runs in O(n log n).
    """
    core_lengths = [anchor.length - overlap for anchor in anchors]
    pending = sorted(
        range(len(anchors)),
        key=lambda idx: anchors[idx].at + core_lengths[idx],
        reverse=True,
    )
    tree = PrefixMaxTree(max((anchor.source_end + 1 for anchor in anchors), default=0))
    scores, predecessors = [], []
    for anchor in anchors:
        while (
            pending and anchors[pending[-1]].at + core_lengths[pending[-1]] <= anchor.at
        ):
            idx = pending.pop()
            end = anchors[idx].at + core_lengths[idx]
            source_end = anchors[idx].source_at + core_lengths[idx]
            tree.offer(source_end, (scores[idx] + gap_cost * (end + source_end), idx))
        value, idx = tree.best(anchor.source_at)
        prefix_score = value - gap_cost * (anchor.at + anchor.source_at)
        scores.append(anchor.length + max(prefix_score, 0))
        predecessors.append(idx if prefix_score > 0 else None)

    unassigned = set(range(len(anchors)))
    for idx in sorted(unassigned, key=scores.__getitem__, reverse=True):
        chain = []
        while idx in unassigned:
            unassigned.remove(idx)
            chain.append(anchors[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


class Aligner:
    """Aligns two word lists along a chain. Each text word scores 1 and each edit costs ``1 / (1 - min_identity)``."""

    def __init__(
        self, words: Sequence, source: Sequence, min_identity: float, max_drop: float
    ):
        self._words, self._source = words, source
        self._edit_cost = round(1 / max(1 - min_identity, 1e-9), 9)
        self._max_drop = max_drop

    def _wavefronts(
        self, pos: int, source_pos: int, step: int, max_len: int, max_source_len: int
    ) -> Iterator[tuple]:
        """Yield the furthest-reaching ``(words, source words, edits)`` per diagonal, by increasing edit count.

        Points that score more than ``max_drop`` below the best so far are not expanded (X-drop pruning).
        """
        words = self._words
        source = self._source
        best_score = 0.0
        wavefront, edits = {0: 0}, 0
        while wavefront:
            next_wavefront: dict[int, int] = {}
            for diag, offset in wavefront.items():
                limit = min(max_len, max_source_len - diag)
                if offset > limit:
                    continue
                while (
                    offset < limit
                    and words[pos + step * offset]
                    == source[source_pos + step * (offset + diag)]
                ):
                    offset += 1
                yield offset, offset + diag, edits
                score = offset - self._edit_cost * edits
                best_score = max(best_score, score)
                if score >= best_score - self._max_drop:
                    for next_diag, next_offset in (
                        (diag, offset + 1),
                        (diag - 1, offset + 1),
                        (diag + 1, offset),
                    ):
                        if next_offset > next_wavefront.get(next_diag, -1):
                            next_wavefront[next_diag] = next_offset
            wavefront, edits = next_wavefront, edits + 1

    def _extend(self, pos: int, source_pos: int, step: int) -> tuple[int, int, int]:
        """Return the best-scoring extension from a position, going backward if ``step`` is negative."""
        if step < 0:
            points = self._wavefronts(pos - 1, source_pos - 1, step, pos, source_pos)
        else:
            points = self._wavefronts(
                pos,
                source_pos,
                step,
                len(self._words) - pos,
                len(self._source) - source_pos,
            )
        return max(points, key=lambda point: point[0] - self._edit_cost * point[2])

    def _bridge(self, pos: int, source_pos: int, anchor: Anchor) -> int | None:
        """Return the edit count from a position to the end of a later anchor, or None if the texts diverge."""
        target = (anchor.end - pos, anchor.source_end - source_pos)
        return next(
            (
                point[2]
                for point in self._wavefronts(pos, source_pos, 1, *target)
                if point[:2] == target
            ),
            None,
        )

    def align(self, chain: Sequence[Anchor]) -> Iterator[Alignment]:
        """Yield the chain's alignments, extended at both ends and split at gaps that lower the identity too much."""
        pending = list(reversed(chain))
        while pending:
            first = pending.pop()
            left, source_left, edits = self._extend(first.at, first.source_at, -1)
            start = first.at - left
            end = first.end
            source_end = first.source_end
            while pending:
                anchor = pending[-1]
                extra_edits = self._bridge(end, source_end, anchor)
                if extra_edits is None or anchor.end - start < self._edit_cost * (
                    edits + extra_edits
                ):
                    break
                end = anchor.end
                source_end = anchor.source_end
                edits = edits + extra_edits
                pending.pop()
            right, source_right, extra_edits = self._extend(end, source_end, 1)
            yield Alignment(
                start,
                end + right,
                first.source_at - source_left,
                source_end + source_right,
                edits + extra_edits,
            )
            while pending and pending[-1].end <= end + right:
                pending.pop()
