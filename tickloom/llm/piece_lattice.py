"""Vectorized SentencePiece segmentation using Viterbi search over a max-plus lattice.

Each arc is a piece that matches at some position, and the encoding is the maximum-weight path. In a unigram model, an
arc's weight is its piece's score. BPE is also a path problem, because a sequence of pieces is a valid BPE encoding if
and only if every adjacent pair is stable, meaning that BPE re-encodes it unchanged (Berglund and van der Merwe, 2023).
A BPE arc therefore has weight zero if it forms a stable pair with the previous piece and -inf otherwise, so the only
finite path is the encoding that the ``sentencepiece`` library produces.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from tickloom.llm.words import sizes_to_offsets

UNKNOWN_PENALTY = 10.0

_CHARACTER_BITS = 21
_PIECE_BITS = 32
_CACHE_BITS = 19
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


@dataclass(frozen=True)
class ViterbiPaths:
    """The weight and last piece of the best path for every prefix of every string.

    The empty prefix of string ``i`` is at cell ``heads[i]``, and the full string is at cell ``heads[i] + sizes[i]``.
    """

    heads: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray
    last: np.ndarray


class Lattice:
    """A lattice over a vocabulary's non-special pieces. Out-of-vocabulary characters map to the ``unknown`` id."""

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Sequence[float],
        unknown: int,
        merges: bool,
    ):
        """``scores`` is indexed by id. It holds BPE merge ranks if ``merges`` is true, else log-probabilities."""
        self.ids = dict(ids)
        self.unknown = unknown
        self._merges = merges
        self.longest = max(map(len, ids))
        self._scores = np.array(scores, np.float64)
        self._scores[unknown] = self._scores[list(ids.values())].min() - UNKNOWN_PENALTY
        self._lengths = np.ones(len(scores), np.int64)
        self._lengths[list(ids.values())] = list(map(len, ids))
        if merges:
            self._replay_merges()

        nodes = {"": -1}
        for piece in self.ids:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes) - 1)
        prefixes = list(nodes)[1:]
        self._trie = pd.Index(
            [
                nodes[prefix[:-1]] << _CHARACTER_BITS | ord(prefix[-1])
                for prefix in prefixes
            ]
        )
        self._node_pieces = np.array(
            [*(self.ids.get(prefix, -1) for prefix in prefixes), -1]
        )

    def _replay_merges(self) -> None:
        """Run BPE on each piece, recording every merge's score and the first and last symbols before that merge."""
        ids = dict(self.ids)
        scores = self._scores.tolist()
        shape = (len(scores), self.longest)
        self._next_merge = np.full(shape, -np.inf)
        self._left_edge, self._right_edge = np.full(shape, self.unknown), np.full(
            shape, self.unknown
        )
        merge_scores = {}
        for piece, piece_id in ids.items():
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    merge_scores[
                        ids[piece[:split]] << _PIECE_BITS | ids[piece[split:]]
                    ] = scores[piece_id]
            symbols = list(piece)
            for step in range(len(piece)):
                self._left_edge[piece_id, step] = ids.get(symbols[0], self.unknown)
                self._right_edge[piece_id, step] = ids.get(symbols[-1], self.unknown)
                pairs = enumerate(map(str.__add__, symbols, symbols[1:]))
                candidates = [
                    (-scores[ids[pair]], pos) for pos, pair in pairs if pair in ids
                ]
                if not candidates:
                    break
                rank, pos = min(candidates)
                self._next_merge[piece_id, step] = -rank
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            if len(symbols) > 1:
                del self.ids[piece]
        # A missing key gets index -1, which selects the trailing -inf sentinel.
        self._joins, self._join_scores = pd.Index(
            np.fromiter(merge_scores, np.int64)
        ), np.array([*merge_scores.values(), -np.inf])

    def _stable(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE builds each adjacent pair without merging across its boundary. Leftmost merges win ties."""
        is_stable = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = left * self.longest
        right = right * self.longest
        while len(pending):
            boundary_pairs = self._right_edge.take(
                left
            ) << _PIECE_BITS | self._left_edge.take(right)
            cross_scores = self._join_scores[self._joins.get_indexer(boundary_pairs)]
            left_scores = self._next_merge.take(left)
            right_scores = self._next_merge.take(right)
            crosses = (cross_scores > left_scores) & (cross_scores >= right_scores)
            is_stable[pending[crosses]] = False
            active = ~crosses & (np.maximum(left_scores, right_scores) > -np.inf)
            left_first = left_scores >= right_scores
            pending = pending[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return is_stable

    @cached_property
    def _memo(self) -> tuple[np.ndarray, np.ndarray]:
        """A direct-mapped cache of recently evaluated pairs and their weights, indexed by pair hash."""
        return np.full(2**_CACHE_BITS, -1), np.zeros(2**_CACHE_BITS, np.float32)

    def weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the transition weight from each of ``prev_pieces`` to the corresponding entry of ``pieces``."""
        if not self._merges:
            return self._scores[pieces]
        pairs = prev_pieces.astype(np.int64) << _PIECE_BITS | pieces
        slots = (pairs * _HASH_MULTIPLIER) >> (64 - _CACHE_BITS)
        cached_pairs, cached_weights = self._memo
        weights = cached_weights[slots]
        misses = np.flatnonzero(cached_pairs[slots] != pairs)
        if len(misses):
            codes, unique_pairs = pd.factorize(pairs[misses])
            is_stable = self._stable(
                unique_pairs >> _PIECE_BITS, unique_pairs % 2**_PIECE_BITS
            )
            weights[misses] = np.where(is_stable, 0.0, -np.inf)[codes]
            cached_pairs[slots[misses]] = pairs[misses]
            inserted = misses[cached_pairs[slots[misses]] == pairs[misses]]
            cached_weights[slots[inserted]] = weights[inserted]
        return weights

    def forward(
        self, strings: Sequence[str], prev_pieces: np.ndarray | None = None
    ) -> ViterbiPaths:
        """Run the Viterbi forward pass from ``prev_pieces``, advancing all strings one character at a time."""
        code_points = np.frombuffer(
            "\0".join([*strings, ""]).encode("utf-32-le"), "<i4"
        )
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        offsets = sizes_to_offsets(sizes + 1)[:-1]
        weights = np.full(len(code_points), -np.inf)
        last_pieces = np.full(len(code_points), self.unknown, np.int32)
        weights[offsets], last_pieces[offsets] = 0.0, (
            self.unknown if prev_pieces is None else prev_pieces
        )
        is_end = np.zeros(len(code_points), bool)
        is_end[offsets + sizes] = True

        # Each partial match tracks its start cell (``origins``), current cell (``cells``) and trie node (``nodes``).
        cursors = offsets[sizes > 0]
        origins = cells = nodes = np.zeros(0, np.int64)
        while len(cursors):
            num_partial = len(nodes)
            reachable = cursors[weights[cursors] > -np.inf]
            origins = np.concatenate([origins, reachable])
            cells = np.concatenate([cells, reachable])
            nodes = np.concatenate([nodes, np.full(len(reachable), -1)])
            nodes = self._trie.get_indexer(
                nodes << _CHARACTER_BITS | code_points[cells]
            )
            cells = cells + 1
            pieces = self._node_pieces[nodes]
            single_char_pieces = pieces[num_partial:]
            single_char_pieces[single_char_pieces < 0] = self.unknown
            arcs = np.flatnonzero(pieces >= 0)
            starts = origins[arcs]
            ends = cells[arcs]
            pieces = pieces[arcs]
            path_weights = weights[starts] + self.weights(last_pieces[starts], pieces)
            np.maximum.at(weights, ends, path_weights)
            is_best = path_weights == weights[ends]
            last_pieces[ends[is_best]] = pieces[is_best]
            active = np.flatnonzero((nodes >= 0) & ~is_end[cells])
            origins = origins[active]
            cells = cells[active]
            nodes = nodes[active]
            cursors = cursors[~is_end[cursors + 1]] + 1
        return ViterbiPaths(offsets, sizes, weights, last_pieces)

    def segment(
        self, strings: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the best paths as flattened piece ids, per-string offsets and each piece's end within its string."""
        paths = self.forward(strings)
        on_path = np.zeros(len(paths.last), bool)
        cells = paths.heads + paths.sizes
        starts = paths.heads
        while (active := cells > starts).any():
            cells, starts = cells[active], starts[active]
            on_path[cells] = True
            cells = cells - self._lengths[paths.last[cells]]
        ends = np.flatnonzero(on_path)
        offsets = np.append(np.searchsorted(ends, paths.heads), len(ends))
        return (
            paths.last[ends],
            offsets,
            ends - np.repeat(paths.heads, np.diff(offsets)),
        )

    def arcs_over(self, text: str, pos: int) -> list[tuple[int, int, int]]:
        """Return ``(start, end, piece_id)`` for every arc covering ``text[pos]``. Each path uses exactly one."""
        spans = (
            (start, end)
            for start in range(max(pos - self.longest + 1, 0), pos + 1)
            for end in range(pos + 1, min(start + self.longest, len(text)) + 1)
        )
        arcs = [
            (start, end, self.ids[text[start:end]])
            for start, end in spans
            if text[start:end] in self.ids
        ]
        return arcs if text[pos] in self.ids else [*arcs, (pos, pos + 1, self.unknown)]
