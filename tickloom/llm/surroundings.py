"""Determine exactly whether a seed shared by two texts lies in a passage, using its context in both.

A passage has at least ``min_words`` words, at most ``1 - min_identity`` edits per word, and matching words at both ends.
A long passage can be split at a matching word into two parts, one of which still meets the identity threshold. Every
passage therefore contains one of bounded length, so a bounded context window around a seed is enough to detect it.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.chaining import Alignment, Anchor

# Padding sentinels. Word codes are odd, so these never match anything in the other text.
NO_WORD, NO_OWN_WORD = 0, 2

_ROWS_PER_BATCH = 1_024
_PAIRS_PER_BATCH = 2**16
_WORD_BUCKETS = 2**12
_STEP_WORDS = 5


class Surroundings:
    """Search bounds derived from the passage definition, and the seed-and-extend alignment that uses them."""

    def __init__(
        self, min_words: int, min_identity: float, max_words: int | None = None
    ):
        self.min_words = min_words
        self.edit_cost = round(1 / max(1 - min_identity, 1e-9), 9)
        max_words = max(
            max_words or int(2 * (min_words - 1) / min_identity + 1e-9), min_words
        )
        self.min_identity = min_identity
        self.longest = max_words
        self._edits = {
            size: int(size / self.edit_cost) for size in range(min_words, max_words + 1)
        }
        self.most_edits = self._edits[max_words]
        # Any distribution of edits leaves at least this many consecutive matching words.
        self.seed_words = max(
            min(size // (edits + 1) for size, edits in self._edits.items()), 1
        )
        self._reach = max_words - self.seed_words
        self.margin = self._reach + self.most_edits
        self.width = 2 * self.margin + self.seed_words
        # Every passage shares at least this many seeds with its source.
        self.least_seeds = max(
            min(
                size + 1 - self.seed_words * (edits + 1)
                for size, edits in self._edits.items()
            ),
            1,
        )

    def of_one_run(self) -> "Surroundings":
        """Return tighter bounds for a passage whose seeds are all in one run, since its outer runs can be dropped."""
        max_words = int(
            (self.min_words + self.seed_words - 2) / self.min_identity + 1e-9
        )
        return Surroundings(self.min_words, self.min_identity, max_words)

    def crowded(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask of the shared seeds in regions dense enough to form a passage. ``positions`` must be ascending."""
        min_density = 1 - self.seed_words / self.edit_cost
        min_seeds = self.least_seeds
        coverage_deltas = np.zeros(len(positions) + 1, np.int64)
        for count in range(
            min_seeds,
            min(
                min_seeds + math.ceil(min_density * (self.margin + self.seed_words)),
                len(positions),
            )
            + 1,
        ):
            spans = (
                positions[count - 1 :]
                - positions[: len(positions) - count + 1]
                + self.seed_words
            )
            is_dense = spans * min_density <= count + self.seed_words - 1 + 1e-6
            coverage_deltas[: len(is_dense)] += is_dense
            coverage_deltas[count:] -= is_dense
        return np.cumsum(coverage_deltas[:-1]) > 0

    def around(
        self, hashes: np.ndarray, positions: np.ndarray | Sequence[int]
    ) -> np.ndarray:
        """Return one row of word codes per seed position, covering the seed and both of its margins."""
        codes = np.full(len(hashes) + self.width, NO_WORD, np.uint32)
        codes[self.margin : self.margin + len(hashes)] = hashes.astype(np.uint32) | 1
        return sliding_window_view(codes, self.width)[positions]

    def _sides(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right margins, each ordered outward from the seed."""
        return (
            windows[:, : self.margin][:, ::-1],
            windows[:, self.margin + self.seed_words :],
        )

    def _endings(
        self, target: np.ndarray, source: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield banded edit distances per diagonal and pair, for extensions of 0, 1, 2, ... words that end on a match.

        Pairs that exceed the edit budget are pruned, so each item starts with the indices of the remaining pairs.
        """
        max_edits = self.most_edits
        dtype = np.min_scalar_type(-4 * self.most_edits - 2 * _STEP_WORDS)
        target = np.ascontiguousarray(
            np.where(target == NO_WORD, NO_OWN_WORD, target).T
        )
        source = np.ascontiguousarray(
            np.vstack([np.full((max_edits, len(source)), NO_WORD, np.uint32), source.T])
        )
        shifts = np.arange(-max_edits, max_edits + 1, dtype=dtype)[:, None]
        over_budget = dtype.type(max_edits + 1)
        row, pairs = np.repeat(
            np.where(shifts < 0, over_budget, shifts), target.shape[1], axis=1
        ), np.arange(target.shape[1])
        yield pairs, row
        for n_words in range(1, self._reach + 1):
            mismatches, target, source = (
                (source[: len(shifts)] != target[0]).view(np.int8),
                target[1:],
                source[1:],
            )
            yield pairs, np.maximum(row, mismatches * over_budget)
            row, prev_row = row + mismatches, row
            np.minimum(row[:-1], prev_row[1:] + 1, out=row[:-1])
            for gap in (2**power for power in range(max_edits.bit_length())):
                np.minimum(row[gap:], row[:-gap] + gap, out=row[gap:])
            if n_words % _STEP_WORDS == 0:
                row = np.minimum(row, np.full_like(row, over_budget))
                active = np.flatnonzero(row.min(axis=0) <= max_edits)
                if not len(active):
                    return
                if 3 * len(active) < 2 * len(pairs):
                    pairs, row, target, source = (
                        array.take(active, axis=-1)
                        for array in (pairs, row, target, source)
                    )

    def _scores(self, target: np.ndarray, source: np.ndarray) -> np.ndarray:
        """Return each pair's score for every extension length within a margin."""
        edits = np.full((self._reach + 1, len(target)), self.most_edits + 1, np.int16)
        for n_words, (pairs, distances) in enumerate(self._endings(target, source)):
            edits[n_words, pairs] = distances.min(axis=0)
        edits = edits[: n_words + 1]
        return np.where(
            edits > self.most_edits,
            -np.inf,
            np.arange(len(edits))[:, None] - self.edit_cost * edits,
        )

    def _holds_its_own(
        self,
        source_masks: np.ndarray,
        target_buckets: np.ndarray,
        zone_bits: np.ndarray,
    ) -> np.ndarray:
        """Check, for each target and source pair, whether some target span has few enough words missing from the source."""
        cost = min(int(self.edit_cost), self.width)
        min_steps = (self.min_words + 1) // _STEP_WORDS - 1
        score = np.zeros(
            (target_buckets.shape[1], source_masks.shape[1]),
            np.min_scalar_type(-2 * cost * self.width),
        )
        prefix_mins = [score]
        best_score = np.full_like(score, -cost * self.width)
        # Words are processed in fixed steps, so a span may include almost one extra step at either end.
        for start in range(0, len(target_buckets) - _STEP_WORDS + 1, _STEP_WORDS):
            is_missing = (
                source_masks.take(target_buckets[start : start + _STEP_WORDS], axis=0)
                & zone_bits[start]
            ) == 0
            score = (
                score
                + _STEP_WORDS
                - is_missing.view(np.int8)
                .sum(axis=0, dtype=np.int8)
                .astype(score.dtype)
                * cost
            )
            prefix_mins.append(
                np.minimum(prefix_mins[-1], score)
                if start < self._reach
                else prefix_mins[-1]
            )
            if (
                start + 2 * _STEP_WORDS > self._reach + self.seed_words
                and len(prefix_mins) > min_steps
            ):
                np.maximum(
                    best_score, score - prefix_mins[-1 - min_steps], out=best_score
                )
        max_missing = len(target_buckets) - min(
            size - edits for size, edits in self._edits.items()
        )
        return (best_score >= -2 * (_STEP_WORDS - 1)) & (
            score >= start + _STEP_WORDS - cost * max_missing
        )

    def screen(
        self,
        target: np.ndarray,
        source: np.ndarray,
        target_pos: np.ndarray,
        source_pos: np.ndarray,
    ) -> np.ndarray:
        """Prefilter all target and source pairs with a coarser ``may_align``, using bitmasks of each source word's zones."""
        is_candidate = np.ones((len(target_pos), len(source_pos)), bool)
        offsets = np.arange(-self._reach, self.longest)
        if self.min_words < 2 * _STEP_WORDS:
            return is_candidate
        zone_bits = (
            1
            << np.arange(len(offsets)) // _STEP_WORDS * _STEP_WORDS * 8 // len(offsets)
        ).astype(np.uint8)
        band = sliding_window_view(
            np.pad(zone_bits, 2 * self.most_edits), 2 * self.most_edits + 1
        )
        band_masks = np.bitwise_or.reduce(band, axis=1)
        target_buckets = (target[target_pos + offsets[:, None]] >> 1) % _WORD_BUCKETS
        for batch_start in range(0, len(source_pos), _ROWS_PER_BATCH):
            columns = slice(batch_start, batch_start + _ROWS_PER_BATCH)
            source_windows = sliding_window_view(source, self.width)[
                source_pos[columns] - self.margin
            ]
            flat_indices = (source_windows.T >> 1 & _WORD_BUCKETS - 1) * len(
                source_windows
            ) + np.arange(len(source_windows))
            source_masks = np.zeros((_WORD_BUCKETS, len(source_windows)), np.uint8)
            for bits in np.unique(band_masks):
                source_masks.ravel()[flat_indices[band_masks == bits]] |= bits
            for rows in np.array_split(
                np.arange(len(target_pos)),
                math.ceil(len(target_pos) * len(source_windows) / _PAIRS_PER_BATCH),
            ):
                is_candidate[rows, columns] = self._holds_its_own(
                    source_masks, target_buckets[:, rows], zone_bits
                )
        return is_candidate

    def may_align(
        self,
        target: np.ndarray,
        source: np.ndarray,
        target_pos: np.ndarray,
        source_pos: np.ndarray,
    ) -> np.ndarray:
        """Prefilter seeds with a cheap lower bound: a word costs an edit if it matches on no diagonal within the band."""
        target_windows, source_windows = (
            sliding_window_view(codes, self.width) for codes in (target, source)
        )
        min_size_by_edits = {
            edits: size for size, edits in reversed(self._edits.items())
        }
        is_candidate = np.zeros(len(target_pos), bool)
        offsets = np.arange(self.width) - self.margin
        covers_seed = {
            size: np.tile(
                (offsets <= 0) & (offsets + size >= self.seed_words),
                min(len(target_pos), _ROWS_PER_BATCH),
            )
            for size in min_size_by_edits.values()
        }
        for batch_start in range(0, len(target_pos), _ROWS_PER_BATCH):
            rows = slice(batch_start, batch_start + _ROWS_PER_BATCH)
            # Rows are concatenated and counts may overflow, which can only cause false positives.
            target_flat = target_windows[target_pos[rows] - self.margin].ravel()
            source_flat = source_windows[source_pos[rows] - self.margin].ravel()
            is_missing = target_flat != source_flat
            within_budget = np.zeros(len(target_flat), bool)
            for shift in range(1, self.most_edits + 1):
                is_missing[shift:] &= target_flat[shift:] != source_flat[:-shift]
                is_missing[:-shift] &= target_flat[:-shift] != source_flat[shift:]
            missing_counts = np.cumsum(
                np.append(False, is_missing).view(np.uint8), dtype=np.uint8
            )
            for edits, size in min_size_by_edits.items():
                starts = slice(len(missing_counts) - size)
                within_budget[starts] |= (
                    missing_counts[size:] - missing_counts[starts] <= edits
                ) & covers_seed[size][starts]
            is_candidate[rows] = within_budget.reshape(-1, self.width).any(axis=1)
        return is_candidate

    def align(
        self,
        target: np.ndarray,
        source: np.ndarray,
        target_pos: np.ndarray,
        source_pos: np.ndarray,
        length: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the exact-match runs that lie in a passage. Texts are word codes, with even codes as separators."""
        if not len(target_pos):
            return np.zeros(0, bool)

        def get_margin(codes: np.ndarray, starts: np.ndarray, step: int) -> np.ndarray:
            windows = sliding_window_view(codes, self.margin)[starts][:, ::step]
            is_separator = windows & 1 == 0
            sizes = np.where(
                is_separator.any(axis=1), is_separator.argmax(axis=1), self.margin
            )
            return windows * (np.arange(self.margin) < sizes[:, None])

        left_scores = self._scores(
            get_margin(target, target_pos - self.margin, -1),
            get_margin(source, source_pos - self.margin, -1),
        )
        right_scores = self._scores(
            get_margin(target, target_pos + length, 1),
            get_margin(source, source_pos + length, 1),
        )
        suffix_max = np.maximum.accumulate(
            np.vstack([right_scores, np.full(len(target_pos), -np.inf)])[::-1]
        )[::-1]
        min_right_words = np.clip(
            self.min_words - length - np.arange(len(left_scores))[:, None],
            0,
            len(right_scores),
        )
        return (
            left_scores + np.take_along_axis(suffix_max, min_right_words, axis=0)
        ).max(axis=0) + length >= 0

    def may_hold_passage(
        self, target: Sequence, source: Sequence, anchor: Anchor
    ) -> bool:
        """Prefilter an anchor with a cheap lower bound: only words missing from the source's margin cost an edit."""

        def score_margin(
            target_margin: Sequence, source_margin: Sequence
        ) -> np.ndarray:
            missing_counts = np.cumsum(
                [
                    False,
                    *map(
                        set(target_margin).difference(source_margin).__contains__,
                        target_margin,
                    ),
                ]
            )
            return np.arange(len(missing_counts)) - self.edit_cost * missing_counts

        def get_left_margin(text: Sequence, pos: int) -> Sequence:
            return text[max(pos - self.margin, 0) : pos][::-1]

        left_scores = score_margin(
            get_left_margin(target, anchor.at),
            get_left_margin(source, anchor.source_at),
        )
        right_scores = score_margin(
            *(
                text[end : end + self.margin]
                for text, end in ((target, anchor.end), (source, anchor.source_end))
            )
        )
        suffix_max = np.maximum.accumulate(np.append(right_scores, -np.inf)[::-1])[::-1]
        min_right_words = np.clip(
            self.min_words - anchor.length - np.arange(len(left_scores)),
            0,
            len(right_scores),
        )
        return (left_scores + suffix_max[min_right_words]).max() + anchor.length >= 0

    def passage_through(
        self, target: Sequence, source: Sequence, anchor: Anchor
    ) -> Alignment | None:
        """Return the best-scoring passage containing the anchor, if any, even if it needs score-lowering ends to qualify."""
        if not self.may_hold_passage(target, source, anchor):
            return None
        word_ids: dict = {}

        def encode_margins(text: Sequence, pos: int) -> tuple[np.ndarray, np.ndarray]:
            start = max(pos - self.margin, 0)
            context = text[start : pos + anchor.length + self.margin]
            codes = np.array(
                [2 * word_ids.setdefault(word, len(word_ids)) for word in context]
            )
            left, right = self._sides(
                self.around(
                    codes, [pos - start, pos - start + anchor.length - self.seed_words]
                )
            )
            return left[:1], right[1:]

        sides = list(
            zip(
                encode_margins(target, anchor.at),
                encode_margins(source, anchor.source_at),
            )
        )
        scores = (
            np.add.outer(*(self._scores(*side)[:, 0] for side in sides)) + anchor.length
        )
        scores[
            np.indices(scores.shape).sum(axis=0) + anchor.length < self.min_words
        ] = -np.inf
        if scores.max() < 0:
            return None
        n_left, n_right = divmod(int(scores.argmax()), scores.shape[1])
        distances = [
            list(self._endings(*side))[n_words][1]
            for side, n_words in zip(sides, (n_left, n_right))
        ]
        left_shift, right_shift = (
            int(row.argmin()) - self.most_edits for row in distances
        )
        source_span = (
            anchor.source_at - n_left - left_shift,
            anchor.source_end + n_right + right_shift,
        )
        return Alignment(
            anchor.at - n_left,
            anchor.end + n_right,
            *source_span,
            sum(int(row.min()) for row in distances),
        )
