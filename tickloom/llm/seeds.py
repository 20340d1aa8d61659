"""Join each seed (word n-gram) to its first occurrence in the corpus, and keep the matches that may form passages.

There is one seed per word, so the join runs on compressed blocks (see ``tally``) and returns only positions.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.corpus import DistinctTexts
from tickloom.llm.surroundings import Surroundings
from tickloom.llm.tally import Combiner, KeyCounts, TotalsLookup, with_corpus_counts
from tickloom.llm.words import Words, distinct, mix_hashes, hash_windows

# Common phrases produce isolated matches throughout a text. This many close together in both texts is rarely chance.
_NUM_VOTES = 3
# Seeds are larger than their texts and are rewritten at each join level, so process them in rounds to limit disk usage.
_ROUNDS_BY_DEPTH = (1, 5, 9)
_MATCHES_SCHEMA = pa.schema(
    {"key": pa.int64(), "at": pa.int32(), "length": pa.int32()}
    | {"source": pa.int64(), "source_at": pa.int32(), "seed": pa.int64()}
)


def _merge_first_occurrences(places: np.ndarray, occurrences: np.ndarray) -> np.ndarray:
    """Return each seed's smallest text key and packed position: twice the position, plus one if other texts contain it."""
    counts = np.bincount(places)
    keys, packed_positions = np.full((2, len(counts)), np.iinfo(np.int64).max)
    np.minimum.at(keys, places, occurrences[:, 0])
    is_first = occurrences[:, 0] == keys[places]
    packed_positions[places[is_first]] = occurrences[:, 1][is_first]
    return np.column_stack([keys, packed_positions | (counts > 1)])


# A seed's first occurrence in a block is usually also its first in the corpus, so return their XOR, which is mostly zero.
_FIRST_OCCURRENCE_COMBINER = Combiner(_merge_first_occurrences, np.bitwise_xor, (2,))


def _flag_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always flagged."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def _is_within_spans(
    starts: np.ndarray, ends: np.ndarray, places: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the windows of ``length`` words, starting at ``places``, that fit within a single span."""
    order = np.argsort(starts)
    max_ends = np.maximum.accumulate(np.append(0, ends[order]))
    return max_ends[starts[order].searchsorted(places, "right")] >= places + length


class _BlockSeeds:
    """The seeds of a block, sorted by hash. ``positions`` index the words of its texts, concatenated in key order."""

    def __init__(self, block: pa.RecordBatch, seed_words: int):
        block = block.sort_by("key")
        self.keys = block["key"].to_numpy()
        self.words = Words.of(pc.utf8_lower(block["text"]))
        self.hashes, self.owners = (
            hash_windows(self.words.hashes(), seed_words),
            self.words.owners(),
        )
        valid_starts = np.flatnonzero(self.words.remaining() >= seed_words)
        self.positions = valid_starts[np.argsort(self.hashes[valid_starts])]
        self._sorted = self.hashes[self.positions]
        self._heads = np.flatnonzero(_flag_group_starts(self._sorted))

    def place(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each block position to its text key and its word offset within that text."""
        text_idx = self.owners[positions]
        return self.keys[text_idx], positions - self.words.bounds[text_idx]

    def tally(self) -> KeyCounts:
        """Return the distinct seeds and the first occurrence of each in this block."""
        first_pos, last_pos = (
            ufunc.reduceat(self.positions, self._heads)
            for ufunc in (np.minimum, np.maximum)
        )
        text_idx = self.owners[first_pos]
        packed_positions = 2 * (first_pos - self.words.bounds[text_idx]) + (
            last_pos >= self.words.bounds[text_idx + 1]
        )
        return self._sorted[self._heads], np.column_stack(
            [self.keys[text_idx], packed_positions]
        )

    def shared(
        self, xor_deltas: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions of seeds shared with another text, and the key and position of their first occurrence."""
        first_occurrences = self.tally()[1] ^ xor_deltas
        seed_idx = np.repeat(
            np.arange(len(first_occurrences)),
            np.diff(self._heads, append=len(self.positions)),
        )
        is_shared = (first_occurrences[:, 1] & 1).astype(bool)[seed_idx]
        keys, packed_positions = first_occurrences[seed_idx[is_shared]].T
        return self.positions[is_shared], keys, packed_positions >> 1


@dataclass(frozen=True)
class _Matches:
    """Spans of a block that exactly match an earlier text, ordered by ``lane`` (group ID) and then by position."""

    lane: np.ndarray
    start: np.ndarray
    end: np.ndarray
    source: np.ndarray
    source_at: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> "_Matches":
        return _Matches(*(column[rows] for column in vars(self).values()))

    def without_inner_repeats(self, window_size: int) -> "_Matches":
        """Keep only the first and last match where a text repeats a seed at intervals below ``window_size`` words.

        The repeats all match the same source occurrence, each on a different diagonal, so they cannot be chained.
        """
        matches = self[np.lexsort((self.source_at << 32 | self.start, self.source))]
        is_group_start = _flag_group_starts(
            matches.lane, matches.source, matches.source_at
        )
        is_group_start[1:] |= np.diff(matches.start) >= window_size
        return matches[is_group_start | np.roll(is_group_start, -1)]

    def in_lanes(self, max_diagonal_gap: float) -> "_Matches":
        """Split per-text lanes, in any order, by source and by band of diagonals at most ``max_diagonal_gap`` apart."""
        matches = self[
            np.lexsort(
                (self.lane << 33 | self.start - self.source_at + 2**32, self.source)
            )
        ]
        is_group_start = _flag_group_starts(matches.lane, matches.source)
        is_group_start[1:] |= (
            np.diff(matches.start - matches.source_at) > max_diagonal_gap
        )
        matches = replace(matches, lane=np.cumsum(is_group_start))
        return matches[np.argsort(matches.lane << 32 | matches.start)]

    def voted(self, window_size: int, min_votes: int) -> "_Matches":
        """Keep clusters of at least ``min_votes`` matches within ``window_size`` words in the same lane."""
        sort_keys = self.lane << 32 | self.start
        starts = np.flatnonzero(
            sort_keys[min_votes - 1 :]
            - sort_keys[: max(len(sort_keys) - min_votes + 1, 0)]
            <= window_size
        )
        return self[distinct(starts[:, None] + np.arange(min_votes))]

    def merged(self) -> "_Matches":
        """Merge consecutive matches that overlap or are adjacent on the same diagonal."""
        is_group_start = _flag_group_starts(self.lane, self.start - self.source_at)
        is_group_start[1:] |= self.start[1:] > self.end[:-1]
        return replace(self[is_group_start], end=self.end[np.roll(is_group_start, -1)])

    def certain(
        self, aligner: Surroundings
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of merged matches that form passages even if every gap word is an edit, and the passage spans."""
        gaps = self.start[1:] - self.end[:-1]
        source_gaps = gaps - np.diff(self.start - self.source_at)
        edits = np.maximum(gaps, source_gaps) - np.minimum(
            np.minimum(gaps, source_gaps), 0
        )
        is_group_start = _flag_group_starts(self.lane)
        is_group_start[1:] |= (edits > aligner.seed_words) | (
            aligner.edit_cost * edits > np.diff(self.end)
        )
        starts = self.start[is_group_start]
        ends = self.end[np.roll(is_group_start, -1)]
        is_long = ends - starts >= aligner.min_words
        return is_long[np.cumsum(is_group_start) - 1], starts[is_long], ends[is_long]


def _hash_uncovered_windows(
    seeds: _BlockSeeds,
    shared_positions: np.ndarray,
    runs: _Matches,
    aligner: Surroundings,
) -> tuple:
    """Return the position and hash of each ``min_words`` window that has only shared seeds but lies in no single run.

    This catches any exact duplicate that the runs miss, along with its first occurrence.
    """
    shared_positions = np.sort(shared_positions)
    last_offset = aligner.min_words - aligner.seed_words
    starts = shared_positions[: max(len(shared_positions) - last_offset, 0)]
    starts = starts[shared_positions[last_offset:] - starts == last_offset]
    starts = starts[~_is_within_spans(runs.start, runs.end, starts, aligner.min_words)]
    hashes = seeds.hashes[starts + last_offset]
    for offset in range(0, last_offset, aligner.seed_words):
        hashes = mix_hashes(hashes) + seeds.hashes[starts + offset]
    return starts, hashes


def _hash_junctions(
    seeds: _BlockSeeds, matches: _Matches, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each seed with the nearest different source on either side of it, and return the positions and hashes.

    A text that quotes only part of a passage lacks these junctions, and edits to the words in between do not affect them.
    """
    matches = matches[np.argsort(matches.start)]
    text_idx = seeds.owners[matches.start]
    is_group_start = _flag_group_starts(text_idx, matches.source)
    group_bounds = np.append(np.flatnonzero(is_group_start), len(is_group_start))
    group_ids = np.cumsum(is_group_start) - 1
    idx = np.tile(np.arange(len(is_group_start)), 2)
    other_idx = np.concatenate(
        [group_bounds[group_ids] - 1, group_bounds[group_ids + 1]]
    ).clip(0, len(is_group_start) - 1)
    is_near = (text_idx[idx] == text_idx[other_idx]) & (
        np.abs(matches.start[idx] - matches.start[other_idx]) <= max_distance
    )
    idx, other_idx = (
        rows[is_near & (group_ids[idx] != group_ids[other_idx])]
        for rows in (idx, other_idx)
    )
    return matches.start[idx], mix_hashes(
        seeds.hashes[matches.start[idx]] + (other_idx > idx)
    ) + matches.source[other_idx].view(np.uint64)


def _find_block_matches(
    block: pa.RecordBatch, xor_deltas: np.ndarray, aligner: Surroundings
) -> pa.Table:
    seeds = _BlockSeeds(block, aligner.seed_words)
    shared_positions, sources, source_at = seeds.shared(xor_deltas)
    matches = _Matches(
        seeds.owners[shared_positions],
        shared_positions,
        shared_positions + aligner.seed_words,
        sources,
        source_at,
    )
    matches = matches[sources < seeds.place(shared_positions)[0]].without_inner_repeats(
        aligner.min_words
    )
    matches = matches.in_lanes(aligner.min_words // aligner.edit_cost).voted(
        aligner.margin, min(_NUM_VOTES, aligner.least_seeds)
    )

    runs = matches.merged()
    is_confirmed, *passages = runs.certain(aligner)
    by_position = np.argsort(matches.start)
    dense_matches = matches[
        np.sort(by_position[aligner.crowded(matches.start[by_position])])
    ]
    unconfirmed = dense_matches[
        ~_is_within_spans(*passages, dense_matches.start, aligner.seed_words)
    ]

    def build_table(
        positions: np.ndarray, length: np.ndarray | int, **extra_columns: np.ndarray
    ) -> pa.Table:
        keys, offsets = seeds.place(positions)
        columns = {
            "key": keys,
            "at": offsets,
            "length": np.zeros_like(offsets) + length,
            **extra_columns,
        }
        return pa.table(
            {
                name: columns.get(name, pa.nulls(len(offsets)))
                for name in _MATCHES_SCHEMA.names
            }
        ).cast(_MATCHES_SCHEMA)

    def build_anchors(spans: _Matches) -> pa.Table:
        return build_table(
            spans.start,
            spans.end - spans.start,
            source=spans.source,
            source_at=spans.source_at,
        )

    def build_long_seeds(
        positions: np.ndarray, hashes: np.ndarray, length: int
    ) -> pa.Table:
        order = np.lexsort((positions, hashes))
        positions = positions[order]
        hashes = hashes[order]
        is_group_start = _flag_group_starts(hashes, seeds.owners[positions])
        _, first_offsets = seeds.place(
            positions[is_group_start][np.cumsum(is_group_start) - 1]
        )
        return build_table(
            positions, length, seed=hashes.view(np.int64), source_at=first_offsets
        )

    windows = build_long_seeds(
        *_hash_uncovered_windows(seeds, shared_positions, runs, aligner),
        aligner.min_words
    )
    junctions = build_long_seeds(
        *_hash_junctions(seeds, unconfirmed, aligner.min_words), aligner.seed_words
    )
    return pa.concat_tables(
        [
            build_anchors(runs[is_confirmed]),
            build_anchors(unconfirmed.merged()),
            windows,
            junctions,
        ]
    )


def find_anchors_and_long_seeds(
    corpus: DistinctTexts, aligner: Surroundings
) -> DataFrame:
    """Return anchors and long seeds, each a span of ``length`` words starting at offset ``at`` in the text ``key``.

    An anchor exactly matches the words at ``source_at`` in the earlier text ``source``. It is kept if its text has
    enough nearby matches to form a passage. A long seed has a ``seed`` hash and still needs to be joined to its first
    occurrence in the corpus; its ``source_at`` is its first offset within its own text.
    """

    def tally_seeds(block: pa.RecordBatch) -> KeyCounts:
        return _BlockSeeds(block, aligner.seed_words).tally()

    def find_matches(block: pa.RecordBatch, totals: TotalsLookup) -> pa.Table:
        return _find_block_matches(block, totals(0), aligner)

    schema = from_arrow_schema(_MATCHES_SCHEMA).toDDL()
    return with_corpus_counts(
        corpus.texts,
        corpus.total_bytes,
        [tally_seeds],
        find_matches,
        schema,
        turns_by_depth=_ROUNDS_BY_DEPTH,
        how=_FIRST_OCCURRENCE_COMBINER,
    )
