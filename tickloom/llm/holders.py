"""Match seeds outside known passages against every earlier text that contains them.

A seed's first occurrence may be a short quote or a chance match, while a later text shares a whole passage. Ruling that
out requires comparing all pairs of texts that contain the seed, which is quadratic in the corpus size. The pairs are
never materialized: texts are encoded into shards of word codes, each task compares two shards at a time, and only
matches that align are emitted.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.corpus import DistinctTexts, broadcast_if_small
from tickloom.llm.surroundings import NO_OWN_WORD, NO_WORD, Surroundings
from tickloom.llm.words import (
    Words,
    sizes_to_offsets,
    iter_balanced_slices,
    ranges,
    rebatch_by_bytes,
)
from tickloom.session import store

SHEET_BYTES = 12 * 2**20

_SHARDS_PER_TASK = 8
_MATCHES_PER_BATCH = 2**19
_RUNS_PER_BATCH = 2**12
_WORDS_PER_BATCH = 2**17
_LONG_POSTING_LIST_SIZE = 32
_FILTER_SHIFT = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_INT64_LIST = pa.list_(pa.int64())
_SHARD_SCHEMA = pa.schema(
    {
        "keys": _INT64_LIST,
        "sizes": _INT64_LIST,
        "known": _INT64_LIST,
        "vocabulary": pa.binary(),
        "words": pa.binary(),
    }
)
_ANCHOR_SCHEMA = pa.schema(
    dict.fromkeys(("key", "source", "at", "source_at", "length"), pa.int64())
)


def _release_memory() -> None:
    """Return unused Arrow memory to the OS. Python workers outlive their tasks, and both pools would retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _batch_slices(size: int) -> Iterator[slice]:
    return (
        slice(start, min(start + _WORDS_PER_BATCH, size))
        for start in range(0, size, _WORDS_PER_BATCH)
    )


def _dictionary_encode(codes: np.ndarray) -> tuple[bytes, bytes]:
    """Encode word codes as a dictionary and compressed indices. Raw codes compress poorly, unlike the index bytes."""
    encoded = pa.array(codes).dictionary_encode()
    byte_planes = encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T
    return encoded.dictionary.to_numpy().tobytes(), zstandard.compress(
        byte_planes.tobytes(), 1
    )


def _dictionary_decode(row: pa.StructScalar, padding: int, sentinel: int) -> np.ndarray:
    """Decode a shard's word codes, adding ``padding`` sentinel values at each end."""
    vocabulary = np.frombuffer(row["vocabulary"].as_buffer(), np.uint32)
    byte_planes = np.frombuffer(
        zstandard.decompress(row["words"].as_buffer()), np.uint8
    ).reshape(4, -1)
    codes = np.full(byte_planes.shape[1] + 2 * padding, sentinel, np.uint32)
    for batch in _batch_slices(byte_planes.shape[1]):
        codes[padding:][batch] = vocabulary[
            np.column_stack(byte_planes[:, batch]).view(np.int32).ravel()
        ]
    return codes


def _encode_batch(batch: pa.RecordBatch, offset: int) -> tuple[np.ndarray, ...]:
    """Encode texts as shard columns, starting at word ``offset`` in the shard. Each text ends with a sentinel."""
    words = Words.of(pc.utf8_lower(batch["text"]))
    codes = np.insert(words.hashes().astype(np.uint32) | 1, words.bounds[1:], NO_WORD)
    starts = offset + sizes_to_offsets(words.counts + 1)
    spans = batch["known"].flatten().to_numpy() + np.repeat(
        starts[:-1], batch["known"].value_lengths().fill_null(0)
    )
    return batch["key"].to_numpy().copy(), words.counts + 1, spans, codes


def _build_shards(
    batches: Iterable[pa.RecordBatch], target_words: int
) -> Iterator[pa.RecordBatch]:
    def pack_shard(parts: list[tuple]) -> pa.RecordBatch:
        *list_columns, codes = map(np.concatenate, zip(*parts))
        return pa.record_batch(
            [[column] for column in (*list_columns, *_dictionary_encode(codes))],
            _SHARD_SCHEMA,
        )

    parts, size = [], 0
    for batch in rebatch_by_bytes(batches):
        parts.append(_encode_batch(batch, size))
        size += len(parts[-1][-1])
        if size >= target_words:
            yield pack_shard(parts)
            parts, size = [], 0
    if parts:
        yield pack_shard(parts)
    del parts
    _release_memory()


def _sort_by_seed(
    seeds: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort two parallel 32-bit arrays by seed, then by position."""
    rows = np.empty((len(seeds), 2), "<u4")
    rows[:, 1], rows[:, 0] = seeds, positions
    rows.view("<u8").ravel().sort()
    return rows[:, 1].copy(), rows[:, 0].astype(np.int32)


class _Shard:
    """Word ``codes`` of texts sorted by key, with a ``sentinel`` after each text and as padding at both ends."""

    def __init__(self, row: pa.StructScalar, context: Surroundings, sentinel: int):
        self.keys = row["keys"].values.to_numpy()
        self.starts = context.width + sizes_to_offsets(row["sizes"].values.to_numpy())
        self.known = context.width + row["known"].values.to_numpy().reshape(-1, 2)
        self.codes = _dictionary_decode(row, context.width, sentinel)
        self._seed_words = context.seed_words
        self.codes[self.starts[1:] - 1] = sentinel
        self.short_codes = self.codes.view(np.uint8)[1::4].copy()

    def seeds(self, positions: np.ndarray | slice) -> np.ndarray:
        """Return the hashes of the seeds that start at ``positions``."""
        seeds = self.codes[positions] * _HASH_MULTIPLIER
        for step in range(1, self._seed_words):
            seeds += self.codes[step:][positions]
            seeds *= _HASH_MULTIPLIER
        return seeds

    def place(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each shard position to its text's key and its word offset within that text."""
        text_idx = self.starts.searchsorted(positions, "right") - 1
        return self.keys.take(text_idx, mode="clip"), positions - self.starts[text_idx]


class _SeedIndex(_Shard):
    """A shard with an inverted index of seed positions. Most seeds occur once, so no per-seed metadata is stored."""

    def __init__(self, row: pa.StructScalar, context: Surroundings):
        super().__init__(row, context, NO_WORD)
        size = self.starts[-1] - self.starts[0]
        start = self.starts[0]
        rows = np.empty((size, 2), "<u4")
        bitmap = np.zeros(2 ** (32 - _FILTER_SHIFT), bool)
        for batch in _batch_slices(size):
            rows[batch, 0] = np.arange(start + batch.start, start + batch.stop)
            rows[batch, 1] = self.seeds(slice(start + batch.start, start + batch.stop))
            bitmap[rows[batch, 1] >> _FILTER_SHIFT] = True
        self._filter = np.packbits(bitmap, bitorder="little")
        del bitmap
        rows.view("<u8").ravel().sort()
        self._sorted = rows[:, 1].copy()
        self._positions = rows[:, 0].astype(np.int32)
        del rows
        # In boilerplate, most occurrences of a seed follow the same word. The exceptions get a second posting list.
        outliers = []
        for batch in _batch_slices(size):
            typical_prev = self._usual(*self._lists(self._sorted[batch]))
            outliers.append(
                batch.start
                + np.flatnonzero(self.codes[self._positions[batch] - 1] != typical_prev)
            )
        self._unusual = np.concatenate(outliers)
        self._positions = np.append(self._positions, self._positions[self._unusual])
        text_idx = np.arange(len(self.keys), dtype=np.min_scalar_type(-len(self.keys)))
        self.owners = np.repeat(text_idx, np.diff(self.starts[1:], prepend=0))

    def _lists(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each seed's posting list."""
        return self._sorted.searchsorted(seeds), self._sorted.searchsorted(
            seeds, "right"
        )

    def _usual(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.codes[self._positions[(starts + ends) // 2] - 1]

    def _limits(self, query: _Shard, pos: np.ndarray) -> np.ndarray:
        """For each query position, return the offset in this shard where the texts with smaller keys end."""
        return self.starts[self.keys.searchsorted(query.place(pos)[0])]

    def held(self, query: _Shard, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the query positions selected by ``mask`` whose seeds occur in an earlier text in this shard.

        Returns the sorted positions and the start and end offsets of their posting lists.
        """
        hits = []
        for batch in _batch_slices(query.starts[-1]):
            seeds = query.seeds(batch)
            filter_bits = self._filter[seeds >> _FILTER_SHIFT + 3] >> (
                seeds >> _FILTER_SHIFT & 7
            ).astype(np.uint8)
            pos = np.flatnonzero(filter_bits & mask[batch])
            seeds, pos = _sort_by_seed(seeds[pos], pos + batch.start)
            starts = np.minimum(self._sorted.searchsorted(seeds), len(self._sorted) - 1)
            is_hit = (self._sorted[starts] == seeds) & (
                self._positions[starts] < self._limits(query, pos)
            )
            hits.append(
                np.array([pos[is_hit], *self._lists(seeds[is_hit])], np.int32)[
                    :, np.argsort(pos[is_hit])
                ]
            )
        hits = np.concatenate(hits, axis=1)
        return hits[0].astype(np.int64), hits[1:]

    def _listed(
        self,
        query: _Shard,
        pos: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        context: Surroundings,
    ) -> tuple:
        """Expand posting lists to (seed row, source position) pairs. Seeds sharing a long list are prefiltered in bulk."""
        list_keys = starts.astype(np.int64) << 32 | sizes
        long_rows = np.flatnonzero(sizes >= _LONG_POSTING_LIST_SIZE)
        long_rows = long_rows[np.argsort(list_keys[long_rows], kind="stable")]
        group_bounds = np.flatnonzero(
            np.diff(list_keys[long_rows], prepend=-1, append=-1)
        )
        use_prefilter = (np.diff(group_bounds) - 2) * sizes[
            long_rows[group_bounds[:-1]]
        ] >= _LONG_POSTING_LIST_SIZE**2
        is_unfiltered, pairs = np.ones(len(pos), bool), []
        for group_start, group_end in zip(
            group_bounds[:-1][use_prefilter], group_bounds[1:][use_prefilter]
        ):
            rows = long_rows[group_start:group_end]
            source_pos = self._positions[starts[rows[0]] :][: sizes[rows[0]]]
            query_idx, source_idx = np.nonzero(
                context.screen(query.codes, self.codes, pos[rows], source_pos)
            )
            is_unfiltered[rows] = False
            pairs.append((rows[query_idx], source_pos[source_idx]))
        rows = np.flatnonzero(is_unfiltered)
        pairs.append(
            (
                np.repeat(rows, sizes[rows]),
                self._positions[ranges(starts[rows], sizes[rows])],
            )
        )
        return tuple(np.concatenate(side, dtype=np.int64) for side in zip(*pairs))

    def matches(
        self,
        query: _Shard,
        pos: np.ndarray,
        bounds: np.ndarray,
        extends_prev: np.ndarray,
        context: Surroundings,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query and source positions where the seeds at ``pos`` start a run of matching words.

        Batches overlap by one passage length. A seed flagged in ``extends_prev`` continues the previous seed, so it
        does not start a run where the source also matches that previous seed.
        """
        has_typical_prev = extends_prev & (query.codes[pos - 1] == self._usual(*bounds))
        starts, ends = np.where(
            has_typical_prev,
            len(self._sorted) + self._unusual.searchsorted(bounds),
            bounds,
        )
        pos, extends_prev, starts, sizes = (
            col[ends > starts] for col in (pos, extends_prev, starts, ends - starts)
        )
        limits = self._limits(query, pos)
        prev_codes = np.where(extends_prev, query.codes[pos - 1], NO_OWN_WORD)
        for rows in iter_balanced_slices(sizes, _MATCHES_PER_BATCH):
            rows = slice(
                rows.start,
                pos.searchsorted(pos[rows.stop - 1] + context.longest, "right"),
            )
            seeds, source_pos = self._listed(
                query, pos[rows], starts[rows], sizes[rows], context
            )
            is_run_start = (source_pos < limits[rows][seeds]) & (
                self.codes[source_pos - 1] != prev_codes[rows][seeds]
            )
            yield pos[rows][seeds[is_run_start]], source_pos[is_run_start]


def _outside_spans_mask(
    spans: np.ndarray, size: int, trim_start: int, trim_end: int
) -> np.ndarray:
    """Return a mask of the positions outside all spans, after trimming ``trim_start`` and ``trim_end`` words off each."""
    outside = np.ones(size, bool)
    outside[
        ranges(
            spans[:, 0] + trim_start,
            np.maximum(spans[:, 1] - spans[:, 0] - trim_start - trim_end, 0),
        )
    ] = False
    return outside


def _rows_with_neighbours(
    groups: np.ndarray, values: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indices of rows whose value is within ``max_distance`` of another in the same group."""
    sort_keys = (groups.astype(np.int64) << 32) + values
    order = np.argsort(sort_keys)
    is_close = np.diff(sort_keys[order], prepend=-(2**62), append=2**62) <= max_distance
    return order[is_close[1:] | is_close[:-1]]


def _chainable_runs(
    pos: np.ndarray,
    source_pos: np.ndarray,
    source_ids: np.ndarray,
    context: Surroundings,
) -> np.ndarray:
    """Return the indices of runs close enough to another run, in both position and diagonal, to share a passage."""
    rows = _rows_with_neighbours(source_ids, pos, context.longest)
    is_group_start = (np.diff(source_ids[rows], prepend=-1) != 0) | (
        np.diff(pos[rows], prepend=0) > context.longest
    )
    return rows[
        _rows_with_neighbours(
            np.cumsum(is_group_start), pos[rows] - source_pos[rows], context.most_edits
        )
    ]


def _find_anchors(
    query: _Shard, sources: _SeedIndex, context: Surroundings
) -> pa.RecordBatch:
    """Find exact-match runs within passages that together cover every passage seed that is not already known."""
    seed_overlap = context.seed_words - 1
    single_run_context = context.of_one_run()
    anchors = []
    is_uncovered = _outside_spans_mask(query.known, len(query.codes), 0, seed_overlap)
    hits, bounds = sources.held(
        query,
        _outside_spans_mask(
            query.known, len(query.codes), context.longest, context.longest
        ),
    )
    extends_prev = (np.diff(hits, prepend=0) == 1) & (
        is_uncovered[hits] <= is_uncovered[hits - 1]
    )
    query_windows, source_windows = (
        sliding_window_view(shard.codes, context.min_words + 1)
        for shard in (query, sources)
    )

    def verify_candidates(
        query_pos: np.ndarray, source_pos: np.ndarray, run_context: Surroundings
    ) -> None:
        # Each run needs only one source, so try the earliest sources first.
        rows = np.flatnonzero(is_uncovered[query_pos])
        rows = rows[np.argsort(source_pos[rows], kind="stable")]
        for offset in range(0, len(rows), _RUNS_PER_BATCH):
            starts = np.column_stack(
                [
                    side[rows[offset : offset + _RUNS_PER_BATCH]]
                    for side in (query_pos, source_pos)
                ]
            )
            mismatches = query_windows[starts[:, 0]] != source_windows[starts[:, 1]]
            mismatches[:, -1] = True
            runs = np.column_stack([starts, mismatches.argmax(axis=1)])
            runs = runs[
                (runs[:, 2] > seed_overlap)
                & (runs[:, 0] + runs[:, 2] > covered_end[runs[:, 0]])
            ]
            runs = runs[
                run_context.may_align(
                    query.short_codes, sources.short_codes, runs[:, 0], runs[:, 1]
                )
            ]
            runs = runs[
                run_context.may_align(
                    sources.short_codes, query.short_codes, runs[:, 1], runs[:, 0]
                )
            ]
            for start, source_start, length in runs[
                run_context.align(query.codes, sources.codes, *runs.T)
            ].tolist():
                if start + length > covered_end[start]:
                    np.maximum(
                        covered_end[start : start + length],
                        start + length,
                        out=covered_end[start : start + length],
                    )
                    anchors.append((start, source_start, length))

    covered_end = np.zeros(len(query.codes), np.int32)
    last_seed_offset = context.least_seeds - 1
    for query_pos, source_pos in sources.matches(
        query, hits, bounds, extends_prev, context
    ):
        chainable = _chainable_runs(
            query_pos, source_pos, sources.owners[source_pos], context
        )
        is_long = query.seeds(query_pos + last_seed_offset) == sources.seeds(
            source_pos + last_seed_offset
        )
        is_long[chainable] = False
        verify_candidates(query_pos[chainable], source_pos[chainable], context)
        verify_candidates(query_pos[is_long], source_pos[is_long], single_run_context)

    query_pos, source_pos, lengths = np.array(anchors, np.int64).reshape(-1, 3).T
    (keys, query_pos), (source_keys, source_pos) = query.place(
        query_pos
    ), sources.place(source_pos)
    return pa.record_batch(
        [keys, source_keys, query_pos, source_pos, lengths], _ANCHOR_SCHEMA
    )


def find_remaining_anchors(
    corpus: DistinctTexts, passages: DataFrame, context: Surroundings
) -> DataFrame:
    """Return ``key``, ``source`` and ``anchor`` for runs covering every passage seed outside the known ``passages``.

    ``passages`` has the columns ``key`` (of the text), ``first_word`` and ``n_words``, and must cover all exact repeats.
    """

    def compare_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources = None
        for batch in batches:
            for earlier, later in zip(batch["earlier"], batch["later"]):
                if sources is None or sources.keys[0] != earlier["keys"][0].as_py():
                    del sources
                    _release_memory()
                    sources = _SeedIndex(earlier, context)
                yield _find_anchors(
                    _Shard(later, context, NO_OWN_WORD), sources, context
                )
        del sources
        _release_memory()

    spans = passages.groupBy("key").agg(
        F.expr(
            "flatten(collect_list(array(first_word, first_word + n_words))) AS known"
        )
    )
    texts = corpus.texts.join(
        broadcast_if_small(store(spans), "64 + 8 * size(known)"), "key", "left"
    )
    num_partitions = corpus.total_bytes // SHEET_BYTES + 1
    target_words = SHEET_BYTES // 5
    sorted_texts = texts.repartitionByRange(num_partitions, "key").sortWithinPartitions(
        "key"
    )
    shards = store(
        sorted_texts.mapInArrow(
            lambda batches: _build_shards(batches, target_words),
            from_arrow_schema(_SHARD_SCHEMA),
        )
    )

    later = shards.selectExpr("struct(*) AS later").coalesce(
        math.ceil(num_partitions / _SHARDS_PER_TASK)
    )
    pairs = shards.selectExpr("struct(*) AS earlier").join(
        later.hint("shuffle_replicate_nl"),
        F.expr("earlier.keys[0] < element_at(later.keys, -1)"),
    )
    anchors = pairs.mapInArrow(compare_shards, from_arrow_schema(_ANCHOR_SCHEMA))
    earliest = anchors.groupBy("key", "at", "length").agg(
        F.expr("min(struct(source, source_at)) AS first")
    )
    return earliest.selectExpr(
        "key",
        "first.source",
        "array(int(at), int(first.source_at), int(length)) AS anchor",
    )
