"""Find passages that a document repeats, verbatim or with edits, from an earlier document.

1. Generate seeds: all word n-grams of a length short enough that every passage contains one. Join each seed to its
   first occurrence in the corpus, so text shared by many documents produces a star graph rather than all pairs.
2. If a text's seeds match several documents that each contain only part of it, combine those parts into longer seeds
   and join them the same way. These match the first document that contains the parts together.
3. Chain the matches between each pair of documents in order, with a gap penalty.
4. Fetch and align the words around each chain to find the passage boundaries and verify the match.
5. Match seeds not yet covered by a passage against all earlier documents that contain them (see ``holders``). Matches
   that lie in a passage are chained and aligned the same way, so the earlier steps save work without reducing recall.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.chaining import (
    Aligner,
    Anchor,
    collinear_chains,
    prune_redundant_anchors,
    merge_anchors,
)
from tickloom.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    DistinctTexts,
    broadcast_if_small,
    distinct_texts,
)
from tickloom.llm.holders import find_remaining_anchors
from tickloom.llm.seeds import find_anchors_and_long_seeds
from tickloom.llm.splice import replace_spans
from tickloom.llm.surroundings import Surroundings
from tickloom.llm.words import rebatch_by_bytes
from tickloom.operators.relational import skew_join
from tickloom.session import get_shuffle_partitions, store, store_result

_PAGE_WORDS = 128
_ANCHORS_TYPE = "ARRAY<ARRAY<INT>>"
_SPAN_COLUMNS = ("start", "end", "source_start", "source_end", "n_words", "edits")


@dataclass(frozen=True)
class PassageMatchConfig:
    """Match thresholds and search settings for repeated passage detection.

    A passage has at least ``min_words`` words and at most ``1 - min_identity`` edits per word, and it starts and ends
    with a word from its source. The seed length is derived from these two thresholds. ``gap_cost`` is the penalty for
    each word a chain skips, and alignment extension stops once the score falls ``max_drop`` below its best.
    """

    min_words: int = 50
    min_identity: float = 0.8
    gap_cost: float = 0.1
    max_drop: float = 30.0

    @cached_property
    def near(self) -> Surroundings:
        """Search bounds derived from ``min_words`` and ``min_identity``."""
        return Surroundings(self.min_words, self.min_identity)


def _group_anchors_by_pair(anchors: DataFrame) -> DataFrame:
    pairs = anchors.repartition(
        get_shuffle_partitions(anchors.sparkSession), "key", "source"
    ).groupBy("key", "source")
    return pairs.agg(F.collect_list("anchor").alias("anchors"))


def _find_candidate_pairs(
    corpus: DistinctTexts, matching: PassageMatchConfig
) -> DataFrame:
    """Return ``key``, ``source`` and ``anchors`` for pairs whose short and long seeds match at least ``min_words``.

    Most other pairs share only a line. The exhaustive search in ``holders`` resolves them without fetching their words.
    """
    anchors_and_seeds = store_result(
        lambda: find_anchors_and_long_seeds(corpus, matching.near)
    )
    seeds = anchors_and_seeds.filter("seed IS NOT NULL").drop("source")
    first_occurrences = seeds.groupBy("seed").agg(
        F.expr("min(key) AS source"),
        F.expr("min_by(source_at, key) AS source_at"),
        F.expr("max(key) AS last"),
    )
    seed_matches = skew_join(
        seeds.drop("source_at"), first_occurrences.filter("source < last"), ["seed"]
    ).filter("key != source")
    # Matches on the same diagonal overlap if they start less than their length apart. Merge them so that a long repeat
    # is collected as only a few anchors.
    merged_anchors = seed_matches.groupBy(
        "key", "source", F.expr("at - source_at"), "length", F.expr("at DIV length")
    ).agg(
        F.expr("array(min(at), min(source_at), max(at) - min(at) + length) AS anchor")
    )
    direct_anchors = anchors_and_seeds.filter("seed IS NULL").selectExpr(
        "key", "source", "array(at, source_at, length) AS anchor"
    )
    matched_words = F.aggregate(
        "anchors", F.lit(0).cast("long"), lambda acc, anchor: acc + anchor[2]
    )
    return _group_anchors_by_pair(
        direct_anchors.union(merged_anchors.select(*direct_anchors.columns))
    ).filter(matched_words >= matching.min_words)


def _build_anchor_chains(pairs: DataFrame, matching: PassageMatchConfig) -> DataFrame:
    """Return one row per collinear chain with its ``key``, ``source``, ``chain`` id and ``anchors``."""

    def chain_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, chain_ids, chains = [], [], []
            for row_index, matches in enumerate(batch["anchors"]):
                merged = merge_anchors(
                    matches.values.flatten().to_numpy().reshape(-1, 3)
                )
                anchors = prune_redundant_anchors(merged, matching.min_words)
                overlap = matching.near.seed_words - 1
                for chain_id, chain in enumerate(
                    collinear_chains(anchors, matching.gap_cost, overlap)
                ):
                    row_indices.append(row_index)
                    chain_ids.append(chain_id)
                    chains.append(chain)
            pairs = batch.select(["key", "source"]).take(
                pa.array(row_indices, pa.int64())
            )
            with_chain_ids = pairs.append_column(
                "chain", pa.array(chain_ids, pa.int32())
            )
            yield with_chain_ids.append_column(
                "anchors", pa.array(chains, pa.list_(pa.list_(pa.int32())))
            )

    return pairs.mapInArrow(
        chain_batches, f"key BIGINT, source BIGINT, chain INT, anchors {_ANCHORS_TYPE}"
    )


def _extract_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the requested ``pages`` of each text with their starting offsets in code points."""
    page_pattern = re.compile(rf"(?:{WORD_PATTERN}[\x20\x09-\x0D]*){{1,{_PAGE_WORDS}}}")
    schema = pa.schema(
        {
            "holder": pa.int64(),
            "page": pa.int64(),
            "offset": pa.int64(),
            "text": pa.string(),
        }
    )
    for batch in rebatch_by_bytes(batches):
        pages = []
        for row in batch.to_pylist():
            matches = list(page_pattern.finditer(row["text"]))
            pages += [
                (row["holder"], n, matches[n].start(), matches[n][0])
                for n in row["pages"]
                if n < len(matches)
            ]
        yield pa.record_batch([list(column) for column in zip(*pages)], schema)


def _with_excerpts(chains: DataFrame, corpus: DistinctTexts, margin: int) -> DataFrame:
    """Add the ``pages`` of both texts that lie within ``margin`` words of each chain. Other pages are not shuffled."""

    def build_page_range_expr(key_col: str, position_field: int) -> str:
        first_word = f"greatest(anchors[0][{position_field}] - {margin}, 0)"
        last_word = f"(element_at(anchors, -1)[{position_field}] + element_at(anchors, -1)[2] + {margin})"
        return f"{key_col}, sequence({first_word} DIV {_PAGE_WORDS}, {last_word} DIV {_PAGE_WORDS})"

    chain_keys = ("key", "source", "chain")
    page_ranges = chains.selectExpr(
        *chain_keys,
        f"stack(2, {build_page_range_expr('key', 0)}, {build_page_range_expr('source', 1)}) AS (holder, pages)",
    )
    requested_pages = page_ranges.selectExpr(
        *chain_keys, "holder", "explode(pages) AS page"
    )
    pages_by_text = store(
        requested_pages.groupBy("holder").agg(F.collect_set("page").alias("pages"))
    )
    texts = corpus.documents.selectExpr("key AS holder", "text")
    requested_texts = texts.join(
        broadcast_if_small(pages_by_text, "64 + 8 * size(pages)"), "holder"
    )
    pages = requested_texts.mapInArrow(
        _extract_pages, "holder BIGINT, page BIGINT, offset BIGINT, text STRING"
    )
    sorted_pages = F.array_sort(
        F.collect_list(F.struct("holder", "page", "offset", "text"))
    )
    excerpts = (
        skew_join(requested_pages, pages, ["holder", "page"])
        .groupBy(*chain_keys)
        .agg(sorted_pages.alias("pages"))
    )
    return excerpts.join(chains.hint("merge"), list(chain_keys))


class _Excerpt:
    """The consecutive pages of text fetched for one side of a chain."""

    def __init__(self, chain: dict, side: str):
        pages = [page for page in chain["pages"] if page["holder"] == chain[side]]
        self._text = "".join(page["text"] for page in pages)
        self._offset = pages[0]["offset"]
        self.first_word = pages[0]["page"] * _PAGE_WORDS
        self.words = (
            pc.utf8_lower(pa.scalar(self._text, pa.string()))
            .as_buffer()
            .to_pybytes()
            .split()
        )

    def _before(self, word_index: int) -> bytes:
        text = self._text.encode()
        return text[
            : len(text) - sum(map(len, text.split(None, word_index)[word_index:]))
        ]

    def span(self, start: int, end: int) -> tuple[int, int]:
        """Convert a word range in the excerpt to code point offsets in the full text."""
        return self._offset + len(self._before(start).decode()), self._offset + len(
            self._before(end).rstrip().decode()
        )


def _align_chain(chain: dict, matching: PassageMatchConfig) -> Iterator[tuple]:
    """Align one chain and yield ``key``, ``source``, the ``_SPAN_COLUMNS`` and ``first_word`` for each passage."""
    target = _Excerpt(chain, "key")
    source = _Excerpt(chain, "source")
    anchors = [
        Anchor(target_pos - target.first_word, source_pos - source.first_word, length)
        for target_pos, source_pos, length in chain["anchors"]
    ]
    if len(anchors) == 1 and not matching.near.may_hold_passage(
        target.words, source.words, anchors[0]
    ):
        return
    aligner = Aligner(
        target.words, source.words, matching.min_identity, matching.max_drop
    )
    passages = [
        passage
        for passage in aligner.align(anchors)
        if passage.end - passage.start >= matching.min_words
    ]
    for anchor in anchors:
        if not any(
            passage.start <= anchor.at and anchor.end <= passage.end
            for passage in passages
        ):
            passages += filter(
                None,
                [matching.near.passage_through(target.words, source.words, anchor)],
            )
    for start, end, source_start, source_end, edits in passages:
        spans = (*target.span(start, end), *source.span(source_start, source_end))
        yield chain["key"], chain[
            "source"
        ], *spans, end - start, edits, target.first_word + start


def _extract_passages(
    find_matches: Callable[[], DataFrame],
    corpus: DistinctTexts,
    matching: PassageMatchConfig,
) -> DataFrame:
    """Chain and align the anchors from ``find_matches`` and return the resulting passages."""
    column_names = ["key", "source", *_SPAN_COLUMNS, "first_word"]

    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                batch.slice(row_index, 1).to_pylist()[0]
                for row_index in range(len(batch))
            )
            passages = np.array(
                [
                    passage
                    for chain in rows
                    for passage in _align_chain(chain, matching)
                ],
                np.int64,
            )
            yield pa.record_batch(
                list(passages.reshape(-1, len(column_names)).T), names=column_names
            )

    chains = store_result(lambda: _build_anchor_chains(find_matches(), matching))
    excerpts = _with_excerpts(chains, corpus, matching.near.margin)
    return excerpts.mapInArrow(
        align_batches, ", ".join(f"{name} BIGINT" for name in column_names)
    )


def _find_exact_copy_passages(corpus: DistinctTexts, min_words: int) -> DataFrame:
    """Return one full-text passage for each exact duplicate of an earlier text with at least ``min_words`` words."""
    duplicates = corpus.members.filter("key != representative").selectExpr(
        "key", "representative AS source"
    )
    texts = corpus.documents.select("key", "text").join(
        broadcast_if_small(duplicates), "key"
    )
    span_exprs = (
        "0",
        "length(text)",
        "0",
        "length(text)",
        f"regexp_count(text, r'{WORD_PATTERN}')",
        "0",
    )
    passages = texts.selectExpr(
        "key",
        "source",
        *(f"bigint({expr}) AS {name}" for name, expr in zip(_SPAN_COLUMNS, span_exprs)),
    )
    return store(passages).filter(F.col("n_words") >= min_words)


def find_repeated_passages(
    docs: DataFrame, matching: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return one row per passage that a document shares with a source document that has a lower id.

    Returns ``doc_id`` and ``source_doc_id``; ``start``, ``end``, ``source_start`` and ``source_end`` in code points,
    end-exclusive; ``n_words``; the alignment's ``edits``; ``identity``, defined as ``1 - edits / n_words``; and the
    document's ``text_hash``. Words are compared in lowercase. The passages cover every exact repeat of at least
    ``min_words`` words and every seed of an edited repeat, regardless of where the edits are or which other documents
    contain its seeds. Words beyond the outermost seeds may be omitted. Ruling out all other documents as sources takes
    time quadratic in the corpus size.

    A passage contained in another passage of the same document is dropped. Among identical spans, the one with the
    fewest edits and then the lowest source is kept. A first occurrence appears only as a source. Repeats within one
    document or between copies of a duplicated row are ignored, and null, empty and short texts have no passages.
    """
    corpus = distinct_texts(docs)
    initial_passages = store_result(
        lambda: _extract_passages(
            lambda: _find_candidate_pairs(corpus, matching), corpus, matching
        )
    )

    def find_remaining_matches() -> DataFrame:
        return _group_anchors_by_pair(
            find_remaining_anchors(corpus, initial_passages, matching.near)
        )

    aligned = initial_passages.union(
        store_result(
            lambda: _extract_passages(find_remaining_matches, corpus, matching)
        )
    ).drop("first_word")
    span_window = Window.partitionBy("key").orderBy(
        "start", F.desc("end"), "edits", "source", "source_start"
    )
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    outermost = (
        aligned.withColumn("covered", max_previous_end)
        .filter("covered IS NULL OR covered < end")
        .drop("covered")
    )
    passages = store(
        outermost.union(_find_exact_copy_passages(corpus, matching.min_words))
    )

    sources = corpus.members.selectExpr("key AS source", "doc_id AS source_doc_id")
    with_doc_ids = skew_join(passages, sources, ["source"]).join(
        corpus.members.select("key", *ROW_KEY).hint("merge"), "key"
    )
    return with_doc_ids.selectExpr(
        "doc_id",
        "source_doc_id",
        *_SPAN_COLUMNS,
        "1 - edits / n_words AS identity",
        "text_hash",
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return all documents with the spans from ``find_repeated_passages`` removed, leaving only first occurrences."""
    spans = passages.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return replace_spans(docs, spans, "")
