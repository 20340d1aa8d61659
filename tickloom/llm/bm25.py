"""BM25 over hashed terms, using corpus-wide statistics and a per-shard inverted index."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.llm.words import (
    ROW_BYTES,
    Words,
    sizes_to_offsets,
    mix_hashes,
    ranges,
    rebatch_by_bytes,
)
from tickloom.session import get_shuffle_partitions

# Terms are hashed to this many bits, so the document frequency table has a fixed size of 8 MB.
TERM_BITS = 20
K1, B = 1.2, 0.75

_TERMS = 2**TERM_BITS
_TERM_BYTES = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_COUNT_TABLE_SHARDS = 16
_COMMON_TERM_DIVISOR = 16


@dataclass(frozen=True)
class TermCounts:
    """Sparse term frequencies: ``terms[i]`` occurs ``counts[i]`` times in document ``owners[i]``.

    ``bounds`` holds the offsets of each document's entries.
    """

    owners: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "TermCounts":
        """Count terms (lowercased runs of letters and digits) per text. All non-ASCII characters count as letters."""
        words = Words.of(pc.utf8_lower(texts), _TERM_BYTES)
        terms = (words.hashes() >> np.uint64(64 - TERM_BITS)).view(np.int64)
        doc_term_keys, counts = np.unique(
            words.owners() << TERM_BITS | terms, return_counts=True
        )
        doc_indices = doc_term_keys >> TERM_BITS
        return cls(
            doc_indices,
            doc_term_keys % _TERMS,
            counts,
            np.searchsorted(doc_indices, np.arange(len(texts) + 1)),
            words.counts,
        )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequencies followed by its document, term and byte totals, sharded across rows."""
    count_table = np.zeros(_TERMS + 3, np.int64)
    for batch in rebatch_by_bytes(batches):
        term_counts = TermCounts.of(batch["text"])
        count_table += np.bincount(term_counts.terms, minlength=len(count_table))
        count_table[-3:] += (
            len(batch),
            term_counts.lengths.sum(),
            (pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES).sum(),
        )
    if count_table.any():
        shards = [
            shard.tobytes()
            for shard in np.array_split(count_table, _COUNT_TABLE_SHARDS)
        ]
        yield pa.record_batch(
            {"part": np.arange(_COUNT_TABLE_SHARDS), "counts": shards}
        )


def _sum_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        np.frombuffer(counts.as_buffer(), np.int64)
        for batch in batches
        for counts in batch["counts"]
    )
    yield pa.record_batch({"part": [key[0].as_py()], "counts": [total.tobytes()]})


@dataclass(frozen=True)
class CorpusStatistics:
    """The document frequency of each term, and the size of the corpus."""

    frequencies: np.ndarray
    texts: int
    total_terms: int
    total_bytes: int

    def weights(self, term_counts: TermCounts) -> np.ndarray:
        """Return each (document, term) entry's contribution to the BM25 score for a query containing that term."""
        doc_frequencies = self.frequencies[term_counts.terms].astype(np.float32)
        idf = np.log(
            np.float32(self.texts + 1) / (doc_frequencies + np.float32(0.5))
        ) + np.float32(1e-6)
        length_norm = K1 * (
            1 - B + B * term_counts.lengths * (self.texts / max(self.total_terms, 1))
        )
        tf = term_counts.counts.astype(np.float32)
        return (
            idf
            * tf
            * np.float32(K1 + 1)
            / (tf + length_norm.astype(np.float32)[term_counts.owners])
        )

    def key_terms(self, term_counts: TermCounts) -> np.ndarray:
        """Sample one term per document that also occurs in another document, or -1 if there is none.

        Sampling is weighted by BM25 and uses the same random value for a term in every document, as in weighted
        MinHash. The more weight two documents share, the more likely they are to sample the same term.
        """
        uniform_draws = (
            (
                mix_hashes(term_counts.terms.view(np.uint64) + np.uint64(1))
                >> np.uint64(41)
            ).astype(np.float32)
            + 0.5
        ) / 2**23
        priorities = (
            (-np.log(uniform_draws) / self.weights(term_counts))
            .view(np.int32)
            .astype(np.int64)
        )
        sentinel = np.iinfo(np.int64).max
        sort_keys = np.where(
            self.frequencies[term_counts.terms] > 1,
            priorities << TERM_BITS | term_counts.terms,
            sentinel,
        )
        min_keys = np.minimum.reduceat(
            np.append(sort_keys, sentinel), term_counts.bounds[:-1]
        )
        return np.where(
            (min_keys == sentinel) | (term_counts.lengths == 0), -1, min_keys % _TERMS
        )


def compute_corpus_statistics(documents_df: DataFrame) -> CorpusStatistics:
    """Compute fixed-size statistics over ``text``, summing per-partition counts with a two-stage salted aggregation."""
    schema = "part BIGINT, counts BINARY"
    counts_df = documents_df.select("text").mapInArrow(_count_terms, schema)
    num_salts = math.isqrt(get_shuffle_partitions(documents_df.sparkSession))
    salted_df = counts_df.selectExpr(
        "*", f"pmod(xxhash64(counts), {num_salts}) AS salt"
    )
    partial_sums_df = salted_df.groupBy("part", "salt").applyInArrow(
        _sum_counts, schema
    )
    shard_totals = sorted(
        partial_sums_df.groupBy("part").applyInArrow(_sum_counts, schema).collect()
    )
    count_table = np.frombuffer(
        b"".join(counts for _, counts in shard_totals) or bytes(8 * (_TERMS + 3)),
        np.int64,
    )
    return CorpusStatistics(count_table[:-3], *count_table[-3:].tolist())


class InvertedIndex:
    """An inverted index over a set of documents, weighted by corpus-wide statistics.

    Postings for common terms are dense rows with one weight per document, which are much faster to sum than sparse lists.
    """

    def __init__(self, term_counts: TermCounts, statistics: CorpusStatistics):
        self._counted = term_counts
        weights = statistics.weights(term_counts)
        num_docs = len(term_counts.lengths)
        self._sizes = np.bincount(term_counts.terms, minlength=_TERMS)
        self._rows = np.full(_TERMS, -1, np.int32)
        common_terms = np.flatnonzero(self._sizes > num_docs // _COMMON_TERM_DIVISOR)
        self._sizes[common_terms], self._rows[common_terms] = 0, np.arange(
            len(common_terms)
        )
        is_dense = self._rows[term_counts.terms] >= 0
        sparse_indices = np.flatnonzero(~is_dense)
        self._common = np.zeros((len(common_terms), num_docs), np.float32)
        self._common[
            self._rows[term_counts.terms[is_dense]], term_counts.owners[is_dense]
        ] = weights[is_dense]
        sorted_indices = (
            np.sort(term_counts.terms[sparse_indices] << 32 | sparse_indices) % 2**32
        )
        self._posted_texts = term_counts.owners[sorted_indices]
        self._posted_weights = weights[sorted_indices]
        self._starts = sizes_to_offsets(self._sizes)

    def search(self, query_terms: np.ndarray) -> np.ndarray:
        """Return every document's BM25 score for ``query_terms``, which must be distinct."""
        postings = ranges(self._starts[query_terms], self._sizes[query_terms])
        dense_rows = self._rows[query_terms]
        sparse_scores = np.bincount(
            self._posted_texts[postings],
            self._posted_weights[postings],
            len(self._counted.lengths),
        )
        return sparse_scores + self._common[dense_rows[dense_rows >= 0]].sum(axis=0)

    def scores(self, doc_index: int) -> np.ndarray:
        """Score every document, using all terms of the document at ``doc_index`` as the query."""
        return self.search(
            self._counted.terms[
                self._counted.bounds[doc_index] : self._counted.bounds[doc_index + 1]
            ]
        )
