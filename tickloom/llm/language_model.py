"""Train an n-gram model on a corpus and score its documents with it.

The model grows with the corpus, so it is never broadcast or pruned. N-grams are counted over all training documents.
Each block of documents then looks up the counts for its own n-grams, builds that part of the backoff automaton, and
uses it to score its texts.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.automaton import BackoffAutomaton, NGrams, Smoothing
from tickloom.llm.corpus import text_rows
from tickloom.llm.tally import KeyCounts, TotalsLookup, with_corpus_counts
from tickloom.llm.words import (
    BATCH_BYTES,
    ROW_BYTES,
    Words,
    sizes_to_offsets,
    distinct,
    ranges,
    rebatch_by_bytes,
    hash_windows,
)
from tickloom.session import store

_BOUNDARY_TOKEN = np.uint64(0)
# Words are keyed by a 64-bit hash, and higher-order n-grams by the top 56 bits of their hash.
_FINGERPRINT_MASK = np.uint64(2**64 - 2**8)
_WORDS_PER_FLUSH = 4_000_000
_SCORES_SCHEMA = (
    "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, "
    "base_score DOUBLE, score DOUBLE"
)


def is_in_holdout(doc_id: str = "doc_id") -> Column:
    """Return a deterministic holdout flag: true when the CRC-32 of the id, cast to a string, is divisible by 10."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 10 == 0


class _TokenSequences:
    """A block's texts as sequences of word hashes, each padded with a start and an end boundary token."""

    def __init__(self, block: pa.RecordBatch):
        words = Words.of(pc.ascii_lower(block["text"]))
        sizes = words.counts + 2
        self.bounds = sizes_to_offsets(sizes)
        self.tokens = np.full(self.bounds[-1], _BOUNDARY_TOKEN)
        self.tokens[ranges(self.bounds[:-1] + 1, words.counts)] = words.hashes()
        self.places = ranges(np.zeros_like(sizes), sizes).astype(np.int32)
        self.trains = np.repeat(
            ~block["held_out"].to_numpy(zero_copy_only=False), sizes
        ) & (self.places > 0)

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram keys, and the end position and key index of each occurrence."""
        end_positions = np.flatnonzero(self.places >= length - 1)
        keys = (
            hash_windows(self.tokens, length)[end_positions - length + 1]
            & _FINGERPRINT_MASK
            if length > 1
            else self.tokens
        )
        keys, key_indices = np.unique(keys, return_inverse=True)
        return keys, end_positions, key_indices


def _corpus_size(docs: DataFrame) -> tuple[int, int, int]:
    """Return the total text size in bytes, the training token count and the training vocabulary size."""

    def compute_partition_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def build_stats_batch(
            word_hashes: list[np.ndarray], n_bytes: int = 0, n_tokens: int = 0
        ) -> pa.RecordBatch:
            distinct_hashes = distinct(
                np.concatenate([np.zeros(0, np.uint64), *word_hashes])
            ).view(np.int64)
            return pa.record_batch(
                {
                    "words": pa.array([distinct_hashes]),
                    "bytes": [n_bytes],
                    "tokens": [n_tokens],
                }
            )

        hash_buffer = []
        for block in rebatch_by_bytes(batches):
            sequences = _TokenSequences(block)
            hash_buffer.append(distinct(sequences.tokens[sequences.trains]))
            yield build_stats_batch(
                [],
                block["text"].nbytes + ROW_BYTES * len(block),
                int(sequences.trains.sum()),
            )
            if sum(map(len, hash_buffer)) > _WORDS_PER_FLUSH:
                yield build_stats_batch(hash_buffer)
                hash_buffer = []
        yield build_stats_batch(hash_buffer)

    stats_df = docs.mapInArrow(
        compute_partition_stats, "words ARRAY<BIGINT>, bytes BIGINT, tokens BIGINT"
    )
    exploded_df = stats_df.selectExpr("explode_outer(words) AS word", "bytes", "tokens")
    totals_df = exploded_df.selectExpr(
        "sum(bytes) AS bytes", "sum(tokens) AS tokens", "count(DISTINCT word) AS words"
    )
    return tuple(total or 0 for total in store(totals_df).first())


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Score every document with an n-gram model of the given ``order``, trained on those not ``held_out``.

    Tokens are the ASCII-lowercased words followed by one end token. Returns one row per input row: ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (training token count), the
    text's log10 probability under the unigram model (``base_score``) and the full model (``score``), and its
    ``perplexity``. A null or empty text has only the end token. Duplicate rows are not removed before training.
    ``held_out`` defaults to ``is_in_holdout``; rows where it is null (e.g. a null id) are held out. If there are no
    training rows, every token is out of vocabulary and scores are 0.
    """
    is_held_out = F.coalesce(
        is_in_holdout() if held_out is None else held_out, F.lit(True)
    )
    texts_df = text_rows(docs, held_out=is_held_out).drop("text_hash")
    total_bytes, train_tokens, vocab_size = _corpus_size(texts_df)

    def count_ngrams(length: int, block: pa.RecordBatch) -> KeyCounts:
        sequences = _TokenSequences(block)
        keys, end_positions, key_indices = sequences.ngrams(length)
        return keys, np.bincount(
            key_indices[sequences.trains[end_positions]], minlength=len(keys)
        )

    def score_block(block: pa.RecordBatch, get_totals: TotalsLookup) -> pa.Table:
        sequences = _TokenSequences(block)
        word_counts = get_totals(0)
        higher_order_ngrams = []
        word_ids = sequences.ngrams(1)[2].astype(np.int32)
        ngram_ids = word_ids.copy()
        for length in range(2, order + 1):
            keys, end_positions, key_indices = sequences.ngrams(length)
            end_by_key = np.empty(len(keys), np.int64)
            end_by_key[key_indices] = end_positions
            higher_order_ngrams.append(
                NGrams(
                    get_totals(length - 1),
                    word_ids[end_by_key],
                    ngram_ids[end_by_key - 1],
                    ngram_ids[end_by_key],
                )
            )
            ngram_ids[end_positions] = key_indices
        model = BackoffAutomaton(
            word_counts, higher_order_ngrams, (train_tokens, vocab_size), smoothing
        )
        unigram_scores = np.log10(
            smoothing.unigram(word_counts, train_tokens, vocab_size)
        )
        doc_starts = sequences.bounds[:-1]
        is_token = sequences.places > 0
        columns = {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": np.diff(sequences.bounds) - 1,
            "n_known": np.add.reduceat(
                (word_counts > 0)[word_ids] & is_token, doc_starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(block), train_tokens),
            "base_score": np.add.reduceat(
                unigram_scores[word_ids] * is_token, doc_starts
            ),
            "score": model.scores(word_ids, sequences.bounds),
        }
        return pa.table(columns)

    counters = [partial(count_ngrams, length) for length in range(1, order + 1)]
    scores_df = with_corpus_counts(
        texts_df,
        total_bytes,
        counters,
        score_block,
        _SCORES_SCHEMA,
        block_bytes=block_bytes,
    )
    return scores_df.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
