"""Pack documents into training windows so that each window holds lexically related texts.

Documents are partitioned into shards of bounded size by a key term sampled by BM25 weight, which tends to co-locate
related documents from across the corpus. Each shard builds an inverted index. All terms of a seed document are used
to query the index for unused neighbours, which fill the seed's window in descending score order. A document that
overflows is split and its remainder seeds the next window, so only the last window of a shard needs padding. The
texts are shuffled once.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.bm25 import InvertedIndex, TermCounts, compute_corpus_statistics
from tickloom.llm.byte_bpe import TokenizerFile
from tickloom.llm.corpus import salted_documents
from tickloom.llm.models import BroadcastModel, get_tokenizer_path
from tickloom.llm.words import (
    BATCH_BYTES,
    ROW_BYTES,
    sizes_to_offsets,
    mix_hashes,
    rebatch_by_bytes,
)
from tickloom.session import get_shuffle_partitions

_PIECES_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, "
    "seed_score DOUBLE, token_ids BINARY"
)
_SHARDS_PER_TASK = 16


def fill_windows(
    index: InvertedIndex, token_counts: list[int], window: int
) -> Iterator[tuple]:
    """Greedily pack texts into windows, yielding (text index, start, length, window index, offset, score) per piece.

    The score is None for a window's seed.
    """
    unused = np.ones(len(token_counts), bool)
    packed_tokens = 0
    seed = scores = None
    for _ in token_counts:
        if packed_tokens % window == 0:
            text_index = seed = int(unused.argmax())
            scores = score = None
        else:
            scores = (
                np.where(unused, index.scores(seed), -1.0) if scores is None else scores
            )
            text_index = int(scores.argmax())
            score, scores[text_index] = float(scores[text_index]), -1.0
        unused[text_index], start = False, 0
        while start < token_counts[text_index]:
            if start:
                seed, scores, score = text_index, None, None
            length = min(
                token_counts[text_index] - start, window - packed_tokens % window
            )
            yield text_index, start, length, *divmod(packed_tokens, window), score
            start = start + length
            packed_tokens = packed_tokens + length


def _tokenize_texts(
    tokenizer: TokenizerFile, texts: pa.ChunkedArray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids, with ``end_id`` appended to each text, and the token count per text."""
    encoded = tokenizer.encode_all(texts)
    token_ids = np.insert(
        encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
    ).astype("<u4", copy=False)
    return token_ids, np.diff(encoded.offsets).astype(np.int64) + 1


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = 1024,
    end_id: int = 0,
    shard_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces that fill sequences of ``window`` tokens.

    Returns one row per piece: ``doc_id``; its ``start`` in the document's tokens and its ``length``; the document's
    ``doc_tokens``; ``sequence_id`` and the ``offset`` in that sequence; its BM25 ``seed_score`` against the seed, null
    for the seed itself; and its ``token_ids`` as little-endian 32-bit integers. Every token of every row, including
    duplicate rows, appears in exactly one piece, and a null or empty text yields only ``end_id``. On ties, or when a
    seed has no related neighbour left, the lowest unused document id is chosen. For a row with a null or duplicate id,
    the shard also depends on its position in the input. The tokenizer defaults to ``byte_bpe_50k.json`` in
    ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    salted_docs = salted_documents(docs)
    corpus_stats = compute_corpus_statistics(salted_docs)
    num_shards = max(-(-corpus_stats.total_bytes // shard_bytes), 1)
    broadcast_stats = BroadcastModel(spark, corpus_stats)
    broadcast_tokenizer = BroadcastModel(
        spark,
        TokenizerFile.read(tokenizer_path or get_tokenizer_path("byte_bpe_50k.json")),
    )

    def assign_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shard texts by key term, proportionally salting hot terms whose texts would exceed a quarter of a shard."""
        stats = broadcast_stats.value
        for batch in rebatch_by_bytes(batches):
            terms = stats.key_terms(TermCounts.of(batch["text"]))
            doc_freqs = np.where(terms < 0, stats.texts, stats.frequencies[terms])
            salt_counts = np.ceil(
                4.0 * doc_freqs * batch["bytes"].to_numpy() / shard_bytes
            ).astype(np.uint64)
            salted_keys = (
                mix_hashes(terms.view(np.uint64))
                + batch["salt"].to_numpy().view(np.uint64) % salt_counts
            )
            shard_ids = (mix_hashes(salted_keys) % np.uint64(num_shards)).view(np.int64)
            yield batch.select(["doc_id", "text"]).append_column(
                "shard", pa.array(shard_ids)
            )

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        # Arrow's pool retains freed memory, even from a worker's earlier tasks. Release it so NumPy can use it.
        pa.default_memory_pool().release_unused()
        token_ids, token_counts = _tokenize_texts(
            broadcast_tokenizer.value, shard["text"], end_id
        )
        pa.default_memory_pool().release_unused()
        index = InvertedIndex(TermCounts.of(shard["text"]), broadcast_stats.value)
        *position_columns, scores = zip(
            *fill_windows(index, token_counts.tolist(), window)
        )
        text_indices, starts, lengths, window_indices, offsets = np.array(
            position_columns
        )
        columns = {
            "doc_id": shard["doc_id"].take(text_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[text_indices],
            "sequence_id": (key[0].as_py() << 32) + window_indices,
            "offset": offsets,
            "seed_score": pa.array(scores, pa.float64()),
            "token_ids": [
                token_ids[start : start + length].tobytes()
                for start, length in zip(
                    sizes_to_offsets(token_counts)[text_indices] + starts, lengths
                )
            ],
        }
        return pa.table(columns)

    sized_docs = salted_docs.selectExpr(
        "*", f"octet_length(text) + {ROW_BYTES} AS bytes"
    )
    sharded_docs = sized_docs.mapInArrow(
        assign_shards, "doc_id BIGINT, text STRING, shard BIGINT"
    )
    num_partitions = max(get_shuffle_partitions(spark), num_shards // _SHARDS_PER_TASK)
    return (
        sharded_docs.repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return the ordered ``doc_ids`` and ``offsets``, ``n_tokens`` and padded ``token_ids`` per ``sequence_id``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        "n_tokens",
        F.rpad(concatenated_ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "token_ids"
        ),
    )
