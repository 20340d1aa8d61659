"""Distributed SentencePiece encoding and decoding. Long documents are split into chunks and encoded in parallel.

A chunk cannot be encoded in isolation, because the pieces that span its boundaries are unknown. Each chunk therefore
produces a transfer matrix holding the best path weight from every candidate piece at its start to every one at its end.
A max-plus scan over the matrices selects the boundary pieces on the best path, and each chunk is then backtraced
independently. The token ids match those from encoding the whole text at once, regardless of where it is split.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm import max_plus
from tickloom.llm.corpus import keyed_documents, explode_copies
from tickloom.llm.models import BroadcastModel, get_tokenizer_path
from tickloom.llm.piece_lattice import Lattice
from tickloom.llm.piece_model import CELLS_PER_BATCH, PieceModel
from tickloom.llm.words import iter_balanced_slices, rebatch_by_bytes
from tickloom.session import store

DEFAULT_MODEL = "piece_bpe_32k.model"

# The chunk itself is ``text[left:right]``; the rest of ``text`` is context on either side.
_CHUNKS_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("key", "doc_id", "copies", "step", "left", "right")}
    | {"text": pa.string()}
)
_BATCH_BYTES = 2 * 2**20
_LONG_WORD_CHARS = 512
_WORD_END_PATTERN = re.compile(r"[^ ] ")
_WORD_END_REVERSED_PATTERN = re.compile(r" [^ ]")


def load_model(path: str | None = None) -> PieceModel:
    """Load the model at ``path``, which defaults to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    return PieceModel(path or get_tokenizer_path(DEFAULT_MODEL))


def _split_document(
    document: dict, model: PieceModel, chunk_size: int
) -> Iterator[dict]:
    """Split a document into equal-length chunks, with enough overlap to cover any piece that crosses a boundary.

    The lattice runs one iteration per character of the longest word, so texts with very long words get smaller chunks.
    """
    (text,), max_piece_len = model.normalise([document["text"]]), model.lattice.longest
    if (
        " " * _LONG_WORD_CHARS in text
        or max(map(len, text.split(" "))) > _LONG_WORD_CHARS
    ):
        chunk_size = min(chunk_size, max(_LONG_WORD_CHARS, 4 * max_piece_len))
    boundaries = (
        np.linspace(0, len(text), len(text) // chunk_size + 2).astype(int).tolist()
    )
    for step, (left, right) in enumerate(zip(boundaries, boundaries[1:])):
        start = max(left - max_piece_len, 0)
        position = {"step": step, "left": left - start, "right": right - start}
        yield document | position | {"text": text[start : right + max_piece_len]}


def _get_boundary_states(
    chunk: dict, side: str, lattice: Lattice
) -> list[tuple[int, int, int]]:
    """Return the candidate arcs at a chunk boundary. A document's start and end each have a single empty arc."""
    pos, text = chunk[side], chunk["text"]
    return (
        lattice.arcs_over(text, pos)
        if 0 < pos < len(text)
        else [(pos, pos, lattice.unknown)]
    )


def _drop_interior_words(chunk: dict, max_piece_len: int) -> dict:
    """Drop whole words far from both boundaries. All paths segment them alike, so they cannot affect boundary arcs."""
    text = chunk["text"]
    low = chunk["left"] + max_piece_len
    high = max(chunk["right"] - max_piece_len, 0)
    first_match = _WORD_END_PATTERN.search(text, low, high)
    if not first_match:
        return chunk
    start = first_match.start() + 1
    end = high - 1 - _WORD_END_REVERSED_PATTERN.search(text[low:high][::-1]).start()
    return chunk | {
        "text": text[:start] + text[end:],
        "right": chunk["right"] - (end - start),
    }


def _compute_transfer_matrices(
    chunks: list[dict], lattice: Lattice
) -> list[list[np.ndarray]]:
    """Compute each chunk's best path weights from every entry arc (exclusive) to every exit arc (inclusive)."""
    exits = [
        np.array(_get_boundary_states(chunk, "right", lattice)) for chunk in chunks
    ]
    entries = [
        (i, *arc[1:])
        for i, chunk in enumerate(chunks)
        for arc in _get_boundary_states(chunk, "left", lattice)
    ]
    matrices = [[] for _ in chunks]
    for batch in iter_balanced_slices(
        np.array([len(chunks[i]["text"]) + 1 for i, _, _ in entries]),
        4 * CELLS_PER_BATCH,
    ):
        chunk_ids, offsets, prev_pieces = zip(*entries[batch])
        paths = lattice.forward(
            [chunks[i]["text"][pos:] for i, pos in zip(chunk_ids, offsets)],
            np.array(prev_pieces),
        )
        exit_counts = [len(exits[i]) for i in chunk_ids]
        starts, _, pieces = np.concatenate([exits[i] for i in chunk_ids]).T
        cells = np.repeat(paths.heads - offsets, exit_counts) + starts
        weights = paths.weights[cells] + lattice.weights(paths.last[cells], pieces)
        for i, row in zip(chunk_ids, np.split(weights, np.cumsum(exit_counts))):
            matrices[i].append(row)
    return matrices


def _chunk_documents(
    documents: DataFrame,
    model: BroadcastModel[PieceModel],
    chunk_size: int,
    borders_only: bool,
) -> DataFrame:
    def split_into_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            chunks = [
                chunk
                for document in batch.to_pylist()
                for chunk in _split_document(document, model.value, chunk_size)
            ]
            if borders_only:
                chunks = [
                    _drop_interior_words(chunk, model.value.lattice.longest)
                    for chunk in chunks
                ]
            yield pa.RecordBatch.from_pylist(chunks, _CHUNKS_SCHEMA)

    return documents.mapInArrow(split_into_chunks, from_arrow_schema(_CHUNKS_SCHEMA))


def _encode_in_chunks(
    documents: DataFrame,
    model: BroadcastModel[PieceModel],
    chunk_size: int,
    fan_in: int,
) -> DataFrame:
    def compute_matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            matrices = _compute_transfer_matrices(
                batch.to_pylist(), model.value.lattice
            )
            column = pa.array(matrices, pa.list_(pa.list_(pa.float64())))
            yield batch.select(["key", "step"]).append_column("matrix", column)

    def backtrace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            texts = []
            for chunk in batch.to_pylist():
                start = _get_boundary_states(chunk, "left", model.value.lattice)[
                    chunk["entry"]
                ][0]
                end = _get_boundary_states(chunk, "right", model.value.lattice)[
                    chunk["exit"]
                ][0]
                texts.append(chunk["text"][start:end])
            yield batch.select(["key", "doc_id", "copies", "step"]).append_column(
                "ids", model.value.encode(texts)
            )

    boundaries = _chunk_documents(
        documents, model, chunk_size, borders_only=True
    ).repartition("key", "step")
    matrices = store(
        boundaries.mapInArrow(
            compute_matrices, f"key BIGINT, step BIGINT, matrix {max_plus.MATRIX_TYPE}"
        )
    )
    states = store(max_plus.scan(matrices, fan_in))
    chunks = _chunk_documents(documents, model, chunk_size, borders_only=False).join(
        states.hint("merge"), ["key", "step"]
    )
    encoded = chunks.mapInArrow(
        backtrace,
        "key BIGINT, doc_id BIGINT, copies BIGINT, step BIGINT, ids ARRAY<INT>",
    )
    concatenated_ids = F.expr(
        "flatten(sort_array(collect_list(struct(step, ids))).ids) AS ids"
    )
    return encoded.groupBy("key", "doc_id", "copies").agg(concatenated_ids).drop("key")


def encode_documents(
    docs: DataFrame, model: PieceModel, chunk_size: int = 16_384, fan_in: int = 512
) -> DataFrame:
    """Tokenize each input row, returning its ``doc_id`` and token ``ids`` without BOS or EOS tokens.

    Texts longer than ``chunk_size`` bytes are split into chunks of at most that many characters. Shorter texts form a
    single chunk with known boundaries, so they are encoded without a shuffle. Neither ``chunk_size`` nor ``fan_in``
    affects the result. Null or empty texts produce no ids, and duplicate rows get identical ids.
    """
    if chunk_size < 4 * model.lattice.longest:
        raise ValueError(
            f"chunk_size must be at least {4 * model.lattice.longest}, four times the longest piece"
        )
    broadcast_model = BroadcastModel(docs.sparkSession, model)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            ids = broadcast_model.value.encode(
                broadcast_model.value.normalise(batch["text"].to_pylist())
            )
            yield batch.select(["doc_id", "copies"]).append_column("ids", ids)

    documents = keyed_documents(docs)
    is_long = F.octet_length("text") > chunk_size
    encoded_short = documents.where(~is_long).mapInArrow(
        encode, "doc_id BIGINT, copies BIGINT, ids ARRAY<INT>"
    )
    encoded = encoded_short.union(
        _encode_in_chunks(documents.where(is_long), broadcast_model, chunk_size, fan_in)
    )
    return explode_copies(encoded, documents).select("doc_id", "ids")


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing any existing column of that name.

    An encode/decode round trip returns the normalised text, with the whitespace marker U+2581 converted to a space.
    Null lists, null ids and control ids produce no text. Out-of-vocabulary ids raise an error.
    """
    broadcast_model = BroadcastModel(encoded.sparkSession, model)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for rows in iter_balanced_slices(sizes + 1, CELLS_PER_BATCH):
                yield batch[rows].append_column(
                    "text", broadcast_model.value.decode(batch["ids"][rows])
                )

    input_df = encoded.drop("text")
    return input_df.mapInArrow(
        decode, input_df.withColumn("text", F.lit(None).cast("string")).schema
    )
